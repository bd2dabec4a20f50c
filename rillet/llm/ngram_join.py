"""Near-duplicate documents: an exact Jaccard join on five-word shingles.

Documents link when their shingle sets have a Jaccard similarity of 0.75 or more. The
join works on distinct sets only, so copies cost one row each:

1. Every document gets its set size, a hash of its set, a bitmap with one bit set per
   hashed shingle, and min-hash keys. Two sets at the threshold share a key with
   probability 1 - 6e-10, more similar ones with more.
2. Each set is compared with one set of its key, which joins groups of near copies
   without comparing all of their pairs.
3. Keys whose sets are still apart are compared pair by pair in size-banded tiles. The
   bits that one bitmap has and the other lacks bound the overlap from above; most
   pairs end there.
4. Pairs that pass are decided by intersecting the two sorted shingle arrays.

Rows with a null id link with nothing and are their own component (null). Null and
blank texts have an empty set and link with nothing. Rows that repeat an id are each
grouped by their own text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.components import connected_components
from rillet.llm.shingles import shingle_set, text_bytes
from rillet.llm.tiles import into_tiles, tile_batches
from rillet.session import cut_lineage, stage

BANDS, BAND_HASHES = 56, 4
SHARE_PARTS, UNION_PARTS = 100, 75

_SKETCH_SCHEMA = (
    "doc_id bigint, n_shingles bigint, set_id binary, band_keys array<bigint>"
)
_RANDOM = np.random.default_rng(20_240_101)
_FACTOR = _RANDOM.integers(0, 1 << 32, BANDS * BAND_HASHES, dtype=np.uint32) | np.uint32(1)
_SHIFT = _RANDOM.integers(0, 1 << 32, BANDS * BAND_HASHES, dtype=np.uint32)
_BAND_MIX = _RANDOM.integers(0, 1 << 63, (BANDS, BAND_HASHES), dtype=np.uint64) | np.uint64(1)


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)``, one row per input row.

    ``component_id`` is the smallest id reachable over links, the document's own
    included.
    """
    texts = documents.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text")
    )
    sketches = stage(texts.mapInArrow(_sketch, _SKETCH_SCHEMA), "shingle-sketches")
    sets = stage(
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_id")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.first("n_shingles").alias("n"),
            F.first("band_keys").alias("band_keys"),
        ),
        "shingle-sets",
    )
    # A set stands for its smallest document, so its component holds for all copies.
    groups = _similar_sets(texts, sets).withColumnRenamed("id", "doc_id")
    placed = sets.join(groups, "doc_id", "left").select(
        "set_id", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    component = F.when(
        F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")
    )
    return sketches.join(placed, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id")
    )


def _similar_sets(texts: DataFrame, sets: DataFrame) -> DataFrame:
    """Components ``(id, component_id)`` of the sets that link with another one."""
    keyed = sets.select("doc_id", "n", F.explode("band_keys").alias("band"))
    shared = keyed.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = cut_lineage(keyed.join(shared.select("band"), "band"))
    arrays = stage(
        texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
        .mapInArrow(_arrays, "doc_id bigint, shingles array<bigint>, bits binary")
        .dropDuplicates(["doc_id"]),
        "shingle-arrays",
    )
    alone = members.withColumn("group_id", F.col("doc_id"))
    links = cut_lineage(_decide(_pairs_with_first(_open_bands(alone)), arrays))
    groups = connected_components(links)
    grouped = members.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "band", "doc_id", "n", F.coalesce("component_id", "doc_id").alias("group_id")
    )
    apart = (
        _open_bands(grouped)
        .select(*grouped.columns)
        .join(arrays.select("doc_id", "bits"), "doc_id")
        .join(sets.select("doc_id", "band_keys"), "doc_id")
    )
    candidates = into_tiles(apart, "band", "doc_id").mapInArrow(
        _bounded_pairs, "a bigint, b bigint"
    )
    return connected_components(
        groups.select(F.col("id").alias("a"), F.col("component_id").alias("b")).union(
            _decide(candidates, arrays)
        )
    )


def _open_bands(grouped: DataFrame) -> DataFrame:
    """Rows of the keys whose members lie in several groups, with a ``first`` of each key.

    Which member is first depends on a hash, so that near copies have the same one in the
    many keys they share.
    """
    firsts = grouped.groupBy("band").agg(
        F.min(F.struct(F.xxhash64("doc_id"), "doc_id", "n", "group_id")).alias("first"),
        F.min("group_id").alias("low_group"),
        F.max("group_id").alias("high_group"),
    )
    return grouped.join(firsts.where("low_group < high_group").select("band", "first"), "band")


def _pairs_with_first(rows: DataFrame) -> DataFrame:
    return (
        rows.where("group_id != first.group_id")
        .where(_sizes_allow("n", "first.n"))
        .select(F.col("first.doc_id").alias("a"), F.col("doc_id").alias("b"))
        .distinct()
    )


def _sizes_allow(n: str, m: str):
    """Whether two set sizes can reach the threshold at all."""
    return F.least(n, m) * SHARE_PARTS >= F.greatest(n, m) * UNION_PARTS


def _decide(pairs: DataFrame, arrays: DataFrame) -> DataFrame:
    """Keep the pairs whose shingle arrays really reach the threshold."""
    left = arrays.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left_set"))
    right = arrays.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right_set"))
    return pairs.join(left, "a").join(right, "b").mapInArrow(_intersect, "a bigint, b bigint")


def linked(shared: int, left: int, right: int) -> bool:
    """Whether sets of these sizes with ``shared`` common members are near duplicates."""
    return SHARE_PARTS * shared >= UNION_PARTS * (left + right - shared)


def _intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = []
        for k in range(batch.num_rows):
            left = batch["left_set"][k].values.to_numpy()
            right = batch["right_set"][k].values.to_numpy()
            shared = len(np.intersect1d(left, right, assume_unique=True))
            kept.append(linked(shared, len(left), len(right)))
        yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))


def _arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 256):
            part = batch.slice(first, 256)
            sets = [shingle_set(text) for text in text_bytes(part["text"])]
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"],
                    pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                    pa.array([bitmap(s) for s in sets], pa.binary()),
                ],
                ["doc_id", "shingles", "bits"],
            )


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, names, keys = [], [], []
        for text in text_bytes(batch["text"]):
            shingles = shingle_set(text)
            sizes.append(len(shingles))
            names.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            keys.append(_band_keys(shingles))
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                pa.array(sizes, pa.int64()),
                pa.array(names, pa.binary()),
                pa.array(keys, pa.list_(pa.int64())),
            ],
            ["doc_id", "n_shingles", "set_id", "band_keys"],
        )


def bitmap(shingles: np.ndarray) -> bytes:
    """A power-of-two number of bits, eight to sixteen per shingle, one set for each."""
    width = 64
    while width < 8 * len(shingles):
        width *= 2
    flags = np.zeros(width, dtype=bool)
    flags[(shingles & np.uint64(width - 1)).astype(np.int64)] = True
    return np.packbits(flags, bitorder="little").tobytes()


def _band_keys(shingles: np.ndarray) -> np.ndarray:
    if len(shingles) == 0:
        return np.zeros(0, dtype=np.int64)
    least = np.full(len(_FACTOR), np.iinfo(np.uint32).max, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for first in range(0, len(short), 256):
        hashed = np.multiply.outer(short[first : first + 256], _FACTOR)
        hashed ^= _SHIFT
        np.minimum(least, hashed.min(axis=0), out=least)
    bands = (least.reshape(BANDS, BAND_HASHES).astype(np.uint64) * _BAND_MIX).sum(axis=1)
    return (bands ^ (bands >> np.uint64(29))).view(np.int64)


def _bounded_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of a tile, from different groups, whose bitmaps allow a link.

    A pair that shares several keys is returned for the first of them only.
    """
    for table, bounds in tile_batches(batches, "band"):
        ids = table["doc_id"].to_numpy()
        sizes = table["n"].to_numpy()
        groups = table["group_id"].to_numpy()
        slices = table["slice"].to_numpy()
        across = table["low"].to_numpy() != table["high"].to_numpy()
        bits = table["bits"]
        keys = table["band_keys"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
        place = (keys == table["band"].to_numpy()[:, None]).argmax(axis=1)
        for first, last in zip(bounds[:-1], bounds[1:]):
            order = first + np.argsort(sizes[first:last], kind="stable")
            words = [np.frombuffer(bits[int(k)].as_py(), dtype=np.uint64) for k in order]
            found_a, found_b = [], []
            for i, k in enumerate(order[:-1]):
                rest = order[i + 1 :]
                # Sizes ascend, so the partners that can reach the threshold follow directly.
                end = np.searchsorted(sizes[rest], sizes[k] * SHARE_PARTS // UNION_PARTS, "right")
                rest = rest[:end]
                open_pair = groups[rest] != groups[k]
                if across[k]:
                    open_pair &= slices[rest] != slices[k]
                near = np.flatnonzero(open_pair)
                if len(near) == 0:
                    continue
                width = len(words[i])
                others = np.array([_fold(words[i + 1 + j], width) for j in near])
                missing = np.bitwise_count(words[i] & ~others).sum(axis=1).astype(np.int64)
                most = sizes[k] - missing
                total = sizes[k] + sizes[rest[near]]
                passed = near[(SHARE_PARTS + UNION_PARTS) * most >= UNION_PARTS * total]
                before = keys[rest[passed], : place[k]] == keys[k, : place[k]]
                passed = passed[~before.any(axis=1)]
                found_a.extend([ids[k]] * len(passed))
                found_b.extend(ids[rest[passed]])
            if found_a:
                low, high = np.minimum(found_a, found_b), np.maximum(found_a, found_b)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(low, pa.int64()), pa.array(high, pa.int64())], ["a", "b"]
                )


def _fold(words: np.ndarray, width: int) -> np.ndarray:
    """The bitmap at a smaller width: bits that fall together are joined."""
    return np.bitwise_or.reduce(words.reshape(-1, width), axis=0)
