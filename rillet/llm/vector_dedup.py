"""Near-duplicate embeddings by Euclidean locality-sensitive hashing.

Equal vectors of one label are joined first and compared once. Each remaining vector is
scaled to length 1 and projected on random directions; quantised projections name its
bucket in each of several hash tables (p-stable hashing). Vectors that share a bucket are
compared exactly, in tiles of bounded size. A pair is counted in the first table in which
it meets, so no pairs have to be collected to count each link once.

The number of projections grows with the logarithm of the number of vectors, which keeps
buckets of unrelated vectors small; the number of tables follows so that two vectors at
the threshold meet with a probability of at least 99 %.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.components import connected_components
from rillet.llm.tiles import into_tiles, tile_batches
from rillet.session import stage

MIN_COSINE = 0.93
WIDTH = 1.5
MISSED = 0.01
MATES = 32


def meeting_chance(distance: float, width: float = WIDTH) -> float:
    """Chance that one quantised projection of two vectors at this distance is equal."""
    ratio = width / distance
    tail = math.erfc(ratio / math.sqrt(2)) / 2
    spread = 2 / (math.sqrt(2 * math.pi) * ratio) * (1 - math.exp(-(ratio**2) / 2))
    return 1 - 2 * tail - spread


def table_sizes(vectors: int, min_cosine: float) -> tuple[int, int]:
    """Projections per table and number of tables for so many vectors."""
    near = meeting_chance(math.sqrt(2 - 2 * min_cosine))
    unrelated = meeting_chance(math.sqrt(2))
    projections = max(4, math.ceil(math.log(max(vectors / MATES, 2)) / -math.log(unrelated)))
    return projections, math.ceil(math.log(MISSED) / math.log(1 - near**projections))


def link_vectors(
    embeddings: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``min_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable) and ``kept`` (it is its own component's).
    Rows without a label and vectors that are null, empty, zero or hold null or
    non-finite components link with nothing. Vectors of different lengths do not link.
    """
    rows = embeddings.select(
        F.col(id_col).cast("bigint").alias("vec_id"),
        # Adding zero turns -0.0 into 0.0, so that equal vectors hash alike.
        F.transform(F.col(vector_col), lambda x: x + F.lit(0).cast("float")).alias("vector"),
        F.col(label_col).alias("label"),
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    nonzero = F.exists("vector", lambda x: x != 0)
    usable = finite & nonzero & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    key = F.concat_ws(".", F.xxhash64("label", "vector"), F.xxhash64("vector", "label", F.lit(1)))
    rows = rows.withColumn("vector_key", F.when(usable, key))
    distinct = stage(
        rows.where("vector_key is not null")
        .groupBy("vector_key")
        .agg(
            F.min("vec_id").alias("first_id"),
            F.count(F.lit(1)).alias("copies"),
            F.first("vector").alias("vector"),
            F.xxhash64(F.first("label")).alias("label_key"),
        ),
        "distinct-vectors",
    )
    projections, tables = table_sizes(distinct.count(), min_cosine)
    hashed = distinct.mapInArrow(
        _hasher(projections, tables),
        "bucket bigint, first_id bigint, copies bigint, vector binary, hashes binary, place int",
    )
    found = stage(
        into_tiles(hashed, "bucket", "first_id").mapInArrow(
            _tile_linker(min_cosine), "a bigint, b bigint, links bigint"
        ),
        "vector-links",
    )
    groups = connected_components(found.where("b is not null").select("a", "b"))
    counts = found.where("b is null").groupBy("a").agg(F.sum("links").alias("links"))
    summary = (
        distinct.select("vector_key", "first_id", "copies")
        .join(counts, F.col("first_id") == F.col("a"), "left")
        .join(groups, F.col("first_id") == F.col("id"), "left")
        .select(
            "vector_key",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component_id", "first_id").alias("component_id"),
        )
    )
    return rows.join(summary, "vector_key", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def _hasher(projections: int, tables: int):
    """Emit each vector once a table, with its bucket and its hashes in all tables."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                vectors = [v.values.to_numpy().astype(np.float64) for v in part["vector"]]
                hashes = np.empty((len(vectors), tables), dtype=np.uint64)
                for k, vector in enumerate(vectors):
                    if len(vector) not in planes:
                        planes[len(vector)] = _planes(len(vector), projections, tables)
                    directions, shifts = planes[len(vector)]
                    scaled = vector / np.abs(vector).max()
                    unit = scaled / np.linalg.norm(scaled)
                    steps = np.floor((directions @ unit + shifts) / WIDTH).astype(np.int64)
                    hashes[k] = _combine(steps.reshape(tables, projections), len(vector))
                labels = part["label_key"].to_numpy().view(np.uint64)
                for table in range(tables):
                    bucket = (hashes[:, table] ^ labels) * np.uint64(0x9E3779B97F4A7C15)
                    bucket ^= np.uint64(table) << np.uint64(40)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(bucket.view(np.int64)),
                            part["first_id"],
                            part["copies"],
                            pa.array([v.tobytes() for v in vectors], pa.binary()),
                            pa.array([h.astype("<u4").tobytes() for h in hashes], pa.binary()),
                            pa.array(np.full(len(vectors), table, dtype=np.int32)),
                        ],
                        ["bucket", "first_id", "copies", "vector", "hashes", "place"],
                    )

    return run


def _planes(length: int, projections: int, tables: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng([length, projections, tables])
    directions = random.standard_normal((projections * tables, length))
    return directions, random.uniform(0, WIDTH, projections * tables)


def _combine(steps: np.ndarray, length: int) -> np.ndarray:
    """One 32-bit hash per table from its quantised projections."""
    total = np.full(len(steps), length, dtype=np.uint64)
    for column in steps.T:
        total = (total ^ column.astype(np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)
        total ^= total >> np.uint64(31)
    return total & np.uint64(0xFFFFFFFF)


def _tile_linker(min_cosine: float):
    """Per tile: links of each vector ``(a, null, links)``, and pairs ``(a, b, null)`` that
    connect all vectors linked there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in tile_batches(batches, "bucket"):
            table = table.combine_chunks()
            ids, copies = table["first_id"].to_numpy(), table["copies"].to_numpy()
            slices, places = table["slice"].to_numpy(), table["place"].to_numpy()
            across = table["low"].to_numpy() != table["high"].to_numpy()
            vectors, hashes = table["vector"].chunk(0), table["hashes"].chunk(0)
            left, right, links = [], [], []
            for first, last in zip(bounds[:-1], bounds[1:]):
                if last - first < 2:
                    continue
                units = _matrix(vectors, first, last, np.float64)
                units = units / np.abs(units).max(axis=1, keepdims=True)
                units /= np.linalg.norm(units, axis=1, keepdims=True)
                near = np.triu(units @ units.T >= min_cosine, 1)
                if across[first]:
                    near &= slices[first:last, None] != slices[None, first:last]
                a, b = np.nonzero(near)
                if len(a) == 0:
                    continue
                earlier = _matrix(hashes, first, last, np.uint32)[:, : places[first]]
                new = np.ones(len(a), dtype=bool)
                for k in range(0, len(a), 65536):
                    part = slice(k, k + 65536)
                    new[part] = ~(earlier[a[part]] == earlier[b[part]]).any(axis=1)
                a, b = a[new], b[new]
                size = last - first
                own = copies[first:last]
                count = np.bincount(a, own[b], size) + np.bincount(b, own[a], size)
                linked = np.flatnonzero(count)
                left.extend(ids[first + linked].tolist())
                right.extend([None] * len(linked))
                links.extend(count[linked].astype(np.int64).tolist())
                for i, j in _spanning(a, b, size):
                    left.append(int(ids[first + i]))
                    right.append(int(ids[first + j]))
                    links.append(None)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (left, right, links)], ["a", "b", "links"]
            )

    return run


def _matrix(values: pa.Array, first: int, last: int, kind) -> np.ndarray:
    """Rows of equal length from a binary column."""
    _, offsets, data = values.buffers()
    ends = np.frombuffer(offsets, dtype=np.int32)[values.offset : values.offset + len(values) + 1]
    held = np.frombuffer(data, dtype=np.uint8)[ends[first] : ends[last]]
    return held.view(kind).reshape(last - first, -1)


def _spanning(a: np.ndarray, b: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Few of the pairs, connecting what all of them connect."""
    group = np.arange(size)
    for i in np.unique(a):
        partners = b[a == i]
        _, one_each = np.unique(group[partners], return_index=True)
        for j in partners[one_each]:
            if group[i] != group[j]:
                group[group == group[j]] = group[i]
                yield int(i), int(j)
