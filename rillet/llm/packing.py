"""Pack documents into as few fixed-length training sequences as possible.

A document longer than a sequence is cut into full pieces and a shorter rest; no other
document is cut. Full pieces are sequences of their own. The others are dealt over
groups by a hash of their row number, so that no group depends on how often an id occurs,
and each group is packed by itself: best fit first, then a local search
that moves pieces, or exchanges one for one or two for one, always from an emptier
sequence to a fuller one, until sequences empty. Sequences that stay underfull are
opened again and packed together with those of other groups, in ever fewer groups. Once
that no longer helps, since the pieces left do not fit together any better, they stay as
packed in their groups.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.word_tokens import WordIds
from rillet.session import stage

GROUP_PIECES = 4096
CLOSED_SHARE = 0.98
# Packing goes on while each turn leaves at most this share of its pieces open.
OPEN_SHARE = 0.75
TEXTS_AT_ONCE = 256


def token_pieces(
    documents: DataFrame,
    definition: str,
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise every whole text, append ``end_id`` and cut what exceeds ``capacity``.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids before it in its
    document), ``length`` and ``ids_crc32``, the checksum of its ids as little-endian
    unsigned 32-bit values. A null text counts as empty.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordIds(definition)
        end = np.array([end_id], dtype="<u4").tobytes()
        size = 4 * capacity
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                rows = []
                for doc_id, ids in zip(
                    part["doc_id"].to_pylist(), encoder.encode(part["text"].to_pylist())
                ):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), size)):
                        held = ids[at : at + size]
                        rows.append((doc_id, piece, at // 4, len(held) // 4, zlib.crc32(held)))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), _PIECE_TYPES)]
                yield pa.RecordBatch.from_arrays(columns, _PIECE_NAMES)

    texts = documents.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text")
    )
    return texts.mapInArrow(cut, _PIECE_SCHEMA)


_PIECE_NAMES = ["doc_id", "piece", "start", "length", "ids_crc32"]
_PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (place in the sequence, without gaps) to pieces.

    ``pieces`` is the result of :func:`token_pieces`. Every piece is placed once.
    """
    pieces = stage(pieces.withColumn("row", F.monotonically_increasing_id()), "token-pieces")
    # Full pieces are numbered below zero, packed sequences from zero on.
    placed = [
        pieces.where(F.col("length") >= capacity).select(
            *_PIECE_NAMES,
            (-1 - F.monotonically_increasing_id()).alias("sequence_id"),
            F.lit(0).cast("bigint").alias("offset"),
        )
    ]
    rest = pieces.where(F.col("length") < capacity)
    count = rest.count()
    turn = 0
    while True:
        groups = max(1, -(-count // GROUP_PIECES))
        dealt = rest.withColumn(
            "group_no", F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(groups))
        )
        packed = stage(
            dealt.groupBy("group_no").applyInPandas(
                _group_packer(capacity, turn),
                f"{_PIECE_SCHEMA}, row bigint, sequence_id bigint, offset bigint, full boolean",
            ),
            "packed-pieces",
        )
        left = 0 if groups == 1 else packed.where("not full").count()
        if groups == 1 or left > OPEN_SHARE * count:
            placed.append(packed.drop("row", "full"))
            return reduce(DataFrame.union, placed)
        placed.append(packed.where("full").drop("row", "full"))
        rest = packed.where("not full").select(*_PIECE_NAMES, "row")
        count = left
        turn += 1


def _group_packer(capacity: int, turn: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "row"], ascending=False, ignore_index=True)
        sizes = rows["length"].to_numpy()
        bins = improve(sizes, best_fit(sizes, capacity), capacity)
        fill = np.bincount(bins, weights=sizes)
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(sizes[order]) - sizes[order]
        first = np.concatenate(([True], bins[order][1:] != bins[order][:-1]))
        offset = np.empty(len(sizes), dtype=np.int64)
        offset[order] = before - np.maximum.accumulate(np.where(first, before, 0))
        number = (turn << 56) + (int(rows["group_no"][0]) << 16) + bins.astype(np.int64)
        out = rows[[*_PIECE_NAMES, "row"]].copy()
        out["sequence_id"] = number
        out["offset"] = offset
        out["full"] = fill[bins] >= CLOSED_SHARE * capacity
        return out

    return run


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each size (given in descending order), the fullest bin with room first."""
    bins = np.empty(len(sizes), dtype=np.int64)
    room: list[tuple[int, int]] = []
    count = 0
    for k, size in enumerate(sizes.tolist()):
        at = bisect_left(room, (size, -1))
        if at < len(room):
            left, chosen = room.pop(at)
        else:
            left, chosen = capacity, count
            count += 1
        bins[k] = chosen
        if left > size:
            insort(room, (left - size, chosen))
    return bins


def improve(sizes: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Empty bins by local search; the result numbers the remaining bins from 0.

    Each step takes fill from one bin and adds it to a bin at least as full, so the sum
    of squared fills grows and the search ends.
    """
    bins = bins.copy()
    fill = np.bincount(bins, weights=sizes).astype(np.int64)
    fewest = -(-int(sizes.sum()) // capacity)
    emptied = True
    while emptied and np.count_nonzero(fill) > fewest:
        emptied = False
        for donor in np.argsort(fill, kind="stable"):
            if fill[donor] == 0:
                continue
            if np.count_nonzero(fill) == fewest:
                break
            while fill[donor] and _step(sizes, bins, fill, donor, capacity):
                pass
            emptied |= fill[donor] == 0
    return np.unique(bins, return_inverse=True)[1]


def _step(sizes, bins, fill, donor: int, capacity: int) -> bool:
    """One move or exchange out of ``donor``; False when none is possible."""
    own = np.flatnonzero(bins == donor)
    room = capacity - fill
    room[(fill < fill[donor]) | (fill == 0)] = 0
    room[donor] = 0
    for item in own:
        fits = np.flatnonzero(room >= sizes[item])
        if len(fits):
            return _exchange(sizes, bins, fill, donor, fits[np.argmin(room[fits])], [item], [])
    choice = _one_or_two_for_one(sizes, bins, room, own) or _one_for_two(sizes, bins, room, own)
    if choice is None:
        return False
    given, taken = choice
    return _exchange(sizes, bins, fill, donor, bins[taken[0]], given, taken)


def _one_or_two_for_one(sizes, bins, room, own):
    """One or two items of the donor for an item of another bin that leave it fullest."""
    own = _two_of_each(own[np.argsort(sizes[own])], sizes)
    first, second = np.triu_indices(len(own), 1)
    sums = np.concatenate((sizes[own], sizes[own[first]] + sizes[own[second]]))
    order = np.argsort(sums, kind="stable")
    others = np.flatnonzero(room[bins] > 0)
    gain, at = _best_gain(sums[order], sizes[others], room[bins[others]])
    if gain == 0:
        return None
    chosen = order[at[0]] - len(own)
    given = [own[chosen]] if chosen < 0 else [own[first[chosen]], own[second[chosen]]]
    return given, [others[at[1]]]


def _one_for_two(sizes, bins, room, own):
    """An item of the donor for any two of another bin that leave it fullest."""
    own = own[np.argsort(sizes[own])]
    others = np.flatnonzero(room[bins] > 0)
    others = others[np.lexsort((sizes[others], bins[others]))]
    others = _two_of_each(others, sizes, bins)
    best, choice = 0, None
    for apart in range(1, len(others)):
        left, right = others[:-apart], others[apart:]
        same = bins[left] == bins[right]
        if not same.any():
            break
        left, right = left[same], right[same]
        gain, at = _best_gain(sizes[own], sizes[left] + sizes[right], room[bins[left]])
        if gain > best:
            best, choice = gain, ([own[at[0]]], [left[at[1]], right[at[1]]])
    return choice


def _two_of_each(items, sizes, bins=None):
    """Sorted items without a third one of the same size (and bin): it adds no new pair."""
    again = sizes[items[2:]] == sizes[items[:-2]]
    if bins is not None:
        again &= bins[items[2:]] == bins[items[:-2]]
    return items[np.concatenate((np.ones(min(2, len(items)), dtype=bool), ~again))]


def _best_gain(given, taken, room):
    """The largest ``given - taken`` within ``room``, 0 if none, and the two places.

    ``given`` is sorted; every taken size has its own room.
    """
    if len(taken) == 0:
        return 0, None
    at = np.searchsorted(given, taken + room, side="right") - 1
    gain = np.where(at >= 0, given[at] - taken, 0)
    best = int(np.argmax(gain))
    return max(0, int(gain[best])), (at[best], best)


def _exchange(sizes, bins, fill, donor, target, given, taken) -> bool:
    change = int(sizes[given].sum() - sizes[taken].sum()) if taken else int(sizes[given].sum())
    bins[given] = target
    if taken:
        bins[taken] = donor
    fill[target] += change
    fill[donor] -= change
    return True
