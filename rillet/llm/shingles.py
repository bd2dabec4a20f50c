"""Word shingles of texts as 64-bit hashes, computed over whole Arrow buffers.

Words are runs of bytes other than space, tab, newline, vertical tab, form feed and
carriage return, with A-Z lower-cased. A text's set holds every distinct shingle of
``SIZE`` words; a text with fewer words has its whole word sequence as one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SIZE = 5
BLOCK_BYTES = 1 << 18

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int) -> np.ndarray:
    """Powers of a number modulo 2**64, computed once in each worker.

    With those of ``_ODD`` and its inverse, one running sum over a block gives the hash
    of any slice of it.
    """
    if base not in _POWERS:
        steps = np.full(BLOCK_BYTES + 1, base, dtype=np.uint64)
        steps[0] = 1
        _POWERS[base] = np.cumprod(steps)
    return _POWERS[base]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: np.ndarray) -> np.ndarray:
    """One hash per word of a text of any length, a block of bytes at a time."""
    found = []
    position = 0
    carried = np.zeros(1, dtype=np.uint64)  # hash of the part of a word that the last block ended in
    length = 0
    while position < len(data):
        block = data[position : position + BLOCK_BYTES]
        space = _SPACE[block]
        if position == 0 and len(data) <= BLOCK_BYTES:
            inner = ~space
            starts = np.flatnonzero(inner & np.concatenate(([True], space[:-1])))
            ends = np.flatnonzero(inner & np.concatenate((space[1:], [True]))) + 1
            return _slices(block, starts, ends)
        stop = np.flatnonzero(space)
        if len(stop) == 0:  # the whole block lies inside one word
            carried = carried * _ODD + _slices(block, np.array([0]), np.array([len(block)]))
            length += len(block)
            position += len(block)
            continue
        if length:
            head = int(stop[0])
            if head:
                carried = carried * _ODD + _slices(block, np.array([0]), np.array([head]))
            found.append(mix(carried))
            carried, length = np.zeros(1, dtype=np.uint64), 0
            position += head + 1
            continue
        last = int(stop[-1]) + 1
        if last == len(block) or position + len(block) == len(data):
            last = len(block)
        part = block[:last]
        inner = ~_SPACE[part]
        starts = np.flatnonzero(inner & np.concatenate(([True], ~inner[:-1])))
        ends = np.flatnonzero(inner & np.concatenate((~inner[1:], [True]))) + 1
        found.append(_slices(part, starts, ends))
        position += last
    if length:
        found.append(mix(carried))
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def _slices(block: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(block) + 1, dtype=np.uint64)
    np.cumsum(_LOWER[block] * _powers(int(_ODD))[: len(block)], out=sums[1:])
    back = _powers(pow(int(_ODD), -1, 1 << 64))
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def shingle_set(data: np.ndarray) -> np.ndarray:
    """The sorted distinct shingle hashes of one UTF-8 text."""
    words = _word_hashes(data)
    if len(words) == 0:
        return words
    if len(words) < SIZE:
        total = np.array([len(words)], dtype=np.uint64)
        for k in range(len(words)):
            total = mix(total * _ODD + words[k : k + 1])
        return total
    count = len(words) - SIZE + 1
    total = np.zeros(count, dtype=np.uint64)
    for k in range(SIZE):
        total = total * _ODD + words[k : k + count]
    return np.unique(mix(total))


def text_bytes(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text of an Arrow string column; null is empty."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    valid = column.is_valid().to_numpy(zero_copy_only=False)
    for k in range(len(column)):
        yield data[ends[k] : ends[k + 1]] if valid[k] else data[:0]
