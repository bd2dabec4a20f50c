"""SentencePiece BPE encoding by suffix array, and decoding.

Pieces never reach across the start of a word, so distinct words are encoded once and
remembered. New words are cut further wherever no piece holds the two characters side by
side, as between most letters and marks, since nothing merges there; words share many of
these parts. The new parts of a batch are concatenated and their suffixes sorted; a binary
search finds the range of suffixes that begin with each piece of the vocabulary. Every
occurrence is an edge of a part's lattice. Edges are sorted by position and relaxed from
left to right: an edge extends the encoding that ends where it starts when merging would
keep the last piece and the new one apart. Exactly one edge into each position does, and
the encoding at a part's end is the one that merging the best pair first would give.

Characters outside the vocabulary become byte pieces. The model must be a BPE model with
byte pieces and without text normalisation.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
KEPT_WORDS = 400_000
TEXTS_AT_ONCE = 1024
WIDEST = 16
UNKNOWN, NOTHING = -1, -2


@dataclass
class PieceModel:
    """Vocabulary tables of a model; pieces are numbered by id, priorities from 0 (first)."""

    pieces: list[str]
    byte_ids: list[int]
    priority: np.ndarray
    left_part: np.ndarray
    right_part: np.ndarray
    pair_keys: np.ndarray
    pair_priority: np.ndarray


def read_pieces(path: str) -> PieceModel:
    """Read a ``.model`` file and note how each piece is built from two others."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    plain = [
        not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)) for i in range(size)
    ]
    pieces = [model.id_to_piece(i) if plain[i] else "" for i in range(size)]
    if any(SPACE in p.lstrip(SPACE) or len(p) > WIDEST for p in pieces):
        raise ValueError("pieces reach across words or are too long")
    ids = {p: i for i, p in enumerate(pieces) if p}
    scores = np.array([-model.get_score(i) for i in range(size)])
    priority = np.unique(scores, return_inverse=True)[1].astype(np.int64)
    keys, order = [], []
    left_part, right_part = np.full(size, NOTHING), np.full(size, NOTHING)
    for piece, number in ids.items():
        for cut in range(1, len(piece)):
            left, right = ids.get(piece[:cut]), ids.get(piece[cut:])
            if left is not None and right is not None:
                keys.append(left * size + right)
                order.append(priority[number])
        if len(piece) > 1:
            left_part[number], right_part[number] = _last_merge(piece, ids, priority)
    sort = np.argsort(keys)
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    return PieceModel(
        pieces, byte_ids, priority, left_part, right_part, np.array(keys)[sort], np.array(order)[sort]
    )


def _last_merge(piece: str, ids: dict[str, int], priority: np.ndarray) -> tuple[int, int]:
    """The two parts whose merge completes a piece."""
    parts = list(piece)
    while len(parts) > 2:
        found = [
            (priority[ids[a + b]], k)
            for k, (a, b) in enumerate(zip(parts, parts[1:]))
            if a + b in ids
        ]
        if not found:
            return NOTHING, NOTHING
        at = min(found)[1]
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return ids.get(parts[0], NOTHING), ids.get(parts[1], NOTHING)


def stay_apart(model: PieceModel, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether merging would leave each pair of neighbouring pieces as it is.

    The merges that built the two pieces are undone, latest first. If at some point the
    pieces at the boundary could have merged earlier than the step just undone, they
    would have.
    """
    apart = (left < 0) | (right < 0)
    open_pairs = np.flatnonzero(~apart)
    a, b = left[open_pairs].astype(np.int64), right[open_pairs].astype(np.int64)
    limit = np.full(len(a), np.iinfo(np.int64).max)
    size = len(model.pieces)
    while len(a):
        keys = a * size + b
        at = np.minimum(np.searchsorted(model.pair_keys, keys), len(model.pair_keys) - 1)
        merges = (model.pair_keys[at] == keys) & (model.pair_priority[at] < limit)
        can_a, can_b = model.right_part[a] >= 0, model.left_part[b] >= 0
        undo_a = can_a & (~can_b | (model.priority[a] > model.priority[b]))
        done = ~can_a & ~can_b & ~merges
        apart[open_pairs[done]] = True
        # At equal priority the leftmost merge comes first.
        limit = np.where(undo_a, model.priority[a], model.priority[b] + 1)
        next_a = np.where(undo_a, model.right_part[a], a)
        next_b = np.where(undo_a, b, model.left_part[b])
        going = ~merges & ~done
        open_pairs, a, b, limit = open_pairs[going], next_a[going], next_b[going], limit[going]
    return apart


class PieceEncoder(dict):
    """Ids of words and their parts as little-endian 32-bit values, learned as they come."""

    def __init__(self, model: PieceModel):
        super().__init__()
        self.model = model
        letters = sorted({c for p in model.pieces for c in p})
        # 0 ends a word, 1 is any character that no piece holds.
        self.code = np.ones(0x110000, dtype=np.uint16)
        self.code[[ord(c) for c in letters]] = np.arange(2, len(letters) + 2)
        used = [i for i, p in enumerate(model.pieces) if p]
        self.piece_ids = np.array(used)
        self.lengths = np.array([len(model.pieces[i]) for i in used])
        padded = np.zeros((len(used), WIDEST), dtype=np.uint16)
        for row, i in enumerate(used):
            padded[row, : self.lengths[row]] = self.code[[ord(c) for c in model.pieces[i]]]
        self.code[ord(" ")] = self.code[ord(SPACE)]
        # Neighbouring characters that some piece holds side by side.
        self.joined = np.unique(_pairs(padded)[padded[:, 1:] > 0])
        self.first_keys = _pack(padded)
        padded[np.arange(WIDEST) >= self.lengths[:, None]] = 0xFFFF
        self.last_keys = _pack(padded)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; null is empty."""
        split = split_words(texts)
        found = split.flatten().dictionary_encode()
        words = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [word for word in words if word not in self]
        if len(self) + len(new) > KEPT_WORDS:
            self.clear()
            new = words
        if new:
            parts = self._cut(new)
            unknown = {part for own in parts for part in own if part not in self}
            if unknown:
                self._learn(list(unknown))
            for word, own in zip(new, parts):
                if len(own) != 1:
                    self[word] = b"".join(map(self.__getitem__, own))
        ids = _lists(list(map(self.__getitem__, words))).take(found.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(split.offsets), ids.values)

    def _cut(self, words: list[str]) -> list[list[str]]:
        """The parts of each word; no piece reaches from one part into the next."""
        text = "".join(words)
        pairs = _pairs(self.code[_points(text)])
        at = np.minimum(np.searchsorted(self.joined, pairs), len(self.joined) - 1)
        apart = np.concatenate(([True], self.joined[at] != pairs, [True]))
        ends = np.cumsum([len(word) for word in words])
        apart[ends] = True
        cuts = np.flatnonzero(apart)
        last = np.searchsorted(cuts, ends).tolist()
        cuts = cuts.tolist()
        parts = [text[start:end] for start, end in zip(cuts, cuts[1:])]
        return [parts[first:stop] for first, stop in zip([0, *last], last)]

    def _learn(self, new: list[str]) -> None:
        text = "\0".join(new) + "\0"
        sizes = np.array([len(word) for word in new])
        begins = np.cumsum(sizes + 1) - sizes - 1
        codes = self.code[_points(text)]
        codes[begins + sizes] = 0
        start, end, piece = self._edges(codes)
        # Every character is an edge of its own, known or not.
        alone = np.flatnonzero(np.isin(np.arange(len(codes)), begins + sizes, invert=True))
        single = np.full(len(codes), UNKNOWN)
        single[start[end - start == 1]] = piece[end - start == 1]
        longer = end - start > 1
        start = np.concatenate((alone, start[longer]))
        end = np.concatenate((alone + 1, end[longer]))
        piece = np.concatenate((single[alone], piece[longer]))

        home = np.repeat(begins, sizes + 1)
        reach = end - home[start]
        order = np.argsort(reach, kind="stable")
        start, end, piece, reach = start[order], end[order], piece[order], reach[order]
        last = np.full(len(codes) + 1, NOTHING)  # the piece that ends at each position
        came = np.zeros(len(codes) + 1, dtype=np.int64)
        steps = np.flatnonzero(np.diff(reach)) + 1
        for first, stop in zip([0, *steps], [*steps, len(reach)]):
            here = slice(first, stop)
            before = np.where(start[here] == home[start[here]], NOTHING, last[start[here]])
            good = stay_apart(self.model, before, piece[here])
            last[end[here][good]] = piece[here][good]
            came[end[here][good]] = start[here][good]
        self._collect(new, begins, sizes, last, came)

    def _collect(self, new, begins, sizes, last, came) -> None:
        """Walk back from the end of every part at once and keep the pieces met."""
        met = np.zeros(len(last), dtype=bool)
        at, begin = begins + sizes, begins
        while len(at):
            met[at] = True
            at = came[at]
            inside = at > begin
            at, begin = at[inside], begin[inside]
        places = np.flatnonzero(met)
        pieces = last[places]
        ids = pieces.astype("<u4").tobytes()
        stops = np.searchsorted(places, begins + sizes, side="right") * 4
        for part, first, stop in zip(new, [0, *stops.tolist()], stops.tolist()):
            self[part] = ids[first:stop]
        # Characters without a piece are written as their bytes.
        unknown = np.flatnonzero(pieces < 0)
        for k in np.unique(np.searchsorted(stops, unknown * 4, side="right")).tolist():
            first = stops[k - 1] // 4 if k else 0
            raw = []
            for place, piece in zip(places[first : stops[k] // 4], pieces[first : stops[k] // 4]):
                letter = new[k][place - 1 - begins[k]].encode("utf-8", "replace")
                raw += [piece] if piece >= 0 else [self.model.byte_ids[b] for b in letter]
            self[new[k]] = struct.pack(f"<{len(raw)}I", *raw)

    def _edges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every occurrence of every piece, from the sorted suffixes of the text."""
        padded = np.concatenate((codes, np.zeros(WIDEST, dtype=np.uint16)))
        keys = _pack(np.lib.stride_tricks.sliding_window_view(padded, WIDEST)[: len(codes)])
        suffixes = _sort_suffixes(keys[0])
        keys = [k[suffixes] for k in keys]
        low = _search(keys, self.first_keys, after_equal=False)
        high = _search(keys, self.last_keys, after_equal=True)
        count = high - low
        place = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
        start = suffixes[place]
        return start, start + np.repeat(self.lengths, count), np.repeat(self.piece_ids, count)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Cut each text, with a space before it, in front of each run of spaces."""
    plain = pc.replace_substring(pc.fill_null(texts, ""), SPACE, " ")
    spaced = pc.if_else(pc.equal(plain, ""), "", pc.binary_join_element_wise(" ", plain, ""))
    # The sign for a space is free now, so it can mark the cuts.
    marked = pc.replace_substring(pc.replace_substring(spaced, " ", SPACE + " "), " " + SPACE, " ")
    return pc.split_pattern(marked, SPACE)


def _lists(packed: list[bytes]) -> pa.ListArray:
    """Little-endian 32-bit values as lists."""
    ends = np.cumsum([0] + [len(ids) // 4 for ids in packed], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(packed), dtype="<i4"))


def _points(text: str) -> np.ndarray:
    """The code points of a text."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def _pairs(codes: np.ndarray) -> np.ndarray:
    """Each two neighbouring 16-bit codes as one number."""
    return codes[..., :-1].astype(np.uint32) << np.uint32(16) | codes[..., 1:]


def _pack(rows: np.ndarray) -> list[np.ndarray]:
    """Sixteen 16-bit codes as four 64-bit keys that sort like them."""
    keys = []
    for first in range(0, WIDEST, 4):
        key = rows[:, first].astype(np.uint64)
        for k in range(first + 1, first + 4):
            key = key << np.uint64(16) | rows[:, k]
        keys.append(key)
    return keys


def _sort_suffixes(key: np.ndarray) -> np.ndarray:
    """Order suffixes by their first sixteen codes, given keys of the first four.

    Ranks by four codes, joined with those four places on, sort by eight, and so again.
    """
    for known in (4, 8):
        order = np.argsort(key)
        ranks = np.zeros(len(key) + known, dtype=np.int64)
        ranks[order[1:]] = np.cumsum(np.diff(key[order]) != 0)
        key = ranks[:-known] << 32 | ranks[known:]
    return np.argsort(key)


def _search(keys: list[np.ndarray], wanted: list[np.ndarray], after_equal: bool) -> np.ndarray:
    """Binary search of all wanted keys at once among the sorted suffixes."""
    low = np.zeros(len(wanted[0]), dtype=np.int64)
    high = np.full(len(low), len(keys[0]))
    while (low < high).any():
        middle = (low + high) // 2
        at = np.minimum(middle, len(keys[0]) - 1)
        below = np.full(len(low), after_equal)
        for key, want in zip(reversed(keys), reversed(wanted)):
            below = np.where(key[at] == want, below, key[at] < want)
        active = low < high
        low = np.where(active & below, middle + 1, low)
        high = np.where(active & ~below, middle, high)
    return low


def decode(pieces: list[bytes], ids: list[int]) -> str:
    """The text of a sequence of ids; the space put before the text is taken off."""
    raw = b"".join(map(pieces.__getitem__, ids))
    return raw.decode("utf-8", "replace").removeprefix(" ")


def piece_bytes(model: PieceModel) -> list[bytes]:
    """What each id stands for in a decoded text."""
    pieces = [p.replace(SPACE, " ").encode("utf-8") for p in model.pieces]
    for byte, number in enumerate(model.byte_ids):
        pieces[number] = bytes([byte])
    return pieces


def encode_documents(
    documents: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every whole text: ``(doc_id, ids)``, one row per input row; null is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                ids = encoder.encode(part["text"])
                yield pa.RecordBatch.from_arrays([part["doc_id"], ids], ["doc_id", "ids"])

    texts = documents.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text")
    )
    return texts.mapInArrow(run, "doc_id bigint, ids array<int>")


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Turn ``(doc_id, ids)`` back into texts.

    Returns ``doc_id``, ``text``, ``n_tokens`` and ``ids_crc32``, the checksum of the ids
    as little-endian unsigned 32-bit values. Null ids give an empty text.
    """
    pieces = piece_bytes(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, sums = [], [], []
            for row in batch["ids"]:
                ids = row.values.to_numpy() if row.is_valid else np.zeros(0, dtype=np.int32)
                texts.append(decode(pieces, ids.tolist()))
                counts.append(len(ids))
                sums.append(zlib.crc32(ids.astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(texts, pa.string()),
                    pa.array(counts, pa.int64()),
                    pa.array(sums, pa.int64()),
                ],
                ["doc_id", "text", "n_tokens", "ids_crc32"],
            )

    return encoded.mapInArrow(run, "doc_id bigint, text string, n_tokens bigint, ids_crc32 bigint")
