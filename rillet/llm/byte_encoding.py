"""Exact byte-level BPE in linear time, and decoding through one table of bytes.

A string is encoded from left to right. Aho-Corasick matching finds the longest token that
begins at every place. The longest one is taken if it is compatible with the token before it,
which means that merging their joined text gives these two tokens again; otherwise shorter
tokens that begin there are tried, and where none fits the last token is given up for a
shorter one. A place that was given up is never entered again, so the work stays linear.
The result equals merging pair by pair in the order of the merge list.

Two tokens are compatible unless some merge across their border comes before the merges that
made them. That is read off the merge list once for each pair that occurs, and kept.

Text is first cut at special tokens and into words, as the tokenizer does; a word that was
seen before is not encoded again. Long words are not kept, so memory stays bounded.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.word_tokens import load_tokenizer, visible_bytes

# How byte-level tokenizers cut text into words.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Characters that every Unicode version sorts into letters, digits and spaces alike. The
# separators U+001C to U+001F are not among them.
SETTLED = regex.compile(r"[\x00-\x1b\x20-\x7e\xa0-ȳ‐-„…]*")
KEPT_WORDS = 300_000
KEPT_LENGTH = 64
KEPT_PAIRS = 2_000_000
CHARACTERS_AT_ONCE = 4_000_000


class ByteTokens:
    """The vocabulary and merges of a byte-level BPE tokenizer, ready to encode and decode."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model, cuts = parts["model"], parts["pre_tokenizer"] or {}
        plain = all(not (t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"])
                    for t in parts["added_tokens"])
        if (
            parts["normalizer"] or cuts.get("type") != "ByteLevel" or cuts["add_prefix_space"]
            or not cuts["use_regex"] or model["type"] != "BPE" or not plain
        ):
            raise ValueError("not a plain byte-level BPE tokenizer")
        self.tokenizer = load_tokenizer(definition)
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.at_special = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")"
        ) if self.special else None
        shown, ids = visible_bytes(), model["vocab"]
        # Tokens as text of one character per byte.
        self.content = {
            number: "".join(chr(shown[c]) for c in token)
            for token, number in ids.items() if token not in self.special
        }
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merged, self.halves = {}, {}
        for rank, (left, right) in enumerate(pairs):
            self.merged[ids[left], ids[right]] = rank
            self.halves.setdefault(ids[left + right], (rank, ids[left], ids[right]))
        self._match()

    def _match(self) -> None:
        """Build the automaton, and for each token the next shorter one that begins it."""
        by_text = {text: number for number, text in self.content.items()}
        # A token whose own text merges into other tokens never occurs.
        stored = {number: token for token, number in self.tokenizer.get_vocab().items()}
        used = {
            number: text for number, text in self.content.items()
            if len(text) == 1 or len(self.tokenizer.model.tokenize(stored[number])) == 1
        }
        self.automaton = ahocorasick.Automaton()
        self.shorter = {}
        for number, text in used.items():
            self.automaton.add_word(text, (len(text), number))
            heads = (by_text.get(text[:n]) for n in range(len(text) - 1, 0, -1))
            self.shorter[number] = next((h for h in heads if h in used), None)
        self.automaton.make_automaton()
        self.length = {number: len(text) for number, text in used.items()}
        self.compatible: dict[tuple[int, int], bool] = {}

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging the joined text of two tokens gives the two tokens again.

        Their last merges are undone, latest first. A merge across the border that comes
        before an undone one would have been made in its place.
        """
        known = self.compatible.get((left, right))
        if known is not None:
            return known
        a, b, limit, fits = left, right, float("inf"), True
        while True:
            across = self.merged.get((a, b), limit)
            if across < limit:
                fits = False
                break
            made_a, made_b = self.halves.get(a), self.halves.get(b)
            if made_a is None and made_b is None:
                break
            if made_b is None or (made_a is not None and made_a[0] > made_b[0]):
                limit, a = made_a[0], made_a[2]
            else:
                # Equal merges happen from left to right, so the border would come first.
                limit, b = made_b[0] + 1, made_b[1]
        if len(self.compatible) >= KEPT_PAIRS:
            self.compatible.clear()
        self.compatible[left, right] = fits
        return fits

    def encode_word(self, text: str) -> list[int]:
        """The tokens of a word given as one character per byte."""
        longest = [0] * len(text)
        for end, (length, number) in self.automaton.iter(text):
            # Ends ascend, so the last token noted for a place is its longest.
            longest[end - length + 1] = number
        if longest and self.length[longest[0]] == len(text):
            return [longest[0]]
        tokens: list[int] = []
        closed = bytearray(len(text) + 1)
        place, token = 0, longest[0] if longest else None
        while place < len(text):
            while token is not None:
                end = place + self.length[token]
                if not closed[end] and (not tokens or self._fits(tokens[-1], token)):
                    break
                token = self.shorter[token]
            if token is None:
                closed[place] = 1
                last = tokens.pop()
                place -= self.length[last]
                token = self.shorter[last]
            else:
                tokens.append(token)
                place = end
                token = longest[place] if place < len(text) else None
        return tokens

    def words(self, text: str) -> list[str]:
        """The words of a text without special tokens."""
        if SETTLED.fullmatch(text):
            return WORDS.findall(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def byte_table(self) -> tuple[np.ndarray, np.ndarray]:
        """All tokens' bytes in a row by id, and the place where each token's begin."""
        texts = {n: t.encode("latin-1") for n, t in self.content.items()}
        texts |= {n: t.encode("utf-8") for t, n in self.special.items()}
        row = [texts.get(n, b"") for n in range(max(texts) + 1)]
        starts = np.concatenate([[0], np.cumsum([len(t) for t in row])])
        return np.frombuffer(b"".join(row), np.uint8), starts.astype(np.int64)


class WordTokens(dict):
    """Ids of words as little-endian 32-bit values, encoded when first asked for."""

    def __init__(self, tokens: ByteTokens):
        super().__init__()
        self.tokens = tokens

    def __missing__(self, word: str) -> bytes:
        ids = self.tokens.encode_word(word.encode("utf-8").decode("latin-1"))
        packed = np.array(ids, "<u4").tobytes()
        if len(word) <= KEPT_LENGTH:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of a whole text; special tokens in it become their ids."""
        cut = self.tokens.at_special
        parts = cut.split(text) if cut else [text]
        out = []
        for k, part in enumerate(parts):
            if k % 2:
                out.append(np.array([self.tokens.special[part]], "<u4").tobytes())
            else:
                out.extend(map(self.__getitem__, self.tokens.words(part)))
        return b"".join(out)


def decode_ids(ids: np.ndarray, table: np.ndarray, starts: np.ndarray) -> bytes:
    """The bytes of the tokens in turn, gathered from the table at their offsets."""
    first, sizes = starts[ids], starts[ids.astype(np.int64) + 1] - starts[ids]
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return table[np.arange(total) + np.repeat(first - ends + sizes, sizes)].tobytes()


def _some_rows(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold about ``CHARACTERS_AT_ONCE`` bytes, one row at least."""
    first, held = 0, 0
    for row, value in enumerate(batch[column]):
        size = len(value.as_buffer() or b"") if value.is_valid else 0
        if held and held + size > CHARACTERS_AT_ONCE:
            yield batch.slice(first, row - first)
            first, held = row, 0
        held += size
    if first < batch.num_rows:
        yield batch.slice(first)


def encode_documents(
    documents: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token ids of every whole text, as ``doc_id, ids array<int>``, one row per input row.

    The ids equal those of the tokenizer without begin or end tokens. Null and empty texts
    have none. Repeated ids and further columns do not matter, and a very long text is
    encoded like any other, in linear time.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens(ByteTokens(definition))
        for batch in batches:
            for rows in _some_rows(batch, "text"):
                packed = [words.encode(text or "") for text in rows["text"].to_pylist()]
                ends = np.cumsum([0] + [len(p) // 4 for p in packed])
                ids = pa.array(np.frombuffer(b"".join(packed), "<i4"))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)
                yield pa.RecordBatch.from_arrays([rows["doc_id"], lists], ["doc_id", "ids"])

    texts = documents.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text")
    )
    return texts.mapInArrow(encode, "doc_id bigint, ids array<int>")


def decode_documents(encoded: DataFrame, definition: str) -> DataFrame:
    """The text of every row of ids, as ``doc_id, ids, text``; special tokens are written out.

    Bytes that are no valid UTF-8 become the replacement character; null ids give ''.
    """
    table, starts = ByteTokens(definition).byte_table()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for ids in batch["ids"]:
                known = ids.values.to_numpy() if ids.is_valid else np.empty(0, np.int32)
                texts.append(decode_ids(known, table, starts).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["ids"], pa.array(texts, pa.string())],
                ["doc_id", "ids", "text"],
            )

    return encoded.select("doc_id", "ids").mapInArrow(
        decode, "doc_id bigint, ids array<int>, text string"
    )
