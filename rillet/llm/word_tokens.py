"""Exact token ids of whole texts, encoding each distinct word only once.

For a tokenizer that drops white space, a text's ids are those of its space-separated
words in turn. Words recur, so a worker keeps the ids of those it has seen. New words
made of Latin letters and punctuation are merged directly, all others are encoded by the
tokenizer itself. Tokenizers without these properties are recognised and given whole
words or whole texts.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator

import tiktoken
from tokenizers import Tokenizer

KEPT_WORDS = 400_000
PROBE = "Ab cd\nef  g,h \n"
# Letters, then punctuation other than the apostrophe (which can join "'s" and the like).
SIMPLE_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ɏ]*)([!-&(-/:-@\[-`{-~]*)")
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def read_tokenizer(path: str) -> str:
    """The definition of a ``.json`` tokenizer, to be sent to the workers as text."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer without truncation or padding, one thread a task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def splits_at_spaces(tokenizer: Tokenizer) -> bool:
    """Whether words between spaces and newlines are encoded independently."""
    parts = [i for word in words(PROBE) for i in tokenizer.encode(word, add_special_tokens=False).ids]
    return parts == tokenizer.encode(PROBE, add_special_tokens=False).ids


def words(text: str) -> list[str]:
    """A text cut at spaces and newlines only; other white space is the tokenizer's."""
    return text.replace("\n", " ").split(" ")


def visible_bytes() -> dict[str, int]:
    """Byte-level tokenizers write printable Latin-1 bytes as themselves, others from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def simple_parts(word: str) -> tuple[str, str] | None:
    """Lower-case letters and punctuation of a simple word; None for any other."""
    match = SIMPLE_WORD.fullmatch(word)
    if match is None:
        return None
    letters = match[1].lower()
    return (letters, match[2]) if len(letters) == len(match[1]) else None


def merger(definition: str) -> Callable[[str], list[int]] | None:
    """A function from one pre-token to its ids, or None where merging is not that plain.

    It applies to lower-casing byte-level BPE with a word-end mark, cut by
    ``WORD_PATTERN``, whose ids follow the order of its merges. The mark is written as
    the byte 255, which UTF-8 never holds.
    """
    parts = json.loads(definition)
    model, end = parts["model"], parts["model"].get("end_of_word_suffix")
    cuts = json.dumps(parts["pre_tokenizer"])
    merged = [model["vocab"].get("".join(m)) for m in model.get("merges", []) if len(m) == 2]
    if not end or json.dumps(WORD_PATTERN) not in cuts or None in merged or merged != sorted(merged):
        return None
    shown = visible_bytes()
    ranks = {}
    for token, number in model["vocab"].items():
        body = bytes(shown[c] for c in token.removesuffix(end))
        ranks[body + b"\xff" if token.endswith(end) else body] = number
    encoding = tiktoken.Encoding("words", pat_str=r".+", mergeable_ranks=ranks, special_tokens={})
    piece = encoding._core_bpe.encode_single_piece
    return lambda text: piece(text.encode("utf-8") + b"\xff")


def pack_ids(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit values."""
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds(dict):
    """Token ids of words as little-endian 32-bit values, encoded when first asked for."""

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = load_tokenizer(definition)
        self.by_word = splits_at_spaces(self.tokenizer)
        self.merge = merger(definition)

    def __missing__(self, word: str) -> bytes:
        parts = simple_parts(word) if self.merge else None
        if parts is None:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            packed = pack_ids(ids)
        elif parts[0] and (parts[1] or parts[0] != word):
            packed = self[parts[0]] + (self[parts[1]] if parts[1] else b"")
        else:
            packed = pack_ids(self.merge(word)) if word else b""
        self[word] = packed
        return packed

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, without special tokens at its ends; null is empty."""
        for text in texts:
            if len(self) > KEPT_WORDS:
                self.clear()
            if self.by_word:
                yield b"".join(map(self.__getitem__, words(text or "")))
            else:
                ids = self.tokenizer.encode(text or "", add_special_tokens=False).ids
                yield pack_ids(ids)
