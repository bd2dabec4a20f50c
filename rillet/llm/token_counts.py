"""Token counts of texts, merging only the words that are not a token themselves.

Offline, every string of the vocabulary is encoded once. Those that come back as one
token are whole tokens: a word equal to one counts 1 without any merging. Other words
are normalised and cut into pre-tokens by the tokenizer's own rules; pre-tokens that are
whole tokens count 1, and only the rest is merged. Counts equal the tokenizer's.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.word_tokens import (
    KEPT_WORDS,
    load_tokenizer,
    merger,
    simple_parts,
    splits_at_spaces,
    visible_bytes,
    words,
)

TEXTS_AT_ONCE = 256


def whole_tokens(definition: str) -> tuple[list[str], list[str]]:
    """Vocabulary strings that encode alone as one token, as plain text and as stored.

    The stored form is that of a pre-token: its bytes written as visible characters.
    """
    tokenizer = load_tokenizer(definition)
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    shown = visible_bytes()
    plain, stored = [], []
    for token in tokenizer.get_vocab(with_added_tokens=False):
        piece = token.removesuffix(suffix)
        if token.endswith(suffix) and all(c in shown for c in piece):
            try:
                plain.append(bytes(shown[c] for c in piece).decode("utf-8"))
            except UnicodeDecodeError:
                continue
            stored.append(piece)
    encoded = tokenizer.encode_batch(plain, add_special_tokens=False)
    proven = [k for k, e in enumerate(encoded) if len(e.ids) == 1]
    return [plain[k] for k in proven], [stored[k] for k in proven]


class WordCounts(dict):
    """Number of tokens of each word; starts with the whole tokens."""

    def __init__(self, definition: str, plain: list[str], stored: list[str]):
        super().__init__(dict.fromkeys(plain, 1))
        self.plain = plain
        self.stored = frozenset(stored)
        self.tokenizer = load_tokenizer(definition)
        self.by_word = splits_at_spaces(self.tokenizer)
        self.merge = merger(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, word: str) -> int:
        simple = simple_parts(word) if self.merge else None
        if simple is not None:
            letters, marks = simple
            if letters and (marks or letters != word):
                count = self[letters] + (self[marks] if marks else 0)
            else:
                count = len(self.merge(word)) if word else 0
        elif any(s in word for s in self.special):
            count = self._encoded(word)
        else:
            normal = self.tokenizer.normalizer.normalize_str(word)
            parts = [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]
            count = sum(
                1 if part in self.stored else len(self.tokenizer.model.tokenize(part))
                for part in parts
            )
        self[word] = count
        return count

    def _encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def count(self, text: str | None) -> int:
        if not self.by_word:
            return self._encoded(text or "")
        if len(self) > KEPT_WORDS + len(self.plain):
            self.clear()
            self.update(dict.fromkeys(self.plain, 1))
        return sum(map(self.__getitem__, words(text or "")))


def count_tokens(
    documents: DataFrame,
    definition: str,
    limit: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Count the tokens of every whole text.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens). A null text counts as empty. Strings of
    special tokens inside a text count as the tokenizer treats them by default.
    """
    plain, stored = whole_tokens(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = WordCounts(definition, plain, stored)
        for batch in batches:
            tokens: list[int] = []
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                texts = batch["text"].slice(first, TEXTS_AT_ONCE).to_pylist()
                tokens.extend(counts.count(text) for text in texts)
            n_bytes = pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], n_bytes, pa.array(tokens, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    texts = documents.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text")
    )
    counted = texts.mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
