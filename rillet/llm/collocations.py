"""Phrases that occur far more often than their parts would by chance.

Counting comes in three readings of the texts: single words, pairs of frequent words, and
longer phrases whose pairs are all frequent. A phrase is never more frequent than a part of
it, so nothing frequent is missed. What is frequent is passed on as a bit table of fixed size;
where two phrases share a bit, one is counted in vain and then left out by its true count.

The counts are then kept as two ordered streams: in prefix order, where a phrase follows its
own beginnings, and in suffix order, where it follows its own endings. One walk along a
stream, which remembers no more than the phrase's length, gives the counts of its left parts
(or right parts) and that of its most frequent extension by one word. Joining the streams in
step gives all that a phrase's score needs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.session import stage

LONGEST = 5
# The bit table holds 2**25 bits, 4 MB, whatever the number of phrases.
TABLE_BITS = 25
# Where a text's pieces end; no word holds a capital letter after lower-casing.
BREAK = b"A"
PIECE_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else 10 if chr(b) in ".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b
    for b in range(256)
)
WORDS_AT_ONCE = 1_500_000
# A word that begins very many phrases is dealt over this many tasks.
SHARES = 16
COUNTS = "lang string, phrase string, a bigint"


def piece_words(text: str | None) -> list[bytes]:
    """The words of a text in turn, with ``BREAK`` where a piece ends."""
    pieces = (text or "").encode("utf-8").translate(PIECE_BYTES)
    return pieces.replace(b"\n", b" A ").split(b" ")


def _slot(lang: str, phrase: bytes) -> int:
    """The phrase's bit, as :func:`_bit_table` computes it in Spark."""
    return xxhash.xxh64_intdigest(lang.encode("utf-8") + b" " + phrase, 42) & ((1 << TABLE_BITS) - 1)


def _bit_table(frequent: DataFrame) -> np.ndarray:
    """Bits of the phrases of a table, as 64-bit words; its size does not grow with them."""
    slot = F.xxhash64(F.concat_ws(" ", "lang", "phrase")).bitwiseAND(F.lit((1 << TABLE_BITS) - 1))
    rows = (
        frequent.select(slot.alias("slot"))
        .groupBy(F.shiftright("slot", 6).alias("place"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot & 63)))").alias("bits"))
        .toPandas()
    )
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    table[rows["place"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return table


def _holds(table: np.ndarray, slot: int) -> bool:
    return bool((int(table[slot >> 6]) >> (slot & 63)) & 1)


class WordNumbers(dict):
    """A number for every word that may be frequent, from 1 on; 0 for all others."""

    def __init__(self, lang: str, table: np.ndarray):
        super().__init__({BREAK: 0})
        self.lang, self.table, self.names = lang, table, [b""]

    def __missing__(self, word: bytes) -> int:
        number = 0
        if _holds(self.table, _slot(self.lang, word)):
            number = len(self.names)
            self.names.append(word)
        self[word] = number
        return number


def _count_words(lang: str, words: list[bytes]) -> Iterator[tuple[bytes, int]]:
    counts = Counter(words)
    counts.pop(BREAK, None)
    return iter(counts.items())


def _phrases(words: list[bytes], numbers: WordNumbers, pairs: np.ndarray | None
             ) -> Iterator[tuple[bytes, int]]:
    """Counts of word pairs; of phrases of 3 to ``LONGEST`` words where frequent ``pairs`` are given.

    Each phrase is numbered by its beginning's number and its last word.
    """
    row = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    begins = np.nonzero((row[:-1] > 0) & (row[1:] > 0))[0]
    head, names = row[begins], numbers.names
    for length in range(2, (LONGEST if pairs is not None else 2) + 1):
        codes, number, counts = np.unique(
            (head << 32) | row[begins + length - 1], return_inverse=True, return_counts=True
        )
        word = numbers.names
        names = [
            names[code >> 32] + b" " + word[code & 0xFFFFFFFF] for code in codes.tolist()
        ]
        if length == 2 and pairs is not None:
            known = np.fromiter(
                (_holds(pairs, _slot(numbers.lang, name)) for name in names), bool, len(names)
            )
            frequent = np.zeros(len(row) + LONGEST, bool)
            frequent[begins] = known[number]
        else:
            yield from zip(names, counts.tolist())
        if pairs is None:
            return
        # A phrase grows by a word if its last two words are a frequent pair.
        grows = frequent[begins] & frequent[begins + length - 1]
        begins, head = begins[grows], number[grows]


def _count(texts: DataFrame, words: np.ndarray | None = None, pairs: np.ndarray | None = None
           ) -> DataFrame:
    """Occurrences per language of words, of pairs (given ``words``) or of longer phrases."""

    def emit(lang: str, held: list[bytes]) -> pa.RecordBatch:
        if words is None:
            counted = list(_count_words(lang, held))
        else:
            counted = list(_phrases(held, WordNumbers(lang, words), pairs))
        phrases = pa.array([p for p, _ in counted], pa.binary()).cast(pa.string())
        counts = pa.array([n for _, n in counted], pa.int64())
        langs = pa.array([lang] * len(counted), pa.string())
        return pa.RecordBatch.from_arrays([langs, phrases, counts], ["lang", "phrase", "a"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                kept = held.setdefault(lang, [])
                kept.extend(filter(None, piece_words(text.as_py())))
                kept.append(BREAK)
                if len(kept) > WORDS_AT_ONCE:
                    yield emit(lang, held.pop(lang))
        for lang, kept in held.items():
            yield emit(lang, kept)

    return texts.mapInArrow(count, COUNTS).groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def walk(rows: Iterable[tuple], backwards: bool = False) -> Iterator[tuple]:
    """Walk ordered ``(lang, words, count)`` rows; add the counts of parts and of extensions.

    ``words`` begin with the end that the order follows. Every beginning of a phrase comes
    before it. Yields ``(lang, words, count, counts of its proper beginnings, largest count of
    a phrase with one word more)``, a phrase after all that extend it.
    """
    path: list[list] = []

    def leave(depth: int) -> Iterator[tuple]:
        while len(path) > depth:
            lang, words, count, extended = path.pop()
            if path:
                path[-1][3] = max(path[-1][3], count)
            yield lang, words, count, [step[2] for step in path], extended

    for lang, words, count in rows:
        shared = 0
        while (
            shared < len(path) and path[shared][0] == lang
            and shared < len(words) and path[shared][1][-1] == words[shared]
        ):
            shared += 1
        yield from leave(shared)
        path.append([lang, words, count, 0])
    yield from leave(0)


def _stream(counts: DataFrame, backwards: bool) -> DataFrame:
    """Phrases of two words and more with the counts of one side's parts and extensions."""
    words = F.split("phrase", " ")
    ordered = counts.select("lang", (F.reverse(words) if backwards else words).alias("words"), "a")
    share = F.pmod(F.xxhash64(F.get("words", F.lit(1))), F.lit(SHARES))
    every = F.sequence(F.lit(0), F.lit(SHARES - 1)).cast("array<bigint>")
    # The single word stands at the head of each share of its phrases.
    dealt = ordered.withColumn(
        "share", F.explode(F.when(F.size("words") == 1, every).otherwise(F.array(share)))
    )
    dealt = dealt.withColumn("first", F.get("words", F.lit(0)))
    sorted_rows = dealt.repartition("lang", "first", "share").sortWithinPartitions(
        "lang", "share", "words"
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(batch[c].to_pylist() for c in ("lang", "words", "a")))
        )
        out: list[tuple] = []
        for lang, found, a, parts, extended in walk(rows):
            if len(found) == 1:
                continue
            phrase = " ".join(reversed(found) if backwards else found)
            out.append((lang, phrase, a, parts[::-1] if backwards else parts, extended))
            if len(out) == 10_000:
                yield batch_of(out)
                out = []
        yield batch_of(out)

    def batch_of(out: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string(), pa.string(), pa.int64(), pa.list_(pa.int64()), pa.int64()]
        columns = [pa.array([row[k] for row in out], kind) for k, kind in enumerate(kinds)]
        return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "a", "parts", "extended"])

    return sorted_rows.select("lang", "words", "a").mapInArrow(
        scan, f"{COUNTS}, parts array<bigint>, extended bigint"
    )


def _best_cut() -> F.Column:
    """The lowest score over all cuts of a phrase, the first of them on a tie.

    A score is floor(1000 * a * n / (l * r)); decimals keep the products exact.
    """
    return F.expr(
        """array_min(transform(lefts, (l, k) -> named_struct(
            'score', cast(1000 * cast(a as decimal(17, 0)) * n as decimal(38, 0))
                     div (cast(l as decimal(19, 0)) * cast(rights[k] as decimal(19, 0))),
            'cut', k + 1, 'l', l, 'r', rights[k])))"""
    )


def mine_phrases(
    documents: DataFrame,
    least: int = 100,
    top: int = 2000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Each language's ``top`` phrases of two to five words that occur ``least`` times or more.

    Texts are cut into pieces at ``. , ; : ! ?`` and line ends, and pieces into words at spaces
    and tabs; A-Z are lower-cased. A phrase is scored at its weakest cut into a left and a right
    part. One that a longer phrase holds at every occurrence is left out. Returns ``lang, rank,
    phrase, a, l, r, n, score``: the counts of phrase, parts and all words of the language.

    A null language is ``und``; null and empty texts hold no words. All texts count in full,
    repeated ones each time, and a language without frequent phrases gives no row.
    """
    texts = documents.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
        F.col(text_col).cast("string").alias("text"),
    )
    words = stage(_count(texts), "word-counts")
    sizes = words.groupBy("lang").agg(F.sum("a").alias("n"))
    singles = words.where(F.col("a") >= least)
    frequent_words = _bit_table(singles)
    pairs = stage(_count(texts, frequent_words).where(F.col("a") >= least), "pair-counts")
    longer = _count(texts, frequent_words, _bit_table(pairs)).where(F.col("a") >= least)
    counts = stage(singles.unionByName(pairs).unionByName(longer), "phrase-counts")

    left = _stream(counts, backwards=False).withColumnRenamed("parts", "lefts")
    right = _stream(counts, backwards=True).select(
        "lang", "phrase", F.col("parts").alias("rights"), F.col("extended").alias("extended_left")
    )
    whole = left.hint("merge").join(right, ["lang", "phrase"]).where(
        (F.col("extended") < F.col("a")) & (F.col("extended_left") < F.col("a"))
    )
    scored = whole.join(F.broadcast(sizes), "lang").withColumn("best", _best_cut())
    found = scored.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language's phrases are first limited in 64 shares, so that no task ranks all of them.
    shares = found.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    in_share = F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))
    strongest = shares.withColumn("place", in_share).where(F.col("place") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")
    return strongest.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )
