"""I-Match fingerprints: which informative terms a text holds, hashed.

A term is informative when its inverse document frequency ``ln(documents / document
frequency)`` lies in a band: very common and very rare terms say little about a text.
The distinct informative terms, sorted, are hashed once for each of several randomised
subsets of the lexicon, and so are all distinct terms: a text of a large group of copies
has few informative ones, since its own terms are common. Which terms count never depends
on the other terms of a text, so an edit changes no hash but those of the terms it
touches. A changed term leaves every subset without it untouched, so the
share of equal hashes measures how alike two texts are. Subsets of several densities let
both short and long texts keep some hashes after an edit.

Document frequencies are counted for ``2**20`` hash slots rather than for every term, so
the lexicon is one bit per slot, 128 KB at any corpus size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.order import next_lower

SLOTS = 1 << 20
MIN_IDF, MAX_IDF = 1.5, 9.0
# Lexicon subsets: out of so many random parts of the lexicon, the first few are used.
SUBSETS = ((1, 1), (16, 7), (128, 20), (1024, 20))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Use ``value`` several times in ``body`` but compute it once a row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def terms(text: Column) -> Column:
    """Distinct hashed terms of a text: lower-case runs of letters and digits."""
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w)))


def informative_slots(
    texts: DataFrame, text_col: str, min_idf: float = MIN_IDF, max_idf: float = MAX_IDF
) -> Column:
    """The lexicon as a literal array of 64-bit words, one bit per slot inside the band."""
    slots = texts.select(
        F.explode(
            F.array_distinct(F.transform(terms(F.col(text_col)), lambda t: F.pmod(t, F.lit(SLOTS))))
        ).alias("slot")
    )
    total = texts.count()
    counts = slots.groupBy("slot").agg(F.count(F.lit(1)).alias("documents"))
    idf = F.log(F.lit(float(total)) / F.col("documents"))
    words = (
        counts.where((idf >= min_idf) & (idf <= max_idf))
        .groupBy(F.expr("slot div 64").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits"))
        .collect()
    )
    lexicon = np.zeros(SLOTS // 64, dtype=np.int64)
    for row in words:
        lexicon[row["word"]] = row["bits"]
    return F.lit(lexicon)


def fingerprint(text: Column, lexicon: Column) -> Column:
    """Hashes of the informative terms, then of all terms, one per lexicon subset.

    A hash is null where the text has no such term in the subset.
    """

    def in_band(term: Column) -> Column:
        slot = F.pmod(term, F.lit(SLOTS))
        word = F.element_at(lexicon, (F.shiftright(slot, 6) + 1).cast("int"))
        return F.getbit(word, slot.bitwiseAND(63).cast("int")) == 1

    def hashes(chosen: Column) -> Column:
        return F.flatten(F.array(*[_subset_hashes(chosen, parts, used) for parts, used in SUBSETS]))

    return let(
        F.sort_array(terms(text)),
        lambda every: F.concat(let(F.filter(every, in_band), hashes), hashes(every)),
    )


def _subset_hashes(chosen: Column, parts: int, used: int) -> Column:
    """Hashes of the terms in each of the first ``used`` of ``parts`` lexicon parts."""

    def part_of(term: Column) -> Column:
        return F.pmod(F.shiftright(term, 20), F.lit(parts))

    if parts == 1:
        return F.array(_hash_or_null(chosen))
    return let(
        F.filter(chosen, lambda t: part_of(t) < used),
        lambda members: F.transform(
            F.sequence(F.lit(0), F.lit(used - 1)),
            lambda part: let(F.filter(members, lambda t: part_of(t) == part), _hash_or_null),
        ),
    )


def _hash_or_null(members: Column) -> Column:
    """A 16-bit hash, less ``2**15`` to fit a smallint."""
    low = F.hash(members).bitwiseAND(0xFFFF) - (1 << 15)
    return F.when(F.size(members) > 0, low.cast("smallint"))


def as_text(hashes: Column) -> Column:
    """A fingerprint as text: four hexadecimal digits a subset, ``----`` for none."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h.cast("int") + (1 << 15)), 4, "0")), "", "----")


def likeness(left: Column, right: Column) -> Column:
    """Share of equal hashes among the subsets that either text has terms of (0 to 1).

    Two texts without any term are alike (1).
    """
    same = F.size(F.filter(F.zip_with(left, right, lambda a, b: a == b), lambda x: x))
    either = F.size(
        F.filter(F.zip_with(left, right, lambda a, b: a.isNotNull() | b.isNotNull()), lambda x: x)
    )
    return F.when(either == 0, F.lit(1.0)).otherwise(same / either)


def fingerprint_documents(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Fingerprint every text, and test the fingerprint on an edited copy of it.

    The edited copy replaces the last third of a text (``floor(n_chars / 3)`` code
    points) by as many from the start of the next document in descending id order; the
    smallest id is followed by the largest. The result has one row per id: ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next`` (likeness to the edited copy and to the next
    document).

    A null text counts as empty. Rows without an id are left out, and of rows that
    repeat an id the one with the shortest text stands for the document.
    """
    texts = documents.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    lexicon = informative_slots(texts, "text")
    following = next_lower(texts.select("doc_id"), "doc_id")

    once = Window.partitionBy("doc_id").orderBy("size", "text_key")
    prints = (
        texts.where("doc_id is not null")
        .withColumn("size", F.length("text"))
        .withColumn("text_key", F.xxhash64("text"))
        .withColumn("hashes", fingerprint(F.col("text"), lexicon))
        .withColumn("copy", F.row_number().over(once))
        .where("copy = 1")
    )
    cut = F.floor(F.col("size") / 3).cast("int")
    wanted = following.join(prints.select("doc_id", cut.alias("cut")), F.col("id") == F.col("doc_id"))
    prints = prints.select("doc_id", "text", "hashes")
    starts = (
        wanted.select(F.col("id").alias("before_id"), F.col("next_id").alias("doc_id"), "cut")
        .join(prints, "doc_id")
        .select(
            F.col("before_id").alias("doc_id"),
            F.expr("left(text, cut)").alias("start_of_next"),
            F.col("hashes").alias("next_hashes"),
        )
    )
    edited = (
        prints.join(starts, "doc_id")
        .withColumn("edited", F.expr("left(text, length(text) - cast(floor(length(text) / 3) as int))"))
        .withColumn("edited", F.concat("edited", "start_of_next"))
        .withColumn("edited_hashes", fingerprint(F.col("edited"), lexicon))
    )
    return edited.select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("hashes")).alias("fingerprint"),
        as_text(F.col("edited_hashes")).alias("edited_fingerprint"),
        likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
        likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"),
    )
