"""Ranked lexical search of every document for each item, scoring equal documents once.

A score depends only on how often the items' terms occur in a document and on the
document's relative length. So documents are first reduced to the terms that some item
holds. Documents that agree in these counts and in their length term form a class; a class is
scored once, whether it has one member or a third of all rows, and its members then take
their places by ascending id. Of each class the first ``top`` members are enough.

Items are searched in blocks, so what is sent to the workers does not grow with their number.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.session import stage

# Bytes of terms stay, with A-Z in lower case; all others separate terms.
TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)
BLOCK_TERMS = 200_000
CLASSES_AT_ONCE = 4096


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in turn: runs of digits, letters and all characters past ASCII."""
    return (text or "").encode("utf-8").translate(TERM_BYTES).split()


def _item_blocks(items: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple]]:
    """Items with their distinct terms, in blocks of about ``BLOCK_TERMS`` terms.

    Rows of one item follow one another, so their terms are joined here.
    """
    rows = items.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).orderBy("item")
    block: list[tuple] = []
    held = 0
    for row in rows.toLocalIterator():
        found = set(terms(row.text))
        if block and block[-1][0] == row.item:
            block[-1][1].update(found)
            continue
        if held > BLOCK_TERMS:
            yield block
            block, held = [], 0
        block.append((row.item, found))
        held += len(found)
    if block:
        yield block


def _count_terms(documents: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str):
    """Per document its number of terms, and which known terms it holds how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, held, often, ends = [], [], [], [0]
            for text in batch["text"]:
                found = terms(text.as_py())
                counts = Counter(found)
                known = sorted((vocabulary[t], counts[t]) for t in counts.keys() & vocabulary.keys())
                lengths.append(len(found))
                held.extend(k for k, _ in known)
                often.extend(c for _, c in known)
                ends.append(len(held))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"], pa.array(lengths, pa.int64()),
                    pa.ListArray.from_arrays(ends, pa.array(held, pa.int32())),
                    pa.ListArray.from_arrays(ends, pa.array(often, pa.int64())),
                ],
                ["doc_id", "n", "terms", "tfs"],
            )

    texts = documents.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text")
    )
    return texts.mapInArrow(count, "doc_id bigint, n bigint, terms array<int>, tfs array<bigint>")


def _classes(counted: DataFrame, n_docs: int, n_terms: int, top: int) -> DataFrame:
    """Distinct (terms, tfs, m) with their first ``top`` documents by ascending id.

    Equal rows meet by a hash and are then compared in full. Spark drops members beyond the
    first ``top`` before the shuffle as well as after it.
    """
    relative = F.expr(f"10 + (90 * n * {n_docs}L) div {n_terms}L")
    alike = ["hash", "m", "terms", "tfs"]
    hashed = counted.where(F.size("terms") > 0).select(
        "doc_id", "terms", "tfs", relative.alias("m")
    ).withColumn("hash", F.xxhash64("m", "terms", "tfs"))
    place = F.row_number().over(Window.partitionBy(*alike).orderBy("doc_id"))
    first = hashed.withColumn("place", place).where(F.col("place") <= top)
    return first.groupBy(*alike).agg(F.sort_array(F.collect_list("doc_id")).alias("members"))


def _score_classes(classes: DataFrame, weights: np.ndarray, postings: np.ndarray,
                   starts: np.ndarray, n_items: int, top: int) -> DataFrame:
    """For each item the best classes of every few thousand, with their scores.

    ``postings`` lists the items of each term, a term's own between its ``starts``.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, CLASSES_AT_ONCE):
                batch = whole.slice(begin, CLASSES_AT_ONCE)
                rows = np.repeat(np.arange(batch.num_rows), np.diff(batch["terms"].offsets))
                term = batch["terms"].flatten().to_numpy()
                tf = batch["tfs"].flatten().to_numpy()
                m = batch["m"].to_numpy()[rows]
                share = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m))
                fan_out = starts[term + 1] - starts[term]
                after = np.cumsum(fan_out)
                listed = np.repeat(starts[term] - after + fan_out, fan_out) + np.arange(fan_out.sum())
                totals = np.zeros(batch.num_rows * n_items, np.int64)
                np.add.at(totals, np.repeat(rows * n_items, fan_out) + postings[listed],
                          np.repeat(share, fan_out))
                totals = totals.reshape(batch.num_rows, n_items)
                least = np.ones(n_items, np.int64)
                if batch.num_rows > top:
                    least = np.maximum(np.partition(totals, -top, axis=0)[-top], 1)
                row, item = np.nonzero(totals >= least)
                best = totals[row, item]
                members = batch["members"]
                leader = members.flatten().to_numpy()[np.asarray(members.offsets)[:-1] - members.offsets[0].as_py()]
                order = np.lexsort((leader[row], -best, item))
                item, row, best = item[order], row[order], best[order]
                # Of equal scores, classes with a smaller first member come first; of each
                # item, no more than ``top`` classes can have a member among the results.
                place = np.arange(len(item)) - np.searchsorted(item, item)
                kept = place < top
                yield pa.RecordBatch.from_arrays(
                    [pa.array(item[kept].astype(np.int32)), pa.array(best[kept]),
                     members.take(pa.array(row[kept]))],
                    ["item", "score", "members"],
                )

    return classes.select("terms", "tfs", "m", "members").mapInArrow(
        score, "item int, score bigint, members array<bigint>"
    )


def search(
    documents: DataFrame,
    items: DataFrame,
    top: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The ``top`` highest-scoring documents of each item: ``item_id, rank, doc_id, score``.

    A document's score is the sum, over an item's distinct terms, of the term's weight
    (rarer terms weigh more) times a saturating share of its occurrences, less in longer
    documents. Only scores above 0 count; equal scores rank by ascending ``doc_id``.

    Null and empty texts have no terms and are never found. An item without terms finds
    nothing, and rows that repeat an item's id add their terms to it. Documents that repeat
    an id are ranked as rows of their own. Whole texts count, however long.
    """
    spark = documents.sparkSession
    found = None
    for block in _item_blocks(items, item_col, item_text_col):
        vocabulary = {t: k for k, t in enumerate(sorted(set().union(*(held for _, held in block))))}
        counted = stage(_count_terms(documents, vocabulary, id_col, text_col), "term-counts")
        sizes = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        n_docs, n_terms = sizes[0], sizes[1] or 1
        frequency = np.zeros(len(vocabulary), np.int64)
        # At most one row for each term of the block.
        for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            frequency[row["term"]] = row["count"]
        weights = np.array(
            [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in frequency],
            np.int64,
        )
        pairs = sorted((vocabulary[t], k) for k, (_, held) in enumerate(block) for t in held)
        postings = np.array([k for _, k in pairs], np.int64)
        starts = np.searchsorted([t for t, _ in pairs], np.arange(len(vocabulary) + 1))
        classes = _classes(counted, n_docs, n_terms, top)
        scored = _score_classes(classes, weights, postings, starts, len(block), top)
        names = spark.createDataFrame(
            [(k, item) for k, (item, _) in enumerate(block)],
            f"item int, item_id {items.schema[item_col].dataType.simpleString()}",
        )
        best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        ranked = (
            scored.select("item", "score", F.explode("members").alias("doc_id"))
            .withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= top)
            .join(F.broadcast(names), "item")
            .select("item_id", "rank", "doc_id", "score")
        )
        ranked = stage(ranked, "search-results")
        found = ranked if found is None else found.unionByName(ranked)
    if found is None:
        kind = items.schema[item_col].dataType.simpleString()
        return spark.createDataFrame([], f"item_id {kind}, rank int, doc_id bigint, score bigint")
    return found
