"""Frequency indexes of categorical columns, computed as a Spark aggregation.

Index 0 is the most frequent non-null value, 1 the next, and equal counts are
ordered by value in ascending code-point order, the order a ``StringIndexer`` with
``frequencyDesc`` uses. Case and white space are part of the value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators.ranking import group_positions


def category_index(frame: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name, value, n_rows, idx`` for every non-null value of ``columns``.

    Values of all columns are counted in one aggregation (partially aggregated before
    the shuffle). The distinct values are then ranked by a distributed sort
    (:func:`rillet.operators.ranking.group_positions`), so even a column with a very
    large vocabulary is never ranked inside a single task.
    """
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]
    )
    counts = (
        frame.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    ranked = group_positions(counts, "column_name", [F.desc("n_rows"), F.asc("value")], "idx")
    return ranked.select("column_name", "value", "n_rows", "idx")


def attach_index(frame: DataFrame, index: DataFrame, column: str, out: str) -> DataFrame:
    """Add ``out``, the index of ``column``'s value; rows with null or unknown values drop.

    Spark chooses the join by the index's size at run time.
    """
    lookup = index.where(F.col("column_name") == column).select(
        F.col("value").alias(column), F.col("idx").cast("double").alias(out)
    )
    return frame.join(lookup, on=column, how="inner")
