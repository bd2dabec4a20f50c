"""Order over a whole table without sending the table through one task.

Rows are cut into ranges of the ordering column; each range is handled by itself, and
only one summary row per range meets in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.session import cut_lineage


def next_lower(ids: DataFrame, column: str) -> DataFrame:
    """For each distinct non-null id the next smaller one, as ``(id, next_id)``.

    The smallest id is followed by the largest. A single id is followed by itself.
    """
    distinct = ids.select(F.col(column).alias("id")).where("id is not null").distinct()
    ranged = cut_lineage(
        distinct.repartitionByRange("id").withColumn("part", F.spark_partition_id())
    )
    inside = ranged.withColumn(
        "below", F.lead("id").over(Window.partitionBy("part").orderBy(F.desc("id")))
    )
    # One row per range, so this ordering over all of them stays small.
    tops = ranged.groupBy("part").agg(F.max("id").alias("top"))
    across = Window.orderBy("part")
    everything = across.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tops = tops.select(
        "part",
        F.coalesce(F.lag("top").over(across), F.max("top").over(everything)).alias("wrap"),
    )
    return inside.join(F.broadcast(tops), "part").select(
        "id", F.coalesce("below", "wrap").alias("next_id")
    )


def running_start(rows: DataFrame, part: str, order: list[str], amount: str) -> DataFrame:
    """Add ``start``: the sum of ``amount`` over all rows before each row.

    ``part`` numbers ranges of rows that follow one another; ``order`` sorts the rows
    inside a range.
    """
    before = (
        Window.partitionBy(part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = rows.groupBy(part).agg(F.sum(amount).alias("total"))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        part, F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset_of_part")
    )
    return (
        rows.withColumn("start", F.coalesce(F.sum(amount).over(before), F.lit(0)))
        .join(F.broadcast(offsets), part)
        .withColumn("start", F.col("start") + F.col("offset_of_part"))
        .drop("offset_of_part")
    )
