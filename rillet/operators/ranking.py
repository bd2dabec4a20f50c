"""Positions and running totals under a total order, without sending a group to one task.

``row_number()`` over a window partitioned by a few group columns puts every row of
a group into a single task. Here the rows are range-partitioned by the order (a
distributed sort), each row takes its position inside its sort partition, and the
positions become global per group from a small table of per-partition block sizes
(one row per group and sort partition). Nothing larger than that table is ever
gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.session import cut_lineage


def running_totals(
    df: DataFrame, group: str, order: list[Column], amounts: list[str]
) -> DataFrame:
    """Add ``<amount>_so_far`` for each of ``amounts``: its sum up to and including the row.

    Sums run within ``group`` along ``order``, which must be a total order there.
    """
    ordered = df.orderBy(F.col(group), *order)
    tagged = cut_lineage(ordered.withColumn("_part", F.spark_partition_id()))
    blocks = tagged.groupBy(group, "_part").agg(*[F.sum(a).alias(f"_{a}") for a in amounts])
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.select(
        group, "_part", *[F.coalesce(F.sum(f"_{a}").over(before), F.lit(0)).alias(f"_{a}") for a in amounts]
    )
    within = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    joined = tagged.join(blocks, on=[group, "_part"], how="inner")
    sums = {f"{a}_so_far": F.col(f"_{a}") + F.sum(a).over(within) for a in amounts}
    return joined.withColumns(sums).drop("_part", *[f"_{a}" for a in amounts])


def group_positions(
    df: DataFrame, group: str, order: list[Column], out: str = "position"
) -> DataFrame:
    """Add ``out``: the row's 0-based position within its ``group`` under ``order``.

    ``order`` must be a total order within each group (ties broken), so positions
    are well defined.
    """
    ordered = df.orderBy(F.col(group), *order)
    tagged = cut_lineage(
        ordered.select(
            "*",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_pos"),
        )
    )
    blocks = tagged.groupBy(group, "_part").agg(
        F.count(F.lit(1)).alias("_size"), F.min("_pos").alias("_first")
    )
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    placed = tagged.join(blocks, on=[group, "_part"], how="inner")
    return placed.withColumn(
        out, (F.col("_offset") + F.col("_pos") - F.col("_first")).cast("int")
    ).drop("_part", "_pos", "_size", "_first", "_offset")
