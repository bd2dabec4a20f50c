"""Feature windows kept current while trips arrive in batches.

Each batch is summed into panes as long as a window's slide, and the sums are added to a
stored table of panes. Only the windows that hold a touched pane are then made anew, from
stored panes, and merged into the feature table. So no state grows beside the tables, a trip
counts however late it arrives, and the cost of a batch follows the months it touches.

A pane also keeps its sums from before its latest batch. A batch given twice, as after a
restart, is therefore added to what was there before it, and counts once.

A batch may touch as many panes and windows as whole months hold, so they are joined by
shuffling both sides; no side is gathered and sent to every task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.calendar import utc_month_key
from rillet.operators.features import dropoff_rows, pickup_rows
from rillet.operators.windows import (
    duration_seconds,
    pane_number,
    pane_sums,
    windows_of_panes,
)
from rillet.plans import feature_jobs
from rillet.session import stage
from rillet.store import TableStore, null_safe_match

SUMS = ["n", "n_values", "total"]


@dataclass(frozen=True)
class WindowGroup:
    """One feature table: which trips a window holds and how it is stored."""

    table: str
    description: str
    zip_column: str
    time_column: str
    value_column: str | None
    size: str
    slide: str
    rows: Callable[[DataFrame], DataFrame]

    @property
    def pane_table(self) -> str:
        return f"{self.table}_panes"


PICKUPS = WindowGroup(
    feature_jobs.PICKUP_TABLE, feature_jobs.PICKUP_DESCRIPTION, "pickup_zip",
    "tpep_pickup_datetime", "fare_amount", "1 hour", "15 minutes", pickup_rows,
)
DROPOFFS = WindowGroup(
    feature_jobs.DROPOFF_TABLE, feature_jobs.DROPOFF_DESCRIPTION, "dropoff_zip",
    "tpep_dropoff_datetime", None, "30 minutes", "30 minutes", dropoff_rows,
)


def _month(pane, slide: str):
    return utc_month_key(F.timestamp_seconds(pane * duration_seconds(slide)))


def _add_sums(store: TableStore, group: WindowGroup, sums: DataFrame, batch: str) -> None:
    """Add staged pane sums to the stored panes; a repeated ``batch`` replaces itself."""
    zero = {f"earlier_{c}": F.lit(0).cast(kind) for c, kind in sums.dtypes if c in SUMS}
    first = sums.withColumns(zero | {"batch": F.lit(batch)})
    description = f"{group.description}: sums of {group.slide}"
    if store.create_table(group.pane_table, first, ["zip", "pane"], ["yyyy_mm"], description):
        return
    months = [r.yyyy_mm for r in sums.select("yyyy_mm").distinct().collect()]
    held = store.read(group.pane_table).where(F.col("yyyy_mm").isin(months))
    joined = sums.alias("new").join(
        held.alias("old").hint("merge"), null_safe_match("new", "old", ["zip", "pane"]), "left"
    )
    repeated = F.col("old.batch") == batch
    before = {
        c: F.coalesce(
            F.when(repeated, F.col(f"old.earlier_{c}")).otherwise(F.col(f"old.{c}")),
            F.lit(0).cast(kind),
        )
        for c, kind in sums.dtypes
        if c in SUMS
    }
    store.merge(
        group.pane_table,
        joined.select(
            "new.zip", "new.pane", "new.yyyy_mm",
            *[(before[c] + F.col(f"new.{c}")).alias(c) for c in SUMS],
            *[before[c].alias(f"earlier_{c}") for c in SUMS],
            F.lit(batch).alias("batch"),
        ),
    )


def _touched_windows(store: TableStore, group: WindowGroup, sums: DataFrame) -> DataFrame:
    """The windows that hold one of the staged panes, made of all their stored panes."""
    size, slide = duration_seconds(group.size), duration_seconds(group.slide)
    reach = size // slide - 1
    around = F.explode(F.array(F.lit(-reach), F.lit(0), F.lit(reach)))
    months = [
        r.month
        for r in sums.select("pane", around.alias("k"))
        .select(_month(F.col("pane") + F.col("k"), group.slide).alias("month"))
        .distinct()
        .collect()
    ]
    panes = store.read(group.pane_table).where(F.col("yyyy_mm").isin(months))
    windows = windows_of_panes(panes, "zip", group.size, group.slide)
    ends = F.explode(F.sequence(F.lit(1), F.lit(reach + 1)))
    touched = (
        sums.select("zip", "pane", ends.alias("k"))
        .select("zip", F.timestamp_seconds((F.col("pane") + F.col("k")) * slide).alias("window_end"))
        .distinct()
    )
    return windows.alias("all").join(
        touched.alias("touched").hint("merge"),
        null_safe_match("all", "touched", ["zip", "window_end"]),
        "left_semi",
    )


def add_trips(
    store: TableStore, group: WindowGroup, trips: DataFrame, batch: str, lateness: str | None = None
) -> None:
    """Count a batch of trips in the stored windows of ``group``.

    ``batch`` names the batch: applying it again, before any other, changes nothing. With a
    ``lateness``, trips older by more than that than the newest stored pane are left out.
    """
    if lateness and store.exists(group.pane_table):
        others = store.read(group.pane_table).where(F.col("batch") != batch)
        newest = others.agg(F.max("pane")).first()[0]
        if newest is not None:
            kept = newest - duration_seconds(lateness) // duration_seconds(group.slide)
            trips = trips.where(pane_number(group.time_column, group.slide) >= kept)
    sums = pane_sums(trips, group.zip_column, group.time_column, group.slide, group.value_column)
    add_sums(store, group, sums.withColumnRenamed(group.zip_column, "zip"), batch)


def add_sums(store: TableStore, group: WindowGroup, sums: DataFrame, batch: str) -> None:
    """Add pane sums, which may be negative, and bring the windows they touch up to date.

    ``sums`` holds ``zip, pane, n, n_values, total`` once for each pane. A window that is left
    without trips loses its row. ``batch`` works as in :func:`add_trips`.
    """
    staged = stage(
        sums.select(
            "zip",
            "pane",
            _month(F.col("pane"), group.slide).alias("yyyy_mm"),
            "n",
            "n_values",
            F.coalesce("total", F.lit(0.0)).alias("total"),
        ),
        "batch-panes",
    )
    _add_sums(store, group, staged, batch)
    windows = _touched_windows(store, group, staged)
    rows = group.rows(windows.where("row_count > 0"))
    if not store.exists(group.table):
        feature_jobs.write_features(store, group.table, rows, group.description)
        return
    emptied = group.rows(windows.where("row_count = 0"))
    store.merge(
        group.table,
        rows.where("ts IS NOT NULL"),
        removed=emptied.where("ts IS NOT NULL").select("zip", "ts", "yyyy_mm"),
    )
