"""Pickup features kept right when trips are corrected or voided after they were counted.

The latest report of every trip is stored. New reports are set against it: what a changed
trip added to its old pane of 15 minutes is taken away, what it says now is added to its new
one, and :mod:`rillet.plans.feature_upkeep` renews the windows that hold these panes. The
trips that nobody reported on again are neither read through nor counted anew.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators.windows import pane_sums, time_range_filter
from rillet.plans.feature_jobs import FEATURE_DATABASE, PICKUP_TABLE
from rillet.plans.feature_upkeep import PICKUPS, SUMS, add_sums
from rillet.session import stage
from rillet.store import TableStore

LATEST_TABLE = f"{FEATURE_DATABASE}.latest_trip_reports"
LATEST_COMMENT = "The latest report of every trip"
# Trips are stored by ranges of their id, so a run reads the ranges it has reports on.
IDS_TOGETHER = 50_000_000
COUNTED = [PICKUPS.zip_column, PICKUPS.time_column, PICKUPS.value_column]


def latest_reports(reports: DataFrame) -> DataFrame:
    """One row per trip: what its latest report says; on a tie the larger ``report_id``."""
    said = F.struct("reported_at", "report_id", "voided", *COUNTED)
    latest = reports.groupBy("trip_id").agg(F.max_by(said, F.struct("reported_at", "report_id")).alias("r"))
    return latest.select(
        "trip_id", "r.*", F.floor(F.col("trip_id") / IDS_TOGETHER).cast("int").alias("id_range")
    )


def _sums(trips: DataFrame, start, end, sign: int) -> DataFrame:
    counted = time_range_filter(trips.where("NOT voided"), PICKUPS.time_column, start, end)
    sums = pane_sums(counted, *COUNTED[:2], PICKUPS.slide, PICKUPS.value_column)
    signed = [(F.coalesce(c, F.lit(0)) * sign).alias(c) for c in SUMS]
    return sums.select(F.col(PICKUPS.zip_column).alias("zip"), "pane", *signed)


def correct_pickup_features(
    store: TableStore,
    reports: DataFrame,
    start: date | datetime | str | None,
    end: date | datetime | str | None,
    run_id: str,
) -> DataFrame:
    """Bring the pickup feature table up to date with new trip reports; return it.

    Reports may come in any order and again; one that is older than what is known of its trip
    changes nothing. A run that stopped is completed by repeating it with the same reports
    and ``run_id``, before any other run.
    """
    new = stage(latest_reports(reports), "trip-reports")
    known = store.exists(LATEST_TABLE)
    if known:
        ranges = [r.id_range for r in new.select("id_range").distinct().collect()]
        old = store.read(LATEST_TABLE).where(F.col("id_range").isin(ranges)).alias("old")
        later = F.struct("new.reported_at", "new.report_id") > F.struct("old.reported_at", "old.report_id")
        both = new.alias("new").join(old, "trip_id", "left").where(F.col("old.report_id").isNull() | later)
        both = stage(both.select(F.struct("new.*").alias("new"), F.struct("old.*").alias("old")), "changed-trips")
        new = both.select("new.*")
        replaced = both.where("old.report_id IS NOT NULL").select("old.*")
        sums = _sums(new, start, end, 1).unionByName(_sums(replaced, start, end, -1))
        sums = sums.groupBy("zip", "pane").agg(*[F.sum(c).alias(c) for c in SUMS])
    else:
        sums = _sums(new, start, end, 1)
    # The trips come last: until they are stored, a repeated run finds the same changes.
    add_sums(store, PICKUPS, sums, run_id)
    if known:
        store.merge(LATEST_TABLE, new)
    else:
        store.create_table(LATEST_TABLE, new, ["trip_id"], ["id_range"], LATEST_COMMENT)
    return store.read(PICKUP_TABLE)
