"""Scheduled jobs that keep the trip feature tables current.

A job computes one feature group for a date range and writes it to a keyed table of
the feature store database: it creates the database if absent, creates the table
(key ``zip, ts``, partitioned by ``yyyy_mm``, with a description) only if it is
absent, and otherwise merges the rows by key. Every step can be repeated, so a job
stopped at any point is simply run again: the merge replaces rows by key and leaves
month partitions the input does not touch alone.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet import fs
from rillet.functions.calendar import utc_month_key
from rillet.operators.drift import distribution_distances
from rillet.operators.features import (
    dropoff_features,
    pickup_features,
    pickup_rows,
    with_stored_features,
)
from rillet.operators.windows import pane_sums, time_range_filter, windows_of_panes
from rillet.session import stage
from rillet.store import TableStore

FEATURE_DATABASE = "feature_store_taxi"
PICKUP_TABLE = f"{FEATURE_DATABASE}.trip_pickup_features"
DROPOFF_TABLE = f"{FEATURE_DATABASE}.trip_dropoff_features"
PICKUP_DESCRIPTION = "Taxi Fares. Pickup Features"
DROPOFF_DESCRIPTION = "Taxi Fares. Dropoff Features"
PICKUP_TIME = "tpep_pickup_datetime"
FEATURE_KEYS = ["zip", "ts"]
FEATURE_PARTITIONS = ["yyyy_mm"]


# Holding all trips ever reported, with ``ts`` in 64 bits: see look_up_trip_features.
PICKUP_HISTORY_TABLE = f"{FEATURE_DATABASE}.trip_pickup_history"
DROPOFF_HISTORY_TABLE = f"{FEATURE_DATABASE}.trip_dropoff_history"


def write_features(
    store: TableStore, table: str, features: DataFrame, description: str
) -> None:
    """Create ``table`` from ``features`` if absent, else merge them in by key.

    Windows whose end does not fit the table's 32-bit seconds (after January 2038) have a
    null ``ts`` and cannot be looked up; they are left out rather than stop the job, and
    :func:`rillet.operators.features.trips_with_lost_windows` reports their trips.
    """
    features = features.where("ts is not null")
    created = store.create_table(
        table, features, FEATURE_KEYS, FEATURE_PARTITIONS, description
    )
    if not created:
        store.merge(table, features)


def pickup_feature_job(
    store: TableStore,
    trips: DataFrame,
    start: datetime | str | None = None,
    end: datetime | str | None = None,
) -> DataFrame:
    """Compute pickup features for ``[start, end)`` and write them; return the table."""
    write_features(store, PICKUP_TABLE, pickup_features(trips, start, end), PICKUP_DESCRIPTION)
    return store.read(PICKUP_TABLE)


def dropoff_feature_job(
    store: TableStore,
    trips: DataFrame,
    start: datetime | str | None = None,
    end: datetime | str | None = None,
) -> DataFrame:
    """Compute drop-off features for ``[start, end)`` and write them; return the table."""
    write_features(store, DROPOFF_TABLE, dropoff_features(trips, start, end), DROPOFF_DESCRIPTION)
    return store.read(DROPOFF_TABLE)


def look_up_trip_features(store: TableStore, trips: DataFrame) -> DataFrame:
    """Store the features of all trips' windows, then look up each trip's features there.

    These tables are apart from those of the scheduled jobs, as they keep ``ts`` in 64 bits:
    trips after January 2038 have features too.
    """
    pickups = pickup_features(trips, long_ts=True)
    dropoffs = dropoff_features(trips, long_ts=True)
    write_features(store, PICKUP_HISTORY_TABLE, pickups, f"{PICKUP_DESCRIPTION}, all trips")
    write_features(store, DROPOFF_HISTORY_TABLE, dropoffs, f"{DROPOFF_DESCRIPTION}, all trips")
    return with_stored_features(
        trips, store.read(PICKUP_HISTORY_TABLE), store.read(DROPOFF_HISTORY_TABLE)
    )


def create_pickup_table(
    store: TableStore, trips: DataFrame, start: datetime | str, end: datetime | str
) -> bool:
    """Create the pickup table from ``[start, end)`` unless it exists; nothing else."""
    return store.create_table(
        PICKUP_TABLE,
        pickup_features(trips, start, end),
        FEATURE_KEYS,
        FEATURE_PARTITIONS,
        PICKUP_DESCRIPTION,
    )


def next_month(d: date) -> date:
    """First day of the month after ``d``'s."""
    return date(d.year + (d.month == 12), d.month % 12 + 1, 1)


def month_starts(first: date, last: date) -> list[date]:
    """First days of the months from ``first``'s month to ``last``'s, in order."""
    months, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        months.append(date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return months


def monthly_pickup_backfill(
    store: TableStore,
    trips: DataFrame,
    first_month: date,
    last_month: date,
    run_id: str | None = None,
) -> DataFrame:
    """Compute and merge pickup features month by month, in calendar order.

    Every call computes all of its months, so corrected trips change the table. To let a
    stopped backfill resume at the first month not yet merged, give it a ``run_id`` and
    call it again with the same one; progress is kept beside the table. A key produced
    by several months keeps the row of the latest of them.

    The trips are read once: they are summed into 15-minute panes first, and each month's
    windows are made of its own panes.
    """
    run_name = f"{first_month:%Y-%m}_{last_month:%Y-%m}_{run_id or uuid.uuid4().hex}"
    progress = f"{store.table_path(PICKUP_TABLE)}_backfill/{run_name}"
    markers = {
        f"{start:%Y-%m}": f"{progress}/{start:%Y-%m}.done"
        for start in month_starts(first_month, last_month)
    }
    open_months = {m: done for m, done in markers.items() if not fs.exists(store.spark, done)}
    if open_months:
        first = date.fromisoformat(f"{min(open_months)}-01")
        taken = time_range_filter(trips, PICKUP_TIME, first, next_month(last_month))
        sums = pane_sums(taken, "pickup_zip", PICKUP_TIME, "15 minutes", "fare_amount")
        begun = F.timestamp_seconds(F.col("pane") * 900)
        panes = stage(
            sums.withColumnRenamed("pickup_zip", "zip").withColumn("month", utc_month_key(begun)),
            "backfill-panes",
        )
    for month, marker in open_months.items():
        windows = windows_of_panes(
            panes.where(F.col("month") == month), "zip", "1 hour", "15 minutes"
        )
        write_features(store, PICKUP_TABLE, pickup_rows(windows), PICKUP_DESCRIPTION)
        fs.write_json(store.spark, marker, {"month": month})
    return store.read(PICKUP_TABLE)


def feature_drift(store: TableStore, base: str, others: list[str]) -> DataFrame:
    """How far each stored feature has moved between month ``base`` and each of ``others``.

    Returns ``feature, yyyy_mm, n_base, n_period, distance``, a row for each feature and
    month, also where a month holds no rows.
    """
    months = [base, *others]
    parts = []
    for table in (PICKUP_TABLE, DROPOFF_TABLE):
        rows = store.read(table).where(F.col("yyyy_mm").isin(months))
        names = [c for c in rows.columns if c not in FEATURE_KEYS + FEATURE_PARTITIONS]
        values = F.array(
            *[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in names]
        )
        parts.append(rows.select("yyyy_mm", F.inline(values)))
        # A row without a value for each feature, so that an empty table is reported too.
        parts.append(
            store.spark.createDataFrame(
                [(base, c, None) for c in names], "yyyy_mm string, feature string, value double"
            )
        )
    every = reduce(DataFrame.unionByName, parts)
    return distribution_distances(every, "feature", "yyyy_mm", "value", base, others)
