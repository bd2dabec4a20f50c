"""Trip feature groups keyed by postal code and window end.

Both groups describe each window by its **end**: ``ts`` is the end in 32-bit Unix
seconds, ``yyyy_mm`` its UTC month (the table's partition), and the weekend flag
whether the end falls on a Saturday or Sunday in New York. The optional range
filter applies to trips, not windows, so windows at the edges of the range can hold
only part of their trips.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.calendar import epoch_seconds, utc_month_key, weekend_flag
from rillet.operators.windows import (
    sliding_window_mean_count,
    time_range_filter,
    tumbling_window_agg,
)


def pickup_features(
    trips: DataFrame,
    start: datetime | str | None = None,
    end: datetime | str | None = None,
    ts_column: str = "tpep_pickup_datetime",
    long_ts: bool = False,
) -> DataFrame:
    """Trip count and mean fare per pickup zip over one-hour windows sliding by 15 minutes.

    ``long_ts`` keeps ``ts`` in 64 bits, for windows that end after January 2038.
    """
    trips = time_range_filter(
        trips.select("pickup_zip", ts_column, "fare_amount"), ts_column, start, end
    )
    w = sliding_window_mean_count(
        trips, "pickup_zip", ts_column, "fare_amount", "1 hour", "15 minutes"
    )
    return pickup_rows(w.withColumnRenamed("pickup_zip", "zip"), long_ts)


def pickup_rows(windows: DataFrame, long_ts: bool = False) -> DataFrame:
    """The stored form of one-hour windows: ``zip``, window end, month, mean and count."""
    return windows.select(
        "zip",
        epoch_seconds("window_end", long_ts).alias("ts"),
        utc_month_key("window_end").alias("yyyy_mm"),
        F.col("mean_value").cast("float").alias("mean_fare_window_1h_pickup_zip"),
        F.col("row_count").cast("int").alias("count_trips_window_1h_pickup_zip"),
    )


def dropoff_features(
    trips: DataFrame,
    start: datetime | str | None = None,
    end: datetime | str | None = None,
    ts_column: str = "tpep_dropoff_datetime",
    zone: str = "America/New_York",
    long_ts: bool = False,
) -> DataFrame:
    """Trip count per drop-off zip over 30-minute windows, with a weekend flag in ``zone``.

    ``long_ts`` keeps ``ts`` in 64 bits, for windows that end after January 2038.
    """
    trips = time_range_filter(trips.select("dropoff_zip", ts_column), ts_column, start, end)
    w = tumbling_window_agg(trips, "dropoff_zip", ts_column, "30 minutes")
    named = w.withColumnsRenamed({"dropoff_zip": "zip", "trip_count": "row_count"})
    return dropoff_rows(named, zone, long_ts)


def dropoff_rows(
    windows: DataFrame, zone: str = "America/New_York", long_ts: bool = False
) -> DataFrame:
    """The stored form of 30-minute windows: ``zip``, window end, month, count and weekend."""
    return windows.select(
        "zip",
        epoch_seconds("window_end", long_ts).alias("ts"),
        utc_month_key("window_end").alias("yyyy_mm"),
        F.col("row_count").cast("int").alias("count_trips_window_30m_dropoff_zip"),
        weekend_flag("window_end", zone).alias("dropoff_is_weekend"),
    )


# Window ends are stored as 32-bit Unix seconds, so this is the last one that fits.
LAST_WINDOW_END = 2**31 - 1


def _lost_windows(ts_column: str, size_seconds: int, slide_seconds: int):
    """How many windows of a time end later than :data:`LAST_WINDOW_END`; 0 for null."""
    seconds = F.unix_seconds(ts_column)
    first_end = seconds - F.pmod(seconds, F.lit(slide_seconds)) + slide_seconds
    ends = F.sequence(F.lit(0), F.lit(size_seconds - slide_seconds), F.lit(slide_seconds))
    lost = F.size(F.filter(ends, lambda later: first_end + later > LAST_WINDOW_END))
    return F.when(seconds.isNull(), 0).otherwise(lost)


def trips_with_lost_windows(trips: DataFrame) -> DataFrame:
    """Trips that the feature tables leave out of some window, as it ends after January 2038.

    Adds ``lost_pickup_windows`` (0 to 4) and ``lost_dropoff_windows`` (0 or 1), and keeps
    the trips where either is above 0.
    """
    # No window ends over an hour after its trip, so a scan can skip earlier trips.
    horizon = F.timestamp_seconds(F.lit(LAST_WINDOW_END - 3600))
    times = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    late = trips.where((times[0] >= horizon) | (times[1] >= horizon))
    lost = {
        "lost_pickup_windows": _lost_windows("tpep_pickup_datetime", 3600, 900),
        "lost_dropoff_windows": _lost_windows("tpep_dropoff_datetime", 1800, 1800),
    }
    return late.withColumns(lost).where("lost_pickup_windows + lost_dropoff_windows > 0")


def _last_window_end(ts_column: str, slide_seconds: int):
    """The latest window end not after a time; a time on a boundary is its own."""
    seconds = F.unix_seconds(ts_column)
    return seconds - F.pmod(seconds, F.lit(slide_seconds))


def _matching(trips: DataFrame, features: DataFrame, zip_column: str, ends) -> DataFrame:
    """``trips`` with the columns of the feature row of their zip and window end."""
    renamed = features.drop("yyyy_mm").withColumnsRenamed({"zip": "_zip", "ts": "_ts"})
    same_key = F.col(zip_column).eqNullSafe(F.col("_zip")) & (ends == F.col("_ts"))
    return trips.join(renamed, same_key, "left").drop("_zip", "_ts")


def with_stored_features(
    trips: DataFrame, pickup_table: DataFrame, dropoff_table: DataFrame
) -> DataFrame:
    """Every trip with the features known when it began and when it ended.

    Times are rounded down to the last window end, so both lookups are joins on equal
    keys ``(zip, ts)`` and no trip counts in its own features. A null zip matches the
    null zip. Without a matching row, or without a time, the features are null.
    """
    begun = _matching(
        trips, pickup_table, "pickup_zip", _last_window_end("tpep_pickup_datetime", 900)
    )
    return _matching(
        begun, dropoff_table, "dropoff_zip", _last_window_end("tpep_dropoff_datetime", 1800)
    )
