"""Time filters and epoch-aligned window aggregation.

Windows are half-open ``[start, end)`` and aligned to the Unix epoch, as
``pyspark.sql.functions.window`` defines them. Rows with a null time are dropped; a
null key is a group of its own; empty windows give no row.

Sliding windows are computed in two steps. Rows are first summed into panes as long
as the slide (15 minutes for an hour sliding by 15 minutes); each pane is then
credited to the ``size / slide`` windows that contain it. Counts and sums add up
exactly, so the result equals a direct ``groupBy(key, window(ts, size, slide))``,
but the fan-out to overlapping windows happens on one row per (key, pane) instead of
on every input row, and both shuffles carry partially aggregated rows only. A key
holding a third of all rows is spread over its panes and windows, so no task gets a
whole key.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS = 1_000_000


def duration_seconds(duration: str) -> int:
    """Seconds in a duration such as ``'1 hour'``, ``'15 minutes'`` or ``'30 seconds'``."""
    amount, unit = duration.split()
    factor = {
        "second": 1,
        "minute": 60,
        "hour": 3600,
        "day": 86_400,
        "week": 604_800,
    }[unit.lower().rstrip("s")]
    return int(amount) * factor


def utc_instant(bound: datetime | date | str) -> Column:
    """A timestamp literal for a range bound, read as UTC unless it names a zone.

    Accepts a ``datetime`` (naive means UTC), a ``date`` (its midnight UTC) or ISO text
    such as ``'2016-01-01'`` or ``'2016-01-01 06:00:00'``. The result does not depend on
    the session time zone.
    """
    if isinstance(bound, str):
        bound = datetime.fromisoformat(bound)
    if not isinstance(bound, datetime):
        bound = datetime(bound.year, bound.month, bound.day)
    if bound.tzinfo is None:
        bound = bound.replace(tzinfo=timezone.utc)
    text = bound.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return F.lit(text).cast("timestamp")


def time_range_filter(
    df: DataFrame,
    ts_column: str | None,
    start: datetime | date | str | None = None,
    end: datetime | date | str | None = None,
) -> DataFrame:
    """Keep rows with ``start <= ts < end``; each bound is optional.

    Without a column name nothing is filtered. The comparison is on the raw column,
    so both bounds reach the Parquet scan as pushed filters.
    """
    if not ts_column:
        return df
    if start is not None:
        df = df.where(F.col(ts_column) >= utc_instant(start))
    if end is not None:
        df = df.where(F.col(ts_column) < utc_instant(end))
    return df


def tumbling_window_agg(
    df: DataFrame,
    key: str,
    ts_column: str,
    size: str,
    aggs: dict[str, Column] | None = None,
) -> DataFrame:
    """Per key and back-to-back window: ``window_start``, ``window_end``, ``trip_count``.

    ``aggs`` adds further named aggregate columns.
    """
    extra = [c.alias(n) for n, c in (aggs or {}).items()]
    return (
        df.where(F.col(ts_column).isNotNull())
        .groupBy(F.col(key), F.window(ts_column, size).alias("w"))
        .agg(F.count(F.lit(1)).alias("trip_count"), *extra)
        .select(
            key,
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "trip_count",
            *(aggs or {}).keys(),
        )
    )


def sliding_window_mean_count(
    df: DataFrame,
    key: str,
    ts_column: str,
    value_column: str,
    size: str,
    slide: str,
) -> DataFrame:
    """Per key and sliding window: row count and mean of the non-null values.

    Returns ``key, window_start, window_end, mean_value double, row_count bigint``.
    The count includes rows whose value is null; the mean ignores them and is null
    when the window holds no value. When ``size`` is not a whole multiple of
    ``slide`` panes do not tile the windows, and Spark's own sliding ``window`` is used.
    """
    size_s, slide_s = duration_seconds(size), duration_seconds(slide)
    value = F.col(value_column).cast("double")
    if size_s % slide_s:
        direct = (
            df.where(F.col(ts_column).isNotNull())
            .groupBy(F.col(key), F.window(ts_column, size, slide).alias("w"))
            .agg(F.avg(value).alias("mean_value"), F.count(F.lit(1)).alias("row_count"))
        )
        return direct.select(
            key,
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "mean_value",
            "row_count",
        )
    panes = pane_sums(df, key, ts_column, slide, value_column)
    return windows_of_panes(panes, key, size, slide)


def pane_number(ts_column: str, slide: str) -> Column:
    """The number of the ``slide``-long pane, counted from the epoch, that holds a time."""
    return F.floor(F.unix_micros(F.col(ts_column)) / (duration_seconds(slide) * MICROS))


def pane_sums(
    df: DataFrame, key: str, ts_column: str, slide: str, value_column: str | None = None
) -> DataFrame:
    """Per key and pane: rows ``n``, non-null values ``n_values`` and their sum ``total``.

    Sums of panes add up, over files, micro-batches and windows alike.
    """
    value = F.col(value_column).cast("double") if value_column else F.lit(None).cast("double")
    return (
        df.where(F.col(ts_column).isNotNull())
        .select(F.col(key), pane_number(ts_column, slide).alias("pane"), value.alias("v"))
        .groupBy(key, "pane")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count("v").alias("n_values"),
            F.sum("v").alias("total"),
        )
    )


def windows_of_panes(
    panes: DataFrame, key: str, size: str, slide: str, also: list[str] | None = None
) -> DataFrame:
    """Windows of ``size`` from the sums of their panes: row count and mean of the values.

    Windows are grouped by the columns ``also`` too, where some are given.
    """
    size_s, slide_s = duration_seconds(size), duration_seconds(slide)
    also = also or []
    # A pane p lies in the windows whose first pane is p - fan_out + 1 ... p.
    offsets = F.sequence(F.lit(0), F.lit(size_s // slide_s - 1))
    windows = (
        panes.select(key, *also, F.explode(offsets).alias("k"), "pane", "n", "n_values", "total")
        .withColumn("first_pane", F.col("pane") - F.col("k"))
        .groupBy(key, *also, "first_pane")
        .agg(
            F.sum("n").alias("row_count"),
            F.sum("n_values").alias("n_values"),
            F.sum("total").alias("total"),
        )
    )
    start_us = F.col("first_pane") * (slide_s * MICROS)
    return windows.select(
        key,
        *also,
        F.timestamp_micros(start_us).alias("window_start"),
        F.timestamp_micros(start_us + size_s * MICROS).alias("window_end"),
        F.when(F.col("n_values") > 0, F.col("total") / F.col("n_values")).alias("mean_value"),
        F.col("row_count"),
    )
