"""The two-step rental tables job: an hourly table and its daily roll-up.

The hourly step stores the rental counts with a doubled feeling temperature; the
daily step reads the stored hourly table back and stores per-day means of the
weather values and the summed rentals. Each step replaces its table, so a repeated
or restarted run leaves exactly what one clean run leaves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.sources.csv import csv_inferred
from rillet.store import TableStore

HOURLY_TABLE = "default.bike_sharing_hourly"
DAILY_TABLE = "default.bike_sharing_daily"
HOURLY_COMMENT = "Bike sharing counts aggregated on an hourly basis"
DAILY_COMMENT = "Bike sharing counts aggregated on a daily basis"
WEATHER_COLUMNS = ["temp", "atemp", "hum", "windspeed"]


def hourly_table(hours: DataFrame) -> DataFrame:
    """The hourly rows unchanged, plus ``atempx2 = atemp * 2`` (null when atemp is)."""
    return hours.withColumns({"atempx2": F.col("atemp") * 2})


def daily_rollup(hourly: DataFrame) -> DataFrame:
    """Per ``dteday`` (null its own day): mean weather values and summed ``cnt``.

    Means are over non-null values, unweighted; the output keeps the input names.
    """
    return hourly.groupBy("dteday").agg(
        *[F.avg(c).alias(c) for c in WEATHER_COLUMNS],
        F.sum("cnt").alias("cnt"),
    )


def materialize_hourly(store: TableStore, hours: DataFrame) -> DataFrame:
    store.replace(HOURLY_TABLE, hourly_table(hours), HOURLY_COMMENT)
    return store.read(HOURLY_TABLE)


def materialize_daily(store: TableStore) -> DataFrame:
    store.replace(DAILY_TABLE, daily_rollup(store.read(HOURLY_TABLE)), DAILY_COMMENT)
    return store.read(DAILY_TABLE)


def rental_sheet(hourly: DataFrame) -> DataFrame:
    """Rentals as a spreadsheet grid, ``row_no, cells``: days down, hours 0 to 23 across.

    The first row is the header. A cell is the day's rentals in that hour, or '' without any
    count; as in fetched sheets, empty cells at the end of a row are left out. Rows without a
    day or with an hour outside the clock are left out.
    """
    hours = hourly.where(F.col("dteday").isNotNull() & F.col("hr").between(0, 23))
    sums = hours.groupBy("dteday", "hr").agg(F.sum("cnt").alias("cnt"))
    days = sums.groupBy("dteday").agg(
        F.map_from_entries(F.collect_list(F.struct("hr", "cnt"))).alias("by_hour")
    )
    counts = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda hour: F.coalesce(F.element_at("by_hour", hour).cast("string"), F.lit("")),
    )
    row = F.concat(F.array(F.date_format("dteday", "yyyy-MM-dd")), counts)
    filled = F.array_max(F.transform(row, lambda cell, place: F.when(cell != "", place + 1)))
    # One row per day of the calendar, so numbering them in one task is no burden.
    numbered = days.select(
        (F.row_number().over(Window.orderBy("dteday")) + 1).alias("row_no"),
        F.slice(row, 1, filled).alias("cells"),
    )
    header = hourly.sparkSession.createDataFrame(
        [(1, ["dteday", *map(str, range(24))])], "row_no int, cells array<string>"
    )
    return header.unionByName(numbered)


def run_bike_tables_job(store: TableStore, hours: DataFrame) -> DataFrame:
    """Store the hourly table, then the daily table read from it; return the daily table."""
    materialize_hourly(store, hours)
    return materialize_daily(store)


def hours_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Hourly counts from a headed CSV export, with types inferred from the values.

    The columns that the daily table is made of get its types even where an export holds
    no value, or only whole numbers, in them.
    """
    kinds = {"dteday": "date", "cnt": "bigint"} | {c: "double" for c in WEATHER_COLUMNS}
    hours = csv_inferred(spark, path)
    return hours.withColumns({c: F.col(c).cast(kind) for c, kind in kinds.items()})
