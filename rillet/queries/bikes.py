"""Queries over hourly bike rental counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rillet.ml.run_history import ModelHome
from rillet.plans import bike_jobs, forecast_jobs
from rillet.session import scratch_path
from rillet.sources.tables import read_table
from rillet.store import TableStore


def _hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bike_hours")


def bike_hourly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored hourly table with its doubled feeling temperature."""
    store = TableStore(spark, scratch_path(spark, "bike-store"))
    return bike_jobs.materialize_hourly(store, _hours(spark, data_dir))


BIKE_HOURLY_TABLE_SQL = "SELECT *, atemp * 2 AS atempx2 FROM bike_hours"


def bike_daily_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both steps of the rental tables job; the stored daily table."""
    store = TableStore(spark, scratch_path(spark, "bike-store"))
    return bike_jobs.run_bike_tables_job(store, _hours(spark, data_dir))


BIKE_DAILY_TABLES_JOB_SQL = """
SELECT dteday, avg(temp) AS temp, avg(atemp) AS atemp, avg(hum) AS hum,
       avg(windspeed) AS windspeed, sum(cnt) AS cnt
FROM bike_hours GROUP BY dteday
"""


def rental_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn rentals from the stored hours before July 2022, and forecast those of later hours."""
    store = TableStore(spark, scratch_path(spark, "bike-store"))
    bike_jobs.materialize_hourly(store, _hours(spark, data_dir))
    home = ModelHome.shared(spark, data_dir)
    return forecast_jobs.rental_forecast_job(store, home, date(2022, 7, 1))


def rental_sheet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored hourly rentals as a grid to write to a sheet, days down and hours across."""
    store = TableStore(spark, scratch_path(spark, "bike-store"))
    return bike_jobs.rental_sheet(bike_jobs.materialize_hourly(store, _hours(spark, data_dir)))


RENTAL_SHEET_EXPORT_SQL = """
WITH days AS (SELECT DISTINCT dteday FROM bike_hours WHERE dteday IS NOT NULL AND hr BETWEEN 0 AND 23),
grid AS (
    SELECT d.dteday, h.hr,
           coalesce(CAST(CAST((SELECT sum(cnt) FROM bike_hours b
                               WHERE b.dteday = d.dteday AND b.hr = h.hr) AS BIGINT) AS VARCHAR), '') AS cell
    FROM days d, range(0, 24) h(hr)),
cut AS (SELECT dteday, max(hr) FILTER (cell <> '') AS last FROM grid GROUP BY dteday)
SELECT CAST(1 AS INTEGER) AS row_no, ['dteday'] || list_transform(range(0, 24), lambda x: CAST(x AS VARCHAR)) AS cells
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY dteday) AS INTEGER),
       [strftime(dteday, '%Y-%m-%d')] || coalesce(list(cell ORDER BY hr) FILTER (hr <= last), [])
FROM grid JOIN cut USING (dteday) GROUP BY dteday
"""
