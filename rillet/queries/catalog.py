"""Query over the names and descriptions of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.plans import bike_jobs, catalog_jobs, feature_jobs
from rillet.queries import bikes, trips
from rillet.sources.tables import read_table


def table_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature and rental jobs on a new store, then list the tables they stored."""
    store = trips.new_store(spark, "catalog")
    taken = read_table(spark, data_dir, "trips")
    feature_jobs.pickup_feature_job(store, taken, *trips.JANUARY_2016)
    feature_jobs.dropoff_feature_job(store, taken, *trips.JANUARY_2016)
    bike_jobs.run_bike_tables_job(store, read_table(spark, data_dir, "bike_hours"))
    return catalog_jobs.describe_tables(
        spark,
        [
            feature_jobs.PICKUP_TABLE,
            feature_jobs.DROPOFF_TABLE,
            bike_jobs.HOURLY_TABLE,
            bike_jobs.DAILY_TABLE,
        ],
    )


TABLE_CATALOG_JOB_SQL = f"""
SELECT 'feature_store_taxi' AS database_name, 'trip_pickup_features' AS table_name,
       'Taxi Fares. Pickup Features' AS description, ['zip', 'ts'] AS key_columns,
       ['yyyy_mm'] AS partition_columns, count(*) AS n_rows
FROM ({trips.PICKUP_FEATURE_JOB_SQL})
UNION ALL
SELECT 'feature_store_taxi', 'trip_dropoff_features', 'Taxi Fares. Dropoff Features',
       ['zip', 'ts'], ['yyyy_mm'], count(*)
FROM ({trips.DROPOFF_FEATURE_JOB_SQL})
UNION ALL
SELECT 'default', 'bike_sharing_hourly', 'Bike sharing counts aggregated on an hourly basis',
       [], [], count(*)
FROM ({bikes.BIKE_HOURLY_TABLE_SQL})
UNION ALL
SELECT 'default', 'bike_sharing_daily', 'Bike sharing counts aggregated on a daily basis',
       [], [], count(*)
FROM ({bikes.BIKE_DAILY_TABLES_JOB_SQL})
"""
