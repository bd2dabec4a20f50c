"""Streaming jobs run over a data folder's tables until all their rows are processed.

Each query streams one table, lets the job run to the end of what is there, and
returns the table the job keeps current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.plans import bike_jobs, feature_jobs
from rillet.queries.images import FLOWER_ROOT
from rillet.queries.trips import JANUARY_2016
from rillet.session import scratch_path
from rillet.sources.tables import read_table, table_path
from rillet.store import TableStore
from rillet.streaming import jobs


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    schema = read_table(spark, data_dir, name).schema
    return jobs.file_stream(spark, table_path(data_dir, name), schema)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_pickup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup feature table kept current from a trip stream, January 2016."""
    root = scratch_path(spark, "stream-pickup")
    store = TableStore(spark, f"{root}/store")
    _run(jobs.streaming_pickup_features(
        _stream(spark, data_dir, "trips"), store, f"{root}/checkpoint", *JANUARY_2016
    ))
    return store.read(feature_jobs.PICKUP_TABLE)


def streaming_dropoff_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-off feature table kept current from a trip stream, January 2016."""
    root = scratch_path(spark, "stream-dropoff")
    store = TableStore(spark, f"{root}/store")
    _run(jobs.streaming_dropoff_features(
        _stream(spark, data_dir, "trips"), store, f"{root}/checkpoint", *JANUARY_2016
    ))
    return store.read(feature_jobs.DROPOFF_TABLE)


def bike_daily_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rental roll-up kept current from a stream of hourly records."""
    root = scratch_path(spark, "stream-bikes")
    store = TableStore(spark, f"{root}/store")
    _run(jobs.streaming_bike_daily(_stream(spark, data_dir, "bike_hours"), store,
                                   f"{root}/checkpoint"))
    return store.read(bike_jobs.DAILY_TABLE)


def fire_calls_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed incident table fed by a stream of export rows, each dispatch once."""
    root = scratch_path(spark, "stream-incidents")
    _run(jobs.streaming_incident_ingest(_stream(spark, data_dir, "fire_calls"),
                                        f"{root}/table", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/table")


def image_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image table fed by a stream of arriving flower files."""
    root = scratch_path(spark, "stream-images")
    _run(jobs.streaming_image_ingest(_stream(spark, data_dir, "image_files"), FLOWER_ROOT,
                                     f"{root}/table", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/table")
