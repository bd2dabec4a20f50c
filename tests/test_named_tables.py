"""Stored tables under their names in Spark's catalog, and lookups by key in them."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from rillet.operators.incidents import call_timeline
from rillet.plans import bike_jobs, feature_jobs, fire_jobs
from rillet.session import scratch_path
from rillet.sources.csv import write_csv
from rillet.store import TableStore

TRIPS = (
    "tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, trip_distance double, "
    "fare_amount double, pickup_zip int, dropoff_zip int"
)


def at(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def new_store(spark):
    return TableStore(spark, scratch_path(spark, "test-names"))


def test_feature_table_is_found_by_name(spark, data_root):
    trips = spark.read.parquet(f"{data_root}/sf0.001/trips.parquet")
    for days in (10, 20):
        # The second store takes the name over; its second run merges more days.
        store = new_store(spark)
        feature_jobs.pickup_feature_job(store, trips, at(2016, 1, 1), at(2016, 1, 5))
        stored = feature_jobs.pickup_feature_job(store, trips, at(2016, 1, 1), at(2016, 2, days))
        named = spark.table("feature_store_taxi.trip_pickup_features")
        assert named.count() == stored.count() > 0
    listed = spark.catalog.getTable("feature_store_taxi.trip_pickup_features")
    assert listed.description == feature_jobs.PICKUP_DESCRIPTION


def test_table_managed_by_spark_is_not_replaced(spark):
    store = new_store(spark)
    store.replace("kept_names.numbers", spark.range(3), "numbers")
    spark.sql("CREATE TABLE IF NOT EXISTS kept_names.managed (id bigint) USING parquet")
    with pytest.raises(ValueError):
        store.replace("kept_names.managed", spark.range(3), "numbers")


def test_lookup_and_scheduled_job_share_a_store(spark, data_root):
    trips = spark.read.parquet(f"{data_root}/sf0.001/trips.parquet")
    store = new_store(spark)
    january = at(2016, 1, 1), at(2016, 1, 31)
    first = feature_jobs.pickup_feature_job(store, trips, *january).collect()
    assert feature_jobs.look_up_trip_features(store, trips).count() == trips.count()
    again = feature_jobs.pickup_feature_job(store, trips, *january).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, first))


def test_trip_lookup_uses_only_earlier_windows(spark):
    rows = [
        (at(2016, 1, 4, 10, 0), at(2016, 1, 4, 10, 20), 1.0, 8.0, 1, None),
        # On a boundary: the window that ends then, which holds the first trip only.
        (at(2016, 1, 4, 10, 15), at(2016, 1, 4, 10, 30), 1.0, 50.0, 1, None),
        (at(2040, 1, 4, 10, 0), None, 1.0, 9.0, None, 2),
        (at(2040, 1, 4, 10, 59), None, 1.0, 9.0, None, 2),
        (None, None, None, None, None, None),
        (None, None, None, None, None, None),
    ]
    found = feature_jobs.look_up_trip_features(new_store(spark), spark.createDataFrame(rows, TRIPS))
    got = sorted((tuple(r)[6:] for r in found.collect()), key=repr)
    assert got == sorted(
        [
            (None, None, None, None),
            (8.0, 1, 1, 0),
            (9.0, 1, None, None),
            (None, None, None, None),
            (None, None, None, None),
            (None, None, None, None),
        ],
        key=repr,
    )


def test_call_timeline_counts_copies_once(spark):
    typed = spark.createDataFrame(
        [
            (1, "a", at(2020, 1, 1), None, at(2020, 1, 1, 0, 5), None, None),
            (1, "a", at(2020, 1, 1), None, at(2020, 1, 1, 0, 5), None, None),
            (1, "b", at(2020, 1, 1, 0, 1), None, at(2020, 1, 1, 0, 4), None, at(2020, 1, 1, 1)),
            (None, "c", None, None, at(2020, 1, 1), None, None),
        ],
        "CallNumber int, RowID string, ReceivedDtTm timestamp, DispatchDtTm timestamp, "
        "OnSceneDtTm timestamp, AvailableDtTm timestamp, TransportDtTm timestamp",
    )
    calls = call_timeline(typed).select("CallNumber", "n_units", "seconds_to_arrival", "n_transports")
    assert sorted(map(tuple, calls.collect()), key=repr) == [(1, 2, 240, 1), (None, 1, None, 0)]


def test_incident_text_survives_the_export(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/fire_calls.parquet").limit(1)
    # Values made up for the test: text that CSV has to quote or escape.
    odd = ['a,b', ' "quoted" ', "two\nlines", "two\r\nlines", "back\\slash", '\\"', "#x", "é漢", "'", '"']
    export = raw.drop("Address").crossJoin(
        spark.createDataFrame([(v,) for v in odd], "Address string")
    ).select(*raw.columns).coalesce(2)
    path = scratch_path(spark, "test-export")
    write_csv(export, path)
    stored = fire_jobs.import_incident_export(new_store(spark), path)
    assert sorted(r.Address for r in stored.collect()) == sorted(odd)


def test_rental_tables_from_csv_without_values(spark):
    hours = spark.range(2).select(
        F.col("id").alias("instant"),
        F.lit(None).cast("date").alias("dteday"),
        *[F.lit(None).cast("double").alias(c) for c in bike_jobs.WEATHER_COLUMNS],
        F.lit(None).cast("bigint").alias("cnt"),
    )
    path = scratch_path(spark, "test-export")
    write_csv(hours, path)
    daily = bike_jobs.run_bike_tables_job(new_store(spark), bike_jobs.hours_from_csv(spark, path))
    assert [f.dataType.simpleString() for f in daily.schema] == ["date", *["double"] * 4, "bigint"]
    assert [tuple(r) for r in daily.collect()] == [(None,) * 6]
