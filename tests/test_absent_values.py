"""Absent and odd values that must not stop a job. All rows are made up for the tests."""

import struct
import zlib
from datetime import datetime, timezone

from pyspark.sql import functions as F

from rillet.functions.calendar import utc_month_key
from rillet.functions.parsing import strict_int
from rillet.ml import tree
from rillet.operators.runs import best_run
from rillet.plans import feature_jobs
from rillet.plans.fire_jobs import run_summary
from rillet.session import scratch_path
from rillet.sources.images import INVALID, decode_png
from rillet.store import TableStore
from tests.pngs import png

RUNS = """experiment_id string, run_id string, run_name string, status string, start_time timestamp,
params array<struct<key string, value string>>, metrics array<struct<key string, value double>>"""


def test_run_without_parameter_or_accuracy(spark):
    start = datetime(2024, 1, 1)
    rows = [
        ("e", "a", "n", "FINISHED", start, [], [("accuracy", 0.5)]),
        ("e", "b", "n", "FINISHED", start, [], [("scored_rows", 0.0)]),
    ]
    runs = spark.createDataFrame(rows, RUNS)
    best = best_run(runs).first()
    assert (best.run_id, best.max_depth) == ("a", None)
    assert run_summary(runs, "b").first().accuracy is None


def test_line_end_is_no_part_of_a_number_and_null_has_no_month(spark):
    frame = spark.createDataFrame([("12\n", None), ("12", None)], "text string, at timestamp")
    rows = frame.select(strict_int("text").alias("number"), utc_month_key("at").alias("month")).collect()
    assert [tuple(r) for r in rows] == [(None, None), (12, None)]


def test_labels_that_are_all_zero_and_categories_counted_apart(spark):
    rows = [("Fire", "Truck", 1.0, 2.0, 3.0, 0), ("Fire", "Car", 1.0, 2.0, 3.0, 0),
            (None, "Boat", 1.0, 2.0, 3.0, 0)]
    frame = spark.createDataFrame(
        10 * rows, "CallType string, UnitType string, StationArea double, FinalPriority double, "
        "response_seconds double, ALSUnit int"
    )
    model = tree.fit_classifier(frame)
    assert tree.vocabulary(model) == {"CallType": ["Fire"], "UnitType": ["Boat", "Car", "Truck"]}
    assert {r.probability_1 for r in tree.score(model, frame).collect()} == {0.0}


def test_trip_after_2038_does_not_stop_the_feature_job(spark):
    times = [datetime(y, 5, 1, 12, tzinfo=timezone.utc) for y in (2030, 2040, 2040)]
    trips = spark.createDataFrame(
        [(t, 10001 + k, 5.0) for k, t in enumerate(times)],
        "tpep_pickup_datetime timestamp, pickup_zip int, fare_amount double",
    )
    store = TableStore(spark, scratch_path(spark, "far-trips"))
    table = feature_jobs.pickup_feature_job(store, trips, "2016-01-01", "2050-01-01")
    assert {r.zip for r in table.select("zip").distinct().collect()} == {10001}


def _with_colour_type(content: bytes, colour: int) -> bytes:
    header = bytearray(content[16:29])
    header[9] = colour
    check = struct.pack(">I", zlib.crc32(b"IHDR" + bytes(header)))
    return content[:16] + bytes(header) + check + content[33:]


def test_images_outside_the_format_are_invalid():
    whole = png([[(128,)]])
    assert decode_png(whole)[:3] == (1, 1, 1)
    assert decode_png(whole[:-12]) == INVALID  # no end marker
    assert decode_png(_with_colour_type(whole, 3)) == INVALID  # palette
    assert decode_png(_with_colour_type(whole, 4)) == INVALID  # grey with alpha
    broken = bytearray(whole)
    broken[30] ^= 1
    assert decode_png(bytes(broken)) == INVALID  # wrong checksum


def test_one_csv_file_is_read_by_several_tasks(spark):
    from rillet.sources.csv import csv_strings, write_csv

    path = scratch_path(spark, "csv-split")
    write_csv(spark.range(200_000).select(F.col("id").cast("string"), F.lit("x" * 40).alias("t")).coalesce(1), path)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        read = csv_strings(spark, path)
        assert read.count() == 200_000
        assert read.rdd.getNumPartitions() > 4
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
