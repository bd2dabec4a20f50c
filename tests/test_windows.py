"""Window aggregation and trip feature groups."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from rillet.operators.features import dropoff_features, pickup_features
from rillet.operators.windows import sliding_window_mean_count, tumbling_window_agg

UTC = timezone.utc
TRIPS = ("tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, "
         "fare_amount double, pickup_zip int, dropoff_zip int")


def _trips(spark, rows):
    return spark.createDataFrame(rows, TRIPS)


def _t(*a):
    return datetime(*a, tzinfo=UTC)


def test_sliding_case(spark):
    rows = [
        (_t(2016, 1, 1, 0, 0), None, 10.0, 1, 1),
        (_t(2016, 1, 1, 0, 15), None, 20.0, 1, 1),
        (_t(2016, 1, 1, 0, 20), None, None, 1, 1),
        (_t(2016, 1, 31, 0, 0), None, 99.0, 1, 1),
        (None, None, 5.0, 1, 1),
    ]
    out = pickup_features(_trips(spark, rows), "2016-01-01", "2016-01-31")
    got = sorted((r.ts, r.mean_fare_window_1h_pickup_zip, r.count_trips_window_1h_pickup_zip,
                  r.yyyy_mm) for r in out.collect())
    assert got == [
        (1451607300, 10.0, 1, "2016-01"),
        (1451608200, 15.0, 3, "2016-01"),
        (1451609100, 15.0, 3, "2016-01"),
        (1451610000, 15.0, 3, "2016-01"),
        (1451610900, 20.0, 2, "2016-01"),
    ]


def test_sliding_null_key_and_null_mean(spark):
    rows = [(_t(2016, 1, 1, 0, 5), None, None, None, None)]
    out = pickup_features(_trips(spark, rows)).collect()
    assert len(out) == 4
    assert all(r.zip is None and r.mean_fare_window_1h_pickup_zip is None for r in out)
    assert all(r.count_trips_window_1h_pickup_zip == 1 for r in out)


def test_panes_equal_direct_windows(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/trips.parquet")
    ours = sliding_window_mean_count(trips, "pickup_zip", "tpep_pickup_datetime", "fare_amount",
                                     "1 hour", "15 minutes")
    direct = (trips.where(F.col("tpep_pickup_datetime").isNotNull())
              .groupBy("pickup_zip", F.window("tpep_pickup_datetime", "1 hour", "15 minutes"))
              .agg(F.avg("fare_amount").alias("m"), F.count(F.lit(1)).alias("n"))
              .select("pickup_zip", F.col("window.start").alias("window_start"), "m", "n"))
    a = ours.select("pickup_zip", "window_start", "mean_value", "row_count").alias("a")
    joined = a.join(direct.alias("b"), [a.pickup_zip.eqNullSafe(direct.pickup_zip),
                                        a.window_start == direct.window_start], "full_outer")
    bad = joined.where(
        F.col("a.row_count").isNull() | F.col("b.n").isNull()
        | (F.col("a.row_count") != F.col("b.n"))
        | (F.abs(F.coalesce(F.col("a.mean_value"), F.lit(0.0))
                 - F.coalesce(F.col("b.m"), F.lit(0.0))) > 1e-9)
    )
    assert bad.count() == 0
    timed = trips.where(F.col("tpep_pickup_datetime").isNotNull()).count()
    assert ours.agg(F.sum("row_count")).first()[0] == 4 * timed


@pytest.mark.parametrize(
    "dropoff, weekend, month",
    [
        (_t(2016, 1, 2, 4, 0), 0, "2016-01"),     # window ends Friday 23:30 in New York
        (_t(2016, 1, 2, 4, 40), 1, "2016-01"),    # ends Saturday 00:00
        (_t(2016, 1, 4, 4, 40), 0, "2016-01"),    # ends Monday 00:00
        (_t(2016, 1, 31, 23, 40), 1, "2016-02"),  # ends Sunday 19:00, February in UTC
        (_t(2016, 7, 2, 3, 40), 1, "2016-07"),    # summer time: ends Saturday 00:00
    ],
)
def test_tumbling_weekend_case(spark, dropoff, weekend, month):
    out = dropoff_features(_trips(spark, [(None, dropoff, 1.0, 1, 7)])).collect()
    assert len(out) == 1
    assert (out[0].dropoff_is_weekend, out[0].yyyy_mm) == (weekend, month)
    assert out[0].count_trips_window_30m_dropoff_zip == 1


def test_tumbling_counts_every_row(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/trips.parquet")
    out = tumbling_window_agg(trips, "dropoff_zip", "tpep_dropoff_datetime", "30 minutes")
    timed = trips.where(F.col("tpep_dropoff_datetime").isNotNull()).count()
    assert out.agg(F.sum("trip_count")).first()[0] == timed


def test_range_filter_pushed_to_scan(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/trips.parquet")
    plan = pickup_features(trips, "2016-01-01", "2016-01-31")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), GreaterThanOrEqual" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_sliding_window_when_size_is_not_a_multiple(spark):
    rows = [(_t(2016, 1, 1, 0, m), None, float(m), 1, 1) for m in (0, 7, 20, 44)]
    out = sliding_window_mean_count(_trips(spark, rows), "pickup_zip", "tpep_pickup_datetime",
                                    "fare_amount", "25 minutes", "10 minutes").select(
        F.unix_seconds("window_start").alias("start"), "row_count", "mean_value").collect()
    # Brute force: every 10-minute-aligned window of 25 minutes holding a row.
    expected = {}
    for m in (0, 7, 20, 44):
        for start in range((m // 10) * 10 - 20, m + 1, 10):
            if start <= m < start + 25:
                expected.setdefault(start, []).append(float(m))
    midnight = int(_t(2016, 1, 1).timestamp())
    got = {(r.start - midnight) // 60: (r.row_count, r.mean_value) for r in out}
    assert got == {s: (len(v), sum(v) / len(v)) for s, v in expected.items()}
