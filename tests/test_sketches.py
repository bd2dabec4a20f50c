"""Approximate queries stay within their stated error of the exact answer."""

import math

import pytest

from pyspark.sql import functions as F

from rillet.queries import fire, trips
from tests.duck import run_sql


def _rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(p - target) <= 0.01 * n + 1e-9 for p in positions)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fare_quantiles(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    out = trips.fare_quantiles_by_zip_approx(spark, d).collect()
    assert dict(trips.fare_quantiles_by_zip_approx(spark, d).dtypes) == {
        "pickup_zip": "int", "n_fares": "bigint", "fare_p50": "double", "fare_p90": "double"}
    raw = spark.read.parquet(f"{d}/trips.parquet").where(F.col("fare_amount").isNotNull())
    groups = {}
    for r in raw.select("pickup_zip", "fare_amount").collect():
        groups.setdefault(r.pickup_zip, []).append(r.fare_amount)
    assert len(out) == len(groups)
    for r in out:
        vals = groups[r.pickup_zip]
        assert r.n_fares == len(vals)
        assert _rank_ok(vals, r.fare_p50, 0.5) and _rank_ok(vals, r.fare_p90, 0.9)


def test_response_quantiles(spark, sf001):
    out = fire.response_time_quantiles_approx(spark, sf001).collect()
    frame = fire.fire_training_frame(spark, sf001).where(F.col("response_seconds").isNotNull())
    groups = {}
    for r in frame.select("CallType", "response_seconds").collect():
        groups.setdefault(r.CallType, []).append(r.response_seconds)
    assert len(out) == len(groups)
    for r in out:
        vals = groups[r.CallType]
        assert r.n_timed == len(vals)
        assert _rank_ok(vals, r.p50_response_seconds, 0.5)
        assert _rank_ok(vals, r.p90_response_seconds, 0.9)


def test_distinct_dropoff_zips(spark, data_root):
    for folder in ("sf0.01", "odd"):
        d = f"{data_root}/{folder}"
        exact = {(r[0], r[1]): (r[2], r[3]) for r in run_sql(trips.DISTINCT_DROPOFF_ZIPS_EXACT_SQL, d)}
        got = trips.distinct_dropoff_zips_approx(spark, d).collect()
        assert len(got) == len(exact)
        for r in got:
            n, k = exact[(r.pickup_zip, r.month)]
            assert r.n_trips == n
            assert (k == 0 and r.n_dropoff_zips == 0) or abs(r.n_dropoff_zips - k) <= 0.05 * k


def test_trip_preview(spark, sf001):
    rows = trips.trip_preview(spark, sf001).collect()
    assert len(rows) == 10
    assert len(rows[0]) == 6
