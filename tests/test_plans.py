"""Physical plan shape: shuffles, pushed filters, pruned columns, no Python in hot paths."""

import re

import pytest

from rillet.operators.features import dropoff_features, pickup_features
from rillet.queries import trips

RANGE = ("2016-01-01", "2016-01-31")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition)", plan))


@pytest.fixture(scope="module")
def trips_df(spark, sf001):
    return spark.read.parquet(f"{sf001}/trips.parquet")


def test_tumbling_features_one_shuffle(trips_df):
    plan = _plan(dropoff_features(trips_df, *RANGE))
    assert _exchanges(plan) == 1
    assert "ReadSchema: struct<tpep_dropoff_datetime:timestamp,dropoff_zip:int>" in plan
    assert "PushedFilters: [IsNotNull(tpep_dropoff_datetime), GreaterThanOrEqual" in plan


def test_sliding_features_two_partial_shuffles(trips_df):
    plan = _plan(pickup_features(trips_df, *RANGE))
    assert _exchanges(plan) == 2
    assert plan.count("partial_") >= 2
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp,fare_amount:double,pickup_zip:int>" \
        in plan


def test_distinct_and_sketches_shuffle_partial_rows(spark, sf001):
    assert _exchanges(_plan(trips.trips_distinct(spark, sf001))) == 1
    quantiles = _plan(trips.fare_quantiles_by_zip_approx(spark, sf001))
    assert _exchanges(quantiles) == 2 and "partial_kll_sketch_agg" in quantiles
    distinct = _plan(trips.distinct_dropoff_zips_approx(spark, sf001))
    assert _exchanges(distinct) == 2
