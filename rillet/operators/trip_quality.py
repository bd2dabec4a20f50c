"""Trip validation, de-duplication and per-zip sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.calendar import utc_month_key
from rillet.operators.sketches import salted_quantiles


def reject_rules():
    """Reasons a trip cannot feed the feature jobs, in the order they are tested."""
    return [
        ("null_pickup_time", F.col("tpep_pickup_datetime").isNull()),
        ("null_dropoff_time", F.col("tpep_dropoff_datetime").isNull()),
        ("dropoff_before_pickup", F.col("tpep_dropoff_datetime") < F.col("tpep_pickup_datetime")),
        ("negative_fare", F.col("fare_amount") < 0),
    ]


def reject_reason():
    """The first reason that holds for a trip row, or null when the trip is clean.

    Null fares, zips and distances are not reasons.
    """
    expr = F.lit(None).cast("string")
    for name, cond in reversed(reject_rules()):
        expr = F.when(cond, F.lit(name)).otherwise(expr)
    return expr


def with_reject_reason(trips: DataFrame) -> DataFrame:
    """All trip rows, repeats kept, plus ``reason`` (null for a clean trip)."""
    return trips.withColumn("reason", reject_reason())


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row; nulls compare equal, nothing else changes.

    A hash aggregation over all columns with map-side combining, so repeats placed
    next to their originals collapse before the shuffle.
    """
    return df.distinct()


def fare_quantiles(trips: DataFrame) -> DataFrame:
    """Per pickup zip: exact fare count and approximate 50th and 90th percentiles.

    Salted two-level KLL sketches (see :mod:`rillet.operators.sketches`), so a zip
    holding a large share of all trips is split over parallel tasks.
    """
    fares = trips.select("pickup_zip", "fare_amount").where(F.col("fare_amount").isNotNull())
    return salted_quantiles(
        fares, "pickup_zip", "fare_amount", {"fare_p50": 0.5, "fare_p90": 0.9}, "n_fares"
    )


def distinct_dropoffs_per_month(trips: DataFrame, rsd: float | None = None) -> DataFrame:
    """Per pickup zip and UTC month of pickup: trips, and distinct drop-off zips.

    Null drop-off zips are not counted; a group with none gives 0. By default the
    distinct count is exact, from two partially aggregated steps: (pickup, month,
    drop-off) triples first, then per (pickup, month). Postal codes are a small
    domain, so the first step's output is tiny next to the trips, and a pickup zip
    holding a large share of trips is spread over its drop-off zips. HyperLogLog++
    registers can collide for small groups (17 distinct values can read as 16), so the
    sketch is used only when ``rsd`` is given, for columns with many distinct values.
    """
    timed = trips.where(F.col("tpep_pickup_datetime").isNotNull()).select(
        "pickup_zip", utc_month_key("tpep_pickup_datetime").alias("month"), "dropoff_zip"
    )
    if rsd is not None:
        return timed.groupBy("pickup_zip", "month").agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.approx_count_distinct("dropoff_zip", rsd).alias("n_dropoff_zips"),
        )
    triples = timed.groupBy("pickup_zip", "month", "dropoff_zip").agg(
        F.count(F.lit(1)).alias("n")
    )
    return triples.groupBy("pickup_zip", "month").agg(
        F.sum("n").alias("n_trips"),
        F.count("dropoff_zip").alias("n_dropoff_zips"),
    )
