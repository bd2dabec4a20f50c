"""Models trained on stored tables: error bounds, odd inputs, saved models and their runs."""

from datetime import date, datetime, timezone

import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from rillet.ml.regression import fit_regression, predict
from rillet.ml.run_history import ModelHome
from rillet.operators.incidents import type_incidents
from rillet.plans import bike_jobs, fire_jobs, forecast_jobs, picture_jobs
from rillet.queries.trips import TRIP_COLUMNS
from rillet.session import scratch_path
from rillet.store import TableStore


def _typed(spark, data_dir):
    return type_incidents(spark.read.parquet(f"{data_dir}/fire_calls.parquet"))


def test_scoring_uses_the_saved_model_and_fits_nothing(spark, sf001, monkeypatch):
    typed, home = _typed(spark, sf001), ModelHome.new(spark)
    first = fire_jobs.score_with_newest_model(typed, home).collect()
    assert home.history().count() == 1
    monkeypatch.setattr(fire_jobs.tree, "fit_classifier", None)
    again = fire_jobs.score_with_newest_model(typed, ModelHome(spark, home.root))
    assert sorted(again.collect()) == sorted(first)
    assert home.history().count() == 1
    labelled = typed.select("RowID", F.col("ALSUnit").cast("double").alias("label")).distinct()
    right = again.join(labelled.where("label IS NOT NULL"), "RowID").agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double"))
    )
    assert right.first()[0] >= 0.68


def test_tuning_records_every_depth_and_saves_the_best(spark, sf001):
    home = ModelHome.new(spark)
    found = fire_jobs.tune_dispatch_model(spark, _typed(spark, sf001), home, [2, 3, 5, 8]).collect()
    assert [r.max_depth for r in found] == [2, 3, 5, 8]
    (chosen,) = [r for r in found if r.chosen]
    assert chosen.accuracy == max(r.accuracy for r in found) >= 0.68
    runs = home.history().collect()
    logged = {dict(r.params)["maxDepth"]: dict(r.metrics)["accuracy"] for r in runs}
    assert logged == {str(r.max_depth): r.accuracy for r in found}
    model = home.newest_model(fire_jobs.TUNING_EXPERIMENT)
    assert [r.artifact_uri for r in runs if r.artifact_uri] == [model]
    scored = fire_jobs.batch_score(spark, _typed(spark, sf001), model)
    assert scored.count() > 0


def test_cross_predictions_never_see_their_own_fold(spark):
    from rillet.ml import tree

    # Made up so that a category tells the label, but only within its own fold.
    rows = [(f"c{i % 3}", "u", 1.0, 1.0, 1.0, i % 2, i % 3) for i in range(60)]
    frame = spark.createDataFrame(
        rows, "CallType string, UnitType string, StationArea double, FinalPriority double, "
        "response_seconds double, ALSUnit int, fold int")
    for part in tree.cross_predictions(frame, "fold", 3, [2]):
        assert part.count() == 0  # a category of one fold alone is unseen by the others


def test_fares_of_later_trips_within_the_error_bound(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/trips.parquet").select(*TRIP_COLUMNS)
    store, home = TableStore(spark, scratch_path(spark, "test-fares")), ModelHome.new(spark)
    got = forecast_jobs.fare_model_job(store, trips, home, date(2016, 3, 15)).toPandas()
    start = datetime(2016, 3, 15, tzinfo=timezone.utc)
    usable = trips.where(
        "tpep_dropoff_datetime >= tpep_pickup_datetime AND fare_amount >= 0 "
        "AND trip_distance IS NOT NULL"
    )
    assert len(got) == usable.where(F.col("tpep_pickup_datetime") >= F.lit(start)).count() > 2000
    middle = usable.where(F.col("tpep_pickup_datetime") < F.lit(start)).toPandas().fare_amount.median()
    assert got.predicted_fare.notna().all()
    miss = (got.predicted_fare - got.fare_amount).abs().median()
    assert miss <= 0.5 * (got.fare_amount - middle).abs().median()
    run = home.history().first()
    assert run.artifact_uri == home.newest_model(forecast_jobs.FARE_EXPERIMENT)
    assert dict(run.metrics)["median_absolute_error"] == pytest.approx(miss, abs=0.1)


def test_rental_forecast_within_the_error_bound(spark, data_root):
    hours = spark.read.parquet(f"{data_root}/sf0.1/bike_hours.parquet")
    day = date(2022, 7, 1)
    results = []
    for rows in (hours, hours.withColumn("cnt", F.expr(f"IF(dteday >= '{day}', 0, cnt)"))):
        store = TableStore(spark, scratch_path(spark, "test-rentals"))
        bike_jobs.materialize_hourly(store, rows)
        forecast = forecast_jobs.rental_forecast_job(store, ModelHome.new(spark), day)
        results.append({r.instant: r.predicted_cnt for r in forecast.collect()})
    predicted, without_later_counts = results
    assert predicted == pytest.approx(without_later_counts)
    known = hours.toPandas().drop_duplicates("instant").dropna(subset=["dteday"])
    later = known[known.dteday >= day]
    assert set(predicted) == set(later.instant) and min(predicted.values()) >= 0
    middle = known[known.dteday < day].cnt.median()
    scored = later.dropna(subset=["cnt"])
    miss = (scored.instant.map(predicted) - scored.cnt).abs().mean()
    assert miss <= 0.4 * (scored.cnt - middle).abs().mean()


def test_regression_withstands_odd_values(spark):
    # Made up: y = 2x with some wild labels, and inputs that are absent or absurd.
    rows = [(float(i % 50), 2.0 * (i % 50) if i % 40 else 999999.99) for i in range(2000)]
    odd = [(None, 1.0), (float("nan"), 1.0), (float("inf"), 1.0), (-1e300, 1.0), (1e300, None)]
    model = fit_regression(spark.createDataFrame(rows + odd, "x double, y double"), ["x"], "y",
                           LinearRegression())
    asked = spark.createDataFrame([(10.0, None)] + odd, "x double, y double")
    got = [r.guess for r in predict(model, asked, "guess").collect()]
    assert got[0] == pytest.approx(20.0, abs=1.0)
    assert all(abs(g) < 1e5 for g in got)


def test_flowers_are_named_by_their_pictures(spark, data_root):
    photos = spark.read.parquet(f"{data_root}/sf0.1/flower_photos.parquet")
    home = ModelHome.new(spark)
    named = picture_jobs.photo_class_job(photos, home).collect()
    right = sum(r["class"] == r.predicted_class for r in named)
    assert len(named) > 200 and right >= 0.65 * len(named)
    run = home.history().first()
    assert dict(run.metrics)["accuracy"] == pytest.approx(right / len(named))
    assert home.newest_model(picture_jobs.FLOWER_EXPERIMENT) == run.artifact_uri


def test_picture_traits_of_any_channel_count():
    from rillet.ml.pictures import colour_traits

    # Made-up pictures: one bright pixel on grey, and a plain one.
    assert colour_traits(3, 3, 1, bytes([9, 9, 9, 9, 99, 9, 9, 9, 9]))[0] == 99
    assert colour_traits(1, 1, 4, bytes([1, 2, 3, 255]))[:3] == [1, 2, 3]
