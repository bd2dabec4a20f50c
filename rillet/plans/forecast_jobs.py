"""Jobs that train a regression on stored tables, save it and predict later rows."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.ml import run_history
from rillet.ml.regression import absolute_errors, fit_regression, predict
from rillet.operators.trip_quality import reject_reason
from rillet.operators.windows import utc_instant
from rillet.plans import bike_jobs
from rillet.plans.feature_jobs import PICKUP_TIME, look_up_trip_features
from rillet.session import stage
from rillet.store import TableStore

FARE_INPUTS = [
    "trip_distance",
    "mean_fare_window_1h_pickup_zip",
    "count_trips_window_1h_pickup_zip",
    "count_trips_window_30m_dropoff_zip",
    "dropoff_is_weekend",
]
RENTAL_INPUTS = [
    "hr", "workingday", "holiday", "weekday", "mnth", "season", "weathersit",
    "temp", "atemp", "hum", "windspeed",
]
FARE_EXPERIMENT = "trip-fares"
RENTAL_EXPERIMENT = "hourly-rentals"


def _train_and_predict(
    home: run_history.ModelHome, experiment: str, known: DataFrame, later: DataFrame,
    inputs: list[str], label: str, estimator, prediction: str,
) -> DataFrame:
    """Fit on ``known``, save and record the model, and return ``later`` with predictions."""
    run = run_history.RunRecord(
        experiment_id=experiment,
        run_name=f"{type(estimator).__name__} of {label}",
        start_time=run_history.now_utc(),
        params={"inputs": ",".join(inputs), "label": label}
        | {p.name: str(v) for p, v in estimator.extractParamMap().items()},
    )
    model = fit_regression(known, inputs, label, estimator)
    run.artifact_uri = home.new_model_path()
    model.write().save(run.artifact_uri)
    predicted = predict(model, later, prediction)
    run.metrics = {"training_rows": float(known.count())} | absolute_errors(
        predicted, prediction, label
    )
    home.record(run)
    return predicted


def fare_model_job(
    store: TableStore, trips: DataFrame, home: run_history.ModelHome, first_test_day: date
) -> DataFrame:
    """Learn fares from usable trips before ``first_test_day`` and predict those after.

    Inputs are the distance and the stored features of the trip's zips. A trip is usable if
    it passes the checks of :mod:`rillet.operators.trip_quality` and has a distance and a
    fare. Returns the later trips with ``predicted_fare``.
    """
    usable = reject_reason().isNull() & F.col("trip_distance").isNotNull()
    rows = look_up_trip_features(store, trips).where(usable & F.col("fare_amount").isNotNull())
    rows = stage(rows, "fare-rows")
    known = F.col(PICKUP_TIME) < utc_instant(first_test_day)
    predicted = _train_and_predict(
        home, FARE_EXPERIMENT, rows.where(known), rows.where(~known), FARE_INPUTS, "fare_amount",
        LinearRegression(regParam=0.001), "predicted_fare",
    )
    return predicted.select(*trips.columns, "predicted_fare")


def rental_forecast_job(
    store: TableStore, home: run_history.ModelHome, first_test_day: date
) -> DataFrame:
    """Learn hourly rentals from the stored hourly table and forecast from a day on.

    The forecast uses calendar and weather only, never the rentals of later hours. Returns
    ``instant, dteday, hr, predicted_cnt``, one row for each later record.
    """
    hours = stage(store.read(bike_jobs.HOURLY_TABLE).dropDuplicates(["instant"]), "rental-rows")
    before = F.col("dteday") < F.lit(first_test_day)
    predicted = _train_and_predict(
        home, RENTAL_EXPERIMENT, hours.where(before & F.col("cnt").isNotNull()),
        hours.where(~before), RENTAL_INPUTS, "cnt",
        RandomForestRegressor(numTrees=40, maxDepth=10, featureSubsetStrategy="0.7", seed=16),
        "predicted_cnt",
    )
    return predicted.select("instant", "dteday", "hr", "predicted_cnt")
