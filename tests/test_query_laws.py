"""Queries without a SQL oracle, checked by laws, brute force and round trips."""

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rillet.ml.run_history import ModelHome
from rillet.operators.incidents import training_frame, type_incidents
from rillet.plans import fire_jobs
from rillet.queries import fire, trips


def _labelled(spark, d):
    raw = spark.read.parquet(f"{d}/fire_calls.parquet")
    return training_frame(type_incidents(raw), keep_row_id=True).where(F.col("ALSUnit").isNotNull())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trip_preview_rows_come_from_trips(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    preview = Counter(tuple(r) for r in trips.trip_preview(spark, d).collect())
    source = Counter(tuple(r) for r in spark.read.parquet(f"{d}/trips.parquet").collect())
    assert sum(preview.values()) == 10
    assert all(source[row] >= n for row, n in preview.items())


def test_random_split_covers_every_row_once(spark, sf001):
    split = fire.fire_train_test_split(spark, sf001)
    labelled = _labelled(spark, sf001)
    assert split.count() == labelled.count()
    assert Counter(r.RowID for r in split.collect()) == Counter(r.RowID for r in labelled.collect())
    share = split.where("split = 'train'").count() / split.count()
    assert abs(share - 0.8) <= 0.05 if split.count() < 10_000 else abs(share - 0.8) <= 0.01


def test_training_job_records_its_run(spark, sf001):
    typed = type_incidents(spark.read.parquet(f"{sf001}/fire_calls.parquet"))
    home = ModelHome.new(spark)
    run = fire_jobs.train_dispatch_model(spark, typed, home)
    assert run.training_rows + run.test_rows == _labelled(spark, sf001).count()
    assert 0 < run.scored_rows <= run.test_rows
    assert run.accuracy >= 0.68 if run.scored_rows >= 2000 else run.accuracy > 0.6
    assert sum(run.skipped.get("test", {}).values()) == run.test_rows - run.scored_rows
    summary = fire_jobs.run_summary(home.history(), run.run_id).first()
    assert summary.run_name == "Data partitioned Randomly 80/20 Seed 16"
    assert (summary.training_rows, summary.test_rows, summary.scored_rows) == (
        run.training_rows, run.test_rows, run.scored_rows)
    scores = fire_jobs.batch_score(spark, typed, run.model_path)
    rows = scores.collect()
    assert all(r.prediction == (1.0 if r.probability_1 > 0.5 else 0.0) for r in rows)
    by_features = (
        training_frame(typed, keep_row_id=True).join(scores, "RowID")
        .groupBy("CallType", "UnitType", "StationArea", "FinalPriority", "response_seconds")
        .agg(F.countDistinct("probability_1").alias("k"))
    )
    assert by_features.where("k > 1").count() == 0


def test_run_log_record_adds_one_detailed_run(spark, sf001):
    history = fire.run_log_record(spark, sf001)
    before = spark.read.parquet(f"{sf001}/runs.parquet").count()
    assert history.count() == before + 1
    new = history.where(F.size("tags") > 0).collect()
    assert len(new) == 1
    run = new[0]
    params = {p["key"] for p in run.params}
    metrics = {m["key"] for m in run.metrics}
    assert any(k.endswith("DecisionTreeClassificationModel.maxDepth") for k in params)
    assert {"accuracy", "f1", "weightedPrecision", "weightedRecall"} <= metrics
    assert run.artifacts and all(a["length"] >= 0 for a in run.artifacts)


def _local(uri):
    return re.sub(r"^file:/*", "/", uri)


def test_hash_split_training_sizes_follow_the_rule(spark, sf001):
    import hashlib

    summary = fire.fire_model_hash_split_training(spark, sf001).first()
    ids = [r.RowID for r in _labelled(spark, sf001).collect()]
    train = sum(int(hashlib.md5(f"16:{k}".encode()).hexdigest()[:8], 16) < 0.8 * 2**32 for k in ids)
    assert (summary.training_rows, summary.test_rows) == (train, len(ids) - train)
    assert summary.run_name == "Data partitioned by Hash of RowID 80/20 Seed 16"
    assert 0 < summary.scored_rows <= summary.test_rows
