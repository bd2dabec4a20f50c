"""Queries over the run history."""

from datetime import datetime, timezone

from rillet.ml.run_history import RunRecord, append_run, read_history, record_frame
from rillet.operators.runs import best_run, latest_run, metric_history
from rillet.session import scratch_path

UTC = timezone.utc
RUNS = ("run_id string, experiment_id string, run_name string, status string, "
        "start_time timestamp, params array<struct<key:string,value:string>>, "
        "metrics array<struct<key:string,value:double>>")


def _t(h):
    return datetime(2024, 1, 1, h, tzinfo=UTC)


def _runs(spark):
    nan = float("nan")
    return spark.createDataFrame([
        ("b", "e1", "x", "FINISHED", _t(5), [("maxDepth", "3")], [("accuracy", 0.9)]),
        ("a", "e1", "y", "FAILED", _t(5), [], []),
        ("c", "e1", "z", "FINISHED", _t(1), [("maxDepth", "x")],
         [("accuracy", 0.7), ("accuracy", 0.9)]),
        ("d", "e2", None, "RUNNING", _t(2), [], []),
        ("e", "e2", "w", "FINISHED", _t(1), [], [("accuracy", nan), ("loss", 1.0)]),
    ], RUNS)


def test_latest_run_breaks_ties_by_run_id(spark):
    got = {r.experiment_id: r.run_id for r in latest_run(spark, _runs(spark)).collect()}
    assert got == {"e1": "a", "e2": "d"}


def test_best_run(spark):
    got = best_run(_runs(spark)).collect()
    assert len(got) == 1
    best = got[0]
    assert (best.experiment_id, best.run_id, best.accuracy, best.max_depth) == ("e1", "c", 0.9, None)
    assert best.start_time.astimezone(UTC) == _t(1)


def test_metric_history(spark):
    rows = metric_history(_runs(spark)).collect()
    assert len(rows) == 5  # b: 1 entry, c: 2, e: 2 (NaN kept as logged)
    assert sorted(r.metric_key for r in rows if r.run_id == "c") == ["accuracy", "accuracy"]


def test_append_and_read_history(spark):
    path = scratch_path(spark, "test-history")
    rec = RunRecord(experiment_id="e", run_name="r", start_time=_t(3),
                    params={"maxDepth": "3"}, metrics={"accuracy": 0.5},
                    artifacts=[("/m/part-0", 10)])
    append_run(path, record_frame(spark, rec))
    append_run(path, _runs(spark))
    hist = read_history(spark, path)
    assert hist.count() == 6
    mine = hist.where(hist.run_id == rec.run_id).first()
    assert mine.metrics[0]["value"] == 0.5 and mine.artifacts[0]["length"] == 10


def test_experiment_runs_filter_reaches_scan(spark):
    from rillet.operators.runs import experiment_runs
    path = scratch_path(spark, "test-runs")
    _runs(spark).write.parquet(path)
    df = experiment_runs(spark.read.parquet(path), "e2")
    assert sorted(r.run_id for r in df.collect()) == ["d", "e"]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(experiment_id,e2)" in plan
