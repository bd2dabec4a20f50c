"""Queries over the run history: latest and best runs, flattened metrics.

Per-experiment picks use ``min_by`` over an ordering struct instead of a ranking
window, so they are plain aggregations with partial aggregation before the shuffle:
an experiment holding a large share of all runs never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.parsing import strict_int

RUNS_VIEW = "run_history"

# The latest run of each experiment; equal start times go to the smallest run_id.
LATEST_RUN_SQL = f"""
SELECT experiment_id, r.run_id, r.run_name, r.status, r.start_time
FROM (
  SELECT experiment_id,
         min_by(named_struct('run_id', run_id, 'run_name', run_name, 'status', status,
                             'start_time', start_time),
                named_struct('newest', -unix_micros(start_time), 'run_id', run_id)) AS r
  FROM {RUNS_VIEW}
  GROUP BY experiment_id
)
"""


def latest_run(spark: SparkSession, runs: DataFrame) -> DataFrame:
    """Register ``runs`` as a view and answer by SQL: newest run per experiment."""
    runs.createOrReplaceTempView(RUNS_VIEW)
    return spark.sql(LATEST_RUN_SQL)


def experiment_runs(runs: DataFrame, experiment_id: str) -> DataFrame:
    """The runs of one experiment, as a table (the filter reaches the Parquet scan)."""
    return runs.where(F.col("experiment_id") == experiment_id)


def metric_value(name: str):
    """Largest non-null, non-NaN value logged under ``name``, null when none."""
    values = F.transform(
        F.filter(
            "metrics",
            lambda m: (m["key"] == name) & m["value"].isNotNull() & ~F.isnan(m["value"]),
        ),
        lambda m: m["value"],
    )
    return F.array_max(values)


def param_value(name: str):
    """The first value logged for parameter ``name``, null when absent."""
    return F.get(F.filter("params", lambda p: p["key"] == name), F.lit(0))["value"]


def best_run(runs: DataFrame, metric: str = "accuracy") -> DataFrame:
    """Per experiment, the finished run with the highest ``metric``.

    Ties go to the earlier start time, then to the smallest run_id. ``max_depth`` is
    the run's ``maxDepth`` parameter as an integer, null if absent or not an integer.
    """
    scored = runs.where(F.col("status") == "FINISHED").select(
        "experiment_id",
        "run_id",
        "start_time",
        metric_value(metric).alias("accuracy"),
        strict_int(param_value("maxDepth")).alias("max_depth"),
    ).where(F.col("accuracy").isNotNull())
    best = scored.groupBy("experiment_id").agg(
        F.min_by(
            F.struct("run_id", "start_time", "accuracy", "max_depth"),
            F.struct(
                (-F.col("accuracy")).alias("a"),
                F.unix_micros("start_time").alias("t"),
                F.col("run_id").alias("r"),
            ),
        ).alias("b")
    )
    return best.select(
        "experiment_id", "b.run_id", "b.start_time", "b.accuracy", "b.max_depth"
    )


def metric_history(runs: DataFrame) -> DataFrame:
    """One row per run and logged metric entry; runs without metrics give none."""
    return runs.select(
        "run_id",
        "experiment_id",
        "run_name",
        "status",
        "start_time",
        F.inline("metrics"),
    ).withColumnRenamed("key", "metric_key").withColumnRenamed("value", "metric_value")
