"""Queries over the recorded run history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.operators import runs as run_ops
from rillet.sources.tables import read_table


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "runs")


def latest_run_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently started run of each experiment, answered in SQL over a view."""
    return run_ops.latest_run(spark, _runs(spark, data_dir))


LATEST_RUN_QUERY_SQL = """
SELECT experiment_id, run_id, run_name, status, start_time FROM runs
QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY start_time DESC, run_id) = 1
"""


def best_run_per_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The finished run with the highest accuracy in each experiment."""
    return run_ops.best_run(_runs(spark, data_dir))


BEST_RUN_PER_EXPERIMENT_SQL = """
WITH s AS (
  SELECT experiment_id, run_id, start_time,
         (SELECT max(m.value) FROM unnest(metrics) t(m)
          WHERE m.key = 'accuracy' AND m.value IS NOT NULL AND NOT isnan(m.value)) AS accuracy,
         (SELECT CASE WHEN regexp_matches(p.value, '^[+-]?[0-9]+$') THEN TRY_CAST(p.value AS INTEGER) END
          FROM unnest(params) WITH ORDINALITY t(p, i) WHERE p.key = 'maxDepth' ORDER BY i LIMIT 1)
             AS max_depth
  FROM runs WHERE status = 'FINISHED')
SELECT experiment_id, run_id, start_time, accuracy, max_depth FROM s
WHERE accuracy IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY accuracy DESC, start_time, run_id) = 1
"""


def run_metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run and logged metric."""
    return run_ops.metric_history(_runs(spark, data_dir))


RUN_METRIC_HISTORY_SQL = """
SELECT run_id, experiment_id, run_name, status, start_time,
       m.key AS metric_key, m.value AS metric_value
FROM runs, unnest(metrics) t(m)
"""
