"""Queries over the incident dispatch export: typing, modelling inputs, summaries, model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.ml import run_history
from rillet.ml.categories import attach_index, category_index
from rillet.ml.run_history import ModelHome
from rillet.ml.splits import hash_split, random_split
from rillet.operators import incidents
from rillet.plans import fire_jobs
from rillet.session import cut_lineage
from rillet.sources.tables import read_table

CATEGORY_INPUTS = ["CallType", "UnitType"]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fire_calls")


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.type_incidents(_raw(spark, data_dir))


def fire_calls_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export with its 34 declared types applied; unparseable values are null."""
    return _typed(spark, data_dir)


def _int_sql(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '^[+-]?[0-9]+$') THEN TRY_CAST({c} AS INTEGER) END"


def _date_sql(c: str) -> str:
    return f"""CASE WHEN regexp_matches({c}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$')
        THEN try_strptime({c}, '%m/%d/%Y')::TIMESTAMP AT TIME ZONE 'UTC' END"""


def _ts_sql(c: str) -> str:
    return f"""CASE WHEN regexp_matches({c},
        '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}} (AM|PM)$')
        THEN try_strptime({c}, '%m/%d/%Y %I:%M:%S %p')::TIMESTAMP AT TIME ZONE 'UTC' END"""


def _typed_sql() -> str:
    cols = []
    for name, kind in incidents.declared_columns():
        c = f"NULLIF({name}, '')"
        if name in incidents.DATE_COLUMNS:
            cols.append(f"{_date_sql(c)} AS {name}")
        elif name in incidents.TIMESTAMP_COLUMNS:
            cols.append(f"{_ts_sql(c)} AS {name}")
        elif kind == "INTEGER":
            cols.append(f"{_int_sql(c)} AS {name}")
        elif kind == "BOOLEAN":
            cols.append(
                f"CASE lower({c}) WHEN 'true' THEN true WHEN 'false' THEN false END AS {name}"
            )
        else:
            cols.append(f"{c} AS {name}")
    return "SELECT " + ",\n       ".join(cols) + "\nFROM fire_calls"


FIRE_CALLS_TYPED_LOAD_SQL = _typed_sql()


def csv_text_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export as text columns named by its header; empty text becomes null."""
    return incidents.text_columns(_raw(spark, data_dir))


CSV_TEXT_LOAD_SQL = "SELECT " + ", ".join(
    f"NULLIF({n}, '') AS {n}" for n, _ in incidents.declared_columns()
) + " FROM fire_calls"


def fire_training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight-column modelling table, one row per dispatch."""
    return incidents.training_frame(_typed(spark, data_dir))


_FRAME_SQL = f"""
SELECT RowID, CallType, {_int_sql("StationArea")} AS StationArea, FinalPriority,
       NumberofAlarms AS NumberOfAlarms, UnitType, DispatchDtTm,
       CAST(epoch(DispatchDtTm) - epoch(ReceivedDtTm) AS BIGINT) AS response_seconds,
       CAST(ALSUnit AS INTEGER) AS ALSUnit
FROM ({FIRE_CALLS_TYPED_LOAD_SQL})
"""

FIRE_TRAINING_FRAME_SQL = f"""
SELECT CallType, StationArea, FinalPriority, NumberOfAlarms, UnitType, DispatchDtTm,
       response_seconds, ALSUnit FROM ({_FRAME_SQL})
"""


def fire_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded random 80/20 split of the labelled modelling rows: RowID and split."""
    frame = incidents.training_frame(_typed(spark, data_dir), keep_row_id=True)
    labelled = frame.where(F.col("ALSUnit").isNotNull())
    return random_split(labelled, 0.8, 0.2, seed=16).select("RowID", "split")


def fire_hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 80/20 split keyed on the dispatch id: RowID and split."""
    frame = incidents.training_frame(_typed(spark, data_dir), keep_row_id=True)
    labelled = frame.where(F.col("ALSUnit").isNotNull())
    return hash_split(labelled, "RowID", seed=16, train_share=0.8).select("RowID", "split")


FIRE_HASH_SPLIT_SQL = f"""
SELECT RowID,
       CASE WHEN ('0x' || substr(md5('16:' || RowID), 1, 8))::UBIGINT < 0.8 * 4294967296
            THEN 'train' ELSE 'test' END AS split
FROM ({_FRAME_SQL}) WHERE ALSUnit IS NOT NULL
"""


def category_index_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency indexes of call type and unit type over all modelling rows."""
    return category_index(fire_training_frame(spark, data_dir), CATEGORY_INPUTS)


CATEGORY_INDEX_SQL = f"""
WITH f AS ({FIRE_TRAINING_FRAME_SQL}),
c AS (SELECT 'CallType' AS column_name, CallType AS value, count(*) AS n_rows
      FROM f WHERE CallType IS NOT NULL GROUP BY ALL
      UNION ALL
      SELECT 'UnitType', UnitType, count(*) FROM f WHERE UnitType IS NOT NULL GROUP BY ALL)
SELECT column_name, value, n_rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value) - 1 AS INTEGER)
           AS idx
FROM c
"""


def fire_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five model inputs per usable dispatch, as doubles, in the model's order."""
    frame = incidents.training_frame(_typed(spark, data_dir), keep_row_id=True)
    index = cut_lineage(
        category_index(incidents.training_frame(_typed(spark, data_dir)), CATEGORY_INPUTS)
    )
    usable = frame.where(
        F.col("StationArea").isNotNull()
        & F.col("FinalPriority").isNotNull()
        & F.col("response_seconds").isNotNull()
    )
    with_call = attach_index(usable, index, "CallType", "call_type_idx")
    with_both = attach_index(with_call, index, "UnitType", "unit_type_idx")
    return with_both.select(
        "RowID",
        "call_type_idx",
        "unit_type_idx",
        F.col("StationArea").cast("double").alias("station_area"),
        F.col("FinalPriority").cast("double").alias("final_priority"),
        F.col("response_seconds").cast("double").alias("response_seconds"),
    )


FIRE_FEATURE_VECTORS_SQL = f"""
WITH f AS ({_FRAME_SQL}), i AS ({CATEGORY_INDEX_SQL})
SELECT f.RowID, CAST(ci.idx AS DOUBLE) AS call_type_idx, CAST(ui.idx AS DOUBLE) AS unit_type_idx,
       CAST(f.StationArea AS DOUBLE) AS station_area,
       CAST(f.FinalPriority AS DOUBLE) AS final_priority,
       CAST(f.response_seconds AS DOUBLE) AS response_seconds
FROM f
JOIN i ci ON ci.column_name = 'CallType' AND ci.value = f.CallType
JOIN i ui ON ui.column_name = 'UnitType' AND ui.value = f.UnitType
WHERE f.StationArea IS NOT NULL AND f.FinalPriority IS NOT NULL
  AND f.response_seconds IS NOT NULL
"""


def response_time_by_call_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, timed rows, mean and largest response seconds per call type."""
    return incidents.response_time_by_call_type(fire_training_frame(spark, data_dir))


RESPONSE_TIME_BY_CALL_TYPE_SQL = f"""
SELECT CallType, count(*) AS n_rows, count(response_seconds) AS n_timed,
       avg(response_seconds) AS mean_response_seconds,
       max(response_seconds) AS max_response_seconds
FROM ({FIRE_TRAINING_FRAME_SQL}) GROUP BY CallType
"""


def response_time_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile response seconds per call type."""
    return incidents.response_time_quantiles(fire_training_frame(spark, data_dir))


def calls_per_type_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatches and distinct calls per call type and day of receipt."""
    return incidents.calls_per_type_per_day(_typed(spark, data_dir))


CALLS_PER_TYPE_PER_DAY_SQL = f"""
SELECT CallType, CAST(ReceivedDtTm AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS dispatches, count(DISTINCT CallNumber) AS calls
FROM ({FIRE_CALLS_TYPED_LOAD_SQL}) WHERE ReceivedDtTm IS NOT NULL
GROUP BY ALL
"""


def call_timeline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per call: units sent, first dispatch and arrival, seconds until arrival."""
    return incidents.call_timeline(_typed(spark, data_dir))


CALL_TIMELINE_TABLE_SQL = f"""
SELECT CallNumber, count(DISTINCT RowID) AS n_units, min(ReceivedDtTm) AS received,
       min(DispatchDtTm) AS first_dispatch, min(OnSceneDtTm) AS first_on_scene,
       max(AvailableDtTm) AS last_available,
       CAST(epoch(min(OnSceneDtTm)) - epoch(min(ReceivedDtTm)) AS BIGINT) AS seconds_to_arrival,
       count(DISTINCT RowID) FILTER (TransportDtTm IS NOT NULL) AS n_transports
FROM ({FIRE_CALLS_TYPED_LOAD_SQL}) GROUP BY CallNumber
"""


def units_busy_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: units out, their busy seconds, and when the most of them were out at once."""
    return incidents.units_busy_per_day(_typed(spark, data_dir))


UNITS_BUSY_PER_DAY_SQL = f"""
WITH calls AS (
    SELECT DISTINCT ON (RowID) coalesce('u' || UnitID, '') AS unit,
           epoch(DispatchDtTm)::BIGINT AS s, epoch(AvailableDtTm)::BIGINT AS e
    FROM ({FIRE_CALLS_TYPED_LOAD_SQL})
    WHERE epoch(AvailableDtTm) > epoch(DispatchDtTm)
      AND epoch(AvailableDtTm) <= epoch(DispatchDtTm) + 86400),
parts AS (
    SELECT unit, d, greatest(s, d * 86400) AS s, least(e, (d + 1) * 86400) AS e
    FROM (SELECT *, unnest(range(s // 86400, (e - 1) // 86400 + 1)) AS d FROM calls)),
marked AS (
    SELECT *, coalesce(s > max(e) OVER (PARTITION BY unit, d ORDER BY s, e
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS apart
    FROM parts),
stretches AS (
    SELECT unit, d, min(s) AS s, max(e) AS e
    FROM (SELECT *, sum(apart::INTEGER) OVER (PARTITION BY unit, d ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS k
          FROM marked) GROUP BY unit, d, k),
peaks AS (
    SELECT a.d, a.s, count(DISTINCT b.unit) AS n
    FROM (SELECT DISTINCT d, s FROM stretches) a JOIN stretches b ON a.d = b.d AND b.s <= a.s AND a.s < b.e
    GROUP BY a.d, a.s)
SELECT CAST(DATE '1970-01-01' + CAST(t.d AS INTEGER) AS DATE) AS day, n_units, busy_seconds, peak_units,
       to_timestamp(peak_start) AS peak_start
FROM (SELECT d, count(DISTINCT unit) AS n_units, CAST(sum(e - s) AS BIGINT) AS busy_seconds
      FROM stretches GROUP BY d) t
JOIN (SELECT d, max(n) AS peak_units, arg_min(s, (-n, s)) AS peak_start FROM peaks GROUP BY d) p USING (d)
"""


def label_rate_by_unit_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of dispatches labelled advanced life support per unit type and priority."""
    return incidents.label_rate_by_unit_type(fire_training_frame(spark, data_dir))


LABEL_RATE_BY_UNIT_TYPE_SQL = f"""
SELECT UnitType, FinalPriority, count(*) AS n_rows, count(ALSUnit) AS n_labelled,
       avg(ALSUnit) AS als_share
FROM ({FIRE_TRAINING_FRAME_SQL}) GROUP BY ALL
"""


def fire_model_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate, save and record the depth-3 tree; the recorded run's summary."""
    home = ModelHome.shared(spark, data_dir)
    run = fire_jobs.train_dispatch_model(spark, _typed(spark, data_dir), home)
    return fire_jobs.run_summary(home.history(), run.run_id)


def fire_model_hash_split_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and record the tree on the key-hashed 80/20 split; the run's summary.

    Which rows train depends only on each dispatch id, so the split sizes repeat
    exactly whatever the partitioning.
    """
    home = ModelHome.new(spark)
    run = fire_jobs.train_dispatch_model(spark, _typed(spark, data_dir), home, split="hash")
    return fire_jobs.run_summary(home.history(), run.run_id)


def fire_model_tuning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trees of depth 2, 3, 5 and 8 on held-out dispatches and save the best."""
    home = ModelHome.shared(spark, data_dir)
    return fire_jobs.tune_dispatch_model(spark, _typed(spark, data_dir), home, [2, 3, 5, 8])


def fire_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every dispatch with the newest model that the training job saved."""
    home = ModelHome.shared(spark, data_dir)
    return fire_jobs.score_with_newest_model(_typed(spark, data_dir), home)


def run_log_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run history after a training run logged automatically into it.

    The history starts from the recorded runs; the new run adds every stage
    parameter, classification metrics, tags and the saved model's file list.
    """
    home = ModelHome.new(spark)
    run_history.append_run(home.history_path, read_table(spark, data_dir, "runs"))
    fire_jobs.train_dispatch_model(spark, _typed(spark, data_dir), home, autolog=True)
    return home.history()


# One typed row per dispatch: repeats of a RowID are exact copies.
FIRE_CALLS_DEDUPLICATED_SQL = f"SELECT DISTINCT * FROM ({FIRE_CALLS_TYPED_LOAD_SQL})"
