"""The run history: one row per training run, appended as runs finish.

A run has an id, its experiment, a name, a status, start and end times, lists of
parameters and metrics, free-form tags, the files its model consists of, and the
location of the model. The history is a Parquet folder and readable as a table.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from rillet import fs
from rillet.session import checkpoint_root, scratch_path

KEY_VALUE = ArrayType(StructType([StructField("key", StringType()), StructField("value", StringType())]))
KEY_METRIC = ArrayType(StructType([StructField("key", StringType()), StructField("value", DoubleType())]))
ARTIFACTS = ArrayType(StructType([StructField("path", StringType()), StructField("length", LongType())]))

RUN_SCHEMA = StructType(
    [
        StructField("run_id", StringType(), False),
        StructField("experiment_id", StringType()),
        StructField("run_name", StringType()),
        StructField("status", StringType()),
        StructField("start_time", TimestampType()),
        StructField("end_time", TimestampType()),
        StructField("params", KEY_VALUE),
        StructField("metrics", KEY_METRIC),
        StructField("artifact_uri", StringType()),
        StructField("tags", KEY_VALUE),
        StructField("artifacts", ARTIFACTS),
    ]
)


@dataclass
class RunRecord:
    """What a finished run logs."""

    experiment_id: str
    run_name: str
    start_time: datetime
    params: dict[str, str] = field(default_factory=dict)
    metrics: dict[str, float] = field(default_factory=dict)
    tags: dict[str, str] = field(default_factory=dict)
    artifact_uri: str | None = None
    artifacts: list[tuple[str, int]] = field(default_factory=list)
    status: str = "FINISHED"
    end_time: datetime | None = None
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)


def now_utc() -> datetime:
    return datetime.now(timezone.utc)


def conform(runs: DataFrame) -> DataFrame:
    """Bring a run table to the history's columns; missing tags and files become empty."""
    cols = []
    for f in RUN_SCHEMA.fields:
        if f.name in runs.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, ArrayType):
            cols.append(F.array().cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return runs.select(*cols)


def record_frame(spark: SparkSession, record: RunRecord) -> DataFrame:
    """The one-row frame of ``record``."""
    row = (
        record.run_id,
        record.experiment_id,
        record.run_name,
        record.status,
        record.start_time,
        record.end_time or now_utc(),
        [(k, str(v)) for k, v in sorted(record.params.items())],
        [(k, float(v)) for k, v in sorted(record.metrics.items())],
        record.artifact_uri,
        [(k, str(v)) for k, v in sorted(record.tags.items())],
        [(p, int(n)) for p, n in record.artifacts],
    )
    return spark.createDataFrame([row], RUN_SCHEMA)


def append_run(history_path: str, run: DataFrame) -> None:
    """Append one run row to the history folder."""
    conform(run).write.mode("append").parquet(history_path)


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    return spark.read.schema(RUN_SCHEMA).parquet(history_path)


@dataclass
class ModelHome:
    """A folder of saved models with the history of the runs that made them."""

    spark: SparkSession
    root: str

    @classmethod
    def new(cls, spark: SparkSession) -> ModelHome:
        """An empty home of its own."""
        return cls(spark, scratch_path(spark, "models"))

    @classmethod
    def shared(cls, spark: SparkSession, data_dir: str) -> ModelHome:
        """The home that all jobs over one data folder share, below the checkpoint folder."""
        place = hashlib.md5(data_dir.rstrip("/").encode()).hexdigest()
        return cls(spark, f"{checkpoint_root(spark)}/rillet/shared-models/{place}")

    @property
    def history_path(self) -> str:
        return f"{self.root}/runs"

    def new_model_path(self) -> str:
        return f"{self.root}/model-{uuid.uuid4().hex}"

    def record(self, run: RunRecord) -> None:
        """Append a finished run to the history."""
        run.end_time = run.end_time or now_utc()
        append_run(self.history_path, record_frame(self.spark, run))

    def history(self) -> DataFrame:
        return read_history(self.spark, self.history_path)

    def newest_model(self, experiment_id: str) -> str | None:
        """Where the model of the experiment's latest finished run lies; None without one."""
        if not fs.exists(self.spark, self.history_path):
            return None
        usable = (F.col("experiment_id") == experiment_id) & (F.col("status") == "FINISHED")
        found = (
            self.history()
            .where(usable & F.col("artifact_uri").isNotNull())
            .agg(F.max_by("artifact_uri", F.struct("start_time", "run_id")))
            .first()[0]
        )
        return found if found and fs.exists(self.spark, found) else None
