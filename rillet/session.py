"""Session helpers: the shared scratch folder and results kept there.

Intermediate results that must survive a lost executor (staged merge inputs, frozen
splits, stream checkpoints) are written under the folder the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without that setting gets a
folder of its own, so that tests and laptops work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir``. When it is unset and the master is local, a
    fresh folder is created and registered as the session's checkpoint folder; on a
    cluster an unset value is an error, since a machine-local folder would not be
    visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rillet-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/rillet/{purpose}-{uuid.uuid4().hex}"


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new scratch folder and read it back.

    This computes ``df`` once, cuts its lineage (a lost executor re-reads the staged
    files instead of recomputing upstream shuffles) and lets later steps scan it
    several times.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there."""
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)
