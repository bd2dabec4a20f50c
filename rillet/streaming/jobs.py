"""Continuous versions of the batch jobs, on Structured Streaming.

Every job reads its input as a file stream, keeps its progress in a checkpoint
folder and writes in a way that a replayed micro-batch cannot double: keyed upserts
(feature tables), whole-table replacement (the daily roll-up), or the file sink's
own commit log (appended incident and image rows). A restart with the same
checkpoint therefore neither loses nor repeats rows.

The functions start the query and return it; pass ``available_now=True`` to process
everything that is there and stop, as a scheduled run does.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rillet import fs
from rillet.operators.incidents import type_incidents
from rillet.operators.windows import time_range_filter
from rillet.plans import bike_jobs
from rillet.plans.feature_upkeep import DROPOFFS, PICKUPS, WindowGroup, add_trips
from rillet.sources import images
from rillet.store import TableStore


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None):
    """A stream of the Parquet files at ``path`` (a folder, or a single file).

    A single file is streamed from its folder with a name filter, since a file
    stream source watches folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder or "/")
    return reader.parquet(path)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute"
    )
    return writer.start()


def _keep_features_current(
    group: WindowGroup, trips: DataFrame, store: TableStore, checkpoint: str, start, end,
    lateness: str | None, available_now: bool,
) -> StreamingQuery:
    needed = [c for c in (group.zip_column, group.time_column, group.value_column) if c]
    in_range = time_range_filter(trips.select(*needed), group.time_column, start, end)

    def add(batch: DataFrame, batch_id: int) -> None:
        # Spark numbers the batches of each checkpoint, and repeats a number after a stop.
        add_trips(store, group, batch, f"{checkpoint}#{batch_id}", lateness)

    return _start(in_range.writeStream.foreachBatch(add), checkpoint, available_now)


def streaming_pickup_features(
    trips: DataFrame,
    store: TableStore,
    checkpoint: str,
    start: datetime | date | str | None,
    end: datetime | date | str | None,
    lateness: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the pickup feature table current from a stream of trips in ``[start, end)``.

    Each micro-batch is added to stored sums (see :mod:`rillet.plans.feature_upkeep`), so the
    stream itself keeps no state and no trip is dropped for being late, unless a
    ``lateness`` is given.
    """
    return _keep_features_current(
        PICKUPS, trips, store, checkpoint, start, end, lateness, available_now
    )


def streaming_dropoff_features(
    trips: DataFrame,
    store: TableStore,
    checkpoint: str,
    start: datetime | date | str | None,
    end: datetime | date | str | None,
    lateness: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the drop-off feature table current from a stream of trips in ``[start, end)``."""
    return _keep_features_current(
        DROPOFFS, trips, store, checkpoint, start, end, lateness, available_now
    )


def streaming_bike_daily(
    hours: DataFrame, store: TableStore, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the daily rental roll-up current from a stream of hourly records.

    The roll-up has one row per day, so each micro-batch replaces the whole daily
    table with the current totals; replaying a batch writes the same table again.
    """
    daily = bike_jobs.daily_rollup(hours)

    def replace(batch: DataFrame, batch_id: int) -> None:
        store.replace(bike_jobs.DAILY_TABLE, batch, bike_jobs.DAILY_COMMENT)

    writer = daily.writeStream.outputMode("complete").foreachBatch(replace)
    return _start(writer, checkpoint, available_now)


def streaming_incident_ingest(
    raw: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append typed incident rows to a Parquet table, each RowID once.

    Repeats are dropped against the keys seen so far (kept in the state store), and
    the file sink's commit log makes every micro-batch land exactly once.
    """
    typed = type_incidents(raw).dropDuplicates(["RowID"])
    writer = typed.writeStream.outputMode("append").format("parquet").option("path", table_path)
    return _start(writer, checkpoint, available_now)


def streaming_image_ingest(
    files: DataFrame, root: str, table_path: str, checkpoint: str, extension: str = "png",
    available_now: bool = True,
) -> StreamingQuery:
    """Decode class-folder images as their file rows arrive and append image rows."""
    rows = images.image_rows(images.select_class_files(files, root, extension))
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", table_path)
    return _start(writer, checkpoint, available_now)
