"""Streaming jobs: late rows counted, restarts neither lose nor repeat rows."""

from datetime import date, datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from rillet.operators.features import pickup_features
from rillet.plans import feature_jobs
from rillet.session import scratch_path
from rillet.store import TableStore
from rillet.streaming import jobs

RANGE = (date(2016, 1, 1), date(2016, 1, 31))


def _land_in_parts(df, folder, parts):
    """Write ``df`` as ``parts`` files in its stored order; return their paths."""
    ordered = df.withColumn("_seq", F.monotonically_increasing_id())
    n = ordered.count()
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    # A global ordering is fine here: the test's sample is small.
    ranked = ordered.withColumn("_rank", F.row_number().over(Window.orderBy("_seq")) - 1)
    paths = []
    for i in range(parts):
        chunk = ranked.where((F.col("_rank") >= bounds[i]) & (F.col("_rank") < bounds[i + 1]))
        path = f"{folder}/part{i:02d}"
        chunk.drop("_seq", "_rank").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_pickup_stream_with_restart_equals_batch(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/trips.parquet")
    root = scratch_path(spark, "test-stream")
    _land_in_parts(trips, f"{root}/landing", 6)
    store = TableStore(spark, f"{root}/store")

    def stream():
        return (spark.readStream.schema(trips.schema).option("maxFilesPerTrigger", 1)
                .parquet(f"{root}/landing/*"))

    q = jobs.streaming_pickup_features(stream(), store, f"{root}/ckpt", *RANGE)
    q.awaitTermination()
    first = store.read(feature_jobs.PICKUP_TABLE).count()
    q = jobs.streaming_pickup_features(stream(), store, f"{root}/ckpt", *RANGE)
    q.awaitTermination()
    got = store.read(feature_jobs.PICKUP_TABLE)
    want = pickup_features(trips, *RANGE)
    assert got.count() == first == want.count()
    diff = got.exceptAll(want).count() + want.exceptAll(got).count()
    assert diff == 0


def test_incident_stream_keeps_each_dispatch_once(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/fire_calls.parquet")
    root = scratch_path(spark, "test-ingest")
    _land_in_parts(raw, f"{root}/landing", 3)
    # A repeat of the whole first file arriving later, as a re-sent export would.
    spark.read.parquet(f"{root}/landing/part00").write.parquet(f"{root}/landing/part99")

    def stream():
        return (spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1)
                .parquet(f"{root}/landing/*"))

    jobs.streaming_incident_ingest(stream(), f"{root}/table", f"{root}/ckpt").awaitTermination()
    jobs.streaming_incident_ingest(stream(), f"{root}/table", f"{root}/ckpt").awaitTermination()
    table = spark.read.parquet(f"{root}/table")
    assert table.count() == raw.select("RowID").distinct().count()
    assert table.groupBy("RowID").count().where("count > 1").count() == 0


def _two_runs(start_query):
    """Run a stream to the end of its input twice with the same checkpoint (a restart)."""
    start_query().awaitTermination()
    start_query().awaitTermination()


def test_bike_daily_stream_restart_equals_batch(spark, data_root):
    from rillet.plans import bike_jobs

    hours = spark.read.parquet(f"{data_root}/odd/bike_hours.parquet")
    root = scratch_path(spark, "test-bike-stream")
    _land_in_parts(hours, f"{root}/landing", 4)
    store = TableStore(spark, f"{root}/store")

    def start():
        stream = (spark.readStream.schema(hours.schema).option("maxFilesPerTrigger", 1)
                  .parquet(f"{root}/landing/*"))
        return jobs.streaming_bike_daily(stream, store, f"{root}/ckpt")

    _two_runs(start)
    got = store.read(bike_jobs.DAILY_TABLE)
    want = bike_jobs.daily_rollup(hours)
    assert got.count() == want.count()
    a = {r.dteday: (r.cnt, round(r.temp or 0, 9)) for r in got.collect()}
    b = {r.dteday: (r.cnt, round(r.temp or 0, 9)) for r in want.collect()}
    assert a == b


def test_dropoff_stream_counts_late_rows(spark):
    from datetime import timezone

    from rillet.operators.features import dropoff_features

    utc = timezone.utc
    schema = "tpep_dropoff_datetime timestamp, dropoff_zip int"
    # Made-up drop-offs: the third file brings a row three days late and one far away.
    parts = [
        [(datetime(2016, 1, 10, 12, 5, tzinfo=utc), 1), (datetime(2016, 1, 10, 12, 20, tzinfo=utc), 1)],
        [(datetime(2016, 1, 14, 9, 0, tzinfo=utc), 2), (datetime(2016, 1, 14, 9, 1, tzinfo=utc), None)],
        [(datetime(2016, 1, 11, 12, 10, tzinfo=utc), 1), (datetime(2030, 1, 1, tzinfo=utc), 1)],
    ]
    root = scratch_path(spark, "test-dropoff-stream")
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/landing/p{i}")
    store = TableStore(spark, f"{root}/store")

    def start():
        stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
                  .parquet(f"{root}/landing/*"))
        return jobs.streaming_dropoff_features(stream, store, f"{root}/ckpt", *RANGE)

    _two_runs(start)
    everything = spark.createDataFrame([r for p in parts for r in p], schema)
    want = dropoff_features(everything, *RANGE)
    got = store.read(feature_jobs.DROPOFF_TABLE)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.count() == 4

    # With an explicit one-day lateness a row three days late is left out. Spark judges
    # lateness against the watermark of the previous batch, so a filler batch comes
    # between the newest rows and the late one.
    bounded_parts = parts[:2] + [
        [(datetime(2016, 1, 14, 10, 0, tzinfo=utc), 2)],
        [(datetime(2016, 1, 11, 12, 10, tzinfo=utc), 1)],
    ]
    for i, rows in enumerate(bounded_parts):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/late/p{i}")
    bounded = TableStore(spark, f"{root}/bounded")

    def start_bounded():
        stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
                  .parquet(f"{root}/late/*"))
        return jobs.streaming_dropoff_features(stream, bounded, f"{root}/ckpt-bounded", *RANGE,
                                               lateness="1 day")

    _two_runs(start_bounded)
    kept = bounded.read(feature_jobs.DROPOFF_TABLE).collect()
    late_window_end = 1452515400  # 2016-01-11 12:30 UTC
    assert all(r.ts != late_window_end for r in kept)
    assert sum(r.count_trips_window_30m_dropoff_zip for r in kept) == 5


def test_image_stream_processes_each_file_once(spark):
    from rillet.sources.images import image_rows, select_class_files
    from tests.pngs import png

    listing_schema = "path string, modificationTime timestamp, length bigint, content binary"
    root = scratch_path(spark, "test-image-stream")
    when = datetime(2020, 1, 1)
    batches = [
        [("/g/flowers/a/1.png", when, 0, bytearray(png([[(1, 2, 3)]])))],
        [("/g/flowers/b/2.png", when, 0, bytearray(png([[(7,)]]))),
         ("/g/flowers/b/x.txt", when, 0, bytearray(b"note"))],
    ]
    batches = [[(p, t, len(c), c) for p, t, _, c in b] for b in batches]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, listing_schema).coalesce(1).write.parquet(f"{root}/in/p{i}")

    def start():
        stream = (spark.readStream.schema(listing_schema).option("maxFilesPerTrigger", 1)
                  .parquet(f"{root}/in/*"))
        return jobs.streaming_image_ingest(stream, "/g/flowers", f"{root}/table", f"{root}/ckpt")

    _two_runs(start)
    got = spark.read.parquet(f"{root}/table")
    listing = spark.createDataFrame([r for b in batches for r in b], listing_schema)
    want = image_rows(select_class_files(listing, "/g/flowers"))
    assert got.count() == 2
    assert got.exceptAll(want).count() == 0
