"""Batch jobs: reruns after a stop, CSV sources, the rental tables job."""

from datetime import date

from pyspark.sql import functions as F

from rillet.operators.features import pickup_features
from rillet.plans import bike_jobs, feature_jobs
from rillet.session import scratch_path
from rillet.sources.csv import csv_declared, csv_inferred, csv_strings
from rillet.store import TableStore

RANGE = (date(2016, 1, 1), date(2016, 1, 31))


def test_feature_job_rerun_after_partial_write(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/trips.parquet")
    store = TableStore(spark, scratch_path(spark, "test-restart"))
    features = pickup_features(trips, *RANGE)
    # What a write stopped half way leaves: some files with wrong values, no metadata.
    stale = features.where(F.col("zip") % 2 == 0).withColumn(
        "count_trips_window_1h_pickup_zip", F.lit(-1))
    stale.write.partitionBy("yyyy_mm").parquet(store.table_path(feature_jobs.PICKUP_TABLE))
    feature_jobs.pickup_feature_job(store, trips, *RANGE)
    once = store.read(feature_jobs.PICKUP_TABLE)
    assert once.exceptAll(features).count() == 0 and features.exceptAll(once).count() == 0
    feature_jobs.pickup_feature_job(store, trips, *RANGE)
    again = store.read(feature_jobs.PICKUP_TABLE)
    assert again.exceptAll(features).count() == 0 and again.count() == features.count()


def test_backfill_resumes_and_recomputes(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/trips.parquet")
    months = date(2015, 12, 1), date(2016, 2, 1)
    store = TableStore(spark, scratch_path(spark, "test-backfill"))
    # January first, then a longer range that begins earlier: as one clean run.
    feature_jobs.monthly_pickup_backfill(store, trips, date(2016, 1, 1), date(2016, 1, 1))
    full = feature_jobs.monthly_pickup_backfill(store, trips, *months, run_id="a")
    fresh = TableStore(spark, scratch_path(spark, "test-backfill"))
    clean = feature_jobs.monthly_pickup_backfill(fresh, trips, *months)
    assert full.exceptAll(clean).count() == 0 and clean.exceptAll(full).count() == 0

    dearer = trips.withColumn("fare_amount", F.col("fare_amount") + 1)
    before = full.agg(F.sum("mean_fare_window_1h_pickup_zip")).first()[0]
    # The same run has nothing left to do; a new one takes the corrected fares.
    same = feature_jobs.monthly_pickup_backfill(store, dearer, *months, run_id="a")
    assert same.agg(F.sum("mean_fare_window_1h_pickup_zip")).first()[0] == before
    new = feature_jobs.monthly_pickup_backfill(store, dearer, *months)
    assert new.agg(F.sum("mean_fare_window_1h_pickup_zip")).first()[0] > before


def test_bike_job_rerun_replaces_tables(spark, data_root):
    hours = spark.read.parquet(f"{data_root}/odd/bike_hours.parquet")
    store = TableStore(spark, scratch_path(spark, "test-bikes"))
    first = bike_jobs.run_bike_tables_job(store, hours).collect()
    second = bike_jobs.run_bike_tables_job(store, hours).collect()
    assert sorted(map(repr, first)) == sorted(map(repr, second))
    assert store.read(bike_jobs.HOURLY_TABLE).count() == hours.count()
    assert store.describe(bike_jobs.DAILY_TABLE)["description"] == bike_jobs.DAILY_COMMENT


def test_csv_sources(spark):
    folder = scratch_path(spark, "test-csv")
    # Made-up people for the test, including a quoted comma and a bad age.
    text = 'Name,Age,Location\nAnn,31,"Oslo, NO"\nBo,x,Lima\n'
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(folder)
    assert [tuple(r) for r in csv_strings(spark, folder).collect()] == [
        ("Ann", "31", "Oslo, NO"), ("Bo", "x", "Lima")]
    typed = csv_declared(spark, folder, "who STRING, years INT, place STRING")
    assert typed.columns == ["who", "years", "place"]
    assert [r.years for r in typed.collect()] == [31, None]
    inferred = csv_inferred(spark, folder)
    assert dict(inferred.dtypes)["Age"] == "string"


def test_export_round_trips_through_csv(spark, data_root):
    from rillet.operators.incidents import INCIDENT_SCHEMA, text_columns, type_incidents
    from rillet.sources.csv import write_csv

    raw = spark.read.parquet(f"{data_root}/odd/fire_calls.parquet")
    folder = scratch_path(spark, "test-export-csv")
    write_csv(raw, folder)
    back = text_columns(csv_strings(spark, folder))
    want = text_columns(raw)
    assert back.columns == want.columns
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    typed_from_csv = type_incidents(text_columns(csv_declared(
        spark, folder, INCIDENT_SCHEMA.replace("INTEGER", "STRING").replace("BOOLEAN", "STRING"))))
    typed = type_incidents(raw)
    assert typed_from_csv.exceptAll(typed).count() == 0


def test_sheet_import_job_stores_rows_and_rejects(spark):
    from rillet.plans import sheet_jobs

    fetched = spark.createDataFrame(
        [("ok", 1, ["a", "b"]), ("ok", 2, ["1"]), ("bad", 1, ["a"]), ("bad", 2, ["1", "2"])],
        "sheet_id string, row_no int, cells array<string>",
    )
    store = TableStore(spark, scratch_path(spark, "test-sheets"))
    rows = sheet_jobs.sheet_import_job(store, fetched)
    assert sorted((r.col_no, r.value) for r in rows.collect()) == [(1, "1"), (2, "")]
    rejects = store.read(sheet_jobs.REJECTS_TABLE).collect()
    assert [(r.sheet_id, r.reason) for r in rejects] == [("bad", "too_wide")]


def test_range_source(spark):
    from rillet.sources.tables import range_source

    assert [r.id for r in range_source(spark, 1, 10).collect()] == list(range(1, 10))


def test_feature_job_after_killed_process(spark, sf001):
    """A job process killed while writing leaves a store that a rerun repairs."""
    import os
    import signal
    import subprocess
    import sys
    import textwrap
    import time

    root = scratch_path(spark, "test-killed")
    table = f"{root}/feature_store_taxi.db/trip_pickup_features"
    script = textwrap.dedent(f"""
        from datetime import date
        from pyspark.sql import SparkSession
        from rillet.plans import feature_jobs
        from rillet.store import TableStore
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .getOrCreate())
        trips = spark.read.parquet("{sf001}/trips.parquet")
        feature_jobs.pickup_feature_job(TableStore(spark, "{root}"), trips,
                                        date(2016, 1, 1), date(2016, 1, 31))
    """)
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo)
    child = subprocess.Popen([sys.executable, "-c", script], env=env,
                             stdout=subprocess.DEVNULL, stderr=subprocess.DEVNULL)
    deadline = time.time() + 120
    while time.time() < deadline and child.poll() is None and not os.path.exists(table):
        time.sleep(0.05)
    killed = child.poll() is None
    if killed:
        os.kill(child.pid, signal.SIGKILL)
    code = child.wait(timeout=60)
    print(f"child {'killed while writing' if killed else 'finished'} after "
          f"{time.time() - deadline + 120:.1f}s, exit {code}")

    trips_df = spark.read.parquet(f"{sf001}/trips.parquet")
    store = TableStore(spark, root)
    want = pickup_features(trips_df, *RANGE)
    for _ in range(2):
        got = feature_jobs.pickup_feature_job(store, trips_df, *RANGE)
        assert got.count() == want.count()
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
