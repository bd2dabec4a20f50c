"""Queries over raw taxi trips: window aggregates, feature jobs, validation, sketches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.ml.run_history import ModelHome
from rillet.operators import trip_quality
from rillet.operators.features import trips_with_lost_windows
from rillet.operators.windows import (
    sliding_window_mean_count,
    tumbling_window_agg,
    utc_instant,
)
from rillet.plans import feature_jobs, forecast_jobs, trip_checks
from rillet.plans.correction_jobs import correct_pickup_features
from rillet.session import scratch_path
from rillet.sources.tables import read_table
from rillet.store import TableStore

# The feature jobs' scheduled range: January 2016, end date excluded.
JANUARY_2016 = (date(2016, 1, 1), date(2016, 1, 31))
TRIP_COLUMNS = [
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "trip_distance",
    "fare_amount",
    "pickup_zip",
    "dropoff_zip",
]


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips")


def new_store(spark: SparkSession, purpose: str) -> TableStore:
    """An empty store in a new folder under the checkpoint folder."""
    return TableStore(spark, scratch_path(spark, purpose))


# -- window aggregates over all trips ---------------------------------------------


def sliding_window_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean fare per pickup zip, one-hour windows sliding by 15 minutes."""
    w = sliding_window_mean_count(
        _trips(spark, data_dir),
        "pickup_zip",
        "tpep_pickup_datetime",
        "fare_amount",
        "1 hour",
        "15 minutes",
    )
    return w.select(
        "pickup_zip",
        "window_start",
        "window_end",
        F.col("mean_value").alias("mean_fare"),
        F.col("row_count").alias("trip_count"),
    )


SLIDING_WINDOW_AGG_SQL = """
SELECT pickup_zip,
       make_timestamptz(w * 900000000) AS window_start,
       make_timestamptz(w * 900000000 + 3600000000) AS window_end,
       avg(fare_amount) AS mean_fare,
       count(*) AS trip_count
FROM (SELECT pickup_zip, fare_amount,
             (epoch_us(tpep_pickup_datetime) // 900000000) - k AS w
      FROM trips, range(0, 4) r(k)
      WHERE tpep_pickup_datetime IS NOT NULL)
GROUP BY pickup_zip, w
"""


def tumbling_window_agg_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per drop-off zip over back-to-back 30-minute windows."""
    return tumbling_window_agg(
        _trips(spark, data_dir).select("dropoff_zip", "tpep_dropoff_datetime"),
        "dropoff_zip",
        "tpep_dropoff_datetime",
        "30 minutes",
    )


TUMBLING_WINDOW_AGG_SQL = """
SELECT dropoff_zip,
       make_timestamptz(w * 1800000000) AS window_start,
       make_timestamptz(w * 1800000000 + 1800000000) AS window_end,
       count(*) AS trip_count
FROM (SELECT dropoff_zip, epoch_us(tpep_dropoff_datetime) // 1800000000 AS w
      FROM trips WHERE tpep_dropoff_datetime IS NOT NULL)
GROUP BY dropoff_zip, w
"""


# -- feature jobs ---------------------------------------------------------------


def pickup_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled pickup feature job for January 2016, run on a new store."""
    store = new_store(spark, "feature-store")
    return feature_jobs.pickup_feature_job(store, _trips(spark, data_dir), *JANUARY_2016)


def pickup_features_sql(start: str, end: str) -> str:
    return f"""
SELECT pickup_zip AS zip,
       CAST((w * 900 + 3600) AS INTEGER) AS ts,
       strftime(make_timestamp((w * 900 + 3600) * 1000000), '%Y-%m') AS yyyy_mm,
       CAST(avg(fare_amount) AS FLOAT) AS mean_fare_window_1h_pickup_zip,
       CAST(count(*) AS INTEGER) AS count_trips_window_1h_pickup_zip
FROM (SELECT pickup_zip, fare_amount, epoch(tpep_pickup_datetime)::BIGINT // 900 - k AS w
      FROM trips, range(0, 4) r(k)
      WHERE tpep_pickup_datetime >= TIMESTAMPTZ '{start} 00:00:00+00'
        AND tpep_pickup_datetime < TIMESTAMPTZ '{end} 00:00:00+00')
GROUP BY pickup_zip, w
"""


PICKUP_FEATURE_JOB_SQL = pickup_features_sql("2016-01-01", "2016-01-31")


def dropoff_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled drop-off feature job for January 2016, run on a new store."""
    store = new_store(spark, "feature-store")
    return feature_jobs.dropoff_feature_job(store, _trips(spark, data_dir), *JANUARY_2016)


DROPOFF_FEATURE_JOB_SQL = """
SELECT dropoff_zip AS zip,
       CAST(e AS INTEGER) AS ts,
       strftime(make_timestamp(e * 1000000), '%Y-%m') AS yyyy_mm,
       CAST(count(*) AS INTEGER) AS count_trips_window_30m_dropoff_zip,
       CAST(dayofweek(timezone('America/New_York', to_timestamp(e))) IN (0, 6) AS INTEGER)
           AS dropoff_is_weekend
FROM (SELECT dropoff_zip, (epoch(tpep_dropoff_datetime)::BIGINT // 1800) * 1800 + 1800 AS e
      FROM trips
      WHERE tpep_dropoff_datetime >= TIMESTAMPTZ '2016-01-01 00:00:00+00'
        AND tpep_dropoff_datetime < TIMESTAMPTZ '2016-01-31 00:00:00+00')
GROUP BY dropoff_zip, e
"""


def feature_table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the pickup table twice on a new store; the second call writes nothing."""
    store = new_store(spark, "feature-store")
    trips = _trips(spark, data_dir)
    feature_jobs.create_pickup_table(store, trips, *JANUARY_2016)
    feature_jobs.create_pickup_table(store, trips, date(2016, 2, 1), date(2016, 3, 1))
    return store.read(feature_jobs.PICKUP_TABLE)


FEATURE_TABLE_CREATE_SQL = PICKUP_FEATURE_JOB_SQL


def feature_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """January features, then 25 January to February merged over them by key."""
    store = new_store(spark, "feature-store")
    trips = _trips(spark, data_dir)
    feature_jobs.pickup_feature_job(store, trips, date(2016, 1, 1), date(2016, 2, 1))
    return feature_jobs.pickup_feature_job(store, trips, date(2016, 1, 25), date(2016, 3, 1))


FEATURE_INCREMENTAL_MERGE_SQL = f"""
WITH a AS ({pickup_features_sql("2016-01-01", "2016-02-01")}),
     b AS ({pickup_features_sql("2016-01-25", "2016-03-01")})
SELECT * FROM b
UNION ALL
SELECT a.* FROM a
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.zip IS NOT DISTINCT FROM a.zip AND b.ts = a.ts)
"""


def feature_monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup features merged month by month from December 2015 to April 2016."""
    store = new_store(spark, "feature-store")
    return feature_jobs.monthly_pickup_backfill(
        store, _trips(spark, data_dir), date(2015, 12, 1), date(2016, 4, 1)
    )


def _backfill_sql() -> str:
    months = ["2015-12-01", "2016-01-01", "2016-02-01", "2016-03-01", "2016-04-01", "2016-05-01"]
    parts = [
        f"SELECT {i} AS run, * FROM ({pickup_features_sql(months[i], months[i + 1])})"
        for i in range(5)
    ]
    runs = "\nUNION ALL\n".join(parts)
    return f"""
SELECT zip, ts, yyyy_mm, mean_fare_window_1h_pickup_zip, count_trips_window_1h_pickup_zip
FROM ({runs})
QUALIFY row_number() OVER (PARTITION BY zip, ts ORDER BY run DESC) = 1
"""


FEATURE_MONTHLY_BACKFILL_SQL = _backfill_sql()


def feature_lookup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """All trips with the stored pickup and drop-off features of their zips and times."""
    store = new_store(spark, "feature-store")
    trips = _trips(spark, data_dir).select(*TRIP_COLUMNS)
    return feature_jobs.look_up_trip_features(store, trips)


FEATURE_LOOKUP_BY_KEY_SQL = """
WITH p AS (
    SELECT pickup_zip AS zip, w * 900 + 3600 AS ts, CAST(avg(fare_amount) AS FLOAT) AS mean_fare,
           CAST(count(*) AS INTEGER) AS n
    FROM (SELECT pickup_zip, fare_amount,
                 CAST(floor(epoch(tpep_pickup_datetime) / 900) AS BIGINT) - k AS w
          FROM trips, range(0, 4) r(k) WHERE tpep_pickup_datetime IS NOT NULL)
    GROUP BY pickup_zip, w),
d AS (
    SELECT dropoff_zip AS zip, e AS ts, CAST(count(*) AS INTEGER) AS n,
           CAST(dayofweek(timezone('America/New_York', to_timestamp(e))) IN (0, 6) AS INTEGER) AS weekend
    FROM (SELECT dropoff_zip,
                 (CAST(floor(epoch(tpep_dropoff_datetime) / 1800) AS BIGINT) + 1) * 1800 AS e
          FROM trips WHERE tpep_dropoff_datetime IS NOT NULL)
    GROUP BY dropoff_zip, e)
SELECT t.*, p.mean_fare AS mean_fare_window_1h_pickup_zip,
       p.n AS count_trips_window_1h_pickup_zip, d.n AS count_trips_window_30m_dropoff_zip,
       d.weekend AS dropoff_is_weekend
FROM trips t
LEFT JOIN p ON p.zip IS NOT DISTINCT FROM t.pickup_zip
           AND p.ts = CAST(floor(epoch(t.tpep_pickup_datetime) / 900) AS BIGINT) * 900
LEFT JOIN d ON d.zip IS NOT DISTINCT FROM t.dropoff_zip
           AND d.ts = CAST(floor(epoch(t.tpep_dropoff_datetime) / 1800) AS BIGINT) * 1800
"""


def late_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of both fleets whose windows end after January 2038, which no feature table holds.

    The feature tables keep a window's end in 32-bit seconds, so the jobs leave these
    windows out; most such trips come from meters with a wrong clock.
    """
    reports = read_table(spark, data_dir, "trip_reports").select("report_id", *TRIP_COLUMNS)
    own = _trips(spark, data_dir).select(F.lit(None).cast("bigint").alias("report_id"), *TRIP_COLUMNS)
    return trips_with_lost_windows(own.unionByName(reports))


LATE_TRIP_REPORT_SQL = """
SELECT * FROM (
    SELECT *,
        CAST(coalesce((SELECT count(*) FROM range(1, 5) r(k)
            WHERE (epoch(tpep_pickup_datetime)::BIGINT // 900 + k) * 900 > 2147483647), 0) AS INTEGER)
            AS lost_pickup_windows,
        CAST(coalesce((epoch(tpep_dropoff_datetime)::BIGINT // 1800 + 1) * 1800 > 2147483647, false)
            AS INTEGER) AS lost_dropoff_windows
    FROM (SELECT NULL::BIGINT AS report_id, tpep_pickup_datetime, tpep_dropoff_datetime,
                 trip_distance, fare_amount, pickup_zip, dropoff_zip FROM trips
          UNION ALL
          SELECT report_id, tpep_pickup_datetime, tpep_dropoff_datetime,
                 trip_distance, fare_amount, pickup_zip, dropoff_zip FROM trip_reports))
WHERE lost_pickup_windows + lost_dropoff_windows > 0
"""


def fare_model_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn fares from the trips before 15 March 2016, and predict those of later trips."""
    store = new_store(spark, "feature-store")
    trips = _trips(spark, data_dir).select(*TRIP_COLUMNS)
    home = ModelHome.shared(spark, data_dir)
    return forecast_jobs.fare_model_job(store, trips, home, date(2016, 3, 15))


def trip_correction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """January's pickup features from the second fleet's reports, corrected by later ones."""
    store = new_store(spark, "feature-store")
    reports = read_table(spark, data_dir, "trip_reports")
    early = F.col("reported_at") < utc_instant(date(2016, 2, 1))
    for run_id, part in (("january", early), ("later", ~early)):
        table = correct_pickup_features(store, reports.where(part), *JANUARY_2016, run_id)
    return table


TRIP_CORRECTION_JOB_SQL = PICKUP_FEATURE_JOB_SQL.replace(
    "FROM trips,",
    """FROM (SELECT * FROM trip_reports
                QUALIFY row_number() OVER (
                    PARTITION BY trip_id ORDER BY reported_at DESC, report_id DESC) = 1) t,""",
).replace("WHERE ", "WHERE NOT voided AND ")


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each stored trip feature has moved in February and March 2016 from January."""
    store = new_store(spark, "feature-store")
    trips, quarter = _trips(spark, data_dir), (date(2016, 1, 1), date(2016, 4, 1))
    feature_jobs.pickup_feature_job(store, trips, *quarter)
    feature_jobs.dropoff_feature_job(store, trips, *quarter)
    drift = feature_jobs.feature_drift(store, "2016-01", ["2016-02", "2016-03"])
    return drift.withColumnsRenamed({"n_base": "n_january", "n_period": "n_month"})


def _feature_drift_sql() -> str:
    quarter = ("2016-01-01", "2016-04-01")
    pickups = pickup_features_sql(*quarter)
    dropoffs = DROPOFF_FEATURE_JOB_SQL.replace("2016-01-31", quarter[1])
    features = {
        "mean_fare_window_1h_pickup_zip": pickups,
        "count_trips_window_1h_pickup_zip": pickups,
        "count_trips_window_30m_dropoff_zip": dropoffs,
        "dropoff_is_weekend": dropoffs,
    }
    values = " UNION ALL ".join(
        f"SELECT '{f}' AS feature, yyyy_mm, CAST({f} AS DOUBLE) AS v FROM ({sql})"
        for f, sql in features.items()
    )
    kinds = ", ".join(f"('{f}', '{m}')" for f in features for m in ("2016-02", "2016-03"))
    return f"""
WITH held AS (SELECT * FROM ({values}) WHERE v IS NOT NULL AND NOT isnan(v)),
kinds(feature, month) AS (VALUES {kinds}),
steps AS (
    SELECT k.feature, k.month, v, count(*) FILTER (yyyy_mm = '2016-01') AS a,
           count(*) FILTER (yyyy_mm = k.month) AS b
    FROM kinds k LEFT JOIN held h ON h.feature = k.feature GROUP BY ALL),
sums AS (
    SELECT *, sum(a) OVER w AS a_so_far, sum(b) OVER w AS b_so_far,
           sum(a) OVER (PARTITION BY feature, month) AS n_january,
           sum(b) OVER (PARTITION BY feature, month) AS n_month
    FROM steps WINDOW w AS (PARTITION BY feature, month ORDER BY v))
SELECT feature, month AS yyyy_mm, CAST(max(n_january) AS BIGINT) AS n_january,
       CAST(max(n_month) AS BIGINT) AS n_month,
       max(abs(a_so_far / nullif(n_january, 0) - b_so_far / nullif(n_month, 0))) AS distance
FROM sums GROUP BY ALL
"""


FEATURE_DRIFT_REPORT_SQL = _feature_drift_sql()


# -- validation and cleaning ----------------------------------------------------


def trips_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with the first reason it is unusable, or null when clean.

    Runs the validation job on a new store: clean trips and quarantined trips go to
    tables of their own, and the result reads both back.
    """
    store = new_store(spark, "trip-checks")
    return trip_checks.quarantine_job(store, _trips(spark, data_dir))


def clean_pickup_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup features for January 2016 built from validated trips only.

    Runs the validation job, then the pickup feature job over its clean table, so
    trips without times, ending before they start or with refunds do not feed the
    features.
    """
    store = new_store(spark, "clean-features")
    trip_checks.quarantine_job(store, _trips(spark, data_dir))
    clean = store.read(trip_checks.CLEAN_TABLE)
    return feature_jobs.pickup_feature_job(store, clean, *JANUARY_2016)


CLEAN_PICKUP_FEATURE_JOB_SQL = pickup_features_sql("2016-01-01", "2016-01-31").replace(
    "FROM trips, range(0, 4) r(k)",
    """FROM (SELECT * FROM trips
            WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
              AND tpep_dropoff_datetime >= tpep_pickup_datetime
              AND (fare_amount IS NULL OR fare_amount >= 0)) trips, range(0, 4) r(k)""",
)


TRIPS_QUARANTINE_SQL = """
SELECT *,
       CASE WHEN tpep_pickup_datetime IS NULL THEN 'null_pickup_time'
            WHEN tpep_dropoff_datetime IS NULL THEN 'null_dropoff_time'
            WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'dropoff_before_pickup'
            WHEN fare_amount < 0 THEN 'negative_fare'
       END AS reason
FROM trips
"""


def trips_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct trip row."""
    return trip_quality.distinct_rows(_trips(spark, data_dir))


TRIPS_DISTINCT_SQL = "SELECT DISTINCT * FROM trips"


def trip_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """A handful of raw trips to look at, in no set order."""
    return _trips(spark, data_dir).select(*TRIP_COLUMNS).limit(n)


# -- sketches ---------------------------------------------------------------------


def fare_quantiles_by_zip_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of fares per pickup zip."""
    return trip_quality.fare_quantiles(_trips(spark, data_dir))


def distinct_dropoff_zips_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct drop-off zips per pickup zip and month (exact unless a sketch is asked for), with trip counts."""
    return trip_quality.distinct_dropoffs_per_month(_trips(spark, data_dir))


# The same counts in SQL; the query computes the distinct counts exactly by default.
DISTINCT_DROPOFF_ZIPS_EXACT_SQL = """
SELECT pickup_zip, strftime(tpep_pickup_datetime AT TIME ZONE 'UTC', '%Y-%m') AS month,
       count(*) AS n_trips, count(DISTINCT dropoff_zip) AS n_dropoff_zips
FROM trips WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY ALL
"""
