"""Features kept current: corrected trips, repeated runs, drift and busy units.

All rows are made up for the tests.
"""

from datetime import date, datetime, timezone

import pytest

from rillet.operators.drift import distribution_distances
from rillet.operators.features import pickup_features, trips_with_lost_windows
from rillet.operators.incidents import units_busy_per_day
from rillet.plans import correction_jobs, feature_upkeep
from rillet.session import scratch_path
from rillet.store import TableStore

RANGE = (date(2016, 1, 1), date(2016, 1, 31))
REPORTS = (
    "report_id bigint, trip_id bigint, reported_at timestamp, voided boolean, "
    "tpep_pickup_datetime timestamp, fare_amount double, pickup_zip int"
)


def at(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def _same(table, wanted):
    assert sorted(map(repr, table.collect())) == sorted(map(repr, wanted.collect()))


def test_corrected_and_voided_trips(spark, monkeypatch):
    first = [
        (1, 1, at(2016, 1, 5, 9), False, at(2016, 1, 5, 8, 5), 10.0, 7),
        (2, 2, at(2016, 1, 5, 9), False, at(2016, 1, 5, 8, 10), None, 7),
        (3, 3, at(2016, 1, 6, 9), False, at(2016, 1, 6, 8), 5.0, None),
        (4, 4, at(2016, 1, 6, 9), True, at(2016, 1, 6, 8), 5.0, 9),
    ]
    later = [
        (9, 1, at(2016, 2, 3), False, at(2016, 1, 5, 12), 20.0, 8),
        (8, 1, at(2016, 2, 3), False, at(2016, 1, 5, 13), 99.0, 8),  # a tie: the larger id holds
        (5, 2, at(2016, 1, 1), True, None, None, None),  # older than what is known
        (6, 3, at(2016, 2, 4), True, at(2016, 1, 6, 8), 5.0, None),
        (7, 4, at(2016, 2, 5), False, at(2016, 1, 6, 8, 30), 5.0, 9),
        (10, 5, at(2016, 2, 5), False, at(2016, 2, 1), 5.0, 9),  # outside the range
    ]
    store = TableStore(spark, scratch_path(spark, "test-corrections"))
    frames = [spark.createDataFrame(rows, REPORTS) for rows in (first, later)]
    correction_jobs.correct_pickup_features(store, frames[0], *RANGE, "one")

    class Stop(Exception):
        pass

    def stop(*args, **kwargs):
        raise Stop()

    # The second run stops before it stores the trips, and is repeated.
    with monkeypatch.context() as patched:
        merge = TableStore.merge
        patched.setattr(TableStore, "merge", lambda self, name, *a, **k: stop() if name ==
                        correction_jobs.LATEST_TABLE else merge(self, name, *a, **k))
        with pytest.raises(Stop):
            correction_jobs.correct_pickup_features(store, frames[1], *RANGE, "two")
    valid = spark.createDataFrame([later[0], first[1], later[4]], REPORTS)
    wanted = pickup_features(valid, *RANGE)
    for run_id in ("two", "three"):
        _same(correction_jobs.correct_pickup_features(store, frames[1], *RANGE, run_id), wanted)
    _same(correction_jobs.correct_pickup_features(store, frames[0].limit(0), *RANGE, "four"), wanted)


def test_batch_given_twice_counts_once(spark):
    schema = "tpep_pickup_datetime timestamp, fare_amount double, pickup_zip int"
    batches = [
        [(at(2016, 1, 31, 23, 50), 4.0, 1), (at(2016, 1, 31, 23, 55), None, None)],
        [(at(2016, 2, 1, 0, 5), 8.0, 1), (at(2016, 1, 31, 23, 50), 6.0, 1)],
    ]
    store = TableStore(spark, scratch_path(spark, "test-batches"))
    for name, rows in zip("aabb", (batches[0], batches[0], batches[1], batches[1])):
        feature_upkeep.add_trips(store, feature_upkeep.PICKUPS, spark.createDataFrame(rows, schema), name)
    wanted = pickup_features(spark.createDataFrame(batches[0] + batches[1], schema))
    _same(store.read(feature_upkeep.PICKUPS.table), wanted)


def test_distribution_distance_by_hand(spark):
    rows = [("x", "a", 1.0), ("x", "a", 2.0), ("x", "b", 2.0), ("x", "b", 3.0), ("x", "b", None),
            ("x", "b", float("nan")), ("y", "a", 1.0), ("z", "b", None)]
    values = spark.createDataFrame(rows, "measure string, period string, v double")
    found = distribution_distances(values, "measure", "period", "v", "a", ["b", "c"]).collect()
    assert {tuple(r) for r in found} == {
        ("x", "b", 2, 2, 0.5), ("x", "c", 2, 0, None), ("y", "b", 1, 0, None), ("y", "c", 1, 0, None),
        ("z", "b", 0, 0, None), ("z", "c", 0, 0, None),
    }


def test_busy_units_by_hand(spark):
    typed = spark.createDataFrame(
        [
            ("a", "E1", at(2020, 1, 1, 10), at(2020, 1, 1, 11)),
            ("a", "E1", at(2020, 1, 1, 10), at(2020, 1, 1, 11)),
            ("b", "E1", at(2020, 1, 1, 10, 30), at(2020, 1, 1, 12)),
            ("c", None, at(2020, 1, 1, 11, 59, 59), at(2020, 1, 2, 0, 0, 1)),
            ("d", "E2", at(2020, 1, 1, 12), at(2020, 1, 1, 12)),
            ("e", "E2", at(2020, 1, 1, 12), at(2020, 1, 2, 12, 0, 1)),
            ("f", "E3", None, at(2020, 1, 1)),
        ],
        "RowID string, UnitID string, DispatchDtTm timestamp, AvailableDtTm timestamp",
    )
    days = {r.day: r for r in units_busy_per_day(typed).collect()}
    assert set(days) == {date(2020, 1, 1), date(2020, 1, 2)}
    one, two = days[date(2020, 1, 1)], days[date(2020, 1, 2)]
    assert (one.n_units, one.busy_seconds, one.peak_units) == (2, 7200 + 43201, 2)
    assert one.peak_start.astimezone(timezone.utc) == at(2020, 1, 1, 11, 59, 59)
    assert (two.n_units, two.busy_seconds, two.peak_units) == (1, 1, 1)


def test_lost_windows_around_the_last_second(spark):
    times = [at(2038, 1, 19, 2, 14, 59), at(2038, 1, 19, 2, 15), at(2038, 1, 19, 2, 59, 59),
             at(2038, 1, 19, 3), at(2050, 1, 1), None]
    trips = spark.createDataFrame(
        [(k, t, t) for k, t in enumerate(times)],
        "id int, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp",
    )
    found = {r.id: (r.lost_pickup_windows, r.lost_dropoff_windows)
             for r in trips_with_lost_windows(trips).collect()}
    assert found == {1: (1, 0), 2: (3, 0), 3: (4, 1), 4: (4, 1)}


def test_batches_are_joined_without_broadcasts(spark, monkeypatch):
    plans = []
    merge = TableStore.merge

    def recorded(self, name, updates, removed=None):
        plans.append(updates._jdf.queryExecution().executedPlan().toString())
        merge(self, name, updates, removed)

    monkeypatch.setattr(TableStore, "merge", recorded)
    store = TableStore(spark, scratch_path(spark, "test-batches"))
    rows = [(at(2016, 1, 5, hour), 10.0, 7) for hour in range(20)]
    trips = spark.createDataFrame(
        rows, "tpep_pickup_datetime timestamp, fare_amount double, pickup_zip int"
    )
    for batch in ("one", "two"):
        feature_upkeep.add_trips(store, feature_upkeep.PICKUPS, trips, batch)
    assert len(plans) == 2  # the panes and the features of the second batch
    assert all("Join" in plan and "Broadcast" not in plan for plan in plans)
    counts = store.read(feature_upkeep.PICKUPS.table).select("count_trips_window_1h_pickup_zip")
    assert {r[0] for r in counts.collect()} == {2}
