"""Keyed tables: create once, upsert by key, leave untouched partitions alone."""

import os

import pytest

from rillet.session import scratch_path
from rillet.store import (
    FEW_ROWS,
    ColumnTypeError,
    DuplicateKeyError,
    TableStore,
    rows_without_match,
)

SCHEMA = "zip int, ts int, yyyy_mm string, v int"


def _files(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            p = os.path.join(root, n)
            out[p] = os.stat(p).st_mtime_ns
    return out


@pytest.fixture
def store(spark):
    return TableStore(spark, scratch_path(spark, "test-store"))


def _rows(store, name):
    return sorted((tuple(r) for r in store.read(name).collect()), key=repr)


def test_upsert_case(spark, store):
    name = "db.t"
    initial = spark.createDataFrame(
        [(1, 1, "2016-01", 1), (2, 2, "2016-01", 2), (3, 3, "2016-02", 3)], SCHEMA
    )
    assert store.create_table(name, initial, ["zip", "ts"], ["yyyy_mm"], "test table")
    (first_write,) = store.superseded(name) or [store.table_path(name)]
    february = f"{first_write}/{os.listdir(first_write)[0]}/yyyy_mm=2016-02"
    before = _files(february)
    assert before
    update = spark.createDataFrame([(2, 2, "2016-01", 20), (4, 4, "2016-01", 4)], SCHEMA)
    store.merge(name, update)
    expected = [(1, 1, "2016-01", 1), (2, 2, "2016-01", 20), (3, 3, "2016-02", 3),
                (4, 4, "2016-01", 4)]
    assert _rows(store, name) == expected
    assert _files(february) == before
    store.merge(name, update)
    assert _rows(store, name) == expected
    meta = store.describe(name)
    assert meta["keys"] == ["zip", "ts"] and meta["partition_by"] == ["yyyy_mm"]
    assert meta["description"] == "test table"


def test_create_leaves_existing_table(spark, store):
    a = spark.createDataFrame([(1, 1, "2016-01", 1)], SCHEMA)
    b = spark.createDataFrame([(9, 9, "2016-03", 9)], SCHEMA)
    assert store.create_table("db.t", a, ["zip", "ts"], ["yyyy_mm"], "x")
    assert not store.create_table("db.t", b, ["zip", "ts"], ["yyyy_mm"], "x")
    assert _rows(store, "db.t") == [(1, 1, "2016-01", 1)]


def test_null_keys_match_null(spark, store):
    a = spark.createDataFrame([(None, 1, "2016-01", 1), (5, 1, "2016-01", 2)], SCHEMA)
    store.create_table("db.t", a, ["zip", "ts"], ["yyyy_mm"], "x")
    store.merge("db.t", spark.createDataFrame([(None, 1, "2016-01", 7)], SCHEMA))
    got = sorted((tuple(r) for r in store.read("db.t").collect()), key=repr)
    assert got == sorted([(5, 1, "2016-01", 2), (None, 1, "2016-01", 7)], key=repr)


def test_duplicate_keys_refused(spark, store):
    dup = spark.createDataFrame([(1, 1, "2016-01", 1), (1, 1, "2016-01", 2)], SCHEMA)
    with pytest.raises(DuplicateKeyError):
        store.create_table("db.t", dup, ["zip", "ts"], ["yyyy_mm"], "x")
    assert not store.exists("db.t")
    store.create_table("db.t", dup.limit(1), ["zip", "ts"], ["yyyy_mm"], "x")
    nulls = spark.createDataFrame([(None, 1, "2016-01", 1), (None, 1, "2016-01", 2)], SCHEMA)
    with pytest.raises(DuplicateKeyError):
        store.merge("db.t", nulls)


def test_replace_is_repeatable(spark, store):
    df = spark.createDataFrame([(1, 1, "a", 1)], SCHEMA)
    store.replace("db.d", df, "derived")
    store.replace("db.d", df, "derived")
    assert _rows(store, "db.d") == [(1, 1, "a", 1)]
    assert store.describe("db.d")["description"] == "derived"


def test_unpartitioned_keyed_table(spark, store):
    a = spark.createDataFrame([(1, 1, "x", 1), (2, 2, "y", 2)], SCHEMA)
    store.create_table("db.u", a, ["zip"], [], "no partitions")
    store.merge("db.u", spark.createDataFrame([(2, 5, "z", 20), (3, 3, "w", 3)], SCHEMA))
    assert _rows(store, "db.u") == [(1, 1, "x", 1), (2, 5, "z", 20), (3, 3, "w", 3)]


class Stop(Exception):
    """Stands in for whatever ends a job between two steps."""


def _stop(self, *args):
    raise Stop()


@pytest.mark.parametrize("stopped_call", ["merge", "replace"])
def test_rewrite_stopped_before_the_switch_keeps_the_table(spark, store, monkeypatch, stopped_call):
    a = spark.createDataFrame([(1, 1, "x", 1), (2, 2, "y", 2)], SCHEMA)
    update = spark.createDataFrame([(2, 5, "z", 20)], SCHEMA)
    store.create_table("db.u", a, ["zip"], [], "no partitions")
    with monkeypatch.context() as m:
        m.setattr(TableStore, "_switch", _stop)
        m.setattr(TableStore, "_record", _stop)
        with pytest.raises(Stop):
            store.merge("db.u", update) if stopped_call == "merge" else store.replace(
                "db.u", update, "derived"
            )
    again = TableStore(spark, store.root)
    assert _rows(again, "db.u") == [(1, 1, "x", 1), (2, 2, "y", 2)]
    again.merge("db.u", update)
    assert _rows(again, "db.u") == [(1, 1, "x", 1), (2, 5, "z", 20)]


def test_table_replaced_from_its_own_rows(spark, store):
    store.replace("db.d", spark.createDataFrame([(1, 1, "a", 1)], SCHEMA), "derived")
    store.replace("db.d", store.read("db.d").selectExpr("zip", "ts", "yyyy_mm", "v + 1 AS v"), "derived")
    assert _rows(store, "db.d") == [(1, 1, "a", 2)]


def test_merge_into_null_partition(spark, store):
    a = spark.createDataFrame([(1, 1, None, 1), (2, 2, "2016-01", 2)], SCHEMA)
    store.create_table("db.n", a, ["zip", "ts"], ["yyyy_mm"], "null partition")
    store.merge("db.n", spark.createDataFrame([(1, 1, None, 10), (3, 3, None, 3)], SCHEMA))
    assert _rows(store, "db.n") == sorted(
        [(1, 1, None, 10), (2, 2, "2016-01", 2), (3, 3, None, 3)], key=repr)


def test_merge_stopped_between_partitions_is_completed_by_the_next(spark, store, monkeypatch):
    a = spark.createDataFrame([(1, 1, "2016-01", 1), (2, 2, "2016-02", 2), (3, 3, "2016-02", 3)],
                              SCHEMA)
    store.create_table("db.t", a, ["zip", "ts"], ["yyyy_mm"], "x")
    update = spark.createDataFrame([(1, 1, "2016-01", 10), (2, 2, "2016-02", 20)], SCHEMA)
    every = TableStore._partition_folders

    def first_only(self, folder, parts):
        folders = every(self, folder, parts)
        return {spec: place for spec, place in folders.items() if "2016-01" in spec}

    with monkeypatch.context() as m:
        # The second month has not switched, and the job ends there.
        m.setattr(TableStore, "_partition_folders", first_only)
        m.setattr(TableStore, "_took_over", _stop)
        with pytest.raises(Stop):
            store._switch_partitions("db.t", _written(spark, store, update), ["yyyy_mm"], [])
    again = TableStore(spark, store.root)
    assert (3, 3, "2016-02", 3) in _rows(again, "db.t")
    again.merge("db.t", update)
    assert _rows(again, "db.t") == [(1, 1, "2016-01", 10), (2, 2, "2016-02", 20),
                                    (3, 3, "2016-02", 3)]


def _written(spark, store, rows):
    folder = f"{store.table_path('db.t')}/write=stopped"
    rows.write.partitionBy("yyyy_mm").parquet(folder)
    return folder


def test_refused_merges_change_nothing(spark, store):
    rows = [(1, 1, "2016-01", 1), (2, 2, "2016-02", 2)]
    store.create_table("db.t", spark.createDataFrame(rows, SCHEMA), ["zip", "ts"], ["yyyy_mm"], "x")
    update = spark.createDataFrame([(1, 1, "2016-01", 7)], SCHEMA)
    for refused, error, reason in [
        (update.unionByName(update), DuplicateKeyError, "2 times"),
        (update.withColumn("ts", update.ts.cast("string")), ColumnTypeError, "ts is int"),
        (update.withColumn("ts", update.ts.cast("bigint")), ColumnTypeError, "ts is int"),
        (update.drop("v"), ColumnTypeError, "v is int"),
    ]:
        with pytest.raises(error, match=reason):
            store.merge("db.t", refused)
        assert _rows(store, "db.t") == rows
    store.merge("db.t", update)
    assert _rows(store, "db.t") == [(1, 1, "2016-01", 7), (2, 2, "2016-02", 2)]


def test_merge_removes_keys_and_emptied_partitions(spark, store):
    rows = [(1, 1, "2016-01", 1), (2, 2, "2016-02", 2), (3, 3, "2016-02", 3), (None, 4, "2016-03", 4)]
    store.create_table("db.t", spark.createDataFrame(rows, SCHEMA), ["zip", "ts"], ["yyyy_mm"], "x")
    gone = spark.createDataFrame(
        [(1, 1, "2016-01"), (2, 2, "2016-02"), (None, 4, "2016-03"), (9, 9, "2016-09")],
        "zip int, ts int, yyyy_mm string",
    )
    store.merge("db.t", spark.createDataFrame([(5, 5, "2016-02", 5)], SCHEMA), gone)
    assert _rows(store, "db.t") == [(3, 3, "2016-02", 3), (5, 5, "2016-02", 5)]
    assert [r.partition for r in spark.sql("SHOW PARTITIONS db.t").collect()] == ["yyyy_mm=2016-02"]


def test_superseded_rows_are_removed_by_their_writer_and_listed_for_others(spark, store):
    df = spark.createDataFrame([(1, 1, "a", 1)], SCHEMA)
    for _ in range(3):
        store.replace("db.d", df, "derived")
    assert store.superseded("db.d") == []
    assert len(os.listdir(store.table_path("db.d"))) == 1
    TableStore(spark, store.root).replace("db.d", df, "derived")
    (old,) = store.superseded("db.d")
    assert spark.read.parquet(old).count() == 1


def test_partition_values_that_paths_escape(spark, store):
    rows = [(1, 1, "a b:c/d=e%f'g", 1), (2, 2, "é", 2)]
    store.create_table("db.t", spark.createDataFrame(rows, SCHEMA), ["zip"], ["yyyy_mm"], "it's")
    store.merge("db.t", spark.createDataFrame([(1, 1, rows[0][2], 5)], SCHEMA))
    assert _rows(store, "db.t") == [(1, 1, rows[0][2], 5), (2, 2, "é", 2)]


def test_tables_are_found_in_sql(spark, store):
    store.replace("db.d", spark.createDataFrame([(1, 1, "a", 5)], SCHEMA), "derived")
    assert spark.sql("SELECT sum(v) AS s FROM db.d").first().s == 5


def test_many_new_rows_are_not_broadcast(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k int, v string")
    new = spark.range(FEW_ROWS + 1).selectExpr("nullif(cast(id + 2 as int), 3) AS k")
    kept = rows_without_match(old, new, ["k"], FEW_ROWS + 1)
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in kept.collect()] == [(1, "a")]
