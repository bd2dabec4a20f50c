"""Splits, category indexes and the dispatch classifier."""

import random

from pyspark.sql import functions as F

from rillet.ml.categories import category_index
from rillet.ml.splits import hash_split, random_split
from rillet.ml.tree import accuracy_summary, fit_classifier, score
from rillet.plans.fire_jobs import classification_metrics

FRAME = ("RowID string, CallType string, StationArea int, FinalPriority int, "
         "UnitType string, response_seconds bigint, ALSUnit int")


def test_category_index_ties_and_nulls(spark):
    df = spark.createDataFrame([("b",), ("a",), ("z",), ("z",), (None,)], "CallType string")
    got = {(r.value, r.idx, r.n_rows) for r in category_index(df, ["CallType"]).collect()}
    assert got == {("z", 0, 2), ("a", 1, 1), ("b", 2, 1)}


def test_category_index_keeps_case_and_spaces(spark):
    df = spark.createDataFrame([("Medical Call",), ("medical call",), (" Medical Call ",),
                                ("Medical Call",)], "CallType string")
    got = {r.value: r.idx for r in category_index(df, ["CallType"]).collect()}
    assert got == {"Medical Call": 0, " Medical Call ": 1, "medical call": 2}


def test_hash_split_ignores_partitioning(spark):
    df = spark.range(5000).select(F.format_string("%d-E%d", "id", F.col("id") % 7).alias("RowID"))
    a = {r.RowID: r.split for r in hash_split(df, "RowID").collect()}
    b = {r.RowID: r.split for r in hash_split(df.repartition(13), "RowID").collect()}
    assert a == b
    share = sum(v == "train" for v in a.values()) / len(a)
    assert abs(share - 0.8) < 0.03


def test_hash_split_rule(spark):
    import hashlib
    keys = ["180000000-T741", "180000002-E62", "x", ""]
    df = spark.createDataFrame([(k,) for k in keys], "RowID string")
    got = {r.RowID: r.split for r in hash_split(df, "RowID").collect()}
    for k in keys:
        lead = int(hashlib.md5(f"16:{k}".encode()).hexdigest()[:8], 16)
        assert got[k] == ("train" if lead < 0.8 * 2**32 else "test")


def test_random_split_disjoint_and_complete(spark):
    df = spark.range(20000).withColumn("RowID", F.col("id").cast("string"))
    split = random_split(df, 0.8, 0.2, seed=16)
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert sum(counts.values()) == 20000
    assert abs(counts["train"] / 20000 - 0.8) < 0.01
    again = {r.RowID: r.split for r in random_split(df, 0.8, 0.2, seed=16).collect()}
    assert again == {r.RowID: r.split for r in split.collect()}


def _planted(n, flip=0.0, seed=3):
    # Made-up dispatches for the test: label 1 exactly for two call types at priority 3.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        call = rng.choice(["error", "purchase", "view", "click", "login"])
        prio = rng.randint(1, 3)
        label = int(call in ("error", "purchase") and prio == 3)
        if rng.random() < flip:
            label = 1 - label
        rows.append((str(i), call, rng.randint(1, 40), prio, f"U{rng.randint(0, 7)}",
                     rng.randint(0, 600), label))
    return rows


def test_tree_recovers_planted_rule(spark):
    df = spark.createDataFrame(_planted(4000), FRAME)
    model = fit_classifier(df)
    summary = accuracy_summary(score(model, df)).first()
    assert summary.scored_rows == 4000
    assert summary.accuracy == 1.0


def test_tree_with_noisy_labels_and_skips(spark):
    rows = _planted(3000, flip=0.2) + [("n1", None, 1, 1, "U1", 5, 0), ("n2", "view", None, 1,
                                                                         "U1", 5, 0)]
    df = spark.createDataFrame(rows, FRAME)
    model = fit_classifier(df)
    summary = accuracy_summary(score(model, df)).first()
    assert summary.scored_rows == 3000
    assert 0.7 < summary.accuracy < 0.9
    scored = score(model, df).select("RowID", "probability_1", "prediction").collect()
    assert all(0.0 <= r.probability_1 <= 1.0 for r in scored)
    assert all(r.prediction == (1.0 if r.probability_1 > 0.5 else 0.0) for r in scored)


def test_classification_metrics():
    m = classification_metrics([(1.0, 1.0, 3), (0.0, 0.0, 5), (1.0, 0.0, 2)])
    assert m["accuracy"] == 0.8
    assert 0 < m["f1"] <= 1


def test_group_positions_match_row_number(spark):
    from pyspark.sql import Window

    from rillet.operators.ranking import group_positions

    rng = random.Random(11)
    rows = [(rng.choice("ab"), rng.randint(0, 30), f"v{rng.randint(0, 500)}") for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, n int, v string").distinct().repartition(7)
    order = [F.desc("n"), F.asc("v")]
    got = {(r.g, r.n, r.v): r.position for r in group_positions(df, "g", order).collect()}
    w = Window.partitionBy("g").orderBy(*order)
    want = {(r.g, r.n, r.v): r.p for r in df.withColumn("p", F.row_number().over(w) - 1).collect()}
    assert got == want
