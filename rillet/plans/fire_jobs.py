"""Training and scoring jobs for the dispatch classifier.

The training job splits the labelled modelling rows 80/20 with a seed, fits the
classifier on the training rows only, scores the held-out rows, reports how many rows
the model had to skip and why, saves the fitted model and appends the run to the run
history. The scoring job loads a saved model and scores every dispatch; it never
refits.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

import pyspark
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet import fs
from rillet.ml import run_history, tree
from rillet.ml.splits import TEST, TRAIN, hash_split, random_split
from rillet.operators.incidents import read_export, training_frame, type_incidents
from rillet.session import scratch_path
from rillet.store import TableStore

DEFAULT_EXPERIMENT = "fire-dispatch-als"
TUNING_EXPERIMENT = "fire-dispatch-depths"
INCIDENT_TABLE = "default.fire_incidents"
INCIDENT_COMMENT = "Fire department dispatches with their declared types"
log = logging.getLogger(__name__)


def import_incident_export(store: TableStore, path: str) -> DataFrame:
    """Store the typed rows of a CSV export as a named table and return that table."""
    typed = type_incidents(read_export(store.spark, path))
    store.replace(INCIDENT_TABLE, typed, INCIDENT_COMMENT)
    return store.read(INCIDENT_TABLE)


def run_name(train_weight: float, test_weight: float, seed: int, split: str = "random") -> str:
    how = "Randomly" if split == "random" else "by Hash of RowID"
    return f"Data partitioned {how} {round(train_weight * 100)}/{round(test_weight * 100)} Seed {seed}"


@dataclass
class TrainingRun:
    run_id: str
    run_name: str
    model_path: str
    training_rows: int
    test_rows: int
    scored_rows: int
    accuracy: float | None
    skipped: dict[str, dict[str, int]]


def labelled_split(typed: DataFrame, train_weight: float, test_weight: float, seed: int,
                   split: str = "random") -> DataFrame:
    """Modelling rows with a label, each with its RowID and a ``split``.

    ``split`` is 'random' (a seeded draw) or 'hash' (md5 of seed and RowID, the same
    whatever the partitioning).
    """
    frame = training_frame(typed, keep_row_id=True).where(F.col("ALSUnit").isNotNull())
    if split == "hash":
        return hash_split(frame, "RowID", seed, train_weight / (train_weight + test_weight))
    return random_split(frame, train_weight, test_weight, seed)


def autolog_params(model: PipelineModel) -> dict[str, str]:
    """Every parameter of every fitted stage, as ``Stage.param`` text."""
    params = {}
    for i, stage in enumerate(model.stages):
        prefix = f"{i}.{type(stage).__name__}"
        for p, v in stage.extractParamMap().items():
            params[f"{prefix}.{p.name}"] = str(v)
    return params


def classification_metrics(confusion: list[tuple[float, float, int]]) -> dict[str, float]:
    """Accuracy and weighted precision, recall and F1 from (label, prediction, count)."""
    total = sum(n for _, _, n in confusion)
    if not total:
        return {}
    labels = sorted({lab for lab, _, _ in confusion} | {pred for _, pred, _ in confusion})
    correct = sum(n for lab, pred, n in confusion if lab == pred)
    out = {"accuracy": correct / total}
    wp = wr = wf = 0.0
    for c in labels:
        tp = sum(n for lab, pred, n in confusion if lab == c and pred == c)
        actual = sum(n for lab, _, n in confusion if lab == c)
        predicted = sum(n for _, pred, n in confusion if pred == c)
        precision = tp / predicted if predicted else 0.0
        recall = tp / actual if actual else 0.0
        f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
        weight = actual / total
        wp, wr, wf = wp + weight * precision, wr + weight * recall, wf + weight * f1
    out.update(weightedPrecision=wp, weightedRecall=wr, f1=wf)
    return out


def train_dispatch_model(
    spark: SparkSession,
    typed: DataFrame,
    home: run_history.ModelHome,
    experiment_id: str = DEFAULT_EXPERIMENT,
    train_weight: float = 0.8,
    test_weight: float = 0.2,
    seed: int = 16,
    max_depth: int = 3,
    autolog: bool = False,
    split: str = "random",
) -> TrainingRun:
    """Split, fit, evaluate, save and record one training run.

    The split is staged for the length of the run, so the indexers, the tree and the
    evaluation all see the same draw, and a lost executor re-reads it rather than
    drawing again. The model and the run's record stay in ``home``. With ``autolog`` every stage parameter, extra metrics, tags and the
    model's file list are recorded too.
    """
    start = run_history.now_utc()
    record = run_history.RunRecord(
        experiment_id=experiment_id,
        run_name=run_name(train_weight, test_weight, seed, split),
        start_time=start,
    )
    split_path = scratch_path(spark, "dispatch-split")
    labelled_split(typed, train_weight, test_weight, seed, split).write.parquet(split_path)
    rows = spark.read.parquet(split_path)
    sizes = {r["split"]: r["count"] for r in rows.groupBy("split").count().collect()}
    training = rows.where(F.col("split") == TRAIN)
    test = rows.where(F.col("split") == TEST)

    model = tree.fit_classifier(training, max_depth=max_depth)
    model_path = home.new_model_path()
    model.write().save(model_path)

    predictions = tree.score(model, test)
    summary = tree.accuracy_summary(predictions).first()
    skipped_rows = (
        rows.select("split", tree.skip_reason(model).alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("split", "reason")
        .count()
        .collect()
    )
    skipped: dict[str, dict[str, int]] = {}
    for r in skipped_rows:
        skipped.setdefault(r["split"], {})[r["reason"]] = r["count"]
    for split_name, reasons in sorted(skipped.items()):
        log.info("%s rows the model skipped: %s", split_name,
                 ", ".join(f"{k}={v}" for k, v in sorted(reasons.items())))

    record.params = {"maxDepth": str(max_depth), "seed": str(seed), "split": split,
                     "trainWeight": str(train_weight), "testWeight": str(test_weight)}
    record.metrics = {
        "training_rows": float(sizes.get(TRAIN, 0)),
        "test_rows": float(sizes.get(TEST, 0)),
        "scored_rows": float(summary["scored_rows"]),
    }
    if summary["accuracy"] is not None:
        record.metrics["accuracy"] = float(summary["accuracy"])
    for split_name, reasons in skipped.items():
        for reason, n in reasons.items():
            record.metrics[f"skipped_{split_name}_{reason}"] = float(n)
    record.artifact_uri = model_path
    if autolog:
        record.params.update(autolog_params(model))
        confusion = [
            (r["label"], r["prediction"], r["count"])
            for r in tree.confusion_counts(predictions).collect()
        ]
        record.metrics.update(classification_metrics(confusion))
        record.tags = {
            "run_name": record.run_name,
            "estimator": type(model.stages[-1]).__name__,
            "features": ",".join(tree.FEATURE_COLUMNS),
            "label": tree.LABEL,
            "spark_version": pyspark.__version__,
        }
        # The saved model's files: a few dozen at most, listed without reading them.
        listing = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(model_path)
            .select("path", "length")
            .collect()
        )
        record.artifacts = sorted((r["path"], r["length"]) for r in listing)
    home.record(record)
    fs.delete_own(spark, split_path)
    return TrainingRun(
        run_id=record.run_id,
        run_name=record.run_name,
        model_path=model_path,
        training_rows=sizes.get(TRAIN, 0),
        test_rows=sizes.get(TEST, 0),
        scored_rows=summary["scored_rows"],
        accuracy=summary["accuracy"],
        skipped=skipped,
    )


def run_summary(history: DataFrame, run_id: str) -> DataFrame:
    """One row for ``run_id``: its name, split sizes, scored rows and accuracy."""

    def metric(name: str):
        return F.get(F.filter("metrics", lambda m: m["key"] == name), F.lit(0))["value"]

    return history.where(F.col("run_id") == run_id).select(
        "run_name",
        metric("training_rows").cast("long").alias("training_rows"),
        metric("test_rows").cast("long").alias("test_rows"),
        metric("scored_rows").cast("long").alias("scored_rows"),
        metric("accuracy").alias("accuracy"),
    )


def batch_score(spark: SparkSession, typed: DataFrame, model_path: str) -> DataFrame:
    """Score every dispatch the saved model can use: RowID, probability_1, prediction."""
    model = PipelineModel.load(model_path)
    frame = training_frame(typed, keep_row_id=True)
    return tree.score(model, frame).select("RowID", "probability_1", "prediction")


def score_with_newest_model(
    typed: DataFrame, home: run_history.ModelHome, experiment_id: str = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Score every dispatch with the model that the latest training run saved in ``home``.

    Nothing is fitted, unless no run has saved a model there yet.
    """
    model_path = home.newest_model(experiment_id)
    if model_path is None:
        log.info("%s holds no model of %s; training one", home.root, experiment_id)
        model_path = train_dispatch_model(home.spark, typed, home, experiment_id).model_path
    return batch_score(home.spark, typed, model_path)


def tune_dispatch_model(
    spark: SparkSession,
    typed: DataFrame,
    home: run_history.ModelHome,
    depths: list[int],
    n_folds: int = 3,
    experiment_id: str = TUNING_EXPERIMENT,
) -> DataFrame:
    """Compare trees of several depths, save the best and record a run for each.

    Every labelled dispatch is predicted by trees that were grown without its fold; copies of
    a dispatch share a fold. The depth with the most correct predictions wins, the smaller
    one on a tie, and its tree is then grown on all rows. Returns ``max_depth, accuracy,
    chosen``; the accuracy is null if no row could be scored.
    """
    start = run_history.now_utc()
    path = scratch_path(spark, "dispatch-folds")
    frame = training_frame(typed, keep_row_id=True).where(F.col("ALSUnit").isNotNull())
    fold = F.pmod(F.xxhash64("RowID"), F.lit(n_folds))
    frame.withColumn("fold", fold).write.parquet(path)
    rows = spark.read.parquet(path)
    depths = sorted(depths)
    right = {d: (F.col(f"depth_{d}") == F.col(tree.LABEL)).cast("long") for d in depths}
    parts = [
        part.agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(f"right_{d}") for d, c in right.items()])
        for part in tree.cross_predictions(rows, "fold", n_folds, depths)
    ]
    counts = reduce(DataFrame.unionByName, parts).groupBy().sum().first()
    scored = counts["sum(n)"]
    correct = {d: counts[f"sum(right_{d})"] or 0 for d in depths}
    best = max(depths, key=lambda d: (correct[d], -d))

    model_path = home.new_model_path()
    tree.fit_classifier(rows, max_depth=best).write().save(model_path)
    fs.delete_own(spark, path)
    for depth in depths:
        record = run_history.RunRecord(
            experiment_id=experiment_id,
            run_name=f"Depth {depth}, {n_folds} folds by RowID",
            start_time=start,
            params={"maxDepth": str(depth), "folds": str(n_folds)},
            metrics={"scored_rows": float(scored)},
            tags={"chosen": str(depth == best).lower()},
            artifact_uri=model_path if depth == best else None,
        )
        if scored:
            record.metrics["accuracy"] = correct[depth] / scored
        home.record(record)
    return spark.createDataFrame(
        [(d, correct[d] / scored if scored else None, d == best) for d in depths],
        "max_depth int, accuracy double, chosen boolean",
    )
