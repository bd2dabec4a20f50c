"""The dispatch classifier: frequency indexes of two columns, a feature assembler and a tree.

Rows with a null or unseen category, or a null feature, are skipped when fitting and
when scoring, as the indexers and the assembler are set to ``skip``. The tree gets
at least 32 bins and enough for every category index, so fitting never fails on a
category-rich column.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABEL = "ALSUnit"
CATEGORY_COLUMNS = [("CallType", "CallTypeIndex"), ("UnitType", "UnitTypeIndex")]
FEATURE_COLUMNS = ["CallTypeIndex", "UnitTypeIndex", "StationArea", "FinalPriority",
                   "response_seconds"]
NUMERIC_FEATURES = ["StationArea", "FinalPriority", "response_seconds"]


def fit_inputs(training: DataFrame) -> PipelineModel:
    """Fit the category indexes and the assembler of the model's inputs on ``training``."""
    # One indexer for both columns counts each by itself, whatever the other one holds.
    indexer = StringIndexer(
        inputCols=[c for c, _ in CATEGORY_COLUMNS],
        outputCols=[o for _, o in CATEGORY_COLUMNS],
        handleInvalid="skip",
        stringOrderType="frequencyDesc",
    )
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features",
                                handleInvalid="skip")
    return Pipeline(stages=[indexer, assembler]).fit(training)


def grow_tree(
    inputs: PipelineModel, assembled: DataFrame, max_depth: int, min_bins: int = 32,
    prediction: str = "prediction",
) -> DecisionTreeClassificationModel:
    """Fit a gini tree of depth ``max_depth`` on rows that ``inputs`` has assembled."""
    n_categories = max(len(labels) for labels in inputs.stages[0].labelsArray)
    tree = DecisionTreeClassifier(
        maxDepth=max_depth,
        labelCol=LABEL,
        featuresCol="features",
        predictionCol=prediction,
        impurity="gini",
        maxBins=max(min_bins, n_categories),
    )
    return tree.fit(assembled)


def fit_classifier(training: DataFrame, max_depth: int = 3, min_bins: int = 32) -> PipelineModel:
    """Fit indexers, assembler and a gini tree of depth ``max_depth`` on ``training``.

    ``training`` should be staged or cached: the indexers and the tree each scan it.
    """
    inputs = fit_inputs(training)
    tree = grow_tree(inputs, inputs.transform(training), max_depth, min_bins)
    return PipelineModel(stages=[*inputs.stages, tree])


def cross_predictions(
    rows: DataFrame, fold: str, n_folds: int, depths: list[int]
) -> list[DataFrame]:
    """Per fold its usable rows, each predicted by trees grown on the other folds.

    There is one column ``depth_<d>`` for each depth. Indexes are fitted without the fold
    too. ``rows`` should be staged.
    """
    predicted = []
    for part in range(n_folds):
        others = rows.where(F.col(fold) != part)
        inputs = fit_inputs(others)
        assembled = inputs.transform(others).select("features", LABEL).persist()
        try:
            trees = [grow_tree(inputs, assembled, d, prediction=f"depth_{d}") for d in depths]
        finally:
            assembled.unpersist()
        for tree in trees:
            # Only the predictions are wanted; their columns would clash.
            tree.setRawPredictionCol("").setProbabilityCol("")
        held_out = PipelineModel(stages=[*inputs.stages, *trees])
        predicted.append(held_out.transform(rows.where(F.col(fold) == part)))
    return predicted


def score(model: PipelineModel, frame: DataFrame) -> DataFrame:
    """Add ``probability_1`` (probability of label 1) and ``prediction`` to usable rows."""
    scored = model.transform(frame)
    # A model that only ever saw label 0 has no probability for label 1.
    chance = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    return scored.withColumn("probability_1", chance)


def vocabulary(model: PipelineModel) -> dict[str, list[str]]:
    """The category values each fitted indexer knows, by input column."""
    return {
        column: list(labels)
        for m in model.stages
        if hasattr(m, "labelsArray")
        for column, labels in zip(m.getInputCols(), m.labelsArray)
    }


def skip_reason(model: PipelineModel):
    """The first reason the model cannot use a row, or null when it can."""
    vocab = vocabulary(model)
    expr = F.lit(None).cast("string")
    checks = []
    for column, _ in CATEGORY_COLUMNS:
        checks.append((f"null_{column}", F.col(column).isNull()))
        checks.append((f"unseen_{column}", ~F.col(column).isin(vocab.get(column, []))))
    for column in NUMERIC_FEATURES:
        checks.append((f"null_{column}", F.col(column).isNull()))
    for name, cond in reversed(checks):
        expr = F.when(cond, F.lit(name)).otherwise(expr)
    return expr


def accuracy_summary(predictions: DataFrame) -> DataFrame:
    """One row: scored rows and the share predicted correctly (null when none)."""
    return predictions.agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.avg((F.col("prediction") == F.col(LABEL).cast("double")).cast("double")).alias(
            "accuracy"
        ),
    )


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Rows per (label, prediction) pair: at most classes squared rows."""
    return predictions.groupBy(F.col(LABEL).cast("double").alias("label"), "prediction").count()
