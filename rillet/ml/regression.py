"""Regression on raw numbers: absent inputs are filled and wild ones are bounded.

A fitted model is one Spark pipeline that cleans its inputs itself, so a row with absent,
unseen or absurd values still gets a finite prediction.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A value above this many times the 95th percentile is taken for a fault of the meter.
WILD = 10.0


def finite(column: str):
    """The column as a double, null where it is NaN or infinite."""
    value = F.col(column).cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def typical_ranges(rows: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    """Per column its median and the largest size of a value that is not wild, in one pass."""
    found = rows.agg(
        *[F.percentile_approx(finite(c), 0.5, 10_000).alias(f"mid_{i}") for i, c in enumerate(columns)],
        *[
            F.percentile_approx(F.abs(finite(c)), 0.95, 10_000).alias(f"high_{i}")
            for i, c in enumerate(columns)
        ],
    ).first()
    return {
        c: (found[f"mid_{i}"] or 0.0, WILD * (found[f"high_{i}"] or 1.0))
        for i, c in enumerate(columns)
    }


def fit_regression(training: DataFrame, columns: list[str], label: str, estimator) -> PipelineModel:
    """Fit ``estimator`` to predict ``label`` from ``columns`` alone.

    Rows with a wild value do not train; in rows to predict it is bounded. ``training`` should be staged: it is read once for
    the ranges and again by the estimator.
    """
    ranges = typical_ranges(training, [*columns, label])
    usual = F.abs(finite(label)) <= ranges.pop(label)[1]
    for column, (_, bound) in ranges.items():
        usual &= F.coalesce(F.abs(finite(column)) <= bound, F.lit(True))
    cleaned = []
    for i, (column, (middle, bound)) in enumerate(ranges.items()):
        value = f"CAST(`{column}` AS DOUBLE)"
        known = f"abs({value}) < double('infinity')"
        cleaned.append(
            f"CASE WHEN {known} THEN greatest({-bound!r}D, least({bound!r}D, {value})) "
            f"ELSE {middle!r}D END AS _value_{i}"
        )
        cleaned.append(f"CASE WHEN {known} THEN 0D ELSE 1D END AS _absent_{i}")
    inputs = [name.rsplit(" AS ", 1)[1] for name in cleaned]
    pipeline = Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {', '.join(cleaned)} FROM __THIS__"),
            VectorAssembler(inputCols=inputs, outputCol="_inputs"),
            estimator.copy().setFeaturesCol("_inputs").setLabelCol(label).setPredictionCol("_predicted"),
        ]
    )
    return pipeline.fit(training.where(usual))


def predict(model: PipelineModel, rows: DataFrame, name: str) -> DataFrame:
    """All ``rows`` with the model's prediction as column ``name``."""
    return model.transform(rows).select(*rows.columns, F.col("_predicted").alias(name))


def absolute_errors(predicted: DataFrame, name: str, label: str) -> dict[str, float]:
    """Rows with a label, and the mean and median distance of the predictions from it."""
    miss = F.abs(F.col(name) - finite(label))
    found = predicted.agg(
        F.count(miss).alias("scored_rows"),
        F.avg(miss).alias("mean_absolute_error"),
        F.percentile_approx(miss, 0.5, 10_000).alias("median_absolute_error"),
    ).first()
    return {k: float(v) for k, v in found.asDict().items() if v is not None}
