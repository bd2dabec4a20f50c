"""A classifier that names what a photo shows, learned from photos sorted into folders."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.ml.pictures import picture_traits
from rillet.ml.run_history import ModelHome, RunRecord, now_utc
from rillet.ml.splits import TEST, TRAIN, hash_split
from rillet.session import stage
from rillet.sources.images import decode_image

FLOWER_EXPERIMENT = "flower-photos"


def labelled_traits(photos: DataFrame, seed: int, train_share: float) -> DataFrame:
    """Readable photos as ``path, class, split, traits``; the class is the folder's name."""
    read = photos.select(
        "path", F.element_at(F.split("path", "/"), -2).alias("class"), decode_image("content").alias("image")
    ).where("image.height > 0")
    described = read.select("path", "class", array_to_vector(picture_traits("image")).alias("traits"))
    return hash_split(described, "path", seed, train_share)


def photo_class_job(
    photos: DataFrame, home: ModelHome, seed: int = 16, train_share: float = 0.8
) -> DataFrame:
    """Learn classes from part of the photos and name those of the rest.

    A photo's path alone decides whether it trains. Files that are no readable picture are
    left out. The model looks at colours only, so equal pictures get equal names. It is saved in
    ``home`` with the run's record. Returns ``path, class, predicted_class`` of the test photos.
    """
    run = RunRecord(FLOWER_EXPERIMENT, f"Colours, {round(train_share * 100)} % by path", now_utc())
    rows = stage(labelled_traits(photos, seed, train_share), "photo-traits")
    training, test = rows.where(F.col("split") == TRAIN), rows.where(F.col("split") == TEST)
    indexer = StringIndexer(inputCol="class", outputCol="label").fit(training)
    forest = RandomForestClassifier(featuresCol="traits", labelCol="label", numTrees=60, maxDepth=8, seed=seed)
    names = IndexToString(inputCol="prediction", outputCol="predicted_class", labels=indexer.labels)
    fitted = Pipeline(stages=[forest, names]).fit(indexer.transform(training))
    run.artifact_uri = home.new_model_path()
    fitted.write().save(run.artifact_uri)
    named = fitted.transform(test).select("path", "class", "predicted_class")
    found = named.agg(
        F.count(F.lit(1)), F.avg((F.col("class") == F.col("predicted_class")).cast("double"))
    ).first()
    run.params = {"seed": str(seed), "trainShare": str(train_share), "numTrees": "60", "maxDepth": "8"}
    run.metrics = {"test_rows": float(found[0])} | ({} if found[1] is None else {"accuracy": found[1]})
    home.record(run)
    return named
