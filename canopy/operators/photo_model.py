"""A photo classifier on Spark ML: descriptors, fit, save, load and score.

Photos are decoded where they lie, in one Arrow pass that keeps a short descriptor of each.
Spark ML fits a multinomial logistic regression on the descriptors of all training photos.
A photo's scores depend on its bytes and the model alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.png import decode_png
from canopy.operators.pixels import DESCRIPTOR_WIDTH, descriptor
from canopy.operators.tabular import argmax
from canopy.sources.photos import map_images


@dataclass
class PhotoModel:
    classifier: LogisticRegressionModel
    class_names: list[str]


def describe_photos(photos: DataFrame, keep: list[str]) -> DataFrame:
    """The string columns ``keep`` and ``descriptor`` of each photo's ``content``; NULL if it doesn't decode."""

    def kernel(row):
        img = decode_png(row["content"])
        yield {**{k: row[k] for k in keep}, "descriptor": None if img is None else descriptor(img)}

    schema = ", ".join(f"{k} string" for k in keep) + ", descriptor array<double>"
    return map_images(photos, kernel, schema, [*keep, "content"])


def fit(described: DataFrame, class_names: list[str], regularisation: float = 0.01, iterations: int = 100) -> PhotoModel:
    """Learn from ``descriptor`` and the class index ``label``."""
    rows = described.select(array_to_vector("descriptor").alias("features"), F.col("label").cast("double"))
    learner = LogisticRegression(family="multinomial", regParam=regularisation, maxIter=iterations)
    return PhotoModel(learner.fit(rows), class_names)


def save(spark: SparkSession, model: PhotoModel, path: str) -> None:
    """Write the classifier and its class names to a new folder."""
    model.classifier.save(f"{path}/classifier")
    spark.createDataFrame(list(enumerate(model.class_names)), "label int, label_name string") \
        .coalesce(1).write.mode("errorifexists").parquet(f"{path}/classes")


def load(spark: SparkSession, path: str) -> PhotoModel:
    """Read a saved model; one that doesn't fit the photo descriptors or its classes is refused."""
    classifier = LogisticRegressionModel.load(f"{path}/classifier")
    names = [r["label_name"] for r in spark.read.parquet(f"{path}/classes").orderBy("label").collect()]
    if classifier.numFeatures != DESCRIPTOR_WIDTH or not 0 < classifier.numClasses <= len(names):
        raise ValueError(f"{path} holds {classifier.numFeatures} weights for {classifier.numClasses} of {len(names)} classes")
    return PhotoModel(classifier, names)


def score(described: DataFrame, model: PhotoModel) -> DataFrame:
    """Add ``scores`` (one per class), the best class's index ``prediction``, its name and score.

    Rows without a descriptor are dropped.  A class that no training photo had scores 0.
    """
    rows = described.filter(F.col("descriptor").isNotNull()).withColumn("_vector", array_to_vector("descriptor"))
    scored = model.classifier.setFeaturesCol("_vector").transform(rows)
    unseen = len(model.class_names) - model.classifier.numClasses
    scores = F.concat(vector_to_array("probability"), F.array_repeat(F.lit(0.0), unseen))
    names = F.array(*[F.lit(n) for n in model.class_names])
    best = F.col("prediction") + 1
    return scored.drop("prediction").withColumn("scores", scores).withColumn("prediction", argmax("scores")).select(
        *[c for c in described.columns if c != "descriptor"], "scores", "prediction",
        F.element_at(names, best).alias("predicted"), F.element_at("scores", best).alias("score"))
