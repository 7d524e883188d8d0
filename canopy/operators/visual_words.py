"""Visual words: what small patches of photos look like, and how often each look occurs in a photo.

Patches of the training photos are grouped by Spark ML's k-means.  The centres are the words.  A photo's
features are the shares of its patches that are nearest to each word, and its mean colour.  They depend
on its pixels and the words alone.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.png import decode_png
from canopy.operators.pixels import resize_bilinear, to_bgr
from canopy.sources.photos import map_images

#: Photos are brought to this many pixels a side, and patches are cut at every STEP pixels.
SIDE, PATCH, STEP = 32, 6, 2
WORDS = 64


def patches(img: np.ndarray) -> np.ndarray:
    """Brightness of every patch, relative to the patch's mean, one row each."""
    grey = resize_bilinear(to_bgr(img), SIDE, SIDE).mean(axis=2) / 255.0
    cut = np.lib.stride_tricks.sliding_window_view(grey, (PATCH, PATCH))[::STEP, ::STEP].reshape(-1, PATCH * PATCH)
    return cut - cut.mean(axis=1, keepdims=True)


def learn_words(photos: DataFrame, path: str, words: int = WORDS) -> None:
    """Group the patches of all ``photos`` (``content``) and save the centres in ``path``.

    Photos that don't decode are left out.
    """

    def kernel(row):
        img = decode_png(row["content"])
        if img is not None:
            yield from ({"patch": patch} for patch in patches(img))

    found = map_images(photos, kernel, "patch array<double>", ["content"]).select(array_to_vector("patch").alias("features"))
    # an empty table has no words; each photo then has its mean colour only
    centres = [] if found.isEmpty() else KMeans(k=words, seed=1, maxIter=15).fit(found).clusterCenters()
    rows = [(number, centre.tolist()) for number, centre in enumerate(centres)]
    photos.sparkSession.createDataFrame(rows, "word int, centre array<double>").coalesce(1).write.mode("errorifexists").parquet(path)


def load_words(spark: SparkSession, path: str) -> np.ndarray:
    """The saved centres, one row per word."""
    rows = spark.read.parquet(path).orderBy("word").collect()  # WORDS rows
    return np.array([row["centre"] for row in rows]).reshape(len(rows), PATCH * PATCH)


def describe(photos: DataFrame, words: np.ndarray, keep: list[str]) -> DataFrame:
    """The string columns ``keep`` and ``features`` of every photo that decodes."""
    lengths = (words**2).sum(axis=1)

    def kernel(row):
        img = decode_png(row["content"])
        if img is None:
            return
        colour = to_bgr(img).reshape(-1, 3).mean(axis=0) / 255.0
        shares = np.zeros(0)
        if len(words):
            cut = patches(img)
            nearest = (lengths - 2 * cut @ words.T).argmin(axis=1)
            # square roots keep a few frequent words from outweighing all others
            shares = np.sqrt(np.bincount(nearest, minlength=len(words)) / len(cut))
        yield {**{k: row[k] for k in keep}, "features": np.concatenate([shares, colour])}

    return map_images(photos, kernel, ", ".join(f"{k} string" for k in keep) + ", features array<double>", [*keep, "content"])
