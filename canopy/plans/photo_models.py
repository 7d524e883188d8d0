"""Photo classification jobs: train on the labelled photos, score the inbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators import evaluation as E
from canopy.operators import photo_model as M
from canopy.operators import visual_words as V
from canopy.plans import photos
from canopy.session import materialize, new_run_dir


def train_classifier(spark: SparkSession, tables_dir: str, out_dir: str, root: str = photos.STORE_ROOT) -> DataFrame:
    """Fit on the balanced labelled photos, test on those held out, and save model and reports.

    Every labelled photo is decoded once, and only its descriptor meets the split.  Writes under
    ``out_dir``: ``model``, ``predictions``, ``confusion_matrix``, ``class_report``, ``undecodable``.
    """
    names = [r["label_name"] for r in photos.image_label_index(spark, tables_dir, root).orderBy("label").collect()]
    split = photos.split_sample(materialize(photos.image_balanced_full(spark, tables_dir, root), "balanced_photos"))
    content = photos.listed_with_content(spark, tables_dir, root).filter(F.col("path").startswith(photos.labelled_root(root)))
    index = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("label_name")) - 1
    described = materialize(
        M.describe_photos(content, ["rel_path"]).join(split, "rel_path").withColumn("label", index.cast("int")), "photo_descriptors")
    readable = described.filter(F.col("descriptor").isNotNull())
    described.filter(F.col("descriptor").isNull()).select("rel_path").write.mode("errorifexists").parquet(f"{out_dir}/undecodable")
    M.save(spark, M.fit(readable.filter("split = 'train'"), names), f"{out_dir}/model")
    test = readable.filter("split = 'test'")
    print(f"test split: {test.count()} photos")
    scored = M.score(test, M.load(spark, f"{out_dir}/model"))
    scored.withColumn("correct", F.col("label") == F.col("prediction")).write.mode("errorifexists").parquet(f"{out_dir}/predictions")
    predictions = spark.read.parquet(f"{out_dir}/predictions")
    matrix = E.confusion_matrix(predictions, "label", "prediction", len(names))
    matrix.write.mode("errorifexists").parquet(f"{out_dir}/confusion_matrix")
    E.class_report(matrix, names).write.mode("errorifexists").parquet(f"{out_dir}/class_report")
    return predictions.select("rel_path", F.col("label_name").alias("expected"), "scores", "predicted", "score", "correct")


def photo_classifier_training(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return train_classifier(spark, tables_dir, out_dir or new_run_dir(spark, "photo_classifier_training"))


def saved_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> M.PhotoModel:
    """The classifier saved in ``model_dir``, or else a newly trained and saved one, read back."""
    if model_dir is None:
        run = new_run_dir(spark, "photo_classifier_training")
        train_classifier(spark, tables_dir, run)
        model_dir = f"{run}/model"
    return M.load(spark, model_dir)


def photo_inbox_scoring(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                        out_dir: str | None = None, root: str = photos.STORE_ROOT) -> DataFrame:
    """Class and scores of every inbox photo; files that don't decode go to ``{out}/undecodable``."""
    model = saved_model(spark, tables_dir, model_dir)
    out = out_dir or new_run_dir(spark, "photo_inbox_scoring")
    inbox = photos.listed_with_content(spark, tables_dir, root).filter(F.col("path").startswith(photos.inbox_root(root)))
    described = materialize(M.describe_photos(inbox, ["path"]), "inbox_descriptors")
    described.filter(F.col("descriptor").isNull()).select("path").write.mode("errorifexists").parquet(f"{out}/undecodable")
    M.score(described, model).select("path", "scores", "predicted", "score").write.mode("errorifexists").parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def photo_visual_features(spark: SparkSession, tables_dir: str, words_dir: str | None = None,
                          out_dir: str | None = None, root: str = photos.STORE_ROOT) -> DataFrame:
    """Features of every photo in the store, by the visual words saved in ``words_dir``.

    Without ``words_dir``, words are learnt from the classifier's training photos and saved in ``{out}/words``.
    """
    out = out_dir or new_run_dir(spark, "photo_visual_features")
    content = photos.listed_with_content(spark, tables_dir, root)
    if words_dir is None:
        words_dir = f"{out}/words"
        split = photos.split_sample(materialize(photos.image_balanced_full(spark, tables_dir, root), "balanced_photos"))
        V.learn_words(content.join(split.filter("split = 'train'").select("rel_path"), "rel_path", "left_semi"), words_dir)
    V.describe(content, V.load_words(spark, words_dir), ["rel_path"]).write.mode("errorifexists").parquet(f"{out}/features")
    return spark.read.parquet(f"{out}/features")
