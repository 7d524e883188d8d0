"""The photo classifier learns held-out photos, survives a save, and scores a stream like a batch."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from canopy.operators import photo_model
from canopy.plans import photo_models, photos
from canopy.session import new_run_dir
from canopy.streaming import photos as photo_stream


@pytest.fixture(scope="module")
def photo_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="module")
def trained(spark, photo_tables):
    run = new_run_dir(spark, "photo_test")
    return run, photo_models.train_classifier(spark, photo_tables, run).toPandas()


def test_held_out_photos_are_told_apart(trained):
    _, rows = trained
    assert rows["correct"].mean() > 0.8 > rows["expected"].value_counts(normalize=True).max()
    assert (rows["correct"] == (rows["expected"] == rows["predicted"])).all()
    assert all(abs(sum(s) - 1) < 1e-9 and max(s) == top for s, top in zip(rows["scores"], rows["score"]))


def test_stream_counts_equal_batch_scores_across_a_restart(spark, photo_tables, trained):
    model_dir = f"{trained[0]}/model"
    scored = photo_models.photo_inbox_scoring(spark, photo_tables, model_dir).withColumn(
        "day", F.element_at(F.split("path", "/"), -2)).toPandas()
    model = photo_model.load(spark, model_dir)
    run = new_run_dir(spark, "photo_stream_test")
    files = photos.files(spark, photo_tables)
    early = F.crc32("path") % 2 == 0
    for wave, rows in enumerate((files.filter(early), files.filter(~early))):
        rows.repartition(3).write.parquet(f"{run}/landing/{wave}")
        photo_stream.score_inbox_stream(spark, f"{run}/landing/*", photos.inbox_root(), model, f"{run}/out", f"{run}/checkpoint", 2)
    days = photo_stream.day_counts(spark, f"{run}/out", len(model.class_names)).toPandas().set_index("day")
    assert days["n_scored"].sum() == len(scored) and days["n_undecodable"].sum() > 0
    for day, rows in scored.groupby("day"):
        assert list(days.loc[day, "class_counts"]) == [int((rows["predicted"] == n).sum()) for n in model.class_names]


def test_a_class_without_training_photos_scores_zero(spark):
    width = photo_model.DESCRIPTOR_WIDTH
    rows = spark.createDataFrame([([float(k)] * width, k) for k in (0, 1)] * 3, "descriptor array<double>, label int")
    model = photo_model.fit(rows, ["a", "b", "c"])
    scored = photo_model.score(rows, model).collect()
    assert len(scored) == 6 and all(len(r["scores"]) == 3 and r["scores"][2] == 0 for r in scored)
    assert [r["predicted"] for r in scored] == ["a", "b"] * 3
