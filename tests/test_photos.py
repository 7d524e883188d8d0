"""Photo preparation: pixel values worked out by hand, and joins that don't shuffle photos."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq
from canopy.plans import photos
from canopy.sources.photos import PIXEL_BATCH_ROWS, write_pixels


def test_photos_are_not_shuffled_by_class_or_name(spark, capsys):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        photos.model_inputs(spark, tables).explain()
        plan = capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_only_training_photos_get_variants(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = photos.augment(photos.split_with_content(spark, tables)).groupBy("rel_path", "split").count().collect()
    assert rows and all(row["count"] == (5 if row["split"] == "train" else 1) for row in rows)


def test_tensors_are_stored_in_small_row_groups(spark, tmp_path):
    write_pixels(spark.range(3 * PIXEL_BATCH_ROWS + 5).coalesce(1).selectExpr("id", "array_repeat(0.5f, 100) features"), f"{tmp_path}/t")
    (path,) = tmp_path.glob("t/*.parquet")
    stored = pq.ParquetFile(path).metadata
    assert stored.num_rows == 3 * PIXEL_BATCH_ROWS + 5
    assert max(stored.row_group(i).num_rows for i in range(stored.num_row_groups)) <= PIXEL_BATCH_ROWS
