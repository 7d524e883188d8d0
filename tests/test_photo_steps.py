"""Listing, labels, samples and augmentation of photos, with values worked out by hand or in plain Python."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from canopy.plans import photos
from canopy.sources import photos as store

ROOT = "file:/store/"
#: Made up: two classes, side files, odd extensions and an arrival without a class.
PATHS = ["labelled/sea turtle/a.png", "labelled/duck/b.PNG", "labelled/duck/c.txt", "labelled/duck/._b.png", "inbox/2026-01-02/d.JPeG", "labelled/duck/noextension"]


def test_images_are_listed_labelled_and_indexed(spark):
    files = spark.createDataFrame([(ROOT + p, None, 7, None) for p in PATHS], store.FILE_SCHEMA)
    listed = store.list_images(files, ROOT)
    assert {(r["rel_path"], r["extension"]) for r in listed.collect()} == {(PATHS[0], "png"), (PATHS[1], "png"), (PATHS[4], "jpeg")}
    labelled = store.label_from_path(listed, ROOT + "labelled/")
    vocabulary = store.label_index(labelled)
    assert sorted(tuple(r) for r in vocabulary.collect()) == [("duck", 0, 1), ("sea turtle", 1, 1)]
    indexed = store.index_labels(labelled.select("rel_path", "label_name"), vocabulary)
    assert {r["rel_path"]: r["label"] for r in indexed.collect()} == {PATHS[0]: 1, PATHS[1]: 0}
    numbers = spark.createDataFrame([(0,), (1,), (2,), (None,)], "label int")
    assert {r["label"]: r["label_name"] for r in store.decode_labels(numbers, vocabulary).collect()} == {0: "duck", 1: "sea turtle", 2: None, None: None}


def balanced(rows, seed, max_rows, max_labels, max_per_label):
    """The same sample in plain Python."""
    order = sorted((hashlib.md5(f"{seed}:balance:{key}".encode()).hexdigest(), key, label) for key, label in rows)[:max_rows]
    classes = list(dict.fromkeys(label for _, _, label in order))[:max_labels]
    k = min([Counter(label for _, _, label in order)[c] for c in classes] + ([max_per_label] if max_per_label else []))
    picked = {c: [key for _, key, label in order if label == c][:k] for c in classes}
    return {(picked[c][i], c, i * len(classes) + rank) for rank, c in enumerate(classes) for i in range(k)}


@pytest.mark.parametrize("caps", [(60, 3, 5), (None, None, None), (200, 2, 50)])
def test_balanced_samples_equal_plain_python(spark, caps):
    rows = [(f"photo{i}", "abcd"[min(3, i % 7)]) for i in range(150)]
    table = spark.createDataFrame(rows, "rel_path string, label_name string").repartition(3)
    found = photos.balanced_sample(table, seed=9, max_rows=caps[0], max_labels=caps[1], max_per_label=caps[2])
    assert {tuple(r) for r in found.collect()} == balanced(rows, 9, *caps)


def test_flip_modes_are_seeded_by_name(spark):
    names = spark.createDataFrame([(f"p{i}",) for i in range(40)], "rel_path string")
    draw = lambda name: int(hashlib.md5(f"42:flip:{name}".encode()).hexdigest()[:13], 16) / 2**52
    modes = {r["rel_path"]: r["mode"] for r in names.withColumn("mode", photos.flip_mode(42)).collect()}
    assert modes == {name: int(draw(name) * 4) for name in modes} and set(modes.values()) == {0, 1, 2, 3}


def test_pixels_scale_to_a_range(spark):
    row = spark.createDataFrame([([0.0, 51.0, 255.0],)], "features array<float>")
    assert row.select(photos.scale_pixels()).first()[0] == pytest.approx([0, 0.2, 1])
    assert row.select(photos.scale_pixels(lo=-1, hi=1)).first()[0] == pytest.approx([-1, -0.6, 1])


def test_tensors_hold_one_colour_after_the_other(spark):
    image = np.random.default_rng(0).integers(0, 256, (100, 100, 3), np.uint8)
    rows = spark.createDataFrame([("p", bytearray(image.tobytes()))], "path string, data binary")
    assert photos.to_tensors(rows).select(F.slice("features", 10_001, 3)).first()[0] == image[0, :3, 1].tolist()


def test_files_that_do_not_decode_are_listed(spark, tmp_path):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    inputs = photos.image_model_inputs(spark, tables, out_dir=str(tmp_path / "out"))
    valid = photos.image_decode(spark, tables).select("path", "valid").collect()
    failed = {r["path"] for r in spark.read.parquet(str(tmp_path / "out" / "undecodable")).collect()}
    assert failed == {r["path"] for r in valid if not r["valid"]} and inputs.count() == len(valid) - len(failed)
