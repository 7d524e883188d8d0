"""Positions, shuffles, exact splits and batch holdouts against brute-force versions."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from canopy.functions.ranking import with_position
from canopy.operators.sampling import assign_batches, batch_holdout, cut_points, shuffle_rows, weighted_split


def _md5(seed, tag, key):
    return hashlib.md5(f"{seed}:{tag}:{key}".encode()).hexdigest()


def test_with_position_matches_sorted_order(spark):
    # skewed groups: one group holds most rows
    rows = [(i, "hot" if i % 10 else f"g{i % 7}") for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "id bigint, grp string")
    got = {r["id"]: r["pos"] for r in with_position(df, ["id"], "id", partition_by=["grp"], buckets=6).collect()}
    expected = {}
    for grp in {g for _, g in rows}:
        ids = sorted(i for i, g in rows if g == grp)
        expected.update({i: p for p, i in enumerate(ids)})
    assert got == expected


def test_shuffle_rows_is_seeded_hash_order(spark):
    df = spark.range(1, 501).withColumnRenamed("id", "k")
    got = [r["k"] for r in shuffle_rows(df, "k", 42).orderBy("pos").collect()]
    assert got == sorted(range(1, 501), key=lambda k: (_md5(42, "shuffle", k), k))
    top = [r["k"] for r in shuffle_rows(df, "k", 42, limit=10).orderBy("pos").collect()]
    assert top == got[:10]


def test_cut_points_and_weighted_split_sizes(spark):
    assert cut_points(10, [0.8, 0.2]) == [8, 10]
    assert cut_points(7, [0.5, 0.5]) == [4, 7]
    df = spark.range(1, 1004).withColumnRenamed("id", "k")
    parts = weighted_split(df, "k", 7)
    counts = {r["split"]: r["n"] for r in parts.groupBy("split").agg(F.count("*").alias("n")).collect()}
    assert counts == {"train": 802, "test": 201}
    assert parts.select("k").distinct().count() == 1003


def test_batches_and_holdout(spark):
    df = spark.range(1, 251).withColumnRenamed("id", "line_id")
    batched = assign_batches(df, "line_id", 100)
    got = {r["line_id"]: r["batch_id"] for r in batched.collect()}
    assert got == {i: (i - 1) // 100 for i in range(1, 251)}
    held = batch_holdout(batched, "line_id", 80, 100, 12345).collect()
    per = {}
    for r in held:
        per.setdefault(r["batch_id"], []).append(r)
    for b, rows in per.items():
        n_train = sum(r["split"] == "train" for r in rows)
        # the row of random rank rn in a batch of m is train when rn * 100 <= m * 80
        assert n_train == len(rows) * 80 // 100
        ranked = sorted(rows, key=lambda r: (_md5(12345, "holdout", r["line_id"]), r["line_id"]))
        assert [r["split"] for r in ranked] == ["train"] * n_train + ["test"] * (len(rows) - n_train)
