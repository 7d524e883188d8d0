"""Reproducible sampling, splitting and batching over whole tables.

Random order is the seeded hash of each row's key (see :mod:`canopy.functions.hashing`),
so every result is independent of partitioning.  Positions come from the bucketed
rank of :mod:`canopy.functions.ranking`; no operator here needs a single-task window.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions.hashing import hash_prefix52, seeded_hash
from canopy.functions.ranking import with_position


def shuffle_rows(df: DataFrame, key: str, seed: int, limit: int | None = None, tag: str = "shuffle") -> DataFrame:
    """Rows in seeded random order with their 0-based ``pos``; optionally the first ``limit``.

    With a limit, Spark takes the top rows per partition and merges them (no full sort).
    """
    h = seeded_hash(seed, tag, key)
    hashed = df.withColumn("_h", h)
    if limit is not None:
        top = hashed.orderBy("_h", key).limit(limit)
        w = Window.orderBy("_h", key)  # at most `limit` rows reach this window
        return top.withColumn("pos", (F.row_number().over(w) - 1).cast("bigint")).drop("_h")
    return with_position(hashed, ["_h", key], hash_prefix52(F.col("_h"))).drop("_h")


def cut_points(n: int, weights: Sequence[float]) -> list[int]:
    """Part ``i`` ends at ``floor(n * cumulative_weight_i / total + 0.5)``; the last at ``n``."""
    total = float(sum(weights))
    ends, acc = [], 0.0
    for w in weights[:-1]:
        acc += w
        ends.append(int(math.floor(n * acc / total + 0.5)))
    ends.append(n)
    return ends


def split_by_position(df: DataFrame, n: int, parts: Sequence[tuple[str, float]], pos: str = "pos") -> DataFrame:
    """Name each row's part from its 0-based position among ``n`` rows."""
    ends = cut_points(n, [w for _, w in parts])
    expr = None
    for (name, _), end in zip(parts, ends):
        expr = F.when(F.col(pos) < end, name) if expr is None else expr.when(F.col(pos) < end, name)
    return df.withColumn("split", expr.otherwise(parts[-1][0]))


def weighted_split(
    df: DataFrame, key: str, seed: int, parts: Sequence[tuple[str, float]] = (("train", 0.8), ("test", 0.2)),
    tag: str = "split",
) -> DataFrame:
    """Disjoint parts of exact size, cut from the seeded random order of ``key``."""
    n = df.count()
    ordered = shuffle_rows(df, key, seed, tag=tag)
    return split_by_position(ordered, n, parts)


def assign_batches(df: DataFrame, order_by: str, batch_size: int) -> DataFrame:
    """Number consecutive mini-batches in ``order_by`` order: ``pos`` and ``batch_id`` from 0."""
    positioned = with_position(df, [order_by], order_by)
    return positioned.withColumn("batch_id", F.floor(F.col("pos") / F.lit(batch_size)).cast("bigint"))


def batch_holdout(df: DataFrame, key: str, n_train: int, batch_size: int, seed: int, tag: str = "holdout") -> DataFrame:
    """Split every batch at random: the row of random rank ``rn`` (from 1) in a batch of
    ``m`` rows is train when ``rn * batch_size <= m * n_train``."""
    hashed = df.withColumn("_h", seeded_hash(seed, tag, key))
    w_rank = Window.partitionBy("batch_id").orderBy("_h", key)
    w_all = Window.partitionBy("batch_id")
    ranked = hashed.withColumn("_rn", F.row_number().over(w_rank)).withColumn("_m", F.count(F.lit(1)).over(w_all))
    split = F.when(F.col("_rn") * batch_size <= F.col("_m") * n_train, "train").otherwise("test")
    return ranked.withColumn("split", split).drop("_h", "_rn", "_m")
