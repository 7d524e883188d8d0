"""Exact positions in a total order, computed without a single-partition window.

``row_number()`` over an unpartitioned window sends every row to one task.  Instead
rows are cut into range buckets on a numeric key that is monotone in the order
(bucket bounds come from one ``approx_percentile`` pass), bucket sizes are counted
per group with a partial aggregate, and each row's position is the count of rows in
earlier buckets of its group plus its rank inside its own bucket.  Each bucket holds
about ``n / buckets`` rows whatever the skew of the groups, because the keys are
unique and the bounds are quantiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.session import materialize


def _bucket_of(key: Column, bounds: list) -> Column:
    """Index of the bucket holding ``key``: a balanced CASE tree, fully code-generated."""

    def build(lo: int, hi: int) -> Column:
        # buckets lo..hi; bounds[i] separates bucket i from bucket i + 1
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(key <= F.lit(bounds[mid]), build(lo, mid)).otherwise(build(mid + 1, hi))

    return build(0, len(bounds))


def _bounds(df: DataFrame, key: Column, buckets: int) -> list:
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    row = df.select(F.percentile_approx(key, probs, 10 * buckets).alias("b")).first()
    values = row["b"] if row is not None else None
    if not values:
        return []
    return sorted(set(v for v in values if v is not None))


def default_buckets(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def with_position(
    df: DataFrame,
    order_by: Sequence[Column | str],
    bucket_key: Column | str,
    name: str = "pos",
    partition_by: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order_by`` within ``partition_by``.

    ``order_by`` must be a total order (its last column unique), and ``bucket_key`` a
    numeric column that never decreases along it (for example the leading id, or the
    numeric prefix of a leading hash).
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    key = F.col(bucket_key) if isinstance(bucket_key, str) else bucket_key
    groups = list(partition_by)
    bounds = _bounds(df, key, buckets or default_buckets(df))
    tagged = df.withColumn("_bucket", _bucket_of(key, bounds))
    counts = tagged.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_bucket_n"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *groups, "_bucket", F.coalesce(F.sum("_bucket_n").over(before), F.lit(0)).alias("_offset")
    )
    # one row per (group, bucket): at most groups x buckets rows; AQE broadcasts it when small
    joined = tagged.join(offsets, [*groups, "_bucket"])
    inner = Window.partitionBy(*groups, "_bucket").orderBy(*order_cols)
    return joined.withColumn(name, (F.col("_offset") + F.row_number().over(inner) - 1).cast("bigint")).drop(
        "_bucket", "_offset"
    )


def with_range_position(df: DataFrame, groups: Sequence[str], order_by: Sequence[str], name: str = "pos") -> DataFrame:
    """Add ``name``: the 0-based position within ``groups``, for orders without a numeric key.

    Rows are range-partitioned on the whole order and written with their range's number, so
    neither a large group nor a value that most rows share falls to one task.
    ``order_by`` must end in a column that is unique within a group.
    """
    ranged = df.repartitionByRange(*groups, *order_by).withColumn("_range", F.spark_partition_id())
    written = materialize(ranged, "ranges")
    counts = written.groupBy(*groups, "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(*groups, "_range").orderBy(*order_by)
    ranked = written.withColumn("_rank", F.row_number().over(inner)).join(offsets, [*groups, "_range"])
    return ranked.withColumn(name, (F.col("_offset") + F.col("_rank") - 1).cast("bigint")).drop("_range", "_rank", "_offset")


def with_following(df: DataFrame, key: str, columns: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Add ``next_<column>`` for each of ``columns``: its value in the row with the next smaller ``key``.

    The row with the smallest key gets the values of the row with the largest.  ``key`` is an integer;
    a null counts as the smallest.  Rows that share a key follow each other in the order of ``columns``.

    Rows are shuffled once, into buckets of neighbouring keys.  The first row of each bucket also visits
    the bucket before it, so that no bucket needs to look into another.
    """
    order = F.coalesce(F.col(key).cast("bigint"), F.lit(-(2**63)))
    tagged = df.withColumn("_bucket", _bucket_of(order, _bounds(df, order, buckets or default_buckets(df))))
    firsts = sorted(tagged.groupBy("_bucket").agg(F.max(order).alias("first")).collect())  # one row per bucket
    visits = [(row["first"], firsts[(i + 1) % len(firsts)]["_bucket"]) for i, row in enumerate(firsts)]
    visits = df.sparkSession.createDataFrame(visits, "_first bigint, _visited int")
    placed = tagged.join(F.broadcast(visits), order == F.col("_first"), "left")
    host = F.struct(F.lit(False).alias("visits"), F.col("_bucket").alias("bucket"))
    guest = F.when(F.col("_visited").isNotNull(), F.struct(F.lit(True).alias("visits"), F.col("_visited").alias("bucket")))
    placed = placed.withColumn("_place", F.explode(F.array_compact(F.array(host, guest))))
    placed = placed.withColumns({"_bucket": F.col("_place.bucket"), "_visits": F.col("_place.visits")})
    following = Window.partitionBy("_bucket").orderBy("_visits", F.desc(order), *columns)
    placed = placed.withColumns({f"next_{column}": F.lead(column).over(following) for column in columns})
    return placed.filter(~F.col("_visits")).select(*df.columns, *[f"next_{column}" for column in columns])
