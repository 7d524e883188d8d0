"""Partition helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


# Scans of more partitions than this are never shuffled: at Spark's default split size of 128 MB
# the shuffle of a small scan moves at most 1 GB, whatever the size of the cluster.
SMALL_SCAN = 8


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread the rows of a scan that is too small to be cut into enough tasks.

    One large row group would otherwise keep CPU-heavy per-row work (regex parsing, image
    decoding) on a single task.  Larger scans are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(cores, SMALL_SCAN):
        return df.repartition(min(cores, 4 * SMALL_SCAN))
    return df
