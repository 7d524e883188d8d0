"""Sums of small arrays over all rows of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.session import ship_package


def summed_arrays(df: DataFrame, values_of: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """The sum over all Arrow batches of ``df`` of the ``size`` numbers that ``values_of`` gives for each.

    Each task adds up its own batches, and Spark adds up the tasks as decimals with 12 places, so that the
    order in which tasks finish makes no difference.  Only ``size`` numbers reach the driver.
    """
    ship_package(df.sparkSession)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += values_of(batch)
        yield pa.RecordBatch.from_arrays([pa.array(range(size)), pa.array(total)], names=["position", "value"])

    exact = F.sum(F.col("value").cast("decimal(38,12)")).cast("double").alias("value")
    result = np.zeros(size)
    for row in df.mapInArrow(add_up, "position bigint, value double").groupBy("position").agg(exact).collect():
        result[row["position"]] = row["value"]
    return result
