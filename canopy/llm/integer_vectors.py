"""Vectors of integers, and integer totals over all of them.

Integers make results exact: sums don't depend on the order in which tasks finish.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.llm.arrow import map_batches

#: Scaled components stay below this, so that products summed over thousands of them fit 64 bits.
LARGEST = 2**22


def integer_vectors(vectors: DataFrame, scale: int, *others: Column) -> DataFrame:
    """vec_id, ``values`` with floor(scale * x) for each component x, and the given other columns.

    Rows whose vector is null or holds a null or non-finite component are left out.  A
    component beyond ``LARGEST`` after scaling ends the job with an error that names its row.
    """
    wide = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("values"), *others)
    finite = F.forall("values", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    too_large = F.raise_error(F.concat(F.lit("components too large in vector "), F.col("vec_id").cast("string")))
    scaled = F.transform("values", lambda x: F.when(F.abs(x) * scale < LARGEST, F.floor(x * scale)).otherwise(too_large).cast("int"))
    return wide.filter(F.col("values").isNotNull() & finite).withColumn("values", scaled)


def rows_of(column: pa.Array) -> np.ndarray:
    """A column of arrays of one length as a matrix of 64-bit integers."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return values.reshape(len(column), len(values) // max(1, len(column)))


def totals(df: DataFrame, values_of: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """The sum over all batches of the ``size`` integers that ``values_of`` gives for each.

    Each task adds up its own batches; Spark adds up the tasks.  Only ``size`` totals reach the driver.
    """

    def add_up(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            if batch.num_rows:
                total += values_of(batch).ravel()
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["position", "value"])

    summed = map_batches(df, add_up, "position bigint, value bigint").groupBy("position").agg(F.sum("value").alias("value"))
    result = np.zeros(size, np.int64)
    for row in summed.collect():
        result[row["position"]] = row["value"]
    return result
