"""Running Python over the partitions of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from canopy.session import ship_package


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package importable in the Python workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def texts_of(column: pa.Array) -> list[str]:
    """The values of a string column, with nulls as empty texts."""
    return [text or "" for text in column.to_pylist()]


def raw_texts_of(column: pa.Array) -> list[bytes]:
    """The values of a string column as UTF-8 bytes, with nulls as empty texts."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]
