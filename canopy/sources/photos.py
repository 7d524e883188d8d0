"""Photo stores as tables: list, label, decode and resize image files.

A photo store is a table of files (``path, modification_time, length, content``).
Listing, labelling and the class vocabulary are column expressions and aggregates
that never select ``content``, so the Parquet scan skips the bytes.  Decoding and
resizing run in one Arrow-batched pass per task (:mod:`canopy.functions.png`,
:mod:`canopy.operators.pixels`); a file that does not decode is reported, never fatal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.functions.png import decode_png
from canopy.operators.pixels import resize_bilinear, to_bgr
from canopy.session import ship_package

FILE_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"
# File extensions the image readers accept, compared in lower case.
IMAGE_EXTENSIONS = ("bmp", "gif", "jpg", "jpeg", "jp2", "pbm", "pgm", "ppm", "pnm", "png", "tif", "tiff", "exr", "webp")
# Rows per Arrow batch and per Parquet row group for pixel work: bounds a task's memory whatever the size of a table.
PIXEL_BATCH_ROWS = 64
# A class vocabulary up to this size (folder names, so 25 MB at most) goes to every task.
BROADCAST_CLASSES = 100_000


def load_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored file table, read with its declared schema."""
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    return files


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def extension(path: Column) -> Column:
    name = file_name(path)
    return F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1)))


def is_listed(path: Column, extensions=IMAGE_EXTENSIONS) -> Column:
    """Not hidden (no leading dot or underscore) and an allowed extension."""
    name = file_name(path)
    return ~name.startswith(".") & ~name.startswith("_") & F.coalesce(extension(path).isin(*extensions), F.lit(False))


def relative(path: Column, root: str) -> Column:
    return F.when(path.startswith(root), F.substring(path, len(root) + 1, 1 << 30)).otherwise(path)


def list_images(files: DataFrame, root: str, extensions=IMAGE_EXTENSIONS) -> DataFrame:
    """Listed image files with their path relative to ``root``; content is never read."""
    p = F.col("path")
    return files.filter(is_listed(p, extensions)).select(
        "path", relative(p, root).alias("rel_path"), extension(p).alias("extension"), "length", "modification_time"
    )


def parent_name(path: Column) -> Column:
    """Name of the directory directly above the file, exactly as written."""
    return F.element_at(F.split(path, "/"), -2)


def label_from_path(listed: DataFrame, labelled_root: str) -> DataFrame:
    """Listed files under ``labelled_root`` with the parent directory as ``label_name``."""
    return listed.filter(F.col("path").startswith(labelled_root)).withColumn("label_name", parent_name(F.col("path")))


def label_index(labelled: DataFrame) -> DataFrame:
    """Class vocabulary: a 0-based ``label`` per distinct name in code-point order, with file counts.

    The window runs over the aggregated vocabulary (one row per class), never over files.
    """
    vocab = labelled.groupBy("label_name").agg(F.count(F.lit(1)).alias("n_files"))
    return vocab.select(
        "label_name", (F.row_number().over(Window.orderBy("label_name")) - 1).cast("int").alias("label"), "n_files"
    )


def index_labels(df: DataFrame, vocab: DataFrame, name_col: str = "label_name") -> DataFrame:
    """Add ``label`` from the vocabulary; a name missing from it fails the job.

    Few classes hold all photos, so a shuffle by name would pile them up in a few tasks.
    """
    names = vocab.select(F.col("label_name").alias(name_col), "label")
    if vocab.limit(BROADCAST_CLASSES + 1).count() <= BROADCAST_CLASSES:
        names = F.broadcast(names)
    joined = df.join(names, name_col, "left")
    checked = F.when(F.col(name_col).isNull() | F.col("label").isNotNull(), F.col("label")).otherwise(
        F.raise_error(F.concat(F.lit("class not in vocabulary: "), F.col(name_col)))
    )
    return joined.withColumn("label", checked.cast("int"))


def decode_labels(df: DataFrame, vocab: DataFrame, label_col: str = "label") -> DataFrame:
    """Add ``label_name``, the class name of each index; null for a null index or one outside the vocabulary."""
    names = vocab.select(F.col("label").alias(label_col), "label_name")
    if vocab.limit(BROADCAST_CLASSES + 1).count() <= BROADCAST_CLASSES:
        names = F.broadcast(names)
    return df.join(names, label_col, "left")


# ---------------------------------------------------------------- pixel passes

def _binary(values: list) -> pa.Array:
    return pa.array(values, type=pa.binary())


def map_images(df: DataFrame, kernel: Callable[[dict], Iterator[dict]], schema: str,
               columns: list[str]) -> DataFrame:
    """Run ``kernel`` over each row (as a dict of ``columns``) in Arrow batches.

    Rows are read and written back in batches of about ``PIXEL_BATCH_ROWS``, so that a task
    holds only so many images at a time.  The kernel yields output rows as dicts.
    """
    spark = df.sparkSession
    ship_package(spark)
    out_schema = spark.createDataFrame([], schema).schema
    names = [f.name for f in out_schema.fields]
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in out_schema.fields])

    def run(batches):
        pending: list[dict] = []
        for batch in batches:
            for at in range(0, batch.num_rows, PIXEL_BATCH_ROWS):
                for row in batch.slice(at, PIXEL_BATCH_ROWS).to_pylist():
                    pending.extend(kernel(row))
                    if len(pending) >= PIXEL_BATCH_ROWS:
                        yield _to_batch(pending, names, arrow_schema)
                        pending = []
        if pending:
            yield _to_batch(pending, names, arrow_schema)

    sliced = df.select(*columns)
    return sliced.mapInArrow(run, out_schema)


def write_pixels(images: DataFrame, path: str) -> None:
    """Write a table with an image or tensor a row, in row groups of ``PIXEL_BATCH_ROWS``.

    Readers take up to 4,096 rows of a row group at once, which would be gigabytes of tensors.
    """
    images.write.mode("errorifexists").option("parquet.block.row.count.limit", PIXEL_BATCH_ROWS).parquet(path)


def _arrow_type(dt):
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(dt)


def _to_batch(rows: list[dict], names: list[str], schema: pa.Schema) -> pa.RecordBatch:
    cols = [pa.array([r.get(n) for r in rows], type=schema.field(n).type) for n in names]
    return pa.RecordBatch.from_arrays(cols, schema=schema)


def decoded_info(df: DataFrame, key: str = "path") -> DataFrame:
    """``key, valid, height, width, n_channels`` for each row holding ``content``."""

    def kernel(row):
        img = decode_png(row["content"])
        if img is None:
            yield {key: row[key], "valid": False}
        else:
            yield {key: row[key], "valid": True, "height": img.shape[0], "width": img.shape[1],
                   "n_channels": img.shape[2]}

    return map_images(df, kernel, f"{key} string, valid boolean, height int, width int, n_channels int",
                      [key, "content"])


def resize_rows(df: DataFrame, keep: list[str], height: int = 100, width: int = 100) -> DataFrame:
    """Decode and resize each row's ``content`` to ``height x width`` B, G, R bytes.

    Rows that do not decode are dropped; :func:`decoded_info` reports them.
    Output: the ``keep`` columns, source ``height``, ``width``, ``n_channels`` and ``data``.
    """
    spark = df.sparkSession
    keep_fields = [f for f in df.schema.fields if f.name in keep]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in keep_fields)
    schema += ", height int, width int, n_channels int, data binary"

    def kernel(row):
        img = decode_png(row["content"])
        if img is None:
            return
        out = resize_bilinear(to_bgr(img), height, width)
        yield {**{k: row[k] for k in keep}, "height": img.shape[0], "width": img.shape[1],
               "n_channels": img.shape[2], "data": out.tobytes()}

    del spark
    return map_images(df, kernel, schema, [*keep, "content"])


def image_array(data: bytes, height: int = 100, width: int = 100, channels: int = 3) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).reshape(height, width, channels)
