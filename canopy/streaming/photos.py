"""Continuous photo scoring: a prediction per arriving inbox photo, and counts per inbox day.

Predictions go to Spark's file sink, which commits each micro-batch once, so a job that stops and
starts again from its checkpoint counts every file once.  Day counts are read from that
table: a file that arrives weeks late still counts for the day of its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from canopy.operators import photo_model as M
from canopy.sources import photos as P


def score_inbox_stream(spark: SparkSession, landing_dir: str, inbox_root: str, model: M.PhotoModel, out_dir: str,
                       checkpoint_dir: str, max_files_per_trigger: int = 64) -> StreamingQuery:
    """Score the inbox photos that have landed since the last run, then stop.

    ``landing_dir`` receives Parquet files of the photo table's layout.  An undecodable photo is
    recorded without a prediction.
    """
    arrivals = spark.readStream.schema(P.FILE_SCHEMA).option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(landing_dir)
    path = F.col("path")
    described = M.describe_photos(arrivals.filter(path.startswith(inbox_root) & P.is_listed(path)), ["path"])
    # an unreadable photo is scored as an empty descriptor, and the score is then dropped
    blank = F.array_repeat(F.lit(0.0), M.DESCRIPTOR_WIDTH)
    filled = described.select("path", F.col("descriptor").isNotNull().alias("valid"), F.coalesce("descriptor", blank).alias("descriptor"))
    scored = M.score(filled, model)
    rows = scored.select("path", "valid", *[F.when(F.col("valid"), F.col(c)).alias(c) for c in ("prediction", "predicted", "score")])
    query = rows.writeStream.format("parquet").outputMode("append").trigger(availableNow=True) \
        .option("checkpointLocation", checkpoint_dir).option("path", f"{out_dir}/predictions").start()
    query.awaitTermination()
    return query


def day_counts(spark: SparkSession, out_dir: str, n_classes: int) -> DataFrame:
    """Per inbox day: photos scored, photos that didn't decode, and how many of each class."""
    rows = spark.read.parquet(f"{out_dir}/predictions")
    return rows.groupBy(P.parent_name(F.col("path")).alias("day")).agg(
        F.count_if("valid").alias("n_scored"), F.count_if(~F.col("valid")).alias("n_undecodable"),
        F.array(*[F.count_if(F.coalesce(F.col("prediction") == k, F.lit(False))) for k in range(n_classes)]).alias("class_counts"))
