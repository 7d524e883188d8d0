"""Continuous campaign jobs: ingest export files as they land, and score records on arrival.

Both jobs read a landing folder of line files (the ``campaign_lines`` layout) with a
declared schema, so no file is opened to infer one.  Output goes to Spark's file sink,
whose metadata log commits each micro-batch once: a job stopped at any point and
restarted from the same checkpoint folder neither loses a line nor writes one twice.

The ingest job writes one table of classed lines, partitioned by class, so clean
records (``kind=record``) and the quarantine (``kind=rejected``) are each a pruned
read of it, and the line parse runs once per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from canopy.operators.scoring import class_names_table, predict_classes, score_examples
from canopy.operators.tabular import to_examples
from canopy.sources import campaign as C

FEATURES = ["age", "marital", "education", "housing", "loan", "duration", "campaign", "pdays", "previous",
            "emp_var_rate", "nr_employed"]


def read_landing(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Line files as a stream, oldest first, with the declared line schema."""
    reader = spark.readStream.schema(C.LINE_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _run(writer, available_now: bool) -> StreamingQuery:
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def ingest_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                  max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Class every arriving line and append it to ``{out_dir}/lines`` (partitioned by ``kind``).

    With ``available_now`` the job processes what has landed and stops; run it again
    with the same ``checkpoint_dir`` to pick up files that landed since.
    """
    classed = C.classify_lines(read_landing(spark, landing_dir, max_files_per_trigger))
    rows = classed.select(*C.META, "kind", "reason", "n_fields", *C.record_columns(),
                          F.when(F.col("kind") == "rejected", F.col("value")).alias("value"))
    writer = rows.writeStream.format("parquet").outputMode("append").partitionBy("kind") \
        .option("checkpointLocation", checkpoint_dir).option("path", f"{out_dir}/lines")
    return _run(writer, available_now)


def clean_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Valid records without job, as appended so far."""
    lines = spark.read.parquet(f"{out_dir}/lines")
    return lines.filter(F.col("kind") == "record").select(*C.META, *C.record_columns(with_job=False))


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    lines = spark.read.parquet(f"{out_dir}/lines")
    return lines.filter(F.col("kind") == "rejected").select(*C.META, "value", "reason", "n_fields")


def file_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per source file: lines seen and how many of each class."""
    lines = spark.read.parquet(f"{out_dir}/lines").select("file_path", "kind")
    return lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        *[F.sum((F.col("kind") == k).cast("bigint")).alias(f"n_{name}") for k, name in
          (("header", "header"), ("blank", "blank"), ("record", "valid"), ("rejected", "rejected"))],
    )


def scoring_stream(spark: SparkSession, landing_dir: str, networks, out_dir: str, checkpoint_dir: str,
                   max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Score each arriving valid record with the given (already validated) networks.

    The networks are loaded once, before the stream starts, and shipped to the tasks.
    """
    records = C.parse_records(read_landing(spark, landing_dir, max_files_per_trigger))
    examples = to_examples(records.select("line_id", *FEATURES, "subscribe"), "line_id", "subscribe", 2, FEATURES)
    preds = predict_classes(score_examples(examples, networks), class_names_table(spark, networks))
    writer = preds.select("model_id", "line_id", "prediction", "prediction_name", "top_score").writeStream \
        .format("parquet").outputMode("append") \
        .option("checkpointLocation", checkpoint_dir).option("path", f"{out_dir}/predictions")
    return _run(writer, available_now)


def predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/predictions")
