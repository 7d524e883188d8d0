"""From raw documents to packed training windows.

Four stages run in order: low-quality documents go, lines that repeat across documents go,
one document of each group of near copies stays, and the rest is packed into windows.  Each
stage takes the session, the documents that are left and the folder of the Parquet tables.
Its result is written and read back before the next stage starts, so a lost executor never
repeats an earlier stage.

Defined results: rows without ``doc_id`` pass the line and copy stages unchanged; null
texts count as empty; an empty table gives an empty result; other columns pass through.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm import line_dedup, packing, quality, similarity
from canopy.session import materialize


def _with_others_aside(docs: DataFrame) -> DataFrame:
    """doc_id, text and one column of all others, so that none can clash with those of an operator."""
    others = [column for column in docs.columns if column not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(True).alias("kept"), *others).alias("others"))


def _with_others_back(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*[column if column in ("doc_id", "text") else F.col("others")[column].alias(column) for column in columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the classifier, learned from the label table, finds poor."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    labelled = spark.read.parquet(f"{tables_dir}/documents.parquet")
    scored = quality.score_quality(_with_others_aside(docs), quality.fit_quality(labelled, labels))
    return _with_others_back(scored.filter("score >= 0.5"), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds, and documents of which nothing else is left."""
    kept = line_dedup.drop_repeated_lines(_with_others_aside(docs), line_dedup.build_index(docs))
    kept = kept.filter((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        length = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("others.n_chars"))
        kept = kept.withColumn("others", F.col("others").withField("n_chars", length.cast("bigint")))
    return _with_others_back(kept, docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents that share at least 80 % of their 5-word shingles, keep the smallest id."""
    groups = similarity.similar_documents(docs, words=5, percent=80)
    return docs.join(groups.filter("doc_id <> component_id"), "doc_id", "left_anti").select(*docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents in windows of 2048, next to their lexical neighbours."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(docs, vocabulary, end_id=1)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("packing", pack_windows),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
