"""Corpus jobs over whole tables: each takes the session and the folder of the Parquet tables."""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm import (
    clustering,
    exact_search,
    language_model,
    line_dedup,
    neighbours,
    packing,
    quality,
    sentence_pieces,
    similarity,
    token_store,
    vector_codes,
)
from canopy.session import materialize, new_run_dir


def _vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed 2048-id training windows."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    pieces = packing.pack_documents(docs, _vocabulary_file("byte_bpe_50k.json"), end_id=1, window=2048)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as plane-shuffled token ids, read it back, and checksum every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = new_run_dir(spark, "token_store")
    token_store.write_tokens(docs, folder, _vocabulary_file("word_bpe_49k.json"), end_id=2)
    read = token_store.read_tokens(spark, folder)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def sentence_piece_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text that they decode to."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    encoded = sentence_pieces.encode_decode(docs, _vocabulary_file("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the lines that an earlier document holds."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    kept = line_dedup.drop_repeated_lines(docs, line_dedup.build_index(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def _remainder(doc_id: str, parts: int) -> Column:
    """The part of a document in a split by hashed id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit_quality(docs, labels.filter(_remainder("doc_id", 3) != 1))
    return quality.score_quality(docs, model).select(
        "doc_id",
        (_remainder("doc_id", 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one, searched among all."""
    points = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    found = neighbours.nearest_neighbours(points, points.filter("vec_id % 100 = 0"), k=10)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to: 4-word shingles, similarity 0.85."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return similarity.similar_documents(docs, words=4, percent=85)


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model and word-count scores of every document, learned from four fifths of them."""
    held_out = _remainder("doc_id", 5) == 1
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", (~held_out).alias("trains"))
    scores = language_model.score_texts(docs, _vocabulary_file("piece_bpe_32k.model"))
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def highest_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five other vectors with the highest inner product with every fiftieth one, exactly."""
    points = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    found = exact_search.highest_products(points, points.filter("vec_id % 50 = 0"), k=5, scale=256)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def _decimals(values: np.ndarray) -> str:
    return ",".join(map(str, values.ravel().tolist()))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every vector, with the inertia of its cluster and of all, and a digest of its centroid."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    assigned, centroids = clustering.cluster_vectors(vectors, k=8, rounds=10, dimensions=64, scale=1024)
    assigned = materialize(assigned, "clusters")
    inertia = {row["cluster"]: row["inertia"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(_decimals(centroid).encode()).hexdigest() for centroid in centroids]
    rows = [(cluster, inertia[cluster], sum(inertia.values()), digests[cluster]) for cluster in sorted(inertia)]
    summary = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    # one row per cluster
    joined = assigned.join(F.broadcast(summary), "cluster")
    return joined.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compressed code and error of every vector, the error of its label, and a digest of the codebooks."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    compressed, books = vector_codes.compress_vectors(vectors, parts=8, entries=16, rounds=6, scale=4096)
    coded = materialize(compressed, "vector_codes").withColumnRenamed("label", "of_label")
    errors = coded.groupBy(F.col("of_label").alias("label")).agg(F.sum("error").alias("label_error"))
    digits = F.transform("codes", lambda code: F.lpad(F.lower(F.hex(code)), 2, "0"))
    return coded.join(errors, F.col("of_label").eqNullSafe(F.col("label"))).select(
        "vec_id",
        F.array_join(digits, "").alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(_decimals(books).encode()).hexdigest()).alias("codebooks_sha256"),
    )
