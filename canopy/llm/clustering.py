"""Exact k-means on integer vectors, by dictionaries of their distinct subvectors.

Dimensions are cut into blocks.  Each chunk of rows is stored once as a dictionary of the
distinct subvectors of every block, and a code per row and block.  A round computes the
distance from each distinct subvector to each centroid once, adds these partial distances
up by code, and counts codes per cluster to get the new sums.  Repeated vectors and
repeated parts of vectors therefore cost little more than their codes.

Defined results: vectors that are null, hold a null or non-finite component or have another
length take no part; each repeated row counts and is returned; a vector between two equally
near centroids goes to the smaller number; a centroid without vectors stays; with fewer
vectors than clusters there are as many clusters as vectors; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.arrow import map_batches
from canopy.llm.integer_vectors import integer_vectors, rows_of, totals
from canopy.session import materialize

#: Dimensions of a block, and rows that share a dictionary.
BLOCK, CHUNK = 4, 16_384


def _encoded(ids: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """A chunk as one row: ids, codes, all dictionaries end to end, and their lengths."""
    blocks = np.pad(values, ((0, 0), (0, -values.shape[1] % BLOCK))).reshape(len(values), -1, BLOCK)
    found = [np.unique(blocks[:, b], axis=0, return_inverse=True) for b in range(blocks.shape[1])]
    codes = np.stack([code.ravel() for _, code in found], axis=1)
    entries = np.concatenate([entry for entry, _ in found])
    columns = [ids, codes.astype(np.int32).ravel(), entries.astype(np.int32).ravel(), np.array([len(e) for e, _ in found], np.int32)]
    return pa.RecordBatch.from_arrays([pa.array([c]) for c in columns], names=["ids", "codes", "entries", "lengths"])


def encode_subvectors(vectors: DataFrame) -> DataFrame:
    """One row per chunk of ``vectors`` (vec_id, values), without loss."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                part = batch.slice(at, CHUNK)
                if rows + part.num_rows > CHUNK:
                    yield _encoded(*map(np.concatenate, zip(*held)))
                    held, rows = [], 0
                held.append((part.column(0).to_numpy(), rows_of(part.column(1))))
                rows += part.num_rows
        if held:
            yield _encoded(*map(np.concatenate, zip(*held)))

    return map_batches(vectors, encode, "ids array<bigint>, codes array<int>, entries array<int>, lengths array<int>")


class Chunk:
    """The rows of one encoded chunk, as the dictionaries and codes of its blocks."""

    def __init__(self, columns: list[pa.Array], row: int):
        ids, codes, entries, lengths = (column[row].values.to_numpy() for column in columns)
        self.ids, self.codes = ids, codes.reshape(len(ids), -1)
        self.blocks = np.split(entries.reshape(-1, BLOCK).astype(np.int64), np.cumsum(lengths)[:-1])

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each row's nearest centroid and the squared distance to it."""
        total = np.zeros((len(self.ids), len(centroids)), np.int64)
        for b, entries in enumerate(self.blocks):
            partial = ((entries[:, None] - centroids[:, b * BLOCK : (b + 1) * BLOCK]) ** 2).sum(axis=2)
            total += partial[self.codes[:, b]]
        cluster = total.argmin(axis=1)
        return cluster, total[np.arange(len(total)), cluster]

    def sums(self, centroids: np.ndarray) -> np.ndarray:
        """For each centroid, the number of its rows and the sums of their components."""
        k = len(centroids)
        cluster, _ = self.nearest(centroids)
        parts = [np.bincount(cluster, minlength=k)[:, None]]
        for b, entries in enumerate(self.blocks):
            rows = np.bincount(self.codes[:, b] * np.int64(k) + cluster, minlength=k * len(entries))
            parts.append(rows.reshape(-1, k).T @ entries)
        return np.concatenate(parts, axis=1)


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest seeded hashes."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return np.array([row["values"] for row in vectors.orderBy(order, "values").limit(k).collect()], np.int64)


def cluster_vectors(
    vectors: DataFrame, k: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024, seed: int = 3
) -> tuple[DataFrame, np.ndarray]:
    """Cluster and squared distance of each vector, and the final centroids.

    ``vectors`` holds vec_id and embedding; components count as floor(scale * x).
    """
    kept = integer_vectors(vectors, scale).filter(F.size("values") == dimensions)
    centroids = first_centroids(kept, k, seed)
    result = "vec_id bigint, cluster int, distance bigint"
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], result), centroids
    chunks = materialize(encode_subvectors(kept), "subvectors")
    centroids = np.pad(centroids, ((0, 0), (0, -dimensions % BLOCK)))
    for _ in range(rounds):

        def sums(batch: pa.RecordBatch, centroids: np.ndarray = centroids) -> np.ndarray:
            return sum(Chunk(batch.columns, row).sums(centroids) for row in range(batch.num_rows))

        found = totals(chunks, sums, len(centroids) * (1 + centroids.shape[1])).reshape(len(centroids), -1)
        rows = found[:, :1]
        centroids = np.where(rows > 0, found[:, 1:] // np.maximum(rows, 1), centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (Chunk(batch.columns, row) for row in range(batch.num_rows)):
                cluster, distance = chunk.nearest(centroids)
                columns = [chunk.ids, cluster.astype(np.int32), distance]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["vec_id", "cluster", "distance"])

    return map_batches(chunks, assign, result), centroids[:, :dimensions]
