"""Exact search for the highest inner products, by an index ordered by impact.

Every shard of vectors keeps, for each dimension, its postings cut into segments of nearly
equal components.  For a query, segments are processed from the highest possible contribution
(impact) downwards, whatever their dimension, and add it to an accumulator per vector.  What a
vector has not collected yet is at most the next impact, once per dimension, so after some steps
most vectors are proven to lie below the best scores known.  When few possible members are left,
their scores are computed exactly.  The result is always the true one.

Defined results: vectors that are null or hold a null or non-finite component take no part;
only vectors of the query's length are its candidates; equal scores go to the smaller id; of rows
that share an id, the one with the smallest vector counts; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm.arrow import map_batches
from canopy.llm.integer_vectors import integer_vectors, rows_of

#: Components in one segment differ by less than this.
IMPACT_STEP = 8
#: For each of the k results, so many promising vectors are scored after a step to raise the score to beat.
LEADERS = 16
#: A step processes one in STEPS of all postings.
STEPS = 8
#: Once no larger share of the vectors can be members, scoring them costs less than another step.
SCORED = 0.4


class ImpactIndex:
    """Postings of one shard's vectors (ids ascending) in segments of one dimension and level."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        order = np.lexsort((*values.T[::-1], ids))
        order = order[np.flatnonzero(np.diff(ids[order], prepend=ids[order[0]] - 1))]
        self.ids, self.values = ids[order], values[order]
        by_value = self.values.argsort(axis=0, kind="stable").T
        ordered = np.take_along_axis(self.values.T, by_value, 1).ravel()
        self.postings = by_value.ravel()
        dimension = np.repeat(np.arange(values.shape[1]), len(self.ids))
        new = (np.diff(ordered // IMPACT_STEP, prepend=0) != 0) | (np.diff(dimension, prepend=-1) != 0)
        self.begins = np.flatnonzero(new)
        self.ends = np.append(self.begins[1:], len(ordered))
        self.dimension = dimension[self.begins]
        self.least, self.most = ordered[self.begins], ordered[self.ends - 1]

    def highest(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` highest inner products with ``query``, its own id left out."""
        weight = query[self.dimension]
        impact = np.maximum(weight * self.least, weight * self.most)
        order = np.argsort(-impact, kind="stable")
        begins, ends, impact = self.begins[order], self.ends[order], impact[order]
        processed = np.cumsum(ends - begins)
        other = self.ids != query_id
        collected = np.zeros(len(self.ids))
        members, known, at = np.flatnonzero(other), -np.inf, 0
        while at < len(order) and len(members) > max(k, SCORED * len(self.ids)):
            end = int(np.searchsorted(processed, (processed[at - 1] if at else 0) + len(self.postings) / STEPS)) + 1
            found = np.concatenate([self.postings[a:b] for a, b in zip(begins[at:end].tolist(), ends[at:end].tolist())])
            collected += np.bincount(found, np.repeat(impact[at:end], (ends - begins)[at:end]), len(other))
            at = min(end, len(order))
            highest = collected + (len(query) * max(0, impact[at]) if at < len(order) else 0)
            leaders = members[np.argpartition(-highest[members], min(LEADERS * k, len(members) - 1))[: LEADERS * k]]
            known = max(known, np.partition(self.values[leaders] @ query, -k)[-k])
            members = members[highest[members] >= known]
        scores = self.values[members] @ query
        best = np.lexsort((self.ids[members], -scores))[:k]
        return self.ids[members[best]], scores[best]


def highest_products(points: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, shard_points: int = 8192) -> DataFrame:
    """The ``k`` points with the highest integer inner product with each query.

    Both tables hold vec_id and embedding; components count as floor(scale * x), and a point
    with the query's own id is no candidate.  ``shard_points`` is about how many vectors one index holds.
    """
    shards = max(1, -(-points.count() // shard_points))
    size = F.size("values").alias("size")
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard")
    points = integer_vectors(points, scale).select(shard, size, F.lit(False).alias("asks"), "vec_id", "values")
    queries = integer_vectors(queries, scale).groupBy("vec_id").agg(F.min("values").alias("values"))
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    queries = queries.select(every, size, F.lit(True).alias("asks"), "vec_id", "values")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, index = None, [], None
        for batch in batches:
            width, asks, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(1, 4))
            cuts = np.flatnonzero(np.diff(2 * width.astype(np.int64) + asks, prepend=-1, append=-1))
            for a, b in zip(cuts[:-1], cuts[1:]):
                if width[a] != now:
                    now, held, index = width[a], [], None
                vectors = rows_of(batch.column(4).slice(a, b - a))
                if not asks[a]:
                    held.append((ids[a:b], vectors))
                    continue
                if held:
                    index, held = ImpactIndex(*map(np.concatenate, zip(*held))), []
                if index:
                    found = [index.highest(query_id, query, k) for query_id, query in zip(ids[a:b], vectors)]
                    columns = [np.repeat(ids[a:b], [len(near) for near, _ in found]), *map(np.concatenate, zip(*found))]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["query_id", "vec_id", "score"])

    dealt = points.unionByName(queries).repartitionById(shards, F.col("shard")).sortWithinPartitions("size", "asks")
    found = map_batches(dealt, search, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
