"""Approximate nearest neighbours with one navigable small-world graph per shard.

Equal vectors go to one shard of bounded size.  A task builds the shard's layered graph
as flat neighbour arrays, then lets the query vectors stream past it; the best finds of
all shards are merged per query.  Points enter a layer in seeded random order and link to a
diverse choice of the nearest points already there, so early points keep the long links
that make the graph navigable.

Defined results: vectors that are null, zero, or hold a null or non-finite component take
no part; only vectors of the query's length are its candidates; equal distances go to the
smaller id; repeated rows count once; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm.arrow import map_batches

#: Links of a point, candidates from which they are chosen, and the width of a search.
LINKS, CHOICE, BEAM = 16, 32, 128


def _squared(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances from each point (n, d) to its own others (n, m, d)."""
    difference = others - points[:, None]
    return np.einsum("nmd,nmd->nm", difference, difference)


class Layer:
    """One layer of the graph: ``links`` has up to LINKS neighbours per point, or -1."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.links = np.full((len(vectors), LINKS), -1, np.int32)
        size, end = 1, min(len(vectors), 2)
        while size < len(vectors):
            self._enter(size, end)
            size, end = end, min(len(vectors), end + min(end, 512))

    def _enter(self, begin: int, end: int) -> None:
        """Link points ``begin`` to ``end`` with those before them, in both directions."""
        new, old = self.vectors[begin:end], self.vectors[:begin]
        distance = (old**2).sum(axis=1) - 2 * new @ old.T
        width = min(CHOICE, begin)
        near = np.argpartition(distance, width - 1, axis=1)[:, :width] if width < begin else np.tile(np.arange(begin), (end - begin, 1))
        self._choose(np.arange(begin, end), near)
        source, place = np.nonzero(self.links[begin:end] >= 0)
        target, source = self.links[begin:end][source, place], source + begin
        touched = np.unique(target)
        kept, place = np.nonzero(self.links[touched] >= 0)
        a = np.concatenate([target, touched[kept]])
        b = np.concatenate([source, self.links[touched][kept, place]])
        gap = ((self.vectors[a] - self.vectors[b]) ** 2).sum(axis=1)
        order = np.lexsort((gap, a))
        a, b = a[order], b[order]
        rank = np.arange(len(a)) - np.searchsorted(a, a)
        few = rank < CHOICE
        choice = np.full((len(touched), CHOICE), -1, np.int64)
        choice[np.searchsorted(touched, a[few]), rank[few]] = b[few]
        self._choose(touched, choice)

    def _choose(self, points: np.ndarray, choice: np.ndarray) -> None:
        """Link each point to those of its choice that are nearer to it than to one another."""
        gap = np.where(choice >= 0, _squared(self.vectors[points], self.vectors[choice]), np.inf)
        order = np.argsort(gap, axis=1, kind="stable")
        choice, gap = np.take_along_axis(choice, order, 1), np.take_along_axis(gap, order, 1)
        there = self.vectors[choice]
        squares = (there**2).sum(axis=2)
        between = squares[:, :, None] + squares[:, None] - 2 * there @ there.transpose(0, 2, 1)
        chosen = np.zeros(choice.shape, bool)
        for k in range(choice.shape[1]):
            nearer = (between[:, k] < gap[:, k, None]) & chosen
            chosen[:, k] = np.isfinite(gap[:, k]) & ~nearer.any(axis=1)
        # diverse links first, then the nearest of the rest while there is room
        rank = np.argsort(np.where(np.isfinite(gap), ~chosen, 2), axis=1, kind="stable")[:, :LINKS]
        links = np.where(np.isfinite(np.take_along_axis(gap, rank, 1)), np.take_along_axis(choice, rank, 1), -1)
        self.links[points] = -1
        self.links[points, : links.shape[1]] = links

    def search(self, queries: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest points found from the entry points, with squared distances."""
        n, rows = len(queries), np.arange(len(queries))[:, None]
        seen = np.zeros((n, len(self.vectors) + 1), bool)  # the last column stands for "no neighbour"
        seen[rows, entries] = seen[:, -1:] = True
        found = np.full((n, beam), -1, np.int64)
        gaps, done = np.full((n, beam), np.inf), np.zeros((n, beam), bool)
        found[:, : entries.shape[1]] = entries
        gaps[:, : entries.shape[1]] = _squared(queries, self.vectors[entries])
        while True:
            open_gaps = np.where(done, np.inf, gaps)
            at = open_gaps.argmin(axis=1)
            live = np.flatnonzero(np.isfinite(open_gaps[np.arange(n), at]))
            if not len(live):
                return found, gaps
            done[live, at[live]] = True
            near = self.links[found[live, at[live]]]
            fresh = ~seen[live[:, None], near]
            seen[live[:, None], near] = True
            gap = np.where(fresh, _squared(queries[live], self.vectors[near]), np.inf)
            all_gaps = np.concatenate([gaps[live], gap], axis=1)
            best = np.argpartition(all_gaps, beam - 1, axis=1)[:, :beam]
            gaps[live] = np.take_along_axis(all_gaps, best, 1)
            found[live] = np.take_along_axis(np.concatenate([found[live], near], axis=1), best, 1)
            done[live] = np.take_along_axis(np.concatenate([done[live], ~fresh], axis=1), best, 1)


class SmallWorld:
    """The layered graph over the distinct vectors of a shard; ``ids`` may repeat a vector."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.lexsort((ids, *vectors.T))
        ids, vectors = ids[order], vectors[order]
        first = np.flatnonzero(np.r_[True, (vectors[1:] != vectors[:-1]).any(axis=1)])
        shuffled = np.random.default_rng(0).permutation(len(first))
        ends = np.append(first[1:], len(ids))
        self.members = [ids[first[i] : ends[i]] for i in shuffled]
        self.vectors = vectors[first[shuffled]]
        # in random order, every layer is a prefix of the one below it
        self.layers = [Layer(self.vectors)]
        while len(self.layers[-1].vectors) > LINKS:
            self.layers.append(Layer(self.vectors[: len(self.layers[-1].vectors) // LINKS + 1]))

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
        """(query, id, distance) of the ``k`` nearest ids found for each query but itself."""
        entries = np.zeros((len(queries), 1), np.int64)
        for layer in self.layers[:0:-1]:
            found, gaps = layer.search(queries, entries, 4)
            entries = np.take_along_axis(found, gaps.argmin(axis=1)[:, None], 1)
        found, gaps = self.layers[0].search(queries, entries, max(BEAM, 2 * k))
        for query, points, gap in zip(query_ids.tolist(), found, gaps):
            order = np.lexsort((points, gap))
            near = []
            for i in order[np.isfinite(gap[order])]:
                near += [(float(np.sqrt(gap[i])), int(m)) for m in self.members[points[i]] if m != query]
                if len(near) >= k and gap[i] > near[k - 1][0] ** 2 * (1 + 1e-12):
                    break
            yield from ((query, m, d) for d, m in sorted(near)[:k])


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(points: DataFrame, queries: DataFrame, k: int = 10, shard_points: int = 8000) -> DataFrame:
    """The ``k`` nearest points found for each query, by Euclidean distance.

    Both tables hold vec_id and embedding; a point with the query's own id is no candidate.
    ``shard_points`` is about how many vectors one graph holds.
    """
    wide = lambda df: df.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("embedding"))
    points, queries = (wide(df).filter(_usable(F.col("embedding"))).distinct() for df in (points, queries))
    shards = max(1, -(-points.count() // shard_points))
    # of equal vectors, only the k + 1 smallest ids can be among the nearest
    same = Window.partitionBy("embedding").orderBy("vec_id")
    points = points.withColumn("_n", F.row_number().over(same)).filter(F.col("_n") <= k + 1).drop("_n")
    width = F.size("embedding").alias("width")
    points = points.select(width, F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"), "vec_id", "embedding")
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    queries = queries.select(width, every, F.lit(True).alias("asks"), "vec_id", "embedding")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, world = None, None
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            width, shard, asks, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            cuts = np.flatnonzero(np.diff(width * np.int64(2 * shards) + 2 * shard + asks, prepend=-1, append=-1))
            for a, b in zip(cuts[:-1], cuts[1:]):
                if now != (width[a], shard[a]):
                    now, world, held = (width[a], shard[a]), None, []
                vectors = batch.column(4).slice(a, b - a).flatten().to_numpy().reshape(b - a, -1)
                if not asks[a]:
                    held.append((ids[a:b], vectors))
                    continue
                if held:
                    world, held = SmallWorld(*map(np.concatenate, zip(*held))), []
                for at in range(a, b if world else a, 256):
                    part = slice(at - a, min(at + 256, b) - a)
                    found = list(world.nearest(ids[a:b][part], vectors[part], k))
                    if found:
                        yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*found))], names=["query_id", "vec_id", "score"])

    dealt = points.unionByName(queries).repartition("width", "shard").sortWithinPartitions("width", "shard", "asks")
    found = map_batches(dealt, search, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
