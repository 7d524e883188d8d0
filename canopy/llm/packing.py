"""Packing documents into fixed windows with their lexical neighbours.

Documents are encoded once and written as packed ids.  They are then sorted by topic, which
brings documents with telling ids in common together from all over the table, and every
partition of the sorted table is cut into shards of bounded size.  A topic that many documents
share is split between partitions like any other run of rows.  A shard gets an inverted index
with BM25 weights; the document frequencies behind them are counted over the whole table (at most
one row per vocabulary entry, so they fit in memory at any scale).  A seed document opens a window,
its best-scoring unused neighbours fill it, and the one that no longer fits is cut: its
rest seeds the next window.  Only the last window of a shard can end up short.

Defined results: a null text counts as empty and has only the end id; repeated rows are
packed as separate documents; an empty table gives no pieces; other columns are ignored.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions.ranking import default_buckets
from canopy.llm.arrow import map_batches
from canopy.llm.vocabulary import vocabulary
from canopy.session import materialize

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
)
#: BM25 saturation and length weights.
K1, B = 1.2, 0.75
#: Found neighbours with which a search ends before it has looked up all of a seed's ids.
ENOUGH = 8
#: A neighbour scores at least this part of what the seed itself scores.
LEAST_LIKENESS = 0.1


FREQUENCIES = pa.list_(pa.struct([("id", pa.int64()), ("n", pa.int64())]))


class DocumentCounts:
    """Counts for every id how many documents hold it, and the documents and ids in all."""

    def __init__(self):
        self.counts, self.docs, self.tokens = np.zeros(0, np.int64), 0, 0
        self.present = self.few = np.zeros(0, np.uint8)  # small counts are cheap to add; they go over to ``counts`` in time

    def add(self, ids: np.ndarray) -> None:
        if (highest := int(ids.max())) >= len(self.counts):
            self.counts[: len(self.few)] += self.few
            self.counts = np.pad(self.counts, (0, highest + 1 - len(self.counts)))
            self.present, self.few = np.zeros((2, len(self.counts)), np.uint8)
        self.present[ids] = 1
        self.few += self.present
        self.present[ids] = 0
        if self.docs % 255 == 254:
            self.counts += self.few
            self.few[:] = 0
        self.docs, self.tokens = self.docs + 1, self.tokens + len(ids)

    def as_list(self) -> pa.Array:
        """One list of (id, n); the ids -2 and -1 stand for all documents and all ids."""
        counts = self.counts + self.few
        known = np.flatnonzero(counts)
        ids, n = np.concatenate([[-2, -1], known]), np.concatenate([[self.docs, self.tokens], counts[known]])
        return pa.ListArray.from_arrays([0, len(ids)], pa.StructArray.from_arrays([ids, n], ["id", "n"]))


def encode_documents(docs: DataFrame, vocabulary_path: str, end_id: int) -> tuple[DataFrame, DataFrame]:
    """Packed ids (with the end id) of every document, and one list of id frequencies per task.

    Both are written in one pass over the texts.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all, end = vocabulary(vocabulary_path).encode_all, end_id.to_bytes(4, "little")
        counts, names = DocumentCounts(), ["doc_id", "ids", "frequencies"]
        for batch in batches:
            all_ids = encode_all(batch.column(1))
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = [found + end for found in itertools.islice(all_ids, part.num_rows)]
                for packed_ids in ids:
                    counts.add(np.frombuffer(packed_ids, "<u4"))
                columns = [part.column(0), pa.array(ids, pa.binary()), pa.nulls(len(ids), FREQUENCIES)]
                yield pa.RecordBatch.from_arrays(columns, names=names)
        if counts.docs:
            columns = [pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), counts.as_list()]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    schema = "doc_id bigint, ids binary, frequencies array<struct<id: bigint, n: bigint>>"
    written = materialize(map_batches(rows, encoded, schema), "token_ids")
    return written.filter("ids IS NOT NULL").select("doc_id", "ids"), written.select("frequencies")


def document_frequencies(partial: DataFrame) -> tuple[np.ndarray, int, float]:
    """Documents per id, number of documents and mean length in ids, over the whole table."""
    each = partial.filter("frequencies IS NOT NULL").select(F.inline("frequencies"))
    rows = each.groupBy("id").agg(F.sum("n").alias("n")).toPandas()  # at most one row per vocabulary entry
    totals = dict(zip(rows["id"], rows["n"]))
    docs, tokens = int(totals.pop(-2, 0)), int(totals.pop(-1, 0))
    frequency = np.zeros(max(totals, default=0) + 1, np.int64)
    frequency[list(totals)] = list(totals.values())
    return frequency, docs, tokens / max(docs, 1)


def sorted_by_topic(encoded: DataFrame, idf: np.ndarray, n_docs: int, partitions: int) -> DataFrame:
    """``encoded`` in partitions of like size, with documents next to each other that have telling ids in common.

    A document's topic is two of its ids, drawn so that like documents tend to draw the same: a draw takes
    the id that comes first in a random order of the vocabulary, in which ids of weight ``idf`` come early
    and those of weight 0 never.  The share of weight that two documents have in common is the chance that
    they draw the same id (a weighted min-hash).  Documents of one topic are ordered by a hash of doc_id,
    so that the bounds between partitions can also split a topic.  The bounds come from a sample.
    """
    with np.errstate(divide="ignore"):
        orders = np.random.default_rng(1).exponential(size=(2, len(idf))) / idf

    def topics(batch: pa.RecordBatch) -> np.ndarray:
        found = batch.column(2).to_numpy().copy()
        for row, ids in enumerate(batch.column(1)):
            ids = np.frombuffer(ids.as_buffer(), "<u4")
            for place, order in zip((42, 21), orders):
                first = ids[order[ids].argmin()]
                found[row] += (int(first) % (2**21 - 1) + 1 << place) * bool(order[first] < np.inf)
        return found

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(topics(batch))], names=["topic"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            topic = topics(batch)
            columns = [batch.column(0), batch.column(1), pa.array(topic), pa.array(np.searchsorted(bounds, topic).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "topic", "partition"])

    rows = encoded.select("doc_id", "ids", F.pmod(F.xxhash64("doc_id"), F.lit(2**21)).alias("topic"))
    bounds: list[int] = []
    if partitions > 1:
        some = map_batches(rows.sample(min(1.0, 200 * partitions / n_docs), seed=1), sample, "topic bigint")
        cuts = [i / partitions for i in range(1, partitions)]
        bounds = some.agg(F.percentile_approx("topic", cuts, 10 * partitions)).first()[0] or []
    placed = map_batches(rows, place, "doc_id bigint, ids binary, topic bigint, partition int")
    return placed.repartitionById(partitions, "partition").sortWithinPartitions("topic", "doc_id", "ids").select("doc_id", "ids")


class ShardIndex:
    """BM25 postings of the documents of one shard."""

    def __init__(self, documents: list[np.ndarray], idf: np.ndarray, mean_length: float, query_terms: int):
        self.n, self.query_terms = len(documents), query_terms
        lengths = np.array([len(ids) for ids in documents])
        ids = np.concatenate(documents)
        telling = np.flatnonzero(idf[ids] > 0)
        keys = ids[telling].astype(np.int64) * self.n + np.repeat(np.arange(self.n), lengths)[telling]
        keys, counts = np.unique(keys, return_counts=True)
        terms, self.docs = np.divmod(keys, self.n)
        norm = K1 * (1 - B + B * lengths[self.docs] / mean_length)
        self.weights = idf[terms] * counts * (K1 + 1) / (counts + norm)
        starts = np.flatnonzero(np.diff(terms, prepend=-1))
        self.starts, self.ends = starts, np.append(starts[1:], len(terms))
        # the terms that weigh most in each document, as positions in starts and ends; one
        # that occurs in no other document of the shard finds nothing
        entry = np.repeat(np.arange(len(starts)), self.ends - starts)
        shared = np.flatnonzero((self.ends - starts)[entry] > 1)
        order = shared[np.lexsort((-self.weights[shared], self.docs[shared]))]
        self.terms = entry[order]
        self.bounds = np.searchsorted(self.docs[order], np.arange(self.n + 1))

    def neighbours(self, doc: int, unused: np.ndarray, at_most: int) -> np.ndarray:
        """Unused documents that share terms with ``doc``, best first.

        Its weightiest terms are looked up first, and further ones as long as few documents are found.
        Documents that have next to nothing in common with it are no neighbours.
        """
        terms, scores = self.terms[self.bounds[doc] : self.bounds[doc + 1]], np.zeros(self.n)
        for at in range(0, len(terms), self.query_terms):
            spans = [slice(self.starts[t], self.ends[t]) for t in terms[at : at + self.query_terms]]
            found = np.concatenate([self.docs[s] for s in spans])
            scores += np.bincount(found, np.concatenate([self.weights[s] for s in spans]), self.n)
            likely = scores * (unused > 0) >= LEAST_LIKENESS * scores[doc]
            likely[doc] = False
            if np.count_nonzero(likely) >= ENOUGH:
                break
        if not len(terms):
            return terms
        scores *= likely
        best = np.argpartition(-scores, at_most)[:at_most] if self.n > at_most else np.arange(self.n)
        best = best[scores[best] > 0]
        return best[np.lexsort((best, -scores[best]))]


def pack_shard(documents: list[np.ndarray], index: ShardIndex, window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of every piece of a shard."""
    unused = np.ones(len(documents), bool)
    sequence = offset = next_seed = 0
    queue: list[int] = []
    doc, start = -1, 0
    while True:
        if doc < 0:
            # the seed's best neighbour, else the next document in order, which is then the seed
            while queue and not unused[queue[-1]]:
                queue.pop()
            if not queue and offset and seed >= 0:
                queue, tried = index.neighbours(seed, unused, 32)[::-1].tolist(), seed
                seed = -1 if not queue else tried
            if queue:
                doc = queue.pop()
            else:
                while next_seed < len(documents) and not unused[next_seed]:
                    next_seed += 1
                if next_seed == len(documents):
                    return
                seed = doc = next_seed
            start = 0
            unused[doc] = False
        if not offset:
            seed, queue = doc, []
        length = min(len(documents[doc]) - start, window - offset)
        yield doc, start, length, sequence, offset
        start, offset = start + length, offset + length
        if start == len(documents[doc]):
            doc = -1
        if offset == window:
            sequence, offset = sequence + 1, 0


def pack_documents(
    docs: DataFrame, vocabulary_path: str, end_id: int, window: int = 2048, shard_tokens: int = 4_000_000,
    query_terms: int = 16,
) -> DataFrame:
    """Pieces of all documents, packed into sequences of at most ``window`` ids.

    ``ids`` holds a piece's little-endian unsigned 32-bit ids, ``start`` its place in its
    document and ``offset`` its place in the sequence.  ``shard_tokens`` bounds what one
    index holds, ``query_terms`` is how many of a seed's ids are looked up at a time.
    """
    encoded, partial = encode_documents(docs, vocabulary_path, end_id)
    frequency, n_docs, mean_length = document_frequencies(partial)
    # ids that half of all documents hold tell nothing about likeness
    idf = np.maximum(np.log((n_docs - frequency + 0.5) / (frequency + 0.5)), 0)
    # and one that a single document holds leads to no other
    telling = np.where(frequency > 1, idf, 0)
    # each partition can end in a short window, so none gets fewer than 64
    partitions = min(default_buckets(docs), int(n_docs * mean_length) // (64 * window) + 1)
    related = sorted_by_topic(encoded, telling, n_docs, partitions)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 36
        doc_ids: list = []
        documents: list[np.ndarray] = []

        def pack() -> Iterator[pa.RecordBatch]:
            nonlocal first
            pieces = list(pack_shard(documents, ShardIndex(documents, idf, mean_length, query_terms), window))
            for at in range(0, len(pieces), 5000):
                doc, start, length, sequence, offset = map(list, zip(*pieces[at : at + 5000]))
                columns = [
                    pa.array([doc_ids[d] for d in doc], pa.int64()), pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()), pa.array([len(documents[d]) for d in doc], pa.int64()),
                    pa.array([first + s for s in sequence], pa.int64()), pa.array(offset, pa.int64()),
                    pa.array([documents[d][s : s + n].tobytes() for d, s, n in zip(doc, start, length)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=names)
            first += pieces[-1][3] + 1
            doc_ids.clear()
            documents.clear()

        size = 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                doc_ids.append(doc_id)
                documents.append(np.frombuffer(ids, "<u4"))
                size += len(documents[-1])
                if size >= shard_tokens:
                    yield from pack()
                    size = 0
        if documents:
            yield from pack()

    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    return map_batches(related, packed, PIECE_SCHEMA)
