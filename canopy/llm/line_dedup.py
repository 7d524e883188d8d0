"""Reversible removal of lines that repeat across documents.

The state of the index is one exact table of line references: which line keys stand on which
lines of which documents.  Documents are inserted by appending their references and deleted
by taking them out, so every removal can be undone.  Reference counts come from that table
with map-side sums.  Keys that several documents hold also go into cuckoo filters, one per
shard of the key space.  Every line is tested against its shard's filter, and only the few
that it lets through are looked up in the counts.  Cuckoo filters support deletion, so
``update_filters`` follows a change in the counts without a rebuild.

A line's key is the line without white space (U+0020, U+0009 to U+000D) at its ends and
with A-Z lower-cased, as a 128-bit hash.  Keys of fewer than ``min_chars`` characters never
count as repeats.

Defined results: a null or empty text is one empty line; documents are told apart by
``doc_id``, so a repeated row is no other document; rows without ``doc_id`` keep all lines;
an empty table gives an empty result; other columns are kept.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.llm.arrow import map_batches
from canopy.session import materialize

_SPACE = " \t\n\x0b\f\r"
_SLOTS = 4
_KICKS = 500


class CuckooFilter:
    """A set of 64-bit keys with 16-bit fingerprints: no false negatives, few false positives."""

    def __init__(self, buckets: int):
        self.table = np.zeros((max(2, 1 << (buckets - 1).bit_length()), _SLOTS), np.uint16)

    @classmethod
    def holding(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter of the right size for ``keys`` (distinct)."""
        buckets = max(2, int(len(keys) / _SLOTS / 0.8) + 1)
        while True:
            made = cls(buckets)
            if made.insert(keys):
                return made
            buckets = 2 * len(made.table)

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        made = cls(2)
        made.table = np.frombuffer(data, np.uint16).reshape(-1, _SLOTS).copy()
        return made

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint and both buckets of each key."""
        keys = keys.astype(np.uint64)
        marks = (keys >> np.uint64(48)).astype(np.uint16)
        marks[marks == 0] = 1
        first = (keys & np.uint64(len(self.table) - 1)).astype(np.int64)
        return marks, first, self._other(first, marks)

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return (bucket ^ (np.asarray(mark, np.int64) * 0x5BD1E995 >> 3)) & (len(self.table) - 1)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may be in the set."""
        marks, first, second = self._places(keys)
        return ((self.table[first] == marks[:, None]) | (self.table[second] == marks[:, None])).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Add keys; False if the table is too full, and then a larger one has to be built."""
        for mark, *places in zip(*map(np.ndarray.tolist, self._places(keys))):
            bucket = places[0] if (self.table[places[0]] == 0).any() else places[1]
            for kick in range(_KICKS):
                free = np.flatnonzero(self.table[bucket] == 0)
                if len(free):
                    self.table[bucket, free[0]] = mark
                    break
                slot = (mark + kick) % _SLOTS
                mark, self.table[bucket, slot] = int(self.table[bucket, slot]), mark
                bucket = int(self._other(bucket, mark))
            else:
                return False
        return True

    def delete(self, keys: np.ndarray) -> None:
        """Take out keys that were inserted before."""
        for mark, *places in zip(*map(np.ndarray.tolist, self._places(keys))):
            for bucket in places:
                held = np.flatnonzero(self.table[bucket] == mark)
                if len(held):
                    self.table[bucket, held[0]] = 0
                    break


@dataclass(frozen=True)
class LineIndex:
    """Line references (doc_id, row_key, line, key_a, key_b) and the cuckoo filters over them."""

    references: DataFrame
    filters: DataFrame
    shards: int


def text_lines(text: Column) -> Column:
    """The lines of a text; a null text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _line_key(line: Column) -> Column:
    plain = F.btrim(line, F.lit(_SPACE))
    ascii_only = F.octet_length(plain) == F.length(plain)
    return F.when(ascii_only, F.lower(plain)).otherwise(
        F.translate(plain, string.ascii_uppercase, string.ascii_lowercase)
    )


def line_references(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """One row for each line that is long enough to count, with its hashed key."""
    lines = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.xxhash64("text").alias("row_key"), F.posexplode(text_lines(F.col("text"))).alias("line", "value")
    )
    keyed = lines.withColumn("key", _line_key(F.col("value"))).filter(F.length("key") >= min_chars)
    return keyed.select(
        "doc_id", "row_key", "line", F.xxhash64("key").alias("key_a"), F.xxhash64(F.lit("b"), "key").alias("key_b")
    )


def reference_counts(references: DataFrame) -> DataFrame:
    """The exact table: how many lines hold a key, and its first and last document."""
    return references.groupBy("key_a", "key_b").agg(
        F.count(F.lit(1)).alias("lines"), F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")
    )


def repeated_keys(references: DataFrame) -> DataFrame:
    """Keys that at least two documents hold."""
    return reference_counts(references).filter("first_doc < last_doc")


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("key_b"), F.lit(shards)).cast("int").alias("shard")


def build_filters(repeated: DataFrame, shards: int) -> DataFrame:
    """One cuckoo filter per shard that has repeated keys."""
    none = repeated.select(_shard(shards)).limit(0).withColumn("filter", F.lit(None).cast("binary"))
    return update_filters(none, repeated, repeated.limit(0), shards)


def update_filters(filters: DataFrame, added: DataFrame, removed: DataFrame, shards: int) -> DataFrame:
    """Insert newly repeated keys into the filters and delete those that repeat no more.

    ``shards`` bounds what one task holds: the repeated keys of one shard.  A filter that has no room
    for its new keys becomes null.
    """

    def change(shard: tuple, old: pa.Table, keys: pa.Table) -> pa.Table:
        values, adds = keys["key_a"].to_numpy(), keys["adds"].to_numpy(zero_copy_only=False)
        if old.num_rows:
            changed = CuckooFilter.from_bytes(old["filter"][0].as_py())
            changed.delete(values[~adds])
            if not changed.insert(values[adds]):
                changed = None
        else:
            changed = CuckooFilter.holding(values[adds])
        return pa.table({"shard": pa.array([shard[0].as_py()], pa.int32()), "filter": pa.array([changed and changed.to_bytes()], pa.binary())})

    keys = added.select("key_a", _shard(shards), F.lit(True).alias("adds")).unionByName(
        removed.select("key_a", _shard(shards), F.lit(False).alias("adds"))
    )
    return filters.groupBy("shard").cogroup(keys.groupBy("shard")).applyInArrow(change, "shard int, filter binary")


def build_index(docs: DataFrame, min_chars: int = 10, shards: int = 64) -> LineIndex:
    """References and filters of all lines of ``docs``."""
    references = materialize(line_references(docs, min_chars), "line_references")
    return LineIndex(references, build_filters(repeated_keys(references), shards), shards)


def _changed(index: LineIndex, references: DataFrame) -> LineIndex:
    before, after = repeated_keys(index.references), repeated_keys(references)
    keys = ["key_a", "key_b"]
    added, removed = after.join(before, keys, "left_anti"), before.join(after, keys, "left_anti")
    filters = materialize(update_filters(index.filters, added, removed, index.shards), "line_filters")
    # filters without room are built anew, in the right size, from the exact table
    full = F.broadcast(filters.filter("filter is null").select("shard"))
    again = after.withColumn("_shard", _shard(index.shards)).join(full, F.col("_shard") == F.col("shard"), "left_semi")
    filters = filters.dropna(subset=["filter"]).unionByName(build_filters(again.drop("_shard"), index.shards))
    return LineIndex(references, filters, index.shards)


def insert_documents(index: LineIndex, docs: DataFrame, min_chars: int = 10) -> LineIndex:
    """The index with the lines of further documents."""
    return _changed(index, index.references.unionByName(line_references(docs, min_chars)))


def delete_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index without the documents in ``doc_ids`` (doc_id), as if they had never been in it."""
    return _changed(index, index.references.join(doc_ids.select("doc_id"), "doc_id", "left_anti"))


def repeated_lines(index: LineIndex, salts: int = 16) -> DataFrame:
    """doc_id, row_key and number of every line whose key stands in an earlier document.

    A shard's lines are dealt to ``salts`` groups, each with its own copy of the filter, so
    one very common line doesn't end up in one task.
    """

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int], CuckooFilter] = {}
        for batch in batches:
            group = batch.column("shard").to_numpy() * np.int64(salts) + batch.column("salt").to_numpy()
            keys = batch.column("key_a").fill_null(0).to_numpy()
            cuts = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
            keep = np.zeros(batch.num_rows, bool)
            for a, b in zip(cuts[:-1], cuts[1:]):
                data = batch.column("filter")[int(a)].as_py()
                if data is not None:  # the filter comes first in its group
                    held = {group[a]: CuckooFilter.from_bytes(data)}
                    a += 1
                if a < b and group[a] in held:
                    keep[a:b] = held[group[a]].contains(keys[a:b])
            yield batch.filter(pa.array(keep)).select(columns)

    columns = ["doc_id", "row_key", "line", "key_a", "key_b"]
    lines = index.references.select(
        *columns, _shard(index.shards), F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int").alias("salt"),
        F.lit(None).cast("binary").alias("filter"),
    )
    copies = F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt")
    filters = index.filters.select("shard", "filter", copies)
    dealt = lines.unionByName(filters, allowMissingColumns=True).repartition("shard", "salt")
    dealt = dealt.sortWithinPartitions("shard", "salt", F.col("filter").isNull())
    schema = ", ".join(f"{c} {lines.schema[c].dataType.simpleString()}" for c in columns)
    maybe = map_batches(dealt, passed, schema)
    counts = repeated_keys(index.references).select("key_a", "key_b", "first_doc")
    return maybe.join(counts, ["key_a", "key_b"]).filter("doc_id > first_doc").select("doc_id", "row_key", "line")


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without the positions in ``dropped`` (ascending): the stretches between them."""
    edges = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))

    def stretch(i: Column) -> Column:
        return F.slice(lines, F.get(edges, i) + 2, F.get(edges, i + 1) - F.get(edges, i) - 1)

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(edges) - 2), stretch))


def drop_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """``docs`` without lines that an earlier document holds, with n_lines and n_dropped.

    Other columns pass through, except for columns of ``docs`` that have the names of these two.
    """
    dropped = repeated_lines(index).groupBy("doc_id", "row_key").agg(F.array_sort(F.collect_set("line")).alias("dropped"))
    row = F.struct(*[column for column in docs.columns if column not in ("n_lines", "n_dropped")])
    keyed = docs.select(row.alias("row"), "doc_id", F.xxhash64("text").alias("row_key"))
    both = keyed.join(dropped, ["doc_id", "row_key"], "left").withColumn("lines", text_lines(F.col("row.text")))
    kept = F.array_join(_without(F.col("lines"), F.col("dropped")), "\n")
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(kept)
    return both.withColumn("row", F.col("row").withField("text", text)).select(
        "row.*",
        F.size("lines").cast("bigint").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
    )
