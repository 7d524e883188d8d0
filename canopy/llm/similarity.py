"""Exact similarity join of documents on word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold.
Linked sets differ in at most ``h`` shingles, a number that follows from their sizes.  The
shingle universe is hashed into more than ``h`` segments per size band, so at least one
segment holds the same shingles in both sets.  A set is indexed under the content of as many
non-empty segments as the bound asks for.  Where it has too few of them, which happens to
small sets, the cheaper subsets don't suffice and each segment is also indexed with one
shingle left out.  Sets that meet under a key are candidates; none is missed.

A group of copies never becomes all of its pairs.  Equal sets are one set.  Sets that meet
are first compared with the smallest and the preceding one of their bucket.  Only pairs that
these links leave apart are compared further, through parity bitmaps whose distance never
exceeds the true difference.  For that a bucket is cut into blocks of bounded size, and each pair
of blocks that holds different components is compared on its own.  Every remaining pair is verified on the shingle
sets, which only the documents of such pairs need.

Shingles are 64-bit hashes, so sets are exact but for hash collisions.

Defined results: texts are lower-cased (A-Z); one with fewer words than a shingle is one
shingle; null, empty and blank texts have no shingles and link with nothing; repeated rows of
one ``doc_id`` count as one document with its first text; rows without ``doc_id`` are left
out; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm.arrow import map_batches, raw_texts_of
from canopy.session import materialize

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
_BITMAP_WORDS = 16
#: Sets of more shingles than this flip nearly every bit of such a bitmap and get a larger one, too.
LONG_SET, _LONG_BITMAP_WORDS = 1500, 128


def _mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each integer."""
    x = (x ^ (x >> np.uint64(31))) * _MIX[0]
    x = (x ^ (x >> np.uint64(29))) * _MIX[1]
    return x ^ (x >> np.uint64(32))


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Distinct hashes of all runs of ``words`` words, ascending."""
    found = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    n = min(words, len(hashes))
    shingles = np.zeros(len(hashes) - n + 1 if n else 0, np.uint64)
    for i in range(n):
        shingles = _mixed(shingles + hashes[i : i + len(shingles)])
    return np.unique(shingles)


class SegmentIndex:
    """Keys under which linked sets are sure to meet, for a similarity of ``percent`` or more."""

    def __init__(self, percent: int):
        self.percent = percent
        bounds, ratio = [1], max(1.3, 100 / percent)
        while bounds[-1] < 1 << 40:
            bounds.append(max(bounds[-1] + 1, int(bounds[-1] * ratio)))
        self.bounds = bounds

    def difference(self, size: int) -> int:
        """Most shingles in which a set of ``size`` can differ from a set that it links with."""
        return (100 - self.percent) * (size + 100 * size // self.percent) // (100 + self.percent)

    def segments(self, band: int) -> int:
        """Segments of a size band: one more than sets there can differ in, and some for empty ones."""
        least = self.difference(self.bounds[band + 1] - 1) + 1
        return least + (-(-least // 20) if least > 1 else 0)

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """All keys of a set, in its own size band and that of larger partners."""
        size = len(shingles)
        if not size:
            return shingles
        first = bisect.bisect_right(self.bounds, size) - 1
        last = bisect.bisect_right(self.bounds, 100 * size // self.percent) - 1
        return np.unique(np.concatenate([self._band_keys(shingles, band) for band in range(first, last + 1)]))

    def _band_keys(self, shingles: np.ndarray, band: int) -> np.ndarray:
        segment = (shingles >> np.uint64(8)) % np.uint64(self.segments(band))
        order = np.argsort(segment, kind="stable")
        segment, content = segment[order], _mixed(shingles[order])
        starts = np.flatnonzero(np.diff(segment.astype(np.int64), prepend=-1))
        sums, place = np.add.reduceat(content, starts), segment[starts] + (np.uint64(band) << np.uint64(40))
        needed = self.difference(len(shingles)) + 1
        if len(starts) >= needed:
            return _mixed(sums[:needed] ^ _mixed(place[:needed]))
        sizes = np.diff(np.append(starts, len(segment)))
        many = np.repeat(sizes > 1, sizes)  # leaving out the only shingle would leave nothing to meet under
        left_out = np.repeat(sums, sizes)[many] - content[many]
        keys = [_mixed(sums ^ _mixed(place)), _mixed(left_out ^ _mixed(np.repeat(place, sizes)[many]))]
        if len(starts) + np.count_nonzero(sizes > 1) < needed:
            keys.append(_mixed(np.array([band], np.uint64)))
        return np.concatenate(keys)


def parity_bitmap(shingles: np.ndarray, words: int = _BITMAP_WORDS) -> np.ndarray:
    """Bits that each shingle flips; two sets' bitmaps differ in no more bits than the sets do."""
    bits = np.bincount((shingles >> np.uint64(20)) % np.uint64(64 * words), minlength=64 * words)
    return np.packbits((bits & 1).astype(bool)).view(np.int64)


def _index_documents(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Set size, set hash, bitmap and keys of each document."""

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = SegmentIndex(percent)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = [shingle_set(text, words) for text in raw_texts_of(part.column(1))]
                hashes = [[int(_mixed(s + m).sum()) for s in sets] for m in _MIX[2:]]
                columns = [
                    part.column(0), pa.array(map(len, sets), pa.int64()),
                    *[pa.array(np.array(h, np.uint64).view(np.int64)) for h in hashes],
                    pa.array(map(parity_bitmap, sets), pa.list_(pa.int64())),
                    pa.array([parity_bitmap(s, _LONG_BITMAP_WORDS) if len(s) > LONG_SET else None for s in sets], pa.list_(pa.int64())),
                    pa.array([index.keys(s).view(np.int64) for s in sets], pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", "size", "hash_a", "hash_b", "bits", "long_bits", "keys"]
    schema = "doc_id bigint, size bigint, hash_a bigint, hash_b bigint, bits array<bigint>, long_bits array<bigint>, keys array<bigint>"
    return materialize(map_batches(docs, indexed, schema), "shingle_index")


def _bits_apart(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda sum_, n: sum_ + n)


def _likely(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that no bitmap rules out, with their set sizes."""
    for side in ("a", "b"):
        columns = [F.col(column).alias(f"{column}_{side}") for column in ("size", "bits", "long_bits")]
        pairs = pairs.join(sketches.select(F.col("doc_id").alias(side), *columns), side)
    most = (100 - percent) * (F.col("size_a") + F.col("size_b"))
    near = pairs.filter((100 + percent) * _bits_apart("bits_a", "bits_b") <= most)
    # a set that is not long has no larger bitmap
    near = near.filter(F.coalesce((100 + percent) * _bits_apart("long_bits_a", "long_bits_b") <= most, F.lit(True)))
    return near.select("a", "b", "size_a", "size_b")


def _linked(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the similarity: first by bitmap, then exactly."""
    near = materialize(_likely(pairs, sketches, percent), "likely_pairs")
    sets = _shingle_sets(docs, near.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), words)
    for side in ("a", "b"):
        near = near.join(sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    both = near.withColumn("both", F.size(F.array_intersect("set_a", "set_b")))
    return both.filter(100 * F.col("both") >= percent * (F.col("size_a") + F.col("size_b") - F.col("both"))).select("a", "b")


def block_pairs(named: DataFrame, block_docs: int) -> DataFrame:
    """Deal the documents of each key in ``named`` (key, doc_id, label) to groups of at most two blocks.

    Every two documents with a key but no label in common meet in one group (``pair``): on
    different sides, or both on side 0 of a group that has no other.
    """
    in_order = F.row_number().over(Window.partitionBy("key").orderBy("label", "doc_id")) - 1
    placed = materialize(named.withColumn("block", F.floor(in_order / block_docs)), "key_blocks")
    blocks = placed.groupBy("key", "block").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    others = blocks.select("key", F.col("block").alias("other"), F.col("low").alias("other_low"), F.col("high").alias("other_high"))
    pairs = blocks.join(others, "key").filter("block <= other and least(low, other_low) < greatest(high, other_high)")
    sides = F.when(F.col("block") == F.col("other"), F.array("block")).otherwise(F.array("block", "other"))
    dealt = pairs.select("key", F.xxhash64("key", "block", "other").alias("pair"), F.posexplode(sides).alias("side", "block"))
    return placed.join(dealt, ["key", "block"]).select("pair", "side", "doc_id", "label")


def _apart_in_groups(met: DataFrame, percent: int) -> DataFrame:
    """Pairs of ``met`` (pair, side, doc_id, label, size, bits) that meet in a group, share no label and may link."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            keys = batch.column(0).to_numpy()
            if keys[0] != keys[-1] or held[0].column(0)[0].as_py() != int(keys[-1]):
                table = pa.Table.from_batches(held).combine_chunks()
                whole = int(np.searchsorted(table["pair"].to_numpy(), keys[-1]))
                yield from pairs_of(table.slice(0, whole))
                held = table.slice(whole).to_batches()
        if held:
            yield from pairs_of(pa.Table.from_batches(held))

    def pairs_of(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if not table.num_rows:
            return
        keys, ids, labels, sizes = (table[c].to_numpy() for c in ("pair", "doc_id", "label", "size"))
        sides = table["side"].to_numpy()
        bits = table["bits"].combine_chunks().flatten().to_numpy().reshape(-1, _BITMAP_WORDS)
        starts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1 if keys[0] > 0 else keys[0] + 1))
        a, b = [], []
        for begin, end in zip(starts, np.append(starts[1:], len(keys))):
            middle = end - np.count_nonzero(sides[begin:end])
            for at in range(begin, middle, 256):
                rows, others = slice(at, min(at + 256, middle)), slice(at if middle == end else middle, end)
                total = sizes[rows, None] + sizes[others]
                apart = np.zeros(total.shape, np.int64)
                for word in bits.T:
                    apart += np.bitwise_count(word[rows, None] ^ word[others])
                near = (100 + percent) * apart <= (100 - percent) * total
                i, j = np.nonzero(near & (labels[rows, None] != labels[others]))
                a.append(ids[rows][i])
                b.append(ids[others][j])
        a, b = np.concatenate(a), np.concatenate(b)
        pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    rows = met.select("pair", "doc_id", "label", "size", "bits", "side").repartition("pair").sortWithinPartitions("pair", "side")
    return map_batches(rows, compared, "a bigint, b bigint").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """doc_id and label (smallest reachable id) of every document in ``links`` (a, b).

    Labels spread along the links and then jump to their own label, so long chains shorten
    by half each time.  Each step is written, and the loop ends when nothing changes.
    """
    links = materialize(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    labels = materialize(links.groupBy(F.col("a").alias("doc_id")).agg(F.least(F.min("b"), F.col("a")).alias("label")), "labels")
    while True:
        of = lambda name, label: labels.select(F.col("doc_id").alias(name), F.col("label").alias(label))
        spread = links.join(of("b", "near"), "b").groupBy(F.col("a").alias("doc_id")).agg(F.min("near").alias("near"))
        nearer = labels.join(spread, "doc_id").select("doc_id", "label", F.least("label", "near").alias("near"))
        jumped = nearer.join(of("near", "far"), "near").select(
            "doc_id", F.least("near", "far").alias("label"), (F.least("near", "far") < F.col("label")).alias("moved")
        )
        labels = materialize(jumped, "labels")
        if labels.filter("moved").isEmpty():
            return labels.drop("moved")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, block_docs: int = 4096) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links, where a link
    needs a Jaccard similarity of ``percent`` / 100 or more on shingles of ``words`` words.
    ``block_docs`` bounds how many documents of a bucket are compared with as many others at a time.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text").filter(F.col("doc_id").isNotNull())
    index = _index_documents(docs, words, percent)
    rows = index.groupBy("doc_id").agg(F.min(F.struct("hash_a", "hash_b", "size")).alias("set")).select("doc_id", "set.*")
    first = rows.filter("size > 0").groupBy("hash_a", "hash_b", "size").agg(F.min("doc_id").alias("first_id"))
    kept = first.select(F.col("first_id").alias("doc_id"), F.col("hash_a").alias("kept_a"), F.col("hash_b").alias("kept_b"))
    # with doc_id as the only join key, the wide rows are shuffled once for both steps
    same = F.col("hash_a").bitwiseXOR(F.col("kept_a")).bitwiseOR(F.col("hash_b").bitwiseXOR(F.col("kept_b"))) == 0
    distinct = index.join(kept, "doc_id").filter(same).dropDuplicates(["doc_id"])

    in_bucket = Window.partitionBy("key").orderBy("doc_id")
    met = distinct.select(F.explode("keys").alias("key"), "doc_id").select(
        "key", "doc_id", F.first("doc_id").over(in_bucket).alias("smallest"),
        F.lag("doc_id").over(in_bucket).alias("before"), F.lead("doc_id").over(in_bucket).alias("after"),
    )
    met = materialize(met.filter("before is not null or after is not null").drop("after"), "shared_keys")
    together = met.select("doc_id").distinct()
    sketches = materialize(distinct.join(together, "doc_id", "left_semi").select("doc_id", "size", "bits", "long_bits"), "sketches")

    ahead = met.filter("before is not null")
    near = ahead.select(F.col("smallest").alias("a"), F.col("doc_id").alias("b"))
    near = near.unionByName(ahead.select(F.col("before").alias("a"), F.col("doc_id").alias("b"))).distinct()
    links = materialize(_linked(near, sketches, docs, words, percent), "near_links")
    labels = connected_components(links)

    labelled = sketches.join(labels, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
    named = met.select("key", "doc_id").join(labelled.select("doc_id", "label"), "doc_id")
    mixed = named.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low < high")
    rest = block_pairs(named.join(mixed.select("key"), "key", "left_semi").select("key", "doc_id", "label"), block_docs)
    rest = rest.join(sketches, "doc_id")
    more = materialize(_linked(_apart_in_groups(rest, percent), sketches, docs, words, percent), "far_links")
    if not more.isEmpty():
        labels = connected_components(links.unionByName(more))

    classes = first.join(labels.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
    classes = classes.select("hash_a", "hash_b", F.coalesce("label", "first_id").alias("component_id"))
    return rows.join(classes, ["hash_a", "hash_b"], "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _shingle_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """The shingle sets of the documents in ``wanted``, written once."""

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = [shingle_set(text, words).view(np.int64) for text in raw_texts_of(part.column(1))]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "shingles"])

    found = docs.join(wanted.select("doc_id"), "doc_id", "left_semi")
    return materialize(map_batches(found, shingled, "doc_id bigint, shingles array<bigint>"), "shingle_sets")
