"""Token ids on disk: bit- or byte-plane shuffled blocks with a chunk index.

``write_tokens`` cuts the ids of all documents, in ascending ``doc_id`` order, into
segments of whole documents.  Each segment holds fixed-size blocks of ids.  A block
is transposed into planes - all lowest bytes (or bits) first, then the next ones -
and each plane is compressed with zstandard, so that the nearly constant high planes
take almost no room.  ``plane_ends`` is the chunk index: where each plane of each
block ends in ``payload``.  A reader finds one document by its length list and needs
to open only the blocks that cover it.

The files are Parquet with a binary payload, written through Spark's commit protocol,
so lost executors leave no partial files, and any store that Spark writes to will do.

Defined results: a null text counts as empty and has only the end id; repeated rows are
stored as often as they come, ordered by text; a null ``doc_id`` comes first; an empty
table gives an empty store; other columns are ignored.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.llm.arrow import map_batches
from canopy.llm.vocabulary import vocabulary

SEGMENT_SCHEMA = (
    "shard int, first_id bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>,"
    " plane_ends array<bigint>, payload binary"
)
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def to_planes(ids: np.ndarray, bits: bool) -> list[bytes]:
    """The 4 byte planes, or 32 bit planes, of a block of unsigned 32-bit ids."""
    rows = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits:
        planes = np.unpackbits(rows, axis=1, bitorder="little").T
        return [np.packbits(plane, bitorder="little").tobytes() for plane in planes]
    return [np.ascontiguousarray(plane).tobytes() for plane in rows.T]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids whose planes ``to_planes`` gave."""
    rows = np.stack([np.frombuffer(plane, np.uint8) for plane in planes])
    if len(planes) == 32:
        rows = np.packbits(np.unpackbits(rows, axis=1, count=n, bitorder="little"), axis=0, bitorder="little")
    return np.ascontiguousarray(rows.T).view("<u4").reshape(-1)


def pack_segment(ids: np.ndarray, block: int, bits: bool) -> tuple[list[int], bytes]:
    """The chunk index and the payload of one segment."""
    press = zstandard.ZstdCompressor(level=1).compress
    planes = [press(p) for at in range(0, len(ids), block) for p in to_planes(ids[at : at + block], bits)]
    return list(itertools.accumulate(map(len, planes))), b"".join(planes)


def unpack_segment(ends: list[int], payload: bytes, n: int, block: int, bits: bool) -> np.ndarray:
    """All ids of a segment."""
    per_block, open_plane = 32 if bits else 4, zstandard.ZstdDecompressor().decompress
    starts = [0, *ends[:-1]]
    planes = [open_plane(payload[a:b]) for a, b in zip(starts, ends)]
    blocks = [
        from_planes(planes[i * per_block : (i + 1) * per_block], min(block, n - i * block))
        for i in range(-(-n // block))
    ]
    return np.concatenate(blocks) if blocks else np.empty(0, "<u4")


def write_tokens(
    docs: DataFrame, folder: str, vocabulary_path: str, end_id: int, block: int = 1 << 16, segment: int = 1 << 20,
    bits: bool = False,
) -> None:
    """Encode ``docs`` (doc_id, text) and write the segments to the new folder ``folder``.

    ``block`` is the number of ids that are transposed together, ``segment`` the number
    of ids after which a new row begins (a longer document is still kept whole).
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all, end = vocabulary(vocabulary_path).encode_all, end_id.to_bytes(4, "little")
        shard, written = TaskContext.get().partitionId(), 0
        doc_ids: list = []
        texts: list[bytes] = []

        def cut() -> pa.RecordBatch:
            nonlocal written
            ids = np.frombuffer(b"".join(texts), "<u4")
            ends, payload = pack_segment(ids, block, bits)
            row = [shard, written, len(ids), list(doc_ids), [len(t) // 4 for t in texts], ends, payload]
            written += len(ids)
            doc_ids.clear()
            texts.clear()
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names=names)

        size = 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode_all(batch.column(1))):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                size += len(texts[-1]) // 4
                if size >= segment:
                    yield cut()
                    size = 0
        if texts:
            yield cut()

    names = ["shard", "first_id", "n_ids", "doc_ids", "lengths", "plane_ends", "payload"]
    longs = pa.list_(pa.int64())
    types = [pa.int32(), pa.int64(), pa.int64(), longs, longs, longs, pa.binary()]
    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id")
    ordered = ordered.sortWithinPartitions("doc_id", "text")
    stored = map_batches(ordered, segments, SEGMENT_SCHEMA)
    stored = stored.withColumns({"block": F.lit(block), "bits": F.lit(bits)})
    stored.write.mode("errorifexists").option("compression", "uncompressed").parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored document: doc_id, start (ids of all documents before it), n_tokens, ids.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    stored = spark.read.parquet(folder)
    totals = stored.groupBy("shard").agg(F.sum("n_ids").alias("shard_ids"))  # one row per written file
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = totals.select("shard", F.coalesce(F.sum("shard_ids").over(before), F.lit(0)).alias("shard_start"))
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, lengths, ends, payload, n, start, block, bits = (c[row].as_py() for c in batch.columns)
                ids = unpack_segment(ends, payload, n, block, bits)
                offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
                cells = pa.Array.from_buffers(
                    pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets * 4), pa.py_buffer(ids)]
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(offsets[:-1] + start), pa.array(lengths, pa.int64()), cells.cast(pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    placed = stored.join(shards, "shard").withColumn("start", F.col("shard_start") + F.col("first_id"))
    columns = ["doc_ids", "lengths", "plane_ends", "payload", "n_ids", "start", "block", "bits"]
    return map_batches(placed.select(*columns), documents, DOCUMENT_SCHEMA)
