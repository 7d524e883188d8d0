"""Compression of vectors to short codes, exactly and without floating point.

Vectors are cut into equal parts, and each part is replaced by the number of the nearest
entry in its position's codebook.  Parts and entries are compared by their Walsh-Hadamard
coefficients, which are integers and keep distances up to a constant factor.  The
coefficients of low sequency come first; they tell most entries apart, so an entry whose
partial distance exceeds a full distance already known is given up early.

Defined results: vectors that are null or hold a null or non-finite component take no part;
a vector shorter than the longest one counts as ending in zeros; each repeated row counts and is
returned; of equally near entries the lower number wins; an entry without parts stays; with
fewer vectors than entries there are as many entries as vectors; an empty table gives an empty result.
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

#: Coefficients that are compared with all entries before any is given up.
HEAD = 2


def walsh_matrix(size: int) -> np.ndarray:
    """The Walsh-Hadamard matrix of ``size``, a power of two, with rows by number of sign changes."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < size:
        matrix = np.kron(np.array([[1, 1], [1, -1]]), matrix)
    return matrix[np.argsort((np.diff(matrix, axis=1) != 0).sum(axis=1))]


def coefficients(parts: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of parts (..., n), padded with zeros to a power of two."""
    size = 1 << (parts.shape[-1] - 1).bit_length()
    return np.pad(parts, [(0, 0)] * (parts.ndim - 1) + [(0, size - parts.shape[-1])]) @ walsh_matrix(size).T


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For coefficients of parts (m, n) and entries (e, n): the nearest entry, and its distance times n."""
    gaps = ((parts[:, None, :HEAD] - entries[None, :, :HEAD]) ** 2).sum(axis=2)
    bound = ((parts - entries[gaps.argmin(axis=1)]) ** 2).sum(axis=1)
    row, entry = np.nonzero(gaps <= bound[:, None])
    gap = gaps[row, entry]
    for j in range(HEAD, parts.shape[1]):
        gap = gap + (parts[row, j] - entries[entry, j]) ** 2
        near = gap <= bound[row]
        row, entry, gap = row[near], entry[near], gap[near]
    order = np.lexsort((entry, gap, row))
    first = order[np.searchsorted(row[order], np.arange(len(parts)))]
    return entry[first], gap[first]


def _assigned(rows: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes (m, parts) and scaled distances (m, parts) of rows of coefficients."""
    parts = rows.reshape(len(rows), len(books), -1)
    found = [nearest_entries(parts[:, p], book) for p, book in enumerate(books)]
    return np.stack([code for code, _ in found], axis=1), np.stack([gap for _, gap in found], axis=1)


def _sums(rows: np.ndarray, books: np.ndarray) -> np.ndarray:
    """For each entry, the number of parts assigned to it and the sums of their coefficients."""
    codes, _ = _assigned(rows, books)
    parts = rows.reshape(len(rows), len(books), -1)
    result = np.zeros((*books.shape[:2], 1 + books.shape[2]), np.int64)
    for p, code in enumerate(codes.T):
        order = np.argsort(code, kind="stable")
        used, first = np.unique(code[order], return_index=True)
        result[p, used, 0] = np.diff(first, append=len(code))
        result[p, used, 1:] = np.add.reduceat(parts[order, p], first)
    return result


def compress_vectors(
    vectors: DataFrame, label: str = "label", parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> tuple[DataFrame, np.ndarray]:
    """``codes`` (entry of each part) and ``error`` (squared distance) of each vector, and the codebooks.

    ``vectors`` holds vec_id, embedding and a label of any type, which is carried along as ``label``;
    components count as floor(scale * x).  The codebooks have the shape (parts, entries, components).
    """
    kept = integer_vectors(vectors, scale, F.col(label).alias("label"))
    longest = kept.agg(F.max(F.size("values"))).first()[0] or 0
    width = max(1, -(-longest // parts))
    padded = F.concat("values", F.array_repeat(F.lit(0), F.lit(parts * width) - F.size("values")))
    kept = kept.withColumn("values", padded)
    first = [row["values"] for row in kept.orderBy("vec_id", "values").limit(entries).collect()]
    books = np.array(first, np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)
    if not first:
        return kept.select("vec_id", F.col("values").alias("codes"), F.lit(0).cast("bigint").alias("error"), "label"), books

    label_type = kept.schema["label"].dataType.simpleString()

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = coefficients(rows_of(batch.column(1)).reshape(batch.num_rows, parts, width)).reshape(batch.num_rows, -1)
            lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, batch.column(2)], names=["vec_id", "values", "label"])

    table = materialize(map_batches(kept, transform, f"vec_id bigint, values array<bigint>, label {label_type}"), "coefficients")
    matrix = walsh_matrix(1 << (width - 1).bit_length())
    for _ in range(rounds):
        coded = coefficients(books)
        shape = (*coded.shape[:2], 1 + coded.shape[2])
        found = totals(table.select("values"), lambda batch, coded=coded: _sums(rows_of(batch.column(0)), coded), int(np.prod(shape)))
        count, sums = found.reshape(shape)[..., :1], found.reshape(shape)[..., 1:]
        # the transform is its own inverse up to the factor ``len(matrix)``
        sums = (sums @ matrix // len(matrix))[..., :width]
        books = np.where(count > 0, sums // np.maximum(count, 1), books)
    coded = coefficients(books)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, gaps = _assigned(rows_of(batch.column(1)), coded)
            lists = pa.ListArray.from_arrays(np.arange(len(codes) + 1, dtype=np.int32) * parts, codes.astype(np.int32).ravel())
            error = pa.array(gaps.sum(axis=1) // len(matrix))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, error, batch.column(2)], names=["vec_id", "codes", "error", "label"])

    return map_batches(table, assign, f"vec_id bigint, codes array<int>, error bigint, label {label_type}"), books
