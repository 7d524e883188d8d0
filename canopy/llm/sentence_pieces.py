"""SentencePiece encoding and decoding through a table of distinct chunks.

No piece of the model reaches from a word over the white-space marker that begins the
next one, so a text falls into marked words that are segmented independently.  Each
distinct marked word is segmented once per Python worker; a text's ids are then joined
back by position.  The ids and the decoded text equal those of the ``sentencepiece``
library for the whole text.

Defined results: null and empty texts have no ids and decode to an empty text; repeated
rows give repeated rows; other columns are kept out; an empty table gives an empty result.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from canopy.llm.arrow import map_batches, texts_of
from canopy.llm.vocabulary import ChunkTable, packed

_MARKER = "▁"
#: White-space markers in the text itself, characters that normalisation may drop and
#: double spaces leave the plain path.
_UNUSUAL = re.compile("[▁\x00-\x09\x0b-\x1f\x7f-\x9f�]|  | \\Z|\\A ")


class PieceTable:
    """Segments distinct marked words with a SentencePiece model."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self.model.get_piece_size()
        crossing = re.compile(f"[^{_MARKER}]{_MARKER}")
        self.splits = not any(crossing.search(self.model.id_to_piece(i)) for i in range(size))
        self.words = ChunkTable(self._word)

    def _word(self, word: str) -> tuple[bytes, str]:
        ids = self.model.encode(word)
        return packed(ids), self.model.decode(ids)

    def encode(self, text: str) -> tuple[bytes, str]:
        """Packed ids of the text, and the text that they decode to."""
        if not text:
            return b"", ""
        if not self.splits or _UNUSUAL.search(text):
            return self._word(text)
        found = list(map(self.words.__getitem__, text.split(" ")))
        return b"".join([ids for ids, _ in found]), " ".join([word for _, word in found])


@functools.lru_cache(maxsize=2)
def piece_table(path: str) -> PieceTable:
    """The table for the model at ``path``, loaded once per Python process."""
    return PieceTable(path)


def encode_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, ids (array of int) and decoded text of every whole text in ``docs``."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = piece_table(model_path).encode
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids, decoded = zip(*map(encode, texts_of(part.column(1))))
                ends = [0]
                for text_ids in ids:
                    ends.append(ends[-1] + len(text_ids) // 4)
                flat = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(ids))])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), lists, pa.array(decoded, pa.string())], names=["doc_id", "ids", "decoded"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), encoded, f"doc_id {kind}, ids array<int>, decoded string")
