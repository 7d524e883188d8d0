"""Token ids of whole texts, looked up by distinct chunk.

Neither a byte-level nor a word-end vocabulary ever joins characters across a
space that follows a word.  A text can therefore be cut there, and each distinct
chunk needs to be segmented only once per Python worker.  The ids are exactly
those that the ``tokenizers`` library gives for the whole text; a text that holds the
string of a special token goes through the library as a whole.
"""

from __future__ import annotations

import functools
import os
import re
import string
import sys
import weakref
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_WORD_END = re.compile(r"(?<=\S)(?=[ \n])")
#: Below this character, lower-casing and Unicode normalisation act on single characters alone.
_PLAIN_END = "ɐ"


#: Bytes of text whose distinct words are looked up together.
BATCH_BYTES = 8 << 20
#: Bytes that the chunk tables of one Python process may hold together.
TABLE_BYTES = 64 << 20
_tables: weakref.WeakValueDictionary[int, ChunkTable] = weakref.WeakValueDictionary()


class ChunkTable(dict):
    """Remembers the value of each distinct chunk.

    All tables of a process share ``TABLE_BYTES``, as a Python worker goes from task to task and keeps its
    tables.  Once half of that is used up, every table sets its chunks aside and forgets those that it had
    set aside before.  A chunk that is asked for again comes back, so frequent ones stay.
    """

    def __init__(self, value_of: Callable[[str], object], longest: int = 48):
        super().__init__()
        self.value_of, self.longest = value_of, longest
        self.set_aside()
        _tables[id(self)] = self

    def __missing__(self, chunk: str) -> object:
        value = self.aside.get(chunk)
        if value is None:
            value = self.value_of(chunk)
        if len(chunk) <= self.longest:
            size = sum(map(sys.getsizeof, value)) if isinstance(value, tuple) else sys.getsizeof(value)
            # a slot of the table takes about 100 bytes
            self.held += 100 + sys.getsizeof(chunk) + size
            if self.held > self.next_look:
                self.make_room()
            self[chunk] = value
        return value

    def make_room(self) -> None:
        """Look at all tables of the process, which is too slow to do for every chunk."""
        self.next_look = self.held + TABLE_BYTES // 128
        if sum(table.held for table in _tables.values()) > TABLE_BYTES // 2:
            for table in list(_tables.values()):
                table.set_aside()

    def set_aside(self) -> None:
        self.aside = dict(self)
        self.clear()
        self.held, self.next_look = 0, TABLE_BYTES // 128


class WideSpace(ValueError):
    """White space follows the space before a chunk: cutting there could change the ids."""


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the others for the
    characters from U+0100 on, in order.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return array("I", ids).tobytes()


class Vocabulary:
    """Encodes texts to packed ids with a ``tokenizers`` file."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.specials = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.segment = self.tokenizer.model.tokenize
        self.letters = byte_letters()
        self.drops_space = bool(self.tokenizer.model.end_of_word_suffix)
        self.space = "" if self.drops_space else self.letters[32]
        self.line_end = self._whole("\n")
        self.starts = ChunkTable(self._start)
        self.words = ChunkTable(self._word)

    def _whole(self, text: str) -> bytes:
        return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _letters(self, stem: str) -> str | None:
        """``stem`` as the merge table spells it, or None if it needs the whole tokenizer."""
        if not stem.isalpha() or self.drops_space and not stem.isascii() and max(stem) >= _PLAIN_END:
            return None
        piece = stem.lower() if self.drops_space else stem
        if piece.isascii():
            return piece
        return piece.encode().decode("latin-1").translate(self.letters) if piece.isalpha() else None

    def _chunk(self, before: str, chunk: str, table: ChunkTable) -> bytes:
        """Ids of ``chunk`` after ``before``, a space or nothing; ``table`` holds such chunks."""
        stem = chunk if chunk.isalpha() else chunk.rstrip(string.punctuation)
        piece = self._letters(stem)
        if piece is None:
            return self._whole(before + chunk)
        if len(stem) < len(chunk):
            return table[stem] + self.starts[chunk[len(stem) :]]
        return packed([token.id for token in self.segment((before and self.space) + piece)])

    def _start(self, chunk: str) -> bytes:
        """Ids of ``chunk`` at the start of a text or line."""
        return self._chunk("", chunk, self.starts)

    def _word(self, word: str) -> bytes:
        """Ids of a space and ``word``, or of a line end and the word after it."""
        if (piece := self._letters(word)) is not None:
            return packed([token.id for token in self.segment(self.space + piece)])
        if word[:1] == "\n":
            if word[1:2].isspace() or len(word) == 1:
                raise WideSpace
            return self.line_end + self.starts[word[1:]]
        if not word or word[0].isspace() or word[-1].isspace():
            raise WideSpace
        return self._chunk(" ", word, self.words)

    def encode(self, text: str) -> bytes:
        """Packed ids of the whole text."""
        if any(special in text for special in self.specials):
            return self._whole(text)
        # a line end between two visible characters is a token of its own, or none at all
        first, space, rest = text.replace("\n", " \n").partition(" ")
        if not space:
            return self.starts[first]
        try:
            return self.starts[first] + b"".join(map(self.words.__getitem__, rest.split(" ")))
        except WideSpace:
            return b"".join(map(self.starts.__getitem__, _WORD_END.split(text)))

    def _plain_words(self, words: pa.StringArray, table: ChunkTable) -> np.ndarray:
        """The entries of ``table`` for words of ASCII letters, each distinct one looked up once."""
        spelled = (pc.ascii_lower(words) if self.drops_space else words).dictionary_encode()
        ids = [*map(table.__getitem__, spelled.dictionary.to_pylist()), None]
        return np.array(ids, object)[spelled.indices.to_numpy()]

    def _after_space(self, words: pa.StringArray) -> list[bytes | None]:
        """Ids of a space and each word, or None for a word that can't be cut off there.

        A line end before a word and punctuation after it are looked up by themselves, so that fewer words
        need to be remembered.
        """
        bodies = pc.ascii_ltrim(words, "\n")
        stems = pc.ascii_rtrim(bodies, string.punctuation)
        plain, line = (
            found.to_numpy(zero_copy_only=False)
            for found in (pc.and_(pc.string_is_ascii(stems), pc.ascii_is_alpha(stems)), pc.starts_with(words, "\n"))
        )
        ids = np.empty(len(words), object)
        # a vocabulary that drops spaces has the same ids at the start of a line
        first = plain & line & (not self.drops_space)
        ids[plain & ~first] = self._plain_words(stems.filter(plain & ~first), self.words)
        ids[first] = [self.line_end + found for found in self._plain_words(stems.filter(first), self.starts)]
        ends = pc.binary_length(stems).to_numpy()
        closed = np.flatnonzero(plain & (ends < pc.binary_length(bodies).to_numpy()))
        closings = [self.starts[body[end:]] for body, end in zip(bodies.take(closed).to_pylist(), ends[closed].tolist())]
        ids[closed] += np.array([*closings, None], object)[:-1]
        for at, word in zip(np.flatnonzero(~plain).tolist(), words.filter(~plain).to_pylist()):
            try:
                ids[at] = self.words[word]
            except WideSpace:
                pass
        return ids.tolist()

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """What ``encode`` gives for every text of a string column, with nulls as empty texts.

        Each distinct word of about ``BATCH_BYTES`` of texts is looked up once.
        """
        texts = pc.fill_null(texts, "")
        group = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // BATCH_BYTES
        cuts = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
        for at, end in zip(cuts[:-1], cuts[1:]):
            yield from self._encode_together(texts.slice(at, end - at))

    def _encode_together(self, texts: pa.Array) -> Iterator[bytes]:
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " \n"), " ")
        words = split.flatten().dictionary_encode()
        begins = np.append(0, np.cumsum(pc.list_value_length(split).to_numpy()))
        found = [*self._after_space(words.dictionary), b""]
        wide = np.array([ids is None for ids in found])
        found = [ids or b"" for ids in found]
        sizes = np.fromiter(map(len, found), np.int32, len(found)) // 4
        codes = words.indices.to_numpy().copy()
        codes[begins[:-1]] = len(found) - 1  # a text's first word follows no space
        of_word, ids = sizes[codes], np.frombuffer(b"".join(found), "<u4")
        ends = np.append(np.int32(0), np.cumsum(of_word, dtype=np.int32))
        places = np.repeat((np.cumsum(sizes, dtype=np.int32) - sizes)[codes] - ends[:-1], of_word)
        places += np.arange(len(places), dtype=np.int32)
        joined, ends = ids[places].tobytes(), (ends[begins].astype(np.int64) * 4).tolist()
        alone = np.logical_or.reduceat(wide[codes], begins[:-1]).tolist()
        firsts = pc.list_element(split, 0).to_pylist()
        del split, words, found, codes, of_word, ids, places, wide  # the ids wait here for whoever takes them
        for row, text in enumerate(texts.to_pylist()):
            if alone[row] or any(special in text for special in self.specials):
                yield self.encode(text)
            else:
                yield self.starts[firsts[row]] + joined[ends[row] : ends[row + 1]]


@functools.lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary at ``path``, loaded once per Python process."""
    return Vocabulary(path)
