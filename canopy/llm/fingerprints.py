"""Document fingerprints with order MinHash.

A text's k-mers of consecutive words are hashed.  A k-mer that comes again gets the number
of the occurrence mixed in, so that repeats count.  The hash range is cut into bins; each
bin keeps its two smallest k-mers, puts them back in text order, and hashes that tuple.
Two texts share a tuple only where they share the k-mers and their order, so the likeness of
two fingerprints falls with the edit distance, not merely with the shared vocabulary.

Only DataFrame functions are used.  Hash and position share one 64-bit integer, so that
all sorting is on plain integers.

Defined results: a null text counts as empty; an empty text has the fingerprint of one
empty word, so empty texts are alike; texts shorter than a k-mer are one k-mer; equal
texts have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Low bits that hold a k-mer's position; later positions count as the last one.
_PLACE_BITS = 24
_PLACES = (1 << _PLACE_BITS) - 1
_BIN_BITS = 6
_BIN_SHIFT = 63 - _BIN_BITS


def _placed(key: Column, place: Column) -> Column:
    """A positive integer ordered by the hash ``key``, with the position in its low bits."""
    low = F.least(place, F.lit(_PLACES)).cast("bigint")
    return F.shiftleft(F.shiftrightunsigned(key, _PLACE_BITS + 1), _PLACE_BITS).bitwiseOR(low)


def _key(placed: Column) -> Column:
    return F.shiftright(placed, _PLACE_BITS)


def _bin(placed: Column) -> Column:
    return F.shiftright(placed, _BIN_SHIFT)


def with_fingerprint(df: DataFrame, text: str, name: str, k: int = 3) -> DataFrame:
    """Add ``name``: the fingerprint of column ``text`` as an array of tuple hashes."""
    words, keys, least, own = (f"{name}_{part}" for part in ("words", "keys", "least", "runs"))

    def gram(i: Column) -> Column:
        return _placed(F.xxhash64(*[F.get(words, i + j) for j in range(k)]), i)

    def runs(keys: Column) -> Column:
        """Where each run of equal k-mers begins in the sorted keys, and the end."""
        places = F.sequence(F.lit(0), F.size(keys) - 1)
        begins = F.filter(places, lambda i: (i == 0) | (_key(F.get(keys, i)) != _key(F.get(keys, i - 1))))
        return F.concat(begins, F.array(F.size(keys)))

    def numbered(j: Column) -> Column:
        """One run, with the number of the occurrence hashed into all but the first."""
        run = F.slice(F.col(keys), F.get(own, j) + 1, F.get(own, j + 1) - F.get(own, j))
        again = lambda x, n: _placed(F.xxhash64(_key(x), n), x.bitwiseAND(F.lit(_PLACES)))
        return F.transform(run, lambda x, n: F.when(n == 0, x).otherwise(again(x, n)))

    def tuple_of(x: Column, i: Column) -> Column:
        """The bin's tuple at its first member, null at its second."""
        before, after = F.get(least, i - 1), F.get(least, i + 1)
        ordered = x.bitwiseAND(F.lit(_PLACES)) <= after.bitwiseAND(F.lit(_PLACES))
        both = F.when(ordered, F.xxhash64(_key(x), _key(after))).otherwise(F.xxhash64(_key(after), _key(x)))
        pair = F.when(_bin(after) == _bin(x), both).otherwise(F.xxhash64(_key(x)))
        marked = F.shiftleft(_bin(x), 32).bitwiseOR(F.shiftrightunsigned(pair, 32))
        return F.when((i > 0) & (_bin(before) == _bin(x)), F.lit(None)).otherwise(marked)

    df = df.withColumn(words, F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"))
    df = df.withColumn(keys, F.sort_array(F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - k, F.lit(0))), gram)))
    df = df.withColumn(own, runs(F.col(keys)))
    all_runs = F.transform(F.sequence(F.lit(0), F.size(own) - 2), numbered)
    repeats = F.size(own) <= F.size(keys)
    df = df.withColumn(keys, F.when(repeats, F.sort_array(F.flatten(all_runs))).otherwise(F.col(keys)))
    first_two = F.filter(keys, lambda x, i: (i < 2) | (_bin(F.get(keys, i - 2)) != _bin(x)))
    df = df.withColumn(least, first_two)
    df = df.withColumn(name, F.array_compact(F.transform(least, tuple_of)))
    return df.drop(words, keys, own, least)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as a string: bin and tuple hash in hex, ten digits for each bin in use."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.lpad(F.hex(x), 10, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of the bins in use that hold the same tuple in both fingerprints, 0 to 1."""
    bins = lambda fingerprint: F.transform(fingerprint, lambda x: F.shiftright(x, 32))
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(bins(a), bins(b)))
