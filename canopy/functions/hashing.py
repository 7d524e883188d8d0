"""Seeded, order-free randomness as column expressions.

Every random choice in the library is a pure function of ``(seed, tag, key)``:
``h = md5('<seed>:<tag>:<key>')`` as lower-case hex.  A random order is ``(h, key)``
and a uniform draw in [0, 1) is the first 13 hex digits of ``h`` read as an integer
and divided by 2^52.  Results therefore never depend on partitioning, task retries
or input row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2**52)


def seeded_hash(seed: int, tag: str, key: Column | str) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<tag>:' || key``."""
    key_col = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:{tag}:"), key_col.cast("string")))


def hash_prefix52(h: Column) -> Column:
    """The first 13 hex digits of ``h`` as a non-negative bigint (monotone in ``h``)."""
    return F.conv(F.substring(h, 1, 13), 16, 10).cast("bigint")


def uniform(seed: int, tag: str, key: Column | str) -> Column:
    """A reproducible uniform draw in [0, 1) for each row."""
    return hash_prefix52(seeded_hash(seed, tag, key)).cast("double") / F.lit(TWO_POW_52)
