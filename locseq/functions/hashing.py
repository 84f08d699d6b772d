"""Reproducible randomness from a keyed hash.

``rand(seed)`` depends on how rows are partitioned, so every random choice in the
library is instead a pure function of (seed, purpose tag, row key): the first eight
hex digits of ``md5('seed:tag:key')`` read as an unsigned 32-bit integer. The same
seed therefore gives the same draw on any cluster layout and after any retry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _as_text(part) -> Column:
    if isinstance(part, Column):
        return part.cast("string")
    return F.lit(str(part))


def hash_u32(seed: int, tag: str, *keys) -> Column:
    """Unsigned 32-bit hash of ``seed:tag:key1:key2...`` as a bigint."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(tag), *[_as_text(k) for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def uniform(seed: int, tag: str, *keys) -> Column:
    """A double in [0, 1) that is uniform over keys for a fixed seed and tag."""
    return hash_u32(seed, tag, *keys) / F.lit(TWO_POW_32)


def uniform_int(seed: int, tag: str, n: Column | int, *keys) -> Column:
    """An integer uniform in 0..n-1 (n a column or a constant)."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    return F.floor(uniform(seed, tag, *keys) * n_col).cast("long")


def uniform_bits(seed: int, tag: str, bits: int, *keys) -> Column:
    """A uniform value in [0, 1) on a grid of 2**bits steps, exact in float for bits <= 24."""
    shift = 32 - bits
    return F.floor(hash_u32(seed, tag, *keys) / F.lit(float(2 ** shift))) / F.lit(float(2 ** bits))
