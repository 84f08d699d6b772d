"""Array expressions used by the sequence operators, all JVM-side built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def right_pad(arr: Column, length: int, dtype: str = "int", value=0) -> Column:
    """``arr`` followed by ``value`` up to ``length`` elements (longer arrays are kept)."""
    missing = F.greatest(F.lit(length) - F.size(arr), F.lit(0))
    return F.concat(arr, F.array_repeat(F.lit(value).cast(dtype), missing))


def left_pad(arr: Column, length: int, dtype: str = "int", value=0) -> Column:
    """``value`` repeated in front of ``arr`` up to ``length`` elements."""
    missing = F.greatest(F.lit(length) - F.size(arr), F.lit(0))
    return F.concat(F.array_repeat(F.lit(value).cast(dtype), missing), arr)


def head(arr: Column, n: int) -> Column:
    """The first ``n`` elements (all of them when shorter)."""
    return F.slice(arr, 1, n)


def tail(arr: Column, n: int) -> Column:
    """The last ``n`` elements (all of them when shorter); avoids slice's empty result."""
    size = F.size(arr)
    start = F.greatest(size - F.lit(n) + 1, F.lit(1))
    return F.slice(arr, start, F.least(size, F.lit(n)))


def all_in_range(arr: Column, lo: int, hi: int) -> Column:
    """True when every element is non-null and lies in lo..hi."""
    return F.forall(arr, lambda x: x.isNotNull() & (x >= lo) & (x <= hi))


def dot(a: Column, b: Column) -> Column:
    """Sum of products of two equally long numeric arrays, accumulated in double."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0), lambda acc, v: acc + v)


def has_nan(arr: Column) -> Column:
    return F.exists(arr, lambda x: F.isnan(x))


def is_missing(c: Column, floating: bool) -> Column:
    """Null, or NaN for floating columns."""
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()


def strict_json(text: Column, kind: str) -> Column:
    """The single JSON value of type ``kind`` that ``text`` holds; null if anything else is in it.

    As the only element of a list, the value cannot be followed by other text unseen.
    """
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{kind}>", {"allowSingleQuotes": "false"})
    return F.when(F.size(wrapped) == 1, wrapped[0])
