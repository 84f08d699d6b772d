"""Per-user event sequences and the list operators applied to them.

Sequences are built with one shuffle by user: each user's (order keys, values) structs
are collected (partially on the map side) and sorted with ``array_sort``. Operators
that only need a prefix of each sequence keep the first ``n`` events with a
``row_number`` filter, which Spark turns into a partial top-n before the shuffle, so a
very active user never ships more than ``n`` rows per map task.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locseq.functions.arrays import left_pad


def sorted_sequences(events: DataFrame, keys: list[str], order_cols: list[str],
                     value_cols: list[str]) -> DataFrame:
    """One row per key with one array per value column, ordered by ``order_cols``."""
    fields = order_cols + [c for c in value_cols if c not in order_cols]
    collected = F.array_sort(F.collect_list(F.struct(*fields))).alias("_seq")
    grouped = events.groupBy(*keys).agg(collected)
    return grouped.select(*keys, *[field_of("_seq", c).alias(c) for c in value_cols])


def field_of(arr: str | Column, name: str) -> Column:
    """The array of one field of an array of structs."""
    return F.transform(arr, lambda x: x.getField(name))


def first_events(events: DataFrame, key: str, order_cols: list[str], n: int,
                 descending: bool = False) -> DataFrame:
    """The first (or last) ``n`` events of every key."""
    order = [F.col(c).desc() for c in order_cols] if descending else [F.col(c) for c in order_cols]
    w = Window.partitionBy(key).orderBy(*order)
    return events.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def next_item_split(items: str, times: str, item_type: str = "int") -> list[Column]:
    """Leave-last-out examples: train = [:-2] -> [-2], test = [1:-1] -> [-1]."""
    n = F.size(items)
    m = F.greatest(n - 2, F.lit(0))
    return [
        F.slice(items, 1, m).alias("train_items"),
        F.slice(times, 1, m).alias("train_times"),
        F.try_element_at(items, F.lit(-2)).cast(item_type).alias("train_label"),
        F.slice(items, 2, m).alias("test_items"),
        F.slice(times, 2, m).alias("test_times"),
        F.try_element_at(items, F.lit(-1)).cast(item_type).alias("test_label"),
        (n - 2).cast("int").alias("seq_len"),
    ]


def time_bin_edges(lo: int, hi: int, n_edges: int = 12) -> list[int]:
    """``n_edges`` equal-width edges over [lo, hi + 1], each truncated toward zero."""
    if n_edges < 2:
        raise ValueError("at least two edges are needed")
    width = Fraction(hi + 1 - lo, n_edges - 1)
    return [int(Fraction(lo) + j * width) for j in range(n_edges)]


def time_bin(t: Column, edges: list[int]) -> Column:
    """Number of edges <= t, minus one (bins closed on the left)."""
    arr = F.array(*[F.lit(e).cast("long") for e in edges])
    return (F.size(F.filter(arr, lambda e: e <= t)) - 1).cast("int")


def history_by_bin(seqs: DataFrame, items: str, bins: str, n_bins: int = 12,
                   n_context: int = 128) -> DataFrame:
    """For every bin t, the last ``n_context`` items with bin <= t, left-padded with 0.

    Bins ascend along a sequence, so the qualifying events form a prefix whose length
    is the number of bins <= t.
    """
    exploded = seqs.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))))
    upto = F.size(F.filter(bins, lambda b: b <= F.col("bin")))
    start = F.greatest(upto - F.lit(n_context) + 1, F.lit(1))
    window = F.slice(items, start, F.least(upto, F.lit(n_context)))
    return exploded.withColumn("history", left_pad(window, n_context, "int"))


def drop_positions(arr: Column, drop: Column) -> Column:
    """Elements of ``arr`` whose 0-based index is not in the ``drop`` array."""
    return F.filter(arr, lambda x, i: ~F.array_contains(drop, i))
