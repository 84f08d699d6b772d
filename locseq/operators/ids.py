"""Dense, gap-free numbering of rows in a total order without a single-partition window.

A global ``row_number()`` with no partition runs in one task. Here Spark's sampling sort
deals the rows over ranges of the whole sort key, so ties on its first part do no harm;
each range is sorted and numbered by one task, and a table with one row per range says how
many rows come before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from locseq.session import cut_lineage, shuffle_partitions

_RANGE = "_range"
_PLACE = "_place"


def _sorted_ranges(df: DataFrame, order_cols: list) -> DataFrame:
    """The rows in sorted ranges, materialised, with their range and their place in it."""
    parts = shuffle_partitions(df.sparkSession)
    ranges = cut_lineage(df.repartitionByRange(parts, *order_cols).sortWithinPartitions(*order_cols))
    place = F.monotonically_increasing_id()
    return ranges.withColumn(_RANGE, F.shiftright(place, 33)).withColumn(_PLACE, place.bitwiseAND(F.lit((1 << 33) - 1)))


def _with_starts(ranges: DataFrame, weight: str | None, start: str) -> DataFrame:
    """Add the number or weight of the rows in all earlier ranges."""
    size = F.count(F.lit(1)) if weight is None else F.sum(weight)
    before = F.sum("_size").over(Window.orderBy(_RANGE)) - F.col("_size")
    sizes = ranges.groupBy(_RANGE).agg(size.alias("_size")).select(_RANGE, before.cast("long").alias(start))
    return ranges.join(F.broadcast(sizes), _RANGE)


def global_index(df: DataFrame, order_cols: list, out_col: str) -> DataFrame:
    """Add ``out_col`` = 0-based position of each row in a global sort by ``order_cols``.

    ``order_cols`` must identify rows uniquely for the positions to be deterministic.
    """
    placed = _with_starts(_sorted_ranges(df, order_cols), None, "_start")
    return placed.select(*df.columns, (F.col("_start") + F.col(_PLACE)).alias(out_col))


def weighted_starts(df: DataFrame, order_cols: list[str], weight_col: str, out_col: str) -> DataFrame:
    """Add the total weight of all rows before each row in the order of ``order_cols``."""
    placed = _with_starts(_sorted_ranges(df, order_cols), weight_col, "_start")
    within = Window.partitionBy(_RANGE).orderBy(_PLACE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.select(*df.columns, (F.col("_start") + F.sum(weight_col).over(within) - F.col(weight_col)).alias(out_col))


def small_index(df: DataFrame, order_cols: list, out_col: str) -> DataFrame:
    """0-based position in a single-task window; only for tables with a fixed small bound."""
    return df.withColumn(out_col, F.row_number().over(Window.orderBy(*order_cols)) - 1)
