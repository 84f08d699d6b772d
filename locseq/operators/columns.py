"""Column-level reshaping used when loading event tables from other sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalize_columns(df: DataFrame, time_col: str, drop: tuple[str, ...] = ("_c0", "index", "unnamed: 0")) -> DataFrame:
    """Lower-case column names, call the time column ``event_time`` and drop index columns."""
    renamed = df.toDF(*[c.lower() for c in df.columns])
    renamed = renamed.withColumnRenamed(time_col.lower(), "event_time")
    return renamed.drop(*[c for c in renamed.columns if c in drop])


def select_features(df: DataFrame, keep_arrays: bool = True, scalars: tuple[str, ...] = (),
                    drop: tuple[str, ...] = ()) -> DataFrame:
    """Keep the array columns (when asked) and the named scalar columns, minus ``drop``."""
    arrays = [f.name for f in df.schema.fields if f.dataType.typeName() == "array"] if keep_arrays else []
    cols = [c for c in dict.fromkeys(list(scalars) + arrays) if c not in drop]
    return df.select(*cols)


def fixed_bins(df: DataFrame, col: str, edges: list[float], out: str | None = None) -> DataFrame:
    """Bin every element of an array column by given edges: the number of edges <= value."""
    lit_edges = F.array(*[F.lit(float(e)) for e in sorted(edges)])
    binned = F.transform(col, lambda x: F.size(F.filter(lit_edges, lambda e: e <= x)).cast("int"))
    return df.withColumn(out or col, binned)


def lookup_rows(df: DataFrame, col: str, value) -> DataFrame:
    """Equality probe, e.g. one area's check-ins or one user's edges."""
    return df.where(F.col(col) == F.lit(value))
