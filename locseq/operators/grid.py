"""Equal-frequency spatial grid from exact quantiles.

With ``n`` values, edge ``i`` (1..q-1) is the ``i/q`` quantile interpolated between the
order statistics at 0-based ranks ``floor(p)`` and ``floor(p)+1``, ``p = i(n-1)/q``. A
value's bin is the number of edges strictly below it. Because every data value is
either <= the lower order statistic or >= the upper one, an edge lies strictly below
a data value exactly when its lower order statistic does. Bins are therefore computed
from the order statistics ``v[i(n-1) div q]`` with no floating-point interpolation, and
a value equal to an edge falls in the lower bin.

The order statistics come from value counts (one partial-aggregated shuffle) and
running sums over sorted ranges of them, so no task sorts all raw values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locseq.operators.ids import weighted_starts


def quantile_edge_ranks(n: int, q: int) -> list[int]:
    return [(i * (n - 1)) // q for i in range(1, q)] if n > 0 else []


def exact_bin_edges_multi(df: DataFrame, cols: list[str], q: int) -> list[list[float]]:
    """Lower order statistics of the ``q - 1`` interior quantiles of each column.

    All columns are handled in one pass over a long (axis, v) table of value counts, from
    which only the values at the wanted ranks reach the driver.
    """
    pairs = F.array(*[F.struct(F.lit(i).alias("axis"), F.col(c).cast("double").alias("v"))
                      for i, c in enumerate(cols)])
    values = df.select(F.explode(pairs).alias("p")).select("p.axis", "p.v")
    counts = values.groupBy("axis", "v").agg(F.count(F.lit(1)).alias("_n"))
    starts = weighted_starts(counts, ["axis", "v"], "_n", "_start")
    n = int(starts.where("axis = 0").agg(F.sum("_n")).first()[0] or 0)
    ranks = quantile_edge_ranks(n, q)
    if not ranks:
        return [[] for _ in cols]
    # Every axis holds n values, so an axis's own ranks start at axis * n.
    local = F.col("_start") - F.col("axis").cast("long") * F.lit(n)
    wanted = F.array(*[F.lit(r).cast("long") for r in sorted(set(ranks))])
    hits = (starts.withColumn("_ls", local)
            .withColumn("_r", F.explode(F.filter(
                wanted, lambda r: (r >= F.col("_ls")) & (r < F.col("_ls") + F.col("_n")))))
            .select("axis", "_r", "v").collect())
    found = {(int(h["axis"]), int(h["_r"])): h["v"] for h in hits}
    return [[found[(i, r)] for r in ranks] for i in range(len(cols))]


def exact_bin_edges(df: DataFrame, col: str, q: int) -> list[float]:
    return exact_bin_edges_multi(df, [col], q)[0]


def approx_bin_edges(df: DataFrame, col: str, q: int, accuracy: int = 10000) -> list[float]:
    """Interior quantile edges from Spark's approximate percentile (rank error ~ n/accuracy)."""
    fracs = [i / q for i in range(1, q)]
    row = df.agg(F.percentile_approx(col, fracs, accuracy).alias("e")).first()
    return sorted(row["e"] or [])


def bin_by_edges(c: Column, edges: list[float]) -> Column:
    """Number of edges strictly below the value (right-closed bins)."""
    if not edges:
        return F.lit(0)
    return F.size(F.filter(F.array(*[F.lit(float(e)) for e in edges]), lambda e: e < c)).cast("int")


def area_key(lat_bin: Column, lon_bin: Column) -> Column:
    """The grid-area key text, e.g. '(3, 10)'."""
    return F.format_string("(%d, %d)", lat_bin, lon_bin)


def grid_edges(clean: DataFrame, q: int = 15, approximate: bool = False) -> tuple[list, list]:
    if approximate:
        return approx_bin_edges(clean, "latitude", q), approx_bin_edges(clean, "longitude", q)
    lat_edges, lon_edges = exact_bin_edges_multi(clean, ["latitude", "longitude"], q)
    return lat_edges, lon_edges


def apply_grid(clean: DataFrame, lat_edges: list, lon_edges: list) -> DataFrame:
    return (clean.withColumn("lat_bin", bin_by_edges(F.col("latitude"), lat_edges))
            .withColumn("lon_bin", bin_by_edges(F.col("longitude"), lon_edges))
            .withColumn("area_key", area_key(F.col("lat_bin"), F.col("lon_bin"))))


def assign_grid(clean: DataFrame, q: int = 15, approximate: bool = False) -> DataFrame:
    """Add lat_bin, lon_bin and area_key to clean check-ins."""
    lat_edges, lon_edges = grid_edges(clean, q, approximate)
    return apply_grid(clean, lat_edges, lon_edges)
