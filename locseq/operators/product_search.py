"""For every vector, the other vectors with the highest inner product, some of them excluded.

Vectors are dealt into cells of similar direction. Each one then meets only the cells that
point its way. How many cells that takes depends on the data, so it is measured: a bounded
sample of the vectors is searched in all cells, and the number of cells that holds the wanted
share of their answers is used for all. Where vectors have little structure this comes close
to an exact search; where they form clusters, most cells are skipped.

A cell and the searches in it are cut into parts of bounded size. One task multiplies one part
of each, so neither a cell with a large share of all vectors nor one that every search
visits ends up in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from locseq.session import cut_lineage

MAX_CELLS = 2048
MAX_FIT_ROWS = 200_000
MAX_TRIAL_ROWS = 500
PART_ROWS = 4096
MATCH_ROWS = 512
SHARE_FOUND = 0.97
FOUND = "id long, other long, score double, cell int"
UNIT = ["cell", "part", "slice"]


def cell_directions(vectors: DataFrame, n: int, seed: int) -> np.ndarray:
    """Unit vectors of the cells, fitted on at most about ``MAX_FIT_ROWS`` vectors."""
    drawn = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1_000_000)) < ceil(1_000_000 * min(1.0, MAX_FIT_ROWS / n))
    rows = vectors.where(drawn & (F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x) > 0)).select(
        array_to_vector(F.col("vector").cast("array<double>")).alias("features"))
    if rows.isEmpty():
        return np.zeros((1, 1))
    cells = min(MAX_CELLS, ceil(sqrt(n)))
    return np.array(KMeans(k=max(2, cells), maxIter=8, seed=seed, distanceMeasure="cosine").fit(rows).clusterCenters())


def with_cells(vectors: DataFrame, directions: np.ndarray) -> DataFrame:
    """Add ``cells``, all cells from the best to the worst match of each vector's direction."""
    shared = vectors.sparkSession.sparkContext.broadcast(directions)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), MATCH_ROWS):
                rows = batch.iloc[start:start + MATCH_ROWS]
                x = np.stack(rows["vector"]).astype(np.float64)
                match = x @ shared.value.T if shared.value.shape[1] == x.shape[1] else np.zeros((len(x), 1))
                yield rows.assign(cells=list(np.argsort(-match, axis=1, kind="stable").astype(np.int32)))

    return vectors.select("id", "vector").mapInPandas(run, "id long, vector array<float>, cells array<int>")


def best_in_part(k: int):
    """Multiply the searches and members of one unit, and keep the ``k`` best of each search."""
    def run(searches: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(searches) and len(members):
            members = members.sort_values("other")
            ids, x = members["other"].to_numpy(), np.stack(members["other_vector"]).astype(np.float64)
            for start in range(0, len(searches), 512):
                rows = searches.iloc[start:start + 512]
                own, q = rows["id"].to_numpy(), np.stack(rows["vector"]).astype(np.float64)
                score = q @ x.T
                score[own[:, None] == ids] = -np.inf
                for i, barred in enumerate(rows["barred"]):
                    if barred is not None:
                        score[i, np.searchsorted(ids, barred)] = -np.inf
                best = np.argsort(-score, axis=1, kind="stable")[:, :k]
                row, rank = np.nonzero(np.isfinite(np.take_along_axis(score, best, axis=1)))
                at = best[row, rank]
                out.append(pd.DataFrame({"id": own[row], "other": ids[at], "score": (q[row] * x[at]).sum(axis=1)}))
        found = pd.concat(out) if out else pd.DataFrame({"id": [], "other": [], "score": []})
        return found.assign(cell=members["cell"].iloc[0] if len(members) else 0)
    return run


def search_cells(searches: DataFrame, members: DataFrame, excluded: DataFrame, k: int) -> DataFrame:
    """The ``k`` best members for each search among the cells that it lists in ``cells``.

    ``members`` has one row (other, other_vector, cell, part) for each vector, ``excluded`` pairs (id, other).
    """
    barred = (excluded.join(members.select("other", "cell", "part"), "other")
              .groupBy("id", "cell", "part").agg(F.collect_list("other").alias("barred")))
    visits = searches.select("id", F.explode("cells").alias("cell"))
    n_slices = visits.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).cast("int").alias("n_slices"))
    parts = members.groupBy("cell").agg((F.max("part") + 1).alias("n_parts"))
    # one row per cell, and there are at most MAX_CELLS of them
    plan = F.broadcast(cut_lineage(n_slices.join(parts, "cell")))
    slice_of = F.pmod(F.xxhash64("id", F.lit("slice")), F.col("n_slices")).cast("int")
    left = (searches.select("id", "vector", F.explode("cells").alias("cell")).join(plan, "cell")
            .select("id", "vector", "cell", slice_of.alias("slice"), F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)).alias("part"))
            .join(barred, ["id", "cell", "part"], "left"))
    right = members.join(plan, "cell").select(
        "other", "other_vector", "cell", "part", F.explode(F.sequence(F.lit(0), F.col("n_slices") - 1)).alias("slice"))
    found = left.groupBy(*UNIT).cogroup(right.groupBy(*UNIT)).applyInPandas(best_in_part(k), FOUND)
    order = Window.partitionBy("id").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def highest_products(vectors: DataFrame, excluded: DataFrame, k: int, seed: int = 42) -> DataFrame:
    """For each row of ``vectors`` (id, vector), the ``k`` others with the highest inner product.

    ``excluded`` holds distinct ordered pairs (id, other) that are no answers. Returns id, rank
    from 1, other and score. About ``SHARE_FOUND`` of the exact answers are found, and every id
    gets as many rows as it has possible answers, up to ``k``.
    """
    vectors = cut_lineage(vectors.select("id", "vector"))
    n = vectors.count()
    if n == 0:
        return vectors.select("id", F.lit(1).alias("rank"), F.col("id").alias("other"), F.lit(0.0).alias("score"))
    ranked = cut_lineage(with_cells(vectors, cell_directions(vectors, n, seed)))
    own = ranked.select("id", "vector", F.get("cells", F.lit(0)).alias("cell"))
    sizes = own.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).alias("_parts"))
    part = F.pmod(F.xxhash64("id", F.lit("part")), F.col("_parts")).cast("int")
    members = cut_lineage(own.join(F.broadcast(sizes), "cell").select(
        F.col("id").alias("other"), F.col("vector").alias("other_vector"), "cell", part.alias("part")))
    known = vectors.select("id")
    excluded = cut_lineage(excluded.join(known, "id", "left_semi").join(known.withColumnRenamed("id", "other"), "other", "left_semi")
                           .where("id <> other").select("id", "other"))

    trial = ranked.where(F.pmod(F.xxhash64("id", F.lit("trial")), F.lit(1_000_000)) < ceil(1_000_000 * min(1.0, MAX_TRIAL_ROWS / n)))
    needed = search_cells(trial, members, excluded, k).join(trial.select("id", "cells"), "id").select(
        F.array_position("cells", F.col("cell")).alias("needed"))
    reach = needed.agg(F.percentile("needed", SHARE_FOUND)).first()[0]
    nearest = ranked.withColumn("cells", F.slice("cells", 1, ceil(reach or 1)))
    found = cut_lineage(search_cells(nearest, members, excluded, k))

    # whoever found too few in the nearest cells looks in all of them
    possible = F.least(F.lit(k), F.lit(n - 1) - F.coalesce("_barred", F.lit(0)))
    short = (ranked.join(excluded.groupBy("id").agg(F.count(F.lit(1)).alias("_barred")), "id", "left")
             .join(found.groupBy("id").agg(F.count(F.lit(1)).alias("_found")), "id", "left")
             .where(F.coalesce("_found", F.lit(0)) < possible).select("id", "vector", "cells"))
    short = cut_lineage(short)
    if not short.isEmpty():
        found = found.join(short, "id", "left_anti").unionByName(search_cells(short, members, excluded, k))
    return found.select("id", "rank", "other", "score")
