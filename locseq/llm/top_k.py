"""Exact top-k search by inner product with M-trees.

Vectors become points at which a larger inner product means a smaller distance: one more
coordinate gives all of them the same length. Pages of a few thousand vectors each become
an M-tree, whose nodes keep a routing point, a covering radius and the distance to the
parent's routing point. A search opens the nearest node first, skips distances that the
stored ones rule out by the triangle inequality, and stops when no node can hold a
better vector. Scores are exact integer products.

Queries in blocks meet all pages. Equal vectors are one entry with its smallest ids.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAGE, QUERY_BLOCK = 4096, 1024
LEAF, FAN_OUT = 96, 16
SLACK = 1e-6


@dataclass
class Node:
    """Routing points of the children (or the entries of a leaf) with their stored distances."""

    points: np.ndarray
    to_parent: np.ndarray
    radius: np.ndarray
    children: list[Node] = field(default_factory=list)


class MTree:
    """A tree over the rows of an integer matrix; ``ids`` breaks ties, smaller first."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.vectors, self.ids = vectors, ids
        self.plain = vectors.astype(np.float64)
        norm = (self.plain ** 2).sum(axis=1)
        self.reach = norm.max(initial=0.0)
        self.height = np.sqrt(self.reach - norm)
        self.root = self.grow(np.arange(len(vectors)), None)

    def distances(self, rows: np.ndarray, to: int) -> np.ndarray:
        gap = self.plain[rows] - self.plain[to]
        return np.sqrt((gap ** 2).sum(axis=1) + (self.height[rows] - self.height[to]) ** 2)

    def grow(self, rows: np.ndarray, parent: int | None) -> Node:
        """A leaf, or a node whose children hold the rows nearest to their routing points."""
        if len(rows) > LEAF:
            points = rows[np.linspace(0, len(rows) - 1, FAN_OUT).astype(np.int64)]
            away = np.stack([self.distances(rows, p) for p in points])
            nearest = away.argmin(axis=0)
            used = np.unique(nearest)
            if len(used) > 1:
                parts = [nearest == i for i in used]
                return Node(points[used], self.parent_distances(points[used], parent),
                            np.array([away[i][part].max() for i, part in zip(used, parts)]),
                            [self.grow(rows[part], points[i]) for i, part in zip(used, parts)])
        return Node(rows, self.parent_distances(rows, parent), np.zeros(len(rows)))

    def parent_distances(self, rows: np.ndarray, parent: int | None) -> np.ndarray:
        return np.zeros(len(rows)) if parent is None else self.distances(rows, parent)

    def search(self, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """(score, row) of the k best rows, best first."""
        plain = query.astype(np.float64)
        base = (plain ** 2).sum() + self.reach
        best: list[tuple[int, int, int]] = []
        limit = np.inf
        queue: list[tuple[float, int, Node, float | None]] = [(0.0, 0, self.root, None)]
        pushed = 0
        while queue:
            bound, _, node, to_parent = heapq.heappop(queue)
            if bound > limit:
                break
            open_ = np.arange(len(node.points))
            if to_parent is not None:
                open_ = np.flatnonzero(np.abs(to_parent - node.to_parent) - node.radius <= limit)
            rows = node.points[open_]
            if node.children:
                away = np.sqrt(np.maximum(base - 2 * (self.plain[rows] @ plain), 0))
                for i, distance in zip(open_.tolist(), away.tolist()):
                    lower = max(0.0, distance - node.radius[i])
                    if lower <= limit:
                        pushed += 1
                        heapq.heappush(queue, (lower, pushed, node.children[i], distance))
                continue
            scores = self.vectors[rows] @ query
            if len(best) == k:
                better = scores >= best[0][0]
                rows, scores = rows[better], scores[better]
            for score, row in zip(scores.tolist(), rows.tolist()):
                entry = (score, -int(self.ids[row]), row)
                if len(best) < k:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)
            if len(best) == k:
                limit = np.sqrt(max(base - 2.0 * best[0][0], 0)) * (1 + SLACK) + SLACK
        return [(score, row) for score, _, row in sorted(best, reverse=True)]


def integer_vectors(table: DataFrame, scale: int = 1024) -> DataFrame:
    """(vec_id, vector) with components floor(scale * x); unusable vectors and repeated rows are left out."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return table.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable).select("vec_id", vector.alias("vector")).distinct()


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The k best vectors of each query: query_id, rank (from 1), vec_id, score.

    Both inputs are rows of (vec_id, vector). Ties go to the smaller vec_id, a vector is no
    match for the query with its own id, and vectors of another length do not compare.
    """
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    entries = (vectors.withColumn("_place", place).where(F.col("_place") <= k + 1)
               .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    n_pages = -(-max(1, vectors.count()) // PAGE)
    n_blocks = -(-max(1, queries.count()) // QUERY_BLOCK)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    length = F.size("vector").alias("length")
    pages = entries.select(length, part("vector", n_pages).alias("page"), every(n_blocks).alias("block"), "ids", "vector")
    blocks = queries.select(length, every(n_pages).alias("page"), part("vec_id", n_blocks).alias("block"),
                            F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))

    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        rows = column.combine_chunks()
        return rows.flatten().to_numpy().reshape(len(rows), -1)

    def search(block: pa.Table, page: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if block.num_rows and page.num_rows:
            ids = page["ids"].to_pylist()
            tree = MTree(matrix(page["vector"]), np.array([i[0] for i in ids]))
            for query_id, query in zip(block["query_id"].to_pylist(), matrix(block["query"])):
                matches = [(-score, i) for score, row in tree.search(query, k + 1) for i in ids[row] if i != query_id]
                found += [(query_id, i, -score) for score, i in sorted(matches)[:k]]
        query_id, vec_id, score = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(query_id, pa.int64()), "vec_id": pa.array(vec_id, pa.int64()),
                         "score": pa.array(score, pa.int64())})

    keys = ["length", "page", "block"]
    matches = blocks.groupBy(*keys).cogroup(pages.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return matches.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
