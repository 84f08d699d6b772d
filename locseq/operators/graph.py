"""Friendship-graph operators on (vertices, edges) DataFrames.

Vertices are a one-column ``user_id`` table; edges of the simple undirected graph are
stored once as ``src < dst``. Every operator is joins and aggregations, so the graph is
never collected. The friend lists are heavily skewed (one user is a friend of a third
of all users), which the operators handle as follows:

* degree and neighbour aggregates are partial-aggregated before their shuffle;
* triangles are listed on the degree-ordered orientation, where every vertex points
  only at vertices of higher (degree, id), so no vertex has more than about
  ``sqrt(2E)`` out-neighbours and the hub's huge list never forms wedges;
* joins on a hub key are left to adaptive execution, which splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locseq.functions.hashing import hash_u32, uniform, uniform_int
from locseq.operators.ids import global_index
from locseq.session import cut_lineage, shuffle_partitions, stored, work_dir


def simple_edges(friendships: DataFrame, vertices: DataFrame) -> DataFrame:
    """Unordered vertex pairs supported by friendship rows, with their row count."""
    v = vertices.select("user_id")
    pairs = (friendships.where(F.col("src") != F.col("dst"))
             .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
             .groupBy("src", "dst").agg(F.count(F.lit(1)).cast("long").alias("n_rows")))
    return (pairs.join(v.withColumnRenamed("user_id", "src"), "src", "left_semi")
            .join(v.withColumnRenamed("user_id", "dst"), "dst", "left_semi")
            .select("src", "dst", "n_rows"))


def both_directions(edges: DataFrame) -> DataFrame:
    """Each undirected edge as two ordered (src, dst) rows."""
    return edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("src"), F.col("dst").alias("dst")),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))).alias("e")).select("e.*")


def adjacency(edges: DataFrame) -> DataFrame:
    """(user_id, neighbours ascending, degree) for every vertex with an edge."""
    both = both_directions(edges)
    return (both.groupBy(F.col("src").alias("user_id"))
            .agg(F.array_sort(F.collect_list("dst")).alias("neighbours"))
            .withColumn("degree", F.size("neighbours").cast("int")))


def degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(user_id, degree) for every vertex, isolated ones with 0."""
    d = both_directions(edges).groupBy(F.col("src").alias("user_id")).agg(
        F.count(F.lit(1)).cast("long").alias("degree"))
    return (vertices.select("user_id").join(d, "user_id", "left")
            .select("user_id", F.coalesce("degree", F.lit(0)).cast("long").alias("degree")))


def oriented_edges(edges: DataFrame, deg: DataFrame) -> DataFrame:
    """Edges pointed from the lower to the higher (degree, id) end, with both degrees."""
    d = deg.select("user_id", "degree")
    e = (edges.join(d.select(F.col("user_id").alias("src"), F.col("degree").alias("ds")), "src")
         .join(d.select(F.col("user_id").alias("dst"), F.col("degree").alias("dd")), "dst"))
    forward = (F.col("ds") < F.col("dd")) | ((F.col("ds") == F.col("dd")) & (F.col("src") < F.col("dst")))
    return e.select(
        F.when(forward, F.col("src")).otherwise(F.col("dst")).alias("a"),
        F.when(forward, F.col("dst")).otherwise(F.col("src")).alias("b"),
        F.when(forward, F.col("dd")).otherwise(F.col("ds")).alias("db"))


def triangles(edges: DataFrame, deg: DataFrame) -> DataFrame:
    """Every triangle once as (a, b, c), listed from its lowest-ranked vertex."""
    o = oriented_edges(edges, deg)
    x = o.select("a", F.col("b").alias("b1"), F.col("db").alias("d1"))
    y = o.select("a", F.col("b").alias("b2"), F.col("db").alias("d2"))
    lower = (F.col("d1") < F.col("d2")) | ((F.col("d1") == F.col("d2")) & (F.col("b1") < F.col("b2")))
    wedges = x.join(y, "a").where(lower).select("a", "b1", "b2")
    closing = o.select(F.col("a").alias("b1"), F.col("b").alias("b2"))
    return wedges.join(closing, ["b1", "b2"]).select(
        "a", F.col("b1").alias("b"), F.col("b2").alias("c"))


def local_clustering(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(user_id, degree, n_triangles, clustering) with clustering null below degree 2."""
    deg = cut_lineage(degrees(vertices, edges))
    tri = triangles(edges, deg)
    per_vertex = (tri.select(F.explode(F.array("a", "b", "c")).alias("user_id"))
                  .groupBy("user_id").agg(F.count(F.lit(1)).cast("long").alias("n_triangles")))
    d = F.col("degree")
    return (deg.join(per_vertex, "user_id", "left")
            .select("user_id", "degree", F.coalesce("n_triangles", F.lit(0)).alias("n_triangles"))
            .withColumn("clustering", F.when(d >= 2, F.col("n_triangles") / (d * (d - 1) / 2.0))))


def clustering_summary(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    lc = local_clustering(vertices, edges)
    return lc.agg(F.avg("clustering").alias("avg_clustering"),
                  F.count("clustering").cast("long").alias("n_counted"),
                  (F.coalesce(F.sum("n_triangles"), F.lit(0)) / 3).cast("long").alias("n_triangles"))


def degree_assortativity(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Pearson correlation of end degrees over both directions of every edge."""
    deg = degrees(vertices, edges)
    pairs = (both_directions(edges)
             .join(deg.select(F.col("user_id").alias("src"), F.col("degree").cast("double").alias("x")), "src")
             .join(deg.select(F.col("user_id").alias("dst"), F.col("degree").cast("double").alias("y")), "dst"))
    s = pairs.agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
                  F.avg(F.col("x") * F.col("y")).alias("mxy"), F.avg(F.col("x") * F.col("x")).alias("mxx"),
                  F.avg(F.col("y") * F.col("y")).alias("myy"))
    cov = F.col("mxy") - F.col("mx") * F.col("my")
    vx = F.col("mxx") - F.col("mx") * F.col("mx")
    vy = F.col("myy") - F.col("my") * F.col("my")
    r = F.when((F.col("n") > 0) & (vx > 1e-12) & (vy > 1e-12), cov / F.sqrt(vx * vy))
    return s.select(r.alias("assortativity"), F.col("n").cast("long").alias("n_pairs"))


def contraction(edges: DataFrame, turn: int) -> DataFrame:
    """(node, target): every vertex with an edge and the one of it and its neighbours that comes first in a random order."""
    def placed(name: str) -> Column:
        return F.struct(F.xxhash64(name, F.lit(turn)).alias("place"), F.col(name).alias("node"))

    nearest = both_directions(edges).groupBy("src").agg(F.min(placed("dst")).alias("first"))
    return nearest.select(F.col("src").alias("node"), F.least("first", placed("src"))["node"].alias("target"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(user_id, component) where component is the least user_id of the component.

    In every round each vertex merges into its first neighbour in a new random order, which
    leaves about half of the vertices even on a long path, and only edges between merged
    vertices stay. When none are left, the components are handed back round by round.
    Tables are written, not checkpointed, so that the planner knows how small they became.
    """
    folder, rounds = work_dir(edges.sparkSession, "components"), []
    edges = stored(edges.select("src", "dst").where("src <> dst"), folder, "edges")
    known = stored(vertices.select(F.col("user_id").alias("node"), F.col("user_id").alias("least")), folder, "vertices")
    while not edges.isEmpty():
        turn = len(rounds)
        merged = stored(contraction(edges, turn), folder, f"merged-{turn}")
        rounds.append((known, merged))
        known = stored(known.join(merged, "node").groupBy(F.col("target").alias("node")).agg(F.min("least").alias("least")),
                       folder, f"vertices-{turn}")
        ends = (edges.join(merged.select(F.col("node").alias("src"), F.col("target").alias("a")), "src")
                .join(merged.select(F.col("node").alias("dst"), F.col("target").alias("b")), "dst").where("a <> b"))
        edges = stored(ends.select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct(), folder, f"edges-{turn}")
    found = known.select("node", F.col("least").alias("component"))
    for turn, (known, merged) in reversed(list(enumerate(rounds))):
        passed = merged.join(found.withColumnRenamed("node", "target"), "target").select("node", "component")
        found = stored(known.join(passed, "node", "left").select("node", F.coalesce("component", "least").alias("component")),
                       folder, f"components-{turn}")
    return found.withColumnRenamed("node", "user_id")


def component_sizes(labels: DataFrame) -> DataFrame:
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("component_size"))
    return labels.join(sizes, "component").select("user_id", "component", "component_size")


def renumber(nodes: DataFrame) -> DataFrame:
    """(user_id, new_id): nodes numbered 0..L-1 by ascending raw id."""
    return global_index(nodes.select("user_id"), ["user_id"], "new_id")


def induced_edges(edges: DataFrame, node_map: DataFrame) -> DataFrame:
    """Edges with both ends in ``node_map`` (user_id, new_id), as new ids with raw ids."""
    m = node_map.select("user_id", "new_id")
    out = (edges.join(m.select(F.col("user_id").alias("src"), F.col("new_id").alias("s")), "src")
           .join(m.select(F.col("user_id").alias("dst"), F.col("new_id").alias("d")), "dst"))
    return out.select(F.least("s", "d").alias("src"), F.greatest("s", "d").alias("dst"),
                      F.when(F.col("s") < F.col("d"), F.col("src")).otherwise(F.col("dst")).alias("src_user_id"),
                      F.when(F.col("s") < F.col("d"), F.col("dst")).otherwise(F.col("src")).alias("dst_user_id"))


def drop_vertices(vertices: DataFrame, p: float, seed: int) -> DataFrame:
    """Vertices kept independently with probability 1 - p."""
    return vertices.where(uniform(seed, "node_dropout", F.col("user_id")) >= F.lit(p))


def drop_edges(edges: DataFrame, p: float, seed: int) -> DataFrame:
    return edges.where(uniform(seed, "edge_dropout", F.col("src"), F.col("dst")) >= F.lit(p))


def negative_edges(edges: DataFrame, vertices: DataFrame, seed: int) -> DataFrame:
    """Per edge, one end (fair coin) replaced by a uniformly drawn vertex."""
    indexed = global_index(vertices.select("user_id"), ["user_id"], "_vidx")
    n = indexed.count()
    drawn = edges.select(
        F.col("src").alias("pos_src"), F.col("dst").alias("pos_dst"),
        (hash_u32(seed, "negative_coin", F.col("src"), F.col("dst")) % 2).alias("_coin"),
        uniform_int(seed, "negative_vertex", n, F.col("src"), F.col("dst")).alias("_vidx"))
    joined = drawn.join(indexed.withColumnRenamed("user_id", "_repl"), "_vidx")
    return joined.select(
        "pos_src", "pos_dst",
        F.when(F.col("_coin") == 0, F.col("_repl")).otherwise(F.col("pos_src")).alias("src"),
        F.when(F.col("_coin") == 0, F.col("pos_dst")).otherwise(F.col("_repl")).alias("dst"))


def random_permutation_rank(df: DataFrame, key: str, seed: int, tag: str, out_col: str) -> DataFrame:
    """0-based rank in a uniformly random order (hash, then key) of a uniquely keyed table."""
    h = hash_u32(seed, tag, F.col(key))
    return global_index(df.withColumn("_h", h), ["_h", key], out_col).drop("_h")


def number_neighbours(both: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(neighbours by running number, first number and degree of every vertex with an edge).

    A vertex's neighbours have consecutive numbers, so any of them is found by one lookup,
    however many there are.
    """
    numbered = cut_lineage(global_index(both.select("src", "dst"), ["src", "dst"], "_n"))
    starts = cut_lineage(numbered.groupBy(F.col("src").alias("user_id")).agg(
        F.min("_n").alias("_first"), F.count(F.lit(1)).alias("_degree")))
    return numbered.select("_n", F.col("dst").alias("neighbour")), starts


def drawn_positions(degree: Column, fanout: int, seed: int, tag: str, *keys: Column) -> Column:
    """``fanout`` different numbers below ``degree``, every set equally likely; all of them if there are fewer.

    One number is drawn below each of the last ``fanout`` bounds, and the bound's own
    largest number takes the place of one that was drawn before.
    """
    def draw(bound: Column) -> Column:
        return F.struct(bound.alias("bound"), uniform_int(seed, tag, bound + 1, *keys, bound).alias("number"))

    def take(taken: Column, drawn: Column) -> Column:
        return F.concat(taken, F.array(F.when(F.array_contains(taken, drawn["number"]), drawn["bound"]).otherwise(drawn["number"])))

    draws = F.transform(F.sequence(degree - fanout, degree - 1), draw)
    return F.when(degree <= fanout, all_positions(degree)).otherwise(F.aggregate(draws, F.array().cast("array<bigint>"), take))


def all_positions(degree: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), degree - 1)


def neighbour_numbers(frontier: DataFrame, starts: DataFrame, fanout: int, seed: int, tag: str) -> DataFrame:
    """(batch, node, _n): the running numbers of up to ``fanout`` neighbours of every (batch, node), or of all if it is negative."""
    known = frontier.join(starts.withColumnRenamed("user_id", "node"), "node")
    if fanout < 0:
        # a vertex with very many neighbours is in most batches, so one task would list them all
        known = known.repartition(shuffle_partitions(frontier.sparkSession), "batch", "node")
    places = (all_positions(F.col("_degree")) if fanout < 0
              else drawn_positions(F.col("_degree"), fanout, seed, tag, F.col("batch"), F.col("node")))
    picked = known.select("batch", "node", "_first", F.explode(places).alias("_place"))
    return picked.select("batch", "node", (F.col("_first") + F.col("_place")).alias("_n"))


def sample_neighbours(frontier: DataFrame, numbered: DataFrame, starts: DataFrame, fanout: int, seed: int, tag: str) -> DataFrame:
    """(batch, node, neighbour): up to ``fanout`` neighbours of every (batch, node), or all if it is negative."""
    return neighbour_numbers(frontier, starts, fanout, seed, tag).join(numbered, "_n").select("batch", "node", "neighbour")


def walked_vertices(edges: DataFrame, vertices: DataFrame, share: float, length: int, seed: int) -> DataFrame:
    """Vertices that short random walks visit, all walks taking each step together.

    Walks start at a random ``share`` of the vertices and take up to ``length`` steps,
    each to a uniformly drawn neighbour.
    """
    numbered, starts = number_neighbours(both_directions(edges.select("src", "dst")))
    at = cut_lineage(vertices.where(uniform(seed, "walk_start", F.col("user_id")) < F.lit(share))
                     .select(F.col("user_id").alias("walk"), "user_id"))
    visited = at.select("user_id")
    for step in range(length):
        pick = F.col("_first") + uniform_int(seed, f"walk_step{step}", F.col("_degree"), F.col("walk"))
        at = cut_lineage(at.join(starts, "user_id").select("walk", pick.alias("_n"))
                         .join(numbered.withColumnRenamed("neighbour", "user_id"), "_n").select("walk", "user_id"))
        visited = visited.unionByName(at.select("user_id"))
    return visited.distinct()


def ranked_neighbours(edges: DataFrame, seed: int, tag: str) -> DataFrame:
    """Both directions of every edge with a keyed random rank of dst among src's neighbours."""
    both = both_directions(edges.select("src", "dst"))
    return both.withColumn("h", hash_u32(seed, tag, F.col("src"), F.col("dst")))


def self_avoiding_walk(ranked_path: str, spark, start: int, max_len: int) -> list[int]:
    """A self-avoiding walk over a table of (src, dst, h) stored sorted by src.

    At every vertex the walk moves to the first not yet visited neighbour in the
    vertex's own random order ``h``. Each vertex is left at most once, so its order is
    used once and the move is uniform over the unvisited neighbours. One step reads
    only the current vertex's rows (the sorted file lets the scan skip the rest) and
    at most ``len(path) + 1`` of them, since all but one of those could be visited;
    the path itself is bounded by ``max_len``.
    """
    table = spark.read.parquet(ranked_path)
    path, seen = [start], {start}
    while len(path) < max_len:
        cur = path[-1]
        rows = (table.where(F.col("src") == F.lit(cur)).orderBy("h", "dst")
                .limit(len(path) + 1).select("dst").collect())
        nxt = next((r["dst"] for r in rows if r["dst"] not in seen), None)
        if nxt is None:
            break
        path.append(nxt)
        seen.add(nxt)
    return path
