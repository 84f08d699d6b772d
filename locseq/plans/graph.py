"""Friendship-graph queries over the users kept for training.

The graph's vertices are the users with at least four clean check-ins; its edges are
the unordered pairs of distinct vertices that some friendship row joins, in either
direction. Random corruptions (vertex and edge dropout, negative sampling, splits,
permutations) draw from the keyed hash of ``locseq.functions.hashing``, so a seed
gives the same rows on any cluster layout.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locseq.functions.hashing import hash_u32, uniform_bits
from locseq.operators import graph as G
from locseq.operators.ids import global_index
from locseq.plans.prepare import (MIN_EVENTS, NEXT_AREA_EXAMPLES_SQL, example_users, load_clean_checkins,
                                  next_area_examples)
from locseq.session import cut_lineage, work_dir
from locseq.sources.tables import read_friendships, read_table

DEFAULT_SEED = 42
DROP_P = 0.3
SUPERVISION_SHARE = 0.8
TRAIN_SHARE = 0.8
VECTOR_WIDTH = 128


def graph_vertices(clean: DataFrame, min_events: int = MIN_EVENTS) -> DataFrame:
    return (clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= min_events).select("user_id"))


def load_graph(spark: SparkSession, data_dir: str, network: str = "friendships") -> tuple[DataFrame, DataFrame]:
    """(vertices, edges with n_rows) of the friend network in a table, both materialised once for reuse."""
    vertices = cut_lineage(graph_vertices(load_clean_checkins(spark, data_dir)))
    edges = cut_lineage(G.simple_edges(read_table(spark, data_dir, network), vertices))
    return vertices, edges


def build_graph(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the vertex table (isolated vertices included) and the edge table."""
    out = out_dir or work_dir(spark, "graph")
    vertices, edges = load_graph(spark, data_dir)
    vertices.write.mode("overwrite").parquet(f"{out}/vertices")
    edges.write.mode("overwrite").parquet(f"{out}/edges")
    return spark.read.parquet(f"{out}/edges")


def adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    _, edges = load_graph(spark, data_dir)
    return G.adjacency(edges)


def summary_of(vertices: DataFrame, edges: DataFrame, friendships: DataFrame) -> DataFrame:
    deg = G.degrees(vertices, edges)
    loops = (friendships.where(F.col("src") == F.col("dst")).select(F.col("src").alias("user_id"))
             .distinct().join(vertices, "user_id", "left_semi")
             .agg(F.count(F.lit(1)).cast("long").alias("n_self_loops")))
    stats = deg.agg(F.count(F.lit(1)).cast("long").alias("n_nodes"),
                    (F.sum("degree") / 2).cast("long").alias("n_edges"),
                    F.count(F.when(F.col("degree") == 0, 1)).cast("long").alias("n_isolated"),
                    F.min("degree").cast("long").alias("min_degree"),
                    F.max("degree").cast("long").alias("max_degree"),
                    F.avg("degree").alias("mean_degree"))
    n = F.col("n_nodes")
    density = F.when(n > 1, 2.0 * F.col("n_edges") / (n * (n - 1)))
    # Two one-row aggregates side by side.
    return stats.join(loops, how="inner", on=F.lit(True)).select(
        "n_nodes", F.coalesce("n_edges", F.lit(0)).alias("n_edges"), "n_isolated", "n_self_loops",
        density.alias("density"), "min_degree", "max_degree", "mean_degree")


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    vertices, edges = load_graph(spark, data_dir)
    return summary_of(vertices, edges, read_friendships(spark, data_dir))


def clustering_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    vertices, edges = load_graph(spark, data_dir)
    return G.clustering_summary(vertices, edges)


def degree_assortativity(spark: SparkSession, data_dir: str) -> DataFrame:
    vertices, edges = load_graph(spark, data_dir)
    return G.degree_assortativity(vertices, edges)


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    vertices, edges = load_graph(spark, data_dir)
    return G.component_sizes(G.connected_components(vertices, edges))


def graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    vertices, edges = load_graph(spark, data_dir)
    summary = summary_of(vertices, edges, read_friendships(spark, data_dir))
    clustering = G.clustering_summary(vertices, edges).select("avg_clustering")
    assort = G.degree_assortativity(vertices, edges).select("assortativity")
    comps = (G.component_sizes(G.connected_components(vertices, edges))
             .groupBy("component").agg(F.first("component_size").alias("size"))
             .agg(F.count(F.lit(1)).cast("long").alias("n_components"),
                  F.max("size").cast("long").alias("largest_component")))
    one = F.lit(True)
    return (summary.join(clustering, on=one).join(assort, on=one).join(comps, on=one))


def split_users_of(users: DataFrame, seed: int = DEFAULT_SEED, share: float = TRAIN_SHARE) -> DataFrame:
    """(user, split): exactly floor(share * N) users, a uniform random subset, in 'train'."""
    ranked = G.random_permutation_rank(users.select("user"), "user", seed, "split_users", "_r")
    n = ranked.count()
    n_train = math.floor(share * n)
    return ranked.select("user", F.when(F.col("_r") < n_train, "train").otherwise("test").alias("split"))


def split_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_users_of(example_users(spark, data_dir))


def induced_subgraph(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Edges among the training users, renumbered by ascending raw id; writes the node map."""
    out = out_dir or work_dir(spark, "induced-subgraph")
    _, edges = load_graph(spark, data_dir)
    users = cut_lineage(example_users(spark, data_dir))
    split = split_users_of(users)
    train = users.join(split.where(F.col("split") == "train"), "user").select("user_id")
    node_map = G.renumber(train)
    node_map.write.mode("overwrite").parquet(f"{out}/node_map")
    return G.induced_edges(edges, spark.read.parquet(f"{out}/node_map"))


def node_dropout(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                 p: float = DROP_P, out_dir: str | None = None) -> DataFrame:
    out = out_dir or work_dir(spark, "node-dropout")
    vertices, edges = load_graph(spark, data_dir)
    kept = G.renumber(G.drop_vertices(vertices, p, seed))
    kept.write.mode("overwrite").parquet(f"{out}/node_map")
    return G.induced_edges(edges, spark.read.parquet(f"{out}/node_map"))


def edge_dropout(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                 p: float = DROP_P) -> DataFrame:
    _, edges = load_graph(spark, data_dir)
    return G.drop_edges(edges.select("src", "dst"), p, seed)


def negative_edges(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    vertices, edges = load_graph(spark, data_dir)
    return G.negative_edges(edges.select("src", "dst"), vertices, seed)


def link_examples_of(vertices: DataFrame, edges: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    pos = edges.select("src", "dst", F.lit(1).alias("label"))
    neg = G.negative_edges(edges.select("src", "dst"), vertices, seed).select(
        "src", "dst", F.lit(0).alias("label"))
    return pos.unionByName(neg)


def link_examples(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    vertices, edges = load_graph(spark, data_dir)
    return link_examples_of(vertices, edges, seed)


def split_links_of(edges: DataFrame, seed: int = DEFAULT_SEED,
                   share: float = SUPERVISION_SHARE) -> DataFrame:
    """Exactly floor(share * E) random edges get role 'supervision', the rest 'message'."""
    keyed = edges.select("src", "dst", hash_u32(seed, "split_links", F.col("src"), F.col("dst")).alias("_h"))
    ranked = global_index(keyed, ["_h", "src", "dst"], "_r")
    n = edges.count()
    n_sup = math.floor(share * n)
    return ranked.select("src", "dst", F.when(F.col("_r") < n_sup, "supervision")
                         .otherwise("message").alias("role"))


def split_links(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    _, edges = load_graph(spark, data_dir)
    return split_links_of(edges, seed)


NODE_FEATURE_COLUMNS = ["train_items", "test_items", "train_label", "test_label", "seq_len"]


def node_features_of(vertices: DataFrame, edges: DataFrame, examples: DataFrame) -> DataFrame:
    deg = G.degrees(vertices, edges)
    return (vertices.join(examples.select("user_id", "user", *NODE_FEATURE_COLUMNS), "user_id")
            .join(deg, "user_id")
            .select("user_id", "user", *NODE_FEATURE_COLUMNS, "degree"))


def node_features(spark: SparkSession, data_dir: str) -> DataFrame:
    vertices, edges = load_graph(spark, data_dir)
    return node_features_of(vertices, edges, next_area_examples(spark, data_dir))


def shuffle_node_features_of(features: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Vertex i (by raw id) takes the features of the vertex at position i of a random order."""
    by_id = global_index(features.select("user_id"), ["user_id"], "_i")
    by_hash = G.random_permutation_rank(features.select("user_id", *NODE_FEATURE_COLUMNS),
                                        "user_id", seed, "shuffle_node_features", "_i")
    src = by_hash.withColumnRenamed("user_id", "source_user_id")
    return by_id.join(src, "_i").select("user_id", "source_user_id", *NODE_FEATURE_COLUMNS)


def shuffle_node_features(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return shuffle_node_features_of(node_features(spark, data_dir), seed)


def random_embeddings_of(vertices: DataFrame, seed: int = DEFAULT_SEED,
                         width: int = VECTOR_WIDTH) -> DataFrame:
    """Two control vectors per vertex: uniform in [0, 1) and values in {-1, 0}."""
    dims = F.sequence(F.lit(0), F.lit(width - 1))
    u = F.transform(dims, lambda i: uniform_bits(seed, "random_uniform", 24, F.col("user_id"), i)
                    .cast("float"))
    b = F.transform(dims, lambda i: (-(hash_u32(seed, "random_binary", F.col("user_id"), i) % 2))
                    .cast("float"))
    return vertices.select("user_id", F.explode(F.array(
        F.struct(F.lit("uniform").alias("kind"), u.alias("embedding")),
        F.struct(F.lit("binary").alias("kind"), b.alias("embedding")))).alias("k")).select(
        "user_id", "k.kind", "k.embedding")


def random_embeddings(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    vertices, _ = load_graph(spark, data_dir)
    return random_embeddings_of(vertices, seed)


# Reference SQL (DuckDB). GRAPH_SQL defines the clean check-ins, the vertices and the
# edges; each query appends its own statements.
GRAPH_SQL = """
WITH clean AS (
  SELECT DISTINCT checkin_id, user_id FROM checkins
  WHERE latitude IS NOT NULL AND NOT lower(CAST(latitude AS VARCHAR)) = 'nan'
    AND longitude IS NOT NULL AND NOT lower(CAST(longitude AS VARCHAR)) = 'nan' AND location_id IS NOT NULL
),
vertices AS (SELECT user_id FROM clean GROUP BY user_id HAVING count(*) >= 4),
edges AS (
  SELECT least(src, dst) AS src, greatest(src, dst) AS dst, count(*) AS n_rows
  FROM friendships
  WHERE src <> dst AND src IN (SELECT user_id FROM vertices) AND dst IN (SELECT user_id FROM vertices)
  GROUP BY 1, 2
),
both_dir AS (SELECT src, dst FROM edges UNION ALL SELECT dst, src FROM edges),
deg AS (SELECT v.user_id, count(b.dst) AS degree FROM vertices v LEFT JOIN both_dir b ON b.src = v.user_id
        GROUP BY v.user_id)"""

BUILD_GRAPH_SQL = GRAPH_SQL + "\nSELECT src, dst, n_rows FROM edges"

ADJACENCY_SQL = GRAPH_SQL + """
SELECT src AS user_id, list_sort(list(dst)) AS neighbours, CAST(count(*) AS INTEGER) AS degree
FROM both_dir GROUP BY src"""

GRAPH_SUMMARY_SQL = GRAPH_SQL + """
SELECT count(*) AS n_nodes, CAST(sum(degree) / 2 AS BIGINT) AS n_edges,
       count(*) FILTER (WHERE degree = 0) AS n_isolated,
       (SELECT count(DISTINCT src) FROM friendships
        WHERE src = dst AND src IN (SELECT user_id FROM vertices)) AS n_self_loops,
       CASE WHEN count(*) > 1 THEN sum(degree) / (count(*) * (count(*) - 1.0)) END AS density,
       min(degree) AS min_degree, max(degree) AS max_degree, avg(degree) AS mean_degree
FROM deg"""

CLUSTERING_SQL = GRAPH_SQL + """,
tri AS (
  SELECT a.src AS x, a.dst AS y, b.dst AS z FROM edges a JOIN edges b ON b.src = a.dst
  JOIN edges c ON c.src = a.src AND c.dst = b.dst
),
per_v AS (SELECT v, count(*) AS t FROM (SELECT x AS v FROM tri UNION ALL SELECT y FROM tri
                                        UNION ALL SELECT z FROM tri) GROUP BY v),
lc AS (SELECT d.user_id, d.degree, coalesce(p.t, 0) AS t,
              CASE WHEN d.degree >= 2 THEN coalesce(p.t, 0) / (d.degree * (d.degree - 1) / 2.0) END AS c
       FROM deg d LEFT JOIN per_v p ON p.v = d.user_id)
SELECT avg(c) AS avg_clustering, count(c) AS n_counted, (SELECT count(*) FROM tri) AS n_triangles FROM lc"""

ASSORTATIVITY_SQL = GRAPH_SQL + """,
pairs AS (SELECT CAST(ds.degree AS DOUBLE) AS x, CAST(dd.degree AS DOUBLE) AS y
          FROM both_dir b JOIN deg ds ON ds.user_id = b.src JOIN deg dd ON dd.user_id = b.dst)
SELECT CASE WHEN count(*) > 0 AND var_pop(x) > 1e-12 THEN corr(x, y) END AS assortativity,
       count(*) AS n_pairs FROM pairs"""

CONNECTED_COMPONENTS_SQL = GRAPH_SQL.replace("WITH clean", "WITH RECURSIVE clean", 1) + """,
reach(v, c) AS (
  SELECT user_id, user_id FROM vertices
  UNION
  SELECT b.dst, r.c FROM reach r JOIN both_dir b ON b.src = r.v
),
comp AS (SELECT v AS user_id, min(c) AS component FROM reach GROUP BY v)
SELECT user_id, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp"""


EDGE_DROPOUT_SQL = GRAPH_SQL + f"""
SELECT src, dst FROM edges
WHERE CAST(('0x' || substr(md5('{DEFAULT_SEED}:edge_dropout:' || src || ':' || dst), 1, 8)) AS BIGINT)
      / 4294967296.0 >= {DROP_P}"""

SPLIT_LINKS_SQL = GRAPH_SQL + f""",
ranked AS (SELECT src, dst, row_number() OVER (ORDER BY
    CAST(('0x' || substr(md5('{DEFAULT_SEED}:split_links:' || src || ':' || dst), 1, 8)) AS BIGINT), src, dst) - 1 AS r
  FROM edges)
SELECT src, dst, CASE WHEN r < floor({SUPERVISION_SHARE} * (SELECT count(*) FROM edges)) THEN 'supervision'
                      ELSE 'message' END AS role FROM ranked"""

NODE_DROPOUT_SQL = GRAPH_SQL + f""",
kept AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS new_id FROM vertices
         WHERE CAST(('0x' || substr(md5('{DEFAULT_SEED}:node_dropout:' || user_id), 1, 8)) AS BIGINT)
               / 4294967296.0 >= {DROP_P})
SELECT ks.new_id AS src, kd.new_id AS dst, e.src AS src_user_id, e.dst AS dst_user_id
FROM edges e JOIN kept ks ON ks.user_id = e.src JOIN kept kd ON kd.user_id = e.dst"""

NEGATIVE_EDGES_SQL = GRAPH_SQL + f""",
vidx AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS i FROM vertices),
drawn AS (SELECT src AS pos_src, dst AS pos_dst,
    CAST(('0x' || substr(md5('{DEFAULT_SEED}:negative_coin:' || src || ':' || dst), 1, 8)) AS BIGINT) % 2 AS coin,
    CAST(floor(CAST(('0x' || substr(md5('{DEFAULT_SEED}:negative_vertex:' || src || ':' || dst), 1, 8)) AS BIGINT)
               / 4294967296.0 * (SELECT count(*) FROM vertices)) AS BIGINT) AS i
  FROM edges)
SELECT pos_src, pos_dst, CASE WHEN coin = 0 THEN v.user_id ELSE pos_src END AS src,
       CASE WHEN coin = 0 THEN pos_dst ELSE v.user_id END AS dst
FROM drawn d JOIN vidx v ON v.i = d.i"""


LINK_EXAMPLES_SQL = f"""
WITH negatives AS ({NEGATIVE_EDGES_SQL}), positives AS ({BUILD_GRAPH_SQL})
SELECT src, dst, 1 AS label FROM positives UNION ALL SELECT src, dst, 0 FROM negatives"""

NODE_FEATURES_SQL = f"""
WITH examples AS ({NEXT_AREA_EXAMPLES_SQL}), degrees AS ({GRAPH_SQL} SELECT user_id, degree FROM deg)
SELECT user_id, "user", train_items, test_items, train_label, test_label, seq_len, degree
FROM examples JOIN degrees USING (user_id)"""

GRAPH_PROFILE_SQL = f"""
SELECT s.*, c.avg_clustering, a.assortativity, k.n_components, k.largest_component
FROM ({GRAPH_SUMMARY_SQL}) s, ({CLUSTERING_SQL}) c, ({ASSORTATIVITY_SQL}) a,
     (SELECT count(DISTINCT component) AS n_components, max(component_size) AS largest_component
      FROM ({CONNECTED_COMPONENTS_SQL})) k"""

INDUCED_SUBGRAPH_SQL = GRAPH_SQL + f""",
numbered AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS u FROM vertices),
drawn AS (SELECT user_id, row_number() OVER (ORDER BY
    CAST(('0x' || substr(md5('{DEFAULT_SEED}:split_users:' || u), 1, 8)) AS BIGINT), u) - 1 AS r FROM numbered),
train AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS new_id FROM drawn
          WHERE r < floor({TRAIN_SHARE} * (SELECT count(*) FROM vertices)))
SELECT a.new_id AS src, b.new_id AS dst, e.src AS src_user_id, e.dst AS dst_user_id
FROM edges e JOIN train a ON a.user_id = e.src JOIN train b ON b.user_id = e.dst"""


WALK_LIMIT = 10000


def random_walk_subgraph(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                         max_len: int = WALK_LIMIT, out_dir: str | None = None) -> DataFrame:
    """One self-avoiding random walk from the least vertex; writes its induced edges."""
    out = out_dir or work_dir(spark, "random-walk")
    vertices, edges = load_graph(spark, data_dir)
    ranked = G.ranked_neighbours(edges, seed, "random_walk")
    ranked.repartitionByRange("src").sortWithinPartitions("src", "h").write.mode("overwrite") \
        .parquet(f"{out}/ranked_neighbours")
    start = vertices.agg(F.min("user_id")).first()[0]
    path = G.self_avoiding_walk(f"{out}/ranked_neighbours", spark, int(start), max_len)
    walk = spark.createDataFrame([(i, int(u)) for i, u in enumerate(path)], "step int, user_id long")
    walk.write.mode("overwrite").parquet(f"{out}/walk")
    walk = spark.read.parquet(f"{out}/walk")
    node_map = walk.select("user_id", F.col("step").cast("long").alias("new_id"))
    G.induced_edges(edges, node_map).write.mode("overwrite").parquet(f"{out}/edges")
    return walk


BATCH_EDGES = 128
FANOUTS = [-1, 10, 5]


def edge_batches(edges: DataFrame, vertices: DataFrame, seed: int, size: int, negatives: float) -> DataFrame:
    """(batch, src, dst, label): edges in random order cut into batches of ``size``, with label 1.

    A share ``negatives`` of the edges adds a corrupted pair with label 0 to its batch.
    """
    keyed = edges.select("src", "dst", hash_u32(seed, "neighbourhood_batches", F.col("src"), F.col("dst")).alias("_h"))
    ranked = cut_lineage(global_index(keyed, ["_h", "src", "dst"], "_r").select(
        F.floor(F.col("_r") / size).cast("long").alias("batch"), "src", "dst", "_r"))
    drawn = ranked.where(F.floor((F.col("_r") + 1) * negatives) > F.floor(F.col("_r") * negatives))
    pairs = G.negative_edges(drawn.select("src", "dst"), vertices, seed + 1).join(
        drawn.select(F.col("src").alias("pos_src"), F.col("dst").alias("pos_dst"), "batch"), ["pos_src", "pos_dst"])
    columns = ["batch", "src", "dst", "label"]
    return ranked.withColumn("label", F.lit(1.0)).select(columns).unionByName(pairs.withColumn("label", F.lit(0.0)).select(columns))


def neighbourhoods(pairs: DataFrame, both: DataFrame, fanouts: list[int], seed: int) -> list[DataFrame]:
    """Per hop, the neighbours (batch, node, neighbour) sampled for the nodes that the hop before reached."""
    numbered, starts = G.number_neighbours(both)
    frontier, hops = pairs.select("batch", F.explode(F.array("src", "dst")).alias("node")).distinct(), []
    for hop, fanout in enumerate(fanouts, start=1):
        hops.append(cut_lineage(G.sample_neighbours(frontier, numbered, starts, fanout, seed, f"fanout{hop}")))
        frontier = hops[-1].select("batch", F.col("neighbour").alias("node")).distinct()
    return hops


def sample_neighborhoods(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                         batch_edges: int = BATCH_EDGES, fanouts=FANOUTS) -> DataFrame:
    """Mini-batch subgraphs for link training: (batch, hop, node, neighbour) rows.

    Supervision edges are shuffled into batches of ``batch_edges``; every batch also
    gets half as many negative pairs. The seed nodes are the ends of both. Neighbours
    come from the message edges alone, so no edge to be predicted is ever shown. Hop h
    takes, for every node reached at hop h - 1, all its neighbours (fanout -1) or
    ``fanout`` of them drawn without replacement; only the drawn ones are read.
    """
    vertices, edges = load_graph(spark, data_dir)
    roles = cut_lineage(split_links_of(edges, seed))
    pairs = edge_batches(roles.where(F.col("role") == "supervision"), vertices, seed, batch_edges, 0.5)
    both = G.both_directions(roles.where(F.col("role") == "message").select("src", "dst"))
    return reduce(DataFrame.unionByName, [h.select("batch", F.lit(hop).alias("hop"), "node", "neighbour")
                                          for hop, h in enumerate(neighbourhoods(pairs, both, fanouts, seed), start=1)])
