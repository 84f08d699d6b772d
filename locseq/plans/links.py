"""Link prediction with a linear head on both users' vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locseq.functions.arrays import dot
from locseq.functions.hashing import uniform
from locseq.operators import graph as G
from locseq.operators.logistic import fit_logistic, mean_losses
from locseq.plans import graph as graph_plans
from locseq.plans.training import spread
from locseq.plans.vectors import WIDTH, user_vectors, with_end_vectors
from locseq.session import cut_lineage, work_dir
from locseq.sources.files import MODEL_SCHEMA

DEFAULT_SEED = 42
HELD_OUT = 0.2
PENALTIES = [0.01, 0.03, 0.1, 0.3, 1.0]


def labelled_links(edges: DataFrame, users: DataFrame, seed: int) -> DataFrame:
    """Each edge with label 1 and its corrupted pair with label 0; ``held`` marks the held-out edges' rows."""
    held = graph_plans.split_links_of(edges, seed, HELD_OUT).select(
        F.col("src").alias("pos_src"), F.col("dst").alias("pos_dst"), (F.col("role") == "supervision").alias("held"))
    negatives = G.negative_edges(edges, users, seed).withColumn("label", F.lit(0.0))
    same = edges.select(F.col("src").alias("pos_src"), F.col("dst").alias("pos_dst"), "src", "dst", F.lit(1.0).alias("label"))
    return same.unionByName(negatives).join(held, ["pos_src", "pos_dst"])


def fit_link_head_of(links: DataFrame, vectors: DataFrame, seed: int = DEFAULT_SEED) -> list[tuple]:
    """Weight and bias rows of a head fitted on the links that are not held out.

    A fifth of these edges, with their negative pairs, choose the penalty; all of them
    then fit the weights.
    """
    keys = ["pos_src", "pos_dst", "label"]
    rows = with_end_vectors(links.where(~F.col("held")), vectors).select(
        *keys, F.concat("_vs", "_vd").cast("array<double>").alias("features"),
        (uniform(seed, "penalty", F.col("pos_src"), F.col("pos_dst")) < 0.2).alias("check"))
    rows = spread(rows, keys)
    tried = fit_logistic(rows.where(~F.col("check")), 2 * WIDTH, PENALTIES)
    best = PENALTIES[int(mean_losses(rows.where("check"), tried).argmin())]
    weights = fit_logistic(rows, 2 * WIDTH, [best])[0]
    return [("link_head.weight", [1, 2 * WIDTH], weights[:-1].tolist()), ("link_head.bias", [1], weights[-1:].tolist())]


def score_pairs(links: DataFrame, vectors: DataFrame, head: DataFrame) -> DataFrame:
    """Add the head's logit ``score`` and the plain product ``dot_score`` to pairs (src, dst)."""
    weights = head.agg(*[F.max(F.when(F.col("name") == f"link_head.{n}", F.col("weights"))).alias(f"_{n}") for n in ("weight", "bias")])
    ends = with_end_vectors(links, vectors).join(F.broadcast(weights), on=F.lit(True))
    return ends.withColumn("score", dot(F.concat("_vs", "_vd"), F.col("_weight")) + F.get("_bias", F.lit(0))) \
        .withColumn("dot_score", dot(F.col("_vs"), F.col("_vd"))).drop("_vs", "_vd", "_weight", "_bias")


def fit_link_head(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, out_dir: str | None = None) -> DataFrame:
    """Fit the head on the friend network ``local_friendships`` and score its held-out edges.

    Writes the weights as a model table and returns one row per held-out edge: its logit
    and that of its negative pair, and the dot products of both for comparison.
    """
    out = out_dir or work_dir(spark, "link-head")
    vertices, edges = graph_plans.load_graph(spark, data_dir, "local_friendships")
    vectors = user_vectors(spark, data_dir)
    users = cut_lineage(vertices.join(vectors, "user_id", "left_semi"))
    known = cut_lineage(G.simple_edges(edges, users).select("src", "dst"))
    links = cut_lineage(labelled_links(known, users, seed))
    spark.createDataFrame(fit_link_head_of(links, vectors, seed), MODEL_SCHEMA).coalesce(1) \
        .write.mode("overwrite").parquet(f"{out}/link_head")
    scored = score_pairs(links.where("held"), vectors, spark.read.schema(MODEL_SCHEMA).parquet(f"{out}/link_head"))
    value = {(label, name): F.max(F.when(F.col("label") == label, F.col(name)))
             for label in (0.0, 1.0) for name in ("src", "dst", "score", "dot_score")}
    return scored.groupBy("pos_src", "pos_dst").agg(
        value[0.0, "src"].alias("negative_src"), value[0.0, "dst"].alias("negative_dst"),
        value[1.0, "score"].alias("score"), value[0.0, "score"].alias("negative_score"),
        value[1.0, "dot_score"].alias("dot_score"), value[0.0, "dot_score"].alias("negative_dot_score")) \
        .withColumnsRenamed({"pos_src": "src", "pos_dst": "dst"})
