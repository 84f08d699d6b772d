"""Graph-encoder queries: neighbour-mean and attention encoders over the friendship
graph, and infomax discriminator scores of clean against corrupted encodings.

Vertices start from their pre-trained vectors (zeros for users without one). Encoder
weights are drawn from a seed; training them is the job of the pre-training loops.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locseq.operators import gnn, rnn_train
from locseq.operators import graph as G
from locseq.operators.ids import global_index
from locseq.operators.rnn import in_range, score_examples
from locseq.plans import graph as graph_plans
from locseq.plans import vectors
from locseq.plans.training import N_ITEMS
from locseq.session import cut_lineage

WIDTH = 128
GAT_WIDTHS = [128, 74, 128, 128]
DEFAULT_SEED = 42


def vertex_states(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(vertex states (user_id, h), graph edges)."""
    verts, edges = graph_plans.load_graph(spark, data_dir)
    zeros = F.array_repeat(F.lit(0.0), WIDTH)
    v = verts.join(vectors.user_vectors(spark, data_dir), "user_id", "left").select(
        "user_id", F.coalesce(F.col("embedding").cast("array<double>"), zeros).alias("h"))
    return v, edges


def sequence_states(spark: SparkSession, data_dir: str, seed: int) -> tuple[DataFrame, DataFrame]:
    """(vertex states, graph edges), states being training windows under a seeded recurrence."""
    verts, edges = graph_plans.load_graph(spark, data_dir)
    examples = graph_plans.next_area_examples(spark, data_dir).where(in_range(F.col("train_items"), 0, N_ITEMS - 1))
    model = spark.sparkContext.broadcast(rnn_train.init_model(N_ITEMS, WIDTH, seed))
    states = score_examples(examples, model, "user_id", "train_items", ["state"])
    return cut_lineage(verts.join(states, "user_id", "left").select(
        "user_id", F.coalesce("state", F.array_repeat(F.lit(0.0), WIDTH)).alias("h"))), edges


def sage_encode(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    states, edges = vertex_states(spark, data_dir)
    return gnn.sage_encode(states, edges, gnn.sage_layers(WIDTH, seed)).select(
        "user_id", F.col("h").alias("encoding"))


def gat_encode(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    states, edges = vertex_states(spark, data_dir)
    return gnn.gat_encode(states, edges, gnn.gat_layers(GAT_WIDTHS, seed)).select(
        "user_id", F.col("h").alias("encoding"))


def shuffled_states(states: DataFrame, seed: int) -> DataFrame:
    """Vertex states permuted at random across vertices (feature-shuffling corruption)."""
    by_id = global_index(states.select("user_id"), ["user_id"], "_i")
    by_hash = G.random_permutation_rank(states, "user_id", seed, "infomax_shuffle", "_i").drop("user_id")
    return by_id.join(by_hash, "_i").select("user_id", "h")


def infomax_scores(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per vertex: discriminator scores of its clean and corrupted encodings; and the loss."""
    states, edges = sequence_states(spark, data_dir, seed)
    layers = gnn.gat_layers(GAT_WIDTHS, seed)
    clean = gnn.gat_encode(states, edges, layers)
    corrupted = gnn.gat_encode(shuffled_states(states, seed), edges, layers)
    w = gnn.seeded_matrix(np.random.default_rng(seed + 1), GAT_WIDTHS[-1], GAT_WIDTHS[-1])
    return gnn.infomax_scores(clean, corrupted, w)
