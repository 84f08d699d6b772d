"""People that a user may know: the best link scores among those who are no friends yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locseq.operators.graph import both_directions
from locseq.operators.product_search import highest_products
from locseq.plans.graph import load_graph
from locseq.plans.vectors import user_vectors

N_SUGGESTIONS = 10


def suggest_friends_of(vectors: DataFrame, edges: DataFrame, n_suggestions: int = N_SUGGESTIONS) -> DataFrame:
    """The users without an edge to each user whose vectors (user_id, embedding) have the highest dot product."""
    friends = both_directions(edges).select(F.col("src").alias("id"), F.col("dst").alias("other"))
    found = highest_products(vectors.select(F.col("user_id").alias("id"), F.col("embedding").alias("vector")), friends, n_suggestions)
    return found.select(F.col("id").alias("user_id"), "rank", F.col("other").alias("friend_id"), "score")


def suggest_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten suggestions for every user of the friendship graph that has a pre-trained vector."""
    vertices, edges = load_graph(spark, data_dir)
    return suggest_friends_of(user_vectors(spark, data_dir).join(vertices, "user_id", "left_semi"), edges)
