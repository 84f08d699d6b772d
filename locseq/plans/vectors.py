"""Queries over pre-trained user vectors: selection, storage, joins and link scores.

Vectors stay ``array<float>`` columns and are joined by key; dot products use the
built-in ``aggregate(zip_with(...))`` in double precision. Within-batch retrieval
checks group by batch id, whose size is bounded by the producer (positions 0..127),
and compute the batch's distance matrix with NumPy inside one grouped task, emitting
only the pairs asked for.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locseq.functions.arrays import dot, has_nan
from locseq.functions.hashing import uniform_bits
from locseq.plans import graph as graph_plans
from locseq.plans.prepare import (area_events, next_area_examples, research_dataset,
                                  stored_clean_checkins)
from locseq.session import work_dir
from locseq.sources.tables import read_table

WIDTH = 128
DEFAULT_SEED = 42
MARGIN = 0.5
N_NEGATIVES = 5
RECALL_K = 2


def usable_vectors(batches: DataFrame, width: int = WIDTH) -> DataFrame:
    e = F.col("embedding")
    return batches.where(e.isNotNull() & (F.size(e) == width) & ~has_nan(e))


def first_embedding_of(batches: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per user, the usable vector with the least (batch, pos) in the table's last epoch."""
    last = batches.agg(F.max("epoch")).first()[0]
    rows = usable_vectors(batches.where(F.col("epoch") == F.lit(last)), width)
    best = F.min_by(F.struct("epoch", "batch", "pos", "embedding"), F.struct("batch", "pos"))
    return rows.groupBy("user_id").agg(best.alias("b")).select(
        "user_id", "b.epoch", "b.batch", "b.pos", "b.embedding")


def first_embedding_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_embedding_of(read_table(spark, data_dir, "vector_batches"))


def user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_embedding_per_user(spark, data_dir).select("user_id", "embedding")


def save_embeddings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write (user_id, embedding) as a Parquet table, overwriting, and read it back."""
    out = out_dir or work_dir(spark, "embeddings")
    user_vectors(spark, data_dir).write.mode("overwrite").parquet(f"{out}/embeddings")
    return load_embeddings(spark, f"{out}/embeddings")


def load_embeddings(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([T.StructField("user_id", T.LongType()),
                           T.StructField("embedding", T.ArrayType(T.FloatType()))])
    return spark.read.schema(schema).parquet(path)


def with_end_vectors(edges: DataFrame, vectors: DataFrame) -> DataFrame:
    v = vectors.select("user_id", "embedding")
    return (edges.join(v.select(F.col("user_id").alias("src"), F.col("embedding").alias("_vs")), "src")
            .join(v.select(F.col("user_id").alias("dst"), F.col("embedding").alias("_vd")), "dst"))


def score_links(spark: SparkSession, data_dir: str) -> DataFrame:
    _, edges = graph_plans.load_graph(spark, data_dir)
    e = with_end_vectors(edges.select("src", "dst"), user_vectors(spark, data_dir))
    return e.select("src", "dst", dot(F.col("_vs"), F.col("_vd")).alias("score"))


def edge_features(spark: SparkSession, data_dir: str) -> DataFrame:
    _, edges = graph_plans.load_graph(spark, data_dir)
    e = with_end_vectors(edges.select("src", "dst"), user_vectors(spark, data_dir))
    return e.select("src", "dst", F.concat("_vs", "_vd").alias("features"))


def link_metrics_of(examples: DataFrame, vectors: DataFrame) -> DataFrame:
    """BCE on dot-product logits and accuracy at logit 0, per label."""
    e = with_end_vectors(examples, vectors).withColumn("z", dot(F.col("_vs"), F.col("_vd")))
    z, y = F.col("z"), F.col("label").cast("double")
    loss = F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))
    correct = ((z > 0) == (F.col("label") == 1)).cast("double")
    return e.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("n"),
                                  F.avg(loss).alias("mean_loss"), F.avg(correct).alias("accuracy"))


def link_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    vertices, edges = graph_plans.load_graph(spark, data_dir)
    examples = graph_plans.link_examples_of(vertices, edges)
    return link_metrics_of(examples, user_vectors(spark, data_dir))


def attach_embeddings_of(examples: DataFrame, vectors: DataFrame, width: int = WIDTH) -> DataFrame:
    zeros = F.array_repeat(F.lit(0.0).cast("float"), width)
    j = examples.select("user", "user_id").join(vectors.select("user_id", "embedding"), "user_id", "left")
    return j.select("user", "user_id", F.coalesce("embedding", zeros).alias("embedding"),
                    F.col("embedding").isNotNull().alias("has_vector"))


def attach_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return attach_embeddings_of(next_area_examples(spark, data_dir), user_vectors(spark, data_dir))


def label_embeddings_of(vectors: DataFrame, research: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Vectors with the user's train and test targets as class ids (inner joins)."""
    voc = F.broadcast(vocabulary.select("item", "class_id"))
    t = (research.select("user_id", "target_train", "target_test")
         .join(voc.select(F.col("item").alias("target_train"), F.col("class_id").alias("train_class")),
               "target_train")
         .join(voc.select(F.col("item").alias("target_test"), F.col("class_id").alias("test_class")),
               "target_test"))
    return vectors.select("user_id", "embedding").join(t, "user_id").select(
        "user_id", "embedding", F.col("train_class").cast("int"), F.col("test_class").cast("int"))


def research_targets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    from locseq.plans.prepare import area_vocabulary
    seqs = research_dataset(spark, data_dir).sequences
    return seqs, area_vocabulary(seqs)


def label_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    seqs, vocab = research_targets(spark, data_dir)
    return label_embeddings_of(user_vectors(spark, data_dir), seqs, vocab)


PAIR_SCHEMA = "batch long, pos_a int, pos_b int, kind string, distance double, loss double"


def _unit(rows: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, norms, out=np.zeros_like(rows), where=norms > 0)


def _batch_pairs(key, pdf: pd.DataFrame, n_neg: int, margin: float) -> pd.DataFrame:
    pdf = pdf.sort_values("pos")
    pos = pdf["pos"].to_numpy()
    users = pdf["user_id"].to_numpy()
    x = _unit(np.stack(pdf["embedding"].to_numpy()).astype(np.float64))
    sq = (x * x).sum(axis=1)
    d = np.sqrt(np.maximum(sq[:, None] + sq[None, :] - 2.0 * x @ x.T, 0.0))
    same = users[:, None] == users[None, :]
    out = []
    ia, ib = np.nonzero(np.triu(same, k=1))
    for a, b in zip(ia, ib):
        out.append((key[0], int(pos[a]), int(pos[b]), "positive", float(d[a, b]), float(d[a, b] ** 2)))
    for a in range(len(pos)):
        others = np.nonzero(~same[a])[0]
        if len(others) == 0:
            continue
        # Least distance first, ties by lower position (rows are sorted by position).
        order = others[np.lexsort((pos[others], d[a, others]))][:n_neg]
        for b in order:
            out.append((key[0], int(pos[a]), int(pos[b]), "negative", float(d[a, b]),
                        float(max(0.0, margin - d[a, b]) ** 2)))
    return pd.DataFrame(out, columns=["batch", "pos_a", "pos_b", "kind", "distance", "loss"])


def contrastive_pairs_of(batches: DataFrame, n_neg: int = N_NEGATIVES, margin: float = MARGIN) -> DataFrame:
    rows = usable_vectors(batches).select("batch", "pos", "user_id", "embedding")
    return rows.groupBy("batch").applyInPandas(
        lambda key, pdf: _batch_pairs(key, pdf, n_neg, margin), PAIR_SCHEMA)


def contrastive_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return contrastive_pairs_of(read_table(spark, data_dir, "vector_batches"))


RECALL_SCHEMA = "batch long, n_rows long, recall double"


def _batch_recall(key, pdf: pd.DataFrame, k: int) -> pd.DataFrame:
    if len(pdf) < k + 1:
        return pd.DataFrame([], columns=["batch", "n_rows", "recall"])
    pdf = pdf.sort_values("pos")
    users = pdf["user_id"].to_numpy()
    pos = pdf["pos"].to_numpy()
    x = _unit(np.stack(pdf["embedding"].to_numpy()).astype(np.float64))
    sim = x @ x.T
    scores = []
    for a in range(len(pos)):
        others = np.array([b for b in range(len(pos)) if b != a])
        order = others[np.lexsort((pos[others], -sim[a, others]))][:k]
        scores.append(float(np.sum(users[order] == users[a])) / k)
    return pd.DataFrame([(key[0], len(pos), float(np.mean(scores)))], columns=["batch", "n_rows", "recall"])


def slice_recall_of(batches: DataFrame, k: int = RECALL_K) -> DataFrame:
    rows = usable_vectors(batches).select("batch", "pos", "user_id", "embedding")
    return rows.groupBy("batch").applyInPandas(lambda key, pdf: _batch_recall(key, pdf, k), RECALL_SCHEMA)


def slice_recall_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return slice_recall_of(read_table(spark, data_dir, "vector_batches"))


def xavier_bound(n_items: int, width: int) -> np.float32:
    """The float32 value nearest to sqrt(6 / (C + d)) that does not exceed it."""
    b = math.sqrt(6.0 / (n_items + width))
    bf = np.float32(b)
    return bf if float(bf) <= b else np.nextafter(bf, np.float32(0))


def init_item_embeddings_of(area_map: DataFrame, seed: int = DEFAULT_SEED, width: int = WIDTH) -> DataFrame:
    """Xavier-uniform vectors in [-b, b] per area, from the keyed hash (24-bit grid)."""
    n = area_map.count()
    b = float(xavier_bound(n, width))
    dims = F.sequence(F.lit(0), F.lit(width - 1))
    vec = F.transform(dims, lambda i: ((uniform_bits(seed, "item_embedding", 24, F.col("item"), i) * 2.0 - 1.0)
                                       * F.lit(b)).cast("float"))
    return area_map.select(F.col("item").cast("int"), vec.alias("embedding"))


def init_item_embeddings(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                         out_dir: str | None = None) -> DataFrame:
    out = out_dir or work_dir(spark, "item-embeddings")
    _, area_map = area_events(stored_clean_checkins(spark, data_dir))
    init_item_embeddings_of(area_map, seed).write.mode("overwrite").parquet(f"{out}/item_embeddings")
    return spark.read.parquet(f"{out}/item_embeddings")


FIRST_EMBEDDING_SQL = """
WITH u AS (SELECT * FROM vector_batches
           WHERE embedding IS NOT NULL AND len(embedding) = 128
             AND NOT list_bool_or(list_transform(embedding, lambda x: isnan(x)))
             AND epoch = (SELECT max(epoch) FROM vector_batches))
SELECT user_id, arg_min(epoch, (batch, pos)) AS epoch, arg_min(batch, (batch, pos)) AS batch,
       arg_min(pos, (batch, pos)) AS pos, arg_min(embedding, (batch, pos)) AS embedding
FROM u GROUP BY user_id
"""

_VEC = "(" + FIRST_EMBEDDING_SQL + ")"

SAVE_EMBEDDINGS_SQL = "SELECT user_id, embedding FROM " + _VEC


def _graph_sql() -> str:
    return graph_plans.GRAPH_SQL


SCORE_LINKS_SQL = _graph_sql() + f""",
v AS {_VEC}
SELECT e.src, e.dst, list_sum(list_transform(list_zip(a.embedding, b.embedding),
                                             lambda p: CAST(p[1] AS DOUBLE) * CAST(p[2] AS DOUBLE))) AS score
FROM edges e JOIN v a ON a.user_id = e.src JOIN v b ON b.user_id = e.dst
"""

EDGE_FEATURES_SQL = _graph_sql() + f""",
v AS {_VEC}
SELECT e.src, e.dst, list_concat(a.embedding, b.embedding) AS features
FROM edges e JOIN v a ON a.user_id = e.src JOIN v b ON b.user_id = e.dst
"""


def _attach_sql() -> str:
    from locseq.plans.prepare import NEXT_AREA_EXAMPLES_SQL
    return f"""
WITH x AS ({NEXT_AREA_EXAMPLES_SQL}), v AS {_VEC}
SELECT x."user", x.user_id, coalesce(v.embedding, list_resize([]::FLOAT[], 128, 0)) AS embedding,
       v.embedding IS NOT NULL AS has_vector
FROM x LEFT JOIN v USING (user_id)
"""


ATTACH_EMBEDDINGS_SQL = _attach_sql()


def _label_sql() -> str:
    from locseq.plans.prepare import PREPARE_RESEARCH_DATASET_SQL
    return f"""
WITH r AS ({PREPARE_RESEARCH_DATASET_SQL}), v AS {_VEC},
voc AS (SELECT item, CAST(row_number() OVER (ORDER BY item) - 1 AS INTEGER) AS class_id
        FROM (SELECT DISTINCT unnest(items) AS item FROM r))
SELECT v.user_id, v.embedding, a.class_id AS train_class, b.class_id AS test_class
FROM v JOIN r USING (user_id) JOIN voc a ON a.item = r.target_train JOIN voc b ON b.item = r.target_test
"""


LABEL_EMBEDDINGS_SQL = _label_sql()
