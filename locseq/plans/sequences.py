"""Queries that reshape prepared per-user sequences for training and serving.

All of them are projections over one row per user with built-in array functions
(``slice``, ``filter``, ``transform``), so they run inside whole-stage code generation
without a shuffle. The only global quantities, the least and greatest event time
for the time bins, are one aggregate each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locseq.functions.arrays import head, right_pad
from locseq.functions.hashing import hash_u32
from locseq.operators.grid import approx_bin_edges, bin_by_edges
from locseq.operators.ids import global_index
from locseq.operators.sequences import history_by_bin as history_cube
from locseq.operators.sequences import time_bin, time_bin_edges
from locseq.plans.prepare import (PREPARE_SERVING_DATASET_SQL, load_clean_checkins,
                                  example_users, next_area_examples, serving_sequences)

DEFAULT_SEED = 42
TRUNCATIONS = [(30, "first"), (100, "first"), (64000, "last")]
N_TIME_EDGES = 12
REQUEST_LEN = 100
N_BINS = 12
N_CONTEXT = 128
PAD_LEN = 30
BATCH_SIZE = 64


def truncate_sequences_of(seqs: DataFrame, settings=TRUNCATIONS) -> DataFrame:
    """One row per user and (max_len, keep) setting with the kept events."""
    opts = F.array(*[F.struct(F.lit(n).alias("max_len"), F.lit(k).alias("keep")) for n, k in settings])
    s = seqs.select("user", "items", "times", F.explode(opts).alias("o")).select(
        "user", "items", "times", "o.max_len", "o.keep")

    def cut(c: str):
        return F.when(F.col("keep") == "first", F.slice(c, 1, F.col("max_len"))).otherwise(
            F.slice(c, F.greatest(F.size(c) - F.col("max_len") + 1, F.lit(1)),
                    F.least(F.size(c), F.col("max_len"))))

    return s.select("user", F.col("max_len").cast("int"), "keep", cut("items").alias("items"),
                    cut("times").alias("times")).withColumn("n", F.size("items").cast("int"))


def truncate_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return truncate_sequences_of(serving_sequences(spark, data_dir))


def global_time_edges(seqs: DataFrame, n_edges: int = N_TIME_EDGES) -> list[int]:
    row = seqs.agg(F.min(F.array_min("times")).alias("lo"), F.max(F.array_max("times")).alias("hi")).first()
    return time_bin_edges(int(row["lo"]), int(row["hi"]), n_edges)


def time_bins_of(seqs: DataFrame, n_edges: int = N_TIME_EDGES) -> DataFrame:
    edges = global_time_edges(seqs, n_edges)
    return seqs.select("user", F.transform("times", lambda t: time_bin(t, edges)).alias("bins"))


def time_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_bins_of(serving_sequences(spark, data_dir))


def request_payloads_of(seqs: DataFrame, length: int = REQUEST_LEN) -> DataFrame:
    edges = global_time_edges(seqs)
    items = head(F.col("items"), length)
    stamps = F.transform(head(F.col("times"), length), lambda t: time_bin(t, edges))
    out = seqs.select("user", items.alias("items"), stamps.alias("timestamps"))
    out = out.withColumn("seq_len", F.size("items").cast("int"))
    return out.withColumn("payload", F.to_json(F.struct("items", "timestamps", "seq_len", "user")))


def request_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_payloads_of(serving_sequences(spark, data_dir))


def history_by_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    payloads = request_payloads(spark, data_dir)
    return history_cube(payloads, "items", "timestamps", N_BINS, N_CONTEXT).select(
        "user", F.col("bin").cast("int"), "history")


def pad_sequences_of(examples: DataFrame, max_len: int = PAD_LEN) -> DataFrame:
    return examples.select(
        "user",
        right_pad(F.col("train_items"), max_len, "int").alias("train_padded"),
        right_pad(F.col("test_items"), max_len, "int").alias("test_padded"),
        right_pad(F.col("train_times"), max_len, "long").alias("train_times_padded"),
        right_pad(F.col("test_times"), max_len, "long").alias("test_times_padded"),
        "seq_len")


def pad_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return pad_sequences_of(next_area_examples(spark, data_dir))


def assign_batches_of(examples: DataFrame, seed: int = DEFAULT_SEED, size: int = BATCH_SIZE) -> DataFrame:
    """Rows in a random order (hash of the user, then user) cut into batches of ``size``."""
    keyed = examples.select("user", hash_u32(seed, "assign_batches", F.col("user")).alias("_h"))
    ranked = global_index(keyed, ["_h", "user"], "_pos")
    return ranked.select("user", F.floor(F.col("_pos") / size).cast("long").alias("batch"))


def assign_batches(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return assign_batches_of(example_users(spark, data_dir), seed)


def approx_grid_cells_of(clean: DataFrame, q: int = 15, accuracy: int = 20000) -> DataFrame:
    """Grid bins from approximate quantile edges: rank error below n / accuracy."""
    lat = approx_bin_edges(clean, "latitude", q, accuracy)
    lon = approx_bin_edges(clean, "longitude", q, accuracy)
    return clean.select("checkin_id", bin_by_edges(F.col("latitude"), lat).alias("lat_bin"),
                        bin_by_edges(F.col("longitude"), lon).alias("lon_bin"))


def approx_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_grid_cells_of(load_clean_checkins(spark, data_dir))


_SERVING = "(" + PREPARE_SERVING_DATASET_SQL + ")"
_BOUNDS = f"""
bounds AS (SELECT min(t) AS lo, max(t) AS hi FROM (SELECT unnest(times) AS t FROM s)),
edges AS (SELECT list(lo + (j * (hi + 1 - lo)) // 11 ORDER BY j) AS e FROM bounds, range(0, 12) r(j))"""

TRUNCATE_SEQUENCES_SQL = f"""
WITH s AS {_SERVING}
SELECT "user", 30 AS max_len, 'first' AS keep, list_slice(items, 1, 30) AS items,
       list_slice(times, 1, 30) AS times, CAST(len(list_slice(items, 1, 30)) AS INTEGER) AS n FROM s
UNION ALL SELECT "user", 100, 'first', list_slice(items, 1, 100), list_slice(times, 1, 100),
       CAST(len(list_slice(items, 1, 100)) AS INTEGER) FROM s
UNION ALL SELECT "user", 64000, 'last', list_slice(items, greatest(len(items) - 64000 + 1, 1), len(items)),
       list_slice(times, greatest(len(times) - 64000 + 1, 1), len(times)),
       CAST(least(len(items), 64000) AS INTEGER) FROM s
"""

TIME_BINS_SQL = f"""
WITH s AS {_SERVING}, {_BOUNDS.strip()}
SELECT "user", list_transform(times, lambda t: CAST(len(list_filter(e, lambda x: x <= t)) - 1 AS INTEGER)) AS bins
FROM s, edges
"""

REQUEST_PAYLOADS_SQL = f"""
WITH s AS {_SERVING}, {_BOUNDS.strip()},
p AS (SELECT "user", list_slice(items, 1, 100) AS items,
             list_transform(list_slice(times, 1, 100),
                            lambda t: CAST(len(list_filter(e, lambda x: x <= t)) - 1 AS INTEGER)) AS timestamps
      FROM s, edges)
SELECT "user", items, timestamps, CAST(len(items) AS INTEGER) AS seq_len,
       CAST(json_object('items', items, 'timestamps', timestamps, 'seq_len', CAST(len(items) AS INTEGER),
                        'user', "user") AS VARCHAR) AS payload
FROM p
"""

HISTORY_BY_BIN_SQL = f"""
WITH s AS {_SERVING}, {_BOUNDS.strip()},
p AS (SELECT "user", list_slice(items, 1, 100) AS items,
             list_transform(list_slice(times, 1, 100),
                            lambda t: CAST(len(list_filter(e, lambda x: x <= t)) - 1 AS INTEGER)) AS bins
      FROM s, edges),
c AS (SELECT "user", CAST(b AS INTEGER) AS bin,
             list_slice(items, greatest(len(list_filter(bins, lambda x: x <= b)) - 127, 1),
                        len(list_filter(bins, lambda x: x <= b))) AS h
      FROM p, range(0, 12) r(b))
SELECT "user", bin, list_concat(list_resize([]::INTEGER[], 128 - len(h), 0), h) AS history FROM c
"""

def _examples_sql() -> str:
    from locseq.plans.prepare import NEXT_AREA_EXAMPLES_SQL
    return "(" + NEXT_AREA_EXAMPLES_SQL + ")"


PAD_SEQUENCES_SQL = f"""
WITH x AS {_examples_sql()}
SELECT "user", list_resize(train_items, 30, 0) AS train_padded, list_resize(test_items, 30, 0) AS test_padded,
       list_resize(train_times, 30, 0) AS train_times_padded, list_resize(test_times, 30, 0) AS test_times_padded,
       seq_len
FROM x
"""

ASSIGN_BATCHES_SQL = f"""
WITH x AS {_examples_sql()}
SELECT "user", CAST((row_number() OVER (ORDER BY
    CAST(('0x' || substr(md5('{DEFAULT_SEED}:assign_batches:' || "user"), 1, 8)) AS BIGINT), "user") - 1) // 64
    AS BIGINT) AS batch
FROM x
"""
