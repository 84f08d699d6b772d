"""Scoring and evaluation with the saved next-area model.

Held-out examples are the test windows of the sequence-file splits whose areas all lie
in the model's id range. The model is validated before use, broadcast once, and
applied in Arrow batches; everything downstream (ranks to metrics, top-k rows, the
normalisation statistics, sampling places for recommendations) is Spark aggregates
and joins.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locseq.functions.arrays import strict_json
from locseq.functions.hashing import uniform_int
from locseq.operators.rnn import EPS, WEIGHT_NAMES, NextAreaModel, in_range, score_examples
from locseq.plans import splits
from locseq.session import cut_lineage, stored, work_dir
from locseq.sources.tables import read_table

CUTOFFS = [1, 5, 10, 20, 50, 100]
METRICS = ["hits", "map", "ndcg"]
DROP_LEVELS = [0, 5, 10, 15]
DEFAULT_SEED = 42
TOP_K = 10
N_PLACES = 10
USERS_PER_LOOKUP = 500


def validate_rows(rows) -> list[tuple]:
    """(name, present, n_values, valid, problem) for every expected weight.

    The model table has a fixed, data-independent size, so its rows are checked as
    collected, the same rows that are broadcast for scoring.
    """
    by_name: dict[str, list] = {}
    for r in rows:
        by_name.setdefault(r["name"], []).append(r)
    emb = by_name.get("item_embedding", [])
    shape = list(emb[0]["shape"]) if len(emb) == 1 and emb[0]["shape"] is not None \
        and len(emb[0]["shape"]) == 2 else None
    c, d = (shape[0], shape[1]) if shape else (None, None)
    expected = {
        "item_embedding": [c, d], "rnn.weight_ih": [d, d], "rnn.weight_hh": [d, d], "rnn.bias": [d],
        "norm.mean": [d], "norm.var": [d], "norm.weight": [d], "norm.bias": [d],
        "head.weight": [c, d], "head.bias": [c],
    }
    out = []
    for name in WEIGHT_NAMES:
        found = by_name.get(name, [])
        n_values = len(found[0]["weights"]) if found and found[0]["weights"] is not None else None
        problem = None
        if not found:
            problem = "missing"
        elif len(found) > 1:
            problem = "present more than once"
        elif shape is None:
            problem = "item_embedding has no two-dimensional shape"
        elif found[0]["shape"] is None or list(found[0]["shape"]) != expected[name]:
            problem = "shape does not match"
        elif math.prod(found[0]["shape"]) != n_values:
            problem = "value count does not match shape"
        else:
            values = np.asarray([np.nan if v is None else v for v in found[0]["weights"]], dtype=np.float64)
            if not np.all(np.isfinite(values)):
                problem = "non-finite value"
            elif name == "norm.var" and np.any(values < 0):
                problem = "negative variance"
        out.append((name, len(found) == 1, n_values, problem is None, problem))
    return out


CHECK_SCHEMA = "name string, present boolean, n_values long, valid boolean, problem string"


def model_checks(weights: DataFrame) -> DataFrame:
    """One row per expected weight: present, n_values, valid and the problem found."""
    return weights.sparkSession.createDataFrame(validate_rows(weights.collect()), CHECK_SCHEMA)


def load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_checks(read_table(spark, data_dir, "model_weights"))


def load_checked_model(weights: DataFrame) -> NextAreaModel:
    """The validated model, or an error naming every invalid entry (nothing is scored)."""
    rows = weights.collect()
    bad = [(name, problem) for name, _, _, valid, problem in validate_rows(rows) if not valid]
    if bad:
        raise ValueError("refusing to score with an invalid model: " +
                         "; ".join(f"{n}: {p}" for n, p in bad))
    return NextAreaModel.from_rows(rows)


def broadcast_model(spark: SparkSession, data_dir: str):
    model = load_checked_model(read_table(spark, data_dir, "model_weights"))
    return spark.sparkContext.broadcast(model), model


def test_examples(spark: SparkSession, data_dir: str, n_items: int) -> DataFrame:
    """Test windows (row_idx, items, times, target, seq_len) whose areas are all model ids."""
    ex = splits.split_examples(spark, data_dir)
    ok = (in_range(F.col("train_items"), 0, n_items - 1) & in_range(F.col("test_items"), 0, n_items - 1)
          & F.col("test_target").between(0, n_items - 1) & F.col("train_target").between(0, n_items - 1))
    return ex.where(ok).select("row_idx", "user_id", F.col("test_items").alias("items"),
                               F.col("test_times").alias("times"),
                               F.col("test_target").alias("target"), "seq_len")


def train_examples(spark: SparkSession, data_dir: str, n_items: int) -> DataFrame:
    ex = splits.split_examples(spark, data_dir)
    ok = (in_range(F.col("train_items"), 0, n_items - 1) & in_range(F.col("test_items"), 0, n_items - 1)
          & F.col("test_target").between(0, n_items - 1) & F.col("train_target").between(0, n_items - 1))
    return ex.where(ok).select("row_idx", "user_id", F.col("train_items").alias("items"),
                               F.col("train_times").alias("times"),
                               F.col("train_target").alias("target"), "seq_len")


def encode_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    bc, model = broadcast_model(spark, data_dir)
    ex = test_examples(spark, data_dir, model.n_items)
    return score_examples(ex, bc, "row_idx", "items", ["state"])


def batch_normalize_of(states: DataFrame, weight: list[float], bias: list[float]) -> DataFrame:
    """Per-dimension table-wide standardisation, then the saved scale and shift."""
    stats = (states.select(F.posexplode("state").alias("i", "x")).groupBy("i")
             .agg(F.avg("x").alias("m"), F.var_pop("x").alias("v")).collect())
    width = len(weight)
    mean = [0.0] * width
    var = [0.0] * width
    for r in stats:
        mean[r["i"]], var[r["i"]] = r["m"], r["v"]
    scale = [w / math.sqrt(v + EPS) for w, v in zip(weight, var)]
    params = F.array(*[F.struct(F.lit(m).alias("m"), F.lit(s).alias("s"), F.lit(b).alias("b"))
                       for m, s, b in zip(mean, scale, bias)])
    out = F.zip_with("state", params, lambda x, p: (x - p["m"]) * p["s"] + p["b"])
    return states.select("row_idx", out.alias("normalized"))


def batch_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    bc, model = broadcast_model(spark, data_dir)
    states = score_examples(test_examples(spark, data_dir, model.n_items), bc, "row_idx", "items", ["state"])
    return batch_normalize_of(cut_lineage(states), list(model.norm_weight), list(model.norm_bias))


def score_items(spark: SparkSession, data_dir: str) -> DataFrame:
    bc, model = broadcast_model(spark, data_dir)
    return score_examples(test_examples(spark, data_dir, model.n_items), bc, "row_idx", "items", ["scores"])


def top_k_items(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    bc, model = broadcast_model(spark, data_dir)
    top = score_examples(test_examples(spark, data_dir, model.n_items), bc, "row_idx", "items", ["top"], k=k)
    return top.select("row_idx", F.posexplode(F.arrays_zip("top_items", "top_scores")).alias("p", "z")).select(
        "row_idx", (F.col("p") + 1).cast("int").alias("rank"), F.col("z.top_items").alias("item"),
        F.col("z.top_scores").alias("score"))


def predict_item(spark: SparkSession, data_dir: str) -> DataFrame:
    bc, model = broadcast_model(spark, data_dir)
    return score_examples(test_examples(spark, data_dir, model.n_items), bc, "row_idx", "items", ["predicted"])


def metrics_from_ranks(ranks: DataFrame, by: list[str] | None = None, ks=CUTOFFS) -> DataFrame:
    """hits, MAP and NDCG at each cutoff: per-example values averaged with equal weight."""
    by = by or []
    r = F.col("rank")
    parts = []
    for k in ks:
        hit = (r <= k).cast("double")
        parts += [F.struct(F.lit("hits").alias("metric"), F.lit(k).alias("k"), hit.alias("v")),
                  F.struct(F.lit("map").alias("metric"), F.lit(k).alias("k"),
                           F.when(r <= k, 1.0 / r).otherwise(0.0).alias("v")),
                  F.struct(F.lit("ndcg").alias("metric"), F.lit(k).alias("k"),
                           F.when(r <= k, 1.0 / F.log2(r + 1.0)).otherwise(0.0).alias("v"))]
    long = ranks.select(*by, F.explode(F.array(*parts)).alias("m")).select(*by, "m.metric", "m.k", "m.v")
    return long.groupBy(*by, "metric", "k").agg(F.avg("v").alias("value"),
                                                F.count(F.lit(1)).cast("long").alias("n")).select(
        *by, "metric", F.col("k").cast("int").alias("k"), "value", "n")


def ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    bc, model = broadcast_model(spark, data_dir)
    ranks = score_examples(test_examples(spark, data_dir, model.n_items), bc, "row_idx", "items",
                           ["rank"], target="target")
    return metrics_from_ranks(ranks)


def cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    bc, model = broadcast_model(spark, data_dir)
    losses = score_examples(test_examples(spark, data_dir, model.n_items), bc, "row_idx", "items",
                            ["loss"], target="target")
    return losses.agg(F.avg("loss").alias("value"), F.count(F.lit(1)).cast("long").alias("n"))


def robustness_report(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Ranking metrics per drop level: each level removes that many uniformly chosen
    events from the original example (when it has more), drawn once per level."""
    bc, model = broadcast_model(spark, data_dir)
    ex = test_examples(spark, data_dir, model.n_items)
    levels = ex.withColumn("drop_level", F.explode(F.array(*[F.lit(d) for d in DROP_LEVELS])))
    keyed = levels.withColumn("_key", F.col("row_idx") * 64 + F.col("drop_level"))
    ranks = score_examples(keyed, bc, "_key", "items", ["rank"], target="target",
                           drop=("drop_level", "row_idx", seed))
    ranks = ranks.withColumn("drop_level", (F.col("_key") % 64).cast("int"))
    return metrics_from_ranks(ranks, ["drop_level"])


def embed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training input area replaced by its saved item vector; null when out of range.

    The vectors (one per model area) are broadcast and looked up in place, a few
    hundred users at a time, so no event is shuffled.
    """
    from locseq.plans.prepare import next_area_examples
    w = read_table(spark, data_dir, "model_weights").where(F.col("name") == "item_embedding").first()
    table = spark.sparkContext.broadcast(np.asarray(w["weights"], dtype=np.float64).reshape(tuple(w["shape"])))

    def run(batches):
        vectors = table.value
        for pdf in batches:
            for start in range(0, len(pdf), USERS_PER_LOOKUP):
                part = pdf.iloc[start:start + USERS_PER_LOOKUP]
                areas = [np.asarray(a, dtype=np.int64) for a in part["train_items"]]
                found = [list(vectors[a]) if np.all((a >= 0) & (a < len(vectors))) else None for a in areas]
                yield pd.DataFrame({"user": part["user"].to_numpy(), "vectors": pd.Series(found, dtype=object)})

    ex = next_area_examples(spark, data_dir).select("user", "train_items")
    return ex.mapInPandas(run, "user long, vectors array<array<double>>")


def metric_lines(report: DataFrame, run: int = 0, seed: int = 0) -> DataFrame:
    """The seven lines of a result log for one run, built from a ranking report."""
    vals = {(r["metric"], r["k"]): r["value"] for r in report.collect()}
    lines = [f"Try: {run}, Seed: {seed}"]
    for m in METRICS:
        for ks in (CUTOFFS[:4], CUTOFFS[4:]):
            lines.append(", ".join(f"{m}@{k}: {vals[(m, k)]:.6f}" for k in ks))
    spark = report.sparkSession
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(lines)], "line_no int, line string")


def write_metric_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ranking report as a result log text file; return its lines."""
    out = out_dir or work_dir(spark, "metric-log")
    lines = metric_lines(ranking_report(spark, data_dir))
    lines.orderBy("line_no").coalesce(1).select("line").write.mode("overwrite").text(f"{out}/result_log")
    return lines


# --- recommendations -------------------------------------------------------------

REQUEST_BODY = "struct<items: array<bigint>, timestamps: array<bigint>, seq_len: bigint, user: string>"


def parse_requests(requests: DataFrame, n_items: int) -> DataFrame:
    """Requests with parsed fields and a ``reason`` when invalid; repeated ids once."""
    body = strict_json(F.col("body"), REQUEST_BODY)
    df = requests.dropDuplicates(["request_id"]).select("request_id", "received_at", "body", body.alias("r"))
    # a number may be negative; a string may only hold digits
    number = strict_json(F.col("body"), "struct<user: bigint>")["user"]
    user = F.coalesce(number, F.when(F.col("r.user").rlike(r"^[0-9]+$"), F.col("r.user").try_cast("long")))
    items = F.col("r.items")
    reason = (F.when(F.col("body").isNull(), "no body")
              .when(F.col("r").isNull() | ~F.col("body").rlike(r"^[ \t\r\n]*\{"), "body is not a JSON object")
              .when(items.isNull(), "items missing or not a list of integers")
              .when(F.size(items) == 0, "items empty")
              .when(~in_range(items, 0, n_items - 1), "area outside the model's range")
              .when(F.col("r.seq_len").isNull(), "seq_len missing")
              .when((F.col("r.seq_len") < 1) | (F.col("r.seq_len") > F.size(items)), "seq_len out of range")
              .when(user.isNull(), "user is not an integer"))
    return df.select("request_id", "received_at", "body", F.col("r.items").alias("items"),
                     F.col("r.seq_len").cast("int").alias("seq_len"),
                     user.alias("user"),
                     reason.alias("reason"))


def sectors_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from locseq.plans.prepare import area_events, sector_places, stored_clean_checkins
    events, _ = area_events(stored_clean_checkins(spark, data_dir))
    return sector_places(events).select("item", "place_idx", "latitude", "longitude")


def recommendations_of(valid: DataFrame, model_bc, sectors: DataFrame, seed: int = DEFAULT_SEED,
                       n_places: int = N_PLACES) -> DataFrame:
    """Predicted area and ``n_places`` places drawn with replacement from its sector."""
    # Predictions feed both the draws and the final rows, so they are computed once.
    pred = score_examples(valid, model_bc, "request_id", "items", ["predicted"], length="seq_len")
    pred = cut_lineage(pred.join(valid.select("request_id", "user"), "request_id"))
    # At most one row per model area: the predicted areas and their sector sizes.
    predicted = [r[0] for r in pred.select("predicted_item").distinct().collect()]
    sectors = sectors.where(F.col("item").isin(predicted))
    counts = sectors.groupBy("item").agg(F.count(F.lit(1)).alias("_count"))
    with_count = pred.join(F.broadcast(counts.withColumnRenamed("item", "predicted_item")),
                           "predicted_item", "left")
    draws = with_count.where(F.col("_count").isNotNull()).select(
        "request_id", "predicted_item", F.explode(F.sequence(F.lit(0), F.lit(n_places - 1))).alias("j"), "_count")
    draws = draws.withColumn("place_idx", uniform_int(seed, "places", F.col("_count"), F.col("request_id"),
                                                      F.col("j")))
    placed = draws.join(sectors.withColumnRenamed("item", "predicted_item"), ["predicted_item", "place_idx"])
    lists = placed.groupBy("request_id").agg(F.array_sort(F.collect_list(
        F.struct("j", "latitude", "longitude"))).alias("_p"))
    recs = F.coalesce(F.transform("_p", lambda s: F.struct(s["latitude"].alias("latitude"),
                                                            s["longitude"].alias("longitude"))),
                      F.array().cast("array<struct<latitude:double,longitude:double>>"))
    out = with_count.join(lists, "request_id", "left").select(
        "request_id", "user", "predicted_item", recs.alias("recommendations"))
    return out.withColumn("response", F.to_json(F.struct("user", "recommendations")))


def recommend_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    seed: int = DEFAULT_SEED, sectors_path: str | None = None) -> DataFrame:
    """Answer every valid request; write the responses and the quarantined requests.

    ``sectors_path`` names the sectors table of ``prepare_serving_dataset``; without it
    the sectors are built from the check-ins first.
    """
    out = out_dir or work_dir(spark, "recommend-batch")
    bc, model = broadcast_model(spark, data_dir)
    parsed = parse_requests(read_table(spark, data_dir, "requests"), model.n_items)
    parsed.where(F.col("reason").isNotNull()).select("request_id", "received_at", "body", "reason") \
        .write.mode("overwrite").parquet(f"{out}/quarantine")
    valid = parsed.where(F.col("reason").isNull())
    sectors = (spark.read.parquet(sectors_path) if sectors_path
               else stored(sectors_table(spark, data_dir), work_dir(spark, "sectors"), "sectors"))
    recs = recommendations_of(valid, bc, sectors, seed)
    recs.write.mode("overwrite").parquet(f"{out}/responses")
    return spark.read.parquet(f"{out}/responses")

