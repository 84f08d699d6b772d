"""Conversion of the exported per-user sequence file into training tables.

The export stores each user's areas and epoch seconds as JSON list text. Both columns
are parsed with ``from_json`` (no Python), rows whose lists do not parse, differ in
length or hold fewer than three events are set aside with a reason, and the valid
rows are cut into leave-last-out train and test windows. Augmentations used by
pre-training (event dropout, random slices, next-token windows) are array
expressions on those windows, with randomness from the keyed hash.

Run as a job::

    python -m locseq.plans.splits --input user_histories.parquet --output out_dir
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from locseq.functions.arrays import strict_json
from locseq.functions.hashing import uniform, uniform_int
from locseq.session import stored, work_dir
from locseq.sources.tables import USER_HISTORIES_SCHEMA, read_table

DEFAULT_SEED = 42
MIN_EVENTS = 3
DROPOUT_P = 0.01
N_SLICES = 3
SLICE_MIN, SLICE_MAX = 5, 500
WINDOW_MIN, WINDOW_MAX, WARMUP = 5, 100, 30
VALID_SHARE = 0.1


def parse_long_list(text: Column) -> Column:
    """JSON list text to array<bigint>; null when it is not a list of integers."""
    parsed = strict_json(text, "array<bigint>")
    return F.when(F.forall(parsed, lambda x: x.isNotNull()), parsed)


def parsed_histories(histories: DataFrame) -> DataFrame:
    """Histories with parsed ``items`` / ``times`` and a ``reason`` for invalid rows."""
    items = parse_long_list(F.col("location_id_bin"))
    times = parse_long_list(F.col("checkin_time"))
    df = histories.select("row_idx", "user_id", "location_id_bin", "checkin_time",
                          items.alias("items"), times.alias("times"))
    reason = (F.when(F.col("items").isNull(), "areas do not parse as a list of integers")
              .when(F.col("times").isNull(), "times do not parse as a list of integers")
              .when(F.size("items") != F.size("times"), "areas and times differ in length")
              .when(F.size("items") < MIN_EVENTS, "fewer than three events"))
    return df.withColumn("reason", reason)


def window_columns(items: str = "items", times: str = "times") -> list[Column]:
    # Guarded so that no row can make slice or element_at fail, whatever order the
    # optimizer gives to the validity filter and these projections.
    n = F.size(items)
    m = F.greatest(n - 2, F.lit(0))
    return [
        F.slice(items, 1, m).alias("train_items"),
        F.slice(times, 1, m).alias("train_times"),
        F.try_element_at(items, F.lit(-2)).alias("train_target"),
        F.slice(items, 2, m).alias("test_items"),
        F.slice(times, 2, m).alias("test_times"),
        F.try_element_at(items, F.lit(-1)).alias("test_target"),
        (n - 2).cast("int").alias("seq_len"),
    ]


def dataset_splits_of(histories: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows as train/test windows, quarantined rows with their reason)."""
    return windows_and_quarantine(parsed_histories(histories))


def windows_and_quarantine(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    valid = parsed.where(F.col("reason").isNull()).select("row_idx", "user_id", *window_columns())
    quarantine = parsed.where(F.col("reason").isNotNull()).select(
        "row_idx", "user_id", "location_id_bin", "checkin_time", "reason")
    return valid, quarantine


def write_splits(valid: DataFrame, quarantine: DataFrame, out: str) -> None:
    """Four Parquet tables, overwritten, plus the quarantine."""
    keys = ["row_idx", "user_id"]
    valid.select(*keys, F.col("train_items").alias("items"), F.col("train_times").alias("times"),
                 F.col("train_target").alias("target"), "seq_len") \
        .write.mode("overwrite").parquet(f"{out}/train_features")
    valid.select(*keys, F.col("test_items").alias("items"), F.col("test_times").alias("times"),
                 F.col("test_target").alias("target"), "seq_len") \
        .write.mode("overwrite").parquet(f"{out}/test_features")
    valid.select(*keys, F.array("train_target").alias("target")) \
        .write.mode("overwrite").parquet(f"{out}/train_targets")
    valid.select(*keys, F.array("test_target").alias("target")) \
        .write.mode("overwrite").parquet(f"{out}/test_targets")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")


OUTPUT_COLUMNS = ["row_idx", "user_id", "train_items", "train_times", "train_target",
                  "test_items", "test_times", "test_target", "seq_len"]


def convert_histories(histories: DataFrame, out: str) -> DataFrame:
    """Parse the histories once, write all split tables and return the windows."""
    parsed = stored(parsed_histories(histories), work_dir(histories.sparkSession, "parsed-histories"), "rows")
    valid, quarantine = windows_and_quarantine(parsed)
    write_splits(valid, quarantine, out)
    return valid.select(*OUTPUT_COLUMNS)


def make_dataset_splits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return convert_histories(read_table(spark, data_dir, "user_histories"), out_dir or work_dir(spark, "dataset-splits"))


def split_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid windows, without writing anything."""
    return dataset_splits_of(read_table(spark, data_dir, "user_histories"))[0]


def event_dropout_of(examples: DataFrame, p: float = DROPOUT_P, seed: int = DEFAULT_SEED) -> DataFrame:
    """Drop each training event independently with probability ``p``; order kept."""
    keep = F.transform(F.sequence(F.lit(0), F.size("train_items") - 1),
                       lambda i: uniform(seed, "event_dropout", F.col("row_idx"), i) >= F.lit(p))
    df = examples.select("row_idx", "train_items", "train_times", keep.alias("_keep"))
    items = F.filter("train_items", lambda x, i: F.element_at("_keep", i + 1))
    times = F.filter("train_times", lambda x, i: F.element_at("_keep", i + 1))
    return df.select("row_idx", items.alias("items"), times.alias("times")) \
             .withColumn("n_kept", F.size("items").cast("int"))


def event_dropout(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return event_dropout_of(split_examples(spark, data_dir), DROPOUT_P, seed)


def sample_slices_of(examples: DataFrame, seed: int = DEFAULT_SEED, count: int = N_SLICES,
                     lo: int = SLICE_MIN, hi: int = SLICE_MAX) -> DataFrame:
    """``count`` random contiguous slices of lo..min(hi, n - 1) events per row."""
    df = examples.select("row_idx", "train_items", "train_times",
                         F.explode(F.sequence(F.lit(1), F.lit(count))).alias("slice_no"))
    n = F.size("train_items")
    span = F.least(F.lit(hi), n - 1) - F.lit(lo) + 1
    length = F.when(n <= lo, n).otherwise(
        F.lit(lo) + uniform_int(seed, "slice_length", span, F.col("row_idx"), F.col("slice_no")))
    df = df.withColumn("_len", length.cast("int"))
    start = F.when(n <= lo, F.lit(0)).otherwise(
        uniform_int(seed, "slice_start", n - F.col("_len") + 1, F.col("row_idx"), F.col("slice_no")))
    df = df.withColumn("start", start.cast("int"))
    return df.select("row_idx", F.col("slice_no").cast("int"), "start",
                     F.slice("train_items", F.col("start") + 1, F.col("_len")).alias("items"),
                     F.slice("train_times", F.col("start") + 1, F.col("_len")).alias("times"))


def sample_slices(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return sample_slices_of(split_examples(spark, data_dir), seed)


def next_token_windows_of(examples: DataFrame, seed: int = DEFAULT_SEED, lo: int = WINDOW_MIN,
                          hi: int = WINDOW_MAX, warmup: int = WARMUP) -> DataFrame:
    """One random window of lo..hi events per row; every event after the first
    ``warmup`` events of the window is a next-area target of the events before it.

    ``targets[j]`` is the area at window position ``first_target + j`` (0-based), to be
    predicted from the window's events before it.
    """
    n = F.size("train_items")
    span = F.least(F.lit(hi), n) - F.lit(lo) + 1
    length = F.when(n <= lo, n).otherwise(F.lit(lo) + uniform_int(seed, "window_length", span, F.col("row_idx")))
    df = examples.select("row_idx", "train_items", "train_times", length.cast("int").alias("length"))
    start = F.when(n <= lo, F.lit(0)).otherwise(
        uniform_int(seed, "window_start", n - F.col("length") + 1, F.col("row_idx")))
    df = df.withColumn("start", start.cast("int"))
    items = F.slice("train_items", F.col("start") + 1, F.col("length"))
    times = F.slice("train_times", F.col("start") + 1, F.col("length"))
    first = F.lit(max(warmup, 1))
    df = df.select("row_idx", "start", "length", items.alias("items"), times.alias("times"),
                   first.cast("int").alias("first_target"))
    targets = F.when(F.col("first_target") < F.col("length"),
                     F.slice("items", F.col("first_target") + 1, F.col("length") - F.col("first_target"))
                     ).otherwise(F.array().cast("array<bigint>"))
    return df.withColumn("targets", targets).withColumn("n_targets", F.size("targets").cast("int"))


def next_token_windows(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return next_token_windows_of(split_examples(spark, data_dir), seed)


def read_splits_of(spark: SparkSession, out: str, seed: int = DEFAULT_SEED,
                   valid_share: float = VALID_SHARE) -> DataFrame:
    """Training, validation and inference inputs from written split tables.

    Training and validation rows come from the train features, a ``valid_share`` of
    users (by hash) held out for validation; inference reads the test features.
    Sequences shorter than three events are skipped.
    """
    tr = spark.read.parquet(f"{out}/train_features")
    te = spark.read.parquet(f"{out}/test_features")
    held = uniform(seed, "read_splits", F.col("user_id")) < F.lit(valid_share)
    train = tr.select(F.when(held, "valid").otherwise("train").alias("part"), "row_idx", "user_id",
                      "items", "times")
    infer = te.select(F.lit("inference").alias("part"), "row_idx", "user_id", "items", "times")
    return train.unionByName(infer).where(F.size("items") >= MIN_EVENTS).withColumn(
        "seq_len", F.size("items").cast("int"))


def read_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "dataset-splits")
    convert_histories(read_table(spark, data_dir, "user_histories"), out)
    return read_splits_of(spark, out)


MAKE_DATASET_SPLITS_SQL = """
WITH p AS (
  SELECT row_idx, user_id, TRY_CAST(location_id_bin AS BIGINT[]) AS items, TRY_CAST(checkin_time AS BIGINT[]) AS times
  FROM user_histories
),
v AS (SELECT * FROM p WHERE items IS NOT NULL AND times IS NOT NULL AND len(items) = len(times)
      AND len(items) >= 3 AND list_bool_and(list_transform(items, lambda x: x IS NOT NULL))
      AND list_bool_and(list_transform(times, lambda x: x IS NOT NULL)))
SELECT row_idx, user_id, list_slice(items, 1, len(items) - 2) AS train_items,
       list_slice(times, 1, len(times) - 2) AS train_times, items[len(items) - 1] AS train_target,
       list_slice(items, 2, len(items) - 1) AS test_items, list_slice(times, 2, len(times) - 1) AS test_times,
       items[len(items)] AS test_target, CAST(len(items) - 2 AS INTEGER) AS seq_len
FROM v
"""


def main(argv: list[str] | None = None) -> None:
    from locseq.session import build_session
    parser = argparse.ArgumentParser(description="Convert an exported sequence table into split tables.")
    parser.add_argument("--input", required=True, help="Parquet file or folder of the sequence export")
    parser.add_argument("--output", required=True, help="folder for the four split tables and the quarantine")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    histories = spark.read.schema(USER_HISTORIES_SCHEMA).parquet(args.input)
    convert_histories(histories, args.output)
    spark.stop()


if __name__ == "__main__":
    main()
