"""Declared schemas and readers for the input tables.

Every reader names its schema instead of trusting inference, so a malformed file fails
loudly and the Parquet scan can prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from locseq.session import prepare_session, table_path

CHECKINS_SCHEMA = T.StructType([
    T.StructField("checkin_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("checkin_time", T.TimestampType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("location_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

FRIENDSHIPS_SCHEMA = T.StructType([
    T.StructField("src", T.LongType()),
    T.StructField("dst", T.LongType()),
])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

USER_HISTORIES_SCHEMA = T.StructType([
    T.StructField("row_idx", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("location_id_bin", T.StringType()),
    T.StructField("checkin_time", T.StringType()),
])

VECTOR_BATCHES_SCHEMA = T.StructType([
    T.StructField("epoch", T.IntegerType()),
    T.StructField("batch", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

MODEL_WEIGHTS_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
])

LOG_LINES_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

BATCH_METRICS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("batch", T.IntegerType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("logged_at", T.TimestampType()),
])

SCHEMAS = {
    "checkins": CHECKINS_SCHEMA,
    "friendships": FRIENDSHIPS_SCHEMA,
    "local_friendships": FRIENDSHIPS_SCHEMA,
    "requests": REQUESTS_SCHEMA,
    "user_histories": USER_HISTORIES_SCHEMA,
    "vector_batches": VECTOR_BATCHES_SCHEMA,
    "model_weights": MODEL_WEIGHTS_SCHEMA,
    "result_logs": LOG_LINES_SCHEMA,
    "epoch_logs": LOG_LINES_SCHEMA,
    "batch_metrics": BATCH_METRICS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema, its timestamps as UTC."""
    prepare_session(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "checkins")


def read_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "friendships")
