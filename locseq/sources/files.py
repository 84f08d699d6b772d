"""File formats read and written around the jobs, each with a declared schema.

* check-in logs as headerless five-column TSV (user, time, latitude, longitude, venue);
* friendship edges as headerless TSV, CSV with a header, or space-separated lines;
* per-user sequences as CSV with JSON list cells, or as activity text lines
  ``user: item:time item:time``;
* experiment logs as folders of text files;
* lookup tables, embeddings and model weights as Parquet tables.

Readers never infer schemas, so a malformed file fails or yields nulls in the
columns declared, and the scans can prune columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locseq.session import cut_lineage

RAW_CHECKIN_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("checkin_time", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("location_id", T.StringType()),
])

EDGE_SCHEMA = T.StructType([T.StructField("src", T.LongType()), T.StructField("dst", T.LongType())])


def read_checkins_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless TSV check-ins; the ISO time becomes a UTC timestamp."""
    raw = spark.read.schema(RAW_CHECKIN_SCHEMA).option("sep", "\t").option("header", False).csv(path)
    return raw.withColumn("checkin_time", F.to_timestamp("checkin_time"))


def read_edges(spark: SparkSession, path: str, sep: str = "\t", header: bool = False) -> DataFrame:
    """Friendship edges from delimited text; with a header the first two columns are used."""
    if header:
        df = spark.read.option("sep", sep).option("header", True).csv(path)
        first, second = df.columns[-2:] if len(df.columns) > 2 else df.columns[:2]
        return df.select(F.col(f"`{first}`").cast("long").alias("src"), F.col(f"`{second}`").cast("long").alias("dst"))
    return spark.read.schema(EDGE_SCHEMA).option("sep", sep).option("header", False).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("header", True).csv(path)


def write_sequences_csv(seqs: DataFrame, path: str) -> None:
    """One row per user with its lists stored as JSON text."""
    seqs.select("user", F.to_json("items").alias("location_id_bin"), F.to_json("times").alias("checkin_time")) \
        .write.mode("overwrite").option("header", True).csv(path)


def read_sequences_csv(spark: SparkSession, path: str) -> DataFrame:
    """Inverse of :func:`write_sequences_csv`; list cells parsed with ``from_json``."""
    schema = T.StructType([T.StructField("user", T.LongType()), T.StructField("location_id_bin", T.StringType()),
                           T.StructField("checkin_time", T.StringType())])
    df = spark.read.schema(schema).option("header", True).csv(path)
    return df.select("user", F.from_json("location_id_bin", "array<int>").alias("items"),
                     F.from_json("checkin_time", "array<bigint>").alias("times"))


def write_activity_text(seqs: DataFrame, path: str) -> None:
    """Lines 'user: item:time item:time', no trailing space."""
    pairs = F.zip_with("items", "times", lambda i, t: F.concat(i.cast("string"), F.lit(":"), t.cast("string")))
    seqs.select(F.concat(F.col("user").cast("string"), F.lit(": "), F.array_join(pairs, " ")).alias("value")) \
        .write.mode("overwrite").text(path)


def read_activity_text(spark: SparkSession, path: str) -> DataFrame:
    from locseq.plans.prepare import parse_activity_text
    return parse_activity_text(spark.read.text(path))


def write_edge_list(edges: DataFrame, path: str) -> None:
    edges.select(F.concat_ws(" ", "src", "dst").alias("value")).write.mode("overwrite").text(path)


def read_edge_list(spark: SparkSession, path: str) -> DataFrame:
    parts = F.split(F.regexp_replace(F.col("value"), r"^\s+|\s+$", ""), r"\s+")
    return (spark.read.text(path).where(F.trim("value") != "")
            .select(F.element_at(parts, 1).cast("long").alias("src"), F.element_at(parts, 2).cast("long").alias("dst")))


def _decoded(path: Column) -> Column:
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def read_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines (file, line_no, line) of all text files below a folder, numbered from 1 in each file.

    Lines end with a line feed or a carriage return and a line feed. ``file`` is the path
    below the folder. A directory of part files counts as one file of its name, and one of a
    table partitioned by ``file`` has the name that is the partition's value. Large files
    are read in blocks by several tasks; each block's lines are counted first.
    """
    text = (spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
            .select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
                    F.monotonically_increasing_id().alias("at")))
    lines = cut_lineage(text)
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath().rstrip("/") + "/"
    below = F.substring_index(_decoded(F.col("path")), root, -1)
    name = F.regexp_replace(below, "(^|/)part-[^/]*$", "")
    name = F.when(name.startswith("file="), _decoded(F.substring(name, 6, 1 << 30))).otherwise(name)
    order = Window.partitionBy("file").orderBy("path", "block")
    blocks = (lines.groupBy("path", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).withColumn("file", name)
              .withColumn("before", F.sum("n").over(order) - F.col("n")))
    return lines.join(blocks, ["path", "block"]).select(
        "file", (F.col("before") + F.col("at") - F.col("first") + 1).cast("int").alias("line_no"),
        F.regexp_replace("value", "\r$", "").alias("line"))


def save_table(df: DataFrame, path: str) -> None:
    """Lookup tables (user map, area map, sectors), embeddings and model weights."""
    df.write.mode("overwrite").parquet(path)


def load_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


MODEL_SCHEMA = T.StructType([T.StructField("name", T.StringType()),
                             T.StructField("shape", T.ArrayType(T.IntegerType())),
                             T.StructField("weights", T.ArrayType(T.DoubleType()))])


def save_model(model, spark: SparkSession, path: str) -> None:
    """A next-area model as its weight table (name, shape, row-major weights)."""
    spark.createDataFrame(model.as_rows(), MODEL_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def load_model(spark: SparkSession, path: str):
    """The validated model from a weight table; fails on any invalid entry."""
    from locseq.plans.scoring import load_checked_model
    return load_checked_model(spark.read.schema(MODEL_SCHEMA).parquet(path))
