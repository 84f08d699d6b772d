"""Structured Streaming jobs: serving recommendation requests and maintaining per-user
check-in sequences from the ingest feed.

Both follow one pattern. The source is a file stream with a declared schema. A
stateful ``dropDuplicates`` on the record id (its state kept on disk and in the query's
checkpoint) lets every id through once over the life of the job, across retries,
late arrivals and restarts. Each micro-batch is then handled in ``foreachBatch`` by
the same DataFrame code as the batch jobs, and written to a folder named after the
micro-batch id with overwrite, so a micro-batch replayed after a failure replaces its
own output instead of adding to it. Progress and dedup state live under the
checkpoint folder; re-running the job with the same folders resumes where it stopped.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locseq.operators.checkins import clean_checkins, missing_reason
from locseq.plans import scoring
from locseq.session import work_dir
from locseq.sources.tables import CHECKINS_SCHEMA, REQUESTS_SCHEMA, table_path

BUCKET_ROWS = 200_000
MIN_BUCKETS, MAX_BUCKETS = 16, 8192
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
RESPONSE_COLUMNS = ["request_id", "user", "predicted_item", "recommendations", "response"]


def stream_source(path: str) -> str:
    """A file-stream source path for a table stored as one Parquet file or as a folder.

    File streams list a folder; a single file is named through a one-file glob whose
    folder part is the file's own folder.
    """
    import os
    if os.path.isfile(path.replace("file:", "", 1)):
        head, tail = os.path.split(path)
        return os.path.join(head, tail[:-1] + "[" + tail[-1] + "]")
    return path


def start_with_state_on_disk(writer):
    """Start a stream whose state lies in RocksDB, so that the ids seen need not fit in executor memory.

    The stream keeps a copy of the session's settings, which are then as before.
    """
    conf = writer._spark.conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return writer.start()
    finally:
        conf.unset(STATE_STORE) if before is None else conf.set(STATE_STORE, before)


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def recommend_stream_job(spark: SparkSession, source: str, model_dir: str, out: str,
                         seed: int = scoring.DEFAULT_SEED, max_files: int | None = None):
    """Start (or resume) the request stream; returns the running query.

    ``source`` is a folder (or file) of request Parquet files; ``model_dir`` holds the
    model and check-in tables. Responses go to ``out/responses``, invalid requests to
    ``out/quarantine``, progress to ``out/checkpoint``.
    """
    bc, model = scoring.broadcast_model(spark, model_dir)
    sectors_path = f"{out}/sectors"
    try:
        spark.read.parquet(sectors_path).limit(1).collect()
    except Exception:
        # Sectors are written once, partitioned by area, so each micro-batch reads only
        # the areas it predicted.
        scoring.sectors_table(spark, model_dir).write.mode("overwrite").partitionBy("item").parquet(sectors_path)
    sectors = spark.read.parquet(sectors_path).select("item", "place_idx", "latitude", "longitude")
    reader = spark.readStream.schema(REQUESTS_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(stream_source(source)).dropDuplicates(["request_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = scoring.parse_requests(batch, model.n_items)
        parsed.where(F.col("reason").isNotNull()).select("request_id", "received_at", "body", "reason") \
            .write.mode("overwrite").parquet(_batch_dir(f"{out}/quarantine", batch_id))
        valid = parsed.where(F.col("reason").isNull())
        recs = scoring.recommendations_of(valid, bc, sectors, seed).select(*RESPONSE_COLUMNS)
        recs.write.mode("overwrite").parquet(_batch_dir(f"{out}/responses", batch_id))

    return start_with_state_on_disk(stream.writeStream.foreachBatch(handle)
                                    .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True))


def read_responses(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/responses").select(*RESPONSE_COLUMNS)


def recommend_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Serve the whole request table as a stream to completion; return all responses."""
    out = out_dir or work_dir(spark, "recommend-stream")
    recommend_stream_job(spark, table_path(data_dir, "requests"), data_dir, out).awaitTermination()
    return read_responses(spark, out)


def sequence_rows(events: DataFrame) -> DataFrame:
    """One row per user: location ids and epoch seconds in (epoch_s, checkin_id) order."""
    seq = F.array_sort(F.collect_list(F.struct("epoch_s", "checkin_id", "location_id")))
    return events.groupBy("user_id").agg(seq.alias("_s"), F.count(F.lit(1)).cast("long").alias("n_checkins"),
                                         F.max("checkin_time").alias("last_checkin_time")).select(
        "user_id", F.transform("_s", lambda s: s["location_id"]).alias("location_ids"),
        F.transform("_s", lambda s: s["epoch_s"]).alias("times"), "n_checkins", "last_checkin_time")


def checkin_sequences_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same table computed in one batch over all check-ins."""
    from locseq.sources.tables import read_checkins
    return sequence_rows(clean_checkins(read_checkins(spark, data_dir)))


def bucket_count(spark: SparkSession, source: str, out: str, wanted: int | None = None) -> int:
    """The number of user buckets of the tables under ``out``.

    It is ``wanted``, or else follows from the rows that the feed holds at the first start,
    and is written down then, since later starts have to keep it.
    """
    path = f"{out}/layout"
    try:
        known = spark.read.schema("n_buckets int").parquet(path).first()
        if known:
            return known[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    if wanted is None:
        rows = spark.read.schema(CHECKINS_SCHEMA).parquet(source).count()
        wanted = min(MAX_BUCKETS, max(MIN_BUCKETS, rows // BUCKET_ROWS))
    spark.createDataFrame([(wanted,)], "n_buckets int").coalesce(1).write.mode("overwrite").parquet(path)
    return wanted


def checkin_stream_job(spark: SparkSession, source: str, out: str, n_buckets: int | None = None,
                       max_files: int | None = None):
    """Start (or resume) the check-in stream that keeps ``out/sequences`` current.

    Clean rows of each micro-batch are appended to an event table partitioned by user
    bucket; then only the buckets the micro-batch touched are rebuilt from their
    events and replaced in the sequence table (dynamic partition overwrite), so a late
    row lands at its time position and the files of other buckets stay as they are.
    There are enough buckets (:func:`bucket_count`) for a micro-batch of few users to
    read and write little more than their own histories.
    """
    n_buckets = bucket_count(spark, source, out, n_buckets)
    reader = spark.readStream.schema(CHECKINS_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(stream_source(source)).dropDuplicates(["checkin_id"])
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(n_buckets)).cast("int")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.withColumn("reason", missing_reason(batch)).where(F.col("reason").isNotNull()) \
            .write.mode("overwrite").parquet(_batch_dir(f"{out}/quarantine", batch_id))
        added = _batch_dir(f"{out}/events", batch_id)
        # a bucket's rows meet in one task, or every task would write a file for every bucket
        (clean_checkins(batch).withColumn("bucket", bucket).repartition("bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(added))
        batch.unpersist()
        touched = [r[0] for r in spark.read.schema("bucket int").parquet(added).distinct().collect()]
        if not touched:
            return
        events = spark.read.parquet(f"{out}/events").where(F.col("bucket").isin(touched))
        rebuilt = sequence_rows(events.drop("batch_id")).withColumn("bucket", bucket)
        (rebuilt.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(f"{out}/sequences"))

    return start_with_state_on_disk(stream.writeStream.foreachBatch(handle)
                                    .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True))


def read_sequences(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/sequences").drop("bucket")


def stream_checkins_to_sequences(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or work_dir(spark, "checkin-sequences")
    checkin_stream_job(spark, table_path(data_dir, "checkins"), out).awaitTermination()
    return read_sequences(spark, out)


STREAM_CHECKINS_TO_SEQUENCES_SQL = """
WITH clean AS (
  SELECT DISTINCT checkin_id, user_id, checkin_time, CAST(epoch(checkin_time) AS BIGINT) AS epoch_s,
         regexp_replace(location_id, '^\\s+|\\s+$', '', 'g') AS location_id
  FROM checkins
  WHERE latitude IS NOT NULL AND lower(CAST(latitude AS VARCHAR)) <> 'nan'
    AND longitude IS NOT NULL AND lower(CAST(longitude AS VARCHAR)) <> 'nan' AND location_id IS NOT NULL
)
SELECT user_id, list(location_id ORDER BY epoch_s, checkin_id) AS location_ids,
       list(epoch_s ORDER BY epoch_s, checkin_id) AS times, count(*) AS n_checkins,
       max(checkin_time) AS last_checkin_time
FROM clean GROUP BY user_id
"""
