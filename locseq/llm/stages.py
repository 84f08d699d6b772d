"""Stages of the corpus pipeline: functions of (spark, docs, data_dir) that return documents."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locseq.llm import byte_bpe, mixing, near_duplicates, personal_data, toxicity
from locseq.session import table_path

TOXIC = 0.7
SHINGLE_WORDS = 5


def packed(docs: DataFrame, *beside: str) -> DataFrame:
    """Documents as one column ``document``, out of reach of the names that operators add, and the columns they read."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), *beside)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.7, repeated rows and null or empty texts included."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(table_path(data_dir, "labels")))
    scored = toxicity.score_toxicity(packed(docs, "text"), model, ["document"])
    return scored.where(F.col("toxicity") < TOXIC).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares most five-word shingles, and every row without id."""
    others = near_duplicates.near_duplicates(docs, SHINGLE_WORDS).where("doc_id <> component_id").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(others, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.select(docs.columns).unionByName(docs.where("doc_id is null"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with their personal data masked."""
    return personal_data.mask_personal_data(docs, personal_data.fit_field(docs))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document as often as the source mixture takes it, to the nearest whole repetition.

    Documents without words, null texts among them, are never taken.
    """
    sized = packed(docs, "doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    taken = mixing.mix_sources(sized).select("document", F.explode(F.when(times > 0, F.sequence(F.lit(1), times))))
    return taken.select("document.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, the character offset of each token, and the text that the ids decode to.

    A null text counts as empty and has no tokens; repeated rows are encoded alike.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode_texts(docs, byte_bpe.read_ranks(path), ["doc_id", "source"], decode=True)
