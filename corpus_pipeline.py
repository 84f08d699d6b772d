"""Corpus preparation in stages, each written to Parquet and read by the next.

Documents pass the toxicity filter, near-duplicate removal, masking of personal data and
mixing to target weights, and are encoded last. Every stage but the last returns the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from locseq.llm import stages
from locseq.llm.queries import read_documents
from locseq.session import work_dir

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.drop_near_duplicates),
    ("personal_data", stages.mask_personal_data),
    ("source_mixture", stages.mix),
    ("byte_bpe", stages.encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; the intermediate tables stay in the shared work folder."""
    docs = read_documents(spark, sf_dir)
    folder = work_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
