"""Corpus jobs over the tables ``documents``, ``labels`` and ``embeddings`` of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locseq.llm import (byte_bpe, fill_in_middle, languages, mixing, near_duplicates, passages, personal_data, quality,
                        secrets, sequence_model, top_k, toxicity)
from locseq.llm.words import in_fold
