"""Toxicity of documents from two Kneser-Ney letter models, one per label.

Both models predict each letter from the start of its word, discount seen continuations
and fall back to one shared model of shorter contexts. A letter that neither has seen after
a context still tells how readily each label continues that context in new ways. Each word's log-likelihood ratio, the mean ratio per letter and the mean
excess per word are turned into a score by a logistic fit on labelled rows that were not
counted. Empty and null texts, and texts without letters, get the score of zero evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locseq.llm.words import Letters, chunks, labelled_sample, map_texts, text_bytes

LONG, SHORT = 5, 2
SLOT_BITS = 21
DISCOUNT = 0.75
MAX_LABELLED = 200_000
EXCESS = 2.0


@dataclass
class ToxicityModel:
    """Log-likelihood ratios by slot, and the logistic weights.

    ``ratio`` belongs to the counted letters after long contexts, ``new_ratio`` to any other
    letter after a counted context.
    """

    grams: np.ndarray
    ratio: np.ndarray
    contexts: np.ndarray
    new_ratio: np.ndarray
    weights: np.ndarray


def count_letters(labelled: DataFrame) -> pd.DataFrame:
    """Letter counts of both labels: one row per (long context + letter) slot, with its contexts."""
    parts = (("gram", LONG, 1), ("context", LONG, 0), ("short_gram", SHORT, 1), ("short_context", SHORT, 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in chunks(batches):
            letters = Letters(piece.column("text"))
            slots = {name: letters.slots(before, after, SLOT_BITS) for name, before, after in parts}
            toxic = piece.column("label").to_numpy()[letters.letter_doc]
            gram, at, inverse = np.unique(slots["gram"], return_index=True, return_inverse=True)
            yield pa.record_batch({
                **{name: pa.array(slots[name][at], pa.int32()) for name, _, _ in parts},
                "toxic": pa.array(np.bincount(inverse, toxic, minlength=len(gram)).astype(np.int64)),
                "ordinary": pa.array(np.bincount(inverse, 1 - toxic, minlength=len(gram)).astype(np.int64))})

    rows = labelled.select("label", text_bytes()).mapInArrow(
        run, "gram int, context int, short_gram int, short_context int, toxic long, ordinary long")
    return rows.groupBy("gram").agg(
        F.min("context").alias("context"), F.min("short_gram").alias("short_gram"),
        F.min("short_context").alias("short_context"), F.sum("toxic").alias("toxic"),
        F.sum("ordinary").alias("ordinary")).toPandas()


def letter_ratios(counts: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """log P(letter | context, toxic) - log P(letter | context, ordinary), as the tables of a model.

    The shared part of the probability of a letter not counted after its context is the
    same for both labels, so only the weights of that part are left of it.
    """
    followed = counts.groupby("short_gram")["gram"].transform("size")
    shared = followed / counts.groupby("short_context")["gram"].transform("size")
    logs, new_logs = [], []
    for label in ("toxic", "ordinary"):
        seen = counts[label]
        total = seen.groupby(counts["context"]).transform("sum")
        kinds = (seen > 0).groupby(counts["context"]).transform("sum")
        left = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        logs.append(np.log(np.maximum(seen - DISCOUNT, 0) / np.maximum(total, 1) + left * shared))
        new_logs.append(np.log(left))
    contexts, first = np.unique(counts["context"], return_index=True)
    new_ratio = (new_logs[0] - new_logs[1])[first]
    return counts["gram"].to_numpy(), (logs[0] - logs[1]).to_numpy(np.float32), contexts, new_ratio.astype(np.float32)


def evidence(texts: pa.Array, grams: np.ndarray, ratio: np.ndarray, contexts: np.ndarray, new_ratio: np.ndarray) -> np.ndarray:
    """Per text: mean ratio per letter, mean excess per word, and the strongest word's ratio."""
    letters = Letters(texts)
    out = np.zeros((len(texts), 3))
    if not len(letters.at) or not len(grams):
        return out
    counted, new = np.full(1 << SLOT_BITS, np.nan, dtype=np.float32), np.zeros(1 << SLOT_BITS, dtype=np.float32)
    counted[grams], new[contexts] = ratio, new_ratio
    each = counted[letters.slots(LONG, 1, SLOT_BITS)].astype(np.float64)
    other = np.isnan(each)
    each[other] = new[letters.slots(LONG, 0, SLOT_BITS)[other]]
    words = np.add.reduceat(each, letters.run_first)
    count = lambda of, weights=None: np.bincount(of, weights, minlength=len(texts))
    out[:, 0] = count(letters.letter_doc, each) / np.maximum(1, count(letters.letter_doc))
    out[:, 1] = count(letters.run_doc, np.maximum(words - EXCESS, 0)) / np.maximum(1, count(letters.run_doc))
    np.maximum.at(out[:, 2], letters.run_doc, words)
    return out


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Newton steps for logistic regression with a small ridge; the last weight is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w = w + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from documents with a toxic label, at most about ``max_labelled`` of them.

    Four fifths are counted and one fifth fits the logistic weights, so that these see
    the models on texts they have not counted.
    """
    sample = labelled_sample(labels, "toxic", max_labelled)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(5)) == 0
    counts = count_letters(rows.where(~calibrates))
    tables = letter_ratios(counts)
    seen = map_texts(rows.where(calibrates), lambda piece: dict(zip("abc", evidence(piece.column("text"), *tables).T)),
                     "a double, b double, c double", ["label"]).toPandas()
    if seen["label"].nunique() < 2:  # nothing to tell apart
        return ToxicityModel(*tables, np.array([0.0, 0.0, 1.0, -8.0]))
    return ToxicityModel(*tables, fit_logistic(seen[["a", "b", "c"]].to_numpy(), seen["label"].to_numpy()))


def score_toxicity(docs: DataFrame, model: ToxicityModel, columns: list[str] | None = None) -> DataFrame:
    """Add ``toxicity``, the probability that a text is toxic."""
    def compute(piece: pa.RecordBatch) -> dict:
        x = evidence(piece.column("text"), model.grams, model.ratio, model.contexts, model.new_ratio)
        return {"toxicity": 1 / (1 + np.exp(-np.clip(x @ model.weights[:3] + model.weights[3], -30, 30)))}

    return map_texts(docs, compute, "toxicity double", columns)
