"""Languages of documents as a mixture, estimated from letter n-grams.

Each run of letters has a likelihood under every language from the language's n-gram
counts. Expectation-maximisation finds the proportions of languages in a document, and
languages whose removal costs less likelihood than a penalty are dropped from it.

Texts without letters (null, empty, digits only) are ``und`` with score 0. Training rows
without text or language teach nothing; with no training row every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locseq.llm.words import Letters, chunks, map_texts, text_bytes

UNKNOWN = "und"
CONTEXT = 3
SLOT_BITS = 16


@dataclass
class LanguageModel:
    """Log-probabilities of hashed n-grams, one row per language."""

    languages: list[str]
    log_probability: np.ndarray


def count_grams(docs: DataFrame) -> DataFrame:
    """Occurrences of each n-gram slot per language: (lang, slot, n), over all of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for piece in chunks(batches):
            letters = Letters(piece.column("text"))
            slots = letters.slots(CONTEXT, 1, SLOT_BITS)
            names, codes = np.unique(piece.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            code = codes[letters.letter_doc]
            for i, name in enumerate(names.tolist()):
                counts[name] = counts.get(name, 0) + np.bincount(slots[code == i], minlength=1 << SLOT_BITS)
        for name, total in counts.items():
            slot = np.flatnonzero(total)
            yield pa.record_batch({"lang": pa.array([name] * len(slot), pa.string()), "slot": pa.array(slot, pa.int32()),
                                   "n": pa.array(total[slot], pa.int64())})

    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    return (known.select("lang", text_bytes()).mapInArrow(run, "lang string, slot int, n long")
            .groupBy("lang", "slot").agg(F.sum("n").alias("n")))


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn from every row that has text and language; the model has 2^16 slots per language."""
    counts = count_grams(docs).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), 1 << SLOT_BITS), 0.2)
    table[np.searchsorted(languages, counts["lang"]), counts["slot"]] += counts["n"]
    return LanguageModel(languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def proportions(evidence: np.ndarray, first: np.ndarray, penalty: float = 2.0, rounds: int = 12) -> np.ndarray:
    """Share of each language (rows) in each document (columns).

    ``evidence`` holds log-likelihoods, languages by letter runs; document d has the runs
    from ``first[d]`` up to the next document's, at least one.
    """
    n_langs, n_runs = evidence.shape
    sizes = np.diff(np.append(first, n_runs))
    doc = np.repeat(np.arange(len(first)), sizes)
    likelihood = np.exp(evidence - evidence.max(axis=0))
    share = np.full((n_langs, len(first)), 1 / n_langs, dtype=np.float32)

    def responsibility() -> np.ndarray:
        r = likelihood * share[:, doc]
        return r / np.maximum(r.sum(axis=0), 1e-30)

    def maximise(times: int) -> None:
        nonlocal share
        for _ in range(times):
            share = np.add.reduceat(responsibility(), first, axis=1) / sizes

    maximise(rounds)
    open_docs = np.ones(len(first), dtype=bool)
    for _ in range(n_langs - 1):
        # what a document's likelihood loses without its weakest remaining language
        weakest = np.where(share > 0, share, 2).argmin(axis=0)
        weight = share[weakest, np.arange(len(first))]
        r = responsibility()[weakest[doc], np.arange(n_runs)]
        loss = -np.add.reduceat(np.log(np.maximum(1 - r, 1e-7)), first) + sizes * np.log(np.maximum(1 - weight, 1e-7))
        open_docs &= (loss < penalty + np.log(sizes)) & (weight < 1)
        drop = np.flatnonzero(open_docs)
        share[weakest[drop], drop] = 0
        share /= share.sum(axis=0)
    maximise(3)
    return share


def predict_languages(docs: DataFrame, model: LanguageModel, columns: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` (largest share; ties to the first name), ``score`` (that share) and ``languages`` (the set)."""
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def compute(piece: pa.RecordBatch) -> dict:
        texts = piece.column("text")
        letters = Letters(texts)
        best = np.full(len(texts), len(names) - 1)
        score = np.zeros(len(texts))
        sets: list[list[str]] = [[] for _ in range(len(texts))]
        if len(names) > 1 and len(letters.at):
            slots = letters.slots(CONTEXT, 1, SLOT_BITS)
            evidence = np.stack([np.add.reduceat(row[slots], letters.run_first) for row in model.log_probability])
            docs_with, first = np.unique(letters.run_doc, return_index=True)
            share = proportions(evidence, first)
            best[docs_with], score[docs_with] = share.argmax(axis=0), share.max(axis=0)
            for d, column in zip(docs_with.tolist(), (share > 0).T):
                sets[d] = names[:-1][column].tolist()
            ascii_letters = np.zeros(len(texts), dtype=bool)
            ascii_letters[letters.letter_doc[letters.data[letters.at] < 128]] = True
            for d in docs_with[~ascii_letters[docs_with]].tolist():
                if not any(c.isalpha() for c in texts[d].as_py().decode("utf-8", "replace")):
                    best[d], score[d], sets[d] = len(names) - 1, 0.0, []
        return {"lang_pred": names[best], "score": np.clip(score, 0, 1), "languages": pa.array(sets, pa.list_(pa.string()))}

    return map_texts(docs, compute, "lang_pred string, score double, languages array<string>", columns)
