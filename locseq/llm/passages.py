"""Passages repeated over documents: select windows by seeds, compare them, and remove the later ones.

A repeated passage is a run of 13 or more words that also stands in a document with a
smaller id. Every window of 13 words has an anchor, the smallest hash of its five-word
runs, so two equal windows share their anchor. Only windows whose anchor more than one
document holds are compared, by their full hashes, and overlapping repeated windows make
one maximal passage. No pairs of documents are formed.

Only one document of each group of exact copies takes part; the others are removed whole.
Texts under 13 words, empty and null texts and rows without id keep all their words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locseq.llm.words import Texts, chunks, map_texts, text_bytes
from locseq.session import stored, work_dir

WINDOW, SEED = 13, 5
#: Anchors keep 48 bits: they only nominate windows, which are compared by their full hashes.
ANCHOR_SHIFT = np.uint64(16)


def windows_and_anchors(column: pa.Array) -> tuple[Texts, np.ndarray, np.ndarray, np.ndarray]:
    """The texts, and first word, hash and anchor of all their windows."""
    texts = Texts(column)
    words = texts.word_hashes()
    first, windows = texts.windows(words, WINDOW)
    seeds = np.full(len(words), np.iinfo(np.uint64).max, dtype=np.uint64)
    at, hashes = texts.windows(words, SEED)
    seeds[at] = hashes
    least, span, reach = seeds, WINDOW - SEED + 1, 1
    while reach < span:  # the least of twice as many seeds each time
        step = min(reach, span - reach)
        least = np.minimum(least[:len(least) - step], least[step:]) if len(least) > step else least[:0]
        reach += step
    return texts, first, windows, least[first] >> ANCHOR_SHIFT if len(first) else windows


def per_document(values: np.ndarray, doc: np.ndarray, count: int) -> pa.Array:
    """The distinct values of each document as one list per document."""
    order = np.lexsort((values, doc))
    values, doc = values[order], doc[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (doc[1:] != doc[:-1])
    ends = np.searchsorted(doc[new], np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values[new].view(np.int64)))


def words_digest(words: Iterable[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def seeds(piece: pa.RecordBatch) -> dict:
    """Word count, digest of the words, and the anchors of each text."""
    column = piece.column("text")
    texts, first, _, anchors = windows_and_anchors(column)
    return {"n_words": texts.n_words, "words_sha256": [words_digest(t.as_py().split()) for t in column],
            "anchors": per_document(anchors, texts.doc[first], len(column))}


def extensions(piece: pa.RecordBatch) -> dict:
    """The windows around each text's shared anchors."""
    texts, first, windows, anchors = windows_and_anchors(piece.column("text"))
    doc = texts.doc[first]
    bounds = np.searchsorted(doc, np.arange(texts.count + 1))
    keep = np.zeros(len(first), dtype=bool)
    for i, shared in enumerate(piece.column("row").field("shared")):
        part = slice(bounds[i], bounds[i + 1])
        keep[part] = np.isin(anchors[part], shared.values.to_numpy().view(np.uint64))
    return {"windows": per_document(windows[keep], doc[keep], texts.count)}


def removals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the words of each text that its repeated windows cover."""
    for piece in chunks(batches):
        texts, first, windows, _ = windows_and_anchors(piece.column("text"))
        bounds = np.searchsorted(texts.doc[first], np.arange(texts.count + 1))
        removed, whole, digests, spans = [], [], [], []
        for i, repeated in enumerate(piece.column("repeated")):
            part = slice(bounds[i], bounds[i + 1])
            starts = first[part][np.isin(windows[part], repeated.values.to_numpy().view(np.uint64))] - texts.first[i]
            edge = np.zeros(texts.n_words[i] + 1, dtype=np.int64)
            np.add.at(edge, starts, 1)
            np.add.at(edge, starts + WINDOW, -1)
            covered = np.cumsum(edge) > 0
            turns = np.flatnonzero(np.diff(np.concatenate([[False], covered]).astype(np.int8)))
            words = piece.column("text")[i].as_py().split()
            removed.append(int(covered.sum()))
            whole.append(words_digest(words))
            digests.append(words_digest(compress(words, ~covered[:-1])))
            spans.append(turns.tolist())
        yield pa.record_batch({"doc_id": piece.column("doc_id"), "words_sha256": pa.array(whole, pa.string()),
                               "removed": pa.array(removed, pa.int64()), "kept": pa.array(digests, pa.string()),
                               "passages": pa.array(spans, pa.list_(pa.int64()))})


def shared_anchors(rows: DataFrame) -> DataFrame:
    """(doc_id, shared): the anchors of each document that other rows hold too."""
    single = rows.select("doc_id", F.explode("anchors").alias("anchor"))
    common = single.groupBy("anchor").count().where("count > 1").select("anchor")
    return single.join(common, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("shared"))


def earlier_windows(found: DataFrame) -> DataFrame:
    """(doc_id, repeated): the windows of each document that a document with a smaller id holds."""
    single = found.select("doc_id", F.explode("windows").alias("window"))
    owners = single.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    return (single.join(owners.where("first < last").select("window", "first"), "window").where("first < doc_id")
            .groupBy("doc_id").agg(F.collect_set("window").alias("repeated")))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256, passages) of each row of ``docs``.

    ``kept_sha256`` is the digest of the remaining words joined by single spaces.
    ``passages`` lists where removed runs of words begin and end, in turn.
    """
    folder = work_dir(docs.sparkSession, "passages")
    rows = stored(map_texts(docs, seeds, "n_words long, words_sha256 string, anchors array<long>", ["doc_id"]), folder, "seeds")
    copies = rows.where(f"n_words >= {WINDOW}").groupBy("words_sha256").agg(F.min("doc_id").alias("original"))
    rows = rows.join(copies, "words_sha256", "left")

    # Texts are fetched twice, by the windows to find and by the words to remove; no copy of them is kept.
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    anchors = stored(shared_anchors(rows.where("doc_id = original")), folder, "anchors")
    found = stored(map_texts(texts.join(anchors, "doc_id"), extensions, "windows array<long>", ["doc_id", "shared"])
                   .select("doc_id", "windows").where("size(windows) > 0"), folder, "windows")
    repeats = stored(earlier_windows(found), folder, "repeats")
    trimmed = (texts.select("doc_id", text_bytes()).join(repeats, "doc_id")
               .mapInArrow(removals, "doc_id long, words_sha256 string, removed long, kept string, passages array<long>"))

    copy = F.coalesce(F.col("original") < F.col("doc_id"), F.lit(False))
    every = F.array(F.lit(0).cast("long"), F.col("n_words"))
    return (rows.select("doc_id", "words_sha256", "n_words", "original")
            .join(trimmed.dropDuplicates(["doc_id", "words_sha256"]), ["doc_id", "words_sha256"], "left")
            .select("doc_id", "n_words",
                    F.when(copy, F.col("n_words")).otherwise(F.coalesce("removed", F.lit(0))).alias("n_removed"),
                    F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept", "words_sha256")).alias("kept_sha256"),
                    F.when(copy, every).otherwise(F.coalesce("passages", F.array().cast("array<long>"))).alias("passages")))
