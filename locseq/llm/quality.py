"""Text quality from rule statistics judged by an isolation forest.

Rule statistics are counted over whole texts. A forest of random splits isolates unusual
combinations after few splits; documents whose mean path is short are anomalies. The
limit is the one that best separates labelled good from bad documents. Both rest on
counts of all documents by their rates, which are few since rates have wide steps.

Null and empty texts have all statistics 0 and fail the base rules.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locseq.llm.words import Texts, map_texts, mix

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
EXTRA = ["n_upper", "n_marks", "n_lines"]
STATISTICS = ", ".join(f"{name} long" for name in COUNTS + EXTRA)
TREES, TREE_ROWS = 200, 256


def byte_set(of: str) -> np.ndarray:
    member = np.zeros(256, dtype=bool)
    member[list(of.encode())] = True
    return member


SYMBOLS = byte_set("#*$%&|<>")
UPPER = byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
MARKS = byte_set("!?\"'()[]{}=+/\\_~^`@:;-")
STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def count_lines(text: bytes) -> tuple[int, int]:
    """Lines with a word, and those of them that equal an earlier line of the text."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def rule_statistics(piece: pa.RecordBatch) -> dict:
    """The statistics of each text of a piece."""
    column = piece.column("text")
    texts = Texts(column)
    n_docs, data = len(column), texts.data

    def per_text(member: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(member[data])])[texts.offsets])

    characters = np.concatenate([[0], np.cumsum(STARTS_CHARACTER[data])])
    word_chars = np.bincount(texts.doc, characters[texts.ends] - characters[texts.starts], minlength=n_docs)
    hashes = texts.word_hashes()
    first, windows = texts.windows(hashes, 3)
    repeated = np.zeros(len(hashes), dtype=bool)
    if len(first):
        key = mix(windows + texts.doc[first].astype(np.uint64))
        order = np.argsort(key)
        same = key[order][1:] == key[order][:-1]
        twice = first[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]]
        for j in range(3):
            repeated[twice + j] = True
    n_lines, n_dup_lines = np.array([count_lines(t.as_py()) for t in column], dtype=np.int64).reshape(-1, 2).T
    return {
        "n_words": texts.n_words, "word_chars": word_chars.astype(np.int64), "n_symbols": per_text(SYMBOLS),
        "n_dup_lines": n_dup_lines, "n_lines": n_lines,
        "n_repeat_words": np.bincount(texts.doc, repeated, minlength=n_docs).astype(np.int64),
        "n_upper": per_text(UPPER), "n_marks": per_text(MARKS)}


def text_statistics(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Add the rule statistics of every whole text."""
    return map_texts(docs, rule_statistics, STATISTICS, columns)


def base_failed() -> Column:
    """Too short, or mostly made of repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def features(rows) -> np.ndarray:
    """Rates free of the text's length, in steps so wide that ordinary variation isolates no text.

    Ordinary texts have hardly any symbols, so their rate has the finest steps.
    """
    n = {name: np.asarray(rows[name], dtype=np.float64) for name in COUNTS + EXTRA}
    words, chars = np.maximum(n["n_words"], 1), np.maximum(n["word_chars"], 1)
    rates = np.column_stack([n["n_symbols"] / words, n["n_repeat_words"] / words, n["n_upper"] / chars,
                             n["n_marks"] / words, n["word_chars"] / words / 10, n["n_dup_lines"] / np.maximum(n["n_lines"], 1)])
    steps = np.array([20, 5, 5, 5, 5, 2])
    return np.floor(steps * rates) / steps


@dataclass
class Forest:
    """Complete binary trees of random splits; ``depth`` is the path length of each leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    depth: np.ndarray
    limit: float = 1.0

    @staticmethod
    def grow(x: np.ndarray, n: np.ndarray | None = None, trees: int = TREES, sample: int = TREE_ROWS, levels: int = 8,
             seed: int = 7) -> Forest:
        """Each tree isolates ``sample`` draws from the rows of ``x``, of which row i stands for ``n[i]`` documents (one, if not given)."""
        rng = np.random.default_rng(seed)
        feature = np.zeros((trees, 2 ** levels - 1), dtype=np.int64)
        threshold = np.full((trees, 2 ** levels - 1), np.inf)
        depth = np.zeros((trees, 2 ** levels))
        n = np.ones(len(x)) if n is None else n
        sample, share = int(min(sample, n.sum())), n / n.sum()
        for t in range(trees):
            open_nodes = [(0, 0, x[rng.choice(len(x), sample, p=share)])]
            while open_nodes:
                node, level, rows = open_nodes.pop()
                wide = np.flatnonzero(np.ptp(rows, axis=0) > 0) if len(rows) > 1 else []
                if level == levels or not len(wide):
                    # every leaf below an early end has its path length
                    below = levels - level
                    at = (node + 1) * 2 ** below - 2 ** levels
                    depth[t, at:at + 2 ** below] = level + mean_path(len(rows))
                    continue
                f = rng.choice(wide)
                cut = rng.uniform(rows[:, f].min(), rows[:, f].max())
                feature[t, node], threshold[t, node] = f, cut
                open_nodes += [(2 * node + 1, level + 1, rows[rows[:, f] <= cut]),
                               (2 * node + 2, level + 1, rows[rows[:, f] > cut])]
        return Forest(feature, threshold, depth / mean_path(sample))

    def anomaly(self, x: np.ndarray) -> np.ndarray:
        """2 to the minus mean path length, relative to that of ordinary rows; larger is odder."""
        total = np.zeros(len(x))
        levels = int(np.log2(self.depth.shape[1]))
        for feature, threshold, depth in zip(self.feature, self.threshold, self.depth):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(levels):
                node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > threshold[node])
            total += depth[node - len(feature)]
        return 2.0 ** (-total / len(self.depth))


def mean_path(n: int) -> float:
    """Mean length of an unsuccessful search in a binary tree of n rows."""
    return 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(max(n - 1, 0.01))


def best_limit(score: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The limit with the best balanced accuracy, halfway to the next higher score.

    ``good`` and ``bad`` are the numbers of documents with each score.
    """
    order = np.argsort(-score, kind="stable")
    s = score[order]
    caught = np.cumsum(bad[order]) / max(1, bad.sum()) - np.cumsum(good[order]) / max(1, good.sum())
    caught[:-1][s[1:] == s[:-1]] = -1
    at = int(caught.argmax())
    return float((s[at] + s[at + 1]) / 2) if at + 1 < len(s) else float(s[at])


def count_rates(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(rates, n, good, bad): how many documents that pass the base rules have the same ``features``, by label.

    Null ids and labels are left out; an id labelled twice takes its larger label.
    """
    def compute(piece: pa.RecordBatch) -> dict:
        found = rule_statistics(piece)
        rates = features(found)
        ends = np.arange(len(rates) + 1, dtype=np.int32) * rates.shape[1]
        return found | {"rates": pa.ListArray.from_arrays(pa.array(ends), pa.array(rates.ravel()))}

    label = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").cast("int").alias("label"))
    passed = map_texts(docs, compute, f"{STATISTICS}, rates array<double>", ["doc_id"]).where(~base_failed()).select("doc_id", "rates")
    return passed.join(label, "doc_id", "left").groupBy("rates").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("good"), F.count_if(F.col("label") == 0).alias("bad"))


def fit_quality(docs: DataFrame, labels: DataFrame) -> Forest:
    """Grow the forest on the rates of all documents and set its limit on all labelled ones.

    Documents that fail the base rules take no part. Without both kinds of label nothing
    counts as an anomaly.
    """
    rows = count_rates(docs, labels).orderBy("rates").toPandas()
    if not len(rows):
        return Forest.grow(np.zeros((2, 6)))
    x, n, good, bad = np.stack(rows["rates"]), *(rows[name].to_numpy(dtype=np.float64) for name in ("n", "good", "bad"))
    forest = Forest.grow(x, n)
    known = good + bad > 0
    if good.sum() and bad.sum():
        forest.limit = best_limit(forest.anomaly(x[known]), good[known], bad[known])
    return forest


def judge_quality(docs: DataFrame, forest: Forest, columns: list[str] | None = None) -> DataFrame:
    """Add the rule statistics and ``anomaly``, the forest's score of each whole text."""
    def compute(piece: pa.RecordBatch) -> dict:
        found = rule_statistics(piece)
        return found | {"anomaly": forest.anomaly(features(found))}

    return map_texts(docs, compute, f"{STATISTICS}, anomaly double", columns)
