"""Hidden Markov language model over words, with exact likelihoods of whole texts.

Words are lower-cased (A-Z) and every text ends with one end token, which counts as a
word. Every word of the training texts has its own expected count in each state, kept in a
table. Texts are dealt into blocks of a few megabytes that name their distinct words once;
each Baum-Welch round joins the table to the blocks' words, and tasks return the expected
counts of their block, which Spark adds to the next table. The forward recursion, scaled
at each token, gives the likelihood of a text.

Each word has half an occurrence more than counted, spread over the states, and so has one
unseen word that stands for all others. Null and empty texts consist of the end token alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from locseq.llm.words import Texts, chunks, text_bytes
from locseq.session import stored, work_dir

STATES = 8
PASS_TOKENS = 1 << 19
#: Rounds end when one raises the mean log10 likelihood of a token by less.
TOLERANCE = 0.001
BLOCK_BYTES = 8 << 20
UNIT = 1000.0
END = np.uint64(0)
SUMS = [f"s{s}" for s in range(STATES)]
SUM_COLUMNS = ", ".join(f"{name} long" for name in SUMS)


def tokens_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in a row, each text closed by the end token, and the texts' lengths."""
    texts = Texts(column, lower=True)
    return np.insert(texts.word_hashes(), texts.first[1:], END), texts.n_words + 1


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): occurrences of every distinct word, by its hash, in all of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for piece in chunks(batches):
            new, n = np.unique(tokens_of(piece.column("text"))[0], return_counts=True)
            both, at = np.unique(np.concatenate([words, new]), return_inverse=True)
            words, counts = both, np.bincount(at, np.concatenate([counts, n]), minlength=len(both)).astype(np.int64)
            if len(words) > 1_000_000:
                yield pa.record_batch({"word": words.view(np.int64), "n": counts})
                words, counts = words[:0], counts[:0]
        yield pa.record_batch({"word": words.view(np.int64), "n": counts})

    return docs.select(text_bytes()).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def read_blocks(docs: DataFrame) -> DataFrame:
    """Texts in blocks: distinct words, all tokens as places among them, and the texts' ids and lengths.

    A block holds either held-out texts or training texts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chunks(batches, limit=BLOCK_BYTES):
            column = block.column("held_out")
            for held in column.unique():
                rows = block.filter(pc.equal(column, held) if held.is_valid else pc.is_null(column))
                parts = [tokens_of(piece.column("text")) for piece in chunks([rows])]
                words, tokens = np.unique(np.concatenate([hashes for hashes, _ in parts]), return_inverse=True)
                sizes = np.concatenate([n for _, n in parts])
                yield pa.record_batch({
                    "held_out": pa.array([held.as_py()], pa.bool_()), "doc_ids": pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                    "sizes": one_list(sizes.astype(np.int32)), "words": one_list(words.view(np.int64)), "tokens": one_list(tokens.astype(np.int32))})

    return (docs.select(F.col("doc_id").cast("long"), "held_out", text_bytes())
            .mapInArrow(run, "held_out boolean, doc_ids array<long>, sizes array<int>, words array<long>, tokens array<int>")
            .withColumn("block", F.monotonically_increasing_id()))


def one_list(values: np.ndarray) -> pa.Array:
    """A list column of one row."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


@dataclass
class HiddenMarkov:
    """Start, transition and emission probabilities; emissions are words by states."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    def log10_likelihood(self, flat: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Forward recursion over all sequences at once, the longest first; bounds delimit them in ``flat``."""
        sizes = np.diff(bounds)
        order = np.argsort(-sizes, kind="stable")
        starts, left = bounds[:-1][order], np.sort(sizes)
        total = np.zeros(len(sizes))
        state = np.broadcast_to(self.start, (len(sizes), len(self.start)))
        for t in range(int(sizes.max(initial=0))):
            n = len(sizes) - int(np.searchsorted(left, t, side="right"))
            state = (state[:n] @ self.move if t else state[:n]) * self.emit[flat[starts[:n] + t]]
            scale = state.sum(axis=1)
            total[:n] += np.log10(scale)
            state = state / scale[:, None]
        out = np.empty(len(sizes))
        out[order] = total
        return out

    def expected_counts(self, flat: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Expected starts, moves and emissions over whole sequences, and their log10 likelihood."""
        k = len(self.start)
        start, move, emit, total = np.zeros(k), np.zeros((k, k)), np.zeros_like(self.emit), 0.0
        sizes = np.diff(bounds)
        order = np.argsort(-sizes, kind="stable")
        order = order[:np.count_nonzero(sizes)]
        for part in np.split(order, np.flatnonzero(np.diff(np.cumsum(sizes[order]) // PASS_TOKENS)) + 1) if len(order) else []:
            # tokens in the order of their place in the sequence; those at place t are edges[t] to edges[t + 1]
            place = np.concatenate([np.arange(n) for n in sizes[part]])
            by_place = np.argsort(place, kind="stable")
            symbols = flat[(np.repeat(bounds[:-1][part], sizes[part]) + place)[by_place]]
            edges = np.concatenate([[0], np.cumsum(np.bincount(place))]).tolist()
            seen = self.emit[symbols]
            forward, scales = np.empty_like(seen), np.empty((len(seen), 1))
            state = np.broadcast_to(self.start, (len(part), k))
            for t, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                state = (state[:b - a] @ self.move if t else state) * seen[a:b]
                scales[a:b] = state.sum(axis=1, keepdims=True)
                state = np.divide(state, scales[a:b], out=forward[a:b])
            total += float(np.log10(scales).sum())
            seen /= scales
            after, back = np.ones((len(part), k)), self.move.T.copy()
            for t in range(len(edges) - 2, 0, -1):
                a, b = edges[t], edges[t + 1]
                ahead = seen[a:b] * after[:b - a]
                before = edges[t - 1]
                move += self.move * (forward[before:before + b - a].T @ ahead)
                forward[a:b] *= after[:b - a]
                after[:b - a] = ahead @ back
            forward[:edges[1]] *= after
            start += forward[:edges[1]].sum(axis=0)
            for s in range(k):
                emit[:, s] += np.bincount(symbols, forward[:, s], minlength=len(emit))
        return start, move, emit, total


def with_words(blocks: DataFrame, table: DataFrame) -> PandasCogroupedOps:
    """For each block, the rows of ``table`` for its words, and the block itself."""
    places = blocks.select(F.col("block").alias("home"), F.posexplode("words").alias("at", "word"))
    return places.join(table, "word").drop("word").groupBy("home").cogroup(blocks.groupBy("block"))


def values_of(found: pa.Table, names: list[str], n_words: int) -> np.ndarray:
    """The named columns by the word's place in its block; 0 for words that the table lacks."""
    values = np.zeros((n_words, len(names)))
    at = found["at"].to_numpy()
    for i, name in enumerate(names):
        values[at, i] = found[name].to_numpy()
    return values


def flat(block: pa.Table, name: str) -> np.ndarray:
    return block[name].combine_chunks().flatten().to_numpy()


@dataclass
class Rates:
    """What all words share: start and transition probabilities, tokens by state, number of distinct words."""

    start: np.ndarray
    move: np.ndarray
    tokens: np.ndarray
    distinct: int

    def model(self, counts: np.ndarray) -> HiddenMarkov:
        """The model of the words with these expected counts (in thousandths)."""
        extra = 0.5 / STATES
        return HiddenMarkov(self.start, self.move, (counts / UNIT + extra) / (self.tokens + extra * (self.distinct + 1)))


def first_counts(counts: DataFrame) -> DataFrame:
    """(word, s0, ...): each word's occurrences, dealt to the states in shares drawn by its hash."""
    draws = [-F.log((F.pmod(F.xxhash64("word", F.lit(s)), F.lit(1_000_000)) + 0.5) / 1_000_000) for s in range(STATES)]
    drawn = counts.select("word", "n", *[draw.alias(name) for draw, name in zip(draws, SUMS)])
    total = sum((F.col(name) for name in SUMS), F.lit(0.0))
    return drawn.select("word", *[F.round(UNIT * F.col("n") * F.col(name) / total).cast("long").alias(name) for name in SUMS])


def baum_welch_round(blocks: DataFrame, words: DataFrame, rates: Rates) -> DataFrame:
    """Expected counts (part, word, s0, ...) over all ``blocks``: of words in part 0, of starts and moves in part 1.

    The last row of part 1 has the log10 likelihood under the model of ``words`` and ``rates``.

    Counts travel as thousandths, so that their sum has no order.
    """
    def run(found: pa.Table, block: pa.Table) -> pa.Table:
        names = flat(block, "words")
        model = rates.model(values_of(found, SUMS, len(names)))
        start, move, emit, likelihood = model.expected_counts(flat(block, "tokens"), np.concatenate([[0], np.cumsum(flat(block, "sizes"))]))
        sums = np.rint(np.concatenate([emit, start[None], move, np.full((1, STATES), likelihood)]) * UNIT).astype(np.int64)
        others = len(sums) - len(names)
        return pa.table({"part": np.repeat(np.array([0, 1], np.int32), [len(names), others]), "word": np.concatenate([names, np.arange(others)]),
                         **{name: sums[:, s] for s, name in enumerate(SUMS)}})

    return (with_words(blocks, words).applyInArrow(run, f"part int, word long, {SUM_COLUMNS}")
            .groupBy("part", "word").agg(*[F.sum(name).alias(name) for name in SUMS]))


def state_totals(words: DataFrame) -> np.ndarray:
    return np.array(words.agg(*[F.sum(name) for name in SUMS]).first(), dtype=np.float64) / UNIT


def fit_model(blocks: DataFrame, counts: DataFrame, distinct: int, folder: str) -> tuple[DataFrame, Rates]:
    """Baum-Welch over all ``blocks``: the expected counts of every word, and the shared rates.

    Rounds go on until the likelihood of the texts hardly grows (``TOLERANCE``).
    """
    words = stored(first_counts(counts), folder, "first-counts")
    if not distinct:
        return words, Rates(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 1 / STATES), np.zeros(STATES), 0)
    rates = Rates(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES), state_totals(words), distinct)
    last = -np.inf
    for number in count():
        # the table before the last is written over
        sums = stored(baum_welch_round(blocks, words, rates), folder, f"counts-{number % 2}", replace=True)
        words = sums.where("part = 0").drop("part")
        shared = sums.where("part = 1").orderBy("word").select(*SUMS).toPandas().to_numpy() / UNIT
        likelihood, shared = shared[-1, 0], shared[:-1] + 1
        rates = Rates(shared[0] / shared[0].sum(), shared[1:] / shared[1:].sum(axis=1, keepdims=True), state_totals(words), distinct)
        if likelihood - last < TOLERANCE * rates.tokens.sum():
            return words, rates
        last = likelihood


def score_texts(docs: DataFrame, held_out) -> DataFrame:
    """Score every row of ``docs`` with a model of the rows where ``held_out`` is false.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (smoothed unigram) and score (the model), both log10 probabilities.
    """
    folder = work_dir(docs.sparkSession, "sequence-model")
    docs = docs.select("doc_id", "text").withColumn("held_out", held_out)
    counts = stored(count_words(docs.where("not held_out")), folder, "words")
    distinct, train_tokens = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    blocks = stored(read_blocks(docs), folder, "blocks", group_rows=1)
    words, rates = fit_model(blocks.where("not held_out"), counts, distinct, folder)

    def run(found: pa.Table, block: pa.Table) -> pa.Table:
        values = values_of(found, ["n", *SUMS], len(flat(block, "words")))
        tokens, sizes = flat(block, "tokens"), flat(block, "sizes").astype(np.int64)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        n = values[tokens, 0]
        base = np.log10((n + 0.5) / (train_tokens + 0.5 * (distinct + 1)))
        return pa.table({
            "doc_id": block["doc_ids"].combine_chunks().flatten(), "held_out": pa.array(block["held_out"].to_pylist() * len(sizes), pa.bool_()),
            "n_tokens": sizes, "n_known": np.add.reduceat((n > 0).astype(np.int64), bounds[:-1]),
            "train_tokens": np.full(len(sizes), train_tokens, dtype=np.int64), "base_score": np.add.reduceat(base, bounds[:-1]),
            "score": rates.model(values[:, 1:]).log10_likelihood(tokens, bounds)})

    return with_words(blocks, counts.join(words, "word")).applyInArrow(
        run, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
