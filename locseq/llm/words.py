"""Words, lines and n-gram hashes of many texts at once, as flat NumPy arrays.

A task receives texts in Arrow batches as UTF-8 bytes. ``chunks`` cuts a batch into
pieces of a few megabytes, so that working arrays stay small however long the batch is;
a single longer text is a piece of its own. A word is a run of bytes other than ASCII
white space (``[^\\x20\\x09-\\x0D]+``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C13)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}


def text_bytes(name: str = "text") -> Column:
    """The text column as UTF-8 bytes; null becomes empty."""
    return F.coalesce(F.col(name), F.lit("")).cast("binary").alias("text")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The powers 0 to n of an odd base, modulo 2^64; kept for later calls."""
    known = _powers.get(int(base))
    if known is None or len(known) <= n:
        steps = np.full(n + 1, base, dtype=np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if n <= 2 * CHUNK_BYTES:
            _powers[int(base)] = known
    return known


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Row slices of the batches, each holding at most ``limit`` bytes of text or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(np.diff(offsets_of(batch.column(column))))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def offsets_of(column: pa.Array) -> np.ndarray:
    """Byte offsets of a binary column's values in its data buffer."""
    return np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)


class Texts:
    """The words of one chunk of texts.

    ``data`` holds the bytes of all texts, ``offsets`` where each begins; word w covers
    ``data[starts[w]:ends[w]]``, belongs to text ``doc[w]``, and the words of text d are
    ``first[d]`` to ``first[d + 1]``.
    """

    def __init__(self, column: pa.Array, lower: bool = False):
        offsets = offsets_of(column)
        buffer = column.buffers()[2]
        data = np.frombuffer(buffer, dtype=np.uint8)[offsets[0]:offsets[-1]] if buffer else np.zeros(0, np.uint8)
        self.data = _LOWER[data] if lower else data
        self.offsets = offsets - offsets[0]
        self.count = len(column)
        inside = np.zeros(len(data) + 2, dtype=np.int8)
        inside[1:-1] = ~_SPACE[data]
        edge = np.diff(inside)
        begins, stops = edge[:-1] == 1, edge[1:] == -1
        # a word also begins where a text does, and ends where the text ends
        inner = self.offsets[(self.offsets > 0) & (self.offsets < len(data))]
        split = inner[(inside[inner] == 1) & (inside[inner + 1] == 1)]
        begins[split] = True
        stops[split - 1] = True
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.n_words = np.diff(self.first)
        self.doc = np.repeat(np.arange(self.count), self.n_words)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte span, equal for equal bytes wherever they stand."""
        n = len(self.data)
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * powers(_BASE, n)[:n], out=total[1:])
        return mix((total[ends] - total[starts]) * powers(_INVERSE, n)[starts])

    def word_hashes(self) -> np.ndarray:
        return self.span_hashes(self.starts, self.ends)

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words inside one text."""
        n = len(hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        total = hashes[:n].copy()
        for j in range(1, size):
            total *= _BASE
            total += hashes[j:n + j]
        inside = self.doc[:n] == self.doc[size - 1:]
        return np.flatnonzero(inside), mix(total[inside])


_LETTERS = np.full(256, 32, dtype=np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


class Letters(Texts):
    """The letters of one chunk of texts, lower-cased, in runs that no other character breaks.

    Bytes above ASCII count as letters. ``at`` is each letter's place, ``begin`` where its
    run starts, ``letter_doc`` its text; runs start at the letters numbered ``run_first``
    and belong to the texts ``run_doc``.
    """

    def __init__(self, column: pa.Array):
        offsets = offsets_of(column)
        buffer = column.buffers()[2]
        data = np.frombuffer(buffer, dtype=np.uint8)[offsets[0]:offsets[-1]] if buffer else np.zeros(0, np.uint8)
        self.data = _LETTERS[data]
        self.offsets = offsets - offsets[0]
        self.count = len(column)
        letter = self.data != 32
        opens = letter.copy()
        opens[1:] &= ~letter[:-1]
        edges = self.offsets[self.offsets < len(data)]
        opens[edges] |= letter[edges]
        self.at = np.flatnonzero(letter)
        begins = np.flatnonzero(opens)
        self.run_first = np.searchsorted(self.at, begins)
        self.begin = np.repeat(begins, np.diff(np.append(self.run_first, len(self.at))))
        self.letter_doc = np.repeat(np.arange(self.count), np.diff(np.searchsorted(self.at, self.offsets)))
        self.run_doc = self.letter_doc[self.run_first]

    def slots(self, before: int, after: int, bits: int) -> np.ndarray:
        """A hash slot per letter for the run's bytes from ``before`` letters back to ``after`` on.

        ``after`` is 1 to include the letter itself and 0 for its context alone. Whether
        the run starts inside the span is part of the hash.
        """
        start = np.maximum(self.begin, self.at - before)
        anchored = (start == self.begin).astype(np.uint64) + np.uint64(2 * after)
        return (mix(self.span_hashes(start, self.at + after) + anchored) >> np.uint64(64 - bits)).astype(np.int64)


def map_texts(docs: DataFrame, compute: Callable[[pa.RecordBatch], dict], results: str,
              columns: list[str] | None = None) -> DataFrame:
    """Rows of ``docs`` with the columns that ``compute`` derives from their texts.

    ``compute`` gets pieces of Arrow batches with the text as bytes in ``text`` and returns
    one array per column of ``results`` (a DDL list). ``columns`` limits which input columns
    are kept. An input column with the name of a result is replaced.
    """
    fields = StructType.fromDDL(results)
    new = {name.lower() for name in fields.names}
    kept = [c for c in (columns or docs.columns) if c.lower() not in new]
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), text_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in chunks(batches):
            found = compute(piece)
            yield pa.RecordBatch.from_arrays(
                [piece.column("row"), *(x if isinstance(x, pa.Array) else pa.array(x)
                                        for x in map(found.get, fields.names))], ["row", *fields.names])

    schema = StructType([packed.schema["row"], *fields.fields])
    return packed.mapInArrow(run, schema).select("row.*", *fields.names)


def in_fold(folds: int) -> Column:
    """True for the held-out rows: crc32 of the id as text leaves remainder 1."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 1, F.lit(False))


def labelled_sample(labels: DataFrame, name: str, bound: int) -> DataFrame:
    """About ``bound`` labelled ids at most, drawn by hash: one row of (doc_id, label) each.

    Null ids and labels are left out; an id labelled twice takes its larger label.
    """
    rows = (labels.where(F.col("doc_id").isNotNull() & F.col(name).isNotNull())
            .groupBy("doc_id").agg(F.max(name).cast("int").alias("label")))
    total = rows.count()
    if total > bound:
        rows = rows.where(F.pmod(F.xxhash64("doc_id", F.lit("labelled")), F.lit(1_000_000)) < int(1_000_000 * bound / total))
    return rows
