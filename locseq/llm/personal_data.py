"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Patterns with checks find the plain cases. A skip-chain conditional random field then
labels every word that holds a digit or an at sign: neighbours share transition
potentials, and words that repeat the same digits anywhere in a text share agreement
potentials, so that a number known from one place is found again where its context is
missing. Potentials are log-odds of counts over all documents; labels are inferred by
loopy message passing. Null and empty texts have no spans.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locseq.llm.words import chunks, map_texts, text_bytes

KINDS = ["email", "ip", "card", "phone"]
OTHER = len(KINDS)
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ANY_SIGN = re.compile(r"[0-9@]")
WORD = re.compile(r"[^ \t-\r]*[0-9@][^ \t-\r]*")
RUN = re.compile(r"(.)\1*", re.DOTALL)
SLOT_BITS = 16
CERTAIN = 0.95

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    values = [int(d) for d in digits[::-1]]
    return sum(values[::2] + [2 * v - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """Spans (start, end, kind) of all matches that pass their check, by start, then kind."""
    spans, at, done = [], text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            spans.append((start, done, 0))
        at = text.find("@", max(at + 1, done))
    spans += [(*m.span(), 1) for m in ADDRESS.finditer(text)
              if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or "0") <= 255 for p in m[0].split("."))]
    spans += [(*m.span(), 2) for m in CARD.finditer(text)
              if 14 <= len(d := digits_of(m[0])) <= 19 and luhn(d)]
    spans += [(*m.span(), 3) for m in PHONE.finditer(text) if 10 <= len(digits_of(m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[0], s[2]))


@dataclass
class Tokens:
    """Words with a digit or at sign of one text, as nodes of the field."""

    spans: list[tuple[int, int]]
    slots: list[int]
    labels: list[int]
    near: list[tuple[int, int]]
    alike: list[tuple[int, int]]


def shape(word: str) -> str:
    """The word with letters as ``a`` and digits as ``0``, longer letter runs as one."""
    plain = "".join("0" if "0" <= c <= "9" else "a" if c.isalpha() else c for c in word[:64])
    return RUN.sub(lambda m: "a+" if m[1] == "a" else m[0], plain)


def tokens_of(text: str, known: list[Span]) -> Tokens:
    """Nodes and edges of a text: neighbouring words, and each word and the last one with its digits."""
    out = Tokens([], [], [], [], [])
    last: dict[str, int] = {}
    at = 0
    for m in WORD.finditer(text):
        start, end = m.span()
        while end > start + 1 and text[end - 1] in ".,;:!?":
            end -= 1
        word, i = text[start:end], len(out.spans)
        while at < len(known) and known[at][1] <= start:
            at += 1
        label = next((k for s, e, k in known[at:at + 8] if s < end and e > start), OTHER)
        digits = digits_of(word)
        checked = luhn(digits) if len(digits) > 12 else all(len(p) < 4 and int(p) < 256 for p in word.split(".") if p.isdecimal() and p.isascii())
        out.slots.append(zlib.crc32(f"{shape(word)} {checked}".encode("utf-8", "replace")) & ((1 << SLOT_BITS) - 1))
        out.labels.append(label)
        if i and start - out.spans[-1][1] <= 2:
            out.near.append((i - 1, i))
        out.spans.append((start, end))
        key = digits if len(digits) >= 5 else word
        if key in last:
            out.alike.append((last[key], i))
        last[key] = i
    return out


@dataclass
class Field:
    """Log potentials: of labels by word slot, and of label pairs along both kinds of edge."""

    word: np.ndarray
    near: np.ndarray
    alike: np.ndarray


def fit_field(docs: DataFrame) -> Field:
    """Count slots, neighbours and repetitions under the pattern labels of all documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for piece in chunks(batches):
            for value in piece.column("text"):
                text = value.as_py().decode("utf-8", "replace")
                if not ANY_SIGN.search(text):
                    continue
                tokens = tokens_of(text, pattern_spans(text))
                counts.update((0, slot, label) for slot, label in zip(tokens.slots, tokens.labels))
                for part, edges in ((1, tokens.near), (2, tokens.alike)):
                    counts.update((part, tokens.labels[a], tokens.labels[b]) for a, b in edges)
        part, row, label = zip(*counts) if counts else ((), (), ())
        yield pa.record_batch({"part": pa.array(part, pa.int32()), "slot": pa.array(row, pa.int32()),
                               "label": pa.array(label, pa.int32()), "n": pa.array(list(counts.values()), pa.int64())})

    rows = (docs.select(text_bytes()).mapInArrow(run, "part int, slot int, label int, n long")
            .groupBy("part", "slot", "label").agg(F.sum("n").alias("n")).toPandas())

    def table(part: int, size: int, prior: np.ndarray) -> np.ndarray:
        counts = np.zeros((size, OTHER + 1)) + prior
        own = rows[rows["part"] == part]
        counts[own["slot"], own["label"]] += own["n"]
        return np.log(counts / counts.sum(axis=1, keepdims=True))

    other = np.array([0.02] * OTHER + [0.92])
    pairs = np.eye(OTHER + 1) + 0.1
    base = np.log(np.array([0.25 / OTHER] * OTHER + [0.75]))
    return Field(table(0, 1 << SLOT_BITS, other), table(1, OTHER + 1, pairs) - base, table(2, OTHER + 1, 5 * pairs) - base)


def marginals(tokens: Tokens, field: Field, rounds: int = 8) -> np.ndarray:
    """Label probabilities of each node by loopy message passing over all edges at once.

    Words inside a pattern span keep its label.
    """
    unary = field.word[tokens.slots].copy()
    fixed = np.flatnonzero(np.array(tokens.labels) != OTHER)
    unary[fixed] = -30
    unary[fixed, np.array(tokens.labels)[fixed]] = 0
    edges = np.array(tokens.near + tokens.alike, dtype=np.int64).reshape(-1, 2)
    weight = np.concatenate([np.broadcast_to(field.near, (len(tokens.near), *field.near.shape)),
                             np.broadcast_to(field.alike, (len(tokens.alike), *field.alike.shape))])
    source, target = np.concatenate([edges, edges[:, ::-1]]).T
    weight = np.concatenate([weight, weight.transpose(0, 2, 1)])
    back = np.concatenate([np.arange(len(edges)) + len(edges), np.arange(len(edges))])
    sent = np.zeros((len(source), OTHER + 1))
    total = unary
    for _ in range(rounds if len(edges) else 0):
        sent = np.logaddexp.reduce((total[source] - sent[back])[:, :, None] + weight, axis=1)
        sent -= sent.max(axis=1, keepdims=True)
        total = unary.copy()
        np.add.at(total, target, sent)
    chance = np.exp(total - total.max(axis=1, keepdims=True))
    return chance / chance.sum(axis=1, keepdims=True)


def all_spans(text: str, field: Field) -> tuple[list[Span], list[Span]]:
    """Pattern spans, and these with the spans that the field adds, both by start and kind."""
    if not ANY_SIGN.search(text):
        return [], []
    known = pattern_spans(text)
    tokens = tokens_of(text, known)
    free = [i for i, label in enumerate(tokens.labels) if label == OTHER]
    if not free:
        return known, known
    chance = marginals(tokens, field)
    added: list[Span] = []
    for i in free:
        kind = int(chance[i].argmax())
        start, end = tokens.spans[i]
        if kind == OTHER or chance[i, kind] < CERTAIN:
            continue
        if added and added[-1][2] == kind and start - added[-1][1] == 1:
            start = added.pop()[0]
        added.append((start, end, kind))
    return known, sorted(known + added, key=lambda s: (s[0], s[2]))


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


def find_personal_data(docs: DataFrame, field: Field, columns: list[str] | None = None) -> DataFrame:
    """Add ``pattern_spans`` and ``spans``: comma-joined kind:start:end in code points, end exclusive."""
    def compute(piece: pa.RecordBatch) -> dict:
        found = [all_spans(value.as_py().decode("utf-8", "replace"), field) for value in piece.column("text")]
        return {"pattern_spans": [written(known) for known, _ in found], "spans": [written(every) for _, every in found]}

    return map_texts(docs, compute, "pattern_spans string, spans string", columns)


def mask(text: str, spans: list[Span]) -> str:
    """The text with each span, or run of overlapping spans, replaced by its kind in brackets."""
    parts, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """The documents with all spans masked in ``text``; a null text stays null."""
    def compute(piece: pa.RecordBatch) -> dict:
        texts = [value.as_py().decode("utf-8", "replace") for value in piece.column("text")]
        return {"masked": [mask(t, all_spans(t, field)[1]) for t in texts]}

    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    packed = docs.select(F.struct(F.col("text").isNotNull().alias("known"), F.struct(*others).alias("columns")).alias("document"), "text")
    masked = map_texts(packed, compute, "masked string", ["document"])
    text = F.when(F.col("document.known"), F.col("masked")).alias("text")
    return masked.select(*[text if c == "text" else F.col(f"document.columns.`{c}`") for c in docs.columns])
