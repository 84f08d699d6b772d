"""Secrets in texts: assigned passwords and tokens, access keys, hex keys and random strings.

Patterns find the plain cases. Other strings of at least 20 characters are judged by their
Shannon entropy: a window slides over the string, the counts of its characters are updated
by the one that enters and the one that leaves, and the string is a secret if some window
is more random than its character class allows. Strings on the allow-list are left out.
Everything is built from SQL functions, so texts never leave the JVM.

Null and empty texts have no spans; repeated rows each get their own.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["assign", "access", "hex", "random"]
# the look ahead only spares most letters the longer comparison
ASSIGN = r"""(?=[AaPpSsTt])(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"(AKIA[A-Z0-9]{16,})"
HEX = r"([0-9a-f]{24,})"
SHORTEST_VALUE = 6

# a string that no pattern covers; what is assigned to a name is passed over as a whole
RUN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
CANDIDATE = ASSIGN.replace("([", "(?:[") + f"|({RUN})"
WINDOW = 20
# character class, its characters, and the entropy in bits that random strings exceed
CLASSES = [("[0-9A-Fa-f]+", "0123456789abcdefABCDEF", 2.9),
           (".*", "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-", 3.8)]
# numbers, words joined by signs, identifiers with dashes, alphabets, and placeholders
ALLOWED = (r"^[0-9_=+/-]+$|^[A-Za-z_=+/-]+$|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-"
           r"|(?i:abcdefgh|01234567|12345678|example|placeholder|xxxxxx)")
BLOCK_BITS = 6
BLOCK = 1 << BLOCK_BITS


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body reads it."""
    return F.transform(F.array(value), body)[0]


def running_sums(values: Column) -> Column:
    """Sums of the first 1, 2, ... values of an array of integers, by way of the sums of whole blocks."""
    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), lambda a, x: a + x)

    def from_blocks(v: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.shiftright(F.size(v), BLOCK_BITS))
        sums = F.transform(blocks, lambda b: total(F.slice(v, b * BLOCK + 1, F.lit(BLOCK))))
        starts = F.aggregate(sums, F.array(F.lit(0)), lambda a, x: F.concat(a, F.array(F.element_at(a, -1) + x)))
        return let(starts, lambda s: F.transform(v, lambda _, i: F.get(s, F.shiftright(i, BLOCK_BITS)) + total(
            F.slice(v, F.shiftright(i, BLOCK_BITS) * BLOCK + 1, i % BLOCK + 1))))

    return let(values, from_blocks)


def matches(text: Column, pattern: str, needed: str | None = None) -> Column:
    """Leftmost non-overlapping matches as (start, end, value): code points, and the text of group 1.

    Matches without that group are left out, as are all in a text where ``needed`` has no match.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(F.split(text, pattern, -1), whole, lambda gap, match: F.struct(
        (F.length(gap) + F.coalesce(F.length(match), F.lit(0))).alias("step"), F.length(match).alias("size")))

    def placed(step: Column) -> Column:
        ends = running_sums(F.transform(step, lambda s: s["step"]))
        spans = F.zip_with(ends, step, lambda end, s: F.struct((end - s["size"]).alias("start"), end.alias("end")))
        found = F.zip_with(spans, F.regexp_extract_all(text, F.lit(pattern), F.lit(1)), lambda s, value: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), value.alias("value")))
        return F.filter(found, lambda m: m["start"].isNotNull() & (m["value"] != ""))

    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.when(text.rlike(needed or pattern), let(steps, placed)).otherwise(none)


def highest_entropy(value: Column, alphabet: str, window: int = WINDOW) -> Column:
    """The entropy in bits of the most random ``window`` characters in a row.

    With counts c, the entropy is log2(window) minus the sum of c log2(c) over the window;
    only the terms of the entering and the leaving character change at each step.
    """
    term = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)])
    codes = F.transform(F.split(value, ""), lambda c: F.position(c, F.lit(alphabet)))
    moves = let(codes, lambda c: F.transform(c, lambda new, i: F.struct(
        new.alias("new"), F.coalesce(F.get(c, i - window), F.lit(0)).alias("old"), i.alias("at"))))
    start = F.struct(F.array_repeat(F.lit(0), len(alphabet) + 1).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(window * math.log2(window)).alias("least"))

    def slide(state: Column, move: Column) -> Column:
        entered, left = F.get(state["counts"], move["new"]), F.get(state["counts"], move["old"])
        change = F.when(move["new"] == move["old"], 0.0).otherwise(
            F.get(term, entered + 1) - F.get(term, entered)
            + F.when(move["old"] > 0, F.get(term, left - 1) - F.get(term, left)).otherwise(0.0))
        counts = F.transform(state["counts"], lambda n, i: n + (i == move["new"]).cast("int")
                             - ((i == move["old"]) & (i > 0)).cast("int"))
        return let(state["total"] + change, lambda total: F.struct(
            counts.alias("counts"), total.alias("total"),
            F.when(move["at"] >= window - 1, F.least(state["least"], total)).otherwise(state["least"]).alias("least")))

    return F.aggregate(moves, start, slide, lambda state: math.log2(window) - state["least"] / window)


def is_random(value: Column) -> Column:
    """Whether a string without pattern match is neither allowed nor too regular for its character class."""
    verdict = F.lit(False)
    for members, alphabet, limit in reversed(CLASSES):
        verdict = F.when(value.rlike(f"^{members}$"), highest_entropy(value, alphabet) > limit).otherwise(verdict)
    covered = value.rlike(f"{ASSIGN}|{ACCESS}|{HEX}")
    return F.when(value.rlike(ALLOWED) | covered, False).otherwise(verdict)


def find_secrets(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Add ``pattern_spans`` and ``spans``: arrays of (start, kind, end) by start, then kind.

    Places are code points, ends exclusive; ``kind`` is a number in ``KINDS``. ``columns``
    limits which input columns are kept, and one with the name of a result is replaced.
    """
    kept = [c for c in (columns or docs.columns) if c.lower() not in ("pattern_spans", "spans")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.coalesce("text", F.lit("")).alias("text"))

    def spans(found: Column, kind: int) -> Column:
        return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))

    text = F.col("text")
    assigned = F.filter(matches(text, ASSIGN), lambda m: F.length(m["value"]) >= SHORTEST_VALUE)
    added = F.filter(matches(text, CANDIDATE, RUN), lambda m: is_random(m["value"]))
    return (rows.select("row", F.concat(spans(assigned, 0), spans(matches(text, ACCESS), 1), spans(matches(text, HEX), 2)).alias("known"),
                        spans(added, 3).alias("added"))
            .select("row.*", F.array_sort("known").alias("pattern_spans"), F.array_sort(F.concat("known", "added")).alias("spans")))


def written(spans: Column) -> Column:
    """Spans as comma-joined kind:start:end."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
