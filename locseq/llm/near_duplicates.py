"""Near-duplicate documents: MinHash bands propose pairs, odd sketches screen them, full sets decide.

A document's set holds its distinct shingles of a given number of words, lower-cased (A-Z);
fewer words form one shingle together. Documents are linked when 100 * |intersection| >= 80 * |union|, and
connected documents form a group. Empty and null texts are linked with nothing.

* Documents with equal sets become one class first, so copies cost one row each.
* 40 bands of 6 MinHash values make candidates; a pair at the limit is missed in all bands
  with a probability of 5e-6.
* The 240 values are folded into a 512-bit parity map. The bits in which two maps differ
  estimate the similarity, and only pairs above 0.6 have their sets compared.
* Pairs are formed in two steps: every band's members with its first member, and then only
  members of the same band that are still in different groups. Near copies of one text are
  mostly one group after the first step. What is still apart from a large group is compared
  with its members in blocks that return one link at most, so no step makes all pairs of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locseq.llm.words import Texts, map_texts, mix, text_bytes
from locseq.operators.graph import connected_components
from locseq.session import stored, work_dir

BANDS, ROWS = 40, 6
SKETCH_BITS = 512
SCREEN = 0.6
LARGE_GROUP = 64
BLOCK = 256
_draw = np.random.default_rng(5)
FACTORS = _draw.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = _draw.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)


def shingle_sets(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of the ``length``-word shingles of all texts in a row, and where each text's begin."""
    texts = Texts(column, lower=True)
    words = texts.word_hashes()
    _, windows = texts.windows(words, length)
    counts = np.maximum(texts.n_words - length + 1, texts.n_words > 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    hashes = np.zeros(bounds[-1], dtype=np.uint64)
    short = np.flatnonzero((texts.n_words > 0) & (texts.n_words < length))
    is_window = np.ones(len(hashes), dtype=bool)
    is_window[bounds[short]] = False
    hashes[is_window] = windows
    whole, sizes = words[texts.first[short]], texts.n_words[short]
    for j in range(1, length - 1):
        longer = sizes > j
        whole[longer] = mix(whole[longer]) + words[texts.first[short[longer]] + j]
    hashes[bounds[short]] = mix(whole + np.uint64(1))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[a:b].sort()
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[bounds[:-1][counts > 0]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def lists(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as an Arrow column of lists of 64-bit values."""
    longs = np.ascontiguousarray(rows).view(np.int64)
    ends = np.arange(len(longs) + 1, dtype=np.int32) * longs.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(longs.ravel()))


def sketches(piece: pa.RecordBatch, length: int) -> dict:
    """Set size, a 128-bit digest of the set, band keys and parity map of each text."""
    hashes, bounds = shingle_sets(piece.column("text"), length)
    sizes = np.diff(bounds)
    full = np.flatnonzero(sizes)
    starts = bounds[:-1][full]
    sums = np.zeros((len(sizes), 2), dtype=np.uint64)
    values = np.zeros((len(sizes), BANDS * ROWS), dtype=np.uint64)
    if len(full):
        sums[full, 0] = np.add.reduceat(hashes, starts)
        sums[full, 1] = np.add.reduceat(mix(hashes), starts)
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        for k in range(BANDS * ROWS):
            values[full, k] = np.minimum.reduceat(short * FACTORS[k] + SHIFTS[k], starts)
    samples = mix(values + (np.arange(BANDS * ROWS, dtype=np.uint64) << np.uint64(32)))
    bands = mix(samples.reshape(len(sizes), BANDS, ROWS).sum(axis=2, dtype=np.uint64))
    bits = (samples % np.uint64(SKETCH_BITS)).astype(np.int64) + np.arange(len(sizes))[:, None] * SKETCH_BITS
    parity = np.bincount(bits.ravel(), minlength=len(sizes) * SKETCH_BITS).reshape(len(sizes), SKETCH_BITS) & 1
    return {"n_shingles": sizes.astype(np.int64), "digest": lists(sums), "bands": lists(bands),
            "sketch": lists(np.packbits(parity.astype(np.uint8), axis=1))}


def alike(a: str, b: str) -> Column:
    """Whether the parity maps in two columns put the similarity above the screen."""
    differing = sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))
    samples = BANDS * ROWS
    most = SKETCH_BITS / 2 * (1 - np.exp(-4 * samples * (1 - SCREEN) / SKETCH_BITS))
    return differing <= int(most)


def linked(shared: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether sets of sizes a and b with so many shared shingles are similar enough."""
    return 100 * shared >= 80 * (a + b - shared)


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(doc_id, text as bytes), one row for each of the distinct ``ids``."""
    return (docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
            .groupBy("doc_id").agg(F.min("text").alias("text")).select("doc_id", text_bytes()))


def confirmed(pairs: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """The pairs (src, dst) of documents whose full sets are linked."""
    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"{name}_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                piece = batch.slice(start, 500)
                hubs, at, hub = np.unique(piece.column("dst").to_numpy(), return_index=True, return_inverse=True)
                left, a = shingle_sets(piece.column("src_text"), length)
                right, b = shingle_sets(piece.column("dst_text").take(pa.array(at)), length)
                keep = np.zeros(piece.num_rows, dtype=bool)
                for i, h in enumerate(hub.tolist()):
                    x, y = left[a[i]:a[i + 1]], right[b[h]:b[h + 1]]
                    keep[i] = linked(len(x) + len(y) - len(np.union1d(x, y)), len(x), len(y))
                yield piece.select(["src", "dst"]).filter(pa.array(keep))

    joined = pairs.select("src", "dst").join(side("src"), "src").join(side("dst"), "dst")
    return joined.select("src", "dst", "src_text", "dst_text").mapInArrow(run, pairs.select("src", "dst").schema)


def links_to_large_groups(seekers: DataFrame, members: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """One link (src, dst), if there is any, of each seeker to each block of a group.

    ``seekers`` are rows (node, component) to compare with all ``members`` (node, component)
    of that component. Both sides are dealt into blocks of about 256 documents, and every
    pair of blocks is one bounded piece of work.
    """
    blocks = lambda rows, name: rows.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    plan = blocks(seekers, "seeker_blocks").join(blocks(members, "member_blocks"), "component")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        return (rows.join(plan, "component").join(texts.withColumnRenamed("doc_id", "node"), "node")
                .withColumn(own, F.pmod(F.xxhash64("node"), F.col(own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select(*[F.col(c).alias(c) for c in ("component", "seeker_blocks", "member_blocks", "node", "text")])
                .groupBy("component", "seeker_blocks", "member_blocks"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            mine, a = shingle_sets(left["text"].combine_chunks(), length)
            theirs, b = shingle_sets(right["text"].combine_chunks(), length)
            known, code = np.unique(theirs, return_inverse=True)
            sizes, names = np.diff(b), right["node"].to_numpy()
            for i, node in enumerate(left["node"].to_numpy().tolist()):
                own = mine[a[i]:a[i + 1]]
                at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                hit = np.zeros(len(known), dtype=np.int64)
                hit[at[known[at] == own]] = 1
                match = np.flatnonzero(linked(np.add.reduceat(hit[code], b[:-1]), len(own), sizes))
                if len(match):
                    found.append((node, int(names[match[0]])))
        src, dst = zip(*found) if found else ((), ())
        return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})

    return (dealt(seekers, "seeker_blocks", "member_blocks").cogroup(dealt(members, "member_blocks", "seeker_blocks"))
            .applyInArrow(compare, "src long, dst long"))


def near_duplicates(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of each row of ``docs``, by shingles of ``length`` words.

    ``component_id`` is the smallest id of the row's group, and ``kept`` marks the row with
    that id. Rows that share an id count as one document; a null id is grouped by its text
    and only kept if no other row of the group has an id.
    """
    folder = work_dir(docs.sparkSession, "near-duplicates")
    rows = stored(map_texts(docs, partial(sketches, length=length),
                            "n_shingles long, digest array<long>, bands array<long>, sketch array<long>", ["doc_id"]), folder, "sketches")
    classes = rows.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first"))
    members = stored(rows.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left").drop("digest"), folder, "members")
    heads = members.where("doc_id = first").select("doc_id").distinct()
    nodes = stored(rows.join(heads, "doc_id", "left_semi").where("n_shingles > 0").dropDuplicates(["doc_id"])
                   .select(F.col("doc_id").alias("node"), "n_shingles", "bands", "sketch"), folder, "nodes")

    banded = nodes.select("node", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    shared = stored(banded.join(hubs, "band"), folder, "shared-bands")
    sketch = lambda name: nodes.select(F.col("node").alias(name), F.col("sketch").alias(f"{name}_sketch"))
    stars = shared.where("node <> hub").select(F.col("node").alias("src"), F.col("hub").alias("dst")).distinct()
    screened = stars.join(sketch("src"), "src").join(sketch("dst"), "dst").where(alike("src_sketch", "dst_sketch"))
    tested = stored(screened.select("src", "dst"), folder, "star-pairs")
    # all documents that are compared share a band with another
    texts = stored(texts_of(docs, shared.select(F.col("node").alias("doc_id")).distinct()), folder, "texts")
    links = stored(confirmed(tested, texts, length), folder, "star-links")

    involved = shared.select(F.col("node").alias("user_id")).distinct()
    groups = connected_components(involved, links).withColumnRenamed("user_id", "node")
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    placed = shared.join(groups.join(sizes, "component"), "node")
    open_bands = placed.groupBy("band").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    apart = stored(placed.join(open_bands.select("band"), "band", "left_semi").join(nodes, "node")
                   .select("band", "node", "component", "size", "sketch", "n_shingles", "bands"), folder, "open-bands")

    end = lambda name: apart.where(F.col("size") <= LARGE_GROUP).select(
        "band", *[F.col(c).alias(f"{name}_{c}") for c in ("node", "component", "sketch", "n_shingles", "bands")])
    # sets of which one is a fifth larger are too different; a pair comes up in the first band it shares
    near_size = (5 * F.col("src_n_shingles") >= 4 * F.col("dst_n_shingles")) & (5 * F.col("dst_n_shingles") >= 4 * F.col("src_n_shingles"))
    first_band = F.col("band") == F.array_intersect("src_bands", "dst_bands")[0]
    across = (end("src").join(end("dst"), "band")
              .where((F.col("src_component") > F.col("dst_component")) & near_size & alike("src_sketch", "dst_sketch") & first_band)
              .select(F.col("src_node").alias("src"), F.col("dst_node").alias("dst")))
    more = stored(across.join(tested, ["src", "dst"], "left_anti"), folder, "cross-pairs")

    large = (apart.where(F.col("size") > LARGE_GROUP)
             .select("band", F.struct("size", "component").alias("large")).distinct())
    seekers = stored(apart.join(large, "band").where(F.struct("size", "component") < F.col("large"))
                     .select("node", F.col("large.component").alias("component")).distinct(), folder, "seekers")
    every = (links.unionByName(stored(confirmed(more, texts, length), folder, "cross-links"))
             .unionByName(stored(links_to_large_groups(seekers, groups, texts, length), folder, "group-links")))

    final = connected_components(involved, every).select(F.col("user_id").alias("first"), "component")
    return (members.join(final, "first", "left")
            .withColumn("component_id", F.coalesce("component", "first", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))
