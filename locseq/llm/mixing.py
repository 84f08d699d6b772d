"""Mix document sources to target weights without repeating any source too often.

Targets are filled like water: every source gets the share of its weight, sources above
their largest number of epochs are clamped to it, and the excess goes to the others by
weight until none is above. Each source is then taken in whole repetitions plus a last
part, which consists of its documents in hash order up to the words still missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locseq.operators.ids import global_index
from locseq.session import cut_lineage

MAX_EPOCHS = 3
SLICES = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... over the sources in code-point order, null last."""
    ordered = sources.withColumn("_null", F.col("source").isNull().cast("int"))
    return (global_index(ordered, ["_null", "source"], "_at")
            .withColumn("weight", F.col("_at") % 3 + 1).drop("_null", "_at"))


def fill_targets(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight); the targets sum to all sizes.

    Each round is one aggregate over the sources; a round that clamps no further source
    ends the search.
    """
    cap = max_epochs * F.col("source_size")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, clamped = 0.0, -1
    while True:
        full = F.lit(level) * F.col("weight") >= cap
        seen = sources.agg(F.count_if(full).alias("n"), F.sum(F.when(full, cap)).alias("capped"),
                           F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if seen["n"] == clamped or not seen["weight"]:
            break
        clamped, level = seen["n"], (total - (seen["capped"] or 0)) / seen["weight"]
    return sources.withColumn("target", F.least(F.lit(level) * F.col("weight"), cap.cast("double")))


def mix_sources(sizes: DataFrame, seed: int = 17, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to rows with doc_id, source and size.

    ``taken`` counts a document's words in the mix, repetitions included. Only documents
    in the one slice where a source's target is reached are taken in part. Equal seeds
    give equal mixes. Documents without words are taken 0 times; an empty table stays empty.
    """
    slice_of = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(SLICES)).cast("int")
    rows = sizes.withColumn("_slice", slice_of)
    slices = cut_lineage(rows.groupBy("source", "_slice").agg(F.sum("size").alias("words")))
    sources = cut_lineage(cyclic_weights(slices.groupBy("source").agg(F.sum("words").alias("source_size"))))
    targets = fill_targets(sources, max_epochs)

    # the last part of each source: all slices before the cut, and a share of the slice at it
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("_whole", whole).withColumn("_rest", F.col("target") - F.col("_whole") * F.col("source_size"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("_slice")) - F.col("words")
    at = slices.withColumn("_before", before).withColumnRenamed("source", "_source")
    cuts = (plan.join(at, F.col("source").eqNullSafe(F.col("_source")))
            .where((F.col("_before") <= F.col("_rest")) & (F.col("_rest") < F.col("_before") + F.col("words")))
            .select("_source", F.col("_slice").alias("_cut"),
                    ((F.col("_rest") - F.col("_before")) / F.col("words")).alias("_share")))
    plan = (plan.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
            .select("source", "source_size", "target", "_whole", "_cut", "_share"))
    # documents meet the plan by source and slice, so that no source is a single key
    plan = (plan.join(at.select("_source", F.col("_slice").alias("_at")), F.col("source").eqNullSafe(F.col("_source")))
            .drop("source"))

    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed), F.lit("part")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    part = (F.when(F.col("_slice") < F.col("_cut"), F.col("size"))
            .when(F.col("_slice") == F.col("_cut"), F.floor(F.col("_share") * F.col("size") + draw)).otherwise(0))
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_at")))
            .withColumn("taken", (F.col("_whole") * F.col("size") + part).cast("long"))
            .drop("_source", "_at", "_slice", "_whole", "_cut", "_share"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """Id, source and word count of each document, read once and kept."""
    return cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
