"""Simple next-area predictors, the floor that any trained model must beat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from locseq.plans.prepare import examples_and_areas, stored_clean_checkins
from locseq.plans.scoring import metrics_from_ranks
from locseq.session import cut_lineage


def popular_order(examples: DataFrame, areas: DataFrame) -> list[int]:
    """Every area's place, from 1, by the number of examples that lead there, then by falling id.

    The grid has a fixed number of areas, so the list is short.
    """
    counts = examples.groupBy(F.col("train_label").alias("item")).agg(F.count(F.lit(1)).alias("n"))
    rows = areas.select("item").join(counts, "item", "left").fillna(0, ["n"]).collect()
    ordered = sorted(rows, key=lambda r: (-r["n"], -r["item"]))
    place = {r["item"]: i for i, r in enumerate(ordered, start=1)}
    return [place.get(item, 0) for item in range(max(place, default=-1) + 1)]


def target_rank(counts: Column, target: Column, popular: Column) -> Column:
    """Rank of an area by its number in ``counts`` (structs of item and n), others and ties in popular order."""
    own = F.coalesce(F.get(F.filter(counts, lambda c: c["item"] == target), F.lit(0))["n"], F.lit(0))
    place = F.get(popular, target)
    ahead = F.size(F.filter(counts, lambda c: (c["n"] > own) | ((c["n"] == own) & (F.get(popular, c["item"]) < place))))
    uncounted = place - 1 - F.size(F.filter(counts, lambda c: F.get(popular, c["item"]) < place))
    return 1 + ahead + F.when(own == 0, uncounted).otherwise(0)


def baseline_ranks(examples: DataFrame, areas: DataFrame) -> DataFrame:
    """(baseline, rank of the test label) for every example (train_items, train_label, test_items, test_label)."""
    popular = F.array(*[F.lit(place) for place in popular_order(examples, areas)]).cast("array<int>")
    last = F.element_at("test_items", -1)
    moves = (examples.groupBy(F.element_at("train_items", -1).alias("_last"), F.col("train_label").alias("item"))
             .agg(F.count(F.lit(1)).alias("n")).groupBy("_last").agg(F.collect_list(F.struct("item", "n")).alias("moves")))
    rows = examples.withColumn("_last", last).join(F.broadcast(moves), "_last", "left")
    none = F.array().cast("array<struct<item:int,n:bigint>>")
    seen = F.transform(F.array_distinct("test_items"), lambda a: F.struct(
        a.alias("item"), F.size(F.filter("test_items", lambda x: x == a)).cast("long").alias("n")))
    counts = {"popular": none, "last": F.array(F.struct(last.alias("item"), F.lit(1).cast("long").alias("n"))),
              "frequent": seen, "transition": F.coalesce("moves", none)}
    ranks = F.array(*[F.struct(F.lit(name).alias("baseline"), target_rank(c, F.col("test_label"), popular).alias("rank"))
                      for name, c in counts.items()])
    return rows.select(F.explode(ranks).alias("r")).select("r.*")


def next_area_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """hits, MAP and NDCG of four predictors: the most popular areas, the last area, the user's most frequent ones,
    and those that users most often go to from the last area."""
    examples, areas = examples_and_areas(stored_clean_checkins(spark, data_dir))
    columns = ["train_items", "train_label", "test_items", "test_label"]
    return metrics_from_ranks(baseline_ranks(cut_lineage(examples.select(columns)), areas), ["baseline"])
