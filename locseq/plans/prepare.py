"""Dataset preparation: clean check-ins -> grid areas -> per-user sequences -> examples.

Two variants share one path. The serving variant keeps every user with at least four
clean check-ins and caps dense ids at 20001. The research variant first keeps only
users that appear as ``src`` of a friendship row (once, before the length filter),
caps dense ids at 20000, and adds next-area targets and the text exports.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locseq.operators.checkins import clean_checkins, quarantined_checkins
from locseq.operators.grid import assign_grid
from locseq.operators.ids import global_index, small_index
from locseq.operators.sequences import first_events, next_item_split, sorted_sequences
from locseq.session import cut_lineage, stored, work_dir
from locseq.sources.tables import read_checkins, read_friendships

MIN_EVENTS = 4
SERVING_MAX_ID = 20001
RESEARCH_MAX_ID = 20000
EVENT_ORDER = ["epoch_s", "checkin_id"]


def load_clean_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_checkins(read_checkins(spark, data_dir))


def stored_clean_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean check-ins, written once for jobs that read them several times."""
    return stored(load_clean_checkins(spark, data_dir), work_dir(spark, "clean-checkins"), "checkins")


def area_events(clean: DataFrame, q: int = 15, approximate: bool = False) -> tuple[DataFrame, DataFrame]:
    """Clean check-ins with their grid area id, and the area map (area_key, item).

    Areas are numbered by the code-point order of their key text among occupied keys;
    the map has at most q*q rows, so it is numbered in one task, kept and broadcast.
    """
    gridded = assign_grid(clean, q, approximate)
    area_map = small_index(gridded.select("area_key").distinct(), ["area_key"], "item")
    area_map = cut_lineage(area_map.withColumn("item", F.col("item").cast("int")))
    events = gridded.join(F.broadcast(area_map), "area_key")
    return events, area_map


def dense_users(clean: DataFrame, min_events: int = MIN_EVENTS,
                friend_sources: DataFrame | None = None) -> DataFrame:
    """(user_id, user, n_events): kept raw ids numbered 0..N-1 in ascending order."""
    counts = clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_events"))
    if friend_sources is not None:
        counts = counts.join(friend_sources.select(F.col("src").alias("user_id")).distinct(),
                             "user_id", "left_semi")
    kept = cut_lineage(counts.where(F.col("n_events") >= min_events))
    return global_index(kept, ["user_id"], "user")


def join_users(df: DataFrame, user_map: DataFrame, max_id: int | None) -> DataFrame:
    """Attach dense ids; a capped map has at most max_id + 1 rows and is broadcast."""
    if max_id is None:
        return df.join(user_map.select("user_id", "user"), "user_id")
    capped = user_map.where(F.col("user") <= max_id).select("user_id", "user")
    return df.join(F.broadcast(capped), "user_id")


def renumber_edges(friendships: DataFrame, user_map: DataFrame, max_id: int | None) -> DataFrame:
    """Friendship rows with both ends kept, as dense ids; repeats and directions kept."""
    um = user_map.select("user_id", "user")
    if max_id is not None:
        um = F.broadcast(um.where(F.col("user") <= max_id))
    src = um.select(F.col("user_id").alias("src"), F.col("user").alias("src_user"))
    dst = um.select(F.col("user_id").alias("dst"), F.col("user").alias("dst_user"))
    return (friendships.join(src, "src").join(dst, "dst")
            .select(F.col("src_user").alias("src"), F.col("dst_user").alias("dst")))


def sector_places(events: DataFrame) -> DataFrame:
    """Every clean check-in's coordinates by area, with place_idx 0..count-1 per area.

    Places are numbered in one sort by (item, checkin_id), so a busy area is spread over
    many tasks.
    """
    base = events.select("item", "checkin_id", "latitude", "longitude")
    indexed = global_index(base, ["item", "checkin_id"], "_gidx")
    starts = indexed.groupBy("item").agg(F.min("_gidx").alias("_start"))
    return (indexed.join(F.broadcast(starts), "item")
            .select("item", (F.col("_gidx") - F.col("_start")).alias("place_idx"),
                    "checkin_id", "latitude", "longitude"))


@dataclass
class PreparedDataset:
    sequences: DataFrame
    edges: DataFrame
    user_map: DataFrame
    area_map: DataFrame
    events: DataFrame


def build_dataset(clean: DataFrame, friendships: DataFrame, q: int = 15,
                  max_id: int | None = SERVING_MAX_ID, require_friends: bool = False,
                  approximate: bool = False) -> PreparedDataset:
    """The shared preparation path (both variants).

    ``clean`` feeds several outputs (grid, users, sequences, sectors), so callers pass
    a written table. Events are that table with an area looked up per row, which is
    cheap to repeat; the user map, one row per kept user, is checkpointed once.
    """
    events, area_map = area_events(clean, q, approximate)
    user_map = dense_users(clean, MIN_EVENTS, friendships if require_friends else None)
    if max_id is not None:
        user_map = user_map.where(F.col("user") <= max_id)
    user_map = cut_lineage(user_map.select("user_id", "user"))
    kept_events = join_users(events, user_map, max_id)
    seqs = sorted_sequences(kept_events, ["user", "user_id"], EVENT_ORDER, ["item", "epoch_s"])
    seqs = seqs.select("user", "user_id", F.col("item").alias("items"), F.col("epoch_s").alias("times"))
    edges = renumber_edges(friendships, user_map, max_id)
    return PreparedDataset(seqs, edges, user_map, area_map, events)


def serving_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of the serving variant."""
    return build_dataset(stored_clean_checkins(spark, data_dir), read_friendships(spark, data_dir)).sequences


def prepare_serving_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write sequences, edges, sectors, user map and area map; return the sequences."""
    out = out_dir or work_dir(spark, "serving-dataset")
    ds = build_dataset(stored_clean_checkins(spark, data_dir), read_friendships(spark, data_dir))
    ds.user_map.write.mode("overwrite").parquet(f"{out}/user_map")
    ds.area_map.write.mode("overwrite").parquet(f"{out}/area_map")
    ds.sequences.write.mode("overwrite").parquet(f"{out}/sequences")
    ds.edges.write.mode("overwrite").parquet(f"{out}/edges")
    sector_places(ds.events).write.mode("overwrite").parquet(f"{out}/sectors")
    return spark.read.parquet(f"{out}/sequences")


def ingest_checkins(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read raw check-ins with the declared schema, write quarantine and clean tables."""
    out = out_dir or work_dir(spark, "ingest-checkins")
    raw = read_checkins(spark, data_dir)
    quarantined_checkins(raw).write.mode("overwrite").parquet(f"{out}/quarantine")
    clean_checkins(raw).write.mode("overwrite").parquet(f"{out}/checkins_clean")
    return spark.read.parquet(f"{out}/checkins_clean")


def first_events_sequences(clean: DataFrame, n: int, q: int = 15) -> tuple[DataFrame, DataFrame]:
    """Sequences of the first ``n`` events of every user with >= 4 clean check-ins.

    Returns (sequences, area map). No friend filter and no id cap.
    """
    events, area_map = area_events(clean, q)
    user_map = dense_users(clean, MIN_EVENTS)
    head = first_events(events, "user_id", EVENT_ORDER, n)
    seqs = sorted_sequences(head, ["user_id"], EVENT_ORDER, ["item", "epoch_s"])
    seqs = seqs.join(user_map.select("user_id", "user"), "user_id")
    return seqs.select("user", "user_id", F.col("item").alias("items"),
                       F.col("epoch_s").alias("times")), area_map


def examples_and_areas(clean: DataFrame, max_len: int = 30) -> tuple[DataFrame, DataFrame]:
    seqs, area_map = first_events_sequences(clean, max_len)
    return seqs.select("user", "user_id", *next_item_split("items", "times")), area_map


def next_area_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test next-area examples from each kept user's first 30 events."""
    return examples_and_areas(stored_clean_checkins(spark, data_dir))[0]


def example_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, user_id) of the examples, found without the grid."""
    return dense_users(load_clean_checkins(spark, data_dir)).select("user", "user_id")


# Reference SQL (DuckDB, tables registered as views under their names) for the grid,
# area ids and dense user ids; later statements append their own SELECT. NaN is tested
# through its text form because DuckDB folds isnan() on Parquet columns to false.
CLEAN_GRID_SQL = """
WITH clean AS (
  SELECT DISTINCT checkin_id, user_id, checkin_time,
         CAST(epoch(checkin_time) AS BIGINT) AS epoch_s, latitude, longitude,
         regexp_replace(location_id, '^\\s+|\\s+$', '', 'g') AS location_id
  FROM checkins
  WHERE latitude IS NOT NULL AND lower(CAST(latitude AS VARCHAR)) <> 'nan'
    AND longitude IS NOT NULL AND lower(CAST(longitude AS VARCHAR)) <> 'nan'
    AND location_id IS NOT NULL
),
n_clean AS (SELECT count(*) AS n FROM clean),
lat_ranked AS (SELECT latitude AS v, row_number() OVER (ORDER BY latitude) - 1 AS r FROM clean),
lon_ranked AS (SELECT longitude AS v, row_number() OVER (ORDER BY longitude) - 1 AS r FROM clean),
lat_edges AS (SELECT list(l.v ORDER BY t.i) AS e FROM range(1, 15) t(i), n_clean, lat_ranked l
              WHERE l.r = (t.i * (n_clean.n - 1)) // 15),
lon_edges AS (SELECT list(l.v ORDER BY t.i) AS e FROM range(1, 15) t(i), n_clean, lon_ranked l
              WHERE l.r = (t.i * (n_clean.n - 1)) // 15),
grid AS (
  SELECT c.*, CAST(len(list_filter(le.e, lambda x: x < c.latitude)) AS INTEGER) AS lat_bin,
         CAST(len(list_filter(oe.e, lambda x: x < c.longitude)) AS INTEGER) AS lon_bin
  FROM clean c, lat_edges le, lon_edges oe
),
keyed AS (SELECT *, '(' || lat_bin || ', ' || lon_bin || ')' AS area_key FROM grid),
areas AS (SELECT area_key, CAST(row_number() OVER (ORDER BY area_key) - 1 AS INTEGER) AS item
          FROM (SELECT DISTINCT area_key FROM keyed)),
events AS (SELECT k.*, a.item FROM keyed k JOIN areas a USING (area_key)),
users AS (SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS BIGINT) AS "user"
          FROM events GROUP BY user_id HAVING count(*) >= 4)
"""

NEXT_AREA_EXAMPLES_SQL = CLEAN_GRID_SQL + """,
head AS (SELECT e.*, row_number() OVER (PARTITION BY user_id ORDER BY epoch_s, checkin_id) AS rn
         FROM events e),
seqs AS (SELECT u."user", h.user_id,
                list(h.item ORDER BY h.epoch_s, h.checkin_id) AS items,
                list(h.epoch_s ORDER BY h.epoch_s, h.checkin_id) AS times
         FROM head h JOIN users u USING (user_id) WHERE h.rn <= 30 GROUP BY u."user", h.user_id)
SELECT "user", user_id,
       list_slice(items, 1, len(items) - 2) AS train_items,
       list_slice(times, 1, len(times) - 2) AS train_times,
       items[len(items) - 1] AS train_label,
       list_slice(items, 2, len(items) - 1) AS test_items,
       list_slice(times, 2, len(times) - 1) AS test_times,
       items[len(items)] AS test_label,
       CAST(len(items) - 2 AS INTEGER) AS seq_len
FROM seqs
"""

PREPARE_SERVING_DATASET_SQL = CLEAN_GRID_SQL + """
SELECT u."user", u.user_id,
       list(e.item ORDER BY e.epoch_s, e.checkin_id) AS items,
       list(e.epoch_s ORDER BY e.epoch_s, e.checkin_id) AS times
FROM events e JOIN users u USING (user_id)
WHERE u."user" <= 20001
GROUP BY u."user", u.user_id
"""


def with_targets(seqs: DataFrame) -> DataFrame:
    """Next-area targets of the full sequence: second-to-last and last area."""
    return seqs.withColumn("target_train", F.element_at("items", -2).cast("int")) \
               .withColumn("target_test", F.element_at("items", -1).cast("int"))


def activity_lines(seqs: DataFrame) -> DataFrame:
    """One text line per user: 'user: item:time item:time', no trailing space."""
    pairs = F.zip_with("items", "times", lambda i, t: F.concat(i.cast("string"), F.lit(":"), t.cast("string")))
    return seqs.select(F.concat(F.col("user").cast("string"), F.lit(": "),
                                F.array_join(pairs, " ")).alias("value"))


def area_vocabulary(seqs: DataFrame) -> DataFrame:
    """Distinct areas used by the sequences, ascending, numbered 0..V-1 (at most q*q rows)."""
    used = seqs.select(F.explode("items").alias("item")).distinct()
    return small_index(used, ["item"], "class_id").withColumn("class_id", F.col("class_id").cast("int"))


def research_dataset(spark: SparkSession, data_dir: str) -> PreparedDataset:
    ds = build_dataset(stored_clean_checkins(spark, data_dir), read_friendships(spark, data_dir),
                       max_id=RESEARCH_MAX_ID, require_friends=True)
    ds.sequences = with_targets(ds.sequences)
    return ds


def write_research_exports(ds: PreparedDataset, out: str) -> None:
    """CSV, text and edge-list exports read by the training code.

    The sequence table is written first and the text exports are read from it, so the
    per-user sort runs once.
    """
    ds.sequences.write.mode("overwrite").parquet(f"{out}/sequences")
    seqs = ds.sequences.sparkSession.read.parquet(f"{out}/sequences")
    seqs.select("user", F.to_json("items").alias("location_id_bin"),
                F.to_json("times").alias("checkin_time")) \
        .write.mode("overwrite").option("header", True).csv(f"{out}/sequences_csv")
    seqs.select("user", "target_test", "target_train") \
        .write.mode("overwrite").option("header", True).csv(f"{out}/targets_csv")
    ds.edges.write.mode("overwrite").option("header", True).csv(f"{out}/edges_csv")
    ds.edges.select(F.concat_ws(" ", "src", "dst").alias("value")) \
        .write.mode("overwrite").text(f"{out}/edge_list")
    activity_lines(seqs).write.mode("overwrite").text(f"{out}/activity_text")
    area_vocabulary(seqs).write.mode("overwrite").parquet(f"{out}/area_vocabulary")
    ds.user_map.write.mode("overwrite").parquet(f"{out}/user_map")
    ds.area_map.write.mode("overwrite").parquet(f"{out}/area_map")


def prepare_research_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the research exports; return (user, user_id, items, times, targets)."""
    out = out_dir or work_dir(spark, "research-dataset")
    ds = research_dataset(spark, data_dir)
    write_research_exports(ds, out)
    return spark.read.parquet(f"{out}/sequences").select(
        "user", "user_id", "items", "times", "target_train", "target_test")


def parse_activity_text(lines: DataFrame) -> DataFrame:
    """Activity text lines back into (user, items, times); any white space separates tokens."""
    text = F.regexp_replace(F.col("value"), r"^\s+|\s+$", "")
    tokens = lines.select(F.split(text, r"\s+").alias("tok"), text.alias("_t")).where(F.col("_t") != "")
    rest = F.slice("tok", 2, F.greatest(F.size("tok") - 1, F.lit(0)))
    return tokens.select(
        F.regexp_replace(F.element_at("tok", 1), ":$", "").cast("long").alias("user"),
        F.transform(rest, lambda t: F.substring_index(t, ":", 1).cast("int")).alias("items"),
        F.transform(rest, lambda t: F.substring_index(t, ":", -1).cast("long")).alias("times"))


def read_activity_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or work_dir(spark, "activity-text")
    ds = research_dataset(spark, data_dir)
    write_research_exports(ds, out)
    return parse_activity_text(spark.read.text(f"{out}/activity_text"))


RESEARCH_GRID_SQL = CLEAN_GRID_SQL.replace(
    "FROM events GROUP BY user_id HAVING count(*) >= 4",
    "FROM events WHERE user_id IN (SELECT src FROM friendships) GROUP BY user_id HAVING count(*) >= 4")

PREPARE_RESEARCH_DATASET_SQL = RESEARCH_GRID_SQL + """,
seqs AS (SELECT u."user", u.user_id,
                list(e.item ORDER BY e.epoch_s, e.checkin_id) AS items,
                list(e.epoch_s ORDER BY e.epoch_s, e.checkin_id) AS times
         FROM events e JOIN users u USING (user_id) WHERE u."user" <= 20000 GROUP BY u."user", u.user_id)
SELECT "user", user_id, items, times, items[len(items) - 1] AS target_train, items[len(items)] AS target_test
FROM seqs
"""

READ_ACTIVITY_TEXT_SQL = ("SELECT \"user\", items, times FROM (" + PREPARE_RESEARCH_DATASET_SQL + ")")

INGEST_CHECKINS_SQL = """
SELECT DISTINCT checkin_id, user_id, checkin_time, CAST(epoch(checkin_time) AS BIGINT) AS epoch_s,
       latitude, longitude, regexp_replace(location_id, '^\\s+|\\s+$', '', 'g') AS location_id
FROM checkins
WHERE latitude IS NOT NULL AND lower(CAST(latitude AS VARCHAR)) <> 'nan'
  AND longitude IS NOT NULL AND lower(CAST(longitude AS VARCHAR)) <> 'nan'
  AND location_id IS NOT NULL
"""
