"""Profiling of the raw check-in log and friendship list.

Every profile is a handful of aggregations whose shuffles carry one row per distinct
key (Spark combines counts on the map side first), so a user or an instant holding a
large share of all rows costs no more than any other key. Several group-bys over the
same table are fused into one scan by exploding each row into one (dimension, key)
row per grouping and aggregating once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locseq.operators.checkins import clean_checkins, is_complete
from locseq.operators.grid import assign_grid
from locseq.operators.ids import global_index
from locseq.sources.tables import read_checkins, read_friendships, read_table


def _keyed(dim: str, lkey: Column | None = None, skey: Column | None = None,
           dkey: Column | None = None) -> Column:
    return F.struct(F.lit(dim).alias("dim"),
                    (lkey if lkey is not None else F.lit(None)).cast("long").alias("lk"),
                    (skey if skey is not None else F.lit(None)).cast("string").alias("sk"),
                    (dkey if dkey is not None else F.lit(None)).cast("double").alias("dk"),
                    (F.lit(None).cast("timestamp")).alias("tk"),
                    F.lit(None).cast("date").alias("dt"))


def _keyed_time(dim: str, tkey: Column | None = None, dtkey: Column | None = None) -> Column:
    return F.struct(F.lit(dim).alias("dim"), F.lit(None).cast("long").alias("lk"),
                    F.lit(None).cast("string").alias("sk"), F.lit(None).cast("double").alias("dk"),
                    (tkey if tkey is not None else F.lit(None)).cast("timestamp").alias("tk"),
                    (dtkey if dtkey is not None else F.lit(None)).cast("date").alias("dt"))


def dataset_overview_of(checkins: DataFrame, friendships: DataFrame) -> DataFrame:
    """One row of volumes, missing values, activity peaks and degree extremes."""
    incomplete = (~is_complete()).cast("long")
    c_keys = F.array(
        _keyed("user", lkey=F.col("user_id")),
        _keyed("loc", skey=F.col("location_id")),
        _keyed_time("instant", tkey=F.col("checkin_time")),
        _keyed_time("day", dtkey=F.to_date("checkin_time")),
        _keyed("all"),
    )
    c = checkins.select(F.explode(c_keys).alias("k"), incomplete.alias("bad"))
    f_keys = F.array(_keyed("src", lkey=F.col("src")), _keyed("edges"))
    f = friendships.select(F.explode(f_keys).alias("k"), F.lit(0).cast("long").alias("bad"))
    groups = (c.unionByName(f)
              .groupBy("k.dim", "k.lk", "k.sk", "k.dk", "k.tk", "k.dt")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("bad").alias("bad")))

    def key_present() -> Column:
        return (F.col("lk").isNotNull() | F.col("sk").isNotNull() | F.col("tk").isNotNull()
                | F.col("dt").isNotNull())

    def of(dim: str, value: Column) -> Column:
        return F.when(F.col("dim") == dim, value)

    return groups.agg(
        F.coalesce(F.max(of("all", F.col("n"))), F.lit(0)).cast("long").alias("n_rows"),
        F.count(of("user", F.lit(1))).cast("long").alias("n_users"),
        F.count(of("loc", F.when(key_present(), 1))).cast("long").alias("n_locations"),
        F.coalesce(F.max(of("all", F.col("bad"))), F.lit(0)).cast("long").alias("n_incomplete"),
        F.count(of("day", F.lit(1))).cast("long").alias("active_days"),
        F.max(of("day", F.col("n"))).cast("long").alias("peak_day_checkins"),
        F.max(of("instant", F.col("n"))).cast("long").alias("peak_instant_checkins"),
        F.max(of("user", F.col("n"))).cast("long").alias("max_user_checkins"),
        F.coalesce(F.max(of("edges", F.col("n"))), F.lit(0)).cast("long").alias("n_edges"),
        F.max(of("src", F.col("n"))).cast("long").alias("max_friends"),
        F.count(of("src", F.lit(1))).cast("long").alias("users_with_friends"),
    )


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset_overview_of(read_checkins(spark, data_dir), read_friendships(spark, data_dir))


def _distinct_rows(df: DataFrame, table: str, cols: list[tuple[str, Column, bool]]) -> DataFrame:
    """Long rows (table, column, value) for distinct counting; floats keep their type."""
    keys = F.array(*[
        F.struct(F.lit(name).alias("column_name"),
                 (c if floating else F.lit(None)).cast("double").alias("dv"),
                 (F.lit(None) if floating else c).cast("string").alias("sv"),
                 ((c.isNull() | F.isnan(c)) if floating else c.isNull()).alias("missing"))
        for name, c, floating in cols])
    return df.select(F.lit(table).alias("table_name"), F.explode(keys).alias("k")).select(
        "table_name", "k.*")


def distinct_counts_of(checkins: DataFrame, friendships: DataFrame, gridded: DataFrame) -> DataFrame:
    rows = _distinct_rows(checkins, "checkins", [
        ("user_id", F.col("user_id"), False), ("latitude", F.col("latitude"), True),
        ("longitude", F.col("longitude"), True), ("location_id", F.col("location_id"), False),
    ]).unionByName(_distinct_rows(friendships, "friendships", [
        ("src", F.col("src"), False), ("dst", F.col("dst"), False),
    ])).unionByName(_distinct_rows(gridded, "grid", [
        ("lat_bin", F.col("lat_bin"), False), ("lon_bin", F.col("lon_bin"), False),
        ("area", F.col("area_key"), False),
    ]))
    # Missing values collapse onto one key so they count as one more value.
    keyed = rows.select("table_name", "column_name", "missing",
                        F.when(F.col("missing"), None).otherwise(F.col("dv")).alias("dv"),
                        F.when(F.col("missing"), None).otherwise(F.col("sv")).alias("sv"))
    per_value = (keyed.groupBy("table_name", "column_name", "missing", "dv", "sv")
                 .agg(F.count(F.lit(1)).alias("n")))
    return (per_value.groupBy("table_name", "column_name")
            .agg(F.count(F.lit(1)).cast("long").alias("n_distinct"),
                 F.sum("n").cast("long").alias("n_values")))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    checkins = read_checkins(spark, data_dir)
    gridded = assign_grid(clean_checkins(checkins))
    return distinct_counts_of(checkins, read_friendships(spark, data_dir), gridded)


def value_counts_of(checkins: DataFrame, gridded: DataFrame) -> DataFrame:
    """Frequency of every value, ranked per column by count, then value text."""
    stored = checkins.select(F.explode(F.array(
        F.struct(F.lit("user_id").alias("column_name"), F.col("user_id").cast("string").alias("value")),
        F.struct(F.lit("checkin_time").alias("column_name"),
                 F.date_format("checkin_time", "yyyy-MM-dd HH:mm:ss").alias("value")),
        F.struct(F.lit("location_id").alias("column_name"), F.col("location_id").alias("value")),
    )).alias("k")).select("k.*")
    areas = gridded.select(F.lit("area").alias("column_name"), F.col("area_key").alias("value"))
    counts = (stored.unionByName(areas).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    # Ranks come from one balanced global sort, so a column with many values of the
    # same count is not numbered by a single task.
    positioned = global_index(counts, [F.col("column_name"), F.col("n").desc(),
                                           F.col("value")], "_pos")
    starts = positioned.groupBy("column_name").agg(F.min("_pos").alias("_start"))
    return (positioned.join(F.broadcast(starts), "column_name")
            .select("column_name", "value", F.col("n").cast("long").alias("n"),
                    (F.col("_pos") - F.col("_start") + 1).cast("long").alias("rank")))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    checkins = read_checkins(spark, data_dir)
    return value_counts_of(checkins, assign_grid(clean_checkins(checkins)))


NULL_PROFILE_TABLES = ["checkins", "friendships", "requests", "user_histories",
                       "vector_batches", "batch_metrics"]


def null_profile_of(df: DataFrame, table: str) -> DataFrame:
    """(table, column, n_missing, n_rows, pct) for columns with a missing value."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    names = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        floating = isinstance(field.dataType, (T.DoubleType, T.FloatType))
        missing = (c.isNull() | F.isnan(c)) if floating else c.isNull()
        aggs.append(F.sum(missing.cast("long")).alias(field.name))
        names.append(field.name)
    wide = df.agg(*aggs)
    long = wide.select(F.col("_rows"), F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(f"`{n}`").alias("n_missing")) for n in names
    ])).alias("k")).select("_rows", "k.*")
    return (long.where(F.col("n_missing") > 0)
            .select(F.lit(table).alias("table_name"), "column_name",
                    F.col("n_missing").cast("long").alias("n_missing"),
                    F.col("_rows").cast("long").alias("n_rows"),
                    (F.lit(100.0) * F.col("n_missing") / F.col("_rows")).alias("pct_missing")))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    out = None
    for name in NULL_PROFILE_TABLES:
        part = null_profile_of(read_table(spark, data_dir, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def daily_activity_of(checkins: DataFrame) -> DataFrame:
    return (checkins.groupBy(F.to_date("checkin_time").alias("day"))
            .agg(F.count(F.lit(1)).cast("long").alias("n_checkins"),
                 F.count_distinct("user_id").cast("long").alias("n_users")))


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_activity_of(read_checkins(spark, data_dir))


def degree_counts_of(friendships: DataFrame) -> DataFrame:
    ends = friendships.select(F.explode(F.array(
        F.struct(F.col("src").alias("user_id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("dst").alias("user_id"), F.lit(0).alias("o"), F.lit(1).alias("i")),
    )).alias("e")).select("e.*")
    return ends.groupBy("user_id").agg(F.sum("o").cast("long").alias("out_degree"),
                                       F.sum("i").cast("long").alias("in_degree"))


def degree_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return degree_counts_of(read_friendships(spark, data_dir))


def _as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def column_summary_of(df: DataFrame) -> DataFrame:
    """Type, count, present count and text min / max of every column, in one scan."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for field in df.schema.fields:
        c = F.col(field.name)
        floating = isinstance(field.dataType, (T.DoubleType, T.FloatType))
        present = c.isNotNull() & ~F.isnan(c) if floating else c.isNotNull()
        kept = F.when(present, c)
        aggs += [F.count(kept).alias(f"{field.name}__n"),
                 F.min(kept).alias(f"{field.name}__min"), F.max(kept).alias(f"{field.name}__max")]
    wide = df.agg(*aggs)
    parts = [F.struct(F.lit(f.name).alias("column_name"),
                      F.lit(f.dataType.simpleString()).alias("data_type"),
                      F.col(f"{f.name}__n").cast("long").alias("n_present"),
                      _as_text(F.col(f"{f.name}__min"), f.dataType).alias("min_value"),
                      _as_text(F.col(f"{f.name}__max"), f.dataType).alias("max_value"))
             for f in df.schema.fields]
    return wide.select(F.col("_rows"), F.explode(F.array(*parts)).alias("k")).select(
        "k.column_name", "k.data_type", F.col("_rows").cast("long").alias("n_rows"),
        "k.n_present", "k.min_value", "k.max_value")


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_summary_of(read_checkins(spark, data_dir))


def complement_of(clean: DataFrame, friendships: DataFrame) -> DataFrame:
    """Users with clean check-ins that occur in no friendship row."""
    in_graph = friendships.select(F.explode(F.array("src", "dst")).alias("user_id")).distinct()
    counts = clean.groupBy("user_id").agg(F.count(F.lit(1)).cast("long").alias("n_checkins"))
    return counts.join(in_graph, "user_id", "left_anti")


def complement(spark: SparkSession, data_dir: str) -> DataFrame:
    return complement_of(clean_checkins(read_checkins(spark, data_dir)),
                         read_friendships(spark, data_dir))


CLEAN_VIEW_SQL = """
clean AS (
  SELECT DISTINCT checkin_id, user_id, checkin_time,
         CAST(epoch(checkin_time) AS BIGINT) AS epoch_s, latitude, longitude,
         regexp_replace(location_id, '^\\s+|\\s+$', '', 'g') AS location_id
  FROM checkins
  WHERE latitude IS NOT NULL AND NOT lower(CAST(latitude AS VARCHAR)) = 'nan'
    AND longitude IS NOT NULL AND NOT lower(CAST(longitude AS VARCHAR)) = 'nan'
    AND location_id IS NOT NULL
)"""

DATASET_OVERVIEW_SQL = """
SELECT
  (SELECT count(*) FROM checkins) AS n_rows,
  (SELECT count(DISTINCT user_id) FROM checkins) AS n_users,
  (SELECT count(DISTINCT location_id) FROM checkins) AS n_locations,
  (SELECT count(*) FROM checkins WHERE latitude IS NULL OR lower(CAST(latitude AS VARCHAR)) = 'nan'
      OR longitude IS NULL OR lower(CAST(longitude AS VARCHAR)) = 'nan' OR location_id IS NULL) AS n_incomplete,
  (SELECT count(DISTINCT CAST(checkin_time AS DATE)) FROM checkins) AS active_days,
  (SELECT max(n) FROM (SELECT count(*) AS n FROM checkins GROUP BY CAST(checkin_time AS DATE))) AS peak_day_checkins,
  (SELECT max(n) FROM (SELECT count(*) AS n FROM checkins GROUP BY checkin_time)) AS peak_instant_checkins,
  (SELECT max(n) FROM (SELECT count(*) AS n FROM checkins GROUP BY user_id)) AS max_user_checkins,
  (SELECT count(*) FROM friendships) AS n_edges,
  (SELECT max(n) FROM (SELECT count(*) AS n FROM friendships GROUP BY src)) AS max_friends,
  (SELECT count(DISTINCT src) FROM friendships) AS users_with_friends
"""

DAILY_ACTIVITY_SQL = """
SELECT CAST(checkin_time AS DATE) AS day, count(*) AS n_checkins, count(DISTINCT user_id) AS n_users
FROM checkins GROUP BY 1
"""

DEGREE_COUNTS_SQL = """
SELECT user_id, sum(o)::BIGINT AS out_degree, sum(i)::BIGINT AS in_degree FROM (
  SELECT src AS user_id, 1 AS o, 0 AS i FROM friendships
  UNION ALL SELECT dst, 0, 1 FROM friendships) GROUP BY user_id
"""

COMPLEMENT_SQL = "WITH " + CLEAN_VIEW_SQL.strip() + """
SELECT user_id, count(*) AS n_checkins FROM clean
WHERE user_id NOT IN (SELECT src FROM friendships UNION SELECT dst FROM friendships)
GROUP BY user_id
"""

COLUMN_SUMMARY_SQL = """
WITH s AS (SELECT
  count(*) AS n,
  count(checkin_id) AS a_n, min(checkin_id)::VARCHAR AS a_min, max(checkin_id)::VARCHAR AS a_max,
  count(user_id) AS b_n, min(user_id)::VARCHAR AS b_min, max(user_id)::VARCHAR AS b_max,
  count(checkin_time) AS c_n, strftime(min(checkin_time), '%Y-%m-%d %H:%M:%S.%f') AS c_min,
      strftime(max(checkin_time), '%Y-%m-%d %H:%M:%S.%f') AS c_max,
  count(latitude) FILTER (WHERE NOT lower(CAST(latitude AS VARCHAR)) = 'nan') AS d_n,
      min(latitude) FILTER (WHERE NOT lower(CAST(latitude AS VARCHAR)) = 'nan')::VARCHAR AS d_min,
      max(latitude) FILTER (WHERE NOT lower(CAST(latitude AS VARCHAR)) = 'nan')::VARCHAR AS d_max,
  count(longitude) FILTER (WHERE NOT lower(CAST(longitude AS VARCHAR)) = 'nan') AS e_n,
      min(longitude) FILTER (WHERE NOT lower(CAST(longitude AS VARCHAR)) = 'nan')::VARCHAR AS e_min,
      max(longitude) FILTER (WHERE NOT lower(CAST(longitude AS VARCHAR)) = 'nan')::VARCHAR AS e_max,
  count(location_id) AS f_n, min(location_id) AS f_min, max(location_id) AS f_max,
  count(received_at) AS g_n, strftime(min(received_at), '%Y-%m-%d %H:%M:%S.%f') AS g_min,
      strftime(max(received_at), '%Y-%m-%d %H:%M:%S.%f') AS g_max
  FROM checkins)
SELECT 'checkin_id' AS column_name, 'bigint' AS data_type, n AS n_rows, a_n AS n_present, a_min AS min_value, a_max AS max_value FROM s
UNION ALL SELECT 'user_id', 'bigint', n, b_n, b_min, b_max FROM s
UNION ALL SELECT 'checkin_time', 'timestamp', n, c_n, c_min, c_max FROM s
UNION ALL SELECT 'latitude', 'double', n, d_n, d_min, d_max FROM s
UNION ALL SELECT 'longitude', 'double', n, e_n, e_min, e_max FROM s
UNION ALL SELECT 'location_id', 'string', n, f_n, f_min, f_max FROM s
UNION ALL SELECT 'received_at', 'timestamp', n, g_n, g_min, g_max FROM s
"""

DISTINCT_COUNTS_SQL = "WITH " + CLEAN_VIEW_SQL.strip() + """,
lat_e AS (SELECT list(v ORDER BY i) AS e FROM (
  SELECT t.i, l.v FROM range(1, 15) t(i), (SELECT count(*) AS n FROM clean) nc,
       (SELECT latitude AS v, row_number() OVER (ORDER BY latitude) - 1 AS r FROM clean) l
  WHERE l.r = (t.i * (nc.n - 1)) // 15)),
lon_e AS (SELECT list(v ORDER BY i) AS e FROM (
  SELECT t.i, l.v FROM range(1, 15) t(i), (SELECT count(*) AS n FROM clean) nc,
       (SELECT longitude AS v, row_number() OVER (ORDER BY longitude) - 1 AS r FROM clean) l
  WHERE l.r = (t.i * (nc.n - 1)) // 15)),
grid AS (SELECT len(list_filter(a.e, lambda x: x < c.latitude)) AS lat_bin,
                len(list_filter(b.e, lambda x: x < c.longitude)) AS lon_bin FROM clean c, lat_e a, lon_e b)
SELECT 'checkins' AS table_name, 'user_id' AS column_name,
       count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS n_distinct, count(*) AS n_values FROM checkins
UNION ALL SELECT 'checkins', 'latitude', count(DISTINCT latitude) FILTER (WHERE NOT lower(CAST(latitude AS VARCHAR)) = 'nan')
       + max(CASE WHEN latitude IS NULL OR lower(CAST(latitude AS VARCHAR)) = 'nan' THEN 1 ELSE 0 END), count(*) FROM checkins
UNION ALL SELECT 'checkins', 'longitude', count(DISTINCT longitude) FILTER (WHERE NOT lower(CAST(longitude AS VARCHAR)) = 'nan')
       + max(CASE WHEN longitude IS NULL OR lower(CAST(longitude AS VARCHAR)) = 'nan' THEN 1 ELSE 0 END), count(*) FROM checkins
UNION ALL SELECT 'checkins', 'location_id', count(DISTINCT location_id)
       + max(CASE WHEN location_id IS NULL THEN 1 ELSE 0 END), count(*) FROM checkins
UNION ALL SELECT 'friendships', 'src', count(DISTINCT src), count(*) FROM friendships
UNION ALL SELECT 'friendships', 'dst', count(DISTINCT dst), count(*) FROM friendships
UNION ALL SELECT 'grid', 'lat_bin', count(DISTINCT lat_bin), count(*) FROM grid
UNION ALL SELECT 'grid', 'lon_bin', count(DISTINCT lon_bin), count(*) FROM grid
UNION ALL SELECT 'grid', 'area', count(DISTINCT '(' || lat_bin || ', ' || lon_bin || ')'), count(*) FROM grid
"""

VALUE_COUNTS_SQL = "WITH " + CLEAN_VIEW_SQL.strip() + """,
lat_e AS (SELECT list(v ORDER BY i) AS e FROM (
  SELECT t.i, l.v FROM range(1, 15) t(i), (SELECT count(*) AS n FROM clean) nc,
       (SELECT latitude AS v, row_number() OVER (ORDER BY latitude) - 1 AS r FROM clean) l
  WHERE l.r = (t.i * (nc.n - 1)) // 15)),
lon_e AS (SELECT list(v ORDER BY i) AS e FROM (
  SELECT t.i, l.v FROM range(1, 15) t(i), (SELECT count(*) AS n FROM clean) nc,
       (SELECT longitude AS v, row_number() OVER (ORDER BY longitude) - 1 AS r FROM clean) l
  WHERE l.r = (t.i * (nc.n - 1)) // 15)),
grid AS (SELECT '(' || len(list_filter(a.e, lambda x: x < c.latitude)) || ', '
                || len(list_filter(b.e, lambda x: x < c.longitude)) || ')' AS area_key
         FROM clean c, lat_e a, lon_e b),
vals AS (SELECT 'user_id' AS column_name, CAST(user_id AS VARCHAR) AS value FROM checkins
         UNION ALL SELECT 'checkin_time', strftime(checkin_time, '%Y-%m-%d %H:%M:%S') FROM checkins
         UNION ALL SELECT 'location_id', location_id FROM checkins
         UNION ALL SELECT 'area', area_key FROM grid),
c AS (SELECT column_name, value, count(*) AS n FROM vals WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value, n, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rank FROM c
"""


def _null_profile_sql() -> str:
    from locseq.sources.tables import SCHEMAS
    parts = []
    for table in NULL_PROFILE_TABLES:
        for field in SCHEMAS[table].fields:
            name = field.name
            if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
                cond = f"{name} IS NULL OR lower(CAST({name} AS VARCHAR)) = 'nan'"
            else:
                cond = f"{name} IS NULL"
            parts.append(f"SELECT '{table}' AS table_name, '{name}' AS column_name, "
                         f"count(*) FILTER (WHERE {cond}) AS n_missing, count(*) AS n_rows FROM {table}")
    body = "\nUNION ALL ".join(parts)
    return ("SELECT table_name, column_name, n_missing, n_rows, 100.0 * n_missing / n_rows AS pct_missing\n"
            f"FROM ({body}) WHERE n_missing > 0")


NULL_PROFILE_SQL = _null_profile_sql()
