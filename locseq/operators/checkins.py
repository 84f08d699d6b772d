"""Cleaning of the raw check-in feed.

A usable check-in has both coordinates (neither null nor NaN) and a venue id. Rows
missing any of them are quarantined with a reason, never silently dropped. A redelivered
check-in repeats its whole row, so one row per ``checkin_id`` is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLEAN_COLUMNS = ["checkin_id", "user_id", "checkin_time", "epoch_s", "latitude", "longitude", "location_id"]


def missing_reason(df: DataFrame) -> Column:
    """Comma-separated reasons a row is incomplete, or null when it is complete."""
    parts = [
        F.when(F.col("latitude").isNull(), F.lit("latitude is null"))
        .when(F.isnan("latitude"), F.lit("latitude is NaN")),
        F.when(F.col("longitude").isNull(), F.lit("longitude is null"))
        .when(F.isnan("longitude"), F.lit("longitude is NaN")),
        F.when(F.col("location_id").isNull(), F.lit("location_id is null")),
    ]
    joined = F.concat_ws(", ", *parts)
    return F.when(joined == "", F.lit(None).cast("string")).otherwise(joined)


def is_complete() -> Column:
    return (F.col("latitude").isNotNull() & ~F.isnan("latitude")
            & F.col("longitude").isNotNull() & ~F.isnan("longitude")
            & F.col("location_id").isNotNull())


def strip_text(c: Column) -> Column:
    """Remove surrounding white space only."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def clean_checkins(raw: DataFrame) -> DataFrame:
    """One complete row per check-in id, venue id stripped, epoch seconds added."""
    return (raw.where(is_complete())
            .dropDuplicates(["checkin_id"])
            .select("checkin_id", "user_id", "checkin_time",
                    F.unix_seconds("checkin_time").alias("epoch_s"),
                    "latitude", "longitude",
                    strip_text(F.col("location_id")).alias("location_id")))


def quarantined_checkins(raw: DataFrame) -> DataFrame:
    """Incomplete rows as stored, with the reason they were set aside."""
    return raw.withColumn("reason", missing_reason(raw)).where(F.col("reason").isNotNull())
