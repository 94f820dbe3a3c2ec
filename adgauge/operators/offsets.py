"""Deduplicate redelivered messages by shard and offset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from adgauge.operators import ordered

OFFSET_RANGE_SCHEMA = "shard_no bigint, first_offset bigint, last_offset bigint"


def track_offsets(messages: DataFrame, seen_ranges: DataFrame) -> DataFrame:
    """Combine messages with `seen_ranges` for `deduplicate_by_offset` and `merge_offset_ranges`.

    Offsets are nearly consecutive, so the ranges record every offset ever read in one row per
    shard and gap. Redeliveries are therefore detected regardless of their age.
    """
    new_ranges = messages.selectExpr(
        "*", "msg_offset AS first_offset", "msg_offset AS last_offset"
    )
    is_contiguous = expr(
        "first_offset <= covered_to OR try_subtract(first_offset, covered_to) = 1"
    )
    range_start = when(is_contiguous, lit(None)).otherwise(col("first_offset"))
    return ordered.with_window_measures(
        new_ranges.unionByName(seen_ranges, allowMissingColumns=True),
        ["shard_no"],
        ["first_offset", "seq"],
        {"covered_to": ordered.max_before("last_offset")},
        {"range_start": ordered.running_max(range_start)},
    )


def deduplicate_by_offset(tracked_df: DataFrame) -> DataFrame:
    """Return the earliest message for each previously unseen shard and offset."""
    new_df = tracked_df.filter(
        "seq IS NOT NULL AND (covered_to IS NULL OR covered_to < msg_offset)"
    )
    return new_df.drop("first_offset", "last_offset", "covered_to", "range_start")


def merge_offset_ranges(tracked_df: DataFrame) -> DataFrame:
    """Merge previously seen and new offsets into maximal contiguous ranges."""
    return tracked_df.groupBy("shard_no", col("range_start").alias("first_offset")).agg(
        F.max("last_offset").alias("last_offset")
    )
