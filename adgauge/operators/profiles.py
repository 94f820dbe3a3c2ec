"""Category profiles: a group's points and event counts per category, in first-seen order.

A profile is one row with a `categories` array and a single timestamp, `max_event_ms`. Entries are
always aggregated as flat rows and nested last, so an array never has more than one entry per
category, regardless of how many events or profiles it summarizes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from adgauge.functions.scoring import points


def aggregate_category_entries(
    events: DataFrame, keys: Sequence[str], worth: Column | None = None
) -> DataFrame:
    """Aggregate points, event count, first event and latest event time per group and category.

    `worth` is the expression for an event's points and defaults to `points()`.
    """
    return events.groupBy(*keys, "category").agg(
        F.min("seq").alias("first_seq"),
        min_by("ad_id", "seq").alias("first_ad_id"),
        F.sum(points() if worth is None else worth).alias("score_sum"),
        count("*").alias("event_count"),
        greatest(F.max("event_ms"), lit(0)).alias("max_event_ms"),
    )


def build_profiles(
    events: DataFrame, keys: Sequence[str], worth: Column | None = None
) -> DataFrame:
    """Build one profile per group. `max_event_ms` is the latest event time, and at least 0."""
    entry = struct("first_seq", "category", "score_sum", "event_count")
    return (
        aggregate_category_entries(events, keys, worth)
        .groupBy(*keys)
        .agg(
            F.max("max_event_ms").alias("max_event_ms"),
            sort_array(collect_list(entry)).alias("categories"),
        )
    )


def merge_profiles(profiles: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Merge each group's profiles, sorted by the `order` column, which must be unique per group.

    Values are summed per category, nulls count as 0, and categories stay in first-seen order.
    `max_event_ms` is the latest timestamp overall; `left_event_ms` is the timestamp of the first
    profile, for consumers that expect a merge to preserve it.
    """
    entries = profiles.select(
        *keys,
        order,
        "max_event_ms",
        posexplode_outer("categories").alias("pos", "entry")
    )
    # Empty profiles and null entries are grouped separately and contribute no category.
    totals = entries.groupBy(
        *keys, isnotnull("entry").alias("listed"), "entry.category"
    ).agg(
        F.min(order).alias("first_profile"),
        F.min(struct(order, "pos")).alias("place"),
        coalesce(F.sum("entry.score_sum"), lit(0)).alias("score_sum"),
        coalesce(F.sum("entry.event_count"), lit(0)).alias("event_count"),
        count_if(coalesce("pos", lit(0)) == 0).alias("profiles"),
        min_by("max_event_ms", order).alias("left_event_ms"),
        F.max("max_event_ms").alias("max_event_ms"),
    )
    sortable = struct(
        "place", struct("category", "score_sum", "event_count").alias("entry")
    )
    return totals.groupBy(*keys).agg(
        F.sum("profiles").alias("profiles"),
        min_by("left_event_ms", "first_profile").alias("left_event_ms"),
        F.max("max_event_ms").alias("max_event_ms"),
        sort_array(collect_list(when(col("listed"), sortable)))["entry"].alias(
            "categories"
        ),
    )


def flatten_profiles(profiles: DataFrame) -> DataFrame:
    """Explode to one row per non-null entry, with its index `pos` and the other profile columns."""
    other_columns = [name for name in profiles.columns if name != "categories"]
    entries = profiles.select(
        *other_columns, posexplode("categories").alias("pos", "entry")
    )
    return entries.filter(isnotnull("entry")).select(*other_columns, "pos", "entry.*")
