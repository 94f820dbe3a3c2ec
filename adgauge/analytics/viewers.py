"""Viewer-level behaviour per ad. An event's `attr` is its viewer ID; empty means unknown."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    isnotnull,
    struct,
    when,
)

from adgauge.functions.clock import MINUTE_MS, SECOND_MS, within
from adgauge.functions.scoring import is_click, is_valid_watched, score
from adgauge.operators import ordered

ATTRIBUTION_WINDOW_MS = 10 * MINUTE_MS
BURST_WINDOW_MS = 10 * SECOND_MS
VIEWER_AD_KEYS = ("attr", "ad_id")


def filter_identified_events(events: DataFrame) -> DataFrame:
    """Keep events that have both an ad ID and a viewer ID."""
    return events.filter("ad_id IS NOT NULL AND attr != ''")


def filter_timestamped_actions(events: DataFrame) -> DataFrame:
    """Keep valid clicks and watches with an ad, a viewer and an event time, and add `is_click`."""
    valid_events = filter_identified_events(events).filter(
        isnotnull("event_ms") & is_valid_watched()
    )
    return valid_events.withColumn("is_click", is_click())


def is_first_occurrence() -> Column:
    """Return whether a sorted row's `seq` differs from the preceding row's, `previous_seq`.

    Duplicates are adjacent after sorting, so they can be dropped without an extra shuffle.
    """
    return ~equal_null("seq", "previous_seq")


def attribute_clicks(
    events: DataFrame, lookback_ms: int = ATTRIBUTION_WINDOW_MS
) -> DataFrame:
    """Attribute each click to the viewer's latest watch of that ad within `lookback_ms`, if any."""
    watch = when(~col("is_click"), struct("event_ms", "seq", "watched"))
    actions = ordered.with_window_measures(
        filter_timestamped_actions(events),
        VIEWER_AD_KEYS,
        ["event_ms", "is_click", "seq"],
        {"previous_seq": ordered.previous("seq"), "watch": ordered.running_max(watch)},
    )
    attributed_watch = when(
        within("watch.event_ms", "event_ms", lookback_ms), col("watch")
    )
    clicks = actions.filter(col("is_click") & is_first_occurrence()).withColumn(
        "watch", attributed_watch
    )
    return clicks.selectExpr(
        "seq AS click_seq",
        "ad_id",
        "attr",
        "watch.seq AS watch_seq",
        "watch.watched",
        "event_ms - watch.event_ms AS gap_ms",
    )


def compute_fatigue_curve(events: DataFrame) -> DataFrame:
    """Compute the mean watched fraction by category and the viewer's exposure count for the ad."""
    watches = ordered.with_window_measures(
        filter_timestamped_actions(events).filter("NOT is_click"),
        VIEWER_AD_KEYS,
        ["event_ms", "seq"],
        {"previous_seq": ordered.previous("seq")},
        {"exposure_no": ordered.running_sum(is_first_occurrence().cast("int"))},
    )
    return (
        watches.filter(is_first_occurrence())
        .groupBy("category", "exposure_no")
        .agg(
            count("*").alias("watches"),
            count_if(col("watched") == 1).alias("completed"),
            avg("watched").alias("avg_watched"),
        )
    )


def measure_click_burst_impact(
    events: DataFrame, burst_ms: int = BURST_WINDOW_MS
) -> DataFrame:
    """Compute each affected ad's mean score with and without repeat clicks within `burst_ms`."""
    actions = ordered.with_window_measures(
        filter_timestamped_actions(events),
        VIEWER_AD_KEYS,
        ["event_ms", "seq"],
        {
            "previous_seq": ordered.previous("seq"),
            "previous_click_ms": ordered.max_before(
                when(col("is_click"), col("event_ms"))
            ),
        },
    )
    is_burst_click = col("is_click") & within("previous_click_ms", "event_ms", burst_ms)
    return (
        actions.filter(is_first_occurrence())
        .groupBy("ad_id")
        .agg(
            count("*").alias("events"),
            count_if("is_click").alias("clicks"),
            count_if(is_burst_click).alias("burst_clicks"),
            count_distinct(when(is_burst_click, col("attr"))).alias("burst_viewers"),
            avg(score()).alias("avg_score"),
            avg(when(~is_burst_click, score())).alias("discounted_avg_score"),
        )
        .filter("burst_clicks > 0")
    )
