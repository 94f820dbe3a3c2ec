"""Data quality checks on the topic and the archive: missing, duplicate, late and invalid data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    min_by,
    struct,
    unix_millis,
)

from adgauge.functions.clock import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    floor_timestamp,
    to_utc_date,
)
from adgauge.functions.numeric import is_finite
from adgauge.functions.scoring import CLICK_SENTINEL, is_valid_watched
from adgauge.operators import ordered
from adgauge.operators.messages import parse_messages

WATERMARK_DELAYS_MS = (0, SECOND_MS, MINUTE_MS, 10 * MINUTE_MS, HOUR_MS, DAY_MS)
DELAY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# A KLL sketch of this size has a rank error below 0.15% with 99% confidence.
DELAY_SKETCH_SIZE = 2000


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Count redelivered and missing offsets per shard."""
    offsets = ordered.with_window_measures(
        messages.select("shard_no", "msg_offset", "seq"),
        ["shard_no"],
        ["msg_offset", "seq"],
        {"previous_offset": ordered.max_before("msg_offset")},
    )
    gap_size = expr("greatest(msg_offset - previous_offset - 1, 0)")
    return offsets.groupBy("shard_no").agg(
        count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        count_if(col("msg_offset") == col("previous_offset")).alias("redelivered"),
        count_if(gap_size > 0).alias("gaps"),
        F.sum(gap_size).alias("missing_offsets"),
        F.max(gap_size).alias("longest_gap"),
    )


def audit_routing(messages: DataFrame) -> DataFrame:
    """Count each ad's shards and its events with a missing or mismatched message key."""
    return (
        parse_messages(messages)
        .filter("reject_reason IS NULL")
        .groupBy("ad_id", "shard_no")
        .agg(
            count("*").alias("events"),
            count_if(isnull("msg_key")).alias("unkeyed_events"),
            count_if(col("msg_key") != col("ad_id")).alias("miskeyed_events"),
        )
        .groupBy("ad_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("events", "unkeyed_events", "miskeyed_events")
            ),
            count("*").alias("shards"),
            (F.sum("events") - F.max("events")).alias("events_off_main_shard"),
        )
    )


def count_daily_quality_issues(events: DataFrame) -> DataFrame:
    """Count duplicate rows and rows with each type of data quality issue per arrival date."""
    arrival_ms = unix_millis("arrived_at")
    event_ms = col("event_ms")
    ad_id = col("ad_id")
    issue_conditions = {
        "no_ad": expr("coalesce(ad_id, '') = ''"),
        "no_category": expr("coalesce(category, '') = ''"),
        "no_viewer": expr("coalesce(attr, '') = ''"),
        "padded_ad": ad_id.startswith(" ") | ad_id.endswith(" "),
        "nonfinite_watched": ~is_finite("watched"),
        "out_of_range_watched": is_finite("watched") & ~is_valid_watched(),
        "no_time": event_ms.isNull(),
        "future_time": event_ms > arrival_ms,
        "stale_time": event_ms < arrival_ms - DAY_MS,
    }
    # Duplicates have identical flags, so one shuffle of narrow rows counts duplicates and issues.
    flags = (condition.alias(name) for name, condition in issue_conditions.items())
    row_counts = events.groupBy(
        "seq", to_utc_date("arrived_at").alias("arrival_date"), *flags
    ).count()
    return row_counts.groupBy("arrival_date").agg(
        F.sum("count").alias("row_count"),
        F.sum(col("count") - 1).alias("repeated_rows"),
        *(expr(f"sum(if({name}, count, 0)) AS {name}") for name in issue_conditions),
    )


def profile_late_events(
    events: DataFrame, watermark_delays_ms: Sequence[int] = WATERMARK_DELAYS_MS
) -> DataFrame:
    """Count the events that each watermark delay would have dropped, per arrival date.

    Future-dated events are excluded: a single one would advance the watermark and make all others
    late.
    """
    valid_events = events.filter(col("event_ms").between(0, unix_millis("arrived_at")))
    event_times = valid_events.select(
        "seq", "event_ms", to_utc_date("arrived_at").alias("arrival_date")
    )
    with_max_time = ordered.with_window_measures(
        event_times, [], ["seq"], {"newest_ms": ordered.running_max("event_ms")}
    )
    late_counts = [
        struct(
            lit(delay_ms).cast("bigint").alias("allowance_ms"),
            count("*").alias("events"),
            expr(f"count_if(newest_ms - event_ms > {delay_ms})").alias("late_events"),
        )
        for delay_ms in watermark_delays_ms
    ]
    daily_counts = with_max_time.groupBy("arrival_date").agg(
        array(*late_counts).alias("losses")
    )
    return daily_counts.select("arrival_date", inline("losses"))


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep the first row of each event and count its `copies`, including reloads and resends."""
    normalized = events.withColumn(
        "watched", coalesce("watched", lit(CLICK_SENTINEL).cast("float"))
    )
    deduplicated = normalized.groupBy(
        "event_ms", "ad_id", "category", "attr", "watched"
    ).agg(
        F.min("seq").alias("seq"),
        min_by("watched", "seq").alias("first_watched"),
        min_by("arrived_at", "seq").alias("arrived_at"),
        count("*").alias("copies"),
    )
    # Grouping normalizes -0.0 to 0.0, so restore the first row's original value.
    return deduplicated.withColumn("watched", col("first_watched")).select(
        *events.columns, "copies"
    )


def estimate_delay_quantiles(events: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the maximum of the ingestion delay per arrival hour."""
    delay = unix_millis("arrived_at") - col("event_ms")
    sketch = kll_sketch_agg_bigint(delay, DELAY_SKETCH_SIZE)
    quantiles = (
        kll_sketch_get_quantile_bigint(sketch, lit(rank)).alias(name)
        for name, rank in DELAY_QUANTILES.items()
    )
    return (
        events.filter("event_ms >= 0")
        .groupBy(floor_timestamp("arrived_at", HOUR_MS).alias("hour_start"))
        .agg(count("*").alias("events"), *quantiles, F.max(delay).alias("max_ms"))
    )
