"""Sensitivity of the count-window report to window size, ordering, precision and category rule."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    flatten,
    lit,
    max_by,
    sort_array,
    struct,
    unix_millis,
    when,
)

from adgauge.functions.scoring import (
    ENGAGEMENT_THRESHOLD,
    is_click,
    is_engaged,
    mean_score,
    reported_score,
    score,
)
from adgauge.operators.count_windows import (
    WINDOW_SIZE,
    summarize_all_windows,
    assign_windows,
    summarize_complete_windows,
    require_positive,
)

_SCORES_PER_CHUNK = 1000


def compare_sum_precision(
    events: DataFrame, size: int = WINDOW_SIZE, threshold: float = ENGAGEMENT_THRESHOLD
) -> DataFrame:
    """Compare each window's sum and engaged flag in float32 and float64, including open windows.

    A float32 sum is order-dependent, so it cannot be built from partial sums. Each window's scores
    are collected into array chunks (four bytes per event), concatenated and summed in order. A
    window never holds more than `size` scores.
    """

    def collect_ordered(order_col: str, value: Column) -> Column:
        return sort_array(collect_list(struct(order_col, value.alias("value"))))[
            "value"
        ]

    scores = flatten(collect_ordered("pack_no", col("scores")))
    sums = (
        assign_windows(events, size)
        .groupBy(
            "ad_id", "window_no", expr(f"event_no div {_SCORES_PER_CHUNK} AS pack_no")
        )
        .agg(
            collect_ordered("seq", score().cast("float")).alias("scores"),
            F.sum(score()).alias("sum64"),
        )
        .groupBy("ad_id", "window_no")
        .agg(
            F.sum(F.size("scores")).alias("event_count"),
            aggregate(scores, lit(0).cast("float"), lambda acc, x: acc + x).alias(
                "sum32"
            ),
            F.sum("sum64").alias("sum64"),
        )
    )
    return sums.withColumns(
        {
            f"engaged{bits}": is_engaged(mean_score(f"sum{bits}"), threshold)
            for bits in (32, 64)
        }
    )


def sweep_settings(
    events: DataFrame, sizes: Sequence[int], thresholds: Sequence[float]
) -> DataFrame:
    """Count the windows and ads reported for each combination of window size and threshold.

    Events are numbered once and pre-aggregated into panes, which are rolled up to each window size.
    """
    require_positive(size=min(sizes))
    pane_size = math.gcd(*sizes)
    exploded_sizes = explode(lit(sorted(set(sizes)))).alias("window_size")
    exploded_thresholds = explode(lit(sorted({float(t) for t in thresholds}))).alias(
        "threshold"
    )
    windows = (
        summarize_all_windows(events, pane_size)
        .select("*", exploded_sizes)
        .groupBy(
            "window_size", "ad_id", expr(f"window_no * {pane_size} div window_size")
        )
        .agg(
            F.sum("score_sum").alias("score_sum"),
            F.sum("event_count").alias("event_count"),
        )
    )
    # An empty window per size keeps every setting in the result, even without any events.
    empty_windows = events.sparkSession.range(1).select(
        exploded_sizes, lit(0).alias("event_count")
    )
    is_complete = col("event_count") == col("window_size")
    engaged = is_complete & is_engaged(mean_score(), col("threshold"))
    return (
        windows.unionByName(empty_windows, allowMissingColumns=True)
        .select("*", exploded_thresholds)
        .groupBy("window_size", "threshold")
        .agg(
            count_if(is_complete).alias("windows"),
            count_if(engaged).alias("engaged_windows"),
            count_distinct(when(engaged, col("ad_id"))).alias("engaged_ads"),
            F.sum(col("event_count") % col("window_size")).alias("open_events"),
        )
    )


def compare_event_orders(
    events: DataFrame, size: int = WINDOW_SIZE, threshold: float = ENGAGEMENT_THRESHOLD
) -> DataFrame:
    """Compare window means in arrival order and event-time order, and flag engagement changes."""

    def compute_means(output_col: str, *order_cols: str) -> DataFrame:
        windows = summarize_complete_windows(events, size, order_cols)
        return windows.select("ad_id", "window_no", reported_score().alias(output_col))

    by_arrival = compute_means("arrival_avg", "seq")
    by_event_time = compute_means("event_time_avg", "event_ms", "seq")
    engagement_changed = is_engaged("arrival_avg", threshold) != is_engaged(
        "event_time_avg", threshold
    )
    return by_arrival.join(by_event_time, ["ad_id", "window_no"]).withColumn(
        "verdict_changed", engagement_changed
    )


def compute_wait_times(events: DataFrame, size: int = WINDOW_SIZE) -> DataFrame:
    """Compute per ad how long events waited for their window to fill, and the open window's age."""
    arrival_ms = unix_millis("arrived_at")
    latest_arrival_ms = events.select(F.max(arrival_ms)).scalar()
    windows = (
        assign_windows(events, size)
        .groupBy("ad_id", "window_no")
        .agg(
            count("*").alias("events"),
            F.min(arrival_ms).alias("first_ms"),
            F.max(arrival_ms).alias("last_ms"),
            F.sum(arrival_ms.cast("decimal(18)")).alias("total_ms"),
        )
    )
    is_complete = col("events") == size
    total_wait_ms = expr("double(CAST(last_ms AS decimal(18)) * events - total_ms)")
    return windows.groupBy("ad_id").agg(
        count_if(is_complete).alias("windows"),
        (avg(when(is_complete, total_wait_ms)) / size).alias("avg_wait_ms"),
        F.max(when(is_complete, col("last_ms") - col("first_ms"))).alias("max_wait_ms"),
        F.sum(col("events") % size).alias("open_events"),
        (latest_arrival_ms - F.min(when(~is_complete, col("first_ms")))).alias(
            "open_age_ms"
        ),
    )


def measure_category_leakage(
    events: DataFrame, size: int = WINDOW_SIZE, threshold: float = ENGAGEMENT_THRESHOLD
) -> DataFrame:
    """Count events in engaged windows by the window's reported category and the event's own."""
    category_totals = (
        assign_windows(events, size)
        .groupBy("ad_id", "window_no", col("category").alias("event_category"))
        .agg(
            count("*").alias("events"),
            count_if(is_click()).alias("clicks"),
            F.sum(score()).alias("score_sum"),
            F.max("event_no").alias("event_no"),
        )
    )
    window_spec = Window.partitionBy("ad_id", "window_no")
    with_window_totals = category_totals.withColumns(
        {
            "window_category": max_by("event_category", "event_no").over(window_spec),
            "score_sum": F.sum("score_sum").over(window_spec),
            "event_count": F.sum("events").over(window_spec),
        }
    )
    return (
        with_window_totals.filter(
            (col("event_count") == size) & is_engaged(mean_score(), threshold)
        )
        .groupBy("window_category", "event_category")
        .agg(
            F.sum("events").alias("events"),
            F.sum("clicks").alias("clicks"),
            count("*").alias("windows"),
        )
    )
