"""Count-based windows: split each ad's events into fixed-size windows and aggregate them.

Spark's built-in windows are time-based. Count windows are assigned by numbering each ad's events,
which `ordered.with_window_measures` does without sending a large ad to a single task. Events with a
null ad are excluded. Functions that take a `key` can group by another column instead of the ad.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    max_by,
    nullif,
    sequence,
    unix_millis,
    when,
)

from adgauge.functions import scoring
from adgauge.operators import ordered

WINDOW_SIZE = 300_000
SEQ_ORDER = ("seq",)
TIME_ORDER = ("arrived_at", "seq")

SUMMARY_SCHEMA = (
    "max_event_ms bigint, category string, score_sum double, event_count bigint,"
    " first_seq bigint, last_seq bigint, first_arrived_at timestamp, last_arrived_at timestamp"
)
WINDOW_SCHEMA = f"ad_id string, window_no bigint, {SUMMARY_SCHEMA}"
ADVANCED_SCHEMA = (
    f"{WINDOW_SCHEMA}, changed boolean, just_closed boolean, is_latest boolean"
)
IDLE_SCHEMA = f"ad_id string, {SUMMARY_SCHEMA}, closed_by string"

# Maps each first/last column of a summary to the column it duplicates in a single-event summary.
_BOUNDARY_COLUMNS = {
    f"{prefix}_{name}": name for name in TIME_ORDER for prefix in ("first", "last")
}


def assign_windows(
    events: DataFrame,
    size: int = WINDOW_SIZE,
    order: Sequence[str] = SEQ_ORDER,
    key: str = "ad_id",
) -> DataFrame:
    """Add `event_no`, the event's 1-based position within its ad, and its 0-based `window_no`."""
    require_positive(size=size)
    keyed = events.filter(isnotnull(key))
    numbered = ordered.with_window_measures(
        keyed, [key], order, {"event_no": ordered.row_number()}
    )
    return _with_window_no(numbered, size)


def summarize_all_windows(
    events: DataFrame,
    size: int = WINDOW_SIZE,
    order: Sequence[str] = SEQ_ORDER,
    key: str = "ad_id",
    click_score: float = scoring.CLICK_SCORE,
) -> DataFrame:
    """Return one `WINDOW_SCHEMA` row per window, including each ad's incomplete last window.

    `category` is taken from the last event in `order`. `max_event_ms` is at least 0.
    """
    summaries = _events_to_summaries(
        assign_windows(events, size, order, key), click_score
    )
    return _merge_summaries(summaries, [key, "window_no"])


def summarize_complete_windows(
    events: DataFrame,
    size: int = WINDOW_SIZE,
    order: Sequence[str] = SEQ_ORDER,
    key: str = "ad_id",
    click_score: float = scoring.CLICK_SCORE,
) -> DataFrame:
    """Return one `WINDOW_SCHEMA` row per window that contains exactly `size` events."""
    return summarize_all_windows(events, size, order, key, click_score).filter(
        col("event_count") == size
    )


def summarize_sliding_windows(events: DataFrame, size: int, step: int) -> DataFrame:
    """Summarize each ad's latest `size` events at every `step`-th event, given by `event_no`.

    Events are pre-aggregated into panes that never cross a window boundary, and only the panes are
    replicated into the overlapping windows. Sums are never updated by subtraction, so a NaN only
    affects the windows that contain its event.
    """
    require_positive(size=size, step=step)
    pane_size = math.gcd(size, step)
    panes = summarize_complete_windows(events, pane_size).withColumn(
        "event_no", (col("window_no") + 1) * pane_size
    )
    window_ends = sequence(
        "event_no", col("event_no") + (size - pane_size), lit(pane_size)
    )
    exploded_panes = panes.withColumn("window_end", explode(window_ends)).filter(
        f"window_end % {step} = 0"
    )
    windows = _merge_summaries(exploded_panes, ["ad_id", "window_end"])
    closed_windows = windows.filter(f"event_count = least(window_end, {size})")
    return closed_windows.withColumnRenamed("window_end", "event_no")


def advance_windows(
    events: DataFrame,
    latest_windows: DataFrame,
    size: int = WINDOW_SIZE,
    order: Sequence[str] = SEQ_ORDER,
    key: str = "ad_id",
    click_score: float = scoring.CLICK_SCORE,
    tallies: Sequence[str] = (),
) -> DataFrame:
    """Incrementally update each ad's windows with new events, for a micro-batch or a daily load.

    The only state required is `latest_windows`: each ad's most recent window, complete or not. The
    result contains those windows and the new ones, with three flags: `changed` if these events
    added to the window, `just_closed` if they completed it, and `is_latest` if the next call needs
    it as state.

    `tallies` lists additional columns, present in both inputs, to sum per window.
    """
    require_positive(size=size)
    state = latest_windows.withColumn(
        "weight", col("window_no") * size + col("event_count")
    )
    numbered = ordered.with_window_measures(
        _union_state_with_events(state, events, key, click_score),
        [key],
        order,
        {
            "event_no": ordered.running_sum("weight"),
            "ad_events": ordered.group_sum("weight"),
        },
    )
    windows = _merge_summaries(
        _with_window_no(numbered, size).withColumns(
            {"changed": isnotnull("seq"), "is_latest": expr("event_no = ad_events")}
        ),
        [key, "window_no"],
        *(f"sum({name}) AS {name}" for name in tallies),
        "bool_or(changed) AS changed",
        "bool_or(is_latest) AS is_latest",
    )
    return windows.withColumn("just_closed", expr(f"changed AND event_count = {size}"))


def advance_idle_windows(
    events: DataFrame, open_windows: DataFrame, size: int, idle_ms: int, now_ms: int
) -> DataFrame:
    """Update count windows that also close when their ad is idle for more than `idle_ms`.

    Events are processed in arrival order, and `now_ms` is the latest arrival time across all ads.
    `closed_by` is `count`, `idle`, or null for open windows, which are passed to the next call. No
    state is kept for idle ads.
    """
    require_positive(size=size)
    # Prune unused columns first, because a two-pass window computation shuffles every input column.
    summaries = _union_state_with_events(
        open_windows, events, "ad_id", scoring.CLICK_SCORE
    ).select(
        *("ad_id", *TIME_ORDER, "max_event_ms", "category", "score_sum", "event_count"),
        *(
            nullif(boundary, source).alias(boundary)
            for boundary, source in _BOUNDARY_COLUMNS.items()
        ),
    )
    boundaries = {
        boundary: coalesce(boundary, source)
        for boundary, source in _BOUNDARY_COLUMNS.items()
    }
    follows_idle_gap = (
        unix_millis(boundaries["first_arrived_at"]) - col("previous_ms") > idle_ms
    )
    events_before = col("event_no") - col("event_count")
    numbered = ordered.with_window_measures(
        summaries,
        ["ad_id"],
        TIME_ORDER,
        {
            "event_no": ordered.running_sum("event_count"),
            "previous_ms": ordered.max_before(
                unix_millis(boundaries["last_arrived_at"])
            ),
        },
        {
            "woke_after": ordered.running_max(
                when(follows_idle_gap, events_before).otherwise(0)
            )
        },
    ).withColumns(boundaries)
    windows = _merge_summaries(
        numbered.withColumn(
            "start", expr(f"event_no - (event_no - 1 - woke_after) % {size}")
        ),
        ["ad_id", "start"],
    )
    closed_by = when(col("event_count") == size, "count").when(
        unix_millis("last_arrived_at") < now_ms - idle_ms, "idle"
    )
    return windows.drop("start").withColumn("closed_by", closed_by)


def require_positive(**values: int) -> None:
    """Raise `ValueError` if any of the named window lengths is less than 1."""
    for name, value in values.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1, not {value}")


def _with_window_no(numbered: DataFrame, size: int) -> DataFrame:
    return numbered.withColumn("window_no", expr(f"(event_no - 1) div {size}"))


def _events_to_summaries(events: DataFrame, click_score: float) -> DataFrame:
    """Convert each event to a single-event summary that can be merged with stored summaries."""
    return events.withColumn(
        "score_sum", scoring.score(click_score=click_score)
    ).selectExpr(
        "*",
        "greatest(event_ms, 0) AS max_event_ms",
        "1L AS event_count",
        "seq AS first_seq",
        "seq AS last_seq",
        "arrived_at AS first_arrived_at",
        "arrived_at AS last_arrived_at",
    )


def _union_state_with_events(
    state: DataFrame, events: DataFrame, key: str, click_score: float
) -> DataFrame:
    """Union the stored summaries with new events, which avoids a join on the ad.

    Stored summaries are null in the events' ordering columns, so they sort first.
    """
    summaries = _events_to_summaries(events.filter(isnotnull(key)), click_score)
    return summaries.withColumn("weight", lit(1)).unionByName(
        state, allowMissingColumns=True
    )


def _merge_summaries(
    summaries: DataFrame, keys: Sequence[str], *extra_aggs: str
) -> DataFrame:
    """Merge consecutive summaries, ordered by `event_no`, into one row per key.

    Spark needs a sort-based aggregate for string values. The summaries are therefore first
    hash-aggregated with `category` as an additional grouping key, which leaves few rows to sort.
    As a result, `extra_aggs` are applied twice.
    """
    aggregates = (
        "max(max_event_ms) AS max_event_ms",
        "sum(score_sum) AS score_sum",
        "sum(event_count) AS event_count",
        "min_by(first_seq, first_no) AS first_seq",
        "max_by(last_seq, event_no) AS last_seq",
        "min_by(first_arrived_at, first_no) AS first_arrived_at",
        "max_by(last_arrived_at, event_no) AS last_arrived_at",
        *extra_aggs,
    )
    max_event_ms, *other_aggs = map(expr, aggregates)
    event_range = (
        F.min("first_no").alias("first_no"),
        F.max("event_no").alias("event_no"),
    )
    numbered = summaries.withColumn("first_no", col("event_no"))
    by_category = numbered.groupBy(*dict.fromkeys([*keys, "category"])).agg(
        *event_range, max_event_ms, *other_aggs
    )
    last_category = max_by("category", "event_no").alias("category")
    return by_category.groupBy(*keys).agg(max_event_ms, last_category, *other_aggs)
