"""Viewer-level streaming jobs: conversion attribution and sessionization."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, unix_micros, when

from adgauge.analytics.viewers import (
    ATTRIBUTION_WINDOW_MS,
    VIEWER_AD_KEYS,
    filter_identified_events,
)
from adgauge.functions.clock import MICROS_PER_MS, MINUTE_MS, within
from adgauge.functions.scoring import is_click, is_valid_watched, is_watch, score
from adgauge.operators import ordered
from adgauge.storage.tables import AppendTable, MergeOnReadTable
from adgauge.storage.workspace import cached
from adgauge.streaming.job import EventJob, latest_arrival_us

CONVERSION_SCHEMA = (
    "ad_id string, watches bigint, converted bigint, conversion_rate double"
)
SESSION_SCHEMA = (
    "attr string, started_at timestamp, ended_at timestamp, events bigint, clicks bigint,"
    " ads bigint, score_sum double"
)
_PENDING_ACTIONS_SCHEMA = (
    "attr string, ad_id string, seq bigint, arrival_us bigint, is_watch boolean"
)
_VISIT_SCHEMA = (
    "attr string, session_no bigint, is_open boolean, ad_id string, started_at timestamp,"
    " ended_at timestamp, events bigint, clicks bigint, score_sum double"
)
_VISIT_AGGREGATES = (
    "min(started_at) AS started_at",
    "max(ended_at) AS ended_at",
    "sum(events) AS events",
    "sum(clicks) AS clicks",
    "sum(score_sum) AS score_sum",
)


@dataclass(kw_only=True)
class ConversionJob(EventJob):
    """Upsert per-ad conversion rates into the `conversions` table.

    A watch converts if the viewer's next click on the same ad arrives within `reach_ms`. A
    stream-stream join would pair every watch with every click in the attribution window, which
    grows quadratically for bot traffic.
    """

    reach_ms: int = ATTRIBUTION_WINDOW_MS

    order = "arrived_at"

    def __post_init__(self) -> None:
        super().__post_init__()
        self.totals = MergeOnReadTable(
            self.spark, f"{self.output}/conversions", CONVERSION_SCHEMA, ["ad_id"]
        )
        self.waiting = self._state_table("waiting", _PENDING_ACTIONS_SCHEMA)

    def result(self) -> DataFrame:
        return self.totals.read()

    def _process(self, events: DataFrame, batch_no: int) -> None:
        now_us = latest_arrival_us(events)
        window_us = self.reach_ms * MICROS_PER_MS
        if now_us is None:
            return
        with cached(
            _match_watches_to_clicks(
                events, self.waiting.read(before=batch_no), window_us
            )
        ) as matched_df:
            # Retain clicks at `now_us`: they can convert a next-batch watch with the same timestamp.
            cutoff_us = when(col("is_watch"), now_us - window_us).otherwise(now_us)
            pending_df = matched_df.filter(
                ~col("converts") & (col("arrival_us") >= cutoff_us)
            )
            self.waiting.commit(pending_df, batch_no)
            updates_df = matched_df.filter("is_watch AND (is_new OR converts)")
            previous_totals_df = self.totals.read(
                batch_no, among=updates_df.select("ad_id")
            )
            totals_df = (
                updates_df.selectExpr(
                    "ad_id", "int(is_new) AS watches", "int(converts) AS converted"
                )
                .unionByName(previous_totals_df.drop("conversion_rate"))
                .groupBy("ad_id")
                .agg(
                    F.sum("watches").alias("watches"),
                    F.sum("converted").alias("converted"),
                )
                .withColumn("conversion_rate", expr("converted / watches"))
            )
            self.totals.commit(totals_df, batch_no)


def _match_watches_to_clicks(
    events: DataFrame, pending_df: DataFrame, window_us: int
) -> DataFrame:
    """Return new and pending clicks and watches, with converted watches flagged in `converts`."""
    actions_df = (
        filter_identified_events(events)
        .filter(is_valid_watched())
        .select(
            *VIEWER_AD_KEYS,
            "seq",
            unix_micros("arrived_at").alias("arrival_us"),
            is_watch().alias("is_watch"),
            lit(True).alias("is_new"),
        )
        .unionByName(pending_df, allowMissingColumns=True)
    )
    with_next_click_df = ordered.with_window_measures(
        actions_df.withColumn("newest_first", -col("arrival_us")),
        VIEWER_AD_KEYS,
        ["newest_first", "is_watch", "seq"],
        {"click_us": ordered.running_min(when(~col("is_watch"), col("arrival_us")))},
    )
    is_converted = col("is_watch") & within("arrival_us", "click_us", window_us)
    return with_next_click_df.select(
        *actions_df.columns, is_converted.alias("converts")
    )


@dataclass(kw_only=True)
class SessionJob(EventJob):
    """Append a viewer's session to the `sessions` table after more than `gap_ms` of inactivity.

    An open session is stored as one row per ad, called a visit. This gives an exact distinct ad
    count without collecting the ads into a single value.
    """

    gap_ms: int = 30 * MINUTE_MS

    order = "arrived_at"

    def __post_init__(self) -> None:
        super().__post_init__()
        self.finished = AppendTable(
            self.spark, f"{self.output}/sessions", SESSION_SCHEMA
        )
        self._visits = self._state_table("visits", _VISIT_SCHEMA)

    def result(self) -> DataFrame:
        """Return the closed sessions and a snapshot of the open ones."""
        return self.finished.read().unionByName(
            _aggregate_sessions(self._visits.read().filter("is_open"))
        )

    def _process(self, events: DataFrame, batch_no: int) -> None:
        now_us = latest_arrival_us(events)
        if now_us is None:
            return
        open_visits_df = self._visits.read(before=batch_no).filter("is_open")
        visits_df = _update_visits(
            events, open_visits_df, self.gap_ms * MICROS_PER_MS, now_us
        )
        closed_visits_df = self._visits.commit(visits_df, batch_no).filter(
            "NOT is_open"
        )
        self.finished.append(_aggregate_sessions(closed_visits_df), batch_no)


def _update_visits(
    events: DataFrame, open_visits_df: DataFrame, gap_us: int, now_us: int
) -> DataFrame:
    """Merge new events into the open visits, which have a null `arrived_at` and so sort first."""
    arrived_at = col("arrived_at")
    event_visits_df = (
        filter_identified_events(events)
        .filter(is_valid_watched())
        .withColumns(
            {"started_at": arrived_at, "ended_at": arrived_at, "events": lit(1)}
        )
        .withColumns({"clicks": is_click().cast("int"), "score_sum": score()})
    )
    ended_us = unix_micros("ended_at")
    new_session_flag = when(
        unix_micros(arrived_at) - col("previous_us") > gap_us, 1
    ).otherwise(0)
    sessionized_df = ordered.with_window_measures(
        event_visits_df.unionByName(open_visits_df, allowMissingColumns=True),
        ["attr"],
        ["arrived_at", "seq", "ad_id"],
        {
            "previous_us": ordered.max_before(ended_us),
            "last_us": ordered.group_max(ended_us),
        },
        {
            "session_no": ordered.running_sum(new_session_flag),
            "last_session": ordered.group_sum(new_session_flag),
        },
    )
    is_open = expr(
        f"session_no = last_session AND last_us >= {now_us - gap_us} AS is_open"
    )
    return sessionized_df.groupBy("attr", "session_no", is_open, "ad_id").agg(
        *map(expr, _VISIT_AGGREGATES)
    )


def _aggregate_sessions(visits_df: DataFrame) -> DataFrame:
    agg_exprs = map(expr, (*_VISIT_AGGREGATES, "count(*) AS ads"))
    return visits_df.groupBy("attr", "session_no").agg(*agg_exprs).drop("session_no")
