"""Streaming aggregates for dashboards. Partial aggregation keeps hot keys from causing skew.

The time-windowed jobs add each micro-batch's sums to the stored totals. They use no watermark, so
an event is counted no matter how far its shard lags behind the others.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    inline,
    isnull,
    lit,
    max_by,
    timestamp_millis,
    unix_millis,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from adgauge.functions.clock import (
    HOUR_MS,
    MINUTE_MS,
    epoch_ms_to_date,
    floor_timestamp,
    to_utc_date,
)
from adgauge.functions.scoring import is_click, is_valid_watched, score
from adgauge.operators.messages import to_events
from adgauge.operators.ranking import top_n_per_group
from adgauge.sources.catalog import AD_EVENTS
from adgauge.storage.tables import AppendTable, UpsertTable, VersionedTable
from adgauge.storage.workspace import cached
from adgauge.streaming.job import EventJob, StreamJob, min_time_predicate

SLIDING_SCHEMA = (
    "window_start_ms bigint, category string, events bigint, clicks bigint, avg_score double,"
    " score_sum double, window_date date"
)
OUT_OF_TOLERANCE_SCHEMA = f"{AD_EVENTS.schema}, reason string"
LEADERBOARD_SCHEMA = "hour_start timestamp, place int, ad_id string, events bigint, score_sum double, hour_date date"
HEAVY_ADS_SCHEMA = "ad_id string, estimated_events bigint, total_events bigint"
_HOUR_TOTALS_SCHEMA = (
    "hour_start timestamp, ad_id string, events bigint, score_sum double"
)
_HOURLY_AD_KEYS = ["hour_start", "ad_id"]


@dataclass(kw_only=True)
class SlidingEngagementJob(EventJob):
    """Maintain per-category engagement over sliding event-time windows in the `engagement` table.

    Events whose event time and arrival time differ by more than `tolerance_ms` are written to
    `untimely` instead.
    """

    length_ms: int = HOUR_MS
    slide_ms: int = 15 * MINUTE_MS
    tolerance_ms: int = 10 * MINUTE_MS

    order = "arrived_at"

    def __post_init__(self) -> None:
        super().__post_init__()
        self.engagement = UpsertTable(
            self.spark, f"{self.output}/engagement", SLIDING_SCHEMA, "window_date"
        )
        self._untimely = AppendTable(
            self.spark, f"{self.output}/untimely", OUT_OF_TOLERANCE_SCHEMA
        )

    def result(self) -> DataFrame:
        return self.engagement.read().drop("score_sum", "window_date")

    def untimely(self) -> DataFrame:
        """Return the out-of-tolerance events, with `reason` set to `too_late` or `too_early`."""
        return self._untimely.read()

    def _process(self, events: DataFrame, batch_id: int) -> None:
        event_ms = col("event_ms")
        arrival_ms = unix_millis("arrived_at")
        reason = when(event_ms < arrival_ms - self.tolerance_ms, "too_late").when(
            event_ms > arrival_ms + self.tolerance_ms, "too_early"
        )
        classified = events.filter(is_valid_watched()).withColumn("reason", reason)
        self._untimely.append(classified.filter("reason IS NOT NULL"), batch_id)

        length, slide = (f"{ms} milliseconds" for ms in (self.length_ms, self.slide_ms))
        event_time = when(isnull("reason"), timestamp_millis("event_ms"))
        partials = classified.withColumn(
            "window", window(event_time, length, slide)
        ).select(
            unix_millis("window.start").alias("window_start_ms"),
            "category",
            lit(1).alias("events"),
            is_click().cast("int").alias("clicks"),
            score().alias("score_sum"),
        )
        with cached(_aggregate_window_totals(partials)) as batch_totals:
            self.engagement.upsert(
                batch_totals,
                batch_id,
                lambda stored, updates: _aggregate_window_totals(
                    stored.unionByName(updates)
                ),
            )


@dataclass(kw_only=True)
class HourlyLeaderboardJob(EventJob):
    """Maintain the top ads by total score for each arrival hour in the `leaderboard` table.

    Totals never decrease, so only the previous top ads and the ads updated in this batch need to
    be ranked.
    """

    places: int = 5

    order = "arrived_at"

    def __post_init__(self) -> None:
        super().__post_init__()
        self.leaderboard = UpsertTable(
            self.spark, f"{self.output}/leaderboard", LEADERBOARD_SCHEMA, "hour_date"
        )
        self._totals = self._keyed_state("totals", _HOUR_TOTALS_SCHEMA, _HOURLY_AD_KEYS)

    def result(self) -> DataFrame:
        return self.leaderboard.read().drop("hour_date")

    def _process(self, events: DataFrame, batch_id: int) -> None:
        partials = events.filter(is_valid_watched()).select(
            floor_timestamp("arrived_at", HOUR_MS).alias("hour_start"),
            "ad_id",
            lit(1).alias("events"),
            score().alias("score_sum"),
        )
        stored_totals = self._totals.read(
            batch_id, among=partials.select(_HOURLY_AD_KEYS)
        )
        totals = (
            partials.unionByName(
                stored_totals.filter(min_time_predicate(partials, "hour_start"))
            )
            .groupBy(_HOURLY_AD_KEYS)
            .agg(F.sum("events").alias("events"), F.sum("score_sum").alias("score_sum"))
        )
        updated_totals = self._totals.commit(totals, batch_id)
        updates = updated_totals.withColumn("hour_date", to_utc_date("hour_start"))
        self.leaderboard.upsert(updates, batch_id, self._merge)

    def _merge(self, top_ads: DataFrame, updates: DataFrame) -> DataFrame:
        return self._leaders(
            _upsert_rows(top_ads, self._leaders(updates), _HOURLY_AD_KEYS)
        )

    def _leaders(self, totals: DataFrame) -> DataFrame:
        return top_n_per_group(
            totals, ["hour_start"], [desc("score_sum"), "ad_id"], self.places
        )


@dataclass(kw_only=True)
class HeavyAdsJob(StreamJob):
    """Track heavy hitters in `heavy_ads`: every ad with at least `min_share` of all events so far.

    The state is a single frequent-items sketch whose size depends only on `error_share`. The count
    error is at most that share of all events, and an ad that is below `min_share` by twice that
    much is never listed. Malformed messages are skipped.
    """

    min_share: float = 0.01
    error_share: float = 0.001

    def __post_init__(self) -> None:
        if not 0 < self.error_share < self.min_share:
            raise ValueError("error_share must be above 0 and below min_share")
        self.heavy_ads = VersionedTable(
            self.spark, f"{self.output}/heavy_ads", HEAVY_ADS_SCHEMA
        )

    def result(self) -> DataFrame:
        return self.heavy_ads.read()

    def _writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        writer = self._aggregate(messages).writeStream.outputMode("complete")
        return {"aggregate": writer.foreachBatch(self._store)}

    def _aggregate(self, messages: DataFrame) -> DataFrame:
        # The sketch's error bound is 3.5 * total events / number of counters.
        num_counters = math.ceil(3.5 / self.error_share)
        cutoff_share = self.min_share - self.error_share
        top_k = expr(
            f"approx_top_k(ad_id, {math.ceil(1 / cutoff_share)}, {num_counters})"
        )
        return (
            to_events(messages)
            .agg(top_k.alias("leaders"), count("*").alias("total_events"))
            .select(
                inline("leaders").alias("ad_id", "estimated_events"), "total_events"
            )
            .filter(col("estimated_events") >= col("total_events") * cutoff_share)
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits the aggregation state only if the whole batch is consumed, even on a retry.
        with cached(batch_df) as heavy_hitters:
            heavy_hitters.count()
            self.heavy_ads.commit(heavy_hitters, batch_id)


def _aggregate_window_totals(partials: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("events", "clicks", "score_sum"))
    totals = partials.groupBy("window_start_ms", "category").agg(*sums)
    window_date = epoch_ms_to_date(col("window_start_ms"))
    with_avg_score = totals.withColumn("avg_score", expr("score_sum / events"))
    return with_avg_score.withColumn("window_date", window_date)


def _upsert_rows(stored: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Return the latest row per key, identified by the highest event count."""
    combined = stored.unionByName(updates)
    value_cols = [name for name in combined.columns if name not in keys]
    return combined.groupBy(*keys).agg(
        *(max_by(name, "events").alias(name) for name in value_cols)
    )
