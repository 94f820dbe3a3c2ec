"""Count window variants: flushing on an idle timeout, and deduplicating resent messages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, unix_micros

from adgauge.functions.clock import HOUR_MS, MICROS_PER_MS, MINUTE_MS
from adgauge.functions.scoring import ENGAGEMENT_THRESHOLD, reported_score
from adgauge.operators import ordered
from adgauge.operators.count_windows import (
    IDLE_SCHEMA,
    TIME_ORDER,
    WINDOW_SIZE,
    advance_idle_windows,
)
from adgauge.operators.messages import parse_messages, drop_valid_payloads
from adgauge.operators.report import filter_engaged_windows
from adgauge.storage.tables import AppendTable
from adgauge.storage.workspace import cached
from adgauge.streaming.engagement import CountWindowJob
from adgauge.streaming.job import EventJob, latest_arrival_us

FLUSHED_SCHEMA = (
    "ad_id string, first_seq bigint, last_seq bigint, category string, event_count bigint,"
    " avg_score float, closed_by string"
)
DEDUPLICATED_SCHEMA = (
    "ad_id string, window_no bigint, last_seq bigint, category string, avg_score float,"
    " max_event_ms bigint"
)


@dataclass(kw_only=True)
class IdleFlushJob(EventJob):
    """Append a window to the `windows` table once it is full or its ad is idle for `idle_ms`."""

    window_size: int = WINDOW_SIZE
    idle_ms: int = 6 * HOUR_MS

    order = "arrived_at"

    def __post_init__(self) -> None:
        super().__post_init__()
        self.closed = AppendTable(self.spark, f"{self.output}/windows", FLUSHED_SCHEMA)
        self._windows = self._state_table("windows", IDLE_SCHEMA)

    def result(self) -> DataFrame:
        return self.closed.read()

    def open_windows(self, before: int | None = None) -> DataFrame:
        """Return the full state carried into the next micro-batch, or into batch `before`."""
        return self._windows.read(before).filter("closed_by IS NULL")

    def _process(self, events: DataFrame, batch_no: int) -> None:
        now_us = latest_arrival_us(events)
        if now_us is None:
            return
        open_df = self.open_windows(batch_no)
        now_ms = now_us // MICROS_PER_MS
        windows_df = advance_idle_windows(
            events, open_df, self.window_size, self.idle_ms, now_ms
        )
        closed_df = self._windows.commit(windows_df, batch_no).filter(
            "closed_by IS NOT NULL"
        )
        self.closed.append(
            closed_df.withColumn("avg_score", reported_score()), batch_no
        )


@dataclass(kw_only=True)
class DeduplicatedEngagementJob(CountWindowJob):
    """Append engaged windows to the `report` table, deduplicating payloads within `resend_ms`.

    Each occurrence of a payload resets its TTL, which Spark's built-in deduplication does not
    support.
    """

    threshold: float = ENGAGEMENT_THRESHOLD
    resend_ms: int = 10 * MINUTE_MS
    by_arrival_time: bool = True

    order = "arrived_at"

    def __post_init__(self) -> None:
        super().__post_init__()
        self.report = AppendTable(
            self.spark, f"{self.output}/report", DEDUPLICATED_SCHEMA
        )
        self.recent_payloads = self._state_table(
            "payloads", "payload string, arrived_at timestamp"
        )

    def result(self) -> DataFrame:
        return self.report.read()

    def _parse(self, messages: DataFrame) -> DataFrame:
        return parse_messages(messages.drop("msg_key"))

    def _handle(self, parsed_df: DataFrame, batch_no: int) -> None:
        now_us = latest_arrival_us(parsed_df)
        if now_us is None:
            return
        arrival_us = unix_micros("arrived_at")
        resend_us = self.resend_ms * MICROS_PER_MS
        state_df = self.recent_payloads.read(before=batch_no)
        combined_df = parsed_df.unionByName(state_df, allowMissingColumns=True)
        recent_by_payload = combined_df.filter(
            arrival_us >= now_us - resend_us
        ).groupBy("payload")
        self.recent_payloads.commit(
            recent_by_payload.agg(F.max("arrived_at").alias("arrived_at")), batch_no
        )

        with_last_seen_df = ordered.with_window_measures(
            combined_df,
            ["payload"],
            TIME_ORDER,
            {"seen_us": ordered.max_before(arrival_us)},
        )
        is_new = isnull("seen_us") | (arrival_us - col("seen_us") > resend_us)
        deduped_df = with_last_seen_df.filter(
            isnotnull("seq") & (is_new | isnotnull("reject_reason"))
        )
        with cached(drop_valid_payloads(deduped_df.drop("seen_us"))) as batch_df:
            super()._handle(batch_df, batch_no)

    def _publish(self, windows: DataFrame, batch_no: int) -> None:
        self.report.append(
            filter_engaged_windows(windows.filter("just_closed"), self.threshold),
            batch_no,
        )
