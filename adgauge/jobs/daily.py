"""Daily incremental batch jobs over the event archive.

Each load processes the UTC arrival dates after the last loaded date, up to and including a given
end date, which must be a completed day. Missed days are backfilled in a single pass.
"""

import datetime
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    min_by,
    timestamp_millis,
)

from adgauge.functions.clock import DAY_MS, epoch_ms_to_date, to_utc_date
from adgauge.functions.scoring import (
    ENGAGEMENT_THRESHOLD,
    is_click,
    is_valid_watched,
    score,
)
from adgauge.operators.count_windows import WINDOW_SCHEMA, WINDOW_SIZE, advance_windows
from adgauge.operators.report import filter_engaged_windows
from adgauge.storage.tables import AppendTable, UpsertTable, VersionedTable
from adgauge.storage.workspace import materialize, releasing_intermediates

REPORT_SCHEMA = (
    "ad_id string, window_no bigint, opened_on date, closed_on date, category string,"
    " avg_score float, max_event_ms bigint"
)
TOTALS_SCHEMA = (
    "event_date date, ad_id string, events bigint, clicks bigint, score_sum double,"
    " first_load date, last_load date, restated_events bigint"
)
# Event timestamps outside this date range come from faulty player clocks.
FIRST_EVENT_DATE = datetime.date(1970, 1, 1)
LAST_EVENT_DATE = datetime.date(2099, 12, 31)

_log = logging.getLogger(__name__)


class DailyEngagementJob:
    """Incremental engagement job that persists each ad's open window between daily runs."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window_size: int = WINDOW_SIZE,
        threshold: float = ENGAGEMENT_THRESHOLD,
    ):
        self._size = window_size
        self._threshold = threshold
        self._report = AppendTable(spark, f"{output}/report", REPORT_SCHEMA)
        self._latest = VersionedTable(spark, f"{output}/latest_windows", WINDOW_SCHEMA)

    @releasing_intermediates
    def load(self, archive_df: DataFrame, end_date: datetime.date) -> None:
        """Append engaged windows that close on pending dates through `end_date` to `report`.

        The window state is committed last. If a run fails before that commit, the checkpoint does
        not advance and the next run rewrites the failed run's report output.
        """
        checkpoint = self._latest.note()
        if checkpoint.get("window_size", self._size) != self._size:
            raise ValueError(
                f"the saved windows are of size {checkpoint['window_size']}"
            )
        if checkpoint.get("threshold", self._threshold) != self._threshold:
            raise ValueError(
                f"the report so far has the threshold {checkpoint['threshold']}"
            )
        events_df = _filter_pending_dates(archive_df, checkpoint, end_date)
        max_date = _get_max_date(events_df)
        if max_date is None:
            return
        version = self._latest.next_version()
        windows_df = materialize(
            advance_windows(
                events_df, self._latest.read(), self._size, ["arrival_date", "seq"]
            )
        )
        report_df = filter_engaged_windows(
            windows_df.filter("just_closed"), self._threshold
        ).withColumns(
            {
                "opened_on": to_utc_date("first_arrived_at"),
                "closed_on": to_utc_date("last_arrived_at"),
            }
        )
        self._report.append(report_df, version)
        settings = {"window_size": self._size, "threshold": self._threshold}
        checkpoint = {"loaded_through": max_date.isoformat(), **settings}
        self._latest.commit(windows_df.filter("is_latest"), version, checkpoint)

    def result(self) -> DataFrame:
        """Return the engaged windows from all runs so far."""
        return self._report.read()


class DailyTotalsJob:
    """Incremental totals per ad and event date. Late-arriving events restate their date's totals."""

    def __init__(self, spark: SparkSession, output: str):
        self._totals = UpsertTable(
            spark, f"{output}/totals", TOTALS_SCHEMA, "event_date"
        )

    @releasing_intermediates
    def load(self, archive_df: DataFrame, end_date: datetime.date) -> None:
        """Aggregate pending arrival dates through `end_date` and upsert them into `totals`."""
        self._totals.finish()
        events_df = _filter_pending_dates(archive_df, self._totals.note(), end_date)
        max_date = _get_max_date(events_df)
        if max_date is None:
            return
        self._totals.upsert(
            materialize(_aggregate_totals_by_load(events_df)),
            self._totals.next_step(),
            _merge_totals,
            {"loaded_through": max_date.isoformat()},
        )

    def result(self) -> DataFrame:
        """Return the stored totals."""
        return self._totals.read()


def get_backfill_dates(archive_df: DataFrame) -> list[datetime.date]:
    """Return end dates to backfill a new job: one load for all earlier days, one for the latest."""
    max_date = archive_df.select(to_utc_date(F.max("arrived_at"))).first()[0]
    return [] if max_date is None else [max_date - datetime.timedelta(days=1), max_date]


def _date_to_epoch_ms(date: datetime.date) -> int:
    return (date - datetime.date(1970, 1, 1)).days * DAY_MS


def _filter_pending_dates(
    archive_df: DataFrame, checkpoint: dict, end_date: datetime.date
) -> DataFrame:
    """Filter to pending arrival dates, using predicates that allow partition or file pruning."""
    if end_date >= datetime.datetime.now(datetime.UTC).date():
        raise ValueError(
            f"{end_date} has not ended in UTC; its later rows would never be loaded"
        )

    def arrived_on_or_before(date: datetime.date) -> Column:
        if "arrival_date" in archive_df.columns:
            return col("arrival_date") <= date
        return col("arrived_at") < timestamp_millis(
            lit(_date_to_epoch_ms(date) + DAY_MS)
        )

    is_pending = arrived_on_or_before(end_date)
    if checkpoint:
        is_pending &= ~arrived_on_or_before(
            datetime.date.fromisoformat(checkpoint["loaded_through"])
        )
    return archive_df.filter(is_pending).withColumn(
        "arrival_date", to_utc_date("arrived_at")
    )


def _get_max_date(pending_df: DataFrame) -> datetime.date | None:
    max_date = pending_df.select(F.max("arrival_date")).first()[0]
    _log.info("last date to load: %s", max_date or "none, nothing is new")
    return max_date


def _aggregate_totals_by_load(events_df: DataFrame) -> DataFrame:
    event_ms = col("event_ms")
    is_valid_event_time = (event_ms >= _date_to_epoch_ms(FIRST_EVENT_DATE)) & (
        event_ms < _date_to_epoch_ms(LAST_EVENT_DATE) + DAY_MS
    )
    return (
        events_df.filter(isnotnull("ad_id") & is_valid_watched() & is_valid_event_time)
        .groupBy(
            epoch_ms_to_date(event_ms).alias("event_date"), "ad_id", "arrival_date"
        )
        .agg(
            count("*").alias("events"),
            count_if(is_click()).alias("clicks"),
            F.sum(score()).alias("score_sum"),
        )
        .selectExpr(
            "* EXCEPT (arrival_date)",
            "arrival_date AS first_load",
            "arrival_date AS last_load",
            "0L AS restated_events",
        )
    )


def _merge_totals(existing_df: DataFrame, loads: DataFrame) -> DataFrame:
    initial_event_count = min_by(col("events") - col("restated_events"), "first_load")
    return (
        existing_df.unionByName(loads)
        .groupBy("event_date", "ad_id")
        .agg(
            *(
                F.sum(col_name).alias(col_name)
                for col_name in ("events", "clicks", "score_sum")
            ),
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
            (F.sum("events") - initial_event_count).alias("restated_events"),
        )
    )
