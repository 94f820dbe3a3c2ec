"""The streaming engagement job and the count-window logic shared by its variants."""

from abc import abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from adgauge.functions.scoring import CLICK_SCORE, ENGAGEMENT_THRESHOLD
from adgauge.operators.count_windows import (
    ADVANCED_SCHEMA,
    SEQ_ORDER,
    TIME_ORDER,
    WINDOW_SCHEMA,
    WINDOW_SIZE,
    advance_windows,
    require_positive,
)
from adgauge.operators.report import (
    filter_engaged_windows,
    build_latency_report,
    report_line,
)
from adgauge.storage.files import Folder
from adgauge.storage.tables import AppendTable, AppendTextTable
from adgauge.storage.workspace import cached
from adgauge.streaming.job import EventJob

REPORT_SCHEMA = (
    "ad_id string, window_no bigint, max_event_ms bigint, latency_ms bigint, category string,"
    " avg_score float, emitted_at string"
)
HANDOVER_SCHEMA = (
    "ad_id string, window_no bigint, archive_events bigint, category string, avg_score float,"
    " max_event_ms bigint"
)
_BACKFILL_STEP = -1
_BACKFILL_MARKER = "_backfill.json"


@dataclass(kw_only=True)
class CountWindowJob(EventJob):
    """Base class for jobs on per-ad count windows. State is one summary per ad, not raw events.

    A micro-batch reads and rewrites only the summaries of the ads it contains. Each ad's events
    are ordered by `seq`, or by `arrived_at` first if `by_arrival_time` is set.
    """

    window_size: int = WINDOW_SIZE
    click_score: float = CLICK_SCORE
    by_arrival_time: bool = False

    # Additional integer event columns to sum per window.
    tallies: ClassVar[tuple[str, ...]] = ()

    def __post_init__(self) -> None:
        super().__post_init__()
        require_positive(window_size=self.window_size)
        schema = ", ".join(
            [ADVANCED_SCHEMA, *(f"{name} bigint" for name in self.tallies)]
        )
        self._windows = self._keyed_state("windows", schema, ["ad_id"], ["window_no"])

    def open_windows(self) -> DataFrame:
        """Return the windows that have fewer than `window_size` events."""
        return self._windows.read().filter(col("event_count") < self.window_size)

    @abstractmethod
    def _publish(self, windows: DataFrame, batch_id: int) -> None:
        """Write the job's output for the windows updated by a micro-batch."""

    def _parse(self, messages: DataFrame) -> DataFrame:
        return super()._parse(messages).drop("attr")

    def _process(self, events: DataFrame, batch_id: int) -> None:
        with cached(
            self._windows.read(batch_id, among=events.select("ad_id"))
        ) as latest_windows:
            windows = advance_windows(
                events,
                latest_windows,
                self.window_size,
                TIME_ORDER if self.by_arrival_time else SEQ_ORDER,
                click_score=self.click_score,
                tallies=self.tallies,
            )
            updated_windows = self._windows.commit(windows, batch_id)
        self._publish(updated_windows, batch_id)


@dataclass(kw_only=True)
class WindowSummaryJob(CountWindowJob):
    """Append every closed window to the `summaries` table."""

    def __post_init__(self) -> None:
        super().__post_init__()
        self.summaries = AppendTable(
            self.spark, f"{self.output}/summaries", WINDOW_SCHEMA
        )

    def result(self) -> DataFrame:
        return self.summaries.read()

    def _publish(self, windows: DataFrame, batch_id: int) -> None:
        self.summaries.append(windows.filter("just_closed"), batch_id)


@dataclass(kw_only=True)
class EngagementJob(CountWindowJob):
    """Write each engaged window and its latency to the `report` table, and as text to `lines`.

    When started with a new checkpoint, the first micro-batch overwrites the previous report.
    """

    threshold: float = ENGAGEMENT_THRESHOLD

    replaces_output = True

    def __post_init__(self) -> None:
        super().__post_init__()
        spark, output = self.spark, self.output
        self.report = AppendTable(
            spark, f"{output}/report", REPORT_SCHEMA, starts_over=True
        )
        self.lines = AppendTextTable(
            spark, f"{output}/lines", "report_line string", starts_over=True
        )

    def result(self) -> DataFrame:
        return self.report.read()

    def _publish(self, windows: DataFrame, batch_id: int) -> None:
        # The clock is read after the windows are committed, so latency includes their compute time.
        report_df = build_latency_report(
            windows.filter("just_closed"),
            threshold=self.threshold,
            keep=["ad_id", "window_no", "max_event_ms"],
        )
        self.lines.append(
            self.report.append(report_df, batch_id).select(report_line()), batch_id
        )


@dataclass(kw_only=True)
class HandoverJob(CountWindowJob):
    """Backfill engaged windows from an archive, then continue its open windows from the topic."""

    threshold: float = ENGAGEMENT_THRESHOLD

    tallies = ("archive_events",)

    def __post_init__(self) -> None:
        super().__post_init__()
        self.report = AppendTable(self.spark, f"{self.output}/report", HANDOVER_SCHEMA)
        self._notes = Folder(self.spark, self.checkpoint)

    def use_archive(self, archive: DataFrame) -> None:
        """Process the archive as a backfill batch preceding the stream, unless already done."""
        self._claim_folders()
        if not self._notes.holds(_BACKFILL_MARKER):
            self._process(archive, _BACKFILL_STEP)
            self._notes.write_note(_BACKFILL_MARKER, {})

    def result(self) -> DataFrame:
        return self.report.read()

    def _writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        if not self._notes.holds(_BACKFILL_MARKER):
            raise RuntimeError(
                "the archive has to be processed before the stream starts"
            )
        return super()._writers(messages)

    def _process(self, events: DataFrame, batch_id: int) -> None:
        from_archive = lit(int(batch_id == _BACKFILL_STEP))
        super()._process(events.withColumn("archive_events", from_archive), batch_id)

    def _publish(self, windows: DataFrame, batch_id: int) -> None:
        self.report.append(
            filter_engaged_windows(windows.filter("just_closed"), self.threshold),
            batch_id,
        )
