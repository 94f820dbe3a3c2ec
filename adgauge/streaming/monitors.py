"""Jobs that monitor ads as their count windows close."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    max_by,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from adgauge.functions.scoring import (
    ENGAGEMENT_THRESHOLD,
    is_engaged,
    is_valid_watched,
    mean_score,
    reported_score,
    score,
)
from adgauge.operators.skew import salted_join
from adgauge.storage.tables import AppendTable, MergeOnReadTable
from adgauge.streaming.engagement import CountWindowJob

STATUS_SCHEMA = (
    "ad_id string, windows bigint, engaged_windows bigint, open_events bigint,"
    " last_avg_score float, low_streak bigint, last_seq bigint, category string"
)
ALERT_SCHEMA = (
    "ad_id string, window_no bigint, last_seq bigint, avg_score double, baseline double,"
    " alert boolean"
)


@dataclass(kw_only=True)
class AdStatusJob(CountWindowJob):
    """Track each ad's latest score, low-engagement streak and open-window events in `status`."""

    threshold: float = ENGAGEMENT_THRESHOLD

    def __post_init__(self) -> None:
        super().__post_init__()
        self.status = MergeOnReadTable(
            self.spark, f"{self.output}/status", STATUS_SCHEMA, ["ad_id"]
        )

    def result(self) -> DataFrame:
        return self.status.read()

    def _publish(self, windows: DataFrame, batch_id: int) -> None:
        closed = col("just_closed")
        window_no = col("window_no")
        engaged = closed & is_engaged(mean_score(), self.threshold)
        updates = windows.groupBy("ad_id").agg(
            count_if(closed).alias("windows"),
            count_if(engaged).alias("engaged_windows"),
            F.sum(col("event_count") % self.window_size).alias("open_events"),
            max_by(reported_score(), when(closed, window_no)).alias("last_avg_score"),
            F.max(when(closed, window_no)).alias("last_closed"),
            F.max(when(engaged, window_no)).alias("last_engaged"),
            max_by("last_seq", window_no).alias("last_seq"),
            max_by("category", window_no).alias("category"),
        )
        stored_status = self.status.read(batch_id, among=windows.select("ad_id"))
        joined = updates.alias("new").join(stored_status.alias("old"), "ad_id", "left")
        status = joined.selectExpr(
            "ad_id",
            "zeroifnull(old.windows) + new.windows AS windows",
            "zeroifnull(old.engaged_windows) + new.engaged_windows AS engaged_windows",
            "coalesce(last_closed - last_engaged, zeroifnull(low_streak) + new.windows)"
            " AS low_streak",
            *(
                f"coalesce(new.{name}, old.{name}) AS {name}"
                for name in ("open_events", "last_avg_score", "last_seq", "category")
            ),
        )
        self.status.commit(status, batch_id)


@dataclass(kw_only=True)
class BaselineAlertJob(CountWindowJob):
    """Append each closed window to `alerts`, flagged if it scores far below its ad's baseline.

    The baseline is the ad's mean score in the archive, and requires at least `min_archive_events`
    archived events.
    """

    alert_share: float = 0.5
    min_archive_events: int = 50

    def __post_init__(self) -> None:
        super().__post_init__()
        self.alerts = AppendTable(self.spark, f"{self.output}/alerts", ALERT_SCHEMA)
        self._baselines = self._state_table(
            "baselines", "ad_id string, baseline double"
        )

    def use_archive(self, archive: DataFrame) -> None:
        """Compute and save the baselines, which apply to all windows that close afterwards."""
        self._claim_folders()
        baselines = (
            archive.filter(isnotnull("ad_id") & is_valid_watched())
            .groupBy("ad_id")
            .agg(
                avg(score(click_score=self.click_score)).alias("baseline"),
                count("*").alias("events"),
            )
            .filter(col("events") >= self.min_archive_events)
        )
        self._baselines.commit(baselines, self._baselines.next_version())

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        if self._baselines.latest_version() is None:
            raise RuntimeError(
                "the archive has to be processed before the stream starts"
            )
        return super()._writers(messages)

    def _publish(self, windows: DataFrame, batch_id: int) -> None:
        is_below_threshold = mean_score() < col("baseline") * self.alert_share
        alert_cols = {
            "avg_score": mean_score(),
            "alert": coalesce(is_below_threshold, lit(False)),
        }
        closed_windows = windows.filter("just_closed")
        with_baseline = salted_join(
            closed_windows, self._baselines.read(), ["ad_id"], "left"
        )
        self.alerts.append(with_baseline.withColumns(alert_cols), batch_id)
