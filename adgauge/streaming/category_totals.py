"""Jobs that maintain running totals per category from count windows or profiles."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, struct

from adgauge.functions.clock import MINUTE_MS, floor_timestamp
from adgauge.functions.scoring import ENGAGEMENT_THRESHOLD
from adgauge.operators.profiles import aggregate_category_entries
from adgauge.operators.report import filter_engaged_windows
from adgauge.operators.rollup import TOTAL_COLUMNS, filter_valid_summaries, roll_up
from adgauge.storage.tables import MergeOnReadTable, VersionedTable
from adgauge.storage.workspace import cached
from adgauge.streaming.engagement import WindowSummaryJob
from adgauge.streaming.job import EventJob, min_time_predicate

WINDOW_TOTALS_SCHEMA = (
    "category string, windows bigint, score_sum double, event_count bigint, max_event_ms bigint,"
    " first_ad_id string"
)
POINT_TOTALS_SCHEMA = (
    "category string, score_sum bigint, event_count bigint, profiles bigint, max_event_ms bigint,"
    " first_ad_id string"
)
FLAT_PROFILE_SCHEMA = (
    "profile_start timestamp, category string, score_sum bigint, event_count bigint,"
    " max_event_ms bigint, first_seq bigint, first_batch bigint"
)
_PROFILE_KEYS = ("profile_start", "category")


@dataclass(kw_only=True)
class SummaryRollupJob(WindowSummaryJob):
    """Append closed windows to the `summaries` table and roll the engaged ones up into `totals`."""

    threshold: float = ENGAGEMENT_THRESHOLD

    def __post_init__(self) -> None:
        super().__post_init__()
        self.totals = VersionedTable(
            self.spark, f"{self.output}/totals", WINDOW_TOTALS_SCHEMA
        )

    def result(self) -> DataFrame:
        return self.totals.read()

    def _publish(self, windows: DataFrame, batch_id: int) -> None:
        super()._publish(windows, batch_id)
        engaged = filter_valid_summaries(
            filter_engaged_windows(windows.filter("just_closed"), self.threshold)
        )
        partials = engaged.selectExpr(
            "*", "1L AS windows", "ad_id AS first_ad_id"
        ).unionByName(self.totals.read(before=batch_id), allowMissingColumns=True)
        totals = roll_up(
            partials,
            ["category"],
            "last_seq",
            ["first_ad_id"],
            ["windows", *TOTAL_COLUMNS],
        )
        self.totals.commit(totals, batch_id)


@dataclass(kw_only=True)
class CategoryTotalsJob(EventJob):
    """Build a category profile per `profile_ms` of arrival time and update the points in `totals`.

    The `profiles` table stores flattened profiles, with each row carrying its profile's maximum
    event time. An event is merged into its profile no matter how late it arrives, and other
    profiles are not rewritten.
    """

    profile_ms: int = MINUTE_MS

    def __post_init__(self) -> None:
        super().__post_init__()
        self.totals = VersionedTable(
            self.spark, f"{self.output}/totals", POINT_TOTALS_SCHEMA
        )
        self.profiles = MergeOnReadTable(
            self.spark, f"{self.output}/profiles", FLAT_PROFILE_SCHEMA, _PROFILE_KEYS
        )

    def result(self) -> DataFrame:
        return self.totals.read()

    def _process(self, events: DataFrame, batch_id: int) -> None:
        bucketed = events.withColumn(
            "profile_start", floor_timestamp("arrived_at", self.profile_ms)
        )
        with cached(aggregate_category_entries(bucketed, ["profile_start"])) as entries:
            time_filter = min_time_predicate(entries, "profile_start")
            stored_profiles = self.profiles.read(
                batch_id, among=entries.select("profile_start")
            )
            updates = entries.drop("first_ad_id").withColumn(
                "first_batch", lit(batch_id)
            )
            merged = _merge_flat_profiles(stored_profiles.filter(time_filter), updates)
            profiles = self.profiles.commit(merged, batch_id)
            stored_totals = self.totals.read(before=batch_id)
            self.totals.commit(
                _update_category_totals(stored_totals, entries, profiles, batch_id),
                batch_id,
            )


def _update_category_totals(
    stored_totals: DataFrame, entries: DataFrame, profiles: DataFrame, batch_id: int
) -> DataFrame:
    """Add the points and event counts in a batch's `entries` to the stored totals.

    Each of the updated `profiles` counts toward the categories that this batch first added to it.
    They can also advance `max_event_ms` for a category that is absent from the batch.
    """
    profile_counts = profiles.selectExpr(
        "category", "max_event_ms", f"int(first_batch = {batch_id}) AS profiles"
    )
    partials = stored_totals.unionByName(entries, allowMissingColumns=True)
    partials = partials.unionByName(profile_counts, allowMissingColumns=True)
    # Take `first_ad_id` from the stored total (null `first_seq`), falling back to an entry.
    with_sort_key = partials.withColumn(
        "turn", struct(isnull("first_ad_id"), "first_seq")
    )
    return roll_up(
        with_sort_key,
        ["category"],
        "turn",
        ["first_ad_id"],
        ["profiles", *TOTAL_COLUMNS],
    )


def _merge_flat_profiles(stored_profiles: DataFrame, entries: DataFrame) -> DataFrame:
    profile_max_event_ms = F.max(F.max("max_event_ms")).over(
        Window.partitionBy("profile_start")
    )
    return (
        stored_profiles.unionByName(entries)
        .groupBy(*_PROFILE_KEYS)
        .agg(
            *(F.sum(name).alias(name) for name in TOTAL_COLUMNS),
            *(F.min(name).alias(name) for name in ("first_seq", "first_batch")),
            profile_max_event_ms.alias("max_event_ms"),
        )
    )
