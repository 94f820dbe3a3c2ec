"""A store with one nested category profile per ad, updated by merging incremental loads."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnull, lit, struct, when

from adgauge.operators.profiles import build_profiles, flatten_profiles, merge_profiles
from adgauge.storage.tables import VersionedTable

STORE_SCHEMA = (
    "ad_id string, max_event_ms bigint,"
    " categories array<struct<category: string, score_sum: bigint, event_count: bigint>>"
)

_log = logging.getLogger(__name__)


class ProfileStore:
    """Versioned profile store. Each load commits a new version; loads are idempotent by name."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, STORE_SCHEMA)

    def add_events(self, events_df: DataFrame, load: str) -> None:
        """Build one profile per ad from the events and merge the profiles into the store."""
        profiles_df = build_profiles(events_df, ["ad_id"])
        self.add_profiles(profiles_df.withColumn("profile_id", lit(0)), load)

    def add_profiles(self, profiles_df: DataFrame, load: str) -> None:
        """Merge profiles into the store in `profile_id` order, after the existing profiles."""
        applied_loads = self._table.note().get("loads", [])
        if load in applied_loads:
            _log.info("load %s is in the store already", load)
            return
        existing_df = self._table.read().withColumn(
            "profile_id", lit(None).cast("bigint")
        )
        combined_df = existing_df.unionByName(
            profiles_df.filter("ad_id IS NOT NULL").to(existing_df.schema)
        )
        # Wrap the id in a struct so the existing profile's null id sorts first instead of being ignored.
        merged_df = merge_profiles(
            combined_df.withColumn("turn", struct("profile_id")), ["ad_id"], "turn"
        )
        self._table.commit(
            merged_df.withColumn("max_event_ms", greatest("max_event_ms", lit(0))),
            self._table.next_version(),
            {"loads": [*applied_loads, load]},
        )

    def read(self) -> DataFrame:
        """Return the current profiles."""
        return self._table.read()

    def entries(self) -> DataFrame:
        """Return one row per ad and category, with the last load's `merge_action`."""
        previous_df = flatten_profiles(
            self._table.read(before=self._table.latest_version())
        )
        previous_counts_df = previous_df.selectExpr(
            "ad_id", "pos", "event_count AS count_before"
        )
        merge_action = (
            when(isnull("count_before"), "inserted")
            .when(col("count_before") == col("event_count"), "kept")
            .otherwise("updated")
        )
        return (
            flatten_profiles(self.read())
            .join(previous_counts_df, ["ad_id", "pos"], "left")
            .withColumn("merge_action", merge_action)
            .drop("count_before")
        )
