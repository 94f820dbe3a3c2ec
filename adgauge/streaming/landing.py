"""Ingestion of the topic into a typed archive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if

from adgauge.functions.clock import to_utc_date
from adgauge.functions.scoring import is_click
from adgauge.operators.offsets import (
    OFFSET_RANGE_SCHEMA,
    deduplicate_by_offset,
    merge_offset_ranges,
    track_offsets,
)
from adgauge.sources.catalog import AD_EVENTS
from adgauge.storage.tables import DatePartitionedAppendTable
from adgauge.storage.workspace import cached
from adgauge.streaming.job import EventJob

ARCHIVE_SCHEMA = (
    f"{AD_EVENTS.schema}, shard_no bigint, msg_offset bigint, arrival_date date"
)


@dataclass(kw_only=True)
class LandingJob(EventJob):
    """Write each topic offset once, to `events` (partitioned by arrival date) or `quarantine`."""

    def __post_init__(self) -> None:
        super().__post_init__()
        self.events = DatePartitionedAppendTable(
            self.spark, f"{self.output}/events", ARCHIVE_SCHEMA, "arrival_date"
        )
        self.landed_offsets = self._state_table("offsets", OFFSET_RANGE_SCHEMA)

    def result(self) -> DataFrame:
        """Summarize the `events` and `quarantine` tables by arrival date and shard."""
        rejects = self.quarantine.read().withColumn(
            "arrival_date", to_utc_date("arrived_at")
        )
        return (
            self.events.read()
            .withColumn("is_click", is_click())
            .unionByName(rejects, allowMissingColumns=True)
            .groupBy("arrival_date", "shard_no")
            .agg(
                count("is_click").alias("events"),
                count("reject_reason").alias("rejects"),
                count_if("is_click").alias("clicks"),
                count_distinct("ad_id").alias("ads"),
                F.min("event_ms").alias("min_event_ms"),
                F.max("event_ms").alias("max_event_ms"),
            )
        )

    def _handle(self, parsed: DataFrame, batch_id: int) -> None:
        with cached(
            track_offsets(parsed, self.landed_offsets.read(before=batch_id))
        ) as tracked:
            super()._handle(deduplicate_by_offset(tracked), batch_id)
            self.landed_offsets.commit(merge_offset_ranges(tracked), batch_id)

    def _process(self, events: DataFrame, batch_id: int) -> None:
        self.events.append(
            events.withColumn("arrival_date", to_utc_date("arrived_at")), batch_id
        )
