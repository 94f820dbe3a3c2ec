"""Publish archived events to a topic so historical traffic can be replayed through the live jobs."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from adgauge.operators import ordered
from adgauge.operators.messages import (
    serialize_event_payload,
    serialization_error_reason,
)
from adgauge.sources.topic import MAX_SHARDS, MESSAGES_PER_TASK
from adgauge.storage.files import Folder
from adgauge.storage.tables import replace_table

DEFAULT_SHARDS = 16


class PublishedTables(NamedTuple):
    """The output tables of a published archive. Each event is in exactly one of them."""

    messages: DataFrame
    quarantine: DataFrame

    def receipts(self) -> DataFrame:
        """Return one row per event with its publish status, shard, offset and payload."""
        published_df = self.messages.selectExpr(
            "seq",
            "msg_key AS ad_id",
            "true AS published",
            "shard_no",
            "msg_offset",
            "payload",
        )
        quarantined_df = self.quarantine.selectExpr(
            "seq", "ad_id", "false AS published"
        )
        return published_df.unionByName(quarantined_df, allowMissingColumns=True)


def publish_events(
    archive: DataFrame, output: str, shards: int = DEFAULT_SHARDS
) -> PublishedTables:
    """Publish an archive, overwriting the file-based topic `messages` and the `quarantine` table.

    Every row becomes a message, including duplicates. Rows that cannot be serialized are instead
    quarantined with a `reject_reason`. Messages are keyed and sharded by `ad_id`, and retain their
    `seq` and arrival time. Offsets within a shard start at 0 and follow `seq` order.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"a topic has from 1 to {MAX_SHARDS} shards, not {shards}")
    validated_df = archive.withColumn("reject_reason", serialization_error_reason())
    quarantine_df = replace_table(
        validated_df.filter("reject_reason IS NOT NULL"), output, "quarantine"
    )
    messages = _events_to_messages(validated_df.filter("reject_reason IS NULL"), shards)
    num_files = max(1, math.ceil(archive.count() / MESSAGES_PER_TASK))
    return PublishedTables(_write_topic(messages, output, num_files), quarantine_df)


def _events_to_messages(events: DataFrame, shards: int) -> DataFrame:
    sharded_df = events.withColumn("shard_no", pmod(xxhash64("ad_id"), lit(shards)))
    numbered_df = ordered.with_window_measures(
        sharded_df, ["shard_no"], ["seq"], {"place": ordered.row_number()}
    )
    return numbered_df.select(
        "seq",
        "shard_no",
        (col("place") - 1).alias("msg_offset"),
        col("ad_id").alias("msg_key"),
        serialize_event_payload().alias("payload"),
        "arrived_at",
    )


def _write_topic(messages: DataFrame, output: str, files: int) -> DataFrame:
    """Write range-partitioned files and set their modification times so streams read them in order."""
    sort_cols = ["seq", "msg_offset"]
    sorted_df = messages.repartitionByRange(files, sort_cols).sortWithinPartitions(
        sort_cols
    )
    stored_df = replace_table(sorted_df, output, "messages")
    topic_dir = Folder(messages.sparkSession, f"{output}/messages")
    part_files = [name for name in topic_dir.names() if name.startswith("part-")]
    topic_dir.date_in_order(
        sorted(part_files, key=lambda name: int(name.split("-")[1]))
    )
    return stored_df
