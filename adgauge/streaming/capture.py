"""Raw capture of the topic for replays and audits."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from adgauge.sources.catalog import AD_MESSAGES
from adgauge.sources.topic import (
    KAFKA_RECORD_SCHEMA,
    assign_seq_by_arrival,
    cast_records_to_text,
)
from adgauge.storage.tables import AppendTable
from adgauge.storage.workspace import cached, releasing_intermediates
from adgauge.streaming.job import StreamJob

CAPTURED_SCHEMA = f"{AD_MESSAGES.schema}, invalid_utf8 boolean"


@dataclass
class CaptureJob(StreamJob):
    """Append every topic record as text to the `messages` table, read by `replay` and `ingest`.

    Records are neither parsed nor filtered, so redelivered and malformed ones can be audited.
    `seq` defines a total order across shards: by micro-batch, then arrival time, shard and offset.
    The only state it needs is the batch ID, so it keeps increasing after a restart.
    """

    input_schema = KAFKA_RECORD_SCHEMA
    order = ["timestamp", "partition", "offset"]

    def __post_init__(self) -> None:
        self.messages = AppendTable(
            self.spark, f"{self.output}/messages", CAPTURED_SCHEMA
        )

    def result(self) -> DataFrame:
        """Return all messages captured so far."""
        return self.messages.read()

    def _writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "messages": cast_records_to_text(messages).writeStream.foreachBatch(
                self._store
            )
        }

    @releasing_intermediates
    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as decoded:
            self.messages.append(assign_seq_by_arrival(decoded, batch_id), batch_id)
