"""Base classes for streaming jobs: startup, checkpoint recovery and malformed-message handling."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass, fields
from typing import ClassVar, Protocol, runtime_checkable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from adgauge.operators.messages import (
    REJECT_SCHEMA,
    select_valid_events,
    parse_messages,
    select_malformed_messages,
    require_well_formed,
    drop_valid_payloads,
)
from adgauge.sources.catalog import AD_MESSAGES
from adgauge.sources.topic import has_provisional_seq, assign_seq_by_arrival
from adgauge.storage.files import Folder
from adgauge.storage.tables import AppendTable, MergeOnReadTable, VersionedTable
from adgauge.storage.workspace import cached, releasing_intermediates

_JOB_METADATA_FILE = "_job.json"
_MUTABLE_SETTINGS = ("spark", "output", "checkpoint", "strict")


@runtime_checkable
class NeedsArchive(Protocol):
    """A job that must be initialized from the archive before its first start."""

    def use_archive(self, archive: DataFrame) -> None:
        """Derive the job's initial state from the archive and save it with the checkpoint."""


@dataclass
class StreamJob(ABC):
    """Base class for jobs that write tables under `output` and save progress under `checkpoint`.

    Progress is checkpointed with every micro-batch. A job restarted from the same checkpoint
    resumes without data loss or duplicates. Any additional fields are the job's settings.
    """

    spark: SparkSession
    output: str
    checkpoint: str

    # Schema of the input stream.
    input_schema: ClassVar[str] = AD_MESSAGES.schema
    # Input columns that must be non-decreasing across micro-batches.
    order: ClassVar[str | list[str]] = "seq"
    # Whether starting with a new checkpoint may overwrite this job's existing output.
    replaces_output: ClassVar[bool] = False

    def start(
        self, messages: DataFrame, interval_s: float | None = None
    ) -> list[StreamingQuery]:
        """Trigger a micro-batch every `interval_s`, or if None, process available data and stop."""
        self._claim_folders()
        if interval_s is None:
            trigger = {"availableNow": True}
        else:
            trigger = {"processingTime": f"{interval_s} seconds"}
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=f"{self.checkpoint}/queries/{name}"
            )
            for name, writer in self._writers(messages).items()
        ]

    def run(
        self, messages: DataFrame, interval_s: float | None = None
    ) -> list[StreamingQueryProgress]:
        """Start the queries, block until all finish or one fails, and return recent progress."""
        queries = self.start(messages, interval_s)
        try:
            active_queries = queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in queries:
                query.stop()
        return [progress for query in queries for progress in query.recentProgress]

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's main result so far from its stored output."""

    @abstractmethod
    def _writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, ready to start and keyed by query name."""

    def _claim_folders(self) -> None:
        """Reject a checkpoint saved with different settings, or output not owned by this job."""
        job_metadata = {"job": type(self).__name__}
        setting_names = [
            field.name for field in fields(self) if field.name not in _MUTABLE_SETTINGS
        ]
        settings = job_metadata | {name: getattr(self, name) for name in setting_names}
        checkpoint_dir = Folder(self.spark, self.checkpoint)
        output_dir = Folder(self.spark, self.output)
        is_restart = checkpoint_dir.holds(_JOB_METADATA_FILE)
        if not is_restart and not output_dir.names():
            output_dir.write_note(_JOB_METADATA_FILE, job_metadata)
        if (
            not output_dir.holds(_JOB_METADATA_FILE)
            or output_dir.read_note(_JOB_METADATA_FILE) != job_metadata
        ):
            raise ValueError(f"{self.output} is not this job's output")
        if is_restart:
            if (
                saved_settings := checkpoint_dir.read_note(_JOB_METADATA_FILE)
            ) != settings:
                raise ValueError(
                    f"{self.checkpoint} was saved with {saved_settings}, not {settings}"
                )
        elif self.replaces_output or output_dir.names() == [_JOB_METADATA_FILE]:
            checkpoint_dir.write_note(_JOB_METADATA_FILE, settings)
        else:
            raise ValueError(
                f"{self.output} is in use; give its checkpoint or an empty folder"
            )


@dataclass
class EventJob(StreamJob):
    """Base class for jobs that process each micro-batch of events with `foreachBatch`.

    Malformed messages go to the `quarantine` table. If `strict` is set, the first one fails the job.
    """

    _: KW_ONLY
    strict: bool = False

    def __post_init__(self) -> None:
        self.quarantine = AppendTable(
            self.spark,
            f"{self.output}/quarantine",
            REJECT_SCHEMA,
            starts_over=self.replaces_output,
        )

    @abstractmethod
    def _process(self, events: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    def _state_table(self, name: str, schema: str) -> VersionedTable:
        """Return a table that persists state between micro-batches."""
        return VersionedTable(self.spark, f"{self.checkpoint}/tables/{name}", schema)

    def _keyed_state(
        self, name: str, schema: str, keys: Sequence[str], order_by: Sequence[str] = ()
    ) -> MergeOnReadTable:
        """Return a state table where each micro-batch reads and rewrites only its own keys."""
        return MergeOnReadTable(
            self.spark, f"{self.checkpoint}/tables/{name}", schema, keys, order_by
        )

    def _parse(self, messages: DataFrame) -> DataFrame:
        return drop_valid_payloads(parse_messages(messages))

    def _writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        run_batch = (
            self._number_and_run if has_provisional_seq(messages) else self._run_batch
        )
        return {"events": self._parse(messages).writeStream.foreachBatch(run_batch)}

    @releasing_intermediates
    def _number_and_run(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as parsed:
            self._run_batch(assign_seq_by_arrival(parsed, batch_id), batch_id)

    @releasing_intermediates
    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The cache is too short-lived to be worth compressing. The query has its own session,
        # so this setting does not leak to other queries.
        batch_df.sparkSession.conf.set(
            "spark.sql.inMemoryColumnarStorage.compressed", False
        )
        with cached(batch_df) as parsed:
            self._handle(parsed, batch_id)

    def _handle(self, parsed: DataFrame, batch_id: int) -> None:
        if self.strict:
            require_well_formed(parsed)
        self.quarantine.append(select_malformed_messages(parsed), batch_id)
        self._process(select_valid_events(parsed), batch_id)


def min_time_predicate(df: DataFrame, time_col: str) -> Column:
    """Build a `time_col >= minimum in df` predicate, using a literal so scans skip older files."""
    earliest_us = df.select(F.min(unix_micros(time_col))).first()[0]
    return col(time_col) >= timestamp_micros(lit(earliest_us).cast("bigint"))


def latest_arrival_us(messages: DataFrame) -> int | None:
    """Return a micro-batch's latest arrival time in epoch microseconds, or None if it is empty."""
    return messages.select(F.max(unix_micros("arrived_at"))).first()[0]
