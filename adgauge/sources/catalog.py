"""Input table definitions. Explicit schemas avoid reading files for schema inference."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class InputTable:
    """A Parquet table stored as `<name>.parquet` in a data directory."""

    name: str
    schema: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this table from `data_dir`."""
        return self.read_path(spark, f"{data_dir}/{self.name}.parquet")

    def read_path(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a Parquet file or directory using this table's schema."""
        return spark.read.schema(self.schema).parquet(path)


# Raw topic messages. `seq` is the arrival order and `payload` is one event serialized as text.
AD_MESSAGES = InputTable(
    "ad_messages",
    "seq bigint, shard_no bigint, msg_offset bigint, msg_key string, payload string,"
    " arrived_at timestamp",
)

# The typed event archive. `attr` identifies the viewer. Rows with the same `seq` are duplicates.
AD_EVENTS = InputTable(
    "ad_events",
    "seq bigint, event_ms bigint, ad_id string, category string, attr string, watched float,"
    " arrived_at timestamp",
)

# Count windows closed by previous runs. Rows with the same `summary_id` are duplicates.
PAST_SUMMARIES = InputTable(
    "past_summaries",
    "summary_id bigint, max_event_ms bigint, ad_id string, category string, score_sum double,"
    " event_count bigint, closed_at timestamp",
)

# Unmerged category profiles saved by previous runs. Rows with the same `profile_id` are duplicates.
STORED_PROFILES = InputTable(
    "stored_profiles",
    "profile_id bigint, ad_id string, max_event_ms bigint,"
    " categories array<struct<category: string, score_sum: bigint, event_count: bigint>>,"
    " written_at timestamp",
)

# Text reports from latency experiments, one row per line.
REPORT_LINES = InputTable(
    "report_lines", "line_id bigint, run_id bigint, line_text string"
)

# Latency experiment settings, one row per run.
JOB_RUNS = InputTable(
    "job_runs",
    "run_id bigint, started_at timestamp, window_size int, source_tasks int, window_tasks int,"
    " checkpoint_ms bigint, state_store string",
)

INPUT_TABLES = (
    AD_MESSAGES,
    AD_EVENTS,
    PAST_SUMMARIES,
    STORED_PROFILES,
    REPORT_LINES,
    JOB_RUNS,
)
