"""Validate raw topic messages and report lines, and write them to typed tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when

from adgauge.analytics.runs import parse_run_lines
from adgauge.functions.clock import to_utc_date
from adgauge.functions.scoring import is_click
from adgauge.operators.messages import (
    select_valid_events,
    parse_messages,
    select_malformed_messages,
    require_well_formed,
    drop_valid_payloads,
)
from adgauge.storage.tables import replace_table


def quarantine_malformed(
    parsed_df: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Overwrite `quarantine` with the malformed messages and return them; raise on any if `strict`."""
    if strict:
        require_well_formed(parsed_df)
    return replace_table(select_malformed_messages(parsed_df), output, "quarantine")


def ingest_messages(
    messages: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Overwrite `messages`, partitioned by `kind` and `arrival_date`, and return the valid events.

    A single pass writes both `kind=events` and `kind=quarantine` without a shuffle. If `strict`, an
    extra validation pass fails the job on any malformed message before anything is written.
    """
    parsed_df = drop_valid_payloads(parse_messages(messages))
    if strict:
        require_well_formed(parsed_df)
    typed_df = parsed_df.withColumns(
        {
            "is_click": is_click(),
            "kind": _output_kind("events"),
            "arrival_date": to_utc_date("arrived_at"),
        }
    )
    stored_df = replace_table(typed_df, output, "messages", ["kind", "arrival_date"])
    return select_valid_events(stored_df.filter("kind = 'events'").drop("kind"))


def ingest_report_lines(
    lines_df: DataFrame, runs_df: DataFrame, output: str
) -> DataFrame:
    """Overwrite `lines`, partitioned into `kind=typed` and `kind=quarantine`; return all rows."""
    is_valid = isnull("reject_reason")
    value_cols = ("latency_ms", "category", "avg_score", "emitted_ts")
    parsed_df = parse_run_lines(lines_df, runs_df).select(
        "line_id",
        "run_id",
        when(~is_valid, col("line_text")).alias("line_text"),
        "reject_reason",
        *(when(is_valid, col(name)).alias(name) for name in value_cols),
        _output_kind("typed").alias("kind"),
    )
    return replace_table(parsed_df, output, "lines", ["kind"]).drop("kind")


def _output_kind(valid_kind: str) -> Column:
    return when(isnull("reject_reason"), valid_kind).otherwise("quarantine")
