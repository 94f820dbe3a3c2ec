"""Run the engagement job as a single batch over stored messages."""

from pyspark.sql import DataFrame

from adgauge.functions.scoring import ENGAGEMENT_THRESHOLD
from adgauge.jobs.ingest import quarantine_malformed
from adgauge.operators.count_windows import WINDOW_SIZE, summarize_complete_windows
from adgauge.operators.messages import (
    select_valid_events,
    parse_messages,
    drop_valid_payloads,
)
from adgauge.operators.report import build_latency_report, report_line
from adgauge.storage.tables import replace_table, replace_text_file
from adgauge.storage.workspace import materialize, releasing_intermediates


@releasing_intermediates
def replay_engagement(
    messages: DataFrame,
    output: str,
    window_size: int = WINDOW_SIZE,
    threshold: float = ENGAGEMENT_THRESHOLD,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the `report` table, its text export in `lines`, and `quarantine`; return the report.

    The arrival time of a window's last event is used as the emit time, so replays are deterministic.
    A single task writes the text file, which has at most one short line per `window_size` messages.
    """
    parsed_df = materialize(drop_valid_payloads(parse_messages(messages)).drop("attr"))
    quarantine_malformed(parsed_df, output, strict)
    windows_df = summarize_complete_windows(select_valid_events(parsed_df), window_size)
    latency_df = build_latency_report(
        windows_df, "last_arrived_at", threshold, keep=["ad_id", "window_no"]
    )
    report_df = replace_table(latency_df, output, "report")
    replace_text_file(report_df.select(report_line()), output, "lines")
    return report_df
