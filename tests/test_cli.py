"""Smoke test each CLI command on a small dataset."""

import pytest

from adgauge.cli import STREAM_JOBS, main
from tests.builders import at, example_events, example_messages, write_tables

MESSAGES_ARGS = "--messages {data}/ad_messages.parquet --output {out}"
ARCHIVE_ARGS = "--archive {data}/ad_events.parquet --output {out}"
TOPIC = "--files {data}/ad_messages* --checkpoint {out}-checkpoint --once"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("example"),
        ad_events=example_events(),
        ad_messages=example_messages(),
        stored_profiles=[(1, "A", 5, [("news", 3, 1)], at(0))] * 2,
        report_lines=[(1, 1, "(5,news,0.5,00:00:10)")],
        job_runs=[(1, at(0), 3, 1, 1, None, None)],
    )


@pytest.mark.parametrize(
    ("command", "table", "rows"),
    [
        ("query score_events --data {data} --output {out}", "", 11),
        (f"ingest {MESSAGES_ARGS} --strict", "messages/kind=events", 11),
        (f"replay {MESSAGES_ARGS} --window-size 3 --threshold 1", "report", 1),
        (f"publish {ARCHIVE_ARGS} --shards 2", "messages", 11),
        (f"summaries {ARCHIVE_ARGS} --window-size 3", "summaries", 3),
        (
            "derive merged-profiles --input {data}/stored* --output {out}",
            "merged_profiles",
            1,
        ),
        (
            f"daily-engagement {ARCHIVE_ARGS} --through 1970-01-01 --window-size 3",
            "report",
            2,
        ),
        (f"daily-totals {ARCHIVE_ARGS} --through 1970-01-01", "totals", 3),
        (
            "profile-store --events {data}/ad_events.parquet --load a --store {out}",
            "",
            3,
        ),
        (
            "profile-store --profiles {data}/stored_profiles.parquet --load a --store {out}",
            "",
            1,
        ),
        (
            "ingest-reports --lines {data}/report* --runs {data}/job* --output {out}",
            "lines",
            1,
        ),
        (f"experiment {MESSAGES_ARGS} --trial 3 2 1", "measurements", 1),
        (
            f"stream engagement {TOPIC} --window-size 3 --strict --output {{out}}",
            "report",
            2,
        ),
        (f"stream handover {TOPIC} {ARCHIVE_ARGS} --window-size 14", "report", 1),
    ],
)
def test_command_writes_output_table(spark, data_dir, tmp_path, command, table, rows):
    main(command.format(data=data_dir, out=tmp_path / "out").split())
    assert spark.read.parquet(f"{tmp_path}/out/{table}").count() == rows


@pytest.mark.parametrize(
    "command", ["query", "stream", *(f"stream {job}" for job in STREAM_JOBS)]
)
def test_help_prints_usage(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([*command.split(), "--help"])
    assert "usage:" in capsys.readouterr().out
