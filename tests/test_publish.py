"""Tests for publishing the archive to a topic and reading it back."""

import math
from collections import defaultdict

import numpy as np
import pytest

from adgauge.jobs import publish
from adgauge.jobs.publish import publish_events
from adgauge.operators.count_windows import summarize_complete_windows
from adgauge.operators.messages import to_events
from adgauge.operators.skew import MIN_SLICE_ROWS_KEY
from adgauge.sources.catalog import AD_EVENTS
from adgauge.sources.topic import read_file_topic
from adgauge.streaming.engagement import WindowSummaryJob
from tests.builders import (
    make_event,
    make_events_df,
    example_events,
    collect_sorted_rows,
)
from tests.comparison import assert_same_table, run_sql
from tests.failures import retry_with_injected_failures
from tests.streams import new_job

SERIALIZABLE_EVENTS_SQL = """
SELECT * REPLACE (coalesce(attr, '') AS attr, coalesce(watched, -1)::float AS watched)
FROM ad_events
WHERE NOT contains(ad_id || category || coalesce(attr, ''), ',')
  AND event_ms BETWEEN -9007199254740992 AND 9007199254740992
"""


def parse_published_events(messages_df):
    columns = ("seq", "event_ms", "ad_id", "category", "attr", "watched", "arrived_at")
    return to_events(messages_df).select(*columns).toArrow()


def test_edge_case_values_round_trip_exactly(spark, tmp_path):
    random_floats = np.frombuffer(
        np.random.default_rng(0).bytes(4000), np.float32
    ).tolist()
    watched_values = [
        math.nan,
        math.inf,
        -math.inf,
        -0.0,
        -1.0,
        1e-45,
        0.1,
        *random_floats,
    ]
    events = [
        make_event(seq, watched=value) for seq, value in enumerate(watched_values)
    ] + [
        make_event(-1, "", -1.0, category="", viewer=""),
        make_event(-2, " A\n", category="e\u0301", viewer="\t", event_ms=2**53),
        make_event(-3, event_ms=-(2**53)),
    ]
    archive_df = make_events_df(
        spark, [*events, make_event(-4, watched=None, viewer=None)]
    )
    expected_df = make_events_df(
        spark, [*events, make_event(-4, watched=-1.0, viewer="")]
    )
    messages_df = publish_events(archive_df, str(tmp_path)).messages
    assert_same_table(parse_published_events(messages_df), expected_df.toArrow())


def test_unserializable_events_are_quarantined(spark, tmp_path):
    rows_by_reason = {
        "missing_field": [
            make_event(1, None),
            make_event(2, category=None),
            make_event(3, ",", event_ms=None),
        ],
        "comma_in_field": [
            make_event(4, "A,B"),
            make_event(5, category=","),
            make_event(6, viewer="v,"),
        ],
        "inexact_timestamp": [
            make_event(7, event_ms=2**53 + 1),
            make_event(8, event_ms=-(2**63)),
        ],
    }
    archive_df = make_events_df(
        spark, [row for rows in rows_by_reason.values() for row in rows]
    )
    publication = publish_events(archive_df, str(tmp_path))
    expected_reasons = [
        (row[0], reason) for reason, rows in rows_by_reason.items() for row in rows
    ]
    assert (
        collect_sorted_rows(publication.quarantine, "seq", "reject_reason")
        == expected_reasons
    )
    assert (
        collect_sorted_rows(publication.receipts().drop("seq", "ad_id"))
        == [(False, None, None, None)] * 8
    )


@pytest.mark.parametrize(("shards", "slice_rows"), [(16, 100_000), (3, 500)])
def test_offsets_are_sequential_within_each_shard(
    spark, sample_dir, tmp_path, set_conf, shards, slice_rows
):
    set_conf(MIN_SLICE_ROWS_KEY, slice_rows)
    archive_df = AD_EVENTS.read(spark, sample_dir)
    publication = publish_events(archive_df, str(tmp_path), shards)
    assert collect_sorted_rows(
        publication.receipts(), "seq", "ad_id"
    ) == collect_sorted_rows(archive_df, "seq", "ad_id")
    assert_same_table(
        parse_published_events(publication.messages),
        run_sql(sample_dir, SERIALIZABLE_EVENTS_SQL),
    )

    next_offset, shard_by_ad = defaultdict(int), {}
    for _, shard, offset, ad, *_ in collect_sorted_rows(publication.messages):
        assert offset == next_offset[shard] and shard == shard_by_ad.setdefault(
            ad, shard
        )
        next_offset[shard] += 1
    assert sorted(next_offset) == list(range(shards))


def test_streaming_windows_match_batch_windows(
    spark, sample_dir, tmp_path, monkeypatch
):
    archive_df = AD_EVENTS.read(spark, sample_dir)
    monkeypatch.setattr(publish, "MESSAGES_PER_TASK", archive_df.count() // 4 + 1)
    messages_df = publish_events(archive_df, f"{tmp_path}/topic").messages
    job = new_job(WindowSummaryJob, spark, tmp_path, window_size=50)
    per_file_stream = read_file_topic(
        spark, f"{tmp_path}/topic/messages", max_batch_bytes=1
    )
    assert len(job.run(per_file_stream)) == 4

    expected_df = summarize_complete_windows(
        archive_df.join(messages_df, "seq", "left_semi"), 50
    )
    columns = [
        "ad_id",
        "window_no",
        "category",
        "max_event_ms",
        "last_seq",
        "score_sum",
    ]
    assert_same_table(job.result()[columns].toArrow(), expected_df[columns].toArrow())


def test_interrupted_publish_is_safe_to_retry(spark, tmp_path):
    archive_df = make_events_df(spark, [*example_events(), make_event(12, None)])
    assert retry_with_injected_failures(
        lambda: publish_events(archive_df, str(tmp_path))
    )
    output_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("messages", "quarantine")
    ]
    assert [df.count() for df in output_dfs] == [11, 1]


def test_publish_rejects_zero_shards(spark, tmp_path):
    with pytest.raises(ValueError, match="shards"):
        publish_events(make_events_df(spark, []), str(tmp_path), shards=0)
