"""Tests for streaming jobs: restarts, failure recovery, batch boundaries, and cross-batch state."""

import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from adgauge.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from adgauge.jobs.daily import DailyEngagementJob
from adgauge.operators.report import report_line
from adgauge.plans.sql import load_sql
from adgauge.sources.catalog import AD_EVENTS, AD_MESSAGES
from adgauge.sources.topic import decode_kafka_records, read_file_topic
from adgauge.streaming.category_totals import CategoryTotalsJob, SummaryRollupJob
from adgauge.streaming.dashboards import HourlyLeaderboardJob, SlidingEngagementJob
from adgauge.streaming.engagement import EngagementJob, HandoverJob, WindowSummaryJob
from adgauge.streaming.experiment import TrialConfig, run_experiment
from adgauge.streaming.job import NeedsArchive
from adgauge.streaming.landing import LandingJob
from adgauge.streaming.monitors import AdStatusJob, BaselineAlertJob
from adgauge.streaming.playback import StagedTopic, replay_messages
from adgauge.streaming.viewers import ConversionJob, SessionJob
from adgauge.streaming.window_variants import DeduplicatedEngagementJob, IdleFlushJob
from tests.builders import (
    KAFKA_SCHEMA,
    at,
    example_messages,
    make_df,
    make_message,
    collect_sorted_rows,
)
from tests.comparison import assert_matches_sql, assert_same_table, run_sql
from tests.streams import deliver, new_job, replay_with_failures, publish

ENGAGED_WINDOWS_SQL = f"""
    SELECT ad_id, window_no, max_event_ms, category, avg_score
    FROM ({load_sql("topic_windows")}) WHERE engaged
"""
JOBS_BY_QUERY = {
    "category_totals_job": CategoryTotalsJob,
    "engagement_backfill_handover": HandoverJob,
    "stream_ad_status": AdStatusJob,
    "stream_baseline_alerts": BaselineAlertJob,
    "stream_count_windows": WindowSummaryJob,
    "stream_dedup_windows": DeduplicatedEngagementJob,
    "stream_idle_flush_windows": IdleFlushJob,
    "stream_land_events": LandingJob,
    "stream_sliding_engagement": SlidingEngagementJob,
    "stream_summary_rollup": SummaryRollupJob,
    "stream_top_ads_hourly": HourlyLeaderboardJob,
    "stream_viewer_sessions": SessionJob,
    "stream_watch_conversion": ConversionJob,
}


def read_text_lines(job: EngagementJob) -> list[str]:
    files = Path(job.lines.path).glob("batch=*/*.txt")
    return sorted(line for file in files for line in file.read_text().splitlines())


@pytest.mark.parametrize("name", JOBS_BY_QUERY)
def test_mid_batch_failures_do_not_affect_results(spark, awkward_dir, tmp_path, name):
    job_cls = JOBS_BY_QUERY[name]
    settings = {"window_size": 50} if hasattr(job_cls, "window_size") else {}
    job = new_job(job_cls, spark, tmp_path, **settings)
    if isinstance(job, NeedsArchive):
        job.use_archive(AD_EVENTS.read(spark, awkward_dir))
    replay_with_failures(job, AD_MESSAGES.read(spark, awkward_dir))
    assert_matches_sql(job.result(), awkward_dir, name)


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize(
    "name", ["stream_land_events", "stream_top_ads_hourly", "stream_watch_conversion"]
)
def test_cache_loss_does_not_affect_results(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    messages = AD_MESSAGES.read(spark, awkward_dir)
    monkeypatch.setattr(type(messages), "persist", lambda df: df)
    job = new_job(JOBS_BY_QUERY[name], spark, tmp_path)
    replay_messages(job, messages)
    assert_matches_sql(job.result(), awkward_dir, name)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_engagement_job_writes_each_line_exactly_once(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    job = new_job(EngagementJob, spark, tmp_path, window_size=50)
    started_ms = time.time() * 1000
    replay_with_failures(job, AD_MESSAGES.read(spark, data_dir))
    ended_ms = time.time() * 1000

    report = job.result()
    expected = run_sql(data_dir, ENGAGED_WINDOWS_SQL)
    assert_same_table(report.select(expected.column_names).toArrow(), expected)
    assert read_text_lines(job) == sorted(
        row[0] for row in report.select(report_line()).collect()
    )
    assert_matches_sql(
        job.quarantine.read().drop("arrived_at"), data_dir, "ingest_rejects"
    )
    for row in report.collect():
        emitted_ms = row.latency_ms + row.max_event_ms
        assert started_ms <= emitted_ms <= ended_ms
        assert row.emitted_at == at(emitted_ms).strftime("%H:%M:%S")


def test_windows_from_kafka_records_stay_open_across_restarts(spark, tmp_path):
    records = [
        (None, row[4].encode(), "ads", 0, row[0], row[5], 0)
        for row in example_messages()
    ]
    steps = [
        (records[:4], [], [("A", 2), ("B", 2)]),
        (records[4:10], [("A", 0), ("A", 1)], [("C", 1)]),
        (records[10:], [("A", 0), ("A", 1)], [("A", 1), ("C", 1)]),
        ([], [("A", 0), ("A", 1)], [("A", 1), ("C", 1)]),
    ]
    for new_records, expected_reported, expected_open in steps:
        make_df(spark, new_records, KAFKA_SCHEMA).write.mode("append").parquet(
            f"{tmp_path}/kafka"
        )
        job = new_job(EngagementJob, spark, tmp_path, window_size=3)
        source = spark.readStream.schema(KAFKA_SCHEMA).parquet(f"{tmp_path}/kafka")
        job.run(decode_kafka_records(source))
        assert (
            collect_sorted_rows(job.result(), "ad_id", "window_no") == expected_reported
        )
        assert (
            collect_sorted_rows(job.open_windows(), "ad_id", "event_count")
            == expected_open
        )


def test_running_job_processes_new_messages(spark, tmp_path):
    job = new_job(EngagementJob, spark, tmp_path, window_size=3)
    topic_dir = publish(job, example_messages()[:4])
    (query,) = job.start(read_file_topic(spark, topic_dir), interval_s=0.1)
    try:
        query.processAllAvailable()
        publish(job, example_messages()[4:])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.result(), "ad_id", "window_no") == [
        ("A", 0),
        ("A", 1),
    ]


def test_new_checkpoint_overwrites_previous_report(spark, tmp_path):
    job = new_job(EngagementJob, spark, tmp_path, window_size=1)
    deliver(job, example_messages()[:4], example_messages()[4:])
    second_job = EngagementJob(
        spark, job.output, f"{tmp_path}/second-checkpoint", window_size=7
    )
    deliver(second_job, [])
    assert collect_sorted_rows(second_job.result(), "ad_id", "window_no") == [("A", 0)]
    assert len(read_text_lines(second_job)) == 1


def test_job_rejects_mismatched_output_and_changed_settings(spark, tmp_path):
    job = new_job(AdStatusJob, spark, tmp_path, window_size=3)
    deliver(job, example_messages())
    with pytest.raises(ValueError, match="was saved with"):
        deliver(new_job(AdStatusJob, spark, tmp_path, window_size=4), [])
    with pytest.raises(ValueError, match="is in use"):
        deliver(AdStatusJob(spark, job.output, f"{tmp_path}/second-checkpoint"), [])
    with pytest.raises(ValueError, match="not this job's output"):
        deliver(EngagementJob(spark, job.output, f"{tmp_path}/second-checkpoint"), [])
    with pytest.raises(ValueError, match="not this job's output"):
        deliver(
            AdStatusJob(spark, f"{tmp_path}/elsewhere", job.checkpoint, window_size=3),
            [],
        )
    assert job.result().count() == 3


def test_malformed_message_fails_job_until_strict_mode_is_disabled(spark, tmp_path):
    strict_job = new_job(EngagementJob, spark, tmp_path, window_size=3, strict=True)
    with pytest.raises(
        StreamingQueryException, match="too_few_fields in shard 0 at offset 99"
    ):
        # The last message is synthetic and intentionally truncated.
        deliver(strict_job, [*example_messages(), make_message(99, "1000,A")])
    assert strict_job.result().isEmpty()
    lenient_job = new_job(EngagementJob, spark, tmp_path, window_size=3)
    deliver(lenient_job, [])
    assert (lenient_job.result().count(), lenient_job.quarantine.read().count()) == (
        2,
        1,
    )


@pytest.mark.parametrize("kind", [HandoverJob, BaselineAlertJob])
def test_job_fails_to_start_without_required_archive(spark, tmp_path, kind):
    with pytest.raises(RuntimeError, match="archive"):
        deliver(new_job(kind, spark, tmp_path), [])


def test_daily_job_loads_landed_events(spark, tmp_path):
    job = new_job(LandingJob, spark, tmp_path)
    first, second = (
        make_message(day, "1,A,c,v", arrival_ms=day * DAY_MS) for day in range(2)
    )
    deliver(
        job, [first], [second, make_message(2, "1,B,c,v", offset=0, arrival_ms=DAY_MS)]
    )
    assert len(list(Path(job.events.path).glob("arrival_date=*"))) == 2
    assert collect_sorted_rows(job.landed_offsets.read()) == [(0, 0, 1)]
    daily_job = DailyEngagementJob(spark, f"{tmp_path}/daily", window_size=1)
    daily_job.load(AD_EVENTS.read_path(spark, job.events.path), at(DAY_MS).date())
    assert collect_sorted_rows(daily_job.result(), "ad_id", "window_no") == [
        ("A", 0),
        ("A", 1),
    ]


def test_idle_ad_is_flushed_and_evicted_from_state(spark, tmp_path):
    job = new_job(IdleFlushJob, spark, tmp_path)
    deliver(
        job,
        [make_message(1, "1,A,c,v")],
        [make_message(2, "1,B,c,v", arrival_ms=6 * HOUR_MS)],
    )
    assert job.result().isEmpty()
    deliver(job, [make_message(3, "1,B,c,v", arrival_ms=6 * HOUR_MS + 1)])
    assert collect_sorted_rows(job.result(), "ad_id", "event_count", "closed_by") == [
        ("A", 1, "idle")
    ]
    assert collect_sorted_rows(job.open_windows(), "ad_id", "event_count") == [("B", 2)]


def test_duplicate_payload_resets_deduplication_ttl(spark, tmp_path):
    job = new_job(DeduplicatedEngagementJob, spark, tmp_path, window_size=1)
    arrivals_ms = [0, 10 * MINUTE_MS, 20 * MINUTE_MS, 30 * MINUTE_MS + 1]
    first_batch, *later_batches = (
        [make_message(seq, "1,A,c,v", arrival_ms=ms)]
        for seq, ms in enumerate(arrivals_ms)
    )
    deliver(job, [make_message(-1, "1,B,c,v"), *first_batch], *later_batches)
    assert collect_sorted_rows(job.result(), "ad_id", "last_seq") == [
        ("A", 0),
        ("A", 3),
        ("B", -1),
    ]
    assert collect_sorted_rows(job.recent_payloads.read(), "payload") == [("1,A,c,v",)]


def test_click_converts_watches_from_earlier_and_later_batches(spark, tmp_path):
    job = new_job(ConversionJob, spark, tmp_path)
    watch = "1,A,c,v,0.5"
    click = "1,A,c,v"
    click_ms = 10 * MINUTE_MS + 1
    deliver(
        job,
        [make_message(1, watch, arrival_ms=0), make_message(2, watch, arrival_ms=1)],
        [make_message(3, click, arrival_ms=click_ms)],
        [
            make_message(4, watch, arrival_ms=click_ms),
            make_message(5, watch, arrival_ms=click_ms + 1),
        ],
    )
    assert collect_sorted_rows(job.result()) == [("A", 4, 2, 0.5)]
    assert collect_sorted_rows(job.waiting.read(), "seq") == [(5,)]


def test_session_closes_only_when_inactivity_gap_is_exceeded(spark, tmp_path):
    job = new_job(SessionJob, spark, tmp_path)
    arrivals_ms = [0, 30 * MINUTE_MS, 60 * MINUTE_MS + 1]
    deliver(
        job,
        *(
            [make_message(seq, "1,A,c,v", arrival_ms=ms)]
            for seq, ms in enumerate(arrivals_ms)
        ),
    )
    assert collect_sorted_rows(job.finished.read(), "events", "ads") == [(2, 1)]
    assert collect_sorted_rows(job.result(), "events", "ads") == [(1, 1), (2, 1)]


def test_early_and_late_events_are_quarantined_without_affecting_valid_events(
    spark, tmp_path
):
    job = new_job(SlidingEngagementJob, spark, tmp_path)
    now_ms = 100 * HOUR_MS
    tolerance_ms = 10 * MINUTE_MS
    clock_skews_ms = [tolerance_ms, 9 * 10**18, -tolerance_ms, -tolerance_ms - 1]
    messages = [
        make_message(seq, f"{now_ms + ms},A,c,v", arrival_ms=now_ms)
        for seq, ms in enumerate(clock_skews_ms)
    ]
    deliver(job, messages[:2], messages[2:])
    assert collect_sorted_rows(job.untimely(), "seq", "reason") == [
        (1, "too_early"),
        (3, "too_late"),
    ]
    assert sum(row.events for row in job.result().collect()) == 2 * 4


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_experiment_measures_each_trial_over_all_messages(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    messages = AD_MESSAGES.read(spark, data_dir)
    trials = [
        TrialConfig(50, window_tasks=2, checkpoint_ms=0),
        TrialConfig(10, 3, checkpoint_ms=500),
    ]
    baseline, small_window = (
        run_experiment(messages, str(tmp_path), trials).sort("trial_no").collect()
    )
    assert baseline.reported_windows == run_sql(data_dir, ENGAGED_WINDOWS_SQL).num_rows
    assert small_window.reported_windows > baseline.reported_windows
    for row in (baseline, small_window):
        assert row.messages == messages.count()
        assert row.batches == 3
        assert 0 < row.min_latency_ms < row.avg_latency_ms < row.max_latency_ms
        assert (
            row.min_latency_ms
            <= row.p50_latency_ms
            <= row.p99_latency_ms
            <= row.max_latency_ms
        )
        assert row.max_latency_ms <= 1000 * row.busy_seconds


def test_experiment_stages_topic_once_for_all_trials(spark, tmp_path, monkeypatch):
    init_calls = []
    original_init = StagedTopic.__init__
    monkeypatch.setattr(
        StagedTopic, "__init__", lambda *args: init_calls.append(original_init(*args))
    )
    messages = make_df(
        spark,
        [make_message(seq, "1,A,news,v") for seq in range(24)],
        AD_MESSAGES.schema,
    )
    trials = [TrialConfig(size, window_tasks=2, checkpoint_ms=0) for size in (4, 6)]
    metrics = run_experiment(messages, str(tmp_path), trials, min_batches=1)
    assert collect_sorted_rows(metrics, "trial_no", "messages", "reported_windows") == [
        (0, 24, 6),
        (1, 24, 4),
    ]
    assert len(init_calls) == 1
    assert spark.conf.get("spark.sql.inMemoryColumnarStorage.compressed") == "true"
