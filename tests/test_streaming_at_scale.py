"""Tests for streaming jobs with many ads, multiple shards, a backlog, or a lagging shard."""

from pathlib import Path

import pytest
from pyspark.sql.functions import lit, struct

from adgauge.functions.clock import HOUR_MS
from adgauge.jobs.daily import DailyEngagementJob, get_backfill_dates
from adgauge.operators.skew import MIN_SLICE_ROWS_KEY
from adgauge.sources import topic
from adgauge.sources.catalog import AD_EVENTS, AD_MESSAGES
from adgauge.sources.topic import decode_kafka_records, read_file_topic
from adgauge.streaming.category_totals import CategoryTotalsJob, SummaryRollupJob
from adgauge.streaming.dashboards import HourlyLeaderboardJob, SlidingEngagementJob
from adgauge.streaming.engagement import WindowSummaryJob
from adgauge.streaming.landing import LandingJob
from adgauge.streaming.monitors import AdStatusJob
from adgauge.streaming.playback import replay_messages
from adgauge.streaming.window_variants import IdleFlushJob
from tests.builders import (
    KAFKA_SCHEMA,
    generate_click_messages,
    make_message,
    collect_sorted_rows,
)
from tests.comparison import assert_matches_sql, assert_same_table
from tests.streams import deliver, new_job, publish, split_into_ranges
from tests.task_log import logged_tasks


@pytest.fixture(scope="module")
def sharded_topic(spark, sample_dir):
    """Return the sample messages with a unique timestamp, so arrival order is unambiguous."""
    messages = AD_MESSAGES.read(spark, sample_dir)
    unique_timestamps = messages.groupBy("arrived_at").count().filter("count = 1")
    return messages.join(unique_timestamps, "arrived_at", "left_semi").select(
        messages.columns
    )


def as_kafka_records(messages):
    fields = (
        "msg_key",
        "payload",
        lit("ads"),
        "shard_no",
        "msg_offset",
        "arrived_at",
        lit(1),
    )
    record = struct(*fields).cast(f"struct<{KAFKA_SCHEMA}>")
    return messages.select(record.alias("record")).select("record.*")


def deliver_as_kafka(job, messages, num_batches):
    for batch in split_into_ranges(messages, "arrived_at", num_batches):
        as_kafka_records(batch).write.mode("append").parquet(f"{job.output}-kafka")
        records = job.spark.readStream.schema(KAFKA_SCHEMA).parquet(
            f"{job.output}-kafka"
        )
        job.run(decode_kafka_records(records))


def test_decoded_kafka_records_are_numbered_in_arrival_order(sharded_topic):
    decoded = decode_kafka_records(as_kafka_records(sharded_topic))
    assert [row[1:] for row in collect_sorted_rows(decoded)] == [
        row[1:] for row in collect_sorted_rows(sharded_topic)
    ]


@pytest.mark.parametrize("kind", [SummaryRollupJob, CategoryTotalsJob])
def test_sharded_kafka_source_matches_file_source(spark, sharded_topic, tmp_path, kind):
    def collect_results(job):
        summary_dfs = [job.summaries.read()] if kind is SummaryRollupJob else []
        return [
            df.drop("first_seq", "last_seq").toArrow()
            for df in (job.result(), *summary_dfs)
        ]

    settings = {"window_size": 50} if kind is SummaryRollupJob else {}
    file_job = new_job(kind, spark, tmp_path / "files", **settings)
    deliver(file_job, sharded_topic)
    for num_batches in (2, 3):
        kafka_job = new_job(kind, spark, tmp_path / f"kafka-{num_batches}", **settings)
        deliver_as_kafka(kafka_job, sharded_topic, num_batches)
        for actual, expected in zip(
            collect_results(kafka_job), collect_results(file_job)
        ):
            assert_same_table(actual, expected)


def test_archive_landed_from_kafka_preserves_arrival_order(
    spark, sharded_topic, tmp_path
):
    def build_daily_report(landing_job):
        archive = AD_EVENTS.read_path(spark, landing_job.events.path)
        daily_job = DailyEngagementJob(
            spark, f"{landing_job.output}-daily", window_size=50
        )
        daily_job.load(archive, get_backfill_dates(archive)[-1])
        return daily_job.result().toArrow()

    file_job, kafka_job = (new_job(LandingJob, spark, tmp_path / name) for name in "ab")
    deliver(file_job, sharded_topic)
    deliver_as_kafka(kafka_job, sharded_topic, 2)
    assert_same_table(build_daily_report(kafka_job), build_daily_report(file_job))


def test_single_message_batch_rewrites_only_the_affected_ad(spark, tmp_path):
    job = new_job(AdStatusJob, spark, tmp_path, window_size=2)
    deliver(job, generate_click_messages(spark, 300_000))
    with logged_tasks(spark, tmp_path) as tasks:
        deliver(job, [make_message(300_000, "1,7,news,v")])
    for table_path in (f"{job.checkpoint}/tables/windows", job.status.path):
        assert collect_sorted_rows(
            spark.read.parquet(f"{table_path}/version=1"), "ad_id"
        ) == [("7",)]
    assert sum(task.shuffled_out for task in tasks) < 100
    assert collect_sorted_rows(job.result().groupBy("windows").count()) == [
        (0, 299_999),
        (1, 1),
    ]


def test_idle_flush_job_shuffles_hot_key_events_once(spark, tmp_path, set_conf):
    set_conf(MIN_SLICE_ROWS_KEY, 1000)
    job = new_job(IdleFlushJob, spark, tmp_path, window_size=100)
    with logged_tasks(spark, tmp_path) as tasks:
        deliver(job, generate_click_messages(spark, 12_000, ad="id % 2"))
    assert (
        collect_sorted_rows(job.result(), "event_count", "closed_by")
        == [(100, "count")] * 120
    )
    assert 12_000 <= sum(task.shuffled_out for task in tasks) < 1.2 * 12_000


def test_restarts_do_not_accumulate_state_versions(spark, tmp_path):
    job = new_job(WindowSummaryJob, spark, tmp_path, window_size=4)
    deliver(job, *([make_message(seq, "1,A,news,v")] for seq in range(6)))
    assert len(list(Path(job.checkpoint).glob("tables/windows/version=*"))) <= 3
    assert collect_sorted_rows(job.open_windows(), "window_no", "event_count") == [
        (1, 2)
    ]


def test_replay_batch_count_scales_with_message_count(spark, sample_dir, tmp_path):
    messages = AD_MESSAGES.read(spark, sample_dir)
    job = new_job(WindowSummaryJob, spark, tmp_path, window_size=50)
    target_batch_size = messages.count() // 4 + 1
    batch_sizes = [
        progress.numInputRows
        for progress in replay_messages(job, messages, target_batch_size)
    ]
    assert len(batch_sizes) == 4 and max(batch_sizes) < 1.25 * target_batch_size
    assert_matches_sql(job.result(), sample_dir, "stream_count_windows")


def test_file_backlog_is_read_in_bounded_batches_by_default(spark, tmp_path):
    job = new_job(WindowSummaryJob, spark, tmp_path, window_size=3)
    for seq in range(3):
        topic_dir = publish(job, [make_message(seq, "1,A,news,v")])
    default_plan = read_file_topic(spark, topic_dir)._jdf.queryExecution().analyzed()
    options = default_plan.dataSource().options()
    assert options.apply("maxBytesPerTrigger") == str(topic.MAX_BATCH_BYTES)
    progress = job.run(read_file_topic(spark, topic_dir, max_batch_bytes=1))
    assert [batch.numInputRows for batch in progress] == [1, 1, 1]
    assert collect_sorted_rows(job.result(), "first_seq", "last_seq") == [(0, 2)]


@pytest.mark.parametrize(
    ("kind", "windows"), [(HourlyLeaderboardJob, 1), (SlidingEngagementJob, 4)]
)
def test_events_are_counted_regardless_of_shard_lag(spark, tmp_path, kind, windows):
    job = new_job(kind, spark, tmp_path)
    timestamps_ms = [hour * HOUR_MS for hour in (95, 100, 101, 95)]
    deliver(
        job,
        *(
            [make_message(seq, f"{ms},A,c,v", arrival_ms=ms)]
            for seq, ms in enumerate(timestamps_ms)
        ),
    )
    assert sorted(row.events for row in job.result().collect()) == sorted(
        [2, 1, 1] * windows
    )
