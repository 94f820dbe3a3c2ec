"""Test batch job output after reruns, after interruptions, and in strict mode."""

import datetime

import pytest

from adgauge.functions.clock import DAY_MS
from adgauge.jobs.daily import DailyEngagementJob, DailyTotalsJob
from adgauge.jobs.ingest import ingest_messages
from adgauge.jobs.profile_store import ProfileStore
from adgauge.jobs.replay import replay_engagement
from adgauge.operators.messages import MalformedMessageError
from adgauge.sources.catalog import AD_EVENTS
from tests.builders import (
    make_event,
    make_events_df,
    example_events,
    example_messages,
    make_message,
    make_messages_df,
    collect_sorted_rows,
)
from tests.comparison import assert_matches_sql, run_sql
from tests.failures import retry_with_injected_failures, fail_after_writes

# Synthetic message with a deliberately truncated payload.
MALFORMED_MESSAGE = make_message(99, "1000,A")
FIRST_DAY = datetime.date(1970, 1, 1)
SECOND_DAY = datetime.date(1970, 1, 2)


def test_ingest_partitions_by_date_and_is_idempotent(spark, tmp_path):
    rows = [
        make_message(1, "1,A,news,v"),
        make_message(2, "2,A,news,v,0.5", arrival_ms=DAY_MS),
        MALFORMED_MESSAGE,
    ]
    for _ in range(2):
        events_df = ingest_messages(make_messages_df(spark, rows), str(tmp_path))
    assert collect_sorted_rows(events_df, "seq", "arrival_date") == [
        (1, FIRST_DAY),
        (2, SECOND_DAY),
    ]
    assert len(list(tmp_path.glob("messages/kind=events/arrival_date=*"))) == 2
    quarantine_df = spark.read.parquet(f"{tmp_path}/messages/kind=quarantine")
    assert collect_sorted_rows(quarantine_df, "payload", "reject_reason") == [
        ("1000,A", "too_few_fields")
    ]


@pytest.mark.parametrize("job", [ingest_messages, replay_engagement])
def test_strict_mode_failure_preserves_existing_output(spark, tmp_path, job):
    job(make_messages_df(spark, example_messages()), str(tmp_path), strict=True)
    files_before = set(tmp_path.rglob("*"))
    with pytest.raises(MalformedMessageError):
        job(
            make_messages_df(spark, [*example_messages(), MALFORMED_MESSAGE]),
            str(tmp_path),
            strict=True,
        )
    assert set(tmp_path.rglob("*")) == files_before


def test_ingest_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    unrelated_file = tmp_path / "messages" / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep")
    with pytest.raises(FileExistsError):
        ingest_messages(make_messages_df(spark, example_messages()), str(tmp_path))
    assert unrelated_file.read_text() == "keep"


def test_replay_overwrites_single_report_file(spark, tmp_path):
    messages_df = make_messages_df(spark, [*example_messages(), MALFORMED_MESSAGE])

    def replay_and_read_report(threshold):
        replay_engagement(
            messages_df, str(tmp_path), window_size=3, threshold=threshold
        )
        (report_file,) = tmp_path.glob("lines/*.txt")
        return sorted(report_file.read_text().splitlines())

    assert replay_and_read_report(0.05) == [
        "(8200,sports,0.75,00:00:10)",
        "(8700,music,3.5833333,00:00:10)",
    ]
    assert replay_and_read_report(0.75) == ["(8700,music,3.5833333,00:00:10)"]
    assert replay_and_read_report(99) == []


@pytest.mark.parametrize(
    ("kind", "name"),
    [
        (DailyEngagementJob, "engagement_job_daily"),
        (DailyTotalsJob, "daily_totals_upsert"),
    ],
)
def test_interrupted_and_repeated_daily_loads_match_single_run(
    spark, awkward_dir, tmp_path, kind, name
):
    archive_df = AD_EVENTS.read(spark, awkward_dir)
    job_kwargs = {"window_size": 50} if kind is DailyEngagementJob else {}
    dates = run_sql(
        awkward_dir, "SELECT DISTINCT arrived_at::DATE FROM ad_events ORDER BY 1"
    )
    first_date, second_date, third_date, *later_dates = dates.column(0).to_pylist()

    def load_date(date):
        kind(spark, str(tmp_path), **job_kwargs).load(archive_df, date)

    load_date(first_date)
    assert fail_after_writes(2, lambda: load_date(second_date))
    assert retry_with_injected_failures(lambda: load_date(third_date))
    for date in [third_date, first_date, *later_dates]:
        load_date(date)
    assert_matches_sql(
        kind(spark, str(tmp_path), **job_kwargs).result(), awkward_dir, name
    )


def test_daily_load_prunes_already_loaded_partitions(spark, tmp_path):
    rows = [
        make_message(seq, "1,A,news,v", arrival_ms=seq * DAY_MS) for seq in range(2)
    ]
    ingest_messages(make_messages_df(spark, rows), str(tmp_path))
    events_path = tmp_path / "messages" / "kind=events"
    job = DailyEngagementJob(spark, f"{tmp_path}/daily", window_size=2)
    job.load(AD_EVENTS.read_path(spark, str(events_path)), FIRST_DAY)
    for file in events_path.glob(f"arrival_date={FIRST_DAY}/*.parquet"):
        file.write_text("corrupted on purpose")
    job.load(AD_EVENTS.read_path(spark, str(events_path)), SECOND_DAY)
    assert collect_sorted_rows(job.result(), "opened_on", "closed_on") == [
        (FIRST_DAY, SECOND_DAY)
    ]


def test_resuming_with_different_window_size_raises(spark, tmp_path):
    archive_df = make_events_df(spark, example_events())
    DailyEngagementJob(spark, str(tmp_path), window_size=3).load(archive_df, FIRST_DAY)
    with pytest.raises(ValueError, match="of size 3"):
        DailyEngagementJob(spark, str(tmp_path), window_size=4).load(
            archive_df, SECOND_DAY
        )


def test_resuming_with_different_threshold_raises(spark, tmp_path):
    archive_df = make_events_df(spark, example_events())
    DailyEngagementJob(spark, str(tmp_path), window_size=3).load(archive_df, FIRST_DAY)
    with pytest.raises(ValueError, match="threshold 0.05"):
        DailyEngagementJob(spark, str(tmp_path), window_size=3, threshold=1).load(
            archive_df, SECOND_DAY
        )


@pytest.mark.parametrize("kind", [DailyEngagementJob, DailyTotalsJob])
def test_loading_incomplete_day_raises(spark, tmp_path, kind):
    future_time = datetime.datetime.now(datetime.UTC) + datetime.timedelta(minutes=1)
    job = kind(spark, str(tmp_path))
    with pytest.raises(ValueError, match="has not ended"):
        job.load(make_events_df(spark, example_events()), future_time.date())
    assert job.result().isEmpty()


def test_profile_store_load_is_atomic_and_idempotent(spark, tmp_path):
    store = ProfileStore(spark, str(tmp_path))
    store.add_events(
        make_events_df(spark, [make_event(8), make_event(9, category="music")]),
        "monday",
    )
    monday_snapshot = collect_sorted_rows(store.read())
    tuesday_df = make_events_df(
        spark, [make_event(1, category="sports"), make_event(2, watched=-1)]
    )

    assert fail_after_writes(1, lambda: store.add_events(tuesday_df, "tuesday"))
    assert collect_sorted_rows(store.read()) == monday_snapshot
    for _ in range(2):
        store.add_events(tuesday_df, "tuesday")
    assert collect_sorted_rows(
        store.entries(), "pos", "category", "score_sum", "merge_action"
    ) == [
        (0, "news", 13, "updated"),
        (1, "music", 3, "kept"),
        (2, "sports", 3, "inserted"),
    ]
