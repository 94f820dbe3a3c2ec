"""Tests for scan counts, shuffle volume, and the distribution of hot keys across tasks."""

import pytest

from adgauge.analytics.ads import rank_ads_by_score_and_points
from adgauge.jobs.ingest import ingest_messages, ingest_report_lines
from adgauge.models.audience_effects import adjusted_scores
from adgauge.models.clicks import ClickModel, label_watches
from adgauge.models.recommendations import recommend_ads
from adgauge.operators import ordered
from adgauge.operators.skew import MIN_SLICE_ROWS_KEY
from adgauge.sources.catalog import AD_MESSAGES, JOB_RUNS, REPORT_LINES
from adgauge.storage.workspace import materialize
from adgauge.streaming.monitors import BaselineAlertJob
from tests.builders import generate_click_messages
from tests.streams import deliver, new_job
from tests.task_log import logged_tasks

# Large enough for skew detection to find the hot key in its sample of about 4,096 rows.
ROW_COUNT = 12_000
HOT_KEY_ROW_COUNT = ROW_COUNT // 3


@pytest.fixture
def unaided(set_conf) -> None:
    """Disable broadcast joins, AQE skew joins and partition coalescing to simulate large tables."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.skewJoin.enabled", False)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    set_conf("spark.sql.shuffle.partitions", 32)
    set_conf(MIN_SLICE_ROWS_KEY, 50)


def generate_events(spark, ad_expr: str, viewer_expr: str, watched_expr: str = "0.5"):
    base_columns = (
        "id AS seq",
        "id AS event_ms",
        f"string({ad_expr}) AS ad_id",
        "string(id) AS category",
    )
    viewer_columns = (
        f"string({viewer_expr}) AS attr",
        f"float({watched_expr}) AS watched",
    )
    return materialize(
        spark.range(ROW_COUNT).selectExpr(
            *base_columns, *viewer_columns, "timestamp(id) AS arrived_at"
        )
    )


def score_clicks(spark, folder):
    events = generate_events(spark, "if(id % 3 = 0, -1, id)", "if(id % 3 = 1, -2, id)")
    ClickModel.train(events, f"{folder}/model").score(label_watches(events)).collect()


def recommend(spark, folder):
    # Every viewer has seen the same ad, so they all look up the same candidate ads.
    events = generate_events(spark, "if(id % 3 = 0, -1, id)", "id div 3")
    recommend_ads(events, places=1).collect()


def rank_tied_means(spark, folder):
    events = generate_events(spark, "id", "id", "if(id % 3 = 0, 1, id % 900 / 900)")
    rank_ads_by_score_and_points(events).collect()


def alert(spark, folder):
    job = new_job(BaselineAlertJob, spark, folder, window_size=1)
    job.use_archive(generate_events(spark, "if(id % 3 = 0, -1, id)", "id"))
    deliver(job, generate_click_messages(spark, ROW_COUNT, ad="if(id % 3 = 0, -1, id)"))


@pytest.mark.usefixtures("unaided")
@pytest.mark.parametrize("work", [score_clicks, recommend, rank_tied_means, alert])
def test_hot_key_is_not_shuffled_to_a_single_task(spark, tmp_path, work):
    with logged_tasks(spark, tmp_path) as tasks:
        work(spark, tmp_path)
    assert 0 < max(task.shuffled_in for task in tasks) < 0.7 * HOT_KEY_ROW_COUNT


def test_ingest_reads_each_message_once(spark, sample_dir, tmp_path):
    messages = AD_MESSAGES.read(spark, sample_dir)
    with logged_tasks(spark, tmp_path) as tasks:
        ingest_messages(messages, f"{tmp_path}/output")
    assert sum(task.scanned for task in tasks) == messages.count()


def test_report_lines_and_rejects_are_written_to_one_partitioned_table(
    spark, sample_dir, tmp_path
):
    lines = REPORT_LINES.read(spark, sample_dir)
    ingest_report_lines(lines, JOB_RUNS.read(spark, sample_dir), str(tmp_path))
    parsed = spark.read.parquet(f"{tmp_path}/lines/kind=typed")
    rejects = spark.read.parquet(f"{tmp_path}/lines/kind=quarantine")
    assert (
        parsed.filter("emitted_ts IS NOT NULL").count() + rejects.count()
        == lines.count()
    )


def test_two_pass_window_measures_shuffle_hot_key_once(spark, tmp_path, set_conf):
    set_conf(MIN_SLICE_ROWS_KEY, 1000)
    df = materialize(
        spark.range(ROW_COUNT).selectExpr("id", "id % 2 AS key", "-id AS unused")
    )
    passes = (
        {"number": ordered.row_number()},
        {"total": ordered.running_sum("number")},
    )
    windowed_df = ordered.with_window_measures(df, ["key"], ["id"], *passes)
    with logged_tasks(spark, tmp_path) as tasks:
        totals = dict(windowed_df.select("id", "total").collect())
    assert totals == {n: sum(range(n // 2 + 2)) for n in range(ROW_COUNT)}
    assert ROW_COUNT <= sum(task.shuffled_out for task in tasks) < 1.1 * ROW_COUNT


def test_adjusted_scores_do_not_reshuffle_pairs_on_every_iteration(
    spark, tmp_path, unaided
):
    events = generate_events(spark, "id % 100", "id div 100")
    with logged_tasks(spark, tmp_path) as tasks:
        scores = adjusted_scores(events, sweeps=4).collect()
    assert [row.adjusted_score for row in scores] == [0.5] * 100
    assert sum(task.shuffled_out for task in tasks) < 3 * ROW_COUNT
