"""Count window queries on the event archive and the stored topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adgauge.analytics import trends, windows
from adgauge.functions.scoring import is_engaged, mean_score, reported_score
from adgauge.jobs.daily import DailyEngagementJob, get_backfill_dates
from adgauge.jobs.derived_tables import write_window_summaries
from adgauge.jobs.replay import replay_engagement
from adgauge.operators.count_windows import (
    WINDOW_SIZE,
    summarize_all_windows,
    summarize_complete_windows,
    summarize_sliding_windows,
)
from adgauge.operators.report import filter_engaged_windows, report_line
from adgauge.plans.settings import SHORT_WINDOW_SIZE
from adgauge.sources.catalog import AD_EVENTS, AD_MESSAGES
from adgauge.storage.workspace import new_scratch_path


def engaged_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's count windows that pass the engagement threshold."""
    return filter_engaged_windows(_read_archive_windows(spark, data_dir)).select(
        "ad_id", "window_no", "category", "avg_score", "max_event_ms"
    )


def engagement_job_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce the latency report and its text file from the stored topic in a single batch."""
    output_path = new_scratch_path(spark, "replay")
    report = replay_engagement(
        AD_MESSAGES.read(spark, data_dir), output_path, SHORT_WINDOW_SIZE
    )
    return report.select("*", report_line())


def engagement_job_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the archive's engaged windows incrementally: a backfill, then the latest day."""
    archive = AD_EVENTS.read(spark, data_dir)
    job = DailyEngagementJob(spark, new_scratch_path(spark, "daily"), SHORT_WINDOW_SIZE)
    for date in get_backfill_dates(archive):
        job.load(archive, date)
    return job.result()


def window_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write aggregates for all complete windows so that reports can be built without the raw events."""
    output_path = new_scratch_path(spark, "summaries")
    return write_window_summaries(
        AD_EVENTS.read(spark, data_dir), output_path, SHORT_WINDOW_SIZE
    )


def full_size_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize complete and partial windows at the default size, flagging those that would be reported."""
    is_complete = col("event_count") == WINDOW_SIZE
    return summarize_all_windows(AD_EVENTS.read(spark, data_dir)).select(
        "ad_id",
        "window_no",
        "event_count",
        is_complete.alias("complete"),
        "first_seq",
        "last_seq",
        "category",
        "max_event_ms",
        reported_score().alias("avg_score"),
        (is_complete & is_engaged(mean_score())).alias("reported"),
    )


def window_sums_float32(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare float32 and float64 window sums, for users migrating from a float32 system."""
    return windows.compare_sum_precision(AD_EVENTS.read(spark, data_dir))


def window_setting_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep four window sizes and four thresholds to compare the report volume of each combination."""
    sizes = (10, 50, 1000, WINDOW_SIZE)
    thresholds = (0.05, 0.25, 0.5, 1.0)
    return windows.sweep_settings(AD_EVENTS.read(spark, data_dir), sizes, thresholds)


def sliding_count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each ad over count windows that slide every ten events, to detect changes sooner."""
    return summarize_sliding_windows(
        AD_EVENTS.read(spark, data_dir), SHORT_WINDOW_SIZE, step=10
    ).select(
        "ad_id",
        "event_no",
        "event_count",
        "last_seq",
        "category",
        reported_score().alias("avg_score"),
        is_engaged(mean_score()).alias("engaged"),
    )


def event_order_window_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare arrival-order and event-time windows to show how late events affect engagement results."""
    return windows.compare_event_orders(
        AD_EVENTS.read(spark, data_dir), SHORT_WINDOW_SIZE
    )


def window_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long events wait in incomplete windows, which the reported latency excludes."""
    return windows.compute_wait_times(
        AD_EVENTS.read(spark, data_dir), SHORT_WINDOW_SIZE
    )


def window_category_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that are reported under their window's category instead of their own."""
    return windows.measure_category_leakage(
        AD_EVENTS.read(spark, data_dir), SHORT_WINDOW_SIZE
    )


def low_engagement_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ad's streaks of low-engagement windows and whether engagement recovered."""
    return trends.find_low_engagement_streaks(_read_archive_windows(spark, data_dir))


def smoothed_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to each ad's window scores to dampen spikes from single clicks."""
    return trends.compute_ewma_scores(_read_archive_windows(spark, data_dir))


def engagement_change_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best single change point in each ad's window scores."""
    return trends.detect_change_points(_read_archive_windows(spark, data_dir))


def _read_archive_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize_complete_windows(
        AD_EVENTS.read(spark, data_dir), SHORT_WINDOW_SIZE
    )
