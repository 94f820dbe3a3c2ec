"""Queries that replay the stored topic through a streaming job, restarting it halfway."""

from pyspark.sql import DataFrame, SparkSession

from adgauge.plans.settings import SHORT_WINDOW_SIZE
from adgauge.sources.catalog import AD_EVENTS, AD_MESSAGES
from adgauge.storage.workspace import new_scratch_path
from adgauge.streaming.category_totals import CategoryTotalsJob, SummaryRollupJob
from adgauge.streaming.dashboards import (
    HeavyAdsJob,
    HourlyLeaderboardJob,
    SlidingEngagementJob,
)
from adgauge.streaming.engagement import EngagementJob, HandoverJob, WindowSummaryJob
from adgauge.streaming.job import NeedsArchive, StreamJob
from adgauge.streaming.landing import LandingJob
from adgauge.streaming.monitors import AdStatusJob, BaselineAlertJob
from adgauge.streaming.playback import replay_messages
from adgauge.streaming.viewers import ConversionJob, SessionJob
from adgauge.streaming.window_variants import DeduplicatedEngagementJob, IdleFlushJob


def engagement_job_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each engaged count window as it closes, with its wall-clock latency."""
    return _run_stream_job(
        EngagementJob, spark, data_dir, window_size=SHORT_WINDOW_SIZE
    )


def engagement_backfill_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill windows from the archive, then switch to the topic, as on initial deployment."""
    return _run_stream_job(HandoverJob, spark, data_dir, window_size=SHORT_WINDOW_SIZE)


def category_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-minute profiles from the topic and sum the points per category."""
    return _run_stream_job(CategoryTotalsJob, spark, data_dir)


def stream_land_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic, deduplicating redelivered messages, and summarize the stored data."""
    return _run_stream_job(LandingJob, spark, data_dir)


def stream_count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a summary of every count window as it closes, including low-engagement windows."""
    return _run_stream_job(
        WindowSummaryJob, spark, data_dir, window_size=SHORT_WINDOW_SIZE
    )


def stream_summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate engaged windows by category as they close."""
    return _run_stream_job(
        SummaryRollupJob, spark, data_dir, window_size=SHORT_WINDOW_SIZE
    )


def stream_ad_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one row per ad with its current status."""
    return _run_stream_job(AdStatusJob, spark, data_dir, window_size=SHORT_WINDOW_SIZE)


def stream_idle_flush_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flush partial windows after six idle hours so that low-traffic ads are still reported."""
    return _run_stream_job(IdleFlushJob, spark, data_dir, window_size=SHORT_WINDOW_SIZE)


def stream_dedup_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report engaged windows after deduplicating resent messages."""
    return _run_stream_job(
        DeduplicatedEngagementJob, spark, data_dir, window_size=SHORT_WINDOW_SIZE
    )


def stream_sliding_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute engagement per category in one-hour event-time windows sliding every 15 minutes."""
    return _run_stream_job(SlidingEngagementJob, spark, data_dir)


def stream_top_ads_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top five ads by total score for each hour."""
    return _run_stream_job(HourlyLeaderboardJob, spark, data_dir)


def stream_baseline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a window scores below half of its ad's historical baseline."""
    return _run_stream_job(
        BaselineAlertJob, spark, data_dir, window_size=SHORT_WINDOW_SIZE
    )


def stream_watch_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each ad's watch-to-click conversion rate, with a ten-minute attribution window."""
    return _run_stream_job(ConversionJob, spark, data_dir)


def stream_viewer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each viewer's sessions, which end after more than 30 minutes of inactivity."""
    return _run_stream_job(SessionJob, spark, data_dir)


def approx_heavy_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (ads with at least 1% of traffic) using a fixed-size sketch."""
    return _run_stream_job(HeavyAdsJob, spark, data_dir)


def _run_stream_job(
    job_cls: type[StreamJob], spark: SparkSession, data_dir: str, **job_kwargs: int
) -> DataFrame:
    scratch_dir = new_scratch_path(spark, job_cls.__name__)
    job = job_cls(
        spark, f"{scratch_dir}/output", f"{scratch_dir}/checkpoint", **job_kwargs
    )
    if isinstance(job, NeedsArchive):
        job.use_archive(AD_EVENTS.read(spark, data_dir))
    replay_messages(job, AD_MESSAGES.read(spark, data_dir))
    return job.result()
