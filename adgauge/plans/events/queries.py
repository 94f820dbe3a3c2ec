"""Queries that validate, score and audit messages and events."""

from pyspark.sql import DataFrame, SparkSession

from adgauge.analytics import quality
from adgauge.functions.scoring import is_click, points, score
from adgauge.jobs.derived_tables import store_distinct_events
from adgauge.jobs.ingest import ingest_messages, quarantine_malformed
from adgauge.jobs.publish import publish_events
from adgauge.operators.messages import parse_messages
from adgauge.sources.catalog import AD_EVENTS, AD_MESSAGES
from adgauge.storage.workspace import new_scratch_path


def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store well-formed messages as typed events, so downstream jobs can skip parsing."""
    events = ingest_messages(
        AD_MESSAGES.read(spark, data_dir), new_scratch_path(spark, "ingest")
    )
    return events.select(
        "seq",
        "event_ms",
        "ad_id",
        "category",
        "attr",
        "watched",
        "is_click",
        "arrival_date",
    )


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed messages with their shard, offset and reject reason."""
    parsed_df = parse_messages(AD_MESSAGES.read(spark, data_dir))
    return quarantine_malformed(parsed_df, new_scratch_path(spark, "rejects")).drop(
        "arrived_at"
    )


def score_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each archived event as a click or a watch, and compute its score and points."""
    return AD_EVENTS.read(spark, data_dir).select(
        "seq",
        "ad_id",
        is_click().alias("is_click"),
        score().alias("score"),
        points().alias("points"),
    )


def dedup_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the archive with reloaded and resent events deduplicated."""
    return store_distinct_events(
        AD_EVENTS.read(spark, data_dir), new_scratch_path(spark, "dedup")
    )


def publish_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the archive to a 16-shard topic and return each event's publish outcome."""
    archive = AD_EVENTS.read(spark, data_dir)
    return publish_events(archive, new_scratch_path(spark, "publish")).receipts()


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and duplicate offsets per shard to check that the topic was fully consumed."""
    return quality.audit_offsets(AD_MESSAGES.read(spark, data_dir))


def routing_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ad's distribution across shards; offsets only order events within a shard."""
    return quality.audit_routing(AD_MESSAGES.read(spark, data_dir))


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per day, the values that pass validation but skew scores and latencies."""
    return quality.count_daily_quality_issues(AD_EVENTS.read(spark, data_dir))


def event_disorder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late events each candidate watermark delay would drop, to help choose one."""
    return quality.profile_late_events(AD_EVENTS.read(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly quantiles of the delay between event time and arrival at the job."""
    return quality.estimate_delay_quantiles(AD_EVENTS.read(spark, data_dir))
