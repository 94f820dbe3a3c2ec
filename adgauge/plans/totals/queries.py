"""Queries that build, merge and roll up window summaries and category profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from adgauge.functions.scoring import mean_score
from adgauge.jobs.daily import DailyTotalsJob, get_backfill_dates
from adgauge.jobs.derived_tables import store_daily_profiles, store_merged_profiles
from adgauge.jobs.profile_store import ProfileStore
from adgauge.operators.profiles import flatten_profiles
from adgauge.operators.report import build_latency_report
from adgauge.operators.rollup import (
    TOTAL_COLUMNS,
    filter_valid_summaries,
    roll_up,
    running_roll_up,
)
from adgauge.sources.catalog import AD_EVENTS, PAST_SUMMARIES, STORED_PROFILES
from adgauge.storage.workspace import materialize, new_scratch_path


def summary_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the latency report from stored summaries, using `closed_at` as the report time."""
    summaries = PAST_SUMMARIES.read(spark, data_dir).drop("ad_id").distinct()
    return build_latency_report(summaries, "closed_at", keep=["summary_id"])


def summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored summaries by category and by ad, weighting means by event count."""
    summaries = _read_valid_summaries(spark, data_dir).withColumn("windows", lit(1))
    unpivoted = summaries.selectExpr(
        "*", "stack(2, 'category', category, 'ad_id', ad_id) AS (rollup_key, key_value)"
    )
    keys = ["rollup_key", "key_value"]
    totals = roll_up(
        unpivoted,
        keys,
        "summary_id",
        ["ad_id", "category"],
        ["windows", *TOTAL_COLUMNS],
    )
    return totals.drop("key_value").withColumn("avg_score", mean_score())


def category_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals per category over the stored summaries."""
    summaries = materialize(_read_valid_summaries(spark, data_dir))
    totals = running_roll_up(summaries, ["category"], "summary_id", ["ad_id"])
    return totals.withColumnRenamed("ad_id", "first_ad_id")


def category_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one profile per ad and day as a compact, mergeable aggregate of the archive."""
    return store_daily_profiles(
        AD_EVENTS.read(spark, data_dir), new_scratch_path(spark, "profiles")
    )


def profile_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the profiles saved by previous runs and write one profile per ad."""
    output_path = new_scratch_path(spark, "profiles")
    return store_merged_profiles(STORED_PROFILES.read(spark, data_dir), output_path)


def profile_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored profiles into one row per entry, for tools without array support."""
    return flatten_profiles(_read_stored_profiles(spark, data_dir)).select(
        "profile_id",
        "pos",
        "ad_id",
        "max_event_ms",
        "category",
        "score_sum",
        "event_count",
    )


def profile_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stored profiles and aggregate them by category across all ads."""
    entries = flatten_profiles(_read_stored_profiles(spark, data_dir))
    totals = roll_up(entries, ["category"], "profile_id", ["ad_id"])
    return totals.withColumnRenamed("ad_id", "first_ad_id").fillna(
        0, list(TOTAL_COLUMNS)
    )


def profile_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a store with the saved profiles, upsert the archive and return entries with their merge action."""
    store = ProfileStore(spark, new_scratch_path(spark, "store"))
    store.add_profiles(
        _read_stored_profiles(spark, data_dir), load=STORED_PROFILES.name
    )
    store.add_events(AD_EVENTS.read(spark, data_dir), load=AD_EVENTS.name)
    return store.entries().select(
        "ad_id",
        "category",
        "pos",
        "score_sum",
        "event_count",
        "max_event_ms",
        "merge_action",
    )


def daily_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive into totals by event date and report how much data arrived late."""
    archive = AD_EVENTS.read(spark, data_dir)
    job = DailyTotalsJob(spark, new_scratch_path(spark, "totals"))
    for date in get_backfill_dates(archive):
        job.load(archive, date)
    return job.result()


def _read_valid_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        filter_valid_summaries(PAST_SUMMARIES.read(spark, data_dir))
        .drop("closed_at")
        .distinct()
    )


def _read_stored_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return STORED_PROFILES.read(spark, data_dir).drop("written_at").distinct()
