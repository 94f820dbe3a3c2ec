"""Queries that compare ads and categories."""

from pyspark.sql import DataFrame, SparkSession

from adgauge.analytics import ads
from adgauge.operators.messages import to_events
from adgauge.sources.catalog import AD_EVENTS, AD_MESSAGES


def engagement_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard metrics by day and category, with all subtotals."""
    return ads.build_engagement_cube(AD_EVENTS.read(spark, data_dir))


def top_ads_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten ads in each category by mean score."""
    return ads.get_top_ads(AD_EVENTS.read(spark, data_dir))


def score_scale_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ads by score and by points to show which ads each scale favors."""
    return ads.rank_ads_by_score_and_points(AD_EVENTS.read(spark, data_dir))


def watch_completion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ad's video completion funnel to show where viewers drop off."""
    return ads.compute_completion_funnel(AD_EVENTS.read(spark, data_dir))


def ad_category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each ad's history of category changes."""
    return ads.build_category_history(AD_EVENTS.read(spark, data_dir))


def ad_period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ad's score in the topic with its score in the archive."""
    current_events = to_events(AD_MESSAGES.read(spark, data_dir))
    return ads.compare_periods(AD_EVENTS.read(spark, data_dir), current_events)
