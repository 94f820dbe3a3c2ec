"""Queries on viewer behavior in the event archive."""

from pyspark.sql import DataFrame, SparkSession

from adgauge.analytics import audiences, viewers
from adgauge.jobs.derived_tables import store_viewer_sketches
from adgauge.sources.catalog import AD_EVENTS
from adgauge.storage.workspace import new_scratch_path


def click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each click to a watch event; unattributed clicks should be reviewed."""
    return viewers.attribute_clicks(AD_EVENTS.read(spark, data_dir))


def ad_fatigue_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how engagement declines with repeated exposure to the same ad, per category."""
    return viewers.compute_fatigue_curve(AD_EVENTS.read(spark, data_dir))


def click_burst_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute ad scores, excluding clicks that occur within seconds of a previous click."""
    return viewers.measure_click_burst_impact(AD_EVENTS.read(spark, data_dir))


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of ads with overlapping audiences."""
    return audiences.find_overlapping_ads(AD_EVENTS.read(spark, data_dir))


def click_ring_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group viewers and the ads they click suspiciously often into connected components for review."""
    return audiences.detect_click_rings(
        audiences.build_click_edges(AD_EVENTS.read(spark, data_dir))
    )


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a viewer sketch per ad and day, and use the sketches to estimate daily and weekly reach."""
    output_path = new_scratch_path(spark, "sketches")
    return audiences.estimate_rolling_reach(
        store_viewer_sketches(AD_EVENTS.read(spark, data_dir), output_path)
    )
