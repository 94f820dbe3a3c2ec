"""Queries that train models on the event archive and generate predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adgauge.models.audience_effects import adjusted_scores
from adgauge.models.click_rates import compute_smoothed_click_rates
from adgauge.models.clicks import ClickModel, label_watches
from adgauge.models.low_windows import forecast_low_windows
from adgauge.models.recommendations import recommend_ads
from adgauge.models.segments import segment_viewers
from adgauge.operators.count_windows import summarize_complete_windows
from adgauge.plans.settings import SHORT_WINDOW_SIZE, TRAINING_END
from adgauge.sources.catalog import AD_EVENTS
from adgauge.storage.workspace import new_scratch_path


def audience_adjusted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each ad as if it had been shown to average viewers."""
    return adjusted_scores(AD_EVENTS.read(spark, data_dir))


def click_rate_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate smoothed click rates that remain stable for ads with few events."""
    return compute_smoothed_click_rates(AD_EVENTS.read(spark, data_dir))


def click_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a click model, then load it and score the held-out watch events."""
    events = AD_EVENTS.read(spark, data_dir)
    model_path = new_scratch_path(spark, "click-model")
    is_training = col("arrived_at") < TRAINING_END
    ClickModel.train(events.filter(is_training), model_path)
    predictions = ClickModel.load(spark, model_path).score(
        label_watches(events).filter(~is_training)
    )
    return predictions.select("seq", "clicked", "click_probability")


def low_window_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast low-engagement windows so that an ad can be paused before it is served."""
    windows = summarize_complete_windows(
        AD_EVENTS.read(spark, data_dir), SHORT_WINDOW_SIZE
    )
    return forecast_low_windows(windows, col("last_arrived_at") < TRAINING_END)


def viewer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster viewers into six segments by their category distribution."""
    return segment_viewers(AD_EVENTS.read(spark, data_dir))


def ad_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five ads per viewer, excluding ads they have already engaged with."""
    return recommend_ads(
        AD_EVENTS.read(spark, data_dir).filter(col("arrived_at") < TRAINING_END)
    )
