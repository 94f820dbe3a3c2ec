"""Predict the probability that a watch is followed by a click.

The model is multiplicative: a base rate times one lift each for the share watched, the category,
the ad and the viewer. Lifts are fitted in that order, each as the ratio of observed to expected
clicks with a prior that shrinks it toward 1. They are stored as tables of any size and joined to
the rows being scored.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    tanh,
    when,
)

from adgauge.analytics.viewers import (
    ATTRIBUTION_WINDOW_MS,
    VIEWER_AD_KEYS,
    is_first_occurrence,
    filter_timestamped_actions,
)
from adgauge.functions.clock import within
from adgauge.operators import ordered
from adgauge.operators.skew import HotKeys
from adgauge.storage.files import Folder
from adgauge.storage.workspace import materialize, releasing_intermediates

# Factor name -> (SQL expression for a watch's level, prior strength in expected clicks).
FACTORS = {
    "share": ("string(ceil(watched * 10))", 2),
    "category": ("coalesce(category, '')", 20),
    "ad": ("ad_id", 5),
    "viewer": ("attr", 3),
}
_LIFT_SCHEMA = "level string, lift double"
_MODEL_METADATA_FILE = "model.json"
_PROBABILITY_EPSILON = 1e-6


def label_watches(
    events: DataFrame, window_ms: int = ATTRIBUTION_WINDOW_MS
) -> DataFrame:
    """Deduplicate watches and set `clicked` if the viewer clicked the ad in the next `window_ms`."""
    actions = filter_timestamped_actions(events).withColumns(
        {"newest_first": bitwise_not("event_ms"), "is_watch": ~col("is_click")}
    )
    lookahead_measures = {
        "previous_seq": ordered.previous("seq"),
        "next_click_ms": ordered.running_min(when(col("is_click"), col("event_ms"))),
    }
    return (
        ordered.with_window_measures(
            actions,
            VIEWER_AD_KEYS,
            ["newest_first", "is_watch", "seq"],
            lookahead_measures,
        )
        .filter(col("is_watch") & is_first_occurrence())
        .select(
            *events.columns,
            within("event_ms", "next_click_ms", window_ms).alias("clicked"),
        )
    )


@dataclass(frozen=True)
class ClickModel:
    """A fitted model: the base rate and one lift table per factor."""

    base_rate: float
    lifts: Mapping[str, DataFrame]

    @classmethod
    @releasing_intermediates
    def train(cls, events: DataFrame, path: str) -> Self:
        """Fit a model to `events` and save it to the new directory `path`."""
        spark = events.sparkSession
        watches = materialize(
            label_watches(events).select(
                "watched", "category", *VIEWER_AD_KEYS, "clicked"
            )
        )
        clicks = count_if("clicked")
        base_rate = watches.select((clicks + 1) / (count("*") + 2)).first()[0]
        hot_levels = _find_hot_levels(watches)
        lifts: dict[str, DataFrame] = {}
        for name, (level_expr, prior_strength) in FACTORS.items():
            lift = (clicks + prior_strength) / (F.sum("rate") + prior_strength)
            scored = cls(base_rate, lifts)._with_rate(watches, hot_levels)
            lift_table = scored.groupBy(expr(level_expr).alias("level")).agg(
                lift.alias("lift")
            )
            lift_table.write.parquet(f"{path}/{name}")
            lifts[name] = _read_lifts(spark, path, name)
        Folder(spark, path).write_note(_MODEL_METADATA_FILE, {"base_rate": base_rate})
        return cls(base_rate, lifts)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the model that `train` saved to `path`."""
        base_rate = Folder(spark, path).read_note(_MODEL_METADATA_FILE)["base_rate"]
        return cls(
            base_rate, {name: _read_lifts(spark, path, name) for name in FACTORS}
        )

    def score(self, watches: DataFrame) -> DataFrame:
        """Add `click_probability`, strictly between 0 and 1. Unseen levels get a lift of 1."""
        # tanh leaves small rates almost unchanged and keeps large ones below 1.
        probability = _PROBABILITY_EPSILON + tanh("rate") * (
            1 - 2 * _PROBABILITY_EPSILON
        )
        materialized = materialize(watches)
        scored = self._with_rate(materialized, _find_hot_levels(materialized))
        return scored.withColumn("click_probability", probability).drop("rate")

    def _with_rate(self, watches: DataFrame, hot_levels: HotKeys) -> DataFrame:
        scored = watches.withColumn("rate", lit(self.base_rate))
        for name, lift_table in self.lifts.items():
            level_expr, _ = FACTORS[name]
            scored = (
                hot_levels.join(
                    scored.withColumn("level", expr(level_expr)), lift_table, "left"
                )
                .withColumn("rate", expr("rate * coalesce(lift, 1)"))
                .drop("level", "lift")
            )
        return scored


def _find_hot_levels(watches: DataFrame) -> HotKeys:
    """Find the skewed levels, across all factors, that have too many watches for one task."""
    levels = array(*(expr(level_expr) for level_expr, _ in FACTORS.values()))
    return HotKeys(watches.select(explode(levels).alias("level")), ["level"])


def _read_lifts(spark: SparkSession, path: str, factor: str) -> DataFrame:
    return spark.read.schema(_LIFT_SCHEMA).parquet(f"{path}/{factor}")
