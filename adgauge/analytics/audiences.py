"""Audience analytics per ad: reach, viewer overlap between ads, and click ring detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    split,
    when,
)

from adgauge.analytics.viewers import VIEWER_AD_KEYS, filter_identified_events
from adgauge.functions.clock import to_utc_date
from adgauge.functions.scoring import is_click
from adgauge.operators.components import connected_components
from adgauge.operators.overlap import similar_sets
from adgauge.operators.skew import HotKeys
from adgauge.storage.workspace import materialize

# A sketch of 2^13 registers takes 8 kB at most and has a standard error of about 1%.
HLL_LG_CONFIG_K = 13


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of `viewers` per ad and arrival date."""
    return (
        filter_identified_events(events)
        .groupBy("ad_id", to_utc_date("arrived_at").alias("arrival_date"))
        .agg(
            count("*").alias("events"),
            hll_sketch_agg("attr", HLL_LG_CONFIG_K).alias("viewers"),
        )
    )


def estimate_rolling_reach(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate daily and trailing `window_days` distinct viewers per ad and date with events."""
    is_current_day = col("age") == 0
    return (
        sketches.withColumn("age", explode(lit(list(range(window_days)))))
        .groupBy("ad_id", date_add("arrival_date", "age").alias("arrival_date"))
        .agg(
            F.max(when(is_current_day, col("events"))).alias("events"),
            F.max(when(is_current_day, hll_sketch_estimate("viewers"))).alias(
                "daily_reach"
            ),
            hll_sketch_estimate(hll_union_agg("viewers")).alias("weekly_reach"),
        )
        .filter("events IS NOT NULL")
    )


def find_overlapping_ads(
    events: DataFrame, min_jaccard: float = 0.1, min_shared: int = 3
) -> DataFrame:
    """Find ad pairs with at least `min_shared` common viewers and `min_jaccard` similarity."""
    return similar_sets(
        filter_identified_events(events), "ad_id", "attr", min_jaccard, min_shared
    ).selectExpr(
        "set_a AS ad_a",
        "set_b AS ad_b",
        "size_a AS viewers_a",
        "size_b AS viewers_b",
        "shared AS shared_viewers",
        "shared / (size_a + size_b - shared) AS jaccard",
    )


def build_click_edges(events: DataFrame, min_clicks: int = 4) -> DataFrame:
    """Return viewer-ad pairs with at least `min_clicks` clicks and more clicks than non-clicks."""
    actions = filter_identified_events(events).select(
        *VIEWER_AD_KEYS, "seq", is_click().alias("is_click")
    )
    return (
        actions.distinct()
        .groupBy(*VIEWER_AD_KEYS)
        .agg(count_if("is_click").alias("clicks"), count("*").alias("events"))
        .filter(f"clicks >= {min_clicks} AND clicks > events - clicks")
    )


def detect_click_rings(click_edges: DataFrame) -> DataFrame:
    """Assign each viewer and ad from `build_click_edges` to its ring (connected component).

    The ring ID is the smallest ad ID in the component.
    """
    # The type prefix prevents collisions between viewer and ad IDs, and sorts ads first.
    edges = materialize(
        click_edges.selectExpr(
            "'ad:' || ad_id AS node", "'viewer:' || attr AS viewer", "clicks"
        )
    )
    components = connected_components(edges, "node", "viewer")
    ad_clicks = edges.groupBy("node").agg(F.sum("clicks").alias("clicks"))
    ring_stats = (
        components.join(ad_clicks, "node", "left")
        .groupBy("root")
        .agg(
            count_if(isnull("clicks")).alias("ring_viewers"),
            count("clicks").alias("ring_ads"),
            F.sum("clicks").alias("ring_clicks"),
        )
    )
    return (
        HotKeys(components, ["root"])
        .join(components, ring_stats)
        .select(
            split("node", ":", 2)[0].alias("member_kind"),
            split("node", ":", 2)[1].alias("member_id"),
            split("root", ":", 2)[1].alias("ring_id"),
            "ring_viewers",
            "ring_ads",
            "ring_clicks",
        )
    )
