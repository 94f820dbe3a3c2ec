"""Ad scores adjusted for audience bias, by separating ad effects from viewer effects."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from adgauge.analytics.viewers import VIEWER_AD_KEYS, filter_identified_events
from adgauge.functions.scoring import is_valid_watched, score
from adgauge.operators.skew import HotKeys
from adgauge.storage.workspace import (
    cached,
    materialize,
    release_intermediates_except,
    releasing_intermediates,
)

_PAIRS_PER_BLOCK = 4_000_000


@releasing_intermediates
def adjusted_scores(
    events: DataFrame, sweeps: int = 10, damping: float = 10
) -> DataFrame:
    """Fit `score = mean + ad effect + viewer effect` and return `mean + ad effect` for each ad.

    Ad and viewer effects are solved alternately for `sweeps` iterations, starting from zero viewer
    effects. `damping` is the number of neutral pseudo-events added to each ad and viewer. Events
    are aggregated to one row per viewer and ad, then partitioned once into blocks by viewer. Each
    iteration shuffles only the per-block sums and the effects that each block needs.
    """
    if sweeps < 1:
        raise ValueError(f"sweeps must be at least 1, not {sweeps}")
    pairs = materialize(
        filter_identified_events(events)
        .filter(is_valid_watched())
        .groupBy(*VIEWER_AD_KEYS)
        .agg(count("*").alias("events"), F.sum(score()).alias("score_sum"))
    )
    sums = (F.sum(name).alias(name) for name in ("events", "score_sum"))
    ad_totals = materialize(pairs.groupBy("ad_id").agg(*sums))
    global_mean = lit(
        ad_totals.select(F.sum("score_sum") / F.sum("events")).first()[0]
    ).cast("double")

    parallelism = events.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(parallelism, math.ceil(pairs.count() / _PAIRS_PER_BLOCK))
    block_id = pmod(
        xxhash64("attr", HotKeys(pairs, ["attr"]).salt()), lit(num_blocks)
    ).cast("int")
    centered_sum = (col("score_sum") - col("events") * global_mean).alias("excess")
    blocked_pairs = pairs.select(
        block_id.alias("block"), *VIEWER_AD_KEYS, "events", centered_sum
    )
    with cached(
        blocked_pairs.repartitionById(num_blocks, "block").sortWithinPartitions("attr")
    ) as cached_pairs:
        # Spark only knows the partitioning of a cached table once it is materialized.
        cached_pairs.count()

        def join_effects(effects: DataFrame, key: str) -> DataFrame:
            copartitioned = effects.repartitionById(num_blocks, "block").hint(
                "shuffle_hash"
            )
            return cached_pairs.join(copartitioned, ["block", key])

        ad_effects = _solve_effects(
            cached_pairs.withColumn("effect", lit(0.0)), "ad_id", damping
        )
        for _ in range(sweeps - 1):
            viewer_effects = materialize(
                _solve_effects(join_effects(ad_effects, "ad_id"), "attr", damping)
            )
            release_intermediates_except(pairs, ad_totals, viewer_effects)
            ad_effects = _solve_effects(
                join_effects(viewer_effects, "attr"), "ad_id", damping
            )
        effects = materialize(
            ad_effects.groupBy("ad_id").agg(F.max("effect").alias("effect"))
        )
    return ad_totals.join(effects, "ad_id").select(
        "ad_id",
        "events",
        (col("score_sum") / col("events")).alias("avg_score"),
        (global_mean + col("effect")).alias("adjusted_score"),
    )


def _solve_effects(pairs: DataFrame, key: str, damping: float) -> DataFrame:
    """Solve each key's `effect` with the effects in `pairs` fixed; one row per block and key."""
    residual = F.sum(col("excess") - col("events") * col("effect")).alias("residual")
    block_sums = pairs.groupBy("block", key).agg(
        residual, F.sum("events").alias("events")
    )
    key_window = Window.partitionBy(key)
    effect = F.sum("residual").over(key_window) / (
        F.sum("events").over(key_window) + damping
    )
    return block_sums.select("block", key, effect.alias("effect"))
