"""Recommend ads based on recent popularity and the viewer's category affinity.

An ad's score for a viewer is its popularity times a lift for the ad's main category. The lift is at
least 1 and grows with the viewer's engagements in that category, so all viewers rank the ads within
a category identically. The only candidates are therefore the top unseen ads of the global list and
of each category that the viewer engaged with. The result is exact without scoring any other pair.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    lit,
    max_by,
    struct,
    unix_millis,
    when,
)

from adgauge.analytics.viewers import VIEWER_AD_KEYS, filter_identified_events
from adgauge.functions.clock import DAY_MS
from adgauge.functions.scoring import is_valid_watched, score
from adgauge.operators import ordered
from adgauge.operators.ranking import top_n_per_group
from adgauge.operators.skew import salted_join
from adgauge.storage.workspace import materialize, releasing_intermediates

# Key of the global list. Category lists are keyed by the category prefixed with a colon.
_GLOBAL_LIST_KEY = "all"


@releasing_intermediates
def recommend_ads(
    events: DataFrame,
    places: int = 5,
    half_life_ms: int = 2 * DAY_MS,
    taste_prior: float = 5,
) -> DataFrame:
    """Return the top `places` ads for each engaged viewer, excluding ads they already engaged with.

    An engagement is a click or a watch that got past the start. Its weight in an ad's popularity
    halves every `half_life_ms`. A viewer's own affinity has the same weight as global popularity
    once they have engaged with `taste_prior` ads.
    """
    engagements = filter_identified_events(events).filter(
        is_valid_watched() & (score() > 0)
    )
    pairs = materialize(
        engagements.groupBy(*VIEWER_AD_KEYS).agg(
            F.max(unix_millis("arrived_at")).alias("last_ms")
        )
    )
    ranked_lists = materialize(
        _build_ranked_lists(_build_ad_features(engagements, pairs, half_life_ms))
    )
    seen_ranks = materialize(
        salted_join(pairs, ranked_lists, ["ad_id"]).select("attr", "list", "rank")
    )

    affinity = when(
        col("list") != _GLOBAL_LIST_KEY, col("seen") / col("list_share")
    ).otherwise(0)
    scored = (
        salted_join(
            materialize(_find_top_unseen_ranks(seen_ranks, places)),
            ranked_lists,
            ["list", "rank"],
        )
        .groupBy(*VIEWER_AD_KEYS)
        .agg(F.max(col("popularity") * (1 + affinity / taste_prior)).alias("appeal"))
    )
    top_ads = top_n_per_group(scored, ["attr"], [desc("appeal"), "ad_id"], places)
    return top_ads.select("attr", "place", "ad_id")


def _build_ad_features(
    engagements: DataFrame, pairs: DataFrame, half_life_ms: int
) -> DataFrame:
    """Return each ad's most frequent `category` and `popularity` (recency-weighted viewer count)."""
    now_ms = pairs.select(F.max("last_ms")).scalar()
    # The epsilon keeps the ranking meaningful for ads whose weights have decayed to almost zero.
    weight = F.pow(lit(0.5), (now_ms - col("last_ms")) / half_life_ms) + 1e-6
    popularity = pairs.groupBy("ad_id").agg(F.sum(weight).alias("popularity"))
    categories = (
        engagements.groupBy("ad_id", "category")
        .count()
        .groupBy("ad_id")
        .agg(max_by("category", struct("count", "category")).alias("category"))
    )
    return popularity.join(categories, "ad_id")


def _build_ranked_lists(ads: DataFrame) -> DataFrame:
    """Rank each ad in its category list and the global list, with each list's popularity share."""
    list_keys = array(lit(_GLOBAL_LIST_KEY), concat_ws("", lit(":"), "category"))
    entries = materialize(
        ads.select("ad_id", "popularity", explode(list_keys).alias("list"))
    )
    total_popularity = (
        entries.filter(col("list") == _GLOBAL_LIST_KEY)
        .select(F.sum("popularity"))
        .scalar()
    )
    ranked = ordered.with_window_measures(
        entries.withColumn("falling", -col("popularity")),
        ["list"],
        ["falling", "ad_id"],
        {
            "rank": ordered.row_number(),
            "list_popularity": ordered.group_sum("popularity"),
        },
    )
    list_share = (col("list_popularity") / total_popularity).alias("list_share")
    return ranked.select("list", "rank", "ad_id", "popularity", list_share)


def _find_top_unseen_ranks(seen_ranks: DataFrame, places: int) -> DataFrame:
    """Return the first `places` unseen ranks per viewer and list, with the count of `seen` ranks.

    The k-th seen rank has `rank - k` unseen ranks before it. The n-th unseen rank is therefore n
    plus the number of seen ranks with fewer than n unseen ranks before them.
    """
    numbered = ordered.with_window_measures(
        seen_ranks, ["attr", "list"], ["rank"], {"k": ordered.row_number()}
    )
    unseen_ranks = array(
        *(expr(f"{n} + count_if(rank - k < {n})") for n in range(1, places + 1))
    )
    return (
        numbered.groupBy("attr", "list")
        .agg(count("*").alias("seen"), unseen_ranks.alias("unseen"))
        .select("attr", "list", "seen", explode("unseen").alias("rank"))
    )
