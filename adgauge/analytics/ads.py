"""Engagement metrics per ad and category, excluding events with an invalid `watched` value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    get,
    grouping,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from adgauge.functions.clock import to_utc_date
from adgauge.functions.scoring import (
    is_click,
    is_valid_watched,
    is_watch,
    points,
    score,
)
from adgauge.operators import ordered
from adgauge.operators.quantiles import percentiles, value_counts
from adgauge.operators.ranking import top_n_per_group, with_ranks
from adgauge.storage.workspace import materialize

# Names of the cube's grouping sets, indexed by the `grouping_id` of date and category.
GRAINS = ("date_category", "date", "category", "total")
FUNNEL_STAGES = {
    "reached_25": 0.25,
    "reached_50": 0.5,
    "reached_75": 0.75,
    "completed": 1.0,
}


def aggregate_ad_scores(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate `events`, `avg_score` and `avg_points` by ad and any `extra_keys`."""
    return (
        _filter_valid_events(events)
        .groupBy("ad_id", *extra_keys)
        .agg(
            count("*").alias("events"),
            avg(score()).alias("avg_score"),
            avg(points()).alias("avg_points"),
        )
    )


def build_engagement_cube(events: DataFrame) -> DataFrame:
    """Aggregate engagement with exact distinct ad and viewer counts at each of the four `GRAINS`.

    Two distinct counts in one cube would expand every event into twelve rows. Instead, the totals
    are pre-aggregated per ad, day and category, and only the viewer is expanded for each event.
    """
    valid_events = events.filter(is_valid_watched()).withColumn(
        "arrival_date", to_utc_date("arrived_at")
    )
    dims = ["arrival_date", "category"]
    ad_totals = valid_events.groupBy(*dims, "ad_id").agg(
        count("*").alias("events"),
        count_if(is_click()).alias("clicks"),
        F.sum(score()).alias("score_sum"),
        F.sum(when(is_watch(), score())).alias("watched_sum"),
    )
    viewers = valid_events.filter("attr != ''").select(*dims, "attr")
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("events", "clicks", "score_sum", "watched_sum")
    ]
    id_cols = ["ad_id", "attr"]
    grain = get(lit(list(GRAINS)), grouping("arrival_date") * 2 + grouping("category"))
    totals_by_id = (
        ad_totals.unionByName(viewers, allowMissingColumns=True)
        .groupingSets(
            [[*id_cols, *keys] for keys in (dims, dims[:1], dims[1:], [])],
            *id_cols,
            *dims,
        )
        .agg(grain.alias("grain"), *sum_exprs)
    )
    return (
        totals_by_id.groupBy("grain", *dims)
        .agg(*sum_exprs, count("ad_id").alias("ads"), count("attr").alias("viewers"))
        .withColumn("avg_score", expr("score_sum / events"))
        .withColumn("avg_watched", expr("try_divide(watched_sum, events - clicks)"))
        .drop("score_sum", "watched_sum")
    )


def get_top_ads(events: DataFrame, top_n: int = 10, min_events: int = 50) -> DataFrame:
    """Return each category's `top_n` ads by mean score, requiring `min_events` in that category."""
    eligible_ads = aggregate_ad_scores(events, "category").filter(
        col("events") >= min_events
    )
    order_by = [desc("avg_score"), desc("events"), "ad_id"]
    top_ads = top_n_per_group(eligible_ads, ["category"], order_by, top_n)
    return top_ads.select("category", "place", "ad_id", "events", "avg_score")


def rank_ads_by_score_and_points(events: DataFrame) -> DataFrame:
    """Rank every ad by mean score and by mean points; ties share a rank."""
    return with_ranks(
        aggregate_ad_scores(events), score_rank="avg_score", points_rank="avg_points"
    )


def compute_completion_funnel(events: DataFrame) -> DataFrame:
    """Compute each ad's watches per video quartile reached, median watched fraction and clicks."""
    watched_fractions = _filter_valid_events(events).select(
        "ad_id", when(is_watch(), col("watched")).alias("share")
    )
    conditions = {
        "watches": "share IS NOT NULL",
        **{name: f"share >= {fraction}" for name, fraction in FUNNEL_STAGES.items()},
        "clicks": "share IS NULL",
    }
    count_exprs = (
        expr(f"sum(if({condition}, copies, 0)) AS {name}")
        for name, condition in conditions.items()
    )
    return (
        value_counts(watched_fractions, ["ad_id"], "share")
        .groupBy("ad_id")
        .agg(*count_exprs, *percentiles("share", {"median_watched": 50}))
        .withColumn("clicks_per_watch", try_divide("clicks", "watches"))
    )


def build_category_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each ad's category, with validity ranges in arrival order."""
    categorised = events.filter("ad_id IS NOT NULL AND category IS NOT NULL")
    distinct_flag = expr("if(seq = previous.seq, 0, 1)")
    numbered = ordered.with_window_measures(
        categorised.select("ad_id", "seq", "category"),
        ["ad_id"],
        ["seq"],
        {"previous": ordered.previous(struct("seq", "category"))},
        {
            "event_no": ordered.running_sum(distinct_flag),
            "total": ordered.group_sum(distinct_flag),
        },
    )
    version_starts = materialize(
        numbered.filter("NOT category <=> previous.category").drop("previous")
    )
    version_measures = {
        "version_no": ordered.row_number(),
        "next": ordered.following(struct("seq", "event_no")),
    }
    return ordered.with_window_measures(
        version_starts, ["ad_id"], ["seq"], version_measures
    ).selectExpr(
        "ad_id",
        "version_no",
        "category",
        "seq AS from_seq",
        "next.seq AS until_seq",
        "coalesce(next.event_no, total + 1) - event_no AS events",
    )


def compare_periods(past_events: DataFrame, present_events: DataFrame) -> DataFrame:
    """Compare each ad's event count and mean score across two periods; flag new and ended ads."""

    def select_scores(events: DataFrame, score_col: str) -> DataFrame:
        return _filter_valid_events(events).select("ad_id", score().alias(score_col))

    combined = select_scores(past_events, "past").unionByName(
        select_scores(present_events, "present"), allowMissingColumns=True
    )
    presence = when(count("past") == 0, "new").when(count("present") == 0, "ended")
    return combined.groupBy("ad_id").agg(
        presence.otherwise("continuing").alias("presence"),
        count("past").alias("past_events"),
        count("present").alias("present_events"),
        avg("past").alias("past_avg"),
        avg("present").alias("present_avg"),
    )


def _filter_valid_events(events: DataFrame) -> DataFrame:
    return events.filter(isnotnull("ad_id") & is_valid_watched())
