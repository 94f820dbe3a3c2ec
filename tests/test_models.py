"""Tests for the models on holdout data and edge-case rows."""

import itertools
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from adgauge.functions.clock import DAY_MS
from adgauge.models.click_rates import compute_smoothed_click_rates
from adgauge.models.clicks import ClickModel
from adgauge.models.low_windows import forecast_low_windows
from adgauge.models.recommendations import recommend_ads
from adgauge.models.segments import segment_viewers
from adgauge.plans.learning import queries
from adgauge.plans.sql import load_sql
from tests.builders import make_event, make_events_df, make_df, collect_sorted_rows
from tests.comparison import assert_same_table, run_sql

HOLDOUT_START_SQL = "TIMESTAMPTZ '2024-03-15 00:00:00+00'"
HOLDOUT_WATCHES_SQL = f"""
    WITH actions AS ({load_sql("viewer_actions")})
    SELECT seq, EXISTS (
        SELECT * FROM actions AS c WHERE c.is_click AND c.attr = w.attr AND c.ad_id = w.ad_id
        AND c.event_ms::HUGEINT - w.event_ms BETWEEN 0 AND 600000) AS clicked
    FROM actions AS w WHERE NOT is_click AND arrived_at >= {HOLDOUT_START_SQL}
"""
HOLDOUT_WINDOWS_SQL = f"""
    SELECT ad_id, window_no, NOT engaged AS is_low
    FROM ({load_sql("archive_windows")}) WHERE window_no > 0 AND closed_at >= {HOLDOUT_START_SQL}
"""
ENGAGEMENTS_SQL = f"""
    SELECT DISTINCT attr, ad_id, arrived_at >= {HOLDOUT_START_SQL} AS later
    FROM ({load_sql("archive_events")})
    WHERE plausible AND score > 0 AND ad_id IS NOT NULL AND attr <> ''
"""
VIEWER_CATEGORIES_SQL = (
    "SELECT attr, category FROM ad_events WHERE category IS NOT NULL AND attr <> ''"
)


def get_validated_predictions(
    query, spark, data_dir, expected_sql: str
) -> pd.DataFrame:
    """Return the query result after checking every column except the last (the prediction) against SQL."""
    result = query(spark, data_dir).toArrow()
    assert_same_table(
        result.select(result.column_names[:-1]), run_sql(data_dir, expected_sql)
    )
    return result.to_pandas()


def log_loss(labels: pd.Series, probability) -> float:
    return -np.log(np.where(labels, probability, 1 - probability)).mean()


def test_click_model_beats_constant_baseline_on_holdout(spark, large_sample_dir):
    predictions = get_validated_predictions(
        queries.click_model, spark, large_sample_dir, HOLDOUT_WATCHES_SQL
    )
    clicked = predictions.clicked
    probability = predictions.click_probability
    mean_negatives_below = probability.rank()[clicked].mean() - (clicked.sum() + 1) / 2
    roc_auc = mean_negatives_below / sum(~clicked)
    assert roc_auc >= 0.68
    assert log_loss(clicked, probability) <= 0.96 * log_loss(clicked, clicked.mean())


def test_click_model_handles_edge_case_rows(spark, awkward_dir, tiny_slices):
    predictions = get_validated_predictions(
        queries.click_model, spark, awkward_dir, HOLDOUT_WATCHES_SQL
    )
    assert (
        len(predictions)
        and predictions.click_probability.between(0, 1, inclusive="neither").all()
    )


def test_saved_click_model_scores_known_and_unknown_viewers(spark, tmp_path):
    training_rows = [make_event(n, viewer=("keen", "bored")[n % 2]) for n in range(40)]
    training_rows.append(make_event(40, watched=-1, viewer="keen"))
    trained_model = ClickModel.train(
        make_events_df(spark, training_rows), str(tmp_path)
    )
    viewers = ["bored", "unknown", "keen"]
    watches_df = make_events_df(
        spark, [make_event(n, "new", viewer=name) for n, name in enumerate(viewers)]
    )
    loaded_model = ClickModel.load(spark, str(tmp_path))
    scores = collect_sorted_rows(
        loaded_model.score(watches_df), "click_probability", "attr"
    )
    assert scores == collect_sorted_rows(
        trained_model.score(watches_df), "click_probability", "attr"
    )
    assert [name for _, name in scores] == viewers


def test_forecast_beats_constant_baseline_on_holdout(spark, large_sample_dir):
    forecast = get_validated_predictions(
        queries.low_window_forecast, spark, large_sample_dir, HOLDOUT_WINDOWS_SQL
    )
    brier_score = ((forecast.low_probability - forecast.is_low) ** 2).mean()
    assert brier_score <= 0.6 * forecast.is_low.var(ddof=0)


def test_forecast_handles_edge_case_windows(spark, awkward_dir):
    forecast = get_validated_predictions(
        queries.low_window_forecast, spark, awkward_dir, HOLDOUT_WINDOWS_SQL
    )
    assert len(forecast) and forecast.low_probability.between(0, 1).all()


def test_forecast_has_no_leakage_from_current_or_future_windows(spark):
    schema = "ad_id string, window_no bigint, score_sum double, event_count bigint"

    def get_first_forecast(holdout_score_sum):
        score_sums = [0.0, 0.0, 0.0, math.nan, 9.0, 9.0, 9.0] * 3 + [
            holdout_score_sum
        ] * 2
        rows = [
            ("A", window_no, score_sum, 10)
            for window_no, score_sum in enumerate(score_sums)
        ]
        windows_df = make_df(spark, rows, schema)
        return collect_sorted_rows(
            forecast_low_windows(windows_df, col("window_no") < 21)
        )[0]

    low_row = get_first_forecast(0.0)
    engaged_row = get_first_forecast(9.0)
    assert (low_row[2], engaged_row[2]) == (True, False)
    assert low_row[3] == pytest.approx(engaged_row[3])


def get_validated_segments(spark, data_dir):
    """Verify the segment distances and return the assignments, viewer feature vectors and centroids."""
    viewers = (
        queries.viewer_segments(spark, data_dir)
        .toPandas()
        .set_index("attr")
        .sort_index()
    )
    viewer_categories = run_sql(data_dir, VIEWER_CATEGORIES_SQL).to_pandas()
    counts = viewer_categories.value_counts().unstack(fill_value=0).sort_index()
    vectors = counts.div(counts.sum(axis=1), axis=0)
    assert viewers.events.equals(counts.sum(axis=1))
    centroids = vectors.groupby(viewers.segment).mean()
    residuals = vectors.to_numpy() - centroids.loc[viewers.segment].to_numpy()
    assert viewers.squared_distance.to_numpy() == pytest.approx(
        (residuals**2).sum(axis=1), abs=1e-9
    )
    return viewers, vectors.to_numpy(), centroids.to_numpy()


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_segments_are_compact_and_converged(spark, request, folder):
    viewers, vectors, centroids = get_validated_segments(
        spark, request.getfixturevalue(folder)
    )
    min_squared_distance = ((vectors[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    assert set(viewers.segment) == set(range(6))
    assert (viewers.squared_distance <= min_squared_distance + 1e-9).mean() >= 0.9
    assert (
        viewers.squared_distance.sum()
        <= 0.8 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )


def test_segment_distances_are_exact_on_edge_case_rows(spark, awkward_dir):
    get_validated_segments(spark, awkward_dir)


def test_viewers_with_equal_category_shares_get_same_segment(spark):
    views = [
        *itertools.product(["few"], "abb"),
        *itertools.product(["many"], "abb" * 7),
    ]
    views += [("curious", f"rare{i}") for i in range(100)]
    rows = [
        make_event(n, viewer=viewer, category=category)
        for n, (viewer, category) in enumerate(views)
    ]
    segments = dict(
        collect_sorted_rows(
            segment_viewers(make_events_df(spark, rows)), "attr", "segment"
        )
    )
    assert segments["few"] == segments["many"] != segments["curious"]


def test_groups_differing_only_in_rare_categories_get_separate_segments(spark):
    # Every viewer has one event in each of the 210 common categories. Each niche category is rarer overall.
    viewers = [
        (group, f"{group}-{member}") for group in range(6) for member in range(8)
    ]
    views = [(viewer, f"common{i}") for _, viewer in viewers for i in range(210)]
    views += [(viewer, f"niche{group}") for group, viewer in viewers for _ in range(5)]
    rows = [
        make_event(n, viewer=viewer, category=category)
        for n, (viewer, category) in enumerate(views)
    ]
    result = segment_viewers(make_events_df(spark, rows)).collect()
    assert len({(row.attr[0], row.segment) for row in result}) == 6
    assert {row.segment for row in result} == set(range(6))
    assert max(row.squared_distance for row in result) < 1e-12


def get_validated_recommendations(spark, data_dir):
    """Return recommended (verified unseen and complete), popularity-baseline and holdout (viewer, ad) pairs."""
    engagements = run_sql(data_dir, ENGAGEMENTS_SQL).to_pandas()
    training = engagements[~engagements.later]
    holdout = engagements[engagements.later]
    seen_by_viewer = training.groupby("attr").ad_id.agg(set)
    ads_by_popularity = (
        training.groupby("ad_id")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    result = queries.ad_recommendations(spark, data_dir).toPandas()
    ranks_by_viewer = result.groupby("attr").place.agg(sorted)
    recommended = set(zip(result.attr, result.ad_id))
    baseline = set()
    for viewer, seen_ads in seen_by_viewer.items():
        unseen_ads = list(
            itertools.islice((ad for ad in ads_by_popularity if ad not in seen_ads), 5)
        )
        assert ranks_by_viewer.get(viewer, []) == list(range(1, len(unseen_ads) + 1))
        baseline.update((viewer, ad) for ad in unseen_ads)
    assert len(result) == len(recommended) == len(baseline)
    assert set(result.ad_id) <= set(ads_by_popularity)
    assert recommended.isdisjoint(zip(training.attr, training.ad_id))
    return recommended, baseline, set(zip(holdout.attr, holdout.ad_id))


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_recommendations_meet_hit_rate_and_coverage_thresholds(spark, request, folder):
    recommended, baseline, holdout = get_validated_recommendations(
        spark, request.getfixturevalue(folder)
    )
    assert len(recommended & holdout) >= 0.5 * len(baseline & holdout)
    assert len({ad for _, ad in recommended}) >= 2 * len({ad for _, ad in baseline})


def test_recommendations_handle_few_unseen_ads(spark, awkward_dir, tiny_slices):
    get_validated_recommendations(spark, awkward_dir)


def test_recommendations_match_brute_force_scoring(spark, tiny_slices):
    rng = random.Random(6)
    ads = range(40)
    weights = [1 / (ad + 1) for ad in range(40)]
    arrivals = {
        (f"v{viewer}", ad): rng.randrange(7 * DAY_MS)
        for viewer in range(60)
        for ad in rng.choices(ads, weights, k=rng.choice([1, 3, 12, 300]))
    }
    popularity = dict.fromkeys(ads, 0.0)
    for (_, ad), arrival_ms in arrivals.items():
        popularity[ad] += 0.5 ** ((max(arrivals.values()) - arrival_ms) / DAY_MS) + 1e-6

    def score_pair(viewer, ad):
        category_ads = ads[ad % 4 :: 4]
        category_share = sum(popularity[other] for other in category_ads) / sum(
            popularity.values()
        )
        seen_count = sum((viewer, other) in arrivals for other in category_ads)
        return popularity[ad] * (1 + seen_count / category_share)

    expected = []
    for viewer in sorted({viewer for viewer, _ in arrivals}):
        candidates = sorted(
            (-score_pair(viewer, ad), ad) for ad in ads if (viewer, ad) not in arrivals
        )
        expected += [
            (viewer, rank, str(ad)) for rank, (_, ad) in enumerate(candidates[:5], 1)
        ]
    categories = ["news", "sports", "all", None]
    rows = [
        make_event(
            n,
            str(ad),
            viewer=viewer,
            category=categories[ad % 4],
            arrival_ms=arrival_ms,
        )
        for n, ((viewer, ad), arrival_ms) in enumerate(arrivals.items())
    ]
    events_df = make_events_df(spark, rows)
    assert (
        collect_sorted_rows(
            recommend_ads(events_df, half_life_ms=DAY_MS, taste_prior=1)
        )
        == expected
    )


def test_category_affinity_outweighs_small_popularity_difference(spark):
    views = [("fan", "ball", "sports"), ("other", "bat", "sports")]
    views += [(f"reader{n}", f"paper{n // 2}", "news") for n in range(20)]
    rows = [
        make_event(n, ad, viewer=viewer, category=category)
        for n, (viewer, ad, category) in enumerate(views)
    ]
    recommendations_df = recommend_ads(make_events_df(spark, rows), places=2).where(
        "attr = 'fan'"
    )
    assert collect_sorted_rows(recommendations_df, "place", "ad_id") == [
        (1, "bat"),
        (2, "paper0"),
    ]


@pytest.mark.parametrize("shares", [[0.5] * 4, [-1] * 4, [-1, 0.5, 0.5, 0.5]])
def test_prior_strength_is_minimal_for_uninformative_data(spark, shares):
    events_df = make_events_df(
        spark, [make_event(n, f"ad{n}", share) for n, share in enumerate(shares)]
    )
    assert (
        collect_sorted_rows(compute_smoothed_click_rates(events_df), "prior_strength")
        == [(1,)] * 4
    )
