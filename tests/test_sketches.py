"""Tests that compare sketch estimates with exact values."""

import math

import pytest

from adgauge.plans.events.queries import approx_delay_quantiles
from adgauge.plans.live.queries import approx_heavy_ads
from adgauge.plans.sql import load_sql
from adgauge.plans.viewers.queries import approx_rolling_reach
from adgauge.streaming.dashboards import HeavyAdsJob
from tests.builders import make_event, write_tables
from tests.comparison import run_sql
from tests.streams import new_job, replay_with_failures

EXACT_REACH_SQL = f"""
    WITH seen AS (SELECT * FROM ({load_sql("archive_events")}) WHERE attr <> '')
    SELECT d.ad_id, d.arrival_date, d.events, d.daily_reach, count(DISTINCT attr) AS weekly_reach
    FROM (SELECT ad_id, arrival_date, count(*) AS events, count(DISTINCT attr) AS daily_reach
          FROM seen GROUP BY ALL) AS d
    JOIN seen ON seen.ad_id = d.ad_id AND d.arrival_date - seen.arrival_date BETWEEN 0 AND 6
    GROUP BY ALL
"""
SORTED_DELAYS_SQL = f"""
    SELECT date_trunc('hour', arrived_at) AS hour_start,
           list_sort(list(arrival_ms - event_ms)) AS delays
    FROM ({load_sql("archive_events")}) WHERE event_ms >= 0 GROUP BY ALL
"""
EVENTS_PER_AD_SQL = (
    f"SELECT ad_id, count(*) AS events FROM ({load_sql('topic_events')}) GROUP BY ALL"
)


@pytest.fixture
def crowded_dir(spark, tmp_path):
    """Write events for one ad in one hour, with more distinct viewers and delays than a sketch can store exactly."""
    rows = [
        make_event(n, viewer=f"v{n}", event_ms=n * 7919 % 100_003)
        for n in range(100_000)
    ]
    return write_tables(tmp_path, ad_events=rows)


def assert_heavy_ads(heavy_hitters, exact_counts):
    total = sum(exact_counts.values())
    estimates = {row.ad_id: row.estimated_events for row in heavy_hitters}
    assert {row.total_events for row in heavy_hitters} == {total}
    assert {ad for ad, count in exact_counts.items() if count >= 0.01 * total} <= set(
        estimates
    )
    for ad, estimate in estimates.items():
        assert exact_counts[ad] >= 0.008 * total
        assert abs(estimate - exact_counts[ad]) <= 0.001 * total


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "crowded_dir"])
def test_approx_reach_is_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    keys = ["ad_id", "arrival_date", "events"]
    estimated = (
        approx_rolling_reach(spark, data_dir).toPandas().set_index(keys).sort_index()
    )
    exact = run_sql(data_dir, EXACT_REACH_SQL).to_pandas().set_index(keys).sort_index()
    assert estimated.index.equals(exact.index)
    assert ((estimated - exact).abs() <= (0.05 * exact).clip(lower=2)).all(axis=None)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "crowded_dir"])
def test_delay_quantile_rank_error_is_within_half_a_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    delays_by_hour = dict(
        row.values() for row in run_sql(data_dir, SORTED_DELAYS_SQL).to_pylist()
    )
    hourly_quantiles = approx_delay_quantiles(spark, data_dir).toArrow().to_pylist()
    assert len(hourly_quantiles) == len(delays_by_hour)
    for quantiles in hourly_quantiles:
        delays = delays_by_hour[quantiles["hour_start"]]
        assert (quantiles["events"], quantiles["max_ms"]) == (len(delays), delays[-1])
        assert quantiles["p50_ms"] <= quantiles["p95_ms"] <= quantiles["p99_ms"]
        for percentile in (50, 95, 99):
            min_rank = max(math.floor((percentile - 0.5) / 100 * len(delays)), 1)
            max_rank = min(
                math.ceil((percentile + 0.5) / 100 * len(delays)), len(delays)
            )
            assert (
                delays[min_rank - 1]
                <= quantiles[f"p{percentile}_ms"]
                <= delays[max_rank - 1]
            )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_topic_heavy_hitters_are_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_counts = dict(
        row.values() for row in run_sql(data_dir, EVENTS_PER_AD_SQL).to_pylist()
    )
    assert_heavy_ads(approx_heavy_ads(spark, data_dir).collect(), exact_counts)


def test_heavy_hitters_stay_accurate_with_bounded_state_at_high_cardinality(
    spark, tmp_path
):
    ad_expr = (
        "CASE WHEN id % 100 = 0 THEN 'steady' WHEN id > 198000 THEN 'almost'"
        " WHEN id < 1600 THEN 'too small' WHEN id % 3 = 0 THEN 'huge' ELSE string(id) END"
    )
    ads_df = spark.range(200_000).selectExpr("id AS seq", f"{ad_expr} AS ad")
    job = new_job(HeavyAdsJob, spark, tmp_path)
    replay_with_failures(
        job, ads_df.selectExpr("seq", "concat('1,', ad, ',c,v') AS payload")
    )
    assert_heavy_ads(
        job.result().collect(), dict(ads_df.groupBy("ad").count().collect())
    )
    state_files = tmp_path.glob("checkpoint/queries/*/state/**/*.delta")
    assert max(file.stat().st_size for file in state_files) < 150_000
