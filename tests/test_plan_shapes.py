"""Tests for physical plan properties that affect performance on a large cluster."""

import re
import time

import pytest

from adgauge.analytics.ads import get_top_ads
from adgauge.analytics.viewers import attribute_clicks
from adgauge.operators import ordered
from adgauge.operators.messages import to_events
from adgauge.operators.skew import MIN_SLICE_ROWS_KEY
from adgauge.plans.windows.queries import engaged_windows
from adgauge.sources.catalog import AD_EVENTS, AD_MESSAGES


@pytest.fixture
def plan_of(set_conf, capsys):
    set_conf("spark.sql.maxMetadataStringLength", 1000)

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_parsing_splits_once_without_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(to_events(AD_MESSAGES.read(spark, sample_dir)).filter("watched > 0"))
    assert plan.count("split(") == 1
    assert "Exchange" not in plan


def test_windows_use_single_shuffle_without_skew(spark, sample_dir, plan_of):
    plan = plan_of(engaged_windows(spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert "PushedFilters: [IsNotNull(ad_id)]" in plan
    assert "attr" not in plan and "arrived_at" not in plan


def test_events_are_sorted_once_then_hash_aggregated(spark, sample_dir, plan_of):
    plan = plan_of(engaged_windows(spark, sample_dir))
    plan_nodes = re.findall(r"\b(Sort|Window|HashAggregate)\b", plan)
    assert plan_nodes[::-1][:3] == ["Sort", "Window", "HashAggregate"]


def test_skewed_ads_add_one_scan_of_two_columns(
    spark, sample_dir, plan_of, tiny_slices
):
    scan_schemas = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(engaged_windows(spark, sample_dir))
    )
    assert len(scan_schemas) == 2
    assert "seq:bigint,ad_id:string" in scan_schemas


def test_top_ads_applies_group_limit_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(get_top_ads(AD_EVENTS.read(spark, sample_dir)))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_attribution_uses_single_shuffle_and_no_join(spark, sample_dir, plan_of):
    plan = plan_of(attribute_clicks(AD_EVENTS.read(spark, sample_dir)))
    assert plan.count("Exchange") == 1
    assert "Join" not in plan


def test_planning_stays_fast_with_cluster_scale_slice_count(spark, plan_of, set_conf):
    set_conf(MIN_SLICE_ROWS_KEY, 2)
    set_conf("spark.sql.shuffle.partitions", 2000)
    numbered_df = ordered.with_window_measures(
        spark.range(20_000), [], ["id"], {"number": ordered.row_number()}
    )
    start_time = time.monotonic()
    assert len(plan_of(numbered_df)) < 200_000
    assert time.monotonic() - start_time < 30
