"""Tests for building, merging and flattening profiles, and for summary rollups."""

import pytest
from pyspark.sql.functions import col, expr

from adgauge.functions.scoring import points
from adgauge.operators.count_windows import summarize_complete_windows
from adgauge.operators.profiles import build_profiles, flatten_profiles, merge_profiles
from adgauge.operators.rollup import roll_up, running_roll_up
from tests.builders import make_events_df, example_events, collect_sorted_rows

ENTRY_COLUMNS = ("ad_id", "pos", "max_event_ms", "category", "score_sum", "event_count")
EXAMPLE_ENTRIES = [
    ("A", 0, 1900, "sports", 26, 4),
    ("A", 1, 1900, "music", 10, 3),
    ("B", 0, 1400, "news", 0, 3),
    ("C", 0, 1700, "games", 10, 1),
]


@pytest.fixture
def events(spark):
    return make_events_df(spark, example_events())


def test_entries_are_in_first_seen_order_with_profile_timestamp(events):
    assert (
        collect_sorted_rows(
            flatten_profiles(build_profiles(events, ["ad_id"])), *ENTRY_COLUMNS
        )
        == EXAMPLE_ENTRIES
    )


def test_profiles_support_custom_scoring(events):
    profile_df = build_profiles(
        events, [], worth=points(click_points=1, full_watch_points=0)
    )
    assert [entry.score_sum for entry in profile_df.first().categories] == [2, 0, 0, 1]


def test_merged_partial_profiles_match_full_profiles(events):
    partial_df = build_profiles(
        events.withColumn("half", col("seq") > 5), ["ad_id", "half"]
    )
    merged_df = merge_profiles(partial_df, ["ad_id"], "half")
    assert (
        collect_sorted_rows(flatten_profiles(merged_df), *ENTRY_COLUMNS)
        == EXAMPLE_ENTRIES
    )
    assert collect_sorted_rows(merged_df, "ad_id", "profiles", "left_event_ms") == [
        ("A", 2, 1300),
        ("B", 2, 1150),
        ("C", 1, 1700),
    ]


def test_merge_is_associative(events):
    per_event_df = build_profiles(events, ["ad_id", "seq"]).withColumn(
        "stage", expr("seq div 4")
    )
    merged_df = merge_profiles(
        merge_profiles(per_event_df, ["ad_id", "stage"], "seq"), ["ad_id"], "stage"
    )
    assert (
        collect_sorted_rows(flatten_profiles(merged_df), *ENTRY_COLUMNS)
        == EXAMPLE_ENTRIES
    )


def test_rollup_keeps_first_category_and_latest_timestamp(events):
    windows_df = summarize_complete_windows(events, size=3)
    assert collect_sorted_rows(
        roll_up(windows_df, ["ad_id"], "last_seq", ["category"])
    ) == [
        ("A", "music", 13.0, 6, 1800),
        ("B", "news", 0.09375, 3, 1400),
    ]
    assert collect_sorted_rows(
        running_roll_up(windows_df, ["ad_id"], "last_seq", ["category"])
    ) == [
        (5, "A", "music", 10.75, 3, 1300),
        (6, "B", "news", 0.09375, 3, 1400),
        (10, "A", "music", 13.0, 6, 1800),
    ]


def test_flattened_profiles_can_be_rolled_up_by_category(events):
    entries_df = flatten_profiles(build_profiles(events, ["ad_id"]))
    totals_df = roll_up(entries_df, ["category"], "first_seq", ["ad_id"])
    assert collect_sorted_rows(totals_df.filter("category = 'music'")) == [
        ("music", "A", 10, 3, 1900)
    ]
