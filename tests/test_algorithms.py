"""Test the generic operators against pure Python reference implementations."""

import itertools
import math
import random
from fractions import Fraction

import pytest

from adgauge.operators import overlap
from adgauge.operators.components import connected_components
from adgauge.operators.offsets import (
    OFFSET_RANGE_SCHEMA,
    deduplicate_by_offset,
    merge_offset_ranges,
    track_offsets,
)
from adgauge.operators.quantiles import percentiles, value_counts
from adgauge.operators.ranking import with_ranks
from adgauge.operators.smoothing import smooth_exponentially
from tests.builders import make_df, make_message, make_messages_df, collect_sorted_rows
from tests.task_log import logged_tasks

pytestmark = pytest.mark.usefixtures("tiny_slices")


@pytest.mark.parametrize("weight", [0.2, 0.9, 1])
def test_exponential_smoothing_matches_recurrence_across_blocks(spark, weight):
    rng = random.Random(2)
    values = [rng.random() for _ in range(6000)]
    values[1020:3400] = [3e38] + [0.0] * 2379
    expected = itertools.accumulate(
        values, lambda acc, x: weight * x + (1 - weight) * acc
    )
    series_df = make_df(
        spark, [(None, *row) for row in enumerate(values)], "k int, n int, x double"
    )
    smoothed_df = smooth_exponentially(series_df, ["k"], ["n"], "x", weight, "level")
    levels = [level for _, level in collect_sorted_rows(smoothed_df, "n", "level")]
    assert levels == pytest.approx(list(expected), rel=1e-11, abs=1e-200)


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain = random.Random(3).sample(range(300), 300)
    groups = [chain, list(range(1000, 1200)), [2000, 2001, 2002]]
    edges = list(itertools.pairwise(chain))
    edges += [(1199, leaf) for leaf in range(1000, 1199)]
    edges += [(2000, 2001), (2001, 2002), (2002, 2000), (2000, 2002), (3000, 3000)]
    components_df = connected_components(
        make_df(spark, edges, "a int, b int"), "a", "b"
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(group)) for group in groups for node in group
    )


@pytest.mark.parametrize(("min_jaccard", "min_shared"), [(0.1, 3), (0.3, 1), (1, 1)])
def test_similar_sets_matches_brute_force(spark, monkeypatch, min_jaccard, min_shared):
    monkeypatch.setattr(overlap, "_SETS_PER_BLOCK", 4)
    rng = random.Random(4)
    sets = [
        {-1, *rng.sample(range(200), rng.choice([1, 2, 5, 29, 80]))} for _ in range(70)
    ]
    sets += [set(range(300, 330)), set(range(327, 330)), set(range(327, 330)), {999}]
    expected = [
        (id_a, id_b, len(set_a), len(set_b), len(set_a & set_b))
        for (id_a, set_a), (id_b, set_b) in itertools.combinations(enumerate(sets), 2)
        if len(set_a & set_b)
        >= max(min_shared, Fraction(str(min_jaccard)) * len(set_a | set_b))
    ]
    members = [(set_id, item) for set_id, items in enumerate(sets) for item in items]
    pairs_df = overlap.similar_sets(
        make_df(spark, members * 2, "s int, i int"), "s", "i", min_jaccard, min_shared
    )
    assert collect_sorted_rows(pairs_df) == expected


def test_similar_sets_does_not_shuffle_low_overlap_pairs(spark, tmp_path):
    rng = random.Random(5)
    members = [
        (set_id, item) for set_id in range(1500) for item in rng.sample(range(300), 10)
    ]
    with logged_tasks(spark, tmp_path) as tasks:
        overlap.similar_sets(
            make_df(spark, members, "s int, i int"), "s", "i", 0.1, 3
        ).collect()
    assert sum(task.shuffled_out for task in tasks) < 7 * len(members)


def test_similar_sets_sums_overlap_across_slices_of_large_sets(spark, monkeypatch):
    monkeypatch.setattr(overlap, "_ITEMS_PER_SLICE", 2)
    sets = {"a": range(30), "b": range(24, 60), "c": range(55, 95), None: range(30)}
    members = [
        (set_id, item) for set_id, items in sets.items() for item in (*items, None)
    ]
    pairs_df = overlap.similar_sets(
        make_df(spark, members, "s string, i int"), "s", "i", 0.1, 3
    )
    assert collect_sorted_rows(pairs_df) == [("a", "b", 30, 36, 6)]


def test_similar_sets_does_not_pair_on_items_common_to_all_sets(spark):
    members_df = spark.range(50_000).selectExpr(
        "id AS s", "explode(array(-1, -2, id div 2)) AS i"
    )
    assert overlap.similar_sets(members_df, "s", "i", 0.1, 3).count() == 25_000


def test_percentiles_use_nearest_rank_method(spark):
    rng = random.Random(5)
    groups = {
        size: sorted(rng.randrange(150) for _ in range(size))
        for size in (1, 2, 20, 300)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [None, *values]
    ]
    counts_df = value_counts(
        make_df(spark, rows, "size int, value bigint"), ["size"], "value"
    )
    percentiles_df = counts_df.groupBy("size").agg(
        *percentiles("value", {"p50": 50, "p95": 95})
    )
    assert collect_sorted_rows(percentiles_df) == [
        (size, *(values[math.ceil(Fraction(p * size, 100)) - 1] for p in (50, 95)))
        for size, values in groups.items()
    ]


def test_ties_share_a_rank(spark):
    values = [1.5, 0.0, 9.0, 1.5, 1.5, -2.0]
    ranked_df = with_ranks(
        make_df(spark, enumerate(values), "n int, x double"), rank="x"
    )
    assert [rank for _, rank in collect_sorted_rows(ranked_df, "n", "rank")] == [
        2,
        5,
        1,
        2,
        2,
        6,
    ]


def test_late_offsets_fill_gaps_and_duplicates_are_dropped(spark):
    seen_ranges_df = make_df(
        spark, [(0, 10, 12), (0, 14, 20), (1, 0, 99)], OFFSET_RANGE_SCHEMA
    )
    offsets = [13, 10, 20, 25, 13, 25, 9]
    messages = [
        make_message(seq, None, offset=offset) for seq, offset in enumerate(offsets)
    ]
    tracked_df = track_offsets(make_messages_df(spark, messages), seen_ranges_df)
    assert collect_sorted_rows(
        deduplicate_by_offset(tracked_df), "seq", "msg_offset"
    ) == [(0, 13), (3, 25), (6, 9)]
    assert collect_sorted_rows(merge_offset_ranges(tracked_df)) == [
        (0, 9, 20),
        (0, 25, 25),
        (1, 0, 99),
    ]
