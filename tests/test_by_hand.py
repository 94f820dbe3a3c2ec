"""Test query edge cases on small synthetic inputs against hand-computed results."""

import datetime
import math

import pytest

from adgauge.functions.clock import DAY_MS
from adgauge.plans.registry import discover_queries
from tests.builders import (
    at,
    make_event,
    make_message,
    collect_sorted_rows,
    write_tables,
)

QUERIES = discover_queries()
FIRST_DAY = datetime.date(1970, 1, 1)
SECOND_DAY = datetime.date(1970, 1, 2)
CLICK = -1.0

# Run 1 starts at 23:59:30.9 and crosses midnight. Run 2 has no checkpoints; run 3 has no report lines.
RUNS = [
    (1, at(DAY_MS - 29_100), 10, 1, 2, 60_000, "heap"),
    (2, at(0), 10, 1, 4, None, None),
    (3, at(0), 99, 9, 9, 9, "disk"),
]
LINES = [
    (line_no, run_id, text)
    for line_no, (run_id, text) in enumerate(
        [
            (1, "(-5,a,0.5,23:59:30)"),
            (1, "(20,a,0.5,23:59:59)"),
            (1, "(900,a,0.5,00:00:29)"),
            (1, "(900,a,0.5,00:00:29)"),
            (1, "(30,a,0.5,00:00:30)"),
            (1, "(700,a,0.5,00:02:30)"),
            (1, "(1,a,0.5,24:00:00)"),
            (2, "(7,b,0.5,00:00:01)"),
            (4, "(8,b,0.5,00:00:01)"),
        ]
    )
]


@pytest.fixture
def result(spark, tmp_path):
    def run_query(query_name, **tables):
        return collect_sorted_rows(
            QUERIES[query_name](spark, write_tables(tmp_path, **tables))
        )

    return run_query


def make_sequential_events(*groups):
    """Build events numbered from 0 from (count, ad_id, watched[, field overrides]) tuples."""
    specs = [spec for count, *spec in groups for _ in range(count)]
    return [
        make_event(seq, ad_id, watched, **dict(*overrides))
        for seq, (ad_id, watched, *overrides) in enumerate(specs)
    ]


def test_engagement_cube(result):
    events = [
        *[make_event(1, "A", 0.5)] * 2,
        make_event(2, None, None, category=None, viewer=""),
        make_event(3, "B", 1.5),
    ]
    assert result("engagement_cube", ad_events=events) == [
        ("category", None, None, 1, 1, 0, 0, 10.0, None),
        ("category", None, "news", 2, 0, 1, 1, 0.5, 0.5),
        ("date", FIRST_DAY, None, 3, 1, 1, 1, 11 / 3, 0.5),
        ("date_category", FIRST_DAY, None, 1, 1, 0, 0, 10.0, None),
        ("date_category", FIRST_DAY, "news", 2, 0, 1, 1, 0.5, 0.5),
        ("total", None, None, 3, 1, 1, 1, 11 / 3, 0.5),
    ]


def test_top_ads_per_category(result):
    events = make_sequential_events(
        (50, "a", 0.5),
        (50, "B", 0.5),
        (51, "c", 0.5),
        (49, "d", CLICK),
        (50, "a", 1, {"category": None}),
    )
    assert result("top_ads_per_category", ad_events=events) == [
        (None, 1, "a", 50, 1.0),
        ("news", 1, "c", 51, 0.5),
        ("news", 2, "B", 50, 0.5),
        ("news", 3, "a", 50, 0.5),
    ]


def test_score_scale_comparison(result):
    events = make_sequential_events(
        (1, "A", 0.75), (2, "B", 0.875), (1, "C", 0.5), (1, "D", None), (1, "E", 2)
    )
    assert result("score_scale_comparison", ad_events=events) == [
        ("A", 1, 0.75, 4.0, 3, 2),
        ("B", 2, 0.875, 4.0, 2, 2),
        ("C", 1, 0.5, 3.0, 4, 4),
        ("D", 1, 10.0, 10.0, 1, 1),
    ]


def test_watch_completion_funnel(result):
    watched_values = (0.125, 0.25, 0.75, 1, CLICK, math.nan)
    events = make_sequential_events(
        *((1, "A", watched) for watched in watched_values), (1, "B", None), (1, None, 1)
    )
    assert result("watch_completion_funnel", ad_events=events) == [
        ("A", 4, 3, 2, 2, 1, 1, 0.25, 0.25),
        ("B", 0, 0, 0, 0, 0, 1, None, None),
    ]


def test_ad_category_history(result):
    categories = ["news", None, "news", "News", "", "news"]
    events = [
        make_event(10 * n, category=category) for n, category in enumerate(categories)
    ]
    assert result("ad_category_history", ad_events=events + events[:1]) == [
        ("A", 1, "news", 0, 30, 2),
        ("A", 2, "News", 30, 40, 1),
        ("A", 3, "", 40, 50, 1),
        ("A", 4, "news", 50, None, 1),
    ]


def test_ad_period_comparison(result):
    archived_events = make_sequential_events((2, "A", 0.5), (1, "B", None), (1, "C", 7))
    payloads = ["1,A,c,v", "1,C,c,v,0.25", "1,B,c,v,2", "1,B"]
    current_messages = [
        make_message(seq, payload) for seq, payload in enumerate(payloads)
    ]
    assert result(
        "ad_period_comparison", ad_events=archived_events, ad_messages=current_messages
    ) == [
        ("A", "continuing", 2, 1, 0.5, 10.0),
        ("B", "ended", 1, 0, 10.0, None),
        ("C", "new", 0, 1, None, 0.25),
    ]


def test_click_attribution(result):
    event_times = [-1, 0, 600_000, 600_001]
    clicks = [
        make_event(seq, watched=CLICK, event_ms=ms)
        for seq, ms in enumerate(event_times)
    ]
    watches = [
        make_event(8, watched=0.25),
        make_event(9, watched=0.5),
        make_event(10, viewer="other", event_ms=5),
    ]
    assert result("click_attribution", ad_events=clicks * 2 + watches) == [
        (0, "A", "v", None, None, None),
        (1, "A", "v", 9, 0.5, 0),
        (2, "A", "v", 9, 0.5, 600_000),
        (3, "A", "v", None, None, None),
    ]


def test_ad_fatigue_curve(result):
    events = [
        make_event(1, watched=0.25, event_ms=9, category=None),
        *[make_event(2, watched=1, event_ms=5)] * 2,
        make_event(3, watched=0.5, event_ms=5),
        make_event(4, watched=0, viewer="w"),
        make_event(5, watched=CLICK),
        make_event(6, viewer=""),
    ]
    assert result("ad_fatigue_curve", ad_events=events) == [
        (None, 3, 1, 0, 0.25),
        ("news", 1, 2, 1, 0.5),
        ("news", 2, 1, 0, 0.5),
    ]


def test_click_burst_discount(result):
    event_times = [0, 10_000, 20_000, 30_001]
    clicks = [
        make_event(seq, watched=CLICK, event_ms=ms)
        for seq, ms in enumerate(event_times)
    ]
    events = [
        *clicks,
        make_event(7, watched=1, event_ms=29_000),
        *[make_event(8, "B", CLICK)] * 2,
    ]
    assert result("click_burst_discount", ad_events=events) == [
        ("A", 5, 4, 2, 1, 8.2, 7.0)
    ]


def test_run_latency_stats(result):
    assert result("run_latency_stats", report_lines=LINES, job_runs=RUNS) == [
        (1, 6, 1, -5, 30, 900, 900, 900),
        (2, 1, 0, 7, 7, 7, 7, 7),
        (3, 0, 0, None, None, None, None, None),
    ]


def test_run_throughput_timeline(result):
    assert result("run_throughput_timeline", report_lines=LINES, job_runs=RUNS) == [
        (1, 0, 4, 40, 40, 20),
        (1, 1, 1, 10, 50, 30),
        (1, 2, 0, 0, 50, None),
        (1, 3, 1, 10, 60, 700),
        (2, 0, 1, 10, 10, 7),
    ]


def test_run_stall_recovery(result):
    rows = result("run_stall_recovery", report_lines=LINES, job_runs=RUNS)
    assert [
        (run_id, stalled_at.timestamp(), *rest) for run_id, stalled_at, *rest in rows
    ] == [
        (1, 86_399, 30, 900, 1),
        (1, 86_430, 120, 700, None),
    ]


def test_run_setting_comparison(result):
    assert result("run_setting_comparison", report_lines=LINES, job_runs=RUNS) == [
        ("checkpoint_ms", None, 1, 1, 7, 7),
        ("checkpoint_ms", "60000", 1, 6, 30, 900),
        ("source_tasks", "1", 2, 7, 30, 900),
        ("state_store", None, 1, 1, 7, 7),
        ("state_store", "heap", 1, 6, 30, 900),
        ("window_size", "10", 2, 7, 30, 900),
        ("window_tasks", "2", 1, 6, 30, 900),
        ("window_tasks", "4", 1, 1, 7, 7),
    ]


def test_dedup_archive(result):
    values = [("A", None), ("A", CLICK), (None, 0.0), (None, -0.0), ("a", CLICK)]
    events = [
        make_event(seq, ad_id, watched) for seq, (ad_id, watched) in enumerate(values)
    ]
    rows = result("dedup_archive", ad_events=events + events[:1])
    assert [(row[0], row[2], row[5], row[7]) for row in rows] == [
        (0, "A", CLICK, 3),
        (2, None, 0.0, 2),
        (4, "a", CLICK, 1),
    ]


def test_topic_offset_audit(result):
    messages = [
        make_message(seq, None, offset=offset)
        for seq, offset in enumerate([9, 3, 4, 4, 11])
    ]
    assert result(
        "topic_offset_audit", ad_messages=[*messages, make_message(9, "", shard=1)]
    ) == [
        (0, 5, 3, 11, 1, 2, 5, 4),
        (1, 1, 9, 9, 0, 0, 0, 0),
    ]


def test_routing_key_audit(result):
    records = [
        (0, "A", "1,A,c,v"),
        (0, None, "1,A,c,v"),
        (1, "a", "1,A,c,v"),
        (2, "A", "1,A"),
    ]
    messages = [
        (seq, shard, seq, key, payload, at(0))
        for seq, (shard, key, payload) in enumerate(records)
    ]
    assert result("routing_key_audit", ad_messages=messages) == [("A", 3, 1, 1, 2, 1)]


def test_event_quality_report(result):
    events = [
        *[make_event(1, " A", math.inf, event_ms=None, category="", viewer=None)] * 2,
        make_event(2, None, -0.5, event_ms=DAY_MS, arrival_ms=DAY_MS - 1),
        make_event(3, "A\t", CLICK, event_ms=0, arrival_ms=DAY_MS),
        make_event(4, "", 1.0, event_ms=-1, arrival_ms=DAY_MS),
    ]
    assert result("event_quality_report", ad_events=events) == [
        (FIRST_DAY, 3, 1, 1, 2, 2, 2, 2, 1, 2, 1, 0),
        (SECOND_DAY, 2, 0, 1, 0, 0, 0, 0, 0, 0, 0, 1),
    ]


def test_event_disorder_profile(result):
    event_times = [70_000, 99_001, 69_000, 68_999, 9_999, -1]
    events = [
        make_event(seq, event_ms=ms, arrival_ms=99_000)
        for seq, ms in enumerate(event_times)
    ]
    late_counts = {0: 3, 1000: 2, 60_000: 1, 600_000: 0, 3_600_000: 0, DAY_MS: 0}
    assert result("event_disorder_profile", ad_events=events) == [
        (FIRST_DAY, allowed_lateness_ms, 4, count)
        for allowed_lateness_ms, count in late_counts.items()
    ]


def test_window_setting_sweep(result):
    # Three 10-event windows with means of exactly 1/20, 1/4 and 1, plus three events in an incomplete window.
    events = make_sequential_events(
        (1, "A", 0.5), (9, "A", 0), (10, "A", 0.25), (1, "B", CLICK), (12, "B", 0)
    )
    rows = result("window_setting_sweep", ad_events=events)
    assert rows[:4] == [
        (10, 0.05, 3, 3, 2, 3),
        (10, 0.25, 3, 1, 1, 3),
        (10, 0.5, 3, 1, 1, 3),
        (10, 1.0, 3, 0, 0, 3),
    ]
    assert [row[2:] for row in rows[4:]] == [(0, 0, 0, 33)] * 12


def test_event_order_window_diff(result):
    events = make_sequential_events(
        (50, "A", 0), (25, "A", 1, {"event_ms": None}), (26, "A", 0.5)
    )
    assert result("event_order_window_diff", ad_events=events) == [
        ("A", 0, 0.0, 0.5, True),
        ("A", 1, 0.75, 0.25, False),
    ]


def test_window_wait_times(result):
    arrivals = [
        (1, "A", 0),
        (1, "A", 600),
        (48, "A", 500),
        (2, "B", 700),
        (1, None, 1000),
    ]
    events = make_sequential_events(
        *((count, ad_id, 0, {"arrival_ms": ms}) for count, ad_id, ms in arrivals)
    )
    assert result("window_wait_times", ad_events=events) == [
        ("A", 1, 108.0, 600, 0, None),
        ("B", 0, None, None, 2, 300),
    ]


def test_window_category_leakage(result):
    events = make_sequential_events(
        (2, "A", CLICK), (47, "A", 0), (1, "A", 0, {"category": None}), (50, "A", 0)
    )
    assert result("window_category_leakage", ad_events=events) == [
        (None, None, 1, 0, 1),
        (None, "news", 49, 2, 1),
    ]


def test_low_engagement_streaks(result):
    # Windows in order: two low-engagement (one due to a NaN), one with a mean of exactly 1/20,
    # one low-engagement, and one incomplete.
    events = make_sequential_events(
        (99, "A", 0), (1, "A", math.nan), (5, "A", 0.5), (95, "A", 0), (49, "A", 1)
    )
    assert result("low_engagement_streaks", ad_events=events) == [
        ("A", 0, 2, 0, 99, True),
        ("A", 3, 1, 150, 199, False),
    ]


def test_audience_adjusted_scores(result):
    # The global mean is 1/2. With ten rows from one viewer, the ad effect is e = (1/2 - v) / 2 and
    # the viewer effect is v = (1/2 - e) / 2. So e starts at 1/4 and converges to 1/6, with the
    # error shrinking by a factor of 4 in each of the nine remaining iterations.
    events = make_sequential_events(
        (10, "A", 1), (10, "B", 0, {"viewer": "w"}), (5, "A", CLICK, {"viewer": ""})
    )
    ad_effect = 1 / 6 + (1 / 4 - 1 / 6) / 4**9
    assert result("audience_adjusted_scores", ad_events=events) == [
        ("A", 10, 1.0, pytest.approx(0.5 + ad_effect, abs=1e-12)),
        ("B", 10, 0.0, pytest.approx(0.5 - ad_effect, abs=1e-12)),
    ]
