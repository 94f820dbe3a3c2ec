"""Test the scoring, engagement, date/time and numeric column functions against known values."""

import datetime
import math

import pytest
from pyspark.sql.functions import struct, unix_millis

from adgauge.functions import clock, scoring
from adgauge.functions.numeric import floor_div, log_gamma
from tests.builders import at, make_df


def evaluate(spark, schema, rows, column) -> list:
    return [row[0] for row in make_df(spark, rows, schema).select(column).collect()]


def evaluate_on_shares(spark, watched_values, column) -> list:
    return evaluate(
        spark, "watched float", [(watched,) for watched in watched_values], column
    )


def test_score_is_ten_for_clicks_and_watched_fraction_otherwise(spark):
    watched_values = [-1.0, None, 0.0, 0.25, 7.0, -0.5, math.inf]
    assert evaluate_on_shares(spark, watched_values, scoring.score()) == [
        10,
        10,
        0,
        0.25,
        7,
        -0.5,
        math.inf,
    ]
    assert evaluate_on_shares(
        spark, watched_values[:3], scoring.score(click_score=2)
    ) == [2, 2, 0]


def test_is_valid_watched_accepts_only_clicks_and_fractions_from_zero_to_one(spark):
    watched_values = [-1.0, None, -0.0, 1.0, 1.01, -0.5, math.nan, math.inf]
    assert (
        evaluate_on_shares(spark, watched_values, scoring.is_valid_watched())
        == [True] * 4 + [False] * 4
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_points_round_float32_product_half_up(spark, set_conf, ansi):
    set_conf("spark.sql.ansi.enabled", ansi)
    expected = {
        0.1: 1,
        0.3: 2,
        0.5: 3,
        0.7: 4,
        0.9: 5,
        -0.5: -2,
        -1.0: 10,
        None: 10,
        math.nan: 0,
    }
    expected |= {math.inf: 2**31 - 1, 3e38: 2**31 - 1, -math.inf: -(2**31)}
    assert evaluate_on_shares(spark, expected, scoring.points()) == list(
        expected.values()
    )


def test_is_engaged_is_true_for_mean_of_one_twentieth_and_false_for_nan(spark):
    windows = [
        (10, 199),
        (10, 200),
        (math.inf, 5),
        (10, 201),
        (math.nan, 5),
        (None, 5),
        (1, 0),
    ]
    is_engaged_col = scoring.is_engaged(scoring.mean_score())
    engaged_flags = evaluate(
        spark, "score_sum double, event_count bigint", windows, is_engaged_col
    )
    assert engaged_flags == [True] * 3 + [False] * 4


def test_datetime_functions_use_utc_before_and_after_epoch(spark):
    timestamps = [
        (at(-1),),
        (at(clock.DAY_MS - 1, 999),),
        (at(clock.DAY_MS + 3_723_000),),
    ]
    hour_start_ms = unix_millis(clock.floor_timestamp("t", clock.HOUR_MS))
    parts = struct(
        clock.to_utc_date("t"),
        clock.format_time_of_day("t"),
        hour_start_ms / clock.HOUR_MS,
    )
    assert evaluate(spark, "t timestamp", timestamps, parts) == [
        (datetime.date(1969, 12, 31), "23:59:59", -1),
        (datetime.date(1970, 1, 1), "23:59:59", 23),
        (datetime.date(1970, 1, 2), "01:02:03", 25),
    ]


def test_floor_div_is_exact_beyond_double_precision(spark):
    values = [-7, 0, 7, 2**62 + 1]
    quotients = evaluate(
        spark, "n bigint", [(value,) for value in values], floor_div("n", 3)
    )
    assert quotients == [value // 3 for value in values]


def test_log_gamma_matches_standard_library(spark):
    values = [1e-9, 0.03, 0.5, 1.0, 2.0, 7.3, 4096.5, 1e12]
    actual = evaluate(spark, "x double", [(value,) for value in values], log_gamma("x"))
    assert actual == pytest.approx(
        [math.lgamma(value) for value in values], rel=1e-14, abs=1e-12
    )
