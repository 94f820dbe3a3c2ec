"""Engagement trends per ad, computed from the output of `summarize_complete_windows`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, min_by, when

from adgauge.functions.numeric import is_finite
from adgauge.functions.scoring import ENGAGEMENT_THRESHOLD, is_engaged, mean_score
from adgauge.operators import ordered
from adgauge.operators.smoothing import smooth_exponentially
from adgauge.storage.workspace import materialize


def find_low_engagement_streaks(
    windows: DataFrame, threshold: float = ENGAGEMENT_THRESHOLD
) -> DataFrame:
    """Find each ad's maximal streaks of non-engaged windows and whether engagement recovered."""
    engaged = is_engaged(mean_score(), threshold).alias("engaged")
    flagged_windows = materialize(
        windows.select("ad_id", "window_no", "first_seq", "last_seq", engaged)
    )
    engaged_window_no = when(col("engaged"), col("window_no"))
    streak_measures = {
        "engaged_before": ordered.running_max(engaged_window_no),
        "last_engaged": ordered.group_max(engaged_window_no),
    }
    return (
        ordered.with_window_measures(
            flagged_windows, ["ad_id"], ["window_no"], streak_measures
        )
        .filter("NOT engaged")
        .groupBy("ad_id", "engaged_before")
        .agg(
            F.min("window_no").alias("first_window"),
            count("*").alias("windows"),
            F.min("first_seq").alias("first_seq"),
            F.max("last_seq").alias("last_seq"),
            expr("count_if(last_engaged > window_no) > 0 AS recovered"),
        )
        .drop("engaged_before")
    )


def compute_ewma_scores(windows: DataFrame, alpha: float = 0.2) -> DataFrame:
    """Compute each window's mean score and the ad's EWMA, with smoothing factor `alpha`."""
    return smooth_exponentially(
        _compute_finite_means(windows),
        ["ad_id"],
        ["window_no"],
        "avg_score",
        alpha,
        "smoothed_score",
    )


def detect_change_points(windows: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Find the split of each ad's windows into two segments that explains the most variance.

    The earliest split within `tolerance` of the best is chosen, so that rounding error does not
    break ties. Prefix and suffix sums are computed separately: subtracting one from the total would
    let a single extreme outlier cause catastrophic cancellation.
    """
    means = _compute_finite_means(windows).withColumn("newest_first", -col("window_no"))
    suffix_measures = {
        "after": ordered.row_number(),
        "sum_after": ordered.running_sum("avg_score"),
    }
    n_before = col("before")
    n_after = col("after")
    avg_before = mean_score("sum_before", n_before)
    avg_after = mean_score("sum_after", n_after)
    gain = n_before / (n_before + n_after) * n_after * F.pow(avg_before - avg_after, 2)
    splits = ordered.with_window_measures(
        materialize(
            ordered.with_window_measures(
                means, ["ad_id"], ["newest_first"], suffix_measures
            )
        ),
        ["ad_id"],
        ["window_no"],
        {
            "before": ordered.sum_before(lit(1)),
            "sum_before": ordered.sum_before("avg_score"),
        },
        {"best": ordered.group_max(gain)},
    )
    return (
        splits.filter(gain >= col("best") - tolerance)
        .groupBy("ad_id")
        .agg(
            F.max(n_before + n_after).alias("windows"),
            F.min("window_no").alias("change_window"),
            min_by(avg_before, "window_no").alias("avg_before"),
            min_by(avg_after, "window_no").alias("avg_after"),
        )
    )


def _compute_finite_means(windows: DataFrame) -> DataFrame:
    means = windows.select("ad_id", "window_no", mean_score().alias("avg_score"))
    return materialize(means.filter(is_finite("avg_score")))
