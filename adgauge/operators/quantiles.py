"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, when

from adgauge.operators import ordered
from adgauge.storage.workspace import materialize


def value_counts(
    df: DataFrame, keys: Sequence[str], value: str, weight: str | None = None
) -> DataFrame:
    """Return one row per group and distinct `value`, for `percentiles` to aggregate.

    `copies` is the value's frequency, `through` the cumulative non-null count, and `total` the
    group's non-null count. Spark's built-in exact percentile would hold a group's values in one
    task's memory. If `weight` is given, that column is used as each row's frequency.
    """
    frequency = F.sum(weight) if weight else count("*")
    counts = materialize(df.groupBy(*keys, value).agg(frequency.alias("copies")))
    non_null_count = when(isnotnull(value), col("copies"))
    measures = {
        "through": ordered.running_sum(non_null_count),
        "total": ordered.group_sum(non_null_count),
    }
    return ordered.with_window_measures(counts, keys, [value], measures)


def percentiles(value: str, percents_by_name: Mapping[str, int]) -> list[Column]:
    """Return nearest-rank percentile aggregates over `value_counts`: rank = ceil(p * n / 100)."""
    return [
        expr(
            f"min({value}) FILTER (WHERE through * 100 >= total * {percent}) AS {name}"
        )
        for name, percent in percents_by_name.items()
    ]
