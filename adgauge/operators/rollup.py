"""Summary rollups. Sums and counts are additive, so a mean of the result is event-weighted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct

from adgauge.functions.numeric import is_finite
from adgauge.operators import ordered

TOTAL_COLUMNS = ("score_sum", "event_count")


def filter_valid_summaries(summaries: DataFrame) -> DataFrame:
    """Drop summaries with no events or a non-finite sum, which would corrupt the totals."""
    return summaries.filter(is_finite("score_sum") & (col("event_count") >= 1))


def roll_up(
    summaries: DataFrame,
    keys: Sequence[str],
    order: str,
    first: Sequence[str] = (),
    totals: Sequence[str] = TOTAL_COLUMNS,
) -> DataFrame:
    """Return each group's summed `totals`, latest event time and earliest `first` values.

    A null `order` sorts first, so an existing rollup can be merged with newer summaries.
    """
    return summaries.groupBy(*keys).agg(
        *(min_by(name, struct(order)).alias(name) for name in first),
        *(F.sum(name).alias(name) for name in totals),
        F.max("max_event_ms").alias("max_event_ms"),
    )


def running_roll_up(
    summaries: DataFrame,
    keys: Sequence[str],
    order: str,
    first: Sequence[str] = (),
    totals: Sequence[str] = TOTAL_COLUMNS,
) -> DataFrame:
    """Return the cumulative `roll_up` result after each summary, for groups of any size."""
    measures = {
        "_first": ordered.running_min(struct(order, *first)),
        "max_event_ms": ordered.running_max("max_event_ms"),
        **{name: ordered.running_sum(name) for name in totals},
    }
    return ordered.with_window_measures(summaries, keys, [order], measures).select(
        order, *keys, *(f"_first.{name}" for name in first), *totals, "max_event_ms"
    )
