"""Skew-tolerant window functions for groups of any size.

`Window.partitionBy(key)` sorts each group in one task, which does not scale to an ad with a third
of all events. `with_window_measures` returns the same results but splits such groups across tasks:

1. A small sample identifies the oversized groups and the boundaries that split them into slices.
2. Standard window functions run within each slice. Every other group is a single slice.
3. Each slice of a split group is aggregated to one summary row. These few rows provide the values
   from preceding and following slices, and are joined back with a broadcast join.

The rows are shuffled once. The boundaries affect only load balancing, never the result.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    get,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from adgauge.functions.numeric import ColumnOrName, as_column
from adgauge.operators.skew import group_hash, sample_slices
from adgauge.storage.workspace import materialize

_GROUP = "_group"
_SLICE = "_slice"
_COPY = "_copy"
_IS_CUT = "_is_cut"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed slice by slice.

    `within` is evaluated over `value` within a slice. `summary` aggregates a slice to one value,
    given the rows' values and sort keys, and `across` is evaluated over a group's summaries.
    `combine` merges the results of `within` and `across`; the latter is null for an unsplit group.
    """

    value: Column
    within: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def row_number() -> WindowMeasure:
    """Return the 1-based row number within the group, as a long."""
    return running_sum(lit(1))


def running_sum(value: ColumnOrName) -> WindowMeasure:
    """Return the sum up to and including the current row."""
    return _running_measure(F.sum, value, _null_safe_add)


def running_max(value: ColumnOrName) -> WindowMeasure:
    """Return the maximum non-null value up to and including the current row."""
    return _running_measure(F.max, value, greatest)


def running_min(value: ColumnOrName) -> WindowMeasure:
    """Return the minimum non-null value up to and including the current row."""
    return _running_measure(F.min, value, least)


def sum_before(value: ColumnOrName) -> WindowMeasure:
    """Return the sum over all preceding rows."""
    return _running_measure(F.sum, value, _null_safe_add, last_row=-1)


def max_before(value: ColumnOrName) -> WindowMeasure:
    """Return the maximum non-null value over all preceding rows."""
    return _running_measure(F.max, value, greatest, last_row=-1)


def group_sum(value: ColumnOrName) -> WindowMeasure:
    """Return the sum over the entire group."""
    return _group_measure(F.sum, value)


def group_max(value: ColumnOrName) -> WindowMeasure:
    """Return the maximum non-null value over the entire group."""
    return _group_measure(F.max, value)


def previous(value: ColumnOrName) -> WindowMeasure:
    """Return the previous row's value (lag), or null for the first row of a group."""
    return _offset_measure(lag, max_by, value)


def following(value: ColumnOrName) -> WindowMeasure:
    """Return the next row's value (lead), or null for the last row of a group."""
    return _offset_measure(lead, min_by, value)


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *passes: Mapping[str, WindowMeasure],
) -> DataFrame:
    """Add one column per measure, partitioned by `keys` and sorted by `order` ascending.

    Null is a valid key and sorts first; with no keys, the whole table is one group. Ties in
    `order` are broken arbitrarily. A pass may reference columns added by earlier passes.

    `df` is evaluated several times, twice eagerly. It must be deterministic and should be cheap
    to read, such as a table scan or the result of `materialize`.
    """
    hashed_df = df.withColumn(_GROUP, group_hash(keys))
    boundaries = _choose_slice_boundaries(hashed_df, order)
    if not boundaries:
        return _apply_group_windows(df, keys, order, passes)
    if len(set(boundaries)) < len(boundaries):
        # Rows with the same sort key span several slices, so they need a unique ID as a
        # tiebreaker. Materialize it to keep it stable across reads and task retries.
        hashed_df = materialize(
            hashed_df.withColumn(_COPY, monotonically_increasing_id())
        )
        order = [*order, _COPY]
        boundaries = _choose_slice_boundaries(hashed_df, order)
    elif len(passes) > 1:
        # Spark does not reuse an exchange over cached data, such as a micro-batch. Without
        # materializing, each pass would double the number of shuffles.
        hashed_df = materialize(df).withColumn(_GROUP, group_hash(keys))
    is_split = col(_GROUP).isin(
        sorted({json.loads(boundary)[_GROUP] for boundary in boundaries})
    )
    sliced_df = _assign_slice_ids(hashed_df, order, boundaries, is_split)
    if len(passes) > 1:
        sliced_df = _repartition_by_slice(sliced_df, [_GROUP, _SLICE, *keys], is_split)
        is_split = col(_IS_CUT)
    for measures in passes:
        sliced_df = _apply_sliced_windows(sliced_df, keys, order, measures, is_split)
    return sliced_df.drop(_GROUP, _SLICE, _COPY, _IS_CUT)


def _null_safe_add(current: Column, before: Column) -> Column:
    return coalesce(current + before, current, before)


def _running_measure(
    aggregate: Callable, value: ColumnOrName, combine: Callable, last_row: int = 0
) -> WindowMeasure:
    def aggregate_up_to(end: int) -> Callable[[Column, WindowSpec], Column]:
        start = Window.unboundedPreceding
        return lambda column, window: aggregate(column).over(
            window.rowsBetween(start, end)
        )

    return WindowMeasure(
        as_column(value),
        within=aggregate_up_to(last_row),
        summary=lambda column, _: aggregate(column),
        across=aggregate_up_to(-1),
        combine=combine,
    )


def _group_measure(aggregate: Callable, value: ColumnOrName) -> WindowMeasure:
    def aggregate_partition(column: Column, window: WindowSpec) -> Column:
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return aggregate(column).over(unbounded_window)

    return WindowMeasure(
        as_column(value),
        within=aggregate_partition,
        summary=lambda column, _: aggregate(column),
        across=aggregate_partition,
        combine=lambda slice_value, group_value: coalesce(group_value, slice_value),
    )


def _offset_measure(
    offset_fn: Callable, edge_agg: Callable, value: ColumnOrName
) -> WindowMeasure:
    def apply_offset(column: Column, window: WindowSpec) -> Column:
        return offset_fn(column).over(window)

    # The struct distinguishes an adjacent row with a null value from no adjacent row in the slice.
    return WindowMeasure(
        struct(as_column(value).alias("value")),
        within=apply_offset,
        summary=edge_agg,
        across=apply_offset,
        combine=lambda slice_value, adjacent_value: coalesce(
            slice_value, adjacent_value
        )["value"],
    )


def _choose_slice_boundaries(hashed_df: DataFrame, order: Sequence[str]) -> list[str]:
    """Return JSON-encoded boundaries that split large groups into roughly equal slices."""
    sample = sample_slices(hashed_df.select(_GROUP, *order))
    if sample is None:
        return []
    row_num = F.row_number().over(Window.partitionBy(_GROUP).orderBy(*order))
    candidates = sample.rows.select(
        to_json(struct("*")).alias("cut"), row_num.alias("number")
    )
    return [
        row.cut
        for row in candidates.filter(f"number % {sample.per_slice} = 0").collect()
    ]


def _assign_slice_ids(
    hashed_df: DataFrame,
    order: Sequence[str],
    boundaries: Sequence[str],
    is_split: Column,
) -> DataFrame:
    """Add a slice ID: the number of boundaries below the row, or 0 if its group is not split.

    Uses a binary search with one projection per step, which keeps it within whole-stage codegen.
    """
    # A scalar subquery keeps the boundaries out of the plan string, which Spark renders repeatedly.
    json_df = hashed_df.sparkSession.sql(
        "VALUES (?) AS t(cuts)", [f"[{','.join(boundaries)}]"]
    )
    boundaries_type = ArrayType(hashed_df.select(_GROUP, *order).schema)
    sorted_boundaries = json_df.select(
        sort_array(from_json("cuts", boundaries_type))
    ).scalar()

    search_columns = {
        "_below": lit(0),
        "_place": when(is_split, struct(_GROUP, *order)),
    }
    df = hashed_df.withColumns(search_columns)
    num_below = col("_below")
    sort_key = col("_place")
    for power in reversed(range(len(boundaries).bit_length())):
        is_above = get(sorted_boundaries, num_below + (2**power - 1)) < sort_key
        df = df.withColumn(
            "_below", when(is_above, num_below + 2**power).otherwise(num_below)
        )
    # The optimizer traces a join key's lineage by inlining each projection into the next, which
    # takes time exponential in the number of steps. The generator stops that traversal.
    return df.withColumn(_SLICE, explode(array(num_below))).drop(*search_columns)


def _repartition_by_slice(
    df: DataFrame, slice_keys: Sequence[str], is_split: Column
) -> DataFrame:
    """Repartition by slice in a single exchange shared by all passes and their summaries.

    Spark reuses an exchange only if its plan is identical for every consumer. A generator above
    it blocks per-consumer predicate pushdown and column pruning.
    """
    value_columns = [name for name in df.columns if name not in slice_keys]
    barrier = inline(array(struct(*value_columns, is_split.alias(_IS_CUT))))
    return df.repartition(*slice_keys).select(*slice_keys, barrier)[
        [*df.columns, _IS_CUT]
    ]


def _apply_group_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    passes: Sequence[Mapping[str, WindowMeasure]],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    null_col = lit(None)
    for measures in passes:
        df = df.withColumns(
            {
                name: m.combine(m.within(m.value, window), null_col)
                for name, m in measures.items()
            }
        )
    return df


def _apply_sliced_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
    is_split: Column,
) -> DataFrame:
    slice_keys = [_GROUP, _SLICE, *keys]
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order)
    group_window = Window.partitionBy(_GROUP, *keys).orderBy(_SLICE)

    summaries = (
        df.filter(is_split)
        .groupBy(*slice_keys)
        .agg(
            *(
                m.summary(m.value, struct(*order)).alias(name)
                for name, m in measures.items()
            )
        )
    )
    cross_slice_df = summaries.withColumns(
        {name: m.across(col(name), group_window) for name, m in measures.items()}
    ).toDF(*(f"_across_{name}" for name in summaries.columns))
    # There is one slice per boundary plus one per split group, so the broadcast is small.
    join_condition = " AND ".join(f"`{key}` <=> `_across_{key}`" for key in slice_keys)
    return (
        df.withColumns(
            {name: m.within(m.value, slice_window) for name, m in measures.items()}
        )
        .join(broadcast(cross_slice_df), expr(join_condition), "left")
        .withColumns(
            {
                name: m.combine(col(name), col(f"_across_{name}"))
                for name, m in measures.items()
            }
        )
        .drop(*cross_slice_df.columns)
    )
