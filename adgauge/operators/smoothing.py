"""Exponential smoothing for series of any length, without row-by-row iteration."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, pmod, when

from adgauge.operators import ordered

# Blocks are sized so that a weight decays by 100 orders of magnitude per block. After four blocks
# it underflows a double, so earlier rows cannot affect the result.
_DIGITS_PER_BLOCK = 100
_LOOKBACK_BLOCKS = 4


def smooth_exponentially(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    weight: float,
    name: str,
) -> DataFrame:
    """Add `name` as `weight * value + (1 - weight) * previous`, seeded with the first `value`.

    The recurrence expands to a sum of geometrically decaying terms. Within a block, terms are
    scaled to the end of the block and accumulated as a running sum. Each block's total is then
    carried over to the next `_LOOKBACK_BLOCKS` blocks. Values must be finite, and `df` must meet
    the requirements of `ordered.with_window_measures`.
    """
    if not 0 < weight <= 1:
        raise ValueError(f"weight must be above 0 and at most 1, not {weight}")
    if weight == 1:
        return df.withColumn(name, col(value))
    decay = 1 - weight
    block_size = math.ceil(_DIGITS_PER_BLOCK / -math.log10(decay))

    position = col("_position")
    term = when(position == 1, 1.0).otherwise(weight) * col(value)
    scale = F.pow(lit(decay), pmod(-position, block_size))
    terms_df = ordered.with_window_measures(
        df, keys, order, {"_position": ordered.row_number()}
    ).withColumns(
        {"_block": expr(f"(_position - 1) div {block_size}"), "_term": term * scale}
    )
    carryover_df = (
        terms_df.groupBy(*keys, "_block")
        .agg(F.sum("_term").alias("_term"), count("*").alias("_rows"))
        .filter(col("_rows") == block_size)
        .withColumn("_ahead", explode(lit(list(range(1, _LOOKBACK_BLOCKS + 1)))))
        .select(
            *keys,
            (col("_block") + col("_ahead")).alias("_block"),
            (col("_term") * F.pow(lit(decay**block_size), "_ahead")).alias("_term"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(position.asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        terms_df.unionByName(carryover_df, allowMissingColumns=True)
        .withColumn(name, F.sum("_term").over(running_window) / scale)
        .filter(position.isNotNull())
        .select(*df.columns, name)
    )
