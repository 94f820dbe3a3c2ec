"""Top-N and ranking operators that avoid sorting a whole group or table in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from adgauge.functions.numeric import ColumnOrName
from adgauge.operators import ordered
from adgauge.operators.skew import HotKeys
from adgauge.storage.workspace import materialize


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with their 1-based row number as `place`.

    Spark plans this as a window group limit on both sides of the shuffle, so each task emits at
    most `n` rows per group.
    """
    row_num = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_num).filter(col("place") <= n)


def with_ranks(df: DataFrame, **ranks: str) -> DataFrame:
    """For each `name=column`, add a descending rank: 1 plus the count of rows with a higher value."""
    df = ranked_df = materialize(df)
    for name, column in ranks.items():
        counts = materialize(df.groupBy(column).count()).withColumn(
            "falling", -col(column)
        )
        cumulative_df = ordered.with_window_measures(
            counts, [], ["falling"], {"through": ordered.running_sum("count")}
        )
        rank_lookup = cumulative_df.selectExpr(column, f"through - count + 1 AS {name}")
        ranked_df = HotKeys(df, [column]).join(ranked_df, rank_lookup)
    return ranked_df.select(*df.columns, *ranks)
