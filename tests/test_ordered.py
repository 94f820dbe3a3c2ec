"""Tests that sliced window functions match Spark's built-ins and spread skewed groups across tasks."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lag, lead, row_number, spark_partition_id

from adgauge.operators import ordered
from adgauge.operators.skew import MIN_SLICE_ROWS_KEY, HotKeys
from tests.builders import at, make_df, collect_sorted_rows

SCHEMA = (
    "id bigint, key string, value bigint, share float, moment timestamp, label string"
)


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    rows = [
        (
            i**3,
            rng.choice(["hot", "hot", "hot", None, None, f"cold{i % 50}"]),
            rng.choice([None, None, rng.randrange(-99, 99)]) if i > 200 else None,
            rng.choice([None, math.nan, math.inf, -0.0, 0.0, 0.1, rng.random()]),
            at(0, rng.randrange(5000)),
            rng.choice([None, "", '"quoted"', "\U0001f600", "～", "back\\slash"]),
        )
        for i in range(600)
    ]
    return make_df(spark, rows, SCHEMA)


def largest_task_share(df, column):
    """Return the fraction of rows processed by the largest task when computing `column`."""
    partition_stats = (
        df.groupBy(spark_partition_id()).agg(count(column), F.sum(column)).collect()
    )
    counts = [row[1] for row in partition_stats]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("slice_rows", [2, 10_000])
@pytest.mark.parametrize(
    ("keys", "order"),
    [
        (["key"], ["id"]),
        ([], ["share", "id"]),
        (["key"], ["label", "moment", "id"]),
        (["key", "label"], ["moment", "id"]),
    ],
)
def test_measures_match_builtin_window_functions(
    skewed, set_conf, slice_rows, keys, order
):
    set_conf(MIN_SLICE_ROWS_KEY, slice_rows)
    partition_window = Window.partitionBy(*keys)
    ordered_window = partition_window.orderBy(*order)
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    measure_pairs = {
        "number": (ordered.row_number(), row_number().over(ordered_window)),
        "sum": (ordered.running_sum("value"), F.sum("value").over(ordered_window)),
        "max": (ordered.running_max("value"), F.max("value").over(ordered_window)),
        "min": (ordered.running_min("value"), F.min("value").over(ordered_window)),
        "sum_before": (
            ordered.sum_before("value"),
            F.sum("value").over(preceding_window),
        ),
        "max_before": (
            ordered.max_before("value"),
            F.max("value").over(preceding_window),
        ),
        "group_sum": (
            ordered.group_sum("value"),
            F.sum("value").over(partition_window),
        ),
        "group_max": (
            ordered.group_max("value"),
            F.max("value").over(partition_window),
        ),
        "previous": (ordered.previous("value"), lag("value").over(ordered_window)),
        "following": (ordered.following("value"), lead("value").over(ordered_window)),
    }
    actual_df = ordered.with_window_measures(
        skewed,
        keys,
        order,
        {name: measure for name, (measure, _) in measure_pairs.items()},
        {"second_pass": ordered.running_sum("previous")},
    )
    expected_df = skewed.withColumns(
        {name: builtin for name, (_, builtin) in measure_pairs.items()}
    )
    expected_df = expected_df.withColumn(
        "second_pass", F.sum("previous").over(ordered_window)
    )
    assert actual_df.columns == expected_df.columns
    columns = ["id", *measure_pairs, "second_pass"]
    assert collect_sorted_rows(actual_df, *columns) == collect_sorted_rows(
        expected_df, *columns
    )


@pytest.mark.parametrize(
    "position",
    ["id", "if(id = 3, 1e18BD, id)::bigint", "if(id % 3 = 0, 7, id)"],
    ids=["even", "outlier", "copies"],
)
def test_skewed_group_is_split_across_tasks(spark, set_conf, position):
    set_conf(MIN_SLICE_ROWS_KEY, 100)
    set_conf("spark.sql.shuffle.partitions", 16)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", f"{position} AS seq"
    )
    numbered_df = ordered.with_window_measures(
        df, ["key"], ["seq"], {"number": ordered.row_number()}
    )
    assert largest_task_share(numbered_df, "number") < 0.15
    assert collect_sorted_rows(numbered_df.filter("key = -1"), "number") == [
        (n,) for n in range(1, 20_001)
    ]


def test_skew_join_to_aggregate_distributes_hot_key_and_preserves_rows(spark, set_conf):
    set_conf(MIN_SLICE_ROWS_KEY, 100)
    set_conf("spark.sql.shuffle.partitions", 16)
    set_conf("spark.sql.adaptive.enabled", False)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, nullif(id div 4, 0)) AS key", "id"
    )
    counts_df = df.filter("key != 1").groupBy("key").count()
    joined_df = HotKeys(df, ["key"]).join(df, counts_df, "left")
    assert largest_task_share(joined_df, "count") < 0.15
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(counts_df, "key", "left")
    )
