"""Exact set similarity join using co-occurrence counting and prefix filtering.

The filters follow Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(WWW 2008). Large sets and frequent items are partitioned, so none has to fit in a single task.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from adgauge.functions.numeric import floor_div
from adgauge.operators import ordered
from adgauge.operators.skew import HotKeys, salted_join
from adgauge.storage.workspace import materialize, releasing_intermediates

# An item is considered frequent if it appears in more than this many sets.
_SETS_PER_BLOCK = 1000
_ITEMS_PER_SLICE = 10_000
_COOCCURRENCES_PER_TASK = 2_000_000


@releasing_intermediates
def similar_sets(
    members: DataFrame, set_id: str, item: str, min_jaccard: float, min_shared: int
) -> DataFrame:
    """Find set pairs with at least `min_shared` common items and `min_jaccard` Jaccard similarity.

    Returns `set_a`, `set_b`, `size_a`, `size_b` and `shared`, where `set_a` is the lower ID.

    For each item, every set containing it gets a candidate list of the larger sets that also
    contain it. The lists are shuffled by set and exploded afterwards, so the many pairs that
    co-occur by chance are never shuffled.

    Frequent items would produce a near cross join. They are sorted last, and the last of them form
    the set's suffix. A match must share more items than the suffix contains, so the pair must also
    co-occur outside it, and suffix items need no candidate lists. Frequent items are looked up
    afterwards, and only for pairs that can still reach the threshold.
    """
    threshold = Fraction(min_jaccard).limit_denominator()

    def meets_threshold(shared: Column) -> Column:
        union = col("size_a") + col("size_b") - shared
        return (shared >= min_shared) & (
            shared * threshold.denominator >= union * threshold.numerator
        )

    def min_overlap(ratio: Fraction, size_col: str = "size") -> Column:
        rounded_up = -floor_div(-col(size_col) * ratio.numerator, ratio.denominator)
        return greatest(rounded_up, lit(max(min_shared, 1)))

    renamed_df = members.select(col(set_id).alias("set"), col(item).alias("item"))
    distinct_df = materialize(
        renamed_df.filter(isnotnull("set") & isnotnull("item")).distinct()
    )
    item_counts = materialize(
        distinct_df.groupBy("item").agg(count("*").alias("spread"))
    )
    frequent_items = materialize(item_counts.filter(col("spread") > _SETS_PER_BLOCK))
    flagged_df = salted_join(distinct_df, frequent_items, ["item"], "left")
    sets = _rank_sets_by_size(flagged_df)
    ranked_df = HotKeys(distinct_df, ["set"]).join(flagged_df, sets)
    frequent_df = _index_frequent_items(ranked_df)

    # For threshold t, a set must share 2t / (1 + t) of its items with a match of equal or larger
    # size, and t of its items with a smaller one.
    smaller_set_ratio = 2 * threshold / (1 + threshold)
    indexed_df = ranked_df.filter("spread IS NULL").unionByName(
        frequent_df, allowMissingColumns=True
    )
    candidate_lists = _build_candidate_lists(
        indexed_df, min_overlap(smaller_set_ratio), min_overlap(threshold), threshold
    )
    pairs = materialize(
        _count_cooccurrences(candidate_lists, _estimate_task_count(item_counts))
    )
    for side, hot_keys in [(side, HotKeys(pairs, [f"number_{side}"])) for side in "ab"]:
        pairs = hot_keys.join(
            pairs, sets.toDF(*(f"{name}_{side}" for name in sets.columns))
        )

    max_suffix_length = (
        greatest(
            min_overlap(smaller_set_ratio, "size_a"), min_overlap(threshold, "size_b")
        )
        - 1
    )
    max_frequent_overlap = least(
        "wide_a", "wide_b", col("wide_meetings") + max_suffix_length
    )
    candidates = materialize(
        pairs.filter(meets_threshold(col("shared") + max_frequent_overlap))
    )
    overlap_df = _add_frequent_item_overlap(candidates, frequent_df)
    return overlap_df.filter(meets_threshold(col("shared"))).selectExpr(
        "least(set_a, set_b) AS set_a",
        "greatest(set_a, set_b) AS set_b",
        "if(set_a < set_b, size_a, size_b) AS size_a",
        "if(set_a < set_b, size_b, size_a) AS size_b",
        "shared",
    )


def _rank_sets_by_size(flagged_df: DataFrame) -> DataFrame:
    """Return each set's `size`, frequent item count (`wide`) and ascending size rank (`number`)."""
    counts = (count("*").alias("size"), count("spread").alias("wide"))
    sizes = materialize(flagged_df.groupBy("set").agg(*counts))
    return materialize(
        ordered.with_window_measures(
            sizes, [], ["size", "set"], {"number": ordered.row_number()}
        )
    )


def _index_frequent_items(ranked_df: DataFrame) -> DataFrame:
    """Return each set's frequent items, with the number that sort after each one (`later`)."""
    frequent_df = materialize(ranked_df.filter("spread IS NOT NULL").drop("set"))
    indexed_df = ordered.with_window_measures(
        frequent_df, ["number"], ["spread", "item"], {"place": ordered.row_number()}
    )
    return materialize(
        indexed_df.withColumn("later", expr("wide - place")).drop("place")
    )


def _build_candidate_lists(
    indexed_df: DataFrame,
    min_with_larger: Column,
    min_with_smaller: Column,
    threshold: Fraction,
) -> DataFrame:
    """For each set and prefix item, list as `partners` the larger sets that pass the size filter.

    `min_with_larger` and `min_with_smaller` are the minimum overlap with a larger or smaller set.
    The former minus the set's frequent item count is `needed`, the minimum overlap on infrequent
    items. The sets containing a frequent item are hashed into blocks, which bounds the list size.
    """
    num_blocks = coalesce(ceil(col("spread") / _SETS_PER_BLOCK), lit(1))
    block = pmod(xxhash64("number"), num_blocks)
    other_block = col("other")
    in_prefix_as_smaller = isnull("later") | (col("later") >= min_with_larger - 1)
    in_prefix_as_larger = isnull("later") | (col("later") >= min_with_smaller - 1)
    # Two sets are paired in exactly one bucket per item, keyed by both of their block IDs.
    bucket_key = (
        least(block, other_block).alias("low"),
        greatest(block, other_block).alias("high"),
    )
    needed = when(in_prefix_as_smaller, min_with_larger - col("wide")).alias("needed")
    entry = struct("number", "size", needed, block.alias("block"), "other")
    buckets = (
        indexed_df.filter(in_prefix_as_larger)
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .select(
            "item",
            *bucket_key,
            isnotnull("spread").alias("is_wide"),
            entry.alias("entry"),
        )
        .repartition("item", "low", "high")
        .groupBy("item", "low", "high", "is_wide")
        .agg(sort_array(collect_list("entry")).alias("entries"))
    )
    size_filter = (
        f"size * {threshold.denominator} >= larger.size * {threshold.numerator}"
    )
    larger_entries = "slice(entries, at + 2, array_size(entries))"
    return (
        buckets.select(
            "item", "is_wide", "entries", posexplode("entries").alias("at", "entry")
        )
        .selectExpr("item", "is_wide", "entry.*", f"{larger_entries} AS after")
        .filter("needed IS NOT NULL")
        .selectExpr(
            "number AS number_a",
            f"pmod(xxhash64(item), ceil(size / {_ITEMS_PER_SLICE})) AS slice",
            f"if(size > {_ITEMS_PER_SLICE}, 0, needed) AS needed",
            "is_wide",
            f"filter(after, larger -> {size_filter} AND larger.other = block).number AS partners",
        )
    )


def _estimate_task_count(item_counts: DataFrame) -> int:
    """Estimate the tasks needed to count pairs in memory. Spark would use the unexploded size."""
    max_pairs = F.sum(col("spread") * least("spread", lit(_SETS_PER_BLOCK)) / 2)
    tasks = math.ceil(
        item_counts.select(zeroifnull(max_pairs)).first()[0] / _COOCCURRENCES_PER_TASK
    )
    return max(tasks, item_counts.sparkSession.sparkContext.defaultParallelism)


def _count_cooccurrences(candidate_lists: DataFrame, tasks: int) -> DataFrame:
    """Count each pair's infrequent (`shared`) and frequent items, keeping `shared >= needed`.

    Large sets are counted in slices, and a single slice's count cannot be used to prune a pair.
    """
    # With a plain explode, the optimizer's inferred non-empty filter computes each list twice more.
    cooccurrences = candidate_lists.repartition(tasks, "number_a", "slice").withColumn(
        "number_b", explode_outer("partners")
    )
    return (
        cooccurrences.filter("number_b IS NOT NULL")
        .groupBy("number_a", "slice", "needed", "number_b")
        .agg(
            count_if(~col("is_wide")).alias("shared"),
            count_if("is_wide").alias("at_wide"),
        )
        .filter("shared >= needed")
        .groupBy("number_a", "number_b")
        .agg(F.sum("shared").alias("shared"), F.sum("at_wide").alias("wide_meetings"))
    )


def _add_frequent_item_overlap(
    candidates: DataFrame, frequent_df: DataFrame
) -> DataFrame:
    """Add the number of frequent items common to both sets to each candidate pair's `shared`."""
    pair_columns = ("set_a", "set_b", "size_a", "size_b")
    matches = salted_join(
        frequent_df.selectExpr("number AS number_a", "item"), candidates, ["number_a"]
    )
    matches = matches.join(
        frequent_df.selectExpr("number AS number_b", "item"), ["number_b", "item"]
    )
    partial_counts = candidates.select(*pair_columns, "shared").union(
        matches.select(*pair_columns, lit(1))
    )
    return partial_counts.groupBy(*pair_columns).agg(F.sum("shared").alias("shared"))
