"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The number of steps grows with the logarithm of a component's size rather than with its diameter,
and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, greatest, least

from adgauge.operators.skew import HotKeys
from adgauge.storage.workspace import (
    materialize,
    release_intermediates_except,
    releasing_intermediates,
)


@releasing_intermediates
def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return one row per `node` linked to another, with its component's smallest node as `root`.

    Adjacency lists are never collected: each step is a per-node minimum followed by a join.
    """
    endpoints = (src_col, dst_col)
    directed = edges.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    star_edges = directed.filter("high > low")
    while True:
        # The large-star step does not change `high`, so its hot keys stay valid for small-star.
        hot_lows = HotKeys(star_edges, ["low"])
        hot_highs = HotKeys(star_edges, ["high"])
        star_edges = materialize(
            _small_star(_large_star(star_edges, hot_lows), hot_highs)
        )
        release_intermediates_except(star_edges)
        if _has_converged(star_edges):
            break
    roots = star_edges.selectExpr("low AS node", "low AS root").distinct()
    return star_edges.selectExpr("high AS node", "low AS root").unionByName(roots)


def _find_min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame, hot_lows: HotKeys) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbour(edges).withColumnRenamed("high", "low")
    return hot_lows.join(edges, min_neighbours, "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame, hot_highs: HotKeys) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = hot_highs.join(edges, _find_min_neighbour(edges))
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    is_unconverged = bool_or("is_high") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
