"""Audience segments: viewers clustered by the share of their events in each category."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    count,
    expr,
    from_json,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from adgauge.operators import ordered
from adgauge.operators.skew import HotKeys
from adgauge.storage.workspace import materialize, releasing_intermediates


@releasing_intermediates
def segment_viewers(
    events: DataFrame, num_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Return each viewer's k-means `segment` and exact squared distance to its centroid.

    Each category is one dimension. Viewer vectors are sparse; only the centroids are dense, at
    eight bytes per segment and category.
    """
    counts = materialize(
        events.filter("category IS NOT NULL AND attr != ''")
        .groupBy("attr", "category")
        .count()
    )
    if counts.isEmpty():
        return counts.selectExpr(
            "attr", "0L AS events", "0 AS segment", "0D AS squared_distance"
        )
    hot_categories = HotKeys(counts, ["category"])
    vectors = materialize(_build_share_vectors(counts, hot_categories))
    # The block solver fails when there are fewer distinct vectors than segments.
    kmeans = KMeans(
        k=num_segments, seed=seed, tol=2e-3, solver="row", predictionCol="segment"
    )
    viewers = kmeans.fit(vectors).transform(vectors).select("attr", "events", "segment")
    return _with_centroid_distance(materialize(viewers), counts, hot_categories)


def _build_share_vectors(counts: DataFrame, hot_categories: HotKeys) -> DataFrame:
    categories = materialize(counts.select("category").distinct())
    category_index = ordered.with_window_measures(
        categories, [], ["category"], {"number": ordered.row_number()}
    )
    entries = sort_array(collect_list(struct("number", "count"))).alias("entries")
    viewers = (
        hot_categories.join(counts, category_index)
        .groupBy("attr")
        .agg(F.sum("count").alias("events"), entries)
    )
    # Spark SQL has no sparse vector constructor, but it can parse one from its fields as JSON.
    vector_struct = expr(
        f"struct(0 AS type, {categories.count()} AS size,"
        " transform(entries, entry -> entry.number - 1) AS indices,"
        " transform(entries, entry -> entry.count / events) AS `values`) AS features"
    )
    parsed = from_json(
        to_json(struct(vector_struct)), StructType().add("features", VectorUDT())
    )
    return viewers.select("attr", "events", parsed["features"].alias("features"))


def _with_centroid_distance(
    viewers: DataFrame, counts: DataFrame, hot_categories: HotKeys
) -> DataFrame:
    """Add the squared distance over categories, |v|^2 - 2 v.c + |c|^2, using only non-zero shares.

    Both broadcast tables have one row per segment.
    """
    shares = counts.join(viewers, "attr").withColumn("share", expr("count / events"))
    segment_sizes = viewers.groupBy("segment").agg(count("*").alias("viewers"))
    centroids = materialize(
        shares.groupBy("segment", "category")
        .agg(F.sum("share").alias("share_sum"))
        .join(broadcast(segment_sizes), "segment")
        .selectExpr("segment", "category", "share_sum / viewers AS centre")
    )
    squared_norms = centroids.groupBy("segment").agg(
        expr("sum(centre * centre) AS centre_part")
    )
    return (
        hot_categories.join(shares, centroids, also_on=["segment"])
        .groupBy("attr", "events", "segment")
        .agg(expr("sum(share * (share - 2 * centre)) AS own_part"))
        .join(broadcast(squared_norms), "segment")
        .selectExpr(
            "attr",
            "events",
            "segment",
            "greatest(own_part + centre_part, 0) AS squared_distance",
        )
    )
