"""Near-duplicate detection using b-bit MinHash, verified against the full shingle sets.

A single group may contain a third of the corpus, so its pairs are never fully enumerated:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each representative is compared with one candidate: the leader (smallest node) of the largest
   number of its LSH band buckets. This already connects most of a group.
3. In buckets that still span multiple components, members outside the largest component are
   compared with all members of other components. Large buckets are processed in tiers of increasing
   size, and pairs connected by one tier are skipped in the next.

Every pair that shares a bucket is therefore either compared or known to be connected. Pairs are
prefiltered in the join by bit counts on the sketches, so only those that pass are materialized.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from adgauge.llm.minhash import MinHashConfig
from adgauge.operators.components import connected_components
from adgauge.operators.skew import HotKeys, salted_join
from adgauge.storage.workspace import materialize, releasing_intermediates

FIRST_TIER = 64
MEMBERS_PER_CELL = 256


@releasing_intermediates
def near_duplicate_groups(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each input row.

    `component_id` is the smallest id in the document's connected component. Texts are never
    truncated. Null texts and texts without words match nothing. Rows with a null id have no
    component and are kept. Duplicate rows get the same result; an id that appears with different
    texts may merge their groups. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    sketches = materialize(config.sketch(docs).drop("text"))
    representatives = materialize(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("node"),
            any_value(struct("n_shingles", "signature", "parities")).alias("sketch"),
            any_value("buckets").alias("buckets"),
        )
    )
    roots = _find_duplicate_components(docs, representatives, config)
    digest_roots = representatives.join(roots, "node", "left").selectExpr(
        "digest", "coalesce(root, node) AS root"
    )
    doc_digests = sketches.select("doc_id", "n_shingles", "digest")
    component_id = when(isnotnull("doc_id"), coalesce("root", "doc_id"))
    return salted_join(doc_digests, digest_roots, ["digest"], "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Deduplicate `docs`, keeping one row with the smallest id from each near-duplicate group.

    Rows with a null id cannot be distinguished, so all of them are kept.
    """
    kept_ids = near_duplicate_groups(docs, config).filter("kept").select("doc_id")
    docs_with_id = docs.filter(isnotnull("doc_id")).dropDuplicates(["doc_id"])
    docs_without_id = docs.filter(isnull("doc_id"))
    return docs_without_id.unionByName(
        docs_with_id.join(kept_ids, "doc_id", "left_semi")
    )


def _find_duplicate_components(
    docs: DataFrame, representatives: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return the component `root` of each non-root `node` that has a near duplicate."""
    members = _get_shared_bucket_members(representatives)
    leader_counts = members.groupBy("node", "leader").count()
    leader_rank = when(col("leader") < col("node"), struct(-col("count"), "leader"))
    top_leaders = leader_counts.groupBy("node").agg(
        min_by("leader", leader_rank).alias("other")
    )
    candidates = materialize(
        top_leaders.join(representatives.select("node", "sketch"), "node")
        .join(docs.withColumnRenamed("doc_id", "node"), "node")
        .distinct()
        .select("node", "other", "sketch", config.shingles().alias("shingles"))
    )
    roots = _find_component_roots(
        _verify_candidate_pairs(
            candidates.filter(isnotnull("other")), candidates, config
        )
    )

    unresolved = _find_multi_component_buckets(members, roots, candidates)
    tier_start, tier_end = 0, FIRST_TIER
    while (
        max_bucket_size := unresolved.filter("root != hub")
        .agg(F.max("size"))
        .first()[0]
    ):
        pairs = materialize(
            _generate_candidate_pairs(unresolved, tier_start, tier_end, config)
        )
        edges = _verify_candidate_pairs(pairs, candidates, config)
        if not edges.isEmpty():
            roots = _find_component_roots(edges.union(roots))
        if max_bucket_size <= tier_end:
            break
        remaining = unresolved.filter(col("size") > tier_end)
        unresolved = materialize(_replace_with_roots(remaining, roots, "root", "hub"))
        tier_start = tier_end
        tier_end = tier_end * tier_end
    return roots


def _get_shared_bucket_members(representatives: DataFrame) -> DataFrame:
    """Return one row per `node` and shared `bucket`, with the bucket's `size` and smallest node."""
    node_buckets = representatives.select("node", explode("buckets").alias("bucket"))
    bucket_stats = node_buckets.groupBy("bucket").agg(
        count("*").alias("size"), F.min("node").alias("leader")
    )
    return materialize(
        salted_join(node_buckets, bucket_stats.filter("size > 1"), ["bucket"])
    )


def _find_multi_component_buckets(
    members: DataFrame, roots: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the members of buckets with multiple components; `hub` is the root of the largest."""
    members_with_roots = members.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    largest_components = (
        members_with_roots.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("root", struct("count", xxhash64("root"))).alias("hub"),
            (F.sum("count") - F.max("count")).alias("outside"),
        )
        .filter("outside > 0")
    )
    unresolved = HotKeys(members, ["bucket"]).join(
        members_with_roots.drop("leader"), largest_components
    )
    return materialize(unresolved.join(candidates.select("node", "sketch"), "node"))


def _generate_candidate_pairs(
    unresolved: DataFrame, tier_start: int, tier_end: int, config: MinHashConfig
) -> DataFrame:
    """Pair each bucket's non-hub members with one tier of its members, prefiltering by sketch.

    A tier contains about `tier_end - tier_start` members.
    """
    position = pmod(xxhash64("node"), lit(2**32)) / 2**32 * col("size")
    positioned = unresolved.withColumn("place", position)
    tier_members = positioned.filter(f"place >= {tier_start}d AND place < {tier_end}d")
    non_hub_members = positioned.filter("root != hub")

    # Split large buckets into a grid: hash each side along one axis and replicate along the other.
    n_rows, n_columns = (
        ceil(sqrt(col(size_col) / MEMBERS_PER_CELL)) for size_col in ("size", "outside")
    )
    left = _replicate_to_grid(
        tier_members, ("row", n_rows), ("column", n_columns)
    ).alias("one")
    right = _replicate_to_grid(
        non_hub_members, ("column", n_columns), ("row", n_rows)
    ).alias("other")
    pairs = left.join(right, ["bucket", "row", "column"]).filter(
        expr(
            "one.root != other.root AND (one.root = one.hub OR one.place <= other.place)"
        )
        & config.may_be_linked(col("one.sketch"), col("other.sketch"))
    )
    node_cols = ("one.node", "other.node")
    return pairs.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("other")
    ).distinct()


def _replicate_to_grid(
    df: DataFrame, hash_axis: tuple[str, Column], replica_axis: tuple[str, Column]
) -> DataFrame:
    (hash_col, n_partitions), (replica_col, n_replicas) = hash_axis, replica_axis
    hashed = df.withColumn(hash_col, pmod(F.hash("node"), n_partitions))
    return hashed.withColumn(replica_col, explode(sequence(lit(0), n_replicas - 1)))


def _verify_candidate_pairs(
    pairs: DataFrame, candidates: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return the (`node`, `other`) pairs whose full shingle sets meet the similarity threshold."""
    joined = pairs = pairs.select("node", "other")
    for node_col in pairs.columns:
        shingle_sets = candidates.selectExpr(
            f"node AS {node_col}", f"shingles AS {node_col}_set"
        )
        joined = HotKeys(pairs, [node_col]).join(joined, shingle_sets)
    is_similar = config.are_linked(col("node_set"), col("other_set"))
    return materialize(joined.filter(is_similar).select("node", "other"))


def _find_component_roots(edges: DataFrame) -> DataFrame:
    return connected_components(edges, "node", "other").filter("node != root")


def _replace_with_roots(df: DataFrame, roots: DataFrame, *columns: str) -> DataFrame:
    """Replace the node ids in `columns` with their component roots."""
    result = df
    for column in columns:
        joined = HotKeys(df, [column]).join(
            result, roots.toDF(column, "new_root"), "left"
        )
        result = joined.withColumn(column, coalesce("new_root", column)).drop(
            "new_root"
        )
    return result
