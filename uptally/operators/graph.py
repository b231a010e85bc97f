"""Cluster nodes by co-occurrence, such as components that appear on the same incidents."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from uptally.operators.joins import skew_join
from uptally.sources.workspace import materialize, release

# Only groups smaller than this are expanded into pairs, smallest first, and only while the average
# number of neighbours per row stays within NEIGHBOURS_PER_ROW.
MAX_PAIRWISE_GROUP_SIZE = 1024
NEIGHBOURS_PER_ROW = 32
# Approximate number of cohorts per block when pairing the cohorts of a large group.
BLOCK_COHORTS = 256


def cluster_by_cooccurrence(
    occurrences: DataFrame,
    min_occasions: int = 1,
    max_paired: int = MAX_PAIRWISE_GROUP_SIZE,
) -> DataFrame:
    """Link nodes that co-occur on at least `min_occasions` occasions, and cluster them.

    `occurrences` has `node`, `occasion` and `place`; nodes with the same occasion and place form a
    group and co-occur. Returns, for every linked node: `node`, `cluster_id` (the minimum node in
    its cluster), `cluster_size` and `links` (its degree).

    One alert storm can put a third of all nodes in a group, so edges are counted without being
    enumerated. Only small groups are expanded into pairs. Nodes in the same set of large groups
    form a cohort, and large groups are compared by cohort, in blocks spread across many tasks.
    Both counts are exact, and they are summed.
    """
    group_key = ["occasion", "place"]
    deduplicated = occurrences.select("node", *group_key).distinct()
    if min_occasions > 1:
        occasion_counts = deduplicated.groupBy("node").agg(
            count_distinct("occasion").alias("occasions")
        )
        frequent_nodes = occasion_counts.filter(col("occasions") >= min_occasions)
        deduplicated = skew_join(deduplicated, frequent_nodes, "node", "left_semi")
    group_sizes = (
        deduplicated.groupBy(*group_key)
        .agg(count("*").alias("size"))
        .filter("size > 1")
    )
    group_members = materialize(
        skew_join(deduplicated, group_sizes, group_key), "meetings"
    )
    size_threshold = _find_large_group_threshold(group_members, max_paired)
    is_large = lit(False) if size_threshold is None else col("size") >= size_threshold
    pairs = _get_cooccurring_pairs(group_members.filter(~is_large))

    if size_threshold is None:
        edges = _build_pairwise_edges(_count_occasions(pairs), min_occasions)
    else:
        edges = _build_large_group_edges(
            pairs, group_members.filter(is_large), min_occasions
        )
    edges = materialize(edges, "links")
    release(group_members)

    degrees = (
        edges.groupBy("node").agg(F.sum("partners").alias("links")).filter("links > 0")
    )
    roots = connected_components(edges.select("node", "other"))
    cluster_sizes = roots.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    members = degrees.join(roots, "node", "left").withColumn(
        "cluster_id", coalesce("cluster_id", "node")
    )
    members_with_size = skew_join(members, cluster_sizes, "cluster_id")
    return members_with_size.select("node", "cluster_id", "cluster_size", "links")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `cluster_id`, the minimum node reachable from it.

    `edges` has `node` and `other`. This alternates the large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never increases,
    and the number of iterations is logarithmic rather than linear in the path length.
    """
    edges = edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    while True:
        previous = edges
        edges = materialize(_small_star(_large_star(edges)), "stars")
        release(previous)
        if _is_star_forest(edges):
            return edges.withColumnRenamed("other", "cluster_id")


def _find_large_group_threshold(occurrences: DataFrame, max_paired: int) -> int | None:
    """Return the smallest group size that is too expensive to expand into pairs, or None."""
    buckets = sorted(
        occurrences.groupBy(floor(log2("size")).alias("band"))
        .agg(
            F.min("size").alias("least"),
            count("*").alias("rows"),
            F.sum("size").alias("cost"),
        )
        .collect()
    )
    budget = NEIGHBOURS_PER_ROW * sum(bucket.rows for bucket in buckets)
    for bucket in buckets:
        budget -= bucket.cost
        if budget < 0 or bucket.least >= max_paired:
            return bucket.least
    return None


def _get_cooccurring_pairs(occurrences: DataFrame) -> DataFrame:
    """Return distinct co-occurrences as `node`, `other` and `occasion`, with `node` < `other`."""
    members = occurrences.select("node", "occasion", "place")
    pairs = skew_join(
        members, members.withColumnRenamed("node", "other"), ["occasion", "place"]
    )
    return pairs.filter("node < other").select("node", "other", "occasion").distinct()


def _count_occasions(pairs: DataFrame) -> DataFrame:
    pair_key = [name for name in pairs.columns if name != "occasion"]
    return pairs.groupBy(*pair_key).agg(count("*").alias("occasions"))


def _build_pairwise_edges(pairs: DataFrame, min_occasions: int) -> DataFrame:
    """Build edges in both directions between linked nodes, each adding 1 to `partners`."""
    linked = pairs.filter(col("occasions") >= min_occasions)
    return _symmetrize_edges(linked).selectExpr("node", "other", "1L AS partners")


def _build_large_group_edges(
    pairs: DataFrame, large_groups: DataFrame, min_occasions: int
) -> DataFrame:
    """Build edges that reach `min_occasions` in large groups alone or with small groups added."""
    cohorts = _assign_cohorts(large_groups)
    representatives = cohorts.filter("node = cohort").select("node")
    cohort_pair_key = ["cohort", "other_cohort"]
    cohort_occasions = materialize(
        count_shared_occasions(
            skew_join(large_groups, representatives, "node", "left_semi")
        ),
        "cohort-pairs",
    )

    # Avoid double-counting an occasion on which a pair also shares a large group.
    large_members = large_groups.select("node", "occasion", "place")
    node_matches = skew_join(pairs, large_members, ["node", "occasion"])
    other_members = large_members.withColumnRenamed("node", "other")
    already_counted = skew_join(
        node_matches, other_members, other_members.columns, "left_semi"
    )
    small_only_pairs = pairs.join(already_counted, pairs.columns, "left_anti")

    membership = cohorts.select("node", "cohort")
    with_cohorts = skew_join(small_only_pairs, membership, "node", "left")
    with_cohorts = skew_join(
        with_cohorts, membership.toDF("other", "other_cohort"), "other", "left"
    )
    sorted_cohorts = sort_array(array(*cohort_pair_key))
    canonical_pairs = with_cohorts.withColumns(
        {"cohort": sorted_cohorts[0], "other_cohort": sorted_cohorts[1]}
    )
    large_counts = cohort_occasions.withColumnRenamed("occasions", "in_large")
    combined_counts = (
        skew_join(
            _count_occasions(canonical_pairs), large_counts, cohort_pair_key, "left"
        )
        .fillna({"in_large": 0})
        .filter(col("in_large") < min_occasions)
        .withColumn("occasions", col("occasions") + col("in_large"))
    )
    linked_cohorts = cohort_occasions.filter(col("occasions") >= min_occasions)
    return _build_pairwise_edges(combined_counts, min_occasions).union(
        _build_cohort_edges(cohorts, linked_cohorts)
    )


def count_shared_occasions(occurrences: DataFrame) -> DataFrame:
    """Count the `occasions` each `cohort` shares with itself and each higher `other_cohort`.

    Cohorts are hashed into blocks, and each pair of blocks is a tile. A cohort pair always maps to
    the same tile, so it is counted within one partition and its occasions are never shuffled.
    """
    max_group_size = (
        occurrences.groupBy("occasion", "place").count().agg(F.max("count")).first()[0]
    )
    num_blocks = math.ceil((max_group_size or 1) / BLOCK_COHORTS)
    shuffle_partitions = int(
        occurrences.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tiled = (
        occurrences.withColumn("block", pmod(xxhash64("node"), lit(num_blocks)))
        .withColumn("facing", explode(sequence(lit(0), lit(num_blocks - 1))))
        .withColumn(
            "tile", least("block", "facing") * num_blocks + greatest("block", "facing")
        )
        # The input expands into far more pairs, so Spark must not coalesce partitions by its size.
        .repartition(min(shuffle_partitions, num_blocks**2), "tile")
    )
    tile_members = tiled.groupBy("tile", "occasion", "place").agg(
        expr("collect_list(node) FILTER (WHERE block <= facing) AS near"),
        expr("collect_list(node) FILTER (WHERE block >= facing) AS far"),
        expr("max(block = facing) AS mirrored"),
    )
    return (
        tile_members.withColumn("one", explode("near"))
        .withColumn("another", explode("far"))
        .filter("one <= another OR NOT mirrored")
        .groupBy("tile", "one", "another")
        .agg(count_distinct("occasion").alias("occasions"))
        .select(least("one", "another"), greatest("one", "another"), "occasions")
        .toDF("cohort", "other_cohort", "occasions")
    )


def _assign_cohorts(large_groups: DataFrame) -> DataFrame:
    """Return `node`, `cohort` (the minimum node with the same large groups) and a `members` count.

    Each node's groups are compared by their count and a 128-bit digest, to avoid collecting them
    into a list.
    """
    digests = [
        bit_xor(xxhash64(lit(half), "occasion", "place")).alias(half)
        for half in ("high", "low")
    ]
    signature_key = ["meetings", "high", "low"]
    signatures = large_groups.groupBy("node").agg(
        count("*").alias("meetings"), *digests
    )
    cohorts = signatures.groupBy(*signature_key).agg(
        F.min("node").alias("cohort"), count("*").alias("members")
    )
    return materialize(
        skew_join(signatures, cohorts, signature_key).drop(*signature_key), "cohorts"
    )


def _build_cohort_edges(cohorts: DataFrame, linked_cohorts: DataFrame) -> DataFrame:
    """Connect members of linked cohorts to their representatives, and those to each other."""
    sizes = cohorts.filter("node = cohort").selectExpr(
        "cohort AS other_cohort", "members"
    )
    reverse_edges = linked_cohorts.filter("cohort != other_cohort").select(
        "other_cohort", "cohort", "occasions"
    )
    degrees = (
        skew_join(linked_cohorts.union(reverse_edges), sizes, "other_cohort")
        .groupBy("cohort")
        .agg(expr("sum(members) - count_if(cohort = other_cohort) AS partners"))
    )
    member_edges = skew_join(cohorts, degrees, "cohort").select(
        "node", "cohort", "partners"
    )
    return member_edges.union(linked_cohorts.selectExpr("cohort", "other_cohort", "0L"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's minimum neighbour. Edges run from high to low nodes."""
    min_neighbours = edges.groupBy("node").agg(F.min("other")).toDF("other", "lowest")
    joined = skew_join(edges, min_neighbours, "other", "left")
    return joined.selectExpr("node", "coalesce(lowest, other) AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its lower neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("lowest"))
    joined = skew_join(edges, min_neighbours, "node")
    return joined.selectExpr(
        "if(other = lowest, node, other) AS node", "lowest AS other"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a leaf of one root or has only incoming edges."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(expr("count_if(other < node) AS lower"), expr("count(*) AS neighbours"))
    )
    return degrees.filter("lower > 0 AND neighbours > 1").isEmpty()
