"""Cluster near-duplicate documents with ProbMinHash signatures, LSH banding and exact verification.

Clusters are the connected components of all pairs that share a bucket and are verified as similar.
They are found without enumerating a bucket's pairs, so a group of duplicates may be of any size:

1. Texts with identical shingles are deduplicated, keeping the smallest id.
2. Every text is verified against one other: the most frequent leader of its buckets. This connects
   most of each group in linear time.
3. A passage common to many texts skews them into a few hot buckets. Counting shingles identifies,
   again in linear time, the texts with too much unique content to be similar to any other in the
   bucket. These are pruned.
4. Buckets that still hold several clusters are split into tiles, in which sketches from different
   clusters are compared. An exact upper bound on the similarity rules out the many pairs just below
   the threshold, as in a loosely related group. Each text's top candidates are verified, up to a
   limit. Texts with more candidates are retried with a higher limit until none remain. Pairs that
   have been merged into one cluster by then are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    dense_rank,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    mode,
    pmod,
    posexplode,
    shiftright,
    struct,
    substring,
    xxhash64,
)

from uptally.llm.lookups import semi_join_documents, anti_join_documents
from uptally.llm.probminhash import (
    Shingles,
    probability_jaccard,
    similarity_upper_bound,
)
from uptally.llm.tasks import Columns, map_chunks, map_partitions, group_chunks_by_key
from uptally.llm.words import get_segment_ids, get_segment_positions
from uptally.operators.graph import connected_components
from uptally.operators.joins import skew_join
from uptally.sources.workspace import materialize, release, staged

FIRST_ALLOWANCE, ALLOWANCE_GROWTH = 4, 16
TILES_PER_BATCH, PAIRS_PER_PASS = 64, 2048
# Similarities are floating-point sums, so one exactly at the threshold may round to just below it.
FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose probability Jaccard similarity is at least `threshold`.

    With the defaults, the false negative rate is about one in 10,000 at exactly the threshold, and
    one in 100 million at 0.85. A tile holds about twice `cell` sketches. A bucket is pruned first
    if more than `crowd` cells lie outside its largest cluster. Neither setting affects the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 5
    cell: int = 512
    crowd: int = 8

    @property
    def registers(self) -> int:
        return self.bands * self.rows

    @property
    def least_agreement(self) -> int:
        """Minimum matching registers: four standard deviations below the mean at the threshold."""
        expected = self.registers * self.threshold
        return max(
            1, math.ceil(expected - 4 * math.sqrt(expected * (1 - self.threshold)))
        )


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each `doc_id` with its `class_id`, the smallest id in its cluster of similar texts.

    Case and whitespace differences are ignored, and shingles are weighted by frequency. A text
    shorter than a shingle only matches texts with the same words; null and blank texts form one
    cluster. Rows with a null id are dropped. Rows that share an id yield one row, which takes the
    matches of all their texts. Empty input gives an empty result. Other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    signatures = materialize(
        _compute_signatures(texts.filter("doc_id IS NOT NULL"), similarity),
        "signatures",
    )
    digests = signatures.select("high", "low", "node")
    canonical_ids = digests.groupBy("high", "low").agg(F.min("node").alias("other"))
    with_canonical = materialize(
        skew_join(signatures, canonical_ids, ["high", "low"]).drop("high", "low"),
        "copies",
    )
    deduplicated = with_canonical.filter("node = other").select("node", "signature")

    members = materialize(_find_shared_buckets(deduplicated, similarity), "buckets")
    candidate_ids = members.select(col("node").alias("doc_id")).distinct()
    sketches = _compute_sketches(
        semi_join_documents(texts, materialize(candidate_ids, "involved")), similarity
    )
    candidates = materialize(sketches, "candidates")
    non_leaders = members.filter("node != leader").groupBy("node")
    leader_pairs = non_leaders.agg(mode("leader", deterministic=True).alias("other"))
    edges = _verify_pairs(leader_pairs, candidates, similarity).union(
        with_canonical.select("node", "other")
    )
    components = connected_components(edges)

    members = _partition_mixed_buckets(members, components, similarity)
    is_hot_bucket = col("minor_cells") > similarity.crowd
    if not members.filter(is_hot_bucket).isEmpty():
        pruned = _prune_members(members.filter(is_hot_bucket), candidates, similarity)
        members = _partition_mixed_buckets(
            members.filter(~is_hot_bucket).union(pruned), components, similarity
        )

    candidate_limit = FIRST_ALLOWANCE
    while not members.isEmpty():
        ranked_pairs = _proposals(
            members, candidates.drop("text"), candidate_limit + 1, similarity
        )
        max_rank = ranked_pairs.agg(F.max("rank")).first()[0] or 0
        if max_rank:
            edges = _verify_pairs(
                ranked_pairs.filter(col("rank") <= candidate_limit),
                candidates,
                similarity,
            )
            components = (
                components
                if edges.isEmpty()
                else connected_components(edges.union(components))
            )
        if max_rank <= candidate_limit:
            break
        pending = skew_join(
            members, ranked_pairs.filter(col("rank") > candidate_limit), "node", "semi"
        )
        members = _partition_mixed_buckets(pending, components, similarity)
        candidate_limit *= ALLOWANCE_GROWTH

    release(signatures, candidates)
    clusters = with_canonical.select("node").distinct().join(components, "node", "left")
    return clusters.selectExpr(
        "node AS doc_id", "coalesce(cluster_id, node) AS class_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row for each cluster's smallest id, and all null-id rows, preserving all columns."""
    duplicates = cluster_near_duplicates(docs, similarity).filter("doc_id != class_id")
    retained = anti_join_documents(docs, materialize(duplicates, "later-copies"))
    if (
        docs.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return retained
    grouped_by_id = retained.filter("doc_id IS NOT NULL").groupBy("doc_id")
    deduplicated = grouped_by_id.agg(
        max_by(struct(retained["*"]), struct("text")).alias("row")
    )
    return deduplicated.select("row.*").union(retained.filter("doc_id IS NULL"))


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def hash_chunk(chunk: pa.RecordBatch) -> Columns:
        shingles = Shingles.of(chunk["text"], similarity.shingle_words)
        signatures = list(map(bytes, shingles.signatures(similarity.registers)))
        return chunk["doc_id"], *shingles.digests(), signatures

    return map_chunks(
        texts, hash_chunk, "node long, high long, low long, signature binary"
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each candidate text with the sketch columns needed to compare it within a tile."""

    def sketch_chunk(chunk: pa.RecordBatch) -> Columns:
        shingles = Shingles.of(chunk["text"], similarity.shingle_words)
        return (
            chunk["doc_id"],
            chunk["text"].fill_null(""),
            list(map(bytes, shingles.signatures(similarity.registers))),
            list(map(bytes, shingles.parities())),
            np.diff(shingles.offsets),
            np.add.reduceat(shingles.weights, shingles.offsets[:-1]),
        )

    schema = "node long, text string, signature binary, parity binary, shingles long, weight long"
    return map_chunks(texts, sketch_chunk, schema)


def _find_shared_buckets(
    signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `bucket`, `node` and `leader` (the smallest node) for buckets with several nodes.

    A bucket id modulo the number of bands gives its band.
    """
    band_bytes = 2 * similarity.rows
    band_hashes = [
        shiftright(
            xxhash64(substring("signature", band * band_bytes + 1, band_bytes)), 1
        )
        for band in range(similarity.bands)
    ]
    banded = signatures.select(
        "node", posexplode(array(*band_hashes)).alias("band", "hash")
    )
    members = banded.selectExpr(
        "node", f"hash - pmod(hash, {similarity.bands}) + band AS bucket"
    )
    node_ranges = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    return skew_join(
        members, node_ranges.filter("leader < last").drop("last"), "bucket"
    )


def _partition_mixed_buckets(
    members: DataFrame, components: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of multi-cluster buckets, each assigned to one of its bucket's `cells`.

    The first `minor_cells` hold every cluster but the largest, which fills the remaining cells.
    """
    clustered = skew_join(
        members.select("bucket", "node"), components, "node", "left"
    ).selectExpr("bucket", "node", "coalesce(cluster_id, node) AS class_id")
    minor_cells = ceil((F.sum("count") - F.max("count")) / similarity.cell)
    bucket_stats = (
        clustered.groupBy("bucket", "class_id")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "class_id")).class_id.alias("largest"),
            minor_cells.alias("minor_cells"),
            (minor_cells + ceil(F.max("count") / similarity.cell)).alias("cells"),
        )
    )
    cell = expr(
        "if(class_id = largest, minor_cells + pmod(xxhash64(node), cells - minor_cells),"
        " pmod(xxhash64(node), minor_cells))"
    )
    mixed_members = skew_join(
        clustered, bucket_stats.filter("minor_cells > 0"), "bucket"
    )
    return materialize(
        mixed_members.withColumn("cell", cell).drop("largest"), "mixed-buckets"
    )


def _prune_members(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the members that may be similar to a text from another cluster in their bucket.

    As in `similarity_upper_bound`, if a and b are each text's odds of a shingle that the other
    lacks, their similarity is at most 1 / (1 + a + b). A member is pruned only if this bound is
    below the threshold even for the bucket's minimum b.
    """
    texts = candidates.join(members.select("node", "class_id").distinct(), "node")
    with_odds = members.join(_unique_shingle_odds(texts, similarity), "node")
    min_odds = with_odds.groupBy("bucket").agg(F.min("odds").alias("least_odds"))
    upper_bound = 1 / (1 + col("odds") + col("least_odds"))
    eligible = skew_join(with_odds, min_odds, "bucket").filter(
        upper_bound >= similarity.threshold - FLOAT_TOLERANCE
    )
    return eligible.select(members.columns)


def _unique_shingle_odds(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute, per `node`, the `odds` that one of its shingles occurs in no other cluster.

    Nodes that share no shingle with another cluster are omitted. For a node with several texts,
    the result is a lower bound on the odds of each text.
    """

    def explode_shingles(chunk: pa.RecordBatch) -> Columns:
        shingles = Shingles.of(chunk["text"], similarity.shingle_words)
        keys = chunk.select(["node", "class_id"]).take(
            get_segment_ids(np.diff(shingles.offsets))
        )
        return *keys.columns, shingles.hashes.view(np.int64), shingles.weights

    schema = "node long, class_id long, shingle long, weight long"
    node_shingles = map_chunks(
        texts.select("node", "class_id", "text"), explode_shingles, schema
    )
    shingle_flags = node_shingles.groupBy("shingle").agg(
        (F.min("class_id") < F.max("class_id")).alias("common")
    )
    with staged(
        shingle_flags.filter("common").select("shingle"), "common-shingles"
    ) as common_shingles:
        shared_by_node = skew_join(
            node_shingles, common_shingles, "shingle", "semi"
        ).groupBy("node")
        total_weights = texts.groupBy("node").agg(F.min("weight").alias("total"))
        weights = shared_by_node.agg(F.sum("weight").alias("shared")).join(
            total_weights, "node"
        )
        return materialize(
            weights.selectExpr("node", "greatest(total / shared - 1, 0) odds"), "odds"
        )


def _proposals(
    members: DataFrame, sketches: DataFrame, most: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return each `node`'s top `most` candidates (`other`) in other clusters, with their `rank`."""
    paired_cells = expr("sequence(0, if(cell < minor_cells, cells, minor_cells) - 1)")
    replicated = skew_join(members, sketches, "node").withColumn(
        "facing", explode(paired_cells)
    )
    tile_id = xxhash64("bucket", least("cell", "facing"), greatest("cell", "facing"))
    band = pmod("bucket", lit(similarity.bands)).alias("band")
    tiles = replicated.select(
        tile_id.alias("tile"), band, "cell", "facing", "class_id", *sketches.columns
    )

    def compare_tiles(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tile_results = (
            _best_pairs_in_tile(rows, most, similarity)
            for rows in group_chunks_by_key(chunks, "tile")
        )
        for batch in batched(tile_results, TILES_PER_BATCH):
            yield [np.concatenate(column) for column in zip(*batch)]

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    pairs = map_partitions(
        sorted_tiles, compare_tiles, "node long, other long, agreement long"
    )
    rank_window = Window.partitionBy("node").orderBy(desc("agreement"), "other")
    ranked = pairs.withColumn("rank", dense_rank().over(rank_window)).filter(
        col("rank") <= most
    )
    return materialize(ranked.distinct(), "proposals")


def _best_pairs_in_tile(
    rows: pa.RecordBatch, most: int, similarity: SimilarityConfig
) -> Columns:
    cells, paired_cells, nodes, cluster_ids = (
        rows[name].to_numpy() for name in ("cell", "facing", "node", "class_id")
    )
    pair_mask = (cells[:, None] == paired_cells) & (cluster_ids[:, None] < cluster_ids)
    pairs, agreement = _filter_candidate_pairs(
        rows, np.array(np.nonzero(pair_mask)), similarity
    )
    if not len(agreement):
        return nodes[:0], nodes[:0], agreement
    symmetric_pairs = [
        nodes[pairs].ravel(),
        -np.tile(agreement, 2),
        nodes[pairs[::-1]].ravel(),
    ]
    node, negated_agreement, other = np.unique(symmetric_pairs, axis=1)
    within_limit = get_segment_positions(np.unique(node, return_counts=True)[1]) < most
    return node[within_limit], other[within_limit], -negated_agreement[within_limit]


def _filter_candidate_pairs(
    rows: pa.RecordBatch, pairs: np.ndarray, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs in a tile that may be similar, and their matching register counts.

    A pair that also collides in an earlier band than this tile's is handled in that band instead.
    """
    parities, signatures = (
        np.frombuffer(b"".join(rows[name].to_pylist()), dtype).reshape(
            rows.num_rows, -1
        )
        for name, dtype in (("parity", np.uint64), ("signature", np.uint16))
    )
    shingle_counts = rows["shingles"].to_numpy()
    total_weights = rows["weight"].to_numpy()
    bands = signatures.reshape(rows.num_rows, similarity.bands, similarity.rows)
    tile_band = rows["band"][0].as_py()
    candidate_pairs, agreements = [], []
    for batch in np.array_split(pairs, 1 + pairs.shape[1] // PAIRS_PER_PASS, axis=1):
        hamming_distances = np.bitwise_count(
            parities[batch[0]] ^ parities[batch[1]]
        ).sum(axis=1, dtype=int)
        upper_bounds = similarity_upper_bound(
            hamming_distances, shingle_counts[batch], total_weights[batch]
        )
        batch = batch[:, upper_bounds >= similarity.threshold - FLOAT_TOLERANCE]
        matches = bands[batch[0]] == bands[batch[1]]
        agreement = matches.sum(axis=(1, 2))
        first_band = matches.all(axis=2).argmax(axis=1)
        is_candidate = (agreement >= similarity.least_agreement) & (
            first_band == tile_band
        )
        candidate_pairs.append(batch[:, is_candidate])
        agreements.append(agreement[is_candidate])
    return np.hstack(candidate_pairs), np.concatenate(agreements)


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (`node`, `other`) pairs whose exact full-text similarity meets the threshold."""

    def verify_chunk(chunk: pa.RecordBatch) -> Columns:
        encoded_texts = pa.concat_arrays(
            [chunk["text"], chunk["other_text"]]
        ).dictionary_encode()
        shingles = Shingles.of(encoded_texts.dictionary, similarity.shingle_words)
        pair_indices = encoded_texts.indices.to_numpy().reshape(2, -1)
        scores = np.array(
            [probability_jaccard(shingles[a], shingles[b]) for a, b in pair_indices.T]
        )
        is_similar = scores >= similarity.threshold - FLOAT_TOLERANCE
        return chunk["node"].filter(is_similar), chunk["other"].filter(is_similar)

    pairs = pairs.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    texts = candidates.select("node", "text")
    with_node_text = skew_join(pairs.distinct(), texts, "node")
    with_both_texts = skew_join(
        with_node_text, texts.toDF("other", "other_text"), "other"
    )
    return materialize(
        map_chunks(with_both_texts, verify_chunk, "node long, other long"), "links"
    )
