"""Exhaustive top-k vector search, where each tile pairs one query block with one corpus shard."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from uptally.llm.tasks import ship_library
from uptally.sources.workspace import materialize


@dataclass(frozen=True)
class TileConfig:
    """Approximate queries and corpus rows per tile. Larger tiles reduce vector replication."""

    queries: int = 8192
    rows: int = 8192


def find_top_k_matches(
    queries: DataFrame,
    corpus: DataFrame,
    search_fn: Callable[[pa.RecordBatch, pa.RecordBatch, int], pa.Table],
    k: int,
    score_type: str,
    tile_config: TileConfig,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's top `k` matches.

    Ties are broken by lowest id. Both inputs need `vec_id` and `vector`. Rows with a null id are
    dropped, and duplicate ids keep the maximum vector. `search_fn` receives both sides of a tile
    sorted by id, and returns `query_id`, `vec_id` and `score` for each query's top `k` in that tile.
    Tiles are hash-partitioned by id, so identical vectors do not cause skew.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_library(corpus.sparkSession)
    queries = _deduplicate_by_id(queries)
    corpus = _deduplicate_by_id(corpus)
    num_blocks = max(1, math.ceil(queries.count() / tile_config.queries))
    num_shards = max(1, math.ceil(corpus.count() / tile_config.rows))

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        if block.num_rows and shard.num_rows:
            return search_fn(_sort_by_id(block), _sort_by_id(shard), k)
        return pa.table({})

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        bucketed = df.withColumn(
            bucket_col, pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int")
        )
        replicated = bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        return replicated.groupBy("block", "shard")

    candidates = (
        group_by_tile(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(group_by_tile(corpus, "shard", num_shards, "block", num_blocks))
        .applyInArrow(search_tile, f"query_id long, vec_id long, score {score_type}")
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Return `vec_id` and `vector` for rows whose `embedding` is non-null and entirely finite."""
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return df.filter(is_finite).select("vec_id", col("embedding").alias("vector"))


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    by_id = df.filter("vec_id IS NOT NULL").groupBy(
        col("vec_id").cast("long").alias("vec_id")
    )
    return materialize(by_id.agg(F.max("vector").alias("vector")), "vectors")


def _sort_by_id(table: pa.Table) -> pa.RecordBatch:
    return table.sort_by("vec_id").combine_chunks().to_batches()[0]
