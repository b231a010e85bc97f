"""Exact top-k search over sparse integer vectors, by term-at-a-time accumulation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    lit,
    map_entries,
    map_from_entries,
    struct,
    transform,
)

from uptally.llm.tiles import TileConfig, find_top_k_matches, filter_finite_vectors
from uptally.llm.words import get_segment_ids

# Queries scored per scan of the postings; small enough for their scores to fit in the CPU cache.
QUERIES_PER_BATCH = 16


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    tile_config: TileConfig = TileConfig(),
) -> DataFrame:
    """Return each query's top `k` inner products: `query_id`, 1-based `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `terms`, a map from integer terms to integer weights; other
    columns are ignored. Every row except the one with the query's id is a candidate, even if it
    shares no terms and scores 0. Ties are broken by ascending id. A query with fewer than `k`
    candidates returns all of them, and one with no candidates returns no rows.

    Null weights are treated as 0 and ids are deduplicated. Rows are excluded if their id or map is
    null, or if their squared norm overflows 64 bits, since their scores could then overflow too.
    """
    return find_top_k_matches(
        _to_sparse_entries(queries),
        _to_sparse_entries(corpus),
        _search_tile,
        k,
        "long",
        tile_config,
    )


def quantize_to_terms(embeddings_df: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and `terms`, which maps each index of `embedding` to floor(`scale` * x).

    Vectors that are null or contain null or non-finite values are dropped.
    """
    entries = transform(
        "vector", lambda x, i: struct(i, floor(x.cast("double") * scale))
    )
    return filter_finite_vectors(embeddings_df).select(
        "vec_id", map_from_entries(entries).alias("terms")
    )


def _to_sparse_entries(df: DataFrame) -> DataFrame:
    entries = map_entries(col("terms").cast("map<bigint,bigint>"))
    sparse_df = df.select(
        "vec_id", F.filter(entries, lambda e: e.value != 0).alias("vector")
    )
    squared_norm = aggregate("vector", lit(0.0), lambda acc, e: acc + F.pow(e.value, 2))
    return sparse_df.filter(squared_norm < 2.0**63)


def _search_tile(queries: pa.RecordBatch, shard: pa.RecordBatch, k: int) -> pa.Table:
    corpus_ids = shard["vec_id"].to_numpy()
    row_indices, terms, weights = _flatten_entries(shard)
    term_order = np.argsort(terms, kind="stable")
    postings = row_indices[term_order], terms[term_order], weights[term_order]
    results = []
    for start in range(0, queries.num_rows, QUERIES_PER_BATCH):
        query_batch = queries.slice(start, QUERIES_PER_BATCH)
        scores = _accumulate_scores(query_batch, postings, len(corpus_ids))
        results.append(
            _select_top_k(scores, query_batch["vec_id"].to_numpy(), corpus_ids, k)
        )
    return pa.concat_tables(results).combine_chunks()


def _flatten_entries(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms, weights = batch["vector"].flatten().flatten()
    row_indices = get_segment_ids(batch["vector"].value_lengths().to_numpy())
    return row_indices, terms.to_numpy(), weights.to_numpy()


def _accumulate_scores(
    queries: pa.RecordBatch, postings: tuple, n_rows: int
) -> np.ndarray:
    """Accumulate each term's weighted postings into one dense score array per query."""
    row_indices, terms, weights = postings
    query_indices, query_terms, query_weights = _flatten_entries(queries)
    unique_terms, term_indices = np.unique(query_terms, return_inverse=True)
    query_matrix = np.zeros((len(unique_terms), queries.num_rows), np.int64)
    query_matrix[term_indices, query_indices] = query_weights
    scores = np.zeros((n_rows, queries.num_rows), np.int64)
    starts = np.searchsorted(terms, unique_terms)
    ends = np.searchsorted(terms, unique_terms, "right")
    for start, end, term_weights in zip(starts, ends, query_matrix):
        scores[row_indices[start:end]] += weights[start:end, None] * term_weights
    return np.ascontiguousarray(scores.T)


def _select_top_k(
    scores: np.ndarray, query_ids: np.ndarray, corpus_ids: np.ndarray, k: int
) -> pa.Table:
    """Select each query's top `k` scores, excluding self-matches and breaking ties by row order."""
    not_self = query_ids[:, None] != corpus_ids
    scores[~not_self] = np.iinfo(np.int64).min
    kth_index = max(len(corpus_ids) - k, 0)
    kth_score = np.partition(scores, kth_index, axis=1)[:, kth_index, None]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    max_ties = k - is_above.sum(axis=1, keepdims=True)
    query_indices, row_indices = np.nonzero(
        (is_above | is_tied & (is_tied.cumsum(axis=1) <= max_ties)) & not_self
    )
    return pa.table(
        {
            "query_id": query_ids[query_indices],
            "vec_id": corpus_ids[row_indices],
            "score": scores[query_indices, row_indices],
        }
    )
