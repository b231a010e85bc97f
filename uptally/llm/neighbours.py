"""Nearest neighbours by inner product: a block matrix join on 8-bit codes with exact rescoring.

With q = q' + e and x = x' + f, where q' and x' are the dequantised vectors, the error of the
quantised product is at most |q||f| + |e||x'|. A pair is pruned only if its upper bound is below
the lower bounds of k other rows, so quantisation does not reduce recall.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import exists

from uptally.llm.tiles import TileConfig, find_top_k_matches, filter_finite_vectors

QUERIES_PER_PRODUCT, ROWS_PER_PRODUCT = 128, 2048
MAX_QUANTISED_VALUE = 127
# Added to the relative quantisation error to cover floating-point rounding in the bounds.
FLOAT_TOLERANCE = 1e-9


def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 20,
    tiling: TileConfig = TileConfig(),
) -> DataFrame:
    """Return each query's top `k` by inner product: `query_id`, 1-based `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Every corpus row is a
    candidate except the one with the query's own id. Scores are computed from the original vectors,
    summed left to right in double precision, and ties are broken by the smaller id. A query with
    fewer than `k` candidates returns all of them, and one with none returns no rows.

    Shorter vectors are zero-padded, and a duplicate id counts once. Rows are excluded if their id
    is null, or their vector is null, empty, all zeros or contains null or non-finite values.
    """
    return find_top_k_matches(
        _filter_valid_vectors(queries),
        _filter_valid_vectors(corpus),
        _search_tile,
        k,
        "double",
        tiling,
    )


class QuantisedVectors(NamedTuple):
    """Vectors with their 8-bit codes; `errors` holds the norms of the quantisation residuals."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    steps: np.ndarray
    lengths: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> QuantisedVectors:
        steps = np.abs(vectors).max(axis=1) / MAX_QUANTISED_VALUE
        scaled = vectors / steps[:, None]
        codes = np.rint(scaled).astype(np.int8)
        norms = np.linalg.norm(scaled, axis=1) * steps
        errors = (
            np.linalg.norm(scaled - codes, axis=1) * steps + FLOAT_TOLERANCE * norms
        )
        return cls(ids, vectors, codes, steps, norms, errors)

    def parts(self, batch_size: int) -> list[QuantisedVectors]:
        starts = range(0, len(self.ids), batch_size)
        return [
            QuantisedVectors(*(field[start : start + batch_size] for field in self))
            for start in starts
        ]


def score_bounds(
    queries: QuantisedVectors, corpus: QuantisedVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Compute lower and upper bounds on all inner products without using the original vectors."""
    # BLAS has no int8 matrix multiplication, but floats represent sums of this magnitude exactly.
    dtype = (
        np.float32
        if corpus.codes.shape[1] * MAX_QUANTISED_VALUE**2 < 2**24
        else np.float64
    )
    products = queries.codes.astype(dtype) @ corpus.codes.astype(dtype).T
    estimates = products * np.outer(queries.steps, corpus.steps)
    query_norms = np.column_stack([queries.lengths, queries.errors])
    margins = query_norms @ np.vstack([corpus.errors, corpus.lengths + corpus.errors])
    return estimates - margins, estimates + margins


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return filter_finite_vectors(df).filter(exists("vector", lambda x: x != 0))


def _search_tile(block: pa.RecordBatch, shard: pa.RecordBatch, k: int) -> pa.Table:
    dim = max(pc.max(side["vector"].value_lengths()).as_py() for side in (block, shard))
    corpus_batches = _quantise(shard, dim).parts(ROWS_PER_PRODUCT)
    query_ids, vec_ids, scores = [], [], []
    for query_batch in _quantise(block, dim).parts(QUERIES_PER_PRODUCT):
        heaps: list[list[tuple[float, int]]] = [[] for _ in query_batch.ids]
        for corpus_batch in corpus_batches:
            _update_heaps(heaps, query_batch, corpus_batch, k)
        for query_id, heap in zip(query_batch.ids.tolist(), heaps):
            query_ids += [query_id] * len(heap)
            vec_ids += [-negated_id for _, negated_id in heap]
            scores += [score for score, _ in heap]
    fields = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    return pa.table([query_ids, vec_ids, scores], schema=pa.schema(fields))


def _quantise(batch: pa.RecordBatch, dim: int) -> QuantisedVectors:
    vectors = np.zeros((batch.num_rows, dim))
    has_value = np.arange(dim) < batch["vector"].value_lengths().to_numpy()[:, None]
    vectors[has_value] = batch["vector"].flatten().to_numpy()
    return QuantisedVectors.of(batch["vec_id"].to_numpy(), vectors)


def _update_heaps(
    heaps: list[list], queries: QuantisedVectors, corpus: QuantisedVectors, k: int
) -> None:
    """Update each query's top-k min-heap of (score, -id) with a batch of corpus vectors."""
    lower, upper = score_bounds(queries, corpus)
    is_self_match = queries.ids[:, None] == corpus.ids
    lower[is_self_match] = -np.inf
    thresholds = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
    if len(corpus.ids) >= k:
        thresholds = np.maximum(thresholds, np.partition(lower, -k, axis=1)[:, -k])
    query_indices, corpus_indices = np.nonzero(
        ~(upper < thresholds[:, None]) & ~is_self_match
    )
    scores = np.zeros(len(query_indices))
    for query_values, corpus_values in zip(queries.vectors.T, corpus.vectors.T):
        scores += query_values[query_indices] * corpus_values[corpus_indices]
    for query_index, score, vec_id in zip(
        query_indices.tolist(), scores.tolist(), corpus.ids[corpus_indices].tolist()
    ):
        push = heapq.heappush if len(heaps[query_index]) < k else heapq.heappushpop
        push(heaps[query_index], (score, -vec_id))
