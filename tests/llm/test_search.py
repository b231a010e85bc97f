"""Test exact and quantised vector search against brute-force results."""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import assert_matches_sql, with_conflicting_columns
from uptally.llm import definitions, presets
from uptally.llm.__main__ import main
from uptally.llm.exact_search import top_k
from uptally.llm.neighbours import QuantisedVectors, nearest_neighbours, score_bounds
from uptally.llm.tiles import TileConfig

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"
SEARCH_CASES = [
    pytest.param(presets.exact_top_k, definitions.INTEGER_TOP_FIVE_SQL, id="exact"),
    pytest.param(
        presets.nearest_neighbours, definitions.NEAREST_TWENTY_SQL, id="quantised"
    ),
]


def brute_force_top_k(vectors: dict[int, dict], k: int, query_ids=None) -> list[tuple]:
    results = []
    for query_id in vectors if query_ids is None else query_ids:
        scores = {
            vec_id: sum(
                weight * candidate.get(term, 0)
                for term, weight in vectors[query_id].items()
            )
            for vec_id, candidate in vectors.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, start=1)
        ]
    return results


@pytest.mark.parametrize(("search", "sql"), SEARCH_CASES)
def test_sample_results_match_sql_definition(spark, data_dir, search, sql):
    sample_dir = data_dir / "sf0.1"
    assert_matches_sql(search(spark, str(sample_dir)), sample_dir, "embeddings", sql)


@pytest.mark.parametrize(("search", "sql"), SEARCH_CASES)
@pytest.mark.parametrize("count", [0, 1, 10])
def test_invalid_vectors_are_excluded(spark, tmp_path, search, sql, count):
    vectors = [
        [0.5, -0.25],
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [0.0, 0.0],
    ]
    vectors += [[0.5, -0.25], [0.5, -0.25], [-0.001, 0.001], [900.0, 1e-20]]
    df = spark.createDataFrame(
        [(100 * n, v) for n, v in enumerate(vectors[:count])], EMBEDDINGS_SCHEMA
    )
    with_conflicting_columns(df).write.parquet(f"{tmp_path}/embeddings.parquet")
    result = search(spark, str(tmp_path))
    df.write.parquet(f"{tmp_path}/plain/embeddings.parquet")
    assert_matches_sql(result, tmp_path / "plain", "embeddings", sql)


def test_cli_writes_search_results(spark, data_dir, tmp_path):
    sample_dir = data_dir / "sf0.001"
    output_path = f"{tmp_path}/found"
    main(["exact_top_k", str(sample_dir), output_path], spark)
    output_df = spark.read.parquet(output_path)
    assert_matches_sql(
        output_df, sample_dir, "embeddings", definitions.INTEGER_TOP_FIVE_SQL
    )


def test_sparse_top_k_matches_brute_force_across_tiles(spark):
    rng = Random(0)
    terms = [rng.getrandbits(60) for _ in range(30)]
    vectors = {
        n: {t: rng.randint(-3, 3) for t in rng.sample(terms, n % 6)} for n in range(90)
    }
    vectors[90] = dict.fromkeys(range(20_000), 10**7) | {terms[0]: 2**31}
    edge_cases = [
        (5, vectors[5]),
        (None, {1: 1}),
        (91, None),
        (92, {1: 2**40}),
        (93, {1: None}),
    ]
    df = spark.createDataFrame(
        [*vectors.items(), *edge_cases], "vec_id long, terms map<long,long>"
    )
    result = top_k(
        with_conflicting_columns(df),
        with_conflicting_columns(df),
        7,
        TileConfig(queries=40, rows=10),
    )
    assert_same_rows(result, brute_force_top_k(vectors | {93: {}}, 7))


@pytest.mark.parametrize("tiling", [TileConfig(queries=15, rows=500), TileConfig()])
def test_full_recall_when_one_third_of_vectors_are_duplicates(spark, tiling):
    rng = np.random.default_rng(0)
    matrix = np.float32(rng.normal(size=(2400, 12)) * rng.lognormal(size=(2400, 1)))
    matrix[::3] = matrix[0] * 20
    vectors = dict(enumerate(matrix.tolist())) | {1: [3.0], 2: [0.5] * 1500}
    df = spark.createDataFrame(
        [*vectors.items(), (1, [3.0]), (None, [9.0])], EMBEDDINGS_SCHEMA
    )
    result = nearest_neighbours(df.filter("vec_id < 30"), df, 20, tiling)
    sparse_vectors = {
        vec_id: dict(enumerate(vector)) for vec_id, vector in vectors.items()
    }
    assert_same_rows(result, brute_force_top_k(sparse_vectors, 20, range(30)))


def test_score_bounds_hold_and_prune_most_pairs():
    vectors = np.random.default_rng(1).normal(size=(1000, 64))
    quantised = QuantisedVectors.of(np.arange(1000), vectors)
    lower, upper = score_bounds(quantised, quantised)
    assert quantised.codes.dtype == np.int8
    assert (lower <= vectors @ vectors.T).all() and (vectors @ vectors.T <= upper).all()
    assert (upper >= np.sort(lower)[:, -20, None]).mean() < 0.05
