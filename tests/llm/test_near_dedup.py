"""Test near-duplicate signatures, similarities and clusters against brute-force references."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import create_documents, replace_words, generate_text
from uptally.llm import near_dedup
from uptally.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from uptally.llm.probminhash import (
    Shingles,
    arrivals,
    probability_jaccard,
    similarity_upper_bound,
)


def shingle_counts(text: str | None) -> Counter:
    words = (text or "").lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def reference_jaccard(x: Counter, y: Counter) -> float:
    weight_pair_counts = Counter(
        (x[shingle], y[shingle]) for shingle in x.keys() | y.keys()
    )
    return sum(
        count
        / sum(n * max(xj / xi, yj / yi) for (xj, yj), n in weight_pair_counts.items())
        for (xi, yi), count in weight_pair_counts.items()
        if xi and yi
    )


def brute_force_clusters(rows: list[tuple]) -> dict[int, int]:
    clusters = {doc_id: doc_id for doc_id, _ in rows}
    for (a, x), (b, y) in combinations(
        [(n, shingle_counts(text)) for n, text in rows], 2
    ):
        if clusters[a] != clusters[b] and reference_jaccard(x, y) >= 0.8 - 1e-9:
            min_id, max_id = sorted([clusters[a], clusters[b]])
            clusters = {
                n: min_id if label == max_id else label for n, label in clusters.items()
            }
    return clusters


WEIGHTED_TEXTS = [
    generate_text(1),
    f"{generate_text(1)} {generate_text(1)[:200]}",
    replace_words(generate_text(1), 9, 50) * 2,
    "a b",
    None,
]


def test_probability_jaccard_matches_reference():
    shingles = Shingles.of(pa.array(WEIGHTED_TEXTS), 5)
    for a, b in combinations(range(len(WEIGHTED_TEXTS)), 2):
        expected = reference_jaccard(
            shingle_counts(WEIGHTED_TEXTS[a]), shingle_counts(WEIGHTED_TEXTS[b])
        )
        assert probability_jaccard(shingles[a], shingles[b]) == pytest.approx(expected)


@settings(max_examples=500, deadline=None)
@given(*[st.lists(st.sampled_from("aaabbcdefgh"), max_size=30).map(" ".join)] * 2)
def test_similarity_never_exceeds_upper_bound(left, right):
    shingles = Shingles.of(pa.array([left, right]), 1)
    hamming_distance = int(np.bitwise_count(np.bitwise_xor(*shingles.parities())).sum())
    total_weights = np.array([shingles[index][1].sum() for index in (0, 1)])
    upper_bound = similarity_upper_bound(
        hamming_distance, np.diff(shingles.offsets), total_weights
    )
    assert probability_jaccard(shingles[0], shingles[1]) <= upper_bound + 1e-12


def test_early_stopping_does_not_change_signatures():
    shingles = Shingles.of(pa.array(WEIGHTED_TEXTS), 5)
    for index, signature in enumerate(shingles.signatures(16)):
        hashes, weights = shingles[index]
        gaps, registers = arrivals(hashes, np.arange(400, dtype=np.uint64)[:, None], 16)
        arrival_times = (gaps / weights).cumsum(axis=0)
        min_indices = [
            np.where(registers == n, arrival_times, np.inf).min(axis=0).argmin()
            for n in range(16)
        ]
        assert signature.tolist() == hashes[min_indices].astype(np.uint16).tolist()


def test_register_match_rate_approximates_similarity():
    shingles = Shingles.of(pa.array(WEIGHTED_TEXTS[:3]), 5)
    signatures = shingles.signatures(4096)
    for a, b in combinations(range(3), 2):
        similarity = probability_jaccard(shingles[a], shingles[b])
        assert (signatures[a] == signatures[b]).mean() == pytest.approx(
            similarity, abs=0.025
        )


def test_clustering_matches_brute_force_on_sparse_clusters_and_chains(
    spark, monkeypatch
):
    rng = Random(0)
    base_text = generate_text(1, 200)
    passage = generate_text(2, 100)
    texts = [generate_text(3)] * 40 + [generate_text(n) for n in range(10, 30)]
    texts += [
        replace_words(base_text, *rng.sample(range(200), 3), by=f"w{n}")
        for n in range(60)
    ]
    texts += [replace_words(generate_text(4), *range(0, 6 * n, 6)) for n in range(15)]
    texts += [f"{passage} {generate_text(100 + n, 8 + n)}" for n in range(25)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    monkeypatch.setattr(near_dedup, "FIRST_ALLOWANCE", 1)
    clusters = cluster_near_duplicates(
        create_documents(spark, rows), SimilarityConfig(cell=8)
    )
    assert dict(clusters.collect()) == brute_force_clusters(rows)


def test_skips_pairwise_comparison_of_texts_sharing_only_a_passage(spark, monkeypatch):
    passage = generate_text(2, 200)
    texts = [f"{passage} {generate_text(100 + n, 70)}" for n in range(200)]
    # Short suffixes give these texts pairwise similarities both above and below the threshold.
    texts += [
        f"{passage} {generate_text(400 + n, n)}" for n in (10, 20, 29, 30, 39, 40, 45)
    ]
    texts += [replace_words(text, 100, 240) for text in texts[:5]]
    rows = [
        *enumerate(texts),
        (7, texts[7]),
        (8, f"{passage} {generate_text(500, 12)}"),
    ]
    max_bucket_sizes = []
    original_proposals = near_dedup._proposals

    def spy_on_proposals(members, *args):
        max_bucket_sizes.append(
            max(row["count"] for row in members.groupBy("bucket").count().collect())
        )
        return original_proposals(members, *args)

    monkeypatch.setattr(near_dedup, "_proposals", spy_on_proposals)
    clusters = cluster_near_duplicates(
        create_documents(spark, rows), SimilarityConfig(cell=8, crowd=1)
    )
    assert dict(clusters.collect()) == brute_force_clusters(rows)
    assert max(max_bucket_sizes, default=0) <= 16


def test_handles_edge_case_rows(spark):
    long_text = generate_text(5, 60_000)
    words = [f"w{n}" for n in range(14)]
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two\tWORDS"),
        (6, "two"),
    ]
    rows += [
        (7, long_text),
        (8, replace_words(long_text, 59_000)),
        (9, generate_text(6)),
        (9, generate_text(6)),
    ]
    # A shingle overlap of 8/10 is exactly at the threshold; 6/8 is below it.
    rows += [
        (10, " ".join(words)),
        (11, " ".join(words[:12])),
        (12, " ".join(words[:10])),
    ]
    docs = create_documents(
        spark, [*rows, (None, generate_text(6)), (None, generate_text(6))]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [1, 4, 6, 7, 9, 10, 12, None, None]
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(create_documents(spark, [])).isEmpty()
