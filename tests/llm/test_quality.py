"""Test the language model against reference Kneser-Ney, and the quality filter against labels."""

from __future__ import annotations

import math
import tracemalloc
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import get_physical_plan
from tests.llm.corpus import create_documents, generate_text
from uptally.llm import language_model, presets
from uptally.llm.bundles import iter_bundles_by_kind
from uptally.llm.key_table import HashTable
from uptally.llm.kneser_ney import FALLBACK_DISCOUNTS
from uptally.llm.language_model import LanguageModel
from uptally.llm.ngrams import NgramTokenizer
from uptally.llm.quality import classify_quality
from uptally.llm.tasks import map_cogroups, ship_library
from uptally.llm.words import TokenizedTexts
from uptally.sources import workspace


class ReferenceKneserNey:
    """Non-vectorized reference for interpolated modified Kneser-Ney over n-gram tuples."""

    def __init__(self, ngrams: list[tuple]) -> None:
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngrams)
        for order in range(len(ngrams[0]), 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            self.discounts[order] = FALLBACK_DISCOUNTS
            if all(n[frequency] for frequency in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                estimates = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
                self.discounts[order] = (
                    estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS
                )
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        counts = self.followers.get(ngram[:-1])
        if not counts:
            return lower_order_prob
        discounts = {
            token: self.discounts[len(ngram)][min(n, 3) - 1]
            for token, n in counts.items()
        }
        discounted_count = counts.get(ngram[-1], 0) - discounts.get(ngram[-1], 0)
        return (discounted_count + sum(discounts.values()) * lower_order_prob) / sum(
            counts.values()
        )


def read(text: str, max_word_length: float) -> tuple[list[tuple], list[tuple]]:
    """Return token trigrams and (length bucket, word) pairs for words over `max_word_length`."""
    tokens = ["<s>", "<s>"]
    long_words = []
    previous = None
    repeats = 0
    for word in text.split():
        letters = word.rstrip(".")
        term = letters.lower()
        bucket = min(len(letters) // 4, 4)
        previous, repeats = term, repeats + 1 if term == previous else 0
        case = (letters != term) + letters.isupper()
        tokens += [
            (term if len(term) <= max_word_length else bucket, case, repeats),
            *word[len(letters) :],
        ]
        long_words += [(bucket, term)] * (len(term) > max_word_length)
    tokens.append("</s>")
    return list(zip(tokens, tokens[1:], tokens[2:])), long_words


@pytest.mark.parametrize(("spelled", "hot_keys"), [(None, 0), (3, 200)])
def test_perplexities_match_reference_model(spark, spelled, hot_keys):
    train_texts = {
        "en": [generate_text(n) for n in range(30)],
        "de": [generate_text(40, 20)],
    }
    rows = [(0, text, lang) for lang, texts in train_texts.items() for text in texts]
    model = LanguageModel.fit(
        create_documents(spark, rows), NgramTokenizer(spelled=spelled)
    )
    texts = [generate_text(0), generate_text(99), "Unheard of zzz zzz zzz.", "a", ""]
    cases = list(enumerate((text, lang) for lang in train_texts for text in texts))
    docs = create_documents(
        spark, [(n, *case) for n, case in cases] + [(-1, "no model", "fr")]
    )
    actual = {
        row.doc_id: row.perplexity
        for row in model.perplexities(docs, hot_keys).collect()
    }

    assert actual[-1] is None
    for doc_id, (text, lang) in cases:
        train_data = [
            read(train_text, spelled or math.inf) for train_text in train_texts[lang]
        ]
        reference = ReferenceKneserNey(
            [ngram for ngrams, _ in train_data for ngram in ngrams]
        )
        ngrams, long_words = read(text, spelled or math.inf)
        log_prob = sum(math.log(reference.probability(ngram)) for ngram in ngrams)
        for bucket in {bucket for bucket, _ in long_words}:
            word_model = ReferenceKneserNey(
                [(w,) for _, pairs in train_data for b, w in pairs if b == bucket]
            )
            log_prob += sum(
                math.log(word_model.probability((w,)))
                for b, w in long_words
                if b == bucket
            )
        assert actual[doc_id] == pytest.approx(
            math.exp(-log_prob / (len(text.split()) + 1))
        )


def test_model_disk_usage_per_training_word_is_bounded(spark, tmp_path, monkeypatch):
    docs = create_documents(spark, [(n, generate_text(n, 2000)) for n in range(100)])
    ship_library(spark)
    monkeypatch.setattr(workspace, "_shared_folder", lambda _: str(tmp_path))
    LanguageModel.fit(docs)
    assert (
        0
        < sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 6 * 200_000
    )


def test_shard_loading_memory_per_ngram_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    words = np.random.default_rng(0).integers(0, 700, (100, 6000)).astype(str)
    model = LanguageModel.fit(
        create_documents(spark, list(enumerate(map(" ".join, words))))
    )
    shard = model.bundles.toArrow()
    assert model.sharding.shards == 1
    tracemalloc.start()
    try:
        list(language_model._score_shard(iter_bundles_by_kind(shard), model.sharding))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 120 * words.size


def test_repartitioning_count_slices_preserves_perplexity(spark, monkeypatch):
    original_counts = language_model._counts
    monkeypatch.setattr(language_model, "SLICE_GRAMS", 20)
    monkeypatch.setattr(
        language_model, "_counts", lambda *args: original_counts(*args).repartition(3)
    )
    train_texts = [generate_text(n) for n in range(30)]
    texts = [generate_text(n) for n in range(25, 35)]
    model = LanguageModel.fit(create_documents(spark, list(enumerate(train_texts))))
    assert (
        model.bundles.where(f"kind = {language_model._COUNTS}").count()
        > model.sharding.shards
    )

    reference = ReferenceKneserNey(
        [ngram for text in train_texts for ngram in read(text, math.inf)[0]]
    )
    scored_df = model.perplexities(create_documents(spark, list(enumerate(texts))))
    for row, text in zip(sorted(scored_df.collect()), texts, strict=True):
        log_prob = sum(
            math.log(reference.probability(ngram)) for ngram in read(text, math.inf)[0]
        )
        assert row.perplexity == pytest.approx(
            math.exp(-log_prob / (row.n_words + 1)), rel=1e-9
        )


@pytest.mark.parametrize("size", [0, 1, 2, 5000])
def test_hash_table_lookups_match_dict(size):
    random_keys = np.random.default_rng(0).integers(2**32, 2**63, 5000).tolist()
    keys = np.array([2**64 - 1, *range(3000), *random_keys], np.uint64)
    expected = {key: index + 0.5 for index, key in enumerate(keys[:size].tolist())}
    values, missing = HashTable(keys[:size], np.arange(size) + 0.5).find(keys)
    assert values.tolist() == [expected.get(key, 0) for key in keys.tolist()]
    assert missing.tolist() == [key not in expected for key in keys.tolist()]


def test_cogroup_does_not_shuffle_bucketed_input(spark):
    bucketed_df = workspace.materialize_in_buckets(spark.range(5), "numbers", "id", 2)
    sizes_df = map_cogroups(
        bucketed_df,
        spark.range(3),
        "id",
        lambda left, right: [[len(left) + len(right)]],
        "n long",
    )
    assert get_physical_plan(sizes_df).count("Exchange") == 1
    assert sorted(row.n for row in sizes_df.collect()) == [1, 1, 2, 2, 2]


def test_hot_key_splitting_batching_and_shard_replication_preserve_perplexity(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 200)
    monkeypatch.setattr(language_model, "LOT_BYTES", 2000)
    monkeypatch.setattr(language_model, "TASK_TEXT_BYTES", 50)
    train_texts = [generate_text(n) for n in range(30)]
    texts = [generate_text(n) for n in range(25, 35)]
    model = LanguageModel.fit(create_documents(spark, list(enumerate(train_texts))))
    docs = create_documents(spark, list(enumerate(texts, start=-5)))
    assert len(model.sharding.spreads) > 3
    assert len(language_model._split_into_batches(docs)[0]) == 3

    reference = ReferenceKneserNey(
        [ngram for text in train_texts for ngram in read(text, math.inf)[0]]
    )
    for row, text in zip(
        sorted(model.perplexities(docs, 20).collect()), texts, strict=True
    ):
        log_prob = sum(
            math.log(reference.probability(ngram)) for ngram in read(text, math.inf)[0]
        )
        assert row.perplexity == pytest.approx(
            math.exp(-log_prob / (row.n_words + 1)), rel=1e-9
        )


@pytest.mark.parametrize(
    ("reading", "in_bands"),
    [(NgramTokenizer(), []), (NgramTokenizer(spelled=3), [0, 0])],
)
def test_tokenizer_emits_events_for_every_token(reading, in_bands):
    words = TokenizedTexts.split(pa.array(["«Quoted», ok | ДЛИННОЕ", None]))
    *events_by_order, long_word_events = reading.events(words, pa.array(["ru", "ru"]))
    assert [np.bincount(events.text).tolist() for events in events_by_order] == [
        [7, 1]
    ] * 3
    assert long_word_events.text.tolist() == in_bands


def test_rejects_text_with_reordered_long_words(spark):
    # The phrases are synthetic; the last text is corrupted by reversing each phrase's word order.
    phrases = [
        "bakers knead dough",
        "pilots steer planes",
        "farmers grow wheat",
        "cats chase mice",
    ]
    samples = [Random(n).choices(phrases, k=20) for n in range(61)]
    samples.append([" ".join(reversed(phrase.split())) for phrase in samples[60]])
    docs = create_documents(
        spark, [(n, " and ".join(sample)) for n, sample in enumerate(samples)]
    )
    trusted_df = docs.where("doc_id < 60")
    results = {row.doc_id: row for row in classify_quality(docs, trusted_df).collect()}
    assert results[61].perplexity > 10 * results[60].perplexity
    assert results[60].keep and not results[61].keep


@pytest.mark.parametrize(("n_good", "distinct_junk"), [(40, 1), (400, 1600)])
def test_threshold_is_robust_when_one_third_of_rows_are_junk(
    spark, n_good, distinct_junk
):
    good_rows = [(generate_text(n, 40), "es") for n in range(n_good)]
    # Junk rows are deliberately corrupted text: either all duplicates or all distinct.
    seeds = [9000 + n % distinct_junk for n in range(4 * n_good)]
    junk_rows = [
        (generate_text(seed, 20).upper().replace(" ", "!! "), "es") for seed in seeds
    ]
    english_rows = [(generate_text(n, 5), "en") for n in range(7 * n_good)]
    docs = create_documents(
        spark, [(n, *row) for n, row in enumerate(good_rows + junk_rows + english_rows)]
    )
    classified_df = classify_quality(docs, docs.where(f"doc_id < {n_good}"))
    retained_ids = {
        row.doc_id for row in classified_df.where("keep AND lang = 'es'").collect()
    }
    assert retained_ids <= set(range(n_good)) and len(retained_ids) > 0.98 * n_good


def test_sample_classification_matches_labels(spark, data_dir):
    sample_dir = str(data_dir / "sf0.01")
    classified_df = presets.quality_perplexity(spark, sample_dir)
    labelled_df = classified_df.join(
        presets.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    held_out_pdf = labelled_df.where(
        "quality = 0 OR pmod(xxhash64(doc_id), 5) = 0"
    ).toPandas()
    keep_rates = held_out_pdf.groupby("quality").keep.mean()
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.05


def test_classify_quality_handles_edge_cases(spark):
    good_rows = [(n, generate_text(n)) for n in range(80)]
    # Junk rows are deliberately corrupted text.
    junk_rows = [
        (100, generate_text(100).upper().replace(" ", "!! ")),
        (101, "loba " * 90),
        (102, None),
    ]
    edge_cases = [
        (103, " \n"),
        (200, generate_text(200, 40_000)),
        (201, "x y", "xx"),
        (202, generate_text(202), None),
    ]
    docs = create_documents(
        spark,
        [
            *good_rows,
            *junk_rows,
            *edge_cases,
            good_rows[70],
            (None, generate_text(300)),
        ],
    )
    trusted_df = spark.createDataFrame(
        [(n,) for n in [*range(40), 0, None]], "doc_id long"
    )
    results = classify_quality(docs, trusted_df).collect()
    assert sorted(row.doc_id for row in results) == [
        row[0] for row in good_rows + junk_rows + edge_cases
    ]
    assert {row.doc_id for row in results if not row.keep} == {100, 101, 102, 103}
    assert {row.lang for row in results if row.threshold is None} == {"xx", ""}


def test_empty_input_returns_no_rows(spark):
    docs = create_documents(spark, [])
    assert classify_quality(docs, docs).isEmpty()
