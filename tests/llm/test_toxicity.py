"""Tests for the toxicity classifier: GRU gradients, window coverage and held-out accuracy."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import create_documents, replace_words, generate_text
from uptally.llm import gru, presets
from uptally.llm.toxicity import fit_toxicity, score_toxicity
from uptally.llm.window_classifier import TrainingSchedule

# Synthetic placeholders for abusive words.
INSULTS = ["grobnik", "grobnika", "zwerfel", "zwerfeln"]
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, replace_words(generate_text(n), n, by=INSULTS[n % 4] if n < 40 else "so"))
        for n in range(120)
    ]
    labels = [(n, int(n < 40)) for n in range(120)] + [
        (0, 0),
        (50, None),
        (None, 1),
        (999, 1),
    ]
    docs = create_documents(spark, [*rows, rows[0], (1000, None)])
    return fit_toxicity(
        docs,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        schedule=TrainingSchedule(steps=60),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {name: w.astype(float) for name, w in gru.init_weights(3, 2, rng).items()}
    weights["readout"] *= 10
    vectors = rng.normal(size=(4, 3))
    d_logits = np.array([1.0, -2.0])
    windows = np.array([[0, 3], [1, 0], [2, gru.PADDING], [1, gru.PADDING]])
    gradients, d_vectors = gru.ForwardPass(
        weights, vectors, windows, learning=True
    ).gradients(d_logits)
    for values, gradient in [
        *zip(weights.values(), gradients.values()),
        (vectors, d_vectors),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(
                    gru.ForwardPass(weights, vectors, windows).logits @ d_logits
                )
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_detects_unseen_toxic_word_variant_at_any_position(model):
    clean_text = generate_text(500, 90)
    texts = [
        replace_words(clean_text, position, by="GROBNIKS!") for position in range(90)
    ]
    scores, window_starts = model.scores(pa.array([*texts, clean_text]))
    assert scores[:-1].min() > 0.5 > scores[-1]
    assert all(
        start <= position < start + 32
        for position, start in enumerate(window_starts[:-1])
    )


def test_score_toxicity_handles_edge_cases(spark, model):
    long_text = generate_text(501, 50_000)
    rows = [
        (1, None),
        (2, " "),
        (3, long_text),
        (4, f"{long_text} zwerfel"),
        (5, "x" * 100_000),
    ]
    docs = create_documents(spark, [*rows, (None, "grobnik"), (6, "?!"), (6, "?!")])
    results = score_toxicity(docs, model).collect()
    assert len(results) == 8 and all(0 <= row.score <= 1 for row in results)
    assert {row.doc_id for row in results if row.score == 0} == {1, 2}
    assert {row.doc_id for row in results if row.score >= 0.5} == {4, None}


def test_model_without_training_data_scores_zero(spark):
    empty_df = create_documents(spark, [])
    untrained_model = fit_toxicity(empty_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert untrained_model.scores(pa.array(["grobnik"]))[0].tolist() == [0]
    assert untrained_model.scores(pa.array([None, ""]))[0].tolist() == [0, 0]
    assert score_toxicity(empty_df, untrained_model).isEmpty()


def test_sample_predictions_match_held_out_labels(spark, data_dir):
    sample_dir = str(data_dir / "sf0.1")
    scored_df = presets.toxicity_scores(spark, sample_dir)
    pdf = scored_df.join(
        presets.read_table(spark, sample_dir, "labels"), "doc_id"
    ).toPandas()
    assert (
        pdf.held_out == [zlib.crc32(str(n).encode()) % 5 == 0 for n in pdf.doc_id]
    ).all()
    positive_rates = pdf[pdf.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.02
