"""Tests for PII detection: base rules against reference regexes, and the span classifier.

All addresses, numbers and secrets in this module are synthetic.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpus import create_documents, generate_text
from uptally.llm import presets
from uptally.llm.boosting import BoostedTrees, fit_platt_scaling
from uptally.llm.pii import SpanClassifier, redact, replace_spans_with_tags
from uptally.llm.pii_candidates import BASE_KINDS, PREFILTER_PATTERN, find_base_spans
from uptally.llm.pii_examples import generate_synthetic_examples

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = (
    "a é @ . - + ( ) 1 25 256 007 x@y.z 1.2.3 4111111111111111 +123456789".split()
    + [" "]
)


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(char) for char in value if char.isdigit()]
        luhn = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 13 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, m)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def model(spark) -> SpanClassifier:
    return SpanClassifier.fit(generate_synthetic_examples(spark))


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert [span[:3] for span in find_base_spans(text)] == find_reference_spans(text)


def test_sample_spans_match_reference_and_clean_documents_have_none(spark, data_dir):
    sample_dir = str(data_dir / "sf0.01")
    docs = presets.read_table(spark, sample_dir, "documents")
    for row in presets.personal_data(spark, sample_dir).join(docs, "doc_id").collect():
        expected = [":".join(map(str, span)) for span in find_reference_spans(row.text)]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        for kind in BASE_KINDS:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
        assert set(expected) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(
            expected or re.search(r"(?i)\d{16}|token = ", row.text)
        )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Write to ann.lee [at] example [dot] org today", "Write to [EMAIL] today"),
        ("or bob at example dot com.", "or [EMAIL]."),
        ("Call (202) 555-0143, or 202-555-0188.", "Call [PHONE], or [PHONE]."),
        ("my phone is 2025550143", "my phone is [PHONE]"),
        (
            "SSN 000-12-3456 and IBAN DE89370400440532013000",
            "SSN [NATIONAL_ID] and IBAN [IBAN]",
        ),
        ("seen from 2001:db8::8a2e:370:7334 twice", "seen from [IP] twice"),
        ("paid with 4111 1111 1111 1112 then", "paid with [CARD] then"),
        ('password = "hunter2024!" ok', 'password = "[SECRET]" ok'),
        ("order number 2025550143 of 2024-03-15 at 12:30:05", None),
        ("commit 3f786850e387550fdab836ed7e6dc881de23001b in version 10.4.2", None),
        (
            "SPDX-License-Identifier: Apache-2.0, Copyright 2009-2019. Note: something",
            None,
        ),
        ("pi is 3.14159265358979 and ISBN 978-3-16-148410-1", None),
    ],
)
def test_classifier_uses_format_and_context(model, text, expected):
    assert replace_spans_with_tags(text, model.spans(text)) == (expected or text)


def test_precision_and_recall_on_held_out_examples(spark, model):
    examples = generate_synthetic_examples(spark, 800, seed=1).collect()
    expected = {
        (n, s.kind, s.start, s.end) for n, row in enumerate(examples) for s in row.spans
    }
    spans = [
        (n, span) for n, row in enumerate(examples) for span in model.spans(row.text)
    ]
    predicted, model_only = (
        {(n, *s[:3]) for n, s in spans if include_base or not s.base}
        for include_base in (True, False)
    )
    assert len(predicted & expected) > 0.95 * len(expected) and len(
        model_only & expected
    ) > 0.93 * len(model_only)
    flagged_texts = [examples[n].text for n, _ in spans]
    assert pc.all(pc.match_substring_regex(flagged_texts, PREFILTER_PATTERN)).as_py()


def test_boosting_learns_interaction_and_calibration_reflects_label_noise():
    rng = np.random.default_rng(0)
    features = rng.random((6000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6) ^ (rng.random(6000) < 0.1)
    margins = BoostedTrees.fit(features[:4000], labels[:4000], 20, 3).margins(
        features[4000:]
    )
    slope, intercept = fit_platt_scaling(margins, labels[4000:])
    probabilities = 1 / (1 + np.exp(-slope * margins - intercept))
    assert ((probabilities > 0.5) == labels[4000:]).mean() > 0.86
    assert probabilities[probabilities > 0.5].mean() == pytest.approx(0.9, abs=0.03)


def test_redact_handles_edge_cases(spark, model):
    long_text = f"{generate_text(1, 50_000)} {'a' * 200_000} {'7' * 9000}.1.1.1"
    cases = [
        (1, None, None, 0),
        (2, "", "", 0),
        (None, "😀 x@example.org", "😀 [EMAIL]", 1),
        (3, "a@10.0.0.1", "[EMAIL]", 2),
        (3, "a@10.0.0.1", "[EMAIL]", 2),
        (4, f"{long_text} 192.0.2.1", f"{long_text} [IP]", 1),
    ]
    docs = create_documents(spark, [case[:2] for case in cases])
    result = redact(docs, model)
    assert result.columns == [*docs.columns, "spans"]
    expected = [(doc_id, text, n_spans, "extra") for doc_id, _, text, n_spans in cases]
    assert_same_rows(
        result.selectExpr("doc_id", "text", "size(spans)", "pii"), expected
    )
    assert redact(create_documents(spark, []), model).isEmpty()
