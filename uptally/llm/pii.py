"""PII detection and redaction using fixed rules plus boosted trees over high-recall candidates."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from uptally.llm.boosting import BoostedTrees, fit_platt_scaling
from uptally.llm.gru import sigmoid
from uptally.llm.pii_candidates import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_base_spans,
    find_candidate_spans,
    features,
)
from uptally.llm.pii_examples import generate_synthetic_examples
from uptally.llm.tasks import Columns, map_chunks, ship_library

# One in FOLDS annotated texts is held out from training to calibrate the scores.
FOLDS = 4
CANDIDATES_PER_BATCH = 4096
_REDACTION_SCHEMA = (
    "spans array<struct<kind:string, start:long, end:long, base:boolean, probability:double>>,"
    " redacted string"
)


@dataclass(frozen=True)
class SpanClassifier:
    """Boosted-tree classifier with Platt scaling and a probability threshold per PII kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        annotated_df: DataFrame,
        max_samples: int = 20_000,
        false_negative_cost: float = 2.0,
    ) -> SpanClassifier:
        """Train on up to `max_samples` candidates from `text`, labelled by ground-truth `spans`.

        A candidate is positive if it matches a span's `kind`, `start` and `end`. Each kind's
        threshold minimises cost on held-out texts, where one false negative costs as much as
        `false_negative_cost` false positives.
        """
        texts_df = annotated_df.select("text", "spans", xxhash64("text").alias("lot"))
        schema = (
            "lot long, kind string, start long, label boolean, features array<double>"
        )
        candidates_df = map_chunks(
            texts_df.where("text IS NOT NULL"), _label_candidates, schema
        )
        sample = (
            candidates_df.orderBy(xxhash64(*candidates_df.columns))
            .limit(max_samples)
            .toArrow()
        )
        held_out = sample["lot"].to_numpy() % FOLDS == 0
        if held_out.all() or not held_out.any():
            raise ValueError("too few annotated texts have candidates")
        feature_matrix, labels = (
            np.stack(sample["features"].to_numpy()),
            sample["label"].to_numpy(),
        )
        trees = BoostedTrees.fit(feature_matrix[~held_out], labels[~held_out])

        margins, labels = trees.margins(feature_matrix[held_out]), labels[held_out]
        slope, intercept = fit_platt_scaling(margins, labels)
        probs = sigmoid(slope * margins + intercept)
        kinds = sample["kind"].to_numpy()[held_out]
        thresholds = {
            kind: _min_cost_threshold(
                probs[kinds == kind], labels[kinds == kind], false_negative_cost
            )
            for kind in KINDS
        }
        return cls(trees, slope, intercept, thresholds)

    def spans(self, text: str) -> list[Span]:
        """Return all rule-based spans and accepted candidates, sorted by kind and then start.

        Overlapping candidates are resolved by longest span, then highest probability, then
        earliest start. Candidates fully covered by rule-based spans are dropped.
        """
        spans = find_base_spans(text)
        base_mask, accepted_mask = np.zeros((2, len(text)), bool)
        for span in spans:
            base_mask[span.start : span.end] = True
        for span in sorted(self._selected(text), key=_span_sort_key):
            span_slice = slice(span.start, span.end)
            if not base_mask[span_slice].all() and not accepted_mask[span_slice].any():
                accepted_mask[span_slice] = True
                spans.append(span)
        return sorted(
            spans, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
        )

    def _selected(self, text: str) -> Iterator[Span]:
        for candidates in batched(find_candidate_spans(text), CANDIDATES_PER_BATCH):
            margins = self.trees.margins(
                np.array([features(text, span) for span in candidates])
            )
            for span, prob in zip(
                candidates, sigmoid(self.slope * margins + self.intercept)
            ):
                if prob >= self.thresholds[span.kind]:
                    yield span._replace(probability=float(prob))


def redact(
    docs_df: DataFrame, model: SpanClassifier | None = None, spans: str | None = "spans"
) -> DataFrame:
    """Replace PII throughout each `text` with tags such as `[EMAIL]`.

    Unless `spans` is None, adds a column of that name with each span's `kind`, `start` and `end`
    in the original text, `base` flag (true if rule-based), and `probability`. An existing column
    of that name is overwritten; other columns are preserved. Overlapping spans are merged into
    one tag. If `model` is None, one is trained on the output of `generate_synthetic_examples`.

    Null or empty texts are unchanged and have no spans. Each input row produces one output row
    regardless of its other columns, so empty input gives empty output. Does not shuffle.
    """
    spark = docs_df.sparkSession
    ship_library(spark)
    model = model or SpanClassifier.fit(generate_synthetic_examples(spark))
    result_type = StructType.fromDDL(_REDACTION_SCHEMA)

    @arrow_udf(result_type)
    def redact_batch(texts: pa.Array) -> pa.Array:
        results: list[tuple] = [([], None)] * len(texts)
        for index in pc.indices_nonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        ).to_pylist():
            text = texts[index].as_py()
            if detected_spans := model.spans(text):
                results[index] = detected_spans, replace_spans_with_tags(
                    text, detected_spans
                )
        return pa.array(results, to_arrow_type(result_type))

    pii_df = docs_df.select(
        struct("*").alias("row"), redact_batch(col("text").cast("string")).alias("pii")
    )
    row = col("row").withField("text", coalesce("pii.redacted", "row.text"))
    row = row.withField(spans, col("pii.spans")) if spans else row
    return pii_df.select(row.alias("row")).select("row.*")


def replace_spans_with_tags(text: str, spans: list[Span]) -> str:
    parts, offset = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= offset:
            parts += [text[offset : span.start], f"[{span.kind.upper()}]"]
        offset = max(offset, span.end)
    return "".join([*parts, text[offset:]])


def _span_sort_key(span: Span) -> tuple:
    return span.start - span.end, -span.probability, span.start


def _label_candidates(chunk: pa.RecordBatch) -> Columns:
    rows = []
    for text, spans, text_hash in zip(*chunk.to_pydict().values()):
        ground_truth = {
            (span["kind"], span["start"], span["end"]) for span in spans or () if span
        }
        for span in find_candidate_spans(text):
            rows.append(
                (
                    text_hash,
                    span.kind,
                    span.start,
                    span[:3] in ground_truth,
                    features(text, span),
                )
            )
    text_hashes, kinds, starts, labels, feature_vectors = (
        zip(*rows) if rows else [()] * 5
    )
    return text_hashes, kinds, starts, labels, list(np.array(feature_vectors, float))


def _min_cost_threshold(
    probs: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the threshold with the lowest misclassification cost.

    Ties are broken by distance to the optimal threshold for perfectly calibrated probabilities.
    """
    bayes_threshold = 1 / (1 + false_negative_cost)
    thresholds = np.append(np.linspace(0.05, 0.95, 19), bayes_threshold)
    thresholds = thresholds[np.argsort(np.abs(thresholds - bayes_threshold))]
    predicted = probs >= thresholds[:, None]
    costs = (predicted & ~labels).sum(axis=1) + false_negative_cost * (
        ~predicted & labels
    ).sum(axis=1)
    return float(thresholds[costs.argmin()])
