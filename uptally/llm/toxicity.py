"""Shuffle-free toxicity scoring of whole documents with a small recurrent network."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, xxhash64

from uptally.llm.tasks import Columns, map_chunks
from uptally.llm.window_classifier import (
    ModelConfig,
    TrainingSchedule,
    WindowClassifier,
)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    samples_per_class: int = 3000,
    max_text_length: int = 16_000,
    config: ModelConfig = ModelConfig(),
    schedule: TrainingSchedule = TrainingSchedule(),
) -> WindowClassifier:
    """Train on a bounded sample of the documents whose `toxic` label is 0 or 1.

    Samples the `samples_per_class` ids with the lowest hashes from each class, then drops texts
    over `max_text_length` characters. The sample is independent of row order. Null labels are
    ignored, and an id with multiple labels uses the maximum. `text` is the only feature.
    """
    deduped_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    matched_labels = deduped_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    non_toxic, toxic = (
        matched_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(samples_per_class)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", col("text").cast("string"))
    sampled_docs = texts.join(broadcast(non_toxic.union(toxic)), "doc_id")
    deduped_docs = sampled_docs.groupBy("doc_id", "toxic").agg(
        F.max("text").alias("text")
    )
    sample = (
        deduped_docs.filter(length("text") <= max_text_length)
        .toArrow()
        .sort_by("doc_id")
    )
    return WindowClassifier.fit(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), config, schedule
    )


def score_toxicity(docs: DataFrame, model: WindowClassifier) -> DataFrame:
    """Return each `doc_id` with the `score` (0 to 1) and `first_word` of its most toxic window.

    Every window of every text is scored, and ties go to the first window. Null or blank texts
    score 0. Each input row produces one output row, even with a null or duplicate id, so empty
    input gives empty output. Other columns are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        return chunk["doc_id"], *broadcast_model.value.scores(chunk["text"])

    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return map_chunks(texts, score_chunk, "doc_id long, score double, first_word long")
