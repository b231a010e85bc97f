"""Perplexity-based quality filtering using per-language models trained on trusted text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_if,
    exp,
    expr,
    floor,
    greatest,
    lit,
    ln,
    percentile,
    pmod,
    when,
    xxhash64,
)

from uptally.llm.language_model import LanguageModel
from uptally.llm.lookups import semi_join_documents, anti_join_documents
from uptally.llm.ngrams import NgramTokenizer
from uptally.operators.joins import skew_join
from uptally.sources.workspace import materialize, release

# One in NUM_FOLDS trusted documents is held out to measure perplexity on unseen good text.
NUM_FOLDS = 5
# Minimum number of held-out texts needed to set a threshold without the corpus fallback. With N
# held-out texts, about one in N good texts scores worse than all of them.
MIN_HELD_OUT_DOCS = 50
# Perplexities are rounded up to this many log-scale bins per factor of e, so computing quantiles
# needs only a small histogram regardless of row count.
BINS_PER_NAT = 128


def classify_quality(
    docs_df: DataFrame,
    trusted_df: DataFrame,
    trusted_quantile: float = 0.995,
    corpus_quantile: float = 0.25,
    tolerance: float = 4.0,
    tokenizer: NgramTokenizer = NgramTokenizer(),
) -> DataFrame:
    """Return `doc_id`, `lang`, `n_words`, `perplexity`, the per-language `threshold`, and `keep`.

    `trusted_df` lists the `doc_id`s of good documents. Thresholds are computed from deduplicated
    texts outside the training set, so duplicates do not bias them. A language's threshold is the
    `trusted_quantile` of its held-out trusted texts. If there are fewer than `MIN_HELD_OUT_DOCS`,
    it is raised to at least `tolerance` times the `corpus_quantile` of all its texts, which
    assumes that this fraction of its distinct texts is good.

    Null or blank texts are rejected. A null language is treated as "". A language with no training
    or calibration data has no threshold, and its texts are kept. The threshold is inclusive.
    Rows with the same id produce one row, rows with a null id are dropped, and empty input gives
    empty output. Other columns are ignored.
    """
    held_out = pmod(xxhash64("doc_id"), lit(NUM_FOLDS)) == 0
    ids_df = trusted_df.select(col("doc_id").cast("long")).withColumn(
        "held_out", held_out
    )
    model = LanguageModel.fit(
        semi_join_documents(docs_df, ids_df.filter("NOT held_out")), tokenizer
    )
    scored_df = materialize(
        model.perplexities(docs_df).join(ids_df.distinct(), "doc_id", "left"), "scores"
    )
    release(model.bundles, model.hot)

    bin_edge = exp(floor(ln("perplexity") * BINS_PER_NAT + 1) / BINS_PER_NAT)
    trusted_threshold = percentile(when(col("held_out"), bin_edge), trusted_quantile)
    fallback = greatest(
        trusted_threshold, percentile(bin_edge, corpus_quantile) * tolerance
    )
    threshold = when(
        count_if("held_out") >= MIN_HELD_OUT_DOCS, trusted_threshold
    ).otherwise(fallback)
    per_language_df = (
        _exclude_training_texts(scored_df, docs_df)
        .groupBy("lang")
        .agg(threshold.alias("threshold"))
    )
    thresholds_df = materialize(per_language_df, "thresholds")
    keep = expr("n_words > 0 AND (perplexity <= threshold) IS NOT FALSE").alias("keep")
    joined_df = skew_join(scored_df, thresholds_df, "lang", "left")
    return joined_df.select(
        "doc_id", "lang", "n_words", "perplexity", "threshold", keep
    )


def drop_low_quality(docs_df: DataFrame, trusted_df: DataFrame) -> DataFrame:
    """Drop the rows of `docs_df` rejected by `classify_quality`, preserving all columns."""
    rejected_df = (
        classify_quality(docs_df, trusted_df).filter("NOT keep").select("doc_id")
    )
    return anti_join_documents(docs_df, materialize(rejected_df, "rejected"))


def _exclude_training_texts(scored_df: DataFrame, docs_df: DataFrame) -> DataFrame:
    """Deduplicate scored texts per language and drop any that appear in the training set.

    A remaining text is marked `held_out` if any of its duplicates is.
    """
    hashes_df = docs_df.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(
        F.min(xxhash64(col("text").cast("string"))).alias("content")
    )
    deduped_df = (
        scored_df.join(hashes_df, "doc_id")
        .filter("n_words > 0")
        .groupBy("lang", "content")
        .agg(
            F.min("perplexity").alias("perplexity"),
            bool_and("held_out").alias("held_out"),
        )
    )
    return deduped_df.filter("held_out IS NOT FALSE AND perplexity IS NOT NULL")
