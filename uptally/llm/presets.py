"""Preset pipelines that run each operator on its full input table from a Parquet folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from uptally.llm import exact_search, neighbours, packing, pii, sentence_pieces
from uptally.llm.line_dedup import deduplicate_lines
from uptally.llm.main_text import extract_main_text
from uptally.llm.near_dedup import cluster_near_duplicates
from uptally.llm.pii_candidates import BASE_KINDS
from uptally.llm.quality import classify_quality
from uptally.llm.toxicity import fit_toxicity, score_toxicity
from uptally.llm.vocabularies import get_vocabulary_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def quality_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's perplexity and `keep` flag, training on those labelled good."""
    return classify_quality(
        read_table(spark, folder, "documents"), read_trusted_ids(spark, folder)
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster exact and near duplicates, identifying each cluster by its smallest document id."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's total and duplicate line counts and its deduplicated text's hash."""
    deduped_df = deduplicate_lines(read_table(spark, folder, "documents"))
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a network trained without the 20% `held_out` labels."""
    docs_df = read_table(spark, folder, "documents")
    labels_df = read_table(spark, folder, "labels")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    scores_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, labels_df.filter(~held_out))
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a hash of each document's rule-based PII spans, and a list of all spans."""

    def format_spans(spans_col: str) -> Column:
        entries = transform(
            spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    def count_base_spans(kind: str) -> Column:
        return size(F.filter("base", lambda span: span.kind == kind)).cast("long")

    redacted_df = pii.redact(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return redacted_df.withColumn(
        "base", F.filter("spans", lambda span: span.base)
    ).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return the position of each piece."""
    return packing.pack_pieces(
        tokenize_documents(read_table(spark, folder, "documents")).drop("ids")
    )


def exact_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 5 other embeddings by integer inner product for every 50th embedding."""
    vectors_df = exact_search.quantize_to_terms(read_table(spark, folder, "embeddings"))
    return exact_search.top_k(vectors_df.filter("vec_id % 50 = 0"), vectors_df, k=5)


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding among all other embeddings."""
    vectors_df = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, k=20
    )


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids, token count, and whether its text round-trips."""
    docs_df = read_table(spark, folder, "documents")
    encoded_df = sentence_pieces.encode(
        docs_df, get_vocabulary_path(PIECE_MODEL), verify=True
    )
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page, removing boilerplate."""
    return extract_main_text(read_table(spark, folder, "pages"))


def read_trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter("quality = 1").select("doc_id")


def tokenize_documents(docs_df: DataFrame) -> DataFrame:
    """Run `tokenize_into_pieces` with the word tokenizer and add a checksum of each piece's ids."""
    pieces_df = packing.tokenize_into_pieces(
        docs_df, get_vocabulary_path(WORD_TOKENIZER)
    )
    return pieces_df.withColumn("ids_crc32", crc32("ids"))


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")
