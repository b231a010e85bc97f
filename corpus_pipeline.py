"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output and the input table directory.
All stages except the last preserve their input columns. See each stage's operator for how it
handles null texts and ids, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from uptally.llm import line_dedup, near_dedup, packing, pii, quality
from uptally.llm.presets import read_table, read_trusted_ids, tokenize_documents
from uptally.sources.workspace import materialize, release


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, using those trusted in `labels` as a per-language reference."""
    return quality.drop_low_quality(docs, read_trusted_ids(spark, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each line only in the first document containing it. Emptied documents are retained."""
    return _recompute_n_chars(line_dedup.deduplicate_lines(docs, counts=False))


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII (addresses, numbers and secrets) with placeholder tags."""
    return _recompute_n_chars(pii.redact(docs, spans=None))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into 4096-token sequences; return each piece's checksum and position."""
    return packing.pack_pieces(tokenize_documents(docs).drop("ids"))


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_each_copy),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet on shared storage."""
    return _run_stages(STAGES, spark, sf_dir)


def publish(spark: SparkSession, sf_dir: str, target: str) -> None:
    """Write the cleaned `documents` and the token id `sequences`, packed as in `run`."""
    docs = _run_stages(STAGES[:-1], spark, sf_dir)
    docs.write.parquet(f"{target}/documents.parquet")
    sequences = packing.assemble_sequences(
        packing.pack_pieces(tokenize_documents(docs))
    )
    sequences.write.parquet(f"{target}/sequences.parquet")


def _run_stages(stages: list[tuple], spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in stages:
        stage_input = docs
        docs = materialize(stage(spark, docs, sf_dir), name)
        release(stage_input)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
