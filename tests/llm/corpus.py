"""Builders for small test corpora. All words, addresses and numbers are synthetic."""

from __future__ import annotations

from pathlib import Path
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.comparing import assert_same_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally or add to their output.
CONFLICTING_COLUMNS = (
    "row lines lost line place version high low key node other class_id count words known weight "
    "pii score toxic ids piece length offset sequence_id vector rank block shard host path site "
    "content texts roles shared keep perplexity held_out _route"
).split()

_SYLLABLES = "ba de ki lo mu na pe ri so tu ve zo".split()
_STOP_WORDS = "the of a and to in".split()


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate random sentences from stop words and longer, rarer synthetic words."""
    rng, sentences = Random(seed), []
    while n_words > 0:
        length = min(n_words, rng.randint(5, 14))
        words = [
            (
                rng.choice(_STOP_WORDS)
                if rng.random() < 0.4
                else "".join(
                    rng.choices(_SYLLABLES, range(12, 0, -1), k=rng.randint(2, 3))
                )
            )
            for _ in range(length)
        ]
        sentences.append(" ".join(words).capitalize() + ".")
        n_words -= length
    return " ".join(sentences)


def replace_words(text: str, *indices: int, by: str = "changed") -> str:
    words = text.split()
    return " ".join(
        by if index in indices else word for index, word in enumerate(words)
    )


def create_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, lang]) tuples, adding `CONFLICTING_COLUMNS`."""
    padded_rows = [
        (doc_id, text, *(lang or ["en"]), None, None) for doc_id, text, *lang in rows
    ]
    return with_conflicting_columns(
        spark.createDataFrame(padded_rows, DOCUMENTS_SCHEMA).coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def assert_matches_sql(
    result: DataFrame, input_dir: Path, table: str, query: str
) -> None:
    path = input_dir / f"{table}.parquet"
    with duckdb.connect() as connection:
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        cursor = connection.execute(query)
        assert result.columns == [column[0] for column in cursor.description]
        assert_same_rows(result, cursor.fetchall())
