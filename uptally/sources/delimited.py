"""Semicolon-delimited CSV I/O that preserves strings exactly and distinguishes null from empty."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_delimited(df: DataFrame, path: str) -> None:
    """Write CSV to a new folder with an uppercase header. Nulls are blank; empty strings are ""."""
    renamed = df.toDF(*(name.upper() for name in df.columns))
    # Values may contain line breaks, so the files are not splittable and must stay small.
    renamed.write.options(**CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=1_000_000).csv(
        path
    )


def read_delimited(
    spark: SparkSession, path: str, columns: Sequence[str], crlf: bool = False
) -> DataFrame:
    """Read `columns` as strings. The job fails if the header does not match them, ignoring case.

    `malformed` holds the raw record if it has too few or too many fields, and is null otherwise.
    """
    schema = ", ".join(f"{name} string" for name in [*columns, "malformed"])
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS,
        # With line separator auto-detection, Spark would also normalize line breaks inside values.
        lineSep="\r\n" if crlf else "\n",
        multiLine=True,
        enforceSchema=False,
        columnNameOfCorruptRecord="malformed",
        # Use a unique null sentinel, because by default Spark reads empty strings as null.
        nullValue=uuid.uuid4().hex,
    )
    return reader.csv(path)
