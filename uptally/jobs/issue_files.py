"""Import and export issues as delimited text with day.month.year dates."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, struct, when

from uptally.functions.times import format_dmy, parse_dmy
from uptally.sources.delimited import read_delimited
from uptally.sources.tables import Table

COLUMNS = ("id", "pkey", "summary", "priority", "created", "duedate")


def format_for_export(issues: DataFrame) -> DataFrame:
    """Select the export columns and format the dates for `write_delimited`."""
    formatted_dates = {name: format_dmy(name) for name in ("created", "duedate")}
    return issues.select(*COLUMNS).withColumns(formatted_dates)


def ingest_issues(
    spark: SparkSession, files: str, target: str, crlf: bool = False
) -> DataFrame:
    """Ingest exported issues into a typed table and return all rows, including rejected ones.

    A row is `rejected` if the record is malformed or a non-null value fails to parse, such as a
    due date of 31 February; that value becomes null. The table is partitioned by `rejected`, and
    rejected rows keep their original text in the `raw` column. Set `crlf` for files with Windows
    line endings.
    """
    raw_df = read_delimited(spark, files, COLUMNS, crlf)
    typed_columns = {
        "id": col("id").try_cast("bigint"),
        "priority": col("priority").try_cast("int"),
        "created": parse_dmy("created"),
        "duedate": parse_dmy("duedate"),
    }
    cast_failures = (
        isnotnull(name) & value.isNull() for name, value in typed_columns.items()
    )
    flagged_df = raw_df.withColumns(
        {
            **typed_columns,
            "rejected": reduce(or_, cast_failures, isnotnull("malformed")),
            "raw": struct(*raw_df.columns),
        }
    ).withColumn("raw", when(col("rejected"), col("raw")))
    table = Table(spark, target, ["rejected"], gather=False)
    return table.overwrite(flagged_df.drop("malformed")).drop("raw")
