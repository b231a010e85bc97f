"""Approximate counts of active issues and people, rolled up from monthly HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    when,
    xxhash64,
)

from uptally.functions.times import to_timestamp_ntz, month_of
from uptally.operators.joins import skew_join
from uptally.periods import Months
from uptally.sources.inputs import Inputs
from uptally.sources.tables import Table

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 kB.
SKETCH_BITS = 14


def summarize_activity(
    inputs: Inputs, target: str, months: Months | None = None
) -> DataFrame:
    """Write activity summaries for `months` (default: all) and return counts for the full table."""
    edits = inputs["changegroup"]
    if months is not None:
        created = col("created")
        edits = edits.filter(
            (created >= to_timestamp_ntz(months.start))
            & (created < to_timestamp_ntz(months.end))
        )
    issue_projects = inputs["issues"].selectExpr("id AS issueid", "project")
    # Hash the author name because HLL sketches ignore empty strings.
    author_hash = when(isnotnull("author"), xxhash64("author"))
    summaries = (
        skew_join(edits, issue_projects, "issueid")
        .groupBy("project", month_of("created").alias("month"))
        .agg(
            count("*").alias("edits"),
            hll_sketch_agg("issueid", SKETCH_BITS).alias("issues"),
            hll_sketch_agg(author_hash, SKETCH_BITS).alias("people"),
        )
    )
    table = Table(inputs.spark, target, ["month"])
    if months is None:
        table.overwrite(summaries)
    else:
        table.replace(summaries, months.partitions)
    return estimate_active_counts(table.read())


def estimate_active_counts(summaries: DataFrame) -> DataFrame:
    """Roll up activity per project at month, year and total grain.

    Edit counts are exact; distinct counts of issues and people are approximate.
    """

    def estimate_distinct(sketch_col: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch_col)).alias(
            f"active_{sketch_col}"
        )

    grains = "stack(3, 'month', month, 'year', trunc(month, 'year'), 'total', NULL)"
    return (
        summaries.selectExpr("*", f"{grains} AS (grain, period_start)")
        .groupBy("project", "grain", "period_start")
        .agg(
            F.sum("edits").alias("edits"),
            estimate_distinct("issues"),
            estimate_distinct("people"),
        )
    )
