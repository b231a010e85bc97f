"""Ranks, medians and top-N rows for groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log1p, signum

from uptally.operators.timeline import Timeline, with_running_values

# Values are bucketed into slices on a logarithmic scale, each about 0.4% wide.
SLICES_PER_LOG_UNIT = 256


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Count the rows equal to (`n`) and less than (`below`) each distinct value in a group."""
    counts = df.groupBy(*keys, value_col).agg(count("*").alias("n"))
    log_bucket = signum(value_col) * floor(
        log1p(F.abs(value_col)) * SLICES_PER_LOG_UNIT
    )
    ranked = with_running_values(
        counts, Timeline(keys, [value_col], log_bucket), totals={"up_to": col("n")}
    )
    return ranked.withColumn("below", col("up_to") - col("n")).drop("up_to")


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with the row number in `place`.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark pushes the limit down,
    so each task keeps only `n` rows per group before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)
