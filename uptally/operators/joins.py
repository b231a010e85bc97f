"""Skew-tolerant joins and row expansion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence

COPIES_PER_CHUNK = 1000


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions.

    Every table grows with the installation, so no broadcast hint is used; Spark broadcasts a
    small side automatically. Otherwise it shuffles both sides, and splits a skewed partition only
    if neither shuffle is shared with another operator. An aggregation on the join key just before
    or after the join would share a shuffle and send the hot key to a single task. Adding a hash
    of the keys as an extra join key gives the join a partitioning that nothing else uses.

    For outer, semi and anti joins, put the skewed side on the left.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.hash(*join_keys)
    hashed_right = right.withColumn("_route", key_hash)
    return (
        left.withColumn("_route", key_hash)
        .join(hashed_right, [*join_keys, "_route"], how)
        .drop("_route")
    )


def flag_matches(left: DataFrame, right: DataFrame, flag_col: str) -> DataFrame:
    """Add `flag_col`, true for rows whose key is in `right`. Keys in `right` must be unique."""
    flagged_keys = right.withColumn(flag_col, lit(True))
    return skew_join(left, flagged_keys, right.columns, "left").fillna(
        {flag_col: False}
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times, distributing large counts across tasks in chunks."""
    offsets = sequence(lit(0), col(count_col) - 1, lit(COPIES_PER_CHUNK))
    chunks = df.filter(col(count_col) > 0).withColumn("_offset", explode(offsets))
    chunk_size = least(col(count_col) - col("_offset"), lit(COPIES_PER_CHUNK))
    repeated = chunks.hint("rebalance").withColumn(
        "_copy", explode(sequence(lit(1), chunk_size))
    )
    return repeated.drop(count_col, "_offset", "_copy")
