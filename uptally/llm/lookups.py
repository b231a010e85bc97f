"""Join wide text rows to narrow id tables, broadcasting where safe to avoid shuffling the text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# Maximum number of numeric values to broadcast; their hash table takes a few dozen megabytes.
MAX_BROADCAST_VALUES = 1_000_000


def broadcast_if_small(df: DataFrame, num_values: int | None = None) -> DataFrame:
    """Add a broadcast hint to a small, materialized numeric DataFrame; leave others to shuffle.

    Runs a count to estimate the size. If rows contain arrays, pass the total `num_values` instead.
    """
    num_values = df.count() * len(df.columns) if num_values is None else num_values
    return broadcast(df) if num_values <= MAX_BROADCAST_VALUES else df


def semi_join_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is in `ids`."""
    return _join_on_doc_id(docs, ids, "left_semi")


def anti_join_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is null or not in `ids`."""
    return _join_on_doc_id(docs, ids, "left_anti")


def _join_on_doc_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    lookup_ids = broadcast_if_small(ids.select("doc_id")).alias("listed")
    return docs.alias("docs").join(lookup_ids, expr("docs.doc_id = listed.doc_id"), how)
