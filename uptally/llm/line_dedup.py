"""Deduplicate lines across documents, keeping them in the earliest. Runs entirely in the JVM.

A line's dedup key is the line with ASCII whitespace trimmed and A-Z lowercased. Only key hashes
are compared, and each is pre-aggregated to one row before the shuffle, so a line shared by most
documents does not cause skew.
"""

from __future__ import annotations

import string
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    get,
    length,
    lit,
    lower,
    octet_length,
    percentile_approx,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from uptally.llm.line_runs import HASH_COLUMNS, LineHashIndex
from uptally.sources.files import Folder
from uptally.sources.workspace import materialize, new_scratch_path

MIN_KEY_LENGTH = 10


def deduplicate_lines(
    docs: DataFrame,
    min_length: int = MIN_KEY_LENGTH,
    num_batches: int = 4,
    counts: bool = True,
) -> DataFrame:
    """Keep lines whose key has `min_length`+ code points only in the lowest `doc_id` with that key.

    Returns `docs` with the remaining lines in `text`. If `counts` is true, also adds `n_lines`
    (before deduplication) and `n_dropped`, replacing any columns with those names. Other columns
    are preserved. The input is processed against a new `LineHashIndex` in `num_batches` ascending
    id ranges; the number of batches does not affect the result.

    Null or empty text counts as one empty line. Duplicates within the document that keeps a line
    are retained. Rows that share an id are treated as one document, and all are returned. Rows
    with a null id keep all their lines and do not affect others. Empty input gives empty output.
    """
    spark = docs.sparkSession
    lines = _hash_lines(docs, min_length)
    path = new_scratch_path(spark, "line-runs")
    index = LineHashIndex(spark, path)
    duplicates = [
        _find_duplicate_lines(lines.filter(in_batch), index)
        for in_batch in _id_range_filters(lines, num_batches)
    ]
    Folder(spark, path).discard_at_exit()
    return _remove_lines(docs, reduce(DataFrame.union, duplicates), counts)


def deduplicate_batch(
    docs: DataFrame,
    index: LineHashIndex,
    min_length: int = MIN_KEY_LENGTH,
    counts: bool = True,
) -> DataFrame:
    """Incremental `deduplicate_lines`: also drop lines that earlier batches recorded in `index`."""
    return _remove_lines(
        docs, _find_duplicate_lines(_hash_lines(docs, min_length), index), counts
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return `doc_id`, `version`, `place` (the line index) and the key hash for each line.

    `version` distinguishes different texts that share an id.
    """
    texts = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), xxhash64("text").alias("version"), "text"
    )
    lines = texts.select(
        "doc_id", "version", posexplode(_split_lines("text")).alias("place", "line")
    )
    trimmed = lines.withColumn("line", btrim("line", lit(string.whitespace)))
    eligible = trimmed.withColumn("length", length("line")).filter(
        col("length") >= min_length
    )
    # lower() is much faster than translate(), but on non-ASCII text it changes more than A-Z.
    key = when(col("length") == octet_length("line"), lower("line")).otherwise(
        translate("line", string.ascii_uppercase, string.ascii_lowercase)
    )
    hash_cols = [xxhash64(lit(name), "key").alias(name) for name in HASH_COLUMNS]
    hashed = eligible.withColumn("key", key).select(
        "doc_id", "version", "place", *hash_cols
    )
    return materialize(hashed, "lines")


def _id_range_filters(lines: DataFrame, num_batches: int) -> list[Column]:
    quantiles = [i / num_batches for i in range(num_batches)]
    starts = sorted(
        set(lines.agg(percentile_approx("doc_id", quantiles, 100)).first()[0] or [])
    )
    doc_id, unbounded = col("doc_id"), lit(True)
    return [
        (unbounded if start is None else doc_id >= start)
        & (unbounded if end is None else doc_id < end)
        for start, end in pairwise([None, *starts[1:], None])
    ]


def _find_duplicate_lines(lines: DataFrame, index: LineHashIndex) -> DataFrame:
    owners = index.claim(
        lines.groupBy(*HASH_COLUMNS).agg(F.min("doc_id").alias("doc_id"))
    )
    # Salt the join key with doc_id to distribute a common line's rows across all tasks.
    salted_key = col("high").bitwiseXOR(col("doc_id"))
    salted_owners = owners.withColumn("high", salted_key)
    return lines.withColumn("high", salted_key).join(
        salted_owners, [*HASH_COLUMNS, "doc_id"], "left_anti"
    )


def _remove_lines(docs: DataFrame, duplicates: DataFrame, counts: bool) -> DataFrame:
    dropped_positions = duplicates.groupBy("doc_id", "version").agg(
        collect_set("place").alias("lost")
    )
    rows = docs.select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("version"),
        struct("*").alias("row"),
    )
    joined = rows.join(dropped_positions, ["doc_id", "version"], "left").select(
        "row",
        _split_lines("row.text").alias("lines"),
        coalesce("lost", array()).alias("lost"),
    )
    retained_positions = array_except(sequence(lit(0), size("lines") - 1), "lost")
    retained_lines = transform(retained_positions, lambda pos: get("lines", pos))
    row = col("row").withField("text", array_join(retained_lines, "\n"))
    if counts:
        row = row.withField("n_lines", size("lines").cast("long"))
        row = row.withField("n_dropped", size("lost").cast("long"))
    return joined.select(row.alias("row")).select("row.*")


def _split_lines(text_col: str) -> Column:
    return split(coalesce(text_col, lit("")), "\n")
