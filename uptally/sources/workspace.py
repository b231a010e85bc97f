"""Scratch folders for intermediate results on the cluster's shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, struct

from uptally.sources.files import Folder

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_folders: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the session's checkpoint directory."""
    return f"{_shared_folder(spark).rstrip('/')}/uptally/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame for reuse or to truncate its lineage in a loop.

    The result is written as Parquet to a new folder on shared storage, so it survives executor loss
    and later joins are planned from its actual size. It is deleted on `release` or application exit.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    with _enable_shuffle_cleanup(spark):
        rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _scratch_folders[materialized_df] = Folder(spark, path)
    _scratch_folders[materialized_df].discard_at_exit()
    return materialized_df


def materialize_in_buckets(
    rows: DataFrame, label: str, key: str, buckets: int
) -> DataFrame:
    """Materialize a DataFrame bucketed by `key`, so grouping or joining on it avoids a shuffle.

    Each task writes one file per bucket it has rows for, so co-locate the input by `key`.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    table_name = f"uptally_{uuid.uuid4().hex}"
    rows.write.bucketBy(buckets, key).saveAsTable(
        table_name, format="parquet", path=path
    )
    materialized_df = spark.table(table_name)
    # Dropping an external table keeps its files, and the DataFrame already has the bucket spec.
    spark.sql(f"DROP TABLE {table_name}")
    _scratch_folders[materialized_df] = Folder(spark, path)
    _scratch_folders[materialized_df].discard_at_exit()
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete `materialize` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _scratch_folders.pop(df, None):
            folder.discard()


@contextmanager
def staged(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of a `with` block."""
    materialized_df = materialize(rows, label)
    try:
        yield materialized_df
    finally:
        release(materialized_df)


@contextmanager
def staged_with_values(
    rows: DataFrame, label: str, *columns: Column
) -> Iterator[tuple]:
    """Yield the `staged` DataFrame, followed by the set of distinct values of each of `columns`.

    The sets are computed during the write and collected to the driver, so use this only for
    low-cardinality columns, such as partition columns.
    """
    observation = Observation()
    # Wrap each value in a struct so that collect_set keeps nulls.
    aggs = {f"set_{i}": collect_set(struct(column)) for i, column in enumerate(columns)}
    observed_df = rows.observe(
        observation, *(agg.alias(name) for name, agg in aggs.items())
    )
    with staged(observed_df, label) as materialized_df:
        metrics = observation.get
        yield materialized_df, *({value for (value,) in metrics[name]} for name in aggs)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily clean up shuffle files after each write, without waiting for garbage collection."""
    if spark.conf.get(SHUFFLE_CLEANUP_CONF_KEY) == "true":
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF_KEY, "false")


def _shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="uptally-"))
    return spark.sparkContext.getCheckpointDir()
