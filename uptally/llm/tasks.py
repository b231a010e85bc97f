"""Helpers for running Arrow and NumPy code in Spark tasks on size-bounded chunks of text."""

from __future__ import annotations

import ctypes
import io
import platform
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from uptally.session import sizes_within
from uptally.sources.files import Folder
from uptally.sources.workspace import new_scratch_path

CHUNK_BYTES = 2 << 20
# Estimated size of a row excluding its text. Bounds the rows per chunk when texts are very short.
ROW_OVERHEAD_BYTES = 512
# Limits for `use_small_batches`: bytes per Arrow batch and rows per Parquet reader batch.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 2 * CHUNK_BYTES,
    "spark.sql.parquet.columnarReaderBatchSize": 512,
}

type Columns = Sequence[pa.Array | np.ndarray | Sequence]

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition, passed as an iterator of chunks of about `CHUNK_BYTES`.

    `func` yields lists of columns. Texts are never split, so a long text makes its chunk larger.
    """
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk for batch in batches for chunk in _split_into_chunks(batch)
        ):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)
        _release_unused_memory()

    return df.mapInArrow(process_partition, spark_schema)


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply a stateless `func` to each chunk using `map_partitions`."""
    return map_partitions(df, lambda chunks: map(func, chunks), schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup by `key` and apply `func` to each cogroup. The caller must keep the groups small."""
    ship_library(left.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        result = pa.Table.from_arrays(
            list(func(left_group, right_group)), schema=arrow_schema
        )
        _release_unused_memory()
        return result

    return (
        left.groupBy(key)
        .cogroup(right.groupBy(key))
        .applyInArrow(process_cogroup, spark_schema)
    )


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that caps the session's batch sizes at `SMALL_BATCH_CONF`.

    Spark's defaults suit narrow rows. With text, thousands of rows are buffered several times on
    their way to Python, mostly in off-heap memory that the executor retains afterwards.
    """
    return sizes_within(spark, SMALL_BATCH_CONF)


def group_chunks_by_key(
    chunks: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup chunks that are sorted by an integer key into one batch per key."""
    pending: list[pa.RecordBatch] = []
    current_key = None
    for chunk in chunks:
        keys = chunk[key].to_numpy()
        for start, end in _find_run_bounds(keys):
            if pending and keys[start] != current_key:
                yield pa.concat_batches(pending)
                pending = []
            current_key = keys[start]
            pending.append(chunk.slice(start, end - start))
    if pending:
        yield pa.concat_batches(pending)


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, so they don't need it installed."""
    if spark.sparkContext in _contexts_with_library:
        return
    package = Path(__file__).parents[1]
    if package.is_dir():
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for source in sorted(package.rglob("*.py")):
                zip_file.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        folder = Folder(spark, new_scratch_path(spark, "library"))
        name = f"{uuid.uuid4().hex}.zip"
        folder.publish(name, archive.getvalue())
        folder.discard_at_exit()
        spark.sparkContext.addPyFile(f"{folder.path}/{name}")
    _contexts_with_library.add(spark.sparkContext)


def _release_unused_memory() -> None:
    """Return unused memory to the OS. Workers are reused, so it would count against the executor."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _split_into_chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    row_bytes = np.full(batch.num_rows, ROW_OVERHEAD_BYTES, np.int64)
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
    for start, end in _find_run_bounds(row_bytes.cumsum() // CHUNK_BYTES):
        yield batch.slice(start, end - start)


def _find_run_bounds(values: np.ndarray) -> Iterable[tuple[int, int]]:
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(values)]) if len(values) else ()
