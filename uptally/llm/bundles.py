"""Serialize many narrow records into one compressed Spark row (a bundle).

Shuffling one row per n-gram takes ten times the size of the text. Instead, each task packs all
records for the same shard into one row, using a columnar layout in which small integers compress
well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from uptally.llm.tasks import Columns, map_partitions
from uptally.llm.words import lengths_to_offsets

BUNDLES_SCHEMA = "shard int, kind int, records int, data array<binary>"
# Values at or above this threshold are stored separately, in eight bytes instead of three.
_LARGE = (1 << 24) - 1

# Equal-length columns of 64-bit values. They are deserialized as unsigned integers.
type Records = Sequence[np.ndarray]


def bundle_records(
    kind: int, shard_ids: np.ndarray, records: Iterable[np.ndarray]
) -> Columns:
    """Serialize records into one `BUNDLES_SCHEMA` row per shard, preserving their order."""
    counts = np.bincount(shard_ids.astype(np.int64))
    codec = pa.Codec("zstd")
    order = np.argsort(shard_ids.astype(np.min_scalar_type(len(counts))), kind="stable")
    nonempty_shards = np.flatnonzero(counts)
    data = [[] for _ in nonempty_shards]
    offsets = lengths_to_offsets(counts[nonempty_shards])
    for column in records:
        values = column.view(np.uint64)
        clipped = np.minimum(values, _LARGE, out=np.empty(len(values), np.uint32)).take(
            order
        )
        overflow_indices = np.flatnonzero(clipped == _LARGE)
        byte_planes = [
            ((clipped >> shift).astype(np.uint8), offsets) for shift in (0, 8, 16)
        ]
        for array, bounds in (
            *byte_planes,
            (
                values[order[overflow_indices]],
                np.searchsorted(overflow_indices, offsets),
            ),
        ):
            for buffers, (start, end) in zip(
                data, pairwise(bounds.tolist()), strict=True
            ):
                chunk = array[start:end]
                buffers.append(
                    codec.compress(chunk, asbytes=True) if chunk.any() else b""
                )
    return (
        nonempty_shards,
        np.full(len(nonempty_shards), kind),
        counts[nonempty_shards],
        data,
    )


def bundle_parts(kind: int, parts: Iterable[Records]) -> Columns:
    """Concatenate parts one column at a time and bundle them. The first column is the shard id."""
    columns = map(np.concatenate, zip(*parts, strict=True))
    return bundle_records(kind, next(columns), columns)


def map_shards(
    bundles_df: DataFrame,
    n_shards: int,
    func: Callable[[int, Iterator[tuple[int, Records]]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Repartition by shard and apply `func` to each shard's (kind, records) pairs in kind order."""
    shuffled_df = bundles_df.repartitionById(n_shards, "shard").sortWithinPartitions(
        "shard", "kind"
    )
    return map_bundles(shuffled_df, func, schema)


def map_bundles(
    bundles_df: DataFrame,
    func: Callable[[int, Iterator[tuple[int, Records]]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each consecutive group of same-shard bundles, deserializing them lazily."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            yield from func(shard, ((row["kind"], _opened(row)) for row in shard_rows))

    return map_partitions(bundles_df, process_partition, schema)


def iter_bundles_by_kind(*tables: pa.Table) -> Iterator[tuple[int, Records]]:
    """Yield the tables' bundles ordered by kind, deserializing them lazily."""
    rows = (table.slice(i, 1) for table in tables for i in range(len(table)))
    for kind, row in sorted(
        ((row["kind"][0].as_py(), row) for row in rows), key=itemgetter(0)
    ):
        yield kind, _opened(*row.to_pylist())


def concat_records(parts: Iterable[Records]) -> Records:
    return [np.concatenate(column) for column in zip(*parts, strict=True)]


def rebatch_records(
    parts: Iterable[Records], batch_size: int = 1 << 17
) -> Iterator[Records]:
    """Combine parts into batches of at least `batch_size` records; the last may be smaller."""
    pending, n_pending_records = [], 0
    for part in parts:
        pending.append(part)
        n_pending_records += len(part[0])
        if n_pending_records >= batch_size:
            yield concat_records(pending)
            pending, n_pending_records = [], 0
    if pending:
        yield concat_records(pending)


def _opened(row: dict) -> Records:
    n_records = row["records"]
    codec = pa.Codec("zstd")
    columns = []
    for *byte_planes, overflow_buffer in batched(row["data"], 4):
        value_bytes = np.zeros((n_records, 4), np.uint8)
        for byte_index, plane in enumerate(byte_planes):
            if plane:
                value_bytes[:, byte_index] = np.frombuffer(
                    codec.decompress(plane, n_records), np.uint8
                )
        values = value_bytes.view("<u4").ravel().astype(np.uint64)
        if overflow_buffer:
            overflow_indices = np.flatnonzero(values == _LARGE)
            values[overflow_indices] = np.frombuffer(
                codec.decompress(overflow_buffer, 8 * len(overflow_indices)), np.uint64
            )
        columns.append(values)
    return columns
