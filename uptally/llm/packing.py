"""Pack tokenized documents into fixed-length training sequences, splitting as few as possible.

Token ids are serialized as binary values of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from uptally.llm.bin_completion import pack_sizes
from uptally.llm.tasks import Columns, map_partitions, ship_library
from uptally.llm.token_ids import build_text_encoder
from uptally.llm.words import lengths_to_offsets, get_segment_ids, get_segment_positions
from uptally.sources.workspace import materialize, release

SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 1
_LENGTH_SORT_KEYS = [(name, "ascending") for name in ("length", "doc_id", "piece")]


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: Path | str,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each whole `text`, append `eos_token_id`, and split it if over `sequence_length`.

    `tokenizer_path` is a JSON file from the `tokenizers` library. Returns `doc_id`, `piece`
    (0-based), `start` (token offset in the document), `length` and `ids`; other columns are
    ignored. A null or empty text yields only `eos_token_id`. Every row is tokenized, even if its id
    is null or duplicated.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encode = build_text_encoder(tokenizer_broadcast.value)
        for chunk in chunks:
            token_ids, offsets = encode(chunk["text"])
            token_ids = np.insert(token_ids, offsets[1:], eos_token_id).astype("<u4")
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // sequence_length)
            row_indices = get_segment_ids(piece_counts)
            piece_indices = get_segment_positions(piece_counts)
            piece_lengths = np.minimum(
                doc_lengths[row_indices] - piece_indices * sequence_length,
                sequence_length,
            )
            buffers = [
                None,
                pa.py_buffer(lengths_to_offsets(piece_lengths) * token_ids.itemsize),
                pa.py_buffer(token_ids),
            ]
            serialized_ids = pa.Array.from_buffers(
                pa.large_binary(), len(row_indices), buffers
            )
            yield chunk["doc_id"].take(
                row_indices
            ), piece_indices, piece_indices * sequence_length, piece_lengths, serialized_ids

    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_partitions(texts, tokenize, schema)


def pack_pieces(
    pieces: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    pieces_per_task: int = 8192,
    max_search_steps: int = 200_000,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, leaving no gaps between pieces.

    `pieces` needs `doc_id`, `piece` and a `length` from 1 to `sequence_length`. Other columns are
    preserved, but any existing `sequence_id` or `offset` is replaced. Empty input gives an empty
    result.

    Pieces are hash-partitioned into batches of about `pieces_per_task`, each a representative
    sample of the lengths, and every batch is packed by bin completion. The least filled sequences
    of all batches are then repacked together, in progressively fewer batches until one remains. A
    search that exhausts `max_search_steps` keeps the best packing so far, which is never worse than
    best fit; no piece is ever dropped.

    The packing does not depend on row order, unless so many rows are duplicates or have a null id
    that their batch would overflow. Pieces are then partitioned by row position instead.
    """
    ship_library(pieces.sparkSession)
    materialized = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    num_batches = max(1, math.ceil(materialized.count() / pieces_per_task))
    batch_id = _batch_id(materialized, num_batches, 2 * pieces_per_task)
    placeholder_cols = {name: lit(0).cast("long") for name in ("sequence_id", "offset")}
    batched = materialized.withColumns(
        {"_lot": batch_id, **placeholder_cols, "_loose": lit(False)}
    )

    def pack_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by(_LENGTH_SORT_KEYS)
        bin_indices, offsets = _assign_bins(
            batch["length"].to_pylist(), sequence_length, max_search_steps
        )
        return _with_placements(
            batch,
            bin_indices * num_batches + batch["_lot"].to_numpy(),
            offsets,
            sequence_length,
        )

    def repack_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by(_LENGTH_SORT_KEYS)
        bin_indices, offsets = _assign_bins(
            batch["length"].to_pylist(), sequence_length, max_search_steps
        )
        sequence_ids = np.unique(batch["sequence_id"].to_numpy())
        if bin_indices.max() < len(sequence_ids):
            return _with_placements(
                batch, sequence_ids[bin_indices], offsets, sequence_length
            )
        return _with_placements(
            batch,
            batch["sequence_id"].to_numpy(),
            batch["offset"].to_numpy(),
            sequence_length,
        )

    packed = (
        batched.repartition(num_batches, "_lot")
        .groupBy("_lot")
        .applyInArrow(pack_batch, batched.schema)
    )
    finalized_dfs, remaining_batches = [], num_batches
    while remaining_batches > 1:
        packed = materialize(packed, "lots")
        release(materialized)
        finalized_dfs.append(packed.filter("NOT _loose"))
        underfilled = packed.filter("_loose")
        remaining_batches = max(
            1,
            min(
                remaining_batches // 2, math.ceil(underfilled.count() / pieces_per_task)
            ),
        )
        merged = underfilled.withColumn(
            "_lot", pmod("_lot", lit(remaining_batches))
        ).repartition(remaining_batches, "_lot")
        packed = merged.groupBy("_lot").applyInArrow(repack_batch, merged.schema)
    return reduce(lambda acc, df: acc.union(df), finalized_dfs, packed).drop(
        "_lot", "_loose"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces in offset order, returning `sequence_id`, `ids`, `doc_ids`, `offsets`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _batch_id(materialized: DataFrame, num_batches: int, max_batch_size: int) -> Column:
    batch_by_key = pmod(xxhash64("doc_id", "piece", "length"), lit(num_batches))
    if (
        num_batches == 1
        or materialized.groupBy(batch_by_key)
        .count()
        .filter(col("count") > max_batch_size)
        .isEmpty()
    ):
        return batch_by_key
    file_metadata = materialized.metadataColumn("_metadata")
    return pmod(
        xxhash64(file_metadata["file_name"], file_metadata["row_index"]),
        lit(num_batches),
    )


def _with_placements(
    batch: pa.Table, sequence_ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.Table:
    """Set `sequence_id` and `offset`, and flag the least filled sequence `_loose` unless full."""
    _, bin_indices = np.unique(sequence_ids, return_inverse=True)
    bin_loads = np.bincount(bin_indices, batch["length"].to_numpy())
    needs_repack = (bin_indices == bin_loads.argmin()) & (bin_loads.min() < capacity)
    for name, values in (
        ("sequence_id", sequence_ids),
        ("offset", offsets),
        ("_loose", needs_repack),
    ):
        batch = batch.drop_columns(name).append_column(name, [values])
    return batch


def _assign_bins(
    sizes: list[int], capacity: int, max_search_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index and offset within the bin. `sizes` must be sorted ascending."""
    if None in sizes or sizes[0] < 1 or sizes[-1] > capacity:
        raise ValueError(f"pieces must be from 1 to {capacity} tokens long")
    bins = pack_sizes(sizes, capacity, max_search_steps)
    item_counts = np.array([len(bin_items) for bin_items in bins])
    packed_sizes = np.fromiter(chain.from_iterable(bins), np.int64)
    bin_indices = get_segment_ids(item_counts)
    starts = lengths_to_offsets(packed_sizes)
    offsets = starts[:-1] - starts[lengths_to_offsets(item_counts)[bin_indices]]
    size_order = np.argsort(packed_sizes, kind="stable")
    return bin_indices[size_order], offsets[size_order]
