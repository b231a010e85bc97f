"""Shuffle-free SentencePiece encoding and decoding."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from uptally.llm.piece_model import SentencePieceModel
from uptally.llm.tasks import Columns, map_chunks, map_partitions
from uptally.llm.words import WordEncoder


def encode(docs_df: DataFrame, model: Path | str, verify: bool = False) -> DataFrame:
    """Return `doc_id` and the token `ids` of its full `text`, matching the `sentencepiece` library.

    If `verify` is set, adds a `round_trips` column indicating whether the ids decode to the
    original text. It is false if normalisation is lossy or the text contains the word boundary
    marker itself.

    Null or empty texts produce no ids. Each input row produces one output row, even if its
    `doc_id` is null or duplicated, so empty input gives empty output. Other columns are ignored.
    """
    model_broadcast = _broadcast_model(docs_df, model)

    def encode_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokenizer = _load(model_broadcast.value)
        encode_words = WordEncoder(tokenizer.segment)
        for chunk in chunks:
            texts = chunk["text"].fill_null("")
            flat_ids, offsets = encode_words(tokenizer.marked_words(texts))
            ids = pa.ListArray.from_arrays(offsets, flat_ids)
            columns = [chunk["doc_id"], ids]
            if verify:
                columns.append(
                    pc.equal(pa.array(tokenizer.decode(ids), texts.type), texts)
                )
            yield columns

    texts_df = docs_df.select(col("doc_id").cast("long"), col("text").cast("string"))
    schema = "doc_id long, ids array<int>" + (", round_trips boolean" if verify else "")
    return map_partitions(texts_df, encode_partition, schema)


def decode(encoded_df: DataFrame, model: Path | str) -> DataFrame:
    """Decode `ids` and return `doc_id` and `text`, with one output row per input row.

    A null or empty array decodes to an empty string. Control ids are skipped, null and
    out-of-range ids decode to the unknown token, and invalid UTF-8 bytes decode to the
    replacement character.
    """
    model_broadcast = _broadcast_model(encoded_df, model)
    return map_chunks(
        encoded_df.select(col("doc_id").cast("long"), col("ids").cast("array<bigint>")),
        lambda chunk: (
            chunk["doc_id"],
            _load(model_broadcast.value).decode(chunk["ids"]),
        ),
        "doc_id long, text string",
    )


def _broadcast_model(df: DataFrame, model: Path | str) -> Broadcast[bytes]:
    """Validate the model file by loading it on the driver, then broadcast its bytes."""
    model_bytes = Path(model).read_bytes()
    _load(model_bytes)
    return df.sparkSession.sparkContext.broadcast(model_bytes)


@lru_cache(maxsize=1)
def _load(model: bytes) -> SentencePieceModel:
    return SentencePieceModel(model)
