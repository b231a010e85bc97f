"""Test encoding and decoding against the sentencepiece library."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.comparing import assert_same_rows
from tests.llm.corpus import create_documents, generate_text
from uptally.llm import presets
from uptally.llm.piece_model import SentencePieceModel
from uptally.llm.sentence_pieces import decode, encode
from uptally.llm.vocabularies import get_vocabulary_path
from uptally.llm.words import WordEncoder

FRAGMENTS = [*"aaeinst =-.\n\t7é中😀▁", "  ", " " * 17, "the", "tion", "<s>", "<0x41>"]
# Fields appended to a model file override existing ones; these bytes set the type to unigram.
UNIGRAM_TYPE_OVERRIDE = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model_file():
    return get_vocabulary_path(presets.PIECE_MODEL)


def test_encode_and_decode_match_sentencepiece(model_file):
    model_bytes = model_file.read_bytes()
    model = SentencePieceModel(model_bytes)
    reference = SentencePieceProcessor(model_proto=model_bytes)
    encode_words = WordEncoder(model.segment, capacity=50)
    texts = st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join) | st.text(
        max_size=20
    )

    @settings(max_examples=300, deadline=None)
    @given(st.lists(texts, min_size=1, max_size=4))
    def check_batch(batch):
        flat_ids, offsets = encode_words(model.marked_words(pa.array(batch)))
        ids = pa.ListArray.from_arrays(offsets, flat_ids)
        assert ids.to_pylist() == [reference.encode(text) for text in batch]
        assert model.decode(ids) == [
            reference.decode(token_ids) or "" for token_ids in ids.to_pylist()
        ]

    check_batch()


def test_unigram_segmentation_matches_sentencepiece_best_path_score(model_file):
    model_bytes = model_file.read_bytes() + UNIGRAM_TYPE_OVERRIDE
    model = SentencePieceModel(model_bytes)
    reference = SentencePieceProcessor(model_proto=model_bytes)
    words = sorted({*generate_text(1, 300).split(), "the", "nation", "中😀é"})
    for word, ids in zip(
        words, model.segment(pa.array([f" {w}" for w in words])).to_pylist()
    ):
        best_ids = reference.nbest_encode(word, nbest_size=2)[0]
        assert sum(map(reference.get_score, ids)) == sum(
            map(reference.get_score, best_ids)
        )
        assert reference.decode(ids) == word


def test_each_trie_node_is_computed_once(model_file, monkeypatch):
    model = SentencePieceModel(model_file.read_bytes())
    computed_prefixes = []
    original_descend = model._descend

    def descend_spy(word, scores, last):
        computed_prefixes.extend(
            word[:end] for end in range(len(scores), len(word) + 1)
        )
        original_descend(word, scores, last)

    monkeypatch.setattr(model, "_descend", descend_spy)
    words = [" tested", " tea", " testing", " a", " test"]
    model.segment(pa.array(words))
    assert computed_prefixes == sorted(
        {word[: end + 1] for word in words for end in range(len(word))}
    )


def test_sample_encoding_matches_sentencepiece_and_round_trips(
    spark, data_dir, model_file
):
    sample_dir = str(data_dir / "sf0.01")
    reference = SentencePieceProcessor(model_file=str(model_file))
    docs = presets.read_table(spark, sample_dir, "documents")
    for row in (
        presets.sentencepiece_round_trip(spark, sample_dir)
        .join(docs, "doc_id")
        .collect()
    ):
        assert (row.ids, row.n_tokens) == (reference.encode(row.text), len(row.ids))
        assert row.round_trips


def test_edge_case_rows_round_trip(spark, model_file):
    rows = [
        (1, None),
        (2, ""),
        (3, "  two\n\nlines "),
        (None, "no id"),
        (4, "same"),
        (4, "same"),
    ]
    rows += [(5, generate_text(1, 50_000)), (6, "unbroken" * 10_000)]
    decoded_df = decode(encode(create_documents(spark, rows), model_file), model_file)
    assert_same_rows(decoded_df, [(doc_id, text or "") for doc_id, text in rows])
    assert encode(create_documents(spark, []), model_file).isEmpty()


def test_decode_handles_empty_special_and_invalid_ids(spark, model_file):
    invalid_byte_id = SentencePieceProcessor(model_file=str(model_file)).piece_to_id(
        "<0xFF>"
    )
    rows = [
        (1, None),
        (2, []),
        (3, [1, 2]),
        (4, [None, -1, 2**40]),
        (5, [invalid_byte_id]),
    ]
    decoded_df = decode(
        spark.createDataFrame(rows, "doc_id long, ids array<long>"), model_file
    )
    assert_same_rows(decoded_df, [(1, ""), (2, ""), (3, ""), (4, " ⁇ " * 3), (5, "�")])
