"""Test token ids against the reference tokenizer and bin packing against exhaustive search."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import create_documents, generate_text
from uptally.llm import presets
from uptally.llm.bin_completion import best_fit_decreasing, lower_bound, pack_sizes
from uptally.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from uptally.llm.token_ids import build_text_encoder
from uptally.llm.vocabularies import get_vocabulary_path

FRAGMENTS = [*"aZéÀßİΣ.,!'s7 \n\t\x1c\x85\xa0́中😀", "word", "<|endoftext|>", "'ll"]


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    """Return the minimum bin count by minimizing (bin count, last bin load) for every subset."""
    best = [(0, capacity)]
    for subset in range(1, 1 << len(sizes)):
        prev_states = [
            (size, best[subset ^ 1 << n])
            for n, size in enumerate(sizes)
            if subset >> n & 1
        ]
        best.append(
            min(
                (n, load + s) if load + s <= capacity else (n + 1, s)
                for s, (n, load) in prev_states
            )
        )
    return best[-1][0]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(get_vocabulary_path(presets.WORD_TOKENIZER)))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 40) | st.integers(7, 19), max_size=11))
def test_bin_completion_is_optimal(sizes):
    bins = pack_sizes(sizes, 40, steps=10**6)
    assert sorted(chain(*bins)) == sorted(sizes) and all(
        sum(items) <= 40 for items in bins
    )
    assert lower_bound(sizes, 40) <= len(bins) == optimal_bin_count(sizes, 40)


def test_search_beats_best_fit_and_falls_back_at_step_limit():
    sizes = [51, 27, 26, 23, 23] * 60
    assert (
        len(best_fit_decreasing(sizes, 100)),
        len(pack_sizes(sizes, 100, steps=10**5)),
    ) == (110, 90)
    assert pack_sizes(sizes, 100, steps=5) == best_fit_decreasing(sizes, 100)


@pytest.mark.parametrize("name", [presets.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_fast_paths_match_reference_tokenizer(name):
    tokenizer_json = get_vocabulary_path(name).read_text("utf-8")
    encode = build_text_encoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
        | st.text(max_size=20)
    )
    def assert_ids_match(text):
        ids, _ = encode(pa.array([text]))
        assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids

    assert_ids_match()


def test_packs_all_sample_tokens_into_minimum_sequences(spark, data_dir, tokenizer):
    sf_dir = str(data_dir / "sf0.01")
    expected = []
    for doc in presets.read_table(spark, sf_dir, "documents").collect():
        ids = np.array(
            [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 4096)):
            piece_tokens = ids[start : start + 4096]
            expected.append(
                (doc.doc_id, piece, start, len(piece_tokens), zlib.crc32(piece_tokens))
            )
    pieces = presets.sequence_packing(spark, sf_dir).collect()
    sequence_lengths = defaultdict(int)
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= 4096
    assert len(sequence_lengths) == math.ceil(sum(sequence_lengths.values()) / 4096)


def test_edge_case_rows_round_trip_through_sequences(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 15),
        (4, "a " * 16),
        (5, generate_text(1, 3000)),
    ]
    rows += [(None, "no id"), (6, "twice"), (6, "twice")]
    pieces = tokenize_into_pieces(
        create_documents(spark, rows), get_vocabulary_path(presets.WORD_TOKENIZER), 16
    )
    packed = pack_pieces(
        pieces.selectExpr("*", "'extra' AS `offset`"), 16, pieces_per_task=100
    )
    actual = []
    for row in assemble_sequences(packed).collect():
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) <= 16
        actual += zip(
            row.doc_ids, map(np.ndarray.tolist, np.split(ids, row.offsets[1:]))
        )
    encoded = [(n, [*tokenizer.encode(text or "").ids, 1]) for n, text in rows]
    expected = [
        (n, ids[start : start + 16])
        for n, ids in encoded
        for start in range(0, len(ids), 16)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_identical_null_id_pieces_are_distributed_across_tasks(spark):
    pieces = spark.range(3000).selectExpr(
        "if(id < 1000, NULL, id) doc_id", "0 piece", "4L length"
    )
    packed = pack_pieces(pieces, 16, pieces_per_task=150).collect()
    assert len({(row.sequence_id, row.offset) for row in packed}) == len(packed) == 3000
    assert max(Counter(row.sequence_id % 20 for row in packed).values()) <= 300


def test_repacks_partial_sequences_across_tasks(spark):
    pieces = spark.range(1200).selectExpr("id doc_id", "0 piece", "1L length")
    packed = pack_pieces(pieces, 16, pieces_per_task=50).collect()
    assert sorted(row.doc_id for row in packed) == list(range(1200))
    offsets_by_sequence = defaultdict(list)
    for row in packed:
        offsets_by_sequence[row.sequence_id].append(row.offset)
    assert [sorted(offsets) for offsets in offsets_by_sequence.values()] == [
        list(range(16))
    ] * 75


def test_empty_input_returns_no_rows(spark):
    assert pack_pieces(
        presets.tokenize_documents(create_documents(spark, []))
    ).isEmpty()
