"""SentencePiece vocabulary and Viterbi segmentation that reuses work across common word prefixes.

For a unigram model, the best path maximises the sum of piece scores. BPE scores are merge
priorities, so their sum is meaningless. However, a piece sequence is a valid BPE tokenization if
and only if each adjacent pair, re-encoded in isolation, yields the same pair (Berglund and van der
Merwe, "Formalizing BPE Tokenization", 2023). Disallowing all other transitions leaves a single
path to each prefix, so the same forward pass gives exact encodings for both model types.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from uptally.llm.words import TokenizedTexts, lengths_to_offsets

WORD_BOUNDARY_MARKER = "▁"
# Field numbers and enum values from the model file's protobuf schema.
_PIECES, _TRAINER, _PIECE_TYPE, _MODEL_TYPE = 1, 2, 3, 3
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
# Unknown characters: the penalty subtracted from the minimum piece score, and the decoded text.
_UNKNOWN_PENALTY, _UNKNOWN_TEXT = 10.0, " ⁇ "


class SentencePieceModel:
    """SentencePiece encoder and decoder. Uses a space as the word boundary marker internally."""

    def __init__(self, model_proto: bytes) -> None:
        self._processor = processor = SentencePieceProcessor(model_proto=model_proto)
        piece_types, model_type = _piece_kinds_and_model_type(model_proto)
        pieces = [
            processor.id_to_piece(piece_id).replace(WORD_BOUNDARY_MARKER, " ")
            for piece_id in range(len(piece_types))
        ]
        self._ids = {
            piece: i for i, piece in enumerate(pieces) if piece_types[i] == _NORMAL
        }
        if model_type not in (_UNIGRAM, _BPE) or set(piece_types) - {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        }:
            raise ValueError(
                "only unigram and BPE models without user-defined pieces can be used"
            )
        if any(" " in piece.lstrip(" ") for piece in self._ids):
            raise ValueError("the model has pieces that reach across words")

        self._scores = {
            piece: processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        suffixes = (
            piece[start:] for piece in self._ids for start in range(1, len(piece) - 1)
        )
        self._endings = dict.fromkeys(suffixes, -math.inf) | self._scores
        self._may_follow = (
            lru_cache(1 << 18)(self._stay_apart) if model_type == _BPE else None
        )

        self._byte_ids = {
            int(piece[3:5], 16): i
            for i, piece in enumerate(pieces)
            if piece_types[i] == _BYTE
        }
        surfaces = [
            piece.encode() if piece_type == _NORMAL else b""
            for piece, piece_type in zip(pieces, piece_types)
        ]
        surfaces[processor.unk_id()] = _UNKNOWN_TEXT.encode()
        for byte, piece_id in self._byte_ids.items():
            surfaces[piece_id] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._surface_sizes = pc.binary_length(self._surfaces).to_numpy()
        adds_dummy_prefix = processor.normalize("a").startswith(WORD_BOUNDARY_MARKER)
        self._opens_with_added_mark = np.array(
            [adds_dummy_prefix and piece[0] == " " for piece in pieces]
        )

    def marked_words(self, texts: pa.Array) -> TokenizedTexts:
        """Apply the model's normalisation and split before each run of word boundary markers."""
        normalized = [
            self._processor.normalize(text or "")
            .replace(WORD_BOUNDARY_MARKER, " ")
            .encode()
            for text in texts.to_pylist()
        ]
        joined = b"".join(normalized)
        text_offsets = lengths_to_offsets(np.fromiter(map(len, normalized), np.int64))
        is_marker = np.frombuffer(joined, np.uint8) == ord(" ")
        is_boundary = np.zeros(len(joined) + 1, bool)
        is_boundary[1:-1] = is_marker[1:] & ~is_marker[:-1]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(joined)]
        words = pa.Array.from_buffers(pa.large_string(), len(word_offsets) - 1, buffers)
        return TokenizedTexts.of(words, np.searchsorted(word_offsets, text_offsets))

    def segment(self, words: pa.Array) -> pa.ListArray:
        """Return the piece ids for each distinct word, including its boundary markers.

        Processing words in sorted order is a depth-first traversal of their trie. `scores` and
        `last_pieces` hold the best path's score and last piece for each node from the root down,
        so each word only computes the nodes beyond its common prefix with the previous word.
        """
        order = pc.sort_indices(words).to_numpy()
        scores, last_pieces, prev_word = [0.0], [""], ""
        encoded: list = [None] * len(words)
        for index, word in zip(order.tolist(), words.take(order).to_pylist()):
            prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            del scores[prefix_len + 1 :], last_pieces[prefix_len + 1 :]
            self._descend(word, scores, last_pieces)
            encoded[index], prev_word = self._trace_back(last_pieces), word
        return pa.array(encoded, pa.list_(pa.int32()))

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of ids to text. Null and out-of-range ids are treated as unknown."""
        unk_id = self._processor.unk_id()
        flat_ids = ids.flatten().fill_null(unk_id).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)), flat_ids, unk_id
        )
        content = memoryview(self._surfaces.take(flat_ids).buffers()[2])
        piece_offsets = lengths_to_offsets(self._surface_sizes[flat_ids])
        text_offsets = piece_offsets[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        starts = text_offsets[:-1].copy()
        ends = text_offsets[1:]
        non_empty = starts < ends
        first_visible = np.searchsorted(piece_offsets, starts[non_empty], "right") - 1
        starts[non_empty] += self._opens_with_added_mark[flat_ids[first_visible]]
        return [
            str(content[start:end], "utf-8", "replace")
            for start, end in zip(starts, ends)
        ]

    def _descend(self, word: str, scores: list[float], last_pieces: list[str]) -> None:
        """Extend the Viterbi forward pass in place from the cached prefix to the end of `word`."""
        suffix_scores = self._endings
        is_valid_transition = self._may_follow
        for end in range(len(scores), len(word) + 1):
            start = end - 1
            best_score, best_piece = -1e300, word[start]
            piece = best_piece
            score = suffix_scores.get(best_piece, self._unknown_score)
            while score is not None:
                path_score = scores[start] + score
                if path_score >= best_score and (
                    is_valid_transition is None
                    or is_valid_transition(last_pieces[start], piece)
                ):
                    best_score, best_piece = path_score, piece
                    if is_valid_transition:
                        break
                if not start:
                    break
                start -= 1
                piece = word[start:end]
                score = suffix_scores.get(piece)
            scores.append(best_score)
            last_pieces.append(best_piece)

    def _trace_back(self, last_pieces: list[str]) -> list[int]:
        ids: list[int] = []
        end = len(last_pieces) - 1
        while end:
            piece = last_pieces[end]
            end -= len(piece)
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in reversed(piece.encode()))
            elif not ids or ids[-1] != self._processor.unk_id():
                ids.append(self._processor.unk_id())
        ids.reverse()
        return ids

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether BPE (highest score first, leftmost on ties) reproduces the two pieces."""
        symbols = list(left + right)
        while len(symbols) > 1:
            merge_scores = [
                self._scores.get(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
            ]
            if (best_score := max(merge_scores)) == -math.inf:
                break
            index = merge_scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == ([left, right] if left else [right])


def _piece_kinds_and_model_type(model_proto: bytes) -> tuple[list[int], int]:
    piece_types, model_type = [], _UNIGRAM
    for field_number, value in _iter_protobuf_fields(model_proto):
        if field_number == _PIECES:
            piece_types.append(
                dict(_iter_protobuf_fields(value)).get(_PIECE_TYPE, _NORMAL)
            )
        elif field_number == _TRAINER:
            model_type = dict(_iter_protobuf_fields(value)).get(_MODEL_TYPE, model_type)
    return piece_types, model_type


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, raw value) pairs from a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]
