"""Token ids from a `tokenizers` file, with a cost that scales with distinct words, not text size."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from uptally.llm.words import WordEncoder, TokenizedTexts

type TextEncoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_TRAILING_PUNCTUATION = ".,;:!?"
# Byte-level vocabularies map unprintable bytes to code points starting at 256.
_UNPRINTABLE_BYTES = (
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
)
_BYTE_SYMBOLS = {byte: 256 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)}
_PROBE_TEXT = " One  word,\tor\n\n2 more\r\n\x0b\x0c's " + " ".join(
    f"{letter}a{letter}{suffix}"
    for letter in _LATIN_LETTERS
    for suffix in ("", *_TRAILING_PUNCTUATION, "?!")
)


def build_text_encoder(tokenizer_json: str) -> TextEncoder:
    """Build a function that encodes texts as a flat array of token ids and per-text offsets.

    Selects the fastest of three strategies that matches the tokenizer's output on a probe text. If
    the tokenizer ignores whitespace, each distinct word is encoded once. If it also ignores case
    and tokenizes trailing punctuation separately, Latin words go directly to its model.
    """
    tokenizer = _load(tokenizer_json)

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_full_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = _to_id_list_array(map(encode_text, texts.fill_null("").to_pylist()))
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()

    def encode_by_word(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return word_encoder(TokenizedTexts.split(texts))

    def encode_by_part(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts.split(texts)
        ids, offsets = part_encoder(_split_trailing_punctuation(words.spellings))
        return words.expand(pa.ListArray.from_arrays(offsets, ids))

    def encode_part(part: str, is_latin: bool) -> list[int]:
        if not is_latin:
            return encode_text(part)
        if not part.isascii():
            part = part.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
        return [token.id for token in tokenize(part)]

    tokenize = tokenizer.model.tokenize
    word_encoder = WordEncoder(
        lambda words: _to_id_list_array(map(encode_text, words.to_pylist()))
    )
    part_encoder = WordEncoder(
        lambda parts: _to_id_list_array(
            map(encode_part, parts.to_pylist(), _is_latin(parts).to_pylist())
        )
    )
    encoders = (encode_by_part, encode_by_word, encode_full_texts)
    return next(
        fn
        for fn in encoders
        if fn(pa.array([_PROBE_TEXT]))[0].tolist() == encode_text(_PROBE_TEXT)
    )


def _split_trailing_punctuation(words: pa.Array) -> TokenizedTexts:
    """Split Latin words into (lowercase word, trailing punctuation) and others into (word, "")."""
    stripped = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    is_latin = _is_latin(stripped)
    base_words = pc.if_else(is_latin, pc.utf8_lower(stripped), words)
    suffixes = pc.if_else(is_latin, pc.utf8_ltrim(words, _LATIN_LETTERS), "")
    interleaved_indices = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
    parts = pa.concat_arrays([base_words, suffixes]).take(interleaved_indices)
    return TokenizedTexts.of(parts, 2 * np.arange(len(words) + 1))


def _is_latin(words: pa.Array) -> pa.Array:
    return pc.match_substring_regex(words, f"^[{_LATIN_LETTERS}]+$")


def _to_id_list_array(id_lists: Iterable[list[int]]) -> pa.ListArray:
    flat_ids, offsets = [], [0]
    for ids in id_lists:
        flat_ids += ids
        offsets.append(len(flat_ids))
    return pa.ListArray.from_arrays(offsets, pa.array(flat_ids, pa.int32()))


def _load(tokenizer_json: str) -> Tokenizer:
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
