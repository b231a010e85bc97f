"""N-gram extraction for the language model.

N-grams are built from tokens that encode a word's spelling, case, punctuation and consecutive
repeat count. Every word is therefore predicted from the preceding ones, with an open vocabulary.

Set `NgramTokenizer.spelled` for a smaller, class-based model (Brown et al., 1992). A longer word's
token then encodes its length band instead of its spelling, and the word is drawn from a unigram
model of that band. Such a model is insensitive to the order of longer words from the same band.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from string import ascii_letters, digits, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from uptally.llm.words import (
    TokenizedTexts,
    chain_hash,
    hash_string_array,
    lengths_to_offsets,
    get_segment_ids,
    get_segment_positions,
)

LETTERS_PER_BAND, LAST_BAND = 4, 4
_START, _END = 0, 1
_WORD_CHARACTERS = r"\pL\pM\pN"


class NgramBatch(NamedTuple):
    """N-grams of a single order, with the text index, model and tokens of each."""

    order: int
    text: np.ndarray
    model: np.ndarray
    tokens: list[np.ndarray]


@dataclass(frozen=True)
class NgramTokenizer:
    """Builds n-grams. Words of up to `spelled` letters get their own token; if None, all do."""

    order: int = 3
    spelled: int | None = None

    def events(
        self,
        words: TokenizedTexts,
        languages: pa.Array,
        encode: Callable[[np.ndarray], np.ndarray] = np.asarray,
    ) -> Iterator[NgramBatch]:
        """Yield n-grams of each order for every token and end marker, then banded-word unigrams.

        Each token is a model-specific hash, optionally mapped through `encode`.
        """
        word_counts = np.diff(words.offsets)
        word_text_ids = get_segment_ids(word_counts)
        language_hashes = hash_string_array(languages)
        word_hashes, bands, word_tokens, punct_hashes = (
            feature.take(words.codes) for feature in self._traits(words)
        )

        token_offsets = lengths_to_offsets(1 + (punct_hashes != 0))
        word_positions = (
            token_offsets[:-1] + self.order * word_text_ids + self.order - 1
        )
        padded_lengths = np.diff(token_offsets[words.offsets]) + self.order
        tokens = np.full(padded_lengths.sum(), _START, np.uint64)
        tokens[word_positions] = word_tokens + _count_consecutive_repeats(
            word_hashes, word_text_ids
        )
        punctuated_indices = np.flatnonzero(punct_hashes != 0)
        tokens[word_positions[punctuated_indices] + 1] = punct_hashes[
            punctuated_indices
        ]
        tokens[padded_lengths.cumsum() - 1] = _END

        target_positions = np.flatnonzero(
            get_segment_positions(padded_lengths) >= self.order - 1
        )
        text_ids = get_segment_ids(padded_lengths - self.order + 1)
        model_ids, tokens = language_hashes[text_ids], encode(
            chain_hash(np.repeat(language_hashes, padded_lengths), tokens)
        )
        columns = [
            tokens[target_positions - lag] for lag in reversed(range(self.order))
        ]
        for order in range(1, self.order + 1):
            yield NgramBatch(order, text_ids, model_ids, columns[-order:])

        text_ids = word_text_ids[bands != 0]
        model_ids = chain_hash(bands[bands != 0], language_hashes[text_ids])
        yield NgramBatch(
            1,
            text_ids,
            model_ids,
            [encode(chain_hash(model_ids, word_hashes[bands != 0]))],
        )

    def _traits(self, words: TokenizedTexts) -> tuple[np.ndarray, ...]:
        """Return the word hash, length band, token and punctuation hash of each spelling.

        The band is 0 for words with their own token; the punctuation hash is 0 if there is none.
        """
        spellings = words.spellings
        has_punct = pc.invert(pc.utf8_is_alnum(spellings))
        punctuated = spellings.filter(has_punct)
        punct_hashes = np.zeros(len(spellings), np.uint64)
        punct_hashes[has_punct.to_numpy(zero_copy_only=False)] = _hash_punctuation(
            punctuated
        )
        spellings = pc.replace_with_mask(
            spellings, has_punct, _strip_punctuation(punctuated)
        )

        lowercased = pc.utf8_lower(spellings)
        lengths = pc.utf8_length(spellings).to_numpy()
        word_hashes = hash_string_array(lowercased)
        bands = (1 + np.minimum(lengths // LETTERS_PER_BAND, LAST_BAND)).astype(
            np.uint64
        )
        bands[lengths <= (np.inf if self.spelled is None else self.spelled)] = 0
        case_flags = [pc.not_equal(spellings, lowercased), pc.utf8_is_upper(spellings)]
        case_codes = sum(flag.cast(pa.uint64()).to_numpy() for flag in case_flags)
        return (
            word_hashes,
            bands,
            chain_hash(np.where(bands != 0, bands, word_hashes), case_codes),
            punct_hashes,
        )


def _hash_punctuation(words: pa.Array) -> np.ndarray:
    """Hash each word's punctuation, or return 0 for words without any.

    Trimming first leaves few distinct strings for the slow regex to process.
    """
    trimmed = pc.ascii_trim(words, ascii_letters + digits).dictionary_encode()
    punct_strings = pc.replace_substring_regex(
        trimmed.dictionary, f"[{_WORD_CHARACTERS}]+", ""
    )
    hashes = hash_string_array(punct_strings) * (
        pc.binary_length(punct_strings).to_numpy() > 0
    )
    return hashes[trimmed.indices.to_numpy()]


def _strip_punctuation(words: pa.Array) -> pa.Array:
    """Remove punctuation from each word. Most words only need trimming and skip the regex."""
    trimmed = pc.ascii_trim(words, punctuation)
    needs_regex = pc.invert(pc.ascii_is_alnum(trimmed))
    stripped = pc.replace_substring_regex(
        trimmed.filter(needs_regex), f"[^{_WORD_CHARACTERS}]+", ""
    )
    return pc.replace_with_mask(trimmed, needs_regex, stripped)


def _count_consecutive_repeats(
    word_hashes: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Count the identical words immediately preceding each word in its text."""
    is_run_start = np.ones(len(word_hashes), bool)
    is_run_start[1:] = (word_hashes[1:] != word_hashes[:-1]) | (
        text_ids[1:] != text_ids[:-1]
    )
    positions = np.arange(len(word_hashes), dtype=np.uint64)
    return positions - np.maximum.accumulate(positions * is_run_start)
