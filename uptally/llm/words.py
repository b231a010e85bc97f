"""Dictionary encoding of texts, so that per-word computations run once per distinct word."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. Text `i` is `spellings` at `codes[offsets[i]:offsets[i + 1]]`."""

    spellings: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> TokenizedTexts:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on ASCII whitespace. A null text has no words."""
        parts = pc.ascii_split_whitespace(texts.fill_null(""))
        words = parts.flatten()
        non_empty = pc.binary_length(words).to_numpy() > 0
        offsets = lengths_to_offsets(non_empty)[
            lengths_to_offsets(parts.value_lengths().to_numpy())
        ]
        return cls.of(words if non_empty.all() else words.filter(non_empty), offsets)

    def expand(self, values: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Map each word to its list in `values`; return the flattened lists and per-text offsets."""
        lists = values.take(self.codes)
        return lists.flatten().to_numpy(), lists.offsets.to_numpy()[
            self.offsets
        ].astype(np.int64)


class WordEncoder:
    """Encodes words as token ids, calling `encode` only on cache misses.

    The cache stops growing at `capacity` distinct words; uncached words are re-encoded on each call.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], capacity: int = 400_000
    ) -> None:
        self._encode, self._capacity = encode, capacity
        self._spellings = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        vocab = words.spellings.cast(pa.string())
        vocab_indices = (
            pc.index_in(self._spellings, value_set=vocab).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(vocab), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        cache_misses = vocab.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._spellings) + np.arange(
            len(cache_misses)
        )
        ids = pa.concat_arrays([self._ids, self._encode(cache_misses)])
        if len(self._spellings) < self._capacity:
            self._spellings, self._ids = (
                pa.concat_arrays([self._spellings, cache_misses]),
                ids,
            )
        return words.expand(ids.take(cache_indices))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def get_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def get_segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position in its segment, given the lengths of consecutive segments."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def hash_strings(strings: Iterable[str]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, map(str.encode, strings)), np.uint64)


def hash_string_array(strings: pa.Array) -> np.ndarray:
    """Hash a null-free Arrow array like `hash_strings`, without decoding its bytes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function with pseudorandom output."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def chain_hash(prefix: np.ndarray, element: np.ndarray) -> np.ndarray:
    """Hash a sequence by combining the hashes of its prefix and its last element."""
    return splitmix64_mix(prefix * np.uint64(0x9E3779B97F4A7C15) + element)
