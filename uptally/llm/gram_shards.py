"""N-gram sharding and compact token encoding.

An n-gram's shard key, or *pivot*, is its second-to-last token. Its suffixes down to the bigram
have the same pivot, as do all n-grams that share a context with one of them. Sharding by pivot
therefore keeps nearly all smoothing and scoring local to a shard. To handle skew, a pivot too
frequent for one shard is salted with the last token, which *spreads* it over several shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
import pandas as pd

from uptally.llm.bundles import Records
from uptally.llm.key_table import HashTable
from uptally.llm.words import chain_hash, splitmix64_mix


@dataclass(frozen=True)
class Sharding:
    """The `frequent` tokens by descending count, with shard counts (`spreads`) for the hot keys."""

    shards: int
    frequent: np.ndarray
    spreads: np.ndarray

    def code(self, tokens: np.ndarray) -> np.ndarray:
        """Encode frequent tokens as their rank, which compresses well; others keep their hash."""
        ranks, is_rare = self._ranks.find(tokens)
        return np.where(is_rare, tokens, ranks)

    def is_spread(self, pivots: np.ndarray) -> np.ndarray:
        return pivots < len(self.spreads)

    def shard_of(self, tokens: Records) -> np.ndarray:
        pivots = get_pivots(tokens)
        hashes = splitmix64_mix(pivots) >> 1
        salted_indices = np.flatnonzero(self.is_spread(pivots))
        hashes[salted_indices] += (
            splitmix64_mix(tokens[-1][salted_indices])
            % self.spreads[pivots[salted_indices]]
        )
        return hashes % self.shards

    @cached_property
    def _ranks(self) -> HashTable:
        return HashTable(self.frequent, np.arange(len(self.frequent), dtype=np.uint32))


def get_pivots(tokens: Records) -> np.ndarray:
    """Return each n-gram's second-to-last token, or the only token of a unigram."""
    return tokens[-2:][0]


def iter_slices(tokens: Records, batch_size: int) -> Iterator[np.ndarray]:
    """Yield n-gram indices in batches of about `batch_size`, keeping each pivot in one batch.

    The indices are sorted by reversed context.
    """
    # NumPy radix-sorts 16-bit keys in linear time.
    keys = tokens[:-1] or tokens
    shifts = range(0, 64, 16)
    order = np.lexsort(
        [(key >> shift).astype(np.uint16) for key in keys for shift in shifts]
    )
    pivots = get_pivots(tokens)[order]
    starts = np.unique(np.searchsorted(pivots, pivots[::batch_size]))
    return (order[start:end] for start, end in pairwise([*starts, len(order)]))


def hash_ngrams(tokens: Records) -> np.ndarray:
    """Return a 64-bit hash of each n-gram, which `chain_hash` can extend by another token."""
    return reduce(chain_hash, tokens, np.ones(1, np.uint64))


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's group id and the index of one occurrence of each distinct key."""
    group_ids, unique_keys = pd.factorize(keys)
    indices = np.empty(len(unique_keys), np.int64)
    indices[group_ids] = np.arange(len(keys))
    return group_ids, indices


def factorize_runs(columns: Records) -> tuple[np.ndarray, np.ndarray]:
    """Return each record's run id and the start index of each run of consecutive equal records."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = reduce(
        np.logical_or, (column[1:] != column[:-1] for column in columns)
    )
    return is_run_start.cumsum() - 1, np.flatnonzero(is_run_start)
