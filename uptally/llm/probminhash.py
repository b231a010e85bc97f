"""Weighted word shingles, probability Jaccard similarity, and signatures that estimate it.

See Ertl, "ProbMinHash: A Class of Locality-Sensitive Hash Algorithms for the (Probability)
Jaccard Similarity" (2020). If no shingle repeats, this reduces to standard Jaccard similarity.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from uptally.llm.words import (
    TokenizedTexts,
    chain_hash,
    hash_strings,
    lengths_to_offsets,
    get_segment_ids,
    splitmix64_mix,
)

PARITY_BITS = 4096


@dataclass(frozen=True)
class Shingles:
    """Weighted shingles for a batch of texts, in CSR layout.

    The slice `offsets[i]:offsets[i + 1]` selects text `i`'s sorted `hashes` and their occurrence
    counts in `weights`.
    """

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> Shingles:
        """Build lowercase shingles of `shingle_size` words. A shorter or empty text yields one."""
        words = TokenizedTexts.split(texts)
        lengths = np.diff(words.offsets)
        word_hashes = hash_strings(pc.utf8_lower(words.spellings).to_pylist())[
            words.codes
        ]
        padding = np.maximum(shingle_size - lengths, 0)
        word_hashes = np.insert(word_hashes, np.repeat(words.offsets[1:], padding), 0)
        hashes = word_hashes[: len(word_hashes) - shingle_size + 1]
        for shift in range(1, shingle_size):
            hashes = chain_hash(hashes, word_hashes[shift : shift + len(hashes)])

        bounds = pairwise(lengths_to_offsets(lengths + padding).tolist())
        hashes = np.concatenate(
            [np.sort(hashes[start : end - shingle_size + 1]) for start, end in bounds]
        )
        offsets = lengths_to_offsets(lengths + padding - shingle_size + 1)
        is_run_start = np.ones(len(hashes) + 1, bool)
        is_run_start[1:-1] = hashes[1:] != hashes[:-1]
        is_run_start[offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        return cls(
            hashes[run_starts[:-1]],
            np.diff(run_starts),
            np.searchsorted(run_starts, offsets),
        )

    def __getitem__(self, text: int) -> tuple[np.ndarray, np.ndarray]:
        text_slice = slice(self.offsets[text], self.offsets[text + 1])
        return self.hashes[text_slice], self.weights[text_slice]

    def digests(self) -> list[np.ndarray]:
        """Return a fingerprint of each text's weighted shingles, as two 64-bit halves."""
        weights = self.weights.astype(np.uint64)
        halves = (self.hashes, splitmix64_mix(self.hashes))
        return [
            np.add.reduceat(h * weights, self.offsets[:-1]).view(np.int64)
            for h in halves
        ]

    def parities(self) -> np.ndarray:
        """Return a parity bitmap per text, in which each distinct shingle flips one bit.

        The Hamming distance between bitmaps is a lower bound on the number of differing shingles.
        """
        num_texts = len(self.offsets) - 1
        bit_indices = (self.hashes % PARITY_BITS).view(np.int64)
        slots = get_segment_ids(np.diff(self.offsets)) * PARITY_BITS + bit_indices
        flip_counts = np.zeros(num_texts * PARITY_BITS, np.uint8)
        np.add.at(flip_counts, slots, np.uint8(1))
        return np.packbits(flip_counts & 1).reshape(num_texts, -1)

    def signatures(self, num_registers: int) -> np.ndarray:
        """Compute a ProbMinHash signature for each text.

        Each shingle arrives at random registers by a Poisson process whose rate is its weight, and
        each register stores 16 bits of its earliest shingle's hash. A shingle is pruned once its
        arrival time reaches its text's maximum register time, as it can no longer update any.
        """
        num_texts = len(self.offsets) - 1
        min_times = np.full(num_texts * num_registers, np.inf)
        signatures = np.zeros(num_texts * num_registers, np.uint16)
        hashes = self.hashes
        weights = self.weights
        text_ids = get_segment_ids(np.diff(self.offsets))
        last_times = np.zeros(len(hashes))
        num_arrivals = 0
        while len(hashes):
            # Only short texts need many arrivals, so later iterations sample them in batches.
            arrival_indices = np.arange(
                num_arrivals, num_arrivals + 1 + num_arrivals // 8, dtype=np.uint64
            )
            intervals, register_ids = arrivals(
                hashes, arrival_indices[:, None], num_registers
            )
            times = last_times + (intervals / weights).cumsum(axis=0)
            slots = text_ids * num_registers + register_ids
            np.minimum.at(min_times, slots.ravel(), times.ravel())
            is_min = min_times[slots] == times
            signatures[slots[is_min]] = np.broadcast_to(hashes, is_min.shape)[
                is_min
            ].astype(np.uint16)
            stop_times = min_times.reshape(num_texts, num_registers).max(axis=1)
            active = np.flatnonzero(times[-1] < stop_times[text_ids])
            hashes = hashes[active]
            weights = weights[active]
            text_ids = text_ids[active]
            last_times = times[-1][active]
            num_arrivals = num_arrivals + len(arrival_indices)
        return signatures.reshape(num_texts, num_registers)


def arrivals(
    hashes: np.ndarray, arrival_indices: np.ndarray, num_registers: int
) -> tuple[np.ndarray, ...]:
    """Return the Exp(1) inter-arrival time and the register for each shingle's n-th arrival."""
    random_bits = chain_hash(arrival_indices + np.uint64(1), hashes)
    intervals = -np.log(((random_bits >> 32).view(np.int64) + 0.5) * 2.0**-32)
    return intervals, ((random_bits & 0xFFFFFFFF) * num_registers >> 32).view(np.int64)


def similarity_upper_bound(
    num_differing: np.ndarray, shingle_counts: np.ndarray, total_weights: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the similarity of text pairs differing in `num_differing` shingles.

    `shingle_counts` (distinct shingles) and `total_weights` have one row per side of the pair.
    If a and b are each side's odds of sampling a shingle that the other lacks, the similarity is
    at most 1 / (1 + a + b), with equality if no shingle repeats.
    """
    num_shared = np.minimum(
        (shingle_counts.sum(axis=0) - num_differing) / 2, shingle_counts.min(axis=0)
    )
    num_exclusive = shingle_counts - num_shared
    with np.errstate(divide="ignore"):
        return 1 / (1 + (num_exclusive / (total_weights - num_exclusive)).sum(axis=0))


def probability_jaccard(
    left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...]
) -> float:
    """Compute the probability Jaccard similarity of two weighted shingle sets.

    This is the sum over shared shingles i of 1 / sum over all j of max(x_j / x_i, y_j / y_i).
    After sorting by x / y, the maximum is the second term for j <= i and the first for j > i.
    """
    (left_hashes, left_weights), (right_hashes, right_weights) = left, right
    indices = np.minimum(
        np.searchsorted(right_hashes, left_hashes), len(right_hashes) - 1
    )
    is_shared = right_hashes[indices] == left_hashes
    x = left_weights[is_shared]
    y = right_weights[indices[is_shared]]
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    x_suffix_sums = left_weights.sum() - x.cumsum()
    y_prefix_sums = right_weights.sum() - y.sum() + y.cumsum()
    return float((1 / (x_suffix_sums / x + y_prefix_sums / y)).sum())
