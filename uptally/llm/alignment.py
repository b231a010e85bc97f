"""Longest common subsequence (LCS) in linear space (Hirschberg, 1975)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np


def lcs_indices(sequence: Sequence[int], other: Sequence[int]) -> list[int]:
    """Return the indices in `sequence` of a longest common subsequence with `other`."""
    common_values = set(sequence) & set(other)
    if not common_values:
        return []
    indices = [i for i, value in enumerate(sequence) if value in common_values]
    first = np.array([sequence[i] for i in indices])
    second = np.array([value for value in other if value in common_values])
    return [indices[i] for i in _align(first, second, 0)]


def _align(first: np.ndarray, second: np.ndarray, offset: int) -> Iterator[int]:
    prefix_len = _common_prefix_length(first, second)
    yield from range(offset, offset + prefix_len)
    first = first[prefix_len:]
    second = second[prefix_len:]
    offset = offset + prefix_len
    suffix_len = _common_prefix_length(first[::-1], second[::-1])
    first = first[: len(first) - suffix_len]
    second = second[: len(second) - suffix_len]
    if len(first) == 1 and first[0] in second:
        yield offset
    elif len(first) > 1 and len(second):
        mid = len(first) // 2
        forward = _lcs_lengths(first[:mid], second)
        backward = _lcs_lengths(first[mid:][::-1], second[::-1])
        split = int(np.argmax(forward + backward[::-1]))
        yield from _align(first[:mid], second[:split], offset)
        yield from _align(first[mid:], second[split:], offset + mid)
    yield from range(offset + len(first), offset + len(first) + suffix_len)


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    size = min(len(first), len(second))
    return int(np.append(first[:size] != second[:size], True).argmax())


def _lcs_lengths(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the LCS length between `first` and each prefix of `second`."""
    lengths = np.zeros(len(second) + 1, np.int32)
    for value in first:
        extended = np.where(second == value, lengths[:-1] + 1, lengths[1:])
        lengths[1:] = np.maximum.accumulate(extended)
    return lengths
