"""Bin packing by bin completion (Korf, "An Improved Algorithm for Optimal Bin Packing", 2003)."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence

type Bins = list[list[int]]


def pack_sizes(sizes: Sequence[int], capacity: int, steps: int) -> Bins:
    """Pack items of size 1 to `capacity` into the fewest bins found within `steps` search steps.

    Best-fit decreasing gives the initial incumbent. Branch and bound then fills one bin at a time,
    starting from the largest remaining item, and backtracks once the cumulative waste rules out
    beating the incumbent. The result is optimal if the search finishes within its step budget.
    """
    best, min_bins, total_size = (
        best_fit_decreasing(sizes, capacity),
        lower_bound(sizes, capacity),
        sum(sizes),
    )
    remaining = _RemainingItems(sizes, steps)
    bins: Bins = []
    cumulative_waste = [0]

    def get_waste_budget() -> int:
        return (len(best) - 1) * capacity - total_size - cumulative_waste[-1]

    branches = [remaining.fillings(capacity, get_waste_budget())]
    while branches and len(best) > min_bins and remaining.steps > 0:
        del bins[len(branches) - 1 :], cumulative_waste[len(branches) :]
        completion = next(branches[-1], None)
        if completion is None:
            branches.pop()
            continue
        bins.append(completion)
        cumulative_waste.append(cumulative_waste[-1] + capacity - sum(completion))
        if get_waste_budget() < 0:
            continue
        if remaining.sizes:
            branches.append(remaining.fillings(capacity, get_waste_budget()))
        else:
            best = list(bins)
    return best


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> Bins:
    """Assign each item, in descending size order, to the fullest bin that can hold it."""
    bins: Bins = []
    residuals: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        position = bisect_left(residuals, (size, 0))
        if position == len(residuals):
            residuals.append((capacity, len(bins)))
            bins.append([])
        residual, bin_index = residuals.pop(position)
        bins[bin_index].append(size)
        insort(residuals, (residual - size, bin_index))
    return bins


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, including unavoidable waste next to large items."""
    sorted_sizes = sorted(sizes)
    smallest_index = waste = carryover = 0
    while smallest_index < len(sorted_sizes) and 2 * sorted_sizes[-1] > capacity:
        residual = capacity - sorted_sizes.pop()
        while (
            smallest_index < len(sorted_sizes)
            and sorted_sizes[smallest_index] <= residual
        ):
            carryover += sorted_sizes[smallest_index]
            smallest_index += 1
        waste += max(residual - carryover, 0)
        carryover = max(carryover - residual, 0)
    return -(-(sum(sizes) + waste) // capacity)


class _RemainingItems:
    """Item sizes left to pack. A completion's items stay removed until the next is requested."""

    def __init__(self, sizes: Sequence[int], steps: int) -> None:
        self.sizes, self.steps = sorted(sizes), steps

    def fillings(self, capacity: int, waste_budget: int) -> Iterator[list[int]]:
        """Yield the largest item's undominated completions within `waste_budget`, fuller first."""
        largest = self.sizes.pop()
        residual, min_waste = capacity - largest, 0
        while min_waste <= min(waste_budget, residual):
            max_waste = min(4 * min_waste, waste_budget)
            for subset in self._subsets(
                residual - max_waste, residual - min_waste, largest
            ):
                if not self._is_dominated(subset, residual - sum(subset)):
                    yield [largest, *subset]
            min_waste = max_waste + 1
        self.sizes.append(largest)

    def _subsets(
        self, min_sum: int, max_sum: int, max_size: int
    ) -> Iterator[list[int]]:
        """Yield each subset of items up to `max_size` with a sum in [`min_sum`, `max_sum`]."""
        end = bisect_right(self.sizes, min(max_sum, max_size))
        while end and self.steps > 0 and end * self.sizes[end - 1] >= min_sum:
            size = self.sizes[end - 1]
            start = bisect_left(self.sizes, size)
            for copies in range(min(end - start, max_sum // size), 0, -1):
                self.steps -= 1
                selected = [size] * copies
                selected_sum = size * copies
                del self.sizes[start : start + copies]
                for rest in self._subsets(
                    min_sum - selected_sum, max_sum - selected_sum, size - 1
                ):
                    yield selected + rest
                self.sizes[start:start] = selected
            end = start
        if min_sum <= 0:
            yield []

    def _is_dominated(self, selected: list[int], slack: int) -> bool:
        """Check if a remaining item could be added, or replace a smaller item or several items."""
        seen_sizes: set[int] = set()
        subset_sums: set[int] = set()
        for size in selected:
            subset_sums |= {size + other for other in subset_sums | seen_sizes}
            seen_sizes.add(size)
        return any(
            self._has(size + 1, size + slack) for size in seen_sizes | {0}
        ) or any(
            self._has(subset_sum, subset_sum + slack) for subset_sum in subset_sums
        )

    def _has(self, min_size: int, max_size: int) -> bool:
        return bisect_left(self.sizes, min_size) < bisect_right(self.sizes, max_size)
