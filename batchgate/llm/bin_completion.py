"""Bin packing by bin completion (Korf, AAAI 2002), for the bounded groups that ``packing`` assigns to a task.

Best-fit decreasing provides the initial incumbent. A depth-first search then fills one bin at a time, starting
from the largest remaining item and trying only undominated completions. A branch is pruned once its wasted
space exceeds what a packing with fewer bins than the incumbent allows.

Items of equal size are interchangeable, so the algorithm works on counts per size; sets of sizes are bitmasks.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

Bin = tuple[int, ...]


def pack_sizes(counts: Sequence[int], max_steps: int) -> list[Bin]:
    """Pack items into bins and return the item sizes in each bin.

    ``counts`` holds the number of items of each size from 0 to the bin capacity; ``counts[0]`` must be 0.
    The packing is optimal if the search finishes within ``max_steps``; otherwise it is the best one found.
    """
    best = best_fit_decreasing(counts)
    min_bins = lower_bound(counts)
    search = _BinCompletionSearch(counts, max_steps)
    while len(best) > min_bins and (improved := search.packing_within(len(best) - 1)):
        best = improved
    return best


def best_fit_decreasing(counts: Sequence[int]) -> list[Bin]:
    """Place each item, largest first, in the fullest bin with enough residual capacity."""
    capacity = len(counts) - 1
    bins_by_residual: dict[int, list[Bin]] = defaultdict(list)
    residual_mask = 0
    for size in range(capacity, 0, -1):
        for _ in range(counts[size]):
            residual, items = capacity, ()
            if feasible_mask := residual_mask >> size:
                residual = size + (feasible_mask & -feasible_mask).bit_length() - 1
                items = bins_by_residual[residual].pop()
                if not bins_by_residual[residual]:
                    residual_mask ^= 1 << residual
            bins_by_residual[residual - size].append((*items, size))
            residual_mask |= 1 << residual - size
    return [items for bins in bins_by_residual.values() for items in bins]


def lower_bound(counts: Sequence[int]) -> int:
    """Compute the L2 lower bound on the number of bins (Martello and Toth, 1990)."""
    capacity = len(counts) - 1
    cum_counts = np.cumsum(counts)
    cum_volume = np.cumsum(np.arange(capacity + 1) * counts)
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    n_large = cum_counts[-1] - cum_counts[capacity - thresholds]
    medium_volume = cum_volume[capacity - thresholds] - cum_volume[thresholds - 1]
    return int(
        max(
            cum_counts[-1] - cum_counts[capacity // 2],
            (n_large - (-medium_volume // capacity)).max(),
        )
    )


class _BinCompletionSearch:
    """Search state: the unpacked items and the remaining step budget, which is shared across searches."""

    def __init__(self, counts: Sequence[int], max_steps: int):
        self._capacity = len(counts) - 1
        self._counts = list(counts)
        self._present = sum(1 << size for size, count in enumerate(counts) if count)
        self._volume = sum(size * count for size, count in enumerate(counts))
        self._steps_left = max_steps

    def packing_within(self, max_bins: int) -> list[Bin] | None:
        """Return a packing with at most ``max_bins`` bins, or None if none exists or the step budget runs out."""
        slack = max_bins * self._capacity - self._volume
        bins: list[Bin] = []
        stack = [self._fillings(slack)]
        while stack and self._steps_left > 0:
            items = next(stack[-1], None)
            if items is None:
                stack.pop()
                slack += self._capacity - sum(bins.pop()) if bins else 0
                continue
            bins.append(items)
            slack -= self._capacity - sum(items)
            if not self._present:
                for size in (size for items in bins for size in items):
                    self._add(size, 1)
                return bins
            stack.append(self._fillings(slack))
        return None

    def _add(self, size: int, n: int) -> None:
        self._counts[size] += n
        self._present = (
            self._present | 1 << size
            if self._counts[size]
            else self._present & ~(1 << size)
        )

    def _fillings(self, slack: int) -> Iterator[Bin]:
        """Yield undominated bins containing the largest item, fullest first.

        A yielded bin's items are removed from the unpacked counts until the generator resumes.
        """
        largest = self._present.bit_length() - 1
        residual = self._capacity - largest
        self._add(largest, -1)
        if self._present >> residual & 1:
            # An item that exactly fills the residual capacity dominates every other completion.
            self._add(residual, -1)
            yield largest, residual
            self._add(residual, 1)
        else:
            subset_sums = self._reachable_sums(residual)
            totals_mask = subset_sums[residual + 1]
            while (
                totals_mask
                and residual - (total := totals_mask.bit_length() - 1) <= slack
            ):
                totals_mask ^= 1 << total
                for completion in self._subsets(total, residual + 1, subset_sums):
                    if not self._dominated(completion, residual - total):
                        yield largest, *completion
        self._add(largest, 1)

    def _reachable_sums(self, residual: int) -> dict[int, int]:
        """Map each size that fits, and ``residual + 1``, to a bitmask of the subset sums of smaller items."""
        range_mask = (2 << residual) - 1
        subset_sums = {}
        reachable = 1
        size_mask = self._present & range_mask
        while size_mask:
            size = (size_mask & -size_mask).bit_length() - 1
            size_mask &= size_mask - 1
            subset_sums[size] = reachable
            self._steps_left -= 1
            for _ in range(min(self._counts[size], residual // size)):
                reachable, previous = (
                    reachable | reachable << size
                ) & range_mask, reachable
                if reachable == previous:
                    break
        subset_sums[residual + 1] = reachable
        return subset_sums

    def _subsets(
        self, total: int, size_limit: int, subset_sums: dict[int, int]
    ) -> Iterator[Bin]:
        """Yield subsets of items smaller than ``size_limit`` that sum to ``total``, largest items first."""
        if total == 0:
            yield ()
        size_mask = self._present & (1 << min(size_limit, total + 1)) - 1
        while size_mask and self._steps_left > 0:
            size = size_mask.bit_length() - 1
            size_mask ^= 1 << size
            self._steps_left -= 1
            for n in range(min(self._counts[size], total // size), 0, -1):
                if subset_sums[size] >> total - n * size & 1:
                    self._add(size, -n)
                    for rest in self._subsets(total - n * size, size, subset_sums):
                        yield (size,) * n + rest
                    self._add(size, n)

    def _dominated(self, completion: Bin, waste: int) -> bool:
        """Return whether the completion is dominated.

        It is dominated if an unpacked item fits when added to it, swapped for one smaller item, or
        swapped for several items whose total size is no larger.
        """
        single_sizes, multi_sums = 0, 0
        for size in completion:
            multi_sums |= (single_sizes | multi_sums) << size
            single_sizes |= 1 << size
        replacements = (1 | single_sizes | multi_sums) << 1 if waste else 0
        max_shift = 1
        while max_shift < waste:
            step = min(max_shift, waste - max_shift)
            replacements = replacements | replacements << step
            max_shift = max_shift + step
        return bool((replacements | multi_sums) & self._present)
