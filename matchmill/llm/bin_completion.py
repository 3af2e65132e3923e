"""Bin packing by bin completion (Korf, 2003), applied to the chunks within a single task.

Best-fit decreasing provides the initial incumbent. The branch-and-bound search then fills one bin at a time,
starting from the largest remaining item. It branches only on undominated completions and backtracks as soon
as the accumulated waste rules out improving on the incumbent.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

Bins = list[list[int]]


def _lowest_bit(mask: int) -> int:
    return (mask & -mask).bit_length() - 1


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> Bins:
    """Assign each item, largest first, to the fullest bin with enough free space."""
    bins: Bins = []
    bins_by_free_space: dict[int, Bins] = defaultdict(list)
    free_space_mask = 0
    for size in sorted(sizes, reverse=True):
        if free_space_mask >> size:
            free_space = size + _lowest_bit(free_space_mask >> size)
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_free_space[free_space - size].append(target_bin)
        free_space_mask |= 1 << free_space - size
    return bins


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return the Martello-Toth lower bound, counting space beside large items that small items can't fill as waste."""
    small_sizes = sorted((size for size in sizes if 2 * size <= capacity), reverse=True)
    waste = fitting_total = 0
    for free_space in sorted(capacity - size for size in sizes if 2 * size > capacity):
        while small_sizes and small_sizes[-1] <= free_space:
            fitting_total += small_sizes.pop()
        waste += max(free_space - fitting_total, 0)
        fitting_total = max(fitting_total - free_space, 0)
    return -(-(sum(sizes) + waste) // capacity)


class _ItemPool:
    """Multiset of unpacked items. A completion's items stay removed while its generator is suspended at that yield."""

    def __init__(self, sizes: Sequence[int], capacity: int, steps: int):
        self.capacity, self.steps = capacity, steps
        self.counts = Counter(sizes)
        self.sizes = sum(1 << size for size in self.counts)

    def fillings(self, max_waste: int) -> Iterator[list[int]]:
        """Yield the undominated bin completions that contain the largest item, fullest first."""
        largest = self.sizes.bit_length() - 1
        self._change(largest, -1)
        for waste in range(min(max_waste, self.capacity - largest) + 1):
            for other_items in self._adding_up_to(
                self.capacity - largest - waste, largest
            ):
                if not self._dominated(other_items, waste):
                    yield [largest, *other_items]
        self._change(largest, 1)

    def _change(self, size: int, delta: int) -> None:
        self.counts[size] += delta
        self.sizes = (
            self.sizes | 1 << size if self.counts[size] else self.sizes & ~(1 << size)
        )

    def _adding_up_to(self, target_sum: int, max_size: int) -> Iterator[list[int]]:
        self.steps -= 1
        if not target_sum:
            yield []
            return
        candidate_mask = self.sizes & (2 << min(target_sum, max_size)) - 1
        min_size = _lowest_bit(candidate_mask)
        while candidate_mask and self.steps > 0:
            size = candidate_mask.bit_length() - 1
            candidate_mask ^= 1 << size
            self.steps -= 1
            if -(-target_sum // size) * min_size > target_sum:
                return
            for count in range(min(self.counts[size], target_sum // size), 0, -1):
                remainder = target_sum - count * size
                if not 0 < remainder < min_size:
                    self._change(size, -count)
                    for other_items in self._adding_up_to(remainder, size - 1):
                        yield [size] * count + other_items
                    self._change(size, count)

    def _dominated(self, items: list[int], waste: int) -> bool:
        """Return whether an unpacked item could be added, replace a smaller one, or replace several no larger in sum."""
        single_item_sums = multi_item_sums = 0
        for size in items:
            multi_item_sums |= (single_item_sums | multi_item_sums) << size
            single_item_sums |= 1 << size
        dominating_sizes = multi_item_sums
        shifted_sums = single_item_sums | multi_item_sums | 1
        for _ in range(waste):
            shifted_sums <<= 1
            dominating_sizes |= shifted_sums
        self.steps -= waste // 16
        return bool(dominating_sizes & self.sizes)


def pack_sizes(sizes: Sequence[int], capacity: int, steps: int) -> Bins:
    """Pack items of size 1 to ``capacity`` into the fewest bins found within a search budget of ``steps``.

    The result is optimal unless the budget is exhausted, and is never worse than best-fit decreasing.
    """
    best, lower_bound, total = (
        best_fit_decreasing(sizes, capacity),
        bin_count_lower_bound(sizes, capacity),
        sum(sizes),
    )
    pool = _ItemPool(sizes, capacity, steps)
    packed_bins = []
    cumulative_waste = [0]

    def get_waste_budget() -> int:
        return (len(best) - 1) * capacity - total - cumulative_waste[-1]

    stack = [pool.fillings(get_waste_budget())]
    while stack and len(best) > lower_bound and pool.steps > 0:
        del packed_bins[len(stack) - 1 :], cumulative_waste[len(stack) :]
        completion = next(stack[-1], None)
        if completion is None:
            stack.pop()
            continue
        packed_bins.append(completion)
        cumulative_waste.append(cumulative_waste[-1] + capacity - sum(completion))
        if get_waste_budget() < 0:
            continue
        if pool.sizes:
            stack.append(pool.fillings(get_waste_budget()))
        else:
            best = list(packed_bins)

    # If the search stopped early, completing its partial solution with best fit may still beat the incumbent.
    remaining = Counter(sizes) - Counter(
        size for completion in packed_bins for size in completion
    )
    return min(
        best,
        packed_bins + best_fit_decreasing(list(remaining.elements()), capacity),
        key=len,
    )
