"""Pack a bounded group of lengths into as few bins as possible using bin completion (Korf, AAAI 2002).

Best-fit decreasing provides the initial incumbent. A branch-and-bound search then fills one bin at a time,
starting from the largest remaining item and trying only undominated completions. A branch is pruned once it
wastes too much space to use fewer bins than the incumbent. Sets of lengths are stored as integer bitmasks.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

Bin = tuple[int, ...]


def best_fit(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Pack using best-fit decreasing: place each item, longest first, in the fullest bin that can hold it."""
    bins: list[list[int]] = []
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    for length in sorted(lengths, reverse=True):
        if candidate_mask := free_space_mask >> length:
            free_space = length + (candidate_mask & -candidate_mask).bit_length() - 1
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(length)
        bins_by_free_space[free_space - length].append(target_bin)
        free_space_mask |= 1 << (free_space - length)
    return list(map(tuple, bins))


def lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return the L2 lower bound on the number of bins (Martello and Toth, 1990)."""
    sizes, counts = np.unique(np.asarray(lengths, np.int64), return_counts=True)
    bound = counts[2 * sizes > capacity].sum()
    for threshold in sizes[2 * sizes <= capacity]:
        # Ignore items below ``threshold``; an item that leaves less free space than that counts as a full bin.
        total_size = (
            np.where(
                sizes > capacity - threshold, capacity, sizes * (sizes >= threshold)
            )
            @ counts
        )
        bound = max(bound, -(-total_size // capacity))
    return int(bound)


class _SearchState:
    """Track the unpacked items and the remaining search step budget."""

    def __init__(self, lengths: Sequence[int], capacity: int, steps: int) -> None:
        self.counts, self.present = Counter(), 0
        self.capacity, self.steps = capacity, steps
        self.put(lengths)

    def put(self, items: Sequence[int]) -> None:
        for length in items:
            self.counts[length] += 1
            self.present |= 1 << length

    def take(self, items: Bin) -> None:
        for length in items:
            self.counts[length] -= 1
            if not self.counts[length]:
                self.present ^= 1 << length

    def completions(self, max_waste: int) -> Iterator[Bin]:
        """Yield undominated bins that contain the largest item and waste at most ``max_waste``, fullest first."""
        largest = self.present.bit_length() - 1
        underfilled_bins = []
        for items in self._extensions((largest,), self.capacity - largest, largest):
            waste = self.capacity - sum(items)
            if waste <= max_waste and not self._is_dominated(items, waste):
                if waste:
                    underfilled_bins.append(items)
                else:
                    yield items
        yield from sorted(underfilled_bins, key=sum, reverse=True)

    def _extensions(
        self, items: Bin, free_space: int, max_length: int
    ) -> Iterator[Bin]:
        """Yield every way to extend the bin with items up to ``max_length``, longest first, until no shorter item fits."""
        self.steps -= 1
        candidate_mask = self.present & ((2 << min(free_space, max_length)) - 1)
        if self.counts[items[0]] == 1:
            candidate_mask &= ~(1 << items[0])
        if not candidate_mask:
            yield items
        while candidate_mask and self.steps > 0:
            length = candidate_mask.bit_length() - 1
            candidate_mask ^= 1 << length
            for copies in range(
                min(self.counts[length] - (length == items[0]), free_space // length),
                0,
                -1,
            ):
                yield from self._extensions(
                    items + (length,) * copies, free_space - copies * length, length - 1
                )

    def _is_dominated(self, items: Bin, waste: int) -> bool:
        """Check whether an excluded item could replace a (possibly empty) subset of ``items[1:]`` without adding waste."""
        excluded_mask = self.present
        for length, copies in Counter(items).items():
            if copies == self.counts[length]:
                excluded_mask ^= 1 << length
        subset_sums, multi_item_sums = 1, 0
        for length in items[1:]:
            multi_item_sums |= (subset_sums - 1) << length
            subset_sums |= subset_sums << length
        max_shift = 1
        larger_mask = subset_sums << 1 if waste else 0
        while max_shift < waste:
            shift = min(max_shift, waste - max_shift)
            max_shift = max_shift + shift
            larger_mask = larger_mask | larger_mask << shift
        return bool((multi_item_sums | larger_mask) & excluded_mask)


def pack_by_bin_completion(
    lengths: Sequence[int], capacity: int, steps: int
) -> list[Bin]:
    """Pack all lengths, each between 1 and ``capacity``. The result is optimal unless the ``steps`` budget runs out.

    In that case, returns the best packing found so far, which is never worse than ``best_fit``.
    """
    incumbent, min_bins, total_size = (
        best_fit(lengths, capacity),
        lower_bound(lengths, capacity),
        sum(lengths),
    )
    state, current_bins, waste = _SearchState(lengths, capacity, steps), [], 0

    def get_waste_budget() -> int:
        return (len(incumbent) - 1) * capacity - total_size - waste

    branches = [state.completions(get_waste_budget())]
    while len(incumbent) > min_bins and state.steps > 0:
        items = next(branches[-1], None)
        if items is not None and capacity - sum(items) <= get_waste_budget():
            state.take(items)
            current_bins.append(items)
            waste += capacity - sum(items)
            if not state.present:
                incumbent = list(current_bins)
            branches.append(
                state.completions(get_waste_budget()) if state.present else iter(())
            )
        elif current_bins:
            branches.pop()
            items = current_bins.pop()
            state.put(items)
            waste -= capacity - sum(items)
        else:
            break
    return incumbent
