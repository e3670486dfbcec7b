"""Local-search bin packing over the item lengths of a single task.

A swap exchanges up to three items between two underfull bins: a single move, one for one, or two for
one in either direction. It is applied only if it increases the sum of squared fills. This objective favours
uneven bins, so full bins get fuller while nearly empty ones drain. It is bounded, so the search terminates.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable
from heapq import heappop, heappush
from itertools import combinations

Bin = list[int]
SwapGroup = tuple[int, ...]


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Pack items in descending order of length, placing each in the fullest bin that has room for it."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        position = bisect_left(open_bins, (length, 0))
        if position == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_id = open_bins.pop(position)
        bins[bin_id].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bins


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Swap items until no swap increases the sum of squared fills, and return the non-empty bins."""
    return _SwapSearch(bins, capacity).run()


def _list_swap_groups(lengths: Bin) -> list[SwapGroup]:
    """List a bin's groups of one or two items. Groups are deduplicated, so the capacity bounds their number."""
    distinct = sorted(set(lengths))
    equal_pairs = [(length, length) for length in distinct if lengths.count(length) > 1]
    return [*combinations(distinct, 1), *combinations(distinct, 2), *equal_pairs]


class _SwapCandidateIndex:
    """Swap groups from underfull bins, indexed by total length and ordered by ascending bin fill."""

    def __init__(self, versions: list[int]):
        self._versions = versions
        self._heaps: dict[int, list[tuple[int, int, int, SwapGroup]]] = defaultdict(
            list
        )
        self._totals = 0

    def add(self, group: SwapGroup, owner: int, fill: int) -> None:
        total = sum(group)
        heappush(self._heaps[total], (fill, owner, self._versions[owner], group))
        self._totals |= 1 << total

    def longest(
        self, lower_bound: int, upper_bound: int, residual_limit: int
    ) -> tuple[int, int, SwapGroup] | None:
        """Return the fill, owner and group of the longest eligible candidate, or None.

        The group's total length must be in ``(lower_bound, upper_bound]``, and its bin's fill without
        the group must be less than ``residual_limit``.
        """
        totals_mask = self._totals & ((2 << upper_bound) - 1)
        while (total := totals_mask.bit_length() - 1) > lower_bound:
            heap = self._heaps[total]
            while heap and heap[0][2] != self._versions[heap[0][1]]:
                heappop(heap)
            if not heap:
                self._totals ^= 1 << total
            elif heap[0][0] - total < residual_limit:
                fill, owner, _, group = heap[0]
                return fill, owner, group
            totals_mask ^= 1 << total
        return None


class _SwapSearch:
    def __init__(self, bins: list[Bin], capacity: int):
        self._bins = [list(lengths) for lengths in bins]
        self._capacity = capacity
        self._fills = list(map(sum, bins))
        # Incrementing a bin's version invalidates its indexed candidates.
        self._versions = [0] * len(bins)

    def run(self) -> list[Bin]:
        """Apply improving swaps to each underfull bin, fullest first, until a full pass makes no swaps."""
        num_swaps = 1
        while num_swaps:
            self._offers = {
                size: _SwapCandidateIndex(self._versions) for size in (1, 2)
            }
            underfull = [
                bin_id
                for bin_id, fill in enumerate(self._fills)
                if 0 < fill < self._capacity
            ]
            for bin_id in underfull:
                self._offer(bin_id)
            num_swaps = sum(
                map(
                    self._fill_up,
                    sorted(underfull, key=self._fills.__getitem__, reverse=True),
                )
            )
        return [lengths for lengths in self._bins if lengths]

    def _offer(self, bin_id: int) -> None:
        self._versions[bin_id] += 1
        if self._fills[bin_id] < self._capacity:
            for group in _list_swap_groups(self._bins[bin_id]):
                self._offers[len(group)].add(group, bin_id, self._fills[bin_id])

    def _fill_up(self, target_id: int) -> int:
        self._versions[target_id] += 1
        num_swaps = 0
        while swap := self._best_exchange(target_id):
            _, source_id, incoming, outgoing = swap
            self._trade(target_id, outgoing, incoming)
            self._trade(source_id, incoming, outgoing)
            self._offer(source_id)
            num_swaps += 1
        self._offer(target_id)
        return num_swaps

    def _best_exchange(
        self, target_id: int
    ) -> tuple[int, int, SwapGroup, SwapGroup] | None:
        """Return the candidate swap with the highest gain for the target bin, or None.

        Moving length d from a bin of fill b to a bin of fill a increases the sum of squares by 2d(a + d - b).
        """
        fill, swaps = self._fills[target_id], []
        if not 0 < fill < self._capacity:
            return None
        for outgoing in [(), *_list_swap_groups(self._bins[target_id])]:
            residual = fill - sum(outgoing)
            for size in (1, 2) if len(outgoing) == 1 else (1,):
                if candidate := self._offers[size].longest(
                    fill - residual, self._capacity - residual, residual
                ):
                    source_fill, source_id, incoming = candidate
                    new_fill = residual + sum(incoming)
                    swaps.append(
                        (
                            (new_fill - fill) * (new_fill - source_fill),
                            source_id,
                            incoming,
                            outgoing,
                        )
                    )
        return max(swaps, default=None)

    def _trade(self, bin_id: int, outgoing: SwapGroup, incoming: SwapGroup) -> None:
        for length in outgoing:
            self._bins[bin_id].remove(length)
        self._bins[bin_id].extend(incoming)
        self._fills[bin_id] += sum(incoming) - sum(outgoing)
