"""Suffix arrays over sequences of word IDs, built by prefix doubling."""

from dataclasses import dataclass

import numpy as np

from recordsync.llm.words import mark_run_starts


@dataclass(frozen=True)
class SuffixArray:
    """``order`` holds the start positions of the sorted suffixes. ``ranks[k]`` ranks suffixes by their first 2**k symbols."""

    order: np.ndarray
    ranks: list[np.ndarray]

    @classmethod
    def of(cls, symbols: np.ndarray) -> "SuffixArray":
        """Build the suffix array of a sequence whose last symbol is unique.

        Each pass doubles the sorted prefix length and re-sorts only the suffixes that are still tied.
        """
        size = len(symbols)
        order = np.argsort(symbols)
        keys = symbols[order]
        tied = np.arange(size)
        rank = np.empty(size, np.int64)
        ranks = []
        while len(tied):
            is_run_start = mark_run_starts(keys)
            rank[order[tied]] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
            prefix_length = 1 << len(ranks)
            ranks.append(rank.astype(np.int32))
            tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
            starts = order[tied]
            keys = rank[starts] * size + rank[starts + prefix_length]
            key_order = np.argsort(keys)
            order[tied], keys = starts[key_order], keys[key_order]
        return cls(order, ranks)

    def common_prefixes(self) -> np.ndarray:
        """Return the longest common prefix (LCP) length between each suffix and the next in sorted order."""
        starts = self.order[:-1]
        next_starts = self.order[1:]
        pairs, pairs_by_level = np.arange(len(starts)), []
        for rank in self.ranks:
            pairs = pairs[rank[starts[pairs]] == rank[next_starts[pairs]]]
            pairs_by_level.append(pairs)
        lcp = np.zeros(len(starts), np.int64)
        for level in reversed(range(len(pairs_by_level))):
            pairs = pairs_by_level[level]
            rank = self.ranks[level]
            can_extend = (
                rank[starts[pairs] + lcp[pairs]]
                == rank[next_starts[pairs] + lcp[pairs]]
            )
            lcp[pairs[can_extend]] += 1 << level
        return lcp
