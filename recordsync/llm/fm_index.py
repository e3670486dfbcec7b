"""FM-index: a compressed full-text index over word ids that stores the Burrows-Wheeler transform in a wavelet tree."""

import numpy as np

from recordsync.llm.suffixes import SuffixArray
from recordsync.llm.words import sizes_to_bounds

SEPARATOR = 0


class WaveletTree:
    """Answers rank queries (a symbol's occurrences before a position) using one bit per symbol per level.

    Each level stores its nodes in a single bit vector, with the 0 branches first. This wavelet matrix
    layout lets a whole batch of queries descend a level in a few vectorized operations.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for bit in range(int(alphabet_size - 1).bit_length()):
            is_one = (symbols >> bit) & 1 == 1
            bits = np.packbits(
                np.pad(is_one, (0, 64 - len(is_one) % 64)), bitorder="little"
            ).view("<u8")
            ones_before = sizes_to_bounds(np.bitwise_count(bits))
            self._levels.append((bits, ones_before, len(symbols) - ones_before[-1]))
            symbols = np.concatenate([symbols[~is_one], symbols[is_one]])
        self._leaf_starts = self._descend(
            np.arange(alphabet_size), np.zeros(alphabet_size, np.int64)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit, (bits, ones_before, num_zeros) in enumerate(self._levels):
            block = positions >> 6
            low_bits_mask = ((1 << (positions & 63)) - 1).view(np.uint64)
            ones_rank = ones_before[block] + np.bitwise_count(
                bits[block] & low_bits_mask
            )
            positions = np.where(
                symbols & (1 << bit), num_zeros + ones_rank, positions - ones_rank
            )
        return positions


class FmIndex:
    """An FM-index of passages, each terminated by ``SEPARATOR``. Neither the text nor the suffix array is stored."""

    def __init__(self, symbols: np.ndarray):
        is_separator = symbols == SEPARATOR
        # Give separators unique values that sort first, so suffix comparisons never cross passage boundaries.
        suffix_array = SuffixArray.of(
            np.where(is_separator, -np.cumsum(is_separator), symbols)
        ).order
        self._smaller = sizes_to_bounds(np.bincount(symbols))
        self._transform = WaveletTree(symbols[suffix_array - 1], len(self._smaller) - 1)

    def matching_statistics(
        self,
        query: np.ndarray,
        end_positions: np.ndarray,
        max_length: int,
        min_occurrences: int | np.ndarray = 1,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search from each of ``end_positions`` in ``query``, which must use the index's alphabet.

        For each position, returns the length (up to ``max_length``) of the longest match ending there
        that occurs at least ``min_occurrences`` times in the index, and the first row of its suffix array
        interval. ``min_occurrences`` is a scalar or one value per position. Two matches of equal length
        are identical if and only if their first rows are equal.
        """
        lengths = np.zeros(len(end_positions), np.int64)
        first_rows = np.zeros(len(end_positions), np.int64)
        active = np.arange(len(end_positions))
        min_counts = np.broadcast_to(min_occurrences, len(end_positions))
        interval = np.tile([[0], [self._smaller[-1]]], len(end_positions))
        for length in range(1, max_length + 1):
            positions = end_positions[active] + 1 - length
            symbols = np.where(positions >= 0, query[positions.clip(0)], SEPARATOR)
            interval = self._smaller[symbols] + self._transform.rank(symbols, interval)
            is_match = (interval[1] - interval[0] >= min_counts[active]) & (
                symbols != SEPARATOR
            )
            active = active[is_match]
            interval = interval[:, is_match]
            lengths[active], first_rows[active] = length, interval[0]
        return lengths, first_rows
