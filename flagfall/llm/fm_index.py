"""Build an FM-index over a shard of short word sequences and compute matching statistics."""

import numpy as np

from flagfall.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    stable_argsort,
)
from flagfall.llm.bits import BitVector


class WaveletTree:
    """A wavelet tree supporting rank queries on a sequence compressed to near its entropy.

    Symbols must be numbered in descending order of frequency. Each gets a Shannon code, so frequent
    symbols have leaves near the root. Each level stores one bit of every code that reaches it.
    """

    def __init__(self, sequence: np.ndarray):
        lengths = np.maximum(
            np.ceil(np.log2(len(sequence) / np.bincount(sequence))), 1
        ).astype(int)
        self._depth = int(lengths[-1])
        self._codes = lengths_to_offsets(1 << (self._depth - lengths))[:-1]
        self._levels = []
        codes = self._codes.astype(np.int32)[sequence]
        for level in range(self._depth):
            shift = self._depth - level
            min_code = int(self._codes[np.searchsorted(lengths, level, "right")])
            codes = codes.compress(codes >= min_code)
            nodes = (codes >> shift) - (min_code >> shift)
            run_starts = run_offsets(nodes)[:-1]
            node_starts = np.empty(len(run_starts), np.int64)
            node_starts[nodes[run_starts]] = run_starts
            goes_right = codes & (1 << shift - 1) != 0
            bits = BitVector.of(goes_right)
            self._levels.append((min_code, bits, node_starts, bits.rank(node_starts)))
            codes = np.concatenate(
                [codes.compress(~goes_right), codes.compress(goes_right)]
            )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of `symbols[i]` before each of `positions[:, i]`."""
        order = stable_argsort(symbols)
        codes = self._codes[symbols[order]]
        ranks = positions.take(order, axis=1)
        for level, (min_code, bits, node_starts, node_ranks) in enumerate(self._levels):
            shift = self._depth - level
            start = np.searchsorted(codes, min_code)
            nodes = (codes[start:] >> shift) - (min_code >> shift)
            offsets = ranks[:, start:]
            ones = bits.rank(node_starts.take(nodes) + offsets) - node_ranks.take(nodes)
            offsets[:] = np.where(
                codes[start:] & (1 << shift - 1) != 0, ones, offsets - ones
            )
        result = np.empty_like(ranks)
        result[:, order] = ranks
        return result


class FMIndex:
    """An FM-index storing the Burrows-Wheeler transform of a ragged symbol array in a wavelet tree.

    Symbols must be contiguous integers starting at 0. The text and suffix array are discarded; the
    longest common prefix (LCP) array is retained for shortening matches.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        text = np.insert(symbols, offsets[1:], symbols.max(initial=-1) + 1)
        counts = np.bincount(text)
        by_frequency = stable_argsort(counts.max() - counts)
        self._numbers = stable_argsort(by_frequency)
        self._first_rows = lengths_to_offsets(counts[by_frequency])
        self._size = len(text)

        text = self._numbers[text]
        suffixes, lcp = _build_suffix_array(text, text == self._numbers[-1])
        self._transform = WaveletTree(text[suffixes - 1])
        # Sparse table: level k holds the minimum LCP over the 2**k rows starting at each row.
        self._minima = [np.pad(lcp, 1).astype(np.min_scalar_type(lcp.max(initial=0)))]
        for level in range(self._size.bit_length() - 1):
            prev = self._minima[-1]
            self._minima.append(
                np.minimum(prev, np.pad(prev[1 << level :], (0, 1 << level)))
            )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, min_counts: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position.

        A match must occur at least `min_counts[row]` times. All symbols must exist in the index.

        All rows are scanned right to left in lockstep. Backward search extends a row's match by one
        symbol; if too few occurrences remain, the match falls back to its longest prefix with more
        occurrences (Ohlebusch et al., "Computing Matching Statistics and Maximal Exact Matches on
        Compressed Full-Text Indexes", 2010).
        """
        symbols = self._numbers[symbols]
        statistics = np.zeros(len(symbols), np.int64)
        starts, positions = offsets[:-1], offsets[1:] - 1
        lengths = np.zeros(len(positions), np.int64)
        bounds = np.stack([lengths, lengths + self._size])
        while len(active := np.flatnonzero(positions >= starts)):
            starts, positions, lengths, min_counts = (
                a[active] for a in (starts, positions, lengths, min_counts)
            )
            bounds = bounds.take(active, axis=1)
            current = symbols[positions]
            new_bounds = self._first_rows[current] + self._transform.rank(
                current, bounds
            )
            can_extend = new_bounds[1] - new_bounds[0] >= min_counts
            can_advance = can_extend | (lengths == 0)
            bounds = np.where(can_extend, new_bounds, bounds)
            lengths += can_extend
            statistics[positions] = lengths
            positions -= can_advance
            fallback_rows = np.flatnonzero(~can_advance)
            bounds[:, fallback_rows], lengths[fallback_rows] = self._parents(
                *bounds[:, fallback_rows]
            )
        return statistics

    def _parents(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent LCP interval of each row range, and its common prefix length."""
        lengths = np.maximum(self._minima[0][low], self._minima[0][high])
        min_lcp = np.maximum(lengths, 1)
        for level, minima in reversed(list(enumerate(self._minima))):
            step = 1 << level
            low = low - step * (minima.take(low - step + 1, mode="clip") >= min_lcp)
            high = high + step * (minima.take(high) >= min_lcp)
        return np.where(lengths > 0, [low, high], [[0], [self._size]]), lengths


def _build_suffix_array(
    text: np.ndarray, is_sentinel: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling and return it with its LCP array.

    Each end-of-row sentinel is treated as distinct, so the number of doubling rounds depends only
    on the longest row.
    """
    keys, levels = (text, np.cumsum(is_sentinel) * is_sentinel), []
    while True:
        suffixes = stable_argsort(*keys)
        runs = run_offsets(*(key[suffixes] for key in keys))
        if len(runs) > len(text):
            break
        ranks = np.empty(len(text), np.int32)
        ranks[suffixes] = offsets_to_row_indices(runs)
        keys = ranks, np.roll(ranks, -(1 << len(levels)))
        levels.append(ranks)
    lcp = np.zeros(len(text) - 1, np.int64)
    for level, ranks in reversed(list(enumerate(levels))):
        lcp += (1 << level) * (ranks[suffixes[:-1] + lcp] == ranks[suffixes[1:] + lcp])
    return suffixes, lcp
