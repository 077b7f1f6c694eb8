"""NumPy helpers for ragged arrays and hashing, for use inside Spark tasks.

A ragged array is a flat array plus `offsets`: row `i` is `flat[offsets[i]:offsets[i + 1]]`.
Hashes are 64-bit signed integers, like Spark's.
"""

import numpy as np

# The multipliers of the SplitMix64 finaliser, and an odd constant with well-mixed bits.
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
HASH_MULTIPLIER = 0x2545F4914F6CDD1D


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit integers."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> 30)) * _MIX_1
    bits ^= bits >> 27
    bits *= _MIX_2
    bits ^= bits >> 31
    return bits.view(np.int64)


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the sliding window starting at each position, zero-padding past the end."""
    combined = hashes.copy()
    for offset in range(1, window_size):
        combined *= HASH_MULTIPLIER
        combined[:-offset] += hashes[offset:]
    return mix64(combined)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets (prefix sums with a leading zero)."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of integers or booleans, modulo 2**64."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2].copy(), boundaries[1::2].copy()


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking positions covered by any half-open interval."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def stable_argsort(*columns: np.ndarray) -> np.ndarray:
    """Return indices that stably sort non-negative integer columns, compared left to right.

    NumPy's sort is several times faster than its argsort, so each pass packs the row index and as
    many key bits as fit into a single integer and sorts those values.
    """
    row_indices = np.arange(len(columns[0]))
    row_bits = len(row_indices).bit_length()
    keys, used_bits = [row_indices.copy()], row_bits
    for column in reversed(columns):
        column = column.astype(np.int64, copy=False)
        bit_offset = 0
        column_bits = int(column.max(initial=0)).bit_length()
        while bit_offset < column_bits:
            if used_bits == 63:
                keys.append(np.zeros_like(row_indices))
                used_bits = row_bits
            chunk_bits = min(column_bits - bit_offset, 63 - used_bits)
            keys[-1] |= ((column >> bit_offset) & ((1 << chunk_bits) - 1)) << used_bits
            bit_offset = bit_offset + chunk_bits
            used_bits = used_bits + chunk_bits
    row_mask = (1 << row_bits) - 1
    order = np.sort(keys[0]) & row_mask
    for key in keys[1:]:
        order = order[np.sort(key[order] | row_indices) & row_mask]
    return order
