"""Succinct data structures with vectorized queries."""

from functools import cached_property

import numpy as np

from flagfall.llm.arrays import lengths_to_offsets, run_offsets

_LOW_BIT_PER_BYTE = np.uint64(0x0101010101010101)
# Entry 8 * byte + k is the position of the k-th set bit of that byte.
_SELECT_IN_BYTE = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, kind="stable"
).ravel()


class BitVector:
    """A bit vector stored in 64-bit `words`, supporting rank and select queries."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self._ones_before = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitVector":
        packed = np.packbits(bits, bitorder="little")
        return cls(np.pad(packed, (0, 8 + -len(packed) % 8)).view("<u8"))

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        index = positions >> 6
        prefix_bits = self.words.take(index) << (64 - (positions & 63)).view(np.uint64)
        return self._ones_before.take(index) + np.bitwise_count(prefix_bits)

    def select(self, ranks: np.ndarray, bit: int) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` for each zero-based k in `ranks`."""
        word_ranks = self._ones_before if bit else self._zeros_before
        index = np.searchsorted(word_ranks, ranks, "right") - 1
        words = self.words.take(index) if bit else ~self.words.take(index)
        local_ranks = (ranks - word_ranks.take(index)).view(np.uint64)
        # One multiplication gives the cumulative popcount at every byte, and one subtraction
        # compares them all (Vigna, "Broadword Implementation of Rank/Select Queries", 2008).
        byte_sums = (
            np.bitwise_count(words.view(np.uint8)).view(np.uint64) * _LOW_BIT_PER_BYTE
        )
        skipped = ((local_ranks | 0x80) * _LOW_BIT_PER_BYTE - byte_sums) & (
            _LOW_BIT_PER_BYTE << 7
        )
        shift = np.bitwise_count(skipped) << 3
        local_ranks -= (byte_sums << 8 >> shift) & 0xFF
        lookup_indices = (((words >> shift) & 0xFF) << 3 | local_ranks).view(np.int64)
        return (index << 6) + shift + _SELECT_IN_BYTE.take(lookup_indices)

    @cached_property
    def _zeros_before(self) -> np.ndarray:
        return 64 * np.arange(len(self._ones_before)) - self._ones_before


class PackedInts:
    """Bit-packed non-negative integers of a fixed width (at most 56 bits), given by `words[0]`."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.width = int(words[0])
        self._at_byte = np.ndarray(8 * len(words) - 15, "<i8", words, 8, (1,))

    @classmethod
    def of(cls, values: np.ndarray, width: int | None = None) -> "PackedInts":
        width = int(values.max(initial=0)).bit_length() if width is None else width
        words = np.zeros(len(values) * width // 64 + 3, "<u8")
        words[0] = width
        bit_offsets = np.arange(len(values)) * width + 64
        values = values.astype(np.uint64)
        shifts = (bit_offsets & 63).view(np.uint64)
        runs = run_offsets(bit_offsets >> 6)
        index = bit_offsets[runs[:-1]] >> 6
        last_in_word = runs[1:] - 1
        words[index] = np.bitwise_or.reduceat(values << shifts, runs[:-1])
        words[index + 1] |= values[last_in_word] >> (64 - shifts[last_in_word])
        return cls(words)

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        bit_offsets = index * self.width
        return (self._at_byte[bit_offsets >> 3] >> (bit_offsets & 7)) & (
            (1 << self.width) - 1
        )


class EliasFano:
    """Elias-Fano encoding of a non-decreasing sequence, in about 2 + log2(mean gap) bits per value.

    The low bits of each value are bit-packed. The high bits identify its bucket and are
    unary-coded: `high` has a zero for each bucket, followed by a one for each value in it.
    """

    def __init__(self, high: BitVector, low: PackedInts):
        self.high, self.low = high, low
        self._last_bucket = int(np.bitwise_count(~high.words).sum()) - 2

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        width = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
        bit_offsets = (values >> width) + np.arange(1, len(values) + 1)
        bits = np.zeros(bit_offsets[-1] + 3, bool)
        bits[bit_offsets] = True
        return cls(
            BitVector.of(bits), PackedInts.of(values & ((1 << width) - 1), width)
        )

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        return (self.high.select(index, 1) - index - 1) << self.low.width | self.low[
            index
        ]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        buckets = np.minimum(targets >> self.low.width, self._last_bucket)
        target_low = targets & ((1 << self.low.width) - 1)
        begin = self.high.select(buckets, 0) - buckets
        end = self.high.select(buckets + 1, 0) - buckets - 1
        is_equal = np.zeros(len(targets), bool)
        active = np.flatnonzero(begin < end)
        left = begin[active]
        right = end[active]
        target_low = target_low[active]
        while len(active):
            middle = (left + right) >> 1
            middle_low = self.low[middle]
            is_equal[active[middle_low == target_low]] = True
            is_below = middle_low < target_low
            left = np.where(is_below, middle + 1, left)
            right = np.where(is_below, right, middle)
            begin[active] = left
            pending = np.flatnonzero(left < right)
            active = active[pending]
            left = left[pending]
            right = right[pending]
            target_low = target_low[pending]
        return begin, is_equal
