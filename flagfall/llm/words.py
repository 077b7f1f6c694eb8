"""Vectorized tokenization of a batch of texts into words or terms.

Null texts are treated as empty strings.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flagfall.llm.arrays import (
    HASH_MULTIPLIER,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    find_true_runs,
)
from flagfall.llm.batches import flatten_bytes


class Words:
    """Tokens delimited by ASCII whitespace.

    `data` holds the UTF-8 bytes of all texts, each followed by a line feed, and `text_offsets`
    their boundaries. Word `i` is `data[starts[i]:ends[i]]`, and `offsets` groups the words by text.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.text_offsets = flatten_bytes(_append_newline(texts))
        self.in_word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        self.starts, self.ends = find_true_runs(self.in_word)
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_bytes(self.data, self.starts, self.ends)

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as strings."""
        lengths = self.ends[indices] - self.starts[indices]
        return to_string_array(
            self.data[concat_ranges(self.starts[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` consecutive words within a text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))


class Terms:
    """Lowercased tokens of Unicode letters and digits.

    `starts`, `ends` and `text_offsets` are code point offsets into the concatenated texts, and
    `offsets` groups the terms by text.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        texts = _append_newline(texts)
        joined = flatten_bytes(texts)[0].tobytes().decode(errors="replace")
        code_points = _casefold_alphanumeric(
            np.frombuffer(joined.encode("utf-32-le"), "<i4").astype(np.int64)
        )
        self.text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        self.text_offsets[-1] = len(code_points)
        self.starts, self.ends = find_true_runs(code_points != 0)
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        # Polynomial rolling hash: prefix sums give the hash of any span with one subtraction.
        self._sums = lengths_to_offsets(
            code_points * _powers(HASH_MULTIPLIER, len(code_points))
        )
        self._shifts = _powers(pow(HASH_MULTIPLIER, -1, 1 << 64), len(code_points))

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each term."""
        return self.hash_stretches(self.starts, self.ends)

    def hash_stretches(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each span of code points as if it were a term."""
        return mix64((self._sums[ends] - self._sums[starts]) * self._shifts[starts])


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range, read in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    int64_view = np.ndarray(len(data) + 1, "<i8", padded, strides=(1,))

    def read_chunks(positions: np.ndarray, limits: np.ndarray) -> np.ndarray:
        return int64_view[positions] << (np.maximum(positions + 8 - limits, 0) * 8)

    lengths = ends - starts
    hashes = mix64(read_chunks(starts, ends)) + lengths
    long_indices = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_indices] - 1) // 8
    chunk_ids = concat_ranges(1, extra_chunks)
    tails = read_chunks(
        np.repeat(starts[long_indices], extra_chunks) + 8 * chunk_ids,
        np.repeat(ends[long_indices], extra_chunks),
    )
    hashes[long_indices] += row_sums(
        mix64(tails + chunk_ids * HASH_MULTIPLIER), lengths_to_offsets(extra_chunks)
    )
    return mix64(hashes)


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and row offsets."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def _append_newline(texts: pa.Array | pa.ChunkedArray) -> pa.Array | pa.ChunkedArray:
    return pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", "\n")


def _casefold_alphanumeric(code_points: np.ndarray) -> np.ndarray:
    """Lowercase alphanumeric code points and map all others to 0."""
    table = np.bincount(code_points)
    present = np.flatnonzero(table)
    table[present] = [
        ord(c.lower()[0]) if c.isalnum() else 0 for c in map(chr, present)
    ]
    return table[code_points]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count)).view(np.int64)
