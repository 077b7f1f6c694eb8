"""One shard of an n-gram model, stored as a trie of Elias-Fano sequences in a memory-mapped file.

The layout follows Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets"
(2017). A node's children are contiguous in the next level, delimited by two monotone pointers.
Their word ids are offset by the last value of the preceding range, so each level is monotonically
increasing and a child lookup is a single successor search relative to its context.
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from flagfall.llm.arrays import lengths_to_offsets, run_offsets
from flagfall.llm.batches import to_list_array
from flagfall.llm.bits import BitVector, EliasFano, PackedInts

_ARRAYS_PER_LEVEL = 5


class Level(NamedTuple):
    """The nodes at one depth of a trie, each with a small non-negative integer value."""

    pointers: EliasFano
    words: EliasFano
    values: PackedInts

    @classmethod
    def of(cls, offsets: np.ndarray, words: np.ndarray, values: np.ndarray) -> "Level":
        """Build a level. `offsets` delimits each parent's children: non-empty, sorted by word id."""
        bases = lengths_to_offsets(words[offsets[1:] - 1] + 1)[:-1]
        monotone_ids = np.r_[0, np.repeat(bases, np.diff(offsets)) + words + 1]
        return cls(
            EliasFano.of(offsets), EliasFano.of(monotone_ids), PackedInts.of(values)
        )

    def children(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child for each (parent, word) pair, or -1 if it is missing or the parent is -1.

        Consecutive duplicate queries are looked up once, so sorted input is fastest.
        """
        runs = run_offsets(parents, words)
        nodes = np.full(len(runs) - 1, -1)
        valid_runs = np.flatnonzero(parents[runs[:-1]] >= 0)
        parents = parents[runs[valid_runs]]
        words = words[runs[valid_runs]]

        parent_runs = run_offsets(parents)
        parent_ids = parents[parent_runs[:-1]]
        run_lengths = np.diff(parent_runs)
        bases = np.repeat(self.words[self.pointers[parent_ids]], run_lengths)
        ends = np.repeat(self.pointers[parent_ids + 1], run_lengths)
        positions, is_equal = self.words.successor(bases + words + 1)
        nodes[valid_runs] = np.where(is_equal & (positions <= ends), positions - 1, -1)
        return np.repeat(nodes, np.diff(runs))


def write_trie(levels: Sequence[Level], location: str) -> int:
    """Write a trie and return its size in bytes. The write is idempotent, so task retries are safe."""
    arrays = [
        part.words
        for pointers, words, values in levels
        for part in (pointers.high, pointers.low, words.high, words.low, values)
    ]
    offsets = lengths_to_offsets(np.array([len(array) for array in arrays]))
    batch = pa.record_batch({"words": to_list_array(np.concatenate(arrays), offsets)})
    filesystem, path = _resolve_filesystem(location)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write(batch)
    filesystem.move(temp_path, path)
    return batch.nbytes


def open_trie(location: str) -> list[Level]:
    """Load a trie's levels, memory-mapping local files and reading others from remote storage."""
    filesystem, path = _resolve_filesystem(location)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    with pa.memory_map(path) if is_local else filesystem.open_input_file(path) as file:
        arrays = [
            row.values.to_numpy()
            for row in pa.ipc.open_file(file).get_batch(0)["words"]
        ]

    def load_sequence(start: int) -> EliasFano:
        return EliasFano(BitVector(arrays[start]), PackedInts(arrays[start + 1]))

    level_starts = range(0, len(arrays), _ARRAYS_PER_LEVEL)
    return [
        Level(load_sequence(i), load_sequence(i + 2), PackedInts(arrays[i + 4]))
        for i in level_starts
    ]


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
