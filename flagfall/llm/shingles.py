"""Per-document shingle sets, sorted by ascending corpus frequency for a prefix-filtering join.

Documents are hash-partitioned into blocks of a few megabytes, and shingle hashes into buckets of
about a million. Each block emits one row of partial counts per bucket, and each bucket returns the
totals of the hashes that occur more than once. A shingle is therefore shuffled once per block,
regardless of how many documents contain it.

Counts are keyed by a truncated hash. Colliding shingles get the sum of their counts, which still
gives a consistent global order and never makes a repeated shingle look unique.
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from flagfall.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
    stable_argsort,
    window_hashes,
)
from flagfall.llm.batches import (
    Columns,
    to_list_array,
    map_cogroups,
    map_groups,
    pack_rows,
    unpack_rows,
)
from flagfall.llm.corpus import count_chunks
from flagfall.llm.words import Words

_BLOCKS_PER_BUCKET = 3
_LOW_BITS_MASK = 0xFFFFFFFF
_COUNT_SCHEMA = "block long, bucket long, keys binary, counts binary"
_SET_SCHEMA = (
    "id long, size long, digest long, prefix array<long>, n_shared long, shared binary"
)


def build_ordered_shingle_sets(
    docs: DataFrame, width: int, percent: int, block_bytes: int
) -> DataFrame:
    """Return one row per document with its `id` and shingle set `size`, `digest` and `prefix`.

    Two sets with a Jaccard similarity of at least `percent` have overlapping prefixes. Shingles
    that occur once in the corpus sort first but cannot match, so they are omitted from `prefix`.
    If the prefix is non-empty, `shared` holds the set's `n_shared` non-unique hashes, sorted and
    packed. Otherwise the document cannot match any other, and both columns are empty.
    """
    n_blocks = count_chunks(
        docs.agg(F.sum(octet_length("text"))).first()[0], block_bytes
    )
    n_buckets = count_chunks(n_blocks, _BLOCKS_PER_BUCKET)
    partitioned_docs = docs.select(
        pmod(xxhash64("doc_id"), lit(n_blocks)).alias("block"), "doc_id", "text"
    )
    counts = map_groups(
        partitioned_docs,
        ["block"],
        partial(_count_block, width, n_buckets),
        _COUNT_SCHEMA,
    )
    totals = map_groups(counts, ["bucket"], _sum_bucket_counts, _COUNT_SCHEMA)
    order_shingles = partial(_order_block_shingles, width, n_buckets, percent)
    return map_cogroups(partitioned_docs, totals, "block", order_shingles, _SET_SCHEMA)


def _hash_shingles(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and source row index of every shingle, including duplicates."""
    words = Words(pc.ascii_lower(texts))
    # Zero-pad each text so that one shorter than `width` still yields a single shingle.
    text_starts = words.offsets[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(words) + width * len(texts), np.int64)
    padded[concat_ranges(text_starts, words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    return window_hashes(padded, width)[
        concat_ranges(text_starts, counts)
    ], offsets_to_row_indices(lengths_to_offsets(counts))


def _bucketed_keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Return keys that combine each hash's bucket id (high bits) with its low 32 bits."""
    return (
        (hashes >> 33 & _LOW_BITS_MASK >> 1) * buckets >> 31
    ) << 32 | hashes & _LOW_BITS_MASK


def _count_block(width: int, buckets: int, docs: pa.Table) -> Columns:
    keys = np.sort(_bucketed_keys(_hash_shingles(docs["text"], width)[0], buckets))
    runs = run_offsets(keys)
    keys = keys[runs[:-1]]
    offsets = run_offsets(keys >> 32)
    return {
        "block": np.full(len(offsets) - 1, docs["block"][0].as_py()),
        "bucket": keys[offsets[:-1]] >> 32,
        "keys": pack_rows(keys, offsets, 4),
        "counts": pack_rows(np.diff(runs), offsets, 4),
    }


def _sum_bucket_counts(rows: pa.Table) -> Columns:
    (keys, offsets), (counts, _) = unpack_rows(rows["keys"], 4), unpack_rows(
        rows["counts"], 4
    )
    order = stable_argsort(keys)
    runs = run_offsets(keys[order])
    counts[order] = np.repeat(row_sums(counts[order], runs), np.diff(runs))
    repeated = np.flatnonzero(counts > 1)
    offsets = np.searchsorted(repeated, offsets)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    offsets = np.append(offsets[nonempty_rows], len(repeated))
    return {
        "block": rows["block"].take(nonempty_rows),
        "bucket": rows["bucket"].take(nonempty_rows),
        "keys": pack_rows(keys[repeated], offsets, 4),
        "counts": pack_rows(counts[repeated], offsets, 8),
    }


def _order_block_shingles(
    width: int, buckets: int, percent: int, docs: pa.Table, totals: pa.Table
) -> Columns:
    hashes, doc_indices = _hash_shingles(docs["text"], width)
    distinct = np.flatnonzero(~pd.Index(hashes + doc_indices).duplicated())
    hashes = hashes[distinct]
    doc_indices = doc_indices[distinct]
    set_sizes = np.bincount(doc_indices, minlength=len(docs))

    keys, offsets = unpack_rows(totals["keys"], 4)
    keys |= np.repeat(totals["bucket"].to_numpy(), np.diff(offsets)) << 32
    key_indices = pd.Index(keys).get_indexer(_bucketed_keys(hashes, buckets))
    shared = np.flatnonzero(key_indices >= 0)
    n_shared = np.bincount(doc_indices[shared], minlength=len(docs))
    min_overlap = np.maximum(-(-set_sizes * percent // 100), 1)
    prefix_sizes = np.maximum(n_shared - min_overlap + 1, 0)
    n_shared[prefix_sizes == 0] = 0

    shared = shared[prefix_sizes[doc_indices[shared]] > 0]
    shared_hashes = hashes[shared]
    frequencies = unpack_rows(totals["counts"], 8)[0][key_indices[shared]]
    hash_halves = shared_hashes >> 32 & _LOW_BITS_MASK, shared_hashes & _LOW_BITS_MASK
    shared_hashes = shared_hashes[
        stable_argsort(doc_indices[shared], frequencies, *hash_halves)
    ]
    offsets = lengths_to_offsets(n_shared)
    return {
        "id": docs["doc_id"],
        "size": set_sizes,
        "digest": row_sums(hashes, lengths_to_offsets(set_sizes)),
        "prefix": to_list_array(
            shared_hashes[concat_ranges(offsets[:-1], prefix_sizes)],
            lengths_to_offsets(prefix_sizes),
        ),
        "n_shared": n_shared,
        "shared": pack_rows(shared_hashes, offsets, 8),
    }
