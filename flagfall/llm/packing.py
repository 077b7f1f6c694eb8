"""Pack documents into training sequences using shortest-pack-first histogram packing.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The plan is
built from a histogram of chunk lengths, so its size depends on the sequence length and not on the
corpus size. Spark ranks the chunks of each length and joins them to the plan's slots by rank.
"""

import heapq
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    bit_count,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from flagfall.llm.arrays import lengths_to_offsets, concat_ranges
from flagfall.llm.batches import (
    Columns,
    broadcast,
    byte_width,
    to_list_array,
    map_slices,
    pack_rows,
    unpack_rows,
)
from flagfall.llm.tokenizing import TokenEncoder
from flagfall.operators.scans import add_row_numbers
from flagfall.sources.workspace import materialize

_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "first_offset",
)


@dataclass(order=True)
class Pattern:
    """`count` sequences of `fill` tokens, each made of the same (length, repeats) `parts`."""

    fill: int
    parts: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, count: int) -> "Pattern":
        """Return a pattern for `count` of these sequences with a chunk of `length` appended."""
        *prefix, (last_length, repeats) = self.parts
        parts = (
            (*prefix, (last_length, repeats + 1))
            if last_length == length
            else (*self.parts, (length, 1))
        )
        return Pattern(self.fill + length, parts, count)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1
) -> DataFrame:
    """Return one row per document chunk, assigned to a sequence of at most `capacity` tokens.

    Each document is tokenized and terminated with `end_id`, giving `doc_tokens` tokens. It is split
    only if it exceeds `capacity`. A chunk holds `length` token `ids` from position `start` of its
    document, and is placed at `offset` in sequence `sequence_id`. Both are zero-based with no gaps.

    Every row is packed, including duplicates and rows with a null id. A null or empty text yields
    only `end_id`. Chunks of equal length are ordered by id, start and content, so the result is
    deterministic. Other columns are ignored.
    """
    spark = docs.sparkSession
    encoder = TokenEncoder(tokenizer_path)
    width = byte_width(max(encoder.vocabulary_size - 1, end_id))
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    tokenize = partial(
        _tokenize_and_chunk, broadcast(spark, encoder), capacity, end_id, width
    )
    chunks = map_slices(
        docs.select("doc_id", "text"), tokenize, _CHUNK_SCHEMA, slice_bytes=1 << 21
    )
    key_columns = {"piece": monotonically_increasing_id(), "content": xxhash64("ids")}
    chunks = materialize(chunks.withColumns(key_columns))

    # Safe to collect: the histogram has at most `capacity` rows.
    histogram = dict(chunks.groupBy("length").count().collect())
    slots = _build_slots(spark, shortest_pack_first(histogram, capacity))
    sort_keys = ["doc_id", "start", "content", "doc_tokens", "piece"]
    ranked = add_row_numbers(
        chunks.select("length", *sort_keys), sort_keys, by=["length"]
    )
    rank = col("row_no") - 1
    rank_in_slot = col("row_no") - 1 - col("first_rank")
    assignments = (
        ranked.join(F.broadcast(slots), "length")
        .filter((col("first_rank") <= rank) & (rank < col("end_rank")))
        .select(
            "piece",
            (col("first_sequence") + floor(rank_in_slot / col("repeats"))).alias(
                "sequence_id"
            ),
            (col("first_offset") + rank_in_slot % col("repeats") * col("length")).alias(
                "offset"
            ),
        )
    )
    return chunks.join(assignments.hint("shuffle_hash"), "piece").select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        _unpack_token_ids(width),
    )


def assemble_sequences(
    chunks: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Build the sequences planned by `pack_documents`: `sequence_id`, `ids`, `n_tokens`, `offsets`.

    `offsets` holds the start of each chunk, for attention masking. The ids are padded to
    `capacity`, unless `n_tokens` is a power of two.
    """
    parts = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    sequences = chunks.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("n_tokens")
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        capacity - col("n_tokens")
    )
    ids = concat(
        flatten("parts.ids"), array_repeat(lit(pad_id), pad_length.cast("int"))
    )
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        "n_tokens",
        col("parts.offset").alias("offsets"),
    )


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return packing patterns that hold `histogram[length]` chunks of each length.

    Chunks are placed longest first, into the sequences with the most remaining capacity. Chunks that
    do not fit start new sequences, with as many per sequence as possible. Each length adds at most
    two patterns, and a pattern has at most sqrt(2 * capacity) parts.
    """
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].fill + length <= capacity:
            shortest = heapq.heappop(patterns)
            num_assigned = min(remaining, shortest.count)
            heapq.heappush(patterns, shortest.extended(length, num_assigned))
            if num_assigned < shortest.count:
                shortest.count -= num_assigned
                heapq.heappush(patterns, shortest)
            remaining -= num_assigned
        max_repeats = capacity // length
        for repeats, count in (
            (max_repeats, remaining // max_repeats),
            (remaining % max_repeats, 1),
        ):
            if repeats and count:
                heapq.heappush(
                    patterns, Pattern(repeats * length, ((length, repeats),), count)
                )
    return sorted(patterns, reverse=True)


def _build_slots(spark: SparkSession, patterns: list[Pattern]) -> DataFrame:
    """Return one row per pattern part, with the range of chunk ranks assigned to it."""
    rows, next_rank, sequence_id = [], {}, 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.parts:
            rank = next_rank.get(length, 0)
            next_rank[length] = rank + repeats * pattern.count
            rows.append((length, rank, next_rank[length], repeats, sequence_id, offset))
            offset += length * repeats
        sequence_id += pattern.count
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))


def _tokenize_and_chunk(
    encoder: Broadcast, capacity: int, end_id: int, width: int, docs: pa.RecordBatch
) -> Columns:
    ids, offsets = encoder.value.encode(docs["text"])
    doc_tokens = np.diff(offsets) + 1
    chunk_counts = -(-doc_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(docs)), chunk_counts)
    starts = concat_ranges(0, chunk_counts) * capacity
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
    return {
        "doc_id": docs["doc_id"].take(doc_indices),
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_tokens[doc_indices],
        "ids": pack_rows(
            np.insert(ids, offsets[1:], end_id), lengths_to_offsets(lengths), width
        ),
    }


def _unpack_token_ids(width: int) -> Column:
    """Unpack token ids to integers; they are stored and shuffled at the minimum byte width."""

    @arrow_udf("array<int>")
    def unpack(packed: pa.Array) -> pa.Array:
        ids, offsets = unpack_rows(packed, width)
        return to_list_array(ids.astype(np.int32), offsets)

    return unpack("ids").alias("ids")
