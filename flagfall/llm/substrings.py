"""Substring deduplication using matching statistics against a per-shard FM-index.

Querying every shard with every document would be quadratic in the corpus size. Instead, the corpus
is sharded by content, so all occurrences of a window are co-located:

1. A window's anchor (minimizer) is its `anchor_words`-gram with the smallest hash. Consecutive
   windows with the same anchor form a passage, and identical windows have identical anchors.
2. A passage whose anchor is used nowhere else in the corpus cannot repeat and is filtered out.
3. Identical passages are deduplicated and counted. A hot anchor, one with too many distinct
   passages, is split: each of its windows becomes a passage anchored by the hash of all its words.
4. Passages are sharded by anchor. Each shard builds its index and queries it with its own
   passages. A matching statistic of at least the window size marks a repeated interval.
5. The intervals are joined back to every occurrence of their passage and removed from the texts.

Hashes only route passages. Shards compare the words themselves, so the result is exact.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    first,
    lit,
    md5,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    xxhash64,
)

from flagfall.llm.arrays import (
    interval_mask,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
    window_hashes,
)
from flagfall.llm.batches import (
    Columns,
    to_list_array,
    map_groups,
    map_slices,
    to_struct_array,
)
from flagfall.llm.corpus import bind_once, deduplicate_by_id, count_chunks
from flagfall.llm.fm_index import FMIndex
from flagfall.llm.words import Words, to_string_array
from flagfall.operators.joins import lookup_join
from flagfall.sources.workspace import (
    materialize,
    materialize_with_metrics,
    new_work_folder,
    work_scope,
)

_ANCHOR_SCHEMA = "anchor long, doc_id long, start int, uses int"
_PASSAGE_SCHEMA = "anchor long, doc_id long, start int, n_words int, passage string"
_INTERVAL_SCHEMA = "digest binary, first int, end int"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, text string, "
    "removed array<struct<start int, end int>>"
)


def remove_repeated_substrings(
    docs: DataFrame,
    window: int = 35,
    anchor_words: int = 12,
    shard_words: int = 500_000,
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once.

    All occurrences are removed, including repeats within a document. Returns one row per document
    with `doc_id`, `n_words`, `n_removed`, the remaining `text` in its original layout, and the
    `removed` intervals (`start`, `end`) as zero-based word offsets. `anchor_words` and
    `shard_words` affect cost and per-task memory, but not the result.

    A null text is returned empty, and a text shorter than a window is unchanged. Ids go through
    `deduplicate_by_id`, so duplicate rows do not count as repeated text. Other columns are ignored.
    """
    if window < 1 or anchor_words < 1:
        raise ValueError("window and anchor_words must be at least 1.")
    spark = docs.sparkSession
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    folder = new_work_folder(spark, "intervals")
    with work_scope(spark):
        passages = materialize(
            _find_shared_passages(docs, window, min(anchor_words, window))
        )
        passages = _split_hot_anchors(passages, window, shard_words // 4)
        intervals = materialize(
            _find_repeated_intervals(passages, window, shard_words), folder
        )
    docs_with_intervals = docs.join(intervals.hint("shuffle_hash"), "doc_id", "left")
    return map_slices(docs_with_intervals, _remove_intervals, _RESULT_SCHEMA)


def _find_shared_passages(docs: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Return the passages whose anchor is used more than once.

    Only unique anchors are joined back to their documents, as an exclusion list. Each has a single
    location, so a frequent anchor is never used as a join key.
    """
    anchors = map_slices(
        docs, partial(_list_anchors, window, anchor_words), _ANCHOR_SCHEMA
    )
    location_aggs = [F.min(name).alias(name) for name in ("doc_id", "start")]
    unique_anchors = (
        anchors.groupBy("anchor")
        .agg(F.sum("uses").alias("uses"), *location_aggs)
        .filter("uses = 1")
    )
    skipped_starts = unique_anchors.groupBy("doc_id").agg(
        collect_list("start").alias("skipped")
    )
    docs_with_skips = docs.join(skipped_starts.hint("shuffle_hash"), "doc_id", "left")
    passages = map_slices(
        docs_with_skips,
        partial(_extract_passages, window, anchor_words),
        _PASSAGE_SCHEMA,
    )
    return passages.withColumn("digest", _digest("passage"))


def _split_hot_anchors(passages: DataFrame, window: int, max_words: int) -> DataFrame:
    """Split the passages of hot anchors into single windows to avoid oversized shards."""

    def sliding_windows(words: Column) -> Column:
        starts = sequence(lit(1), size(words) - window + 1)
        return transform(
            starts, lambda start: array_join(F.slice(words, start, window), " ")
        )

    by_anchor = (
        passages.select("anchor", "digest", "n_words").distinct().groupBy("anchor")
    )
    hot_anchors = by_anchor.agg(
        (F.sum("n_words") > max_words).alias("is_crowded")
    ).filter("is_crowded")
    flagged_passages = lookup_join(passages, hot_anchors, ["anchor"], "left")
    exploded_windows = posexplode(
        bind_once(split("passage", " "), sliding_windows)
    ).alias("shift", "passage")
    split_passages = flagged_passages.filter("is_crowded").select(
        "doc_id", "start", exploded_windows
    )
    split_passages = split_passages.withColumns(
        {
            "anchor": xxhash64("passage"),
            "start": col("start") + col("shift"),
            "n_words": lit(window),
            "digest": _digest("passage"),
        }
    )
    unsplit_passages = flagged_passages.filter(col("is_crowded").isNull())
    return unsplit_passages.select(passages.columns).unionByName(
        split_passages.select(passages.columns)
    )


def _find_repeated_intervals(
    passages: DataFrame, window: int, shard_words: int
) -> DataFrame:
    """Return each document's repeated `intervals`, which may overlap."""
    passage_aggs = [
        first(name).alias(name) for name in ("anchor", "n_words", "passage")
    ]
    distinct_passages, metrics = materialize_with_metrics(
        passages.groupBy("digest").agg(count("*").alias("copies"), *passage_aggs),
        words=F.sum("n_words"),
    )
    shard = pmod("anchor", lit(count_chunks(metrics["words"], shard_words))).alias(
        "shard"
    )
    sharded_passages = distinct_passages.select(shard, "digest", "copies", "passage")
    matches = map_groups(
        sharded_passages, ["shard"], partial(_search_shard, window), _INTERVAL_SCHEMA
    )

    occurrences = lookup_join(
        passages.select("digest", "doc_id", "start"), matches, ["digest"]
    )
    start = col("start") + col("first")
    end = col("start") + col("end")
    interval = struct(start.alias("start"), end.alias("end"))
    return occurrences.groupBy("doc_id").agg(collect_list(interval).alias("intervals"))


def _digest(passage_col: str) -> Column:
    return unhex(md5(passage_col))


class _Passages:
    """The passages in a batch of texts; `firsts` holds their batch-relative start word indices."""

    def __init__(self, words: Words, window: int, anchor_words: int):
        n_candidates = window - anchor_words + 1
        hashes = window_hashes(words.hashes(), anchor_words)
        # Pack each hash's position into its low bits so a sliding minimum also gives the argmin.
        sliding_min = hashes >> 32 << 32 | np.arange(len(words))
        covered_width = 1
        while covered_width < n_candidates:
            step = min(covered_width, n_candidates - covered_width)
            sliding_min[:-step] = np.minimum(sliding_min[:-step], sliding_min[step:])
            covered_width += step
        starts = words.window_starts(window)
        anchor_positions = sliding_min[starts] & 0xFFFFFFFF
        doc_indices = offsets_to_row_indices(words.offsets)[starts]

        # In periodic text the same anchor can repeat indefinitely, so split long runs.
        runs = run_offsets(hashes[anchor_positions], doc_indices)
        chunks_per_run = -(-np.diff(runs) // n_candidates)
        runs = np.r_[
            np.repeat(runs[:-1], chunks_per_run)
            + n_candidates * concat_ranges(0, chunks_per_run),
            len(starts),
        ]
        first_windows = runs[:-1]
        last_windows = runs[1:] - 1
        self.anchors = hashes[anchor_positions[first_windows]]
        self.uses = 1 + (
            anchor_positions[first_windows] != anchor_positions[last_windows]
        )
        self.rows = doc_indices[first_windows]
        self.firsts = starts[first_windows]
        self.starts = self.firsts - words.offsets[self.rows]
        self.sizes = last_windows - first_windows + window


def _list_anchors(window: int, anchor_words: int, docs: pa.RecordBatch) -> Columns:
    passages = _Passages(Words(docs["text"]), window, anchor_words)
    return {
        "anchor": passages.anchors,
        "doc_id": docs["doc_id"].take(passages.rows),
        "start": passages.starts,
        "uses": passages.uses,
    }


def _extract_passages(window: int, anchor_words: int, docs: pa.RecordBatch) -> Columns:
    words = Words(docs["text"])
    passages = _Passages(words, window, anchor_words)
    skipped_starts = (
        _element_word_offsets(docs["skipped"], words)
        + docs["skipped"].flatten().to_numpy()
    )
    selected = np.flatnonzero(~np.isin(passages.firsts, skipped_starts, kind="table"))
    starts = passages.firsts[selected]
    sizes = passages.sizes[selected]
    is_used = interval_mask(starts, starts + sizes, len(words))
    used_words = words.strings(np.flatnonzero(is_used))
    passage_words = used_words.take(
        concat_ranges(lengths_to_offsets(is_used)[starts], sizes)
    )
    return {
        "anchor": passages.anchors[selected],
        "doc_id": docs["doc_id"].take(passages.rows[selected]),
        "start": passages.starts[selected],
        "n_words": sizes,
        "passage": pc.binary_join(
            to_list_array(passage_words, lengths_to_offsets(sizes)), " "
        ),
    }


def _search_shard(window: int, shard: pa.Table) -> Columns:
    words = pc.split_pattern(shard["passage"].combine_chunks(), " ")
    symbols = words.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
    offsets = words.offsets.to_numpy().astype(np.int64)
    # A passage always matches itself, which counts as a repeat only if it has multiple copies.
    min_occurrences = np.where(shard["copies"].to_numpy() > 1, 1, 2)
    match_lengths = FMIndex(symbols, offsets).matching_statistics(
        symbols, offsets, min_occurrences
    )

    rows, starts, ends = _find_marked_runs(match_lengths >= window, offsets)
    return {
        "digest": shard["digest"].take(rows),
        "first": starts - offsets[rows],
        "end": ends - offsets[rows] + window - 1,
    }


def _remove_intervals(docs: pa.RecordBatch) -> Columns:
    words = Words(docs["text"])
    base_offsets = _element_word_offsets(docs["intervals"], words)
    intervals = docs["intervals"].flatten()
    starts, ends = (
        base_offsets + intervals.field(name).to_numpy() for name in ("start", "end")
    )
    rows, merged_starts, ends = _find_marked_runs(
        interval_mask(starts, ends, len(words)), words.offsets
    )
    offsets = np.searchsorted(rows, np.arange(len(docs) + 1))
    removed = to_struct_array(
        start=merged_starts - words.offsets[rows], end=ends - words.offsets[rows]
    )

    # Also remove each interval's trailing whitespace, up to the line feed `Words` adds to a text.
    line_feeds = words.text_offsets[1:] - 1
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], line_feeds[rows]
    )
    byte_lengths = byte_ends - words.starts[merged_starts]
    drop_indices = np.r_[
        concat_ranges(words.starts[merged_starts], byte_lengths), line_feeds
    ]
    text_sizes = np.diff(words.text_offsets) - 1 - row_sums(byte_lengths, offsets)
    return {
        "doc_id": docs["doc_id"],
        "n_words": words.counts,
        "n_removed": row_sums(ends - merged_starts, offsets),
        "text": to_string_array(
            np.delete(words.data, drop_indices), lengths_to_offsets(text_sizes)
        ),
        "removed": to_list_array(removed, offsets),
    }


def _find_marked_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the row index, start and end of each run of true values within a row."""
    row_indices = offsets_to_row_indices(offsets)
    runs = run_offsets(row_indices, mask)
    marked_runs = np.flatnonzero(mask[runs[:-1]])
    return row_indices[runs[marked_runs]], runs[marked_runs], runs[marked_runs + 1]


def _element_word_offsets(list_array: pa.Array, words: Words) -> np.ndarray:
    """For each element of a list column, return the index of the first word in its row's text."""
    return np.repeat(
        words.offsets[:-1], list_array.value_lengths().fill_null(0).to_numpy()
    )
