"""Quality filtering based on text statistics and per-host line frequency (boilerplate detection).

Only line hashes are aggregated and joined, so evaluating the rules never shuffles text. Counts are
partially aggregated within each task, and skewed line and host keys are salted in the joins.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    sort_array,
    xxhash64,
    zeroifnull,
)

from flagfall.functions.columns import named
from flagfall.llm.arrays import (
    interval_mask,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    window_hashes,
)
from flagfall.llm.batches import Columns, to_list_array, map_slices, to_struct_array
from flagfall.llm.corpus import deduplicate_by_id, wrap_rows_in_struct, remove_lines
from flagfall.llm.words import Words, hash_bytes
from flagfall.operators.joins import lookup_join
from flagfall.sources.workspace import materialize

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = b"#*$%&|<>"
_REPEAT_NGRAM_SIZE = 3
_IS_SYMBOL = bytes(byte in _SYMBOLS for byte in range(256))
_BYTE_NORMALIZATION_TABLE = bytes(range(256)).lower().replace(b"0123456789", b"0" * 10)
_PROFILE_SCHEMA = (
    f"doc_id long, host long, {', '.join(f'{name} long' for name in STATISTICS)}, "
    "lines array<struct<line_no int, line_hash long, line_words int, is_first boolean>>"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the base checks, boilerplate detection and minimum remaining content.

    A line is boilerplate on a host if it appears in more than `max_line_documents` of the host's
    documents. To cover small hosts, it is also boilerplate if it appears in more than
    `max_line_percent` of them and in at least `min_line_documents`.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 25
    max_line_percent: int = 10
    min_line_documents: int = 5
    min_words_left: int = 25
    min_percent_left: int = 30


def evaluate_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Return one row per document with its statistics, boilerplate lines and `kept` flag.

    - `n_words`, `word_chars`: the number of words and their total length in code points;
    - `n_symbols`: the number of characters from `#*$%&|<>`;
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line of the text;
    - `n_repeat_words`: the number of words covered by a trigram that repeats within the text;
    - `base_failed`: the text is too short or too repetitive;
    - `boilerplate_lines`, `n_words_left`: zero-based line numbers, and the word count without them;
    - `kept`: the text passes the base checks and retains enough words after boilerplate removal.

    Lines are compared by a 64-bit hash of their words, with A-Z lowercased and digits normalized
    to 0. Blank lines are never boilerplate. A null text has no words and fails, and documents with
    a null host are grouped together. Ids go through `deduplicate_by_id`; other columns are ignored.
    """
    docs = docs.select("doc_id", "text", named(host_col).alias("host"))
    return _evaluate_rules(deduplicate_by_id(docs), thresholds, "host")


def apply_quality_rules(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Return documents that pass `evaluate_quality`, with all columns and without boilerplate."""
    docs = deduplicate_by_id(docs)
    passed = (
        _evaluate_rules(docs, thresholds, host_col)
        .where("kept")
        .select("doc_id", "boilerplate_lines")
    )
    cleaned = col("row").withField(
        "text", remove_lines("row.text", "boilerplate_lines")
    )
    joined = wrap_rows_in_struct(docs).join(passed.hint("shuffle_hash"), "doc_id")
    return joined.select(cleaned.alias("row")).select("row.*")


def _evaluate_rules(
    docs: DataFrame, thresholds: QualityThresholds, host_col: str
) -> DataFrame:
    texts = docs.select("doc_id", "text", xxhash64(named(host_col)).alias("host"))
    profiles = materialize(map_slices(texts, _profile_documents, _PROFILE_SCHEMA))
    lines = profiles.select("doc_id", "host", inline("lines"))
    boilerplate = _find_boilerplate(lines, profiles, thresholds)
    boilerplate_by_doc = (
        lookup_join(lines, boilerplate, ["host", "line_hash"])
        .groupBy("doc_id")
        .agg(
            collect_list("line_no").alias("lines_lost"),
            F.sum("line_words").alias("lost"),
        )
    )

    n_words = col("n_words")
    n_remaining = col("n_words") - zeroifnull("lost")
    is_repetitive = (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | is_repetitive
    too_few_remaining = (n_remaining < thresholds.min_words_left) | (
        100 * n_remaining < thresholds.min_percent_left * n_words
    )
    return profiles.join(boilerplate_by_doc, "doc_id", "left").select(
        "doc_id",
        *STATISTICS,
        base_failed.alias("base_failed"),
        (~base_failed & ~(too_few_remaining & (n_remaining < n_words))).alias("kept"),
        sort_array(coalesce("lines_lost", array())).alias("boilerplate_lines"),
        n_remaining.alias("n_words_left"),
    )


def _find_boilerplate(
    lines: DataFrame, profiles: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return the `host` and `line_hash` of lines whose document frequency exceeds a threshold."""
    doc_freq = col("holders")
    counts = (
        lines.where("is_first")
        .groupBy("host", "line_hash")
        .agg(count("*").alias("holders"))
    )
    exceeds_max_docs = doc_freq > thresholds.max_line_documents
    meets_min_docs = doc_freq >= thresholds.min_line_documents
    host_counts = profiles.groupBy("host").agg(count("*").alias("host_documents"))
    exceeds_max_percent = meets_min_docs & (
        100 * doc_freq > thresholds.max_line_percent * col("host_documents")
    )
    candidates = lookup_join(
        materialize(counts.where(exceeds_max_docs | meets_min_docs)),
        host_counts,
        ["host"],
    )
    return candidates.where(exceeds_max_docs | exceeds_max_percent).select(
        "host", "line_hash"
    )


def _profile_documents(docs: pa.RecordBatch) -> Columns:
    words = Words(docs["text"])
    line_ends = np.flatnonzero(words.data == ord("\n"))
    line_starts = np.r_[0, line_ends[:-1] + 1]
    first_lines = np.searchsorted(line_ends, words.text_offsets)
    word_counts = np.diff(np.searchsorted(words.starts, line_ends), prepend=0)

    nonblank_lines = np.flatnonzero(word_counts)
    offsets = np.searchsorted(nonblank_lines, first_lines)
    doc_indices = offsets_to_row_indices(offsets)
    line_lengths = word_counts[nonblank_lines]
    exact_line_hashes = hash_bytes(
        words.data, line_starts[nonblank_lines], line_ends[nonblank_lines]
    )
    normalized_word_hashes = hash_bytes(
        _translate(words.data, _BYTE_NORMALIZATION_TABLE), words.starts, words.ends
    )
    normalized_line_hashes = row_sums(
        mix64(normalized_word_hashes + concat_ranges(0, line_lengths)),
        lengths_to_offsets(line_lengths),
    )

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.text_offsets))

    continuation_bytes = count_bytes(words.data >> 6 == 0b10)
    line_structs = to_struct_array(
        line_no=nonblank_lines - first_lines[doc_indices],
        line_hash=normalized_line_hashes,
        line_words=line_lengths,
        is_first=~pd.Index(normalized_line_hashes + doc_indices).duplicated(),
    )
    return {
        "doc_id": docs["doc_id"],
        "host": docs["host"],
        "n_words": words.counts,
        "word_chars": row_sums(words.ends - words.starts, words.offsets)
        - continuation_bytes,
        "n_symbols": count_bytes(_translate(words.data, _IS_SYMBOL).view(bool)),
        "n_dup_lines": row_sums(
            pd.Index(exact_line_hashes + doc_indices).duplicated(), offsets
        ),
        "n_repeat_words": _count_repeated_words(words),
        "lines": to_list_array(line_structs, offsets),
    }


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = words.window_starts(_REPEAT_NGRAM_SIZE)
    doc_ngram_keys = window_hashes(
        words.hashes(), _REPEAT_NGRAM_SIZE
    ) + offsets_to_row_indices(words.offsets)
    repeat_starts = starts[pd.Index(doc_ngram_keys[starts]).duplicated(keep=False)]
    return row_sums(
        interval_mask(repeat_starts, repeat_starts + _REPEAT_NGRAM_SIZE, len(words)),
        words.offsets,
    )


def _translate(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)
