"""Shared helpers for corpus operators: deduplication by ID, and word and line processing."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    lit,
    min_by,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    to_json,
    transform,
    trim,
    when,
    zeroifnull,
)

from flagfall.functions.columns import ColumnOrName, as_column, named
from flagfall.operators.joins import lookup_join
from flagfall.sources.workspace import materialize_with_count

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def deduplicate_by_id(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return one row per ID, as input for operators that compare documents.

    Rows with a null ID are dropped because they cannot be referenced. Rows that share an ID are
    treated as versions of one document, and the one whose JSON serialization sorts first is kept.
    """
    df = df.filter(col(id_column).isNotNull())
    counts = df.groupBy(id_column).count()
    duplicate_ids, count = materialize_with_count(
        counts.filter(col("count") > 1).select(id_column)
    )
    if not count:
        return df
    wrapped_df = wrap_rows_in_struct(df, id_column)
    unique_df = lookup_join(wrapped_df, duplicate_ids, [id_column], "left_anti")
    versions = lookup_join(wrapped_df, duplicate_ids, [id_column], "left_semi").groupBy(
        id_column
    )
    deduplicated_df = versions.agg(min_by("row", to_json("row")).alias("row"))
    return unique_df.unionByName(deduplicated_df).select("row.*")


def wrap_rows_in_struct(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Select the ID and nest all columns in a `row` struct to avoid name collisions."""
    return df.select(id_column, struct(*map(named, df.columns)).alias("row"))


def word_count(text: ColumnOrName) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(WORD_PATTERN))).cast("long")


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse each run of whitespace to a single space and trim the result."""
    return _collapse_whitespace(as_column(text), replace(text, lit("\n"), lit(" ")))


def normalize_line_whitespace(line: ColumnOrName) -> Column:
    """Faster variant of `normalize_whitespace` for text without line feeds."""
    return _collapse_whitespace(as_column(line), as_column(line))


def split_lines(text: ColumnOrName) -> Column:
    """Split text on line feeds, keeping empty lines."""
    return split(text, "\n")


def remove_lines(text: ColumnOrName, line_indices: ColumnOrName) -> Column:
    """Remove the lines at the given zero-based indices. A null array removes nothing."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_indices
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    filtered_text = bind_once(split_lines(text), join_remaining_lines)
    return when(size(line_indices) > 0, filtered_text).otherwise(as_column(text))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if a lambda in `func` references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def count_chunks(total: int | None, chunk_size: int) -> int:
    """Return the number of chunks needed to hold `total` items, with a minimum of one."""
    return max(1, -(-(total or 0) // chunk_size))


def _collapse_whitespace(text: Column, single_line: Column) -> Column:
    # Substring checks are much faster than the regex, which most texts do not need.
    whitespace_checks = [single_line.contains("  "), *map(text.contains, "\t\v\f\r")]
    collapsed = regexp_replace(text, r"\s+", " ")
    return trim(when(reduce(or_, whitespace_checks), collapsed).otherwise(single_line))
