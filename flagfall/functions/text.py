"""Column functions for blank checks, name normalization and content hashing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    to_json,
    trim,
    unhex,
    when,
)

from flagfall.functions.columns import ColumnOrName, as_column


def is_filled(text: ColumnOrName) -> Column:
    """Check whether the string contains a non-space character. Never returns null."""
    return as_column(text).isNotNull() & (trim(text) != "")


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the string is null, empty or only spaces. Never returns null."""
    return ~is_filled(text)


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace blank strings with null."""
    return when(is_filled(text), as_column(text))


def count_char(text: ColumnOrName, character: str) -> Column:
    """Count the occurrences of an ASCII character in the string."""
    return octet_length(text) - octet_length(replace(text, lit(character)))


def snake_case(name: ColumnOrName) -> Column:
    """Convert a header or key to snake_case, preserving accents: ' Fare ($) ' becomes 'fare'."""
    return btrim(regexp_replace(lower(name), r"[^\p{L}\p{N}_]+", "_"), lit("_"))


def match_key(name: ColumnOrName) -> Column:
    """Normalize a name for matching: lowercase words, single spaces and no punctuation."""
    return trim(regexp_replace(lower(name), r"[^\p{L}\p{N}]+", " "))


def hash_columns(*columns: ColumnOrName) -> Column:
    """Hash string columns into a 32-byte SHA-256 digest to reduce shuffle and state size.

    The values are hashed as a JSON array, which distinguishes null from the empty string and
    preserves the boundaries between values.
    """
    return unhex(sha2(to_json(array(*columns)), 256))
