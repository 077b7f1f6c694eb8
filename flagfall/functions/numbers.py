"""Column functions for parsing numeric strings.

A valid number is a finite decimal with an optional sign, fraction, exponent and surrounding spaces.
Spark's built-in cast is more permissive: it also accepts 'NaN', '5d' and hexadecimal forms.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    nanvl,
    pmod,
    regexp_extract,
    replace,
    substring_index,
    when,
)

from flagfall.functions.columns import ColumnOrName, as_column

DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?+"

_NUMBER_PATTERN = rf"\A *+{DECIMAL_PATTERN} *+\z"
_NUMBER_OR_INFINITY_PATTERN = rf"\A *(?:{DECIMAL_PATTERN}|[+-]?(?i:inf|infinity)) *\z"
_DOUBLE_PATTERN = rf"\A *(?:{DECIMAL_PATTERN}[dDfF]?|[+-]?(?i:inf|infinity)) *\z"
_INTEGER_PATTERN = r"\A *[+-]?\d++ *\z"
_INTEGER_WITH_ZERO_FRACTION_PATTERN = r"\A *[+-]?\d++(?:\.0*+)? *\z"
_ZERO_PATTERN = rf"\A(?={_NUMBER_PATTERN})[ +-]*+[0.]++(?!\d)"
# A 64-bit integer has at most 19 significant digits and never needs a long exponent.
_LIMITED_PRECISION_PATTERN = rf"\A(?={_NUMBER_PATTERN})[ +-]*+[0.]*+(?:\d\.?){{1,19}}+[0.]*+(?:[eE][+-]?0*\d{{1,4}})? *\z"


def safe_numeric_cast(text: ColumnOrName) -> Column:
    """Cast a string to double using Spark's parsing rules, returning null on failure."""
    return as_column(text).try_cast("double")


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite doubles with null."""
    # x % inf is x if x is finite and NaN otherwise. Unlike a comparison, it evaluates x only once.
    return nanvl(as_column(value) % math.inf, lit(None))


def to_number(text: ColumnOrName) -> Column:
    """Parse a double, returning null for '', 'n/a', '1,200', '$5.25', 'NaN' and infinities."""
    return when(
        as_column(text).rlike(_NUMBER_PATTERN), finite_or_null(safe_numeric_cast(text))
    )


def is_number_or_infinity(text: ColumnOrName) -> Column:
    """Check for a number or an optionally signed, case-insensitive 'inf' or 'infinity'."""
    return as_column(text).rlike(_NUMBER_OR_INFINITY_PATTERN)


def to_double(text: ColumnOrName) -> Column:
    """Parse like `to_number`, but also accept infinities and a type suffix, as in '5d' or '5F'."""
    return when(as_column(text).rlike(_DOUBLE_PATTERN), safe_numeric_cast(text))


def to_displayed_number(text: ColumnOrName) -> Column:
    """Strip thousands separators and dollar signs, then parse with `to_number`."""
    return to_number(replace(replace(text, lit(",")), lit("$")))


def to_integer(text: ColumnOrName) -> Column:
    """Parse optionally signed digits as a bigint, returning null if invalid or out of range."""
    return when(
        as_column(text).rlike(_INTEGER_PATTERN), as_column(text).try_cast("bigint")
    )


def to_whole_number(text: ColumnOrName) -> Column:
    """Parse a whole number as a bigint: '60.0' and '6e1' give 60; '60.5' and overflows give null.

    The value is never cast to double, which is exact only up to 2**53.
    """
    text = as_column(text)
    integer_part = substring_index(text, ".", 1).try_cast("bigint")
    decimal_text = text.try_cast("decimal(38,19)").cast("string")
    integral_value = regexp_extract(decimal_text, r"\A(-?[1-9]\d*)\.0+\z", 1).try_cast(
        "bigint"
    )
    return (
        when(text.rlike(_INTEGER_WITH_ZERO_FRACTION_PATTERN), integer_part)
        .when(text.rlike(_LIMITED_PRECISION_PATTERN), integral_value)
        .when(text.rlike(_ZERO_PATTERN), 0)
    )


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Compute exact floor division of an integer by a positive integer."""
    return call_function("div", as_column(value) - pmod(value, divisor), lit(divisor))
