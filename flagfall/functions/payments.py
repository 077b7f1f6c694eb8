"""Column functions for the payment fields of typed trips."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, trim

from flagfall.functions.numbers import finite_or_null
from flagfall.functions.text import blank_to_null


def payment_method() -> Column:
    """Trim and lowercase `payment_type`, defaulting to 'unknown' if it is blank."""
    return coalesce(lower(trim(blank_to_null("payment_type"))), lit("unknown"))


def has_fare_and_tips() -> Column:
    """Check for a positive fare and a non-negative tip, both finite. This excludes refunds."""
    return (finite_or_null("fare") > 0) & (finite_or_null("tips") >= 0)
