"""Projections that normalize column names, flatten structs and cast trip fields."""

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when
from pyspark.sql.types import DoubleType, LongType

from flagfall.functions.columns import ColumnOrName
from flagfall.functions.numbers import to_number, to_whole_number
from flagfall.functions.text import is_filled
from flagfall.schemas import TYPED_TRIP_SCHEMA

_PARSERS_BY_TYPE = {LongType(): to_whole_number, DoubleType(): to_number}


def select_with_pushdown_barrier(rows: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select expensive expressions so that downstream filters do not re-evaluate them.

    Spark pushes a filter below a plain projection by inlining the expressions, once per
    reference, so a message would be parsed several times. It does not push past a generator.
    """
    return rows.select(inline(array(struct(*columns))))


def normalize_name(name: str) -> str:
    """Convert a column name to snake_case, by the same rule as the equivalent column function."""
    return "_".join(re.findall(r"\w+", name.lower())).strip("_")


def normalize_column_names(rows: DataFrame) -> DataFrame:
    """Rename all columns to snake_case. Raise if a resulting name is empty or a duplicate."""
    names = [normalize_name(name) for name in rows.columns]
    name_counts = Counter(names)
    invalid_cols = [
        raw
        for raw, name in zip(rows.columns, names)
        if not name or name_counts[name] > 1
    ]
    if invalid_cols:
        raise ValueError(
            f"These columns have empty or colliding clean names: {invalid_cols}"
        )
    return rows.toDF(*names)


def flatten_struct(
    rows: DataFrame, struct_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Select a struct's fields as top-level columns, followed by the `keep` columns."""
    return rows.select(f"{struct_col}.*", *keep)


def add_missing_text_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add a null string column for each of `names` that is missing."""
    missing_cols = [name for name in names if name not in rows.columns]
    return rows.withColumns(dict.fromkeys(missing_cols, lit(None).cast("string")))


def typed_trips(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse the 22 typed trip fields and append `keep`. Invalid or missing values become null."""
    fields = [
        _PARSERS_BY_TYPE.get(field.dataType, col)(field.name).alias(field.name)
        for field in TYPED_TRIP_SCHEMA
    ]
    return add_missing_text_columns(rows, TYPED_TRIP_SCHEMA.names).select(
        *fields, *keep
    )


def has_required_ids() -> Column:
    """Check that both `trip_id` and `taxi_id` are populated."""
    return is_filled("trip_id") & is_filled("taxi_id")


def split_by_required_ids(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows with both ids, and rejected rows with the reason in `verdict`."""
    rejection_reason = (
        when(is_filled("taxi_id"), "no_trip_id")
        .when(is_filled("trip_id"), "no_taxi_id")
        .otherwise("no_ids")
    )
    rejected_df = rows.filter(~has_required_ids()).withColumn(
        "verdict", rejection_reason
    )
    return rows.filter(has_required_ids()), rejected_df
