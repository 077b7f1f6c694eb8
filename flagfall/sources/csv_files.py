"""Read and write UTF-8 CSV files with headers, preserving field values exactly."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    col,
    get,
    lit,
    lower,
    nullif,
    struct,
    when,
)

from flagfall.functions.columns import named
from flagfall.functions.csv_text import split_cells
from flagfall.functions.numbers import is_number_or_infinity
from flagfall.sources.csv_records import CsvFiles
from flagfall.sources.files import replacing_folder

# Parses the records of CSV files, or a subset of them, into rows of string columns.
RowReader = Callable[[DataFrame], DataFrame]

# RFC 4180: a quote is escaped by doubling it, and a backslash is a literal character.
_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Schema inference picks the first of these types that is compatible with all of a column's values.
_INFERRED_TYPES = ("int", "bigint", "double", "boolean", "date", "timestamp")


def read_csv_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share a header into string columns. See `shared_header_reader`."""
    source = CsvFiles(spark, path)
    return shared_header_reader(source)(source.records())


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_csv_raw`, but infer the schema from all rows. Empty fields become null."""
    raw_df = read_csv_raw(spark, path)
    columns = [nullif(named(name), lit("")) for name in raw_df.columns]
    type_masks = raw_df.agg(
        *(bit_and(_compatible_types_bitmask(column)) for column in columns)
    ).first()
    types = (
        _INFERRED_TYPES[(mask & -mask).bit_length() - 1] if mask else "string"
        for mask in type_masks
    )
    return raw_df.select(*map(Column.cast, columns, types)).toDF(*raw_df.columns)


def shared_header_reader(source: CsvFiles) -> RowReader:
    """Return a reader that parses data records into string columns named by the shared header.

    Blank lines are skipped, extra fields are dropped, and missing fields become empty strings.
    Raises `ValueError` if a file has a missing or mismatched header, or ends inside a quoted field.
    """
    column_names = split_cells("header_text")
    header = struct(column_names.alias("names"), "file_id")
    min_header, max_header, unclosed_quote_file = source.files.agg(
        F.min(header), F.max(header), F.min(when(~col("is_closed"), col("file_id")))
    ).first()
    if unclosed_quote_file is not None:
        raise ValueError(f"{unclosed_quote_file} ends inside a quoted cell.")
    if min_header is None or min_header.names == [""]:
        raise ValueError(
            f"{min_header.file_id if min_header else 'The input'} does not begin with a header."
        )
    if min_header.names != max_header.names:
        raise ValueError(
            f"{max_header.file_id} has another header than {min_header.file_id}."
        )
    padded_columns = [
        coalesce(get("cells", i), lit("")) for i in range(len(min_header.names))
    ]
    return (
        lambda records: parse_data_cells(records)
        .select(*padded_columns)
        .toDF(*min_header.names)
    )


def parse_data_cells(records: DataFrame) -> DataFrame:
    """Return the `file_id` and `cells` of each record, skipping headers and blank lines."""
    data_df = records.filter("line_no <> 0 AND line_text <> ''")
    return data_df.select("file_id", split_cells("line_text").alias("cells"))


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers, overwriting the directory. Nulls become empty fields."""
    # A record with a single unquoted empty field would be a blank line, which readers skip.
    empty_value = '""' if len(df.columns) == 1 else ""
    writer = df.write.options(
        **_WRITE_OPTIONS, emptyValue=empty_value, nullValue=empty_value
    )
    with replacing_folder(df.sparkSession, path) as staging_path:
        writer.csv(staging_path)


def _compatible_types_bitmask(value: Column) -> Column:
    """Return a bitmask with one bit set for each of `_INFERRED_TYPES` that can hold the value."""

    def can_cast(type_name: str) -> Column:
        return value.try_cast(type_name).isNotNull()

    def to_mask(*type_names: str) -> int:
        return sum(1 << _INFERRED_TYPES.index(type_name) for type_name in type_names)

    is_integer = value.rlike(r"\A[+-]?\d+\z")
    return (
        when(is_integer & can_cast("int"), to_mask("int", "bigint", "double"))
        .when(is_integer & can_cast("bigint"), to_mask("bigint", "double"))
        .when(is_number_or_infinity(value) | (value == "NaN"), to_mask("double"))
        .when(lower(value).isin("true", "false"), to_mask("boolean"))
        .when(
            value.rlike(r"\A\d{4}-\d\d-\d\d\z") & can_cast("date"),
            to_mask("date", "timestamp"),
        )
        .when(
            value.rlike(r"\A\d{4}-\d\d-\d\d[ T]") & can_cast("timestamp"),
            to_mask("timestamp"),
        )
        .when(value.isNotNull(), 0)
    )
