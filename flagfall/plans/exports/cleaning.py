"""Rewrite raw exports with snake_case headers, leaving cell values unchanged.

The output contains one folder per distinct normalized header, readable as a whole by any CSV
reader, plus a report covering all exports. Each part is numbered by its first line in the export:

    csv-layout=<digest>/csv-source=<export name>/csv-part=0/part-....txt
    _report/files/    Parquet: file_id, clean_names, rejection, layout
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    collect_set,
    concat_ws,
    explode,
    get,
    isnull,
    lit,
    regexp_extract,
    replace,
    sha2,
    size,
    substring,
    transform,
    url_decode,
    when,
)

from flagfall.functions.csv_text import fit_record, join_cells, split_cells
from flagfall.operators.joins import lookup_join, materialize_and_check_broadcast
from flagfall.plans.exports.headers import file_headers, is_data
from flagfall.schemas import TRIP_COLUMNS
from flagfall.sources.csv_files import RowReader, parse_data_cells
from flagfall.sources.csv_records import CsvFiles
from flagfall.sources.files import HadoopPath, replacing_folder
from flagfall.sources.workspace import work_scope

logger = logging.getLogger(__name__)

# Output partition columns. The hyphens prevent collisions with snake_case data columns.
_LAYOUT, _SOURCE, _PART = _FOLDERS = ("csv-layout", "csv-source", "csv-part")
_REPORT_SUBDIR = "_report/files"
_REPORT_SCHEMA = (
    "file_id string, clean_names array<string>, rejection string, layout string"
)
_MAX_LOGGED_FILES = 1000


def clean_exports(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    file_paths: Sequence[str] | None = None,
) -> DataFrame:
    """Clean all CSV files under `input_path`, or only `file_paths`, overwriting existing output.

    A file is rejected entirely if its header cannot be normalized or it ends inside a quoted cell.
    Otherwise, empty records are skipped and ragged records are truncated or padded to the header
    width. Returns the report and logs its first 1,000 files, rejected files first.
    """
    with replacing_folder(spark, output_path) as staging_path, work_scope(spark):
        source = CsvFiles(spark, input_path, file_paths)
        header_hash = substring(sha2(join_cells("clean_names"), 256), 1, 16)
        files_df = file_headers(source).withColumn("layout", header_hash)
        files_df.hint("rebalance").write.parquet(f"{staging_path}/{_REPORT_SUBDIR}")
        lines_df = build_cleaned_lines(
            source.records(), read_cleaning_report(spark, staging_path)
        )
        lines_df.write.partitionBy(*_FOLDERS).mode("append").text(staging_path)

    report_df = read_cleaning_report(spark, output_path)
    for row in report_df.orderBy(isnull("rejection"), "file_id").take(
        _MAX_LOGGED_FILES
    ):
        if row.rejection:
            logger.warning("Rejected %s: %s", row.file_id, row.rejection)
        else:
            logger.info("Cleaned %s: %s", row.file_id, ", ".join(row.clean_names))
    return report_df


def build_cleaned_lines(records_df: DataFrame, report_df: DataFrame) -> DataFrame:
    """Return sorted lines and their partition columns, with the normalized header in each part.

    Records are shuffled only if the headers are too large to broadcast.
    """
    accepted_df = report_df.filter("rejection IS NULL").select(
        "file_id",
        col("layout").alias(_LAYOUT),
        join_cells("clean_names").alias("header_text"),
        size("clean_names").alias("width"),
    )
    headers_df, can_broadcast = materialize_and_check_broadcast(accepted_df)
    is_part_start = col("line_no") == col("part")
    records_df = records_df.filter(is_part_start | is_data())
    if can_broadcast:
        joined_df = records_df.join(broadcast(headers_df), "file_id")
    else:
        joined_df = lookup_join(records_df, headers_df, ["file_id"]).repartition(
            "file_id", "part"
        )
    header_line = when(is_part_start, col("header_text"))
    data_line = when(is_data(), fit_record("line_text", col("width")))
    output_df = joined_df.withColumnsRenamed({"file_id": _SOURCE}).withColumn(
        _PART, col("part")
    )
    sorted_df = output_df.sortWithinPartitions(*_FOLDERS, "line_no")
    return sorted_df.select(
        *_FOLDERS, concat_ws("\n", header_line, data_line).alias("text")
    )


def read_cleaning_report(spark: SparkSession, cleaned_path: str) -> DataFrame:
    """Read the report written by `clean_exports`."""
    return spark.read.schema(_REPORT_SCHEMA).parquet(f"{cleaned_path}/{_REPORT_SUBDIR}")


def is_cleaned_folder(spark: SparkSession, path: str) -> bool:
    """Return whether a folder is the output of `clean_exports`."""
    return (HadoopPath(spark, path) / _REPORT_SUBDIR).exists()


def read_cleaned(
    spark: SparkSession, cleaned_path: str, source_column: str | None = None
) -> DataFrame:
    """Read the cleaned records into one DataFrame of string columns; see `by_name_reader`."""
    source = CsvFiles(spark, cleaned_path)
    return by_name_reader(source, source_column)(source.records())


def by_name_reader(source: CsvFiles, source_column: str | None = None) -> RowReader:
    """Build a single-scan reader for cleaned files with varying headers, matching columns by name.

    The schema is the trip columns followed by any extra columns found in the files. If given,
    `source_column` comes first and holds the export name. Empty cells are read as empty strings,
    and columns missing from a file as null.
    """
    headers_df = source.files.select(
        "file_id", split_cells("header_text").alias("names")
    )
    (header_names,) = (
        headers_df.select(explode("names").alias("name"))
        .agg(collect_set("name"))
        .first()
    )
    columns = [*TRIP_COLUMNS, *sorted(set(header_names) - set(TRIP_COLUMNS))]
    column_indices = transform(
        lit(columns), lambda name: array_position("names", name) - 1
    )
    encoded_name = regexp_extract("file_id", f"{_SOURCE}=([^/]*)", 1)
    export_name = url_decode(replace(encoded_name, lit("+"), lit("%2B")))
    files_df = headers_df.select(
        "file_id",
        column_indices.cast("array<int>").alias("places"),
        export_name.alias("export"),
    )

    def parse_records(records_df: DataFrame) -> DataFrame:
        cells = [
            get("cells", col("places")[i]).alias(name) for i, name in enumerate(columns)
        ]
        lineage_columns = [col("export").alias(source_column)] if source_column else []
        return lookup_join(parse_data_cells(records_df), files_df, ["file_id"]).select(
            *lineage_columns, *cells
        )

    return parse_records
