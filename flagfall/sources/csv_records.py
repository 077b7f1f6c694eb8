"""Parallel reader for CSV files of any size and with any headers, producing one row per record.

Parsing follows Python's `csv` module regardless of file size: a quote opens a quoted field only at
the start of a field, and LF, CRLF or CR terminates a record only outside a quoted field.

Spark's built-in reader processes each multiline CSV file in a single task. This reader instead
computes whether each line ends inside a quoted field, for both possible initial quote states. The
first pass aggregates the results into one row per block (input split) to determine each block's
initial state. The second pass assembles lines into records within each block. Only records that
span blocks are shuffled.
"""

import re
import sys
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    lag,
    last,
    lit,
    max_by,
    replace,
    rtrim,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from flagfall.functions.csv_text import ends_inside_quotes
from flagfall.sources.files import HadoopPath
from flagfall.sources.workspace import materialize, materialize_with_metrics

# Pickle this module by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_SCHEMA = (
    "file_id string, file_path string, block long, lines long, header_text string, "
    "if_outside boolean, if_inside boolean"
)
_FRAGMENT_SCHEMA = (
    "file_id string, line_no long, part long, line_text string, begins boolean"
)
_RECORD_COLUMNS = ("file_id", "line_no", "line_text", "part")


class CsvFiles:
    """Reader for the CSV files under a path, optionally limited to `selected_paths`.

    `files` has one row per non-empty file, with `file_id` (its path relative to the input path),
    `header_text` (its first record) and `is_closed` (false if it ends inside a quoted field).
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        selected_paths: Sequence[str] | None = None,
    ):
        root = HadoopPath(spark, path)
        while not root.is_folder():
            root = root.parent
        self._spark, self._depth = spark, root.depth
        self._lines = _read_lines(
            spark,
            (
                str(path)
                if selected_paths is None
                else [*map(_escape_glob, selected_paths)]
            ),
        )

        first_block_text = when(col("block") == 0, col("text"))
        summarize = partial(_summarize_blocks, self._depth)
        blocks = self._lines.withColumn("text", first_block_text).mapInArrow(
            summarize, _BLOCK_SCHEMA
        )
        self._blocks, metrics = materialize_with_metrics(
            _with_quote_states(blocks),
            crossings=count_if(col("begins_inside") & col("is_closed")),
            line_count=zeroifnull(F.sum("lines")),
        )
        self.line_count: int = metrics["line_count"]
        self._crossing = self._crossing_records() if metrics["crossings"] else None

        files = self._blocks.filter("block = 0").select(
            "file_id", "header_text", "is_closed"
        )
        if self._crossing is not None:
            cross_block_headers = self._crossing.filter("line_no = 0").select(
                "file_id", "line_text"
            )
            files = files.join(cross_block_headers, "file_id", "left")
            files = files.withColumn(
                "header_text", coalesce("header_text", "line_text")
            )
        header = rtrim("header_text", lit("\r\n")).alias("header_text")
        self.files = files.select("file_id", header, "is_closed")

    def file_ids(self) -> DataFrame:
        """Return the `file_id` of every file in Spark's file listing, including empty files."""
        ids = [_file_id(path, self._depth) for path in self._lines.inputFiles()]
        return self._spark.createDataFrame(
            pa.table({"file_id": pa.array(ids, pa.string())})
        )

    def lines_before(self) -> DataFrame:
        """Return, for each `file_id`, the total line count of the files that sort before it.

        Uses an unpartitioned window, so the number of files must be bounded.
        """
        line_count = F.sum("lines")
        line_offset = F.sum(line_count).over(Window.orderBy("file_id")) - line_count
        return self._blocks.groupBy("file_id").agg(line_offset.alias("lines_before"))

    def records(self) -> DataFrame:
        """Return each file's records up to any unterminated quote, ordered within each `part`.

        `line_no` is the record's first line number within its `file_id` (0 for the header), and
        `line_text` is the record without its line terminator. `part` identifies consecutive
        records read by one task and equals the `line_no` of the first one.
        """
        records = self._pieces(lit(True), whole=True).select(*_RECORD_COLUMNS)
        if self._crossing is not None:
            records = records.unionByName(self._crossing)
        return records.withColumn("line_text", rtrim("line_text", lit("\r\n")))

    def _pieces(self, block_filter: Column, whole: bool) -> DataFrame:
        """Return the matching blocks' complete records if `whole`, otherwise their fragments."""
        # The broadcast is small: it only covers files that Spark split, at 18 bytes per block.
        block_states = self._blocks.filter("is_split").select(
            xxhash64("file_path", "block").alias("key"),
            "first_line",
            "begins_inside",
            expr("is_closed AND (begins_inside OR ends_inside)").alias("is_crossed"),
        )
        keyed_lines = self._lines.withColumn("key", xxhash64("file_path", "block"))
        joined_df = keyed_lines.join(broadcast(block_states), "key", "left").filter(
            block_filter
        )
        return joined_df.mapInArrow(
            partial(_split_blocks, self._depth, whole), _FRAGMENT_SCHEMA
        )

    def _crossing_records(self) -> DataFrame:
        fragments = self._pieces(col("is_crossed"), whole=False)
        running_window = Window.partitionBy("file_id").orderBy("line_no")
        first_line = F.max(when(col("begins"), col("line_no"))).over(running_window)
        sorted_fragments = sort_array(collect_list(struct("line_no", "line_text")))
        grouped = fragments.withColumn("part", first_line).groupBy("file_id", "part")
        records = grouped.agg(
            array_join(sorted_fragments["line_text"], "").alias("line_text")
        )
        return materialize(records.withColumn("line_no", col("part")))


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Return `CsvFiles.records` for a path. Raises `ValueError` on an unterminated quote."""
    source = CsvFiles(spark, path)
    if malformed_file := source.files.filter("NOT is_closed").first():
        raise ValueError(f"{malformed_file.file_id} ends inside a quoted cell.")
    return source.records()


def _read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read each line with its terminator, its block and its end quote state per initial state."""
    # Input splits depend on the config of the scan's session. Use a session with a fixed config so
    # that all passes see the same blocks, even if the cluster scales up between them.
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith(("spark.sql.files.", "spark.sql.sources.parallel", "fs.")):
            scan_session.conf.set(key, value)
    scan_session.conf.set(
        "spark.sql.leafNodeDefaultParallelism", spark.sparkContext.defaultParallelism
    )
    scan = scan_session.read.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        "_metadata.file_path", "_metadata.file_block_start", concat("value", lit("\n"))
    )
    lines = spark.sql("SELECT '' AS file_path, 0L AS block, '' AS text LIMIT 0").union(
        scan
    )

    text = col("text")
    has_bare_cr = replace(text, lit("\r\n")).contains("\r")
    split_lines = when(has_bare_cr, split(text, r"(?<=\r)(?!\n)")).otherwise(
        array(text)
    )
    return lines.withColumn("text", explode(split_lines)).withColumns(
        {
            "if_outside": text.contains('"') & ends_inside_quotes(text),
            "if_inside": ~text.contains('"')
            | ends_inside_quotes(concat(lit('"'), text)),
        }
    )


def _with_quote_states(blocks: DataFrame) -> DataFrame:
    """Add each block's `first_line`, start and end quote states, and its file's `is_closed` flag.

    A block either resets the state to a fixed value, preserves it or toggles it. The current state
    is therefore the value of the last reset, inverted once for each toggle since.
    """
    file_window = Window.partitionBy("file_id")
    running_window = file_window.orderBy("block")
    parity = (
        count_if(col("if_outside") & ~col("if_inside")).over(running_window) % 2 == 1
    )
    blocks = blocks.withColumn("flipped", parity)
    reset_state = when(
        col("if_outside") == col("if_inside"), col("if_outside") != col("flipped")
    )
    last_reset = coalesce(
        last(reset_state, ignorenulls=True).over(running_window), lit(False)
    )
    return blocks.withColumn("ends_inside", last_reset != col("flipped")).withColumns(
        {
            "first_line": F.sum("lines").over(running_window) - col("lines"),
            "begins_inside": lag("ends_inside", 1, False).over(running_window),
            "is_closed": ~max_by("ends_inside", "block").over(file_window),
            "is_split": count("*").over(file_window) > 1,
        }
    )


def _summarize_blocks(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (path, block), chunks in _group_by_block(batches):
        line_count, end_states, header, has_header = 0, [False, True], b"", False
        for chunk in chunks:
            line_states = [
                _compute_end_quote_states(chunk, state) for state in end_states
            ]
            if block == 0 and not has_header:
                has_header = not line_states[0].all()
                header_end = np.argmin(line_states[0]) if has_header else len(chunk)
                header += b"".join(
                    chunk["text"][: header_end + 1].view(pa.binary()).to_pylist()
                )
            line_count, end_states = line_count + len(chunk), [
                bool(s[-1]) for s in line_states
            ]
        header_text = pa.array([header if has_header else None], pa.binary()).view(
            pa.string()
        )
        columns = [
            [_file_id(path, depth)],
            [path],
            [block],
            [line_count],
            header_text,
            end_states[:1],
            end_states[1:],
        ]
        yield pa.record_batch(columns, _parse_column_names(_BLOCK_SCHEMA))


def _split_blocks(
    depth: int, whole: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (path, _), chunks in _group_by_block(batches):
        file_id, part = _file_id(path, depth), None
        for line_nos, texts, starts_record, ends_record in _join_lines(chunks):
            if len(texts) and whole == (starts_record and ends_record):
                part = int(line_nos[0]) if part is None else part
                repeat = partial(pa.repeat, size=len(texts))
                columns = [
                    repeat(file_id),
                    line_nos,
                    repeat(part),
                    texts,
                    repeat(starts_record),
                ]
                yield pa.record_batch(columns, _parse_column_names(_FRAGMENT_SCHEMA))


def _join_lines(chunks: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Concatenate a block's lines into records and record fragments.

    Yields batches as `(first line numbers, texts, starts_record, ends_record)` tuples.
    """

    def concat_lines(lines: pa.Array, offsets: np.ndarray) -> pa.Array:
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets.astype(np.int32), lines), ""
        )

    buffer = None
    for chunk in chunks:
        if buffer is None:
            line_no = chunk["first_line"][0].as_py() or 0
            in_quotes = chunk["begins_inside"][0].as_py()
            buffer = chunk["text"][:0]
            starts_record = not in_quotes
        line_states = _compute_end_quote_states(chunk, bool(in_quotes))
        offsets = np.r_[0, len(buffer) + 1 + np.flatnonzero(~line_states)]
        lines = pa.concat_arrays([buffer, chunk["text"]])
        line_nos = line_no + offsets[:-1]
        texts = concat_lines(lines, offsets)
        first_record_idx = 0 if starts_record else 1
        yield line_nos[:first_record_idx], texts[:first_record_idx], False, True
        yield line_nos[first_record_idx:], texts[first_record_idx:], True, True
        line_no = line_no + offsets[-1]
        in_quotes = line_states[-1]
        buffer = lines[offsets[-1] :]
        starts_record = starts_record or len(texts) > 0
    if len(buffer):
        yield np.array([line_no]), concat_lines(
            buffer, np.array([0, len(buffer)])
        ), starts_record, False


def _compute_end_quote_states(
    lines: pa.RecordBatch, starts_in_quotes: bool
) -> np.ndarray:
    """Whether each line ends inside a quoted cell. This is `_with_states` for lines."""
    if_outside, if_inside = (
        np.r_[starts_in_quotes, lines[name].to_numpy(zero_copy_only=False)]
        for name in ("if_outside", "if_inside")
    )
    parity = np.logical_xor.accumulate(if_outside & ~if_inside)
    last_reset_idx = np.maximum.accumulate(
        np.arange(len(parity)) * (if_outside == if_inside)
    )
    return ((if_outside ^ parity)[last_reset_idx] ^ parity)[1:]


def _group_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each block's `(file path, start offset)` key and an iterator over its line chunks."""

    def iter_chunks() -> Iterator[tuple]:
        for batch in filter(len, batches):
            paths, blocks = batch["file_path"], batch["block"]
            is_boundary = pc.or_(
                pc.not_equal(paths[1:], paths[:-1]),
                pc.not_equal(blocks[1:], blocks[:-1]),
            )
            starts = [
                0,
                *(index + 1 for index in pc.indices_nonzero(is_boundary).to_pylist()),
            ]
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                yield (paths[start].as_py(), blocks[start].as_py()), batch[start:end]

    for key, group in groupby(iter_chunks(), itemgetter(0)):
        yield key, map(itemgetter(1), group)


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _file_id(url: str, depth: int) -> str:
    return unquote(urlsplit(url).path).split("/", depth + 1)[-1]


def _parse_column_names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(",")]
