"""Tests for reading, writing and cleaning CSV files, using synthetic and partly malformed data."""

import csv
import io
import json
import re
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import raise_error
from flagfall.plans.exports.cleaning import (
    clean_exports,
    build_cleaned_lines,
    read_cleaned,
)
from flagfall.session import session_settings
from flagfall.sources.csv_files import read_csv_inferred, read_csv_raw, write_csv
from flagfall.sources.csv_records import read_csv_records
from flagfall.sources.topics import FolderTopic
from flagfall.streaming.replay import replay_csv
from flagfall.streaming.running import StreamRun
from tests.support import NOON, to_multiset, make_df, plan_of, collect_rows

SMALL_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": "97",
    "spark.sql.files.maxPartitionNum": "8",
}


def generate_random_rows(count, alphabet='a ,"\\\n\r#\t\x00é'):
    rng = Random(3)
    return [
        tuple("".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(3))
        for _ in range(count)
    ]


def write_files(folder, **contents):
    folder.mkdir(exist_ok=True)
    for name, text in contents.items():
        (folder / f"{name}.csv").write_text(text, newline="")
    return folder


def read_csv_rows(path):
    with open(path, newline="") as file:
        return [tuple(row) for row in csv.reader(file)]


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rows = generate_random_rows(3000)
    write_csv(
        make_df(spark, [*rows, (None,) * 3], "a string, b string, c string"),
        tmp_path / "out",
    )
    result_df = read_csv_raw(spark, tmp_path / "out")
    assert to_multiset(result_df) == to_multiset([*rows, ("",) * 3])
    assert to_multiset(result_df.select("b")) == to_multiset(
        [*(row[1:2] for row in rows), ("",)]
    )
    assert result_df.count() == len(rows) + 1


def test_single_column_round_trip_preserves_empty_records(spark, tmp_path):
    write_csv(make_df(spark, [("",), (None,), (" ",)], "a string"), tmp_path / "out")
    assert to_multiset(read_csv_raw(spark, tmp_path / "out")) == to_multiset(
        [("",), ("",), (" ",)]
    )


def test_raw_read_pads_and_truncates_ragged_records(spark, tmp_path):
    write_files(tmp_path, trips='a,b,c\n1,,""\n2,"x ""q"", y",NA\n\n4\n05,a,b,extra\n')
    assert collect_rows(read_csv_raw(spark, tmp_path)) == [
        ("1", "", ""),
        ("2", 'x "q", y', "NA"),
        ("4", "", ""),
        ("05", "a", "b"),
    ]


def test_raw_read_rejects_mismatched_headers(spark, tmp_path):
    write_files(tmp_path, one="a,b\n1,2\n", two="b,a\n2,1\n")
    with pytest.raises(ValueError, match="has another header"):
        read_csv_raw(spark, tmp_path).collect()


def test_schema_inference_uses_all_rows(spark, tmp_path):
    write_files(tmp_path, trips="a,b,c\n" + "1,1,1\n" * 500 + ",1.5,x\n")
    dtypes = [dtype for _, dtype in read_csv_inferred(spark, tmp_path).dtypes]
    assert dtypes == ["int", "double", "string"]


def test_write_overwrites_output_only_on_success(spark, tmp_path):
    output_dir = tmp_path / "out"
    write_csv(spark.range(5), output_dir)
    write_csv(spark.range(1), output_dir)
    with pytest.raises(SparkRuntimeException):
        write_csv(
            spark.range(1).select(raise_error("lost").cast("string").alias("id")),
            output_dir,
        )
    assert collect_rows(read_csv_raw(spark, output_dir)) == [("0",)]
    assert not list(tmp_path.glob("*staged*"))


def test_write_does_not_overwrite_unrelated_files(spark, tmp_path):
    write_files(tmp_path, precious="a\n1\n")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), tmp_path)
    assert [path.name for path in tmp_path.iterdir()] == ["precious.csv"]


def test_records_are_numbered_by_starting_line(spark, tmp_path, as_if_large):
    write_files(
        tmp_path, export="a\n" + "plain\n" * 40 + '"one\ntwo\nthree"\n"x\ny"\nlast'
    )
    with session_settings(spark, SMALL_PARTITIONS_CONF):
        records_df = read_csv_records(spark, tmp_path)
    assert sorted(row.line_no for row in records_df.collect()) == [*range(42), 44, 46]


def make_edge_case_files():
    """Return CSV contents that break parsers which count quotes or normalize line endings."""
    buffer = io.StringIO()
    header = "trip_id,company,fare"
    ragged_rows = [("short",), (), ("1", "2", "3", "surplus")]
    csv.writer(buffer, lineterminator="\n").writerows(
        [*generate_random_rows(60), *ragged_rows]
    )
    unquoted_lines = "".join(f"{trip_id},cab,1\n" for trip_id in range(98))
    return {
        "tricky": f"{header}\n{buffer.getvalue()}",
        "inch_marks": f'{header}\na,17" rims,1\n{unquoted_lines}z,18" rims,1\n',
        "inch_mark_and_break": f'{header}\na,17" rims,1\nb,"two\nlines",2\nc,"x"y"z,3\n',
        "crlf [1]": f'{header}\r\nd,"a\r\nb",4\r\n',
        "cr": f'{header}\re,"a\rb",5\rf,,6',
    }


@pytest.mark.parametrize(
    "blocks", [SMALL_PARTITIONS_CONF, {}], ids=["tiny blocks", "default blocks"]
)
def test_read_clean_and_replay_match_python_csv_reader(spark, tmp_path, blocks):
    folder = write_files(tmp_path / "csv", **make_edge_case_files())
    columns = ["trip_id", "company", "fare"]
    records = [
        row for file in folder.iterdir() for row in read_csv_rows(file)[1:] if row
    ]
    expected = to_multiset((*row, "", "")[:3] for row in records)

    topic = FolderTopic(spark, tmp_path / "log")
    run_config = StreamRun(tmp_path / "checkpoint", None)
    with session_settings(spark, blocks):
        assert to_multiset(read_csv_raw(spark, folder)) == expected
        clean_exports(spark, folder, tmp_path / "out")
        assert [
            replay_csv(folder, topic, run_config, NOON).wait() for _ in range(2)
        ] == [len(records), 0]
    assert (
        to_multiset(read_cleaned(spark, tmp_path / "out").select(columns)) == expected
    )
    messages = [json.loads(record.record_value) for record in topic.read().collect()]
    assert {tuple(message) for message in messages} == {
        (*columns, "ingestion_timestamp")
    }
    assert to_multiset(tuple(message.values())[:3] for message in messages) == expected


@pytest.mark.parametrize(
    ("text", "reason"),
    [
        ("\na\n1\n", "does not begin with a header"),
        ('a\n"1\n2\n', "ends inside a quoted cell"),
    ],
)
def test_malformed_file_raises_with_reason(spark, tmp_path, text, reason):
    with pytest.raises(ValueError, match=f"trips.csv {reason}"):
        read_csv_raw(spark, write_files(tmp_path, trips=text))


def test_files_with_different_headers_use_one_scan_and_no_shuffle(spark, tmp_path):
    contents = {f"export{n}": f"Trip ID,Note {n}\n{n},x\n" for n in range(200)}
    report_df = clean_exports(
        spark, write_files(tmp_path / "raw", **contents), tmp_path / "out"
    )
    lines_df = build_cleaned_lines(read_csv_records(spark, tmp_path / "raw"), report_df)
    cleaned_df = read_cleaned(spark, tmp_path / "out")
    for plan in map(plan_of, (lines_df, cleaned_df)):
        assert plan.count("FileScan text") == 1 and not re.search(r"\bExchange", plan)
    assert collect_rows(
        cleaned_df.filter("note_77 = 'x'").select("trip_id", "note_5")
    ) == [("77", None)]


def test_cleaning_preserves_values_and_rejects_invalid_headers(spark, tmp_path, caplog):
    exports_dir = write_files(
        tmp_path / "raw",
        good='\N{BOM}"Trip ID", Fare ($) ,Café\n007, NA ,"a\\""\nb"\n\n2\n3,4,5,6\n',
        reordered="Fare,Trip-ID\n9,8",
        collision="Trip ID,Trip-ID\n1,2\n",
        unnamed="Trip ID,%\n1,2\n",
        headless="\n1,2\n",
        empty="",
        open_quote='Trip ID\n"5 tall\n6\n',
    )
    report_df = clean_exports(spark, exports_dir, tmp_path / "out")
    assert {row.file_id: row.rejection for row in report_df.collect()} == {
        "good.csv": None,
        "reordered.csv": None,
        "collision.csv": "repeated_name",
        "unnamed.csv": "empty_name",
        "headless.csv": "no_header",
        "empty.csv": "no_header",
        "open_quote.csv": "unclosed_quote",
    }
    assert "Rejected collision.csv: repeated_name" in caplog.text

    (part_file,) = tmp_path.glob("out/*/*=good.csv/*/part-*")
    expected_rows = [("007", " NA ", 'a\\"\nb'), ("2", "", ""), ("3", "4", "5")]
    assert read_csv_rows(part_file) == [("trip_id", "fare", "café"), *expected_rows]
    cleaned_df = read_cleaned(spark, tmp_path / "out").select(
        "trip_id", "fare", "`café`", "tips"
    )
    assert to_multiset(cleaned_df) == to_multiset(
        (*row, None) for row in [*expected_rows, ("8", "9", None)]
    )


def test_large_export_is_split_into_ordered_parts_with_headers(
    spark, tmp_path, as_if_large
):
    write_files(
        tmp_path / "raw", long="Trip ID\n" + "".join(f"{n}\n" for n in range(100))
    )
    with session_settings(spark, SMALL_PARTITIONS_CONF):
        clean_exports(spark, tmp_path / "raw", tmp_path / "out")
    paths = {
        int(path.parent.name.split("=")[1]): path
        for path in tmp_path.glob("out/*/*/*/part-*")
    }
    parts = [read_csv_rows(paths[first_line]) for first_line in sorted(paths)]
    assert [part[0] for part in parts] == [("trip_id",)] * 4
    assert [int(cell) for part in parts for (cell,) in part[1:]] == list(range(100))
