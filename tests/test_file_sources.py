"""Tests for exports with a declared schema and malformed uploads. Malformed lines are synthetic."""

import csv
import re
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerlake.session import settings
from ledgerlake.sources import upload_loader, uploads
from ledgerlake.sources.files import (
    MissingSourceError,
    export_files,
    infer_schema,
    read_files,
    require_files,
)
from ledgerlake.streaming.flows import uploads_flow
from ledgerlake.tables.evolving import read_fields
from tests.awkward_data import DATES, FREE_TEXTS, CSV_UPLOADS
from tests.helpers import (
    assert_rows,
    at,
    crashing,
    get_file_sizes,
    collect_rows,
    write_files,
)


def file_name():
    return F.substring_index(uploads.SOURCE_FILE, "/", -1)


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet", "orc"])
def test_export_round_trip_preserves_values(spark, frame, tmp_path, file_format):
    schema = "text string, day date, moment timestamp, amount double, last string"
    timestamp = at("2026-03-29 01:30:00.000001")
    rows = [
        (text, day, timestamp, 1e-7, text) for text in FREE_TEXTS for day in DATES[:2]
    ]
    export_files(frame(schema, *rows), str(tmp_path), file_format)
    assert_rows(
        read_files(spark, str(tmp_path), file_format, schema, line_breaks=True), *rows
    )


@pytest.mark.parametrize("content", ["name,id\n1,2\n", "error\n", "id,name\nseven,x\n"])
def test_read_files_fails_on_schema_mismatch(spark, tmp_path, content):
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_files(
            spark, write_files(tmp_path, a=content), "csv", "id int, name string"
        ).collect()


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_infers_schema_from_homogeneous_files(spark, frame, tmp_path, file_format):
    df = frame("amount double, name string", (1.5, "a"), (2.0, None))
    export_files(df, str(tmp_path), file_format)
    assert infer_schema(spark, str(tmp_path), file_format) == df.schema


def test_require_files_reports_all_missing_sources(spark, tmp_path):
    source_dirs = [
        write_files(tmp_path / "full", a=""),
        write_files(tmp_path / "bare", _SUCCESS=""),
    ]
    with pytest.raises(MissingSourceError, match=r"in: \S+bare, \S+absent$"):
        require_files(spark, [*source_dirs, str(tmp_path / "absent")])


def parse_expected_csv_lines(name: str, content: str) -> list[tuple]:
    def parse_fields(line: str) -> list[str] | None:
        try:
            fields = next(csv.reader([line.replace("\r", "\ue000")], strict=True))
        except csv.Error:
            return None
        return [field.replace("\ue000", "\r") for field in fields]

    lines = [line for line in re.split("\r?\n", content) if line]
    parsed_lines = [parse_fields(line) or [] for line in lines]
    return [
        (
            name,
            line,
            index == 0,
            "|".join(fields) if len(fields) == len(parsed_lines[0]) else None,
        )
        for index, (line, fields) in enumerate(zip(lines, parsed_lines, strict=True))
    ]


@pytest.mark.parametrize("split_bytes", ["150", "128m"])
def test_upload_parsing_matches_python_csv_module(spark, tmp_path, split_bytes):
    contents = {f"file{index}": text or "" for index, text in enumerate(CSV_UPLOADS)}
    expected = [
        row
        for name, text in contents.items()
        for row in parse_expected_csv_lines(name, text)
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        lines_df = uploads.read_upload_lines(spark, write_files(tmp_path, **contents))
        actual_df = lines_df.select(
            file_name(), "line", "is_header", F.array_join("fields", "|")
        )
        assert_rows(actual_df, *expected)


def test_handles_bom_and_trailing_carriage_return_at_any_file_size(spark, tmp_path):
    small_csv, large_csv = (
        f"\ufeffid,fee\n1,2{padding}3,4\r" for padding in ("\n", "\n" * (17 << 20))
    )
    lines_df = uploads.read_upload_lines(
        spark, write_files(tmp_path, small=small_csv, large=large_csv)
    )
    parsed_df = uploads.parse_typed_rows(lines_df, {"id": "bigint", "fee": "bigint"})
    assert_rows(parsed_df.select("id", "fee"), *[(1, 2), (3, 4)] * 2)


def test_large_upload_is_split_across_tasks(spark, tmp_path):
    body = "".join(f"{row_id},{'x' * 200}\r\n" for row_id in range(60_000))
    upload_dir = write_files(tmp_path, big=f"id,filler\r\n{body}id,filler\r\n")
    lines_df = uploads.read_upload_lines(spark, upload_dir)
    parsed_df = uploads.parse_typed_rows(lines_df, {"id": "bigint"}).withColumn(
        "task", F.spark_partition_id()
    )
    totals_df = parsed_df.agg(
        F.sum("id"), F.count_if("is_malformed"), F.count_distinct("task") > 2
    )
    assert_rows(totals_df, (sum(range(60_000)), 1, True))


def test_inferred_schema_can_be_stored_and_reused(spark, table, tmp_path):
    upload_dir = write_files(
        tmp_path / "in",
        a="id,price,day,note,void\n1,2,2026-01-05,3,\n",
        b="note,price\nn/a,0.5\n",
    )
    upload_loader.infer_and_store_schema(table, upload_dir)
    column_types = uploads.collect_column_types(table.read())
    assert column_types == dict(
        day="timestamp", id="bigint", note="string", price="double", void="string"
    )
    assert_rows(
        upload_loader.read_with_stored_schema(table, upload_dir).select(*column_types),
        (at("2026-01-05"), 1, "3", 2.0, None),
        (None, None, "n/a", 0.5, None),
    )


@pytest.mark.parametrize("after_commit", [False, True])
def test_copy_loads_each_file_name_exactly_once_after_crash(
    table, tmp_path, after_commit
):
    upload_dir = write_files(tmp_path / "in box", a="id\n1\n1\n", void="")
    assert upload_loader.copy_new_files(table, upload_dir, 1) == 2
    write_files(
        Path(upload_dir), a="id\n9\n", void="id\n9\n", **{"it's 100%": "id\n2\n2,3\n"}
    )
    with crashing(table, after_commit):
        upload_loader.copy_new_files(table, upload_dir, 2)

    assert upload_loader.copy_new_files(table, upload_dir, 3) == 0
    recovered_version = table.version()
    assert upload_loader.copy_new_files(table, upload_dir, 4) == 0
    assert table.version() == recovered_version
    assert_rows(table.read().select("id"), ("1",), ("1",), ("2",))
    assert_rows(
        upload_loader.get_load_history(table).drop(uploads.SOURCE_FILE),
        (1, 2),
        (1, 0),
        (2, 1),
    )


def test_wide_file_does_not_block_loads_or_lose_data(table, tmp_path):
    header = ",".join(f"c{index}" for index in range(2001))
    upload_dir = write_files(
        tmp_path / "in", good="id\n1\n", wide=f"{header},id\n{header.upper()},2\n"
    )
    assert upload_loader.copy_new_files(table, upload_dir, 1) == 2
    assert (
        upload_loader.copy_new_files(
            table, write_files(Path(upload_dir), **{"[a]": "fee\n5\n"}), 2
        )
        == 1
    )
    assert {"id", "fee"} < set(table.read().columns)
    expected = [("1", None, None), ("2", "C2000", None), (None, None, "5")]
    assert_rows(read_fields(table, [], ["id", "c2000", "fee"]), *expected)


def test_hidden_files_are_reported_as_skipped(table, tmp_path):
    upload_dir = write_files(
        tmp_path / "in", **dict.fromkeys(["a", "_b.csv", "_SUCCESS"], "id\n1\n")
    )
    write_files(Path(upload_dir, "deep"), **{".c.csv": "id\n1\n"})
    for run_no in (1, 2):
        upload_loader.copy_new_files(table, upload_dir, run_no)
    history_df = upload_loader.get_load_history(table).select(
        file_name(), "rows_loaded"
    )
    assert_rows(history_df, ("a", 1), ("_b.csv", None), (".c.csv", None))


def test_backlog_is_fully_loaded_across_multiple_commits(table, tmp_path):
    upload_dir = write_files(
        tmp_path / "in", **{name: f"id\n{name}\n" for name in "abcde"}
    )
    assert upload_loader.copy_new_files(table, upload_dir, 1, files_per_load=2) == 5
    assert table.version().number == 2
    assert_rows(table.read().select("id"), *zip("abcde"))


def test_upload_stream_evolves_schema_without_reprocessing_files(table, tmp_path):
    upload_dir = write_files(tmp_path / "in", a="id\n1\n")
    uploads_flow(table, "teller", upload_dir).run()
    initial_files = get_file_sizes(table).keys()
    write_files(Path(upload_dir), a="id\n9\n", b="fee,id,ID,a.b\n0.5,2,3,4\n")
    with crashing(table, after_commit=True):
        uploads_flow(table, "teller", upload_dir).run()
    uploads_flow(table, "teller", upload_dir).run()

    assert initial_files < get_file_sizes(table).keys()
    loaded_df = read_fields(
        table, [uploads.SOURCE_FILE], ["id", "ID", "fee", "a.b", "never"]
    )
    assert sorted(row[1:] for row in collect_rows(loaded_df)) == [
        ("1", None, None, None, None),
        ("2", "3", "0.5", "4", None),
    ]
