"""Tests for the CLI commands that load, inspect and optimize a table or run built-in queries."""

from collections.abc import Callable

import pytest

from ledgerlake import cli
from ledgerlake.tables.table import Table
from ledgerlake.tables.warehouse import BRONZE, Warehouse
from tests.helpers import assert_rows, write_files


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def run(warehouse) -> Callable[..., int]:
    """Return a function that runs a CLI command on `bronze.items` and returns its exit status."""
    table_args = [
        BRONZE,
        "items",
        "--warehouse",
        warehouse.root,
        "--prefix",
        warehouse.prefix,
    ]
    return lambda command, *args: cli.main([command, *table_args, *args])


def read_published_items(warehouse: Warehouse, columns: str):
    return warehouse.spark.sql(
        f"SELECT {columns} FROM {warehouse.sql_name(BRONZE, 'items')}"
    )


@pytest.mark.parametrize(
    ("file_format", "first", "second"),
    [
        ("csv", "id\n1\n", "fee,id\n0.5,2\n"),
        ("json", '{"id":1}\n', '{"fee":0.5,"id":2}\n'),
    ],
)
def test_copy_publishes_new_rows_and_columns(
    run, warehouse, tmp_path, file_format, first, second
):
    for contents in ({"a": first}, {"b": second}, {}):
        assert (
            run("copy", write_files(tmp_path, **contents), "--format", file_format) == 0
        )
    assert_rows(read_published_items(warehouse, "id, fee"), ("1", None), ("2", "0.5"))


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        ([], [(1, 2)]),
        (["--cursor", "step"], [(1, 1), (2, 1), (1, 2)]),
        (["--cursor", "step", "--key", "id"], [(2, 1), (1, 2)]),
    ],
)
def test_sync_overwrites_appends_or_upserts_by_mode(run, warehouse, mode, expected):
    for source in ("(1, 1), (2, 1)", "(1, 2)"):
        assert (
            run("sync", f"SELECT * FROM VALUES {source} AS source(id, step)", *mode)
            == 0
        )
    assert_rows(read_published_items(warehouse, "id, step"), *expected)


def test_capture_builds_scd2_history(run, warehouse, tmp_path):
    source_dir = write_files(tmp_path, a="id,step,price\n1,1,5\n1,2,6\n1,3,\n")
    cdc_args = ["--key", "id", "--sequence", "step", "--values", "price"]
    reader_args = ["--format", "csv", "--schema", "id int, step int, price int"]
    args = [source_dir, *cdc_args, *reader_args, "--delete-when", "price IS NULL"]
    assert run("capture", *args, "--history") == 0
    assert_rows(read_published_items(warehouse, "*"), (1, 1, 2, 5), (1, 2, 3, 6))
    assert run("capture", *args) == 1


def test_table_inspection_and_maintenance_commands(
    spark, run, warehouse, tmp_path, capsys
):
    for price in (5, 6):
        run("sync", f"SELECT id, {price} AS price FROM range(3)")
    assert run("diff", "0", "1", "--key", "id") == 0
    assert capsys.readouterr().out.count("changed") == 3

    assert (
        run("optimize", "--zorder", "id", "price")
        == run("optimize", "--cluster", "id")
        == 0
    )
    assert run("analyze", "--exact") == run("backup", str(tmp_path), "--key", "id") == 0
    assert_rows(Table(spark, str(tmp_path)).read(), (0, 6), (1, 6), (2, 6))

    items_table = warehouse.table(BRONZE, "items")
    assert run("purge", "--retain", "0", "--confirm") == 1
    assert (
        run("purge", "--retain", "0", "--force") == items_table.oldest_readable() == 0
    )
    assert run("purge", "--retain", "0", "--force", "--confirm") == 0
    assert items_table.oldest_readable() == items_table.version().number


@pytest.mark.parametrize(
    ("price", "status"), [("99.5", 1), ("100", 0), ("double(NULL)", 0)]
)
def test_alert_exits_nonzero_only_when_triggered(warehouse, price, status):
    warehouse_args = ["--warehouse", warehouse.root, "--prefix", warehouse.prefix]
    assert (
        cli.main(
            ["alert", *warehouse_args, f"SELECT {price} AS price", "price", "<", "100"]
        )
        == status
    )


def test_builtin_query_writes_full_result(spark, small_data, tmp_path):
    output_path = str(tmp_path / "flags")
    source_args = ["--data", small_data, "--as-of", "2036-01-01"]
    assert (
        cli.main(["query", "activity_breakdown", *source_args, "--output", output_path])
        == 0
    )
    assert_rows(
        spark.read.parquet(output_path).select("activity_flag"),
        ("DORMANT",),
        ("NEVER_USED",),
    )
    assert cli.main(["query", "region_volume", *source_args]) == 1
