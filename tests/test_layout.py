"""Tests for compaction, clustering, Z-ordering and automated table maintenance."""

from collections import Counter, defaultdict
from datetime import timedelta
from math import ceil
from statistics import mean

import pytest

from ledgerlake.plans.shop.catalogue import export_by_category
from ledgerlake.queries import operations
from ledgerlake.session import settings
from ledgerlake.sources.datasets import read_dataset
from ledgerlake.tables import layout, upkeep
from ledgerlake.tables.planner import collect_statistics, estimated_rows
from ledgerlake.tables.table import Table, utc_now
from ledgerlake.tables.versions import TableError
from ledgerlake.tables.warehouse import BRONZE, Warehouse
from tests.helpers import assert_rows, get_file_sizes, collect_rows

LAYOUT_COLUMNS = ("record_no", "product_id", "category", "price")
DATA_FIXTURES = ["small_data", "medium_data", "awkward_data", "empty_data"]


def generate_unclustered_rows(spark, row_count: int, files: int):
    df = spark.range(row_count, numPartitions=files)
    return df.selectExpr("id", "id % 10 AS digit", "sha2(string(id), 256) AS filler")


def nulls_first(key: tuple) -> tuple:
    return tuple(() if value is None else (value,) for value in key)


def group_rows_by_file(rows: list[tuple]) -> list[list[tuple]]:
    rows_by_file = defaultdict(list)
    for row in rows:
        rows_by_file[row[-1]].append(row)
    return list(rows_by_file.values())


def compute_mean_coverage(rows: list[tuple], column_index: int) -> float:
    """Return the mean fraction of a column's non-null values within each file's min/max range."""
    values = [row[column_index] for row in rows if row[column_index] is not None]

    def compute_coverage(file_rows: list[tuple]) -> float:
        file_values = sorted(
            row[column_index] for row in file_rows if row[column_index] is not None
        )
        return (
            mean(file_values[0] <= value <= file_values[-1] for value in values)
            if file_values
            else 0
        )

    return mean(map(compute_coverage, group_rows_by_file(rows)))


def test_compaction_preserves_rows_and_old_files_and_is_idempotent(spark, table):
    initial_version = table.append(generate_unclustered_rows(spark, 400, files=40))
    compacted_version = layout.compact(table)
    assert (initial_version.file_count, compacted_version.file_count) == (40, 1)
    assert_rows(table.read(), *collect_rows(table.read(initial_version.number)))
    assert layout.compact(table) == compacted_version


def test_compaction_skips_large_files(spark, table):
    large_file_version = table.append(generate_unclustered_rows(spark, 2000, files=1))
    table.append(generate_unclustered_rows(spark, 12_000, files=60))
    compacted_version = layout.compact(
        table, target_bytes=large_file_version.size_bytes
    )
    assert (
        get_file_sizes(table, large_file_version).keys()
        <= get_file_sizes(table, compacted_version).keys()
    )
    assert 5 <= compacted_version.file_count <= 9
    assert table.read().count() == 14_000


@pytest.mark.parametrize("data", DATA_FIXTURES)
def test_zorder_balances_files_and_narrows_both_column_ranges(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = collect_rows(operations.zorder_layout(spark, data_dir))
    products_df = read_dataset(spark, data_dir, "products").select(*LAYOUT_COLUMNS)
    assert_rows(products_df, *[row[:4] for row in rows])
    assert {row[4] for row in rows} <= set(range(16))
    max_rows_per_key = max(Counter(row[2:4] for row in rows).values(), default=0)
    assert all(
        len(file_rows) <= len(rows) / 8 + max_rows_per_key
        for file_rows in group_rows_by_file(rows)
    )
    if len(rows) >= 500:
        assert (
            max(compute_mean_coverage(rows, 2), compute_mean_coverage(rows, 3)) <= 0.55
        )


@pytest.mark.parametrize("second", ["hash(id)", "id", "if(id % 3 = 0, 0, hash(id))"])
def test_zorder_balances_files_for_correlated_and_skewed_columns(spark, table, second):
    table.append(
        spark.range(9000).selectExpr(
            "if(id % 3 = 0, 5, id) AS x", f"{second} AS y", "id"
        )
    )
    layout.zorder(table, ["x", "y"], file_count=16)
    rows = collect_rows(layout.read_with_file_no(table))
    assert max(map(len, group_rows_by_file(rows))) <= len(rows) / 8
    assert max(compute_mean_coverage(rows, 0), compute_mean_coverage(rows, 1)) <= 0.55


@pytest.mark.parametrize("data", DATA_FIXTURES)
def test_clustering_orders_files_by_key(spark, request, data):
    data_dir = request.getfixturevalue(data)
    products_df = read_dataset(spark, data_dir, "products").select(*LAYOUT_COLUMNS)
    all_stage_rows = collect_rows(operations.cluster_by_keys(spark, data_dir))
    for stage, key_slice in ((1, slice(2, 4)), (2, slice(1, 2))):
        rows = [row[1:] for row in all_stage_rows if row[0] == stage]
        assert_rows(products_df, *[row[:4] for row in rows])
        key_file_pairs = [(nulls_first(row[key_slice]), row[4]) for row in rows]
        files_in_key_order = [file_no for _, file_no in sorted(key_file_pairs)]
        assert files_in_key_order == sorted(files_in_key_order)
        assert set(files_in_key_order) <= set(range(8))
        max_rows_per_key = max(
            Counter(key for key, _ in key_file_pairs).values(), default=0
        )
        assert all(
            len(file_rows) <= ceil(len(rows) / 4) + max_rows_per_key
            for file_rows in group_rows_by_file(rows)
        )


def test_identical_rows_are_distributed_across_files(spark, table):
    table.append(spark.range(9000).selectExpr("if(id % 3 = 0, 5, id) AS x", "0 AS y"))
    layout.zorder(table, ["x", "y"], file_count=16)
    assert (
        max(map(len, group_rows_by_file(collect_rows(layout.read_with_file_no(table)))))
        <= 9000 / 8
    )
    layout.set_clustering_keys(table, ["x"])
    layout.cluster(table, 16)
    assert (
        max(map(len, group_rows_by_file(collect_rows(layout.read_with_file_no(table)))))
        <= 9000 / 8
    )


def test_reclustering_rewrites_only_new_files(spark, table):
    table.append(generate_unclustered_rows(spark, 100, files=2))
    layout.set_clustering_keys(table, ["digit"])
    clustered_version = layout.cluster(table, 2)
    assert (
        layout.set_clustering_keys(table, ["digit"])
        == layout.cluster(table, 2)
        == clustered_version
    )
    table.append(generate_unclustered_rows(spark, 50, files=2))
    assert (
        get_file_sizes(table, clustered_version).keys()
        < get_file_sizes(table, layout.cluster(table)).keys()
    )
    assert table.read().count() == 150


def test_clustering_and_partitioning_are_mutually_exclusive(spark, table):
    df = generate_unclustered_rows(spark, 4, files=1)
    table.append(df, folder_by="filler")
    with pytest.raises(TableError, match="partitioned into folders"):
        layout.set_clustering_keys(table, ["digit"])
    table.replace(df)
    layout.set_clustering_keys(table, ["digit"])
    with pytest.raises(TableError, match="is clustered"):
        table.append(df, folder_by="filler")


def test_export_partitions_by_category_and_overwrites_on_rerun(spark, frame, table):
    def export_and_list_partitions(target: Table, *categories: str | None) -> set[str]:
        rows = [
            (product_id, category, 1.0)
            for product_id, category in enumerate(categories)
        ]
        export_by_category(
            target, frame("product_id int, category string, price double", *rows)
        )
        on_disk_df = spark.read.parquet(target.data.path, recursiveFileLookup=True)
        assert_rows(on_disk_df.select("product_id"), *zip(range(len(rows))))
        return {file.parent.name for file in get_file_sizes(target)}

    initial_partitions = export_and_list_partitions(
        table, "a/b", " A/B", "a b", None, ""
    )
    assert (
        len(initial_partitions) == 3
        and export_and_list_partitions(table, "a/b", "a b", None) == initial_partitions
    )
    assert export_and_list_partitions(table, "a b") < initial_partitions
    file_sizes = get_file_sizes(table)
    export_and_list_partitions(Table(spark, table.path), "a b")
    assert get_file_sizes(table) == file_sizes


def test_statistics_enable_broadcast_join_until_table_changes(spark):
    warehouse = Warehouse.scratch(spark)
    table_name = warehouse.sql_name(BRONZE, "numbers")
    selective_query = f"SELECT * FROM {table_name} WHERE id < 10"

    def uses_broadcast_join() -> bool:
        joined_df = spark.newSession().sql(
            f"SELECT * FROM {table_name} JOIN ({selective_query}) USING (digit)"
        )
        with settings(
            joined_df.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "100k"}
        ):
            return (
                "Broadcast" in joined_df._jdf.queryExecution().executedPlan().toString()
            )

    warehouse.table(BRONZE, "numbers").replace(
        generate_unclustered_rows(spark, 50_000, files=2)
    )
    assert collect_statistics(warehouse, BRONZE, "numbers")
    assert (
        estimated_rows(spark, selective_query) == pytest.approx(10, abs=2)
        and uses_broadcast_join()
    )
    warehouse.table(BRONZE, "numbers").append(
        generate_unclustered_rows(spark, 5, files=1)
    )
    assert not collect_statistics(warehouse, BRONZE, "numbers")
    assert spark.sql(selective_query).count() == 15 and not uses_broadcast_join()


def test_maintenance_runs_due_actions_and_is_idempotent(spark, table):
    def run_maintenance(days_later: int = 0) -> set[str]:
        report_df = upkeep.maintain(
            spark, {"numbers": table}, utc_now() + timedelta(days=days_later)
        )
        return {row.action for row in report_df.collect() if row.performed}

    table.append(generate_unclustered_rows(spark, 1000, files=6))
    assert run_maintenance() == {"compact", "analyze"}
    assert run_maintenance() == set()
    layout.set_clustering_keys(table, ["digit"])
    table.append(generate_unclustered_rows(spark, 10, files=1))
    assert run_maintenance() == {"recluster"}
    assert run_maintenance(days_later=8) == {"purge"}

    assert table.read().count() == 1010
    statistics_df = upkeep.read_statistics(table).filter("column_name = 'digit'")
    assert_rows(statistics_df, ("digit", 1000, 0, None, 10))
    health = upkeep.build_health_report(spark, {"numbers": table}).first()
    assert (health.row_count, health.file_count, len(health.recent_commits)) == (
        1010,
        1,
        5,
    )
