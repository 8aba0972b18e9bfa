"""Tests for shuffle volume, output size and task counts. All data is synthetic."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from ledgerlake.operators.sieve import split_by_bloom_filter
from ledgerlake.plans.bank.bronze import build_bronze, upsert_bronze
from ledgerlake.plans.bank.entities import TRANSACTIONS
from ledgerlake.plans.bank.landing import LandingZone
from ledgerlake.plans.bank.silver import build_silver, rebuild_silver
from ledgerlake.session import settings
from ledgerlake.sources.datasets import (
    DATASET_SCHEMAS,
    get_latest_records,
    get_latest_stored_records,
)
from ledgerlake.sources.upload_loader import copy_new_files
from ledgerlake.streaming.flows import uploads_flow
from ledgerlake.tables import layout
from ledgerlake.tables.merge import MergeResult
from ledgerlake.tables.warehouse import BRONZE, SILVER, Warehouse
from tests.helpers import (
    assert_rows,
    get_file_sizes,
    recording_stages,
    collect_rows,
    write_files,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Lower bound for one shuffle of 2000 generated transactions (descriptions don't compress in it).
TOTAL_BYTES = 2000 * 1024


def generate_transactions(spark, num_rows: int, record_no: int = 0):
    digests = ", ".join(f"sha2(concat(id, '-{i}'), 512)" for i in range(8))
    return spark.range(0, num_rows, numPartitions=2).selectExpr(
        "id AS transaction_id",
        "id % 50 AS account_id",
        "'2026-01-01' AS transaction_date",
        "'fee' AS transaction_type",
        f"double({record_no}) AS amount",
        "'kiosk' AS merchant",
        "'pos' AS channel",
        f"concat({digests}) AS description",
        "timestamp'2026-01-02' AS landed_at",
        f"bigint({record_no}) AS record_no",
    )


def sum_shuffle_bytes(stages: list) -> int:
    return sum(stage.shuffleWriteBytes() for stage in stages)


def count_rows_per_file(table) -> list[int]:
    return [pq.read_metadata(path).num_rows for path in get_file_sizes(table)]


def test_compaction_does_not_shuffle(spark, table):
    version_before = table.append(spark.range(400, numPartitions=8))
    with recording_stages(spark) as stages:
        assert layout.compact(table).file_count == 1
    assert sum_shuffle_bytes(stages) == 0
    assert_rows(table.read(), *collect_rows(table.read(version_before.number)))


def test_clustering_sorts_single_file_with_multiple_tasks(spark, table):
    table.append(spark.range(1200, numPartitions=2).selectExpr("id * 7 % 1200 AS key"))
    layout.set_clustering_keys(table, ["key"])
    with recording_stages(spark) as stages:
        layout.cluster(table)
    records_per_task = [
        stage.shuffleReadRecords() / stage.numCompleteTasks() for stage in stages
    ]
    assert max(records_per_task) == 100
    (path,) = get_file_sizes(table)
    assert pq.ParquetFile(path).read()["key"].to_pylist() == list(range(1200))


@pytest.mark.parametrize("announced", [0, 100])
def test_bloom_filter_split_preserves_rows_without_false_negatives(spark, announced):
    df = spark.range(2000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.filter("key IS NULL OR key < 100")
    candidates_df, unmatched_df = split_by_bloom_filter(df, keys_df, ["key"], announced)
    assert set(collect_rows(keys_df)) <= set(collect_rows(candidates_df))
    assert_rows(candidates_df.union(unmatched_df), *collect_rows(df))


def test_reload_shuffles_only_keys_of_unchanged_rows(spark):
    warehouse = Warehouse.scratch(spark)
    initial_df = generate_transactions(spark, 2000)
    upsert_bronze(warehouse, TRANSACTIONS, initial_df)
    null_key_df = generate_transactions(spark, 1).replace(0, None, "transaction_id")
    source_df = (
        generate_transactions(spark, 2010)
        .union(generate_transactions(spark, 20, record_no=1))
        .union(null_key_df)
    )
    with settings(spark, NO_BROADCAST), recording_stages(spark) as stages:
        results = [
            upsert_bronze(warehouse, TRANSACTIONS, source_df, reload=True)
            for _ in range(2)
        ]
    assert results == [MergeResult(2031, 1, 2010, 10, 20), MergeResult(2031, 1, 2010)]
    assert sum_shuffle_bytes(stages) < TOTAL_BYTES / 2
    bronze_df = warehouse.read(BRONZE, TRANSACTIONS.name)
    assert_rows(bronze_df.groupBy("record_no").count(), (0, 1990), (1, 20))


def test_reload_rejects_malformed_value_in_superseded_row(spark, tmp_path):
    warehouse = Warehouse.scratch(spark)
    landing = LandingZone(str(tmp_path))

    def write_and_reload(file_name: str, line: str) -> None:
        content = f"transaction_id,amount,landed_at,record_no\n{line}"
        write_files(tmp_path / TRANSACTIONS.name, **{file_name: content})
        upsert_bronze(
            warehouse, TRANSACTIONS, landing.read(spark, TRANSACTIONS), reload=True
        )

    write_and_reload("a", "1,2.5,2026-01-02,2")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        write_and_reload("b", "1,much,2026-01-01,1")


def test_deduplication_shuffles_only_rows_with_duplicate_ids(spark, table):
    corrections_df = generate_transactions(spark, 20, record_no=1).replace(
        0, None, "transaction_id"
    )
    table.append(
        generate_transactions(spark, 2000).union(corrections_df).union(corrections_df)
    )
    with recording_stages(spark) as stages:
        latest_records = get_latest_stored_records(table.read()).toArrow()
    assert sum_shuffle_bytes(stages) < TOTAL_BYTES / 4
    assert_rows(latest_records, *collect_rows(get_latest_records(table.read())))


@pytest.mark.parametrize("build", [build_silver, rebuild_silver])
def test_silver_is_built_from_bronze_without_shuffle(spark, frame, build):
    warehouse = Warehouse.scratch(spark)
    df = generate_transactions(spark, 200)
    build_bronze(
        warehouse,
        lambda entity: (
            df if entity is TRANSACTIONS else frame(DATASET_SCHEMAS[entity.dataset])
        ),
    )
    with recording_stages(spark) as stages:
        build(warehouse, date(2026, 5, 1))
    assert sum_shuffle_bytes(stages) == 0
    silver_df = warehouse.read(SILVER, TRANSACTIONS.name).select(
        "transaction_id", "merchant"
    )
    assert_rows(
        silver_df, *[(transaction_id, "KIOSK") for transaction_id in range(200)]
    )


def test_initial_load_deduplicates_hot_key_before_single_shuffle(spark):
    warehouse = Warehouse.scratch(spark)
    duplicates_df = generate_transactions(spark, 2000, record_no=1)
    df = generate_transactions(spark, 2000).union(
        duplicates_df.withColumn("transaction_id", duplicates_df.record_no)
    )
    with recording_stages(spark) as stages:
        assert upsert_bronze(warehouse, TRANSACTIONS, df) == MergeResult(
            4000, 0, 2000, 2000
        )
    assert sum_shuffle_bytes(stages) < TOTAL_BYTES * 1.5
    bronze_df = warehouse.read(BRONZE, TRANSACTIONS.name)
    assert_rows(bronze_df.groupBy("record_no").count(), (0, 1999), (1, 1))


@pytest.mark.parametrize("count", [1000, 3000])
def test_range_partition_size_stays_bounded_as_load_grows(spark, count):
    warehouse = Warehouse.scratch(spark)
    df = generate_transactions(spark, count).union(
        generate_transactions(spark, 20, record_no=1)
    )
    assert upsert_bronze(warehouse, TRANSACTIONS, df) == MergeResult(
        count + 20, 0, count, count
    )
    bronze = warehouse.table(BRONZE, TRANSACTIONS.name)
    assert max(count_rows_per_file(bronze)) <= 150
    assert_rows(bronze.read().groupBy("record_no").count(), (0, count - 20), (1, 20))


def test_large_load_limits_number_of_range_directories(spark, monkeypatch):
    monkeypatch.setattr("ledgerlake.tables.table._MOST_RANGES", 5)
    warehouse = Warehouse.scratch(spark)
    upsert_bronze(warehouse, TRANSACTIONS, generate_transactions(spark, 1000))
    version = warehouse.table(BRONZE, TRANSACTIONS.name).version()
    assert (version.rows, version.file_count, len(version.folders)) == (1000, 10, 5)


def test_reload_limits_keys_compared_per_task(spark):
    warehouse = Warehouse.scratch(spark)
    df = generate_transactions(spark, 2000)
    upsert_bronze(warehouse, TRANSACTIONS, df)
    original_conf = spark.conf.getAll
    with recording_stages(spark) as stages:
        result = upsert_bronze(warehouse, TRANSACTIONS, df, reload=True)
    assert result == MergeResult(2000, 0, 2000)
    assert (
        max(stage.shuffleReadRecords() / stage.numCompleteTasks() for stage in stages)
        == 200
    )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("build", [build_silver, rebuild_silver])
def test_silver_sorts_each_range_of_large_bronze_table_separately(spark, frame, build):
    warehouse = Warehouse.scratch(spark)
    df = generate_transactions(spark, 1000)
    build_bronze(
        warehouse,
        lambda entity: (
            df if entity is TRANSACTIONS else frame(DATASET_SCHEMAS[entity.dataset])
        ),
    )
    build(warehouse, date(2026, 5, 1))
    silver = warehouse.table(SILVER, TRANSACTIONS.name)
    assert max(count_rows_per_file(silver)) <= 150
    silver_df = silver.read().select("transaction_id", "merchant")
    assert_rows(
        silver_df, *[(transaction_id, "KIOSK") for transaction_id in range(1000)]
    )


@pytest.fixture
def many_uploads(tmp_path) -> str:
    return write_files(
        tmp_path / "in", **{f"file{i}": f"id\n{i}\n" for i in range(400)}
    )


def test_copy_packs_small_files_into_few_tasks(spark, table, many_uploads):
    original_conf = spark.conf.getAll
    with recording_stages(spark) as stages:
        assert copy_new_files(table, many_uploads, 1) == 400
    assert max(stage.numCompleteTasks() for stage in stages) <= 10
    assert spark.conf.getAll == original_conf
    assert_rows(table.read().select("id"), *zip(map(str, range(400))))


def test_streaming_packs_small_files_into_few_tasks(spark, table, many_uploads):
    with recording_stages(spark) as stages:
        uploads_flow(table, "teller", many_uploads).run()
    assert max(stage.numCompleteTasks() for stage in stages) <= 10
    assert_rows(table.read().select("id"), *zip(map(str, range(400))))


def test_sequential_ids_compress_to_under_one_byte_per_row(spark, table):
    assert table.append(spark.range(200_000, numPartitions=1)).size_bytes < 200_000
    assert_rows(table.read().groupBy().sum("id"), (sum(range(200_000)),))
