"""End-to-end tests for the batch and streaming jobs, from CSV to SQL. All data is synthetic."""

import logging
import os
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest import mock

import pytest

from ledgerlake import cli
from ledgerlake.operators.checks import PersonalDataLeak
from ledgerlake.plans.bank import diagnostics, inventory, layers, marts
from ledgerlake.plans.bank.batch_job import run_batch_job
from ledgerlake.plans.bank.bronze import load_bronze, upsert_bronze
from ledgerlake.plans.bank.entities import TRANSACTIONS
from ledgerlake.plans.bank.landing import LandingZone
from ledgerlake.plans.bank.repair import repair_layers
from ledgerlake.plans.bank.silver import build_silver
from ledgerlake.plans.bank.stream_job import run_stream_job
from ledgerlake.session import settings
from ledgerlake.sources.datasets import EXPORT_SCHEMAS
from ledgerlake.sources.files import MissingSourceError
from ledgerlake.steps import StepsFailedError
from ledgerlake.tables.layout import cluster
from ledgerlake.tables.versions import TableError
from ledgerlake.tables.warehouse import BRONZE, GOLD, SILVER, Warehouse
from tests.helpers import Crash, assert_rows, get_file_sizes

TODAY = date(2026, 5, 1)

EXPORTS = {
    "customers": [
        "1, Dora ,vale,Dora@Post.example,(000) 555-4150,900-18-1750,2004-04-29,38 Elm Row,"
        "Ash,qa,00501,",
        "2,Ivo,,no address,,,,,,,,",
    ],
    "accounts": [
        "10,1,5,000056789012,savings,10.5,active,2020-01-01",
        "11,2,6,007,cd,-1,closed,",
    ],
    "branches": ["5,Main,Ash,qa, north ,2001-01-01", "6,Pier,Bay,qb,South,"],
    "transactions": [
        "100,10,2026-04-30T10:00:00,deposit,20.0,,atm,",
        '101,10,never,fee,-0.5, kiosk ,pos,"a, ""b"""',
        ",10,2026-04-30,fee,-9,,,",
    ],
}


def write_landing_files(
    landing: LandingZone, day: int, **rows_by_entity: list[str]
) -> None:
    for entity, rows in rows_by_entity.items():
        header = ",".join(
            field.split()[0] for field in EXPORT_SCHEMAS[f"bank_{entity}"].split(",")
        )
        path = Path(landing.root, entity, f"day{day}.csv")
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join([header, *rows]))
        os.utime(path, (1_777_000_000 + day * 86_400,) * 2)


@pytest.fixture
def landing(tmp_path) -> LandingZone:
    landing = LandingZone(str(tmp_path / "landing"), plain=True)
    write_landing_files(landing, 1, **EXPORTS)
    return landing


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


def read_region_summary(warehouse: Warehouse):
    table_name = warehouse.sql_name(GOLD, layers.REGION_MART)
    return warehouse.spark.sql(
        f"SELECT branch_region, total_transactions, net_flow FROM {table_name}"
    )


def versions(warehouse: Warehouse) -> dict[str, int]:
    return {
        name: table.version().number
        for name, table in warehouse.stored_tables().items()
    }


def test_batch_job_publishes_masked_gold_and_applies_corrections(
    spark, warehouse, landing
):
    diagnosis = run_batch_job(warehouse, landing, TODAY)
    assert {name: count for name, count in diagnosis.findings.items() if count} == {
        "blank_ssn": 1
    }
    assert (len(diagnosis.findings), len(diagnosis.freshness), diagnosis.not_run) == (
        11,
        12,
        {},
    )
    assert_rows(read_region_summary(warehouse), ("NORTH", 2, 19.5))
    masked_df = spark.table(warehouse.sql_name(GOLD, layers.SECURE_CUSTOMERS)).filter(
        "customer_id = 1"
    )
    assert_rows(
        masked_df.select(
            "full_name", "email", "ssn", "birth_year", "address", "zip_code"
        ),
        ("DORA VALE", "do***@post.example", "XXX-XX-1750", 2004, "Elm Row", "00501"),
    )
    assert not warehouse.table(GOLD, layers.SECURE_CUSTOMERS).exists()

    write_landing_files(
        landing,
        2,
        accounts=["10,1,6,1,cd,1,active,"],
        transactions=["101,10,,fee,-1.5,,,"],
    )
    run_batch_job(warehouse, landing, TODAY)
    assert_rows(read_region_summary(warehouse), ("SOUTH", 2, 18.5))
    assert (
        versions(warehouse)["bronze.customers"]
        == versions(warehouse)["silver.customers"]
        == 0
    )


def test_batch_load_skips_files_modified_before_since_date(warehouse, landing):
    load_bronze(warehouse, landing)
    write_landing_files(landing, 1, transactions=["not,a,transaction"])
    write_landing_files(landing, 5, transactions=["102,10,,fee,-1,,,"])
    results = load_bronze(warehouse, replace(landing, since=date(2026, 4, 28)))
    assert sum(result.source_rows for result in results.values()) == 1
    assert warehouse.read(BRONZE, "transactions").count() == 3


def test_silver_reprocesses_only_changed_or_date_dependent_tables(warehouse, landing):
    load_bronze(warehouse, landing)
    build_silver(warehouse, TODAY)
    rerun_results = build_silver(warehouse, TODAY)
    assert not any(result.source_rows for result in rerun_results.values())

    next_year_results = build_silver(warehouse, date(2027, 5, 1))
    assert {
        name: result.updated
        for name, result in next_year_results.items()
        if result.source_rows
    } == {
        "customers": 1,
        "accounts": 1,
    }
    assert_rows(warehouse.read(SILVER, "customers").select("age"), (23,), (None,))


def test_silver_syncs_with_bronze_after_clustering_and_restores(warehouse, landing):
    def read_amounts():
        return warehouse.read(SILVER, "transactions").select("transaction_id", "amount")

    load_bronze(warehouse, landing)
    build_silver(warehouse, TODAY)
    bronze, silver = (
        warehouse.table(layer, "transactions") for layer in (BRONZE, SILVER)
    )
    for day in (2, 3):
        cluster(bronze)
        write_landing_files(landing, day, transactions=[f"101,10,,fee,-{day},,,"])
        load_bronze(warehouse, landing)
    assert build_silver(warehouse, TODAY)["transactions"].source_rows == 2
    assert_rows(read_amounts(), (100, 20.0), (101, -3.0))

    for table, amount in ((silver, -3.0), (bronze, -0.5)):
        table.restore(0)
        build_silver(warehouse, TODAY)
        assert_rows(read_amounts(), (100, 20.0), (101, amount))


def test_failed_source_does_not_block_other_sources_or_diagnostics(
    warehouse, landing, caplog
):
    Path(landing.root, "accounts", "day1.csv").write_text(
        "error,code\nexport aborted,500\n"
    )
    with caplog.at_level(logging.INFO), pytest.raises(
        StepsFailedError, match="accounts"
    ) as exc_info:
        run_batch_job(warehouse, landing, TODAY, retry_pause_seconds=0)

    loaded_tables = {"bronze.customers", "bronze.branches", "bronze.transactions"}
    assert versions(warehouse).keys() == loaded_tables
    assert "bronze failed, retrying" in caplog.text and "silver.accounts" in caplog.text
    report_df = inventory.build_bronze_status_report(warehouse, exc_info.value)
    failed_df = report_df.filter("status = 'FAILED'")
    assert_rows(failed_df.select("entity", "table_rows"), ("accounts", None))

    write_landing_files(landing, 1, accounts=EXPORTS["accounts"])
    results = load_bronze(warehouse, landing)
    inserted_counts = {name: result.inserted for name, result in results.items()}
    assert inserted_counts == {
        "customers": 0,
        "accounts": 2,
        "branches": 0,
        "transactions": 0,
    }


def test_layers_fail_fast_on_missing_inputs(warehouse, tmp_path):
    partial_landing = LandingZone(str(tmp_path), plain=True)
    write_landing_files(partial_landing, 1, customers=EXPORTS["customers"], accounts=[])
    with pytest.raises(MissingSourceError, match="branches.*transactions"):
        load_bronze(warehouse, partial_landing)
    assert not warehouse.table(BRONZE, "customers").exists()
    with pytest.raises(
        TableError, match="bronze.customers, bronze.accounts, bronze.branches"
    ):
        build_silver(warehouse, TODAY)


def test_diagnostics_run_available_checks_without_modifying_tables(warehouse, landing):
    load_bronze(warehouse, landing)
    build_silver(warehouse, TODAY)
    write_landing_files(landing, 2, transactions=["102,99,,fee,,,,"])
    load_bronze(warehouse, landing)
    versions_before = versions(warehouse)

    diagnosis = diagnostics.diagnose(warehouse, TODAY)
    assert diagnosis.findings["missing_objects"] == 5
    assert diagnosis.findings["parity_mismatches"] == 1
    assert list(diagnosis.not_run) == ["masking"]
    assert versions(warehouse) == versions_before


def test_checks_fail_on_corrupt_table_until_repaired(spark, warehouse, landing, capsys):
    warehouse_args = ["--warehouse", warehouse.root, "--prefix", warehouse.prefix]
    run_batch_job(warehouse, landing, TODAY)
    for path in get_file_sizes(warehouse.table(SILVER, "customers")):
        path.write_text("corrupted on purpose for the test")
    report_df = diagnostics.diagnose(warehouse, TODAY).to_frame(spark)
    failed_checks = {row.check_name for row in report_df.collect() if not row.passed}
    assert (
        report_df.count() == 11
        and {"unmasked_values", "blank_email", "orphan_accounts"} <= failed_checks
    )
    assert (
        cli.main(["diagnose", *warehouse_args]) == 1
        and "null_amount" in capsys.readouterr().out
    )

    bronze_version = warehouse.table(BRONZE, "customers").version()
    assert (
        cli.main(["repair", *warehouse_args])
        == cli.main(["diagnose", *warehouse_args])
        == 0
    )
    repaired_versions = versions(warehouse)
    assert repair_layers(warehouse, TODAY).restart_layer is None
    assert versions(warehouse) == repaired_versions
    assert warehouse.table(BRONZE, "customers").version() == bronze_version


def test_plain_export_keeps_last_record_per_key_across_file_splits(
    spark, warehouse, landing
):
    lines = [f"{i % 200},10,,fee,{i // 200},,," for i in range(2000)]
    write_landing_files(landing, 1, transactions=lines)
    for split_bytes in ("3k", "1m"):
        with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
            upsert_bronze(warehouse, TRANSACTIONS, landing.read(spark, TRANSACTIONS))
    assert_rows(
        warehouse.read(BRONZE, "transactions").groupBy("amount").count(), (9.0, 200)
    )
    assert versions(warehouse) == {"bronze.transactions": 0}


@pytest.mark.parametrize("job", [run_batch_job, run_stream_job])
def test_schema_evolution_handles_reordered_and_added_columns(
    spark, warehouse, landing, job
):
    job(warehouse, landing, TODAY)
    drifted_csv = "Card Type,amount,ACCOUNT_ID,transaction_id,processed_at\ndebit,-2.5,10,101,noon\n"
    Path(landing.root, "transactions", "day 2 [new].csv").write_text(drifted_csv)
    job(warehouse, landing, TODAY)
    assert_rows(read_region_summary(warehouse), ("NORTH", 2, 17.5))
    silver_df = spark.table(warehouse.sql_name(SILVER, "transactions")).filter(
        "amount != -0.5"
    )
    expected = [(100, None, None), (101, "debit", "noon")]
    assert_rows(
        silver_df.select("transaction_id", "card_type", "processed_at_"), *expected
    )


def test_stream_job_processes_backlog_in_multiple_micro_batches(warehouse, landing):
    for day in (2, 3):
        write_landing_files(landing, day, transactions=[f"101,10,,fee,-{day},,,"])
    run_stream_job(warehouse, replace(landing, batch_bytes=1), TODAY)
    assert all(
        versions(warehouse)[f"{layer}.transactions"] >= 2 for layer in (BRONZE, SILVER)
    )
    assert_rows(read_region_summary(warehouse), ("NORTH", 2, 17.0))


def test_stream_job_resumes_interrupted_run_without_new_files(warehouse, landing):
    with mock.patch.object(
        warehouse.table(GOLD, layers.REGION_MART), "commit", side_effect=Crash
    ):
        with pytest.raises(StepsFailedError):
            run_stream_job(warehouse, landing, TODAY)
    assert {layer for layer, _ in run_stream_job(warehouse, landing, TODAY)} == {GOLD}
    assert_rows(read_region_summary(warehouse), ("NORTH", 2, 19.5))


def test_pii_leak_fails_job_without_exposing_value(warehouse, landing):
    unmasked_columns_patch = mock.patch.object(
        marts, "secure_customer_columns", return_value=["*"]
    )
    with unmasked_columns_patch, pytest.raises(PersonalDataLeak):
        run_batch_job(warehouse, landing, TODAY)
    with pytest.raises(PersonalDataLeak) as exc_info:
        diagnostics.check_pii_leakage(warehouse)
    assert "1750" not in str(exc_info.value)


def test_stream_job_ingests_only_new_files_and_records_quality_metrics(
    warehouse, landing
):
    assert run_stream_job(warehouse, landing, TODAY)
    versions_before = versions(warehouse)
    assert not run_stream_job(warehouse, landing, TODAY)
    assert versions(warehouse) == versions_before
    write_landing_files(
        landing, 2, accounts=["10,,6,1,cd,1,active,"], transactions=["101,10,,fee,0,,,"]
    )
    run_stream_job(warehouse, landing, date(2027, 5, 1))

    assert_rows(read_region_summary(warehouse), ("NORTH", 2, 20.0))
    assert warehouse.read(BRONZE, "transactions").count() == 4
    assert_rows(
        warehouse.read(GOLD, layers.SECURE_CUSTOMERS).select("ssn", "age"),
        ("XXX-XX-1750", 23),
        (None, None),
    )
    failed_rules_df = inventory.build_quality_rule_report(warehouse).filter(
        "failed_rows > 0"
    )
    assert_rows(
        failed_rules_df.select(
            "rule_name", "passed_rows", "failed_rows", "written_rows"
        ),
        ("valid_email_format", 1, 1, 2),
        ("valid_customer_fk", 2, 1, 2),
        ("non_negative_balance", 2, 1, 2),
        ("valid_transaction_id", 3, 1, 3),
        ("non_zero_amount", 3, 1, 3),
    )


def test_cli_runs_batch_job_and_maintenance(warehouse, landing, capsys):
    warehouse_args = ["--warehouse", warehouse.root, "--prefix", warehouse.prefix]
    assert cli.main(["history", *warehouse_args, "gold", layers.FACT_TABLE]) == 1
    assert (
        cli.main(["batch", *warehouse_args, "--landing", landing.root, "--plain"]) == 0
    )
    assert cli.main(["maintain", *warehouse_args]) == 0
    assert cli.main(["restore", *warehouse_args, "gold", layers.FACT_TABLE, "0"]) == 0
    assert "RESTORE" in capsys.readouterr().out

    gold_schema = warehouse.schema(GOLD)
    silver_schema = warehouse.schema(SILVER)
    statement = f"SELECT {gold_schema}.mask_account(account_number) FROM {silver_schema}.accounts"
    assert cli.main(["sql", *warehouse_args, statement]) == 0
    assert "********9012" in capsys.readouterr().out
