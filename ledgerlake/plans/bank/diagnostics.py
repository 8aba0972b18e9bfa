"""Read-only health checks across the warehouse layers."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.times import PROCESSED_AT
from ledgerlake.operators import checks
from ledgerlake.operators.joins import join_dimension, union_labelled
from ledgerlake.plans.bank.entities import (
    ACCOUNTS,
    CUSTOMERS,
    RELATIONSHIPS,
    TRANSACTIONS,
    Entity,
)
from ledgerlake.plans.bank.inventory import object_figures
from ledgerlake.plans.bank.layers import FACT_TABLE, WAREHOUSE_OBJECTS, SECURE_CUSTOMERS
from ledgerlake.session import create_report_df
from ledgerlake.steps import StepsFailedError, summarize_error, run_isolated
from ledgerlake.tables.upkeep import build_health_report
from ledgerlake.tables.versions import TableError
from ledgerlake.tables.warehouse import GOLD, SILVER, Warehouse

logger = logging.getLogger(__name__)

# Missing-value checks for silver, as {table: {check name: column}}.
_MISSING_VALUE_CHECKS = {
    CUSTOMERS.name: {"blank_email": "email", "blank_ssn": "ssn"},
    ACCOUNTS.name: {"null_account_customer": "customer_id", "null_balance": "balance"},
    TRANSACTIONS.name: {
        "null_transaction_account": "account_id",
        "null_amount": "amount",
    },
}

CHECKS = (
    "missing_objects",
    "parity_mismatches",
    "unmasked_values",
    *(
        check
        for table_checks in _MISSING_VALUE_CHECKS.values()
        for check in table_checks
    ),
    "orphan_accounts",
    "orphan_transactions",
)


@dataclass(frozen=True)
class DiagnosticResult:
    """The `findings` per check, plus errors for checks that could not run (e.g. missing table)."""

    findings: Mapping[str, int]
    not_run: Mapping[str, str]
    missing_objects: Sequence[str]
    freshness: Sequence[Row]
    health: Sequence[Row]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per check. A check that could not run fails with one finding."""
        counts = {name: self.findings.get(name, 1) for name in CHECKS}
        rows = [(name, count, count == 0) for name, count in counts.items()]
        return create_report_df(
            spark, rows, "check_name string, findings bigint, passed boolean"
        )


def check_row_count_parity(warehouse: Warehouse) -> DataFrame:
    """Compare each entity's row counts in bronze, silver and, for transactions, the gold fact."""
    expected_tables = [
        (layer, name)
        for layer, name in WAREHOUSE_OBJECTS
        if layer != GOLD or name == FACT_TABLE
    ]
    existing_tables = {
        table_id: None
        for table_id in expected_tables
        if warehouse.table(*table_id).exists()
    }
    if not existing_tables:
        raise TableError(f"{warehouse.root} has no layers to compare")
    name = F.col("object_name")
    entity = F.when(name == FACT_TABLE, TRANSACTIONS.name).otherwise(name)
    return checks.check_layer_parity(
        object_figures(warehouse, existing_tables).withColumn("entity", entity)
    )


def check_pii_leakage(warehouse: Warehouse) -> DataFrame:
    """Count unmasked PII values in gold, and in silver to confirm that the check detects them.

    Raises `PersonalDataLeak` if gold has any. The error reports counts, never the values.
    """
    counts = {
        "silver_customers": checks.unmasked_values(
            warehouse.read(SILVER, CUSTOMERS.name)
        ),
        SECURE_CUSTOMERS: checks.unmasked_values(
            warehouse.read(GOLD, SECURE_CUSTOMERS)
        ),
    }
    report_df = union_labelled("object_name", counts)
    rows = report_df.collect()
    for row in rows:
        if row.object_name == SECURE_CUSTOMERS and not row.passed:
            raise checks.PersonalDataLeak(
                f"clear personal data in gold: {row.asDict()}"
            )
    return create_report_df(warehouse.spark, rows, report_df.schema.toDDL())


def _count_parity_mismatches(warehouse: Warehouse) -> dict[str, int]:
    statuses = [row.status for row in check_row_count_parity(warehouse).collect()]
    return {"parity_mismatches": sum(status != "OK" for status in statuses)}


def _count_unmasked_values(warehouse: Warehouse) -> dict[str, int]:
    counts = checks.unmasked_values(warehouse.read(GOLD, SECURE_CUSTOMERS)).first()
    unmasked_counts = [
        counts[f"unmasked_{pii_type}_count"] for pii_type in checks.PERSONAL_COLUMNS
    ]
    return {"unmasked_values": sum(unmasked_counts)}


def _count_missing_values(warehouse: Warehouse, table: str) -> dict[str, int]:
    column_by_check = _MISSING_VALUE_CHECKS[table]
    report_df = checks.count_missing_values(
        warehouse.read(SILVER, table), list(column_by_check.values())
    )
    missing_counts = {row.column_name: row.missing_rows for row in report_df.collect()}
    return {check: missing_counts[column] for check, column in column_by_check.items()}


def _count_orphans(warehouse: Warehouse, child: Entity) -> dict[str, int]:
    """Count child rows with at least one null or unmatched foreign key."""
    parents = [parent for entity, parent in RELATIONSHIPS if entity is child]
    foreign_keys = [parent.key for parent in parents]
    key_counts_df = warehouse.read(SILVER, child.name).groupBy(*foreign_keys).count()
    for parent in parents:
        parent_keys_df = warehouse.read(SILVER, parent.name).select(parent.key)
        key_counts_df = join_dimension(key_counts_df, parent_keys_df, parent.key)
    orphans_df = key_counts_df.filter(
        " OR ".join(f"{key} IS NULL" for key in foreign_keys)
    )
    return {f"orphan_{child.name}": orphans_df.agg(F.sum("count")).first()[0] or 0}


def diagnose(warehouse: Warehouse, as_of: date) -> DiagnosticResult:
    """Run all checks whose inputs exist. A finding or error in one does not stop the others."""
    missing_objects = [
        f"{layer}.{name}"
        for layer, name in WAREHOUSE_OBJECTS
        if not warehouse.exists(layer, name)
    ]
    stored_tables = warehouse.stored_tables()

    def check_freshness() -> list[Row]:
        dfs = {name: table.read() for name, table in stored_tables.items()}
        timestamped_dfs = {
            name: df for name, df in dfs.items() if PROCESSED_AT in df.columns
        }
        return (
            checks.freshness(timestamped_dfs, PROCESSED_AT, as_of).collect()
            if timestamped_dfs
            else []
        )

    steps = {
        "freshness": check_freshness,
        "parity": partial(_count_parity_mismatches, warehouse),
        "masking": partial(_count_unmasked_values, warehouse),
    }
    for table in _MISSING_VALUE_CHECKS:
        steps[f"missing values in {table}"] = partial(
            _count_missing_values, warehouse, table
        )
    for child in (ACCOUNTS, TRANSACTIONS):
        steps[f"orphan {child.name}"] = partial(_count_orphans, warehouse, child)
    try:
        results, errors = run_isolated(warehouse.spark, steps), {}
    except StepsFailedError as exc:
        results, errors = exc.results, exc.errors

    freshness_rows = results.pop("freshness", [])
    findings = {"missing_objects": len(missing_objects)}
    for counts in results.values():
        findings.update(counts)
    diagnostics = DiagnosticResult(
        findings=findings,
        not_run={name: summarize_error(error) for name, error in errors.items()},
        missing_objects=missing_objects,
        freshness=freshness_rows,
        health=build_health_report(warehouse.spark, stored_tables).collect(),
    )
    logger.info("diagnostics: %s", diagnostics)
    return diagnostics
