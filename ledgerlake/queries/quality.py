"""Data quality checks for completeness, consistency and freshness."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import checks
from ledgerlake.operators.joins import union_labelled
from ledgerlake.operators.latest import latest_per_key
from ledgerlake.operators.profile import estimated_profile
from ledgerlake.operators.rules import find_violations
from ledgerlake.plans.bank.diagnostics import diagnose
from ledgerlake.plans.bank.entities import (
    ACCOUNTS,
    ENTITIES,
    RELATIONSHIPS,
    TRANSACTIONS,
    Entity,
)
from ledgerlake.plans.bank.gold import build_gold
from ledgerlake.plans.bank.stream_job import reconcile_with_batch
from ledgerlake.queries import REPORTING_DATE
from ledgerlake.queries.inputs import create_silver_warehouse
from ledgerlake.sources.bus import profile_payload_fields
from ledgerlake.sources.datasets import (
    ARRIVAL_COLUMNS,
    EXPORT_SCHEMAS,
    read_latest_records,
    read_dataset,
)
from ledgerlake.tables.warehouse import BRONZE, SILVER


def diagnostics_run(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Build the bronze, silver and gold layers, then count findings per health check."""
    warehouse = create_silver_warehouse(spark, data_dir, as_of)
    build_gold(warehouse, as_of)
    return diagnose(warehouse, as_of).to_frame(spark)


def table_freshness(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return each export's latest arrival time, stalest first, to detect stalled feeds."""
    exports = {name: read_dataset(spark, data_dir, name) for name in EXPORT_SCHEMAS}
    return checks.freshness(exports, "landed_at", as_of)


def critical_null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in the columns that keys, joins and aggregations depend on."""

    def count_missing(entity: Entity) -> DataFrame:
        # Rows with a null key are distinct records, so only deduplicate replays (same record_no).
        raw_df = read_dataset(spark, data_dir, entity.dataset).withColumn(
            "anonymous_record", F.when(F.isnull(entity.key), F.col("record_no"))
        )
        latest_df = latest_per_key(
            raw_df, [entity.key, "anonymous_record"], ARRIVAL_COLUMNS
        )
        return checks.count_missing_values(latest_df, entity.critical)

    return union_labelled(
        "entity",
        {entity.name: count_missing(entity) for entity in ENTITIES if entity.critical},
    )


def _check_each_relationship(
    spark: SparkSession,
    data_dir: str,
    check: Callable[[DataFrame, DataFrame, str], DataFrame],
) -> DataFrame:
    findings = {
        f"{child.name} -> {parent.name}": check(
            read_latest_records(spark, data_dir, child.dataset),
            read_dataset(spark, data_dir, parent.dataset),
            parent.key,
        )
        for child, parent in RELATIONSHIPS
    }
    return union_labelled("relationship", findings)


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows for each relationship in the star schema."""
    return _check_each_relationship(spark, data_dir, checks.orphan_counts)


def missing_parent_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List referenced but missing customers, branches and accounts for the source to resend."""
    return _check_each_relationship(spark, data_dir, checks.missing_parents)


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ingested records that violate a quality rule so they can be fixed at the source."""

    def get_violations(entity: Entity) -> DataFrame:
        cleaned_df = entity.clean(
            read_dataset(spark, data_dir, entity.dataset), REPORTING_DATE
        )
        violations = find_violations(cleaned_df, entity.rules).withColumn(
            "record_id", F.col(entity.key)
        )
        return violations.select("rule_name", "action", "record_id", *ARRIVAL_COLUMNS)

    return union_labelled(
        "entity", {entity.name: get_violations(entity) for entity in ENTITIES}
    ).distinct()


def merchant_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count untrimmed, missing and distinct merchant names before and after cleaning."""
    raw_df = read_latest_records(spark, data_dir, TRANSACTIONS.dataset)
    transforms = {BRONZE: F.col, SILVER: TRANSACTIONS.standard_forms["merchant"]}
    metrics = checks.check_text_quality(raw_df, "merchant", transforms)
    return metrics.withColumnsRenamed(
        {"form": "layer", "unique_values": "unique_merchants"}
    )


def bus_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types seen in message bus payloads, and when each first appeared."""
    return profile_payload_fields(read_dataset(spark, data_dir, "bus_messages"))


def batch_stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that would differ between the batch and streaming fact tables."""
    transactions = read_dataset(spark, data_dir, TRANSACTIONS.dataset)
    return reconcile_with_batch(
        transactions, read_dataset(spark, data_dir, ACCOUNTS.dataset)
    )


def column_statistics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate statistics for every column of the raw transactions."""
    transactions = read_dataset(spark, data_dir, TRANSACTIONS.dataset)
    return estimated_profile(transactions, transactions.columns)
