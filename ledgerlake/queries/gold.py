"""Queries that write or publish gold tables and views, then read them back."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans.bank import inventory, layers, marts
from ledgerlake.plans.bank.entities import CUSTOMERS, TRANSACTIONS, Entity
from ledgerlake.plans.bank.gold import build_gold, publish_secure_customers
from ledgerlake.plans.bank.silver import upsert_silver
from ledgerlake.queries import REPORTING_DATE
from ledgerlake.queries.inputs import (
    load_cleaned_bank,
    overwrite_and_read,
    create_warehouse_with_entity,
)
from ledgerlake.sources.datasets import read_latest_records, read_dataset
from ledgerlake.storage import pin
from ledgerlake.tables.warehouse import GOLD, Warehouse


def customers_secure(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the analyst view of customers, with masked contact data and SSN, and birth year only."""
    warehouse = create_warehouse_with_entity(spark, data_dir, CUSTOMERS, as_of)
    publish_secure_customers(warehouse)
    return warehouse.read(GOLD, layers.SECURE_CUSTOMERS)


def transactions_enriched(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Enrich transactions with account, customer and branch details, masking the account number."""
    bank = load_cleaned_bank(spark, data_dir, as_of)
    dimension = pin(marts.account_dimension(bank))
    # Raw row counts are enough to detect skewed account keys, using one column and no deduplication.
    raw_counts = (
        read_dataset(spark, data_dir, TRANSACTIONS.dataset)
        .groupBy("account_id")
        .count()
    )
    activity = raw_counts.withColumnRenamed("count", "transactions")
    fact = marts.transactions_enriched(bank.transactions, dimension, activity)
    return overwrite_and_read(layers.FACT_TABLE, fact)


def txn_summary_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customers, accounts, transactions and cash flows by branch region."""
    bank = load_cleaned_bank(spark, data_dir)
    activity = marts.aggregate_account_activity(bank.transactions)
    summary = marts.txn_summary_by_region(marts.account_dimension(bank), activity)
    return overwrite_and_read(layers.REGION_MART, summary)


def customer_lifetime_value(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Summarize each customer's accounts, transactions, inflow, outflow and activity period."""
    bank = load_cleaned_bank(spark, data_dir, as_of)
    lifetime_value = marts.customer_lifetime_value(
        bank, marts.aggregate_account_activity(bank.transactions)
    )
    return overwrite_and_read(layers.CUSTOMER_MART, lifetime_value)


def dormant_account_alerts(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Flag each account as never used, dormant, at risk or active."""
    bank = load_cleaned_bank(spark, data_dir, as_of)
    alerts = marts.dormant_account_alerts(
        bank, marts.aggregate_account_activity(bank.transactions), as_of
    )
    return overwrite_and_read(layers.DORMANCY_MART, alerts)


def gold_batch_build(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Rebuild the gold layer from stored silver tables and return an inventory of its objects."""
    warehouse = Warehouse.scratch(spark)

    def write_silver(entity: Entity) -> None:
        latest_records = read_latest_records(spark, data_dir, entity.dataset)
        upsert_silver(warehouse, entity, latest_records, as_of)

    layers.for_each_entity(spark, write_silver)
    build_gold(warehouse, as_of)
    return inventory.build_gold_inventory(warehouse)
