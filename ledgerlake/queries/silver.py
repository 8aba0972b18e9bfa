"""Silver-layer queries that return the cleaned records of each bank entity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.functions.times import PROCESSED_AT
from ledgerlake.plans.bank import inventory
from ledgerlake.plans.bank.entities import (
    ACCOUNTS,
    BRANCHES,
    CUSTOMERS,
    TRANSACTIONS,
    Entity,
)
from ledgerlake.queries import REPORTING_DATE
from ledgerlake.queries.inputs import (
    create_silver_warehouse,
    create_warehouse_with_entity,
)
from ledgerlake.sources.datasets import ARRIVAL_COLUMNS
from ledgerlake.tables.warehouse import SILVER


def _stored(
    spark: SparkSession, data_dir: str, entity: Entity, as_of: date
) -> DataFrame:
    warehouse = create_warehouse_with_entity(spark, data_dir, entity, as_of)
    return warehouse.read(SILVER, entity.name).drop(*ARRIVAL_COLUMNS, PROCESSED_AT)


def silver_customers(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return customers with standardized names, email and location, plus full name, domain, age."""
    return _stored(spark, data_dir, CUSTOMERS, as_of)


def silver_accounts(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return accounts with standardized type and status, plus account age and an active flag."""
    return _stored(spark, data_dir, ACCOUNTS, as_of)


def silver_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return branches with standardized names and regions for consistent downstream grouping."""
    return _stored(spark, data_dir, BRANCHES, REPORTING_DATE)


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with parsed timestamps, standardized text, month and a credit flag."""
    return _stored(spark, data_dir, TRANSACTIONS, REPORTING_DATE)


def silver_batch_build(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Build the silver layer from stored bronze tables and return the cleaning report."""
    return inventory.build_cleaning_report(
        create_silver_warehouse(spark, data_dir, as_of)
    )
