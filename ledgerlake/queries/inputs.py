"""Inputs for the built-in queries: cleaned DataFrames and per-query scratch tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.functions.times import PROCESSED_AT, stamped
from ledgerlake.plans.bank.bronze import build_bronze
from ledgerlake.plans.bank.entities import BankData, Entity
from ledgerlake.plans.bank.silver import build_silver, upsert_silver
from ledgerlake.queries import REPORTING_DATE
from ledgerlake.sources.datasets import read_latest_records, read_dataset
from ledgerlake.tables.warehouse import Warehouse, create_scratch_table


def load_cleaned_bank(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> BankData:
    """Compute silver DataFrames for all entities from the raw datasets without writing them."""
    return BankData(
        lambda entity: entity.clean(
            read_latest_records(spark, data_dir, entity.dataset), as_of
        )
    )


def create_warehouse_with_entity(
    spark: SparkSession, data_dir: str, entity: Entity, as_of: date
) -> Warehouse:
    """Create a scratch warehouse containing one entity's silver table."""
    warehouse = Warehouse.scratch(spark)
    upsert_silver(
        warehouse, entity, read_latest_records(spark, data_dir, entity.dataset), as_of
    )
    return warehouse


def create_silver_warehouse(
    spark: SparkSession, data_dir: str, as_of: date
) -> Warehouse:
    """Create a scratch warehouse containing all bronze and silver tables."""
    warehouse = Warehouse.scratch(spark)
    build_bronze(
        warehouse, lambda entity: read_dataset(spark, data_dir, entity.dataset)
    )
    build_silver(warehouse, as_of)
    return warehouse


def overwrite_and_read(table_name: str, df: DataFrame) -> DataFrame:
    """Overwrite a scratch table with `df` and read it back.

    A processing timestamp is added on write and dropped from the result.
    """
    table = create_scratch_table(df.sparkSession, table_name)
    table.replace(stamped(df))
    return table.read().drop(PROCESSED_AT)
