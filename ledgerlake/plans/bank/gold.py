"""Write and publish the gold layer. The transformations are defined in `marts`."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from ledgerlake.functions.masking import register_masks
from ledgerlake.functions.times import stamped
from ledgerlake.plans.bank import marts
from ledgerlake.plans.bank.entities import CUSTOMERS, ENTITIES, TRANSACTIONS, BankData
from ledgerlake.plans.bank.layers import (
    CUSTOMER_MART,
    DORMANCY_MART,
    FACT_TABLE,
    REGION_MART,
    SECURE_CUSTOMERS,
)
from ledgerlake.steps import run_isolated
from ledgerlake.storage import COMPACT_PARQUET, pin, temporary_folder
from ledgerlake.tables.table import ACCESS_POLICY_PROPERTY
from ledgerlake.tables.versions import TableError
from ledgerlake.tables.warehouse import GOLD, SILVER, Warehouse


def refresh_gold(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    properties: Mapping[str, object] | None = None,
) -> None:
    """Overwrite one gold table and point its catalog entry at the new data."""
    warehouse.table(GOLD, name).replace(stamped(rows), properties)
    warehouse.publish(GOLD, name)


def refresh_star(
    warehouse: Warehouse,
    bank: BankData,
    as_of: date,
    properties: Mapping[str, object] | None = None,
    names: Sequence[str] = (FACT_TABLE, REGION_MART, CUSTOMER_MART, DORMANCY_MART),
) -> None:
    """Fully refresh the fact table and the marts.

    Account activity is aggregated once and reused by the marts and the fact table's join.
    """
    spark = warehouse.spark
    with temporary_folder(spark) as folder:
        materialize = partial(pin, folder=folder, **COMPACT_PARQUET)
        shared_steps = {
            "dimension": lambda: materialize(marts.account_dimension(bank)),
            "activity": lambda: materialize(
                marts.aggregate_account_activity(bank.transactions)
            ),
        }
        dimension, activity = run_isolated(spark, shared_steps).values()
        gold_dfs = {
            FACT_TABLE: marts.transactions_enriched(
                bank.transactions, dimension, activity
            ),
            REGION_MART: marts.txn_summary_by_region(dimension, activity),
            CUSTOMER_MART: marts.customer_lifetime_value(bank, activity),
            DORMANCY_MART: marts.dormant_account_alerts(bank, activity, as_of),
        }
        refresh = partial(refresh_gold, warehouse, properties=properties)
        run_isolated(
            spark, {name: partial(refresh, name, gold_dfs[name]) for name in names}
        )


def prepare_gold(warehouse: Warehouse) -> list[str]:
    """Create the gold schema and mask functions, and return the masked customer select list."""
    warehouse.create_schemas([GOLD])
    register_masks(warehouse.spark, warehouse.schema(GOLD))
    return marts.secure_customer_columns(warehouse.schema(GOLD))


def publish_secure_customers(warehouse: Warehouse) -> None:
    """Publish the masked customers as a view over silver to avoid storing a second copy."""
    columns = ", ".join(prepare_gold(warehouse))
    warehouse.create_schemas([SILVER])
    warehouse.publish(SILVER, CUSTOMERS.name)
    source = warehouse.sql_name(SILVER, CUSTOMERS.name)
    if warehouse.table(SILVER, CUSTOMERS.name).property(ACCESS_POLICY_PROPERTY):
        # Bypass the access policy: gold objects use all stored rows, and this view masks them.
        source = f"({warehouse.stored_rows_sql(SILVER, CUSTOMERS.name)})"
    warehouse.create_view(GOLD, SECURE_CUSTOMERS, f"SELECT {columns} FROM {source}")


def build_gold(warehouse: Warehouse, as_of: date) -> None:
    """Rebuild all gold objects and check that the fact table has one row per silver transaction."""
    warehouse.require(SILVER, [entity.name for entity in ENTITIES])
    warehouse.create_schemas([GOLD])
    bank = BankData(lambda entity: warehouse.read(SILVER, entity.name))
    steps = {
        SECURE_CUSTOMERS: partial(publish_secure_customers, warehouse),
        "star": partial(refresh_star, warehouse, bank, as_of),
    }
    run_isolated(warehouse.spark, steps)
    fact_count = warehouse.table(GOLD, FACT_TABLE).version().rows
    txn_count = warehouse.table(SILVER, TRANSACTIONS.name).version().rows
    if fact_count != txn_count:
        raise TableError(
            f"the fact has {fact_count} rows for {txn_count} silver transactions"
        )
