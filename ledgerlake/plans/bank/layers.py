"""Object names and shared build helpers for the bank's bronze, silver and gold layers."""

from collections.abc import Callable
from functools import partial
from typing import TypeVar

from pyspark.sql import SparkSession

from ledgerlake.plans.bank.entities import ENTITIES, Entity
from ledgerlake.steps import run_isolated
from ledgerlake.tables.table import CLUSTER_KEYS_PROPERTY, Table
from ledgerlake.tables.warehouse import BRONZE, GOLD, SILVER

T = TypeVar("T")

SECURE_CUSTOMERS = "customers_secure"
FACT_TABLE = "transactions_enriched"
REGION_MART = "txn_summary_by_region"
CUSTOMER_MART = "customer_lifetime_value"
DORMANCY_MART = "dormant_account_alerts"
GOLD_OBJECTS = (SECURE_CUSTOMERS, FACT_TABLE, REGION_MART, CUSTOMER_MART, DORMANCY_MART)

WAREHOUSE_OBJECTS = (
    *[(layer, entity.name) for layer in (BRONZE, SILVER) for entity in ENTITIES],
    *[(GOLD, name) for name in GOLD_OBJECTS],
)


def for_each_entity(spark: SparkSession, step: Callable[[Entity], T]) -> dict[str, T]:
    """Run a step for all entities concurrently. Failures are raised together after all finish."""
    return run_isolated(
        spark, {entity.name: partial(step, entity) for entity in ENTITIES}
    )


def get_initial_layout(table: Table, entity: Entity) -> dict[str, list[str]]:
    """Return clustering properties for a new table, or an empty dict if the table exists.

    Clustering by id lets table maintenance merge the key ranges of separate batches.
    """
    return {} if table.exists() else {CLUSTER_KEYS_PROPERTY: [entity.key]}
