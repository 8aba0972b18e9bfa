"""Table maintenance and catalog refresh between runs."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from ledgerlake.plans.bank.entities import CUSTOMERS
from ledgerlake.plans.bank.gold import prepare_gold, publish_secure_customers
from ledgerlake.plans.bank.layers import SECURE_CUSTOMERS
from ledgerlake.steps import run_isolated
from ledgerlake.tables.planner import collect_statistics
from ledgerlake.tables.upkeep import MaintenancePolicy, maintain
from ledgerlake.tables.warehouse import GOLD, SILVER, Warehouse


def publish_all(warehouse: Warehouse) -> None:
    """Register all stored tables in the catalog, as required by sessions without a metastore.

    An unreadable table fails the call, but only after all other tables are published.
    """

    def publish(layer: str, name: str) -> None:
        needs_view = not warehouse.table(GOLD, SECURE_CUSTOMERS).exists()
        if needs_view and (layer, name) == (SILVER, CUSTOMERS.name):
            publish_secure_customers(warehouse)
        else:
            warehouse.publish(layer, name)

    warehouse.create_schemas()
    prepare_gold(warehouse)
    steps = {
        name: partial(publish, *name.split(".", 1))
        for name in warehouse.stored_tables()
    }
    run_isolated(warehouse.spark, steps, at_once=1)


def run_table_maintenance(
    warehouse: Warehouse, now: datetime, policy: MaintenancePolicy = MaintenancePolicy()
) -> DataFrame:
    """Run maintenance on all stored tables, then refresh catalog locations and statistics."""
    try:
        report_df = maintain(warehouse.spark, warehouse.stored_tables(), now, policy)
        performed_actions = report_df.filter(
            "performed AND action != 'purge'"
        ).collect()
        for name in {row.table_name for row in performed_actions}:
            collect_statistics(warehouse, *name.split(".", 1))
        return report_df
    finally:
        publish_all(warehouse)
