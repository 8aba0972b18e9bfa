"""Queries over the shop's product catalogue, orders and inventory.

Orders and inventory are read in place and never modified. To query their source databases,
pass `RemoteDatabase.read` results to the same functions in `ledgerlake.plans.shop.sales`.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.changes import history, valid_at, valid_since
from ledgerlake.plans.shop import catalogue, sales
from ledgerlake.plans.shop.catalogue_job import PRICE_FEED
from ledgerlake.queries import REPORTING_DATE, YEAR_START
from ledgerlake.queries.inputs import overwrite_and_read
from ledgerlake.sources.datasets import (
    ARRIVAL_COLUMNS,
    get_latest_records,
    read_latest_records,
    read_dataset,
)
from ledgerlake.tables.warehouse import create_scratch_table


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product count, average price and maximum price per category."""
    summary = catalogue.category_summary(
        read_latest_records(spark, data_dir, "products")
    )
    return overwrite_and_read("category_summary", summary)


def per_category_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export products partitioned by category and summarize the partitions."""
    export_table = create_scratch_table(spark, "products_by_category")
    catalogue.export_by_category(
        export_table, read_latest_records(spark, data_dir, "products")
    )
    return catalogue.summarize_exported_categories(export_table)


def avg_price_alert(
    spark: SparkSession, data_dir: str, threshold: float = 100.0
) -> DataFrame:
    """Check whether the catalogue's average price is below `threshold`."""
    return catalogue.evaluate_low_price_alert(
        read_latest_records(spark, data_dir, "products"), threshold
    )


def merge_with_deletes(
    spark: SparkSession, data_dir: str, since: datetime = YEAR_START
) -> DataFrame:
    """Merge changes from `since` onward into the prior catalogue snapshot and classify outcomes."""
    products_table = create_scratch_table(spark, "products")
    exported_df = read_dataset(spark, data_dir, "products").filter(
        F.col("landed_at") < since
    )
    initial_version = products_table.append(
        get_latest_records(exported_df).drop(*ARRIVAL_COLUMNS)
    )
    changes = read_dataset(spark, data_dir, "product_changes").filter(
        F.col("process_date") >= since
    )
    catalogue.apply_changes(products_table, changes, f"since {since.isoformat()}")
    return catalogue.classify_merge_outcomes(
        products_table.read(initial_version.number), products_table.read(), changes
    )


def scd2_tracked_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 history of category and price; name-only changes create no new version."""
    versions = history(read_dataset(spark, data_dir, "product_changes"), PRICE_FEED)
    return overwrite_and_read("price_history", versions)


def catalogue_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = YEAR_START
) -> DataFrame:
    """Return the catalogue as of `moment`, with each row's validity period."""
    changes = read_dataset(spark, data_dir, "product_changes")
    return valid_at(history(changes, catalogue.PRODUCT_FEED), moment)


def retained_product_history(
    spark: SparkSession, data_dir: str, since: datetime = YEAR_START
) -> DataFrame:
    """Store and return the product history, excluding versions that had expired by `since`."""
    versions = history(
        read_dataset(spark, data_dir, "product_changes"), catalogue.PRODUCT_FEED
    )
    return overwrite_and_read("product_history", valid_since(versions, since))


def change_feed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize inserts, updates, deletes and arrival lag by arrival date."""
    return catalogue.summarize_feed_activity(
        read_dataset(spark, data_dir, "product_changes")
    )


def orders_at_historic_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order's charged amount with the list price as of the order date."""
    orders = read_dataset(spark, data_dir, "shop_orders")
    return sales.join_list_price_as_of_order(
        orders, read_dataset(spark, data_dir, "product_changes")
    )


def federated_total_spend(
    spark: SparkSession, data_dir: str, since: date = YEAR_START.date()
) -> DataFrame:
    """Return each customer's total shop spend from `since` onward."""
    return sales.aggregate_spend_by_customer(
        read_dataset(spark, data_dir, "shop_orders"), since
    )


def federated_inventory_join(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = ("Electronics", "Toys"),
) -> DataFrame:
    """Return stock levels per warehouse for products in `categories`, flagging low stock."""
    products = read_latest_records(spark, data_dir, "products")
    return sales.get_stock_levels(
        products, read_dataset(spark, data_dir, "inventory"), categories
    )


def federated_product_metrics(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Summarize restocking urgency by category for the most recently delivered products."""
    return sales.summarize_restocking_needs(
        read_latest_records(spark, data_dir, "products"),
        read_dataset(spark, data_dir, "inventory"),
        read_dataset(spark, data_dir, "shop_orders"),
        as_of,
    )


def restock_list(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """List low-stock products that are still selling and need to be reordered."""
    classified_df = sales.classify_inventory_status(
        read_latest_records(spark, data_dir, "products"),
        read_dataset(spark, data_dir, "inventory"),
        read_dataset(spark, data_dir, "shop_orders"),
        as_of,
    )
    return classified_df.filter(F.col("inventory_status") != sales.NORMAL)


def federated_copy_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy orders to a local table, numbered chronologically and ranked by amount per customer."""
    ranked_df = sales.ranked_orders(read_dataset(spark, data_dir, "shop_orders"))
    return overwrite_and_read("ranked_orders", ranked_df)
