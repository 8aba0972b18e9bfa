"""Queries that combine orders and inventory from remote databases with the local catalogue.

Remote tables are first filtered and aggregated on untransformed columns, so that a JDBC catalog
can push those operations down and transfer only the result.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import from_cents, to_cents
from ledgerlake.functions.text import null_as_false
from ledgerlake.functions.times import stamped, utc_midnight
from ledgerlake.operators.changes import DELETED
from ledgerlake.operators.joins import lookup
from ledgerlake.operators.point_in_time import as_of_join
from ledgerlake.operators.ranking import with_rank
from ledgerlake.operators.slices import SortKey
from ledgerlake.plans.shop.catalogue import PRODUCT_FEED
from ledgerlake.streaming.flows import append_flow
from ledgerlake.tables.table import Table

# Restocking priority thresholds, in units in stock and units sold within the sales window.
LOW_STOCK_THRESHOLD = 10
LOW_STOCK = 50
HIGH_SALES_THRESHOLD = 100
SALES_WINDOW_DAYS = 30

NORMAL = "NORMAL"


def aggregate_spend_by_customer(orders: DataFrame, start_date: date) -> DataFrame:
    """Sum pre-discount spend per customer from `start_date` on. Guests count as one customer."""
    recent_orders = orders.filter(F.col("order_date") >= start_date)
    return recent_orders.groupBy("customer_id").agg(
        F.round(F.sum("total_amount"), 2).alias("total_spend")
    )


def get_stock_levels(
    products: DataFrame, inventory: DataFrame, categories: Sequence[str]
) -> DataFrame:
    """Return stock levels by product and warehouse for the given categories."""
    detail_cols = ["product_name", "category", "price"]
    filtered_products = products.filter(F.col("category").isin(*categories)).select(
        "product_id", *detail_cols
    )
    return lookup(
        inventory,
        filtered_products,
        ["product_id"],
        "inner",
        row_id="warehouse_location",
    ).select(
        "product_id",
        "warehouse_location",
        *detail_cols,
        "stock_count",
        null_as_false(F.col("stock_count") < LOW_STOCK_THRESHOLD).alias("low_stock"),
    )


def classify_inventory_status(
    products: DataFrame, inventory: DataFrame, orders: DataFrame, as_of: date
) -> DataFrame:
    """Assign an `inventory_status` to each product with an inventory record and recent orders."""
    stock = inventory.groupBy("product_id").agg(F.sum("stock_count").alias("stock"))
    start_date = as_of - timedelta(days=SALES_WINDOW_DAYS)
    end_date = as_of - timedelta(days=1)
    recent_orders = orders.filter(F.col("order_date").between(start_date, end_date))
    sales = recent_orders.groupBy("product_id").agg(F.sum("quantity").alias("sales"))
    is_urgent = (F.col("stock") < LOW_STOCK_THRESHOLD) & (
        F.col("sales") > HIGH_SALES_THRESHOLD
    )
    status = (
        F.when(is_urgent, "HIGH_PRIORITY_RESTOCK")
        .when(F.col("stock") < LOW_STOCK, "LOW_STOCK")
        .otherwise(NORMAL)
    )
    return (
        products.select("product_id", "product_name", "category")
        .join(stock, "product_id")
        .join(sales.fillna({"sales": 0}), "product_id")
        .withColumn("inventory_status", status)
    )


def summarize_restocking_needs(
    products: DataFrame, inventory: DataFrame, orders: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate `classify_inventory_status` results by category and status.

    Only includes products ingested since midnight UTC on the day before `as_of`.
    """
    cutoff = utc_midnight(F.lit(as_of - timedelta(days=1)))
    recent_products = products.filter(F.col("landed_at") >= cutoff)
    classified = classify_inventory_status(recent_products, inventory, orders, as_of)
    return classified.groupBy("category", "inventory_status").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.sum("sales").alias("total_sales"),
        F.avg("stock").alias("avg_stock"),
    )


def ranked_orders(orders: DataFrame) -> DataFrame:
    """Number each customer's orders chronologically and rank them by amount, excluding guests."""
    customer_orders = orders.select(
        "order_id", "customer_id", "order_date", "total_amount"
    ).dropna(subset=["customer_id"])
    by_date = [SortKey("order_date"), SortKey("order_id")]
    by_amount = [SortKey("total_amount", descending=True)]
    numbered = with_rank(customer_orders, "order_no", by_date, ["customer_id"])
    return with_rank(
        numbered, "amount_rank", by_amount, ["customer_id"], outline=customer_orders
    )


def join_list_price_as_of_order(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Join each order to its product's list price as of the start of the order date (UTC)."""
    feed = PRODUCT_FEED
    is_listed = ~F.col(DELETED)
    price_history = feed.essentials(changes).select(
        *feed.keys,
        *feed.sequence,
        is_listed.alias("was_listed"),
        F.when(is_listed, F.col("category")).alias("category"),
        F.when(is_listed, F.col("price")).alias("list_price"),
    )
    order_events = orders.select(
        "order_id", "product_id", "order_date", "quantity", "total_amount"
    )
    order_events = order_events.withColumn("placed_at", utc_midnight("order_date"))
    price_gap_cents = to_cents("total_amount") - F.col("quantity") * to_cents(
        "list_price"
    )
    return as_of_join(
        order_events, price_history, feed.keys, "placed_at", feed.sequence
    ).select(
        "order_id",
        "product_id",
        "order_date",
        null_as_false(F.col("was_listed")).alias("was_listed"),
        "category",
        "list_price",
        from_cents(price_gap_cents).alias("price_gap"),
    )


def refresh_discounted_orders(target: Table, staging: Table, orders: DataFrame) -> None:
    """Append the stream's new orders to `staging`, then rebuild `target` from all staged orders.

    A null discount produces a null `price_after_discount`.
    """
    append_flow(staging, "orders", orders, stamped).run()
    output_cols = ("order_id", "customer_id", "product_id", "total_amount", "discount")
    discounted_price = (F.col("total_amount") - F.col("discount")).alias(
        "price_after_discount"
    )
    target.replace(stamped(staging.read().select(*output_cols, discounted_price)))
