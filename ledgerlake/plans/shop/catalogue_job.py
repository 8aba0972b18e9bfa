"""Product CDC job: maintains current-state, history and summary tables from one change feed."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.times import stamped
from ledgerlake.operators.changes import END_AT
from ledgerlake.plans.shop.catalogue import PRODUCT_FEED
from ledgerlake.steps import run_isolated
from ledgerlake.streaming.cdc import current_state_flow, history_flow, read_active_rows
from ledgerlake.streaming.flows import start_append_flow, read_table_stream
from ledgerlake.tables.warehouse import BRONZE, GOLD, SILVER, Warehouse

CHANGES_TABLE = (BRONZE, "product_changes")
CURRENT_TABLE = (SILVER, "products")
HISTORY_TABLE = (SILVER, "product_history")
SUMMARY_TABLE = (GOLD, "category_summary")

# Changing only the product name does not create a new SCD Type 2 version.
PRICE_FEED = replace(PRODUCT_FEED, tracked=["category", "price"])


def build_category_overview(products: DataFrame, history: DataFrame) -> DataFrame:
    """Summarize current products, prices and version counts per current or historical category."""
    current = products.select("category", "price", F.lit(True).alias("is_product"))
    versions = history.select("category", F.isnull(END_AT).alias("is_open"))
    return (
        current.unionByName(versions, allowMissingColumns=True)
        .groupBy("category")
        .agg(
            F.count("is_product").alias("product_count"),
            F.avg("price").alias("avg_price"),
            F.max("price").alias("max_price"),
            F.count("is_open").alias("version_count"),
            F.count_if("is_open").alias("open_versions"),
        )
    )


def run_catalogue_job(warehouse: Warehouse, changes: DataFrame) -> None:
    """Propagate new changes to all four tables, then stop. A rerun resumes any interrupted step."""
    bronze, current, history = (
        warehouse.table(*table_id)
        for table_id in (CHANGES_TABLE, CURRENT_TABLE, HISTORY_TABLE)
    )
    start_append_flow(bronze, "feed", changes, stamped).run()
    staged = read_table_stream(bronze).withColumn("category", F.upper("category"))
    flows = {
        "current": current_state_flow(current, BRONZE, staged, PRODUCT_FEED).run,
        "history": history_flow(history, BRONZE, staged, PRICE_FEED).run,
    }
    run_isolated(warehouse.spark, flows)
    overview = build_category_overview(read_active_rows(current), history.read())
    warehouse.table(*SUMMARY_TABLE).replace(stamped(overview))
    warehouse.create_schemas()
    for table_id in (CHANGES_TABLE, CURRENT_TABLE, HISTORY_TABLE, SUMMARY_TABLE):
        warehouse.publish(*table_id)
