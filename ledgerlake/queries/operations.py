"""Product table file layout and statistics, and SQL query history monitoring."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.joins import union_labelled
from ledgerlake.plans import monitoring
from ledgerlake.sources.datasets import read_latest_records, read_dataset
from ledgerlake.tables import layout, upkeep
from ledgerlake.tables.planner import collect_statistics
from ledgerlake.tables.table import Table
from ledgerlake.tables.warehouse import BRONZE, Warehouse, create_scratch_table

# Product columns used as join keys and in filter predicates.
PRODUCT_STATISTICS = ("product_id", "category", "price")


def _create_products_table(products: DataFrame) -> Table:
    table = create_scratch_table(products.sparkSession, "products")
    table.append(products)
    return table


def _get_file_assignments(table: Table) -> DataFrame:
    assignments = layout.read_with_file_no(table)
    return assignments.select("record_no", "product_id", "category", "price", "file_no")


def zorder_layout(
    spark: SparkSession, data_dir: str, file_count: int = 16
) -> DataFrame:
    """Return each product row's file assignment after Z-ordering by category and price."""
    table = _create_products_table(read_dataset(spark, data_dir, "products"))
    layout.zorder(table, ["category", "price"], file_count)
    return _get_file_assignments(table)


def cluster_by_keys(
    spark: SparkSession, data_dir: str, file_count: int = 8
) -> DataFrame:
    """Return file assignments after clustering by category and price, then by product ID."""
    table = _create_products_table(read_dataset(spark, data_dir, "products"))
    assignments_by_stage = {}
    for stage, keys in enumerate((["category", "price"], ["product_id"]), start=1):
        layout.set_clustering_keys(table, keys)
        layout.cluster(table, file_count)
        assignments_by_stage[stage] = _get_file_assignments(table)
    return union_labelled("stage", assignments_by_stage)


def column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, store and return exact column statistics for product ID, category and price."""
    warehouse = Warehouse.scratch(spark)
    table = warehouse.table(BRONZE, "products")
    table.replace(read_latest_records(spark, data_dir, "products"))
    upkeep.analyze(table, PRODUCT_STATISTICS, exact=True)
    collect_statistics(warehouse, BRONZE, "products", PRODUCT_STATISTICS)
    return upkeep.read_statistics(table)


def failed_query_history(
    spark: SparkSession, data_dir: str, per_user: int = 20
) -> DataFrame:
    """Return each user's most recent failed statements."""
    return monitoring.get_recent_failures(
        read_dataset(spark, data_dir, "query_history"), per_user
    )


def query_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statement counts, failure counts and latency percentiles per user and month."""
    return monitoring.summarize_latency_by_user_and_month(
        read_dataset(spark, data_dir, "query_history")
    )
