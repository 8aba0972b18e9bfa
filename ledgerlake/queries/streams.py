"""Streaming queries that process all available input and return the resulting table."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.times import PROCESSED_AT
from ledgerlake.plans.bank import bookings, inventory, marts, stream_job
from ledgerlake.plans.bank.entities import TRANSACTIONS, Entity
from ledgerlake.plans.shop import catalogue, sales
from ledgerlake.queries import REPORTING_DATE, YEAR_START
from ledgerlake.queries.inputs import load_cleaned_bank
from ledgerlake.sources.datasets import read_dataset, stream_dataset
from ledgerlake.streaming.flows import Flow
from ledgerlake.tables.warehouse import Warehouse, create_scratch_table


def silver_stream_build(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Stream the four entities through bronze into silver and report counts per quality rule."""
    warehouse = Warehouse.scratch(spark)

    def build_bronze_flow(entity: Entity) -> Flow:
        raw_df = stream_dataset(spark, data_dir, entity.dataset)
        return stream_job.bronze_flow(warehouse, entity, raw_df)

    stream_job.stream_to_silver(warehouse, build_bronze_flow, as_of)
    return inventory.build_quality_rule_report(warehouse)


def stream_silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned records with both a transaction ID and account ID, without deduplicating."""
    silver = create_scratch_table(spark, "silver_transactions")
    raw_df = stream_dataset(spark, data_dir, TRANSACTIONS.dataset)
    stream_job.cleaning_flow(silver, TRANSACTIONS, raw_df, REPORTING_DATE).run()
    silver_df = silver.read().drop("landed_at", PROCESSED_AT)
    return silver_df.select(*silver_df.drop("record_no").columns, "record_no")


def stream_enriched_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streamed transactions with their masked account number, customer and region."""
    accounts = create_scratch_table(spark, "account_dimension")
    facts = create_scratch_table(spark, "live_facts")
    accounts.replace(marts.account_dimension(load_cleaned_bank(spark, data_dir)))
    raw_df = stream_dataset(spark, data_dir, TRANSACTIONS.dataset)
    stream_job.fact_flow(facts, raw_df, accounts, REPORTING_DATE).run()
    fact_columns = ("transaction_id", "record_no", "account_id", "amount")
    dimension_columns = (
        "account_number_masked",
        "customer_id",
        "customer_state",
        "branch_region",
    )
    return facts.read().select(*fact_columns, *dimension_columns)


def bus_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all bus messages, parsing payloads into typed columns and flagging malformed ones."""
    bronze = create_scratch_table(spark, "bus_bookings")
    bookings.ingest_flow(bronze, stream_dataset(spark, data_dir, "bus_messages")).run()
    return bronze.read().drop("payload", "is_oversized", PROCESSED_AT)


def stream_sliding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live bookings per channel over 24-hour windows that slide every 6 hours."""
    totals = create_scratch_table(spark, "sliding_totals")
    bookings.sliding_totals_flow(
        totals, stream_dataset(spark, data_dir, "bus_messages")
    ).run()
    return bookings.sliding_totals(totals)


def append_flows_with_backfill(
    spark: SparkSession,
    data_dir: str,
    archive_before: datetime = YEAR_START,
    runs: int = 2,
) -> DataFrame:
    """Append bookings from a one-time backfill, streamed exports and the bus to a single table.

    Subsequent runs are incremental: they ingest newly arrived data and reprocess nothing.
    """
    target = create_scratch_table(spark, "all_bookings")
    is_archived = F.col("landed_at") < archive_before
    archive_df = read_dataset(spark, data_dir, TRANSACTIONS.dataset).filter(is_archived)
    exports_df = stream_dataset(spark, data_dir, TRANSACTIONS.dataset).filter(
        ~is_archived
    )
    messages_df = stream_dataset(spark, data_dir, "bus_messages")
    for _ in range(runs):
        bookings.ingest_all_bookings(target, archive_df, exports_df, messages_df)
    return target.read()


def stream_skip_change_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products from insert-only commits in the change feed."""
    target = create_scratch_table(spark, "new_products")
    # A commit may span files, and all its rows must be evaluated in the same micro-batch.
    changes_df = stream_dataset(spark, data_dir, "product_changes", batch_bytes=None)
    catalogue.new_products_flow(target, changes_df).run()
    return target.read()


def price_after_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed orders with their net price after discount."""
    staging = create_scratch_table(spark, "staged_orders")
    target = create_scratch_table(spark, "net_orders")
    sales.refresh_discounted_orders(
        target, staging, stream_dataset(spark, data_dir, "shop_orders")
    )
    return target.read().drop(PROCESSED_AT)
