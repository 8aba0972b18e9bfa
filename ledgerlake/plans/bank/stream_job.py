"""Streaming job: append-only bronze and silver with data quality rules, then a full gold refresh.

Unlike the batch job, it reads each file once and retains every ingested row. Deduplication is
deferred to the gold build, which selects the latest record among those that pass the drop rules.
"""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.times import PROCESSED_AT, stamped
from ledgerlake.operators.joins import lookup
from ledgerlake.operators.rules import passes_drop_rules
from ledgerlake.plans.bank import layers
from ledgerlake.plans.bank.entities import (
    ACCOUNTS,
    ENTITIES,
    TRANSACTIONS,
    BankData,
    Entity,
)
from ledgerlake.plans.bank.gold import prepare_gold, refresh_gold, refresh_star
from ledgerlake.plans.bank.housekeeping import publish_all
from ledgerlake.plans.bank.landing import LandingZone
from ledgerlake.session import create_report_df
from ledgerlake.sources.datasets import (
    ARRIVAL_COLUMNS,
    DATASET_SCHEMAS,
    EXPORT_FILE,
    get_latest_records,
    get_latest_stored_records,
)
from ledgerlake.sources.files import BATCH_BYTES, collect_file_urls
from ledgerlake.steps import run_isolated
from ledgerlake.storage import COMPACT_PARQUET, pin, temporary_folder
from ledgerlake.streaming.flows import (
    Flow,
    append_flow,
    start_append_flow,
    read_table_stream,
    upsert_flow,
)
from ledgerlake.tables.merge import MergeSpec
from ledgerlake.tables.table import Table
from ledgerlake.tables.warehouse import BRONZE, GOLD, SILVER, Warehouse

_BUILT_FROM_PROPERTY = "gold.built_from"


def bronze_flow(warehouse: Warehouse, entity: Entity, raw_df: DataFrame) -> Flow:
    """Append all raw rows to bronze, including duplicates and rows with a null key."""
    return start_append_flow(
        warehouse.table(BRONZE, entity.name), "landing", raw_df, stamped
    )


def landing_flow(warehouse: Warehouse, landing: LandingZone, entity: Entity) -> Flow:
    """Like `bronze_flow`, but ingest new landing files, parsing each with its own header."""
    spark = warehouse.spark
    bronze = warehouse.table(BRONZE, entity.name)

    def read_files(files: DataFrame) -> DataFrame:
        return stamped(landing.read(spark, entity, collect_file_urls(files)))

    return start_append_flow(
        bronze, "landing", landing.new_files(spark, entity), read_files
    )


def silver_flow(
    warehouse: Warehouse, entity: Entity, as_of: date, batch_bytes: int
) -> Flow:
    """Clean new bronze rows and append those that pass the drop rules to silver."""
    raw_df = read_table_stream(warehouse.table(BRONZE, entity.name), batch_bytes)
    silver = warehouse.table(SILVER, entity.name)
    return append_flow(
        silver, BRONZE, entity.clean(raw_df, as_of), stamped, entity.rules
    )


def cleaning_flow(
    target: Table, entity: Entity, raw_df: DataFrame, as_of: date
) -> Flow:
    """Like `silver_flow`, for raw rows that are stored elsewhere and need no bronze copy."""
    return append_flow(
        target, "landing", entity.clean(raw_df, as_of), stamped, entity.rules
    )


def latest_records_flow(target: Table, entity: Entity, raw_df: DataFrame) -> Flow:
    """Upsert the latest record per key, tolerating duplicate and out-of-order delivery."""
    return upsert_flow(
        target, "landing", raw_df, MergeSpec([entity.key], ARRIVAL_COLUMNS)
    )


def fact_flow(target: Table, raw_df: DataFrame, accounts: Table, as_of: date) -> Flow:
    """Clean incoming transactions, enrich them from the account dimension and append them.

    Each micro-batch reads the latest version of the dimension. Existing fact rows are not updated.
    """

    def enrich(batch: DataFrame) -> DataFrame:
        return stamped(
            lookup(batch, accounts.read(), [ACCOUNTS.key], row_id="record_no")
        )

    cleaned = TRANSACTIONS.clean(raw_df, as_of)
    return append_flow(target, "landing", cleaned, enrich, TRANSACTIONS.rules)


def stream_bronze(warehouse: Warehouse, landing: LandingZone) -> None:
    """Ingest new CSV files from the four landing folders into bronze, then stop."""
    create_ingest_flow = partial(landing_flow, warehouse, landing)
    layers.for_each_entity(
        warehouse.spark, lambda entity: create_ingest_flow(entity).run()
    )


def stream_to_silver(
    warehouse: Warehouse,
    create_ingest_flow: Callable[[Entity], Flow],
    as_of: date,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Run each entity's bronze flow and then its silver flow, processing entities concurrently.

    No tables are created for an entity that has never received a file.
    """

    def process_entity(entity: Entity) -> None:
        create_ingest_flow(entity).run(create_empty=False)
        if warehouse.table(BRONZE, entity.name).exists():
            silver_flow(warehouse, entity, as_of, batch_bytes).run()
            for layer in (BRONZE, SILVER):
                warehouse.publish(layer, entity.name)

    warehouse.create_schemas()
    layers.for_each_entity(warehouse.spark, process_entity)


def _deduplicate_silver(
    warehouse: Warehouse, as_of: date, folder: str, entity: Entity
) -> DataFrame:
    """Return the latest record per key, materialized so all gold tables share one deduplication."""
    silver = warehouse.table(SILVER, entity.name)
    if not silver.exists():
        return entity.clean(
            create_report_df(warehouse.spark, [], DATASET_SCHEMAS[entity.dataset]),
            as_of,
        )
    metadata_cols = (*ARRIVAL_COLUMNS, EXPORT_FILE, PROCESSED_AT)
    if entity is TRANSACTIONS:
        # Transactions are high-volume and rarely corrected, so avoid a full copy. The other
        # entities are fully materialized to give joins size statistics.
        return get_latest_stored_records(silver.read(), folder).drop(*metadata_cols)
    latest_records = pin(
        get_latest_records(silver.read()).drop(*metadata_cols),
        folder,
        **COMPACT_PARQUET,
    )
    # Stored age columns reflect the ingestion date, so recompute them for `as_of`.
    return entity.derive(latest_records, as_of) if entity.ages else latest_records


def _refresh_gold(
    warehouse: Warehouse, as_of: date, properties: Mapping[str, object]
) -> None:
    spark = warehouse.spark
    secure_name = layers.SECURE_CUSTOMERS
    with temporary_folder(spark) as folder:
        latest_by_entity = layers.for_each_entity(
            spark, partial(_deduplicate_silver, warehouse, as_of, folder)
        )
        bank = BankData(lambda entity: latest_by_entity[entity.name])
        masked_customers = bank.customers.selectExpr(*prepare_gold(warehouse))
        steps = {
            secure_name: partial(
                refresh_gold, warehouse, secure_name, masked_customers, properties
            ),
            "star": partial(refresh_star, warehouse, bank, as_of, properties),
        }
        run_isolated(spark, steps)


def run_stream_job(
    warehouse: Warehouse, landing: LandingZone, as_of: date
) -> list[tuple[str, str]]:
    """Process the files that have arrived since the last run, refresh gold, and stop.

    The gold refresh is skipped if the silver versions and as-of date are unchanged, which keeps
    polling for new files cheap. Each run also completes any work left by an interrupted run.
    Returns the layer and name of every object written.
    """
    tables = {
        table_id: warehouse.table(*table_id) for table_id in layers.WAREHOUSE_OBJECTS
    }
    initial_versions = {table_id: table.current() for table_id, table in tables.items()}
    create_ingest_flow = partial(landing_flow, warehouse, landing)
    stream_to_silver(warehouse, create_ingest_flow, as_of, landing.batch_bytes)

    silver_versions = [tables[SILVER, entity.name].current() for entity in ENTITIES]
    lineage = {
        "silver_versions": [version and version.number for version in silver_versions],
        "as_of": str(as_of),
    }
    gold_tables = [tables[GOLD, name] for name in layers.GOLD_OBJECTS]
    if any(silver_versions) and any(
        table.property(_BUILT_FROM_PROPERTY) != lineage for table in gold_tables
    ):
        _refresh_gold(warehouse, as_of, {_BUILT_FROM_PROPERTY: lineage})
    else:
        publish_all(warehouse)
    return [
        table_id
        for table_id, table in tables.items()
        if table.current() != initial_versions[table_id]
    ]


def _get_batch_and_stream_records(
    entity: Entity, raw_df: DataFrame, *value_cols: str
) -> DataFrame:
    """Return the record each job retains per key, as `batch` and `stream` structs of `value_cols`."""
    arrival_order = F.struct(*ARRIVAL_COLUMNS)
    record = F.struct(*value_cols)
    return (
        raw_df.filter(F.isnotnull(entity.key))
        .groupBy(entity.key)
        .agg(
            F.max_by(record, arrival_order).alias("batch"),
            F.max_by(
                record, F.when(passes_drop_rules(entity.rules), arrival_order)
            ).alias("stream"),
        )
    )


def reconcile_with_batch(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the transactions whose fact rows differ between the batch and streaming jobs.

    The streaming job drops corrections with a null foreign key, so it retains an earlier version.
    """
    account_records = _get_batch_and_stream_records(
        ACCOUNTS, accounts, "account_id", "customer_id"
    ).toDF("account_id", "batch_account", "stream_account")
    # If the batch record has an account ID, the stream retains the same row, so one join is enough.
    txn_records = _get_batch_and_stream_records(
        TRANSACTIONS, transactions, "account_id", "amount"
    )
    with_join_key = txn_records.select("*", "stream.account_id")
    joined = lookup(
        with_join_key, account_records, ["account_id"], row_id="transaction_id"
    ).withColumn(
        "batch_account", F.when(F.isnotnull("batch.account_id"), F.col("batch_account"))
    )
    field_suffixes = {
        "account_id": "_account.account_id",
        "customer_id": "_account.customer_id",
    }
    comparison_cols = {
        f"{job}_{name}": F.col(job + suffix)
        for name, suffix in {**field_suffixes, "amount": ".amount"}.items()
        for job in ("batch", "stream")
    }
    is_missing = F.isnull("stream")
    values_match = F.expr(
        "batch_account <=> stream_account AND batch.amount <=> stream.amount"
    )
    return joined.filter(is_missing | ~values_match).select(
        "transaction_id",
        F.when(is_missing, "MISSING_IN_STREAM")
        .otherwise("VALUES_DIFFER")
        .alias("difference"),
        *[col.alias(name) for name, col in comparison_cols.items()],
    )
