"""Schemas and Parquet readers for the raw bank and shop datasets."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.latest import latest_per_key
from ledgerlake.operators.sieve import split_by_bloom_filter
from ledgerlake.sources.files import BATCH_BYTES, read_files, stream_files
from ledgerlake.storage import pin

# Metadata columns added to export rows at ingestion. Together they order the versions of a record.
ARRIVAL_COLUMNS = ("landed_at", "record_no")
_ARRIVAL_SCHEMA = "landed_at timestamp, record_no bigint"

# Exports delivered without the arrival columns also get this column, which orders their files.
EXPORT_FILE = "export_file"

# Account numbers and zip codes are strings to preserve leading zeros.
EXPORT_SCHEMAS = {
    "bank_customers": """
        customer_id bigint, first_name string, last_name string, email string, phone string,
        ssn string, date_of_birth date, address string, city string, state string,
        zip_code string, signup_date date
    """,
    "bank_accounts": """
        account_id bigint, customer_id bigint, branch_id bigint, account_number string,
        account_type string, balance double, status string, open_date date
    """,
    "bank_branches": """
        branch_id bigint, branch_name string, city string, state string, region string,
        open_date date
    """,
    "bank_transactions": """
        transaction_id bigint, account_id bigint, transaction_date string,
        transaction_type string, amount double, merchant string, channel string,
        description string
    """,
    "products": "product_id bigint, product_name string, category string, price double",
}

DATASET_SCHEMAS = {
    **{name: f"{schema}, {_ARRIVAL_SCHEMA}" for name, schema in EXPORT_SCHEMAS.items()},
    "access_grants": "principal string, role_name string, state string",
    "bus_messages": "message_id bigint, message_key string, payload string, received_at timestamp",
    "inventory": "product_id bigint, warehouse_location string, stock_count int",
    "landing_files": "file_id bigint, file_name string, landed_at timestamp, content string",
    "product_changes": """
        change_id bigint, product_id bigint, operation string, product_name string,
        category string, price double, process_date timestamp, commit_id bigint,
        received_at timestamp
    """,
    "query_history": """
        statement_id bigint, statement_text string, executed_by string, status string,
        error_message string, start_time timestamp, total_duration_ms bigint
    """,
    "shop_orders": """
        order_id bigint, customer_id bigint, product_id bigint, quantity int,
        total_amount double, discount double, order_date date
    """,
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the dataset at `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return read_files(
        spark, f"{data_dir}/{name}.parquet", "parquet", DATASET_SCHEMAS[name]
    )


def stream_dataset(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Like `read_dataset`, but stream each file once, in micro-batches limited by `batch_bytes`."""
    options = {} if batch_bytes is None else {"maxBytesPerTrigger": batch_bytes}
    return stream_files(
        spark, f"{data_dir}/{name}.parquet", "parquet", DATASET_SCHEMAS[name], **options
    )


def get_arrival_order_columns(raw_df: DataFrame) -> tuple[str, str]:
    """Return the columns that order rows by delivery, then by position within the delivery."""
    return (
        (EXPORT_FILE, ARRIVAL_COLUMNS[1])
        if EXPORT_FILE in raw_df.columns
        else ARRIVAL_COLUMNS
    )


def get_latest_records(raw_df: DataFrame) -> DataFrame:
    """Return the latest record per key (the first column) by arrival order, dropping null keys."""
    key = raw_df.columns[0]
    return latest_per_key(
        raw_df.filter(raw_df[key].isNotNull()), [key], get_arrival_order_columns(raw_df)
    )


def get_latest_stored_records(
    raw_df: DataFrame, folder: str | None = None
) -> DataFrame:
    """Like `get_latest_records`, but optimized for stored data with few duplicate keys.

    Only potential duplicates are shuffled, once, and their latest records are materialized under
    `folder`. All other rows are read directly from the source.
    """
    key = raw_df.columns[0]
    keyed_df = raw_df.filter(raw_df[key].isNotNull())
    key_counts_df = keyed_df.select(keyed_df[key].alias("id")).groupBy("id").count()
    duplicate_keys_df = pin(
        key_counts_df.filter("count > 1").select("id").toDF(key), folder
    )
    candidates_df, unique_df = split_by_bloom_filter(
        keyed_df, duplicate_keys_df, [key], duplicate_keys_df.count()
    )
    return unique_df.unionByName(pin(get_latest_records(candidates_df), folder))


def read_latest_records(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw export dataset and deduplicate it with `get_latest_records`."""
    return get_latest_records(read_dataset(spark, data_dir, name))
