"""Test the message bus and JDBC sources. All payloads, including malformed ones, are synthetic."""

import uuid
from datetime import date

import pytest

from ledgerlake.plans.shop import sales
from ledgerlake.sources.bus import from_kafka_records, parse_bookings
from ledgerlake.sources.datasets import read_latest_records, read_dataset
from ledgerlake.sources.federation import RemoteDatabase
from tests.helpers import assert_rows, at, get_final_plan, collect_rows


def test_payload_must_be_single_complete_json_object(frame):
    malformed = [
        None,
        "",
        "[]",
        "7",
        '{"amount":1',
        "{} {}",
        "{},{}",
        "{}]",
        "{},0]",
        "{'amount':1}",
    ]
    messages_df = frame(
        "payload string", *[(payload,) for payload in [*malformed, " {}\n"]]
    )
    parsed_df = parse_bookings(messages_df).select("payload", "is_malformed", "amount")
    assert_rows(
        parsed_df,
        *[(payload, True, None) for payload in malformed],
        (" {}\n", False, None),
    )


def test_type_mismatch_does_not_affect_other_fields(frame):
    messages_df = frame(
        "payload string",
        (
            '{"transaction_id":1.0,"account_id":2,"amount":"3","merchant":4,"device":{"kind":"tv"}}',
        ),
        (
            '{"transaction_id":-1,"Account_id":2,"amount":3,"merchant":" a ","device":"tv"}',
        ),
        (
            '{"transaction_id":9223372036854775808,"amount":1e2,"memo":{"account_id":5}}',
        ),
    )
    fields = ("transaction_id", "account_id", "amount", "merchant", "device_kind")
    assert_rows(
        parse_bookings(messages_df).select(*fields),
        (None, 2, None, None, "tv"),
        (-1, None, 3.0, " a ", None),
        (None, None, 100.0, None, None),
    )


def test_kafka_records_convert_to_messages_with_unique_ids(frame):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    sent_at = at("2026-04-01")
    kafka_df = frame(
        schema, (b"7", "é".encode(), 0, 5, sent_at), (None, None, 1, 5, sent_at)
    )
    assert_rows(
        from_kafka_records(kafka_df),
        (5, "7", "é", sent_at),
        (2**48 + 5, None, None, sent_at),
    )


@pytest.fixture(scope="module")
def remote(spark, small_data) -> RemoteDatabase:
    """Load orders and inventory into Spark's bundled Derby database, in memory in this JVM."""
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    for name in ("shop_orders", "inventory"):
        df = read_dataset(spark, small_data, name)
        df.write.jdbc(f"{url};create=true", name.upper())
    return RemoteDatabase("shop", url)


def test_filters_and_aggregates_are_pushed_down_to_jdbc(spark, small_data, remote):
    start_date = date(2026, 1, 1)
    spend_df = sales.aggregate_spend_by_customer(
        remote.read(spark, "APP.SHOP_ORDERS"), start_date
    )
    expected_df = sales.aggregate_spend_by_customer(
        read_dataset(spark, small_data, "shop_orders"), start_date
    )
    assert_rows(spend_df, *collect_rows(expected_df))
    assert "PushedAggregates: [SUM(total_amount)]" in get_final_plan(spend_df)
    assert "order_date >= " in get_final_plan(spend_df).split("PushedFilters")[1]


def test_jdbc_tables_support_partitioned_reads_and_federated_joins(
    spark, small_data, remote
):
    orders_df = remote.read(
        spark, "APP.SHOP_ORDERS", split_by="customer_id", connections=3
    )
    inventory_df = remote.read(spark, "APP.INVENTORY")
    assert orders_df.rdd.getNumPartitions() == 3
    assert_rows(
        orders_df, *collect_rows(spark.sql("SELECT * FROM shop.APP.SHOP_ORDERS"))
    )

    products_df = read_latest_records(spark, small_data, "products")
    as_of_date = date(2026, 5, 1)
    local_dfs = [
        read_dataset(spark, small_data, name) for name in ("inventory", "shop_orders")
    ]
    expected = collect_rows(
        sales.summarize_restocking_needs(products_df, *local_dfs, as_of_date)
    )
    assert_rows(
        sales.summarize_restocking_needs(
            products_df, inventory_df, orders_df, as_of_date
        ),
        *expected,
    )


def test_duplicate_keys_and_very_long_strings_are_valid_json(spark):
    # These payloads are synthetic test data.
    payloads_df = spark.sql("""
        SELECT explode(array(
            '{"transaction_id":1,"memo":"a","memo":"b","transaction_id":2}',
            '{"transaction_id":3,"memo":"' || repeat('x', id) || '"}',
            '{"transaction_id":4,"memo":"' || repeat('xx', id)
        )) AS payload FROM range(21000000, 21000001)
    """)
    parsed_df = parse_bookings(payloads_df).select(
        "transaction_id", "is_malformed", "is_oversized"
    )
    assert_rows(parsed_df, (2, False, False), (3, False, False), (None, True, True))
