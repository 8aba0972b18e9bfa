"""Test the physical plan properties that determine whether a query scales to large datasets."""

import re

import pytest

from ledgerlake.plans.bank import marts
from ledgerlake.queries import governance, insights, operations, quality, shop
from ledgerlake.queries.inputs import load_cleaned_bank
from ledgerlake.session import settings
from ledgerlake.sources.files import get_first_lines, read_lines
from ledgerlake.storage import pin
from tests.helpers import assert_rows, get_final_plan

FULL_PLAN_CONF = {"spark.sql.maxMetadataStringLength": "2000"}


@pytest.mark.parametrize(
    "query",
    [
        insights.top_customers_by_inflow,
        insights.monthly_region_volume,
        governance.mask_functions,
        governance.row_filtered_fact_totals,
        quality.referential_integrity,
        quality.batch_stream_reconciliation,
        shop.orders_at_historic_price,
        operations.failed_query_history,
    ],
)
def test_plan_avoids_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, small_data, query
):
    assert not re.search(
        "Python|Cartesian|NestedLoop", get_final_plan(query(spark, small_data))
    )


def test_header_detection_avoids_sort(spark, tmp_path):
    (tmp_path / "export.csv").write_text("\nname,age\n" + "a,1\n" * 100)
    headers_df = get_first_lines(read_lines(spark, str(tmp_path))).select("first_line")
    assert "Sort" not in get_final_plan(headers_df)
    assert_rows(headers_df, ("name,age",))


def test_marts_prune_transaction_columns_and_aggregate_before_join(spark, small_data):
    with settings(spark, FULL_PLAN_CONF):
        plan = get_final_plan(insights.region_volume(spark, small_data))
    (scan,) = [line for line in plan.splitlines() if "bank_transactions" in line]
    scanned_columns = re.findall(r"(\w+):", scan.split("ReadSchema: struct")[1])
    assert scanned_columns == [
        "transaction_id",
        "account_id",
        "amount",
        "landed_at",
        "record_no",
    ]
    assert re.search(
        r"HashAggregate\(keys=\[account_id#\w+\], functions=\[partial_", plan
    )


def test_enrichment_shuffles_stored_transactions_once(spark, small_data, table):
    bank = load_cleaned_bank(spark, small_data)
    table.append(bank.transactions)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(
            marts.transactions_enriched(table.read(), marts.account_dimension(bank))
        )
    plan_above_scan = plan.split("FileScan parquet [transaction_id")[0]
    assert plan_above_scan.count("Exchange hashpartitioning") == 1


def test_small_materialized_dimension_is_broadcast_to_avoid_shuffle(
    spark, small_data, table
):
    bank = load_cleaned_bank(spark, small_data)
    table.append(bank.transactions)
    plan = get_final_plan(
        marts.transactions_enriched(table.read(), pin(marts.account_dimension(bank)))
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_date_filters_are_pushed_down(spark, small_data):
    with settings(spark, FULL_PLAN_CONF):
        plan = get_final_plan(shop.federated_total_spend(spark, small_data))
    assert "GreaterThanOrEqual(order_date,2026-01-01)" in plan
