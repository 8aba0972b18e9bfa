"""Test that every query with reference SQL in `ledgerlake.queries.sql` matches that SQL's result."""

from importlib import import_module

import pytest

from ledgerlake.queries import gold, insights, quality, shop, silver, streams
from ledgerlake.queries.index import QUERIES
from ledgerlake.session import settings
from tests.helpers import assert_queries_match

MODULES = (
    "silver",
    "gold",
    "insights",
    "governance",
    "quality",
    "streams",
    "shop",
    "operations",
)


def get_expected_sql(module_name: str) -> dict:
    statements = vars(import_module(f"ledgerlake.queries.sql.{module_name}"))
    return {
        query: statements[name.upper()]
        for name, query in QUERIES.items()
        if name.upper() in statements
    }


@pytest.mark.parametrize("data", ["small_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize("module", MODULES)
def test_queries_match_reference_sql(spark, request, module, data):
    assert get_expected_sql(module)
    assert_queries_match(spark, request.getfixturevalue(data), get_expected_sql(module))


def test_results_do_not_depend_on_time_zone_ansi_mode_or_broadcasts(
    spark, awkward_data
):
    time_dependent_queries = (
        silver.silver_transactions,
        gold.customer_lifetime_value,
        insights.outreach_list,
        quality.table_freshness,
        shop.orders_at_historic_price,
        shop.federated_product_metrics,
        streams.stream_sliding_totals,
    )
    sql_by_query = {
        query: sql
        for module in MODULES
        for query, sql in get_expected_sql(module).items()
    }
    conf_overrides = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf_overrides):
        assert_queries_match(
            spark,
            awkward_data,
            {query: sql_by_query[query] for query in time_dependent_queries},
        )
