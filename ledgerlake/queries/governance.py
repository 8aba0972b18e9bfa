"""Access control queries: column masks, row filters and their audits."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.masking import register_masks
from ledgerlake.operators.access import (
    MASK_RULE,
    AccessPolicy,
    acting_as,
    caller_grants_sql,
)
from ledgerlake.operators.joins import lookup, union_labelled
from ledgerlake.plans.bank import diagnostics, reports
from ledgerlake.plans.bank.entities import ACCOUNTS, CUSTOMERS
from ledgerlake.plans.bank.gold import publish_secure_customers
from ledgerlake.plans.bank.silver import upsert_silver
from ledgerlake.queries import REPORTING_DATE
from ledgerlake.queries.inputs import load_cleaned_bank, create_warehouse_with_entity
from ledgerlake.sources.datasets import read_latest_records, read_dataset
from ledgerlake.steps import run_isolated
from ledgerlake.storage import scratch_path
from ledgerlake.tables.warehouse import SILVER, Warehouse

# Default principals for access reviews, one per access level.
AUDITED_PRINCIPALS = (
    "auditor@bank.example",
    "helpdesk@bank.example",
    "analyst@bank.example",
    "visitor@bank.example",
)

GRANTS = "access_grants"
ROW_FILTER = AccessPolicy(f"{SILVER}.{GRANTS}", state_column="state")
COLUMN_MASKS = AccessPolicy(
    f"{SILVER}.{GRANTS}", masks={"ssn": "ssn", "phone": "phone"}
)

# A typical analyst query over customers and accounts, with no access policy logic of its own.
_HOLDINGS_BY_STATE_SQL = """
    SELECT state, count(*) AS customer_count, coalesce(sum(accounts), 0) AS account_count,
        sum(cents) / 100 AS total_balance, count(DISTINCT ssn) AS distinct_ssn,
        min(phone) AS least_phone
    FROM {silver}.customers LEFT JOIN (
        SELECT customer_id, count(*) AS accounts, sum(rint(balance * 100)) AS cents
        FROM {silver}.accounts GROUP BY customer_id
    ) USING (customer_id)
    GROUP BY state
"""


def _create_protected_warehouse(
    spark: SparkSession, data_dir: str, policy: AccessPolicy
) -> Warehouse:
    warehouse = create_warehouse_with_entity(spark, data_dir, CUSTOMERS, REPORTING_DATE)
    warehouse.table(SILVER, GRANTS).replace(
        read_dataset(spark, data_dir, "access_grants")
    )
    warehouse.protect(SILVER, CUSTOMERS.name, policy)
    return warehouse


def _run_as_each_principal(
    warehouse: Warehouse, principals: Sequence[str], statement: str
) -> DataFrame:
    """Run `statement` as each principal in a separate session and union the results."""
    spark, statement = warehouse.spark, statement.format(
        silver=warehouse.schema(SILVER)
    )

    def run_as_principal(principal: str) -> DataFrame:
        session = spark.newSession()
        output_path = scratch_path(spark, "answer")
        with acting_as(session, principal):
            result_df = session.sql(statement)
            result_df.write.parquet(output_path)
        return spark.read.schema(result_df.schema).parquet(output_path)

    results = run_isolated(
        spark, {name: partial(run_as_principal, name) for name in principals}
    )
    return union_labelled("principal", results)


def mask_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with customer PII, masked by the five registered SQL functions."""
    register_masks(spark)
    accounts = read_latest_records(spark, data_dir, ACCOUNTS.dataset)
    customers = read_latest_records(spark, data_dir, CUSTOMERS.dataset)
    return lookup(accounts, customers, [CUSTOMERS.key], row_id=ACCOUNTS.key).selectExpr(
        "account_id",
        "mask_account(account_number) AS masked_account",
        *[
            f"mask_{pii_type}({pii_type}) AS masked_{pii_type}"
            for pii_type in ("ssn", "phone", "email", "address")
        ],
    )


def row_filtered_customers(
    spark: SparkSession, data_dir: str, principals: Sequence[str] = AUDITED_PRINCIPALS
) -> DataFrame:
    """Return the customers visible to each principal under the row filter."""
    statement = "SELECT customer_id, state, signup_date FROM {silver}.customers"
    return _run_as_each_principal(
        _create_protected_warehouse(spark, data_dir, ROW_FILTER), principals, statement
    )


def column_masks_by_role(
    spark: SparkSession, data_dir: str, principals: Sequence[str] = AUDITED_PRINCIPALS
) -> DataFrame:
    """Return every customer's SSN and phone per principal: unmasked, partial, hashed or null."""
    rule_sql = caller_grants_sql(MASK_RULE, f"{{silver}}.{GRANTS}")
    statement = f"SELECT customer_id, {rule_sql} AS mask_rule, ssn, phone FROM {{silver}}.customers"
    return _run_as_each_principal(
        _create_protected_warehouse(spark, data_dir, COLUMN_MASKS),
        principals,
        statement,
    )


def protected_table_sql(
    spark: SparkSession,
    data_dir: str,
    principals: Sequence[str] = AUDITED_PRINCIPALS,
    revoked_role: str = "compliance",
) -> DataFrame:
    """Query the protected customers table as each principal, before and after revoking a role."""
    warehouse = _create_protected_warehouse(
        spark, data_dir, replace(ROW_FILTER, masks=COLUMN_MASKS.masks)
    )
    accounts = read_latest_records(spark, data_dir, ACCOUNTS.dataset)
    upsert_silver(warehouse, ACCOUNTS, accounts, REPORTING_DATE)
    warehouse.publish(SILVER, ACCOUNTS.name)
    before_df = _run_as_each_principal(warehouse, principals, _HOLDINGS_BY_STATE_SQL)
    grants = warehouse.table(SILVER, GRANTS)
    grants.replace(grants.read().filter(F.col("role_name") != revoked_role))
    warehouse.publish(SILVER, GRANTS)
    after_df = _run_as_each_principal(warehouse, principals, _HOLDINGS_BY_STATE_SQL)
    return union_labelled("round_no", {1: before_df, 2: after_df})


def row_filtered_fact_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the transaction fact rows visible to each principal under the row filter."""
    grants = read_dataset(spark, data_dir, "access_grants")
    return reports.summarize_access_by_principal(
        load_cleaned_bank(spark, data_dir), grants
    )


def pii_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmasked PII values in silver and in the gold view; fail if gold has any."""
    warehouse = create_warehouse_with_entity(spark, data_dir, CUSTOMERS, REPORTING_DATE)
    publish_secure_customers(warehouse)
    return diagnostics.check_pii_leakage(warehouse)
