"""Gold layer definitions: the masked customers, the fact table and the three marts.

Transactions are by far the largest input and are skewed towards a few accounts. The fact table
therefore joins them once, to a denormalized dimension. The marts avoid joining them by starting
from `aggregate_account_activity`, which pre-aggregates within each task before the shuffle.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.masking import mask
from ledgerlake.functions.money import from_cents, to_cents
from ledgerlake.functions.times import days_until, utc_date
from ledgerlake.operators.joins import join_dimension, lookup
from ledgerlake.operators.skew import KEY_ROWS
from ledgerlake.plans.bank.entities import BankData

ACTIVE = "ACTIVE"
AT_RISK = "AT_RISK"
DORMANT = "DORMANT"
NEVER_USED = "NEVER_USED"
AT_RISK_AFTER_DAYS = 90
DORMANT_AFTER_DAYS = 180

# Customer columns exposed to analysts. Each one in `_MASKED_COLUMNS` has its own mask function.
_SECURE_COLUMNS = (
    "customer_id",
    "full_name",
    "email",
    "phone",
    "ssn",
    "year(date_of_birth) AS birth_year",
    "address",
    "city",
    "state",
    "zip_code",
    "email_domain",
    "age",
    "signup_date",
)
_MASKED_COLUMNS = ("email", "phone", "ssn", "address")

# Fact table columns taken directly from the transaction.
_FACT_COLUMNS = (
    "transaction_id",
    "transaction_date",
    "txn_year_month",
    "transaction_type",
    "amount",
    "is_credit",
    "merchant",
    "channel",
    "description",
)


def secure_customer_columns(mask_schema: str) -> list[str]:
    """Return the SQL select list for masked customers, using the functions in `mask_schema`."""
    return [
        (
            f"{mask_schema}.mask_{column}({column}) AS {column}"
            if column in _MASKED_COLUMNS
            else column
        )
        for column in _SECURE_COLUMNS
    ]


def _build_customer_dimension(customers: DataFrame) -> DataFrame:
    columns = [
        F.col(name).alias(f"customer_{name}")
        for name in ("email_domain", "age", "state")
    ]
    return customers.select(
        "customer_id", F.col("full_name").alias("customer_name"), *columns
    )


def account_dimension(bank: BankData) -> DataFrame:
    """Join each account to its customer and branch. Unmatched foreign keys become null."""
    accounts = bank.accounts.select(
        "account_id",
        mask("account", "account_number").alias("account_number_masked"),
        "account_type",
        *[F.col(name).alias(f"account_{name}") for name in ("status", "is_active")],
        "customer_id",
        "branch_id",
    )
    customers = _build_customer_dimension(bank.customers)
    location_columns = [
        F.col(name).alias(f"branch_{name}") for name in ("region", "state")
    ]
    branches = bank.branches.select("branch_id", "branch_name", *location_columns)
    with_customer = join_dimension(
        accounts, customers, "customer_id", row_id="account_id"
    )
    with_branch = join_dimension(
        with_customer, branches, "branch_id", row_id="account_id"
    )
    return with_branch.select(
        *accounts.columns[:-2], *customers.columns, *branches.columns
    )


def transactions_enriched(
    transactions: DataFrame, dimension: DataFrame, activity: DataFrame | None = None
) -> DataFrame:
    """Build the fact table with exactly one row per transaction, even if its account is unknown.

    Pass a materialized `account_dimension` so that its size determines whether a broadcast or a
    salted join is used. If given, the per-account `transactions` counts in `activity` avoid an
    extra pass to detect hot keys.
    """
    counts_df = (
        None
        if activity is None
        else activity.withColumnRenamed("transactions", KEY_ROWS)
    )
    fact_df = transactions.select(*_FACT_COLUMNS, "account_id")
    enriched_df = join_dimension(
        fact_df, dimension, "account_id", "transaction_id", counts_df
    )
    return enriched_df.select(*_FACT_COLUMNS, *dimension.columns)


def aggregate_account_activity(transactions: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate counts, cents and dates per account, in a form that can be rolled up further."""
    cents = to_cents("amount")
    return transactions.groupBy("account_id", *extra_keys).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count("amount").alias("amounts"),
        F.sum(F.greatest(cents, F.lit(0))).alias("cents_in"),
        F.sum(F.least(cents, F.lit(0))).alias("cents_out"),
        F.min("transaction_date").alias("first_at"),
        F.max("transaction_date").alias("last_at"),
    )


def _build_activity_aggregates() -> list[Column]:
    """Build expressions that roll up `aggregate_account_activity` rows.

    If every amount is null, inflow is zero while outflow and net are null.
    """
    has_amounts = F.sum("amounts") > 0
    return [
        F.count(F.lit(1)).alias("accounts"),
        F.sum("transactions").alias("total_transactions"),
        F.sum("amounts").alias("amount_count"),
        F.sum("cents_in").alias("inflow"),
        F.when(has_amounts, F.sum("cents_out")).alias("outflow"),
        F.when(has_amounts, F.sum("cents_in") + F.sum("cents_out")).alias("net"),
        F.min("first_at").alias("first_transaction_date"),
        F.max("last_at").alias("last_transaction_date"),
    ]


def txn_summary_by_region(
    dimension: DataFrame, activity: DataFrame, *extra_keys: str
) -> DataFrame:
    """Summarize customers, accounts, transactions and cash flows by branch region."""
    with_region = dimension.filter(F.isnotnull("branch_region"))
    totals_df = (
        activity.join(with_region, "account_id")
        .groupBy(*extra_keys, "branch_region")
        .agg(
            F.count_distinct("customer_id").alias("unique_customers"),
            *_build_activity_aggregates(),
        )
    )
    return totals_df.select(
        *extra_keys,
        "branch_region",
        "unique_customers",
        F.col("accounts").alias("unique_accounts"),
        "total_transactions",
        from_cents("inflow").alias("total_credits"),
        from_cents("outflow").alias("total_debits"),
        from_cents(F.try_divide("net", "amount_count")).alias("avg_txn_amount"),
        from_cents("net").alias("net_flow"),
    )


def customer_lifetime_value(bank: BankData, activity: DataFrame) -> DataFrame:
    """Summarize accounts, cash flows and the active period for each customer with a transaction."""
    with_customer = activity.join(
        bank.accounts.select("account_id", "customer_id"), "account_id"
    )
    totals_df = with_customer.groupBy("customer_id").agg(*_build_activity_aggregates())
    first_date = "first_transaction_date"
    last_date = "last_transaction_date"
    return totals_df.join(
        _build_customer_dimension(bank.customers), "customer_id"
    ).select(
        "customer_id",
        "customer_name",
        "customer_state",
        "customer_age",
        F.col("accounts").alias("account_count"),
        "total_transactions",
        from_cents("net").alias("net_balance_change"),
        from_cents("inflow").alias("total_inflow"),
        from_cents(F.abs("outflow")).alias("total_outflow"),
        first_date,
        last_date,
        F.datediff(utc_date(last_date), utc_date(first_date)).alias("days_active"),
    )


def activity_flag(
    days_idle: Column,
    at_risk_after: int = AT_RISK_AFTER_DAYS,
    dormant_after: int = DORMANT_AFTER_DAYS,
) -> Column:
    """Classify an account by its days of inactivity. A null `days_idle` means never used."""
    return (
        F.when(days_idle <= at_risk_after, ACTIVE)
        .when(days_idle <= dormant_after, AT_RISK)
        .when(days_idle.isNotNull(), DORMANT)
        .otherwise(NEVER_USED)
    )


def flag_account_dormancy(
    accounts: DataFrame, activity: DataFrame, as_of: date
) -> DataFrame:
    """Flag every account, including closed ones, by the days since its last dated transaction."""
    last_txn_df = activity.select("account_id", F.col("last_at").alias("last_txn_date"))
    days_idle = days_until(as_of, utc_date("last_txn_date"))
    return (
        accounts.select(
            "account_id", "customer_id", "account_type", "status", "balance"
        )
        .join(last_txn_df, "account_id", "left")
        .withColumn("days_since_last_txn", days_idle)
        .withColumn("activity_flag", activity_flag(F.col("days_since_last_txn")))
    )


def dormant_account_alerts(
    bank: BankData, activity: DataFrame, as_of: date
) -> DataFrame:
    """Return the `flag_account_dormancy` result with the name of the customer to contact."""
    flagged_df = flag_account_dormancy(bank.accounts, activity, as_of)
    names_df = bank.customers.select(
        "customer_id", F.col("full_name").alias("customer_name")
    )
    alerts_df = lookup(flagged_df, names_df, ["customer_id"], row_id="account_id")
    return alerts_df.select(
        *flagged_df.columns[:2], "customer_name", *flagged_df.columns[2:]
    )
