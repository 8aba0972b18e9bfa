"""Reports, rankings and dashboard metrics built on the gold layer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import from_cents
from ledgerlake.operators.access import visible_totals
from ledgerlake.operators.joins import join_dimension
from ledgerlake.operators.latest import top_rows
from ledgerlake.operators.profile import approx_distinct_count
from ledgerlake.operators.ranking import with_rank
from ledgerlake.operators.slices import SortKey
from ledgerlake.plans.bank import marts
from ledgerlake.plans.bank.entities import BankData


def get_top_customers(lifetime_value: DataFrame, limit: int = 10) -> DataFrame:
    """Return the customers with the highest inflow, breaking ties by ascending customer ID."""
    order_by = [F.desc("total_inflow"), F.asc("customer_id")]
    return top_rows(lifetime_value, order_by, limit, "list_position").select(
        "list_position",
        "customer_id",
        "customer_name",
        "total_inflow",
        "total_transactions",
    )


def rank_customers(lifetime_value: DataFrame) -> DataFrame:
    """Rank customers by inflow, both within their state and overall."""
    order_by = [SortKey("total_inflow", descending=True)]
    customers = lifetime_value.select("customer_id", "customer_state", "total_inflow")
    ranked_by_state = with_rank(customers, "state_rank", order_by, ["customer_state"])
    return with_rank(ranked_by_state, "overall_rank", order_by, outline=customers)


def build_outreach_list(alerts: DataFrame) -> DataFrame:
    """Rank inactive accounts by descending idle time, with never-used accounts first."""
    inactive = alerts.filter(F.col("activity_flag") != marts.ACTIVE)
    detail_cols = [
        "customer_name",
        "account_type",
        "balance",
        "days_since_last_txn",
        "activity_flag",
    ]
    order_by = [
        SortKey("days_since_last_txn", descending=True, nulls_first=True),
        SortKey("account_id"),
    ]
    ranked = with_rank(
        inactive.select("account_id", *detail_cols), "list_position", order_by
    )
    return ranked.select("account_id", "list_position", *detail_cols)


def activity_breakdown(alerts: DataFrame) -> DataFrame:
    """Count accounts by activity flag."""
    return alerts.groupBy("activity_flag").agg(F.count(F.lit(1)).alias("account_count"))


def region_volume(summary: DataFrame) -> DataFrame:
    """Rank regions by descending transaction count.

    The unpartitioned window runs in a single task, which is fine with one row per region.
    """
    volume_window = Window.orderBy(F.desc("total_transactions"), "branch_region")
    return summary.select(
        "branch_region",
        F.row_number().over(volume_window).alias("list_position"),
        "total_transactions",
        "net_flow",
        "unique_customers",
    )


def rank_regions_by_monthly_volume(bank: BankData) -> DataFrame:
    """Rank regions by transaction count within each month."""
    month_col = "txn_year_month"
    activity = marts.aggregate_account_activity(bank.transactions, month_col).filter(
        F.isnotnull("last_at")
    )
    volume_window = Window.partitionBy(month_col).orderBy(F.desc("total_transactions"))
    return marts.txn_summary_by_region(
        marts.account_dimension(bank), activity, month_col
    ).select(
        month_col,
        "branch_region",
        "total_transactions",
        "unique_customers",
        "net_flow",
        F.rank().over(volume_window).alias("volume_rank"),
    )


def estimate_region_summary(facts: DataFrame, weight: str | None = None) -> DataFrame:
    """Count transactions and approximate distinct accounts and customers per region.

    On the stored fact table, only fixed-size sketches are shuffled. If `facts` is pre-aggregated,
    `weight` names the column that holds each row's transaction count.
    """
    return (
        facts.filter(F.isnotnull("branch_region"))
        .groupBy("branch_region")
        .agg(
            F.sum(weight or F.lit(1)).alias("total_transactions"),
            approx_distinct_count(F.col("account_id")).alias("approx_accounts"),
            approx_distinct_count(F.col("customer_id")).alias("approx_customers"),
        )
    )


def summarize_access_by_principal(bank: BankData, grants: DataFrame) -> DataFrame:
    """Total the transactions, customers and net flow visible under each principal's row filter."""
    account_holders = bank.accounts.select("account_id", "customer_id")
    customer_totals = (
        marts.aggregate_account_activity(bank.transactions)
        .join(account_holders, "account_id", "left")
        .groupBy("customer_id")
        .agg(
            F.sum("transactions").alias("visible_transactions"),
            F.expr("sum(cents_in + cents_out) FILTER (WHERE amounts > 0) AS net_flow"),
        )
    )
    # Each customer has one state, so customer counts are additive across states like other metrics.
    state_metrics = (
        join_dimension(
            customer_totals,
            bank.customers.select("customer_id", "state"),
            "customer_id",
        )
        .withColumn("visible_customers", F.isnotnull("customer_id").cast("bigint"))
        .select("state", "visible_transactions", "visible_customers", "net_flow")
    )
    totals = visible_totals(state_metrics, grants).withColumn(
        "net_flow", from_cents("net_flow")
    )
    return totals.fillna(0, ["visible_transactions", "visible_customers"])
