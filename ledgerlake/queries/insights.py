"""Reports and models for marketing, outreach and dashboards."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans.bank import marts, reports
from ledgerlake.plans.bank.dormancy_risk import score_dormancy_risk
from ledgerlake.plans.bank.entities import CUSTOMERS
from ledgerlake.plans.bank.identity import find_duplicate_groups
from ledgerlake.plans.bank.segments import segment_customers_by_value
from ledgerlake.queries import REPORTING_DATE, gold
from ledgerlake.queries.inputs import load_cleaned_bank
from ledgerlake.sources.datasets import read_latest_records


def top_customers_by_inflow(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top `count` customers by total inflow."""
    bank = load_cleaned_bank(spark, data_dir)
    lifetime_value = marts.customer_lifetime_value(
        bank, marts.aggregate_account_activity(bank.transactions)
    )
    return reports.get_top_customers(lifetime_value, count)


def customer_rank_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by inflow, overall and within their state."""
    return reports.rank_customers(gold.customer_lifetime_value(spark, data_dir))


def outreach_list(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """List inactive and never-used accounts by outreach priority."""
    return reports.build_outreach_list(
        gold.dormant_account_alerts(spark, data_dir, as_of)
    )


def activity_breakdown(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Count accounts by activity flag."""
    bank = load_cleaned_bank(spark, data_dir, as_of)
    activity = marts.aggregate_account_activity(bank.transactions)
    return reports.activity_breakdown(
        marts.flag_account_dormancy(bank.accounts, activity, as_of)
    )


def region_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by transaction count, highest first."""
    bank = load_cleaned_bank(spark, data_dir)
    activity = marts.aggregate_account_activity(bank.transactions)
    summary = marts.txn_summary_by_region(marts.account_dimension(bank), activity)
    return reports.region_volume(summary)


def monthly_region_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by transaction count within each month."""
    return reports.rank_regions_by_monthly_volume(load_cleaned_bank(spark, data_dir))


def region_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transactions by region, with approximate distinct account and customer counts."""
    bank = load_cleaned_bank(spark, data_dir)
    activity = marts.aggregate_account_activity(bank.transactions)
    enriched_activity = activity.join(marts.account_dimension(bank), "account_id")
    return reports.estimate_region_summary(enriched_activity, weight="transactions")


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate customer records linked directly or transitively by SSN or email."""
    return find_duplicate_groups(
        read_latest_records(spark, data_dir, CUSTOMERS.dataset)
    )


def customer_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to five segments by transaction count, inflow and outflow."""
    return segment_customers_by_value(gold.customer_lifetime_value(spark, data_dir))


def dormancy_risk_model(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Backtest each account's dormancy risk, scored 90 days before `as_of`, against its outcome."""
    bank = load_cleaned_bank(spark, data_dir, as_of)
    scoring_date = as_of - timedelta(days=marts.AT_RISK_AFTER_DAYS)
    return score_dormancy_risk(bank.accounts, bank.transactions, scoring_date)
