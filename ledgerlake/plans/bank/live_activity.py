"""Incrementally maintain account totals from a transaction stream that includes corrections.

A companion ledger table holds the latest version of every transaction. After each micro-batch, the
ledger's removed and added folders identify exactly which rows were retracted and inserted, and only
that delta is applied to the totals.
"""

from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import from_cents, to_cents
from ledgerlake.functions.text import null_as_false
from ledgerlake.functions.times import days_until, parse_timestamp, utc_date
from ledgerlake.operators.joins import lookup, union_labelled
from ledgerlake.plans.bank.marts import activity_flag
from ledgerlake.sources.datasets import ARRIVAL_COLUMNS
from ledgerlake.storage import pin, temporary_folder
from ledgerlake.streaming.flows import Flow
from ledgerlake.tables.history import read_unshared_rows, read_upserts_between
from ledgerlake.tables.merge import MergeSpec, upsert
from ledgerlake.tables.table import Table

_LEDGER_VERSION_PROPERTY = "activity.ledger_version"

_LOOKBACK_SECONDS = 90 * 86_400

_SUM_COLUMNS = ("txn_count", "amounts", "cents")
_MERGE_BY_ACCOUNT = MergeSpec(["account_id"], delete_when="txn_count = 0", unique=True)


def _read_signed_changes(ledger: Table, applied_version: int | None) -> DataFrame:
    """Read the ledger rows added (`sign` 1) and removed (`sign` -1) since `applied_version`."""
    current_version = ledger.version().number
    if applied_version is None:
        return union_labelled("sign", {1: ledger.read(current_version)})
    removed_df, added_df = read_unshared_rows(ledger, applied_version, current_version)
    changes = union_labelled("sign", {1: added_df, -1: removed_df})
    # Skip rows that were only copied into a rewritten folder, since they would cancel out.
    upserts = read_upserts_between(ledger, applied_version, current_version)
    return (
        changes
        if upserts is None
        else changes.join(upserts, "transaction_id", "left_semi")
    )


def _compute_account_deltas(ledger: Table, applied_version: int | None) -> DataFrame:
    """Compute each account's sum deltas and its latest added and retracted transaction dates."""
    changes = _read_signed_changes(ledger, applied_version).filter(
        F.isnotnull("account_id")
    )
    return changes.groupBy("account_id").agg(
        F.sum("sign").alias("txn_count"),
        F.expr("sum(if(cents IS NULL, 0, sign)) AS amounts"),
        F.expr("sum(coalesce(cents, 0) * sign) AS cents"),
        F.expr("max(booked_at) FILTER (WHERE sign > 0) AS last_txn_date"),
        F.expr("max(booked_at) FILTER (WHERE sign < 0) AS withdrawn"),
    )


def _recompute_latest_dates(
    ledger: Table, stale_df: DataFrame, folder: str
) -> DataFrame:
    """Recompute the latest date, as `found`, for accounts whose latest transaction was retracted.

    Most accounts have another transaction shortly before the retracted one. Ids increase over time,
    so searching a lookback window first skips older files. The rest of the ledger is scanned only
    if an account has no transaction in that window.
    """

    def find_latest(accounts: DataFrame, date_filter: Column) -> DataFrame:
        ledger_df = ledger.read().filter(date_filter)
        matched = lookup(
            ledger_df, accounts, ["account_id"], "left_semi", row_id="transaction_id"
        )
        return matched.groupBy("account_id").agg(F.max("booked_at").alias("found"))

    earliest, count = stale_df.agg(
        F.unix_seconds(F.min("withdrawn")), F.count(F.lit(1))
    ).first()
    if not count:
        return find_latest(stale_df, F.lit(False))
    is_recent = F.col("booked_at") >= F.timestamp_seconds(
        F.lit(earliest - _LOOKBACK_SECONDS)
    )
    recent = pin(find_latest(stale_df, is_recent), folder)
    if recent.count() == count:
        return recent
    return recent.unionByName(
        find_latest(stale_df.join(recent, "account_id", "left_anti"), ~is_recent)
    )


def _compute_updated_totals(totals: Table, ledger: Table, folder: str) -> DataFrame:
    """Compute new totals for accounts with ledger changes.

    A maximum cannot be updated by subtraction, so a retracted latest date is recomputed from the
    ledger.
    """
    deltas_df = _compute_account_deltas(
        ledger, totals.property(_LEDGER_VERSION_PROPERTY)
    )
    if not totals.exists():
        return deltas_df.drop("withdrawn")
    joined_df = deltas_df.alias("moved").join(
        totals.read().alias("stored"), "account_id", "left"
    )
    is_retracted = null_as_false(F.col("withdrawn") >= F.col("stored.last_txn_date"))
    is_replaced = null_as_false(F.col("moved.last_txn_date") >= F.col("withdrawn"))
    updated_df = joined_df.select(
        "account_id",
        *[
            F.expr(f"moved.{name} + coalesce(stored.{name}, 0) AS {name}")
            for name in _SUM_COLUMNS
        ],
        F.greatest("moved.last_txn_date", "stored.last_txn_date").alias(
            "last_txn_date"
        ),
        (is_retracted & ~is_replaced).alias("lost_latest"),
        "withdrawn",
    )
    updated_df = pin(updated_df, folder)
    stale_df = updated_df.filter("lost_latest").select("account_id", "withdrawn")
    latest_dates_df = _recompute_latest_dates(ledger, stale_df, folder)
    return updated_df.join(latest_dates_df, "account_id", "left").select(
        "account_id",
        *_SUM_COLUMNS,
        F.expr("if(lost_latest, found, last_txn_date) AS last_txn_date"),
    )


def account_totals_flow(totals: Table, transactions: DataFrame) -> Flow:
    """Build a flow that maintains `totals` from raw transactions.

    Late-arriving rows are never dropped. Read the result with `read_account_totals`.
    """
    ledger = totals.companion("ledger")
    entries_df = transactions.select(
        "transaction_id",
        "account_id",
        parse_timestamp("transaction_date").alias("booked_at"),
        to_cents("amount").alias("cents"),
        *ARRIVAL_COLUMNS,
    )

    def write_batch(batch_df: DataFrame, progress: Mapping[str, Any]) -> None:
        upsert(ledger, batch_df, MergeSpec(["transaction_id"], ARRIVAL_COLUMNS))
        properties = {**progress, _LEDGER_VERSION_PROPERTY: ledger.version().number}
        with temporary_folder(totals.spark) as folder:
            upsert(
                totals,
                _compute_updated_totals(totals, ledger, folder),
                _MERGE_BY_ACCOUNT,
                properties,
            )

    return Flow(totals, "transactions", entries_df, write_batch)


def read_account_totals(totals: Table, as_of: date) -> DataFrame:
    """Read the account totals. The activity flag depends on `as_of`, so it is derived on read."""
    return totals.read().select(
        "account_id",
        "txn_count",
        F.when(F.col("amounts") > 0, from_cents("cents")).alias("net_amount"),
        "last_txn_date",
        activity_flag(days_until(as_of, utc_date("last_txn_date"))).alias(
            "activity_flag"
        ),
    )
