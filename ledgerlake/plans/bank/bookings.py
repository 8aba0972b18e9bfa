"""Streaming flows for booking events from the message bus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import from_cents, unrounded_cents_sum
from ledgerlake.functions.text import upper_trimmed
from ledgerlake.functions.times import parse_timestamp, stamped
from ledgerlake.sources.bus import parse_bookings
from ledgerlake.steps import run_isolated
from ledgerlake.streaming.event_time import (
    deduplicate_by_content,
    deduplicate_within_watermark,
    aggregate_by_window,
)
from ledgerlake.streaming.flows import Flow, append_flow, append_backfill, upsert_flow
from ledgerlake.tables.merge import MergeSpec
from ledgerlake.tables.table import Table

_BOOKING_COLUMNS = ("transaction_id", "account_id", "event_time", "amount")


def ingest_flow(target: Table, messages: DataFrame) -> Flow:
    """Append every message with its typed fields, keeping the raw payload for unparsed fields."""
    return append_flow(target, "bus", parse_bookings(messages), stamped)


def _parse_channel_events(messages: DataFrame) -> DataFrame:
    events = parse_bookings(messages).filter(F.isnotnull("event_time"))
    channel = upper_trimmed("channel").alias("channel")
    return events.select("payload", "event_time", "amount", channel)


def sliding_totals_flow(
    target: Table, messages: DataFrame, width: str = "24 hours", slide: str = "6 hours"
) -> Flow:
    """Maintain running totals per channel and sliding window; read them with `sliding_totals`.

    Redelivered messages are deduplicated and late data is never dropped. Each micro-batch's new
    messages are added to the stored totals, so no windows are kept in the state store.
    """

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        aggregates = [
            F.count(F.lit(1)).alias("txn_count"),
            unrounded_cents_sum("amount").alias("cents"),
        ]
        return aggregate_by_window(
            batch_df, "event_time", width, ["channel"], aggregates, slide
        )

    events = deduplicate_by_content(_parse_channel_events(messages), "payload")
    merge_keys = ["window_start", "channel"]
    merge_spec = MergeSpec(
        merge_keys, add=["txn_count", "cents"], null_keys=True, unique=True
    )
    return upsert_flow(
        target, "bus", events, merge_spec, aggregate_batch, output_mode="update"
    )


def sliding_totals(target: Table) -> DataFrame:
    """Return the count and net amount for each window and channel with at least one message."""
    net_amount = from_cents("cents").alias("net_amount")
    return target.read().select(
        "window_start", "channel", "window_end", "txn_count", net_amount
    )


def hourly_totals_flow(
    target: Table, messages: DataFrame, lateness: str = "2 hours"
) -> Flow:
    """Append final hourly totals per channel once the watermark passes the end of the window.

    `lateness` is the watermark delay.
    """
    net_amount = from_cents(unrounded_cents_sum("amount")).alias("net_amount")
    aggregates = [F.count(F.lit(1)).alias("message_count"), net_amount]
    events = _parse_channel_events(messages)
    hourly_totals = aggregate_by_window(
        events, "event_time", "1 hour", ["channel"], aggregates, lateness=lateness
    )
    return append_flow(target, "bus", hourly_totals)


def distinct_bookings_flow(
    target: Table, messages: DataFrame, lateness: str = "24 hours"
) -> Flow:
    """Append deduplicated bookings, bounding state with a watermark delay of `lateness`."""
    valid_df = parse_bookings(messages).dropna(subset=["transaction_id", "event_time"])
    bookings = valid_df.select("transaction_id", "event_time", "account_id", "amount")
    deduplicated_df = deduplicate_within_watermark(bookings, "event_time", lateness)
    return append_flow(target, "bus", deduplicated_df, output_mode="update")


def _transactions_to_bookings(transactions: DataFrame) -> DataFrame:
    events = transactions.withColumn("event_time", parse_timestamp("transaction_date"))
    return events.select(F.col("record_no").alias("source_no"), *_BOOKING_COLUMNS)


def ingest_all_bookings(
    target: Table, archive: DataFrame, exports: DataFrame, messages: DataFrame
) -> None:
    """Ingest a one-time backfill of `archive` transactions and two streams into one table.

    The `backfill`, `files` and `bus` flows run concurrently, and each tracks its own progress.
    """

    def build_flow_args(flow_name: str, df: DataFrame) -> tuple[Table, str, DataFrame]:
        return target, flow_name, df.select(F.lit(flow_name).alias("flow_name"), "*")

    valid_df = parse_bookings(messages).filter(~F.col("is_malformed"))
    bus_bookings = valid_df.select(
        F.col("message_id").alias("source_no"), *_BOOKING_COLUMNS
    )
    steps = {
        "backfill": lambda: append_backfill(
            *build_flow_args("backfill", _transactions_to_bookings(archive))
        ),
        "files": append_flow(
            *build_flow_args("files", _transactions_to_bookings(exports))
        ).run,
        "bus": append_flow(*build_flow_args("bus", bus_bookings)).run,
    }
    run_isolated(target.spark, steps)
