"""Tests for streaming flows: exactly-once processing regardless of where a run fails."""

import json
import os
import random
from datetime import date
from unittest import mock

import pytest

from ledgerlake.operators.changes import get_current_state
from ledgerlake.operators.rules import DROP, FAIL, Rule
from ledgerlake.plans.bank import bookings, live_activity
from ledgerlake.session import settings
from ledgerlake.storage import Folder
from ledgerlake.streaming import cdc
from ledgerlake.streaming.flows import (
    Flow,
    append_flow,
    append_backfill,
    json_fields_flow,
    start_append_flow,
    read_table_stream,
)
from ledgerlake.tables import layout
from ledgerlake.tables.evolving import read_fields
from ledgerlake.tables.guarded import RuleViolation, rule_counts
from ledgerlake.tables.history import purge
from ledgerlake.tables.merge import MergeSpec, upsert
from ledgerlake.tables.table import Table
from ledgerlake.tables.versions import TableError
from tests.change_feeds import (
    FEED,
    FEED_SCHEMA,
    generate_random_changes,
    build_expected_history,
)
from tests.helpers import (
    Inbox,
    assert_rows,
    at,
    counting_rows_read,
    crashing,
    collect_rows,
)

RULES = [
    Rule("priced", "price > 0"),
    Rule("has_id", "id IS NOT NULL", DROP),
    Rule("sane", "price IS NULL OR price < 100", FAIL),
]

parametrize_crash_points = pytest.mark.parametrize("after_commit", [False, True])


@pytest.fixture
def inbox(frame, tmp_path) -> Inbox:
    return Inbox(frame, tmp_path / "inbox", "id int, price int")


@pytest.fixture
def bus(frame, tmp_path) -> Inbox:
    return Inbox(frame, tmp_path / "bus", "payload string")


def make_transaction_message(
    transaction_id: int, time: str, amount: float = 1.0
) -> tuple[str]:
    """Build a synthetic JSON transaction message dated 2026-04-01."""
    payload = {
        "transaction_id": transaction_id,
        "event_time": f"2026-04-01T{time}:00Z",
        "amount": amount,
    }
    return (json.dumps(payload),)


@parametrize_crash_points
def test_crash_recovery_preserves_rows_and_rule_counts(table, inbox, after_commit):
    append_flow(table, "in", inbox.deliver((1, 5), (None, None)), rules=RULES).run()
    flow = append_flow(table, "in", inbox.deliver((2, 0)), rules=RULES)
    with crashing(table, after_commit):
        flow.run()
    flow.run()
    recovered_version = table.version()
    flow.run()

    assert table.version() == recovered_version
    assert_rows(table.read(), (1, 5), (2, 0))
    assert rule_counts(table) == [
        ("priced", "warn", 1, 2),
        ("has_id", "drop", 2, 1),
        ("sane", "fail", 3, 0),
    ]


def test_fail_rule_blocks_commits_until_batch_is_skipped(spark, table, inbox):
    append_flow(table, "in", inbox.deliver((1, 5)), rules=RULES).run()
    initial_version = table.version()
    stream = inbox.deliver((2, 5), (None, 500))
    for _ in range(2):
        with pytest.raises(RuleViolation, match=r"sane \(1 rows\)") as exc_info:
            append_flow(table, "in", stream, rules=RULES).run()
    assert table.version() == initial_version
    assert_rows(spark.read.parquet(exc_info.value.quarantine), (2, 5))

    append_flow(
        table, "in", inbox.deliver((3, 5)), rules=RULES, skip_refused=True
    ).run()
    assert_rows(table.read(), (1, 5), (3, 5))


def test_flow_progress_is_tracked_by_name(table, frame, inbox):
    stream = inbox.deliver((1, 5))
    for flow_name in ("first", "first", "renamed"):
        append_flow(table, flow_name, stream).run()
    backfill_df = frame("id int, price int", (0, 0))
    assert [append_backfill(table, "archive", backfill_df) for _ in range(2)] == [
        True,
        False,
    ]
    assert_rows(table.read(), (1, 5), (1, 5), (0, 0))


def test_flow_reprocesses_all_input_after_checkpoint_loss(table, inbox, tmp_path):
    append_flow(table, "in", inbox.deliver((1, 5))).run()
    empty_checkpoint = Folder(table.spark, str(tmp_path / "blank"))
    with mock.patch.object(Flow, "checkpoint", empty_checkpoint):
        append_flow(table, "in", inbox.deliver((2, 6))).run()
    assert_rows(table.read(), (1, 5), (1, 5), (2, 6))


def test_ingests_new_file_with_old_modification_time(table, inbox, tmp_path):
    flow = append_flow(table, "in", inbox.deliver((1, 5)))
    flow.run()
    processed_files = set((tmp_path / "inbox").iterdir())
    inbox.deliver((2, 6))
    for file in set((tmp_path / "inbox").iterdir()) - processed_files:
        os.utime(file, (1_000_000_000, 1_000_000_000))
    flow.run()
    assert_rows(table.read(), (1, 5), (2, 6))


def test_flow_supports_processing_time_trigger(table, inbox):
    query = append_flow(table, "in", inbox.deliver((1, 5))).start(
        processingTime="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        inbox.deliver((2, 6))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(table.read(), (1, 5), (2, 6))


@parametrize_crash_points
def test_table_stream_emits_only_appends_exactly_once(
    table, frame, inbox, after_commit
):
    downstream_table = table.companion("copy")
    start_append_flow(table, "in", inbox.deliver((1, 1), (2, 2))).run()
    flow = start_append_flow(table, "in", inbox.deliver((3, 3)))
    with crashing(table, after_commit):
        flow.run()
    append_flow(downstream_table, "feed", read_table_stream(table)).run()
    flow.run()
    layout.compact(table)
    upsert(table, frame("id int, price int", (1, 9), (4, 4)), MergeSpec(["id"]))
    start_append_flow(table, "in", inbox.deliver((5, 5))).run()
    append_flow(downstream_table, "feed", read_table_stream(table)).run()
    assert_rows(table.read(), (1, 9), (2, 2), (3, 3), (4, 4), (5, 5))
    assert_rows(downstream_table.read(), (1, 1), (2, 2), (3, 3), (5, 5))

    purge(table, at("2999-01-01"), dry_run=False)
    append_flow(table.companion("late"), "feed", read_table_stream(table)).run()
    assert_rows(table.companion("late").read(), *collect_rows(downstream_table.read()))


@parametrize_crash_points
def test_json_stream_adds_column_for_each_new_field(table, bus, after_commit):
    # All payloads, including the truncated one, are synthetic.
    json_fields_flow(
        table, "bus", bus.deliver(('{"id":1}',), ('{"lost":',)), "payload"
    ).run()
    stream = bus.deliver(('{"id":"2","ID":3,"payload":true,"a.b":{"c":[1]}}',))
    with crashing(table, after_commit):
        json_fields_flow(table, "bus", stream, "payload").run()
    json_fields_flow(table, "bus", stream, "payload").run()
    assert_rows(
        read_fields(table, [], ["id", "ID", "payload", "a.b", "lost"]),
        ("1", None, None, None, None),
        (None, None, None, None, None),
        ("2", "3", "true", '{"c":[1]}', None),
    )


@parametrize_crash_points
def test_sliding_totals_deduplicate_messages_across_restarts(table, bus, after_commit):
    first_stream = bus.deliver(
        make_transaction_message(1, "07:00", 0.1),
        make_transaction_message(1, "07:00", 0.1),
    )
    bookings.sliding_totals_flow(table, first_stream, width="12 hours").run()
    second_stream = bus.deliver(
        make_transaction_message(1, "07:00", 0.1),
        make_transaction_message(2, "05:59", 0.2),
    )
    flow = bookings.sliding_totals_flow(table, second_stream, width="12 hours")
    with crashing(table, after_commit):
        flow.run()
    flow.run()
    bus.deliver(
        make_transaction_message(2, "05:59", 0.2),
        make_transaction_message(3, "06:00", 0.4),
    )
    flow.run()
    assert_rows(
        bookings.sliding_totals(table).select(
            "window_start", "txn_count", "net_amount"
        ),
        (at("2026-03-31 18:00"), 1, 0.2),
        (at("2026-04-01 00:00"), 3, 0.7),
        (at("2026-04-01 06:00"), 2, 0.5),
    )


def test_payload_amounts_are_rounded_only_after_aggregation(table, bus):
    sub_cent_messages = [
        make_transaction_message(transaction_id, "08:00", 0.004)
        for transaction_id in range(10)
    ]
    bookings.sliding_totals_flow(
        table, bus.deliver(*sub_cent_messages), width="6 hours"
    ).run()
    assert_rows(bookings.sliding_totals(table).select("net_amount"), (0.04,))
    bookings.hourly_totals_flow(
        table.companion("hours"), bus.deliver(make_transaction_message(11, "20:00"))
    ).run()
    assert_rows(table.companion("hours").read().select("net_amount"), (0.04,))


def test_hourly_window_is_emitted_once_and_late_events_are_dropped(table, bus):
    bookings.hourly_totals_flow(
        table,
        bus.deliver(
            make_transaction_message(1, "08:10"), make_transaction_message(2, "11:00")
        ),
    ).run()
    assert_rows(
        table.read().select("window_start", "message_count"),
        (at("2026-04-01 08:00"), 1),
    )
    late_stream = bus.deliver(
        make_transaction_message(3, "08:59"),
        make_transaction_message(4, "09:00"),
        make_transaction_message(5, "12:00"),
    )
    bookings.hourly_totals_flow(table, late_stream).run()
    assert_rows(
        table.read().select("window_start", "message_count"),
        (at("2026-04-01 08:00"), 1),
        (at("2026-04-01 09:00"), 1),
    )


def test_watermark_evicts_deduplication_state(table, bus):
    first_stream = bus.deliver(
        make_transaction_message(1, "08:00"),
        make_transaction_message(2, "12:00"),
        make_transaction_message(2, "12:00"),
    )
    bookings.distinct_bookings_flow(table, first_stream, lateness="1 hour").run()
    second_stream = bus.deliver(
        make_transaction_message(2, "12:00"),
        make_transaction_message(3, "11:00"),
        make_transaction_message(4, "11:01"),
    )
    query = bookings.distinct_bookings_flow(table, second_stream, "1 hour").start(
        availableNow=True
    )
    query.awaitTermination()
    assert_rows(table.read().select("transaction_id"), (1,), (2,), (4,))
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_duplicate_messages_are_partially_aggregated_before_shuffle(table, bus, capsys):
    flow = bookings.distinct_bookings_flow(
        table, bus.deliver(*[make_transaction_message(1, "08:00")] * 1000)
    )
    query = flow.start(availableNow=True)
    query.awaitTermination()
    query.explain()
    assert (
        "partial_min" in capsys.readouterr().out.split("Exchange hashpartitioning")[1]
    )
    assert_rows(table.read().select("transaction_id"), (1,))


@parametrize_crash_points
def test_cdc_history_and_current_state_are_independent_of_arrival_order(
    spark, frame, tmp_path, after_commit
):
    changes = generate_random_changes(seed=4, count=450)
    source = Inbox(frame, tmp_path / "changes", FEED_SCHEMA)
    history_table, state_table = (
        Table(spark, str(tmp_path / name)) for name in ("versions", "state")
    )
    for batch_index, batch in enumerate(
        (changes[:300], changes[280:440], changes[440:])
    ):
        stream = source.deliver(*batch)
        for flow in (
            cdc.history_flow(history_table, "feed", stream, FEED),
            cdc.current_state_flow(state_table, "feed", stream, FEED),
        ):
            if batch_index == 1:
                with crashing(flow.target, after_commit):
                    flow.run()
            flow.run()

    assert_rows(history_table.read(), *build_expected_history(changes))
    assert history_table.version().rows == len(build_expected_history(changes))
    expected = collect_rows(get_current_state(frame(FEED_SCHEMA, *changes), FEED))
    assert_rows(
        cdc.read_active_rows(state_table).select("key", "name", "price"), *expected
    )
    with pytest.raises(TableError, match="not kept as SCD type 2"):
        cdc.history_flow(state_table, "feed", stream, FEED)


def test_single_key_change_avoids_full_scan_of_log_and_history(
    spark, table, frame, tmp_path
):
    source = Inbox(frame, tmp_path / "changes", FEED_SCHEMA)
    many_files_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, many_files_conf):
        initial_stream = source.deliver(
            *[(key, 1, key, "a", 1.0, False) for key in range(32_000)]
        )
        cdc.history_flow(table, "feed", initial_stream, FEED).run()
    update_stream = source.deliver((7_000, 2, 40_000, "a", 2.0, False))
    with counting_rows_read(spark) as rows_read:
        cdc.history_flow(table, "feed", update_stream, FEED).run()
        assert rows_read() < 0.1 * 2 * 32_000
    assert table.read().count() == 32_001


@parametrize_crash_points
def test_corrections_retract_superseded_transactions_from_totals(
    table, frame, tmp_path, after_commit
):
    schema = """
        transaction_id bigint, account_id bigint, transaction_date string, amount double,
        landed_at timestamp, record_no bigint
    """
    choice = random.Random(6).choice
    days = [None, *(f"2026-04-{day:02d}" for day in range(1, 29))]
    rows = [
        (
            *map(choice, (range(60), [None, *range(25)], days, [None, 1.0])),
            at(days[1]),
            record_no,
        )
        for record_no in random.Random(7).sample(range(150), 150)
    ]
    source = Inbox(frame, tmp_path / "transactions", schema)
    for batch_index in range(3):
        flow = live_activity.account_totals_flow(
            table, source.deliver(*rows[batch_index::3])
        )
        if batch_index == 1:
            with crashing(table, after_commit):
                flow.run()
        flow.run()

    latest_rows = {row[0]: row for row in sorted(rows, key=lambda row: row[5])}.values()
    expected = []
    for account_id in {row[1] for row in latest_rows} - {None}:
        account_rows = [row for row in latest_rows if row[1] == account_id]
        last_activity = max(
            (at(row[2]) for row in account_rows if row[2]), default=None
        )
        net_amount = sum(row[3] or 0 for row in account_rows) or None
        expected.append(
            (
                account_id,
                len(account_rows),
                net_amount,
                last_activity,
                "ACTIVE" if last_activity else "NEVER_USED",
            )
        )
    assert_rows(live_activity.read_account_totals(table, date(2026, 5, 1)), *expected)
