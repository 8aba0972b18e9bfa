"""Tests for upserts and cursor-based incremental syncs."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake import session
from ledgerlake.functions.times import stamped
from ledgerlake.tables.merge import MergeSpec, MergeResult, upsert
from ledgerlake.tables.sync import sync_append, sync_deduped
from ledgerlake.tables.versions import TableError
from ledgerlake.tables.warehouse import create_scratch_table
from tests.helpers import assert_rows, at, crashing, get_file_sizes

SCHEMA = "key int, step int, name string"
MERGE_BY_STEP = MergeSpec(["key"], ["step"])

ROW_STRATEGY = st.tuples(st.none() | st.integers(0, 5), st.integers(0, 4))


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(ROW_STRATEGY, max_size=12), min_size=2, max_size=3))
def test_upsert_keeps_highest_sequence_regardless_of_batching(spark, frame, batches):
    table = create_scratch_table(spark, "merged")
    max_step_by_key = {}
    for batch in batches:
        upsert(table, frame("key int, step int", *batch), MERGE_BY_STEP)
        for key, step in batch:
            max_step_by_key[key] = max(step, max_step_by_key.get(key, 0))
    max_step_by_key.pop(None, None)
    assert_rows(table.read(), *max_step_by_key.items())
    assert table.version().rows == len(max_step_by_key)


def test_upsert_reports_metrics_and_is_idempotent(table, frame):
    upsert(table, frame(SCHEMA, (1, 1, "a"), (2, 5, "b"), (3, 1, "c")), MERGE_BY_STEP)
    batch_df = frame(
        SCHEMA, (1, 2, None), (1, 2, None), (2, 4, "old"), (4, 1, "d"), (None, 1, "x")
    )

    assert upsert(table, batch_df, MERGE_BY_STEP) == MergeResult(
        5, 1, 3, inserted=1, updated=1, deleted=0
    )
    assert upsert(table, batch_df, MERGE_BY_STEP) == MergeResult(
        5, 1, 3, inserted=0, updated=0, deleted=0
    )
    assert_rows(table.read(), (1, 2, None), (2, 5, "b"), (3, 1, "c"), (4, 1, "d"))
    assert table.version().number == 1


def test_upsert_rewrites_only_files_with_updated_rows(table, frame):
    table.append(frame(SCHEMA, (1, 1, "a"), (9, 1, "z")).coalesce(1))
    unaffected_files = get_file_sizes(table).keys()
    table.append(frame(SCHEMA, (2, 1, "b"), (3, 1, "c")).coalesce(1))
    affected_files = get_file_sizes(table).keys() - unaffected_files
    upsert(table, frame(SCHEMA, (1, 0, "stale"), (2, 2, "B")), MERGE_BY_STEP)
    assert unaffected_files <= get_file_sizes(table).keys()
    assert not affected_files & get_file_sizes(table).keys()
    assert_rows(table.read(), (1, 1, "a"), (9, 1, "z"), (2, 2, "B"), (3, 1, "c"))


def test_upsert_of_adjacent_keys_rewrites_few_files_without_maintenance(spark, table):
    def make_batch(start: int, end: int, step: int):
        shuffled_df = spark.range(start, end).orderBy(F.hash("id"))
        return shuffled_df.selectExpr("id AS key", f"{step} AS step")

    many_files_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session.settings(spark, many_files_conf):
        upsert(table, make_batch(0, 200_000, 1), MERGE_BY_STEP)
    initial_files = get_file_sizes(table).keys()
    assert upsert(table, make_batch(99_900, 100_100, 2), MERGE_BY_STEP).updated == 200
    assert (
        len(initial_files) == 32
        and len(initial_files - get_file_sizes(table).keys()) <= 2
    )
    assert_rows(table.read().groupBy("step").count(), (1, 199_800), (2, 200))


def test_upsert_deletes_matched_rows_and_ignores_stale_deletes(table, frame):
    table.append(frame(SCHEMA, (1, 1, "a"), (2, 5, "b"), (3, 1, "c")))
    batch_df = frame(
        f"{SCHEMA}, op string", (1, 2, None, "D"), (2, 2, None, "D"), (7, 2, None, "D")
    )
    merge_spec = MergeSpec(["key"], ["step"], delete_when="op = 'D'", omit=["op"])
    result = upsert(table, batch_df, merge_spec)
    assert (result.inserted, result.updated, result.deleted) == (0, 0, 1)
    assert_rows(table.read(), (2, 5, "b"), (3, 1, "c"))


def test_upsert_is_noop_when_only_processing_time_changes(table, frame):
    for _ in range(2):
        upsert(table, stamped(frame(SCHEMA, (1, 1, None))), MergeSpec(["key"]))
    assert table.version().number == 0


def test_upsert_matches_null_keys_when_enabled(table, frame):
    merge_spec = MergeSpec(["key", "name"], null_keys=True)
    for step in (1, 2):
        upsert(table, frame(SCHEMA, (None, step, None), (1, step, None)), merge_spec)
    assert_rows(table.read(), (None, 2, None), (1, 2, None))


def test_additive_columns_accumulate_and_ignore_nulls(table, frame):
    merge_spec = MergeSpec(["key"], add=["step"])
    for rows in (
        [(1, 2, "a"), (2, None, "b"), (3, 5, "c")],
        [(1, 2, "a"), (3, None, "C")],
    ):
        upsert(table, frame(SCHEMA, *rows), merge_spec)
    assert_rows(table.read(), (1, 4, "a"), (2, None, "b"), (3, 5, "C"))


def test_upsert_rejects_duplicate_keys_without_sequence_column(table, frame):
    with pytest.raises(TableError, match="repeats keys"):
        upsert(table, frame(SCHEMA, (1, 1, "a"), (1, 2, "b")), MergeSpec(["key"]))
    assert not table.exists() and not any(table.data.files())


def test_upsert_rejects_schema_mismatch(table, frame):
    table.append(frame(SCHEMA, (1, 1, "a")))
    with pytest.raises(TableError, match="columns"):
        upsert(table, frame("key int, step int", (1, 2)), MERGE_BY_STEP)


@pytest.mark.parametrize(
    ("data_type", "first", "second"),
    [
        ("bigint", 9, 10),
        ("date", date(2026, 1, 1), date(2026, 1, 2)),
        ("timestamp", at("2026-01-01"), at("2026-01-01 00:00:00.000001")),
    ],
)
def test_sync_append_loads_rows_exactly_once_despite_crashes(
    table, frame, data_type, first, second
):
    source_df = frame(
        f"id int, cursor {data_type}", (1, first), (2, first), (3, second)
    )
    assert sync_append(table, source_df.filter("id < 3"), "cursor", 1) == 2
    for after_commit in (False, True):
        with crashing(table, after_commit):
            sync_append(table, source_df, "cursor", 2)
    assert sync_append(table, source_df, "cursor", 3) == 0
    assert_rows(table.read().drop("cursor"), (1, 1), (2, 1), (3, 2))


def test_sync_deduped_preserves_first_seen_run_per_key(table, frame):
    source_df = frame(
        SCHEMA, (1, 1, "a"), (2, 1, "b"), (None, 2, "x"), (1, 3, None), (3, 3, "c")
    )
    sync_deduped(table, source_df.filter("step < 3"), ["key"], ["step"], 1)
    assert sync_deduped(table, source_df, ["key"], ["step"], 2) == 2
    assert sync_deduped(table, source_df, ["key"], ["step"], 3) == 0
    assert_rows(table.read(), (1, 3, None, 1, 2), (2, 1, "b", 1, 1), (3, 3, "c", 2, 2))
