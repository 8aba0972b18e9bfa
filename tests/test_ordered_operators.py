"""Test ranking, as-of joins and SCD2 history against brute-force results on heavily skewed data."""

import random
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.changes import (
    ChangeFeed,
    get_current_state,
    history,
    diff_snapshots,
    valid_at,
)
from ledgerlake.operators.latest import latest_per_key
from ledgerlake.operators.point_in_time import as_of_join
from ledgerlake.operators.ranking import with_rank
from ledgerlake.operators.slices import PART, SortKey, slice_skewed_groups
from tests.change_feeds import (
    FEED,
    FEED_SCHEMA,
    KEYS,
    generate_random_changes,
    build_expected_history,
)
from tests.helpers import assert_rows, get_final_plan, collect_rows


@pytest.mark.parametrize(
    ("descending", "nulls_first"), list(product([False, True], repeat=2))
)
@pytest.mark.parametrize("group", [["key"], []])
def test_rank_matches_brute_force(frame, group, descending, nulls_first):
    choice = random.Random(3).choice
    scores = [None, float("inf"), -0.0, *[0.0] * 40, *map(float, range(-60, 60))]
    rows = [
        (row_id, choice(KEYS), choice(scores), choice([1, 2, 2, 3]))
        for row_id in range(700)
    ]

    def get_sort_key(row: tuple) -> tuple:
        score = (row[2] or 0) * (-1 if descending else 1)
        return (row[2] is None) != nulls_first, score, row[3]

    def get_expected_rank(row: tuple) -> int:
        group_rows = (other for other in rows if not group or other[1] == row[1])
        return 1 + sum(get_sort_key(other) < get_sort_key(row) for other in group_rows)

    sort_keys = [SortKey("score", descending, nulls_first), SortKey("level")]
    scores_df = frame("number int, key int, score double, level int", *rows)
    ranked_df = with_rank(scores_df, "rank", sort_keys, group)
    assert_rows(
        ranked_df.select("number", "rank"),
        *[(row[0], get_expected_rank(row)) for row in rows],
    )


def test_rank_distinguishes_bigints_beyond_double_precision(frame):
    rows = [(2**60 + i % 3, -i) for i in range(90)]
    ranked_df = with_rank(
        frame("big bigint, next int", *rows), "n", [SortKey("big"), SortKey("next")]
    )
    assert_rows(
        ranked_df, *[(*row, rank) for rank, row in enumerate(sorted(rows), start=1)]
    )


@pytest.mark.parametrize("score", ["id", "0", "if(id % 2 = 0, NULL, id)"])
def test_slicing_bounds_window_partition_size_for_hot_key(spark, score):
    df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key", f"{score} AS score"
    )
    sliced = slice_skewed_groups(df, ["key"], [SortKey("score")])
    assert sliced.rows.groupBy(PART).count().agg(F.max("count")).first()[0] < 500


def test_large_group_is_sliced_even_when_small_fraction_of_input(spark):
    df = spark.range(2_500_000).selectExpr("id", "if(id < 1000, 0, id) AS key")
    sliced_df = slice_skewed_groups(df, ["key"], [SortKey("id")]).rows.filter("key = 0")
    assert sliced_df.groupBy(PART).count().agg(F.max("count")).first()[0] < 250


def test_slicing_rejects_string_sort_key(frame):
    with pytest.raises(TypeError, match="cannot be sliced"):
        with_rank(frame("name string", ("a",)), "rank", [SortKey("name")])


@pytest.mark.parametrize("keys", [KEYS, list(range(300))])
def test_as_of_join_finds_the_latest_state(frame, keys):
    choice = random.Random(5).choice
    timestamps = [None, *range(200), *[50] * 80]
    states = {
        (choice(keys), choice(timestamps)): choice([None, *range(99)])
        for _ in range(400)
    }
    facts = [(row_id, choice(keys), choice(timestamps)) for row_id in range(600)]

    def get_state_as_of(key, event_time):
        state_times = [
            ts for state_key, ts in states if state_key == key and ts is not None
        ]
        eligible_times = [
            ts
            for ts in state_times
            if None not in (key, event_time) and ts <= event_time
        ]
        return states[key, max(eligible_times)] if eligible_times else None

    states_df = frame(
        "key int, since int, price int", *[(*k, v) for k, v in states.items()]
    )
    facts_df = frame("number int, key int, moment int", *facts)
    joined_df = as_of_join(facts_df, states_df, ["key"], "moment", ["since"])
    assert_rows(joined_df, *[(*fact, get_state_as_of(*fact[1:])) for fact in facts])


def test_as_of_join_breaks_timestamp_ties_by_sequence(frame):
    states = [(1, ts, seq, ts + seq) for ts in (10, 20) for seq in range(300)]
    states_df = frame(
        "key int, since int, number int, price int", *states, *states[::3]
    )
    facts_df = frame("key int, moment int", (1, 9), (1, 10), (1, 19), (1, 20))
    joined_df = as_of_join(facts_df, states_df, ["key"], "moment", ["since", "number"])
    assert_rows(joined_df, (1, 9, None), (1, 10, 309), (1, 19, 309), (1, 20, 319))


@pytest.mark.parametrize("count", [12, 1500])
@pytest.mark.parametrize(
    ("tracked", "compared"), [(None, slice(0, 2)), (["price"], slice(1, 2))]
)
def test_history_matches_change_feed_replay(frame, tracked, compared, count):
    changes = generate_random_changes(count, count)
    history_df = history(
        frame(FEED_SCHEMA, *changes, *changes[::7]), replace(FEED, tracked=tracked)
    )
    assert_rows(history_df, *build_expected_history(changes, compared))


def test_one_version_can_span_all_slices(frame):
    unchanged_rows = [(1, ts, ts, "a", 1.0, False) for ts in range(500)]
    assert_rows(
        history(frame(FEED_SCHEMA, *unchanged_rows), FEED), (1, 0, None, "a", 1.0)
    )


def test_history_snapshot_matches_feed_state_as_of_timestamp(frame):
    changes_df = frame(FEED_SCHEMA, *generate_random_changes(9, 500))
    snapshot_df = valid_at(history(changes_df, FEED), 200).select(
        "key", "name", "price"
    )
    assert_rows(
        snapshot_df,
        *collect_rows(get_current_state(changes_df.filter("time <= 200"), FEED)),
    )


def test_change_feed_rejects_invalid_arguments():
    with pytest.raises(TypeError, match="sequence"):
        ChangeFeed(["key"], "time", ["price"])
    with pytest.raises(ValueError, match="colour"):
        replace(FEED, tracked=["colour"])


def test_diff_snapshots_is_null_safe(frame):
    before_df = frame("key int, price int", (1, None), (2, None), (3, 3))
    after_df = frame("key int, price int", (1, None), (2, 2), (4, None))
    expected = [
        (1, "unchanged", None),
        (2, "changed", 2),
        (3, "removed", None),
        (4, "added", None),
    ]
    assert_rows(diff_snapshots(before_df, after_df, ["key"]), *expected)


def test_latest_per_key_deduplicates_before_shuffle(spark):
    latest_df = latest_per_key(
        spark.range(1000).selectExpr("id % 2 AS key", "id"), ["key"], ["id"]
    )
    assert_rows(latest_df, (0, 998), (1, 999))
    assert "row_number(), 1, Partial" in get_final_plan(latest_df)
