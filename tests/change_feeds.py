"""A random CDC feed with one hot key, and its expected SCD Type 2 history from in-order replay."""

import random
from itertools import groupby

from ledgerlake.operators.changes import ChangeFeed

KEYS = [None, None, *range(30), *[7] * 30]

FEED = ChangeFeed(["key"], ["time", "number"], ["name", "price"], delete_when="gone")
FEED_SCHEMA = (
    "key int, time bigint, number int, name string, price double, gone boolean"
)


def generate_random_changes(seed: int, count: int) -> list[tuple]:
    choice = random.Random(seed).choice
    return [
        (
            choice(KEYS[2:]),
            choice(range(400)),
            seq_num,
            choice("aab"),
            choice([None, 1.0, 1.0, 1.0]),
            is_delete,
        )
        for seq_num, is_delete in enumerate(
            choice([True, None, *[False] * 8]) for _ in range(count)
        )
    ]


def build_expected_history(
    changes: list[tuple], tracked_cols: slice = slice(0, 2)
) -> list[tuple]:
    versions = []
    for key, key_changes in groupby(
        sorted(changes, key=lambda row: row[:3]), key=lambda row: row[0]
    ):
        current = None
        for time, (*values, is_delete) in {
            row[1]: row[3:] for row in key_changes
        }.items():
            if (
                current
                and not is_delete
                and values[tracked_cols] == current[3:][tracked_cols]
            ):
                current[3:] = values
                continue
            if current:
                current[2] = time
            current = None if is_delete else [key, time, None, *values]
            versions += [current] if current else []
    return [tuple(version) for version in versions]
