"""Binary search expressions over sorted boundaries."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in a single call, regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def search_sorted(value: Column, boundaries: Sequence, element_type: str) -> Column:
    """Count the ascending `boundaries` that are <= `value` by binary search. Return 0 for null."""
    bounds_col = constant_array(boundaries, element_type)
    strides = [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]

    def advance(acc: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds_col, acc + stride - 1) <= value, acc + stride
        ).otherwise(acc)

    return F.aggregate(constant_array(strides, "int"), F.lit(0), advance)


def lookup_value(key: Column, mapping: Mapping[int, int]) -> Column:
    """Look up an integer key in `mapping` by binary search. Return null if it is not found."""
    keys = sorted(mapping)
    index = search_sorted(key, keys, "bigint") - 1
    is_match = F.get(constant_array(keys, "bigint"), index) == key
    return F.when(
        is_match, F.get(constant_array([mapping[k] for k in keys], "bigint"), index)
    )
