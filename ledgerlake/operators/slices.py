"""Range partitioning of hot groups, so a window never sorts an entire hot group in one task.

One aggregation detects the hot groups, and a small sample of their rows sets the range boundaries.
Rows in hot groups get a slice number that is non-decreasing in sort order, so windows can run per
slice and be combined using one summary row per slice. Slice assignment is deterministic per row,
so task retries are safe.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    TimestampType,
)

from ledgerlake.functions.search import constant_array, search_sorted, lookup_value
from ledgerlake.operators.skew import (
    find_hot_keys,
    key_hash,
    get_rows_per_task,
    sorted_sample,
)

SLICE = "_slice"
PART = "_part"
CARRY = "_carry"

_BOUNDARIES_PASSED = "_cuts_passed"
_SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class SortKey:
    """An integer, floating-point, date or timestamp column and its sort direction."""

    column: str
    descending: bool = False
    nulls_first: bool = False

    def order(self) -> Column:
        if self.descending:
            return (F.desc_nulls_first if self.nulls_first else F.desc_nulls_last)(
                self.column
            )
        return (F.asc_nulls_first if self.nulls_first else F.asc_nulls_last)(
            self.column
        )


@dataclass(frozen=True)
class SlicedFrame:
    """A DataFrame with `SLICE` (null outside hot groups) and the window partition key `PART`."""

    rows: DataFrame
    outline: DataFrame
    group: Sequence[str]
    order: Sequence[SortKey]
    has_hot_groups: bool

    def window(self) -> WindowSpec:
        """Return the ordered window partitioned by `PART`. A non-hot group is one partition."""
        return Window.partitionBy(PART).orderBy(*[key.order() for key in self.order])

    def with_carry(
        self, slice_agg: Column, combine_fn: Callable[[str], Column]
    ) -> DataFrame:
        """Add `CARRY`, which combines the `slice_agg` results of the group's preceding slices.

        The join key is also the partition key of `window`, so both share one shuffle.
        """
        if not self.has_hot_groups:
            return self.rows.withColumn(CARRY, F.lit(None))
        preceding_window = (
            Window.partitionBy(*self.group)
            .orderBy(SLICE)
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        carry_df = (
            self.outline.filter(F.col(SLICE).isNotNull())
            .groupBy(*self.group, SLICE, PART)
            .agg(slice_agg.alias(CARRY))
            .select(PART, combine_fn(CARRY).over(preceding_window).alias(CARRY))
        )
        return self.rows.join(carry_df, PART, "left")


def to_sortable_number(df: DataFrame, column: str) -> tuple[Column, str]:
    """Convert a column to `bigint` or `double`, preserving order and ties.

    Returns the expression and its type name.
    """
    data_type = df.schema[column].dataType
    if isinstance(data_type, TimestampType):
        return F.unix_micros(column), "bigint"
    if isinstance(data_type, DateType):
        return F.unix_date(column).cast("bigint"), "bigint"
    if isinstance(data_type, IntegralType):
        return F.col(column).cast("bigint"), "bigint"
    if isinstance(data_type, DoubleType | FloatType):
        return F.col(column).cast("double"), "double"
    raise TypeError(f"{column} is a {data_type.simpleString()}, which cannot be sliced")


def _build_sort_position(
    df: DataFrame, group_cols: Sequence[str], sort_keys: Sequence[SortKey]
) -> Column:
    """Build a numeric struct whose ascending order matches the sort order within each group."""
    fields = [key_hash(df, group_cols)]
    for key in sort_keys:
        value, value_type = to_sortable_number(df, key.column)
        # Spark sorts NaN above every number.
        null_nan_rank = (
            F.when(value.isNull(), -2 if key.nulls_first else 2)
            .when(F.isnan(value), -1 if key.descending else 1)
            .otherwise(0)
        )
        if key.descending:
            value = -value if value_type == "double" else F.bitwise_not(value)
        fields += [null_nan_rank, F.when(null_nan_rank == 0, value).otherwise(0)]
    return F.struct(*[field.alias(f"at_{index}") for index, field in enumerate(fields)])


def slice_skewed_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_keys: Sequence[SortKey],
    outline: DataFrame | None = None,
) -> SlicedFrame:
    """Split groups that exceed the per-task row limit into ordered slices.

    If `group_cols` is empty, all rows form one group. Rows that tie with a boundary get their own
    slice, which is salted into several partitions if it is large. Counts, boundaries and slice
    summaries each require a scan. If `df` is expensive to compute, pass a cheaper `outline` for
    those scans: the same rows without the expensive columns, or before an expensive deduplication.
    """
    outline = df if outline is None else outline
    sort_position = _build_sort_position(df, group_cols, sort_keys)
    hot_key_counts = find_hot_keys(outline, group_cols)
    if not hot_key_counts:
        unsliced_cols = {
            SLICE: F.lit(None).cast("int"),
            PART: F.struct(*group_cols, F.lit(0).alias("salt")),
        }
        return SlicedFrame(
            df.withColumns(unsliced_cols),
            outline,
            group_cols,
            sort_keys,
            has_hot_groups=False,
        )

    is_hot = lookup_value(key_hash(df, group_cols), hot_key_counts).isNotNull()
    hot_row_count = sum(hot_key_counts.values())
    positions_df = (
        outline.filter(is_hot)
        .select(sort_position.alias("position"))
        .select("position.*")
    )
    num_slices = ceil(hot_row_count / get_rows_per_task(df.sparkSession))
    sample = sorted_sample(positions_df, hot_row_count, num_slices * _SAMPLES_PER_SLICE)
    boundary_counts = Counter(sample[:: max(1, len(sample) // num_slices)])
    boundaries = [
        dict(zip(positions_df.columns, boundary, strict=True))
        for boundary in boundary_counts
    ]
    boundary_type = positions_df.schema.simpleString()

    boundary_index = F.col(_BOUNDARIES_PASSED) - 1
    is_on_boundary = F.get(
        constant_array(boundaries, boundary_type), boundary_index
    ).eqNullSafe(sort_position)
    num_salts = F.when(
        is_on_boundary,
        F.get(constant_array(list(boundary_counts.values()), "int"), boundary_index),
    )
    salt = F.pmod(F.xxhash64(*outline.columns), num_salts)
    sliced_dfs = [
        input_df.withColumn(
            _BOUNDARIES_PASSED,
            F.when(is_hot, search_sorted(sort_position, boundaries, boundary_type)),
        )
        .withColumn(SLICE, 2 * F.col(_BOUNDARIES_PASSED) - is_on_boundary.cast("int"))
        .withColumn(PART, F.struct(*group_cols, SLICE, salt.alias("salt")))
        .drop(_BOUNDARIES_PASSED)
        for input_df in (df, outline)
    ]
    return SlicedFrame(*sliced_dfs, group_cols, sort_keys, has_hot_groups=True)
