"""Exact and approximate column profiling in a single scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from ledgerlake.functions.text import quoted

# 2**14 buckets give distinct counts a standard error of about 0.8 percent.
SKETCH_BITS = 14


def approx_distinct_count(column: Column) -> Column:
    """Estimate the distinct non-null count with a fixed-size, mergeable HyperLogLog sketch."""
    hashed = F.when(column.isNotNull(), F.xxhash64(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_BITS))


def _aggregate_per_column(
    df: DataFrame, metrics_by_column: dict[str, list[Column]]
) -> DataFrame:
    """Return one row per column with its name, row count, null count and given metrics."""
    structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.isnull(quoted(name))).alias("null_count"),
            *metrics,
        )
        for name, metrics in metrics_by_column.items()
    ]
    return df.agg(F.array(*structs).alias("columns")).select(F.inline("columns"))


def exact_profile(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute null counts, exact distinct counts and min/max values.

    Min/max values are doubles for numeric columns and strings otherwise.
    """

    def build_metrics(name: str) -> list[Column]:
        column = F.col(quoted(name))
        bounds = [F.min(column), F.max(column)]
        null_bounds = [F.lit(None), F.lit(None)]
        is_numeric = isinstance(rows.schema[name].dataType, NumericType)
        numeric_bounds, string_bounds = (
            (bounds, null_bounds) if is_numeric else (null_bounds, bounds)
        )
        return [
            F.count_distinct(column).alias("distinct_count"),
            numeric_bounds[0].cast("double").alias("min_number"),
            numeric_bounds[1].cast("double").alias("max_number"),
            string_bounds[0].cast("string").alias("min_text"),
            string_bounds[1].cast("string").alias("max_text"),
        ]

    return _aggregate_per_column(rows, {name: build_metrics(name) for name in columns})


def estimated_profile(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute null counts, maximum string lengths and approximate distinct counts.

    Shuffles sketches rather than column values.
    """

    def build_metrics(name: str) -> list[Column]:
        column = F.col(quoted(name))
        is_string = isinstance(rows.schema[name].dataType, StringType)
        max_length = F.max(F.length(column)) if is_string else F.lit(None).cast("int")
        return [
            max_length.alias("max_length"),
            approx_distinct_count(column).alias("approx_distinct"),
        ]

    return _aggregate_per_column(rows, {name: build_metrics(name) for name in columns})
