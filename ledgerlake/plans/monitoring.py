"""Threshold alerts on query results and reports on SQL query history."""

import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import null_as_false
from ledgerlake.functions.times import utc_month
from ledgerlake.operators.latest import first_per_key

FAILED = "FAILED"

PERCENTILES = (50, 95, 99)

# Limits the rank error of approximate percentiles to 0.1% of the group size.
PERCENTILE_ACCURACY = 1000

COMPARISONS = {
    "<": operator.lt,
    "<=": operator.le,
    "=": operator.eq,
    "!=": operator.ne,
    ">=": operator.ge,
    ">": operator.gt,
}


def alert(
    metrics: DataFrame, column: str, comparison: str, threshold: float
) -> DataFrame:
    """Add `threshold` and `fired` columns. Nulls never fire, and no notification is sent."""
    fired = null_as_false(COMPARISONS[comparison](F.col(column), threshold))
    return metrics.withColumns({"threshold": F.lit(float(threshold)), "fired": fired})


def get_recent_failures(statements: DataFrame, limit_per_user: int = 20) -> DataFrame:
    """Return each user's most recent failed statements, ranked newest first."""
    failed = statements.filter((F.col("status") == FAILED) & F.isnotnull("executed_by"))
    order_by = [F.desc("start_time"), F.desc("statement_id")]
    return first_per_key(
        failed, ["executed_by"], order_by, limit_per_user, "list_position"
    ).select(
        "executed_by",
        "list_position",
        "statement_id",
        "statement_text",
        "start_time",
        "total_duration_ms",
        "error_message",
    )


def summarize_latency_by_user_and_month(statements: DataFrame) -> DataFrame:
    """Aggregate statement counts, failures and latency by user and month.

    Percentiles are approximated with mergeable sketches to avoid sorting each group.
    """
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    summary = statements.groupBy(
        "executed_by", utc_month("start_time").alias("start_month")
    ).agg(
        F.count(F.lit(1)).alias("statement_count"),
        F.count_if(F.col("status") == FAILED).alias("failed_count"),
        F.max("total_duration_ms").alias("max_ms"),
        F.percentile_approx("total_duration_ms", quantiles, PERCENTILE_ACCURACY).alias(
            "latencies"
        ),
    )
    percentile_cols = {
        f"p{pct}_ms": F.get("latencies", index) for index, pct in enumerate(PERCENTILES)
    }
    return summary.withColumns(percentile_cols).drop("latencies")
