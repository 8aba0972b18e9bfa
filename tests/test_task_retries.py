"""Test that output rows and metrics stay exact when Spark retries tasks that fail midway."""

from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerlake.operators.rules import DROP, Rule
from ledgerlake.tables.guarded import append_validated
from ledgerlake.tables.merge import MergeSpec, MergeResult, upsert


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it emits all its rows."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def test_rule_counts_ignore_failed_attempts(spark, table):
    source_df = fail_first_attempt(spark.range(100_000, numPartitions=2))
    rule_counts = append_validated(table, source_df, [Rule("even", "id % 2 = 0", DROP)])
    assert rule_counts == [("even", DROP, 50_000, 50_000)]
    assert table.version().rows == table.read().count() == 50_000


def test_merge_counts_ignore_failed_attempts(spark, table):
    table.append(spark.range(500).selectExpr("id AS key", "-1L AS step"))
    source_df = spark.range(100_000, numPartitions=2).selectExpr(
        "nullif(id % 1000, 0) key", "id step"
    )
    result = upsert(table, fail_first_attempt(source_df), MergeSpec(["key"], ["step"]))
    assert result == MergeResult(
        100_000, rejected=100, batch_keys=999, inserted=500, updated=499
    )
    assert table.version().rows == table.read().count() == 1000
