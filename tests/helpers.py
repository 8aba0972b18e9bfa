"""Test helpers for comparing results and injecting failures that jobs must recover from."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import partial
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources.datasets import DATASET_SCHEMAS
from ledgerlake.sources.files import export_files, stream_files
from ledgerlake.steps import run_isolated
from ledgerlake.tables.table import Table
from ledgerlake.tables.versions import Version


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def _comparable(value):
    """Convert timestamps to UTC and round floats to ignore differences from summation order."""
    if isinstance(value, datetime):
        return value.replace(tzinfo=value.tzinfo or timezone.utc).astimezone(
            timezone.utc
        )
    return float(f"{value:.13g}") if isinstance(value, float) else value


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(*[map(_comparable, column.to_pylist()) for column in table.columns])
    )


def assert_rows(result: DataFrame | pa.Table, *expected: tuple) -> None:
    """Assert that the result contains exactly the expected rows, in any order."""
    actual_rows = Counter(collect_rows(result))
    expected_rows = Counter(expected)
    extra = list(actual_rows - expected_rows)[:3]
    missing = list(expected_rows - actual_rows)[:3]
    assert actual_rows == expected_rows, f"unexpected {extra}, missing {missing}"


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in DATASET_SCHEMAS:
            conn.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def assert_queries_match(
    spark: SparkSession, data_dir: str, sql_by_query: Mapping[Callable, str]
) -> None:
    """Run the queries concurrently and report every one that differs from its reference SQL."""

    def compare(query: Callable) -> None:
        actual = query(spark, data_dir).toArrow()
        expected = run_sql(data_dir, sql_by_query[query])
        assert (
            actual.column_names == expected.column_names
        ), f"columns {actual.column_names}"
        assert_rows(actual, *collect_rows(expected))

    run_isolated(
        spark, {query.__name__: partial(compare, query) for query in sql_by_query}
    )


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_file_sizes(table: Table, version: Version | None = None) -> dict[Path, int]:
    """Return the size of each data file in a version's directories (default: latest version)."""
    folders = (
        Path(table.data.path, name) for name in (version or table.version()).folders
    )
    return {
        file: file.stat().st_size
        for folder in folders
        for file in folder.rglob("part-*")
    }


@contextmanager
def counting_rows_read(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that returns the number of rows scanned since entering the context."""
    sc = spark.sparkContext._jsc.sc()

    def run_marker_stage() -> int:
        marker_rdd = spark.sparkContext.parallelize([0], 1)
        return marker_rdd.map(lambda _: TaskContext.get().stageId()).first()

    def count_rows_read() -> int:
        stage_ids = range(start_stage_id + 1, run_marker_stage())
        sc.listenerBus().waitUntilEmpty()
        return sum(
            sc.statusStore().lastStageAttempt(i).inputRecords() for i in stage_ids
        )

    start_stage_id = run_marker_stage()
    yield count_rows_read


@contextmanager
def recording_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for the stages run in the context."""
    sc = spark.sparkContext._jsc.sc()
    stage_metrics = []
    marker_rdd = spark.sparkContext.parallelize([0], 1).map(
        lambda _: TaskContext.get().stageId()
    )
    start_stage_id = marker_rdd.first()
    yield stage_metrics
    stage_ids = range(start_stage_id + 1, marker_rdd.first())
    sc.listenerBus().waitUntilEmpty()
    stages = map(sc.statusStore().lastStageAttempt, stage_ids)
    stage_metrics.extend(stage for stage in stages if stage.numCompleteTasks())


class Crash(RuntimeError):
    """Raised to simulate a process crash."""


@contextmanager
def crashing(table: Table, after_commit: bool) -> Iterator[None]:
    """Inject a crash just before or after the first commit to `table` and assert it is raised."""
    original_commit = table.commit

    def crash_on_commit(*args, **kwargs):
        if after_commit:
            original_commit(*args, **kwargs)
        raise Crash

    with mock.patch.object(table, "commit", crash_on_commit), pytest.raises(Crash):
        yield


def write_files(folder: Path, **contents: str) -> str:
    """Write one file per keyword argument to `folder` and return the directory path."""
    folder.mkdir(exist_ok=True)
    for name, content in contents.items():
        (folder / name).write_bytes(content.encode())
    return str(folder)


class Inbox:
    """Test source that writes rows to a directory as Parquet and reads them as a stream."""

    def __init__(self, create_df: Callable, folder, schema: str):
        self._frame = create_df
        self._folder = str(folder)
        self._schema = schema

    def deliver(self, *rows: tuple) -> DataFrame:
        batch_df = self._frame(self._schema, *rows).coalesce(1)
        export_files(batch_df, self._folder, "parquet")
        return stream_files(
            batch_df.sparkSession, self._folder, "parquet", self._schema
        )
