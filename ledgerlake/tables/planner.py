"""Table statistics and row count estimates for Spark's cost-based optimizer (CBO)."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import AtomicType

from ledgerlake.functions.text import quoted, to_sql_literal
from ledgerlake.session import create_report_df, settings
from ledgerlake.tables.table import ACCESS_POLICY_PROPERTY, STREAMED_FOLDER, Table
from ledgerlake.tables.warehouse import Warehouse

logger = logging.getLogger(__name__)


def _get_single_folder_url(table: Table) -> str | None:
    """Return the URL of an immutable folder holding exactly the table's current rows, or None."""
    version = table.version()
    root_folders = {folder.partition("/")[0] for folder in version.folders}
    if (
        len(root_folders) != 1
        or STREAMED_FOLDER in root_folders
        or table.data.usage(*root_folders)[0] != version.file_count
    ):
        return None
    return f"{table.data.url()}/{root_folders.pop()}"


def collect_statistics(
    warehouse: Warehouse, layer: str, name: str, columns: Sequence[str] | None = None
) -> bool:
    """Collect row and column statistics for SQL queries that reference the table by name.

    All atomic columns are analyzed by default. Spark stores statistics in its catalog, which
    requires a single-folder table: one that was last written, replaced or rewritten in full. For
    other tables, and after the next write, Spark falls back to file sizes, so stale statistics are
    never used. Returns whether statistics were collected.
    """
    table = warehouse.table(layer, name)
    spark = warehouse.spark
    # The catalog table that holds the statistics would expose the rows without the access policy.
    folder_url = (
        None
        if table.property(ACCESS_POLICY_PROPERTY)
        else _get_single_folder_url(table)
    )
    warehouse.create_schemas([layer])
    warehouse.forget_statistics(layer, name)
    warehouse.publish(layer, name)
    if folder_url is None:
        logger.info(
            "%s.%s is protected or not in one folder, and is planned by size",
            layer,
            name,
        )
        return False
    schema = table.version().schema
    stats_table = warehouse.analyzed_name(layer, name)
    spark.sql(
        f"CREATE TABLE {stats_table} ({schema.toDDL()}) USING parquet "
        f"OPTIONS (recursiveFileLookup true) LOCATION {to_sql_literal(folder_url)}"
    )
    atomic_cols = [
        field.name for field in schema if isinstance(field.dataType, AtomicType)
    ]
    columns_sql = ", ".join(map(quoted, columns or atomic_cols))
    spark.sql(
        f"ANALYZE TABLE {stats_table} COMPUTE STATISTICS FOR COLUMNS {columns_sql}"
    )
    warehouse.publish(layer, name)
    return True


def estimated_rows(spark: SparkSession, query: str) -> int | None:
    """Return the optimizer's row count estimate without running the query, or None if unknown."""
    with settings(spark, {"spark.sql.cbo.enabled": "true"}):
        spark._jsparkSession.setActiveSession(spark._jsparkSession)
        plan = spark.sql(query)._jdf.queryExecution().optimizedPlan()
        row_count = plan.stats().rowCount()
        max_rows = plan.maxRows()
    return next(
        (int(option.get()) for option in (row_count, max_rows) if option.isDefined()),
        None,
    )


def compare_row_estimates(spark: SparkSession, queries: Mapping[str, str]) -> DataFrame:
    """Report each query's actual row count alongside the optimizer's pre-execution estimate."""
    estimates = {name: estimated_rows(spark, query) for name, query in queries.items()}
    rows = [
        (name, spark.sql(queries[name]).count(), estimate)
        for name, estimate in estimates.items()
    ]
    return create_report_df(
        spark, rows, "query_name string, actual_rows bigint, estimated_rows bigint"
    )
