"""Reporting commands: ad hoc SQL and alerts on the warehouse, and predefined queries."""

import inspect
from argparse import Namespace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.cli.options import add_command, add_warehouse_command, get_warehouse
from ledgerlake.plans.bank.housekeeping import publish_all
from ledgerlake.plans.monitoring import COMPARISONS, alert
from ledgerlake.queries.index import QUERIES


def _output_result(df: DataFrame, options: Namespace) -> list[DataFrame]:
    if options.output is None:
        return [df]
    df.write.parquet(options.output)
    return []


def _sql(spark: SparkSession, options: Namespace) -> list[DataFrame]:
    """Run a SQL statement; tables have names like gold.customer_lifetime_value."""
    publish_all(get_warehouse(spark, options))
    return _output_result(spark.sql(options.statement), options)


def _alert(spark: SparkSession, options: Namespace) -> list[DataFrame]:
    """Fail if a column in a SQL result meets a threshold condition, so a scheduler can alert."""
    publish_all(get_warehouse(spark, options))
    df = alert(
        spark.sql(options.statement), options.column, options.comparison, options.limit
    )
    count = df.filter("fired").count()
    if count:
        raise RuntimeError(
            f"{options.column} {options.comparison} {options.limit} in {count} rows"
        )
    return []


def _query(spark: SparkSession, options: Namespace) -> list[DataFrame]:
    """Run a predefined query on a folder of raw Parquet datasets; no warehouse is required."""
    query = QUERIES[options.name]
    kwargs = {} if options.as_of is None else {"as_of": options.as_of}
    if kwargs and "as_of" not in inspect.signature(query).parameters:
        raise ValueError(f"{options.name} does not depend on a reporting date")
    return _output_result(query(spark, options.data, **kwargs), options)


def register(subparsers: Any) -> None:
    sql = add_warehouse_command(subparsers, "sql", _sql)
    sql.add_argument("statement")

    alert_parser = add_warehouse_command(subparsers, "alert", _alert)
    alert_parser.add_argument("statement")
    alert_parser.add_argument("column")
    alert_parser.add_argument("comparison", choices=COMPARISONS)
    alert_parser.add_argument("limit", type=float)

    query = add_command(subparsers, "query", _query)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    query.add_argument("--data", required=True, help="folder of the raw data sets")
    query.add_argument(
        "--as-of", type=date.fromisoformat, help="the day that ages count up to"
    )
    query.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(func).splitlines()[0]}"
        for name, func in QUERIES.items()
    )
    for parser in (sql, query):
        parser.add_argument(
            "--output", help="new folder for the whole result, as Parquet"
        )
