"""Shared helpers for registering subcommands and resolving warehouse and table options."""

import inspect
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Iterable
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.tables.history import describe_history
from ledgerlake.tables.table import Table
from ledgerlake.tables.warehouse import LAYERS, Warehouse

# A command handler returns the reports to print. Its docstring is used as the help text.
Command = Callable[[SparkSession, Namespace], Iterable[DataFrame]]


def add_command(subparsers: Any, name: str, handler: Command) -> ArgumentParser:
    """Register a subcommand and return its parser so the caller can add arguments."""
    help_text = inspect.getdoc(handler)
    parser = subparsers.add_parser(
        name,
        help=help_text,
        description=help_text,
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "--rows", type=int, default=100, help="rows to print per report"
    )
    parser.set_defaults(run=handler)
    return parser


def add_warehouse_command(
    subparsers: Any, name: str, handler: Command
) -> ArgumentParser:
    """Register a subcommand with the options required by `get_warehouse`."""
    parser = add_command(subparsers, name, handler)
    parser.add_argument(
        "--warehouse", required=True, help="folder of the stored layers"
    )
    parser.add_argument(
        "--prefix", default="", help="put before the schema names, such as dev_"
    )
    return parser


def add_table_command(subparsers: Any, name: str, handler: Command) -> ArgumentParser:
    """Register a subcommand with the options required by `get_table`."""
    parser = add_warehouse_command(subparsers, name, handler)
    parser.add_argument("layer", choices=LAYERS)
    parser.add_argument("table")
    return parser


def get_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.prefix)


def get_table(spark: SparkSession, options: Namespace) -> Table:
    return get_warehouse(spark, options).table(options.layer, options.table)


def changes_table(change: Callable[[Table, Namespace], object]) -> Command:
    """Build a command that applies `change`, updates the catalog and reports the latest commit."""

    @wraps(change)
    def wrapper(spark: SparkSession, options: Namespace) -> list[DataFrame]:
        warehouse = get_warehouse(spark, options)
        table = warehouse.table(options.layer, options.table)
        change(table, options)
        warehouse.create_schemas([options.layer])
        warehouse.publish(options.layer, options.table)
        return [describe_history(table, last=1)]

    return wrapper
