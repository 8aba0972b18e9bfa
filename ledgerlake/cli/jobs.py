"""Commands that operate on the whole warehouse."""

import logging
from argparse import Namespace
from collections.abc import Iterator
from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.cli.options import add_warehouse_command, get_warehouse
from ledgerlake.plans.bank import inventory
from ledgerlake.plans.bank.batch_job import RETRY_DELAY_SECONDS, run_batch_job
from ledgerlake.plans.bank.diagnostics import diagnose
from ledgerlake.plans.bank.housekeeping import run_table_maintenance, publish_all
from ledgerlake.plans.bank.landing import LandingZone
from ledgerlake.plans.bank.repair import repair_layers
from ledgerlake.plans.bank.stream_job import run_stream_job
from ledgerlake.plans.shop.catalogue_job import SUMMARY_TABLE, run_catalogue_job
from ledgerlake.sources.datasets import DATASET_SCHEMAS
from ledgerlake.sources.files import BATCH_BYTES, stream_files
from ledgerlake.steps import StepsFailedError
from ledgerlake.tables.history import SAFE_RETENTION_HOURS
from ledgerlake.tables.table import utc_now
from ledgerlake.tables.upkeep import MaintenancePolicy
from ledgerlake.tables.warehouse import Warehouse

logger = logging.getLogger(__name__)


def _build_landing(options: Namespace) -> LandingZone:
    read_options = (options.plain, options.multiline, options.since, options.by_name)
    return LandingZone(options.landing, *read_options, options.batch_bytes)


def _run_batch(spark: SparkSession, options: Namespace) -> list[DataFrame]:
    """Load the CSV folders by key, build silver and gold, and run diagnostics."""
    warehouse = get_warehouse(spark, options)
    diagnosis = run_batch_job(
        warehouse, _build_landing(options), options.as_of, options.retry_pause
    )
    return [inventory.build_layer_inventory(warehouse), diagnosis.to_frame(spark)]


def _run_stream(spark: SparkSession, options: Namespace) -> list[DataFrame]:
    """Stream new CSV files into bronze and silver with data quality checks, and refresh gold."""
    warehouse = get_warehouse(spark, options)
    if not run_stream_job(warehouse, _build_landing(options), options.as_of):
        logger.info("nothing new has arrived")
        return []
    return [
        inventory.build_layer_inventory(warehouse),
        inventory.build_quality_rule_report(warehouse),
    ]


def _run_catalogue(spark: SparkSession, options: Namespace) -> list[DataFrame]:
    """Stream new product changes into current-state and history tables, and summarize both."""
    warehouse = get_warehouse(spark, options)
    source = (options.changes, "parquet", DATASET_SCHEMAS["product_changes"])
    run_catalogue_job(
        warehouse, stream_files(spark, *source, maxBytesPerTrigger=BATCH_BYTES)
    )
    return [warehouse.read(*SUMMARY_TABLE)]


def _open_damaged_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    """Open the warehouse and publish its tables to the catalog on a best-effort basis."""
    warehouse = get_warehouse(spark, options)
    try:
        publish_all(warehouse)
    except StepsFailedError as error:
        logger.warning("%s", error)
    return warehouse


def _diagnose(spark: SparkSession, options: Namespace) -> Iterator[DataFrame]:
    """Run read-only checks on the stored layers; fail if a check cannot run."""
    diagnosis = diagnose(_open_damaged_warehouse(spark, options), options.as_of)
    yield diagnosis.to_frame(spark)
    if diagnosis.not_run:
        raise RuntimeError(f"some checks could not run: {diagnosis.not_run}")


def _repair(spark: SparkSession, options: Namespace) -> list[DataFrame]:
    """Rebuild the first incomplete layer and all downstream layers using only stored bronze."""
    warehouse = _open_damaged_warehouse(spark, options)
    return [repair_layers(warehouse, options.as_of).report(warehouse)]


def _maintain(spark: SparkSession, options: Namespace) -> list[DataFrame]:
    """Recluster, compact, analyze and purge tables as needed."""
    policy = MaintenancePolicy(retention=timedelta(hours=options.retain))
    return [run_table_maintenance(get_warehouse(spark, options), utc_now(), policy)]


def register(subparsers: Any) -> None:
    batch = add_warehouse_command(subparsers, "batch", _run_batch)
    stream = add_warehouse_command(subparsers, "stream", _run_stream)
    diagnostics = add_warehouse_command(subparsers, "diagnose", _diagnose)
    repair = add_warehouse_command(subparsers, "repair", _repair)
    catalogue = add_warehouse_command(subparsers, "catalogue", _run_catalogue)
    catalogue.add_argument(
        "--changes", required=True, help="folder of the feed's Parquet files"
    )
    maintain = add_warehouse_command(subparsers, "maintain", _maintain)
    for job in (batch, stream):
        job.add_argument(
            "--landing", required=True, help="folder with a CSV subfolder per entity"
        )
        job.add_argument(
            "--plain", action="store_true", help="files lack landed_at and record_no"
        )
        job.add_argument(
            "--by-name", action="store_true", help="order plain files by name"
        )
        job.add_argument(
            "--multiline", action="store_true", help="values may contain line breaks"
        )
    for job in (batch, stream, diagnostics, repair):
        today = utc_now().date()
        job.add_argument(
            "--as-of", type=date.fromisoformat, default=today, help="default: today"
        )
    stream.set_defaults(since=None)
    stream.add_argument(
        "--batch-bytes", type=int, default=BATCH_BYTES, help="per micro-batch"
    )
    batch.set_defaults(batch_bytes=BATCH_BYTES)
    batch.add_argument(
        "--since", type=date.fromisoformat, help="skip files older than this day"
    )
    batch.add_argument(
        "--retry-pause", type=float, default=RETRY_DELAY_SECONDS, metavar="SECONDS"
    )
    maintain.add_argument(
        "--retain", type=float, default=SAFE_RETENTION_HOURS, metavar="HOURS"
    )
