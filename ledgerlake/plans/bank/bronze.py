"""Bronze layer of the batch job: the most recently received version of each record, unmodified."""

import logging
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from ledgerlake.functions.times import stamped
from ledgerlake.plans.bank.entities import Entity
from ledgerlake.plans.bank.landing import LandingZone
from ledgerlake.plans.bank.layers import for_each_entity, get_initial_layout
from ledgerlake.sources.datasets import ARRIVAL_COLUMNS, EXPORT_FILE
from ledgerlake.tables.merge import MergeSpec, MergeResult, upsert
from ledgerlake.tables.warehouse import BRONZE, Warehouse

logger = logging.getLogger(__name__)


def upsert_bronze(
    warehouse: Warehouse, entity: Entity, source_df: DataFrame, reload: bool = False
) -> MergeResult:
    """Idempotently upsert source rows by ID, evolving the schema to include new columns.

    Rows without an ID are rejected. Set `reload` if the source includes previously loaded rows.
    `source_df` is read more than once and must be deterministic, as file sources are.
    """
    table = warehouse.table(BRONZE, entity.name)
    merge_spec = MergeSpec(
        [entity.key], ARRIVAL_COLUMNS, add_columns=True, reload=reload, stable=True
    )
    if EXPORT_FILE in source_df.columns:
        # Line numbers in plain exports depend on how each run splits the files across tasks.
        merge_spec = replace(merge_spec, sequence=[EXPORT_FILE], ties=ARRIVAL_COLUMNS)
    result = upsert(
        table, stamped(source_df), merge_spec, get_initial_layout(table, entity)
    )
    logger.info("bronze %s: %s", entity.name, result)
    return result


def build_bronze(
    warehouse: Warehouse,
    read_source: Callable[[Entity], DataFrame],
    reload: bool = False,
) -> dict[str, MergeResult]:
    """Upsert and publish all four bronze tables, reading each entity with `read_source`."""

    def load_entity(entity: Entity) -> MergeResult:
        result = upsert_bronze(warehouse, entity, read_source(entity), reload)
        warehouse.publish(BRONZE, entity.name)
        return result

    warehouse.create_schemas()
    return for_each_entity(warehouse.spark, load_entity)


def load_bronze(warehouse: Warehouse, landing: LandingZone) -> dict[str, MergeResult]:
    """Load the four CSV folders after validating that each contains files."""
    landing.require_files(warehouse.spark)
    return build_bronze(
        warehouse, partial(landing.read, warehouse.spark), reload=not landing.since
    )
