"""Silver layer of the batch job: applies each entity's cleaning logic to all its bronze rows."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from ledgerlake.functions.times import stamped
from ledgerlake.plans.bank.entities import ENTITIES, Entity
from ledgerlake.plans.bank.layers import for_each_entity, get_initial_layout
from ledgerlake.sources.datasets import get_arrival_order_columns
from ledgerlake.tables.history import read_upserts_between
from ledgerlake.tables.merge import MergeSpec, MergeResult, upsert
from ledgerlake.tables.versions import TableError, Version
from ledgerlake.tables.warehouse import BRONZE, SILVER, Warehouse

logger = logging.getLogger(__name__)

# Silver table properties: the source bronze version and the as-of date of the age columns.
_BRONZE_VERSION_PROPERTY = "silver.bronze_version"
_AS_OF_PROPERTY = "silver.as_of"


def upsert_silver(
    warehouse: Warehouse,
    entity: Entity,
    raw_df: DataFrame,
    as_of: date,
    sequence_cols: Sequence[str] = (),
    properties: Mapping[str, object] | None = None,
    ranged: bool = False,
) -> MergeResult:
    """Clean raw rows and upsert the new or changed ones into the silver table.

    Rows must be unique by key unless `sequence_cols` is given to select the latest row per key.
    Set `ranged` if the input is already range-partitioned by key, as bronze tables are.
    """
    table = warehouse.table(SILVER, entity.name)
    table_properties = {**get_initial_layout(table, entity), **(properties or {})}
    merge_spec = MergeSpec(
        [entity.key],
        sequence_cols,
        unique=not sequence_cols,
        add_columns=True,
        ranged=ranged,
    )
    result = upsert(
        table, stamped(entity.clean(raw_df, as_of)), merge_spec, table_properties
    )
    logger.info("silver %s: %s", entity.name, result)
    return result


def _build_lineage_properties(
    entity: Entity, bronze_version: Version, as_of: date
) -> dict[str, object]:
    return {
        _BRONZE_VERSION_PROPERTY: bronze_version.number,
        _AS_OF_PROPERTY: str(as_of) if entity.ages else "",
    }


def _refresh_silver_table(
    warehouse: Warehouse, as_of: date, entity: Entity
) -> MergeResult:
    bronze, silver = (warehouse.table(layer, entity.name) for layer in (BRONZE, SILVER))
    bronze_version = bronze.version()
    lineage = _build_lineage_properties(entity, bronze_version, as_of)
    changes = None
    if silver.property(_AS_OF_PROPERTY) == lineage[_AS_OF_PROPERTY]:
        changes = read_upserts_between(
            bronze, silver.property(_BRONZE_VERSION_PROPERTY), bronze_version.number
        )
    raw_df = bronze.scan_for_sorting(bronze_version) if changes is None else changes
    sequence_cols = () if changes is None else get_arrival_order_columns(changes)
    result = upsert_silver(
        warehouse, entity, raw_df, as_of, sequence_cols, lineage, ranged=True
    )
    if silver.version().rows < bronze_version.rows:
        raise TableError(f"silver {entity.name} has fewer rows than bronze")
    warehouse.publish(SILVER, entity.name)
    return result


def build_silver(warehouse: Warehouse, as_of: date) -> dict[str, MergeResult]:
    """Refresh the silver tables from bronze and check row counts for data loss.

    Only bronze rows ingested since the last run are read, unless age columns must be recomputed
    for a new as-of date or bronze has been restored.
    """
    warehouse.require(BRONZE, [entity.name for entity in ENTITIES])
    warehouse.create_schemas([SILVER])
    return for_each_entity(
        warehouse.spark, partial(_refresh_silver_table, warehouse, as_of)
    )


def rebuild_silver(warehouse: Warehouse, as_of: date) -> None:
    """Fully rebuild the silver tables from bronze, ignoring their existing data and lineage."""

    def rebuild_table(entity: Entity) -> None:
        bronze, silver = (
            warehouse.table(layer, entity.name) for layer in (BRONZE, SILVER)
        )
        bronze_version = bronze.version()
        cleaned = entity.clean(bronze.scan_for_sorting(bronze_version), as_of)
        properties = {
            **get_initial_layout(silver, entity),
            **_build_lineage_properties(entity, bronze_version, as_of),
        }
        silver.replace_segment(
            silver.stage_ranges(stamped(cleaned), [entity.key]), properties
        )
        warehouse.publish(SILVER, entity.name)

    warehouse.create_schemas([SILVER])
    for_each_entity(warehouse.spark, rebuild_table)
