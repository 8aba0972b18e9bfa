"""Find the first incomplete layer of a batch warehouse and rebuild it and all downstream layers."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from ledgerlake.plans.bank.entities import ENTITIES, TRANSACTIONS
from ledgerlake.plans.bank.gold import build_gold
from ledgerlake.plans.bank.inventory import build_layer_inventory
from ledgerlake.plans.bank.layers import FACT_TABLE, GOLD_OBJECTS, WAREHOUSE_OBJECTS
from ledgerlake.plans.bank.silver import rebuild_silver
from ledgerlake.session import create_report_df
from ledgerlake.steps import StepsFailedError, summarize_error, run_isolated
from ledgerlake.tables.table import STREAMED_FOLDER
from ledgerlake.tables.versions import TableError
from ledgerlake.tables.warehouse import BRONZE, GOLD, SILVER, Warehouse

logger = logging.getLogger(__name__)

# Row counts keyed by (layer, object name). Missing and unreadable objects are omitted.
RowCounts = Mapping[tuple[str, str], int]


@dataclass(frozen=True)
class RepairResult:
    """The first layer rebuilt (None if no repair was needed) and the row counts before repair."""

    restart_layer: str | None
    rows_before: RowCounts

    def report(self, warehouse: Warehouse) -> DataFrame:
        """Report each object's row counts before and after repair and its current control total."""
        rows = [
            (
                layer,
                name,
                self.restart_layer,
                self.rows_before.get((layer, name)),
                *totals,
            )
            for layer, name, *totals in build_layer_inventory(warehouse).collect()
        ]
        schema = """
            layer string, object_name string, restart_layer string, rows_before bigint,
            rows_after bigint, control_total double
        """
        return create_report_df(warehouse.spark, rows, schema)


def _get_row_counts(warehouse: Warehouse) -> RowCounts:
    def count_rows(layer: str, name: str) -> int:
        return warehouse.read(layer, name).count()

    steps = {
        key: partial(count_rows, *key)
        for key in WAREHOUSE_OBJECTS
        if warehouse.exists(*key)
    }
    try:
        return run_isolated(warehouse.spark, steps)
    except StepsFailedError as failure:
        if any(layer == BRONZE for layer, _ in failure.errors):
            raise
        logger.warning(
            "unreadable objects count as missing: %s", summarize_error(failure)
        )
        return failure.results


def _find_first_incomplete_layer(counts: RowCounts) -> str | None:
    if any(
        counts.get((SILVER, entity.name)) != counts[BRONZE, entity.name]
        for entity in ENTITIES
    ):
        return SILVER
    is_complete = all((GOLD, name) in counts for name in GOLD_OBJECTS)
    return (
        None
        if is_complete and counts[GOLD, FACT_TABLE] == counts[SILVER, TRANSACTIONS.name]
        else GOLD
    )


def repair_layers(warehouse: Warehouse, as_of: date) -> RepairResult:
    """Rebuild the first layer with missing objects or rows, and all downstream layers.

    Uses the stored bronze tables without modifying them or reading source files. Writes nothing
    if all layers are complete.
    """
    warehouse.require(BRONZE, [entity.name for entity in ENTITIES])
    if any(
        warehouse.table(BRONZE, entity.name).data.exists(STREAMED_FOLDER)
        for entity in ENTITIES
    ):
        raise TableError(
            "a streamed warehouse drops rows by design; run its job again instead"
        )
    counts_before = _get_row_counts(warehouse)
    restart_layer = _find_first_incomplete_layer(counts_before)
    if restart_layer == SILVER:
        rebuild_silver(warehouse, as_of)
    if restart_layer:
        build_gold(warehouse, as_of)
        if incomplete_layer := _find_first_incomplete_layer(_get_row_counts(warehouse)):
            raise TableError(f"{incomplete_layer} is incomplete even after its repair")
    return RepairResult(restart_layer, counts_before)
