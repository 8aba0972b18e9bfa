"""Run reports and layer inventories, computed from the stored warehouse objects."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.times import utc_month
from ledgerlake.operators.checks import compute_control_totals
from ledgerlake.operators.joins import union_labelled
from ledgerlake.plans.bank import layers
from ledgerlake.plans.bank.entities import ENTITIES, Entity
from ledgerlake.plans.bank.marts import ACTIVE
from ledgerlake.session import create_report_df
from ledgerlake.steps import StepsFailedError, summarize_error
from ledgerlake.tables.guarded import rule_counts
from ledgerlake.tables.merge import MergeResult
from ledgerlake.tables.warehouse import BRONZE, GOLD, SILVER, Warehouse


def object_figures(
    warehouse: Warehouse, amounts: Mapping[tuple[str, str], Column | str | None]
) -> DataFrame:
    """Return the row count and control total for each given `layer` and `object_name`."""
    dfs = {f"{layer}.{name}": warehouse.read(layer, name) for layer, name in amounts}
    totals_df = compute_control_totals(
        dfs, dict(zip(dfs, amounts.values(), strict=True))
    )
    return totals_df.select(
        F.substring_index("table_name", ".", 1).alias("layer"),
        F.substring_index("table_name", ".", -1).alias("object_name"),
        "row_count",
        "control_total",
    )


def build_layer_inventory(
    warehouse: Warehouse,
    objects: Collection[tuple[str, str]] = layers.WAREHOUSE_OBJECTS,
) -> DataFrame:
    """Report each object's row count and control total for reconciliation across layers."""
    amount_columns = {entity.name: entity.amount for entity in ENTITIES}
    amount_columns.update(
        {layers.FACT_TABLE: "amount", layers.DORMANCY_MART: "balance"}
    )
    amounts_by_object = {
        (layer, name): amount_columns.get(name) for layer, name in objects
    }
    return object_figures(warehouse, amounts_by_object)


def build_ingestion_report(
    warehouse: Warehouse, written: Collection[tuple[str, str]]
) -> DataFrame:
    """Report whether a streaming run found new files, what it wrote, and all current totals."""
    existing_objects = [
        key for key in layers.WAREHOUSE_OBJECTS if warehouse.exists(*key)
    ]
    inventory = (
        build_layer_inventory(warehouse, existing_objects).collect()
        if existing_objects
        else []
    )
    totals = {row[:2]: row[2:] for row in inventory}
    triggered = BRONZE in dict(written)
    rows = [
        (*key, triggered, key in written, *totals.get(key, (0, None)))
        for key in layers.WAREHOUSE_OBJECTS
    ]
    schema = """
        layer string, object_name string, fired boolean, written boolean, row_count bigint,
        control_total double
    """
    return create_report_df(warehouse.spark, rows, schema)


def build_gold_inventory(warehouse: Warehouse) -> DataFrame:
    """Report each gold object's row count and the total of its primary measure."""
    amounts = {
        (GOLD, layers.SECURE_CUSTOMERS): None,
        (GOLD, layers.FACT_TABLE): "amount",
        (GOLD, layers.REGION_MART): "net_flow",
        (GOLD, layers.CUSTOMER_MART): "total_inflow",
        (GOLD, layers.DORMANCY_MART): F.when(
            F.col("activity_flag") != ACTIVE, F.col("balance")
        ),
    }
    return object_figures(warehouse, amounts).drop("layer")


def _count_bronze_rows(warehouse: Warehouse) -> dict[str, int | None]:
    """Count the rows in each entity's bronze table, returning None for missing tables."""
    counts = dict.fromkeys(entity.name for entity in ENTITIES)
    existing = {
        (BRONZE, name): None
        for name in counts
        if warehouse.table(BRONZE, name).exists()
    }
    totals = object_figures(warehouse, existing).collect() if existing else []
    return counts | {row.object_name: row.row_count for row in totals}


def build_bronze_load_report(
    warehouse: Warehouse, results: Mapping[str, MergeResult]
) -> DataFrame:
    """Report each entity's merge metrics and table row count after a bronze load."""
    row_counts = _count_bronze_rows(warehouse)
    rows = [
        (
            name,
            load.source_rows,
            load.rejected,
            load.inserted,
            load.updated,
            row_counts[name],
        )
        for name, load in results.items()
    ]
    schema = """
        entity string, source_rows bigint, rejected_rows bigint, inserted_rows bigint,
        replaced_rows bigint, table_rows bigint
    """
    return create_report_df(warehouse.spark, rows, schema)


def build_bronze_status_report(
    warehouse: Warehouse, failure: StepsFailedError | None
) -> DataFrame:
    """Report each entity's bronze load status, given the error the load raised, if any."""
    errors = {
        name: summarize_error(error)
        for name, error in (failure.errors if failure else {}).items()
    }
    rows = [
        (
            name,
            "FAILED" if name in errors else "OK",
            count,
            bool(errors),
            errors.get(name),
        )
        for name, count in _count_bronze_rows(warehouse).items()
    ]
    schema = """
        entity string, status string, table_rows bigint, run_failed boolean, error_message string
    """
    return create_report_df(warehouse.spark, rows, schema)


def count_arrivals_by_month(warehouse: Warehouse) -> DataFrame:
    """Count rows, ids and records by arrival month to show duplicates in append-only bronze."""
    arrival_dfs = {
        entity.name: warehouse.read(BRONZE, entity.name).select(
            F.col(entity.key).alias("id"),
            utc_month("landed_at").alias("landed_month"),
            "record_no",
        )
        for entity in ENTITIES
    }
    by_month = union_labelled("entity", arrival_dfs).groupBy("entity", "landed_month")
    return by_month.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.isnull("id")).alias("null_id_rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_distinct("record_no").alias("distinct_records"),
    )


def build_cleaning_report(warehouse: Warehouse) -> DataFrame:
    """Count each entity's bronze rows, silver rows, rows needing normalization and null dates."""

    def compute_counts(entity: Entity) -> DataFrame:
        bronze_df = warehouse.read(BRONZE, entity.name).select(
            F.lit(True).alias("bronze_rows"), entity.is_untidy().alias("cleaned_rows")
        )
        has_null_date = F.isnull(entity.dated_by) if entity.dated_by else F.lit(False)
        silver_df = warehouse.read(SILVER, entity.name).select(
            F.lit(True).alias("silver_rows"), has_null_date.alias("undated_rows")
        )
        flags = ("bronze_rows", "silver_rows", "cleaned_rows", "undated_rows")
        combined_df = bronze_df.unionByName(silver_df, allowMissingColumns=True)
        return combined_df.agg(*[F.count_if(flag).alias(flag) for flag in flags])

    return union_labelled(
        "entity", {entity.name: compute_counts(entity) for entity in ENTITIES}
    )


def build_quality_rule_report(warehouse: Warehouse) -> DataFrame:
    """Report cumulative pass and fail counts per quality rule for the streamed silver tables."""
    tables = {entity.name: warehouse.table(SILVER, entity.name) for entity in ENTITIES}
    rows = [
        (name, *rule_metrics, table.version().rows)
        for name, table in tables.items()
        for rule_metrics in rule_counts(table)
    ]
    schema = """
        entity string, rule_name string, action string, passed_rows bigint, failed_rows bigint,
        written_rows bigint
    """
    return create_report_df(warehouse.spark, rows, schema)
