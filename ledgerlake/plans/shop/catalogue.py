"""Product catalogue change feed, data quality gate, summaries and exports."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerlake.functions.text import upper_or_unknown, upper_trimmed
from ledgerlake.functions.times import stamped, utc_date
from ledgerlake.operators.changes import DELETED, ChangeFeed, get_latest_changes
from ledgerlake.operators.rules import DROP, FAIL, Rule, expect_all
from ledgerlake.operators.skew import repartition_with_salt
from ledgerlake.plans.monitoring import alert
from ledgerlake.session import create_report_df
from ledgerlake.streaming.cdc import filter_insert_only_commits
from ledgerlake.streaming.flows import Flow, append_flow
from ledgerlake.tables.guarded import RuleViolation
from ledgerlake.tables.history import purge
from ledgerlake.tables.merge import MergeSpec, MergeResult, upsert
from ledgerlake.tables.table import Table

logger = logging.getLogger(__name__)

_EXPORT_DIGEST_PROPERTY = "export.digest"

PRODUCT_FEED = ChangeFeed(
    keys=["product_id"],
    sequence=["process_date", "change_id"],
    values=["product_name", "category", "price"],
    delete_when="operation = 'DELETE'",
)

PRODUCT_RULES = (
    *expect_all(
        {"price_positive": "price > 0", "category_not_null": "category IS NOT NULL"}
    ),
    Rule("product_id_not_null", "product_id IS NOT NULL", DROP),
    Rule("no_negative_price", "price IS NULL OR price >= 0", FAIL),
)


def quality_gate_flow(
    target: Table, products: DataFrame, skip_refused: bool = False
) -> Flow:
    """Append products validated by `PRODUCT_RULES`. Any negative price rejects the whole update."""
    return append_flow(
        target, "products", products, stamped, PRODUCT_RULES, skip_refused
    )


def run_quality_gate(target: Table, products: DataFrame) -> DataFrame:
    """Run the quality gate on new products and return the validation result for each rule.

    A rejected update is logged and quarantined without blocking later updates.
    """
    try:
        rule_counts, published = (
            quality_gate_flow(target, products, skip_refused=True).run() or [],
            True,
        )
    except RuleViolation as violation:
        logger.error("%s", violation)
        rule_counts, published = violation.counts, False
    row_count = target.version().rows if target.exists() else 0
    rows = [
        (name, action, failed, published, row_count)
        for name, action, _, failed in rule_counts
    ]
    schema = """
        rule_name string, action string, failed_rows bigint, published boolean, table_rows bigint
    """
    return create_report_df(target.spark, rows, schema)


def new_products_flow(target: Table, changes: DataFrame) -> Flow:
    """Append rows from the feed's insert-only commits, skipping all other commits entirely."""

    def prepare_inserts(batch: DataFrame) -> DataFrame:
        inserts = filter_insert_only_commits(
            batch, "commit_id", "operation = 'INSERT'", "change_id"
        )
        return (
            inserts.select(
                "change_id", "commit_id", *PRODUCT_FEED.keys, *PRODUCT_FEED.values
            )
            .distinct()
            .withColumns({"category": F.upper("category"), "flag": F.lit("processed")})
        )

    return append_flow(target, "changes", changes, prepare_inserts)


def apply_changes(products: Table, changes: DataFrame, batch_name: str) -> MergeResult:
    """Merge each product's latest insert, update or delete, in one commit per named batch."""
    latest_changes = get_latest_changes(changes, PRODUCT_FEED).drop(
        *PRODUCT_FEED.sequence
    )
    merge_spec = MergeSpec(
        PRODUCT_FEED.keys, delete_when=DELETED, omit=[DELETED], unique=True
    )
    return upsert(products, latest_changes, merge_spec, {"catalogue.batch": batch_name})


def classify_merge_outcomes(
    before: DataFrame, after: DataFrame, changes: DataFrame
) -> DataFrame:
    """Label each product after a merge with its `outcome`: `kept`, `updated` or `inserted`."""
    existing_keys = before.select("product_id", F.lit(True).alias("existed"))
    changed_keys = changes.select("product_id", F.lit(True).alias("changed")).distinct()
    outcome = (
        F.when(F.isnull("changed"), "kept")
        .when(F.col("existed"), "updated")
        .otherwise("inserted")
    )
    joined = after.join(existing_keys, "product_id", "left").join(
        changed_keys, "product_id", "left"
    )
    return joined.select(*after.columns, outcome.alias("outcome"))


def summarize_feed_activity(changes: DataFrame) -> DataFrame:
    """Summarize operation counts and late-arriving changes by date received.

    A change is late if it was received after its event date. Duplicate rows are counted once.
    """
    days_late = F.datediff(utc_date("received_at"), utc_date("process_date"))
    deduplicated = changes.select(
        "change_id",
        "operation",
        utc_date("received_at").alias("received_on"),
        F.greatest(days_late, F.lit(0)).alias("days_late"),
    ).distinct()
    return deduplicated.groupBy("received_on").agg(
        F.count(F.lit(1)).alias("changes"),
        *[
            F.count_if(F.col("operation") == operation).alias(f"{operation.lower()}s")
            for operation in ("INSERT", "UPDATE", "DELETE")
        ],
        F.count_if(F.col("days_late") > 0).alias("late_changes"),
        F.max("days_late").alias("max_days_late"),
    )


def category_summary(products: DataFrame) -> DataFrame:
    """Compute product count, average price and maximum price per trimmed, uppercased category."""
    return products.groupBy(upper_trimmed("category").alias("category")).agg(
        F.count(F.lit(1)).alias("product_count"),
        F.avg("price").alias("avg_price"),
        F.max("price").alias("max_price"),
    )


def evaluate_low_price_alert(
    products: DataFrame, threshold: float = 100.0
) -> DataFrame:
    """Return one row indicating whether the average product price is below `threshold`."""
    metrics = products.agg(
        F.count("price").alias("priced_products"), F.avg("price").alias("avg_price")
    )
    return alert(metrics, "avg_price", "<", threshold)


def export_by_category(export_table: Table, products: DataFrame) -> None:
    """Overwrite the export with products partitioned by category.

    A single write covers all categories: small ones produce one file each, and large ones are
    split across tasks. Rerunning with the same data leaves the export unchanged. Otherwise, the
    previous export is purged immediately: deleted if this run wrote it, or else listed for deletion.
    """
    normalized = products.withColumn("category", upper_or_unknown("category"))
    observation = Observation()
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38)")
    repartitioned = repartition_with_salt(normalized, ["category"], "product_id")
    observed = repartitioned.observe(
        observation, F.sum(row_hash).cast("string").alias("digest")
    )
    segment = export_table.stage(observed, folder_by="category")
    digest = observation.get.get("digest") or "empty"
    if digest == export_table.property(_EXPORT_DIGEST_PROPERTY):
        export_table.discard(segment)
    else:
        new_version = export_table.replace_segment(
            segment, {_EXPORT_DIGEST_PROPERTY: digest}
        )
        purge_cutoff = new_version.committed_at + timedelta.resolution
        purge(
            export_table,
            purge_cutoff,
            retention=timedelta(0),
            dry_run=False,
            force=True,
        )


def summarize_exported_categories(export_table: Table) -> DataFrame:
    """Return the record count and highest-priced product for each export partition."""
    partition_dir = F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias(
        "folder"
    )
    price_desc_key = F.struct(F.isnull("price"), -F.col("price"), "product_id")
    by_partition = export_table.read().groupBy(partition_dir, "category")
    return by_partition.agg(
        F.count(F.lit(1)).alias("record_count"),
        F.min_by("product_id", price_desc_key).alias("top_product_id"),
        F.max("price").alias("top_price"),
    ).drop("folder")
