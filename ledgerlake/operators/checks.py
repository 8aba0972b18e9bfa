"""Data quality checks. Each scans its input once and returns counts, never PII."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlake.functions.masking import is_unmasked
from ledgerlake.functions.money import money_sum
from ledgerlake.functions.text import is_blank
from ledgerlake.functions.times import days_until, utc_date
from ledgerlake.operators.joins import union_labelled
from ledgerlake.operators.latest import top_rows
from ledgerlake.session import create_report_df

PERSONAL_COLUMNS = ("ssn", "email", "phone")


class PersonalDataLeak(RuntimeError):
    """Raised when an object that must be masked returns unmasked values."""


def _count_rows_where(condition: Column) -> Column:
    """Count the rows matching `condition` by summing a pre-aggregated `count` column."""
    return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))


def _aggregate_per_table(
    tables: Mapping[str, DataFrame], *aggregates: Column
) -> DataFrame:
    """Compute `row_count` and `aggregates` per `table_name` in one stage.

    The tables must have compatible schemas. An uncounted placeholder row of nulls is added for
    each table so that empty tables are still reported.
    """
    unioned = union_labelled("table_name", tables).withColumn("_counts", F.lit(True))
    placeholders = create_report_df(
        unioned.sparkSession, [(name,) for name in tables], "table_name string"
    )
    padded = unioned.unionByName(placeholders.coalesce(1), allowMissingColumns=True)
    return padded.groupBy("table_name").agg(
        F.count("_counts").alias("row_count"), *aggregates
    )


def compute_control_totals(
    tables: Mapping[str, DataFrame], amount_columns: Mapping[str, Column | str | None]
) -> DataFrame:
    """Return each table's `row_count` and amount `control_total` for cross-layer reconciliation."""

    def select_amount(name: str) -> DataFrame:
        amount = amount_columns.get(name)
        return tables[name].select(
            F.lit(None).cast("double") if amount is None else amount
        )

    amount_dfs = {name: select_amount(name).toDF("amount") for name in tables}
    return _aggregate_per_table(amount_dfs, money_sum("amount").alias("control_total"))


def check_layer_parity(row_counts: DataFrame) -> DataFrame:
    """Pivot `row_count` by `layer` for each `entity` and report the first mismatch."""
    layer_counts = [
        F.max(F.when(F.col("layer") == layer, F.col("row_count"))).alias(layer)
        for layer in ("bronze", "silver", "gold")
    ]
    status = (
        F.when(~F.col("bronze").eqNullSafe(F.col("silver")), "BRONZE_SILVER_MISMATCH")
        .when(F.col("gold") != F.col("silver"), "SILVER_GOLD_MISMATCH")
        .otherwise("OK")
    )
    return row_counts.groupBy("entity").agg(*layer_counts).withColumn("status", status)


def freshness(
    tables: Mapping[str, DataFrame], timestamp_column: str, as_of: date
) -> DataFrame:
    """Report each table's last write time, ranked from the stalest. Empty tables come first."""
    timestamps = {name: df.select(timestamp_column) for name, df in tables.items()}
    report = _aggregate_per_table(
        timestamps, F.max(timestamp_column).alias("last_updated")
    ).drop("row_count")
    report = report.withColumn(
        "days_behind", days_until(as_of, utc_date("last_updated"))
    )
    stalest_first = [F.asc_nulls_first("last_updated"), F.asc("table_name")]
    return top_rows(report, stalest_first, len(tables), "list_position")


def count_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count missing values per column: nulls, plus blanks in string columns."""

    def build_counts(name: str) -> Column:
        is_string = isinstance(df.schema[name].dataType, StringType)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(is_blank(name) if is_string else F.isnull(name)).alias(
                "missing_rows"
            ),
            F.count(F.lit(1)).alias("total_rows"),
        )

    return df.agg(F.array(*map(build_counts, columns)).alias("counts")).select(
        F.inline("counts")
    )


def _count_children_per_key(
    children: DataFrame, parents: DataFrame, key: str
) -> DataFrame:
    """Count child rows per key before joining to parents, so a hot key contributes only one row."""
    parent_keys = parents.select(key).distinct().withColumn("_known", F.lit(True))
    return children.groupBy(key).count().join(parent_keys, key, "left")


def orphan_counts(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Count the child rows whose foreign `key` is null or has no matching parent."""
    is_orphan = F.isnull("_known")
    return _count_children_per_key(children, parents, key).agg(
        _count_rows_where(F.lit(True)).alias("child_rows"),
        _count_rows_where(is_orphan).alias("orphan_count"),
        _count_rows_where(F.isnull(key)).alias("null_references"),
        F.count_if(is_orphan & F.isnotnull(key)).alias("missing_parents"),
    )


def missing_parents(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return each referenced `parent_id` missing from `parents`, with its `orphan_count`."""
    unmatched = _count_children_per_key(
        children.dropna(subset=[key]), parents, key
    ).filter("_known IS NULL")
    return unmatched.select(
        F.col(key).alias("parent_id"), F.col("count").alias("orphan_count")
    )


def unmasked_values(df: DataFrame) -> DataFrame:
    """Count unmasked `ssn`, `email` and `phone` values. Nulls do not count as leaks."""
    leak_counts = {
        pii_type: F.count_if(is_unmasked(pii_type, pii_type))
        for pii_type in PERSONAL_COLUMNS
    }
    return df.agg(
        *[
            count.alias(f"unmasked_{pii_type}_count")
            for pii_type, count in leak_counts.items()
        ],
        sum(F.count_if(F.isnull(pii_type)) for pii_type in PERSONAL_COLUMNS).alias(
            "null_values"
        ),
        F.count(F.lit(1)).alias("total_rows_checked"),
        (sum(leak_counts.values()) == 0).alias("passed"),
    )


def check_text_quality(
    df: DataFrame, column: str, transforms: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Count the untrimmed, missing and distinct values of a text column under each transform.

    `transforms` is keyed by `form` name, such as raw or cleaned. Each transform is applied to the
    distinct values rather than to every row.
    """

    def build_counts(form: str) -> Column:
        text = transforms[form](column)
        return F.struct(
            F.lit(form).alias("form"),
            _count_rows_where(text != F.trim(text)).alias("dirty_whitespace"),
            _count_rows_where(text.isNull() | (text == "")).alias("null_or_empty"),
            F.count_distinct(text).alias("unique_values"),
            _count_rows_where(F.lit(True)).alias("total_rows"),
        )

    value_counts = df.groupBy(column).count()
    return value_counts.agg(
        F.array(*map(build_counts, transforms)).alias("counts")
    ).select(F.inline("counts"))
