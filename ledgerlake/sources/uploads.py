"""Parse untrusted CSV uploads, where each file has its own header and any line may be malformed.

Lines end with LF or CRLF, empty lines are ignored, and a file's first line is its header. A data
line is well-formed if its quoted fields are closed and it has as many fields as that header.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.csv_fields import field_named, parse_as, split_line
from ledgerlake.functions.text import quoted
from ledgerlake.operators.joins import all_of, lookup
from ledgerlake.operators.skew import KEY_ROWS
from ledgerlake.sources.files import SOURCE_FILE, get_first_lines, read_lines
from ledgerlake.storage import pin

_INFERRED_TYPES = {
    "bigint": "integer_count",
    "double": "number_count",
    "timestamp": "time_count",
}


def read_upload_lines(
    spark: SparkSession, source: str | Sequence[str], temp_dir: str | None = None
) -> DataFrame:
    """Read every non-empty line from a folder or a list of file URLs.

    Each row has its `SOURCE_FILE`, that file's `header` names, the raw `line`, `is_header`, and
    the unquoted `fields`, which are null for malformed lines. Files of any size are split across
    tasks by line. Headers are materialized first, under `temp_dir` if given.
    """
    return read_uploads(spark, source, temp_dir)[1]


def read_uploads(
    spark: SparkSession, source: str | Sequence[str], temp_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return each file's materialized `header` and the lines described in `read_upload_lines`."""
    lines_df = read_lines(spark, source, recursiveFileLookup=True)
    first_lines_df = get_first_lines(lines_df, F.count(F.lit(1)).alias(KEY_ROWS))
    # Materialized headers have a known size, so a small set can be joined without a shuffle.
    headers_df = pin(
        first_lines_df.withColumn("header", split_line(F.col("first_line"))), temp_dir
    )
    joined_df = lookup(
        lines_df, headers_df, [SOURCE_FILE], row_id="line", counts=headers_df
    )
    # A data line may duplicate the header. The lines are identical, so any one can be the header.
    is_candidate = F.expr("block = first_block AND line = first_line")
    is_first = F.row_number().over(Window.partitionBy(SOURCE_FILE).orderBy("line")) == 1
    candidates_df = joined_df.filter(is_candidate).withColumn("is_header", is_first)
    data_lines_df = joined_df.filter(~is_candidate).withColumn(
        "is_header", F.lit(False)
    )
    flagged_df = data_lines_df.unionByName(candidates_df)
    # The explode prevents Spark from inlining the split into every downstream filter.
    split_df = flagged_df.withColumn(
        "fields", F.explode(F.array(split_line(F.col("line"))))
    )
    fields = F.when(F.array_size("fields") == F.array_size("header"), F.col("fields"))
    columns = [SOURCE_FILE, "header", "line", "is_header", fields.alias("fields")]
    return headers_df.select("header"), split_df.select(*columns)


def filter_well_formed(lines_df: DataFrame) -> DataFrame:
    """Return the well-formed data lines, excluding headers."""
    return lines_df.filter("NOT is_header AND fields IS NOT NULL")


def parse_typed_rows(lines_df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Parse each data line into the columns in `column_types`, matched by header name.

    A line that is not well-formed, or has a field that cannot be parsed as its type, is flagged
    `is_malformed`. Its text is kept in `raw_line` and its typed columns are null.
    """
    temp_cols = {name: f"_field_{index}" for index, name in enumerate(column_types)}
    raw_df = lines_df.filter("NOT is_header").withColumns(
        {temp_col: field_named(name) for name, temp_col in temp_cols.items()}
    )
    values = {
        name: parse_as(F.col(temp_col), column_types[name])
        for name, temp_col in temp_cols.items()
    }
    matches_schema = all_of(
        F.isnull(temp_cols[name]) | value.isNotNull() for name, value in values.items()
    )
    is_malformed = F.col("is_malformed")
    return raw_df.withColumn(
        "is_malformed", F.isnull("fields") | ~matches_schema
    ).select(
        SOURCE_FILE,
        *[F.when(~is_malformed, value).alias(name) for name, value in values.items()],
        is_malformed,
        F.when(is_malformed, F.col("line")).alias("raw_line"),
    )


def infer_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column, with supporting counts."""
    cells_df = (
        lines_df.filter("fields IS NOT NULL")
        .select("*", F.posexplode("header").alias("position", "column_name"))
        .filter(
            "column_name != '' AND array_position(header, column_name) = position + 1"
        )
        .select(
            "column_name",
            "is_header",
            F.expr("if(is_header, NULL, nullif(fields[position], '')) AS text"),
        )
    )
    stats_df = cells_df.groupBy("column_name").agg(
        F.count_if("is_header").alias("file_count"),
        F.count("text").alias("value_count"),
        *[
            F.count(parse_as(F.col("text"), data_type)).alias(count_col)
            for data_type, count_col in _INFERRED_TYPES.items()
        ],
    )
    candidate_types = [
        F.when(
            F.expr(f"value_count > 0 AND {quoted(count_col)} = value_count"), data_type
        )
        for data_type, count_col in _INFERRED_TYPES.items()
    ]
    inferred_type = F.coalesce(*candidate_types, F.lit("string")).alias("inferred_type")
    return stats_df.select("column_name", inferred_type, *stats_df.columns[1:])


def collect_column_types(types_df: DataFrame) -> dict[str, str]:
    """Collect fresh or stored `infer_types` output into the mapping `parse_typed_rows` expects."""
    return dict(
        types_df.select("column_name", "inferred_type").orderBy("column_name").collect()
    )
