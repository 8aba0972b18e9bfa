"""Expected results of `ledgerlake.queries.operations`."""

from ledgerlake.queries.sql.common import PRODUCTS_CTE, to_utc

COLUMN_STATISTICS = f"WITH {PRODUCTS_CTE} " + " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, count() AS row_count,
        count() - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
        min({numeric_expr})::DOUBLE AS min_number, max({numeric_expr})::DOUBLE AS max_number,
        min({text_expr})::VARCHAR AS min_text, max({text_expr})::VARCHAR AS max_text
    FROM catalogue
    """
    for column, numeric_expr, text_expr in (
        ("product_id", "product_id", "NULL"),
        ("category", "NULL", "category"),
        ("price", "price", "NULL"),
    )
)

FAILED_QUERY_HISTORY = f"""
SELECT executed_by,
    row_number() OVER (
        PARTITION BY executed_by ORDER BY start_time DESC, statement_id DESC)::INT AS list_position,
    statement_id, statement_text, {to_utc("start_time")} AS start_time, total_duration_ms,
    error_message
FROM query_history WHERE status = 'FAILED' AND executed_by IS NOT NULL QUALIFY list_position <= 20
"""
