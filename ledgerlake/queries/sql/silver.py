"""Expected results of `ledgerlake.queries.silver`."""

from ledgerlake.queries.sql.common import BANK_CTES

SILVER_CUSTOMERS = f"WITH {BANK_CTES} SELECT * FROM customers"

SILVER_ACCOUNTS = f"WITH {BANK_CTES} SELECT * FROM accounts"

SILVER_BRANCHES = f"WITH {BANK_CTES} SELECT * FROM branches"

SILVER_TRANSACTIONS = f"WITH {BANK_CTES} SELECT * FROM transactions"


def _build_cleaning_report_query(
    entity: str, key: str, null_date_filter: str, *text_columns: str
) -> str:
    changed_filter = " OR ".join(
        f"raw.{col} IS DISTINCT FROM clean.{col}" for col in text_columns
    )
    return f"""
    SELECT '{entity}' AS entity, count(raw.{key}) AS bronze_rows, count(clean.{key}) AS silver_rows,
        count() FILTER ({changed_filter}) AS cleaned_rows, count() FILTER ({null_date_filter}) AS undated_rows
    FROM raw_{entity} raw FULL JOIN {entity} clean ON raw.{key} = clean.{key}
    """


_CLEANING_REPORT_QUERIES = [
    _build_cleaning_report_query(
        "customers",
        "customer_id",
        "clean.date_of_birth IS NULL",
        *("first_name", "last_name", "email", "city", "state"),
    ),
    _build_cleaning_report_query(
        "accounts", "account_id", "clean.open_date IS NULL", "account_type", "status"
    ),
    _build_cleaning_report_query(
        "branches", "branch_id", "false", "branch_name", "city", "state", "region"
    ),
    _build_cleaning_report_query(
        "transactions",
        "transaction_id",
        "clean.transaction_date IS NULL",
        *("transaction_type", "channel", "merchant"),
    ),
]

SILVER_BATCH_BUILD = f"WITH {BANK_CTES} {' UNION ALL '.join(_CLEANING_REPORT_QUERIES)}"
