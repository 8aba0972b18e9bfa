"""Expected results of `ledgerlake.queries.quality`."""

from ledgerlake.queries.sql.common import (
    BANK_CTES,
    BOOKINGS_CTES,
    PRIMARY_KEYS,
    RULES,
    TODAY,
    current,
    to_utc,
)

DIAGNOSTICS_RUN = f"""
WITH {BANK_CTES}
SELECT *, findings = 0 AS passed FROM (
    SELECT unnest(['missing_objects', 'parity_mismatches', 'unmasked_values']) AS check_name,
        0::BIGINT AS findings
    UNION ALL SELECT 'blank_email', count() FROM customers WHERE coalesce(email, '') = ''
    UNION ALL SELECT 'blank_ssn', count() FROM customers WHERE coalesce(trim(ssn, ' '), '') = ''
    UNION ALL SELECT 'null_account_customer', count() - count(customer_id) FROM accounts
    UNION ALL SELECT 'null_balance', count() - count(balance) FROM accounts
    UNION ALL SELECT 'null_transaction_account', count() - count(account_id) FROM transactions
    UNION ALL SELECT 'null_amount', count() - count(amount) FROM transactions
    UNION ALL SELECT 'orphan_accounts', count() FROM holdings
        WHERE customer_id IS NULL OR branch_id IS NULL
    UNION ALL SELECT 'orphan_transactions', count() - count(account_id) FROM fact)
"""

_LAST_ARRIVALS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, {to_utc('max(landed_at)')} AS last_updated FROM {name}"
    for name in (*[f"bank_{entity}" for entity in PRIMARY_KEYS], "products")
)

TABLE_FRESHNESS = f"""
SELECT *, ({TODAY} - last_updated::DATE)::INT AS days_behind,
    row_number() OVER (ORDER BY last_updated NULLS FIRST, table_name)::INT AS list_position
FROM ({_LAST_ARRIVALS})
"""

_CRITICAL_COLUMNS = {
    "customers": ("customer_id", "email", "ssn"),
    "accounts": ("account_id", "customer_id", "balance"),
    "transactions": ("transaction_id", "account_id", "amount"),
}

CRITICAL_NULL_CHECKS = f"WITH {BANK_CTES} " + " UNION ALL ".join(f"""
    SELECT '{entity}' AS entity, '{column}' AS column_name,
        count() - count(nullif(trim({column}::VARCHAR, ' '), '')) AS missing_rows,
        count() AS total_rows
    FROM (FROM raw_{entity} UNION FROM bank_{entity} WHERE {columns[0]} IS NULL)
    """ for entity, columns in _CRITICAL_COLUMNS.items() for column in columns)

_RELATIONSHIPS = (
    ("accounts", "customers", "customer_id"),
    ("accounts", "branches", "branch_id"),
    ("transactions", "accounts", "account_id"),
)

REFERENTIAL_INTEGRITY = f"WITH {BANK_CTES} " + " UNION ALL ".join(f"""
    SELECT '{child} -> {parent}' AS relationship, count() AS child_rows,
        count() - count(parent.{key}) AS orphan_count,
        count() - count(child.{key}) AS null_references,
        count(DISTINCT child.{key}) - count(DISTINCT parent.{key}) AS missing_parents
    FROM raw_{child} child LEFT JOIN raw_{parent} parent ON child.{key} = parent.{key}
    """ for child, parent, key in _RELATIONSHIPS)

MISSING_PARENT_LIST = f"WITH {BANK_CTES} " + " UNION ALL ".join(f"""
    SELECT '{child} -> {parent}' AS relationship, {key} AS parent_id, count() AS orphan_count
    FROM raw_{child} ANTI JOIN raw_{parent} USING ({key}) WHERE {key} IS NOT NULL GROUP BY {key}
    """ for child, parent, key in _RELATIONSHIPS)

RULE_VIOLATIONS = " UNION ".join(f"""
    SELECT '{entity}' AS entity, '{name}' AS rule_name, '{action}' AS action,
        {PRIMARY_KEYS[entity]} AS record_id, {to_utc("landed_at")} AS landed_at, record_no
    FROM bank_{entity} WHERE ({condition}) IS NOT TRUE
    """ for entity, name, action, condition in RULES)

BUS_PAYLOAD_FIELDS = f"""
WITH {BOOKINGS_CTES},
fields AS (SELECT received_at, key, type, value FROM documents, json_each(document))
SELECT key AS field_name,
    CASE WHEN type LIKE '%BIGINT' AND try_cast(value AS BIGINT) IS NOT NULL THEN 'integer'
        WHEN type IN ('UBIGINT', 'DOUBLE') THEN 'number' WHEN type = 'VARCHAR' THEN 'string'
        ELSE lower(type) END AS json_type,
    count() AS message_count, {to_utc("min(received_at)")} AS first_seen,
    {to_utc("max(received_at)")} AS last_seen
FROM fields GROUP BY 1, 2
"""

MERCHANT_QUALITY = f"WITH {BANK_CTES} " + " UNION ALL ".join(
    f"""
    SELECT '{layer}' AS layer,
        count() FILTER (merchant[1] = ' ' OR merchant[-1] = ' ') AS dirty_whitespace,
        count() - count(nullif(merchant, '')) AS null_or_empty,
        count(DISTINCT merchant) AS unique_merchants, count() AS total_rows
    FROM {table}
    """ for layer, table in (("bronze", "raw_transactions"), ("silver", "transactions"))
)


def _fact(transactions: str, accounts: str) -> str:
    return f"""
    SELECT transaction_id, account.account_id, customer_id, amount
    FROM ({current(transactions, "transaction_id")}) booking
    LEFT JOIN ({current(accounts, "account_id")}) account ON booking.account_id = account.account_id
    """


VALID_TRANSACTIONS = "(FROM bank_transactions WHERE account_id IS NOT NULL)"
VALID_ACCOUNTS = "(FROM bank_accounts WHERE customer_id IS NOT NULL)"

BATCH_STREAM_RECONCILIATION = f"""
SELECT batch.transaction_id,
    if(stream.transaction_id IS NULL, 'MISSING_IN_STREAM', 'VALUES_DIFFER') AS difference,
    batch.account_id AS batch_account_id, stream.account_id AS stream_account_id,
    batch.customer_id AS batch_customer_id, stream.customer_id AS stream_customer_id,
    batch.amount AS batch_amount, stream.amount AS stream_amount
FROM ({_fact("bank_transactions", "bank_accounts")}) batch
LEFT JOIN ({_fact(VALID_TRANSACTIONS, VALID_ACCOUNTS)}) stream
    ON batch.transaction_id = stream.transaction_id
WHERE batch IS DISTINCT FROM stream
"""
