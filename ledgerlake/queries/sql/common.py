"""SQL expressions and CTEs shared by the reference queries."""

TODAY = "DATE '2026-05-01'"

PRIMARY_KEYS = {
    "customers": "customer_id",
    "accounts": "account_id",
    "branches": "branch_id",
    "transactions": "transaction_id",
}

# The streaming job's quality rules: (entity, name, action, predicate on raw rows).
RULES = (
    ("customers", "valid_customer_id", "drop", "customer_id IS NOT NULL"),
    ("customers", "valid_email_format", "warn", "'@' IN email"),
    ("accounts", "valid_account_id", "drop", "account_id IS NOT NULL"),
    ("accounts", "valid_customer_fk", "drop", "customer_id IS NOT NULL"),
    (
        "accounts",
        "non_negative_balance",
        "warn",
        "balance >= 0 OR account_type ~ '(?i) *credit *'",
    ),
    ("branches", "valid_branch_id", "drop", "branch_id IS NOT NULL"),
    ("transactions", "valid_transaction_id", "drop", "transaction_id IS NOT NULL"),
    ("transactions", "valid_account_fk", "drop", "account_id IS NOT NULL"),
    ("transactions", "non_zero_amount", "warn", "amount != 0"),
)

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?)?"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def is_before(timestamp: str, cutoff_date: str) -> str:
    return f"{timestamp} < TIMESTAMPTZ '{cutoff_date} 00:00:00+00'"


def parse_timestamp(text: str) -> str:
    """Return SQL that parses `text` as a UTC timestamp, yielding null if it is invalid."""
    offset = rf"regexp_extract(trim({text}, ' '), '[+-]\d\d:\d\d$')"
    local_time = rf"regexp_replace(trim({text}, ' '), '(Z|[+-]\d\d:\d\d)$', '')"
    offset_minutes = f"try_cast({offset}[1:3] AS INT) * 60 + try_cast({offset}[1] || {offset}[5:6] AS INT)"
    return f"""CASE WHEN regexp_full_match(trim({text}, ' '), '{_TIMESTAMP_PATTERN}')
        THEN try_cast({local_time} AS TIMESTAMP) - to_minutes(coalesce({offset_minutes}, 0)) END"""


def normalize_text(text: str) -> str:
    return f"upper(trim({text}, ' '))"


def total(amount: str) -> str:
    return f"sum(({amount})::DECIMAL(30, 2))::DOUBLE"


def current(relation: str, key: str) -> str:
    return f"""SELECT * FROM {relation} WHERE {key} IS NOT NULL QUALIFY
        row_number() OVER (PARTITION BY {key} ORDER BY landed_at DESC, record_no DESC) = 1"""


def classify_activity(last_txn_date: str) -> str:
    return f"""CASE WHEN {TODAY} - {last_txn_date}::DATE <= 90 THEN 'ACTIVE'
        WHEN {TODAY} - {last_txn_date}::DATE <= 180 THEN 'AT_RISK'
        WHEN {last_txn_date} IS NOT NULL THEN 'DORMANT' ELSE 'NEVER_USED' END"""


def bank(
    customers: str = "bank_customers",
    accounts: str = "bank_accounts",
    branches: str = "bank_branches",
    transactions: str = "bank_transactions",
) -> str:
    """Build the bank's raw, silver and gold CTEs from the given source relations."""
    return f"""
    raw_customers AS ({current(customers, "customer_id")}),
    raw_accounts AS ({current(accounts, "account_id")}),
    raw_branches AS ({current(branches, "branch_id")}),
    raw_transactions AS ({current(transactions, "transaction_id")}),
    customers AS (
        SELECT *, concat_ws(' ', first_name, last_name) AS full_name,
            string_split(email, '@')[2] AS email_domain,
            floor(({TODAY} - date_of_birth) / 365.25)::INT AS age
        FROM (
            SELECT * EXCLUDE (landed_at, record_no) REPLACE (
                {normalize_text("first_name")} AS first_name, {normalize_text("last_name")} AS last_name,
                {normalize_text("city")} AS city, {normalize_text("state")} AS state, lower(trim(email, ' ')) AS email)
            FROM raw_customers)),
    accounts AS (
        SELECT * EXCLUDE (landed_at, record_no)
                REPLACE ({normalize_text("account_type")} AS account_type, {normalize_text("status")} AS status),
            ({TODAY} - open_date)::INT AS account_age_days,
            {normalize_text("status")} IS NOT DISTINCT FROM 'ACTIVE' AS is_active
        FROM raw_accounts),
    branches AS (
        SELECT branch_id, {normalize_text("branch_name")} AS branch_name, {normalize_text("city")} AS city,
            {normalize_text("state")} AS state, {normalize_text("region")} AS region, open_date
        FROM raw_branches),
    arrivals AS (
        SELECT transaction_id, account_id, booked_at AS transaction_date,
            {normalize_text("transaction_type")} AS transaction_type, amount,
            coalesce(nullif({normalize_text("merchant")}, ''), 'UNKNOWN') AS merchant,
            {normalize_text("channel")} AS channel, description, (amount > 0) IS TRUE AS is_credit,
            strftime(booked_at, '%Y-%m') AS txn_year_month, record_no, landed_at
        FROM (SELECT *, {parse_timestamp("transaction_date")} AS booked_at FROM {transactions})),
    transactions AS (
        SELECT * EXCLUDE (landed_at, record_no) FROM ({current("arrivals", "transaction_id")})),
    holdings AS (
        SELECT account_id, '********' || account_number[-4:] AS account_number_masked,
            account_type, status AS account_status, is_active AS account_is_active,
            customers.customer_id, full_name AS customer_name,
            email_domain AS customer_email_domain, age AS customer_age,
            customers.state AS customer_state, branches.branch_id, branch_name,
            region AS branch_region, branches.state AS branch_state
        FROM accounts LEFT JOIN customers USING (customer_id) LEFT JOIN branches USING (branch_id)),
    fact AS (
        SELECT transaction_id, transaction_date, txn_year_month, transaction_type, amount,
            is_credit, merchant, channel, description, holdings.*
        FROM transactions LEFT JOIN holdings ON transactions.account_id = holdings.account_id),
    flows AS (
        SELECT *, greatest(amount, 0) AS money_in, amount - greatest(amount, 0) AS money_out
        FROM fact),
    regions AS (
        SELECT branch_region, count(DISTINCT customer_id) AS unique_customers,
            count(DISTINCT account_id) AS unique_accounts, count() AS total_transactions,
            {total("money_in")} AS total_credits, {total("money_out")} AS total_debits,
            round(sum(amount::DECIMAL(30, 2) * 100) / count(amount)) / 100 AS avg_txn_amount,
            {total("amount")} AS net_flow
        FROM flows GROUP BY ALL HAVING branch_region IS NOT NULL),
    lifetime AS (
        SELECT customer_id, customer_name, customer_state, customer_age,
            count(DISTINCT account_id) AS account_count, count() AS total_transactions,
            {total("amount")} AS net_balance_change, {total("money_in")} AS total_inflow,
            {total("-money_out")} AS total_outflow,
            min(transaction_date) AS first_transaction_date,
            max(transaction_date) AS last_transaction_date,
            (max(transaction_date)::DATE - min(transaction_date)::DATE)::INT AS days_active
        FROM flows GROUP BY ALL HAVING customer_id IS NOT NULL),
    alerts AS (
        SELECT account_id, customer_id, full_name AS customer_name, account_type, status, balance,
            last_txn_date, ({TODAY} - last_txn_date::DATE)::INT AS days_since_last_txn,
            {classify_activity("last_txn_date")} AS activity_flag
        FROM accounts LEFT JOIN customers USING (customer_id) LEFT JOIN (
            SELECT account_id, max(transaction_date) AS last_txn_date FROM transactions GROUP BY ALL
        ) USING (account_id))
    """


BANK_CTES = bank()

PRODUCTS_CTE = f"catalogue AS ({current('products', 'product_id')})"


def select_latest_changes(condition: str = "true") -> str:
    return f"""SELECT * FROM product_changes WHERE {condition} QUALIFY row_number()
        OVER (PARTITION BY product_id ORDER BY process_date DESC, change_id DESC) = 1"""


def product_history(tracked_columns: str) -> str:
    """Return SQL for SCD Type 2 product history, versioned on changes to `tracked_columns`."""
    return f"""
    WITH moments AS (
        SELECT *, if(operation = 'DELETE', 'deleted', to_json(row({tracked_columns}))::VARCHAR) AS state
        FROM product_changes QUALIFY
            row_number() OVER (PARTITION BY product_id, process_date ORDER BY change_id DESC) = 1),
    marked AS (
        SELECT *, state IS DISTINCT FROM lag(state) OVER timeline AS opens
        FROM moments WINDOW timeline AS (PARTITION BY product_id ORDER BY process_date)),
    numbered AS (
        SELECT *, sum(opens::INT) OVER (PARTITION BY product_id ORDER BY process_date) AS version
        FROM marked),
    versions AS (
        SELECT product_id, state, min(process_date) AS start_at,
            lead(min(process_date)) OVER (PARTITION BY product_id ORDER BY version) AS end_at,
            last(COLUMNS(['product_name', 'category', 'price']) ORDER BY process_date)
        FROM numbered GROUP BY product_id, version, state)
    SELECT product_id, {to_utc("start_at")} AS start_at, {to_utc("end_at")} AS end_at,
        product_name, category, price
    FROM versions WHERE state != 'deleted'
    """


def _extract_json_field(path: str, json_types: str, column_type: str) -> str:
    return f"""CASE WHEN json_type(document, '$.{path}') IN ({json_types})
        THEN try_cast(json_extract_string(document, '$.{path}') AS {column_type}) END"""


_TEXT = "'VARCHAR'"
_INTEGER = "'BIGINT', 'UBIGINT'"
_JSON_NUMBER_TYPES = f"{_INTEGER}, 'DOUBLE'"

BOOKINGS_CTES = f"""
    documents AS MATERIALIZED (
        SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*[{{]')
            THEN payload END AS document
        FROM bus_messages),
    bookings AS (
        SELECT message_id, message_key, received_at, document IS NULL AS is_malformed,
            {_extract_json_field("transaction_id", _INTEGER, "BIGINT")} AS transaction_id,
            {_extract_json_field("account_id", _INTEGER, "BIGINT")} AS account_id,
            {parse_timestamp("time_text")} AS event_time,
            {_extract_json_field("amount", _JSON_NUMBER_TYPES, "DOUBLE")} AS amount,
            {_extract_json_field("merchant", _TEXT, "VARCHAR")} AS merchant,
            {_extract_json_field("channel", _TEXT, "VARCHAR")} AS channel,
            {_extract_json_field("currency", _TEXT, "VARCHAR")} AS currency,
            {_extract_json_field("device.kind", _TEXT, "VARCHAR")} AS device_kind, payload
        FROM (SELECT *, {_extract_json_field("event_time", _TEXT, "VARCHAR")} AS time_text FROM documents))
"""
