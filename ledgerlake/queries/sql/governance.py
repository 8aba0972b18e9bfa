"""Expected results of `ledgerlake.queries.governance`."""

from ledgerlake.queries.sql.common import BANK_CTES, normalize_text, total
from ledgerlake.queries.sql.gold import (
    MASKED_ADDRESS,
    MASKED_EMAIL,
    MASKED_PHONE,
    MASKED_SSN,
    SECURE_CTE,
)

_CALLERS_CTE = """
    callers(principal) AS (
        SELECT unnest(['auditor', 'helpdesk', 'analyst', 'visitor']) || '@bank.example')
"""

MASK_FUNCTIONS = f"""
WITH {BANK_CTES}
SELECT account_id, '********' || account_number[-4:] AS masked_account,
    {MASKED_SSN} AS masked_ssn, {MASKED_PHONE} AS masked_phone, {MASKED_EMAIL} AS masked_email,
    {MASKED_ADDRESS} AS masked_address
FROM raw_accounts LEFT JOIN raw_customers USING (customer_id)
"""

ROW_FILTERED_CUSTOMERS = f"""
WITH {BANK_CTES}, {_CALLERS_CTE}
SELECT DISTINCT principal, customer_id, customers.state, signup_date
FROM callers JOIN access_grants USING (principal)
JOIN customers ON {normalize_text("access_grants.state")} IN ('*', customers.state)
"""

COLUMN_MASKS_BY_ROLE = f"""
WITH {BANK_CTES}, {_CALLERS_CTE},
rules AS (
    SELECT principal, coalesce(['clear', 'partial', 'hash'][
        min(list_position(['compliance', 'support', 'analyst'], role_name))], 'hidden') AS mask_rule
    FROM callers LEFT JOIN access_grants USING (principal) GROUP BY ALL)
SELECT caller.principal, customer_id, caller.mask_rule,
    CASE caller.mask_rule WHEN 'clear' THEN ssn WHEN 'partial' THEN {MASKED_SSN}
        WHEN 'hash' THEN sha256(ssn) END AS ssn,
    CASE caller.mask_rule WHEN 'clear' THEN phone WHEN 'partial' THEN {MASKED_PHONE}
        WHEN 'hash' THEN sha256(phone) END AS phone
FROM (SELECT *, unnest((SELECT list(rules) FROM rules)) AS caller FROM raw_customers)
"""

PROTECTED_TABLE_SQL = " UNION ALL ".join(f"""(
    WITH access_grants AS (FROM main.access_grants WHERE {grant_filter}),
    visible AS ({ROW_FILTERED_CUSTOMERS}), masked AS ({COLUMN_MASKS_BY_ROLE}), {BANK_CTES}
    SELECT {round_no} AS round_no, principal, state, count(DISTINCT customer_id) AS customer_count,
        count(account_id) AS account_count, {total("balance")} AS total_balance,
        count(DISTINCT ssn) AS distinct_ssn, min(phone) AS least_phone
    FROM visible JOIN masked USING (principal, customer_id) LEFT JOIN accounts USING (customer_id)
    GROUP BY principal, state
    )""" for round_no, grant_filter in ((1, "true"), (2, "role_name != 'compliance'")))

ROW_FILTERED_FACT_TOTALS = f"""
WITH {BANK_CTES},
scopes AS (SELECT principal, list({normalize_text("state")}) AS states FROM access_grants GROUP BY ALL)
SELECT principal, count(transaction_id) AS visible_transactions,
    count(DISTINCT customer_id) AS visible_customers, {total("amount")} AS net_flow
FROM scopes LEFT JOIN fact ON list_contains(states, '*') OR list_contains(states, customer_state)
GROUP BY principal
"""

PII_LEAKAGE_CHECK = f"""
WITH {BANK_CTES}, {SECURE_CTE},
shown AS (
    SELECT 'silver_customers' AS object_name, customer_id, ssn, email, phone FROM customers
    UNION ALL SELECT 'customers_secure', customer_id, ssn, email, phone FROM secure)
SELECT object_name,
    count() FILTER (NOT starts_with(ssn, 'XXX-XX-')) AS unmasked_ssn_count,
    count() FILTER (NOT contains(email, '***@')) AS unmasked_email_count,
    count() FILTER (NOT starts_with(phone, '(***)')) AS unmasked_phone_count,
    3 * count(customer_id) - count(ssn) - count(email) - count(phone) AS null_values,
    count(customer_id) AS total_rows_checked,
    unmasked_ssn_count + unmasked_email_count + unmasked_phone_count = 0 AS passed
FROM (VALUES ('silver_customers'), ('customers_secure')) objects(object_name)
LEFT JOIN shown USING (object_name) GROUP BY object_name
"""
