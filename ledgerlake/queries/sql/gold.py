"""Expected results of `ledgerlake.queries.gold`."""

from ledgerlake.queries.sql.common import BANK_CTES, total

MASKED_EMAIL = "email[:2] || '***@' || string_split(email, '@')[2]"
MASKED_PHONE = "'(***) ***-' || phone[-4:]"
MASKED_SSN = "'XXX-XX-' || ssn[-4:]"
MASKED_ADDRESS = "regexp_replace(address, '^[0-9]+[[:space:]]+', '')"

SECURE_CTE = f"""
    secure AS (
        SELECT customer_id, full_name, {MASKED_EMAIL} AS email, {MASKED_PHONE} AS phone,
            {MASKED_SSN} AS ssn, year(date_of_birth)::INT AS birth_year,
            {MASKED_ADDRESS} AS address, city, state, zip_code, email_domain, age, signup_date
        FROM customers)
"""

CUSTOMERS_SECURE = f"WITH {BANK_CTES}, {SECURE_CTE} SELECT * FROM secure"

TRANSACTIONS_ENRICHED = f"WITH {BANK_CTES} SELECT * FROM fact"

TXN_SUMMARY_BY_REGION = f"WITH {BANK_CTES} SELECT * FROM regions"

CUSTOMER_LIFETIME_VALUE = f"WITH {BANK_CTES} SELECT * FROM lifetime"

DORMANT_ACCOUNT_ALERTS = f"WITH {BANK_CTES} SELECT * FROM alerts"

GOLD_BATCH_BUILD = f"""
WITH {BANK_CTES}
SELECT 'customers_secure' AS object_name, count() AS row_count, NULL::DOUBLE AS control_total
FROM customers
UNION ALL SELECT 'transactions_enriched', count(), {total("amount")} FROM fact
UNION ALL SELECT 'txn_summary_by_region', count(), {total("net_flow")} FROM regions
UNION ALL SELECT 'customer_lifetime_value', count(), {total("total_inflow")} FROM lifetime
UNION ALL SELECT 'dormant_account_alerts', count(),
    {total("if(activity_flag = 'ACTIVE', NULL, balance)")} FROM alerts
"""
