"""Expected results of `ledgerlake.queries.insights`."""

from ledgerlake.queries.sql.common import BANK_CTES, total

TOP_CUSTOMERS_BY_INFLOW = f"""
WITH {BANK_CTES}
SELECT row_number() OVER (ORDER BY total_inflow DESC, customer_id)::INT AS list_position,
    customer_id, customer_name, total_inflow, total_transactions
FROM lifetime QUALIFY list_position <= 10
"""

CUSTOMER_RANK_BY_STATE = f"""
WITH {BANK_CTES}
SELECT customer_id, customer_state, total_inflow,
    rank() OVER (PARTITION BY customer_state ORDER BY total_inflow DESC) AS state_rank,
    rank() OVER (ORDER BY total_inflow DESC) AS overall_rank
FROM lifetime
"""

OUTREACH_LIST = f"""
WITH {BANK_CTES}
SELECT account_id,
    row_number() OVER (ORDER BY days_since_last_txn DESC NULLS FIRST, account_id) AS list_position,
    customer_name, account_type, balance, days_since_last_txn, activity_flag
FROM alerts WHERE activity_flag != 'ACTIVE'
"""

ACTIVITY_BREAKDOWN = f"""
WITH {BANK_CTES} SELECT activity_flag, count() AS account_count FROM alerts GROUP BY ALL
"""

REGION_VOLUME = f"""
WITH {BANK_CTES}
SELECT branch_region,
    row_number() OVER (ORDER BY total_transactions DESC, branch_region)::INT AS list_position,
    total_transactions, net_flow, unique_customers
FROM regions
"""

MONTHLY_REGION_VOLUME = f"""
WITH {BANK_CTES}
SELECT txn_year_month, branch_region, count() AS total_transactions,
    count(DISTINCT customer_id) AS unique_customers, {total("amount")} AS net_flow,
    rank() OVER (PARTITION BY txn_year_month ORDER BY count() DESC)::INT AS volume_rank
FROM fact WHERE txn_year_month IS NOT NULL AND branch_region IS NOT NULL
GROUP BY txn_year_month, branch_region
"""

DUPLICATE_CUSTOMER_GROUPS = f"""
WITH RECURSIVE {BANK_CTES},
identifiers AS (
    SELECT customer_id, regexp_replace(ssn, '[^0-9]', '', 'g') AS identifier
    FROM customers WHERE length(identifier) = 9
    UNION ALL SELECT customer_id, email FROM customers WHERE contains(email, '@')),
links AS MATERIALIZED (
    SELECT customer_id AS one, min(customer_id) OVER (PARTITION BY identifier) AS other
    FROM identifiers QUALIFY one != other),
reached(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT other, origin FROM reached
    JOIN (SELECT one, other FROM links UNION SELECT other, one FROM links) ON customer_id = one
    WHERE origin < other)
SELECT customer_id, min(origin) AS group_id, count() OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY customer_id
"""
