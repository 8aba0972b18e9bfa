"""Expected results of `ledgerlake.queries.streams`."""

from ledgerlake.queries.sql.common import (
    BANK_CTES,
    BOOKINGS_CTES,
    RULES,
    is_before,
    parse_timestamp,
    normalize_text,
    total,
    to_utc,
)


def passes_drop_rules(entity: str) -> str:
    conditions = [
        condition
        for rule_entity, _, action, condition in RULES
        if rule_entity == entity and action == "drop"
    ]
    return " AND ".join(conditions)


SILVER_STREAM_BUILD = " UNION ALL ".join(f"""
    SELECT '{entity}' AS entity, '{name}' AS rule_name, '{action}' AS action,
        count() FILTER ({condition}) AS passed_rows, count() - passed_rows AS failed_rows,
        count() FILTER ({passes_drop_rules(entity)}) AS written_rows
    FROM bank_{entity}
    """ for entity, name, action, condition in RULES)

STREAM_SILVER_TRANSACTIONS = f"""
WITH {BANK_CTES}
SELECT * EXCLUDE (landed_at) FROM arrivals
WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL
"""

STREAM_ENRICHED_FACTS = f"""
WITH {BANK_CTES}
SELECT transaction_id, record_no, account_id, amount, account_number_masked, customer_id,
    customer_state, branch_region
FROM arrivals LEFT JOIN holdings USING (account_id)
WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL
"""

BUS_JSON_INGEST = f"""
WITH {BOOKINGS_CTES}
SELECT * EXCLUDE (payload) REPLACE ({to_utc("received_at")} AS received_at) FROM bookings
"""

STREAM_SLIDING_TOTALS = f"""
WITH {BOOKINGS_CTES},
events AS (SELECT DISTINCT payload, event_time, channel, amount FROM bookings),
placed AS (
    SELECT time_bucket(INTERVAL 6 HOUR, event_time) - to_hours(unnest([0, 6, 12, 18]))
            AS window_start,
        {normalize_text("channel")} AS channel, amount
    FROM events WHERE event_time IS NOT NULL)
SELECT window_start, channel, window_start + INTERVAL 24 HOUR AS window_end, count() AS txn_count,
    {total("amount")} AS net_amount
FROM placed GROUP BY ALL
"""

APPEND_FLOWS_WITH_BACKFILL = f"""
WITH {BOOKINGS_CTES}
SELECT if({is_before("landed_at", "2026-01-01")}, 'backfill', 'files') AS flow_name,
    record_no AS source_no, transaction_id, account_id,
    {parse_timestamp("transaction_date")} AS event_time, amount
FROM bank_transactions
UNION ALL
SELECT 'bus', message_id, transaction_id, account_id, event_time, amount
FROM bookings WHERE NOT is_malformed
"""

STREAM_SKIP_CHANGE_COMMITS = """
SELECT DISTINCT change_id, commit_id, product_id, product_name, upper(category) AS category, price,
    'processed' AS flag
FROM product_changes QUALIFY bool_and(operation = 'INSERT') OVER (PARTITION BY commit_id)
"""

PRICE_AFTER_DISCOUNT = """
SELECT order_id, customer_id, product_id, total_amount, discount,
    total_amount - discount AS price_after_discount
FROM shop_orders
"""
