"""Expected results of `ledgerlake.queries.shop`."""

from ledgerlake.queries.sql.common import (
    PRODUCTS_CTE,
    is_before,
    current,
    select_latest_changes,
    product_history,
    normalize_text,
    total,
    to_utc,
)

CATEGORY_SUMMARY = f"""
WITH {PRODUCTS_CTE}
SELECT {normalize_text("category")} AS category, count() AS product_count, avg(price) AS avg_price,
    max(price) AS max_price
FROM catalogue GROUP BY 1
"""

PER_CATEGORY_EXPORT = f"""
WITH {PRODUCTS_CTE}
SELECT coalesce(nullif({normalize_text("category")}, ''), 'UNKNOWN') AS category, count() AS record_count,
    first(product_id ORDER BY price DESC NULLS LAST, product_id) AS top_product_id,
    max(price) AS top_price
FROM catalogue GROUP BY 1
"""

AVG_PRICE_ALERT = f"""
WITH {PRODUCTS_CTE}
SELECT count(price) AS priced_products, avg(price) AS avg_price, 100::DOUBLE AS threshold,
    (avg(price) < 100) IS TRUE AS fired
FROM catalogue
"""

_EXPORTED_LAST_YEAR = f"(FROM products WHERE {is_before('landed_at', '2026-01-01')})"

MERGE_WITH_DELETES = f"""
WITH target AS ({current(_EXPORTED_LAST_YEAR, "product_id")}),
batch AS ({select_latest_changes("NOT " + is_before("process_date", "2026-01-01"))})
SELECT product_id, product_name, category, price, 'kept' AS outcome
FROM target ANTI JOIN batch USING (product_id)
UNION ALL
SELECT product_id, product_name, category, price,
    if(product_id IN (SELECT product_id FROM target), 'updated', 'inserted')
FROM batch WHERE operation != 'DELETE'
"""

SCD2_TRACKED_COLUMNS = product_history("category, price")

RETAINED_PRODUCT_HISTORY = f"""
FROM ({product_history("product_name, category, price")})
WHERE end_at IS NULL OR end_at > TIMESTAMP '2026-01-01'
"""

CATALOGUE_AS_OF = (
    f"FROM ({RETAINED_PRODUCT_HISTORY}) WHERE start_at <= TIMESTAMP '2026-01-01'"
)

CHANGE_FEED_ACTIVITY = f"""
WITH changes AS (
    SELECT operation, {to_utc("received_at")}::DATE AS received_on,
        received_on - {to_utc("process_date")}::DATE AS delay
    FROM (SELECT DISTINCT * FROM product_changes))
SELECT received_on, count() AS changes, count() FILTER (operation = 'INSERT') AS inserts,
    count() FILTER (operation = 'UPDATE') AS updates,
    count() FILTER (operation = 'DELETE') AS deletes, count() FILTER (delay > 0) AS late_changes,
    greatest(max(delay), 0)::INT AS max_days_late
FROM changes GROUP BY received_on
"""

ORDERS_AT_HISTORIC_PRICE = f"""
WITH listings AS (
    SELECT product_id, {to_utc("process_date")} AS since, operation != 'DELETE' AS listed,
        if(listed, category, NULL) AS category, if(listed, price, NULL) AS list_price
    FROM product_changes
    QUALIFY row_number() OVER (PARTITION BY product_id, process_date ORDER BY change_id DESC) = 1)
SELECT order_id, shop_orders.product_id, order_date, listed IS TRUE AS was_listed, category,
    list_price,
    (total_amount::DECIMAL(24, 2) - quantity * list_price::DECIMAL(24, 2))::DOUBLE AS price_gap
FROM shop_orders ASOF LEFT JOIN listings
    ON shop_orders.product_id = listings.product_id AND order_date::TIMESTAMP >= since
"""

FEDERATED_TOTAL_SPEND = f"""
SELECT customer_id, {total("total_amount")} AS total_spend
FROM shop_orders WHERE order_date >= DATE '2026-01-01' GROUP BY ALL
"""

FEDERATED_INVENTORY_JOIN = f"""
WITH {PRODUCTS_CTE}
SELECT product_id, warehouse_location, product_name, category, price, stock_count,
    (stock_count < 10) IS TRUE AS low_stock
FROM catalogue JOIN inventory USING (product_id) WHERE category IN ('Electronics', 'Toys')
"""

_INVENTORY_STATUS_CTES = f"""
{PRODUCTS_CTE},
stocked AS (SELECT product_id, sum(stock_count)::BIGINT AS stock FROM inventory GROUP BY ALL),
sold AS (
    SELECT product_id, coalesce(sum(quantity), 0)::BIGINT AS sales FROM shop_orders
    WHERE order_date BETWEEN DATE '2026-04-01' AND DATE '2026-04-30' GROUP BY ALL),
rated AS (
    SELECT *, CASE WHEN stock < 10 AND sales > 100 THEN 'HIGH_PRIORITY_RESTOCK'
        WHEN stock < 50 THEN 'LOW_STOCK' ELSE 'NORMAL' END AS inventory_status
    FROM catalogue JOIN stocked USING (product_id) JOIN sold USING (product_id))
"""

FEDERATED_PRODUCT_METRICS = f"""
WITH {_INVENTORY_STATUS_CTES}
SELECT category, inventory_status, count() AS product_count, sum(sales)::BIGINT AS total_sales,
    avg(stock) AS avg_stock
FROM rated WHERE NOT {is_before("landed_at", "2026-04-30")} GROUP BY ALL
"""

RESTOCK_LIST = f"""
WITH {_INVENTORY_STATUS_CTES}
SELECT product_id, product_name, category, stock, sales, inventory_status
FROM rated WHERE stock < 50
"""

FEDERATED_COPY_RANKED = """
SELECT order_id, customer_id, order_date, total_amount,
    row_number() OVER (own ORDER BY order_date NULLS LAST, order_id) AS order_no,
    rank() OVER (own ORDER BY total_amount DESC NULLS LAST) AS amount_rank
FROM shop_orders WHERE customer_id IS NOT NULL WINDOW own AS (PARTITION BY customer_id)
"""
