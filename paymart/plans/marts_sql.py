"""Reference SQL (DuckDB dialect) stating what the cleaning steps, exact marts
and threshold-free reports return, over tables registered as views under
their raw names (customers, shop_orders, order_payments, order_items).

Tests run each statement in DuckDB and compare it with the Spark job of the
same name. Money follows the library's rule: amounts are summed as whole
cents and divided by 100 as doubles. Repeated ids keep the row whose
remaining cleaned fields are smallest, as ``dedupe_by_key`` does. Only the
exact-threshold marts appear here: marts built on the sketch threshold are
bounded, not fixed, so no SQL states them.
"""

CLEAN_TABLES_CTES = r"""
WITH
cust_text AS (
    SELECT coalesce(CAST(customer_id AS VARCHAR), '') AS customer_id,
           coalesce(CAST(customer_unique_id AS VARCHAR), '') AS customer_unique_id,
           coalesce(CAST(customer_city AS VARCHAR), '') AS customer_city,
           coalesce(CAST(customer_state AS VARCHAR), '') AS customer_state
    FROM customers
),
cust AS (
    SELECT customer_id, customer_unique_id, customer_city, customer_state FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id
                                     ORDER BY customer_unique_id, customer_city, customer_state) AS rn
        FROM cust_text) WHERE rn = 1
),
ord_text AS (
    SELECT coalesce(CAST(order_id AS VARCHAR), '') AS order_id,
           coalesce(CAST(customer_id AS VARCHAR), '') AS customer_id,
           coalesce(CAST(order_status AS VARCHAR), '') AS order_status,
           CAST(order_purchase_timestamp AS VARCHAR) AS purchase_text
    FROM shop_orders
),
ord AS (
    SELECT order_id, customer_id, order_status, purchase_text,
           CASE WHEN regexp_full_match(purchase_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                     AND substr(purchase_text, 1, 4) <> '0000'
                THEN try_strptime(purchase_text, '%Y-%m-%d %H:%M:%S') END AS purchase_ts
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id
                                     ORDER BY customer_id, order_status, purchase_text NULLS FIRST) AS rn
        FROM ord_text) WHERE rn = 1
),
pay_all AS (
    SELECT coalesce(CAST(order_id AS VARCHAR), '') AS order_id,
           coalesce(TRY_CAST(trunc(TRY_CAST(payment_sequential AS DOUBLE)) AS INTEGER), 0) AS payment_sequential,
           coalesce(CAST(payment_type AS VARCHAR), '') AS payment_type,
           coalesce(TRY_CAST(trunc(TRY_CAST(payment_installments AS DOUBLE)) AS INTEGER), 0) AS payment_installments,
           coalesce(TRY_CAST(payment_value AS DOUBLE), 0.0) AS payment_value
    FROM order_payments
),
pay AS (SELECT * FROM pay_all WHERE order_id <> ''),
items_tot AS (
    SELECT coalesce(CAST(order_id AS VARCHAR), '') AS order_id,
           CAST(SUM(CAST(round(coalesce(TRY_CAST(price AS DOUBLE), 0.0) * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE
               AS total_item_value,
           CAST(SUM(CAST(round(coalesce(TRY_CAST(freight_value AS DOUBLE), 0.0) * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE
               AS total_freight_value
    FROM order_items GROUP BY 1
)"""

FACT_EXACT_CTES = CLEAN_TABLES_CTES + r""",
fact_base AS (
    SELECT p.order_id, o.customer_id, c.customer_unique_id, c.customer_city, c.customer_state, o.order_status,
           coalesce(CAST(o.purchase_ts AS DATE), DATE '1970-01-01') AS order_purchase_date,
           coalesce(CASE WHEN o.purchase_ts IS NOT NULL THEN substr(o.purchase_text, 1, 7) END, 'unknown')
               AS order_purchase_month,
           p.payment_sequential, p.payment_type, p.payment_installments,
           CASE WHEN p.payment_installments <= 1 THEN 'No installment'
                WHEN p.payment_installments <= 3 THEN '2-3 installments'
                WHEN p.payment_installments <= 6 THEN '4-6 installments'
                ELSE '7+ installments' END AS installment_group,
           p.payment_value,
           coalesce(t.total_item_value, 0.0) AS price,
           coalesce(t.total_freight_value, 0.0) AS freight_value,
           coalesce(t.total_item_value, 0.0) AS total_item_value,
           coalesce(t.total_freight_value, 0.0) AS total_freight_value,
           CAST(CAST(round(coalesce(t.total_item_value, 0.0) * 100) AS BIGINT)
                + CAST(round(coalesce(t.total_freight_value, 0.0) * 100) AS BIGINT) AS DOUBLE) / 100.0::DOUBLE
               AS total_order_value
    FROM pay p
    LEFT JOIN ord o ON p.order_id = o.order_id
    LEFT JOIN items_tot t ON p.order_id = t.order_id
    LEFT JOIN cust c ON o.customer_id = c.customer_id
),
pay_ranked AS (
    SELECT payment_value AS v, row_number() OVER (ORDER BY payment_value) AS rn, count(*) OVER () AS n FROM pay
),
pay_p80 AS (SELECT coalesce(max(v), 0.0) AS t FROM pay_ranked WHERE rn = (4 * n + 4) // 5),
fact AS (
    SELECT fact_base.*, CASE WHEN payment_value >= (SELECT t FROM pay_p80) THEN 1 ELSE 0 END AS high_value_order_flag
    FROM fact_base
),
ctot AS (
    SELECT customer_unique_id, customer_city, customer_state,
           CAST(SUM(CAST(round(payment_value * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE AS total_payment_value,
           COUNT(DISTINCT order_id) AS total_orders,
           (CAST(SUM(CAST(round(payment_value * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE) / CAST(COUNT(*) AS DOUBLE)
               AS avg_payment_value,
           CAST(MAX(payment_installments) AS INTEGER) AS max_installments
    FROM fact WHERE customer_unique_id IS NOT NULL AND customer_unique_id <> ''
    GROUP BY 1, 2, 3
),
spend AS (
    SELECT customer_unique_id, payment_type,
           CAST(SUM(CAST(round(payment_value * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE AS payment_type_value
    FROM fact GROUP BY 1, 2
),
preferred AS (
    SELECT customer_unique_id, payment_type AS preferred_payment_type FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_unique_id
                                     ORDER BY payment_type_value DESC, payment_type) AS rn
        FROM spend WHERE customer_unique_id IS NOT NULL AND customer_unique_id <> '') WHERE rn = 1
),
cust_ranked AS (
    SELECT total_payment_value AS v, row_number() OVER (ORDER BY total_payment_value) AS rn, count(*) OVER () AS n
    FROM ctot
),
cust_p80 AS (SELECT coalesce(max(v), 0.0) AS t FROM cust_ranked WHERE rn = (4 * n + 4) // 5),
customer_mart AS (
    SELECT c.customer_unique_id, c.customer_city, c.customer_state, c.total_payment_value, c.total_orders,
           c.avg_payment_value, coalesce(p.preferred_payment_type, 'unknown') AS preferred_payment_type,
           c.max_installments,
           CASE WHEN c.total_payment_value >= (SELECT t FROM cust_p80) THEN 'High Value' ELSE 'Regular' END
               AS customer_value_segment
    FROM ctot c LEFT JOIN preferred p ON c.customer_unique_id = p.customer_unique_id
),
method_mart AS (
    SELECT payment_type, installment_group, COUNT(DISTINCT order_id) AS total_orders,
           CAST(SUM(CAST(round(payment_value * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE AS total_payment_value,
           (CAST(SUM(CAST(round(payment_value * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE) / CAST(COUNT(*) AS DOUBLE)
               AS avg_payment_value,
           CAST(SUM(high_value_order_flag) AS BIGINT) AS high_value_order_count
    FROM fact GROUP BY 1, 2
),
geo_pairs AS (
    SELECT f.customer_state, f.customer_city, f.customer_unique_id, f.order_id, f.payment_value,
           c.customer_value_segment
    FROM fact f LEFT JOIN customer_mart c ON f.customer_unique_id = c.customer_unique_id
    WHERE f.customer_state IS NOT NULL AND f.customer_state <> ''
),
geo_mart AS (
    SELECT customer_state, customer_city,
           COUNT(DISTINCT customer_unique_id) AS total_customers,
           COUNT(DISTINCT order_id) AS total_orders,
           CAST(SUM(CAST(round(payment_value * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE AS total_payment_value,
           (CAST(SUM(CAST(round(payment_value * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE) / CAST(COUNT(*) AS DOUBLE)
               AS avg_payment_value,
           COUNT(DISTINCT CASE WHEN customer_value_segment = 'High Value' THEN customer_unique_id END)
               AS high_value_customer_count
    FROM geo_pairs GROUP BY 1, 2
),
person_high_value AS (
    SELECT customer_unique_id, bool_or(customer_value_segment = 'High Value') AS hv
    FROM customer_mart GROUP BY 1
),
geo_per_person_mart AS (
    SELECT f.customer_state, f.customer_city,
           COUNT(DISTINCT f.customer_unique_id) AS total_customers,
           COUNT(DISTINCT f.order_id) AS total_orders,
           CAST(SUM(CAST(round(f.payment_value * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE AS total_payment_value,
           (CAST(SUM(CAST(round(f.payment_value * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE) / CAST(COUNT(*) AS DOUBLE)
               AS avg_payment_value,
           COUNT(DISTINCT CASE WHEN h.hv THEN f.customer_unique_id END) AS high_value_customer_count
    FROM fact f LEFT JOIN person_high_value h ON f.customer_unique_id = h.customer_unique_id
    WHERE f.customer_state IS NOT NULL AND f.customer_state <> ''
    GROUP BY 1, 2
)"""

CLEAN_CUSTOMERS = CLEAN_TABLES_CTES + "\nSELECT * FROM cust"

CLEAN_ORDERS = CLEAN_TABLES_CTES + "\nSELECT order_id, customer_id, order_status, purchase_ts AS order_purchase_timestamp FROM ord"

CLEAN_PAYMENTS = CLEAN_TABLES_CTES + "\nSELECT * FROM pay_all"

ORDER_ITEM_TOTALS = CLEAN_TABLES_CTES + "\nSELECT * FROM items_tot"

PAYMENT_P80_EXACT = FACT_EXACT_CTES + "\nSELECT (SELECT t FROM pay_p80) AS p80, (SELECT count(*) FROM pay) AS n_rows"

CUSTOMER_P80_EXACT = FACT_EXACT_CTES + "\nSELECT (SELECT t FROM cust_p80) AS p80, (SELECT count(*) FROM ctot) AS n_rows"

CUSTOMER_TOTALS = FACT_EXACT_CTES + "\nSELECT * FROM ctot"

SPEND_BY_CUSTOMER_TYPE = FACT_EXACT_CTES + "\nSELECT * FROM spend"

PREFERRED_PAYMENT_TYPE = FACT_EXACT_CTES + "\nSELECT * FROM preferred"

MART_ORDER_PAYMENTS_EXACT = FACT_EXACT_CTES + "\nSELECT * FROM fact"

MART_CUSTOMER_VALUE_EXACT = FACT_EXACT_CTES + "\nSELECT * FROM customer_mart"

RAW_TABLE_COUNTS = r"""
SELECT 'customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_payments', count(*) FROM order_payments
UNION ALL SELECT 'order_items', count(*) FROM order_items"""

MART_PAYMENT_METHOD_EXACT = FACT_EXACT_CTES + "\nSELECT * FROM method_mart"

MART_GEO_PAYMENTS_EXACT = FACT_EXACT_CTES + "\nSELECT * FROM geo_mart"

# The fact over orders that take their latest version from order_updates.
UPDATED_ORDER_PAYMENTS = (
    r"""
WITH updated_orders AS (
    SELECT order_id, customer_id, order_status, order_purchase_timestamp FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) AS version
        FROM order_updates) WHERE version = 1
    UNION ALL
    SELECT order_id, customer_id, order_status, order_purchase_timestamp
    FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM order_updates)
),"""
    + MART_ORDER_PAYMENTS_EXACT.replace("FROM shop_orders", "FROM updated_orders").lstrip().removeprefix("WITH")
)
