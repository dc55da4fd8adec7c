"""Reference SQL (DuckDB dialect) for the reports whose results do not depend
on a sketch threshold. Each builds on the exact mart CTEs; the reports read
only columns that are the same under either threshold, so the statements also
state the default jobs' results.
"""

from paymart.plans.marts_sql import FACT_EXACT_CTES

_CENTS = "CAST(round({c} * 100) AS BIGINT)"
_SUM = "CAST(SUM(CAST(round({c} * 100) AS BIGINT)) AS DOUBLE) / 100.0::DOUBLE"

REVENUE_BY_PAYMENT_TYPE = FACT_EXACT_CTES + f"""
SELECT payment_type, {_SUM.format(c="total_payment_value")} AS total_payment_value
FROM method_mart GROUP BY 1"""

AVG_BY_INSTALLMENT_GROUP = FACT_EXACT_CTES + """
SELECT installment_group, avg(avg_payment_value) AS avg_payment_value FROM method_mart GROUP BY 1"""

AVG_BY_INSTALLMENT_GROUP_WEIGHTED = FACT_EXACT_CTES + f"""
SELECT installment_group, ({_SUM.format(c="payment_value")}) / CAST(count(*) AS DOUBLE) AS avg_payment_value,
       count(*) AS total_payments
FROM fact GROUP BY 1"""

AVG_BY_PAYMENT_TYPE = FACT_EXACT_CTES + f"""
SELECT payment_type, ({_SUM.format(c="payment_value")}) / CAST(count(*) AS DOUBLE) AS avg_payment_value,
       count(*) AS total_payments
FROM fact GROUP BY 1"""

MONTHLY_TREND = FACT_EXACT_CTES + f"""
SELECT order_purchase_month, {_SUM.format(c="payment_value")} AS total_payment_value,
       COUNT(DISTINCT order_id) AS total_orders,
       ({_SUM.format(c="payment_value")}) / CAST(COUNT(DISTINCT order_id) AS DOUBLE) AS value_per_order
FROM fact GROUP BY 1"""

CARD_INSTALLMENT_IMPACT = FACT_EXACT_CTES + f""",
card AS (
    SELECT installment_group, COUNT(DISTINCT order_id) AS total_orders,
           {_SUM.format(c="payment_value")} AS total_payment_value,
           ({_SUM.format(c="payment_value")}) / CAST(count(*) AS DOUBLE) AS avg_payment_value
    FROM fact WHERE payment_type = 'credit_card' GROUP BY 1
)
SELECT installment_group, total_orders, total_payment_value, avg_payment_value,
       avg_payment_value / nullif((SELECT avg_payment_value FROM card WHERE installment_group = 'No installment'), 0.0)
           AS ratio_to_no_installment
FROM card"""

STATE_PAYMENT_PROFILE = FACT_EXACT_CTES + f""",
s AS (
    SELECT customer_state, SUM({_CENTS.format(c="payment_value")}) AS cents, count(*) AS n,
           coalesce(SUM(CASE WHEN payment_type = 'credit_card' THEN {_CENTS.format(c="payment_value")} END), 0) AS card,
           coalesce(SUM(CASE WHEN payment_type = 'credit_card' AND payment_installments >= 2
                             THEN {_CENTS.format(c="payment_value")} END), 0) AS card_inst
    FROM fact WHERE customer_state IS NOT NULL AND customer_state <> '' GROUP BY 1
)
SELECT customer_state, CAST(cents AS DOUBLE) / 100.0::DOUBLE AS total_payment_value,
       (CAST(cents AS DOUBLE) / 100.0::DOUBLE) / CAST(n AS DOUBLE) AS avg_payment_value,
       CAST(card * 100 AS DOUBLE) / nullif(CAST(cents AS DOUBLE), 0.0) AS credit_card_share_pct,
       CAST(card_inst * 100 AS DOUBLE) / nullif(CAST(card AS DOUBLE), 0.0) AS card_installment_share_pct
FROM s"""

MONTHLY_PAYMENT_TYPE_MIX = FACT_EXACT_CTES + f""",
m AS (
    SELECT order_purchase_month, payment_type, SUM({_CENTS.format(c="payment_value")}) AS cents,
           count(*) AS total_payments
    FROM fact GROUP BY 1, 2
)
SELECT order_purchase_month, payment_type, CAST(cents AS DOUBLE) / 100.0::DOUBLE AS total_payment_value,
       total_payments,
       CAST(cents AS DOUBLE) / nullif(CAST(SUM(cents) OVER (PARTITION BY order_purchase_month) AS DOUBLE), 0.0)
           AS share_of_month
FROM m"""

PAYMENT_PREFERENCE_BY_STATE = FACT_EXACT_CTES + f""",
s AS (
    SELECT customer_state, payment_type, SUM({_CENTS.format(c="payment_value")}) AS cents
    FROM fact WHERE customer_state IS NOT NULL AND customer_state <> '' GROUP BY 1, 2
)
SELECT customer_state, payment_type, CAST(cents AS DOUBLE) / 100.0::DOUBLE AS total_payment_value,
       CAST(cents AS DOUBLE) / nullif(CAST(SUM(cents) OVER (PARTITION BY customer_state) AS DOUBLE), 0.0)
           AS share_of_state,
       CAST(row_number() OVER (PARTITION BY customer_state ORDER BY cents DESC, payment_type) AS INTEGER)
           AS rank_in_state
FROM s"""

ORDERS_WITHOUT_ITEMS = FACT_EXACT_CTES + f"""
SELECT order_id, min(order_purchase_month) AS order_purchase_month, count(*) AS total_payments,
       {_SUM.format(c="payment_value")} AS total_payment_value
FROM fact WHERE order_id NOT IN (SELECT order_id FROM items_tot)
GROUP BY 1"""

ORDER_PAYMENT_RECONCILIATION = FACT_EXACT_CTES + f""",
o AS (
    SELECT order_id, SUM({_CENTS.format(c="payment_value")}) AS paid,
           max({_CENTS.format(c="total_order_value")}) AS order_cents
    FROM fact GROUP BY 1
)
SELECT o.order_id, CAST(paid AS DOUBLE) / 100.0::DOUBLE AS total_paid,
       CAST(order_cents AS DOUBLE) / 100.0::DOUBLE AS total_order_value,
       CAST(paid - order_cents AS DOUBLE) / 100.0::DOUBLE AS difference,
       o.order_id IN (SELECT order_id FROM items_tot) AS has_items
FROM o"""

PERSONS_MULTI_LOCATION = FACT_EXACT_CTES + f"""
SELECT customer_unique_id, count(*) AS n_locations, COUNT(DISTINCT customer_state) AS n_states,
       {_SUM.format(c="total_payment_value")} AS total_payment_value
FROM customer_mart GROUP BY 1 HAVING count(*) >= 2"""

TOP_STATES = FACT_EXACT_CTES + f"""
SELECT customer_state, {_SUM.format(c="total_payment_value")} AS total_payment_value
FROM geo_mart GROUP BY 1 ORDER BY total_payment_value DESC, customer_state LIMIT 10"""

TOP_CITIES_BY_VALUE = FACT_EXACT_CTES + """
SELECT customer_state, customer_city, total_payment_value
FROM geo_mart ORDER BY total_payment_value DESC, customer_state, customer_city LIMIT 10"""

REGIONAL_OPPORTUNITY = FACT_EXACT_CTES + """
SELECT customer_state, customer_city, total_customers, total_orders, total_payment_value, avg_payment_value,
       total_payment_value / nullif(CAST(total_customers AS DOUBLE), 0.0) AS revenue_per_customer
FROM geo_mart"""

UNDEROPTIMIZED_REGIONS = FACT_EXACT_CTES + """,
g AS (
    SELECT *, row_number() OVER (ORDER BY total_customers) AS rc, row_number() OVER (ORDER BY avg_payment_value) AS ra,
           count(*) OVER () AS n
    FROM geo_mart
),
cut AS (
    SELECT (SELECT total_customers FROM g WHERE rc = (n + 1) // 2 LIMIT 1) AS c,
           (SELECT avg_payment_value FROM g WHERE ra = (n + 1) // 2 LIMIT 1) AS a
)
SELECT customer_state, customer_city, total_customers, avg_payment_value, total_payment_value
FROM geo_mart WHERE total_customers >= (SELECT c FROM cut) AND avg_payment_value < (SELECT a FROM cut)"""

SPLIT_PAYMENT_ORDERS = FACT_EXACT_CTES + f""",
o AS (
    SELECT order_id, count(*) AS payments_per_order, SUM({_CENTS.format(c="payment_value")}) AS cents,
           coalesce(SUM(CASE WHEN payment_type = 'voucher' THEN {_CENTS.format(c="payment_value")} END), 0) AS voucher,
           bool_or(payment_type = 'voucher') AS uses_voucher
    FROM fact GROUP BY 1
),
g AS (
    SELECT payments_per_order, uses_voucher, count(*) AS orders, SUM(cents) AS cents, SUM(voucher) AS voucher
    FROM o GROUP BY 1, 2
)
SELECT payments_per_order, uses_voucher, orders, CAST(cents AS DOUBLE) / 100.0::DOUBLE AS total_payment_value,
       CAST(voucher AS DOUBLE) / 100.0::DOUBLE AS voucher_value,
       CAST(voucher AS DOUBLE) / nullif(CAST(cents AS DOUBLE), 0.0) AS voucher_share
FROM g"""

INSTALLMENT_INTEREST = FACT_EXACT_CTES + f""",
o AS (
    SELECT order_id, bool_and(payment_type = 'credit_card') AS card_only, max(payment_installments) AS inst,
           SUM({_CENTS.format(c="payment_value")}) AS paid, max({_CENTS.format(c="total_order_value")}) AS order_cents
    FROM fact GROUP BY 1
),
g AS (
    SELECT CASE WHEN inst <= 1 THEN 'No installment' WHEN inst <= 3 THEN '2-3 installments'
                WHEN inst <= 6 THEN '4-6 installments' ELSE '7+ installments' END AS installment_group,
           count(*) AS orders, count(*) FILTER (WHERE paid > order_cents) AS overpaid_orders,
           SUM(paid - order_cents) AS excess, SUM(order_cents) AS order_total
    FROM o WHERE card_only AND order_cents > 0 GROUP BY 1
)
SELECT installment_group, orders, overpaid_orders,
       (CAST(excess AS DOUBLE) / 100.0::DOUBLE) / nullif(CAST(orders AS DOUBLE), 0.0) AS avg_excess_per_order,
       CAST(excess * 100 AS DOUBLE) / nullif(CAST(order_total AS DOUBLE), 0.0) AS excess_pct_of_order_value
FROM g"""

CITY_SPELLING_VARIANTS = FACT_EXACT_CTES + """,
named AS (
    SELECT customer_state,
           trim(regexp_replace(lower(regexp_replace(
               translate(customer_city, 'áàâãäåéèêëíìîïóòôõöúùûüçñýÁÀÂÃÄÅÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑÝ',
                         'aaaaaaeeeeiiiiooooouuuucnyAAAAAAEEEEIIIIOOOOOUUUUCNY'),
               '\\pM', '', 'g')), '\\s+', ' ', 'g')) AS city,
           customer_city
    FROM cust WHERE customer_city <> ''
),
s AS (SELECT customer_state, city, customer_city, count(*) AS n FROM named GROUP BY 1, 2, 3),
g AS (
    SELECT customer_state, city, count(*) AS spellings, SUM(n) AS accounts,
           arg_max(customer_city, (n, customer_city)) AS most_common_spelling
    FROM s GROUP BY 1, 2
)
SELECT customer_state, city, spellings, accounts, most_common_spelling FROM g WHERE spellings >= 2"""
