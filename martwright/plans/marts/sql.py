"""Independent DuckDB reference queries over the source tables, used by tests to verify the mart jobs."""

from __future__ import annotations


def staged_payments_sql(source_table: str) -> str:
    return f"""
    SELECT DISTINCT id AS payment_id, orderid AS order_id, paymentmethod AS payment_method, status,
           (amount::DECIMAL(20, 0) * 0.01)::DECIMAL(20, 2) AS amount, created AS created_at
    FROM {source_table} WHERE created > TIMESTAMP '1900-01-01'"""


def order_rows_sql(orders_table: str, payments_query: str) -> str:
    return f"""
    SELECT o.id AS order_id, o.user_id AS customer_id, o.order_date, o.status,
           coalesce(p.amount, 0)::DECIMAL(20, 2) AS amount
    FROM {orders_table} o
    LEFT JOIN (SELECT order_id, sum(amount) AS amount FROM ({payments_query}) WHERE status = 'success' GROUP BY 1) p
      ON p.order_id = o.id"""


def fact_sql(order_rows_query: str) -> str:
    return f"SELECT DISTINCT * FROM ({order_rows_query}) WHERE order_date > DATE '1900-01-01'"


def merged_fact_sql(target_query: str, source_query: str) -> str:
    return f"""
    WITH kept AS ({target_query}),
         taken AS (
           FROM ({source_query}) WHERE order_date > (SELECT coalesce(max(order_date) - 3, DATE '1900-01-01') FROM kept))
    FROM kept ANTI JOIN taken USING (order_id) UNION ALL FROM taken"""


def dimension_sql(fact_query: str) -> str:
    return f"""
    SELECT c.id AS customer_id, c.first_name, c.last_name,
           min(f.order_date) AS first_order_date, max(f.order_date) AS most_recent_order_date,
           count(f.order_id) AS number_of_orders, coalesce(sum(f.amount), 0)::DECIMAL(20, 2) AS lifetime_value
    FROM (SELECT DISTINCT * FROM raw_customers) c LEFT JOIN ({fact_query}) f ON f.customer_id = c.id
    GROUP BY ALL"""


STAGED_CUSTOMERS = "SELECT id AS customer_id, first_name, last_name FROM raw_customers"

STAGED_ORDERS = (
    "SELECT id AS order_id, user_id AS customer_id, order_date, status FROM raw_orders"
)

STAGED_PAYMENTS = staged_payments_sql("raw_payments")
PRIOR_STAGED_PAYMENTS = staged_payments_sql("prior_payments")

ORDER_ROWS = order_rows_sql("raw_orders", STAGED_PAYMENTS)
PRIOR_ORDER_ROWS = order_rows_sql("prior_orders", PRIOR_STAGED_PAYMENTS)
LATER_ORDER_ROWS = order_rows_sql("later_orders", staged_payments_sql("later_payments"))

ORDER_FACT = fact_sql(ORDER_ROWS)

MERGED_ORDER_FACT = merged_fact_sql(
    fact_sql(PRIOR_ORDER_ROWS), f"SELECT DISTINCT * FROM ({ORDER_ROWS})"
)

MERGED_PAYMENTS = f"""
WITH earlier AS ({PRIOR_STAGED_PAYMENTS}),
     newer AS (
       FROM ({STAGED_PAYMENTS})
       WHERE created_at > (SELECT coalesce(max(created_at), TIMESTAMP '1900-01-01') FROM earlier))
FROM earlier ANTI JOIN newer USING (payment_id) UNION ALL FROM newer"""

CUSTOMER_DIMENSION = dimension_sql(ORDER_FACT)

DEVELOPMENT_DIMENSION = dimension_sql(
    f"{ORDER_FACT} AND order_date >= DATE '2026-03-31'"
)

FACT_AFTER_DAILY_BUILD = merged_fact_sql(
    fact_sql(PRIOR_ORDER_ROWS),
    f"SELECT DISTINCT * FROM ({order_rows_sql('raw_orders', MERGED_PAYMENTS)})",
)

DIMENSION_AFTER_DAILY_BUILD = dimension_sql(FACT_AFTER_DAILY_BUILD)

ORDERS_WITH_CUSTOMER_TOTALS = f"""
SELECT f.*, d.number_of_orders, d.lifetime_value
FROM ({FACT_AFTER_DAILY_BUILD}) f LEFT JOIN ({DIMENSION_AFTER_DAILY_BUILD}) d ON d.customer_id = f.customer_id"""

RECONCILED_CUSTOMERS = f"""
WITH changes AS (
  SELECT a.customer_id AS was, b.customer_id AS now, a.order_id IS NOT NULL AS had, b.order_id IS NOT NULL AS has
  FROM ({ORDER_FACT}) a FULL JOIN ({fact_sql(LATER_ORDER_ROWS)}) b ON a.order_id = b.order_id
  WHERE a IS DISTINCT FROM b)
SELECT customer_id, number_of_orders, lifetime_value, count(*) FILTER (has AND NOT had) AS orders_inserted,
       count(*) FILTER (had AND has) AS orders_updated, count(*) FILTER (had AND NOT has) AS orders_deleted
FROM ({dimension_sql(fact_sql(LATER_ORDER_ROWS))}) LEFT JOIN changes ON customer_id IN (was, now)
GROUP BY ALL"""

BUILD_REPORT = f"""
SELECT 'stg_customers' AS relation_name, count(*) AS row_count, count(DISTINCT id) AS key_count,
       NULL::DECIMAL(20, 2) AS total_amount
FROM raw_customers
UNION ALL SELECT 'stg_orders', count(*), count(DISTINCT id), NULL FROM raw_orders
UNION ALL SELECT 'stg_payments', count(*), count(DISTINCT payment_id), coalesce(sum(amount), 0)::DECIMAL(20, 2)
FROM ({STAGED_PAYMENTS})
UNION ALL SELECT 'fct_orders', count(*), count(DISTINCT order_id), coalesce(sum(amount), 0)::DECIMAL(20, 2)
FROM ({ORDER_FACT})
UNION ALL
SELECT 'dim_customers', count(*), count(DISTINCT customer_id), coalesce(sum(lifetime_value), 0)::DECIMAL(20, 2)
FROM ({CUSTOMER_DIMENSION})"""
