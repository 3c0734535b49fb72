"""Independent DuckDB reference queries over the source tables. Tests compare the check jobs' output against them."""

from __future__ import annotations

from martwright.plans.marts.sql import ORDER_FACT, STAGED_PAYMENTS


def _symmetric_difference_sql(query_a: str, query_b: str) -> str:
    return f"""
    WITH a AS ({query_a}), b AS ({query_b})
    SELECT 'a_minus_b' AS which_diff, * FROM (FROM a EXCEPT FROM b)
    UNION ALL SELECT 'b_minus_a', * FROM (FROM b EXCEPT FROM a)"""


def _duplicate_values_sql(table: str, column: str) -> str:
    return f"SELECT {column}, count(*) AS n_records FROM {table} GROUP BY 1 HAVING count({column}) > 1"


def _check_results_sql(*checks: tuple[str, str, str, str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{name}' AS check_name, count(*) AS failures,
                   CASE WHEN count(*) = 0 THEN 'pass' ELSE 'fail' END AS status FROM ({failing_rows_sql})"""
        for table, column, name, failing_rows_sql in checks
    )


UNKNOWN_STATUSES = """
SELECT status AS value_field, count(*) AS n_records FROM raw_orders
WHERE status NOT IN ('completed', 'shipped', 'placed', 'returned', 'return_pending') GROUP BY 1"""

ORPHANED_ORDERS = """
SELECT id AS order_id, user_id AS customer_id FROM raw_orders
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM raw_customers)"""

BLANK_NAMES = """
SELECT id, 'first_name' AS column_name, first_name = '' AS fails_untrimmed
FROM raw_customers WHERE replace(first_name, ' ', '') = ''
UNION ALL SELECT id, 'last_name', last_name = '' FROM raw_customers WHERE replace(last_name, ' ', '') = ''"""

DAILY_ORDER_COUNTS = """
SELECT *, abs(count_a - count_b) AS diff_count FROM (
  SELECT a.order_date AS order_date_a, b.order_date AS order_date_b, count_a, count_b
  FROM (SELECT order_date, count(*) AS count_a FROM prior_orders GROUP BY 1) a
  FULL JOIN (SELECT order_date, count(*) AS count_b FROM raw_orders GROUP BY 1) b ON a.order_date = b.order_date)"""

DIFFERING_ORDERS = _symmetric_difference_sql("FROM prior_orders", "FROM raw_orders")

DUPLICATE_PAYMENT_IDS = _duplicate_values_sql("raw_payments", "id")

PAYMENTS_WITHOUT_ORDER = "SELECT * FROM raw_payments WHERE orderid IS NULL"

POSSIBLE_DOUBLE_CHARGES = """
SELECT orderid, paymentmethod, status, amount, count(*) AS n_records
FROM raw_payments GROUP BY ALL HAVING count(*) > 1"""

PAYMENT_ID_GAPS = """
SELECT id, lag(id) OVER (ORDER BY id) AS previous_id FROM raw_payments QUALIFY id <> previous_id::HUGEINT + 1"""

NEGATIVE_ORDER_TOTALS = f"""
SELECT order_id, sum(amount)::DECIMAL(20, 2) AS total_amount
FROM ({STAGED_PAYMENTS}) GROUP BY 1 HAVING sum(amount) < 0"""

PAYMENTS_WITHOUT_LIVE_ORDER = """
SELECT id AS payment_id, orderid AS order_id FROM raw_payments
WHERE status = 'success' AND orderid IS NOT NULL
  AND orderid NOT IN (SELECT id FROM raw_orders WHERE status <> 'cancelled')"""

_PAYMENTS_BY_ORDER = "SELECT orderid, count(*) AS num_rows FROM {} GROUP BY 1"

DIFFERING_PAYMENT_COUNTS = _symmetric_difference_sql(
    *map(_PAYMENTS_BY_ORDER.format, ("prior_payments", "raw_payments"))
)

_ROUNDED_PAYMENTS = "SELECT id, orderid, round(amount::DECIMAL(20, 0) * 0.01, 1)::DECIMAL(20, 1) AS amount FROM {}"

DIFFERING_ROUNDED_PAYMENTS = _symmetric_difference_sql(
    *map(_ROUNDED_PAYMENTS.format, ("prior_payments", "raw_payments"))
)

PAYMENT_GROWTH = """
SELECT a.paymentmethod AS paymentmethod_a, a.status AS status_a,
       b.paymentmethod AS paymentmethod_b, b.status AS status_b, count_a, count_b,
       CASE WHEN count_a > count_b THEN count_a - count_b WHEN count_a = count_b THEN 1 ELSE 0 END AS row_count_delta
FROM (SELECT paymentmethod, status, count(*) AS count_a FROM prior_payments GROUP BY ALL) a
FULL JOIN (SELECT paymentmethod, status, count(*) AS count_b FROM raw_payments GROUP BY ALL) b
  ON a.paymentmethod = b.paymentmethod AND a.status = b.status"""

INVALID_DELIVERIES = """
SELECT delivery_id, dispatched_at, delivered_at, discount, fee FROM deliveries
WHERE delivered_at < dispatched_at OR discount > fee"""

OUT_OF_RANGE_DELIVERY_VALUES = """
SELECT delivery_id, 'drop_lat' AS column_name FROM deliveries WHERE isnan(drop_lat) OR abs(drop_lat) > 90
UNION ALL SELECT delivery_id, 'parcels' FROM deliveries WHERE parcels <= 0
UNION ALL SELECT delivery_id, 'discount' FROM deliveries WHERE discount <= 0 OR discount >= fee"""

FEE_QUOTE_MISMATCHES = (
    "SELECT delivery_id, quoted_fee, fee FROM deliveries WHERE quoted_fee <> fee"
)

STALE_STORES = """
SELECT store_name, max(dispatched_at) AS most_recent, TIMESTAMP '2026-04-27 12:00' AS threshold,
       max(dispatched_at) < TIMESTAMP '2026-04-27' AS fails_by_date
FROM deliveries GROUP BY 1 HAVING max(dispatched_at) < TIMESTAMP '2026-04-27 12:00'"""

STORES_WITHOUT_TIPS = "SELECT store_name, count(*) AS n_rows FROM deliveries GROUP BY 1 HAVING count(tip) = 0"

STORES_WITH_MISSING_COORDINATES = """
SELECT store_name, count(drop_lat) / count(*) AS not_null_proportion
FROM deliveries GROUP BY 1 HAVING 10 * count(drop_lat) < 9 * count(*)"""

OVERLAPPING_TRIPS = """
SELECT courier_id, dispatched_at, delivered_at, lead(dispatched_at) OVER trips AS next_dispatched_at
FROM deliveries
WINDOW trips AS (PARTITION BY courier_id ORDER BY dispatched_at NULLS FIRST, delivered_at NULLS FIRST)
QUALIFY (dispatched_at <= delivered_at) IS NOT TRUE OR delivered_at >= next_dispatched_at"""

BANNED_EVENT_NAMES_FOUND = """
SELECT DISTINCT event_name AS value_field FROM web_events WHERE event_name IN ('debug', 'test', 'internal', '')"""

USERS_WITH_ONE_EVENT_NAME = """
SELECT user_id, max(event_name) AS only_value FROM web_events GROUP BY 1 HAVING count(DISTINCT event_name) = 1"""

APP_EVENT_COLUMN_DRIFT = """
WITH found AS (SELECT lower(column_name) AS column_name FROM (DESCRIBE app_events)),
     expected AS (
       SELECT unnest(['event_id', 'event_version', 'user_id', 'event_name', 'url', 'referrer', 'client_build',
                      'event_time', 'received_at']) AS column_name)
SELECT *, 'missing' AS problem FROM (FROM expected EXCEPT FROM found)
UNION ALL SELECT *, 'unexpected' FROM (FROM found EXCEPT FROM expected)"""

BILLING_PERIOD_VIOLATIONS = """
WITH ordered AS (
  SELECT subscription_id, valid_from, valid_to, lead(valid_from) OVER periods AS next_valid_from
  FROM subscriptions
  WINDOW periods AS (PARTITION BY subscription_id ORDER BY valid_from NULLS FIRST, valid_to NULLS FIRST))
SELECT 'allowed' AS gaps, * FROM ordered WHERE (valid_from < valid_to) IS NOT TRUE OR valid_to > next_valid_from
UNION ALL SELECT 'not_allowed', * FROM ordered WHERE (valid_from < valid_to) IS NOT TRUE OR valid_to <> next_valid_from
"""

NON_SEQUENTIAL_WEEKS = """
SELECT subscription_id, valid_from,
       lag(valid_from) OVER (PARTITION BY subscription_id ORDER BY valid_from) AS previous_valid_from
FROM subscriptions WHERE plan_name = 'weekly_box' AND valid_from IS NOT NULL
QUALIFY valid_from - previous_valid_from <> 7"""

_UNKNOWN_METHODS = """
SELECT DISTINCT paymentmethod FROM raw_payments
WHERE paymentmethod NOT IN ('credit_card', 'coupon', 'bank_transfer', 'gift_card')"""

_SOURCES = ("raw_customers", "raw_orders", "raw_payments")

SOURCE_CHECK_RESULTS = _check_results_sql(
    *(
        (table, "id", "unique", _duplicate_values_sql(table, "id"))
        for table in _SOURCES
    ),
    *(
        (table, "id", "not_null", f"FROM {table} WHERE id IS NULL")
        for table in _SOURCES
    ),
    ("raw_payments", "orderid", "not_null", PAYMENTS_WITHOUT_ORDER),
    ("raw_payments", "paymentmethod", "accepted_values", _UNKNOWN_METHODS),
    ("raw_orders", "status", "accepted_values", UNKNOWN_STATUSES),
    ("raw_orders", "user_id", "relationships", ORPHANED_ORDERS),
)

MART_CHECK_RESULTS = _check_results_sql(
    ("stg_payments", "amount", "non_negative_total", NEGATIVE_ORDER_TOTALS),
    (
        "fct_orders",
        "order_id",
        "unique",
        _duplicate_values_sql(f"({ORDER_FACT})", "order_id"),
    ),
    *(
        (
            "fct_orders",
            column,
            "not_null",
            f"FROM ({ORDER_FACT}) WHERE {column} IS NULL",
        )
        for column in ("order_id", "customer_id", "amount")
    ),
)

MONITORING_CHECK_RESULTS = f"""
SELECT check_name, failures::BIGINT AS failures,
       CASE WHEN failures > fail_above THEN 'fail' WHEN failures > warn_above THEN 'warn' ELSE 'pass' END AS status
FROM (
  SELECT 'fee_filled' AS check_name, count(*) AS failures, 0 AS warn_above, 50 AS fail_above
  FROM deliveries WHERE is_contactless AND fee IS NULL
  UNION ALL SELECT 'order_id_unique', count(*), 0, NULL FROM ({_duplicate_values_sql("raw_orders", "id")})
  UNION ALL SELECT 'orders_equal', coalesce(2 * max(n), 0), 0, 100
  FROM (SELECT count(*) AS n FROM ({DIFFERING_ORDERS}) GROUP BY which_diff)
  UNION ALL SELECT 'daily_rowcount', coalesce(sum(diff_count), 0), 500, 5000 FROM ({DAILY_ORDER_COUNTS}))"""

DELIVERIES_ABSENT_FROM_PAYMENTS = """
SELECT 'all' AS list_name, delivery_id, order_id FROM deliveries
WHERE order_id NOT IN (SELECT orderid FROM raw_payments)
UNION ALL SELECT 'paid', delivery_id, order_id FROM deliveries
WHERE order_id NOT IN (SELECT orderid FROM raw_payments WHERE status = 'success' AND orderid IS NOT NULL)
UNION ALL SELECT 'chargeback', delivery_id, order_id FROM deliveries
WHERE order_id NOT IN (SELECT orderid FROM raw_payments WHERE status = 'chargeback')"""
