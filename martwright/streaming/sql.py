"""DuckDB reference queries over the sources. Tests compare each stream's table to these once all files are read."""

from __future__ import annotations

from martwright.plans.marts.sql import STAGED_PAYMENTS

APP_EVENT_LOG = "SELECT *, received_at::DATE AS received_date FROM app_events"

WEB_EVENT_LOG = "SELECT DISTINCT * FROM web_events"

DAILY_EVENT_WINDOWS = """
SELECT event_time::DATE AS event_date, event_name, count(*) AS n_rows, max(event_time) AS last_event_time
FROM web_events WHERE received_at < event_time::DATE + INTERVAL 4 DAY GROUP BY ALL"""

CURRENT_ORDERS = """
SELECT order_id, user_id AS customer_id, order_date, status, changed_at
FROM (SELECT DISTINCT ON (order_id) * FROM order_changes ORDER BY order_id, changed_at DESC, change_id DESC)
WHERE change_type <> 'delete'
UNION SELECT *, NULL FROM raw_orders WHERE id NOT IN (SELECT order_id FROM order_changes)"""

ORDER_AMOUNTS = f"""
SELECT p.order_id, o.user_id AS customer_id, count(*) AS n_payments,
       (sum(p.amount) FILTER (p.status = 'success'))::DECIMAL(20, 2) AS amount
FROM ({STAGED_PAYMENTS}) p LEFT JOIN (SELECT DISTINCT * FROM raw_orders) o ON o.id = p.order_id
WHERE p.order_id IS NOT NULL GROUP BY ALL"""

PAYMENT_ROUTES = """
SELECT id AS payment_id, orderid AS order_id, paymentmethod AS payment_method,
       CASE WHEN broken = '' THEN 'accepted' ELSE 'quarantined' END AS route, nullif(broken, '') AS reasons
FROM (
  SELECT *, concat_ws(',',
    CASE WHEN orderid IS NULL THEN 'missing_order'
         WHEN orderid NOT IN (SELECT id FROM raw_orders) THEN 'unknown_order' END,
    CASE WHEN paymentmethod NOT IN ('credit_card', 'coupon', 'bank_transfer', 'gift_card') THEN 'bad_method' END
  ) AS broken
  FROM raw_payments)"""
