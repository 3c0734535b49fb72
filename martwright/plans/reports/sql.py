"""Independent DuckDB reference queries over the source tables. Tests compare the reports' output against them."""

from __future__ import annotations

from martwright.plans.marts.sql import CUSTOMER_DIMENSION, ORDER_FACT
from martwright.plans.preparation.sql import (
    LATEST_EVENT_VERSIONS,
    url_parameter_sql,
    slug_sql,
)


def _format_sql_list(template: str, values: str) -> str:
    return ", ".join(map(template.format, values.split()))


QUARTERLY_REVENUE = f"""
SELECT date_trunc('quarter', order_date)::DATE AS quarter, count(*) AS total_orders,
       sum(amount)::DECIMAL(20, 2) AS total_revenue, count(DISTINCT customer_id) AS unique_customers
FROM ({ORDER_FACT}) WHERE status = 'completed' GROUP BY ALL ORDER BY ALL"""

REVENUE_CALENDAR = f"""
SELECT day::DATE AS date_day, count(order_id) AS total_orders, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_revenue
FROM range(TIMESTAMP '2025-04-01', TIMESTAMP '2026-05-01', INTERVAL 1 DAY) days(day)
LEFT JOIN ({ORDER_FACT}) ON order_date = day::DATE GROUP BY ALL"""

MONTHLY_FINANCE = f"""
WITH fact AS (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM ({ORDER_FACT})),
     buying AS (
       SELECT order_month, count(*) AS buyers, count(*) FILTER (first_order_date >= order_month) AS new_buyers,
              avg(lifetime_value) AS avg_lifetime_value
       FROM (SELECT DISTINCT order_month, customer_id FROM fact) JOIN ({CUSTOMER_DIMENSION}) USING (customer_id)
       GROUP BY ALL)
SELECT order_month, count(*) AS total_orders, sum(amount)::DECIMAL(20, 2) AS total_revenue,
       coalesce(max(buyers), 0) AS buyers, coalesce(max(new_buyers), 0) AS new_buyers,
       max(avg_lifetime_value) AS avg_lifetime_value
FROM fact LEFT JOIN buying USING (order_month) GROUP BY ALL"""

_METHOD_AMOUNT = "(coalesce(sum(amount) FILTER (paymentmethod = '{0}'), 0) * 0.01)::DECIMAL(20, 2) AS {0}_amount"

AMOUNTS_BY_METHOD = f"""
SELECT orderid AS order_id, {_format_sql_list(_METHOD_AMOUNT, "credit_card coupon bank_transfer gift_card")}
FROM (SELECT DISTINCT * FROM raw_payments WHERE status = 'success') GROUP BY ALL"""

PAYMENT_HISTOGRAM = """
SELECT paymentmethod,
       (CASE WHEN amount < 0 THEN 0 WHEN amount >= 10000 THEN 21 ELSE amount // 500 + 1 END)::INTEGER AS bucket,
       count(*) AS n_payments, sum(amount)::BIGINT AS amount_cents
FROM (SELECT DISTINCT * FROM raw_payments) GROUP BY ALL"""

PAYMENT_ROLLUP = """
SELECT orderid, paymentmethod, status, count(*) AS n_rows, sum(amount)::BIGINT AS amount_cents
FROM raw_payments GROUP BY ALL"""

_ORDERED_ARRAY_AGG = "coalesce(list({0} ORDER BY paymentmethod NULLS FIRST, status NULLS FIRST), []) AS {0}"

PAYMENT_COUNT_ARRAYS = f"""
SELECT {_format_sql_list(_ORDERED_ARRAY_AGG, "paymentmethod status n_rows")}
FROM (SELECT paymentmethod, status, count(*) AS n_rows FROM raw_payments GROUP BY ALL)"""

PAYMENTS_SINCE_CUTOFFS = """
WITH cutoffs AS (
  SELECT status, coalesce(max(created), TIMESTAMP '2022-01-01') AS cutoff, max(created) IS NULL AS used_default
  FROM (VALUES ('success'), ('chargeback')) wanted(status) LEFT JOIN prior_payments USING (status) GROUP BY ALL)
SELECT *, (SELECT count(*) FROM raw_payments WHERE created > cutoff) AS newer_rows FROM cutoffs"""

ORDER_COUNTS_BY_STATUS = f"""
SELECT user_id AS customer_id,
       {_format_sql_list("count(*) FILTER (status = '{0}') AS {0}", "placed shipped completed return_pending returned")}
FROM (SELECT DISTINCT * FROM raw_orders) GROUP BY ALL"""

ACTIVE_SUBSCRIPTIONS = """
SELECT month::DATE AS date_month, count(DISTINCT subscription_id) AS active_subscriptions,
       count(DISTINCT customer_id) AS active_customers
FROM range(TIMESTAMP '2025-04-01', TIMESTAMP '2026-05-01', INTERVAL 1 MONTH) months(month)
LEFT JOIN (FROM subscriptions WHERE valid_to IS NULL OR valid_from < valid_to)
  ON valid_from < month + INTERVAL 1 MONTH AND coalesce(valid_to, DATE '9999-12-31') > month
GROUP BY ALL"""

CAMPAIGN_TRAFFIC = f"""
SELECT *, n_purchases / nullif(n_users, 0) AS purchases_per_user FROM (
  SELECT {url_parameter_sql("utm_source")} AS utm_source, {url_parameter_sql("utm_medium")} AS utm_medium,
         count(*) AS n_events, count(DISTINCT user_id) AS n_users,
         count(*) FILTER (event_name = 'purchase') AS n_purchases
  FROM ({LATEST_EVENT_VERSIONS}) GROUP BY ALL)"""

HOURLY_TRAFFIC = f"""
SELECT date_hour, count(event_id) AS n_events, count(DISTINCT user_id) AS n_users
FROM range(TIMESTAMP '2025-11-01', TIMESTAMP '2026-04-30 12:00', INTERVAL 1 HOUR) hours(date_hour)
LEFT JOIN ({LATEST_EVENT_VERSIONS}) ON date_trunc('hour', event_time) = date_hour GROUP BY ALL"""

_USERS_AT_STEP = "count(DISTINCT user_id) FILTER (event_name = '{0}') AS users_{0}"

DAILY_FUNNEL = f"""
SELECT event_time::DATE AS event_date, {_format_sql_list(_USERS_AT_STEP, "page_view add_to_cart checkout purchase")}
FROM web_events GROUP BY ALL"""

DAILY_EVENT_COUNT_CELLS = f"""
WITH counted AS (
  SELECT received_at::DATE AS received_date, nullif({slug_sql("'n_' || event_name")}, '') AS column_name, count(*) AS n
  FROM web_events GROUP BY ALL),
cells AS (
  SELECT received_date, unnest((SELECT list_distinct(list(column_name)) FROM counted)) AS column_name
  FROM (SELECT DISTINCT received_date FROM counted))
SELECT received_date, column_name, coalesce(n, 0) AS n_rows
FROM cells LEFT JOIN counted USING (received_date, column_name)"""

WEB_EVENT_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
               count(DISTINCT {name}) AS n_distinct,
               min({name})::VARCHAR AS min_value, max({name})::VARCHAR AS max_value
        FROM web_events"""
    for name in "event_id event_version user_id event_name url referrer client_build".split()
)

MOST_VIEWED_URLS = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, url NULLS FIRST))::INTEGER AS position, url, count(*) AS n_rows
FROM web_events WHERE event_name = 'page_view' GROUP BY url QUALIFY position <= 100"""

DELIVERY_DISTANCES = """
SELECT delivery_id, distance_mi, distance_mi * 1.60934 AS distance_km FROM (
  SELECT delivery_id,
         CASE WHEN isfinite(store_lat) AND isfinite(store_lon) AND isfinite(drop_lat) AND isfinite(drop_lon) THEN
           2 * 3961 * asin(sqrt(greatest(0, least(1,
             sin(radians(drop_lat - store_lat) / 2) ** 2
             + cos(radians(store_lat)) * cos(radians(drop_lat)) * sin(radians(drop_lon - store_lon) / 2) ** 2))))
         END AS distance_mi
  FROM deliveries)"""

DELIVERY_REVENUE = """
SELECT delivery_id, coalesce(fee, 0) + coalesce(tip, 0) AS gross_cents,
       coalesce(fee, 0) - coalesce(quoted_fee, 0) - coalesce(discount, 0) AS fee_variance_cents,
       fee / nullif(parcels, 0) AS fee_per_parcel,
       tip / nullif(coalesce(fee, 0) - coalesce(discount, 0), 0) AS tip_rate
FROM deliveries"""

DISTANCE_BANDS = f"""
SELECT store_name, (CASE WHEN distance_km >= 20 THEN 11 ELSE floor(distance_km / 2) + 1 END)::INTEGER AS band,
       count(*) AS n_deliveries, sum(gross_cents)::BIGINT AS gross_cents, sum(distance_km) AS total_km,
       sum(gross_cents) / nullif(sum(distance_km), 0) AS cents_per_km
FROM deliveries JOIN ({DELIVERY_DISTANCES}) USING (delivery_id) JOIN ({DELIVERY_REVENUE}) USING (delivery_id)
GROUP BY ALL"""
