"""Independent DuckDB reference queries over the source tables. Tests compare the load jobs' output against them."""

from __future__ import annotations

from martwright.plans.marts.sql import (
    LATER_ORDER_ROWS,
    ORDER_FACT,
    ORDER_ROWS,
    PRIOR_ORDER_ROWS,
    fact_sql,
    merged_fact_sql,
)

_TWO_RUNS_CTE = f"""
WITH earlier AS ({PRIOR_ORDER_ROWS}),
     latest AS ({ORDER_ROWS}),
     newest AS (SELECT max(order_date) AS day FROM earlier),
     unsettled AS (FROM latest WHERE order_date >= coalesce((SELECT day - 3 FROM newest), order_date)),
     recent AS (FROM latest WHERE order_date >= DATE '2026-04-27')"""

APPENDED_ORDERS = f"""{_TWO_RUNS_CTE}
FROM earlier UNION ALL FROM latest WHERE order_date > coalesce((SELECT day FROM newest), order_date - 1)"""

MERGED_ORDERS = f"""{_TWO_RUNS_CTE}
SELECT DISTINCT *, TIMESTAMP '2026-04-29 12:00' AS updated_at FROM earlier ANTI JOIN unsettled USING (order_id)
UNION SELECT order_id, e.customer_id, e.order_date, u.status, u.amount, TIMESTAMP '2026-04-30 12:00'
FROM earlier e JOIN unsettled u USING (order_id)
UNION SELECT *, TIMESTAMP '2026-04-30 12:00' FROM unsettled ANTI JOIN earlier USING (order_id)"""

REINSERTED_ORDERS = f"""{_TWO_RUNS_CTE}
FROM earlier ANTI JOIN unsettled USING (order_id) UNION ALL FROM unsettled"""

OVERWRITTEN_ORDERS = f"""{_TWO_RUNS_CTE}
FROM earlier ANTI JOIN recent USING (order_date) UNION ALL FROM recent"""

REPLACED_ORDERS = f"""{_TWO_RUNS_CTE}
FROM earlier WHERE order_date < DATE '2026-04-27' OR order_date IS NULL UNION ALL FROM recent"""

BATCHED_ORDERS = f"""{_TWO_RUNS_CTE}
FROM earlier WHERE order_date BETWEEN DATE '2026-03-22' AND DATE '2026-04-26'
UNION ALL FROM recent WHERE order_date <= DATE '2026-04-30'"""

CAUGHT_UP_ORDERS = f"""
SELECT *, DATE '2026-04-30' AS loaded_on FROM ({ORDER_ROWS}) WHERE order_date BETWEEN '2026-03-22' AND '2026-04-27'
UNION ALL
SELECT *, DATE '2026-05-06' FROM ({LATER_ORDER_ROWS}) WHERE order_date BETWEEN '2026-04-28' AND '2026-05-06'"""

GUARDED_FACT = f"""
WITH after_1 AS (SELECT *, 1 AS last_run FROM ({fact_sql(PRIOR_ORDER_ROWS)})),
     taken_2 AS (
       SELECT DISTINCT *, 2 FROM ({ORDER_ROWS}) WHERE order_date > (
         SELECT coalesce(max(order_date) - 3, '1900-01-01') FROM after_1 WHERE order_date <= '2026-04-29')),
     after_2 AS (FROM after_1 ANTI JOIN taken_2 USING (order_id) UNION ALL FROM taken_2),
     taken_3 AS (
       SELECT DISTINCT *, 3 FROM ({LATER_ORDER_ROWS}) WHERE order_date > (
         SELECT coalesce(max(order_date) - 3, '1900-01-01') FROM after_2 WHERE order_date <= '2026-04-30'))
FROM after_2 ANTI JOIN taken_3 USING (order_id) UNION ALL FROM taken_3"""

REFRESHED_DAILY_REVENUE = f"""
SELECT order_date, status, count(*) AS total_orders, sum(amount)::DECIMAL(20, 2) AS total_revenue,
       count(DISTINCT customer_id) AS unique_customers
FROM (SELECT DISTINCT * FROM ({OVERWRITTEN_ORDERS})) GROUP BY ALL"""

FACT_DRIFT = f"""
SELECT order_id,
       CASE WHEN m.amount IS NULL THEN 'missing' WHEN f.amount IS NULL THEN 'extra' ELSE 'changed' END AS drift,
       m.amount AS merged_amount, f.amount AS full_amount
FROM ({merged_fact_sql(fact_sql(PRIOR_ORDER_ROWS), ORDER_FACT)}) m FULL JOIN ({ORDER_FACT}) f USING (order_id)
WHERE m.customer_id IS DISTINCT FROM f.customer_id OR m.order_date IS DISTINCT FROM f.order_date
   OR m.status IS DISTINCT FROM f.status OR m.amount IS DISTINCT FROM f.amount"""

LOOKBACK_COVERAGE = f"""
WITH earlier AS ({fact_sql(PRIOR_ORDER_ROWS)}),
     latest AS ({ORDER_FACT}),
     changes AS (FROM latest EXCEPT FROM earlier),
     bounds AS (
       SELECT lookback_days, coalesce((SELECT max(order_date) FROM earlier) - lookback_days, DATE '1900-01-01') AS bound
       FROM unnest([0, 1, 2, 3, 7, 14, 30, 90, 365]) tried(lookback_days))
SELECT lookback_days, (SELECT count(*) FROM latest WHERE order_date > bound) AS orders_merged,
       (SELECT count(*) FROM changes WHERE order_date > bound) AS changes_caught,
       (SELECT count(*) FROM changes WHERE order_date <= bound) AS changes_missed
FROM bounds"""

STRATEGY_SCORES = " UNION ALL ".join(
    f"""(
    WITH held AS (SELECT DISTINCT order_id, customer_id, order_date, status, amount FROM ({query})),
         truth AS ({ORDER_ROWS})
    SELECT '{strategy}' AS strategy, (SELECT count(*) FROM held) AS row_count,
           (SELECT count(*) FROM (FROM truth EXCEPT FROM held)) AS missing_rows,
           (SELECT count(*) FROM (FROM held EXCEPT FROM truth)) AS stale_rows)"""
    for strategy, query in (
        ("append", APPENDED_ORDERS),
        ("merge", MERGED_ORDERS),
        ("delete_insert", REINSERTED_ORDERS),
        ("insert_overwrite", OVERWRITTEN_ORDERS),
        ("replace_where", REPLACED_ORDERS),
        ("microbatch", BATCHED_ORDERS),
    )
)

EVENTS_AFTER_LOOKBACK = """
WITH earlier AS (FROM web_events WHERE received_at < TIMESTAMP '2026-04-20'),
     taken AS (
       FROM web_events
       WHERE coalesce(event_time > (SELECT max(event_time) - INTERVAL 72 HOUR FROM earlier), event_time IS NOT NULL))
SELECT event_id, event_version, user_id, event_name, event_time, max(run) AS last_run
FROM (SELECT *, 1 AS run FROM earlier UNION ALL SELECT *, 2 FROM taken) GROUP BY ALL"""

BACKFILLED_MONTHS = """
SELECT month::DATE AS batch_start, CASE WHEN month < TIMESTAMP '2026-02-01' THEN 1 ELSE 2 END AS attempt,
       count(event_id) AS row_count, count(DISTINCT event_id) AS event_count
FROM range(TIMESTAMP '2025-11-01', TIMESTAMP '2026-05-01', INTERVAL 1 MONTH) months(month)
LEFT JOIN web_events ON date_trunc('month', event_time) = month
GROUP BY ALL"""

CUSTOMER_HISTORY = """
WITH changes AS (
  FROM (SELECT DISTINCT * FROM customer_extracts)
  WINDOW in_time AS (PARTITION BY id ORDER BY extracted_at)
  QUALIFY row_number() OVER in_time = 1 OR first_name IS DISTINCT FROM lag(first_name) OVER in_time
       OR last_name IS DISTINCT FROM lag(last_name) OVER in_time)
SELECT id AS customer_id, first_name, last_name, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY id ORDER BY extracted_at) AS valid_to,
       md5(id::VARCHAR || '-' || extracted_at::VARCHAR) AS version_id
FROM changes"""

ORDERS_WITH_NAMES = f"""
SELECT o.id AS order_id, o.user_id AS customer_id, o.order_date, h.first_name, h.last_name, h.valid_from
FROM raw_orders o LEFT JOIN ({CUSTOMER_HISTORY}) h ON h.customer_id = o.user_id AND h.valid_from <= o.order_date
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY h.valid_from DESC) = 1"""

_SEVEN_FIELDS = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 7)
_HEADER = "id,first_name,last_name,email,ip_address,created_at,is_active"

PARSED_CONTACT_LINES = rf"""
WITH fields AS (
  SELECT line_id, regexp_full_match(line_text, '{_SEVEN_FIELDS}') AS well_formed,
         regexp_extract(line_text, '^{_SEVEN_FIELDS}$', ['a', 'b', 'c', 'd', 'e', 'f', 'g']) AS found
  FROM people_lines WHERE line_text NOT IN ('{_HEADER}', chr(65279) || '{_HEADER}')),
texts AS (
  SELECT line_id, well_formed,
         [nullif(CASE WHEN f[1] = '"' THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END, '')
          FOR f IN [found.a, found.b, found.c, found.d, found.e, found.f, found.g]] AS v
  FROM fields),
valid AS (
  SELECT line_id, try_cast(v[1] AS BIGINT) AS id, v[2] AS first_name, v[3] AS last_name, v[4] AS email,
         v[5] AS ip_address, try_cast(v[6] AS TIMESTAMP) AS created_at, lower(v[7]) = 'true' AS is_active
  FROM texts
  WHERE well_formed
    AND (v[1] IS NULL OR regexp_full_match(v[1], '-?[0-9]+') AND try_cast(v[1] AS BIGINT) IS NOT NULL)
    AND (v[6] IS NULL OR length(v[6]) = 19 AND try_cast(v[6] AS TIMESTAMP)::VARCHAR = v[6])
    AND (v[7] IS NULL OR lower(v[7]) IN ('true', 'false')))
SELECT texts.line_id, valid.line_id IS NOT NULL AS is_valid, valid.* EXCLUDE (line_id)
FROM texts LEFT JOIN valid ON valid.line_id = texts.line_id"""
