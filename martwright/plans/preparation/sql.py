"""Independent DuckDB reference queries over the source tables, used by tests to verify the preparation jobs."""

from __future__ import annotations


def url_parameter_sql(name: str) -> str:
    return f"nullif(string_split(string_split(url, '{name}=')[2], '&')[1], '')"


def slug_sql(text_expr: str) -> str:
    sanitized = f"regexp_replace(regexp_replace(lower({text_expr}), '[ -]+', '_', 'g'), '[^a-z0-9_]', '', 'g')"
    return rf"coalesce(regexp_replace({sanitized}, '^([0-9])', '_\1'), '')"


def _host_sql(url_expr: str) -> str:
    without_scheme = f"{url_expr}.replace('android-app://', '').replace('http://', '').replace('https://', '')"
    return f"regexp_extract({without_scheme}, '^[^/?]*')"


def _event_key_sql(null_marker: str) -> str:
    coalesced_fields = f"coalesce(user_id::VARCHAR, '{null_marker}'), coalesce(event_name, '{null_marker}')"
    return f"md5(concat_ws('-', event_id, event_version, {coalesced_fields}))"


ALL_EVENTS = """
SELECT 'web_events' AS source_relation, * FROM web_events
UNION ALL BY NAME
SELECT 'app_events' AS source_relation, * REPLACE (client_build::VARCHAR AS client_build) FROM app_events"""

ALL_PURCHASES = """
SELECT event_id, user_id, screen_name, client_build::VARCHAR AS client_build, event_time
FROM app_events WHERE event_name = 'purchase'
UNION ALL SELECT event_id, user_id, NULL, client_build, event_time FROM web_events WHERE event_name = 'purchase'"""

LATEST_EVENT_VERSIONS = "SELECT DISTINCT ON (event_id) * FROM web_events ORDER BY event_id, event_version DESC"

LATEST_EVENT_PER_USER = """
SELECT DISTINCT ON (user_id) * FROM web_events
ORDER BY user_id, event_time DESC NULLS LAST, event_id DESC, event_version DESC"""

EVENTS_WITHOUT_EMPTY_TEXT = """
SELECT * REPLACE (nullif(event_name, '') AS event_name, nullif(url, '') AS url, nullif(referrer, '') AS referrer,
                  nullif(client_build, '') AS client_build)
FROM web_events"""

EVENT_KEYS = f"""
SELECT event_id, event_version, {_event_key_sql("_surrogate_key_null_")} AS surrogate_key, {_event_key_sql("")} AS legacy_key
FROM web_events"""

EVENT_NUMBERS = "SELECT row_number() OVER () AS generated_number FROM web_events"

HOSTS_AND_PATHS = f"""
SELECT event_id, event_version, {_host_sql("url")} AS url_host,
       CASE WHEN contains(rest, '/') THEN regexp_extract(rest, '/([^?]*)', 1)
            WHEN contains(rest, '?') THEN '' ELSE rest END AS url_path,
       {_host_sql("referrer")} AS referrer_host
FROM (SELECT *, url.replace('http://', '').replace('https://', '') AS rest FROM web_events)"""

CAMPAIGN_PARAMETERS = f"""
SELECT event_id, event_version, {url_parameter_sql("utm_source")} AS utm_source,
       {url_parameter_sql("utm_medium")} AS utm_medium, {url_parameter_sql("utm_campaign")} AS utm_campaign
FROM web_events"""

DELIVERIES_WITH_ORDERS = r"""
SELECT d.*, o.user_id AS ord_user_id_now, o.order_date AS ord_order_date_now, o.status AS ord_status_now
FROM (SELECT COLUMNS(* EXCLUDE (store_lat, store_lon, drop_lat, drop_lon, note)) AS "dlv_\0" FROM deliveries) d
LEFT JOIN (SELECT DISTINCT * FROM raw_orders) o ON o.id = d.dlv_order_id"""

DELIVERY_FIELDS = " UNION ALL ".join(
    f"SELECT delivery_id, order_id, '{name}' AS field_name, {name}::VARCHAR AS value FROM deliveries"
    for name in "courier_id store_name quoted_fee fee tip discount parcels is_contactless note".split()
)

DELIVERY_SLUGS = f"""
SELECT delivery_id, {slug_sql("store_name")} AS store_slug, {slug_sql("note")} AS note_slug FROM deliveries"""
