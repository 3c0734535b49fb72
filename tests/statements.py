"""Maps each job with an exact result to its reference SQL query."""

from martwright import jobs
from martwright.plans.loads import sql as loads_sql
from martwright.plans.marts import sql as marts_sql
from martwright.plans.preparation import sql as preparation_sql
from martwright.plans.quality import sql as quality_sql
from martwright.plans.reports import sql as reports_sql
from martwright.streaming import sql as streaming_sql

REFERENCE_SQL = {
    jobs.build_marts_full: marts_sql.BUILD_REPORT,
    jobs.build_marts_incremental: marts_sql.DIMENSION_AFTER_DAILY_BUILD,
    jobs.build_marts_dev: marts_sql.DEVELOPMENT_DIMENSION,
    jobs.stg_customers: marts_sql.STAGED_CUSTOMERS,
    jobs.stg_orders: marts_sql.STAGED_ORDERS,
    jobs.stg_payments: marts_sql.STAGED_PAYMENTS,
    jobs.stg_payments_incremental: marts_sql.MERGED_PAYMENTS,
    jobs.fct_orders: marts_sql.ORDER_FACT,
    jobs.fct_orders_incremental: marts_sql.MERGED_ORDER_FACT,
    jobs.dim_customers: marts_sql.CUSTOMER_DIMENSION,
    jobs.publish_marts: marts_sql.ORDERS_WITH_CUSTOMER_TOTALS,
    jobs.reconcile_marts: marts_sql.RECONCILED_CUSTOMERS,
    jobs.future_dated_mark: loads_sql.GUARDED_FACT,
    jobs.inc_append: loads_sql.APPENDED_ORDERS,
    jobs.inc_merge: loads_sql.MERGED_ORDERS,
    jobs.inc_delete_insert: loads_sql.REINSERTED_ORDERS,
    jobs.inc_insert_overwrite: loads_sql.OVERWRITTEN_ORDERS,
    jobs.inc_replace_where: loads_sql.REPLACED_ORDERS,
    jobs.inc_microbatch: loads_sql.BATCHED_ORDERS,
    jobs.microbatch_catch_up: loads_sql.CAUGHT_UP_ORDERS,
    jobs.daily_revenue_refresh: loads_sql.REFRESHED_DAILY_REVENUE,
    jobs.incremental_drift_audit: loads_sql.FACT_DRIFT,
    jobs.lookback_coverage: loads_sql.LOOKBACK_COVERAGE,
    jobs.strategy_comparison: loads_sql.STRATEGY_SCORES,
    jobs.events_lookback_load: loads_sql.EVENTS_AFTER_LOOKBACK,
    jobs.events_microbatch_backfill: loads_sql.BACKFILLED_MONTHS,
    jobs.customer_snapshot: loads_sql.CUSTOMER_HISTORY,
    jobs.orders_with_customer_version: loads_sql.ORDERS_WITH_NAMES,
    jobs.seed_csv_load: loads_sql.PARSED_CONTACT_LINES,
    jobs.source_check_suite: quality_sql.SOURCE_CHECK_RESULTS,
    jobs.mart_check_suite: quality_sql.MART_CHECK_RESULTS,
    jobs.check_suite_thresholds: quality_sql.MONITORING_CHECK_RESULTS,
    jobs.check_accepted_values: quality_sql.UNKNOWN_STATUSES,
    jobs.check_relationships: quality_sql.ORPHANED_ORDERS,
    jobs.check_not_empty_string: quality_sql.BLANK_NAMES,
    jobs.check_equal_rowcount: quality_sql.DAILY_ORDER_COUNTS,
    jobs.check_equality: quality_sql.DIFFERING_ORDERS,
    jobs.check_unique: quality_sql.DUPLICATE_PAYMENT_IDS,
    jobs.check_not_null: quality_sql.PAYMENTS_WITHOUT_ORDER,
    jobs.check_unique_combination: quality_sql.POSSIBLE_DOUBLE_CHARGES,
    jobs.check_sequential_numbers: quality_sql.PAYMENT_ID_GAPS,
    jobs.check_non_negative_totals: quality_sql.NEGATIVE_ORDER_TOTALS,
    jobs.check_relationships_where: quality_sql.PAYMENTS_WITHOUT_LIVE_ORDER,
    jobs.check_cardinality_equality: quality_sql.DIFFERING_PAYMENT_COUNTS,
    jobs.check_equality_precision: quality_sql.DIFFERING_ROUNDED_PAYMENTS,
    jobs.check_fewer_rows_than: quality_sql.PAYMENT_GROWTH,
    jobs.check_expression: quality_sql.INVALID_DELIVERIES,
    jobs.check_accepted_range: quality_sql.OUT_OF_RANGE_DELIVERY_VALUES,
    jobs.check_columns_equal: quality_sql.FEE_QUOTE_MISMATCHES,
    jobs.check_not_in: quality_sql.DELIVERIES_ABSENT_FROM_PAYMENTS,
    jobs.check_recency: quality_sql.STALE_STORES,
    jobs.check_at_least_one: quality_sql.STORES_WITHOUT_TIPS,
    jobs.check_not_null_proportion: quality_sql.STORES_WITH_MISSING_COORDINATES,
    jobs.check_ranges_courier_trips: quality_sql.OVERLAPPING_TRIPS,
    jobs.check_not_accepted_values: quality_sql.BANNED_EVENT_NAMES_FOUND,
    jobs.check_not_constant: quality_sql.USERS_WITH_ONE_EVENT_NAME,
    jobs.check_column_set: quality_sql.APP_EVENT_COLUMN_DRIFT,
    jobs.check_ranges_subscriptions: quality_sql.BILLING_PERIOD_VIOLATIONS,
    jobs.check_sequential_dates: quality_sql.NON_SEQUENTIAL_WEEKS,
    jobs.all_events: preparation_sql.ALL_EVENTS,
    jobs.all_purchases: preparation_sql.ALL_PURCHASES,
    jobs.deduplicate_events: preparation_sql.LATEST_EVENT_VERSIONS,
    jobs.latest_event_per_user: preparation_sql.LATEST_EVENT_PER_USER,
    jobs.events_without_empty_text: preparation_sql.EVENTS_WITHOUT_EMPTY_TEXT,
    jobs.event_keys: preparation_sql.EVENT_KEYS,
    jobs.event_numbers: preparation_sql.EVENT_NUMBERS,
    jobs.url_host_path: preparation_sql.HOSTS_AND_PATHS,
    jobs.url_parameters: preparation_sql.CAMPAIGN_PARAMETERS,
    jobs.deliveries_with_orders: preparation_sql.DELIVERIES_WITH_ORDERS,
    jobs.unpivot_deliveries: preparation_sql.DELIVERY_FIELDS,
    jobs.delivery_slugs: preparation_sql.DELIVERY_SLUGS,
    jobs.quarterly_revenue: reports_sql.QUARTERLY_REVENUE,
    jobs.daily_revenue_spine: reports_sql.REVENUE_CALENDAR,
    jobs.monthly_finance_dashboard: reports_sql.MONTHLY_FINANCE,
    jobs.pivot_payment_methods: reports_sql.AMOUNTS_BY_METHOD,
    jobs.width_bucket_histogram: reports_sql.PAYMENT_HISTOGRAM,
    jobs.group_by_first_n: reports_sql.PAYMENT_ROLLUP,
    jobs.columns_as_arrays: reports_sql.PAYMENT_COUNT_ARRAYS,
    jobs.single_value_lookup: reports_sql.PAYMENTS_SINCE_CUTOFFS,
    jobs.pivot_status_counts: reports_sql.ORDER_COUNTS_BY_STATUS,
    jobs.monthly_active_subscriptions: reports_sql.ACTIVE_SUBSCRIPTIONS,
    jobs.campaign_traffic: reports_sql.CAMPAIGN_TRAFFIC,
    jobs.hourly_events_spine: reports_sql.HOURLY_TRAFFIC,
    jobs.pivot_distinct_users: reports_sql.DAILY_FUNNEL,
    jobs.pivot_discovered_values: reports_sql.DAILY_EVENT_COUNT_CELLS,
    jobs.column_profile: reports_sql.WEB_EVENT_PROFILE,
    jobs.column_values_top_k: reports_sql.MOST_VIEWED_URLS,
    jobs.delivery_distances: reports_sql.DELIVERY_DISTANCES,
    jobs.delivery_takings: reports_sql.DELIVERY_REVENUE,
    jobs.delivery_distance_bands: reports_sql.DISTANCE_BANDS,
    jobs.stream_append_events: streaming_sql.APP_EVENT_LOG,
    jobs.stream_dedup_events: streaming_sql.WEB_EVENT_LOG,
    jobs.stream_daily_window: streaming_sql.DAILY_EVENT_WINDOWS,
    jobs.stream_upsert_orders: streaming_sql.CURRENT_ORDERS,
    jobs.stream_order_amounts: streaming_sql.ORDER_AMOUNTS,
    jobs.stream_payment_quarantine: streaming_sql.PAYMENT_ROUTES,
}
