"""End-to-end build tests: targets, idempotency, failure recovery and data quality gates."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from martwright import jobs
from martwright.checks import RESULTS_TABLE
from martwright.plans.gated import build_gated
from martwright.plans.loads.events import backfill_events
from martwright.plans.loads.guarded import load_guarded_fact, build_watermark_report
from martwright.plans.loads.orders import (
    ORDER_LOADS,
    batch_orders,
    delete_insert_orders,
    merge_orders,
    lookback_filter,
)
from martwright.plans.loads.revenue import refresh_daily_revenue
from martwright.plans.loads.sql import CAUGHT_UP_ORDERS, STRATEGY_SCORES
from martwright.plans.marts.build import (
    build_marts,
    load_dimension,
    load_fact,
    load_payments,
)
from martwright.plans.marts.expectations import (
    MART_CHECKS,
    SOURCE_CHECKS,
    STRICT_CHECKS,
)
from martwright.plans.marts.publishing import publish
from martwright.plans.marts.reconciling import summarize_changes_by_customer, reconcile
from martwright.plans.marts.sql import (
    CUSTOMER_DIMENSION,
    DIMENSION_AFTER_DAILY_BUILD,
    LATER_ORDER_ROWS,
    ORDER_FACT,
    ORDER_ROWS,
    RECONCILED_CUSTOMERS,
    dimension_sql,
    fact_sql,
)
from martwright.plans.marts.staging import amounts_paid
from martwright.plans.run import Run, run_on_both_extracts
from martwright.sources import MissingColumns
from martwright.tables import Table, Warehouse, finished_batches
from tests.comparing import assert_matches_sql, get_physical_plan, collect_sorted_rows
from tests.made_up import write_source, write_sources

# Synthetic source data that passes every check.
CUSTOMERS = [(1, "Ada", "Byron"), (2, "Bo", "Lund")]
ORDERS = [(10, 1, date(2026, 1, 5), "completed"), (11, 1, date(2026, 4, 29), "placed")]
PAYMENTS = [(20, 10, "coupon", "success", 1250, datetime(2026, 1, 5, 9))]


@pytest.fixture
def folder(tmp_path):
    write_sources(
        tmp_path / "sources",
        raw_customers=CUSTOMERS,
        raw_orders=ORDERS,
        raw_payments=PAYMENTS,
    )
    return tmp_path / "sources"


@pytest.fixture
def run(warehouse, folder):
    return Run(warehouse, str(folder))


def get_relations_with_status(report_df, status):
    return {row.relation_name for row in report_df.collect() if row.status == status}


def test_dev_build_does_not_modify_prod(spark, folder, tmp_path):
    jobs.build_marts_full(spark, str(folder), warehouse_dir=str(tmp_path))
    prod_warehouse = Warehouse(spark, str(tmp_path))
    prod_files = sorted((tmp_path / "prod").rglob("*"))
    dev_dimension_df = jobs.build_marts_dev(
        spark, str(folder), warehouse_dir=str(tmp_path)
    )
    assert sorted((tmp_path / "prod").rglob("*")) == prod_files
    assert collect_sorted_rows(dev_dimension_df)[0][-2:] == (1, Decimal(0))
    assert collect_sorted_rows(prod_warehouse.read("dim_customers"))[0][-2:] == (
        2,
        Decimal("12.50"),
    )
    assert (
        spark.table("stg_orders").count(),
        spark.table("dev_stg_orders").count(),
    ) == (2, 1)
    assert prod_warehouse.read(RESULTS_TABLE).where("status = 'pass'").count() == len(
        SOURCE_CHECKS + MART_CHECKS
    )


def test_daily_build_recovers_from_interruption_at_each_table_and_full_refresh_fixes_drift(
    spark, tmp_path, awkward_sources, stopping
):
    run = Run(Warehouse(spark, str(tmp_path), grain="day"), awkward_sources)
    initial_rows = collect_sorted_rows(build_marts(run.previous())["dim_customers"])
    for table_name in ("stg_payments", "fct_orders", "dim_customers"):
        with stopping(table_name):
            build_marts(run)
        assert collect_sorted_rows(run.warehouse.read("dim_customers")) == initial_rows
    assert_matches_sql(
        build_marts(run)["dim_customers"], DIMENSION_AFTER_DAILY_BUILD, awkward_sources
    )
    refreshed_marts = build_marts(replace(run, full_refresh=True))
    assert_matches_sql(
        refreshed_marts["dim_customers"], CUSTOMER_DIMENSION, awkward_sources
    )


@pytest.mark.parametrize(
    "load", [*ORDER_LOADS.values(), refresh_daily_revenue, load_payments]
)
def test_load_is_idempotent(warehouse, awkward_sources, load):
    run = Run(warehouse, awkward_sources)
    initial_rows = collect_sorted_rows(run_on_both_extracts(run, load).read())
    assert collect_sorted_rows(load(run).read()) == initial_rows


@pytest.mark.parametrize("load", [load_fact, merge_orders, delete_insert_orders])
def test_future_dated_order_blocks_new_rows_unless_ignore_future_is_set(
    run, folder, load
):
    future_order = (12, 1, date(2027, 4, 30), "placed")
    new_order = (13, 2, date(2026, 4, 30), "placed")
    write_source(folder, "raw_orders", [*ORDERS, future_order])
    load(run)
    write_source(folder, "raw_orders", [*ORDERS, future_order, new_order])
    assert not run.warnings and load(run).read().count() == 3
    (warning,) = run.warnings.values()
    assert (
        warning
        == "order_date reaches 2027-04-30, which holds back current rows; run with --ignore-future"
    )
    assert collect_sorted_rows(
        load(replace(run, ignore_future=True)).read().select("order_id")
    ) == [(10,), (11,), (12,), (13,)]


def test_resumed_backfill_matches_uninterrupted_backfill(
    spark, warehouse, awkward_sources
):
    run = Run(warehouse, awkward_sources)
    committed_dirs = backfill_events(run, stop_after=2).folders()
    resumed_table = backfill_events(run)
    assert set(committed_dirs) < set(resumed_table.folders())
    assert collect_sorted_rows(resumed_table.read()) == collect_sorted_rows(
        backfill_events(replace(run, warehouse=Warehouse(spark))).read()
    )


def test_known_data_quality_issues_warn_without_blocking_build(
    spark, shop_sources, tmp_path
):
    report_df = jobs.build_all_gated(spark, shop_sources, warehouse_dir=str(tmp_path))
    assert (
        len(get_relations_with_status(report_df, "done")) == report_df.count()
        and not report_df.where("checks_warned > 0").isEmpty()
    )
    warehouse = Warehouse(spark, str(tmp_path))
    sql_by_table = {
        "fct_orders": ORDER_FACT,
        "dim_customers": CUSTOMER_DIMENSION,
        "orders_replaced": ORDER_ROWS,
    }
    for table_name, sql in sql_by_table.items():
        assert_matches_sql(warehouse.read(table_name), sql, shop_sources)
    assert (
        warehouse.read("customer_history").count()
        == warehouse.read("dim_customers").count()
    )
    suite_results_df = jobs.source_check_suite(spark, shop_sources).union(
        jobs.mart_check_suite(spark, shop_sources)
    )
    assert collect_sorted_rows(
        warehouse.read(RESULTS_TABLE).drop("status", "checked_at")
    ) == collect_sorted_rows(suite_results_df.drop("status"))


def test_strict_checks_block_entire_build_on_dirty_sources(spark, shop_sources):
    report_df = jobs.build_all_gated(spark, shop_sources, checks=STRICT_CHECKS)
    assert get_relations_with_status(report_df, "failed") == {
        "raw_customers",
        "raw_orders",
        "raw_payments",
    }
    assert not get_relations_with_status(report_df, "done")


def test_one_invalid_row_in_large_source_skips_only_downstream_relations_until_fixed(
    run, folder
):
    write_source(
        folder,
        "raw_orders",
        [
            (order_id or None, 1, date(2026, 4, 29), "placed")
            for order_id in range(100_000)
        ],
    )
    report_df = build_gated(run)
    assert report_df.where("status = 'failed'").first().reason == "not_null on id"
    assert get_relations_with_status(report_df, "skipped") == {
        "stg_orders",
        "fct_orders",
        "dim_customers",
        *ORDER_LOADS,
    }
    assert set(run.warehouse.table_names()) == {
        RESULTS_TABLE,
        "customer_history",
        "stg_payments",
    }

    write_source(folder, "raw_orders", ORDERS)
    report_df = build_gated(run)
    assert get_relations_with_status(report_df, "done_earlier") == {
        "raw_customers",
        "raw_payments",
        "customer_history",
        "stg_payments",
    }
    assert (
        not get_relations_with_status(report_df, "skipped")
        and run.warehouse.table("stg_payments").version == 1
    )


def test_interrupted_build_resumes_and_failed_mart_check_skips_dimension(
    run, folder, stopping
):
    write_source(
        folder, "raw_orders", [*ORDERS, (12, None, date(2026, 4, 29), "placed")]
    )
    with stopping("orders_merged"):
        build_gated(run, STRICT_CHECKS)
    report_df = build_gated(run, STRICT_CHECKS)
    assert get_relations_with_status(report_df, "done") == {
        "orders_merged",
        "stg_customers",
        "stg_orders",
    }
    assert (
        get_relations_with_status(report_df, "failed"),
        get_relations_with_status(report_df, "skipped"),
    ) == ({"fct_orders"}, {"dim_customers"})
    assert run.warehouse.table("orders_appended").version == 1


def test_renamed_source_column_fails_instead_of_reading_nulls(spark, run, folder):
    payments_path = folder / "raw_payments.parquet"
    pq.write_table(
        pq.read_table(payments_path).rename_columns({"amount": "cents"}), payments_path
    )
    with pytest.raises(MissingColumns):
        build_marts(run)
    for job in (
        jobs.fct_orders,
        jobs.quarterly_revenue,
        jobs.group_by_first_n,
        jobs.stream_order_amounts,
    ):
        with pytest.raises(MissingColumns):
            job(spark, str(folder))
    report_df = build_gated(run, only=["fct_orders"])
    assert (
        report_df.where("status = 'failed'").first().reason
        == "raw_payments was delivered without amount"
    )
    assert get_relations_with_status(report_df, "skipped") == {
        "stg_payments",
        "fct_orders",
    }


def test_full_refresh_preserves_customer_history(run, folder):
    build_gated(run)
    write_source(folder, "raw_customers", [(1, "Ada", "King"), CUSTOMERS[1]])
    report_df = build_gated(
        replace(run, time=run.time + timedelta(days=1), full_refresh=True)
    )
    assert not get_relations_with_status(report_df, "done_earlier")
    assert collect_sorted_rows(
        run.warehouse.read("customer_history").select("last_name")
    ) == [("Byron",), ("King",), ("Lund",)]


def test_suggested_full_refresh_fixes_invalid_row_outside_lookback(run, folder):
    def build_and_get_failures(run):
        return collect_sorted_rows(
            build_gated(run, STRICT_CHECKS, only=["fct_orders"])
            .where("status = 'failed'")
            .select("reason")
        )

    write_source(
        folder, "raw_orders", [*ORDERS, (9, None, date(2026, 1, 1), "completed")]
    )
    initial_failures = build_and_get_failures(run)
    write_source(folder, "raw_orders", [*ORDERS, (9, 2, date(2026, 1, 1), "completed")])
    assert (
        build_and_get_failures(run) == initial_failures
        and "--full-refresh" in initial_failures[0][0]
    )
    assert build_and_get_failures(replace(run, full_refresh=True)) == []


def test_build_aggregates_payments_once_and_warns_on_future_watermark(run, folder):
    write_source(folder, "raw_orders", [*ORDERS, (12, 1, date(2027, 4, 30), "placed")])
    with patch(
        "martwright.plans.marts.pricing.amounts_paid", wraps=amounts_paid
    ) as amounts_paid_spy:
        first, second = (
            build_gated(replace(run, time=run.time + timedelta(days)))
            for days in (0, 1)
        )
    assert amounts_paid_spy.call_count == 2
    first, second = (
        report_df.where("relation_name = 'fct_orders'").first()
        for report_df in (first, second)
    )
    assert (first.rows_written, first.warning, second.rows_written) == (
        3,
        None,
        1,
    ) and "2027-04-30" in second.warning


def test_recent_order_id_range_is_pushed_down_to_payments_scan(run, configure):
    configure("spark.sql.maxMetadataStringLength", "500")
    assert (
        "GreaterThanOrEqual(orderid,11), LessThanOrEqual(orderid,11)"
        in get_physical_plan(amounts_paid(run, lookback_filter(run)))
    )


def test_strategy_comparison_detects_broken_strategy(spark, awkward_sources):
    with patch(
        "martwright.plans.loads.orders.insert_overwrite", Table.append
    ), pytest.raises(AssertionError):
        assert_matches_sql(
            jobs.strategy_comparison(spark, awkward_sources),
            STRATEGY_SCORES,
            awkward_sources,
        )


def test_default_daily_batching_preserves_completed_days_after_interruption(
    warehouse, awkward_sources, stopping
):
    first_run = Run(warehouse, awkward_sources)
    for run, num_writes in ((first_run, 3), (first_run.following(), 1)):
        with stopping("orders_batched", after=num_writes):
            batch_orders(run, stamped=True)
        partial_table = warehouse.table("orders_batched")
        assert partial_table.folders() and set(partial_table.folders()) < set(
            batch_orders(run, stamped=True).folders()
        )
    table = warehouse.table("orders_batched")
    assert collect_sorted_rows(finished_batches(table).groupBy("attempt").count()) == [
        (1, 15),
        (2, 22),
        (3, 5),
        (4, 4),
    ]
    assert batch_orders(first_run.following(), stamped=True).version == table.version
    assert_matches_sql(table.read(), CAUGHT_UP_ORDERS, awkward_sources)


def test_guarded_fact_merges_despite_future_dated_order_and_reports_watermarks(
    run, folder, stopping
):
    future_order = (12, 1, date(2027, 4, 30), "placed")
    new_order = (13, 2, date(2026, 5, 1), "placed")
    write_source(folder, "raw_orders", [*ORDERS, future_order])
    write_source(folder, "later_orders", [*ORDERS, future_order, new_order])
    load_guarded_fact(run)
    with stopping("fct_orders_guarded"):
        load_guarded_fact(run.following())
    table = load_guarded_fact(run.following())
    assert collect_sorted_rows(table.read().select("order_id", "last_run")) == [
        (10, 1),
        (11, 2),
        (12, 2),
        (13, 2),
    ]
    assert collect_sorted_rows(build_watermark_report(table)) == [
        (1, date(2026, 4, 30), None, 0),
        (2, date(2026, 5, 6), date(2026, 4, 29), 1),
    ]


def test_reconcile_recovers_from_interruption_at_each_table_and_matches_full_refresh(
    warehouse, awkward_sources, stopping
):
    first_run = Run(warehouse, awkward_sources)
    initial_rows = collect_sorted_rows(
        load_dimension(first_run, load_fact(first_run).read()).read()
    )
    next_run = first_run.following()
    for table_name in ("fct_order_changes", "fct_orders", "dim_customers"):
        with stopping(table_name):
            reconcile(next_run)
        assert collect_sorted_rows(warehouse.read("dim_customers")) == initial_rows
    changes_df = reconcile(next_run)
    dimension_df = warehouse.read("dim_customers")
    assert warehouse.table("fct_orders").version == 2
    assert_matches_sql(
        warehouse.read("fct_orders"), fact_sql(LATER_ORDER_ROWS), awkward_sources
    )
    assert_matches_sql(
        dimension_df, dimension_sql(fact_sql(LATER_ORDER_ROWS)), awkward_sources
    )
    assert_matches_sql(
        summarize_changes_by_customer(dimension_df, changes_df),
        RECONCILED_CUSTOMERS,
        awkward_sources,
    )


def test_other_session_reads_only_latest_published_rows(spark, run, folder):
    def read_statuses(view_name):
        return [
            status
            for (status,) in collect_sorted_rows(
                reader_session.table(f"published.{view_name}").select("status")
            )
        ]

    reader_session = spark.newSession()
    build_marts(run)
    publish(run, "published")
    write_source(folder, "raw_orders", [ORDERS[0], (*ORDERS[1][:3], "shipped")])
    load_fact(run)
    with patch(
        "martwright.tables.publishing.publish_view", side_effect=[None, OSError]
    ), pytest.raises(OSError):
        publish(run, "published")
    in_flight_df = reader_session.table("published.fct_orders")
    assert (read_statuses("fct_orders"), read_statuses("stg_orders")) == (
        ["completed", "placed"],
        ["completed", "shipped"],
    )
    publish(run, "published")
    assert (
        read_statuses("fct_orders") == ["completed", "shipped"]
        and in_flight_df.where("status = 'placed'").count() == 1
    )
    assert (
        reader_session.table("published.stg_customers").count()
        == reader_session.table("published.dim_customers").count()
        == 2
    )
