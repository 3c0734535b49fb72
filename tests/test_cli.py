"""Tests for the CLI. The contacts and the malformed line in the CSV input are synthetic test data."""

from datetime import datetime

import pytest

from martwright import jobs
from martwright.cli import main, utc_time
from martwright.plans.loads.sql import MERGED_ORDERS
from martwright.plans.marts.sql import DEVELOPMENT_DIMENSION
from martwright.plans.reports.sql import MONTHLY_FINANCE
from martwright.tables import Warehouse
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.made_up import CSV_HEADER
from tests.statements import REFERENCE_SQL


@pytest.fixture
def kept_in(warehouse):
    return ["--warehouse", warehouse.path.removesuffix("/prod")]


@pytest.fixture
def places(kept_in, awkward_sources):
    return [*kept_in, "--sources", awkward_sources]


def test_load_merges_consecutive_daily_extracts(places, warehouse, awkward_sources):
    assert (
        main(
            [
                "load",
                "orders_merged",
                *places,
                "--extract",
                "prior",
                "--run-time",
                "2026-04-29T12:00",
            ]
        )
        == 0
    )
    assert (
        main(["load", "orders_merged", *places, "--run-time", "2026-04-30T12:00"]) == 0
    )
    assert_matches_sql(warehouse.read("orders_merged"), MERGED_ORDERS, awkward_sources)


def test_builds_marts_for_non_prod_target(spark, places, awkward_sources):
    assert main(["marts", *places, "--target", "ci", "--run-time", "2026-04-30"]) == 0
    assert_matches_sql(
        Warehouse(spark, places[1], "ci").read("dim_customers"),
        DEVELOPMENT_DIMENSION,
        awkward_sources,
    )


def test_report_and_drift_commands_read_partially_built_warehouse(
    spark, kept_in, warehouse, shop_sources, tmp_path
):
    source_args = ["--sources", shop_sources]
    assert (
        main(
            [
                "build",
                *source_args,
                *kept_in,
                "--extract",
                "prior",
                "--only",
                "fct_orders",
            ]
        )
        == 0
    )
    assert warehouse.table_names() == ["check_results", "fct_orders", "stg_payments"]
    main(["drift", *source_args, *kept_in, "--output", str(tmp_path / "before")])
    assert (
        main(
            [
                "build",
                *source_args,
                *kept_in,
                "--full-refresh",
                "--only",
                "dim_customers",
            ]
        )
        == 0
    )
    main(["drift", *source_args, *kept_in, "--output", str(tmp_path / "after")])
    assert [
        spark.read.parquet(str(tmp_path / name)).isEmpty()
        for name in ("before", "after")
    ] == [False, True]
    main(["report", "monthly_finance", *kept_in, "--output", str(tmp_path / "report")])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "report")), MONTHLY_FINANCE, shop_sources
    )


def test_exit_code_is_nonzero_for_failures_but_not_warnings(places, tmp_path):
    config_path = tmp_path / "checks.toml"
    config_path.write_text(
        '[[check]]\ntable = "raw_orders"\nrule = "unique"\ncolumn = "id"\nseverity = "warn"'
    )
    assert main(["check", *places, "--declared", str(config_path)]) == 0
    assert main(["check", *places]) == 1
    assert main(["build", *places, "--strict"]) == 1


def test_streaming_table_can_be_compacted_and_queried(spark, places, kept_in, tmp_path):
    main(["stream", "append_events", *places])
    main(["compact", "app_event_log", *kept_in])
    main(
        [
            "sql",
            "SELECT count(*) AS n FROM app_event_log",
            *kept_in,
            "--output",
            str(tmp_path / "answer"),
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "answer"))) == [(300,)]


def test_loads_csv_files_and_quarantines_malformed_contacts(
    kept_in, warehouse, tmp_path
):
    (tmp_path / "people.csv").write_text(f"{CSV_HEADER}\n1,Ada,,,,,true\nbroken\n")
    (tmp_path / "zones.csv").write_text("zip,fee\n01067,250\n")
    main(["contacts", str(tmp_path / "people.csv"), *kept_in])
    main(
        [
            "seed",
            "zones",
            str(tmp_path / "zones.csv"),
            "--type",
            "zip",
            "string",
            *kept_in,
        ]
    )
    assert collect_sorted_rows(warehouse.read("contacts")) == [
        (1, "Ada", None, None, None, None, True)
    ]
    assert collect_sorted_rows(warehouse.read("contacts_quarantine")) == [
        ("people.csv", "broken")
    ]
    assert collect_sorted_rows(warehouse.read("zones")) == [("01067", 250)]


def test_jobs_are_listed_and_run_by_name(spark, awkward_sources, tmp_path, capsys):
    main(["jobs"])
    assert [
        line.split()[0] for line in capsys.readouterr().out.splitlines()
    ] == jobs.__all__
    main(
        [
            "job",
            "check_unique",
            "--sources",
            awkward_sources,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")),
        REFERENCE_SQL[jobs.check_unique],
        awkward_sources,
    )


def test_run_time_with_offset_is_converted_to_utc():
    assert utc_time("2026-04-30T01:00+02:00") == datetime(2026, 4, 29, 23)
