from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from martwright import jobs
from martwright.checks import (
    RESULTS_TABLE,
    AcceptedRange,
    Check,
    NotNull,
    Recency,
    Relationships,
    Unique,
    checks_from_toml,
    evaluate,
    run_checks,
)
from martwright.plans.quality.suites import MONITORING_CHECKS
from martwright.sources import read_source
from martwright.tables import Warehouse
from tests.comparing import get_physical_plan, collect_sorted_rows


@pytest.fixture
def stored(warehouse, frame):
    warehouse.save("t", frame("k int, v int", (1, None), (1, None), (1, 5), (2, None)))
    return warehouse


@pytest.mark.parametrize("keep_rows", [False, True])
def test_checks_apply_filters_measures_thresholds_and_severity(stored, keep_rows):
    not_null = NotNull("v")
    expected = {
        Check("t", not_null): (3, "fail"),
        Check("t", not_null, name="filtered", where="k = 2", fail_if="> 1"): (
            1,
            "warn",
        ),
        Check("t", not_null, name="lenient", warn_if="> 3", fail_if="> 9"): (3, "pass"),
        Check("t", not_null, name="advisory", severity="warn"): (3, "warn"),
        Check("t", NotNull("k"), name="must_find_rows", fail_if="< 1"): (0, "fail"),
        Check("t", Unique("k"), measure="sum(n_records)"): (3, "fail"),
        Check("t", Unique("v"), measure="sum(n_records)"): (0, "pass"),
        Check("t", Relationships("v", "k"), against="t"): (1, "fail"),
    }
    results_df = run_checks(list(expected), stored.read, stored, keep_rows=keep_rows)
    assert list(map(tuple, results_df.collect())) == [
        (*check.identity, *outcome) for check, outcome in expected.items()
    ]


def test_check_error_does_not_abort_suite_unless_strict(stored):
    suite = [
        Check("t", NotNull("gone")),
        Check("t", NotNull("k")),
        Check("unbuilt", Unique("k")),
    ]
    results = run_checks(suite, stored.read, stored).collect()
    assert [result.status for result in results] == ["error", "pass", "error"]
    with pytest.raises(AnalysisException):
        run_checks(suite, stored.read, stored, strict=True)


def test_records_every_run_and_stores_failing_rows_on_request(stored):
    check = Check("t", NotNull("v"), where="k = 2")
    run_checks([check], stored.read, stored)
    assert not stored.table(check.failing_rows_table).exists
    run_checks([check], stored.read, stored, keep_rows=True)
    assert collect_sorted_rows(stored.read(check.failing_rows_table)) == [(2, None)]
    assert (
        collect_sorted_rows(stored.read(RESULTS_TABLE).drop("checked_at"))
        == [("t", "v", "not_null", 1, "fail")] * 2
    )


def test_row_level_rules_on_same_table_share_one_scan(spark, stored):
    suite = [
        Check("t", NotNull("k")),
        Check("t", NotNull("v"), where="k > 1"),
        Check("t", AcceptedRange("v", 0)),
    ]
    assert get_physical_plan(evaluate(spark, suite, stored.read)).count("FileScan") == 1


def test_rejects_duplicate_check_names(spark, stored):
    with pytest.raises(ValueError, match="different names"):
        evaluate(
            spark,
            [Check("t", NotNull("v")), Check("t", NotNull("v"), where="k = 1")],
            stored.read,
        )


def test_checks_can_be_declared_in_toml():
    toml_config = """
        [[check]]
        table = "trips"
        rule = "recency"
        column = "at"
        unit = "day"
        interval = 2
        as_of = 2026-01-10T12:00:00
        severity = "warn"

        [[check]]
        table = "trips"
        rule = "relationships"
        column = "store"
        against = "stores"
        other_column = "name"
    """
    assert checks_from_toml(toml_config) == [
        Check(
            "trips", Recency("at", "day", 2, datetime(2026, 1, 10, 12)), severity="warn"
        ),
        Check("trips", Relationships("store", "name"), against="stores"),
    ]


@pytest.mark.parametrize(
    "entry",
    ['rule = "perfect"', 'rule = "not_null"\ntable = "t"\ncolum = "k"', 'table = "t"'],
)
def test_rejects_invalid_check_config(entry):
    with pytest.raises(ValueError):
        checks_from_toml(f"[[check]]\n{entry}")


@pytest.mark.parametrize(
    "job, measure",
    [
        (jobs.check_equal_rowcount, "sum(diff_count)"),
        (jobs.check_fewer_rows_than, "sum(row_count_delta)"),
        (
            jobs.check_equality,
            "2 * greatest(count_if(which_diff = 'a_minus_b'), count_if(which_diff = 'b_minus_a'))",
        ),
    ],
)
def test_comparison_jobs_record_custom_failure_measure(
    spark, awkward_sources, tmp_path, job, measure
):
    (expected,) = (
        job(spark, awkward_sources, warehouse_dir=str(tmp_path))
        .selectExpr(measure)
        .first()
    )
    assert (
        Warehouse(spark, str(tmp_path)).read(RESULTS_TABLE).first().failures
        == expected
        > 0
    )


def test_expression_check_stores_full_failing_rows_on_request(
    spark, awkward_sources, tmp_path
):
    jobs.check_expression(
        spark, awkward_sources, expression="parcels > 0", keep_rows_in=str(tmp_path)
    )
    failing_df = Warehouse(spark, str(tmp_path)).read(
        "failing_rows/deliveries__expression_is_true"
    )
    expected_df = read_source(spark, awkward_sources, "deliveries").where(
        "parcels <= 0"
    )
    assert (
        failing_df.columns == expected_df.columns
        and failing_df.count() == expected_df.count() > 0
    )


def test_monitoring_stores_failing_rows_for_every_check(
    spark, awkward_sources, tmp_path
):
    jobs.check_suite_thresholds(spark, awkward_sources, warehouse_dir=str(tmp_path))
    assert all(
        Warehouse(spark, str(tmp_path)).read(check.failing_rows_table).count()
        for check in MONITORING_CHECKS
    )
