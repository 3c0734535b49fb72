"""Check that every job with an exact result matches its reference SQL."""

import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from martwright import jobs
from tests.comparing import assert_matches_sql, get_physical_plan
from tests.conditions import plans_for_large_tables, setting
from tests.statements import REFERENCE_SQL

parametrize_jobs = pytest.mark.parametrize(
    "job", REFERENCE_SQL, ids=lambda job: job.__name__
)


def compare(spark, job, source_dir):
    result_df = job(spark, source_dir)
    assert_matches_sql(result_df, REFERENCE_SQL[job], source_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
    )


def compare_all_jobs(spark, source_dir):
    """Return a completed comparison future per job. Jobs run concurrently, as they are mostly idle on small tables."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            job: pool.submit(compare, spark, job, source_dir) for job in REFERENCE_SQL
        }


@pytest.fixture(scope="module")
def on_shop_tables(spark, shop_sources):
    return compare_all_jobs(spark, shop_sources)


@pytest.fixture(scope="module")
def on_awkward_tables(spark, awkward_sources):
    with plans_for_large_tables(spark), setting(
        spark, "spark.sql.session.timeZone", "Europe/Berlin"
    ):
        return compare_all_jobs(spark, awkward_sources)


@pytest.fixture(scope="module")
def on_empty_tables(spark, empty_sources):
    return compare_all_jobs(spark, empty_sources)


@parametrize_jobs
def test_matches_sql_on_shop_tables(on_shop_tables, job):
    on_shop_tables[job].result()


@parametrize_jobs
def test_matches_sql_on_edge_cases_with_large_table_plans(on_awkward_tables, job):
    on_awkward_tables[job].result()


@parametrize_jobs
def test_matches_sql_on_empty_tables(on_empty_tables, job):
    with (
        pytest.raises(ValueError, match="at least 1")
        if job is jobs.event_numbers
        else nullcontext()
    ):
        on_empty_tables[job].result()


def test_only_jobs_without_exact_results_lack_reference_sql():
    jobs_without_sql = set(jobs.__all__) - {job.__name__ for job in REFERENCE_SQL}
    assert jobs_without_sql == {
        "approx_frequent_values",
        "approx_unique_customers",
        "build_all_gated",
        "customer_segments",
    }
