"""Tests for event-time microbatch loads and SCD Type 2 snapshots."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from martwright.functions.arguments import as_literal
from martwright.operators import ConflictingRows, versions
from martwright.operators.deduplicate import reporting_conflicts
from martwright.plans.loads.customers import (
    orders_with_customer_version,
    snapshot_customers,
)
from martwright.plans.loads.sql import CUSTOMER_HISTORY, ORDERS_WITH_NAMES
from martwright.plans.run import Run
from martwright.tables import (
    HISTORY_PARTITIONING,
    Batching,
    finished_batches,
    load_batches,
    snapshot,
)
from tests.comparing import (
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_rows,
    count_shuffled_rows,
)
from tests.made_up import write_sources

DAILY_BATCHING = Batching("day", begin=date(2026, 1, 2), lookback=1)


def january_timestamp(day, hour=12):
    return datetime(2026, 1, day, hour)


@pytest.fixture
def load(warehouse, frame):
    """Provide a function that loads (day in January, value) rows and returns the day of each processed batch."""

    def run_load(run_time, rows, **options):
        source_df = frame(
            "day date, v string",
            *((day and date(2026, 1, day), value) for day, value in rows)
        )
        batch_starts = load_batches(
            warehouse.table("t", DAILY_BATCHING.partitioning),
            source_df.where,
            DAILY_BATCHING,
            run_time,
            **options
        )
        return [start.day for start in batch_starts]

    return run_load


def read_day_values(warehouse):
    return [(day.day, value) for day, value in collect_sorted_rows(warehouse.read("t"))]


def test_incremental_run_reprocesses_only_lookback_and_clears_days_without_rows(
    load, warehouse
):
    assert load(
        january_timestamp(4),
        [(1, "early"), (2, "a"), (3, "b"), (4, "c"), (5, "future"), (None, "x")],
    ) == [2, 3, 4]
    assert load(january_timestamp(5), [(2, "missed"), (5, "d"), (5, "d")]) == [4, 5]
    assert read_day_values(warehouse) == [(2, "a"), (3, "b"), (5, "d"), (5, "d")]
    assert load(january_timestamp(5), []) == []
    assert load(january_timestamp(5, hour=18), []) == [4, 5]


def test_catches_up_after_missed_runs(load):
    load(january_timestamp(4), [])
    assert load(january_timestamp(9), []) == [4, 5, 6, 7, 8, 9]


def test_interrupted_run_resumes_with_pending_batches(load, warehouse, stopping):
    rows = [(day, "x") for day in (2, 4, 6)]
    with stopping("t", after=1):
        load(january_timestamp(6), rows, batches_per_write=2)
    committed_files = warehouse.read("t").inputFiles()
    assert read_day_values(warehouse) == [(2, "x")]
    assert load(january_timestamp(6), rows, batches_per_write=2) == [4, 5, 6]
    assert read_day_values(warehouse) == rows and set(committed_files) < set(
        warehouse.read("t").inputFiles()
    )
    assert [
        attempt
        for _, attempt in collect_sorted_rows(finished_batches(warehouse.table("t")))
    ] == [1, 1, 2, 2, 2]


def test_run_before_begin_date_creates_empty_table(load, warehouse):
    assert (
        load(january_timestamp(1), [(1, "early")]) == []
        and read_day_values(warehouse) == []
    )


@pytest.mark.parametrize(
    "size, batches, rows",
    [("hour", 3, 2), ("day", 2, 4), ("month", 2, 5), ("year", 2, 6)],
)
def test_batches_cover_full_half_open_periods(warehouse, frame, size, batches, rows):
    event_times = [
        datetime(2025, 12, 31, 21, 59),
        datetime(2025, 12, 31, 22),
        datetime(2026, 1, 1, 0, 59),
    ]
    event_times += [
        datetime(2026, 1, 1, 1),
        datetime(2026, 1, 2),
        datetime(2026, 2, 1),
        datetime(2027, 1, 1),
    ]
    batching = Batching("at", datetime(2025, 12, 31, 22, 30), size)
    table = warehouse.table("t", batching.partitioning)
    batch_starts = load_batches(
        table,
        frame("at timestamp_ntz", *zip(event_times)).where,
        batching,
        datetime(2026, 1, 1, 0, 10),
    )
    assert (len(batch_starts), table.read().count()) == (batches, rows)
    load_batches(
        table, frame("at timestamp_ntz").where, batching, datetime(2026, 1, 1, 0, 20)
    )
    assert table.read().count() == (1 if size == "hour" else 0)


def test_rejects_invalid_batch_config(warehouse, frame):
    with pytest.raises(ValueError, match="batch size"):
        Batching("day", date(2026, 1, 1), "week")
    with pytest.raises(ValueError, match="partitioned"):
        load_batches(
            warehouse.table("t"),
            frame("day date").where,
            DAILY_BATCHING,
            january_timestamp(4),
        )


@pytest.fixture
def apply_extract(warehouse, frame):
    def run_snapshot(day, *rows):
        extract_df = frame("k int, name string, visits int", *rows).withColumn(
            "at", as_literal(january_timestamp(day))
        )
        snapshot(
            warehouse.table("h", HISTORY_PARTITIONING),
            extract_df,
            "k",
            "at",
            tracked="name",
        )
        return collect_sorted_rows(
            warehouse.read("h").select(
                "k", F.day("valid_from"), F.day("valid_to"), "name", "visits"
            )
        )

    return run_snapshot


def test_tracked_column_changes_open_and_close_versions(apply_extract):
    apply_extract(1, (1, "a", 0), (2, None, 0), (3, "c", 0))
    apply_extract(2, (1, "A", 1), (1, "A", 1), (2, None, 1))
    assert apply_extract(3, (1, "a", 2), (2, "", 2), (3, "c", 2)) == [
        (1, 1, 2, "a", 0),
        (1, 2, 3, "A", 1),
        (1, 3, None, "a", 2),
        (2, 1, 3, None, 0),
        (2, 3, None, "", 2),
        (3, 1, None, "c", 0),
    ]


def test_replayed_stale_and_failed_snapshots_leave_history_unchanged(
    apply_extract, stopping
):
    history = apply_extract(2, (1, "a", 0))
    with stopping("h"):
        apply_extract(3, (1, "b", 0))
    with pytest.raises(ConflictingRows):
        apply_extract(3, (1, "b", 0), (1, "c", 0))
    assert apply_extract(2, (1, "a", 0)) == apply_extract(1, (1, "stale", 0)) == history
    assert len(apply_extract(3, (1, "b", 0))) == 2


def test_closed_versions_are_never_rewritten(apply_extract, warehouse):
    apply_extract(1, (1, "a", 0))
    apply_extract(2, (1, "b", 0))
    closed_version_dirs = warehouse.table("h").folders(["2026"])
    apply_extract(3, (1, "c", 0))
    assert closed_version_dirs and set(closed_version_dirs) < set(
        warehouse.table("h").folders()
    )


def test_incremental_snapshots_match_backfilled_history(warehouse, awkward_sources):
    run = Run(warehouse, awkward_sources)
    extracts_df = run.source("customer_extracts").withColumnRenamed("id", "customer_id")
    for (extracted_at,) in collect_sorted_rows(
        extracts_df.select("extracted_at").distinct()
    ):
        snapshot_customers(
            run, extracts_df.where(F.col("extracted_at") == as_literal(extracted_at))
        )
    assert_matches_sql(
        warehouse.read("customer_history"), CUSTOMER_HISTORY, awkward_sources
    )


def test_extracts_are_shuffled_once_without_redundant_structs(spark, fixed_plans):
    extracts_df = spark.range(600).selectExpr(
        "id % 100 AS k", "id div 200 AS at", "string(id div 400) AS name"
    )
    history_df = versions(extracts_df, "k", "at")
    assert count_shuffled_rows(history_df) == 600 and history_df.count() == 200
    assert "struct" not in get_physical_plan(history_df).partition("Exchange")[2]


def test_heavily_duplicated_extract_is_deduplicated_before_shuffle(spark, fixed_plans):
    extracts_df = spark.range(5000, numPartitions=4).selectExpr(
        "least(id, 100) AS k", "1 AS at", "'a' AS name"
    )
    history_df = versions(extracts_df, "k", "at")
    assert count_shuffled_rows(history_df) < 110 and history_df.count() == 101


def test_duplicates_with_null_keys_timestamps_or_values_add_no_versions(frame):
    rows = [
        (None, 1, None),
        (None, 2, None),
        (None, 3, ""),
        (1, None, "a"),
        (1, None, "b"),
        (1, 2, "c"),
    ]
    extracts_df = frame("k int, at int, name string", *rows * 3)
    history_df = versions(extracts_df, "k", "at").select("k", "valid_from", "name")
    assert collect_sorted_rows(history_df) == [
        (None, 1, None),
        (None, 3, ""),
        (1, None, "a"),
        (1, None, "b"),
        (1, 2, "c"),
    ]
    assert collect_sorted_rows(
        versions(extracts_df.drop("name"), "k", "at").select("k", "valid_from")
    ) == [(None, 1), (1, None)]
    assert collect_sorted_rows(versions(extracts_df.limit(0), "k", "at")) == []


@pytest.mark.parametrize("copies", [1, 20])
def test_detects_untracked_column_conflicts_within_extract(frame, as_if_large, copies):
    extracts_df = frame(
        "k int, at int, name string, visits int",
        *[(1, 1, "a", 0), (1, 1, "a", None)] * copies
    )
    with pytest.raises(ConflictingRows), reporting_conflicts():
        versions(extracts_df, "k", "at", tracked="name").select("name").collect()


def test_order_deduplication_and_customer_lookup_share_one_shuffle(
    spark, fixed_plans, tmp_path
):
    # Customer names are synthetic test data.
    extracts = [
        (customer_id, "Ada", None, january_timestamp(2)) for customer_id in range(50)
    ]
    orders = [
        (order_id, order_id % 100, date(2026, 1, 1 + order_id % 7), "placed")
        for order_id in range(300)
    ]
    orders += [
        (300, None, date(2026, 1, 5), None),
        (301, 1, None, ""),
        *orders[:20],
    ] * 2
    source_dir = write_sources(tmp_path, raw_orders=orders, customer_extracts=extracts)
    enriched_df = orders_with_customer_version(spark, source_dir)
    assert count_shuffled_rows(enriched_df) <= len(orders) + len(extracts)
    assert_matches_sql(enriched_df, ORDERS_WITH_NAMES, source_dir)
