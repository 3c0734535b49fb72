"""Tests for table storage and load strategies: write semantics, partition handling and atomicity on failure."""

import random
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from martwright import tables
from martwright.folders import materialized, staged
from martwright.operators import ConflictingRows, paired
from martwright.tables import Partitioning, Table, Warehouse
from martwright.tables.table import NULL_PARTITION
from tests.comparing import sort_rows, get_physical_plan, collect_sorted_rows

SCHEMA = "k int, day date, v string"
JAN, FEB, MAR = (date(2026, month, 15) for month in (1, 2, 3))
ROWS = [(1, JAN, "a"), (2, FEB, "b"), (3, MAR, "c"), (4, None, "d")]
PARTITIONINGS = [
    None,
    Partitioning("day"),
    Partitioning("day", "month"),
    Partitioning("day", "day"),
]


@pytest.fixture
def table(warehouse, frame):
    monthly_table = warehouse.table("t", Partitioning("day", "month"))
    monthly_table.replace(frame(SCHEMA, *ROWS))
    return monthly_table


@pytest.mark.parametrize("layout", PARTITIONINGS)
@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None, "")],
        [*ROWS, (5, date(1, 1, 1), "e"), (6, date(9999, 12, 31), "f")],
    ],
)
def test_rows_schema_and_partitioning_round_trip(warehouse, frame, layout, rows):
    warehouse.table("t", layout).replace(frame(SCHEMA, *rows))
    assert warehouse.table("t").partitioning == layout
    assert warehouse.read("t").dtypes == frame(SCHEMA).dtypes
    assert collect_sorted_rows(warehouse.read("t")) == rows


def test_uses_declared_partition_grain_unless_warehouse_overrides_it(
    spark, warehouse, frame
):
    for wh, expected in (
        (warehouse, ["202601", "202602", "202603"]),
        (Warehouse(spark, grain="year"), ["2026"]),
    ):
        wh.table("t", wh.by_date("day", "month")).append(frame(SCHEMA, *ROWS))
        assert wh.table("t").partitions == [NULL_PARTITION, *expected]


@pytest.mark.parametrize("divided", [Warehouse.by_date, Warehouse.by_time])
def test_insert_overwrite_preserves_other_daily_partitions(warehouse, frame, divided):
    april_rows = [(day, date(2026, 4, day), "old") for day in range(20, 31)]
    updated_rows = [(key, day, "new") for key, day, _ in april_rows[-3:]]
    table = warehouse.table("t", divided(warehouse, "day"))
    table.replace(frame(SCHEMA, *april_rows))
    tables.insert_overwrite(table, frame(SCHEMA, *updated_rows))
    assert (
        collect_sorted_rows(table.read()) == april_rows[:-3] + updated_rows
        and table.rows_written == 14
    )


@pytest.mark.parametrize("layout", PARTITIONINGS[1:])
def test_date_range_reads_only_matching_partitions(warehouse, frame, layout):
    table = warehouse.table("t", layout)
    table.replace(frame(SCHEMA, *ROWS))
    february_df = table.read_between(date(2026, 2, 1), FEB)
    assert (
        collect_sorted_rows(february_df) == [ROWS[1]]
        and len(february_df.inputFiles()) == 1
    )
    watermarks = (
        tables.stored_mark(table, "day", up_to)
        for up_to in (date(2026, 3, 14), MAR, None)
    )
    assert tuple(frame("one int", (1,)).select(*watermarks).first()) == (FEB, MAR, MAR)


def test_merge_pushes_down_key_range_to_target_scan(
    table, frame, configure, monkeypatch
):
    configure("spark.sql.maxMetadataStringLength", "500")
    plans, partitions_of = [], Table.partitions_of
    monkeypatch.setattr(
        Table,
        "partitions_of",
        lambda self, df: plans.append(get_physical_plan(df)) or partitions_of(self, df),
    )
    tables.merge(table, frame(SCHEMA, (3, MAR, "x"), (7, MAR, "y")), "k")
    assert "GreaterThanOrEqual(k,3), LessThanOrEqual(k,7)" in plans[0]


def test_apply_differences_inserts_updates_moves_and_deletes_rows(table, frame):
    expected = [(1, JAN, "a"), (2, None, "b"), (4, None, None), (5, MAR, "e")]
    january_dirs = table.folders(["202601"])
    diff_df = paired(table.read(), frame(SCHEMA, *expected), "k").where(
        "NOT old <=> new"
    )
    tables.apply_differences(table, diff_df, "k")
    assert (
        collect_sorted_rows(table.read()) == expected
        and table.folders(["202601"]) == january_dirs
    )


def test_date_filter_prunes_partitions(warehouse, frame):
    warehouse.table("t", Partitioning("day")).replace(frame(SCHEMA, *ROWS))
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(
        warehouse.read("t").where(F.col("day") == FEB)
    )


def test_rejects_invalid_operations(warehouse, table, frame):
    with pytest.raises(LookupError, match="not been built"):
        warehouse.read("unknown")
    with pytest.raises(ValueError, match="rebuild it"):
        table.append(frame("k int, day date", (1, JAN)))
    with pytest.raises(ValueError, match="date or a whole number"):
        warehouse.table("by_text", Partitioning("v")).replace(frame(SCHEMA, *ROWS))
    with pytest.raises(ValueError, match="not partitioned"):
        tables.insert_overwrite(warehouse.table("plain"), frame(SCHEMA, *ROWS))
    with pytest.raises(ValueError, match="target"):
        Warehouse(warehouse.spark, warehouse.path, "../prod")


@pytest.mark.parametrize("name", ["Write", "day_month"])
def test_rejects_column_name_colliding_with_partition_directories(table, frame, name):
    with pytest.raises(ValueError, match="rename the column"):
        table.replace(frame(f"day date, {name} string", (JAN, "mine")))


def test_rejects_concurrent_writer(warehouse, table, frame):
    concurrent_writer = warehouse.table("t")
    table.append(frame(SCHEMA, (5, JAN, "e")))
    with pytest.raises(FileExistsError):
        concurrent_writer.append(frame(SCHEMA, (6, JAN, "f")))
    assert collect_sorted_rows(warehouse.read("t")) == [*ROWS, (5, JAN, "e")]


def test_readers_see_previous_snapshot_until_rebuild_commits(warehouse, table, frame):
    snapshot_df = warehouse.read("t")
    rebuilt = warehouse.table("t", rebuild=True)
    assert not rebuilt.exists and collect_sorted_rows(warehouse.read("t")) == ROWS
    rebuilt.append(frame("other int", (1,)))
    assert collect_sorted_rows(warehouse.read("t")) == [(1,)]
    assert collect_sorted_rows(snapshot_df) == ROWS


WRITE_OPERATIONS = {
    "replace": lambda table, df: table.replace(df),
    "append": lambda table, df: table.append(df),
    "merge": lambda table, df: tables.merge(table, df, "k"),
    "delete_insert": lambda table, df: tables.delete_insert(table, df, "k"),
    "insert_overwrite": tables.insert_overwrite,
    "replace_where": lambda table, df: tables.replace_where(table, df, "v >= 'c'"),
}


def after(load, existing_rows, batch):
    """Compute the expected rows after a load in plain Python. Assumes each distinct date is in a different month."""
    keys = {row[0] for row in batch}
    days = {row[1] for row in batch}
    is_retained = {
        "replace": lambda row: False,
        "append": lambda row: True,
        "merge": lambda row: row[0] not in keys,
        "delete_insert": lambda row: row[0] not in keys,
        "insert_overwrite": lambda row: row[1] not in days,
        "replace_where": lambda row: row[2] is None or row[2] < "c",
    }[load]
    inserted = (
        [row for row in batch if not is_retained(row)]
        if load == "replace_where"
        else batch
    )
    return sort_rows(
        [
            *filter(is_retained, existing_rows),
            *(set(inserted) if load == "merge" else inserted),
        ]
    )


@pytest.mark.parametrize("load", WRITE_OPERATIONS)
def test_successive_loads_match_reference_implementation(warehouse, table, frame, load):
    rng, expected = random.Random(load), ROWS
    for size in (4, 0, 5, 2):
        keys = rng.sample([None, *range(8)], size)
        batch = [
            (key, rng.choice([None, JAN, FEB, MAR]), rng.choice([None, "a", "x", "y"]))
            for key in keys
        ]
        batch += batch[:2]
        WRITE_OPERATIONS[load](warehouse.table("t"), frame(SCHEMA, *batch))
        expected = after(load, expected, batch)
        assert collect_sorted_rows(warehouse.read("t")) == expected


@pytest.mark.parametrize("load", WRITE_OPERATIONS)
def test_interrupted_load_leaves_table_unchanged_and_can_be_retried(
    warehouse, table, frame, stopping, load
):
    batch = [(3, MAR, "z"), (5, MAR, "y")]
    with stopping("t"):
        WRITE_OPERATIONS[load](table, frame(SCHEMA, *batch))
    assert collect_sorted_rows(warehouse.read("t")) == ROWS
    WRITE_OPERATIONS[load](warehouse.table("t"), frame(SCHEMA, *batch))
    assert collect_sorted_rows(warehouse.read("t")) == after(load, ROWS, batch)


def test_task_failure_leaves_table_unchanged(spark, warehouse, table):
    value = F.when(F.col("id") < 99, "x").otherwise(F.raise_error("lost"))
    df = spark.range(100).select(
        F.col("id").cast("int").alias("k"), F.lit(JAN).alias("day"), value.alias("v")
    )
    with pytest.raises(SparkRuntimeException):
        table.append(df)
    assert collect_sorted_rows(warehouse.read("t")) == ROWS


@pytest.mark.parametrize(
    "load", [name for name in WRITE_OPERATIONS if name != "replace"]
)
def test_unaffected_partitions_are_not_rewritten(table, frame, load):
    unaffected_partitions = ["202601", "202602"]
    files_before = sorted(table.read(unaffected_partitions).inputFiles())
    WRITE_OPERATIONS[load](table, frame(SCHEMA, (3, MAR, "z")))
    assert (
        files_before
        and sorted(table.read(unaffected_partitions).inputFiles()) == files_before
    )


@pytest.mark.parametrize("layout", PARTITIONINGS)
def test_merge_rejects_conflicting_rows_on_initial_and_incremental_loads(
    warehouse, frame, layout
):
    table = warehouse.table("t", layout)
    conflicting_df = frame(SCHEMA, (1, JAN, "x"), (1, FEB, "x"))
    with pytest.raises(ConflictingRows):
        tables.merge(table, conflicting_df, "k")
    assert not warehouse.table("t").exists
    tables.merge(table, frame(SCHEMA, *ROWS), "k")
    with pytest.raises(ConflictingRows):
        tables.merge(table, conflicting_df, "k")
    assert collect_sorted_rows(warehouse.read("t")) == ROWS


def test_totals_accumulate(warehouse, frame):
    table = warehouse.table("t")
    for rows in ([("a", 1), (None, 2)], [(None, 3), ("b", None)]):
        tables.accumulate(table, frame("k string, n bigint", *rows), "k", {"n": F.sum})
    assert collect_sorted_rows(table.read()) == [(None, 5), ("a", 1), ("b", None)]


def test_compaction_preserves_rows_and_progress_without_deleting_files(table, frame):
    table.append(frame(SCHEMA, (5, JAN, "e")), {"runs": 2})
    uncompacted_dirs = table.folders(["202601"])
    assert table.superseded_folders() == []
    tables.compact(table)
    assert len(table.folders()) == len(table.partitions) and table.progress == {
        "runs": 2
    }
    assert collect_sorted_rows(table.read()) == [*ROWS, (5, JAN, "e")]
    assert table.superseded_folders() == [
        uncompacted_dirs[0],
        str(Path(uncompacted_dirs[1]).parent),
    ]
    assert all(Path(directory).exists() for directory in uncompacted_dirs)


def test_repartitioning_to_finer_grain_preserves_rows_and_progress(
    warehouse, table, frame
):
    table.append(frame(SCHEMA), {"runs": 2})
    tables.change_grain(table, "day")
    reopened = warehouse.table("t")
    assert (
        collect_sorted_rows(reopened.read()),
        reopened.progress,
        reopened.partitions[-1],
    ) == (ROWS, {"runs": 2}, "20260315")


def test_watermark_filter_selects_incremental_rows(warehouse, table, frame):
    source_df = frame(
        "day date", (None,), (date(2026, 3, 12),), (MAR,), (date(2026, 3, 16),)
    )

    def count_selected(target, *args, **kwargs):
        return source_df.where(
            tables.past_high_water(target, "day", *args, **kwargs)
        ).count()

    assert (
        count_selected(table),
        count_selected(table, 3),
        count_selected(table, 3, inclusive=True),
    ) == (1, 2, 3)
    assert count_selected(warehouse.table("unbuilt")) == 4
    for rows in ([], [(1, None, "undated")]):
        table.replace(frame(SCHEMA, *rows))
        assert count_selected(table) == 3


def test_watermark_filter_is_pushed_down_to_scan(table, frame, configure):
    configure("spark.sql.maxMetadataStringLength", "500")
    source_df = materialized(frame(SCHEMA, *ROWS))
    assert "GreaterThan(day,2026-03-12)" in get_physical_plan(
        source_df.where(tables.past_high_water(table, "day", 3))
    )


def test_watermark_is_exact_during_ambiguous_dst_hour(frame, configure):
    configure("spark.sql.session.timeZone", "Europe/Berlin")
    dst_ts = datetime(2026, 10, 25, 0, 45, tzinfo=UTC)
    standard_ts = datetime(2026, 10, 25, 1, 30, tzinfo=UTC)
    timestamps_df = frame("at timestamp", (dst_ts,), (standard_ts,))
    assert (
        timestamps_df.where(
            F.col("at") >= tables.high_water_mark(timestamps_df, "at")
        ).count()
        == 1
    )


def test_staging_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark, frame):
    with staged(frame(SCHEMA, *ROWS)) as staged_df:
        file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert collect_sorted_rows(staged_df) == ROWS and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.parent.exists()
