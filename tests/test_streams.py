"""Tests that streaming output is independent of input order, micro-batch boundaries and interruptions."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from martwright import jobs
from martwright.session import create_small_dataframe
from martwright.sources import MissingColumns, read_source, stream_source
from martwright.streaming import MicroBatch, append_stream
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.made_up import generate_edge_case_tables, write_source
from tests.statements import REFERENCE_SQL

# Maps each streaming job to its source and the target tables it writes in each micro-batch.
STREAMS = {
    jobs.stream_append_events: ("app_events", ["app_event_log"]),
    jobs.stream_dedup_events: ("web_events", ["web_event_log"]),
    jobs.stream_daily_window: ("web_events", ["daily_event_windows"]),
    jobs.stream_upsert_orders: ("order_changes", ["current_orders"]),
    jobs.stream_order_amounts: ("raw_payments", ["order_amounts", "counted_payments"]),
    jobs.stream_payment_quarantine: (
        "raw_payments",
        ["quarantined_payments", "accepted_payments"],
    ),
}

NOON = datetime(2026, 1, 10, 12)

parametrize_streams = pytest.mark.parametrize(
    "job", STREAMS, ids=lambda job: job.__name__
)


@parametrize_streams
def test_stream_recovers_from_each_interrupted_write_with_out_of_order_input(
    spark, warehouse, tmp_path, stopping, job
):
    source, target_tables = STREAMS[job]
    source_data = generate_edge_case_tables(seed=1)
    source_dir = tmp_path / "sources"
    write_source(source_dir, "raw_orders", source_data["raw_orders"])

    def write_part_file(part):
        write_source(
            source_dir, source, source_data[source][part::3], part=f"part-{part}"
        )

    def run():
        return job(spark, str(source_dir), warehouse=warehouse)

    write_part_file(0)
    run()
    write_part_file(1)
    for name in target_tables:
        with stopping(name):
            run()
    write_part_file(2)
    assert_matches_sql(run(), REFERENCE_SQL[job], str(source_dir))

    versions = [warehouse.table(name).version for name in target_tables]
    run()
    assert [warehouse.table(name).version for name in target_tables] == versions


@parametrize_streams
def test_empty_source_directory_produces_empty_table(spark, tmp_path, job):
    write_source(tmp_path, "raw_orders", [])
    (tmp_path / f"{STREAMS[job][0]}.parquet").mkdir()
    assert job(spark, str(tmp_path)).count() == 0


def test_initially_empty_stream_uses_declared_partitioning_and_rejects_missing_columns(
    spark, warehouse, tmp_path
):
    (tmp_path / "web_events.parquet").mkdir()
    jobs.stream_dedup_events(spark, str(tmp_path), warehouse=warehouse)
    write_source(tmp_path, "web_events", [(1, 1, *[None] * 6, NOON)], part="a")
    events_df = jobs.stream_dedup_events(spark, str(tmp_path), warehouse=warehouse)
    assert warehouse.table("web_event_log").partitions == ["20260110"]
    events_df.withColumnRenamed("url", "address").write.parquet(
        f"{tmp_path}/web_events.parquet", "append"
    )
    with pytest.raises(MissingColumns, match="without url"):
        jobs.stream_dedup_events(spark, str(tmp_path), warehouse=warehouse)


def test_backlog_is_processed_in_bounded_micro_batches(
    spark, warehouse, awkward_sources
):
    table = warehouse.table("t")
    append_stream(
        stream_source(spark, awkward_sources, "app_events", bytes_per_batch=1), table
    )
    assert (table.version, table.read().count()) == (
        3,
        len(generate_edge_case_tables()["app_events"]),
    )


def test_partitioned_source_directory_is_supported(spark, awkward_sources, tmp_path):
    events_df = read_source(spark, awkward_sources, "app_events")
    events_df.write.partitionBy("client_build").parquet(
        str(tmp_path / "app_events.parquet")
    )
    assert collect_sorted_rows(
        read_source(spark, str(tmp_path), "app_events")
    ) == collect_sorted_rows(events_df)
    assert collect_sorted_rows(
        jobs.stream_append_events(spark, str(tmp_path)).select(events_df.columns)
    ) == collect_sorted_rows(events_df)


def test_stream_raises_when_source_is_missing(spark, tmp_path):
    with pytest.raises(AnalysisException, match="does not exist"):
        jobs.stream_append_events(spark, str(tmp_path / "mistyped"))


def test_stream_raises_when_checkpoint_is_lost(spark, warehouse, awkward_sources):
    table = warehouse.table("t")
    events_df = read_source(spark, awkward_sources, "app_events")
    table.append(events_df, MicroBatch(events_df, 0).progress)
    with pytest.raises(RuntimeError, match="checkpoint is gone"):
        append_stream(stream_source(spark, awkward_sources, "app_events"), table)


def test_new_payment_picks_up_updated_customer_id(spark, warehouse, tmp_path):
    for payment_id, customer_id in ((1, 9), (2, 3)):
        write_source(tmp_path, "raw_orders", [(10, customer_id, None, None)])
        write_source(
            tmp_path,
            "raw_payments",
            [(payment_id, 10, None, "success", 100, NOON)],
            part=f"part-{payment_id}",
        )
        amounts_df = jobs.stream_order_amounts(
            spark, str(tmp_path), warehouse=warehouse
        )
    assert collect_sorted_rows(amounts_df) == [(10, 3, 2, 2)]


def test_stream_with_trigger_interval_runs_until_stopped(spark, warehouse, tmp_path):
    events = generate_edge_case_tables()["app_events"]
    table = warehouse.table("t")
    write_source(tmp_path, "app_events", events[:100], part="first")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            append_stream,
            stream_source(spark, str(tmp_path), "app_events"),
            table,
            "1 second",
        )
        while not (table.exists or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            create_small_dataframe(spark, events[100:], table.schema).write.parquet(
                f"{tmp_path}/app_events.parquet", "append"
            )
            query.processAllAvailable()
        finally:
            query.stop()
        future.result()
    assert collect_sorted_rows(table.read()) == events
