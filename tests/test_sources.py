"""Tests for CSV parsing, catalog lookups and the shared directory. All CSV lines, valid or malformed, are synthetic."""

import os
from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from martwright import jobs, sources
from martwright.plans.marts.sql import CUSTOMER_DIMENSION
from martwright.session import shared_folder
from martwright.sources import Relation
from martwright.sources.catalog import normalize_table_type
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.made_up import write_source

INVALID = None

CSV_PARSE_CASES = {
    "-7,plain,2024-02-29 23:59:59,TRUE": (
        -7,
        "plain",
        datetime(2024, 2, 29, 23, 59, 59),
        True,
    ),
    '"007","a, ""b""","","false"': (7, 'a, "b"', None, False),
    ", NULL\\,,": (None, " NULL\\", None, None),
    ',"""",,': (None, '"', None, None),
    ',"' + 'long ""' * 20_000 + '",,': (None, 'long "' * 20_000, None, None),
    "": INVALID,
    ",,": INVALID,
    ",,,,": INVALID,
    ',,,,"open': INVALID,
    ',in"side,,': INVALID,
    ',"open,,': INVALID,
    ',"a"b,,': INVALID,
    "+1,,,": INVALID,
    "1 ,,,": INVALID,
    "1\n,,,": INVALID,
    "9223372036854775808,,,": INVALID,
    "\N{BYTE ORDER MARK}1,,,": INVALID,
    ",,2025-02-29 00:00:00,": INVALID,
    ",,2025-01-01T00:00:00,": INVALID,
    ",,,yes": INVALID,
}


def test_csv_line_is_valid_only_if_all_fields_parse(frame):
    lines_df = frame(
        "line_text string",
        *zip([*CSV_PARSE_CASES, "id,name,at,ok", "\N{BYTE ORDER MARK}id,name,at,ok"]),
    )
    parsed_rows = sources.parse_lines(
        lines_df, "id bigint, name string, at timestamp_ntz, ok boolean"
    ).collect()
    expected = [
        (line, values is not INVALID, *(values or [None] * 4))
        for line, values in CSV_PARSE_CASES.items()
    ]
    assert list(map(tuple, parsed_rows)) == expected


def test_read_lines_includes_file_name(spark, tmp_path):
    (tmp_path / "prices.csv").write_bytes(
        "day,price\r\n2026-01-31,1.50\r\n31.01.2026,1\r\n".encode("utf-8-sig")
    )
    parsed_df = sources.parse_lines(
        sources.read_lines(spark, str(tmp_path)), "day date, price decimal(5,2)"
    )
    assert collect_sorted_rows(parsed_df.drop("line_text")) == [
        ("prices.csv", False, None, None),
        ("prices.csv", True, date(2026, 1, 31), Decimal("1.50")),
    ]


def test_seed_types_are_inferred_unless_overridden(spark, tmp_path):
    (tmp_path / "stores.csv").write_text(
        'id,Zip,name\n1,01067,"The ""Old"" Mill"\n2,,\n'
    )
    seed_df = sources.read_seed(spark, str(tmp_path), {"zip": "string"})
    assert collect_sorted_rows(seed_df) == [
        (1, "01067", 'The "Old" Mill'),
        (2, None, None),
    ]


def test_read_seed_infers_schema_across_files_and_enforces_type_overrides(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(
        'whole,huge,mixed,flag,odd,none\n1,1,2,true,1,\n-2,,NaN,,"two\nlines",\n'
    )
    (tmp_path / "b.csv").write_text(
        "whole,huge,mixed,flag,odd,none\n3,9223372036854775808,1e-3,FALSE, 1,\n"
    )
    inferred_types = [
        dtype for _, dtype in sources.read_seed(spark, str(tmp_path)).dtypes
    ]
    assert inferred_types == [
        "bigint",
        "double",
        "double",
        "boolean",
        "string",
        "string",
    ]
    with pytest.raises(SparkRuntimeException, match="odd is not a bigint"):
        sources.read_seed(spark, str(tmp_path), {"odd": "bigint"}).collect()


@pytest.fixture(scope="module")
def catalog(spark):
    for statement in (
        "CREATE SCHEMA till_old",
        "CREATE SCHEMA till_new",
        "CREATE SCHEMA kitchen",
        "CREATE TABLE till_old.sales_1 USING parquet AS SELECT 1 AS id",
        "CREATE VIEW till_new.sales_2 AS SELECT 'soup' AS dish, 2 AS id",
        "CREATE VIEW till_new.sales_draft AS SELECT 3 AS id",
        "CREATE VIEW till_new.salesmen AS SELECT 4 AS id",
        "CREATE VIEW kitchen.sales_1 AS SELECT 5 AS id",
        "CREATE TEMPORARY VIEW sales_9 AS SELECT 6 AS id",
    ):
        spark.sql(statement)
    return spark


def test_relations_are_discovered_across_schemas_and_unioned(catalog):
    relations = sources.relations_by_prefix(
        catalog, "TILL%", "Sales_", exclude="%DRAFT"
    )
    assert relations == [
        Relation("till_new", "sales_2", "view"),
        Relation("till_old", "sales_1", "table"),
    ]
    union_df = sources.stack_relations(catalog, relations)
    assert collect_sorted_rows(union_df) == [
        ("till_new.sales_2", "soup", 2),
        ("till_old.sales_1", None, 1),
    ]


def test_patterns_match_whole_names(catalog):
    relations = sources.relations_by_pattern(catalog, "%", "sal%1")
    assert list(map(str, relations)) == ["kitchen.sales_1", "till_old.sales_1"]
    assert sources.relations_by_pattern(catalog, "till", "sales") == []
    assert sources.find_table(catalog, "kitchen.sales_2") is None
    assert sources.find_table(catalog, "kitchen.sales_1").count() == 1


def test_named_catalog_inventory_returns_table_types_and_row_counts(catalog, tmp_path):
    catalog.sql(
        f"CREATE TABLE till_old.Refunds (id int) USING parquet LOCATION '{tmp_path}'"
    )
    inventory_df = sources.inventory(
        catalog, "till%", exclude="%t", catalog="spark_catalog"
    ).where("kind != 'view'")
    assert collect_sorted_rows(inventory_df) == [
        ("till_old", "refunds", "external", 0),
        ("till_old", "sales_1", "table", 1),
    ]
    assert sources.inventory(catalog, "nowhere").collect() == []
    assert (
        normalize_table_type("MATERIALIZED_VIEW"),
        normalize_table_type("STREAMING_TABLE"),
    ) == ("materializedview", "streaming_table")


def test_sources_can_be_read_from_catalog_schema(spark, awkward_sources):
    spark.sql("CREATE SCHEMA landing")
    for name in ("raw_customers", "raw_orders", "raw_payments"):
        spark.catalog.createTable(
            f"landing.{name}", f"{awkward_sources}/{name}.parquet"
        )
    assert_matches_sql(
        jobs.dim_customers(spark, "catalog:landing"),
        CUSTOMER_DIMENSION,
        awkward_sources,
    )
    assert sources.find_source(spark, "catalog:landing", "deliveries") is None


@pytest.mark.parametrize("mounted", [False, True])
def test_read_source_rejects_missing_columns_between_oldest_and_newest_files(
    spark, tmp_path, mounted
):
    spark.conf.set("fs.viewfs.mounttable.deliveries.link./in", tmp_path.as_uri())
    source_dir = "viewfs://deliveries/in" if mounted else str(tmp_path)
    for day in range(4):
        write_source(
            tmp_path,
            "raw_payments",
            [(day, 1, "coupon", "success", 100, None)],
            part=f"day {day}",
        )
    assert sources.read_source(spark, source_dir, "raw_payments").count() == 4
    for day, dropped_columns in enumerate([[], ["amount"], ["status"], []]):
        file_path = tmp_path / "raw_payments.parquet" / f"day {day}.parquet"
        pq.write_table(
            pq.read_table(file_path).drop_columns(dropped_columns), file_path
        )
        os.utime(file_path, (86_400 * (day + 1),) * 2)
    with pytest.raises(sources.MissingColumns, match="without status, amount$"):
        sources.read_source(spark, source_dir, "raw_payments")


def test_schema_validation_accepts_partition_columns_and_uppercase_names(
    spark, frame, tmp_path
):
    orders_df = frame(
        "ID long, user_id long, order_date date, status string",
        (1, 2, date(2026, 1, 31), "placed"),
    )
    orders_df.write.parquet(
        str(tmp_path / "raw_orders.parquet"), partitionBy="order_date"
    )
    assert collect_sorted_rows(
        sources.read_source(spark, str(tmp_path), "raw_orders")
    ) == collect_sorted_rows(orders_df)


def test_top_k_values_fall_back_to_default_for_missing_source(spark, tmp_path):
    fallback_df = jobs.column_values_top_k(spark, str(tmp_path), default=["/", "/menu"])
    assert collect_sorted_rows(fallback_df) == [(1, "/", None), (2, "/menu", None)]
    with pytest.raises(LookupError):
        jobs.column_values_top_k(spark, str(tmp_path))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_read_only_jobs_do_not_require_shared_folder(spark, shop_sources, monkeypatch):
    monkeypatch.delattr("martwright.session.shared_folder")
    for job in (
        jobs.stg_customers,
        jobs.stg_orders,
        jobs.quarterly_revenue,
        jobs.daily_revenue_spine,
    ):
        assert not job(spark, shop_sources).isEmpty()
