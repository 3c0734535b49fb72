"""Read the shop's source tables, each stored as a `<name>.parquet` file or directory in one source directory.

Batch jobs also accept `catalog:<schema>` instead of a directory to read tables from that schema.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.folders import Folder
from martwright.functions.arguments import quoted
from martwright.session import run_concurrently
from martwright.sources.catalog import find_table

_CUSTOMERS_SCHEMA = "id bigint, first_name string, last_name string"
_ORDERS_SCHEMA = "id bigint, user_id bigint, order_date date, status string"
_PAYMENTS_SCHEMA = "id bigint, orderid bigint, paymentmethod string, status string, amount bigint, created timestamp_ntz"

# Timestamps are in UTC and amounts are in cents. Extracts in chronological order: `prior_`, `raw_`, `later_`.
SCHEMAS = {
    "raw_customers": _CUSTOMERS_SCHEMA,
    "raw_orders": _ORDERS_SCHEMA,
    "raw_payments": _PAYMENTS_SCHEMA,
    "prior_orders": _ORDERS_SCHEMA,
    "prior_payments": _PAYMENTS_SCHEMA,
    "later_orders": _ORDERS_SCHEMA,
    "later_payments": _PAYMENTS_SCHEMA,
    "customer_extracts": f"{_CUSTOMERS_SCHEMA}, extracted_at timestamp_ntz",
    "order_changes": """
        change_id bigint, order_id bigint, change_type string, user_id bigint, order_date date, status string,
        changed_at timestamp_ntz""",
    "web_events": """
        event_id bigint, event_version int, user_id bigint, event_name string, url string, referrer string,
        client_build string, event_time timestamp_ntz, received_at timestamp_ntz""",
    "app_events": """
        event_id bigint, user_id bigint, event_name string, screen_name string, is_offline boolean,
        client_build int, event_time timestamp_ntz, received_at timestamp_ntz""",
    "subscriptions": "subscription_id bigint, customer_id bigint, plan_name string, valid_from date, valid_to date",
    "deliveries": """
        delivery_id bigint, order_id bigint, courier_id bigint, store_name string,
        store_lat double, store_lon double, drop_lat double, drop_lon double,
        quoted_fee bigint, fee bigint, tip bigint, discount bigint, parcels int, is_contactless boolean, note string,
        dispatched_at timestamp_ntz, delivered_at timestamp_ntz""",
    "people_lines": "line_id bigint, file_name string, line_text string",
}

CATALOG_PREFIX = "catalog:"

# Approximate micro-batch size when processing a backlog. An interruption loses at most one batch of work.
BYTES_PER_BATCH = 256 * 1024**3


class MissingColumns(ValueError):
    """Raised when a source is missing columns from its declared schema."""


def read_source(
    spark: SparkSession, source_dir: str, name: str, *, verified: bool = False
) -> DataFrame:
    """Read a source table with its declared schema. Raise on missing columns unless already `verified`."""
    if not verified:
        require_declared_columns(spark, source_dir, name)
    schema = StructType.fromDDL(SCHEMAS[name])
    table_name = _resolve_catalog_table_name(source_dir, name)
    df = (
        spark.table(table_name)
        if table_name
        else spark.read.schema(schema).parquet(f"{source_dir}/{name}.parquet")
    )
    return df.to(schema)


def read_as_delivered(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a source table without enforcing a schema, for jobs that detect or handle schema drift."""
    table_name = _resolve_catalog_table_name(source_dir, name)
    return (
        spark.table(table_name)
        if table_name
        else spark.read.parquet(f"{source_dir}/{name}.parquet")
    )


def require_declared_columns(spark: SparkSession, source_dir: str, name: str) -> None:
    """Raise `MissingColumns` if the source lacks declared columns, which Spark would silently read as null."""
    declared_columns = StructType.fromDDL(SCHEMAS[name]).names
    path = f"{source_dir}/{name}.parquet"
    if _resolve_catalog_table_name(source_dir, name) or Folder(spark, path).is_file():
        missing = _find_missing_columns(
            read_as_delivered(spark, source_dir, name), declared_columns
        )
    else:
        missing = _find_missing_columns_in_files(spark, path, declared_columns)
    if missing:
        raise MissingColumns(
            f"{name} was delivered without {', '.join(sorted(missing, key=declared_columns.index))}"
        )


def find_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame | None:
    """Read a source table without enforcing a schema, or return None if it does not exist."""
    if table_name := _resolve_catalog_table_name(source_dir, name):
        return find_table(spark, table_name)
    exists = f"{name}.parquet" in Folder(spark, str(source_dir)).names()
    return read_as_delivered(spark, source_dir, name) if exists else None


def stream_source(
    spark: SparkSession,
    source_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a source table as a file stream with its declared schema."""
    require_declared_columns(spark, source_dir, name)
    path = f"{source_dir}/{name}.parquet"
    if Folder(spark, path).is_file():
        # File streams do not accept a single file path, so use a glob that matches it.
        path = f"{source_dir}/{{{name}.parquet}}"
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    options = {"maxBytesPerTrigger": bytes_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(path)


def source_in_sql(spark: SparkSession, source_dir: str, name: str) -> str:
    """Return a session-independent SQL table reference for the source, e.g. for a view definition."""
    return (
        _resolve_catalog_table_name(source_dir, name)
        or f"parquet.{quoted(Folder(spark, f'{source_dir}/{name}.parquet').uri)}"
    )


def _find_missing_columns(df: DataFrame, declared_columns: list[str]) -> set[str]:
    return set(declared_columns) - {column.lower() for column in df.columns}


def _find_missing_columns_in_files(
    spark: SparkSession, path: str, declared_columns: list[str]
) -> set[str]:
    """Return columns missing from any file in a directory, using one job that reads only the Parquet footers."""
    files_df = spark.read.format("binaryFile").load(path)
    # Exclude partition columns, which appear in the file listing but not in the footers.
    expected_columns = _find_missing_columns(files_df, declared_columns)

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        missing, unreadable_paths = set(), []
        for file in (file for batch in batches for file in batch.to_pylist()):
            try:
                missing |= expected_columns - {
                    column.lower() for column in pq.read_schema(file["file_path"]).names
                }
            except (OSError, pa.ArrowException):
                unreadable_paths.append(file["path"])
        arrays = [
            pa.array([list(values)], pa.list_(pa.string()))
            for values in (missing, unreadable_paths)
        ]
        yield pa.record_batch(arrays, names=["missing", "unread"])

    def check_with_spark(file: str) -> set[str]:
        return _find_missing_columns(
            spark.read.option("basePath", path).parquet(file), declared_columns
        )

    paths_df = files_df.select("path", "_metadata.file_path")
    results = paths_df.mapInArrow(
        read_footers, "missing array<string>, unread array<string>"
    ).collect()
    # Some storage systems require Spark's connectors and credentials. Fall back to one small job per file.
    fallback_results = run_concurrently(
        spark,
        [partial(check_with_spark, file) for row in results for file in row.unread],
    )
    return set().union(*(row.missing for row in results), *fallback_results)


def _resolve_catalog_table_name(source_dir: str, name: str) -> str | None:
    location = str(source_dir)
    return (
        f"{location.removeprefix(CATALOG_PREFIX)}.{name}"
        if location.startswith(CATALOG_PREFIX)
        else None
    )
