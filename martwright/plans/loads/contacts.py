"""Load the contact list from CSV files that may contain malformed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.folders import materialized
from martwright.session import run_concurrently
from martwright.sources import parse_lines, read_source
from martwright.tables import Warehouse

CONTACT_SCHEMA = """
    id bigint, first_name string, last_name string, email string, ip_address string,
    created_at timestamp_ntz, is_active boolean"""


def load_contacts(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite `contacts` with the valid parsed records, and `contacts_quarantine` with the raw invalid lines.

    Returns every line with its `is_valid` flag and parsed values. The lines are parsed only once.
    """
    parsed_df = materialized(parse_lines(lines, CONTACT_SCHEMA))
    valid_df = parsed_df.where("is_valid").drop("is_valid", *lines.columns)
    invalid_df = parsed_df.where("NOT is_valid").select(lines.columns)
    run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.save("contacts", valid_df),
            lambda: warehouse.save("contacts_quarantine", invalid_df),
        ],
    )
    return parsed_df


def seed_csv_load(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the contact list and return each line's `is_valid` flag and parsed values."""
    lines = read_source(spark, source_dir, "people_lines")
    return load_contacts(Warehouse(spark, warehouse_dir), lines).drop(
        "file_name", "line_text"
    )
