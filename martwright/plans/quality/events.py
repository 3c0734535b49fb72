"""Data quality checks for web and app events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.checks import ColumnSet, NotAcceptedValues, NotConstant
from martwright.functions.arguments import Names
from martwright.sources import read_as_delivered, read_source

# Event names that only development builds should send.
BANNED_EVENT_NAMES = ("debug", "test", "internal", "")

# The columns that the event loads expect from a collector.
EVENT_COLUMNS = (
    "event_id",
    "event_version",
    "user_id",
    "event_name",
    "url",
    "referrer",
    "client_build",
    "event_time",
    "received_at",
)


def check_not_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the banned event names found in web events."""
    rule = NotAcceptedValues("event_name", BANNED_EVENT_NAMES)
    return rule.failing_rows(read_source(spark, source_dir, "web_events"))


def check_not_constant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return users with only one distinct event name, which suggests a bot or a broken tracker."""
    return NotConstant("event_name", group_by="user_id").failing_rows(
        read_source(spark, source_dir, "web_events")
    )


def check_column_set(
    spark: SparkSession, source_dir: str, *, expected: Names = EVENT_COLUMNS
) -> DataFrame:
    """Return missing and unexpected columns in the schema of the app event files."""
    return ColumnSet(expected).failing_rows(
        read_as_delivered(spark, source_dir, "app_events")
    )
