"""Web and app event preparation: unions, deduplication, surrogate keys and URL parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martwright.functions import surrogate_key, url_host, url_parameter, url_path
from martwright.functions.arguments import Names
from martwright.functions.keys import LEGACY_NULL_MARKER, NULL_MARKER
from martwright.operators import (
    empty_text_to_null,
    latest_per_key,
    number_series,
    union_tables,
)
from martwright.plans.loads.events import EVENT_KEY
from martwright.sources import read_as_delivered, read_source

CAMPAIGN_PARAMETERS = ("utm_source", "utm_medium", "utm_campaign")


def all_events(
    spark: SparkSession,
    source_dir: str,
    *,
    tables: Sequence[str] = ("web_events", "app_events"),
) -> DataFrame:
    """Union the event tables by column name, keeping all columns and tagging each row with its source table."""
    return union_tables(
        {name: read_as_delivered(spark, source_dir, name) for name in tables}
    )


def all_purchases(
    spark: SparkSession,
    source_dir: str,
    *,
    include: Names = (
        "EVENT_ID",
        "User_Id",
        "client_build",
        "screen_name",
        "event_time",
    ),
    exclude: Names = (),
) -> DataFrame:
    """Union the selected columns of app and web purchase events, casting `client_build` to string."""
    return union_tables(
        {
            name: read_as_delivered(spark, source_dir, name)
            for name in ("app_events", "web_events")
        },
        include=include,
        exclude=exclude,
        types={"client_build": "string"},
        where="event_name = 'purchase'",
        source_column=None,
    )


def deduplicate_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest version of each web event, regardless of arrival order."""
    return latest_per_key(
        read_source(spark, source_dir, "web_events"), "event_id", by="event_version"
    )


def latest_event_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each user's most recent web event. Anonymous visitors (null `user_id`) count as one user."""
    return latest_per_key(
        read_source(spark, source_dir, "web_events"),
        "user_id",
        by=["event_time", *EVENT_KEY],
    )


def events_without_empty_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace empty strings in web events with null so that missing values are represented consistently."""
    return empty_text_to_null(read_as_delivered(spark, source_dir, "web_events"))


def event_keys(
    spark: SparkSession,
    source_dir: str,
    *,
    fields: Sequence[str] = (*EVENT_KEY, "user_id", "event_name"),
    null_marker: str = NULL_MARKER,
) -> DataFrame:
    """Generate a hashed surrogate key for each web event row, plus the legacy key that older tables still use."""
    return read_source(spark, source_dir, "web_events").select(
        *EVENT_KEY,
        surrogate_key(fields, null_marker).alias("surrogate_key"),
        surrogate_key(fields, LEGACY_NULL_MARKER).alias("legacy_key"),
    )


def event_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generate the sequence from 1 to the web event row count, for validating an export's row numbering."""
    return number_series(spark, read_source(spark, source_dir, "web_events").count())


def url_host_path(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the URL host, URL path and referrer host from each web event."""
    return read_source(spark, source_dir, "web_events").select(
        *EVENT_KEY,
        url_host("url").alias("url_host"),
        url_path("url").alias("url_path"),
        url_host("referrer").alias("referrer_host"),
    )


def url_parameters(
    spark: SparkSession, source_dir: str, *, names: Sequence[str] = CAMPAIGN_PARAMETERS
) -> DataFrame:
    """Extract query parameters from each web event's URL, defaulting to the UTM campaign parameters."""
    parameter_columns = [url_parameter("url", name).alias(name) for name in names]
    return read_source(spark, source_dir, "web_events").select(
        *EVENT_KEY, *parameter_columns
    )
