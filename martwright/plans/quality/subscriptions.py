"""Data quality checks for subscription billing periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.checks import (
    MutuallyExclusiveRanges,
    SequentialValues,
    label_violations,
)
from martwright.sources import read_source


def check_ranges_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return periods with invalid bounds, or an overlap or gap with the next, once per failed `gaps` setting."""
    periods = read_source(spark, source_dir, "subscriptions").select(
        "subscription_id", "valid_from", "valid_to"
    )
    rules = {
        gaps: MutuallyExclusiveRanges(
            "valid_from", "valid_to", group_by="subscription_id", gaps=gaps
        )
        for gaps in ("allowed", "not_allowed")
    }
    # Failures with gaps allowed are a subset of those with gaps disallowed, so one sort covers both rules.
    candidates = rules["not_allowed"].failing_rows(periods)
    violations = label_violations(
        candidates, {gaps: rule.violated() for gaps, rule in rules.items()}, "gaps"
    )
    return violations.select("gaps", *candidates.columns)


def check_sequential_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return weekly periods that do not start exactly one week after the previous period's start."""
    weekly_periods = read_source(spark, source_dir, "subscriptions").where(
        "plan_name = 'weekly_box'"
    )
    rule = SequentialValues("valid_from", unit="week", group_by="subscription_id")
    return rule.failing_rows(weekly_periods.select("subscription_id", "valid_from"))
