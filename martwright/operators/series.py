"""Number series and date spines, generated on the executors."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.arguments import as_literal, named
from martwright.functions.periods import (
    SUB_DAY_UNITS,
    period_index,
    period_start,
    periods_between,
    shifted,
    period_start_from_index,
)

NUMBERS_PER_TASK = 4_000_000


def number_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Generate the integers from 1 to `upper_bound` inclusive in a `generated_number` column."""
    if upper_bound < 1:
        raise ValueError(
            f"the upper bound of a series must be at least 1; got {upper_bound}"
        )
    num_partitions = (upper_bound - 1) // NUMBERS_PER_TASK + 1
    return spark.range(1, upper_bound + 1, numPartitions=num_partitions).toDF(
        "generated_number"
    )


def date_spine(spark: SparkSession, unit: str, start: date, end: date) -> DataFrame:
    """Generate one `date_<unit>` row per period from `start` up to but excluding the period containing `end`.

    The column is a date if `start` is a date and the unit is a day or longer, and a timestamp otherwise.
    Periods are offsets from `start`, so a monthly spine from the 31st does not drift after shorter months.
    """
    num_periods = periods_between(start, end, unit)
    if num_periods < 1:
        raise ValueError(f"the range from {start} to {end} holds no {unit}")
    period_expr = shifted(as_literal(start), unit, F.col("generated_number") - 1)
    if unit not in SUB_DAY_UNITS and not isinstance(start, datetime):
        period_expr = period_expr.cast("date")
    return number_series(spark, num_periods).select(period_expr.alias(f"date_{unit}"))


def on_calendar(
    df: DataFrame,
    time_column: str,
    unit: str,
    start: date,
    end: date,
    measures: Sequence[Column],
) -> DataFrame:
    """Aggregate by calendar period, filling gaps with 0. Includes the period of `start` and excludes that of `end`."""
    spine = date_spine(df.sparkSession, unit, _align_to_period(start, unit), end)
    (period_col,) = spine.columns
    filtered_df = df.where(within_calendar(time_column, unit, start, end))
    agg_df = filtered_df.groupBy(period_start(time_column, unit).alias(period_col)).agg(
        *measures
    )
    zeros = {
        field.name: F.lit(0).cast(field.dataType)
        for field in agg_df.schema
        if field.name != period_col
    }
    return spine.join(agg_df, period_col, "left").withColumns(
        {name: F.coalesce(named(name), zero) for name, zero in zeros.items()}
    )


def within_calendar(time_column: str, unit: str, start: date, end: date) -> Column:
    """Return the time range predicate used by `on_calendar`, for filtering a source before expensive steps."""
    ts = named(time_column)
    return (ts >= as_literal(_align_to_period(start, unit))) & (
        ts < as_literal(_align_to_period(end, unit))
    )


def _align_to_period(value: date, unit: str) -> date:
    start = period_start_from_index(period_index(value, unit), unit)
    return start if unit in SUB_DAY_UNITS else start.date()
