"""High-water mark and lookback filters for incremental loads.

Bounds are computed up front and embedded as literals, so the predicates are pushed down to the
Parquet scan and older files can be skipped.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from martwright.functions.arguments import as_literal, named
from martwright.tables.table import Table


def within_days(column: str, today: date, days: int) -> Column:
    """Build a filter for rows dated on or after `today` minus `days`, including future-dated rows."""
    return named(column) >= F.lit(today - timedelta(days=days))


def past_high_water(
    table: Table,
    column: str,
    lookback_days: int = 0,
    *,
    inclusive: bool = False,
    up_to: datetime | None = None,
) -> Column:
    """Build a filter for rows after the table's high-water mark for `column`, minus the lookback.

    Matches all rows on the initial load. If the table exists but has no high-water mark, matches
    all rows where `column` is non-null, so an empty table still gets loaded.

    A single stored row dated far in the future blocks all others from loading. Set `up_to` to exclude
    later values from the mark. Those rows are then reprocessed, so use it only for key-based loads.
    """
    if not table.exists:
        return F.lit(True)
    return past_mark(
        column, stored_mark(table, column, up_to), lookback_days, inclusive=inclusive
    )


def stored_mark(table: Table, column: str, up_to: date | None = None) -> Column | None:
    """Return the table's `high_water_mark` at or before `up_to`, pruning partitions if partitioned by `column`."""
    if table.partitioning is None or table.partitioning.column != column:
        df = table.read()
    else:
        # The partition containing `up_to` may have only later rows, so read the previous one too.
        df = table.read(
            table.partitions_between(until=up_to)[-2:]
            if up_to
            else table.partitions[-1:]
        )
    return high_water_mark(
        df.where(named(column) <= as_literal(up_to)) if up_to else df, column
    )


def past_mark(
    column: str, mark: Column | None, lookback_days: int = 0, *, inclusive: bool = False
) -> Column:
    """Build a filter for rows after `mark` minus the lookback, or for all non-null values if `mark` is None."""
    if mark is None:
        return named(column).isNotNull()
    lower_bound = (
        mark - F.expr(f"INTERVAL {lookback_days:d} DAYS") if lookback_days else mark
    )
    return named(column) >= lower_bound if inclusive else named(column) > lower_bound


def high_water_mark(df: DataFrame, column: str) -> Column | None:
    """Return the column's maximum as a literal, or None if it has no non-null values."""
    max_expr = F.max(named(column))
    data_type = df.select(named(column)).schema[0].dataType
    # Avoid a round trip through Python datetimes, which are limited to year 9999 and use the local time zone.
    if isinstance(data_type, TimestampType):
        max_micros = df.agg(F.unix_micros(max_expr)).first()[0]
        return None if max_micros is None else F.timestamp_micros(F.lit(max_micros))
    max_str = df.agg(max_expr.cast("string")).first()[0]
    return None if max_str is None else F.lit(max_str).cast(data_type)
