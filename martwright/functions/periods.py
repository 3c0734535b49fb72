"""Calendar period helpers for columns and for Python dates used as job parameters.

Spark's `date_trunc` converts naive timestamps through the session time zone, which shifts times
that fall in a daylight saving gap. Nothing here depends on the session time zone.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.arguments import ColumnOrName, as_column, require_choice

SECONDS_PER_UNIT = {
    "second": 1,
    "minute": 60,
    "hour": 3_600,
    "day": 86_400,
    "week": 604_800,
}
MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}
UNITS = (*SECONDS_PER_UNIT, *MONTHS_PER_UNIT)
SUB_DAY_UNITS = ("second", "minute", "hour")

# Units by which a table can be partitioned or loaded in batches, from coarse to fine.
GRAINS = ("year", "month", "day", "hour")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def period_start(timestamp: ColumnOrName, unit: str) -> Column:
    """Truncate a timestamp to the start of its period: a date, or a `timestamp_ntz` for sub-day units."""
    require_choice("unit", unit, UNITS)
    timestamp = as_column(timestamp)
    day = timestamp.cast("date")
    if unit not in SUB_DAY_UNITS:
        return day if unit == "day" else F.trunc(day, unit)
    second_of_day = (
        F.hour(timestamp) * 3_600 + F.minute(timestamp) * 60 + F.second(timestamp)
    )
    return shifted(
        day, "second", second_of_day - second_of_day % SECONDS_PER_UNIT[unit]
    )


def shifted(timestamp: ColumnOrName, unit: str, count: Column | int) -> Column:
    """Return the `timestamp_ntz` `count` units later. Adding months clamps to the last day of a shorter month."""
    require_choice("unit", unit, UNITS)
    return F.timestamp_add(
        unit, F.lit(count), as_column(timestamp).cast("timestamp_ntz")
    )


def period_number(timestamp: ColumnOrName, grain: str) -> Column:
    """Return a readable, chronologically sortable period key, such as 2026, 202604, 20260430 or 2026043012."""
    require_choice("grain", grain, GRAINS)
    timestamp = as_column(timestamp)
    number = F.year(timestamp).cast("long")
    for extract_part in (F.month, F.dayofmonth, F.hour)[: GRAINS.index(grain)]:
        number = number * 100 + extract_part(timestamp)
    return number


def to_period_number(timestamp: date, grain: str) -> int:
    """Return the `period_number` of a Python date or datetime."""
    require_choice("grain", grain, GRAINS)
    return int(
        timestamp.strftime("".join(("%Y", "%m", "%d", "%H")[: GRAINS.index(grain) + 1]))
    )


def periods_between(start: date, end: date, unit: str) -> int:
    """Count the period boundaries in (`start`, `end`]. Weeks begin on Monday."""
    return period_index(end, unit) - period_index(start, unit)


def period_index(timestamp: date, unit: str) -> int:
    """Return the ordinal of the period containing the timestamp; consecutive periods differ by 1."""
    require_choice("unit", unit, UNITS)
    if unit in MONTHS_PER_UNIT:
        return (timestamp.year * 12 + timestamp.month - 1) // MONTHS_PER_UNIT[unit]
    return (datetime(*timestamp.timetuple()[:6]) - datetime.min) // timedelta(
        seconds=SECONDS_PER_UNIT[unit]
    )


def period_start_from_index(index: int, unit: str) -> datetime:
    """Return the start of the period with the given `period_index`."""
    if unit in MONTHS_PER_UNIT:
        year, month = divmod(index * MONTHS_PER_UNIT[unit], 12)
        return datetime(year, month + 1, 1)
    return datetime.min + timedelta(seconds=index * SECONDS_PER_UNIT[unit])
