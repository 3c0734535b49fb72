"""Arithmetic on nullable amounts."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.arguments import ColumnOrName, as_column

MONEY_TYPE = "decimal(20,2)"


def safe_add(terms: Sequence[ColumnOrName]) -> Column:
    """Sum the terms, treating null as 0."""
    return reduce(operator.add, _coalesce_to_zero(terms))


def safe_subtract(terms: Sequence[ColumnOrName]) -> Column:
    """Subtract the remaining terms from the first, treating null as 0."""
    return reduce(operator.sub, _coalesce_to_zero(terms))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient, or null if the denominator is 0 or either operand is null."""
    return F.try_divide(as_column(numerator), as_column(denominator))


def width_bucket(
    value: ColumnOrName,
    low: Column | float,
    high: Column | float,
    buckets: Column | int,
) -> Column:
    """Return the 1-based equal-width, half-open bucket in [low, high); 0 if below and `buckets` + 1 if above."""
    return F.width_bucket(
        as_column(value), F.lit(low), F.lit(high), F.lit(buckets)
    ).cast("int")


def cents_to_units(cents: ColumnOrName) -> Column:
    """Convert integer cents to an exact decimal currency amount."""
    return (as_column(cents).cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(
        MONEY_TYPE
    )


def money_or_zero(amount: ColumnOrName) -> Column:
    """Cast an amount, or a sum of amounts, to `MONEY_TYPE`, replacing null with 0."""
    return F.coalesce(as_column(amount), F.lit(0)).cast(MONEY_TYPE)


def _coalesce_to_zero(terms: Sequence[ColumnOrName]) -> list[Column]:
    if isinstance(terms, ColumnOrName) or not terms:
        raise ValueError("give the terms as a list with at least one column")
    return [F.coalesce(as_column(term), F.lit(0)) for term in terms]
