"""Order loads that are planned before execution so that they can share a single payment aggregation."""

from __future__ import annotations

from collections.abc import Callable, Collection
from contextlib import AbstractContextManager, nullcontext
from functools import update_wrapper
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame

from martwright.folders import staged
from martwright.functions.arguments import any_of
from martwright.plans.marts.staging import amounts_paid, read_orders_in_window
from martwright.plans.run import Run
from martwright.tables import Table


class PlannedLoad(NamedTuple):
    """A deferred load of orders into `table`.

    `window` is a predicate on the staged orders, or None to load all of them.
    `store` is the write callback, which receives the filtered orders and the payment totals.
    """

    table: Table
    window: Column | None
    store: Callable[[DataFrame, DataFrame], None]

    def carry_out(self, run: Run, paid: DataFrame | None = None) -> Table:
        self.store(
            read_orders_in_window(run, self.window),
            amounts_paid(run, self.window) if paid is None else paid,
        )
        return self.table


class OrderLoad:
    """Decorator for a load planning function. Call the result to plan and execute the load, or `plan` to only plan it."""

    def __init__(self, plan: Callable[..., PlannedLoad]) -> None:
        self.plan = plan
        update_wrapper(self, plan)

    def __call__(self, run: Run, *args: Any, **kwargs: Any) -> Table:
        return self.plan(run, *args, **kwargs).carry_out(run)


def shared_payment_totals(
    run: Run, loads: Collection[PlannedLoad]
) -> AbstractContextManager[DataFrame | None]:
    """Return a context manager that yields shared payment totals to pass to each load as `paid`.

    The totals cover only the orders that the loads select. Yields None for fewer than two loads.
    """
    if len(loads) < 2:
        return nullcontext()
    windows = [load.window for load in loads]
    return staged(
        amounts_paid(
            run, None if any(window is None for window in windows) else any_of(windows)
        )
    )
