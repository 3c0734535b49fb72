"""Execution context shared by the jobs in a pipeline run."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.arguments import as_literal
from martwright.session import evaluate_constant
from martwright.sources import read_source
from martwright.tables import Partitioning, Table, Warehouse, past_mark, stored_mark

log = logging.getLogger(__name__)

T = TypeVar("T")

# Extraction times of the `raw_`, `prior_` and `later_` tables, used as default run times.
LATEST_EXTRACT_TIME = datetime(2026, 4, 30, 12)
PRIOR_EXTRACT_TIME = datetime(2026, 4, 29, 12)
LATER_EXTRACT_TIME = datetime(2026, 5, 6, 12)


@dataclass(frozen=True)
class Run:
    """The sources, target warehouse and logical run time of a pipeline run.

    Jobs never read the system clock, so runs are reproducible. With `full_refresh`,
    incremental tables are rebuilt from scratch. With `payments_stored`, order amounts come from
    the warehouse's `stg_payments`, loaded earlier in the run, instead of from the extract.
    With `ignore_future`, key-based loads exclude stored rows dated after the run time from the high-water mark.
    `warnings` collects load warnings by table path.
    """

    warehouse: Warehouse
    source_dir: str
    time: datetime = LATEST_EXTRACT_TIME
    extract: str = "raw"
    full_refresh: bool = False
    payments_stored: bool = False
    ignore_future: bool = False
    warnings: dict[str, str] = field(default_factory=dict, init=False, compare=False)
    _verified: set[str] = field(
        default_factory=set, init=False, compare=False, repr=False
    )

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    def source(self, name: str) -> DataFrame:
        """Read a source table. Orders and payments come from this run's `extract` (`prior`, `raw` or `later`)."""
        df = read_source(
            self.spark,
            self.source_dir,
            self._delivered_as(name),
            verified=name in self._verified,
        )
        self._verified.add(name)
        return df

    def table(self, name: str, partitioning: Partitioning | None = None) -> Table:
        """Open a table for loading."""
        return self.warehouse.table(name, partitioning, rebuild=self.full_refresh)

    def past_high_water(
        self,
        table: Table,
        column: str,
        lookback_days: int = 0,
        *,
        inclusive: bool = False,
        by_key: bool = True,
    ) -> Column:
        """Build an incremental filter like `tables.past_high_water`, warning if the high-water mark is in the future.

        Only key-based loads (`by_key`) can ignore a future high-water mark, since doing so reprocesses some rows.
        """
        if not table.exists:
            return F.lit(True)
        high_water_mark = stored_mark(
            table, column, self.time if self.ignore_future and by_key else None
        )
        if high_water_mark is not None and evaluate_constant(
            self.spark, high_water_mark > as_literal(self.time)
        ):
            future_time = evaluate_constant(self.spark, high_water_mark.cast("string"))
            hint = (
                "run with --ignore-future"
                if by_key
                else "correct the source and run with --full-refresh"
            )
            self.warnings[table.path] = (
                f"{column} reaches {future_time}, which holds back current rows; {hint}"
            )
            log.warning("%s: %s", table.path, self.warnings[table.path])
        return past_mark(column, high_water_mark, lookback_days, inclusive=inclusive)

    def previous(self) -> Run:
        """Return a copy of this run that uses the prior extract and its extraction time."""
        return replace(self, time=PRIOR_EXTRACT_TIME, extract="prior")

    def following(self) -> Run:
        """Return a copy of this run that uses the later extract and its extraction time."""
        return replace(self, time=LATER_EXTRACT_TIME, extract="later")

    def _delivered_as(self, name: str) -> str:
        return (
            self.extract + name.removeprefix("raw")
            if name in ("raw_orders", "raw_payments")
            else name
        )


def create_run(spark: SparkSession, source_dir: str) -> Run:
    """Create a production run on the latest extract, targeting a new, empty warehouse."""
    return Run(Warehouse(spark), source_dir)


def run_on_both_extracts(run: Run, job: Callable[[Run], T]) -> T:
    """Run a job on the prior extract and then the latest, simulating two consecutive daily runs."""
    job(run.previous())
    return job(run)
