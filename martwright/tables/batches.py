"""Load a table in event-time batches, with support for backfills and resuming interrupted runs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from itertools import groupby

from pyspark.sql import Column, DataFrame

from martwright.functions.arguments import any_of, as_literal, named, require_choice
from martwright.functions.periods import (
    GRAINS,
    to_period_number,
    period_index,
    period_start_from_index,
)
from martwright.session import create_small_dataframe
from martwright.tables.table import Partitioning, Table

# More batches per write means fewer source scans, but more work lost if a run is interrupted.
BATCHES_PER_WRITE = 5


@dataclass(frozen=True)
class Batching:
    """Defines one batch per hour, day, month or year of `event_time`, starting with the period containing `begin`.

    Each run reprocesses its own period and the previous `lookback` periods to pick up late-arriving rows.
    To backfill further, run once with a longer lookback.
    """

    event_time: str
    begin: date
    size: str = "day"
    lookback: int = 1

    def __post_init__(self) -> None:
        require_choice("batch size", self.size, GRAINS)
        if self.lookback < 0:
            raise ValueError(f"the lookback cannot be negative; got {self.lookback}")

    @property
    def partitioning(self) -> Partitioning:
        """One partition per batch, so a batch can be overwritten without reading existing rows."""
        return Partitioning(self.event_time, self.size)

    def starts(self, run_time: datetime) -> list[datetime]:
        """Return the start time of every batch up to and including the one containing `run_time`."""
        indexes = range(
            period_index(self.begin, self.size), period_index(run_time, self.size) + 1
        )
        return [period_start_from_index(index, self.size) for index in indexes]

    def is_due(
        self, batch_start: datetime, run_time: datetime, loaded_at: datetime | None
    ) -> bool:
        """Return whether a batch needs loading, given the run time of its last load (None if never loaded).

        A batch is due if it is new, is within the lookback window, or missed a reload because runs were skipped.
        """
        if loaded_at is None:
            return True
        last_reload_index = period_index(batch_start, self.size) + self.lookback
        in_lookback = period_index(run_time, self.size) <= last_reload_index
        return loaded_at < run_time and (
            in_lookback or period_index(loaded_at, self.size) < last_reload_index
        )

    def covering(self, batch_starts: Sequence[datetime]) -> Column:
        """Build a filter for the given batches, merging adjacent ones into a single range for predicate pushdown."""
        indexes = sorted(period_index(start, self.size) for start in batch_starts)
        range_filters = []
        for _, group in groupby(enumerate(indexes), key=lambda pair: pair[1] - pair[0]):
            contiguous = [index for _, index in group]
            time_col = named(self.event_time)
            range_filters.append(
                (time_col >= self._bound(contiguous[0]))
                & (time_col < self._bound(contiguous[-1] + 1))
            )
        return any_of(range_filters)

    def _bound(self, index: int) -> Column:
        start = period_start_from_index(index, self.size)
        return as_literal(start if self.size == "hour" else start.date())


def due_batches(table: Table, batching: Batching, run_time: datetime) -> list[datetime]:
    """Return the start times of the batches that need loading, based on the table's progress metadata."""
    completed = table.progress.get("batches", {})
    loaded_at = {
        datetime.fromisoformat(start): datetime.fromisoformat(record["run_time"])
        for start, record in completed.items()
    }
    return [
        start
        for start in batching.starts(run_time)
        if batching.is_due(start, run_time, loaded_at.get(start))
    ]


def load_batches(
    table: Table,
    filter_source: Callable[[Column], DataFrame],
    batching: Batching,
    run_time: datetime,
    *,
    batches_per_write: int = BATCHES_PER_WRITE,
    stop_after: int | None = None,
) -> list[datetime]:
    """Overwrite each due batch with its source rows, oldest first, and return the batch start times.

    `filter_source` returns the source filtered by a predicate; for a plain DataFrame, pass its `where`.
    A batch with no source rows ends up empty. Up to `batches_per_write` batches share one source
    scan and are committed together with their progress metadata, so rerunning an interrupted call
    loads only the remaining batches. `stop_after` limits the number of batches in this attempt.
    """
    if table.partitioning != batching.partitioning:
        raise ValueError(
            f"{table.path} must be partitioned by the {batching.size} of {batching.event_time}"
        )
    if batches_per_write < 1:
        raise ValueError(f"a write takes at least one batch; got {batches_per_write}")
    completed = table.progress.get("batches", {})
    current_attempt = {
        "run_time": run_time.isoformat(),
        "attempt": table.progress.get("attempts", 0) + 1,
    }
    due_starts = due_batches(table, batching, run_time)[:stop_after]
    chunks = [
        due_starts[offset : offset + batches_per_write]
        for offset in range(0, len(due_starts), batches_per_write)
    ]
    if not chunks and not table.exists:
        table.replace(filter_source(batching.covering([])))
    for batch_starts in chunks:
        batch_filter = batching.covering(batch_starts)
        completed = completed | {
            start.isoformat(): current_attempt for start in batch_starts
        }
        table.swap(
            [str(to_period_number(start, batching.size)) for start in batch_starts],
            filter_source(batch_filter).where(batch_filter),
            {"batches": completed, "attempts": current_attempt["attempt"]},
        )
    return due_starts


def finished_batches(table: Table) -> DataFrame:
    """Return the `batch_start` and last write `attempt` of every completed batch, including empty ones."""
    completed = table.progress.get("batches", {})
    rows = [
        (datetime.fromisoformat(start), record["attempt"])
        for start, record in completed.items()
    ]
    return create_small_dataframe(
        table.spark, rows, "batch_start timestamp_ntz, attempt int"
    )
