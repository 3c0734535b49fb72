"""Table storage and incremental load strategies."""

from martwright.tables.batches import (
    Batching,
    due_batches,
    finished_batches,
    load_batches,
)
from martwright.tables.marks import (
    high_water_mark,
    past_high_water,
    past_mark,
    stored_mark,
    within_days,
)
from martwright.tables.publishing import publish_table, publish_view
from martwright.tables.snapshot import HISTORY_PARTITIONING, snapshot
from martwright.tables.strategies import (
    accumulate,
    apply_differences,
    change_grain,
    compact,
    delete_insert,
    insert_overwrite,
    merge,
    replace_where,
)
from martwright.tables.table import Partitioning, Table
from martwright.tables.warehouse import PRODUCTION, Warehouse

__all__ = [
    "HISTORY_PARTITIONING",
    "PRODUCTION",
    "Batching",
    "Partitioning",
    "Table",
    "Warehouse",
    "accumulate",
    "apply_differences",
    "change_grain",
    "compact",
    "delete_insert",
    "due_batches",
    "finished_batches",
    "high_water_mark",
    "insert_overwrite",
    "load_batches",
    "merge",
    "past_high_water",
    "past_mark",
    "publish_table",
    "publish_view",
    "replace_where",
    "snapshot",
    "stored_mark",
    "within_days",
]
