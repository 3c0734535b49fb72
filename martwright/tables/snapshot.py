"""Maintain a slowly changing dimension (SCD Type 2) snapshot table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.arguments import Names, named
from martwright.operators.deduplicate import reporting_conflicts
from martwright.operators.history import versions
from martwright.tables.table import NULL_PARTITION, Partitioning, Table

# Open versions have a null `valid_to`, so they share the null partition. Loads never read or rewrite closed versions.
HISTORY_PARTITIONING = Partitioning("valid_to", "year")


def snapshot(
    table: Table,
    extracts: DataFrame,
    key: Names,
    time_column: str,
    tracked: Names | None = None,
) -> None:
    """Apply extracts newer than the table's high watermark; see `versions` for the versioning rules.

    `extracts` may contain only the latest extract or a backlog; both take a single pass.
    Extracts at or before the watermark are ignored, so reruns are idempotent.
    """
    if table.partitioning != HISTORY_PARTITIONING:
        raise ValueError(f"{table.path} must be opened with HISTORY_PARTITIONING")
    if watermark := table.progress.get("last_extract"):
        extracts = extracts.where(
            named(time_column)
            > F.lit(watermark).cast(table.schema["valid_from"].dataType)
        )
    new_watermark = extracts.agg(F.max(named(time_column)).cast("string")).first()[0]
    if new_watermark is None and table.exists:
        return
    open_versions = table.read([NULL_PARTITION]) if table.exists else None
    with reporting_conflicts():
        table.swap(
            [NULL_PARTITION],
            versions(extracts, key, time_column, tracked, open_versions),
            {"last_extract": new_watermark},
        )
