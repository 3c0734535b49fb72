"""Write streams to tables with exactly-once semantics.

After a restart, Spark may replay the last micro-batch. Each table commits the batch ID together
with the batch's rows, so replays can be detected and skipped.

All streaming state lives in the target tables. A state store would need a watermark to bound its size,
which drops rows depending on read order, and it would shuffle all rows for a key to a single task.
Here, results are independent of ordering and batch boundaries, and batches are reduced before any shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martwright.folders import Folder
from martwright.functions.arguments import Names
from martwright.operators import key_join, narrowed_to, without_copies
from martwright.session import create_small_dataframe
from martwright.sources import require_declared_columns
from martwright.tables import Table

SchemaCheck = Callable[[], None] | None

_LAST_BATCH_KEY = "stream_batch"

# Sentinel ID for the empty batch that initializes the table so it can be read before any files arrive.
_NO_FILES_YET = -1


@dataclass(frozen=True)
class MicroBatch:
    """The rows from one trigger and their Spark batch ID, which is stable across replays."""

    rows: DataFrame
    number: int

    @property
    def progress(self) -> dict[str, int]:
        """Progress metadata that a write must commit so the table can detect a replay of this batch."""
        return {_LAST_BATCH_KEY: self.number}

    def is_new_to(self, table: Table) -> bool:
        return table.progress.get(_LAST_BATCH_KEY) != self.number


def feed(
    stream: DataFrame,
    table: Table,
    process_batch: Callable[[MicroBatch], None],
    every: str | None = None,
    schema_check: SchemaCheck = None,
) -> None:
    """Process each micro-batch not yet committed to `table`. The checkpoint is stored in the table's directory.

    `process_batch` must write to `table` last, with the batch's `progress`. Returns once all available
    files are processed, or runs until stopped if given a trigger interval such as `every="10 minutes"`.
    In that mode files arrive after startup, so `schema_check` runs before each batch and raises if they are invalid.
    """
    checkpoint = f"{table.path}/checkpoint"
    if (
        table.progress.get(_LAST_BATCH_KEY, _NO_FILES_YET) != _NO_FILES_YET
        and not Folder(table.spark, checkpoint).names()
    ):
        raise RuntimeError(
            f"{checkpoint} is gone, and starting over would load the table's rows a second time"
        )

    def process_if_new(batch_df: DataFrame, batch_id: int) -> None:
        batch = MicroBatch(batch_df, batch_id)
        if batch.is_new_to(table):
            if every and schema_check:
                schema_check()
            process_batch(batch)

    writer = stream.writeStream.foreachBatch(process_if_new).option(
        "checkpointLocation", checkpoint
    )
    query = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists:
        process_if_new(
            create_small_dataframe(table.spark, [], stream.schema), _NO_FILES_YET
        )


def make_schema_check(spark: SparkSession, source_dir: str, name: str) -> SchemaCheck:
    """Return a callback that fails the stream if any source file is missing a declared column."""
    return lambda: require_declared_columns(spark, source_dir, name)


def append_stream(
    stream: DataFrame,
    table: Table,
    every: str | None = None,
    schema_check: SchemaCheck = None,
) -> None:
    """Append every row of the stream to the table."""
    feed(
        stream,
        table,
        lambda batch: table.append(batch.rows, batch.progress),
        every,
        schema_check,
    )


def deduplicate_stream(
    stream: DataFrame,
    table: Table,
    key: Names,
    every: str | None = None,
    schema_check: SchemaCheck = None,
) -> None:
    """Append the first record for each key and drop duplicates, no matter how late they arrive."""

    def append_new_records(batch: MicroBatch) -> None:
        table.append(first_arrivals(batch.rows, table, key), batch.progress)

    feed(stream, table, append_new_records, every, schema_check)


def first_arrivals(df: DataFrame, table: Table, key: Names) -> DataFrame:
    """Return one row per key that is not already in the table.

    Assumes keys are non-null and rows sharing a key are exact duplicates. A duplicate lands in the
    same partition as its original, so only the partitions present in the batch are scanned.
    """
    deduplicated_df = without_copies(df, key)
    if not table.exists:
        return deduplicated_df
    return key_join(
        deduplicated_df,
        narrowed_to(table.read(table.partitions_of(df)), df, key),
        key,
        "anti",
    )
