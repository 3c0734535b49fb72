"""A versioned Parquet table with atomic commits.

Overwriting plain Parquet deletes the old files before the new ones are complete, and cannot read
the data it replaces. Instead, each load is a regular Spark write to a new folder, followed by a small
manifest that lists the folders in the new table version:

    <table>/data/write=v1-3f2a.../order_date=2026-04-29/part-....parquet
    <table>/data/write=v2-9c41.../order_date=2026-04-30/part-....parquet
    <table>/versions/1.json, 2.json

A load that fails before writing its manifest leaves the table unchanged. Files are never modified or deleted.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass
from datetime import date, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructType

from martwright.folders import Folder
from martwright.functions.arguments import as_literal, named
from martwright.functions.periods import to_period_number, period_number
from martwright.operators.columns import existing_columns
from martwright.operators.sizes import rebalance_by
from martwright.session import create_small_dataframe

Progress = Mapping[str, Any] | None

# Spark's folder name for a null partition value, and the placeholder key for an unpartitioned table.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
UNPARTITIONED_KEY = ""

# At these grains, each task touches few enough partitions to write its own file to each one.
# Otherwise, rows are first shuffled by partition to avoid creating many small files.
COARSE_GRAINS = ("year", "month")


@dataclass(frozen=True)
class Partitioning:
    """Partition rows by a time column at the given `grain` (hour, day, month or year).

    Without a grain, rows are partitioned directly by the value of a date or integer column.
    """

    column: str
    grain: str | None = None

    @property
    def name(self) -> str:
        return f"{self.column}_{self.grain}" if self.grain else self.column

    def value(self) -> Column:
        return (
            period_number(self.column, self.grain) if self.grain else named(self.column)
        )

    def arranged(self, df: DataFrame) -> DataFrame:
        """Add the partition column and, unless the grain is coarse, rebalance by it for writing."""
        if self.grain:
            _reject_reserved_column(df, self.name)
        df = df.withColumn(self.name, self.value())
        if not isinstance(df.schema[self.name].dataType, DateType | IntegralType):
            raise ValueError(
                f"{self.column!r} must be a date or a whole number to partition by it without a grain"
            )
        return df if self.grain in COARSE_GRAINS else rebalance_by(df, self.name)


class Table:
    """A view of a stored table: the version current when it was opened, plus this instance's own commits.

    `partitioning` applies only on creation; an existing table keeps its stored partitioning. With
    `rebuild`, the table is treated as nonexistent, so any load acts as an initial load. Other
    readers see the old rows until that load commits.

    Each load can record `progress`, such as completed batches. It is committed atomically with
    the data, so the two stay consistent after a failure. Only one writer is supported at a time; a
    load is rejected if another run has committed since this one opened the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Partitioning | None = None,
        *,
        rebuild: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.partitioning = partitioning
        self.schema: StructType | None = None
        self.progress: dict[str, Any] = {}
        self._folders: dict[str, list[str]] = {}
        self._writes: list[Observation] = []
        self._notes = Folder(spark, f"{self.path}/versions")
        versions = [
            int(name.removesuffix(".json"))
            for name in self._notes.names()
            if name.endswith(".json")
        ]
        self.version = max(versions, default=0)
        if versions and not rebuild:
            self._adopt(self._notes.read_note(f"{self.version}.json"))

    @property
    def exists(self) -> bool:
        return self.schema is not None

    @property
    def rows_written(self) -> int:
        """The number of rows written by this instance, including unchanged rows in rewritten partitions."""
        return sum(observation.get["rows"] for observation in self._writes)

    @property
    def partitions(self) -> list[str]:
        """The values of non-empty partitions as strings, in ascending order with null first."""
        return sorted(
            self._folders,
            key=lambda value: [int(part) for part in re.findall(r"^-\d+|\d+", value)],
        )

    def partitions_between(
        self, since: date | None = None, until: date | None = None
    ) -> list[str]:
        """Return the partitions of a time-partitioned table that overlap `since` through `until`, inclusive."""
        grain = self.partitioning.grain or "day"
        periods = {
            name: int(name.replace("-", ""))
            for name in self.partitions
            if re.fullmatch(r"\d[-\d]*", name)
        }
        lower, upper = (
            to_period_number(bound, grain)
            for bound in (since or date.min, until or datetime.max)
        )
        return [name for name, period in periods.items() if lower <= period <= upper]

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the Parquet folders of the current version, optionally limited to `partitions`."""
        selected = self._folders if partitions is None else partitions
        return [
            f"{self.path}/data/{folder}"
            for partition in selected
            for folder in self._folders.get(partition, ())
        ]

    def superseded_folders(self) -> list[str]:
        """Return folders left by overwritten data and failed loads. They can be expired once no reader uses them."""
        active_folders = set(self.folders())
        active_parents = {folder.rpartition("/")[0] for folder in active_folders}
        candidates = []
        for name in Folder(self.spark, f"{self.path}/data").names():
            write_path = f"{self.path}/data/{name}"
            if write_path in active_parents:
                candidates += [
                    f"{write_path}/{partition}"
                    for partition in self._partition_folders(write_path)
                ]
            # A write for a later version may still be in progress.
            elif (version_match := re.match(r"write=v(\d+)-", name)) and int(
                version_match[1]
            ) <= self.version:
                candidates.append(write_path)
        return (
            [folder for folder in candidates if folder not in active_folders]
            if self.exists
            else []
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the current version. Later loads do not affect the returned DataFrame."""
        if self.schema is None:
            raise LookupError(f"the table at {self.path} has not been built")
        folders = self.folders(partitions)
        if not folders:
            return create_small_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", f"{self.path}/data"
        )
        return reader.parquet(*folders).select(*map(named, self.schema.names))

    def read_between(self, since: date, until: date) -> DataFrame:
        """Read rows whose partitioning column is in [`since`, `until`], pruning other partitions before file listing."""
        time_column = named(self.partitioning.column)
        return self.read(self.partitions_between(since, until)).where(
            time_column.between(as_literal(since), as_literal(until))
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the partitions that the rows of `df` belong to. Collects only one value per partition."""
        value = (
            self.partitioning.value().cast("string")
            if self.partitioning
            else F.lit(UNPARTITIONED_KEY)
        )
        return [
            row[0]
            for row in df.select(F.coalesce(value, F.lit(NULL_PARTITION)))
            .distinct()
            .collect()
        ]

    def replace(self, df: DataFrame, progress: Progress = None) -> None:
        """Overwrite the table's data and schema with `df`, discarding all previous progress."""
        self._publish(df.schema, self._write(df), dict(progress or {}))

    def append(self, df: DataFrame, progress: Progress = None) -> None:
        """Append rows without rewriting existing files."""
        self.swap((), df, progress)

    def swap(
        self,
        partitions: Collection[str] | None,
        df: DataFrame,
        progress: Progress = None,
    ) -> None:
        """Atomically drop `partitions` and append `df`. Pass None to overwrite the partitions present in `df`."""
        df = self._conformed(df)
        added = self._write(df)
        dropped = set(added if partitions is None else partitions)
        folders = {
            partition: paths
            for partition, paths in self._folders.items()
            if partition not in dropped
        }
        folders |= {
            partition: folders.get(partition, []) + new_paths
            for partition, new_paths in added.items()
        }
        self._publish(df.schema, folders, self.progress | dict(progress or {}))

    def _conformed(self, df: DataFrame) -> DataFrame:
        if self.schema is None:
            return df
        if sorted(map(str.lower, df.columns)) != sorted(
            map(str.lower, self.schema.names)
        ):
            raise ValueError(
                f"{self.path} has columns {self.schema.names}, not {df.columns}; rebuild it"
            )
        return df.to(self.schema)

    def _write(self, df: DataFrame) -> dict[str, list[str]]:
        folder = f"write=v{self.version + 1}-{uuid.uuid4().hex[:12]}"
        path = f"{self.path}/data/{folder}"
        _reject_reserved_column(df, "write")
        output_df = self.partitioning.arranged(df) if self.partitioning else df
        observation = Observation()
        partition_column = self.partitioning and self.partitioning.name
        output_df.observe(observation, F.count("*").alias("rows")).write.parquet(
            path, partitionBy=partition_column
        )
        self._writes.append(observation)
        if self.partitioning is None:
            return {UNPARTITIONED_KEY: [folder]}
        return {
            name.rpartition("=")[2]: [f"{folder}/{name}"]
            for name in self._partition_folders(path)
        }

    def _partition_folders(self, write_path: str) -> list[str]:
        return [name for name in Folder(self.spark, write_path).names() if "=" in name]

    def _publish(
        self,
        schema: StructType,
        folders: dict[str, list[str]],
        progress: dict[str, Any],
    ) -> None:
        manifest = {
            "schema": schema.toNullable().jsonValue(),
            "partitioning": self.partitioning and asdict(self.partitioning),
            "folders": folders,
            "progress": progress,
        }
        self._notes.add_note(f"{self.version + 1}.json", manifest)
        self.version += 1
        self._adopt(manifest)

    def _adopt(self, manifest: dict[str, Any]) -> None:
        self.schema = StructType.fromJson(manifest["schema"])
        self.partitioning = manifest["partitioning"] and Partitioning(
            **manifest["partitioning"]
        )
        self._folders, self.progress = manifest["folders"], manifest["progress"]


def _reject_reserved_column(df: DataFrame, name: str) -> None:
    if existing_columns(df, name):
        raise ValueError(
            f"rename the column {name!r}: on reading, it would take its values from the folder names"
        )
