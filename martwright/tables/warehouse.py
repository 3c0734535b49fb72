"""Table storage for one target environment, such as production or a developer's sandbox."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from martwright.folders import Folder
from martwright.functions.arguments import require_choice
from martwright.functions.periods import GRAINS
from martwright.session import get_run_dir
from martwright.tables.table import Partitioning, Table

PRODUCTION = "prod"


class Warehouse:
    """Tables stored under `<root>/<target>/`. The root defaults to a new subfolder of the session's shared folder.

    Each table declares its own partition grain. Setting `grain` overrides it for newly created tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        target: str = PRODUCTION,
        grain: str | None = None,
    ) -> None:
        if grain is not None:
            require_choice("grain", grain, GRAINS)
        if not (target.isascii() and target.isidentifier()):
            raise ValueError(
                f"a target is named with letters, digits and underscores; got {target!r}"
            )
        self.spark = spark
        self.target = target
        self.grain = grain
        self._root, self._name = root, uuid.uuid4().hex

    @cached_property
    def path(self) -> str:
        """The warehouse path, resolved lazily so that jobs that write nothing need no shared folder."""
        return f"{(self._root or get_run_dir(self.spark, self._name)).rstrip('/')}/{self.target}"

    @property
    def is_production(self) -> bool:
        return self.target == PRODUCTION

    def by_time(self, column: str, grain: str = "day") -> Partitioning:
        """Return the partitioning for a time column. The grain never depends on table size."""
        return Partitioning(column, self.grain or grain)

    def by_date(self, column: str, grain: str = "day") -> Partitioning:
        """Like `by_time`, but day grain uses the date column itself, so any reader's filter on it prunes partitions."""
        return (
            Partitioning(column)
            if (self.grain or grain) == "day"
            else self.by_time(column, grain)
        )

    def table(
        self,
        name: str,
        partitioning: Partitioning | None = None,
        *,
        rebuild: bool = False,
    ) -> Table:
        return Table(self.spark, f"{self.path}/{name}", partitioning, rebuild=rebuild)

    def table_names(self) -> list[str]:
        return [
            name
            for name in Folder(self.spark, self.path).names()
            if self.table(name).exists
        ]

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and read it back."""
        table = self.table(name, rebuild=True)
        table.replace(df)
        return table.read()

    def offer_view(self, name: str, df: DataFrame) -> DataFrame:
        """Register `df` as a temporary view, named `<target>_<name>` outside production."""
        df.createOrReplaceTempView(
            name if self.is_production else f"{self.target}_{name}"
        )
        return df
