"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.folders import materialized, staged
from martwright.operators.joins import lookup_join
from martwright.operators.sizes import INPUT_BYTES_PER_SLICE, input_bytes

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchSpace(ExitStack):
    """Intermediate tables in shared storage that survive executor loss and are deleted when the `with` block exits."""

    def __init__(self) -> None:
        super().__init__()
        self._removers: dict[str, ExitStack] = {}

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` and read it back, then delete any previous table with the same name."""
        cleanup_stack = self.enter_context(ExitStack())
        with _eager_shuffle_cleanup(df.sparkSession):
            staged_df = cleanup_stack.enter_context(staged(df))
        self.discard(name)
        self._removers[name] = cleanup_stack
        return staged_df

    def discard(self, name: str) -> None:
        self._removers.pop(name, ExitStack()).close()


def materialize_result(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage. The table is retained because an operator's result reads from it."""
    with _eager_shuffle_cleanup(df.sparkSession):
        return materialized(df)


def digest(text: Column) -> Column:
    """Return a SHA-256 content hash that identifies a text regardless of row id. Null hashes as the empty string."""
    return F.unhex(F.sha2(F.coalesce(text.cast("binary"), F.lit(b"")), 256))


def spread(df: DataFrame) -> DataFrame:
    """Repartition `df` if it reads only a few small files, which would otherwise leave most cores idle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        input_bytes(df) < parallelism * INPUT_BYTES_PER_SLICE
        and 0 < len(df.inputFiles()) < parallelism / 2
    )
    return df.repartition(parallelism) if needs_repartition else df


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it for each element of an array."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any columns with the same names."""
    temp_column = unique_column_name(df, "_fields")
    df = df.withColumn(temp_column, fields)
    return df.withColumns(
        {
            name: F.col(temp_column)[name]
            for name in df.schema[temp_column].dataType.names
        }
    ).drop(temp_column)


def with_lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    build_fields: Callable[[Column], Column],
) -> DataFrame:
    """Join `key` to the first column of `lookup_df` and add the fields of the struct that `build_fields` returns.

    `build_fields` receives the other lookup columns as a struct, or null if there is no match.
    Hot keys, such as the digest of a heavily duplicated text, are salted.
    """
    key_column = unique_column_name(df, "_key")
    match_column = unique_column_name(df, "_found")
    lookup_df = lookup_df.select(
        F.col(lookup_df.columns[0]).alias(key_column),
        F.struct(*lookup_df.columns[1:]).alias(match_column),
    )
    joined = lookup_join(df.withColumn(key_column, key), lookup_df, key_column)
    return with_fields(joined, build_fields(F.col(match_column))).drop(
        key_column, match_column
    )


def span(start: Column, stop: Column) -> Column:
    """Build a struct for the zero-based, half-open interval [`start`, `stop`)."""
    return F.struct(start.cast("int").alias("start"), stop.cast("int").alias("stop"))


def spans_or_empty(spans: Column) -> Column:
    return F.coalesce(spans, F.array().cast("array<struct<start: int, stop: int>>"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into a sorted array of disjoint spans."""

    def merge_sorted(starts: Column, stops: Column) -> Column:
        merged_starts = F.filter(
            starts,
            lambda start, i: F.coalesce(start > F.get(stops, i - 1), F.lit(True)),
        )
        merged_stops = F.filter(
            stops, lambda stop, i: F.coalesce(stop < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(merged_starts, merged_stops, span)

    sorted_endpoints = F.array(
        F.sort_array(spans["start"]), F.sort_array(spans["stop"])
    )
    return let(
        sorted_endpoints, lambda endpoints: merge_sorted(endpoints[0], endpoints[1])
    )


def gaps_between(spans: Column, length: Column) -> Column:
    """Return the complement of sorted, disjoint spans within [0, `length`). The first and last gap may be empty."""
    return F.zip_with(
        F.array_prepend(spans["stop"], 0), F.array_append(spans["start"], length), span
    )


def total_span_length(spans: Column) -> Column:
    """Return the number of positions covered by an array of disjoint spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, x: acc + x["stop"] - x["start"]
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a write's shuffle files when it finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
