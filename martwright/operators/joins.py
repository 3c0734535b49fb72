"""Lookup joins with support for skewed join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from martwright.functions.arguments import (
    Names,
    all_of,
    as_names,
    named,
    require_choice,
)
from martwright.operators.columns import require_columns
from martwright.operators.deduplicate import without_copies
from martwright.operators.sizes import (
    broadcast_limit,
    guard_broadcast,
    may_be_broadcast,
    row_salt,
    shuffle_partitions,
    will_be_broadcast,
)

# Hot keys are detected by sampling. This affects only partitioning, never the join result:
# a key that the sample misses, or that is not among the most frequent, is joined without salting.
SAMPLED_SHARE = 0.01
HOT_KEY_ROWS = 50_000
MAX_HOT_KEYS = 1_000

# Conservative estimate of the size of one integer key in a broadcast hash table.
BYTES_PER_BROADCAST_KEY = 64


def key_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Names,
    how: str = "left",
    *,
    condition: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on shared key columns and an optional extra `condition`, keeping the key columns from `rows`."""
    require_choice("how", how, ("left", "inner", "semi", "anti"))
    aliases = {
        name: f"_lookup_key_{position}" for position, name in enumerate(as_names(on))
    }
    if not aliases:
        raise ValueError("a lookup needs at least one key column")
    predicates = [
        (
            named(name).eqNullSafe(named(alias))
            if nulls_match
            else named(name) == named(alias)
        )
        for name, alias in aliases.items()
    ]
    if condition is not None:
        predicates.append(condition)
    elif how in ("semi", "anti"):
        lookup = lookup.select(*map(named, aliases))
    return rows.join(
        guard_broadcast(lookup).withColumnsRenamed(aliases), all_of(predicates), how
    ).drop(*aliases.values())


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Names,
    how: str = "left",
    *,
    condition: Column | None = None,
    nulls_match: bool = False,
    sample_from: DataFrame | None = None,
    once_per: Names = (),
) -> DataFrame:
    """Run `key_join` between potentially skewed `rows` and a `lookup` with few rows per key.

    A small lookup is left for Spark to broadcast. Otherwise hot keys are salted: their rows are
    distributed across tasks, and only their lookup rows are replicated for each salt value.
    Detecting hot keys scans the key columns of `rows` once; if `rows` is expensive to compute, pass
    its source table as `sample_from`.

    `once_per` deduplicates `rows` on the given columns, like `without_copies`. Rows sharing those values must
    be exact duplicates. Deduplication reuses the join's shuffle, so only hot keys need an extra one.
    """
    sample_from = rows if sample_from is None else sample_from
    reuse_shuffle = (
        bool(once_per)
        and not may_be_broadcast(lookup)
        and _keys_are_hash_compatible(rows, lookup, on)
    )
    if once_per and not reuse_shuffle:
        rows = without_copies(rows, once_per)

    def join(left: DataFrame, right: DataFrame, key: Names) -> DataFrame:
        if reuse_shuffle:
            left = without_copies(
                left.repartition(*map(named, as_names(key))),
                [*as_names(key), *as_names(once_per)],
            )
        return key_join(
            left, right, key, how, condition=condition, nulls_match=nulls_match
        )

    if will_be_broadcast(lookup) or not _keys_are_hash_compatible(rows, lookup, on):
        return join(rows, lookup, on)
    hot_hashes = (
        _skewed_key_hashes(sample_from, on)
        if reuse_shuffle
        else _hot_key_hashes(sample_from, on)
    )
    if not hot_hashes:
        return join(rows, lookup, on)

    def is_hot(df: DataFrame) -> Column:
        return F.xxhash64(*_upcast_integer_keys(df, on)).isin(hot_hashes)

    def num_salt_buckets(df: DataFrame) -> Column:
        return F.when(is_hot(df), shuffle_partitions(rows)).otherwise(1)

    if reuse_shuffle:
        # Deduplicate hot keys before salting, since duplicate rows could be assigned different salts.
        rows = rows.where(~is_hot(rows)).unionByName(
            without_copies(rows.where(is_hot(rows)), once_per)
        )
    return join(
        rows.withColumn("_salt", F.pmod(row_salt(rows), num_salt_buckets(rows))),
        lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salt_buckets(lookup) - 1))
        ),
        [*as_names(on), "_salt"],
    ).drop("_salt")


def narrowed_to(lookup: DataFrame, rows: DataFrame, on: Names) -> DataFrame:
    """Prefilter a large `lookup` without shuffling it, dropping most rows that an incremental batch cannot match.

    Joining `rows` to the result is equivalent to joining it to the full `lookup`, even for null-safe joins.
    For an integer key, the batch's key range is applied as a filter to enable file skipping. Its keys
    are then broadcast for a semi join; if there are too many, they are grouped into blocks coarse enough
    to fit the session's broadcast threshold.
    """
    key_types = [
        dict(zip(as_names(on), df.select(*_upcast_integer_keys(df, on)).dtypes))
        for df in (lookup, rows)
    ]
    integer_keys = [
        name
        for name in as_names(on)
        if all(dtypes[name][1] == "bigint" for dtypes in key_types)
    ]
    if not integer_keys:
        keys_df = rows.select(*map(named, as_names(on)))
        return (
            key_join(lookup, keys_df, on, "semi", nulls_match=True)
            if will_be_broadcast(keys_df)
            else lookup
        )

    key = named(integer_keys[0])
    low, high, key_count, null_count = rows.agg(
        F.min(key), F.max(key), F.count(key), F.count_if(key.isNull())
    ).first()
    in_range = key.between(low, high) if key_count else F.lit(False)
    lookup = lookup.where(in_range | key.isNull() if null_count else in_range)
    max_broadcast_keys = broadcast_limit(rows) // BYTES_PER_BROADCAST_KEY
    if not key_count or max_broadcast_keys < 2:
        return lookup
    block_bits = (
        0
        if key_count <= max_broadcast_keys
        else ((high - low) // max_broadcast_keys).bit_length()
    )
    block = F.coalesce(F.shiftright(key.cast("long"), block_bits), F.lit(0))
    return lookup.join(
        F.broadcast(rows.select(block.alias("_block")).distinct()),
        block == F.col("_block"),
        "semi",
    )


def has_hot_key(table: DataFrame, key: Names) -> Column | None:
    """Scan the key columns and return a non-null predicate matching all hot-key rows, or None if there are none."""
    hot_hashes = _skewed_key_hashes(table, key)
    return (
        F.xxhash64(*_upcast_integer_keys(table, key)).isin(hot_hashes)
        if hot_hashes
        else None
    )


def _hot_key_hashes(table: DataFrame, key: Names) -> list[int]:
    hot_df = (
        _sampled_hashes(table, key)
        .groupBy("hash")
        .count()
        .where(F.col("count") >= HOT_KEY_ROWS * SAMPLED_SHARE)
    )
    return [
        row.hash
        for row in hot_df.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).collect()
    ]


def _skewed_key_hashes(table: DataFrame, key: Names) -> list[int]:
    """Return hot key hashes for a shuffle Spark cannot split, including keys as large as an average partition."""
    partitions = shuffle_partitions(table)
    counts = (
        _sampled_hashes(table, key)
        .rollup("hash")
        .agg((F.count("*") / SAMPLED_SHARE).alias("rows"))
    )
    # Keys with fewer rows than there are partitions are not worth salting. The null hash holds the rollup's total.
    sizes = dict(
        counts.where(F.col("rows") >= partitions)
        .orderBy(F.desc("rows"))
        .limit(MAX_HOT_KEYS + 1)
        .collect()
    )
    threshold = min(HOT_KEY_ROWS, sizes.pop(None, 0) / partitions)
    return [key_hash for key_hash, size in sizes.items() if size >= threshold]


def _sampled_hashes(table: DataFrame, key: Names) -> DataFrame:
    return table.select(
        F.xxhash64(*_upcast_integer_keys(table, key)).alias("hash")
    ).sample(SAMPLED_SHARE, seed=0)


def _keys_are_hash_compatible(rows: DataFrame, lookup: DataFrame, key: Names) -> bool:
    """Check that equal keys hash identically on both sides, as salting requires: same types and no collations."""
    left, right = (
        [dtype for _, dtype in df.select(*_upcast_integer_keys(df, key)).dtypes]
        for df in (rows, lookup)
    )
    return left == right and not any("collate" in dtype for dtype in left)


def _upcast_integer_keys(table: DataFrame, key: Names) -> list[Column]:
    """Return the key columns with all integer types cast to long."""
    fields = [table.schema[name] for name in require_columns(table, key)]
    return [
        (
            named(f.name).cast("long")
            if isinstance(f.dataType, IntegralType)
            else named(f.name)
        )
        for f in fields
    ]
