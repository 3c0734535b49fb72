"""Line deduplication using only built-in Spark functions: winnowing for runs of lines, hashing for single lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.arguments import named
from martwright.llm.frames import (
    ScratchSpace,
    total_span_length,
    gaps_between,
    materialize_result,
    let,
    merge_spans,
    spans_or_empty,
    span,
    with_lookup,
)
from martwright.operators.joins import lookup_join

_WHITESPACE = " \t\r\f\v"


def remove_repeated_lines(
    documents: DataFrame,
    *,
    run_lines: int = 3,
    single_lines: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove runs of at least `run_lines` lines that also start earlier in the document or in one with a smaller id.

    Replaces the text and adds `removed_spans` (maximal ranges of zero-based line numbers), `n_lines` and
    `n_removed`. Lines are split on line feeds and trimmed for comparison. Blank lines are ignored when
    matching and are only removed inside a duplicate run. `run_lines=1` removes every duplicate line.

    With `single_lines`, later occurrences of individual lines are also removed, regardless of length or context.
    All remaining non-blank lines are then unique, and blank lines inside duplicate runs are still removed.

    The minimum line hash in each window of `run_lines` lines is a fingerprint, so duplicate runs are
    guaranteed to share one. Only positions with a shared fingerprint are compared.

    Null text stays null and, like empty text, has no lines. Null ids sort last. Rows with the same id are
    ordered by text hash; rows with the same id and hash are treated as one document and get the same result.
    """
    if run_lines < 1:
        raise ValueError("a run needs at least one line")
    text = named(text_column)
    doc_id = named(id_column)
    doc_key = F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64(text).alias("version"),
    )
    with ScratchSpace() as scratch:
        hashed = documents.select(
            doc_key.alias("document"), _hash_lines(text).alias("lines")
        )
        if single_lines:
            hashed = scratch.store("lines", hashed)
        fingerprints = F.inline(
            let(F.col("lines"), lambda lines: _winnow_lines(lines, run_lines))
        )
        positions = scratch.store("positions", hashed.select("document", fingerprints))
        shared = positions.groupBy("fingerprint").count().where("count > 1")
        matches = scratch.store(
            "matches",
            _extend_matches(
                lookup_join(positions, shared, "fingerprint", "semi"), run_lines
            ),
        )
        duplicates = _duplicate_occurrences(matches)
        if single_lines:
            duplicates = duplicates.union(
                _duplicate_occurrences(_single_line_matches(hashed))
            )
        runs = materialize_result(_merge_into_runs(duplicates))
    return with_lookup(
        documents,
        doc_key,
        runs,
        lambda match: _remove_line_runs(
            text, spans_or_empty(match["runs"]), text_column
        ),
    )


def _split_lines(text: Column) -> Column:
    return F.when(text != "", F.split(text, "\n")).otherwise(F.array())


def _hash_lines(text: Column) -> Column:
    """Return the hash and line number of each non-blank line."""
    trimmed = F.transform(
        _split_lines(text), lambda line: F.btrim(line, F.lit(_WHITESPACE))
    )

    def hash_line(line: Column, line_number: Column) -> Column:
        return F.when(
            line != "",
            F.struct(F.xxhash64(line).alias("hash"), line_number.alias("number")),
        )

    return F.array_compact(F.transform(trimmed, hash_line))


def _winnow_lines(lines: Column, window_size: int) -> Column:
    """Select each window's leftmost minimum hash as a fingerprint, with up to `window_size - 1` lines on either side."""

    def find_min_position(start: Column) -> Column:
        window = F.slice(lines, start + 1, window_size)["hash"]
        return (start + F.array_position(window, F.array_min(window)) - 1).cast("int")

    def attach_context(position: Column) -> Column:
        start = F.greatest(position - window_size + 1, F.lit(0))
        context = F.slice(lines, start + 1, position + window_size - start)
        return F.struct(
            lines[position]["hash"].alias("fingerprint"), context.alias("context")
        )

    window_starts = F.when(
        F.size(lines) >= window_size, F.sequence(F.lit(0), F.size(lines) - window_size)
    )
    return F.transform(
        F.array_distinct(F.transform(window_starts, find_min_position)), attach_context
    )


def _extend_matches(positions: DataFrame, window_size: int) -> DataFrame:
    """Expand each fingerprint position into every window of `window_size` lines that contains it.

    Windows with the same hashes match. Grouping by these hashes avoids a pairwise comparison and, unlike
    comparing only against a fingerprint's first occurrence, finds every match.
    """
    window_start = F.explode(
        F.sequence(F.lit(1), F.size("context") - window_size + 1)
    ).alias("first")
    lines = F.slice("context", F.col("first"), window_size)
    line_span = span(lines[0]["number"], lines[window_size - 1]["number"] + 1)
    occurrence = F.struct("document", line_span.alias("span"))
    return (
        positions.select("*", window_start)
        .select(lines["hash"].alias("hashes"), occurrence.alias("place"))
        .distinct()
    )


def _single_line_matches(hashed: DataFrame) -> DataFrame:
    """Return one candidate match per non-blank line."""
    occurrence = F.struct(
        "document", span(F.col("number"), F.col("number") + 1).alias("span")
    )
    return hashed.select("document", F.inline("lines")).select(
        F.col("hash").alias("hashes"), occurrence.alias("place")
    )


def _duplicate_occurrences(matches: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each match."""
    earliest = matches.groupBy("hashes").agg(
        F.min("place").alias("earliest"), F.count("*").alias("places")
    )
    duplicates = lookup_join(
        matches, earliest.where("places > 1"), "hashes", "inner"
    ).where("place > earliest")
    return duplicates.select("place")


def _merge_into_runs(occurrences: DataFrame) -> DataFrame:
    """Merge each document's spans into maximal runs. Spans from duplicate rows count once."""
    return occurrences.groupBy("place.document").agg(
        merge_spans(F.collect_set("place.span")).alias("runs")
    )


def _remove_line_runs(text: Column, runs: Column, text_column: str) -> Column:
    def filter_lines(lines: Column) -> Column:
        gaps = gaps_between(runs, F.size(lines))
        return F.flatten(
            F.transform(
                gaps,
                lambda gap: F.slice(
                    lines, gap["start"] + 1, gap["stop"] - gap["start"]
                ),
            )
        )

    return F.struct(
        F.when(
            F.size(runs) > 0, F.array_join(let(_split_lines(text), filter_lines), "\n")
        )
        .otherwise(text)
        .alias(text_column),
        runs.alias("removed_spans"),
        F.size(_split_lines(text)).cast("long").alias("n_lines"),
        total_span_length(runs).alias("n_removed"),
    )
