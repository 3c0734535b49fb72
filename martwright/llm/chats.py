"""Format chat logs as training text, dropping conversations that are prefixes of longer ones."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.frames import ScratchSpace, digest, materialize_result, span
from martwright.operators.joins import key_join, lookup_join

# A conversation with more turns than this is rendered in several parts.
TURNS_PER_PART = 1024
# A range of turn numbers is treated as skewed, and split further, above this many rows per turn number.
SKEW_ROWS_PER_TURN = 16

_PART_KEY = ["conv_id", "part"]
_SECTION_KEY = ["conv_id", "section"]
_TURN_ORDER = ["turn", "content"]
_HASH_COLUMNS = ["low", "high"]


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as `opening`, role, `after_role`, text, `closing` and `after_turn`. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    unknown_role: str = "unknown"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each conversation in `turns` (conv_id, turn, role, text) that is not a prefix of a longer one.

    Conversations are compared by their ordered roles and texts, regardless of the actual turn numbers.
    Duplicate conversations keep the smallest id. Returns `conv_id`, `part`, `n_copies` (number of identical
    conversations in the input), `n_turns`, `text` and `trained_spans` (code point ranges of each trained
    turn's text and closing marker). A conversation of up to `part_turns` turns produces one row, however
    its turns are numbered. A longer one may produce several, whose texts concatenate in `part` order.

    Duplicate rows count once. Distinct rows that share a turn number are all kept, ordered by digest, and
    null turn numbers sort first. A null role becomes `unknown_role` and a null text becomes empty.
    Rows with a null `conv_id` are dropped, as are all other columns.
    """
    if part_turns < 1:
        raise ValueError("a part needs at least one turn")
    role = F.coalesce("role", F.lit(template.unknown_role))
    text = F.coalesce("text", F.lit(""))
    turns = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        digest(F.concat_ws(":", F.length(role), role, text)).alias("content"),
        role.alias("role"),
        text.alias("text"),
    )
    turns = _assign_sections(turns, int(part_turns))
    with ScratchSpace() as scratch:
        prefixes = _prefix_hashes(turns.drop("role", "text"), scratch)
        maximal = scratch.store("maximal", _maximal_conversations(prefixes))
        part = F.expr(f"(min(length) - 1) div {int(part_turns)}").alias("part")
        sections = scratch.store("sections", prefixes.groupBy(_SECTION_KEY).agg(part))
        parts = materialize_result(
            lookup_join(
                sections.select(_PART_KEY).distinct(), maximal, "conv_id", "inner"
            )
        )
        # Few sections fall outside the first part, so joining only those usually avoids shuffling the texts twice.
        turns_with_part = (
            key_join(
                turns, materialize_result(sections.where("part > 0")), _SECTION_KEY
            )
            .fillna({"part": 0})
            .drop("section")
        )
    return _render_conversations(
        key_join(turns_with_part, parts, _PART_KEY, "inner").distinct(), template
    )


def _assign_sections(turns: DataFrame, range_size: int) -> DataFrame:
    """Add a `section` column that splits each conversation into ordered buckets of bounded size.

    A section is usually a range of turn numbers. A skewed range is deduplicated before any shuffle, then
    split by turn number and by the leading bytes of the digest, which orders rows that share a turn number.
    """
    turns = turns.withColumn("range", F.expr(f"turn div {range_size}"))
    range_key = ["conv_id", "range"]
    num_splits = F.ceil(F.count("*") / (SKEW_ROWS_PER_TURN * range_size)).alias("cuts")
    skewed_ranges = materialize_result(
        turns.groupBy(range_key).agg(num_splits).where("cuts > 1")
    )

    def build_section(turn: Column, split_index: Column) -> Column:
        return F.struct(
            "range",
            turn.cast("long").alias("turn"),
            split_index.cast("long").alias("cut"),
        )

    hash_fraction = (
        F.conv(F.hex(F.substring("content", 1, 4)), 16, 10).cast("long") / 2**32
    )
    unskewed_turns = lookup_join(
        turns, skewed_ranges, range_key, "anti", nulls_match=True
    ).withColumn("section", build_section(F.lit(0), F.lit(0)))
    skewed_turns = lookup_join(
        turns, skewed_ranges, range_key, "inner", nulls_match=True
    ).distinct()
    skewed_turns = skewed_turns.withColumn(
        "section", build_section(F.col("turn"), hash_fraction * F.col("cuts"))
    ).drop("cuts")
    return unskewed_turns.unionByName(skewed_turns).drop("range")


def _prefix_hashes(turns: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Compute the `length` and a rolling 128-bit hash of the conversation prefix ending at each turn.

    Each turn is hashed with its position and accumulated with XOR, so per-section hashes can be combined.
    """
    numbered_turns = _cumulative_aggregate(
        turns.distinct().withColumn("length", F.lit(1)), ["length"], F.sum, add, scratch
    )
    turn_hashes = {
        name: F.xxhash64(F.lit(name), "length", "content") for name in _HASH_COLUMNS
    }
    prefixes = _cumulative_aggregate(
        numbered_turns.withColumns(turn_hashes),
        _HASH_COLUMNS,
        F.bit_xor,
        lambda a, b: a.bitwiseXOR(b),
        scratch,
    )
    return scratch.store("running", prefixes.drop(*_TURN_ORDER))


def _cumulative_aggregate(
    turns: DataFrame,
    column_names: Sequence[str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
    scratch: ScratchSpace,
) -> DataFrame:
    """Compute running aggregates per conversation: within each section, then combined with earlier section totals."""
    turns = scratch.store("running", turns)
    running_window = (
        Window.partitionBy(_SECTION_KEY)
        .orderBy(_TURN_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("section")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    section_totals = turns.groupBy(_SECTION_KEY).agg(
        *(aggregate(name).alias(name) for name in column_names)
    )
    preceding_totals = F.struct(
        *(
            F.coalesce(aggregate(name).over(preceding_window), F.lit(0)).alias(name)
            for name in column_names
        )
    )
    joined = key_join(
        turns,
        section_totals.select(*_SECTION_KEY, preceding_totals.alias("carried")),
        _SECTION_KEY,
        "inner",
    )
    running_totals = {
        name: combine(F.col("carried")[name], aggregate(name).over(running_window))
        for name in column_names
    }
    return joined.withColumns(running_totals).drop("carried")


def _maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return the smallest id and `n_copies` for each distinct conversation that is not a prefix of a longer one.

    Both sides of the anti join are unique on the join key, so a widely shared first turn causes no skew.
    """
    prefix = F.struct("length", *_HASH_COLUMNS)
    conversations = prefixes.groupBy("conv_id").agg(F.max(prefix).alias("prefix"))
    deduplicated = conversations.groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    prefix_counts = prefixes.groupBy(prefix.alias("prefix")).agg(
        F.count("*").alias("n_reaching")
    )
    is_proper_prefix = F.col("n_reaching") > F.col("n_copies")
    return key_join(
        deduplicated, prefix_counts, "prefix", "anti", condition=is_proper_prefix
    ).drop("prefix")


def _render_conversations(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    header = F.concat(F.lit(template.opening), "role", F.lit(template.after_role))
    rendered_turn = F.concat(
        header, "text", F.lit(template.closing + template.after_turn)
    )
    running_window = (
        Window.partitionBy(_PART_KEY)
        .orderBy(_TURN_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end_offset = F.col("end")
    is_trained = F.col("role").isin(*template.trained_roles)
    trained_span = span(
        end_offset - F.length(rendered_turn) + F.length(header),
        end_offset - len(template.after_turn),
    )
    turns_with_offsets = turns.withColumn(
        "end", F.sum(F.length(rendered_turn)).over(running_window)
    )
    return turns_with_offsets.groupBy(*_PART_KEY, "n_copies").agg(
        F.count("*").alias("n_turns"),
        F.array_join(
            F.sort_array(
                F.collect_list(F.struct(end_offset, rendered_turn.alias("whole")))
            )["whole"],
            "",
        ).alias("text"),
        F.sort_array(F.collect_list(F.when(is_trained, trained_span))).alias(
            "trained_spans"
        ),
    )
