"""Pack tokenized documents into fixed-length training sequences using online, bounded-space bin packing."""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import islice
from operator import attrgetter
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.functions.arguments import named
from martwright.llm.frames import materialize_result, spread
from martwright.llm.tokens import TOKEN_DTYPE, Encoder

# Number of partitions whose remaining open windows are merged in a single task.
PARTITIONS_PER_MERGE = 8
# A sequence id encodes the partition or merge group id, a merge flag, and a serial number.
_SERIAL_BITS = 32
_PIECES_PER_BATCH = 2048
_PIECE_SCHEMA = "start long, length long, doc_tokens long, ids binary, sequence_id long, offset long, is_open boolean"


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. Sequences hold up to `length` tokens, and each partition keeps up to `open_windows` open.

    A window that would close with more than `max_padding` unused tokens is first filled with a prefix of
    the piece that did not fit. Set `max_padding` to `length` to never split a document that fits in one sequence.
    """

    length: int = 1024
    open_windows: int = 128
    max_padding: int = 16
    end_id: int = 0

    def __post_init__(self) -> None:
        if self.length < 1 or self.open_windows < 1 or self.max_padding < 0:
            raise ValueError(
                "length and open_windows must be positive, and max_padding must not be negative"
            )


class Piece(NamedTuple):
    doc_id: Any
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def part(self, start: int, stop: int) -> Piece:
        token_bytes = self.ids[
            start * TOKEN_DTYPE.itemsize : stop * TOKEN_DTYPE.itemsize
        ]
        return Piece(
            self.doc_id,
            self.start + start,
            len(token_bytes) // TOKEN_DTYPE.itemsize,
            self.doc_tokens,
            token_bytes,
        )


@dataclass
class Window:
    room: int
    pieces: list[Piece] = field(default_factory=list)
    is_open: bool = True

    def add(self, piece: Piece) -> Window:
        self.pieces.append(piece)
        self.room -= piece.length
        return self

    def closed(self) -> Window:
        self.is_open = False
        return self


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    config: PackingConfig = PackingConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize the documents, append `end_id` to each, and assign every token to exactly one piece of one sequence.

    Returns one row per piece: `doc_id`, `start` (token offset in the document), `length`, `doc_tokens`,
    `ids` (little-endian 32-bit integers), `sequence_id` and `offset` (in the sequence, without gaps).
    Each partition is packed in a streaming pass and written once; only the windows left open are shuffled.
    Sequence ids are unique but not consecutive, and the packing depends on the partitioning.

    A null text is treated as empty and yields only `end_id`. Rows are not deduplicated; document ids
    are passed through unchanged and may be null. `tokenizer_file` is read on the driver.
    """
    texts = spread(
        documents.select(
            named(id_column).alias("doc_id"), F.make_valid_utf8(named(text_column))
        )
    )
    schema = StructType(
        [texts.schema["doc_id"], *StructType.fromDDL(_PIECE_SCHEMA)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    encoder = Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism because Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        windows = pack_best_fit(_split_into_pieces(batches, encoder, config), config)
        return _to_record_batches(
            windows, 2 * TaskContext.get().partitionId(), arrow_schema
        )

    def merge_open_windows(
        key: tuple[pa.Scalar, ...], open_pieces: pa.Table
    ) -> pa.Table:
        sorted_pieces = open_pieces.sort_by(
            [("sequence_id", "ascending"), ("offset", "ascending")]
        )
        windows = merge_leftovers(
            list(
                map(Piece, *(sorted_pieces[name].to_pylist() for name in Piece._fields))
            ),
            config,
        )
        return pa.Table.from_batches(
            _to_record_batches(windows, 2 * key[0].as_py() + 1, arrow_schema),
            arrow_schema,
        )

    pieces = materialize_result(texts.mapInArrow(pack_partition, schema))
    merge_group_id = F.floor(
        F.shiftright("sequence_id", _SERIAL_BITS + 1) / PARTITIONS_PER_MERGE
    )
    merged = (
        pieces.where("is_open")
        .withColumn("merger", merge_group_id)
        .groupBy("merger")
        .applyInArrow(merge_open_windows, schema)
    )
    return pieces.where("NOT is_open").unionByName(merged).drop("is_open")


def assemble_sequences(
    pieces: DataFrame, config: PackingConfig = PackingConfig(), *, padding_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `piece_lengths` (for the attention mask), `n_tokens` and `ids`.

    Sequences are padded to the full length unless their token count is a power of two, which can be batched as is.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    token_bytes = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_byte_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(config.length)
        * TOKEN_DTYPE.itemsize
    )
    token_bytes = F.rpad(
        token_bytes,
        padded_byte_length.cast("int"),
        F.lit(np.array(padding_id, TOKEN_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        F.col("pieces.length").alias("piece_lengths"),
        "n_tokens",
        token_bytes.alias("ids"),
    )


def pack_best_fit(pieces: Iterable[Piece], config: PackingConfig) -> Iterator[Window]:
    """Add each piece to the fullest open window it fits in, closing the fullest window if none fits at the open limit.

    Windows are yielded as they close, followed by those that are still open.
    """
    by_free_space, windows = attrgetter("room"), []
    for piece in pieces:
        if (
            len(windows) == config.open_windows
            and windows[-1].room < piece.length < config.length
        ):
            fullest = windows.pop(0)
            if (free_space := fullest.room) > config.max_padding:
                fullest.add(piece.part(0, free_space))
                piece = piece.part(free_space, piece.length)
            yield fullest.closed()
        best_fit_idx = bisect_left(windows, piece.length, key=by_free_space)
        window = (
            windows.pop(best_fit_idx)
            if best_fit_idx < len(windows)
            else Window(config.length)
        ).add(piece)
        if window.room:
            insort(windows, window, key=by_free_space)
        else:
            yield window.closed()
    yield from windows


def merge_leftovers(pieces: list[Piece], config: PackingConfig) -> Iterator[Window]:
    """Repack with best-fit decreasing, halving the open window limit each round.

    At most one of the resulting windows has more than `max_padding` unused tokens.
    """
    while pieces:
        longest_first = sorted(pieces, key=attrgetter("length"), reverse=True)
        pieces = []
        for window in pack_best_fit(longest_first, config):
            if window.room <= config.max_padding or config.open_windows == 1:
                yield window.closed()
            else:
                pieces += window.pieces
        config = replace(config, open_windows=max(1, config.open_windows // 2))


def _split_into_pieces(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, config: PackingConfig
) -> Iterator[Piece]:
    """Tokenize each document and split it into pieces of the full sequence length, plus any remainder."""
    eos_bytes = np.array(config.end_id, TOKEN_DTYPE).tobytes()
    for batch in batches:
        for doc_id, token_bytes in zip(
            batch.column(0).to_pylist(), encoder.encode(batch.column(1))
        ):
            num_tokens = len(token_bytes) // TOKEN_DTYPE.itemsize + 1
            document = Piece(doc_id, 0, num_tokens, num_tokens, token_bytes + eos_bytes)
            yield from (
                document.part(start, start + config.length)
                for start in range(0, num_tokens, config.length)
            )


def _to_record_batches(
    windows: Iterable[Window], id_prefix: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def generate_rows() -> Iterator[tuple]:
        for sequence_id, window in enumerate(windows, start=id_prefix << _SERIAL_BITS):
            offset = 0
            for piece in window.pieces:
                yield *piece, sequence_id, offset, window.is_open
                offset += piece.length

    rows = generate_rows()
    while batch := list(islice(rows, _PIECES_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch)), schema=schema)
