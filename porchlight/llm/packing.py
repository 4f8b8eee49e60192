"""Pack examples into training sequences under three simultaneous limits: tokens, segments and loss tokens.

This is vector bin packing with the dot-product heuristic of Panigrahy et al., "Heuristics for Vector Bin Packing"
(2011). One sequence is open at a time, and it takes the pending example whose demand vector best aligns with its
remaining capacity. Each task packs its own examples in fixed-size windows, so there is no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from porchlight.llm.tokens import TOKEN
from porchlight.sources.folders import stage
from porchlight.sources.task_files import map_in_tasks

_PIECE_COLUMNS = (
    "start long, length long, example_tokens long, sequence_id long, offset long, loss_tokens long, "
    "token_ids binary, loss_mask binary"
)
_PIECES_PER_BATCH = 2048


@dataclass(frozen=True)
class PackingLimits:
    """Capacity limits for one sequence.

    An example is split if it exceeds the limits on its own. If ``padding`` is set, one is also split to fill a gap of
    more than that many tokens when no example fits whole. Set it for plain documents; leave it unset for instructions.
    """

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024
    padding: int | None = None

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError(
                "A sequence must have room for a token, a segment and a loss-bearing token"
            )


class _Piece(NamedTuple):
    key: Any
    start: int
    example_tokens: int
    ids: np.ndarray
    bears_loss: np.ndarray

    @property
    def demand(self) -> tuple[int, int, int]:
        return len(self.ids), 1, int(np.count_nonzero(self.bears_loss))

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple["_Piece", "_Piece"]:
        """Split into the longest prefix within both limits and the remainder."""
        size = int(
            np.searchsorted(
                np.cumsum(self.bears_loss[:max_tokens]), max_loss_tokens, side="right"
            )
        )
        head = self._replace(ids=self.ids[:size], bears_loss=self.bears_loss[:size])
        return head, self._replace(
            start=self.start + size,
            ids=self.ids[size:],
            bears_loss=self.bears_loss[size:],
        )


def pack_examples(
    examples: DataFrame,
    limits: PackingLimits = PackingLimits(),
    key: str = "doc_id",
    token_ids: str = "token_ids",
    loss_mask: str | None = None,
    window: int = 2048,
) -> DataFrame:
    """Pack examples into sequences and return the pieces. Every token belongs to exactly one piece.

    A piece has the example's ``key``, its ``start`` and ``length`` within the ``example_tokens``, its ``sequence_id``
    and contiguous ``offset`` in that sequence, and its ``loss_tokens``, ``token_ids`` and ``loss_mask``. Sequence ids
    are unique but not consecutive. The input uses the format produced by :func:`porchlight.llm.tokens.tokenize`.

    Tokens past the end of the mask count towards the loss, as do all tokens if there is no mask. Examples with null or
    empty ids are skipped. Rows with a null or duplicate key are packed like any other, and ties go to the earlier row.
    The examples are staged first, so a retried task reads them in the same order and produces the same sequences.
    """
    mask = F.col(loss_mask) if loss_mask else F.lit(None)
    input_df = examples.select(
        F.col(key).alias("key"),
        F.col(token_ids).alias("ids"),
        mask.cast("binary").alias("mask"),
    )
    schema = StructType(
        [
            StructField(key, input_df.schema["key"].dataType),
            *StructType.fromDDL(_PIECE_COLUMNS),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = _pack_sequences(_split_examples(batches, limits), limits, window)
        piece_rows = _iter_piece_rows(
            sequences, first_id=TaskContext.get().partitionId() << 32
        )
        while chunk := list(islice(piece_rows, _PIECES_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    return map_in_tasks(
        stage(input_df.where(F.length("ids") > 0), "examples"), pack_partition, schema
    )


def assemble_sequences(
    pieces: DataFrame, limits: PackingLimits = PackingLimits(), pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``segment_lengths``, ``token_ids`` and ``loss_mask``.

    A sequence is padded to the token limit unless its length is a power of two, which already fits a batch shape.
    """
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_ids", "loss_mask"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").cast("int").alias("used")
    )
    padded_length = F.when(F.bit_count("used") == 1, F.col("used")).otherwise(
        limits.tokens
    )

    def concat_and_pad(name: str, pad_bytes: bytes) -> Column:
        content = F.aggregate(
            F.col("parts")[name], F.lit(b""), lambda acc, part: F.concat(acc, part)
        )
        return F.rpad(content, padded_length * len(pad_bytes), F.lit(pad_bytes)).alias(
            name
        )

    lengths = F.col("parts")["length"].alias("segment_lengths")
    ids = concat_and_pad("token_ids", np.array(pad_id, TOKEN).tobytes())
    return sequences.select(
        "sequence_id", lengths, ids, concat_and_pad("loss_mask", b"\0")
    )


def _split_examples(
    batches: Iterator[pa.RecordBatch], limits: PackingLimits
) -> Iterator[_Piece]:
    """Yield the examples as pieces, splitting only where needed to fit an empty sequence."""
    for batch in batches:
        for key, data, mask in zip(*(column.to_pylist() for column in batch.columns)):
            ids = np.frombuffer(data, TOKEN)
            loss_flags = np.frombuffer(
                (mask or b"").ljust(len(ids), b"\1"), np.uint8, len(ids)
            )
            remainder = _Piece(key, 0, len(ids), ids, loss_flags > 0)
            while len(remainder.ids):
                head, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
                yield head


def _pack_sequences(
    pieces: Iterator[_Piece], limits: PackingLimits, window: int
) -> Iterator[list[_Piece]]:
    """Pack one window at a time. A window's last sequence may be nearly empty, so its pieces carry over to the next."""
    carryover: list[_Piece] = []
    while new_pieces := list(islice(pieces, window)):
        *completed, carryover = _pack_window(carryover + new_pieces, limits)
        yield from completed
    if carryover:
        yield carryover


def _pack_window(
    pending: list[_Piece], limits: PackingLimits
) -> Iterator[list[_Piece]]:
    capacity = np.array(
        [limits.tokens, limits.segments, limits.loss_tokens], np.float64
    )
    demand = np.array([piece.demand for piece in pending], np.float64).T.copy()
    # Normalize demand and remaining capacity by the sequence limits, and weight each resource by its mean demand.
    weights = demand.mean(axis=1) / capacity**3
    is_pending = np.ones(len(pending), bool)
    while is_pending.any():
        remaining, sequence = capacity.copy(), []
        while remaining[0] and remaining[1] and is_pending.any():
            scores = (weights * remaining) @ demand * is_pending
            feasible_scores = scores * (
                (demand[0] <= remaining[0]) & (demand[2] <= remaining[2])
            )
            best = feasible_scores.argmax()
            if feasible_scores[best]:
                piece, is_pending[best] = pending[best], False
            elif (
                limits.padding is not None
                and remaining[0] > limits.padding
                and remaining[2]
            ):
                best = scores.argmax()
                piece, pending[best] = pending[best].cut(
                    int(remaining[0]), int(remaining[2])
                )
                demand[:, best] = pending[best].demand
            else:
                break
            sequence.append(piece)
            remaining -= piece.demand
        yield sequence


def _iter_piece_rows(
    sequences: Iterable[list[_Piece]], first_id: int
) -> Iterator[tuple]:
    for sequence_id, sequence in enumerate(sequences, first_id):
        offset = 0
        for piece in sequence:
            length, _, loss_tokens = piece.demand
            content = piece.ids.tobytes(), piece.bears_loss.tobytes()
            yield piece.key, piece.start, length, piece.example_tokens, sequence_id, offset, loss_tokens, *content
            offset += length
