"""Document packing into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost, which under per-document
masks is the sum of the squared lengths. Pieces are placed longest first, each into the open
sequence where it fits all three limits and leaves the least weighted residual capacity (Panigrahy
et al., "Heuristics for vector bin packing", 2011). Pieces are hash-partitioned into pools of
bounded size that are packed in parallel. Every pool sees the full length distribution, so each
wastes only about one sequence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from hydrostar.llm.corpus import write_and_reload, select_texts
from hydrostar.llm.tokens import Encoder
from hydrostar.llm.words import byte_slices, sizes_to_offsets

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
# Larger batches have a higher share of repeated words, which only need to be encoded once.
TOKENIZE_BYTES = 12 << 20
POOL_PIECES = 8192


@dataclass(frozen=True)
class SequenceCapacity:
    """The limits of one sequence, and how its residual capacity is scored.

    ``attention`` defaults to the cost of one document that fills the sequence. The score is the dot
    product of ``weights`` with the three unused fractions, each raised to ``power``: 1 gives the
    plain dot product and 2 the weighted residual norm.
    """

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.001)
    power: int = 1

    def __post_init__(self) -> None:
        if min(self.limits) < 1:
            raise ValueError("every capacity must be at least 1")

    @property
    def limits(self) -> tuple[int, int, int]:
        attention = self.tokens**2 if self.attention is None else self.attention
        return self.tokens, self.documents, attention

    @property
    def longest_piece(self) -> int:
        """The maximum piece length, in tokens, that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(self.limits[2]))


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str | PathLike,
    max_piece_tokens: int = 2048,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize whole documents, append ``eos_id`` to each, and split those that are too long.

    Returns ``doc_id``, a 0-based ``piece``, its ``start`` in the document, its ``length``, and its
    ``ids`` as little-endian unsigned 32-bit integers. Only a document's last piece can be short.
    The tokenizer file is read on the driver and broadcast to the executors.

    Null or empty text yields one piece containing ``eos_id``. Duplicate rows yield duplicate
    pieces. Rows with a null id are dropped, other columns are ignored, and empty input returns no
    rows.
    """
    tokenizer_definition = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_definition.value)
            for row_slice in byte_slices(batch["text"], TOKENIZE_BYTES):
                token_ids = encoder.encode(batch["text"][row_slice])
                yield from _build_piece_batches(
                    batch["doc_id"][row_slice], token_ids, max_piece_tokens, eos_id
                )

    return select_texts(documents).mapInArrow(tokenize_batches, PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    pieces_per_pool: int = POOL_PIECES,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, leaving no gaps.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length``; other columns are passed through. Ties
    between pieces are broken by id and ties between sequences by creation order, so the result does
    not depend on row order or partitioning.
    """
    staged = write_and_reload(pieces.drop("sequence_id", "offset"))
    num_pools = max(math.ceil(staged.count() / pieces_per_pool), 1)
    pool_id = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_pools))
    schema = (
        StructType(list(staged.schema))
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )

    def pack_pool(rows: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        rows = rows.sort_by(sort_keys)
        sequences, offsets = best_fit(rows["length"].to_numpy(), capacity)
        sequence_ids = sequences * num_pools + rows["sequence_id"].to_numpy()
        return pa.table([*rows.columns[:-1], sequence_ids, offsets], names=schema.names)

    # The pool id is also the id of the pool's first sequence.
    return (
        staged.withColumn("sequence_id", pool_id)
        .groupBy("sequence_id")
        .applyInArrow(pack_pool, schema)
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | PathLike,
    capacity: SequenceCapacity = SequenceCapacity(),
) -> DataFrame:
    """Return training sequences as ``sequence_id``, concatenated ``ids`` and ordered ``pieces``."""
    packed = pack_pieces(
        tokenize_and_split(documents, tokenizer_path, capacity.longest_piece), capacity
    )
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    concatenated_ids = F.aggregate(
        "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("members"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.transform("members", lambda piece: piece.dropFields("ids")).alias(
                "pieces"
            ),
        )
    )


def best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack one pool's pieces in the given order and return each piece's sequence and offset."""
    if not np.all((lengths > 0) & (lengths <= capacity.longest_piece)):
        raise ValueError(f"a piece must have 1 to {capacity.longest_piece} tokens")
    limits = np.array(capacity.limits, np.float64)
    weights = np.array(capacity.weights) / limits**capacity.power
    demands = np.column_stack((lengths, np.ones(len(lengths)), lengths**2))
    free_capacity = np.repeat(limits[:, None], len(lengths), axis=1)
    sequences, offsets = np.empty((2, len(lengths)), np.int64)
    num_open = 0
    for index, demand in enumerate(demands):
        candidates = np.flatnonzero(free_capacity[0, :num_open] >= demand[0])
        residuals = free_capacity[:, candidates] - demand[:, None]
        feasible = np.flatnonzero(residuals.min(axis=0) >= 0)
        if len(feasible):
            chosen = candidates[
                feasible[np.argmin(weights @ residuals[:, feasible] ** capacity.power)]
            ]
        else:
            chosen, num_open = num_open, num_open + 1
        sequences[index], offsets[index] = (
            chosen,
            capacity.tokens - free_capacity[0, chosen],
        )
        free_capacity[:, chosen] -= demand
    return sequences, offsets


def _build_piece_batches(
    doc_ids: pa.Array, token_ids: pa.LargeListArray, max_piece_tokens: int, eos_id: int
) -> list[pa.RecordBatch]:
    ids_with_eos = np.insert(
        token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[1:], eos_id
    )
    doc_lengths = token_ids.value_lengths().to_numpy() + 1
    piece_counts = -(-doc_lengths // max_piece_tokens)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece = np.arange(len(doc_indices)) - sizes_to_offsets(piece_counts)[doc_indices]
    start = piece * max_piece_tokens
    length = np.minimum(doc_lengths[doc_indices] - start, max_piece_tokens)
    buffers = [
        sizes_to_offsets(4 * length).astype(np.int32),
        ids_with_eos.astype("<u4", copy=False),
    ]
    data = pa.Array.from_buffers(
        pa.binary(), len(doc_indices), [None, *map(pa.py_buffer, buffers)]
    )
    columns = [doc_ids.take(doc_indices), piece.astype(np.int32), start, length, data]
    table = pa.table(columns, names=["doc_id", "piece", "start", "length", "ids"])
    return table.to_batches(max_chunksize=1024)
