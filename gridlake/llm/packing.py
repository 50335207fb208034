"""Hierarchical packing of documents into training sequences of several lengths.

Attention cost is quadratic in sequence length, so short documents train faster in short
sequences, and a training step takes as long as its slowest worker. Packing therefore has four
stages, following Yao et al., "Hierarchical Balance Packing" (2025):

1. Route each document to the shortest context-size tier that fits it.
2. Pack each tier, longest documents first.
3. Fill each sequence's remaining space from the shorter tiers. A sequence that whole documents
   cannot fill is promoted to the next tier; documents are split to fit only in the longest tier.
4. Batch sequences of the same tier and similar attention cost into steps with equal token counts.

Sequences are filled to capacity, so moving text between tasks would not improve the packing. Each
task packs its own partition, one bounded pool at a time, and the job needs no shuffle.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.batches import Columns, iter_chunks, map_batches
from gridlake.llm.corpus import select_texts
from gridlake.llm.tokens import encode, load_encoder

POOL_BYTES = 4 << 20
PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, tier int, step_id long, worker int"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    tiers: Sequence[int] = (512, 2048, 4096),
    workers: int = 8,
    eos_id: int = 2,
) -> DataFrame:
    """Tokenize and pack documents, appending `eos_id` to each, and return one row per piece.

    A piece contains `length` token `ids` (little-endian uint32), beginning at index `start` of its
    document's `doc_tokens` tokens, and is placed at `offset` in sequence `sequence_id`. Every
    sequence has exactly `tier` tokens, except at most one per input partition. In step `step_id`,
    each of the `workers` gets sequences of a single tier, totalling the longest tier's token count;
    only a partition's last step per tier may be smaller. IDs are unique but not consecutive.

    Null or empty text is encoded as just `eos_id`. Text exceeding the longest tier is split into
    several pieces. Duplicate rows and rows with a null `doc_id` are packed normally. Empty input
    returns an empty DataFrame.
    """
    tiers = sorted(set(tiers))
    if (
        not tiers
        or tiers[0] < 1
        or workers < 1
        or any(tiers[-1] % tier for tier in tiers)
    ):
        raise ValueError(
            "workers and tiers must be positive, and each tier divide the longest"
        )
    encoder = docs.sparkSession.sparkContext.broadcast(load_encoder(tokenizer_file))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pool, batcher = PiecePool(tiers), None
        for chunk in iter_chunks(batches, POOL_BYTES):
            batcher = batcher or StepBatcher(
                tiers, workers, first_id=chunk["part"][0].as_py() << 32
            )
            for doc_id, ids in zip(
                chunk["doc_id"].to_pylist(), encode(encoder.value, chunk["text"])
            ):
                ids_with_eos = np.append(ids.values.to_numpy(), eos_id).astype("<u4")
                pool.route(Piece(doc_id, 0, len(ids_with_eos), ids_with_eos))
            yield batcher.schedule(pool.pack(last=False), last=False)
        if batcher:
            yield batcher.schedule(pool.pack(last=True), last=True)

    return map_batches(
        select_texts(docs, "spark_partition_id() AS part"),
        pack_partition,
        PIECES_SCHEMA,
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an `ids_crc32` checksum column after `length`."""
    leading_cols = ["doc_id", "start", "length"]
    other_cols = [name for name in pieces.columns if name not in leading_cols]
    return pieces.select(*leading_cols, F.crc32("ids").alias("ids_crc32"), *other_cols)


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Concatenate pieces into one row per sequence, with padded `ids` and the piece `lengths`."""
    sorted_pieces_expr = (
        "sort_array(collect_list(struct(offset, length, ids))) AS pieces"
    )
    concat_ids_expr = (
        "aggregate(pieces.ids, X'', (so_far, more) -> concat(so_far, more))"
    )
    pad_hex = pad_id.to_bytes(4, "little").hex()
    return (
        pieces.groupBy("step_id", "worker", "sequence_id", "tier")
        .agg(F.expr(sorted_pieces_expr))
        .selectExpr(
            "* EXCEPT (pieces)",
            f"rpad({concat_ids_expr}, 4 * tier, X'{pad_hex}') AS ids",
            "pieces.length AS lengths",
        )
    )


@dataclass(frozen=True)
class Piece:
    """A contiguous slice of one document's tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """Split into the first `length` tokens and the remainder."""
        return (
            Piece(self.doc_id, self.start, self.doc_tokens, self.ids[:length]),
            Piece(self.doc_id, self.start + length, self.doc_tokens, self.ids[length:]),
        )


@dataclass
class SequenceBuffer:
    """Accumulates the pieces of one training sequence."""

    tier: int
    pieces: list[Piece] = field(default_factory=list)
    tokens: int = 0
    attention_cost: int = 0

    @property
    def gap(self) -> int:
        """The remaining capacity in tokens."""
        return self.tier - self.tokens

    def add(self, piece: Piece) -> None:
        """Append a piece. Its attention cost assumes no attention across pieces."""
        self.pieces.append(piece)
        self.tokens += len(piece.ids)
        self.attention_cost += len(piece.ids) ** 2


class PiecePool:
    """Pieces waiting to be packed, indexed by tier and length."""

    def __init__(self, tiers: Sequence[int]) -> None:
        self.tiers = tiers
        self.lengths: dict[int, list[int]] = {tier: [] for tier in tiers}
        self.pieces: dict[int, list[Piece]] = {}

    def route(self, piece: Piece) -> None:
        """Add a piece to the shortest tier that fits it, splitting it if it exceeds every tier."""
        while len(piece.ids):
            head, piece = piece.cut(self.tiers[-1])
            length = len(head.ids)
            if length not in self.pieces:
                insort(self.lengths[self._tier_of(length)], length)
            self.pieces.setdefault(length, []).append(head)

    def pack(self, last: bool) -> Iterator[SequenceBuffer]:
        """Drain the pool into full sequences. Leftover pieces are flushed only if `last` is set."""
        for tier_index, tier in reversed(list(enumerate(self.tiers))):
            while self.lengths[tier]:
                sequence = self._fill(tier_index)
                if sequence.gap and not last:
                    for piece in sequence.pieces:
                        self.route(piece)
                    return
                sequence.tier = self._tier_of(sequence.tokens)
                yield sequence

    def _fill(self, tier_index: int) -> SequenceBuffer:
        """Fill a sequence from one tier, then shorter ones, until full or the pool is empty."""
        sequence = SequenceBuffer(self.tiers[tier_index])
        for capacity in self.tiers[tier_index:]:
            sequence.tier = capacity
            for source_tier in self.tiers[tier_index::-1]:
                while length := self._best_fit(source_tier, sequence.gap):
                    sequence.add(self._take(length))
            if not sequence.gap or not self.pieces:
                return sequence
        head, tail = self._take(min(self.pieces)).cut(sequence.gap)
        sequence.add(head)
        self.route(tail)
        return sequence

    def _best_fit(self, tier: int, gap: int) -> int | None:
        """Return the longest length that fits, preferring an exact fill by one or two pieces."""
        lengths = self.lengths[tier]
        num_candidates = bisect_right(lengths, gap)
        for index in reversed(range(num_candidates)):
            length = lengths[index]
            remainder = gap - lengths[index]
            if remainder == 0 or len(self.pieces.get(remainder, ())) > (
                remainder == length
            ):
                return length
        return lengths[num_candidates - 1] if num_candidates else None

    def _take(self, length: int) -> Piece:
        piece = self.pieces[length].pop()
        if not self.pieces[length]:
            del self.pieces[length]
            self.lengths[self._tier_of(length)].remove(length)
        return piece

    def _tier_of(self, length: int) -> int:
        return next(tier for tier in self.tiers if tier >= length)


class StepBatcher:
    """Batches packed sequences into training steps and assigns sequence and step IDs."""

    def __init__(self, tiers: Sequence[int], workers: int, first_id: int) -> None:
        self.workers = workers
        self.step_tokens = workers * tiers[-1]
        self.waiting: dict[int, list[SequenceBuffer]] = {tier: [] for tier in tiers}
        self.sequence_ids = count(first_id)
        self.step_ids = count(first_id)

    def schedule(self, sequences: Iterable[SequenceBuffer], last: bool) -> Columns:
        """Return the pieces of all full steps, also flushing partial steps if `last` is set."""
        for sequence in sequences:
            self.waiting[sequence.tier].append(sequence)
        rows = []
        for tier, pending in self.waiting.items():
            batch_size = self.step_tokens // tier
            num_ready = (
                len(pending) if last else len(pending) // batch_size * batch_size
            )
            sorted_by_cost = sorted(
                pending[:num_ready], key=lambda seq: seq.attention_cost
            )
            del pending[:num_ready]
            for start in range(0, num_ready, batch_size):
                rows.extend(self._step_rows(sorted_by_cost[start : start + batch_size]))
        column_names = [column.split()[0] for column in PIECES_SCHEMA.split(",")]
        return {
            name: [row[index] for row in rows]
            for index, name in enumerate(column_names)
        }

    def _step_rows(self, sorted_by_cost: Sequence[SequenceBuffer]) -> Iterator[tuple]:
        """Yield a step's rows, assigning sequences to workers in snake order to balance load."""
        step_id = next(self.step_ids)
        for index, sequence in enumerate(sorted_by_cost):
            round_index, position = divmod(index, self.workers)
            worker = self.workers - 1 - position if round_index % 2 else position
            sequence_id, offset = next(self.sequence_ids), 0
            for piece in sequence.pieces:
                piece_fields = (
                    piece.start,
                    len(piece.ids),
                    piece.ids.tobytes(),
                    piece.doc_tokens,
                )
                yield piece.doc_id, *piece_fields, sequence_id, offset, sequence.tier, step_id, worker
                offset += len(piece.ids)
