"""Packing of token sequences under several limits at once.

Every example asks for tokens, one segment and its loss-bearing tokens, and a
sequence offers a limited amount of each. The open sequence takes the example
whose demand has the largest dot product with what is left of the three, until
none fits; then an example is cut to fill the rest, if cuts are allowed. The last
sequence of a batch is divided into lengths that are powers of two, which need
no padding.

Each task packs the documents it reads, so nothing is shuffled. Null and empty
texts hold the end id alone; repeated rows are packed as often as they occur; an
empty table gives no pieces.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .encoding import ship_tokenizer, slices, text_encoder

PIECE_SCHEMA = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
                "offset bigint, ids binary")


class Limits(NamedTuple):
    """What one sequence can hold."""

    tokens: int = 2048
    segments: int = 256
    loss: int = 2048


class Piece(NamedTuple):
    """``length`` tokens of an example from its token ``start``, at ``offset`` of a sequence."""

    example: int
    start: int
    length: int
    sequence: int
    offset: int


def place(tokens: np.ndarray, loss: np.ndarray, limits: Limits, cut: bool = True) -> list[Piece]:
    """Pieces for examples with these numbers of tokens and loss-bearing tokens.

    An example's loss-bearing tokens are its last ones. With ``cut`` an example
    may be divided; without it each must be within the limits.
    """
    pieces: list[Piece] = []
    waiting: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)
    sequence = 0
    for example, (n, bearing) in enumerate(zip(tokens.tolist(), loss.tolist(), strict=True)):
        start = 0
        if not cut and (n > limits.tokens or bearing > limits.loss):
            raise ValueError(f"example {example} exceeds the limits and may not be cut")
        while cut and n - start >= limits.tokens and limits.loss >= limits.tokens:  # a whole sequence of its own
            pieces.append(Piece(example, start, limits.tokens, sequence, 0))
            start, sequence = start + limits.tokens, sequence + 1
        if n > start:
            waiting[n - start, min(bearing, n - start)].append((example, start))
    kinds = np.array(sorted(waiting), np.int64).reshape(-1, 2)
    live = np.ones(len(kinds), bool)
    scale = np.array([limits.tokens, limits.segments, limits.loss], float)

    def add(kind: tuple[int, int], item: tuple[int, int]) -> None:
        nonlocal kinds, live
        at = np.flatnonzero((kinds[:, 0] == kind[0]) & (kinds[:, 1] == kind[1]))
        if not len(at):
            kinds, live = np.vstack([kinds, kind]), np.append(live, True)
        else:
            live[at[0]] = True
        waiting[kind].append(item)

    while live.any():
        left, first = np.array(limits, float), len(pieces)
        while left[0] >= 1 and left[1] >= 1 and live.any():
            fits = live & (kinds[:, 0] <= left[0]) & (kinds[:, 1] <= left[2])
            weight = left / scale ** 2
            score = kinds[:, 0] * weight[0] + weight[1] + kinds[:, 1] * weight[2]
            if not fits.any() and not cut:
                break
            at = int(np.argmax(np.where(fits if fits.any() else live, score, -1)))
            n, bearing = map(int, kinds[at])
            quiet = n - bearing
            take = n if fits[at] else int(min(left[0], n, quiet + left[2]))
            if take <= 0:
                break
            example, start = waiting[n, bearing].pop()
            live[at] = bool(waiting[n, bearing])
            pieces.append(Piece(example, start, take, sequence, int(limits.tokens - left[0])))
            left -= (take, 1, max(0, take - quiet))
            if take < n:
                add((n - take, min(bearing, n - take)), (example, start + take))
        used = int(limits.tokens - left[0])
        if cut and used < limits.tokens and not live.any():
            pieces[first:], sequence = _powers_of_two(pieces[first:], used, sequence)
        sequence += 1
    return pieces


def _powers_of_two(pieces: list[Piece], used: int, sequence: int) -> tuple[list[Piece], int]:
    """The pieces of one sequence dealt anew to sequences whose lengths are powers of two."""
    out, room, offset, sequence = [], 0, 0, sequence - 1
    for piece in pieces:
        start, length = piece.start, piece.length
        while length:
            if not room:
                room, offset, sequence = 1 << (used.bit_length() - 1), 0, sequence + 1
                used -= room
            take = min(room, length)
            out.append(Piece(piece.example, start, take, sequence, offset))
            start, length, room, offset = start + take, length - take, room - take, offset + take
    return out, sequence


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, limits: Limits = Limits(), key: str = "doc_id",
                   text: str = "text", loss: str | None = None) -> DataFrame:
    """Encode every whole text, append ``end_id`` and pack all ids into sequences.

    One row per piece: its document, ``start`` and ``length`` there, the
    document's ``doc_tokens``, ``sequence_id``, ``offset`` in that sequence, and
    ``ids`` as little-endian unsigned 32-bit integers.

    ``loss`` names a column with the number of a document's last tokens, the end id
    included, that bear loss, such as those of the answer in instruction data. Where
    it is null, and without such a column, all tokens do.
    """
    shipped = ship_tokenizer(docs.sparkSession, tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(shipped.value), end_id.to_bytes(4, "little")
        sequence = TaskContext.get().partitionId() << 33
        for batch in batches:
            doc_ids, encoded = batch.column(0).to_pylist(), []
            for part in slices(iter([batch])):
                encoded += [encoder.ids(x) + end for x in part.column(1).to_pylist()]
            n = np.array([len(x) // 4 for x in encoded], np.int64)
            wanted = batch.column(2).to_pylist()
            bearing = np.array([size if x is None else min(max(x, 0), size) for x, size in zip(wanted, n.tolist())], np.int64)
            placed = place(n, bearing, limits)
            for at in range(0, len(placed), 4096):
                some = placed[at:at + 4096]
                columns = [[doc_ids[p.example] for p in some], [p.start for p in some], [p.length for p in some],
                           [int(n[p.example]) for p in some], [sequence + p.sequence for p in some],
                           [p.offset for p in some]]
                ids = [encoded[p.example][4 * p.start:4 * (p.start + p.length)] for p in some]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.int64()) for c in columns), pa.array(ids, pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            sequence += placed[-1].sequence + 1 if placed else 0

    bears = F.col(loss) if loss else F.lit(None)
    return (docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"), bears.cast("bigint").alias("loss"))
            .mapInArrow(pack, PIECE_SCHEMA))
