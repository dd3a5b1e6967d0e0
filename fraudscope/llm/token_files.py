"""Token-id files with Elias-Fano document boundaries.

A corpus is stored as blocks in ascending document order. A block holds the
ids of its documents as one array of 16-bit (or 32-bit) numbers, and the
documents' ends as an Elias-Fano sequence: the low bits of every end side by
side, the high bits in unary. That takes about two bits and log2(mean length)
per document. A count of the set bits before every 512th bit is stored with them, so
``select`` finds any boundary by reading 64 bytes, without a table of offsets.
Blocks are rows of a Parquet table, so any store that Spark writes to can hold
them, and a write that loses an executor leaves no half file.

Null and empty texts are documents that hold the end id alone. Repeated
documents and repeated ids are stored as often as they occur, ids that are
null first. An empty table gives no blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .encoding import ship_tokenizer, slices, text_encoder

BLOCK_SCHEMA = ("part int, start bigint, doc_ids array<bigint>, n_tokens bigint, low_bits int, low binary, "
                "high binary, ranks array<int>, width int, ids binary")
DOCUMENT_SCHEMA = "part int, doc_id bigint, start bigint, n_tokens bigint, ids binary"


#: Bytes of high bits between two stored counts.
STRIDE = 64


@dataclass
class EliasFano:
    """A non-decreasing sequence of numbers in near-minimal space.

    ``ranks`` counts the set bits before every ``STRIDE`` bytes of ``high``.
    """

    low_bits: int
    low: bytes
    high: bytes
    ranks: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        width = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        low = (values[:, None] >> np.arange(width)) & 1
        bits = n + (int(values[-1]) >> width) + 1 if n else 0
        high = np.zeros(-(-bits // (8 * STRIDE)) * 8 * STRIDE, np.uint8)
        high[(values >> width) + np.arange(n)] = 1
        inside = high.reshape(-1, 8 * STRIDE).sum(axis=1, dtype=np.int32)
        return cls(width, np.packbits(low.astype(np.uint8)).tobytes(), np.packbits(high).tobytes(), np.cumsum(inside) - inside)

    def _low(self, index: np.ndarray) -> np.ndarray:
        at = index[:, None] * self.low_bits + np.arange(self.low_bits)
        stored = np.frombuffer(self.low, np.uint8)
        bits = (stored[at >> 3] >> (7 - (at & 7))) & 1 if self.low_bits else np.zeros(at.shape, np.uint8)
        return (bits.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)

    def select(self, index: np.ndarray) -> np.ndarray:
        """The numbers at these positions: the stored counts lead to the stretch that holds each one's set bit."""
        stretch = np.searchsorted(self.ranks, index, side="right") - 1
        needed, place = np.unique(stretch, return_inverse=True)
        bits = np.unpackbits(np.frombuffer(self.high, np.uint8).reshape(-1, STRIDE)[needed], axis=1)
        row, column = np.nonzero(bits)
        first = np.searchsorted(row, np.arange(len(needed)))
        position = 8 * STRIDE * stretch + column[first[place] + index - self.ranks[stretch]]
        return ((position - index) << self.low_bits) + self._low(index)


def _block(part: int, start: int, doc_ids: list, texts: list[bytes], wide: bool) -> dict:
    ends = np.cumsum([len(x) // 4 for x in texts], dtype=np.int64)
    bounds = EliasFano.encode(ends)
    ids = np.frombuffer(b"".join(texts), "<u4")
    return {"part": part, "start": start, "doc_ids": doc_ids, "n_tokens": int(ends[-1]), "low_bits": bounds.low_bits,
            "low": bounds.low, "high": bounds.high, "ranks": bounds.ranks.tolist(), "width": 4 if wide else 2,
            "ids": (ids if wide else ids.astype("<u2")).tobytes()}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id",
                      text: str = "text", block_tokens: int = 1_000_000) -> None:
    """Encode every whole text, append ``end_id`` to each and write the blocks to ``path``.

    ``tokenizer`` is the path of a byte-level tokenizer file. A block ends with
    the document that brings it to ``block_tokens`` ids.
    """
    shipped = ship_tokenizer(docs.sparkSession, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_encoder(shipped.value), TaskContext.get().partitionId()
        wide = encoder.n_ids > 1 << 16
        end, start, size, doc_ids, texts = end_id.to_bytes(4, "little"), 0, 0, [], []
        schema = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                            ("n_tokens", pa.int64()), ("low_bits", pa.int32()), ("low", pa.binary()),
                            ("high", pa.binary()), ("ranks", pa.list_(pa.int32())), ("width", pa.int32()), ("ids", pa.binary())])
        for batch in slices(batches):
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                texts.append(encoder.ids(value) + end)
                doc_ids.append(doc)
                size += len(texts[-1]) // 4
                if size >= block_tokens:
                    yield pa.RecordBatch.from_pylist([_block(part, start, doc_ids, texts, wide)], schema)
                    start, size, doc_ids, texts = start + size, 0, [], []
        if texts:
            yield pa.RecordBatch.from_pylist([_block(part, start, doc_ids, texts, wide)], schema)

    ordered = (docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(encode, BLOCK_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (ids before it in the
    whole corpus), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row for each task that wrote, so this window and the broadcast stay small.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("part", pa.int32()), ("doc_id", pa.int64()), ("start", pa.int64()),
                            ("n_tokens", pa.int64()), ("ids", pa.binary())])
        for batch in slices(batches, 1):
            row = batch.to_pylist()[0]
            bounds = EliasFano(row["low_bits"], row["low"], row["high"], np.array(row["ranks"], np.int64))
            ends = bounds.select(np.arange(len(row["doc_ids"])))
            starts = np.concatenate([[0], ends[:-1]])
            ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4").tobytes()
            yield pa.RecordBatch.from_arrays([
                pa.array([row["part"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                pa.array(row["start"] + starts), pa.array(ends - starts),
                pa.array([ids[4 * a:4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary())], schema=schema)

    return (blocks.mapInArrow(decode, DOCUMENT_SCHEMA).join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids"))
