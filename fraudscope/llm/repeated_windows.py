"""Removal of word sequences that already occurred, by super-k-mers.

A window is ``size`` consecutive words of one document. Its minimiser is the
smallest hash among its short word groups; windows that share theirs follow each
other, and travel as one packed string to the bucket of that minimiser, where
they are sorted, equal ones counted, and all but the first occurrence marked.

Three things keep the shuffle small. A task marks the repeats that it sees
itself, so a passage that a third of all documents share leaves each task once.
A first pass counts minimisers, since a window can only repeat if its minimiser
does; a filter of fixed size holds those that do, and the rest stays where it is.
(A full filter lets more through but loses nothing.) And marks, not texts, come back.

A common phrase can be the minimiser of different windows in very many documents.
The windows of such a minimiser travel as their hashes, each to a bucket of its
own hash: equal ones still meet, and no bucket grows with the phrase.

Equality is that of two independent 64-bit hashes of the whole window. Rows that
share an id are copies of one document and get the same result. Null and empty
texts have no words. Rows whose id is null neither remove nor lose words.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHUNK_BYTES = 2_000_000
GROUP_WORDS = 6
MARK_SCHEMA = pa.schema([("bucket", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()),
                         ("windows", pa.int64()), ("second_hash", pa.int64()), ("words", pa.binary())])

_FACTOR = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_BYTE = np.random.default_rng(20).integers(0, 1 << 64, 256, np.uint64)


@functools.lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse, modulo 2**64."""
    both = np.array([_FACTOR, pow(_FACTOR, -1, 1 << 64)], np.uint64)
    return tuple(np.cumprod(np.where(np.arange(n + 1) == 0, np.uint64(1), f), dtype=np.uint64) for f in both)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for each pair, from one running sum."""
    up, down = _powers(1 << max(21, len(values).bit_length()))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[:len(values)], dtype=np.uint64)])
    return _mixed((total[ends] - total[starts]) * down[starts])


class Words:
    """The words of several texts that lie behind each other, and their windows."""

    def __init__(self, texts: list[bytes], size: int):
        self.data, self.size = b"".join(texts), size
        letters = np.frombuffer(self.data, np.uint8)
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
        word = np.concatenate([[False], ~_SPACE[letters], [False]])
        first, last = word[1:-1] & ~word[:-2], word[1:-1] & ~word[2:]
        for marks, at in ((first, bounds[:-1]), (last, bounds[1:] - 1)):  # texts don't run into each other
            at = at[(bounds[1:] > bounds[:-1])]
            marks[at] = word[1:-1][at]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.text = np.searchsorted(bounds, self.starts, "right") - 1
        self.first_word = np.searchsorted(self.text, np.arange(len(texts)))
        self.codes = _spans(_BYTE[letters], self.starts, self.ends)
        at = np.arange(max(0, len(self.codes) - size + 1))
        #: Numbers of the words at which a window begins.
        self.windows = at[self.text[at] == self.text[at + size - 1]] if len(at) else at

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Two independent hashes of each window."""
        at = self.windows
        return (_spans(self.codes, at, at + self.size),
                _spans(_mixed(self.codes + np.uint64(_FACTOR)), at, at + self.size))

    def minimisers(self) -> np.ndarray:
        """The smallest group hash in each window."""
        if not len(self.windows):
            return np.empty(0, np.uint64)
        at = np.arange(len(self.codes) - GROUP_WORDS + 1)
        least, width, wanted = _spans(self.codes, at, at + GROUP_WORDS), 1, self.size - GROUP_WORDS + 1
        while 2 * width <= wanted:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        return np.minimum(least[self.windows], least[self.windows + wanted - width])


def _later(hashes: tuple[np.ndarray, np.ndarray], doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which windows equal one at an earlier position."""
    order = np.lexsort((start, doc, hashes[0]))
    a, b, doc, start = hashes[0][order], hashes[1][order], doc[order], start[order]
    new = np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])[:len(order)]
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    out = np.zeros(len(order), bool)
    out[order] = (doc != doc[first]) | (start != start[first])
    return out


def _runs(picked: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of picked items for which all of ``same`` stays equal."""
    if not len(picked):
        return picked.astype(int), picked.astype(int)
    change = np.concatenate([[True], np.logical_or.reduce([s[1:] != s[:-1] for s in (picked, *same)])])
    at = np.flatnonzero(change)
    last = np.concatenate([at[1:], [len(picked)]]) - 1
    return at[picked[at]], last[picked[at]]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Ids and texts of about ``CHUNK_BYTES``, each id once."""
    docs: dict[int, bytes] = {}
    size = 0
    for batch in batches:
        for at in range(batch.num_rows):
            doc, text = batch.column(0)[at].as_py(), batch.column(1)[at].as_buffer()
            if doc is None or text is None or doc in docs:
                continue
            docs[doc] = text.to_pybytes()
            size += text.size
            if size >= CHUNK_BYTES:
                yield np.fromiter(docs, np.int64), list(docs.values())
                docs, size = {}, 0
    if docs:
        yield np.fromiter(docs, np.int64), list(docs.values())


def _repeated_minimisers(rows: DataFrame, size: int, filter_bits: int, bucket_strings: int):
    """Two broadcast bit sets: the slots of minimisers that occur twice, and of those above ``bucket_strings``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _chunks(batches):
            words = Words(texts, size)
            least = words.minimisers()
            first, last = _runs(np.ones(len(least), bool), least, words.text[words.windows])
            value, run = np.unique(_mixed(least[first]), return_inverse=True)
            # A run longer than one place of the minimiser allows counts as several.
            times = np.bincount(run, 1 + (last - first) // (size - GROUP_WORDS + 1), len(value)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), pa.array(times)], names=["minimiser", "times"])

    slot = F.col("minimiser").bitwiseAND(F.lit((1 << filter_bits) - 1))
    sets = (rows.mapInArrow(count, "minimiser bigint, times bigint")
            .groupBy("minimiser").agg(F.sum("times").alias("times")).where("times > 1")
            .groupBy(F.shiftright(slot, 6).alias("at"), (F.col("times") > bucket_strings).cast("int").alias("common"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, CAST(minimiser & 63 AS INT))")).alias("bits")).toArrow())
    words = np.zeros((2, 1 << (filter_bits - 6)), np.int64)
    words[sets["common"].to_numpy(), sets["at"].to_numpy()] = sets["bits"].to_numpy()
    words[0] |= words[1]
    return rows.sparkSession.sparkContext.broadcast(words)


def _bucketed(rows: DataFrame, size: int, filter_bits: int, bucket_strings: int) -> DataFrame:
    """Rows of ``MARK_SCHEMA``: marks of repeats that a task saw itself, and by
    bucket all windows that may occur elsewhere, as packed strings or as hashes."""
    repeated = _repeated_minimisers(rows, size, filter_bits, bucket_strings)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mask = np.uint64((1 << filter_bits) - 1)
        for doc_ids, texts in _chunks(batches):
            words = Words(texts, size)
            at, least, hashes = words.windows, words.minimisers(), words.hashes()
            text_no = words.text[at]
            doc, start = doc_ids[text_no], at - words.first_word[text_no]
            later = _later(hashes, doc, start)
            slot = (_mixed(least) & mask).astype(np.int64)
            maybe, common = ((bits[slot >> 6] >> (slot & 63)) & 1 == 1 for bits in repeated.value)
            a, b = _runs(later, text_no)
            c, d = _runs(~later & maybe & ~common, text_no, least)
            e = np.flatnonzero(~later & common)
            packed = [words.data[x:y] for x, y in zip(words.starts[at[c]].tolist(),
                                                      words.ends[at[d] + size - 1].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([_mixed(doc[a].view(np.uint64)), least[c], hashes[0][e]]).view(np.int64)),
                pa.array(np.concatenate([doc[a], doc[c], doc[e]])), pa.array(np.concatenate([start[a], start[c], start[e]])),
                pa.array(np.concatenate([b - a, d - c, e - e]) + 1),
                pa.concat_arrays([pa.nulls(len(a) + len(c), pa.int64()), pa.array(hashes[1][e].view(np.int64))]),
                pa.array([None] * len(a) + packed + [None] * len(e), pa.binary())], schema=MARK_SCHEMA)

    return rows.mapInArrow(cut, "bucket bigint, doc_id bigint, start bigint, windows bigint, second_hash bigint, words binary")


def repeated_spans(docs: DataFrame, size: int = 20, key: str = "doc_id", text: str = "text",
                   filter_bits: int = 28, bucket_strings: int = 10_000) -> DataFrame:
    """(doc_id, start, windows): runs of windows, from word ``start`` on, that all occurred earlier.

    Earlier means in a document with a smaller id, or before in the same one.
    """
    rows = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"))

    def settle(table: pa.Table) -> pa.RecordBatch:
        """Marks of a bucket's rows: those that came as marks, and those of its packed strings and hashed windows."""
        hashed = table.filter(table["second_hash"].is_valid())
        open_ = table.filter(table["words"].is_valid())
        table = table.filter(table["second_hash"].is_null())
        done = table.filter(table["words"].is_null())
        words = Words(open_["words"].to_pylist(), size)
        at = words.windows
        text_no = words.text[at]
        doc = np.concatenate([open_["doc_id"].to_numpy()[text_no], hashed["doc_id"].to_numpy()])
        start = np.concatenate([open_["start"].to_numpy()[text_no] + at - words.first_word[text_no], hashed["start"].to_numpy()])
        hashes = tuple(np.concatenate([own, hashed[name].to_numpy().view(np.uint64)])
                       for own, name in zip(words.hashes(), ("bucket", "second_hash"), strict=True))
        a, b = _runs(_later(hashes, doc, start), np.concatenate([text_no, len(open_) + np.arange(len(hashed))]))
        return pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([done["doc_id"].to_numpy(), doc[a]])),
            pa.array(np.concatenate([done["start"].to_numpy(), start[a]])),
            pa.array(np.concatenate([done["windows"].to_numpy(), b - a + 1]))], names=["doc_id", "start", "windows"])

    def sort_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:  # sorted by bucket: all but the last one is complete
            bucket = batch["bucket"].to_numpy()
            last = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
            if last or (held and len(bucket) and held[-1]["bucket"][-1].as_py() != bucket[0]):
                yield settle(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = [batch.slice(last)]
            else:
                held.append(batch)
        if held:
            yield settle(pa.Table.from_batches(held))

    return (_bucketed(rows, size, filter_bits, bucket_strings).repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(sort_windows, "doc_id bigint, start bigint, windows bigint"))


def remove_repeats(docs: DataFrame, size: int = 20, key: str = "doc_id", text: str = "text",
                   carried: Sequence[str] = ()) -> DataFrame:
    """(doc_id, text, n_words, n_removed, kept_text) and the ``carried`` columns: every row without the
    words that lie in a window which occurred earlier; kept words are joined by one space."""
    marks = (repeated_spans(docs, size, key, text).groupBy("doc_id")
             .agg(F.collect_list(F.struct("start", "windows")).alias("marks")))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                out = []
                for value, spans in zip(part.column(1), part.column(2).to_pylist(), strict=True):
                    words = (value.as_py() or "").encode().split()
                    gone = np.zeros(len(words) + 1, np.int64)
                    for span in spans or ():
                        gone[span["start"]] += 1
                        gone[span["start"] + span["windows"] + size - 1] -= 1
                    stay = np.cumsum(gone[:-1]) == 0 if spans else None
                    kept = words if stay is None else [w for w, s in zip(words, stay.tolist(), strict=True) if s]
                    out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
                n, removed, kept_text = zip(*out, strict=True) if out else ((), (), ())
                yield pa.RecordBatch.from_arrays([
                    part.column(0), part.column(1), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                    pa.array(kept_text, pa.string()), *part.columns[3:]],
                    names=["doc_id", "text", "n_words", "n_removed", "kept_text", *part.schema.names[3:]])

    added = StructType.fromDDL("doc_id bigint, text string, n_words bigint, n_removed bigint, kept_text string")
    return (docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"), *carried)
            .join(marks, "doc_id", "left").select("doc_id", "text", "marks", *carried)
            .mapInArrow(keep, StructType([*added, *docs.select(*carried).schema])))
