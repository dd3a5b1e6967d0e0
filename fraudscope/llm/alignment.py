"""Aligning the tokens of two tokenizers over the same text.

Tokens of A and of B are intervals of a text's bytes. Their ends are merged like
two sorted lists. Diagonals through the merge, found by binary search, divide it
into pieces of equal work that don't depend on each other, however long a text
is. Each end of a piece links the token of A and the token of B that hold the byte
before it; these links are all overlaps. Where both tokens end, a group ends;
pieces are put together again before groups are numbered.

Then every link is rated by the number of documents that hold the same pair of
ids. Documents are read in blocks, and each block lists its distinct pairs once.
So the counts travel to a block and not to every document.

Texts that are null or empty, or that a tokenizer does not give back byte for byte,
have no tokens. Repeated rows are documents of their own.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .encoding import slices, ship_tokenizer, text_encoder

ALIGNED_SCHEMA = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, block bigint, "
                  "links array<int>, pairs array<bigint>, pair_docs array<int>")

#: Characters of text whose documents share a list of pairs.
BLOCK_CHARS = 1_000_000


class Links(NamedTuple):
    """Overlapping tokens in text order: positions in both lists, and whether both end there."""

    a: np.ndarray
    b: np.ndarray
    common: np.ndarray


def cut_merge(a: np.ndarray, b: np.ndarray, work: int) -> tuple[np.ndarray, np.ndarray]:
    """How many ends of ``a`` and ``b`` are merged before every ``work``-th step; equal ends of ``a`` come first."""
    total = len(a) + len(b)
    steps = np.append(np.arange(0, total, work), total)
    low, high = np.maximum(steps - len(b), 0), np.minimum(steps, len(a))
    while (searching := low < high).any():
        middle = (low + high) // 2
        further = a[np.minimum(middle, len(a) - 1)] <= b[np.clip(steps - middle - 1, 0, len(b) - 1)]
        low, high = np.where(searching & further, middle + 1, low), np.where(searching & ~further, middle, high)
    return low, steps - low


def merge_piece(a: np.ndarray, b: np.ndarray, a_from: int, a_to: int, b_from: int, b_to: int) -> Links:
    """The links at the ends of one piece of the merge."""
    mine, other = a[a_from:a_to], b[b_from:b_to]
    under = np.searchsorted(other, mine)  # ends of b before each end of a
    upto = np.searchsorted(mine, other, side="right")  # ends of a before each end of b or with it
    links = np.empty((3, len(mine) + len(other)), np.int64)
    first = b_from + under
    links[:, np.arange(len(mine)) + under] = np.arange(a_from, a_to), first, b[first] == mine
    # An end of b that is one of a, which may lie in the piece before, has its link already.
    before = a_from + upto - 1
    seen = (before >= 0) & (a[before] == other)
    links[:, np.arange(len(other)) + upto] = a_from + upto, np.arange(b_from, b_to), np.where(seen, -1, 0)
    return Links(*links[:, links[2] >= 0])


def overlaps(a: np.ndarray, b: np.ndarray, work: int = 1 << 16) -> Links:
    """All overlaps of tokens that end at the bytes ``a`` and ``b``; both must rise and end at the same byte."""
    cuts = list(zip(*cut_merge(a, b, work), strict=True))
    pieces = [merge_piece(a, b, i, k, j, m) for (i, j), (k, m) in zip(cuts, cuts[1:])]
    return Links(*(np.concatenate(x) if x else np.zeros(0, np.int64) for x in zip(*pieces, strict=True))) if pieces else Links(
        *np.zeros((3, 0), np.int64))


class Part(NamedTuple):
    """What is known of some texts: for each its tokens of A and B, groups and links, and its groups written out;
    for each link the position of its pair of ids; the distinct pairs, and how many of the texts hold them."""

    counts: np.ndarray
    groups: pa.StringArray
    links: np.ndarray
    pairs: np.ndarray
    pair_docs: np.ndarray


class _Vocabulary:
    """The bytes of all tokens in one array, so that many ids are spelled out at once."""

    def __init__(self, tokens: list[bytes]):
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.sizes) - self.sizes

    def spell(self, ids: np.ndarray) -> np.ndarray:
        sizes = self.sizes[ids]
        return self.bytes[np.repeat(self.starts[ids] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


class _Aligner:
    """Both tokenizers, and what their ids stand for."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.first, self.second = text_encoder(tokenizer_json, plain=True), SentencePieceProcessor(model_proto=piece_model)
        n = self.second.get_piece_size()
        a_bytes = self.first.token_bytes()
        b_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in enumerate(map(self.second.id_to_piece, range(n)))]
        self.a, self.b, self.n_a = _Vocabulary(a_bytes), _Vocabulary(b_bytes), len(a_bytes)
        # An id as it is written in a list of groups: inside the group, and at its end.
        self.written = _Vocabulary([f"{i}{mark}".encode() for ids, marks in ((self.n_a, ",|"), (n, ",;"))
                                    for i in range(ids) for mark in marks])

    def align(self, texts: list[str | None]) -> Part:
        a_ids = [self.first.ids(text, spaced=True) for text in texts]
        b_ids = self.second.encode([text or "" for text in texts], num_threads=1)
        a, b = np.frombuffer(b"".join(a_ids), "<u4").astype(np.int64), np.fromiter(chain.from_iterable(b_ids), np.int64)
        every = np.arange(len(texts))
        a_text, b_text = (np.repeat(every, np.fromiter(map(len, x), np.int64) // size) for x, size in ((a_ids, 4), (b_ids, 1)))
        # Only texts that both tokenizers give back keep their tokens: first by size, then byte by byte.
        whole = [b" " + text.encode() if text else b"" for text in texts]
        size = np.fromiter(map(len, whole), np.int64)
        same = (size > 0) & (np.bincount(a_text, self.a.sizes[a], len(texts)) == size) & (
            np.bincount(b_text, self.b.sizes[b], len(texts)) == size)
        a, b = a[same[a_text]], b[same[b_text]]
        given, given_text = np.frombuffer(b"".join([w for w, s in zip(whole, same) if s]), np.uint8), np.repeat(every, size * same)
        differs = self.b.spell(b) != given
        if not self.first.gives_back_bytes:
            differs |= self.a.spell(a) != given
        changed = given_text[differs]
        if len(changed):
            a_text, b_text = a_text[same[a_text]], b_text[same[b_text]]
            same[changed] = False
            a, b = a[same[a_text]], b[same[b_text]]
        a_text, b_text = a_text[same[a_text]], b_text[same[b_text]]
        n_a, n_b = np.bincount(a_text, minlength=len(texts)), np.bincount(b_text, minlength=len(texts))
        links = overlaps(np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b]))
        last = links.common.astype(bool)
        text_of = a_text[links.a]
        n_links, n_groups = np.bincount(text_of, minlength=len(texts)), np.bincount(text_of[last], minlength=len(texts))
        # Each group is written as its ids of A and then those of B.
        a_last, b_last = np.zeros(len(a), bool), np.zeros(len(b), bool)
        a_last[links.a[last]] = b_last[links.b[last]] = True
        a_upto, b_upto = np.flatnonzero(a_last) + 1, np.append(0, np.flatnonzero(b_last) + 1)
        marks = np.empty(len(a) + len(b), np.int64)
        marks[np.arange(len(a)) + b_upto[np.cumsum(a_last) - a_last]] = 2 * a + a_last
        marks[np.arange(len(b)) + a_upto[np.cumsum(b_last) - b_last]] = 2 * (self.n_a + b) + b_last
        ends = np.append(0, np.cumsum(self.written.sizes[marks]))[np.append(0, np.cumsum(n_a + n_b))]
        filled = np.diff(ends) > 0
        written = np.delete(self.written.spell(marks), ends[1:][filled] - 1)  # nothing follows a text's last group
        ends -= np.append(0, np.cumsum(filled))
        groups = pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(written))
        pairs, found = np.unique(a[links.a] << 32 | b[links.b], return_inverse=True)
        held = np.zeros((len(texts), len(pairs)), bool)
        held[text_of, found] = True
        return Part(np.array([n_a, n_b, n_groups, n_links]), groups, found.astype(np.int32), pairs, held.sum(axis=0))


@functools.lru_cache(maxsize=1)
def _aligner(tokenizer_json: str, piece_model: bytes) -> _Aligner:
    return _Aligner(tokenizer_json, piece_model)


def align(docs: DataFrame, tokenizer: str, piece_model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The tokens of every text by a byte-level tokenizer file (A) and by a piece model file (B), aligned.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: ids of A and of B between two common ends.
    ``links`` holds for every overlap the position of its pair in the list of its
    ``block``. One row of each block carries that list: ``pairs``, an id of A in
    the upper 32 bits and one of B in the lower, and ``pair_docs``, the block's documents with
    the pair. Store the result before ``rate_links`` reads it.
    """
    spark = docs.sparkSession
    first = ship_tokenizer(spark, tokenizer)
    with open(piece_model, "rb") as file:
        second = spark.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = _aligner(first.value, second.value), TaskContext.get().partitionId() << 33
        keys, parts, chars = [], [], 0

        def finish() -> pa.RecordBatch:
            """The parts held, as one block with a common list of pairs."""
            pairs, places = np.unique(np.concatenate([p.pairs for p in parts]), return_inverse=True)
            places = np.split(places, np.cumsum([len(p.pairs) for p in parts])[:-1])
            in_docs = sum(np.bincount(at, p.pair_docs, len(pairs)) for at, p in zip(places, parts, strict=True))
            counts = np.concatenate([p.counts for p in parts], axis=1)
            links = np.concatenate([at[p.links] for at, p in zip(places, parts, strict=True)])
            n = counts.shape[1]
            lists, only_first = pa.array([0] + [len(pairs)] * n, pa.int32()), pa.array([False] + [True] * (n - 1))
            return pa.RecordBatch.from_arrays([
                pa.concat_arrays(keys), *map(pa.array, counts), pa.concat_arrays([p.groups for p in parts]),
                pa.array(np.full(n, block)),
                pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts[3])), pa.int32()), pa.array(links, pa.int32())),
                pa.ListArray.from_arrays(lists, pa.array(pairs, pa.int64()), mask=only_first),
                pa.ListArray.from_arrays(lists, pa.array(in_docs, pa.int32()), mask=only_first)],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "block", "links", "pairs", "pair_docs"])

        for part in slices(batches, 64):
            texts = part.column(1).to_pylist()
            keys.append(part.column(0))
            parts.append(aligner.align(texts))
            chars += sum(len(t) for t in texts if t)
            if chars >= BLOCK_CHARS:
                yield finish()
                keys, parts, chars, block = [], [], 0, block + 1
        if parts:
            yield finish()

    return docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, ALIGNED_SCHEMA)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, n, best): documents with each linked pair of ids, and whether no pair with the same id of A has more."""
    listed = aligned.where("pairs IS NOT NULL").select(F.explode(F.arrays_zip("pairs", "pair_docs")).alias("p"))
    counts = listed.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.pair_docs").alias("n"))
    a_id = F.shiftright("pair", 32).alias("a")
    most = counts.groupBy(a_id).agg(F.max("n").alias("most"))  # at most one row for each id of the tokenizer
    return counts.withColumn("a", a_id).join(F.broadcast(most), "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def rate_links(aligned: DataFrame) -> DataFrame:
    """A stored alignment with ``n_best`` and ``count_sum`` in place of its lists.

    A link's count is the number of all documents that hold its pair of ids linked.
    ``count_sum`` adds up the counts of a document's links, and ``n_best`` is the
    number of links whose count is the highest of their id of A.
    """
    listed = aligned.where("pairs IS NOT NULL").select(F.col("block").alias("in_block"), F.posexplode("pairs").alias("at", "pair"))
    counts = listed.join(pair_counts(aligned), "pair").select("in_block", "at", "n", "best")
    kept = [c for c in aligned.columns if c not in ("block", "links", "pairs", "pair_docs")]
    schema = aligned.select(*kept).schema.add("n_best", "long").add("count_sum", "long")

    def rate(docs: pa.Table, pairs: pa.Table) -> pa.Table:
        at = pairs["at"].to_numpy()
        n, best = np.zeros((2, len(at)), np.int64)
        n[at], best[at] = pairs["n"].to_numpy(), pairs["best"].to_numpy()
        lists = docs["links"].combine_chunks()
        links, ends = lists.flatten().to_numpy(), np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
        sums = [np.diff(np.append(0, np.cumsum(x[links]))[ends]) for x in (best, n)]
        return pa.table({**{c: docs[c] for c in kept}, "n_best": sums[0], "count_sum": sums[1]})

    return aligned.select("block", "links", *kept).groupBy("block").cogroup(counts.groupBy("in_block")).applyInArrow(rate, schema)
