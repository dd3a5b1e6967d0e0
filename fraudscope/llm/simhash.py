"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's 64-bit fingerprint has a bit set where more than half of its
shingles' hashes have it. Documents are linked when their fingerprints differ in
few bits, and a group is everything that links reach.

Distinct fingerprints are dealt to shards: cut into ``radius + 2`` pieces, two
fingerprints within the radius agree in at least two of them, so each pair meets
in the shard of those two. Every shard is held as a BK-tree, whose children are
keyed by their Hamming distance to the parent, and a search follows only edges
within the radius. A shard above ``shard_limit`` is divided, and its parts meet
two at a time. Only a few links per fingerprint leave a shard, however dense it is.

Null and empty texts have the fingerprint zero and are linked like any other.
Repeated rows are copies of one document. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import fresh_dir
from .components import connected_components
from .encoding import slices

LEAF = 64


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text over its lower-cased word shingles, as a signed 64-bit integer."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, sizes = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    span = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[span:].tolist())),
                         np.uint64, len(words) - span)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at:at + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint bigint) of every row."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = [fingerprint(x, shingle_words) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())],
                                             names=["doc_id", "fingerprint"])

    return (docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(compute, "doc_id bigint, fingerprint bigint"))


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits; of a signed number NumPy would count those of the absolute value."""
    return np.bitwise_count((a ^ b).view(np.uint64))


class BKTree:
    """Fingerprints under their distance to a parent; small subtrees stay flat."""

    def __init__(self, values: np.ndarray, index: np.ndarray | None = None):
        self.index = np.arange(len(values)) if index is None else index
        self.values, self.children = values, {}
        if len(values) > LEAF:
            distance = _distance(values[1:], values[0])
            for d in np.unique(distance):
                inside = np.flatnonzero(distance == d) + 1
                self.children[int(d)] = BKTree(values[inside], self.index[inside])
            self.values, self.index = values[:1], self.index[:1]

    def search(self, queries: np.ndarray, radius: int, index: np.ndarray | None = None
               ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Index arrays (query, member) of pairs within the radius, a bounded number at a time."""
        index = np.arange(len(queries)) if index is None else index
        for at in range(0, len(queries), 16_384):
            q, m = np.nonzero(_distance(queries[at:at + 16_384, None], self.values[None]) <= radius)
            yield index[at + q], self.index[m]
        if self.children:
            distance = _distance(queries, self.values[0]).astype(np.int64)
            for d, child in self.children.items():
                near = np.flatnonzero(np.abs(distance - d) <= radius)
                if len(near):
                    yield from child.search(queries[near], radius, index[near])


def star_links(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """For distinct fingerprints, each one's link to the first of its group, where that is another."""
    root = np.arange(len(values))
    for a, b in BKTree(values).search(values, radius):
        while len(a):
            ra, rb = root[a], root[b]
            apart = ra != rb
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while (root != root[root]).any():
                root = root[root]
    linked = np.flatnonzero(root != np.arange(len(values)))
    return values[linked], values[root[linked]]


def _shard_keys(value: Column, radius: int) -> Column:
    """The shards of a fingerprint: one for each two of its pieces."""
    edges = [64 * i // (radius + 2) for i in range(radius + 3)]
    pieces = [F.shiftrightunsigned(value, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])]
    return F.array(*[F.shiftleft(a, 32).bitwiseOR(b).bitwiseOR(F.lit(i << 56))
                     for i, (a, b) in enumerate(combinations(pieces, 2))])


def near_links(prints: DataFrame, radius: int = 3, shard_limit: int = 8192) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits of each other."""
    dealt = prints.select("fingerprint", F.explode(_shard_keys(F.col("fingerprint"), radius)).alias("shard"))
    large = (dealt.groupBy("shard").count().where(F.col("count") > shard_limit)
             .select("shard", F.ceil(F.col("count") / shard_limit).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    cells = (dealt.join(large, "shard", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .groupBy("shard", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
             .agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1).select("members"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [star_links(np.unique(np.array(x.as_py(), np.int64)), radius) for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([f[i] for f in found] or [np.empty(0, np.int64)])) for i in (0, 1)],
                names=["a", "b"])

    return cells.mapInArrow(link, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 3, key: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """(doc_id, fingerprint bigint, component_id) of every row; ``component_id`` is
    the smallest id that links reach from the document."""
    spark = docs.sparkSession
    path = fresh_dir(spark, "fingerprints")
    fingerprints(docs, shingle_words, key, text).write.parquet(path)
    rows = spark.read.schema("doc_id bigint, fingerprint bigint").parquet(path)
    first = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = connected_components(near_links(first, radius)).withColumnRenamed("node", "fingerprint")
    named = first.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return (rows.join(named.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))
