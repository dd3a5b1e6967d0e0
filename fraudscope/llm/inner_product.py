"""Exact top-k search by inner product over norm-sorted vectors.

Vectors are dealt to cells by length, queries to blocks, and each cell meets each
block once. In a cell, vectors are processed by descending length. Both sides are
rotated by the cell's singular vectors, so a few leading coordinates hold most of
a product; the rest is at most the product of the remaining lengths
(Cauchy-Schwarz). Only pairs whose bound reaches the query's k-th best score are
multiplied out, in whole numbers.

Components are scaled and rounded down to integers. Vectors that are null or hold
a null, NaN or infinite component take no part; shorter vectors count as padded
with zeros. Equal scores are ranked by the smaller id. Rows that share an id are
copies of one vector, which asks once and is found once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NONE = np.iinfo(np.int64).min


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    rows = column.combine_chunks()
    lengths = np.diff(rows.offsets.to_numpy())
    out = np.zeros((len(rows), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = rows.flatten().to_numpy()
    return out


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products; in floating point where all sums fit its 53 bits."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if most < 2 ** 53:
        return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    return queries @ vectors.T


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
           leading: int = 24, step: int = 1024) -> tuple[np.ndarray, np.ndarray]:
    """The k best (scores, ids) of each query among the vectors, itself left out; empty places have score NONE."""
    length = np.linalg.norm(vectors.astype(float), axis=1)
    order = np.lexsort((ids, -length))
    vectors, ids, length = vectors[order], ids[order], length[order]
    _, basis = np.linalg.eigh(vectors.T.astype(float) @ vectors.astype(float))
    basis = basis[:, ::-1]
    q, v = queries @ basis, vectors @ basis
    q_rest, v_rest = np.linalg.norm(q[:, leading:], axis=1), np.linalg.norm(v[:, leading:], axis=1)
    q_length = np.linalg.norm(q, axis=1)
    scores, found = np.full((len(queries), k), NONE), np.full((len(queries), k), np.iinfo(np.int64).max)
    for at in range(0, len(vectors), step):
        part = slice(at, at + step)
        worst = np.where(scores[:, -1] == NONE, -np.inf, scores[:, -1].astype(float))
        slack = 1e-9 * q_length * length[at] + 0.5  # for rounding in the bounds
        live = np.flatnonzero(q_length * length[at] + slack >= worst)
        if not len(live):
            break  # all that follow are shorter still
        bound = q[live, :leading] @ v[part, :leading].T + q_rest[live, None] * v_rest[part] + slack[live, None]
        reach = bound >= worst[live, None]
        columns = np.flatnonzero(reach.any(axis=0))
        rows = np.flatnonzero(reach.any(axis=1))
        if not len(rows):
            continue
        exact = _products(queries[live[rows]], vectors[part][columns])
        exact[query_ids[live[rows], None] == ids[part][columns]] = NONE
        every = np.hstack([scores[live[rows]], exact])
        names = np.hstack([found[live[rows]], np.broadcast_to(ids[part][columns], exact.shape)])
        best = np.lexsort((names, -every.astype(float) if abs(every[every != NONE]).max(initial=0) < 2 ** 53
                           else ~every), axis=1)[:, :k]
        scores[live[rows]] = np.take_along_axis(every, best, 1)
        found[live[rows]] = np.take_along_axis(names, best, 1)
    return scores, found


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: float = 1024.0,
                       key: str = "vec_id", vector: str = "embedding", cell_rows: int = 20_000,
                       block_rows: int = 4_000) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` best other rows for every row where ``is_query`` holds."""
    value = F.col(vector)
    # A comparison with null is null, so a null component fails the whole vector.
    usable = F.coalesce(F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    rows = vectors.where(usable & F.col(key).isNotNull()).select(
        F.col(key).cast("bigint").alias("vec_id"), is_query.alias("is_query"),
        F.transform(value, lambda x: F.floor(x.cast("double") * scale)).alias("v"))
    rows = rows.withColumn("length", F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    n, queries, width = rows.agg(F.count("*"), F.count_if("is_query"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    cells, blocks = max(1, -(-n // cell_rows)), max(1, -(-queries // block_rows))
    # Copies have the same length and id, so they meet in one cell without another shuffle.
    dealt = (rows.repartitionByRange(cells, F.desc("length"), "vec_id").dropDuplicates(["length", "vec_id"]).withColumn("cell", F.spark_partition_id())
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select("cell", "block", "vec_id", "v"))
    asked = (rows.where("is_query").dropDuplicates(["vec_id"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
             .withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(cells - 1)))).select("cell", "block", "vec_id", "v"))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        ids = right["vec_id"].to_numpy()
        scores, found = (search(_matrix(right["v"], width), ids, _matrix(left["v"], width), left["vec_id"].to_numpy(), k)
                         if len(left) and len(right) and width else (np.empty((0, k), np.int64),) * 2)
        have = scores != NONE
        return pa.table({"query_id": np.repeat(ids[:len(scores)], have.sum(axis=1)), "vec_id": found[have], "score": scores[have]})

    best = (dealt.groupBy("cell", "block").cogroup(asked.groupBy("cell", "block"))
            .applyInArrow(meet, "query_id bigint, vec_id bigint, score bigint"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
