"""Running totals in a sort order, spread over many tasks.

A window ``partitionBy(group).orderBy(score)`` sends every row of a group to
one task; with one group holding a third of the data that task is the whole
job. Here the rows are range-partitioned on (group, order), so a large group
is cut into slices that sit in different tasks. Each slice takes local running
sums, and a small table of slice totals gives every slice the sum of all
earlier slices of its group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpointing

_SLICE = "_slice"


def _order_exprs(order_cols: Sequence[str], descending: bool) -> list[Column]:
    return [F.col(c).desc() if descending else F.col(c).asc() for c in order_cols]


def running_totals(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                   value_cols: Sequence[str], descending: bool = False,
                   slices: int | None = None, prefix: str = "cum_") -> DataFrame:
    """Add ``<prefix><v>``: the sum of ``v`` over rows of the same group up to
    and including this one, in ``order_cols`` order.

    Rows equal in (group, order) must be identical copies (aggregate other
    ties first); copies take consecutive positions in some order.

    The ranged rows are checkpointed so that slice numbers stay fixed between
    the two passes that use them, even when an executor is lost and its work
    is recomputed.
    """
    spark = df.sparkSession
    ensure_checkpointing(spark)
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _order_exprs(order_cols, descending)
    ranged = (df.repartitionByRange(max(1, n), *[F.col(g) for g in group_cols], *order)
              .withColumn(_SLICE, F.spark_partition_id())
              .checkpoint(eager=True))

    local_w = (Window.partitionBy(_SLICE, *group_cols).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.select("*", *[F.sum(v).over(local_w).alias(f"_local_{v}") for v in value_cols])

    # One row per (slice, group): at most slices + groups rows in all.
    totals = ranged.groupBy(_SLICE, *group_cols).agg(*[F.sum(v).alias(f"_tot_{v}") for v in value_cols])
    by_group = Window.partitionBy(*group_cols) if group_cols else Window
    before_w = by_group.orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_SLICE, *group_cols,
                            *[F.coalesce(F.sum(f"_tot_{v}").over(before_w), F.lit(0)).alias(f"_off_{v}")
                              for v in value_cols])
    joined = local.join(offsets, [_SLICE, *group_cols], "inner")
    return joined.select(
        *[c for c in df.columns],
        *[(F.col(f"_local_{v}") + F.col(f"_off_{v}")).alias(f"{prefix}{v}") for v in value_cols],
    )


def rank_rows(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
              rank_col: str = "rank", slices: int | None = None) -> DataFrame:
    """Position (from 1) of each row within its group in ``order_cols`` order.

    Rows equal in (group, order) must be identical copies; they take
    consecutive positions, so the result is the same multiset of rows however
    the copies are ordered.
    """
    ones = df.withColumn("_one", F.lit(1).cast("bigint"))
    out = running_totals(ones, group_cols, order_cols, ["_one"], slices=slices, prefix="_rank")
    return out.withColumnRenamed("_rank_one", rank_col).drop("_one")
