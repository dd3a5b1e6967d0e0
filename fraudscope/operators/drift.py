"""Exact distributions by rank, without bringing a group's values together."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ordered import running_totals


def exact_deciles(rows: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """(groups, n, deciles): the smallest value that at least k/10 of a group's rows do not exceed, k = 1 to 9.

    Equal values are counted first; their running count over sorted slices then
    tells which value each decile falls on.
    """
    counts = rows.groupBy(*groups, value).agg(F.count("*").alias("n"))
    ranked = running_totals(counts, groups, [value], ["n"])
    sizes = counts.groupBy(*groups).agg(F.sum("n").alias("_size"))
    reached = [F.min(F.when(F.col("cum_n") * 10 >= F.col("_size") * k, F.col(value))) for k in range(1, 10)]
    return (ranked.join(sizes, [*groups]).groupBy(*groups)
            .agg(F.first("_size").alias("n"), F.array(*reached).alias("deciles")))


def distribution_drift(rows: DataFrame, period: str, numbers: Sequence[str], texts: Sequence[str]) -> DataFrame:
    """How far each period's values lie from those of all periods before it, from 0 to 1.

    One row per (period, feature) from the second period on: rows ``present`` and
    ``missing`` (null or NaN), and ``drift``. For a number that is the largest gap
    between the two cumulative distributions; for a text half the sum of all
    differences in share. It is null when either side has no value.

    Rows are counted by feature, value and period in one pass, and running counts
    over sorted slices give every cumulative share. Only the list of periods
    reaches the driver.
    """
    periods = [r[0] for r in rows.select(period).distinct().orderBy(period).collect()]
    spots = range(len(periods))

    def value(name: str) -> Column:
        x = F.col(name)
        if name in numbers:
            x = F.when(~F.isnan(x.cast("double")), x.cast("double"))
            return F.struct(F.lit(name).alias("feature"), x.alias("number"), F.lit(None).cast("string").alias("text"))
        return F.struct(F.lit(name).alias("feature"), F.lit(None).cast("double").alias("number"), x.alias("text"))

    long = rows.select(period, F.explode(F.array(*map(value, [*numbers, *texts]))).alias("v")).select(period, "v.*")
    counts = long.groupBy("feature", "number", "text").agg(
        *[F.count_if(F.col(period) == F.lit(p)).alias(f"n{i}") for i, p in enumerate(periods)])
    held = F.col("number").isNotNull() | F.col("text").isNotNull()
    sizes = counts.groupBy("feature").agg(  # one row for each feature
        *[F.sum(F.when(held, F.col(f"n{i}")).otherwise(0)).alias(f"size{i}") for i in spots],
        *[F.sum(F.when(held, 0).otherwise(F.col(f"n{i}"))).alias(f"missing{i}") for i in spots])

    def gaps(prefix: str) -> list[Column]:
        """|share in period i - share in all before|, for every i from 1."""
        def share(count: list[str]) -> Column:
            size = reduce(add, [F.col(f"size{c}") for c in count])
            return F.when(size > 0, reduce(add, [F.col(f"{prefix}{c}") for c in count]) / size)
        return [F.abs(share([i]) - share(list(range(i)))) for i in spots[1:]]

    ranked = running_totals(counts.where("number IS NOT NULL").drop("text"), ["feature"], ["number"],
                            [f"n{i}" for i in spots])
    by_number = ranked.join(F.broadcast(sizes), "feature").groupBy("feature").agg(
        *[F.max(g).alias(f"drift{i + 1}") for i, g in enumerate(gaps("cum_n"))])
    by_text = counts.where("text IS NOT NULL").join(F.broadcast(sizes), "feature").groupBy("feature").agg(
        *[(F.sum(g) / 2).alias(f"drift{i + 1}") for i, g in enumerate(gaps("n"))])
    drifts = by_number.unionByName(by_text)
    if len(periods) < 2:
        return sizes.select(F.lit(None).cast(rows.schema[period].dataType).alias(period), "feature",
                            F.lit(0).cast("bigint").alias("present"), F.lit(0).cast("bigint").alias("missing"),
                            F.lit(None).cast("double").alias("drift")).where("false")
    found = F.explode(F.array(*[
        F.struct(F.lit(periods[i]).alias(period), F.col(f"size{i}").alias("present"), F.col(f"missing{i}").alias("missing"),
                 F.col(f"drift{i}").alias("drift")) for i in spots[1:]])).alias("f")
    return sizes.join(drifts, "feature", "left").select("feature", found).select(
        f"f.{period}", "feature", "f.present", "f.missing", "f.drift").where("present + missing > 0")
