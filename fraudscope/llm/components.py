"""Connected components of a graph that is given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a bigint, b bigint); a
    component is named by its smallest node.

    Links are moved again and again to the smallest neighbour, first those to
    larger nodes, then those to smaller ones, until each component is a star.
    Every step is written to the shared folder, so a lost executor costs one step.
    """
    spark = links.sparkSession

    def stored(frame: DataFrame) -> DataFrame:
        path = fresh_dir(spark, "links")
        frame.write.parquet(path)
        return spark.read.parquet(path)

    def moved(pairs: DataFrame, larger_only: bool) -> DataFrame:
        """Link each neighbour, and for smaller ones the node too, to the node's smallest."""
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        joined = pairs.join(least, "a")
        if larger_only:
            out = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            out = joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
                least.select("a", F.col("m").alias("b")))
        return out.where("a <> b").distinct()

    def state(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    down = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, now = None, state(down)
    while now != before:
        both = down.union(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        down = stored(moved(moved(both, True), False))
        before, now = now, state(down)
    return down.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        down.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
