"""Class counts and balanced class weights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import is_valid_label


def class_balance(df: DataFrame, col: str = "is_fraud") -> DataFrame:
    """total (labels 0 or 1), positives, negatives, invalid and percent positive, in one aggregate."""
    y = F.col(col)
    agg = df.agg(F.count_if(is_valid_label(col)).alias("total"),
                 F.count_if(y == 1).alias("positives"),
                 F.count_if(y == 0).alias("negatives"),
                 F.count_if(~is_valid_label(col)).alias("invalid"))
    return agg.withColumn("pct_positive", F.when(F.col("total") > 0,
                                                 100.0 * F.col("positives") / F.col("total")))


def class_weights(df: DataFrame, col: str = "is_fraud") -> DataFrame:
    """Balanced weights n/(2·n_class) for labels 0 and 1 among rows labelled 0 or 1.

    ``weight`` is null for an empty class; ``weight_guarded`` divides by
    max(n_class, 1) as the smoke job does.
    """
    y = F.col(col)
    agg = df.agg(F.count_if(y == 0).alias("n0"), F.count_if(y == 1).alias("n1"))
    rows = agg.select((F.col("n0") + F.col("n1")).alias("n"),
                      F.explode(F.array(F.struct(F.lit(0).alias("label"), F.col("n0").alias("n_class")),
                                        F.struct(F.lit(1).alias("label"), F.col("n1").alias("n_class"))))
                      .alias("c"))
    n, m = F.col("n").cast("double"), F.col("c.n_class")
    return rows.select(F.col("c.label").alias("label"), m.alias("n_class"),
                       F.when(m > 0, n / (2.0 * m)).alias("weight"),
                       (n / (2.0 * F.greatest(m, F.lit(1)))).alias("weight_guarded"))


def balanced_weights(df: DataFrame, label: str = "label", guard: bool = False) -> tuple[float, float]:
    """(w0, w1) = n/(2·n0), n/(2·n1) from one aggregate; two numbers reach the driver.

    Raises when a class is empty unless ``guard`` divides by max(n_class, 1).
    """
    row = df.agg(F.count_if(F.col(label) == 0).alias("n0"),
                 F.count_if(F.col(label) == 1).alias("n1")).first()
    n0, n1 = int(row["n0"]), int(row["n1"])
    n = n0 + n1
    if not guard and (n0 == 0 or n1 == 0):
        raise ValueError(f"class weights need both classes; got {n0} legitimate and {n1} fraud rows")
    return n / (2.0 * max(n0, 1)), n / (2.0 * max(n1, 1))


def attach_weights(df: DataFrame, weights: tuple[float, float], label: str = "label",
                   split_col: str | None = "split", weight_col: str = "classWeight") -> DataFrame:
    """Training rows get their class weight, other rows 1.0."""
    w0, w1 = weights
    w = F.when(F.col(label) == 1, F.lit(w1)).otherwise(F.lit(w0))
    if split_col is not None:
        w = F.when(F.col(split_col) == "train", w).otherwise(F.lit(1.0))
    return df.withColumn(weight_col, w.cast("double"))


def row_counts(raw: DataFrame, split_df: DataFrame, col: str = "is_fraud",
               label: str = "label", split_col: str = "split") -> DataFrame:
    """Rows and positives at each stage: input, usable, train, test."""
    y = F.col(col)
    raw_counts = raw.agg(
        F.count("*").alias("input_rows"), F.count_if(y == 1).alias("input_pos"),
        F.count_if(is_valid_label(col)).alias("usable_rows"),
        F.count_if(y == 1).alias("usable_pos"))
    first = raw_counts.select(F.explode(F.array(
        F.struct(F.lit("input").alias("stage"), F.col("input_rows").alias("rows"), F.col("input_pos").alias("positives")),
        F.struct(F.lit("usable").alias("stage"), F.col("usable_rows").alias("rows"), F.col("usable_pos").alias("positives")),
    )).alias("s")).select("s.*")
    split = (split_df.groupBy(F.col(split_col).alias("stage"))
             .agg(F.count("*").alias("rows"), F.count_if(F.col(label) == 1).alias("positives")))
    return first.unionByName(split)
