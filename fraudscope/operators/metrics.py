"""Metrics for rare-event classifiers, as distributed aggregates.

Every metric is computed per group (for exported scores, per run and model).
Exact areas need running counts in score order; those come from
``running_totals``, which spreads a large group over many tasks. Everything
else is a partial-plus-final hash aggregate, so a hot group is combined map
side before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import model_threshold_rule
from .ordered import running_totals


def ratio(num: Column, den: Column, zero: Column | float | None = None) -> Column:
    """num / den, or ``zero`` when den is 0 (never a division error)."""
    fallback = zero if isinstance(zero, Column) else F.lit(zero).cast("double")
    return F.when(den != 0, num.cast("double") / den.cast("double")).otherwise(fallback)


def clean_scores(scores: DataFrame, key: str | None = "score_id", label: str = "label",
                 score: str = "probability") -> DataFrame:
    """Score rows fit for evaluation.

    Exact repeats (equal ``key``) count once; rows whose label is not 0 or 1,
    or whose score is null or NaN, are left out.
    """
    usable = scores.filter(F.col(label).isin(0, 1) & F.col(score).isNotNull() & ~F.isnan(F.col(score)))
    return usable.dropDuplicates([key]) if key else usable


def prediction_rule(rule: str = "per_model", threshold: float = 0.5, model_col: str = "model"):
    """Predicted class as a function of the score column.

    ``"per_model"`` uses each model's own rule (above 0.5 for the cluster
    job's models, at and above for the rest); ``"inclusive"`` is ``>=`` and
    ``"exclusive"`` is ``>``.
    """
    def predict(score: Column) -> Column:
        if rule == "per_model":
            return model_threshold_rule(model_col, score, threshold)
        if rule == "inclusive":
            return (score >= F.lit(threshold)).cast("int")
        if rule == "exclusive":
            return (score > F.lit(threshold)).cast("int")
        raise ValueError(f"unknown prediction rule {rule!r}")
    return predict


def score_points(clean: DataFrame, group_cols: Sequence[str], label: str = "label",
                 score: str = "probability") -> DataFrame:
    """One row per (group, distinct score) with its positive and negative counts."""
    return (clean.groupBy(*group_cols, F.col(score).alias("score"))
            .agg(F.sum((F.col(label) == 1).cast("bigint")).alias("pos"),
                 F.sum((F.col(label) == 0).cast("bigint")).alias("neg")))


def threshold_counts(clean: DataFrame, group_cols: Sequence[str], label: str = "label",
                     score: str = "probability") -> DataFrame:
    """Cumulative true and false positives at each distinct score, highest first.

    ``tp`` and ``fp`` count rows scoring at least ``score``; tied rows form one
    point.
    """
    points = score_points(clean, group_cols, label, score)
    curve = running_totals(points, group_cols, ["score"], ["pos", "neg"], descending=True)
    return curve.select(*group_cols, "score", "pos", "neg",
                        (F.col("pos") + F.col("neg")).alias("rows_at"),
                        F.col("cum_pos").alias("tp"), F.col("cum_neg").alias("fp"))


def score_report(clean: DataFrame, group_cols: Sequence[str], rule: str = "per_model",
                 threshold: float = 0.5, label: str = "label", score: str = "probability") -> DataFrame:
    """Every metric the jobs report, one row per group, in one pass over the curve.

    Columns: group columns, positives, negatives, auc_roc, auc_pr (trapezoid,
    starting at recall 0 with the first point's precision), average_precision
    (step sum), f1, precision, recall (class-weighted means), fraud_precision,
    fraud_recall, tp, fp, fn, tn. Areas are null when a class is absent.
    """
    curve = threshold_counts(clean, group_cols, label, score)
    predict = prediction_rule(rule, threshold)
    pred = predict(F.col("score"))
    tp_k, fp_k = F.col("tp"), F.col("fp")
    prec_k = tp_k / (tp_k + fp_k)
    prev_tp, prev_fp = tp_k - F.col("pos"), fp_k - F.col("neg")
    prev_prec = F.when(prev_tp + prev_fp > 0, prev_tp / (prev_tp + prev_fp)).otherwise(prec_k)
    agg = curve.groupBy(*group_cols).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("neg") * (tp_k - F.col("pos") / 2.0)).alias("_roc"),
        F.sum(F.col("pos") * prec_k).alias("_ap"),
        F.sum(F.col("pos") * (prec_k + prev_prec) / 2.0).alias("_pr"),
        F.sum(F.col("pos") * pred).alias("tp"),
        F.sum(F.col("neg") * pred).alias("fp"),
    )
    P, N = F.col("positives"), F.col("negatives")
    both = (P > 0) & (N > 0)
    out = agg.select(
        *group_cols, "positives", "negatives",
        F.when(both, F.col("_roc") / (P.cast("double") * N)).alias("auc_roc"),
        F.when(both, F.col("_pr") / P).alias("auc_pr"),
        F.when(both, F.col("_ap") / P).alias("average_precision"),
        F.col("tp"), F.col("fp"), (P - F.col("tp")).alias("fn"), (N - F.col("fp")).alias("tn"),
    )
    return with_rate_metrics(out)


def ranking_variance(clean: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """ROC area per group, and the variance that it has because the rows are a sample.

    A row wins against the rows of the other class that it is ranked rightly
    to; a tie is half a win. The variance adds up that of the positives' and of the
    negatives' shares of wins. It is null with fewer than two rows of a class.
    """
    curve = threshold_counts(clean, group_cols)
    pos, neg = F.col("pos").cast("double"), F.col("neg").cast("double")
    lost, won = F.col("fp") - neg / 2, F.col("tp") - pos / 2  # of a positive, and of a negative
    sums = curve.groupBy(*group_cols).agg(
        F.sum("pos").alias("p"), F.sum("neg").alias("n"), F.sum(pos * lost).alias("l"), F.sum(pos * lost * lost).alias("l2"),
        F.sum(neg * won).alias("w"), F.sum(neg * won * won).alias("w2"))
    p, n = F.col("p").cast("double"), F.col("n").cast("double")

    def spread(total: str, squares: str, rows: Column, others: Column) -> Column:
        """Sample variance of shares of ``others``, divided by the number of rows."""
        squared = F.greatest(F.col(squares) - F.col(total) * F.col(total) / rows, F.lit(0.0))
        return squared / (rows - 1) / (others * others) / rows

    return sums.select(*group_cols, F.when((p > 0) & (n > 0), F.col("w") / (p * n)).alias("auc_roc"),
                       F.when((p > 1) & (n > 1), spread("l", "l2", p, n) + spread("w", "w2", n, p)).alias("variance"))


def with_rate_metrics(counts: DataFrame) -> DataFrame:
    """Add weighted f1/precision/recall and fraud precision/recall to tp/fp/fn/tn."""
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    n1, n0 = tp + fn, tn + fp
    n = n1 + n0
    p1, r1 = ratio(tp, tp + fp, 0.0), ratio(tp, tp + fn, 0.0)
    p0, r0 = ratio(tn, tn + fn, 0.0), ratio(tn, tn + fp, 0.0)
    f1_1 = ratio(2 * p1 * r1, p1 + r1, 0.0)
    f1_0 = ratio(2 * p0 * r0, p0 + r0, 0.0)
    return counts.withColumns({
        "f1": ratio(f1_1 * n1 + f1_0 * n0, n),
        "precision": ratio(p1 * n1 + p0 * n0, n),
        "recall": ratio(r1 * n1 + r0 * n0, n),
        "fraud_precision": p1,
        "fraud_recall": r1,
    })


def confusion_counts(clean: DataFrame, group_cols: Sequence[str], rule: str = "per_model",
                     threshold: float = 0.5, score: str = "probability", label: str = "label") -> DataFrame:
    """tp, fp, fn, tn per group in one aggregate of conditional counts."""
    pred = prediction_rule(rule, threshold)(F.col(score)) == 1
    y = F.col(label) == 1
    return clean.groupBy(*group_cols).agg(
        F.count_if(y & pred).alias("tp"), F.count_if(~y & pred).alias("fp"),
        F.count_if(y & ~pred).alias("fn"), F.count_if(~y & ~pred).alias("tn"))


def filter_outcome(clean: DataFrame, rule: str = "per_model", threshold: float = 0.5,
                   score: str = "probability", label: str = "label") -> DataFrame:
    """Rows that are true positives, false positives or false negatives, with ``outcome``."""
    pred = prediction_rule(rule, threshold)(F.col(score)) == 1
    y = F.col(label) == 1
    outcome = (F.when(y & pred, F.lit("tp")).when(~y & pred, F.lit("fp"))
               .when(y & ~pred, F.lit("fn")))
    return clean.withColumn("outcome", outcome).filter(F.col("outcome").isNotNull())


# ---- fixed threshold grids -------------------------------------------------

def _grid_bucket(score: Column, steps: int) -> Column:
    """Largest i in [0, steps] with i/steps < score, or -1; exact at the edges."""
    j = F.floor(score * steps).cast("int")
    up, here = (j + 1) / F.lit(float(steps)), j / F.lit(float(steps))
    return (F.when(up < score, j + 1).when(here < score, j).otherwise(j - 1))


def bucketed_curve(clean: DataFrame, group_cols: Sequence[str], thresholds: int = 200,
                   label: str = "label", score: str = "probability", sums: Mapping[str, Column] | None = None) -> DataFrame:
    """Counts of positives and negatives scoring above each of ``thresholds``
    fixed thresholds: -1e-7, i/(thresholds-1) for 0 < i < thresholds-1, 1+1e-7.

    A histogram of at most thresholds+1 cells per group is aggregated (map
    side first), then each group's cells are turned into arrays ``tp`` and
    ``fp`` indexed by threshold, with ``P`` and ``N``. ``sums`` names further
    values to add up over the group's rows in the same pass.
    """
    sums = sums or {}
    steps = thresholds - 1
    s = F.col(score)
    inner = F.greatest(F.least(_grid_bucket(s, steps), F.lit(steps - 1)), F.lit(0))
    k = (s > F.lit(-1e-7)).cast("int") + inner + (s > F.lit(1 + 1e-7)).cast("int")
    hist = (clean.groupBy(*group_cols, k.alias("k"))
            .agg(F.sum((F.col(label) == 1).cast("bigint")).alias("pos"),
                 F.sum((F.col(label) == 0).cast("bigint")).alias("neg"),
                 *[F.sum(value).alias(name) for name, value in sums.items()]))
    cells = hist.groupBy(*group_cols).agg(
        *[F.sum(name).alias(name) for name in sums],
        F.map_from_entries(F.collect_list(F.struct("k", "pos"))).alias("_pos"),
        F.map_from_entries(F.collect_list(F.struct("k", "neg"))).alias("_neg"))
    # above[i] = rows whose bucket k exceeds i, i.e. scores above threshold i.
    def above(m: str) -> Column:
        dense = F.transform(F.sequence(F.lit(0), F.lit(thresholds)),
                            lambda kk: F.coalesce(F.element_at(F.col(m), kk), F.lit(0).cast("bigint")))
        return F.transform(F.sequence(F.lit(0), F.lit(thresholds - 1)),
                           lambda i: F.aggregate(F.slice(dense, i + 2, F.lit(thresholds) - i),
                                                 F.lit(0).cast("bigint"), lambda a, x: a + x))
    return cells.select(*group_cols, *sums, above("_pos").alias("tp"), above("_neg").alias("fp"),
                        F.aggregate(F.map_values("_pos"), F.lit(0).cast("bigint"), lambda a, x: a + x).alias("P"),
                        F.aggregate(F.map_values("_neg"), F.lit(0).cast("bigint"), lambda a, x: a + x).alias("N"))


def grid_areas(grid: DataFrame, group_cols: Sequence[str], thresholds: int = 200) -> DataFrame:
    """ROC and PR areas from a ``bucketed_curve`` grid.

    ROC is a trapezoid sum over (FPR, TPR); PR interpolates between grid
    points as in Davis and Goadrich (2006). Null when a class is absent.
    """
    tp, fp, P, N = F.col("tp"), F.col("fp"), F.col("P").cast("double"), F.col("N").cast("double")
    idx = F.sequence(F.lit(0), F.lit(thresholds - 2))

    def at(arr: Column, i: Column) -> Column:
        return F.element_at(arr, i + 1).cast("double")

    roc = F.aggregate(idx, F.lit(0.0), lambda acc, i: acc + (
        (at(fp, i) - at(fp, i + 1)) / N) * ((at(tp, i) + at(tp, i + 1)) / P) / 2.0)

    def no_nan(a: Column, b: Column) -> Column:
        return F.when(b != 0, a / b).otherwise(F.lit(0.0))

    def step(acc, i):
        tp0, tp1 = at(tp, i), at(tp, i + 1)
        p0, p1 = tp0 + at(fp, i), tp1 + at(fp, i + 1)
        dtp, dp = tp0 - tp1, p0 - p1
        slope = no_nan(dtp, F.greatest(dp, F.lit(0.0)))
        intercept = tp1 - slope * p1
        safe_ratio = F.when((p0 > 0) & (p1 > 0), no_nan(p0, F.greatest(p1, F.lit(0.0)))).otherwise(F.lit(1.0))
        fn1 = P - tp1
        return acc + no_nan(slope * (dtp + intercept * F.log(safe_ratio)), F.greatest(tp1 + fn1, F.lit(0.0)))

    pr = F.aggregate(idx, F.lit(0.0), step)
    both = (P > 0) & (N > 0)
    return grid.select(*group_cols, F.when(both, roc).alias("bucketed_auc_roc"),
                       F.when(both, pr).alias("bucketed_auc_pr"))


def bucketed_auc(clean: DataFrame, group_cols: Sequence[str], curve: str = "ROC",
                 thresholds: int = 200, label: str = "label", score: str = "probability") -> DataFrame:
    """ROC or PR area on the fixed threshold grid, as the networks' training metric."""
    if curve.upper() not in ("ROC", "PR"):
        raise ValueError("curve must be ROC or PR")
    grid = bucketed_curve(clean, group_cols, thresholds, label, score)
    name = f"bucketed_auc_{curve.lower()}"
    return grid_areas(grid, group_cols, thresholds).select(*group_cols, name)


def sums_by_threshold(rows: DataFrame, group_cols: Sequence[str], values: Mapping[str, Column], steps: int = 100,
                      score: str = "probability") -> DataFrame:
    """One row per (group, ``threshold`` k/steps), k = 0..steps, with two sums of each value.

    ``<value>_under`` is over the group's rows that score below the threshold, ``<value>_from``
    over the others. Rows are added up per grid cell first, map side; the running
    sums then read at most steps + 2 cells of a group.
    """
    s, grid = F.col(score), F.lit(float(steps))
    j = F.floor(s * steps).cast("int")
    # Largest k with k/steps <= score, exact at the edges; -1 and steps at the ends.
    cell = F.when((j + 1) / grid <= s, j + 1).when(j / grid <= s, j).otherwise(j - 1)
    sums = (rows.groupBy(*group_cols, F.greatest(F.least(cell, F.lit(steps)), F.lit(-1)).alias("_cell"))
            .agg(*[F.sum(v).alias(n) for n, v in values.items()]))
    empty = sums.select(*group_cols).distinct().select(
        *group_cols, F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("_cell"))
    cells = (sums.unionByName(empty, allowMissingColumns=True).groupBy(*group_cols, "_cell")
             .agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in values]))
    group = Window.partitionBy(*group_cols).orderBy("_cell")
    below, rest = group.rowsBetween(Window.unboundedPreceding, -1), group.rowsBetween(0, Window.unboundedFollowing)
    totals = cells.select(*group_cols, "_cell", *[
        F.coalesce(F.sum(n).over(w), F.lit(0)).alias(f"{n}_{side}") for n in values
        for side, w in (("under", below), ("from", rest))])
    return totals.where("_cell >= 0").withColumn("threshold", F.col("_cell") / grid).drop("_cell")


def threshold_sweep(clean: DataFrame, group_cols: Sequence[str], steps: int = 100,
                    label: str = "label", score: str = "probability") -> DataFrame:
    """Confusion counts and fraud precision/recall at thresholds k/steps, k = 0..steps.

    Predicted fraud means score >= threshold. One row per (group, threshold).
    """
    counts = sums_by_threshold(clean, group_cols, {"pos": (F.col(label) == 1).cast("bigint"),
                                                   "neg": (F.col(label) == 0).cast("bigint")}, steps, score)
    out = counts.select(*group_cols, "threshold", F.col("pos_from").alias("tp"), F.col("neg_from").alias("fp"),
                        F.col("pos_under").alias("fn"), F.col("neg_under").alias("tn"))
    return out.withColumns({
        "fraud_precision": ratio(F.col("tp"), F.col("tp") + F.col("fp"), 0.0),
        "fraud_recall": ratio(F.col("tp"), F.col("tp") + F.col("fn"), 0.0),
    })
