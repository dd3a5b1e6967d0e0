"""Jobs over exported evaluation scores: areas, rates, confusion counts, sweeps.

Every job reads the score export, keeps one copy of each score row and only
rows with a 0/1 label and a probability, and computes per (run, model).
Rates and counts are hash aggregates combined map side; exact areas walk the
score curve with ``running_totals``, which spreads a large (run, model) over
many tasks instead of sending it to one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import apply_threshold as threshold_expr
from ..operators import metrics
from ..sources.schema import TXN_SCORES_SCHEMA

GROUP = ("run_id", "model")


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(TXN_SCORES_SCHEMA).parquet(f"{folder.rstrip('/')}/txn_scores.parquet")


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.clean_scores(_scores(spark, folder))


def _report(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.score_report(_clean(spark, folder), GROUP)


def auc_roc(spark: SparkSession, folder: str) -> DataFrame:
    """ROC area of the class-1 probability per run and model, ties counting half."""
    return _report(spark, folder).select(*GROUP, "positives", "negatives", "auc_roc")


def auc_pr(spark: SparkSession, folder: str) -> DataFrame:
    """Trapezoid precision-recall area per run and model (the cluster job's form)."""
    return _report(spark, folder).select(*GROUP, "auc_pr")


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Average precision, the step sum of precision over recall gains."""
    return _report(spark, folder).select(*GROUP, "average_precision")


def _rates(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.with_rate_metrics(metrics.confusion_counts(_clean(spark, folder), GROUP))


def weighted_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class F1 averaged with the classes' true counts as weights."""
    return _rates(spark, folder).select(*GROUP, F.col("f1").alias("weighted_f1"))


def weighted_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision averaged with the classes' true counts as weights."""
    return _rates(spark, folder).select(*GROUP, F.col("precision").alias("weighted_precision"))


def weighted_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class recall averaged with the classes' true counts (equals accuracy)."""
    return _rates(spark, folder).select(*GROUP, F.col("recall").alias("weighted_recall"))


def fraud_precision(spark: SparkSession, folder: str) -> DataFrame:
    """TP/(TP+FP), or 0 when nothing is flagged."""
    return _rates(spark, folder).select(*GROUP, "fraud_precision")


def fraud_recall(spark: SparkSession, folder: str) -> DataFrame:
    """TP/(TP+FN), or 0 when there is no fraud row."""
    return _rates(spark, folder).select(*GROUP, "fraud_recall")


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """tp, fp, fn, tn at 0.5 under each model's own threshold rule."""
    return metrics.confusion_counts(_clean(spark, folder), GROUP).select(*GROUP, "tp", "fp", "fn", "tn")


def threshold_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative tp and fp at every distinct score, highest first."""
    return metrics.threshold_counts(_clean(spark, folder), GROUP).select(
        *GROUP, "score", "rows_at", "tp", "fp")


def apply_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted class of every exported score, at and above 0.5 and strictly above it."""
    return _scores(spark, folder).select(
        "score_id", *GROUP,
        threshold_expr("probability", 0.5, inclusive=True).alias("prediction"),
        threshold_expr("probability", 0.5, inclusive=False).alias("prediction_exclusive"))


def filter_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """True-positive, false-positive and false-negative score rows, for inspection."""
    return metrics.filter_outcome(_clean(spark, folder)).select(
        "score_id", *GROUP, "label", "probability", "outcome")


def evaluate_scores(spark: SparkSession, folder: str) -> DataFrame:
    """One full metric report per run and model, in one explicit schema."""
    return _report(spark, folder).select(
        *GROUP, "auc_roc", "auc_pr", "average_precision", "f1", "precision", "recall",
        "fraud_precision", "fraud_recall", "tp", "fp", "fn", "tn")


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts, fraud precision and recall at thresholds 0.00 to 1.00."""
    return metrics.threshold_sweep(_clean(spark, folder), GROUP, 100)


def bucketed_auc_roc(spark: SparkSession, folder: str) -> DataFrame:
    """ROC area on the networks' fixed grid of 200 thresholds."""
    return metrics.bucketed_auc(_clean(spark, folder), GROUP, "ROC", 200)


def bucketed_auc_pr(spark: SparkSession, folder: str) -> DataFrame:
    """Precision-recall area on the networks' fixed grid of 200 thresholds."""
    return metrics.bucketed_auc(_clean(spark, folder), GROUP, "PR", 200)


def compare_model_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Difference of ROC areas for every two models of a run, with its 95 % interval.

    An interval that holds 0 says that the test rows are too few to tell which
    model ranks fraud better.
    """
    areas = metrics.ranking_variance(_clean(spark, folder), GROUP)
    a, b = (areas.select("run_id", *[F.col(c).alias(f"{c}_{side}") for c in ("model", "auc_roc", "variance")])
            for side in "ab")
    difference, error = F.col("auc_roc_a") - F.col("auc_roc_b"), F.sqrt(F.col("variance_a") + F.col("variance_b"))
    return a.join(b, "run_id").where("model_a < model_b").select(
        "run_id", "model_a", "model_b", difference.alias("auc_difference"), error.alias("std_error"),
        (difference - 1.96 * error).alias("low"), (difference + 1.96 * error).alias("high"))


# ---- reference SQL ----------------------------------------------------------------------
# The same results stated directly in SQL over the score table (DuckDB dialect), used
# by the tests to check the Spark jobs above.

_CLEAN_SCORES = """
WITH clean AS (
    SELECT DISTINCT * FROM txn_scores
    WHERE label IN (0, 1) AND probability IS NOT NULL AND NOT isnan(probability)
),
flagged AS (
    SELECT *, CASE WHEN model IN ('logistic_regression', 'decision_tree', 'random_forest')
                   THEN CAST(probability > 0.5 AS INTEGER)
                   ELSE CAST(probability >= 0.5 AS INTEGER) END AS pred
    FROM clean
),
counts AS (
    SELECT run_id, model,
           CAST(SUM(CASE WHEN label = 1 AND pred = 1 THEN 1 ELSE 0 END) AS BIGINT) AS tp,
           CAST(SUM(CASE WHEN label = 0 AND pred = 1 THEN 1 ELSE 0 END) AS BIGINT) AS fp,
           CAST(SUM(CASE WHEN label = 1 AND pred = 0 THEN 1 ELSE 0 END) AS BIGINT) AS fn,
           CAST(SUM(CASE WHEN label = 0 AND pred = 0 THEN 1 ELSE 0 END) AS BIGINT) AS tn
    FROM flagged GROUP BY run_id, model
),
points AS (
    SELECT run_id, model, probability AS score,
           SUM(label) AS pos, SUM(1 - label) AS neg
    FROM clean GROUP BY run_id, model, probability
),
curve AS (
    SELECT *,
           SUM(pos) OVER w AS tp_k, SUM(neg) OVER w AS fp_k,
           SUM(pos) OVER g AS p_all, SUM(neg) OVER g AS n_all
    FROM points
    WINDOW w AS (PARTITION BY run_id, model ORDER BY score DESC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           g AS (PARTITION BY run_id, model)
),
pr AS (
    SELECT *, tp_k / p_all AS r, tp_k / (tp_k + fp_k) AS p FROM curve
),
steps AS (
    SELECT *,
           COALESCE(LAG(r) OVER o, 0.0) AS r_prev,
           COALESCE(LAG(p) OVER o, p) AS p_prev
    FROM pr WINDOW o AS (PARTITION BY run_id, model ORDER BY score DESC)
)
"""

AUC_ROC_SQL = _CLEAN_SCORES + """
SELECT run_id, model, CAST(SUM(pos) AS BIGINT) AS positives, CAST(SUM(neg) AS BIGINT) AS negatives,
       CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0
            THEN SUM(pos * (n_all - fp_k + neg / 2.0)) / (SUM(pos) * SUM(neg)) END AS auc_roc
FROM curve GROUP BY run_id, model
"""

AUC_PR_SQL = _CLEAN_SCORES + """
SELECT run_id, model,
       CASE WHEN MAX(p_all) > 0 AND MAX(n_all) > 0
            THEN SUM((r - r_prev) * (p + p_prev) / 2.0) END AS auc_pr
FROM steps GROUP BY run_id, model
"""

AVERAGE_PRECISION_SQL = _CLEAN_SCORES + """
SELECT run_id, model,
       CASE WHEN MAX(p_all) > 0 AND MAX(n_all) > 0 THEN SUM((r - r_prev) * p) END AS average_precision
FROM steps GROUP BY run_id, model
"""

CONFUSION_COUNTS_SQL = _CLEAN_SCORES + """
SELECT run_id, model, tp, fp, fn, tn FROM counts
"""

_PER_CLASS = """
, rates AS (
    SELECT run_id, model, tp, fp, fn, tn,
           CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS p1,
           CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS r1,
           CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0.0 END AS p0,
           CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS r0,
           CAST(tp + fn AS DOUBLE) AS n1, CAST(tn + fp AS DOUBLE) AS n0
    FROM counts
), f1s AS (
    SELECT *,
           CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0.0 END AS f1_1,
           CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0.0 END AS f1_0
    FROM rates
)
"""

WEIGHTED_F1_SQL = _CLEAN_SCORES + _PER_CLASS + """
SELECT run_id, model, (f1_1 * n1 + f1_0 * n0) / (n1 + n0) AS weighted_f1 FROM f1s
"""

WEIGHTED_PRECISION_SQL = _CLEAN_SCORES + _PER_CLASS + """
SELECT run_id, model, (p1 * n1 + p0 * n0) / (n1 + n0) AS weighted_precision FROM f1s
"""

WEIGHTED_RECALL_SQL = _CLEAN_SCORES + _PER_CLASS + """
SELECT run_id, model, (r1 * n1 + r0 * n0) / (n1 + n0) AS weighted_recall FROM f1s
"""

FRAUD_PRECISION_SQL = _CLEAN_SCORES + _PER_CLASS + """
SELECT run_id, model, p1 AS fraud_precision FROM f1s
"""

FRAUD_RECALL_SQL = _CLEAN_SCORES + _PER_CLASS + """
SELECT run_id, model, r1 AS fraud_recall FROM f1s
"""

THRESHOLD_COUNTS_SQL = _CLEAN_SCORES + """
SELECT run_id, model, score, CAST(pos + neg AS BIGINT) AS rows_at,
       CAST(tp_k AS BIGINT) AS tp, CAST(fp_k AS BIGINT) AS fp
FROM curve
"""

APPLY_THRESHOLD_SQL = """
SELECT score_id, run_id, model,
       CAST(probability >= 0.5 AS INTEGER) AS prediction,
       CAST(probability > 0.5 AS INTEGER) AS prediction_exclusive
FROM txn_scores
"""

FILTER_OUTCOME_SQL = _CLEAN_SCORES + """
SELECT score_id, run_id, model, label, probability,
       CASE WHEN label = 1 AND pred = 1 THEN 'tp' WHEN label = 0 AND pred = 1 THEN 'fp' ELSE 'fn' END
           AS outcome
FROM flagged WHERE pred = 1 OR label = 1
"""

THRESHOLD_SWEEP_SQL = _CLEAN_SCORES + """
, grid AS (SELECT k / 100.0 AS threshold FROM range(0, 101) t(k)),
totals AS (SELECT run_id, model, SUM(label) AS p_all, SUM(1 - label) AS n_all FROM clean GROUP BY run_id, model),
swept AS (
    SELECT t.run_id, t.model, g.threshold, t.p_all, t.n_all,
           CAST(COALESCE(SUM(c.label), 0) AS BIGINT) AS tp,
           CAST(COALESCE(SUM(1 - c.label), 0) AS BIGINT) AS fp
    FROM totals t CROSS JOIN grid g
    LEFT JOIN clean c ON c.run_id = t.run_id AND c.model = t.model AND c.probability >= g.threshold
    GROUP BY t.run_id, t.model, g.threshold, t.p_all, t.n_all
)
SELECT run_id, model, threshold, tp, fp, CAST(p_all - tp AS BIGINT) AS fn, CAST(n_all - fp AS BIGINT) AS tn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS fraud_precision,
       CASE WHEN p_all > 0 THEN tp / p_all ELSE 0.0 END AS fraud_recall
FROM swept
"""

EVALUATE_SCORES_SQL = _CLEAN_SCORES + _PER_CLASS + """
, areas AS (
    SELECT run_id, model,
           CASE WHEN MAX(p_all) > 0 AND MAX(n_all) > 0
                THEN SUM(pos * (n_all - fp_k + neg / 2.0)) / (MAX(p_all) * MAX(n_all)) END AS auc_roc,
           CASE WHEN MAX(p_all) > 0 AND MAX(n_all) > 0 THEN SUM((r - r_prev) * (p + p_prev) / 2.0) END AS auc_pr,
           CASE WHEN MAX(p_all) > 0 AND MAX(n_all) > 0 THEN SUM((r - r_prev) * p) END AS average_precision
    FROM steps GROUP BY run_id, model
)
SELECT f.run_id, f.model, a.auc_roc, a.auc_pr, a.average_precision,
       (f1_1 * n1 + f1_0 * n0) / (n1 + n0) AS f1,
       (p1 * n1 + p0 * n0) / (n1 + n0) AS precision,
       (r1 * n1 + r0 * n0) / (n1 + n0) AS recall,
       p1 AS fraud_precision, r1 AS fraud_recall, tp, fp, fn, tn
FROM f1s f JOIN areas a ON a.run_id = f.run_id AND a.model = f.model
"""

COMPARE_MODEL_PAIRS_SQL = _CLEAN_SCORES + """
, shares AS (
    SELECT c.run_id, c.model, c.label,
           CASE WHEN c.label = 1 THEN (k.n_all - k.fp_k + k.neg / 2.0) / k.n_all
                ELSE (k.tp_k - k.pos / 2.0) / k.p_all END AS share
    FROM clean c JOIN curve k ON c.run_id = k.run_id AND c.model = k.model AND c.probability = k.score
),
areas AS (
    SELECT run_id, model, AVG(share) FILTER (label = 1) AS auc,
           VAR_SAMP(share) FILTER (label = 1) / COUNT(*) FILTER (label = 1)
           + VAR_SAMP(share) FILTER (label = 0) / COUNT(*) FILTER (label = 0) AS variance
    FROM shares GROUP BY run_id, model
)
SELECT a.run_id, a.model AS model_a, b.model AS model_b, a.auc - b.auc AS auc_difference,
       SQRT(a.variance + b.variance) AS std_error,
       a.auc - b.auc - 1.96 * SQRT(a.variance + b.variance) AS low,
       a.auc - b.auc + 1.96 * SQRT(a.variance + b.variance) AS high
FROM areas a JOIN areas b ON a.run_id = b.run_id AND a.model < b.model
"""
