"""Jobs over what training runs leave behind: metric reports, importances,
epoch histories, and the CSV files the runs publish.

These tables hold one row per (run, model) or per (run, model, feature), so
each group is small; the work is still done by Spark so that the number of
runs can grow without bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from ..operators import reports
from ..session import fresh_dir
from ..sources import sinks
from ..sources.schema import METRIC_REPORT_SCHEMA


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _reports(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(METRIC_REPORT_SCHEMA).parquet(f"{folder.rstrip('/')}/metric_reports.parquet")


def latest_metric_reports(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge the reports into a report table keyed by (run, model); the latest report wins.

    ``table`` is the report table to merge into. It holds one folder per
    version (``version=<n>``); a merge reads the newest version, unions the
    incoming reports, keeps the latest per (run, model) and writes version
    n + 1. Nothing is deleted, so a failed merge leaves the last good version
    in place and readers of an older version are never disturbed. A folder that
    a failed merge left without rows is filled by the next one.
    """
    root = (table or fresh_dir(spark, "metric_reports")).rstrip("/")
    existing, version = None, 0
    try:
        versions = spark.read.schema(METRIC_REPORT_SCHEMA).parquet(root)
    except AnalysisException:  # no table yet: the first merge creates version 1
        versions = None
    if versions is not None and "version" in versions.columns:
        version = versions.agg(F.max("version")).first()[0] or 0
        existing = versions.filter(F.col("version") == version).drop("version")
    merged = reports.upsert_reports(existing, _reports(spark, folder))
    target = f"{root}/version={version + 1}"
    merged.write.mode("append").parquet(target)
    return spark.read.schema(METRIC_REPORT_SCHEMA).parquet(target)


def framework_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Per model: runs reporting it and the mean of each metric over their latest reports."""
    return reports.framework_comparison(reports.latest_reports(_reports(spark, folder)))


def metrics_table(spark: SparkSession, folder: str) -> DataFrame:
    """All reports in one comparison schema, model first, areas named by meaning."""
    return reports.metrics_table(_reports(spark, folder))


SUMMARY_SCHEMA = StructType([StructField(c, StringType() if c == "model" else DoubleType()) for c in (
    "model", "auc_roc", "auc_pr", "f1", "precision", "recall", "fraud_precision", "fraud_recall")])

MODEL_METRICS_SCHEMA = StructType([
    *[StructField(c, DoubleType()) for c in ("auc_roc", "auc_pr", "fraud_precision", "fraud_recall")],
    *[StructField(c, LongType()) for c in ("tp", "fp", "fn")],
])

IMPORTANCE_FILE_SCHEMA = StructType([
    StructField("position", IntegerType()), StructField("feature", StringType()),
    StructField("importance", DoubleType()), StructField("rank", IntegerType()),
])


def _with_partition_keys(df: DataFrame, model_dir: bool) -> DataFrame:
    """Typed run_id (and model) from the partition folders of a written table."""
    cols = [F.col("run_id").cast("bigint").alias("run_id")]
    if model_dir:
        cols.append(F.col("model").cast("string").alias("model"))
    return df.select(*cols, *[c for c in df.columns if c not in ("run_id", "model")])


def write_summary(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write each run's latest cluster-model reports as one headed CSV per run folder.

    Returns the summaries as read back from the files.
    """
    out = out or fresh_dir(spark, "summary")
    latest = reports.latest_reports(_reports(spark, folder).filter(F.col("framework") == "cluster"))
    sinks.write_summary(latest, out, per="run_id")
    back = (spark.read.option("header", True).option("basePath", out)
            .option("partitionColumnTypeInference", False).schema(
                StructType([*SUMMARY_SCHEMA.fields, StructField("run_id", StringType())])).csv(out))
    return back.select(F.col("run_id").cast("bigint").alias("run_id"), *SUMMARY_SCHEMA.fieldNames())


def write_model_metrics(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the local jobs' latest reports as one metrics CSV per (run, model).

    Only the (run, model) folders being written are replaced.
    """
    out = out or fresh_dir(spark, "model_metrics")
    latest = reports.latest_reports(
        _reports(spark, folder).filter(F.col("framework").isin("local_glm", "local_net")))
    sinks.write_model_metrics(latest, out)
    schema = StructType([*MODEL_METRICS_SCHEMA.fields, StructField("run_id", StringType()),
                         StructField("model", StringType())])
    back = spark.read.option("header", True).schema(schema).csv(out)
    return back.select(F.col("run_id").cast("bigint").alias("run_id"), "model",
                       *MODEL_METRICS_SCHEMA.fieldNames())


FOREST_MODELS = ("random_forest", "subsampled_forest")


def write_importances(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write each forest's importance table, highest first, one CSV per (run, model)."""
    out = out or fresh_dir(spark, "importances")
    imp = _table(spark, folder, "model_importances").filter(F.col("model").isin(*FOREST_MODELS))
    ranked = reports.rank_features(imp).select("run_id", "model", "position", "feature", "importance", "rank")
    sinks.write_importances(ranked, out)
    schema = StructType([*IMPORTANCE_FILE_SCHEMA.fields, StructField("run_id", StringType()),
                         StructField("model", StringType())])
    back = spark.read.option("header", True).schema(schema).csv(out)
    return back.select(F.col("run_id").cast("bigint").alias("run_id"), "model", "feature",
                       "importance", "rank")


def variable_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Relative importance, share of the model's maximum and of its total, per feature."""
    return reports.variable_importance(_table(spark, folder, "model_importances"))


def rank_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each tree model's features ranked by importance, ties by feature order."""
    return reports.rank_features(_table(spark, folder, "model_importances")).select(
        "run_id", "model", "position", "feature", "importance", "rank")


def top_features(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most important features of each tree model."""
    return reports.top_features(_table(spark, folder, "model_importances"), k).select(
        "run_id", "model", "rank", "feature", "importance")


def early_stopping(spark: SparkSession, folder: str, patience: int = 3) -> DataFrame:
    """The networks' stopping rule applied to logged histories: stop and best epochs."""
    return reports.early_stopping(_table(spark, folder, "epoch_history"), patience)


# ---- reference SQL ----------------------------------------------------------------------
# The same results stated directly in SQL (DuckDB dialect), used by the tests.

LATEST_METRIC_REPORTS_SQL = """
SELECT DISTINCT run_id, model, framework, reported_at, auc_roc, auc_pr, f1, precision, recall,
       fraud_precision, fraud_recall, tp, fp, fn
FROM metric_reports
QUALIFY reported_at = MAX(reported_at) OVER (PARTITION BY run_id, model)
"""

FRAMEWORK_COMPARISON_SQL = """
WITH latest AS (""" + LATEST_METRIC_REPORTS_SQL + """)
SELECT model, MIN(framework) AS framework, COUNT(DISTINCT run_id) AS runs,
       AVG(auc_roc) AS mean_auc_roc, AVG(auc_pr) AS mean_auc_pr,
       AVG(fraud_precision) AS mean_fraud_precision, AVG(fraud_recall) AS mean_fraud_recall
FROM latest GROUP BY model
"""

RANK_FEATURES_SQL = """
SELECT run_id, model, position, feature, importance,
       CAST(ROW_NUMBER() OVER (PARTITION BY run_id, model ORDER BY importance DESC, position) AS INTEGER)
           AS rank
FROM model_importances
"""

TOP_FEATURES_SQL = """
SELECT run_id, model, rank, feature, importance FROM (""" + RANK_FEATURES_SQL + """) WHERE rank <= 10
"""

VARIABLE_IMPORTANCE_SQL = """
SELECT run_id, model, feature, importance AS relative_importance,
       CASE WHEN MAX(importance) OVER g <> 0 THEN importance / MAX(importance) OVER g END
           AS scaled_importance,
       CASE WHEN SUM(importance) OVER g <> 0 THEN importance / SUM(importance) OVER g END AS percentage
FROM model_importances WINDOW g AS (PARTITION BY run_id, model)
"""

METRICS_TABLE_SQL = """
SELECT model, run_id, framework, reported_at, auc_roc,
       CASE WHEN framework = 'cluster' THEN auc_pr END AS auc_pr,
       CASE WHEN framework <> 'cluster' THEN auc_pr END AS average_precision,
       f1, precision, recall, fraud_precision, fraud_recall, tp, fp, fn
FROM metric_reports
"""

WRITE_SUMMARY_SQL = """
SELECT run_id, model, auc_roc, auc_pr, f1, precision, recall, fraud_precision, fraud_recall
FROM (""" + LATEST_METRIC_REPORTS_SQL + """) WHERE framework = 'cluster'
"""

WRITE_MODEL_METRICS_SQL = """
SELECT run_id, model, auc_roc, auc_pr, fraud_precision, fraud_recall, tp, fp, fn
FROM (""" + LATEST_METRIC_REPORTS_SQL + """) WHERE framework IN ('local_glm', 'local_net')
"""

WRITE_IMPORTANCES_SQL = """
SELECT run_id, model, feature, importance, rank
FROM (""" + RANK_FEATURES_SQL + """) WHERE model IN ('random_forest', 'subsampled_forest')
"""
