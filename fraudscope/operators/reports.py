"""Operators over the jobs' saved outputs: metric reports, importances, histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.schema import METRIC_REPORT_SCHEMA, METRICS_TABLE_SCHEMA

REPORT_COLUMNS = [f.name for f in METRIC_REPORT_SCHEMA.fields]


def latest_reports(reports: DataFrame, keys=("run_id", "model"), at: str = "reported_at") -> DataFrame:
    """Each (run, model)'s report with the greatest ``reported_at``, columns unchanged.

    ``max_by`` is a partial aggregate, so even a group holding most reports is
    combined map side; equal times are copies, so the pick among them is free.
    Null fields stay null: the whole latest row is kept, nothing is merged in.
    """
    others = [c for c in reports.columns if c not in keys]
    latest = reports.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(at)).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others]).select(*reports.columns)


def upsert_reports(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge incoming reports into a report table by (run_id, model), latest wins."""
    incoming = incoming.select(*REPORT_COLUMNS)
    merged = incoming if existing is None else existing.select(*REPORT_COLUMNS).unionByName(incoming)
    return latest_reports(merged)


def metrics_table(reports: DataFrame) -> DataFrame:
    """Every report in the comparison schema, model first.

    ``auc_pr`` is split by meaning: the cluster job's trapezoid area stays
    ``auc_pr``; the local jobs' value is average precision. Missing fields
    stay null.
    """
    cluster = F.col("framework") == "cluster"
    cols = {
        "auc_pr": F.when(cluster, F.col("auc_pr")),
        "average_precision": F.when(~cluster, F.col("auc_pr")),
    }
    out = reports.withColumns(cols)
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in METRICS_TABLE_SCHEMA.fields])


def framework_comparison(latest: DataFrame) -> DataFrame:
    """Per model: runs reporting it and the mean of each metric, nulls ignored."""
    return latest.groupBy("model").agg(
        F.first("framework", ignorenulls=True).alias("framework"),
        F.countDistinct("run_id").alias("runs"),
        F.avg("auc_roc").alias("mean_auc_roc"),
        F.avg("auc_pr").alias("mean_auc_pr"),
        F.avg("fraud_precision").alias("mean_fraud_precision"),
        F.avg("fraud_recall").alias("mean_fraud_recall"))


def rank_features(importances: DataFrame, group=("run_id", "model")) -> DataFrame:
    """rank = 1 + features of the same model with greater importance, or equal and earlier.

    A model has one row per feature, so each window holds a bounded number of
    rows whatever the table's size.
    """
    w = Window.partitionBy(*group).orderBy(F.col("importance").desc(), F.col("position").asc())
    return importances.withColumn("rank", F.row_number().over(w).cast("int"))


def top_features(importances: DataFrame, k: int = 10, group=("run_id", "model")) -> DataFrame:
    """The k highest-ranked features of each model (all of them when fewer)."""
    return rank_features(importances, group).filter(F.col("rank") <= k)


def variable_importance(importances: DataFrame, group=("run_id", "model")) -> DataFrame:
    """relative importance, its share of the group maximum and of the group sum."""
    w = Window.partitionBy(*group)
    mx, tot = F.max("importance").over(w), F.sum("importance").over(w)
    return importances.select(
        *group, "feature", F.col("importance").alias("relative_importance"),
        F.when(mx != 0, F.col("importance") / mx).alias("scaled_importance"),
        F.when(tot != 0, F.col("importance") / tot).alias("percentage"))


def early_stopping(history: DataFrame, patience: int = 3, metric: str = "val_auc_pr",
                   group=("run_id", "model")) -> DataFrame:
    """Where the stopping rule ends each run and which epoch it keeps.

    Epochs are walked in order; an epoch improves when its metric is strictly
    above the best so far (NaN and null never improve). The run stops at the
    first epoch where ``patience`` epochs in a row have not improved. A run
    logs at most the training budget of epochs, so its epochs are folded in
    one array per run.
    """
    epochs = history.dropDuplicates([*group, "epoch"])
    m = F.col(metric)
    clean = F.when(m.isNotNull() & ~F.isnan(m), m)
    per_run = epochs.groupBy(*group).agg(
        F.array_sort(F.collect_list(F.struct(F.col("epoch").alias("e"), clean.alias("v")))).alias("h"),
        F.count("*").cast("int").alias("epochs_logged"))
    first = F.col("h")[0]
    init = F.struct(first["v"].alias("best"), first["e"].alias("best_epoch"),
                    F.lit(0).alias("wait"), F.lit(None).cast("int").alias("stop"))

    def step(acc, x):
        running = acc["stop"].isNull()
        better = x["v"].isNotNull() & (acc["best"].isNull() | (x["v"] > acc["best"]))
        wait = F.when(better, F.lit(0)).otherwise(acc["wait"] + 1)
        return F.when(~running, acc).otherwise(F.struct(
            F.when(better, x["v"]).otherwise(acc["best"]).alias("best"),
            F.when(better, x["e"]).otherwise(acc["best_epoch"]).alias("best_epoch"),
            wait.alias("wait"),
            F.when(wait >= patience, x["e"]).alias("stop")))

    walked = per_run.select(*group, "epochs_logged", F.col("h"),
                            F.aggregate(F.slice("h", F.lit(2), F.size("h")), init, step).alias("s"))
    return walked.select(
        *group,
        F.coalesce(F.col("s.stop"), F.element_at("h", -1)["e"]).cast("int").alias("stop_epoch"),
        F.col("s.best_epoch").cast("int").alias("best_epoch"),
        F.col("s.best").cast("double").alias("best_val_auc_pr"),
        "epochs_logged")
