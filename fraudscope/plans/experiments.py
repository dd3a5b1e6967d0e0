"""The three training jobs and the smoke job, end to end.

Each job reads raw transactions, prepares features, splits, weights the rare
class, fits its models with one shared preprocessing fit, scores the test
rows and reports metrics. Only model parameters and metric rows reach the
driver; all row-level work stays in Spark.
"""

from __future__ import annotations

import logging
from contextlib import ExitStack
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from ..operators.balance import attach_weights, balanced_weights
from ..operators.encoding import complete_features
from ..operators.features import engineer_features, usable_rows
from ..operators.metrics import clean_scores, score_report
from ..operators.models import (cluster_preprocessing, decision_tree, feature_importances,
                                fit_shared, local_preprocessing, logistic_regression,
                                random_forest, ridge_glm, save_model, score,
                                single_tree_forest, subsampled_forest)
from ..operators.reports import variable_importance
from ..operators.neural import NetworkSpec, history_frame, score_network, train_network
from ..operators.sampling import (exact_stratified_split, random_split, sample_to_size,
                                  stratified_split, validation_holdout)
from ..sources.sinks import write_csv_file, write_model_metrics, write_partitioned_csv
from ..spec import NUMERIC

log = logging.getLogger(__name__)

SUMMARY_SCHEMA = StructType([StructField("model", StringType())] + [
    StructField(c, DoubleType()) for c in
    ("auc_roc", "auc_pr", "f1", "precision", "recall", "fraud_precision", "fraud_recall")])

SMOKE_SCHEMA = StructType([StructField("model", StringType())] + [
    StructField(c, DoubleType()) for c in ("auc_roc", "f1", "fraud_precision", "fraud_recall")] + [
    StructField(c, LongType()) for c in ("tp", "fp", "fn")])

LOCAL_SCHEMA = StructType([StructField("model", StringType())] + [
    StructField(c, DoubleType()) for c in ("auc_roc", "auc_pr", "fraud_precision", "fraud_recall")] + [
    StructField(c, LongType()) for c in ("tp", "fp", "fn")])


@dataclass
class ExperimentResult:
    """What a job returns: its comparison table and everything it fitted."""

    summary: DataFrame
    models: dict[str, PipelineModel]
    importances: DataFrame | None = None
    output: str | None = None
    counts: dict = field(default_factory=dict)


def _score_all(models: dict[str, PipelineModel], test: DataFrame, inclusive: bool) -> DataFrame:
    parts = [score(m, test, inclusive=inclusive).select(F.lit(name).alias("model"), "label", "probability",
                                                        "prediction")
             for name, m in models.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _report_rows(scored: DataFrame, inclusive: bool, cols: list[str], schema: StructType, order: list[str]):
    report = score_report(clean_scores(scored, key=None), ["model"],
                          rule="inclusive" if inclusive else "exclusive")
    rows = {r["model"]: r for r in report.collect()}
    data = []
    for name in order:
        r = rows.get(name)
        data.append(tuple([name] + [None if r is None else r[c] for c in cols]))
    spark = scored.sparkSession
    return spark.createDataFrame(data, schema)


def prepare_main(raw: DataFrame, seed: int = 42, label_type: str = "int") -> DataFrame:
    """Feature rows of the cluster job with usable labels and a stratified split."""
    feats = engineer_features(raw, keep=("_c0", "trans_num"), label_type=label_type)
    return stratified_split(usable_rows(feats, "label"), "label", 0.2, seed, key="trans_num")


def baseline_experiment(raw: DataFrame, out: str | None = None, seed: int = 42, trees: int = 100,
                        depth: int = 10, bins: int = 64, max_iter: int = 100) -> ExperimentResult:
    """The cluster job: logistic regression, one tree and a forest, class-weighted.

    Rows with a label other than 0 or 1 are excluded; each class is split
    80/20; rows with a missing numeric feature are left out of fit and
    scoring (their count is logged). Preprocessing is fitted once on training
    rows. With ``out``, the chains go to ``out/models/<name>``, the summary
    to ``out/metrics`` (one headed CSV) and the forest's importances to
    ``out/importances``, each replacing an earlier run's.
    """
    split = prepare_main(raw, seed).persist()
    try:
        ok = complete_features(split, NUMERIC)
        rows, left_out = split.filter(ok), split.filter(~ok).count()
        if left_out:
            log.warning("left out %d rows with missing numeric features", left_out)
        train = rows.filter(F.col("split") == "train")
        test = rows.filter(F.col("split") == "test")
        weights = balanced_weights(train)
        train_w = attach_weights(train, weights, split_col=None)
        models = fit_shared(train_w, cluster_preprocessing(), {
            "logistic_regression": logistic_regression(max_iter),
            "decision_tree": decision_tree(depth, bins, seed),
            "random_forest": random_forest(trees, depth, bins, seed),
        })
        scored = _score_all(models, test, inclusive=False).persist()
        try:
            cols = [f.name for f in SUMMARY_SCHEMA.fields[1:]]
            summary = _report_rows(scored, False, cols, SUMMARY_SCHEMA, list(models))
        finally:
            scored.unpersist()
    finally:
        split.unpersist()
    spark = raw.sparkSession
    importances = feature_importances(spark, models["random_forest"])
    if out:
        for name, m in models.items():
            save_model(m, f"{out}/models/{name}")
        write_csv_file(summary, f"{out}/metrics")
        write_csv_file(importances.orderBy("rank"), f"{out}/importances")
    return ExperimentResult(summary, models, importances, out,
                            {"left_out": left_out, "weights": weights})


def sampled_experiment(raw: DataFrame, n: int = 10_000, seed: int = 42) -> ExperimentResult:
    """The smoke job: about n sampled rows, an unstratified split, small models.

    Writes nothing. Weights use the guarded divisor max(n_class, 1).
    """
    sample = sample_to_size(raw, n, seed, key="trans_num")
    feats = usable_rows(engineer_features(sample, keep=("_c0", "trans_num"), label_type="double"), "label")
    split = random_split(feats, 0.2, seed, key="trans_num")
    rows = split.filter(complete_features(split, NUMERIC)).persist()
    try:
        train = rows.filter(F.col("split") == "train")
        test = rows.filter(F.col("split") == "test")
        weights = balanced_weights(train, guard=True)
        train_w = attach_weights(train, weights, split_col=None)
        models = fit_shared(train_w, cluster_preprocessing(), {
            "logistic_regression": logistic_regression(50),
            "decision_tree": decision_tree(8, 32, seed),
            "random_forest": random_forest(20, 8, 32, seed),
        })
        scored = _score_all(models, test, inclusive=False).persist()
        try:
            cols = [f.name for f in SMOKE_SCHEMA.fields[1:]]
            summary = _report_rows(scored, False, cols, SMOKE_SCHEMA, list(models))
        finally:
            scored.unpersist()
    finally:
        rows.unpersist()
    spark = raw.sparkSession
    importances = feature_importances(spark, models["random_forest"])
    top5 = importances.filter(F.col("rank") <= 5).orderBy("rank")
    return ExperimentResult(summary, models, top5, None, {"weights": weights})


def prepare_local(raw: DataFrame, seed: int = 42, kept: ExitStack | None = None) -> tuple[DataFrame, dict[int, int]]:
    """Feature rows of the single-machine jobs with an exact stratified split.

    Weekday counts from Monday and a missing age becomes 0. The split counts the
    rows several times and every fit reads them again: with ``kept`` their features
    are derived once and held until it closes.
    """
    feats = usable_rows(engineer_features(raw, weekday="monday", age_default=0, keep=("_c0", "trans_num")), "label")
    if kept is not None:
        kept.callback(feats.persist().unpersist)
    return exact_stratified_split(feats, "label", "trans_num", 0.2, seed)


def glm_forest_experiment(raw: DataFrame, out: str | None = None, seed: int = 42, trees: int = 100,
                          depth: int = 10, bins: int = 64, run_id: int = 0) -> ExperimentResult:
    """The GLM job: ridge GLM, one full-data tree and a subsampled forest.

    Alphabetical dictionaries (unseen -1) and population scaling are fitted on
    training rows; missing values become the fitted mean. Prediction is
    probability >= 0.5 and ``auc_pr`` is average precision. With ``out``:
    one metrics CSV per model under ``out/metrics`` (only that model's file is
    replaced), the forest's importance table under ``out/importances`` and
    each chain with its dictionaries and scaler under ``out/models``.
    """
    with ExitStack() as kept:
        split, quotas = prepare_local(raw, seed, kept)
        train = split.filter(F.col("split") == "train")
        test = split.filter(F.col("split") == "test")
        weights = balanced_weights(train)
        train_w = attach_weights(train, weights, split_col=None)
        models = fit_shared(train_w, local_preprocessing(fill_missing=True), {
            "glm": ridge_glm(),
            "single_tree_forest": single_tree_forest(depth, bins, seed),
            "subsampled_forest": subsampled_forest(trees, depth, bins, seed),
        })
        scored = _score_all(models, test, inclusive=True).persist()
        try:
            report = score_report(clean_scores(scored, key=None), ["model"], rule="inclusive")
            rows = {r["model"]: r for r in report.collect()}
        finally:
            scored.unpersist()
    spark = raw.sparkSession
    data = []
    for name in models:
        r = rows.get(name)
        vals = [None] * 7 if r is None else [r["auc_roc"], r["average_precision"], r["fraud_precision"],
                                             r["fraud_recall"], r["tp"], r["fp"], r["fn"]]
        data.append(tuple([name] + vals))
    summary = spark.createDataFrame(data, LOCAL_SCHEMA)
    imp = feature_importances(spark, models["subsampled_forest"]).withColumn("run_id", F.lit(run_id).cast("bigint"))
    table = variable_importance(imp.withColumn("model", F.lit("subsampled_forest")))
    if out:
        write_model_metrics(summary.withColumn("run_id", F.lit(run_id).cast("bigint")), f"{out}/metrics")
        write_partitioned_csv(table.withColumnRenamed("feature", "variable"), f"{out}/importances",
                              ["run_id", "model"], [F.col("relative_importance").desc()])
        for name, m in models.items():
            save_model(m, f"{out}/models/{name}")
    return ExperimentResult(summary, models, table, out, {"test_quotas": quotas, "weights": weights})


def network_specs(epochs: int = 20, batch: int = 4096, lr: float = 1e-3, seed: int = 42,
                  shards: int = 8) -> list[NetworkSpec]:
    """The logistic unit and the 128-64 network with 0.2 dropout."""
    return [NetworkSpec("net_logistic", (), 0.0, epochs, batch, lr, 3, seed, shards),
            NetworkSpec("net_mlp", (128, 64), 0.2, epochs, batch, lr, 3, seed, shards)]


def prepare_network_rows(raw: DataFrame, seed: int = 42, fill_missing: bool = True, kept: ExitStack | None = None):
    """Rows of the network job: exact split, validation holdout, fitted local
    preprocessing and single-precision feature arrays ``x``.

    ``kept`` holds what they are made from, as in ``prepare_local``.
    """
    split, quotas = prepare_local(raw, seed, kept)
    held = validation_holdout(split, "trans_num", 0.2, seed)
    train = held.filter(F.col("split") != "test")  # validation rows too, as in the GLM job
    prep = Pipeline(stages=local_preprocessing(fill_missing=fill_missing)).fit(train)
    rows = prep.transform(held).select("_c0", "trans_num", "label", "split",
                                       vector_to_array("features", "float32").alias("x"))
    return rows, prep, quotas


def neural_experiment(raw: DataFrame, out: str | None = None, seed: int = 42, epochs: int = 20,
                      batch: int = 4096, lr: float = 1e-3, shards: int = 8,
                      run_id: int = 0) -> ExperimentResult:
    """The network job: a logistic unit and a 128-64 MLP with early stopping.

    Preparation as the GLM job, then 20% of the training rows are held out
    for validation. Class weights apply to the training loss only. Each
    network has its own stopping state and keeps its best epoch. With ``out``:
    one metrics CSV per model under ``out/metrics``, each network with its
    preprocessing under ``out/models`` and the training history under
    ``out/history``.
    """
    with ExitStack() as kept:
        rows, prep, quotas = prepare_network_rows(raw, seed, kept=kept)
        rows = rows.persist()
        weights = balanced_weights(rows.filter(F.col("split") == "train"))
    spark = raw.sparkSession
    try:
        nets = [train_network(rows, spec, weights, label="label") for spec in
                network_specs(epochs, batch, lr, seed, shards)]
        test = rows.filter(F.col("split") == "test")
        parts = [score_network(n, test).select(F.lit(n.spec.name).alias("model"), "label",
                                               F.col("probability").cast("double").alias("probability"))
                 for n in nets]
        scored = parts[0].unionByName(parts[1]).persist()
        try:
            report = score_report(clean_scores(scored, key=None), ["model"], rule="inclusive")
            got = {r["model"]: r for r in report.collect()}
        finally:
            scored.unpersist()
    finally:
        rows.unpersist()
    data = []
    for n in nets:
        r = got.get(n.spec.name)
        vals = [None] * 7 if r is None else [r["auc_roc"], r["average_precision"], r["fraud_precision"],
                                             r["fraud_recall"], r["tp"], r["fp"], r["fn"]]
        data.append(tuple([n.spec.name] + vals))
    summary = spark.createDataFrame(data, LOCAL_SCHEMA)
    models = {n.spec.name: PipelineModel(stages=[*prep.stages, n.stage("features")]) for n in nets}
    history = history_frame(spark, nets)
    if out:
        write_model_metrics(summary.withColumn("run_id", F.lit(run_id).cast("bigint")), f"{out}/metrics")
        for name, m in models.items():
            save_model(m, f"{out}/models/{name}")
        write_csv_file(history.orderBy("model", "epoch"), f"{out}/history")
    return ExperimentResult(summary, models, None, out,
                            {"test_quotas": quotas, "weights": weights, "history": history,
                             "best_epochs": {n.spec.name: n.best_epoch for n in nets}, "networks": nets})
