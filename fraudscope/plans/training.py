"""Jobs that fit, score, save and explain the classifiers, and the whole
training jobs end to end.

Fits are MLlib estimators (distributed aggregates per optimizer iteration or
per tree level) or the data-parallel network trainer; only model parameters
and metric rows reach the driver. Each job writes its files under a fresh
folder of the shared checkpoint root unless the caller names one.
"""

from __future__ import annotations

import logging
from contextlib import ExitStack

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ..operators import balance, models, neural
from ..operators.encoding import complete_features
from ..operators.features import engineer_features, usable_rows
from ..plans import experiments
from ..plans.transactions import scale_population, scale_sample
from ..session import fresh_dir
from ..sources.tables import read_card_txns
from ..spec import FEATURES, NUMERIC

log = logging.getLogger(__name__)

KEY = "trans_num"
SCORE_COLUMNS = (KEY, "label", "probability", "prediction")


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_card_txns(spark, folder)


# ---- linear models on a whole prepared matrix ------------------------------------

def _weighted_vectors(rows: DataFrame, nan_as_zero: bool = False) -> DataFrame:
    """Prepared array rows as MLlib vectors with balanced class weights over all of them."""
    w0, w1 = balance.balanced_weights(rows)
    x = F.col("features")
    if nan_as_zero:
        x = F.transform(x, lambda v: F.when(F.isnan(v), F.lit(0.0)).otherwise(v))
    return rows.select(array_to_vector(x).alias("features"), F.col("label").cast("double").alias("label"),
                       F.when(F.col("label") == 1, F.lit(w1)).otherwise(F.lit(w0)).alias("classWeight"))


def logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Class-weighted logistic regression (L2 0.01, penalty on standardized
    coefficients) on the sample-scaled matrix; intercept and coefficients."""
    data = _weighted_vectors(scale_sample(spark, folder))
    est = models.logistic_regression(100, 0.01, standardization=True).setTol(1e-12)
    return models.coefficients(spark, est.fit(data))


def ridge_glm(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge binomial GLM (lambda 0.01) on the population-scaled matrix, a
    missing value counting as its fitted mean (0 once scaled)."""
    data = _weighted_vectors(scale_population(spark, folder), nan_as_zero=True)
    return models.coefficients(spark, models.ridge_glm().fit(data))


# ---- trees and forests scored on held-out rows ------------------------------------

def _main_rows(spark: SparkSession, folder: str, seed: int = 42,
               kept: ExitStack | None = None) -> tuple[DataFrame, DataFrame]:
    """Train (with class weights) and test rows of the cluster job's stratified split,
    rows with a missing numeric feature left out.

    Weights, row count and fit all read the features. With ``kept`` they are derived
    once and held until it closes.
    """
    split = experiments.prepare_main(_raw(spark, folder), seed)
    rows = split.filter(complete_features(split, NUMERIC))
    if kept is not None:
        kept.callback(rows.persist().unpersist)
    train = rows.filter(F.col("split") == "train")
    weights = balance.balanced_weights(train)
    return balance.attach_weights(train, weights, split_col=None), rows.filter(F.col("split") == "test")


def _local_rows(spark: SparkSession, folder: str, seed: int = 42,
                kept: ExitStack | None = None) -> tuple[DataFrame, DataFrame]:
    """Train (with class weights) and test rows of the exact stratified split; ``kept`` as in ``_main_rows``."""
    split, _ = experiments.prepare_local(_raw(spark, folder), seed, kept)
    train = split.filter(F.col("split") == "train")
    weights = balance.balanced_weights(train)
    return balance.attach_weights(train, weights, split_col=None), split.filter(F.col("split") == "test")


def _fit_and_score(train: DataFrame, test: DataFrame, prep: list, classifier, inclusive: bool) -> DataFrame:
    chain = models.fit_chain(train, prep, classifier)
    return models.score(chain, test, inclusive=inclusive).select(*SCORE_COLUMNS)


def decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """A class-weighted Gini tree (depth 10, 64 bins) scored on the test rows."""
    with ExitStack() as kept:
        train, test = _main_rows(spark, folder, kept=kept)
        return _fit_and_score(train, test, models.cluster_preprocessing(), models.decision_tree(), False)


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """A class-weighted forest of 100 trees (depth 10, 64 bins, square-root subsets)."""
    with ExitStack() as kept:
        train, test = _main_rows(spark, folder, kept=kept)
        return _fit_and_score(train, test, models.cluster_preprocessing(), models.random_forest(), False)


def single_tree_forest(spark: SparkSession, folder: str) -> DataFrame:
    """One tree on every training row and every feature, local preprocessing."""
    with ExitStack() as kept:
        train, test = _local_rows(spark, folder, kept=kept)
        return _fit_and_score(train, test, models.local_preprocessing(), models.single_tree_forest(), True)


def subsampled_forest(spark: SparkSession, folder: str) -> DataFrame:
    """100 trees on 63.2% of rows without replacement, 3 features per split."""
    with ExitStack() as kept:
        train, test = _local_rows(spark, folder, kept=kept)
        return _fit_and_score(train, test, models.local_preprocessing(), models.subsampled_forest(), True)


def fit_model_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Fit indexers, assembler, scaler and a logistic regression as one model on
    the training rows and score the test rows with it."""
    with ExitStack() as kept:
        train, test = _main_rows(spark, folder, kept=kept)
        return _fit_and_score(train, test, models.cluster_preprocessing(), models.logistic_regression(), False)


# ---- networks ------------------------------------------------------------------------

def _networks(spark: SparkSession, folder: str, names: tuple[str, ...], seed: int = 42):
    with ExitStack() as kept:
        rows, _, _ = experiments.prepare_network_rows(_raw(spark, folder), seed, kept=kept)
        rows = rows.persist()
        weights = balance.balanced_weights(rows.filter(F.col("split") == "train"))
    try:
        specs = [s for s in experiments.network_specs(seed=seed) if s.name in names]
        nets = [neural.train_network(rows, spec, weights, label="label") for spec in specs]
    finally:
        rows.unpersist()
    return rows, nets


def _network_scores(spark: SparkSession, folder: str, name: str) -> DataFrame:
    rows, nets = _networks(spark, folder, (name,))
    test = rows.filter(F.col("split") == "test")
    return neural.score_network(nets[0], test).select(*SCORE_COLUMNS)


def neural_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """A sigmoid unit trained with Adam on class-weighted cross-entropy, early stopped."""
    return _network_scores(spark, folder, "net_logistic")


def mlp_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """The 128-64 ReLU network with 0.2 dropout, trained as the sigmoid unit."""
    return _network_scores(spark, folder, "net_mlp")


def training_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per-epoch losses, areas, precision and recall of both networks while they train."""
    _, nets = _networks(spark, folder, ("net_logistic", "net_mlp"))
    return neural.history_frame(spark, nets)


# ---- the main job's models: scoring, saving, importances ------------------------------

def _baseline_models(spark: SparkSession, folder: str, seed: int = 42) -> dict[str, PipelineModel]:
    with ExitStack() as kept:
        train, _ = _main_rows(spark, folder, seed, kept=kept)
        return models.fit_shared(train, models.cluster_preprocessing(), {
            "logistic_regression": models.logistic_regression(),
            "decision_tree": models.decision_tree(seed=seed),
            "random_forest": models.random_forest(seed=seed),
        })


def _usable_features(spark: SparkSession, folder: str) -> DataFrame:
    feats = usable_rows(engineer_features(_raw(spark, folder)), "label")
    return feats.filter(complete_features(feats, NUMERIC))


def batch_score(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable transaction scored by each of the main job's three models."""
    scored = models.score_each(_baseline_models(spark, folder), _usable_features(spark, folder))
    return scored.select("model", *SCORE_COLUMNS)


def alert_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """What drove each alert of the main job's logistic regression, one row per flagged transaction.

    Investigators and cardholders can be told why a transaction was stopped.
    """
    with ExitStack() as kept:
        train, _ = _main_rows(spark, folder, kept=kept)
        chain = models.fit_chain(train, models.cluster_preprocessing(), models.logistic_regression())
    alerts = models.score(chain, _usable_features(spark, folder)).where("prediction = 1").dropDuplicates([KEY])
    return models.explain_scores(chain, alerts).select(KEY, "probability", "intercept", "contributions", "reasons")


def save_model(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Save the main job's models with their preprocessing (overwriting), reload
    them and score the usable rows with the reloaded copies.

    ``same`` tells whether the reloaded model gives exactly the fitted model's
    probability for the row. All models score a row in the same pass, so its
    features are derived once.
    """
    out = out or fresh_dir(spark, "models")
    rows, found = _usable_features(spark, folder), []
    for i, (name, chain) in enumerate(_baseline_models(spark, folder).items()):
        models.save_model(chain, f"{out}/{name}", overwrite=True)
        rows = models.score(chain, rows).drop("prediction").withColumnRenamed("probability", f"_fitted{i}")
        rows = models.score(models.load_model(f"{out}/{name}"), rows).withColumnsRenamed({
            "probability": f"_probability{i}", "prediction": f"_prediction{i}"})
        p = F.col(f"_probability{i}")
        found.append(F.struct(F.lit(name).alias("model"), p.alias("probability"), F.col(f"_prediction{i}").alias("prediction"),
                              (p == F.col(f"_fitted{i}")).alias("same"), F.lit(f"{out}/{name}").alias("path")))
    return rows.select(KEY, "label", F.inline(F.array(*found))).select("model", *SCORE_COLUMNS, "same", "path")


def forest_importances(spark: SparkSession, folder: str) -> DataFrame:
    """The main job's forest importances with feature names and rank, highest first."""
    with ExitStack() as kept:
        train, _ = _main_rows(spark, folder, kept=kept)
        chain = models.fit_chain(train, models.cluster_preprocessing(), models.random_forest())
    return models.feature_importances(spark, chain, FEATURES)


# ---- whole jobs ----------------------------------------------------------------------

def baseline_experiment(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The main job end to end; returns its three-row comparison summary."""
    out = out or fresh_dir(spark, "baseline")
    return experiments.baseline_experiment(_raw(spark, folder), out).summary


def sampled_experiment(spark: SparkSession, folder: str) -> DataFrame:
    """The smoke job on about 10,000 sampled rows; writes nothing."""
    result = experiments.sampled_experiment(_raw(spark, folder))
    for r in result.importances.collect():
        log.warning("forest feature %d: %s (%.4f)", r["rank"], r["feature"], r["importance"])
    return result.summary


def glm_forest_experiment(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The GLM job end to end; returns one metrics row per model."""
    out = out or fresh_dir(spark, "glm_forest")
    return experiments.glm_forest_experiment(_raw(spark, folder), out).summary


def neural_experiment(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The network job end to end; returns one metrics row per network."""
    out = out or fresh_dir(spark, "neural")
    return experiments.neural_experiment(_raw(spark, folder), out).summary


RESTART_SCHEMA = StructType([StructField("model", StringType())] + [
    StructField(c, DoubleType()) for c in
    ("auc_roc", "auc_pr", "f1", "precision", "recall", "fraud_precision", "fraud_recall")])


def restart_experiment(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the main job twice into one output folder, as a restart after a stop
    does, and return the summary the folder holds afterwards.

    The second run replaces the first run's models, summary and importances;
    the summary read back has one row per model, never two.
    """
    out = out or fresh_dir(spark, "restart")
    raw = _raw(spark, folder)
    experiments.baseline_experiment(raw, out)
    experiments.baseline_experiment(raw, out)
    back = spark.read.option("header", True).schema(RESTART_SCHEMA).csv(f"{out}/metrics")
    for name in ("logistic_regression", "decision_tree", "random_forest"):
        models.load_model(f"{out}/models/{name}")
    return back
