"""Splits, samples, alerts, saved models and rankings, each against a plain calculation."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter
from contextlib import ExitStack

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from fraudscope.operators import metrics, models, sampling
from fraudscope.operators.encoding import complete_features
from fraudscope.operators.features import engineer_features
from fraudscope.plans import experiments, training, transactions
from fraudscope.sources.tables import read_card_txns
from fraudscope.spec import NUMERIC
from helpers import duck


def test_exact_split_takes_the_smallest_draws(spark):
    # Made-up rows; a third of them are copies of one transaction, and so is the cut-off in one class.
    rows = [(f"k{i}", int(i % 9 == 0), i) for i in range(400)] + [("hot", 0, i % 2) for i in range(200)]
    df = spark.createDataFrame(rows, "trans_num string, label int, other int")
    for test in (0.1, 0.2, 0.5, 0.9):
        out, quotas = sampling.exact_stratified_split(df, test=test)
        found = out.withColumn("u", sampling.uniform("exact:42", "trans_num")).collect()
        assert Counter((r.trans_num, r.label, r.other) for r in found) == Counter(rows)
        for label in (0, 1):
            mine = sorted((r.u, r.split) for r in found if r.label == label)
            taken = [u for u, split in mine if split == "test"]
            assert len(taken) == quotas[label] and taken == [u for u, _ in mine[:len(taken)]]
        held = sampling.validation_holdout(out).groupBy("split").count().collect()
        train = len(rows) - math.ceil(test * len(rows) - 1e-9)
        assert {r.split: r["count"] for r in held} == {
            "test": len(rows) - train, "validation": int(0.2 * train), "train": train - int(0.2 * train)}


def test_split_of_an_empty_table(spark):
    out, quotas = sampling.exact_stratified_split(spark.createDataFrame([], "trans_num string, label int"))
    assert quotas == {0: 0, 1: 0} and sampling.validation_holdout(out).count() == 0


def test_random_split_and_sample_keep_their_shares(spark):
    df = spark.range(20_000).select(F.col("id").cast("string").alias("trans_num"))
    split = {r.split: r["count"] for r in sampling.random_split(df.union(df)).groupBy("split").count().collect()}
    assert split["test"] + split["train"] == 40_000 and abs(split["test"] - 8_000) < 500
    assert sampling.random_split(df.union(df)).distinct().count() == 20_000  # copies share a side
    sample = sampling.sample_to_size(df, 2_000)
    assert abs(sample.count() - 2_000) < 250 and sampling.sample_to_size(df, 30_000).count() == 20_000
    assert sample.exceptAll(sampling.sample_to_size(df.repartition(5), 2_000)).isEmpty()


def test_feature_array_and_row_counts(spark, table_dirs):
    for folder in table_dirs:
        usable = duck(folder, "SELECT trans_num, is_fraud, amt FROM card_txns WHERE is_fraud IN (0, 1)")
        got = transactions.feature_array(spark, folder).toPandas()
        assert Counter(zip(got.trans_num, got.label)) == Counter(zip(usable.trans_num, usable.is_fraud.astype(float)))
        amounts = usable.amt.to_numpy(float)
        scaled = (amounts - np.nanmean(amounts)) / np.nanstd(amounts)
        assert np.allclose(np.sort([x[0] for x in got.features]), np.sort(scaled), atol=1e-5, equal_nan=True)


def test_features_and_their_filter_read_each_time_once(spark, small_dir):
    features = engineer_features(read_card_txns(spark, small_dir))
    complete = features.filter(complete_features(features, NUMERIC))
    plan = complete._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE(trans_date_trans_time") == 1 and plan.count("RLIKE(dob") == 1


def test_logistic_regression_reaches_the_minimum(spark):
    # Made-up rows; the penalised loss must be flat at the fitted coefficients.
    dice = np.random.default_rng(4)
    x = dice.normal(size=(400, 2))
    y = (x @ [1.5, -0.7] + dice.normal(size=400) > 0.4).astype(float)
    w = np.where(y == 1, 2.0, 0.5)
    df = spark.createDataFrame([([float(v) for v in a], float(b), float(c)) for a, b, c in zip(x, y, w)],
                               "x array<double>, label double, classWeight double")
    model = models.ridge_glm().fit(df.withColumn("features", array_to_vector("x")))
    coefficients = model.coefficients.toArray()
    wrong = w * (1 / (1 + np.exp(-(x @ coefficients + model.intercept))) - y) / w.sum()
    assert np.allclose(x.T @ wrong + 0.01 * coefficients, 0, atol=1e-5) and abs(wrong.sum()) < 1e-5


def test_alerts_add_up_and_name_their_reasons(spark, small_dir):
    rows = training.alert_reasons(spark, small_dir).collect()
    assert rows and len({r.trans_num for r in rows}) == len(rows) and len({r.intercept for r in rows}) == 1
    for r in rows:
        assert r.probability > 0.5
        assert abs(r.probability - 1 / (1 + math.exp(-(r.intercept + sum(r.contributions))))) < 1e-9
        best = sorted(zip(r.contributions, models.REASONS), key=lambda c: -c[0])
        assert r.reasons == [name for value, name in best[:3] if value > 0]


def test_saved_chain_scores_alike(spark, small_dir, tmp_path):
    train, test = training._main_rows(spark, small_dir)
    chains = models.fit_shared(train, models.cluster_preprocessing(), {
        "tree": models.decision_tree(depth=4), "forest": models.random_forest(trees=3, depth=4),
        "single": models.single_tree_forest(depth=4), "subsampled": models.subsampled_forest(trees=3, depth=4)})
    for name, chain in chains.items():
        models.save_model(chain, f"{tmp_path}/{name}")
        scored = models.score(chain, test).select("trans_num", "label", "probability", "prediction")
        again = models.score(models.load_model(f"{tmp_path}/{name}"), test).select(*scored.columns)
        assert scored.exceptAll(again).isEmpty() and scored.count() == test.count()
        learned = metrics.clean_scores(models.score(chain, train), None).withColumn("model", F.lit(name))
        area = metrics.score_report(learned, ["model"]).first()
        assert area.auc_roc > 0.6
        importances = models.feature_importances(spark, chain).collect()
        assert abs(sum(r.importance for r in importances) - 1) < 1e-9 and sorted(r["rank"] for r in importances) == list(range(1, 14))


def test_ranking_variance_of_eight_rows_and_of_random_rows(spark):
    eight = [(1, 0.9), (0, 0.8), (1, 0.8), (0, 0.6), (1, 0.5), (0, 0.3), (0, 0.3), (0, 0.1)]
    dice = random.Random(3)
    many = [(int(dice.random() < 0.3), round(dice.random(), 1)) for _ in range(300)]
    for rows in (eight, many):
        df = spark.createDataFrame([("m", *r) for r in rows], "model string, label int, probability double")
        got = metrics.ranking_variance(df, ["model"]).first()
        pos, neg = ([p for y, p in rows if y == label] for label in (1, 0))
        of_pos = [statistics.mean((p > n) + (p == n) / 2 for n in neg) for p in pos]
        of_neg = [statistics.mean((p > n) + (p == n) / 2 for p in pos) for n in neg]
        want = statistics.variance(of_pos) / len(pos) + statistics.variance(of_neg) / len(neg)
        assert abs(got.auc_roc - statistics.mean(of_pos)) < 1e-12 and abs(got.variance - want) < 1e-12


def test_features_are_derived_once_for_a_split(spark, small_dir):
    with ExitStack() as kept:
        split, _ = experiments.prepare_local(read_card_txns(spark, small_dir), kept=kept)
        assert "InMemoryRelation" in split._jdf.queryExecution().withCachedData().toString()
        held = sorted(split.select("trans_num", "split").collect())
    assert held == sorted(split.select("trans_num", "split").collect())
