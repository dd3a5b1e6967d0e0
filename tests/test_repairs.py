"""Null categories, repeatable forests, long histories and report tables left by a failed merge."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fraudscope.operators import encoding, models
from fraudscope.operators import reports as report_operators
from fraudscope.plans import reports


def test_null_takes_the_size_of_its_own_vocabulary(spark, tmp_path):
    rows = [("x", "a", "p"), ("x", "b", "q"), ("x", "c", "q"), (None, "d", "r")]
    df = spark.createDataFrame(rows, "narrow string, wide string, middle string")
    cols = ["narrow", "wide", "middle"]
    model = encoding.FrequencyIndexer(inputCols=cols, outputCols=[f"{c}_idx" for c in cols]).fit(df)
    model.write().save(f"{tmp_path}/model")
    for fitted in (model, encoding.VocabularyModel.load(f"{tmp_path}/model")):
        row = fitted.transform(df).where("narrow IS NULL").first()
        assert (row.narrow_idx, row.wide_idx, row.middle_idx) == (1.0, 3.0, 2.0)


def test_forest_does_not_depend_on_partitions(spark):
    rows = spark.range(3000).select(
        (F.col("id") % 7).cast("double").alias("a"), F.rand(3).alias("b"), F.col("id").alias("key")).withColumn(
        "label", ((F.col("a") + F.col("b") * 5) > 6).cast("double")).collect()
    scores = []
    for parts in (2, 9):
        df = spark.createDataFrame(rows, "a double, b double, key long, label double").repartition(parts)
        forest = models.random_forest(trees=5, depth=4, weight_col=None)
        model = models.fit_chain(df, [encoding.assembler(["a", "b"], "features")], forest)
        scores.append([tuple(r.probability) for r in model.transform(df).orderBy("key").collect()])
    assert scores[0] == scores[1]


def test_merge_fills_a_version_left_empty(spark, small_dir, tmp_path):
    table = f"{tmp_path}/reports"
    first = reports.latest_metric_reports(spark, small_dir, table).count()
    os.makedirs(f"{table}/version=2")
    assert reports.latest_metric_reports(spark, small_dir, table).count() == first


def test_stopping_rule_reads_every_epoch(spark):
    history = spark.range(1, 41).select(
        F.lit(1).alias("run_id"), F.lit("m").alias("model"), F.col("id").cast("int").alias("epoch"),
        (F.col("id") / 100).alias("val_auc_pr"))
    row = report_operators.early_stopping(history).first()
    assert (row.stop_epoch, row.best_epoch, row.epochs_logged) == (40, 40, 40)
