"""Forests grown from packed rows, against plain calculations and MLlib's own trees, on made-up rows."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector

from fraudscope.operators import models


def _rows(spark, n: int = 3000):
    dice = np.random.default_rng(5)
    x = dice.integers(0, 20, size=(n, 4)).astype(float)
    y = ((x[:, 0] > 12) & (x[:, 2] < 7) | (dice.random(n) < 0.05)).astype(float)
    data = [(a.tolist(), float(b), 3.0 if b else 0.5) for a, b in zip(x, y)]
    return spark.createDataFrame(data, "x array<double>, label double, classWeight double").withColumn("features", array_to_vector("x"))


def test_a_tree_on_every_row_and_feature_predicts_as_mllibs(spark):
    rows = _rows(spark).persist()
    mine = models.random_forest(1, 4, subset="all", bootstrap=False).fit(rows)
    tree = DecisionTreeClassifier(maxDepth=4, maxBins=64, weightCol="classWeight").fit(rows)
    mine, tree = ([r.prediction for r in m.transform(rows).orderBy("x", "label").collect()] for m in (mine, tree))
    assert mine == tree and len(set(mine)) == 2
