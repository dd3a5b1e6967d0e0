"""Tuning and backtesting with few trees, and training that is the same on any number of cores."""

from __future__ import annotations

import threading
from contextlib import ExitStack

from pyspark.sql import functions as F

from fraudscope.operators import models
from fraudscope.plans import training


def test_partitions_grow_with_the_rows():
    counts = [models.training_partitions(n) for n in (0, 1, 10_000, 10**6, 10**9, 10**12)]
    assert counts == sorted(counts) and counts[0] == 1 and counts[-1] > 100 * counts[-3]


def test_a_forest_sends_few_counts_and_keeps_its_nodes(spark):
    assert models.training_partitions(10**7) < 4 * models.training_partitions(10**6)
    assert models.training_partitions(10**7) < 80  # each sends the counts of every node
    assert models.random_forest().getCacheNodeIds() and models.subsampled_forest().getCacheNodeIds()


def test_jobs_run_at_the_same_time_and_keep_their_order(spark):
    meet = threading.Barrier(3, timeout=60)

    def job(i: int) -> int:
        meet.wait()
        return spark.range(i).count()

    assert models.together(spark, job, [3, 1, 2], most=3) == [3, 1, 2]


def test_all_models_score_a_row_in_one_pass(spark, small_dir):
    with ExitStack() as kept:
        train, test = training._main_rows(spark, small_dir, kept=kept)
        chains = models.fit_shared(train, models.cluster_preprocessing(), {
            "lr": models.logistic_regression(5), "tree": models.decision_tree(3)})
    columns = ["trans_num", "label", "probability", "prediction"]
    each = models.score_each(chains, test)
    assert each._jdf.queryExecution().optimizedPlan().toString().count("merch_zipcode#") == 1  # the table is read once
    for name, chain in chains.items():
        mine, alone = each.where(F.col("model") == name).select(columns), models.score(chain, test).select(columns)
        assert mine.count() == alone.count() > 0 and mine.exceptAll(alone).isEmpty()
