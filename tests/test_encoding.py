"""Dictionaries, frequency indexes, class weights, splits and the stopping rule on
hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fraudscope.operators import balance, encoding, reports, sampling


def cats(spark, values):
    return spark.createDataFrame([(str(i), v, "food", "clerk") for i, v in enumerate(values)],
                                 "trans_num string, gender string, category string, job string")


def test_dictionary_code_point_order(spark):
    d = encoding.build_dictionary(cats(spark, ["M", "F", None, "f", "M"]))
    got = {r["value"]: r["idx"] for r in d.filter(F.col("column_name") == "gender").collect()}
    assert got == {"F": 0, "M": 1, "__MISSING__": 2, "f": 3}


def test_apply_dictionary_unknown_is_minus_one(spark):
    dictionary = spark.createDataFrame(
        [("gender", "F", 0), ("gender", "M", 1), ("category", "food", 0), ("job", "__MISSING__", 5)],
        "column_name string, value string, idx int")
    df = cats(spark, ["M", None, "m "])
    got = encoding.apply_dictionary(df, dictionary).orderBy("trans_num").collect()
    assert [r["gender_idx"] for r in got] == [1, -1, -1]
    assert [r["category_idx"] for r in got] == [0, 0, 0]
    assert [r["job_idx"] for r in got] == [-1, -1, -1]


def test_frequency_index_example(spark):
    got = encoding.index_by_frequency(cats(spark, ["b", "b", "c", "a", None])).orderBy("trans_num").collect()
    assert [r["gender_idx"] for r in got] == [0, 0, 2, 1, 3]


def test_class_weights_examples(spark):
    df = spark.createDataFrame([(1,)] * 2 + [(0,)] * 8 + [(None,), (3,)], "is_fraud int")
    got = {r["label"]: r for r in balance.class_weights(df.filter(F.col("is_fraud").isin(0, 1))).collect()}
    assert got[1]["weight"] == pytest.approx(2.5) and got[0]["weight"] == pytest.approx(0.625)
    only_neg = spark.createDataFrame([(0,)] * 10, "is_fraud int")
    got = {r["label"]: r for r in balance.class_weights(only_neg).collect()}
    assert got[1]["weight"] is None and got[1]["weight_guarded"] == pytest.approx(5.0)
    assert got[0]["weight_guarded"] == pytest.approx(0.5)


def test_class_balance_counts_invalid(spark):
    df = spark.createDataFrame([(1,), (0,), (0,), (None,), (2,)], "is_fraud int")
    r = balance.class_balance(df).first()
    assert (r["total"], r["positives"], r["negatives"], r["invalid"]) == (3, 1, 2, 2)
    assert r["pct_positive"] == pytest.approx(100 / 3)


def test_largest_remainder_quotas():
    assert sampling.largest_remainder_quotas({1: 10, 0: 90}) == {1: 2, 0: 18}
    q = sampling.largest_remainder_quotas({0: 7, 1: 4})
    assert sum(q.values()) == 3


def test_exact_split_quotas_and_repeated_keys(spark):
    # Made-up rows; key "dup" appears three times as re-sent copies.
    rows = [(f"k{i}", int(i < 10)) for i in range(100)] + [("dup", 0)] * 3
    df = spark.createDataFrame(rows, "trans_num string, label int")
    out, quotas = sampling.exact_stratified_split(df)
    counts = {(r["label"], r["split"]): r["count"] for r in out.groupBy("label", "split").count().collect()}
    assert out.count() == 103
    assert counts.get((1, "test"), 0) == quotas[1] and counts.get((0, "test"), 0) == quotas[0]
    assert quotas[0] + quotas[1] == 21
    again, _ = sampling.exact_stratified_split(df.repartition(7))
    key = ["trans_num", "label", "split"]
    assert sorted(map(tuple, out.select(*key).collect())) == sorted(map(tuple, again.select(*key).collect()))


def test_stratified_split_reproducible_across_partitionings(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("trans_num"),
                                  (F.col("id") % 50 == 0).cast("int").alias("label"))
    a = sampling.stratified_split(df).select("trans_num", "split")
    b = sampling.stratified_split(df.repartition(13)).select("trans_num", "split")
    assert a.exceptAll(b).count() == 0
    test = a.filter(F.col("split") == "test").count()
    assert 300 <= test <= 500


def test_early_stopping_example(spark):
    vals = [0.2, 0.5, 0.4, 0.5, 0.3, 0.9]
    rows = [(1, "net_mlp", e + 1, v) for e, v in enumerate(vals)] + [(1, "net_mlp", 2, 0.5)]
    df = spark.createDataFrame(rows, "run_id long, model string, epoch int, val_auc_pr double")
    r = reports.early_stopping(df, 3).first()
    assert (r["stop_epoch"], r["best_epoch"], r["best_val_auc_pr"], r["epochs_logged"]) == (5, 2, 0.5, 6)


def test_early_stopping_runs_to_last_epoch(spark):
    rows = [(1, "net_logistic", e, v) for e, v in [(1, 0.1), (2, float("nan")), (3, 0.2), (4, None), (5, 0.15)]]
    df = spark.createDataFrame(rows, "run_id long, model string, epoch int, val_auc_pr double")
    r = reports.early_stopping(df, 3).first()
    assert (r["stop_epoch"], r["best_epoch"], r["best_val_auc_pr"]) == (5, 3, 0.2)


def test_scale_sample_matches_numpy(spark, small_dir):
    import numpy as np
    from fraudscope.plans import transactions
    raw = transactions.assemble_features(spark, small_dir).toPandas()
    x = np.array(raw["features"].tolist(), dtype=float)
    complete = ~np.isnan(x).any(axis=1)
    xc = x[complete]
    sd = xc.std(axis=0, ddof=1)
    want = np.where(sd == 0, 0.0, (xc - xc.mean(axis=0)) / np.where(sd == 0, 1.0, sd))
    got = transactions.scale_sample(spark, small_dir).toPandas()
    assert len(got) == complete.sum()
    g = np.array(got["features"].tolist())
    # Rows come back in any order: compare each feature's scaled values as a sorted column.
    assert np.allclose(np.sort(g, axis=0), np.sort(want, axis=0), atol=1e-9)


def _stop_rule(values, patience=3):
    """The stopping rule written as a plain loop over (epoch, value) pairs in epoch order."""
    def ok(v):
        return v is not None and v == v
    best, best_epoch, wait, stop = values[0][1] if ok(values[0][1]) else None, values[0][0], 0, None
    for e, v in values[1:]:
        if ok(v) and (best is None or v > best):
            best, best_epoch, wait = v, e, 0
        else:
            wait += 1
            if wait >= patience:
                stop = e
                break
    return (stop if stop is not None else values[-1][0]), best_epoch, best


def test_early_stopping_matches_loop_on_logged_histories(spark, table_dirs):
    from fraudscope.plans import reports as report_jobs
    for folder in table_dirs:
        hist = spark.read.parquet(f"{folder}/epoch_history.parquet").dropDuplicates(
            ["run_id", "model", "epoch"]).toPandas()
        got = {(r["run_id"], r["model"]): r for r in report_jobs.early_stopping(spark, folder).collect()}
        for (run, model), g in hist.groupby(["run_id", "model"]):
            g = g.sort_values("epoch")
            vals = [(int(e), None if v is None else float(v)) for e, v in zip(g["epoch"], g["val_auc_pr"])]
            stop, best_epoch, best = _stop_rule(vals)
            r = got[(run, model)]
            assert (r["stop_epoch"], r["best_epoch"]) == (stop, best_epoch)
            assert (r["best_val_auc_pr"] is None and best is None) or r["best_val_auc_pr"] == best


def test_validation_holdout_laws(spark, small_dir):
    from fraudscope.plans import transactions
    exact = transactions.exact_stratified_split(spark, small_dir)
    held = transactions.validation_holdout(spark, small_dir)
    counts = {r["split"]: r["count"] for r in held.groupBy("split").count().collect()}
    train_before = exact.filter(F.col("split") == "train").count()
    assert counts["validation"] == int(0.2 * train_before)
    assert counts["train"] + counts["validation"] == train_before
    test_before = exact.filter(F.col("split") == "test").select("_c0", "trans_num")
    test_after = held.filter(F.col("split") == "test").select("_c0", "trans_num")
    assert test_before.exceptAll(test_after).count() == 0 and test_after.exceptAll(test_before).count() == 0


def test_frequency_indexer_matches_mllib(spark):
    from pyspark.ml.feature import StringIndexer
    # Made-up values: ties in count, accented and upper/lower case strings, nulls.
    values = ["b", "b", "a", "a", "Z", "é", "é", "e", None, "c", "c", "ß", None, "A"]
    df = cats(spark, values)
    cols = ["gender", "category", "job"]
    ours = encoding.frequency_indexer(cols).fit(df).transform(df)
    theirs = StringIndexer(inputCols=cols, outputCols=[f"{c}_ref" for c in cols],
                           handleInvalid="keep", stringOrderType="frequencyDesc").fit(df).transform(df)
    got = ours.join(theirs.select("trans_num", *[f"{c}_ref" for c in cols]), "trans_num").collect()
    assert len(got) == len(values)
    for r in got:
        for c in cols:
            assert r[f"{c}_idx"] == r[f"{c}_ref"]


@pytest.mark.parametrize("broadcast", ["10MB", "-1"])
def test_large_vocabulary_fits_saves_and_reloads(spark, tmp_path, broadcast):
    # Made-up values: more than a million different ones, one of them in a third of all rows.
    n = 1_100_000
    df = spark.range(3 * n // 2).select(F.when(F.col("id") < n, F.format_string("v%07d", "id"))
                                        .otherwise("v0000007").alias("job"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        model = encoding.FrequencyIndexer(inputCols=["job"], outputCols=["job_idx"]).fit(df)
        model.write().save(f"{tmp_path}/frequency")
        rows = spark.createDataFrame([("v0000007",), ("v0000000",), ("v0000008",), (None,), ("new",)], "job string")
        for fitted in (model, encoding.VocabularyModel.load(f"{tmp_path}/frequency")):
            got = {r.job: r.job_idx for r in fitted.transform(rows).collect()}
            assert got == {"v0000007": 0, "v0000000": 1, "v0000008": 8, None: n, "new": n}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_loaded_model_can_replace_its_own_folder(spark, tmp_path):
    df = cats(spark, ["b", "a", None])
    path = f"{tmp_path}/dictionary"
    encoding.DictionaryEncoder(inputCols=["gender"], outputCols=["g"]).fit(df).write().save(path)
    encoding.VocabularyModel.load(path).write().overwrite().save(path)
    got = encoding.VocabularyModel.load(path).transform(df).orderBy("trans_num").collect()
    assert [r.g for r in got] == [2, 1, 0]
