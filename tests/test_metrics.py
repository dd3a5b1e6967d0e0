"""Metric operators on small score sets, checked against worked examples and a
brute-force computation in plain Python."""

from __future__ import annotations

import random

import pytest

from fraudscope.operators import metrics

EIGHT = [(1, 0.9), (0, 0.8), (1, 0.8), (0, 0.6), (1, 0.5), (0, 0.3), (0, 0.3), (0, 0.1)]


def score_frame(spark, rows, model="net_mlp", run_id=1):
    data = [(i, run_id, model, y, p) for i, (y, p) in enumerate(rows)]
    return spark.createDataFrame(data, "score_id long, run_id long, model string, label int, probability double")


def brute_auc(rows):
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    won = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return won / (len(pos) * len(neg))


def brute_curve(rows):
    P = sum(y for y, _ in rows)
    pts = []
    for s in sorted({p for _, p in rows}, reverse=True):
        tp = sum(1 for y, p in rows if p >= s and y == 1)
        fp = sum(1 for y, p in rows if p >= s and y == 0)
        pts.append((tp / P, tp / (tp + fp)))
    return pts


def brute_ap(rows):
    prev, total = 0.0, 0.0
    for r, p in brute_curve(rows):
        total += (r - prev) * p
        prev = r
    return total


def brute_pr(rows):
    pts = brute_curve(rows)
    prev_r, prev_p, total = 0.0, pts[0][1], 0.0
    for r, p in pts:
        total += (r - prev_r) * (p + prev_p) / 2
        prev_r, prev_p = r, p
    return total


def test_worked_example(spark):
    rep = metrics.score_report(metrics.clean_scores(score_frame(spark, EIGHT)), ["run_id", "model"]).first()
    assert rep["auc_roc"] == pytest.approx(0.833333, abs=1e-6)
    assert rep["auc_pr"] == pytest.approx(0.794444, abs=1e-6)
    assert rep["average_precision"] == pytest.approx(0.755556, abs=1e-6)
    assert (rep["tp"], rep["fp"], rep["fn"], rep["tn"]) == (3, 2, 0, 3)
    assert rep["f1"] == pytest.approx(0.75)
    assert rep["precision"] == pytest.approx(0.85)
    assert rep["fraud_precision"] == pytest.approx(0.6)


def test_main_job_models_flag_strictly_above_half(spark):
    df = score_frame(spark, EIGHT, model="random_forest")
    c = metrics.confusion_counts(metrics.clean_scores(df), ["run_id", "model"]).first()
    assert (c["tp"], c["fp"], c["fn"], c["tn"]) == (2, 2, 1, 3)


def test_all_scores_equal_gives_positive_share(spark):
    rows = [(1, 0.4)] * 3 + [(0, 0.4)] * 5
    rep = metrics.score_report(metrics.clean_scores(
        score_frame(spark, rows).drop("score_id").selectExpr("monotonically_increasing_id() AS score_id", "*")),
        ["run_id", "model"]).first()
    assert rep["auc_pr"] == pytest.approx(0.375)
    assert rep["auc_roc"] == pytest.approx(0.5)


def test_one_class_gives_null_areas(spark):
    rep = metrics.score_report(metrics.clean_scores(score_frame(spark, [(0, 0.2), (0, 0.7)])),
                               ["run_id", "model"]).first()
    assert rep["auc_roc"] is None and rep["auc_pr"] is None and rep["average_precision"] is None


def test_odd_rows_are_left_out(spark):
    # Made-up score rows: a repeated score_id, a null label, a label of 2 and a null score.
    data = [(1, 1, "m", 1, 0.9), (1, 1, "m", 1, 0.9), (2, 1, "m", 0, 0.1), (3, 1, "m", None, 0.5),
            (4, 1, "m", 2, 0.5), (5, 1, "m", 1, None)]
    df = spark.createDataFrame(data, "score_id long, run_id long, model string, label int, probability double")
    rep = metrics.score_report(metrics.clean_scores(df), ["run_id", "model"]).first()
    assert (rep["positives"], rep["negatives"]) == (1, 1)
    assert rep["auc_roc"] == 1.0


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_areas_match_brute_force_with_ties(spark, seed):
    rng = random.Random(seed)
    rows = [(int(rng.random() < 0.2), round(rng.random(), 1)) for _ in range(300)]
    rep = metrics.score_report(metrics.clean_scores(score_frame(spark, rows)), ["run_id", "model"]).first()
    assert rep["auc_roc"] == pytest.approx(brute_auc(rows))
    assert rep["average_precision"] == pytest.approx(brute_ap(rows))
    assert rep["auc_pr"] == pytest.approx(brute_pr(rows))


def test_threshold_sweep_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(int(rng.random() < 0.3), rng.choice([0.0, 0.5, 1.0, 0.29, 0.57, rng.random()])) for _ in range(400)]
    sweep = metrics.threshold_sweep(metrics.clean_scores(score_frame(spark, rows)), ["run_id", "model"], 100)
    got = {round(r["threshold"], 2): r for r in sweep.collect()}
    assert len(got) == 101
    for k in range(101):
        t = k / 100
        tp = sum(1 for y, p in rows if y == 1 and p >= t)
        fp = sum(1 for y, p in rows if y == 0 and p >= t)
        assert (got[t]["tp"], got[t]["fp"]) == (tp, fp), t


def test_threshold_counts_are_cumulative(spark):
    tc = metrics.threshold_counts(metrics.clean_scores(score_frame(spark, EIGHT)), ["run_id", "model"])
    got = {r["score"]: (r["rows_at"], r["tp"], r["fp"]) for r in tc.collect()}
    assert got[0.8] == (2, 2, 1)
    assert got[0.3] == (2, 3, 4)
    assert got[0.1] == (1, 3, 5)


def test_bucketed_areas_close_to_exact_on_fine_scores(spark):
    rng = random.Random(5)
    rows = [(y, min(1.0, max(0.0, rng.gauss(0.3 + 0.4 * y, 0.2)))) for y in
            (int(rng.random() < 0.3) for _ in range(2000))]
    clean = metrics.clean_scores(score_frame(spark, rows))
    roc = metrics.bucketed_auc(clean, ["run_id", "model"], "ROC", 200).first()["bucketed_auc_roc"]
    pr = metrics.bucketed_auc(clean, ["run_id", "model"], "PR", 200).first()["bucketed_auc_pr"]
    assert roc == pytest.approx(brute_auc(rows), abs=5e-3)
    assert pr == pytest.approx(brute_ap(rows), abs=2e-2)
