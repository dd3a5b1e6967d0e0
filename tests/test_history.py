"""Card and merchant history on made-up rows, and loading the transaction table again and again."""

from __future__ import annotations

from fraudscope.operators.history import recent_activity, totals_before
from fraudscope.plans import history
from pyspark.sql import functions as F


def _txns(spark, rows):
    return spark.createDataFrame(rows, "trans_num string, cc_num long, at string, amt double").withColumn(
        "trans_ts", F.col("at").cast("timestamp_ntz")).drop("at")


def test_activity_leaves_out_the_current_second_and_crosses_slices(spark):
    rows = [("a", 1, "2025-01-01 10:00:00", 1.5), ("b", 1, "2025-01-01 10:30:00", None), ("c", 1, "2025-01-01 11:00:00", -0.5),
            ("d", 1, "2025-01-01 11:00:00", 7.0), ("e", 2, "2025-01-01 10:59:59", 9.0), ("f", 1, None, 4.0),
            ("g", 1, "2025-01-02 10:00:00", 2.0), ("h", 1, "2025-01-02 10:00:01", 1e300)]
    for slice_days in (1, 7):
        found = recent_activity(_txns(spark, rows), {"1h": 3600, "24h": 86400}, slice_days=slice_days)
        got = {r.trans_num: (r.txns_1h, r.amt_1h, r.txns_24h, r.amt_24h) for r in found.collect()}
        assert got == {"a": (0, 0.0, 0, 0.0), "b": (1, 1.5, 1, 1.5), "c": (2, 1.5, 2, 1.5), "d": (2, 1.5, 2, 1.5),
                       "e": (0, 0.0, 0, 0.0), "f": (None,) * 4, "g": (0, 0.0, 4, 8.0), "h": (1, 2.0, 4, 8.5)}


def test_activity_of_random_cards_matches_a_plain_loop(spark):
    rows = spark.range(600).select(
        F.col("id").cast("string").alias("trans_num"), (F.col("id") % 3).alias("cc_num"),
        (F.floor(F.rand(1) * 400) * 900).alias("s"), F.round(F.rand(2) * 100, 2).alias("amt")).collect()
    df = spark.createDataFrame(rows, "trans_num string, cc_num long, s long, amt double").withColumn(
        "trans_ts", F.expr("TIMESTAMP_NTZ'2025-01-01 00:00:00' + make_dt_interval(0, 0, 0, s)")).drop("s")
    for r in recent_activity(df, {"1h": 3600, "24h": 86400}, slice_days=1).collect():
        me = next(x for x in rows if x.trans_num == r.trans_num)
        near = [x for x in rows if x.cc_num == me.cc_num and 1 <= me.s - x.s <= 86400]
        hour = [x for x in near if me.s - x.s <= 3600]
        assert (r.txns_1h, r.txns_24h) == (len(hour), len(near))
        assert abs(r.amt_24h - sum(x.amt for x in near)) < 1e-6 and abs(r.amt_1h - sum(x.amt for x in hour)) < 1e-6


def test_totals_leave_out_the_same_day(spark):
    rows = spark.createDataFrame([("m", "2025-01-06", 1), ("m", "2025-01-06", 0), ("m", "2025-01-07", None), ("n", "2025-01-07", 1)],
                                 "merchant string, day string, bad int")
    found = totals_before(rows, ["merchant"], "day", {"n": F.lit(1), "bad": F.col("bad") == 1}).collect()
    assert {(r.merchant, r.day[-2:]): (r.n, r.bad) for r in found} == {("m", "06"): (0, 0), ("m", "07"): (2, 1), ("n", "07"): (0, 0)}


def test_loading_an_export_again_changes_nothing(spark, small_dir, tmp_path):
    table = f"{tmp_path}/transactions"
    rows = history.curate(history.read_card_txns(spark, small_dir))
    history.add_new_rows(rows.where("month < '2025-06-01' AND hash(trans_num) % 2 = 0"), table)  # a load that stopped halfway
    first = history.curate_transactions(spark, small_dir, table).count()
    again = history.curate_transactions(spark, small_dir, table)
    assert first == again.count() == again.select("trans_num").distinct().count() == rows.count()
    assert again.exceptAll(rows).isEmpty()
