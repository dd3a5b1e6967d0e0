"""Column functions on hand-made rows: parsing, calendar parts, age and distance."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fraudscope.functions import (age_years, haversine_km, parse_date, parse_lenient_date,
                                  parse_lenient_timestamp, parse_timestamp, weekday_from_monday,
                                  weekday_from_sunday)


def one_col(spark, values, name="t"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, {name} string")


def test_parse_timestamp_only_declared_form(spark):
    texts = ["2025-03-04 05:06:07", "2025-03-04T05:06:07", "2025-03-04", "04/03/2025 05:06",
             "", None, "2025-02-30 10:00:00", " 2025-03-04 05:06:07", "2025-13-01 00:00:00",
             "2025-03-04 24:00:00"]
    got = [r["ts"] for r in one_col(spark, texts).orderBy("i").select(parse_timestamp("t").alias("ts")).collect()]
    assert got[0] == dt.datetime(2025, 3, 4, 5, 6, 7)
    assert got[1:] == [None] * (len(texts) - 1)


def test_parse_date_rejects_odd_text(spark):
    texts = ["1987-02-28", "1987-02-30", "0000-01-01", "1987-00-10", " 1987-02-28", "19870228", "abc", None]
    got = [r["d"] for r in one_col(spark, texts).orderBy("i").select(parse_date("t").alias("d")).collect()]
    assert got == [dt.date(1987, 2, 28)] + [None] * 7


def test_parse_lenient_accepts_common_forms(spark):
    texts = ["2025-03-04 05:06:07", "2025-03-04T05:06:07", "2025-03-04", "", None, "2025-02-30 10:00:00"]
    got = [r["ts"] for r in one_col(spark, texts).orderBy("i")
           .select(parse_lenient_timestamp("t").alias("ts")).collect()]
    assert got[:3] == [dt.datetime(2025, 3, 4, 5, 6, 7), dt.datetime(2025, 3, 4, 5, 6, 7),
                       dt.datetime(2025, 3, 4)]
    assert got[3:] == [None, None, None]
    dates = [r["d"] for r in one_col(spark, [" 1990-05-06 ", "1990-02-31"]).orderBy("i")
             .select(parse_lenient_date("t").alias("d")).collect()]
    assert dates == [dt.date(1990, 5, 6), None]


def test_age_truncates_days_over_365(spark):
    df = spark.createDataFrame([("2019-12-26 10:00:00", "2000-01-01"), ("2019-12-27 00:00:00", "2000-01-01"),
                                ("2019-12-27 00:00:00", None)], "t string, dob string")
    ts, dob = parse_timestamp("t"), parse_date("dob")
    got = df.select(age_years(ts, dob).alias("a"), age_years(ts, dob, 0).alias("z")).collect()
    assert [(r["a"], r["z"]) for r in got] == [(19, 19), (20, 20), (None, 0)]


def test_weekdays(spark):
    df = one_col(spark, ["2024-01-07 12:00:00", "2024-01-08 00:00:00"])
    ts = parse_timestamp("t")
    got = df.orderBy("i").select(weekday_from_sunday(ts).alias("s"), weekday_from_monday(ts).alias("m")).collect()
    assert [(r["s"], r["m"]) for r in got] == [(0, 6), (1, 0)]


@pytest.mark.parametrize("pts,km", [((0, 0, 0, 0), 0.0), ((0, 0, 0, 1), 111.194927),
                                    ((0, 0, 0, 180), 20015.086796)])
def test_haversine_examples(spark, pts, km):
    df = spark.createDataFrame([tuple(float(v) for v in pts)], "a double, b double, c double, d double")
    got = df.select(haversine_km("a", "b", "c", "d").alias("km")).first()["km"]
    assert got == pytest.approx(km, abs=1e-6)


def test_haversine_symmetric_bounded_and_null_safe(spark):
    rows = [(10.0, 20.0, -30.0, 170.0), (89.9, 0.0, -89.9, 180.0), (None, 1.0, 2.0, 3.0),
            (float("nan"), 1.0, 2.0, 3.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    out = df.select(haversine_km("a", "b", "c", "d").alias("x"), haversine_km("c", "d", "a", "b").alias("y")).collect()
    assert out[0]["x"] == pytest.approx(out[0]["y"])
    assert out[1]["x"] <= 20015.086796 + 1e-6
    assert out[2]["x"] is None and out[3]["x"] is None


def test_cyclic_hour(spark):
    df = one_col(spark, ["2025-01-01 00:00:00", "2025-01-01 06:00:00"])
    hour = F.hour(parse_timestamp("t"))
    got = df.orderBy("i").select(F.sin(2 * math.pi * hour / 24).alias("s"), F.cos(2 * math.pi * hour / 24).alias("c")).collect()
    assert got[0]["s"] == pytest.approx(0) and got[0]["c"] == pytest.approx(1)
    assert got[1]["s"] == pytest.approx(1) and got[1]["c"] == pytest.approx(0, abs=1e-12)


def test_times_that_no_clock_shows_are_not_read(spark):
    texts = ["2019-01-01 00:00:60", "2019-01-01 00:00:59\n", "2019-01-01 24:00:00", "2019-02-30 00:00:00", "2019-01-01 00:00:59"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    read = [r[0] for r in df.select(parse_timestamp("t"), "i").orderBy("i").collect()]
    assert [x is None for x in read] == [True, True, True, True, False]
    assert df.select(parse_date(F.lit("2019-01-01\n"))).first()[0] is None
