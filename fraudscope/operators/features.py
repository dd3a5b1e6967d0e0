"""Row-wise preparation of raw transactions: one projection, no shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import (age_years, cyclical_encode, fill_category, haversine_km, hour_of_day,
                         is_valid_label, month_of_year, parse_date, parse_timestamp,
                         weekday_from_monday, weekday_from_sunday)
from ..spec import CATEGORICAL, SENSITIVE, FeatureSpec

# Columns of the feature table, in order, after the row key.
FEATURE_TABLE_COLUMNS = (
    "amt", "city_pop", "age", "distance_km",
    "hour_sin", "hour_cos", "dow_sin", "dow_cos", "month_sin", "month_cos",
    "gender", "category", "job", "label",
)

#: Hold the parsed transaction time and birth date while features are derived.
TIME, BIRTH = "_time", "_birth"


def load_transactions(df: DataFrame, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """Add the parsed transaction time ``trans_ts`` and birth date ``dob_date``."""
    return df.select("*", parse_timestamp(spec.time).alias("trans_ts"),
                     parse_date(spec.dob).alias("dob_date"))


def calendar_columns(ts, weekday: str = "sunday") -> dict:
    """hour, weekday and month of ``ts`` and their sine-cosine pairs.

    ``weekday="sunday"`` counts Sunday as 0 (cluster job); ``"monday"`` counts
    Monday as 0 (single-machine jobs).
    """
    hour = hour_of_day(ts)
    dow = weekday_from_sunday(ts) if weekday == "sunday" else weekday_from_monday(ts)
    month = month_of_year(ts)
    hs, hc = cyclical_encode(hour, 24)
    ds, dc = cyclical_encode(dow, 7)
    ms, mc = cyclical_encode(month, 12, origin=1)
    return {"hour": hour, "weekday": dow, "month": month,
            "hour_sin": hs, "hour_cos": hc, "dow_sin": ds, "dow_cos": dc,
            "month_sin": ms, "month_cos": mc}


def engineer_features(df: DataFrame, spec: FeatureSpec = FeatureSpec(), weekday: str = "sunday",
                      age_default: int | None = None, label_type: str = "int",
                      keep: Sequence[str] = ("trans_num",)) -> DataFrame:
    """Map raw rows to the feature table in a single ``select``.

    Amount, city population and the three categories pass through; age,
    distance and the cyclic calendar features are derived; the target becomes
    ``label``. ``keep`` names raw columns carried along as row keys; every other
    personal or source column is absent.
    """
    # Generated columns: Spark would otherwise read the texts anew for every feature and every filter on one.
    parsed = df.select("*", F.inline(F.array(F.struct(parse_timestamp(spec.time), parse_date(spec.dob)))).alias(TIME, BIRTH))
    ts, dob = F.col(TIME), F.col(BIRTH)
    cal = calendar_columns(ts, weekday)
    cols = [F.col(k) for k in keep]
    cols += [
        F.col(spec.amount).cast("double").alias("amt"),
        F.col(spec.city_pop).cast("bigint").alias("city_pop"),
        age_years(ts, dob, age_default).alias("age"),
        haversine_km(spec.lat, spec.lon, spec.merch_lat, spec.merch_lon).alias("distance_km"),
    ]
    cols += [cal[name].alias(name) for name in
             ("hour_sin", "hour_cos", "dow_sin", "dow_cos", "month_sin", "month_cos")]
    cols += [F.col(c).cast("string").alias(c) for c in spec.categorical]
    cols.append(F.col(spec.target).cast(label_type).alias("label"))
    return parsed.select(*cols)


def drop_sensitive(df: DataFrame, cols: Iterable[str] = SENSITIVE) -> DataFrame:
    """Drop whichever listed columns exist (exact names); keep all others.

    This removes direct identifiers and already-decomposed columns. It is not
    anonymisation: gender, job and city population remain.
    """
    present = set(df.columns)
    return df.drop(*[c for c in cols if c in present])


def prepare_label(df: DataFrame, col: str = "is_fraud", keep: Sequence[str] = ("trans_num",)) -> DataFrame:
    """``label`` as int, ``label_double`` as double and ``valid`` (label is 0 or 1)."""
    return df.select(*keep, F.col(col).cast("int").alias("label"),
                     F.col(col).cast("double").alias("label_double"),
                     is_valid_label(col).alias("valid"))


def usable_rows(df: DataFrame, col: str = "is_fraud") -> DataFrame:
    """Rows whose label is 0 or 1; every later step works on these."""
    return df.filter(F.col(col).isin(0, 1))


def filter_class(df: DataFrame, value: int = 1, col: str = "is_fraud") -> DataFrame:
    """Rows of one class; a null label never matches."""
    return df.filter(F.col(col) == F.lit(value))


def union_strata(*parts: DataFrame) -> DataFrame:
    """All rows of the pieces, matched by column name, duplicates kept."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fill_categories(df: DataFrame, cols: Sequence[str] = CATEGORICAL) -> DataFrame:
    """Replace missing categorical values by the missing token."""
    return df.withColumns({c: fill_category(c) for c in cols})


# Reasons a raw row is quarantined, in the order they are checked.
REASONS = ("bad_label", "bad_time", "bad_dob", "missing_number", "missing_category")
_NUMBERS = ("amt", "city_pop", "lat", "long", "merch_lat", "merch_long")


def rejection_reason(spec: FeatureSpec = FeatureSpec()):
    """First rule a raw row breaks, or null when it has all 12 required fields."""
    numbers = [c for c in _NUMBERS]
    missing_num = None
    for c in numbers:
        x = F.col(c)
        bad = x.isNull() | F.isnan(x.cast("double"))
        missing_num = bad if missing_num is None else missing_num | bad
    missing_cat = None
    for c in spec.categorical:
        bad = F.col(c).isNull()
        missing_cat = bad if missing_cat is None else missing_cat | bad
    return (F.when(~is_valid_label(spec.target), F.lit("bad_label"))
            .when(parse_timestamp(spec.time).isNull(), F.lit("bad_time"))
            .when(parse_date(spec.dob).isNull(), F.lit("bad_dob"))
            .when(missing_num, F.lit("missing_number"))
            .when(missing_cat, F.lit("missing_category")))


def validate_transactions(df: DataFrame, spec: FeatureSpec = FeatureSpec()) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (good, bad); bad rows carry a ``reason``."""
    checked = df.withColumn("reason", rejection_reason(spec))
    good = checked.filter(F.col("reason").isNull()).drop("reason")
    bad = checked.filter(F.col("reason").isNotNull())
    return good, bad
