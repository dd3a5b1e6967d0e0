"""Column names and constants shared by every job."""

from __future__ import annotations

from dataclasses import dataclass, field

# Token that stands for a missing category value in the dictionaries.
MISSING_TOKEN = "__MISSING__"

# The three categorical inputs, in feature order.
CATEGORICAL = ("gender", "category", "job")

# The ten numeric features, in feature order.
NUMERIC = (
    "amt", "city_pop", "age", "distance_km",
    "hour_sin", "hour_cos", "dow_sin", "dow_cos", "month_sin", "month_cos",
)

# The 13 model features in the order every model sees them.
FEATURES = NUMERIC + tuple(f"{c}_idx" for c in CATEGORICAL)

# Raw columns the feature table must not carry: personal data and columns
# already decomposed into features, plus the temporary parsed columns.
SENSITIVE = (
    "trans_date_trans_time", "dob", "trans_ts", "dob_ts", "dob_date",
    "cc_num", "trans_num", "first", "last", "street",
    "city", "state", "zip", "lat", "long",
    "merch_lat", "merch_long", "unix_time",
    "merchant", "merch_zipcode", "_c0", "Unnamed: 0",
)

# Models whose reports predict fraud only above 0.5 (the cluster job's rule);
# every other model predicts fraud at 0.5 and above.
EXCLUSIVE_THRESHOLD_MODELS = ("logistic_regression", "decision_tree", "random_forest")

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"
EARTH_RADIUS_KM = 6371.0


@dataclass(frozen=True)
class FeatureSpec:
    """Names of the raw inputs the feature step reads.

    The defaults are the export's column names; a table with other names
    passes its own spec.
    """

    time: str = "trans_date_trans_time"
    dob: str = "dob"
    lat: str = "lat"
    lon: str = "long"
    merch_lat: str = "merch_lat"
    merch_lon: str = "merch_long"
    amount: str = "amt"
    city_pop: str = "city_pop"
    target: str = "is_fraud"
    key: str = "trans_num"
    categorical: tuple[str, ...] = field(default=CATEGORICAL)
