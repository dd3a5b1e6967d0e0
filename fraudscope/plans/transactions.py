"""Jobs over the raw transaction export: parsing, features, encodings, splits, counts.

Each function takes a session and the folder that holds the tables and
returns a DataFrame; nothing is collected. Row-wise steps are one projection
of the scan, so Catalyst prunes the Parquet read to the columns they use.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import (age_years, fill_category, haversine_km, parse_date,
                         parse_lenient_date, parse_lenient_timestamp, parse_timestamp)
from ..operators import balance, encoding, features, sampling
from ..session import fresh_dir
from ..sources.tables import read_card_txns, read_table
from ..spec import CATEGORICAL, FEATURES, FeatureSpec

log = logging.getLogger(__name__)

KEY = "trans_num"


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_card_txns(spark, folder)


def _usable(spark: SparkSession, folder: str) -> DataFrame:
    return features.usable_rows(_raw(spark, folder))


def nan_array(cols) -> Column:
    """The columns as one array<double>; a null element becomes NaN."""
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in cols])


# ---- parsing and row-wise features -------------------------------------------

def load_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The export read with its declared schema plus parsed ``trans_ts`` and ``dob_date``."""
    out = features.load_transactions(_raw(spark, folder))
    return out.select("_c0", "trans_num", "trans_date_trans_time", "dob", "trans_ts", "dob_date",
                      "cc_num", "merchant", "category", "amt", "gender", "lat", "long", "city_pop",
                      "job", "merch_lat", "merch_long", "is_fraud")


def parse_timestamp_check(spark: SparkSession, folder: str) -> DataFrame:
    """Strictly parsed transaction time and whether it agrees with ``unix_time``."""
    raw = _raw(spark, folder)
    ts = parse_timestamp("trans_date_trans_time")
    parsed = raw.select(KEY, "unix_time", ts.alias("trans_ts"))
    seconds = F.expr("timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', trans_ts)")
    return parsed.select(KEY, "trans_ts", (seconds == F.col("unix_time")).alias("matches_unix"))


def parse_birth_date(spark: SparkSession, folder: str) -> DataFrame:
    """Birth date read strictly as yyyy-MM-dd."""
    return _raw(spark, folder).select(KEY, parse_date("dob").alias("dob_date"))


def parse_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction time and birth date read in the common forms the export has held."""
    return _raw(spark, folder).select(KEY, parse_lenient_timestamp("trans_date_trans_time").alias("trans_ts"),
                                      parse_lenient_date("dob").alias("dob_date"))


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Hour, Sunday-based weekday, month and their sine-cosine pairs."""
    cal = features.calendar_columns(parse_timestamp("trans_date_trans_time"), "sunday")
    names = ("hour", "weekday", "month", "hour_sin", "hour_cos", "dow_sin", "dow_cos",
             "month_sin", "month_cos")
    return _raw(spark, folder).select(KEY, *[cal[n].alias(n) for n in names])


def weekday_from_monday(spark: SparkSession, folder: str) -> DataFrame:
    """Monday-based weekday and its sine-cosine pair."""
    cal = features.calendar_columns(parse_timestamp("trans_date_trans_time"), "monday")
    return _raw(spark, folder).select(KEY, *[cal[n].alias(n) for n in ("weekday", "dow_sin", "dow_cos")])


def age_in_years(spark: SparkSession, folder: str) -> DataFrame:
    """Age at the transaction, and the same with a missing age as 0."""
    ts, dob = parse_timestamp("trans_date_trans_time"), parse_date("dob")
    return _raw(spark, folder).select(KEY, age_years(ts, dob).alias("age"),
                                      age_years(ts, dob, 0).alias("age_or_zero"))


def haversine_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Home-to-merchant great-circle distance in km."""
    return _raw(spark, folder).select(
        KEY, haversine_km("lat", "long", "merch_lat", "merch_long").alias("distance_km"))


def fill_missing_categories(spark: SparkSession, folder: str) -> DataFrame:
    """gender, category and job with a missing value shown as the missing token."""
    return _raw(spark, folder).select(KEY, *[fill_category(c).alias(c) for c in CATEGORICAL])


def engineer_features(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table of every transaction (Sunday-based weekday, all labels kept)."""
    return features.engineer_features(_raw(spark, folder))


def drop_sensitive(spark: SparkSession, folder: str) -> DataFrame:
    """The export without personal and already-decomposed columns."""
    return features.drop_sensitive(_raw(spark, folder))


def prepare_label(spark: SparkSession, folder: str) -> DataFrame:
    """The fraud flag as int and double ``label`` and whether it is usable."""
    return features.prepare_label(_raw(spark, folder))


def validate_transactions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Quarantine rows that break a required-field rule; returns the quarantined rows.

    Good rows go to ``<out>/good`` and bad rows with their reason to
    ``<out>/quarantine`` (a fresh folder under the shared root by default).
    The rows per reason are logged.
    """
    out = out or fresh_dir(spark, "validate_transactions")
    good, bad = features.validate_transactions(_raw(spark, folder))
    good.write.mode("overwrite").parquet(f"{out}/good")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    quarantined = spark.read.parquet(f"{out}/quarantine")
    for r in quarantined.groupBy("reason").count().collect():
        log.warning("quarantined %d rows: %s", r["count"], r["reason"])
    return quarantined.select("_c0", KEY, "reason")


def quarantine_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per rejection reason, with the good rows as reason ``ok``."""
    checked = _raw(spark, folder).withColumn("reason", features.rejection_reason())
    return (checked.groupBy(F.coalesce(F.col("reason"), F.lit("ok")).alias("reason"))
            .agg(F.count("*").alias("rows")))


# ---- categories ----------------------------------------------------------------

def distinct_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct gender, category and job values of usable rows, missing as the token."""
    return encoding.distinct_categories(_usable(spark, folder))


def build_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Code-point ordered dictionaries of gender, category and job over usable rows."""
    return encoding.build_dictionary(_usable(spark, folder))


def apply_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction encoded with the saved dictionary, -1 for values it lacks."""
    return encoding.apply_dictionary(_raw(spark, folder), read_table(spark, folder, "category_dictionary"))


def index_by_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency indexes of gender, category and job fitted and applied on usable rows."""
    return encoding.index_by_frequency(_usable(spark, folder))


# ---- feature matrices ------------------------------------------------------------

def _indexed_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows of usable transactions with frequency indexes fitted on them."""
    feats = features.engineer_features(_raw(spark, folder))
    usable = feats.filter(F.col("label").isin(0, 1))
    return encoding.frequency_indexer(CATEGORICAL).fit(usable).transform(usable)


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 13 features of every usable row as one ordered array, missing as NaN."""
    rows = _indexed_features(spark, folder)
    return rows.select(KEY, nan_array(FEATURES).alias("features"), "label")


def scale_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Complete assembled rows z-scored with mean and sample deviation (n - 1).

    A constant feature becomes 0. Rows with a missing feature are left out of
    fit and output; their number is logged.
    """
    assembled = assemble_features(spark, folder)
    has_nan = F.exists("features", lambda x: F.isnan(x))
    width = len(FEATURES)
    # One pass fits the scaler and counts the rows it leaves out.
    kept = [F.when(~has_nan, F.col("features")[i]) for i in range(width)]
    stats = assembled.agg(F.count_if(has_nan).alias("left_out"),
                          *[F.avg(kept[i]).alias(f"m{i}") for i in range(width)],
                          *[F.stddev_samp(kept[i]).alias(f"s{i}") for i in range(width)]).first()
    if stats["left_out"]:
        log.warning("scale_sample left out %d rows with missing features", stats["left_out"])
    complete = assembled.filter(~has_nan)
    means = [stats[f"m{i}"] or 0.0 for i in range(width)]
    sds = [stats[f"s{i}"] for i in range(width)]
    mu = F.array(*[F.lit(float(m)) for m in means])
    sd = F.array(*[F.lit(float(s) if s else 0.0) for s in sds])
    z = F.transform("features", lambda x, i: F.when(sd[i] == 0, F.lit(0.0)).otherwise((x - mu[i]) / sd[i]))
    return complete.select(KEY, z.alias("features"), "label")


def local_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Usable rows featured as the single-machine jobs do: Monday-based
    weekday, missing age as 0."""
    feats = features.engineer_features(_raw(spark, folder), weekday="monday", age_default=0)
    return feats.filter(F.col("label").isin(0, 1))


def scale_population(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary-indexed features z-scored with population deviation; missing stays NaN."""
    rows = local_feature_rows(spark, folder)
    enc = encoding.DictionaryEncoder(inputCols=list(CATEGORICAL),
                                     outputCols=[f"{c}_idx" for c in CATEGORICAL]).fit(rows)
    arr = enc.transform(rows).select(KEY, nan_array(FEATURES).alias("raw"), "label")
    scaler = encoding.PopulationScaler(inputCol="raw", outputCol="scaled").fit(arr)
    return arr.select(KEY, scaler.scaled_array(F.col("raw")).alias("features"), "label")


def feature_array(spark: SparkSession, folder: str) -> DataFrame:
    """Population-scaled features and label in single precision, the networks' input."""
    rows = scale_population(spark, folder)
    return rows.select(KEY, F.col("features").cast("array<float>").alias("features"),
                       F.col("label").cast("float").alias("label"))


def feature_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Count, missing, mean, deviations, min and max of each assembled feature."""
    return encoding.feature_moments(assemble_features(spark, folder), "features")


def impute_missing_features(spark: SparkSession, folder: str) -> DataFrame:
    """Assembled rows with each missing value replaced by its feature's mean."""
    return encoding.impute_missing(assemble_features(spark, folder), "features")


# ---- sampling and splitting ---------------------------------------------------------

def sample_to_size(spark: SparkSession, folder: str, n: int = 10_000, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of about n transactions."""
    return sampling.sample_to_size(_raw(spark, folder), n, seed).select("_c0", KEY, "is_fraud", "amt")


def random_split(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Every transaction as train or test, about 80/20, class ignored."""
    return sampling.random_split(_raw(spark, folder), 0.2, seed).select("_c0", KEY, "split")


def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    return _raw(spark, folder).select("_c0", KEY, F.col("is_fraud").alias("label"))


def stratified_split(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Usable transactions split 80/20 within each class."""
    return sampling.stratified_split(_labelled(spark, folder), "label", 0.2, seed).select(
        "_c0", KEY, "label", "split")


def exact_stratified_split(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Usable transactions split with exact class quotas; the quotas are logged."""
    out, quotas = sampling.exact_stratified_split(_labelled(spark, folder), "label", KEY, 0.2, seed)
    log.warning("test rows per class: %s", quotas)
    return out.select("_c0", KEY, "label", "split")


def validation_holdout(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """The exact split with 20% of its training rows held out for validation."""
    split, _ = sampling.exact_stratified_split(_labelled(spark, folder), "label", KEY, 0.2, seed)
    return sampling.validation_holdout(split, KEY, 0.2, seed).select("_c0", KEY, "label", "split")


def union_strata(spark: SparkSession, folder: str) -> DataFrame:
    """The fraud and legitimate pieces recombined, duplicates kept."""
    raw = _raw(spark, folder).select("_c0", KEY, "is_fraud", "amt")
    return features.union_strata(features.filter_class(raw, 1), features.filter_class(raw, 0))


def filter_class(spark: SparkSession, folder: str, value: int = 1) -> DataFrame:
    """Transactions of one class (fraud by default)."""
    return features.filter_class(_raw(spark, folder), value).select("_c0", KEY, "cc_num", "amt", "is_fraud")


# ---- counts and weights ---------------------------------------------------------------

def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Usable, fraud, legitimate and invalid-label counts and the percent fraud."""
    return balance.class_balance(_raw(spark, folder))


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced class weights over usable transactions, plain and guarded."""
    return balance.class_weights(_usable(spark, folder))


def attach_weights(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """The stratified split with training-count class weights on training rows.

    The split is a projection of the scan, so the weight count and the output
    each read the table once; nothing is cached.
    """
    split = stratified_split(spark, folder, seed)
    train = split.filter(F.col("split") == "train")
    weights = balance.balanced_weights(train, guard=True)
    out = balance.attach_weights(split, weights)
    return out.select("_c0", KEY, "label", "split", "classWeight")


def row_counts(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Rows and positives at input, usable, train and test."""
    return balance.row_counts(_raw(spark, folder), stratified_split(spark, folder, seed))


# ---- reference SQL ----------------------------------------------------------------------
# The same results stated directly in SQL over the raw export (DuckDB dialect), used by
# the tests.

CLASS_BALANCE_SQL = """
SELECT COUNT(*) FILTER (WHERE is_fraud IN (0, 1)) AS total,
       COUNT(*) FILTER (WHERE is_fraud = 1) AS positives,
       COUNT(*) FILTER (WHERE is_fraud = 0) AS negatives,
       COUNT(*) FILTER (WHERE is_fraud IS NULL OR is_fraud NOT IN (0, 1)) AS invalid,
       CASE WHEN COUNT(*) FILTER (WHERE is_fraud IN (0, 1)) > 0
            THEN 100.0 * COUNT(*) FILTER (WHERE is_fraud = 1) / COUNT(*) FILTER (WHERE is_fraud IN (0, 1))
       END AS pct_positive
FROM card_txns
"""

CLASS_WEIGHTS_SQL = """
WITH usable AS (SELECT is_fraud FROM card_txns WHERE is_fraud IN (0, 1)),
labels AS (SELECT 0 AS label UNION ALL SELECT 1),
counts AS (
    SELECT l.label, COUNT(u.is_fraud) AS n_class, (SELECT COUNT(*) FROM usable) AS n
    FROM labels l LEFT JOIN usable u ON u.is_fraud = l.label GROUP BY l.label
)
SELECT label, n_class,
       CASE WHEN n_class > 0 THEN n / (2.0 * n_class) END AS weight,
       n / (2.0 * GREATEST(n_class, 1)) AS weight_guarded
FROM counts
"""

FILTER_CLASS_SQL = """
SELECT _c0, trans_num, cc_num, amt, is_fraud FROM card_txns WHERE is_fraud = 1
"""

_USABLE_CATEGORIES = """
WITH usable AS (SELECT gender, category, job FROM card_txns WHERE is_fraud IN (0, 1)),
vals AS (
    SELECT DISTINCT 'gender' AS column_name, COALESCE(gender, '__MISSING__') AS value FROM usable
    UNION SELECT DISTINCT 'category', COALESCE(category, '__MISSING__') FROM usable
    UNION SELECT DISTINCT 'job', COALESCE(job, '__MISSING__') FROM usable
)
"""

DISTINCT_CATEGORIES_SQL = _USABLE_CATEGORIES + """
SELECT column_name, value FROM vals
"""

BUILD_DICTIONARY_SQL = _USABLE_CATEGORIES + """
SELECT column_name, value,
       CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY value COLLATE "binary") - 1 AS INTEGER) AS idx
FROM vals
"""

HAVERSINE_DISTANCE_SQL = """
WITH a AS (
    SELECT trans_num,
           pow(sin(radians(merch_lat - lat) / 2), 2)
           + cos(radians(lat)) * cos(radians(merch_lat)) * pow(sin(radians(merch_long - long) / 2), 2) AS a
    FROM card_txns
)
SELECT trans_num, 2 * 6371.0 * asin(sqrt(CASE WHEN a > 1.0 THEN 1.0 ELSE a END)) AS distance_km FROM a
"""

# Strictly read transaction time and birth date, shared by the statements below.
_STRICT_PARTS = """
WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(trans_date_trans_time,
                                       '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     AND substr(trans_date_trans_time, 1, 4) <> '0000'
                THEN try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') END AS ts,
           CASE WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(dob, 1, 4) <> '0000'
                THEN CAST(try_strptime(dob, '%Y-%m-%d') AS DATE) END AS dob_date
    FROM card_txns
)
"""

PARSE_TIMESTAMP_SQL = _STRICT_PARTS + """
SELECT trans_num, ts AS trans_ts, CAST(epoch(ts) AS BIGINT) = unix_time AS matches_unix FROM parsed
"""

PARSE_DATE_SQL = _STRICT_PARTS + """
SELECT trans_num, dob_date FROM parsed
"""

AGE_YEARS_SQL = _STRICT_PARTS + """
SELECT trans_num,
       CAST(trunc(datediff('day', dob_date, CAST(ts AS DATE)) / 365) AS INTEGER) AS age,
       COALESCE(CAST(trunc(datediff('day', dob_date, CAST(ts AS DATE)) / 365) AS INTEGER), 0) AS age_or_zero
FROM parsed
"""

CALENDAR_FEATURES_SQL = _STRICT_PARTS + """
SELECT trans_num, hour(ts) AS hour, dayofweek(ts) AS weekday, month(ts) AS month,
       sin(2 * pi() * hour(ts) / 24) AS hour_sin, cos(2 * pi() * hour(ts) / 24) AS hour_cos,
       sin(2 * pi() * dayofweek(ts) / 7) AS dow_sin, cos(2 * pi() * dayofweek(ts) / 7) AS dow_cos,
       sin(2 * pi() * (month(ts) - 1) / 12) AS month_sin, cos(2 * pi() * (month(ts) - 1) / 12) AS month_cos
FROM parsed
"""

WEEKDAY_FROM_MONDAY_SQL = _STRICT_PARTS + """
SELECT trans_num, isodow(ts) - 1 AS weekday,
       sin(2 * pi() * (isodow(ts) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(ts) - 1) / 7) AS dow_cos
FROM parsed
"""

VALIDATE_TRANSACTIONS_SQL = _STRICT_PARTS + """
SELECT _c0, trans_num, reason FROM (
    SELECT _c0, trans_num,
           CASE WHEN is_fraud IS NULL OR is_fraud NOT IN (0, 1) THEN 'bad_label'
                WHEN ts IS NULL THEN 'bad_time'
                WHEN dob_date IS NULL THEN 'bad_dob'
                WHEN amt IS NULL OR isnan(amt) OR city_pop IS NULL OR lat IS NULL OR isnan(lat)
                     OR long IS NULL OR isnan(long) OR merch_lat IS NULL OR isnan(merch_lat)
                     OR merch_long IS NULL OR isnan(merch_long) THEN 'missing_number'
                WHEN gender IS NULL OR category IS NULL OR job IS NULL THEN 'missing_category'
           END AS reason
    FROM parsed
) WHERE reason IS NOT NULL
"""

FILL_CATEGORY_SQL = """
SELECT trans_num, COALESCE(gender, '__MISSING__') AS gender, COALESCE(category, '__MISSING__') AS category,
       COALESCE(job, '__MISSING__') AS job
FROM card_txns
"""

DROP_SENSITIVE_SQL = """
SELECT category, amt, gender, city_pop, job, is_fraud FROM card_txns
"""

PREPARE_LABEL_SQL = """
SELECT trans_num, is_fraud AS label, CAST(is_fraud AS DOUBLE) AS label_double,
       COALESCE(is_fraud IN (0, 1), false) AS valid
FROM card_txns
"""

UNION_STRATA_SQL = """
SELECT _c0, trans_num, is_fraud, amt FROM card_txns WHERE is_fraud IN (0, 1)
"""

APPLY_DICTIONARY_SQL = """
SELECT t.trans_num, COALESCE(g.idx, -1) AS gender_idx, COALESCE(c.idx, -1) AS category_idx,
       COALESCE(j.idx, -1) AS job_idx
FROM card_txns t
LEFT JOIN category_dictionary g ON g.column_name = 'gender' AND g.value = COALESCE(t.gender, '__MISSING__')
LEFT JOIN category_dictionary c ON c.column_name = 'category' AND c.value = COALESCE(t.category, '__MISSING__')
LEFT JOIN category_dictionary j ON j.column_name = 'job' AND j.value = COALESCE(t.job, '__MISSING__')
"""

INDEX_BY_FREQUENCY_SQL = """
WITH usable AS (SELECT trans_num, gender, category, job FROM card_txns WHERE is_fraud IN (0, 1)),
freq AS (
    SELECT 'gender' AS column_name, gender AS value, COUNT(*) AS n FROM usable WHERE gender IS NOT NULL GROUP BY 2
    UNION ALL SELECT 'category', category, COUNT(*) FROM usable WHERE category IS NOT NULL GROUP BY 2
    UNION ALL SELECT 'job', job, COUNT(*) FROM usable WHERE job IS NOT NULL GROUP BY 2
),
ranked AS (
    SELECT column_name, value,
           CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY n DESC, value COLLATE "binary") - 1 AS INTEGER)
               AS idx,
           CAST(COUNT(*) OVER (PARTITION BY column_name) AS INTEGER) AS size
    FROM freq
),
sizes AS (
    SELECT c.column_name, COALESCE(MAX(r.size), 0) AS size
    FROM (VALUES ('gender'), ('category'), ('job')) c(column_name)
    LEFT JOIN ranked r ON r.column_name = c.column_name GROUP BY c.column_name
)
SELECT u.trans_num,
       COALESCE(g.idx, (SELECT size FROM sizes WHERE column_name = 'gender')) AS gender_idx,
       COALESCE(c.idx, (SELECT size FROM sizes WHERE column_name = 'category')) AS category_idx,
       COALESCE(j.idx, (SELECT size FROM sizes WHERE column_name = 'job')) AS job_idx
FROM usable u
LEFT JOIN ranked g ON g.column_name = 'gender' AND g.value = u.gender
LEFT JOIN ranked c ON c.column_name = 'category' AND c.value = u.category
LEFT JOIN ranked j ON j.column_name = 'job' AND j.value = u.job
"""

# Haversine distance of one row from its coordinates; null when any is null, NaN when any is NaN.
_DISTANCE = """
2 * 6371.0 * asin(sqrt(LEAST(1.0,
    pow(sin(radians(merch_lat - lat) / 2), 2)
    + cos(radians(lat)) * cos(radians(merch_lat)) * pow(sin(radians(merch_long - long) / 2), 2))))
"""
# LEAST skips nulls in DuckDB, so null coordinates are restored explicitly.
_DISTANCE_OR_NULL = ("CASE WHEN lat IS NULL OR long IS NULL OR merch_lat IS NULL OR merch_long IS NULL "
                     "THEN NULL ELSE " + _DISTANCE + " END")

_FEATURE_ROWS = _STRICT_PARTS + """
, feats AS (
    SELECT trans_num, amt, city_pop,
           CAST(trunc(datediff('day', dob_date, CAST(ts AS DATE)) / 365) AS INTEGER) AS age,
           """ + _DISTANCE_OR_NULL + """ AS distance_km,
           sin(2 * pi() * hour(ts) / 24) AS hour_sin, cos(2 * pi() * hour(ts) / 24) AS hour_cos,
           sin(2 * pi() * dayofweek(ts) / 7) AS dow_sin, cos(2 * pi() * dayofweek(ts) / 7) AS dow_cos,
           sin(2 * pi() * (month(ts) - 1) / 12) AS month_sin, cos(2 * pi() * (month(ts) - 1) / 12) AS month_cos,
           gender, category, job, is_fraud AS label
    FROM parsed
)
"""

ENGINEER_FEATURES_SQL = _FEATURE_ROWS + """
SELECT * FROM feats
"""

LOAD_TRANSACTIONS_SQL = _STRICT_PARTS + """
SELECT _c0, trans_num, trans_date_trans_time, dob, ts AS trans_ts, dob_date, cc_num, merchant, category, amt,
       gender, lat, long, city_pop, job, merch_lat, merch_long, is_fraud
FROM parsed
"""

# Frequency ranks of the usable rows' categories (most frequent 0, ties in code-point order).
_FREQUENCY_RANKS = """
, usable_feats AS (SELECT * FROM feats WHERE label IN (0, 1)),
freq AS (
    SELECT 'gender' AS column_name, gender AS value, COUNT(*) AS n FROM usable_feats
    WHERE gender IS NOT NULL GROUP BY 2
    UNION ALL SELECT 'category', category, COUNT(*) FROM usable_feats WHERE category IS NOT NULL GROUP BY 2
    UNION ALL SELECT 'job', job, COUNT(*) FROM usable_feats WHERE job IS NOT NULL GROUP BY 2
),
ranked AS (
    SELECT column_name, value,
           ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY n DESC, value COLLATE "binary") - 1 AS idx,
           COUNT(*) OVER (PARTITION BY column_name) AS size
    FROM freq
),
assembled AS (
    SELECT u.trans_num, u.label, [
        COALESCE(CAST(u.amt AS DOUBLE), 'NaN'::DOUBLE), COALESCE(CAST(u.city_pop AS DOUBLE), 'NaN'::DOUBLE),
        COALESCE(CAST(u.age AS DOUBLE), 'NaN'::DOUBLE), COALESCE(u.distance_km, 'NaN'::DOUBLE),
        COALESCE(u.hour_sin, 'NaN'::DOUBLE), COALESCE(u.hour_cos, 'NaN'::DOUBLE),
        COALESCE(u.dow_sin, 'NaN'::DOUBLE), COALESCE(u.dow_cos, 'NaN'::DOUBLE),
        COALESCE(u.month_sin, 'NaN'::DOUBLE), COALESCE(u.month_cos, 'NaN'::DOUBLE),
        CAST(COALESCE(g.idx, (SELECT MAX(size) FROM ranked WHERE column_name = 'gender'), 0) AS DOUBLE),
        CAST(COALESCE(c.idx, (SELECT MAX(size) FROM ranked WHERE column_name = 'category'), 0) AS DOUBLE),
        CAST(COALESCE(j.idx, (SELECT MAX(size) FROM ranked WHERE column_name = 'job'), 0) AS DOUBLE)
    ] AS features
    FROM usable_feats u
    LEFT JOIN ranked g ON g.column_name = 'gender' AND g.value = u.gender
    LEFT JOIN ranked c ON c.column_name = 'category' AND c.value = u.category
    LEFT JOIN ranked j ON j.column_name = 'job' AND j.value = u.job
),
cells AS (
    SELECT generate_subscripts(features, 1) - 1 AS position, unnest(features) AS x FROM assembled
),
moments AS (
    SELECT position,
           COUNT(*) FILTER (WHERE NOT isnan(x)) AS n,
           COUNT(*) FILTER (WHERE isnan(x)) AS missing,
           AVG(x) FILTER (WHERE NOT isnan(x)) AS mean,
           STDDEV_SAMP(x) FILTER (WHERE NOT isnan(x)) AS stddev_sample,
           STDDEV_POP(x) FILTER (WHERE NOT isnan(x)) AS stddev_pop,
           MIN(x) FILTER (WHERE NOT isnan(x)) AS min_value,
           MAX(x) FILTER (WHERE NOT isnan(x)) AS max_value
    FROM cells GROUP BY position
)
"""

ASSEMBLE_FEATURES_SQL = _FEATURE_ROWS + _FREQUENCY_RANKS + """
SELECT trans_num, features, label FROM assembled
"""

FEATURE_MOMENTS_SQL = _FEATURE_ROWS + _FREQUENCY_RANKS + """
, names AS (
    SELECT * FROM (VALUES (0, 'amt'), (1, 'city_pop'), (2, 'age'), (3, 'distance_km'), (4, 'hour_sin'),
                          (5, 'hour_cos'), (6, 'dow_sin'), (7, 'dow_cos'), (8, 'month_sin'), (9, 'month_cos'),
                          (10, 'gender_idx'), (11, 'category_idx'), (12, 'job_idx')) t(position, feature)
)
SELECT CAST(m.position AS INTEGER) AS position, n.feature, m.n, m.missing, m.mean, m.stddev_sample,
       m.stddev_pop, m.min_value, m.max_value
FROM moments m JOIN names n ON n.position = m.position
"""

IMPUTE_MISSING_FEATURES_SQL = _FEATURE_ROWS + _FREQUENCY_RANKS + """
, fitted AS (SELECT list(mean ORDER BY position) AS means FROM moments)
SELECT trans_num,
       list_transform(features, lambda x, i: CASE WHEN isnan(x) THEN COALESCE(fitted.means[i], x) ELSE x END)
           AS features,
       label
FROM assembled, fitted
"""

SCALE_POPULATION_SQL = _STRICT_PARTS + """
, usable AS (SELECT * FROM parsed WHERE is_fraud IN (0, 1)),
dict AS (
    SELECT column_name, value, ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY value COLLATE "binary") - 1 AS idx
    FROM (SELECT DISTINCT 'gender' AS column_name, COALESCE(gender, '__MISSING__') AS value FROM usable
          UNION SELECT DISTINCT 'category', COALESCE(category, '__MISSING__') FROM usable
          UNION SELECT DISTINCT 'job', COALESCE(job, '__MISSING__') FROM usable)
),
raw AS (
    SELECT u.trans_num, u.is_fraud AS label, [
        COALESCE(CAST(u.amt AS DOUBLE), 'NaN'::DOUBLE), COALESCE(CAST(u.city_pop AS DOUBLE), 'NaN'::DOUBLE),
        CAST(COALESCE(CAST(trunc(datediff('day', u.dob_date, CAST(u.ts AS DATE)) / 365) AS INTEGER), 0) AS DOUBLE),
        COALESCE(CASE WHEN u.lat IS NULL OR u.long IS NULL OR u.merch_lat IS NULL OR u.merch_long IS NULL THEN NULL
                      ELSE 2 * 6371.0 * asin(sqrt(LEAST(1.0, pow(sin(radians(u.merch_lat - u.lat) / 2), 2)
                           + cos(radians(u.lat)) * cos(radians(u.merch_lat))
                             * pow(sin(radians(u.merch_long - u.long) / 2), 2)))) END, 'NaN'::DOUBLE),
        COALESCE(sin(2 * pi() * hour(u.ts) / 24), 'NaN'::DOUBLE), COALESCE(cos(2 * pi() * hour(u.ts) / 24), 'NaN'::DOUBLE),
        COALESCE(sin(2 * pi() * (isodow(u.ts) - 1) / 7), 'NaN'::DOUBLE),
        COALESCE(cos(2 * pi() * (isodow(u.ts) - 1) / 7), 'NaN'::DOUBLE),
        COALESCE(sin(2 * pi() * (month(u.ts) - 1) / 12), 'NaN'::DOUBLE),
        COALESCE(cos(2 * pi() * (month(u.ts) - 1) / 12), 'NaN'::DOUBLE),
        CAST(COALESCE(g.idx, -1) AS DOUBLE), CAST(COALESCE(c.idx, -1) AS DOUBLE), CAST(COALESCE(j.idx, -1) AS DOUBLE)
    ] AS features
    FROM usable u
    LEFT JOIN dict g ON g.column_name = 'gender' AND g.value = COALESCE(u.gender, '__MISSING__')
    LEFT JOIN dict c ON c.column_name = 'category' AND c.value = COALESCE(u.category, '__MISSING__')
    LEFT JOIN dict j ON j.column_name = 'job' AND j.value = COALESCE(u.job, '__MISSING__')
),
cells AS (SELECT generate_subscripts(features, 1) AS i, unnest(features) AS x FROM raw),
fit AS (
    SELECT list(mean ORDER BY i) AS means, list(dev ORDER BY i) AS devs FROM (
        SELECT i, AVG(x) FILTER (WHERE NOT isnan(x)) AS mean,
               CASE WHEN COALESCE(STDDEV_POP(x) FILTER (WHERE NOT isnan(x)), 0) = 0 THEN 1.0
                    ELSE STDDEV_POP(x) FILTER (WHERE NOT isnan(x)) END AS dev
        FROM cells GROUP BY i)
)
SELECT trans_num,
       list_transform(features, lambda x, i: CASE WHEN isnan(x) THEN x ELSE (x - fit.means[i]) / fit.devs[i] END)
           AS features,
       label
FROM raw, fit
"""
