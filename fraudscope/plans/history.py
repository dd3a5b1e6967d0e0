"""Jobs that follow cards and merchants through time, and the curated table they can rest on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import fill_category, parse_date, parse_timestamp
from ..operators.features import usable_rows
from ..operators.history import (one_per_transaction, recent_activity, seconds_of, totals_before,
                                 transaction_time)
from ..session import fresh_dir
from ..sources.store import add_new_rows, read_store
from ..sources.tables import read_card_txns

KEY = "trans_num"
TIME = "trans_date_trans_time"


def card_velocity_features(spark: SparkSession, folder: str) -> DataFrame:
    """How often and for how much a card was used in the hour and the day before each transaction.

    Thieves use a card in bursts, which no single transaction shows.
    """
    txns = one_per_transaction(read_card_txns(spark, folder), "cc_num", TIME, "amt").withColumn(
        "trans_ts", parse_timestamp(TIME))
    found = recent_activity(txns, {"1h": 3_600, "24h": 86_400})
    return found.select(KEY, "cc_num", "trans_ts", "txns_1h", "amt_1h", "txns_24h", "amt_24h")


def curate(raw: DataFrame) -> DataFrame:
    """One clean row for each transaction of an export, with its time and the month it belongs to."""
    passed = ("cc_num", "merchant", "category", "amt", "gender", "job", "city_pop", "lat", "long", "merch_lat",
              "merch_long", "is_fraud")
    rows = one_per_transaction(raw, TIME, "unix_time", "dob", *passed).withColumns(
        {"trans_ts": transaction_time(), "dob_date": parse_date("dob")})
    month = F.trunc(F.to_date("trans_ts"), "month").alias("month")
    return rows.select(KEY, month, "trans_ts", "cc_num", "merchant", "category", "amt", "gender", "job", "dob_date",
                       "city_pop", "lat", "long", "merch_lat", "merch_long", "is_fraud")


def curate_transactions(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Load the export into the transaction table at ``table``, stored by month, and read the table back.

    Late rows go to their own month. Loading the same export again, or one that
    repeats earlier rows, adds only what the table lacks.
    """
    table = table or fresh_dir(spark, "transactions")
    rows = curate(read_card_txns(spark, folder))
    add_new_rows(rows, table)
    return read_store(spark, table, rows.schema)


def merchant_fraud_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions, frauds and their share for every merchant and category."""
    txns = one_per_transaction(usable_rows(read_card_txns(spark, folder)), "merchant", "category", "is_fraud")
    return (txns.groupBy("merchant", fill_category("category").alias("category"))
            .agg(F.count("*").alias("txns"), F.sum("is_fraud").alias("frauds"))
            .withColumn("fraud_rate", F.col("frauds") / F.col("txns")))


def merchant_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each merchant's fraud record, and the card's visits there, up to the day before the transaction."""
    txns = one_per_transaction(read_card_txns(spark, folder), "cc_num", "merchant", "is_fraud", TIME, "unix_time")
    txns = txns.select(KEY, "cc_num", "merchant", "is_fraud", F.to_date(transaction_time()).alias("day"))
    record = totals_before(txns, ["merchant"], "day", {
        "txns_before": F.col("is_fraud").isin(0, 1), "frauds_before": F.col("is_fraud") == 1})
    visits = totals_before(txns, ["cc_num", "merchant"], "day", {"card_visits_before": F.lit(1)})
    return (txns.join(record, ["merchant", "day"]).join(visits, ["cc_num", "merchant", "day"])
            .select(KEY, "txns_before", "frauds_before",
                    F.when(F.col("txns_before") > 0, F.col("frauds_before") / F.col("txns_before"))
                    .alias("fraud_rate_before"), "card_visits_before"))


def common_purchase_points(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Merchants whose customers are defrauded within ``days`` of buying there, against all merchants.

    A high lift is the usual sign of a place where card data is stolen.
    """
    txns = one_per_transaction(usable_rows(read_card_txns(spark, folder)), "cc_num", "merchant", "is_fraud", TIME,
                               "unix_time")
    txns = txns.withColumn("trans_ts", transaction_time()).select("cc_num", "merchant", "is_fraud",
                                                                  seconds_of("trans_ts").alias("at"))
    hits = txns.where("is_fraud = 1").groupBy("cc_num").agg(F.min("at").alias("hit"))
    bought = txns.where("is_fraud = 0").join(hits, "cc_num", "left").where("hit IS NULL OR at < hit")
    soon: Column = F.coalesce(F.col("hit") - F.col("at") <= days * 86_400, F.lit(False))
    by_merchant = bought.groupBy("merchant").agg(F.count("*").alias("purchases"), F.count_if(soon).alias("followed"))
    overall = by_merchant.agg((F.sum("followed") / F.sum("purchases")).alias("overall"))  # a single row
    share = F.col("followed") / F.col("purchases")
    return by_merchant.crossJoin(F.broadcast(overall)).select(
        "merchant", "purchases", "followed", share.alias("followed_share"),
        F.when(F.col("overall") > 0, share / F.col("overall")).alias("lift"))


# ---- reference SQL ----------------------------------------------------------------------
# What the jobs above return, in SQL over the export (DuckDB dialect), for the tests.

_TXNS = """
WITH txns AS (
    SELECT *, CASE WHEN regexp_full_match(trans_date_trans_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN TRY_CAST(trans_date_trans_time AS TIMESTAMP) END AS read_ts,
           COALESCE(read_ts, make_timestamp(unix_time * 1000000)) AS ts
    FROM (SELECT DISTINCT ON (trans_num) * FROM card_txns)
)
"""

CARD_VELOCITY_FEATURES_SQL = _TXNS + """
SELECT t.trans_num, t.cc_num, t.read_ts AS trans_ts,
       CASE WHEN t.read_ts IS NOT NULL THEN COUNT(e.trans_num) FILTER (e.read_ts >= t.read_ts - INTERVAL 1 HOUR) END AS txns_1h,
       CASE WHEN t.read_ts IS NOT NULL
            THEN COALESCE(SUM(e.amt) FILTER (e.read_ts >= t.read_ts - INTERVAL 1 HOUR), 0) END AS amt_1h,
       CASE WHEN t.read_ts IS NOT NULL THEN COUNT(e.trans_num) END AS txns_24h,
       CASE WHEN t.read_ts IS NOT NULL THEN COALESCE(SUM(e.amt), 0) END AS amt_24h
FROM txns t LEFT JOIN txns e
  ON e.cc_num = t.cc_num AND e.read_ts < t.read_ts AND e.read_ts >= t.read_ts - INTERVAL 24 HOUR
GROUP BY t.trans_num, t.cc_num, t.read_ts
"""

CURATE_TRANSACTIONS_SQL = _TXNS + """
SELECT trans_num, CAST(date_trunc('month', ts) AS DATE) AS month, ts AS trans_ts, cc_num, merchant, category, amt,
       gender, job,
       CASE WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(dob AS DATE) END AS dob_date,
       city_pop, lat, long, merch_lat, merch_long, is_fraud
FROM txns
"""

MERCHANT_FRAUD_RATE_SQL = _TXNS + """
SELECT merchant, COALESCE(category, '__MISSING__') AS category, COUNT(*) AS txns,
       CAST(SUM(is_fraud) AS BIGINT) AS frauds, SUM(is_fraud) / COUNT(*) AS fraud_rate
FROM txns WHERE is_fraud IN (0, 1) GROUP BY ALL
"""

MERCHANT_HISTORY_FEATURES_SQL = _TXNS + """
SELECT t.trans_num, COUNT(e.trans_num) FILTER (e.is_fraud IN (0, 1)) AS txns_before,
       COUNT(e.trans_num) FILTER (e.is_fraud = 1) AS frauds_before,
       CASE WHEN txns_before > 0 THEN frauds_before / txns_before END AS fraud_rate_before,
       COUNT(e.trans_num) FILTER (e.cc_num = t.cc_num) AS card_visits_before
FROM txns t LEFT JOIN txns e ON e.merchant = t.merchant AND CAST(e.ts AS DATE) < CAST(t.ts AS DATE)
GROUP BY t.trans_num
"""

COMMON_PURCHASE_POINTS_SQL = _TXNS + """
, hits AS (SELECT cc_num, MIN(ts) AS hit FROM txns WHERE is_fraud = 1 GROUP BY cc_num),
bought AS (
    SELECT merchant, COALESCE(hit <= ts + INTERVAL 30 DAY, FALSE) AS soon
    FROM txns LEFT JOIN hits USING (cc_num) WHERE is_fraud = 0 AND (hit IS NULL OR ts < hit)
)
SELECT merchant, COUNT(*) AS purchases, COUNT(*) FILTER (soon) AS followed, followed / purchases AS followed_share,
       followed_share / NULLIF((SELECT COUNT(*) FILTER (soon) / COUNT(*) FROM bought), 0) AS lift
FROM bought GROUP BY merchant
"""
