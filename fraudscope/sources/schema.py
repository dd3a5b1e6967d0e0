"""Declared schemas of the tables the jobs read."""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)

# Raw card-transaction export, in export column order.
CARD_TXNS_SCHEMA = StructType([
    StructField("_c0", LongType()),
    StructField("trans_date_trans_time", StringType()),
    StructField("cc_num", LongType()),
    StructField("merchant", StringType()),
    StructField("category", StringType()),
    StructField("amt", DoubleType()),
    StructField("first", StringType()),
    StructField("last", StringType()),
    StructField("gender", StringType()),
    StructField("street", StringType()),
    StructField("city", StringType()),
    StructField("state", StringType()),
    StructField("zip", StringType()),
    StructField("lat", DoubleType()),
    StructField("long", DoubleType()),
    StructField("city_pop", LongType()),
    StructField("job", StringType()),
    StructField("dob", StringType()),
    StructField("trans_num", StringType()),
    StructField("unix_time", LongType()),
    StructField("merch_lat", DoubleType()),
    StructField("merch_long", DoubleType()),
    StructField("is_fraud", IntegerType()),
    StructField("merch_zipcode", StringType()),
])

# Exported class-1 scores of evaluation rows.
TXN_SCORES_SCHEMA = StructType([
    StructField("score_id", LongType()),
    StructField("run_id", LongType()),
    StructField("model", StringType()),
    StructField("eval_row", LongType()),
    StructField("label", IntegerType()),
    StructField("probability", DoubleType()),
    StructField("raw_score", DoubleType()),
    StructField("scored_at", TimestampNTZType()),
])

# One metric report of a (run, model), in any of the three jobs' shapes.
METRIC_REPORT_SCHEMA = StructType([
    StructField("run_id", LongType()),
    StructField("model", StringType()),
    StructField("framework", StringType()),
    StructField("reported_at", TimestampNTZType()),
    StructField("auc_roc", DoubleType()),
    StructField("auc_pr", DoubleType()),
    StructField("f1", DoubleType()),
    StructField("precision", DoubleType()),
    StructField("recall", DoubleType()),
    StructField("fraud_precision", DoubleType()),
    StructField("fraud_recall", DoubleType()),
    StructField("tp", LongType()),
    StructField("fp", LongType()),
    StructField("fn", LongType()),
])

# The comparison table: every report shape in one schema, model first.
METRICS_TABLE_SCHEMA = StructType([
    StructField("model", StringType()),
    StructField("run_id", LongType()),
    StructField("framework", StringType()),
    StructField("reported_at", TimestampNTZType()),
    StructField("auc_roc", DoubleType()),
    StructField("auc_pr", DoubleType()),
    StructField("average_precision", DoubleType()),
    StructField("f1", DoubleType()),
    StructField("precision", DoubleType()),
    StructField("recall", DoubleType()),
    StructField("fraud_precision", DoubleType()),
    StructField("fraud_recall", DoubleType()),
    StructField("tp", LongType()),
    StructField("fp", LongType()),
    StructField("fn", LongType()),
])

PARSED_COLUMNS = StructType([
    StructField("trans_ts", TimestampNTZType()),
    StructField("dob_date", DateType()),
    StructField("valid", BooleanType()),
])
