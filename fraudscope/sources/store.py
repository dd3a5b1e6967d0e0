"""The stored transaction table, one folder for each month."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType


def add_new_rows(rows: DataFrame, path: str, key: str = "trans_num", month: str = "month") -> None:
    """Append the rows whose key their month does not hold yet.

    Nothing stored is ever rewritten. A load that stopped halfway is finished by
    running it again, since what it had stored is then left out. ``rows`` must
    have distinct keys, and a key always the same month. Months are written in
    files of even size, so one with most rows is divided among tasks.
    """
    try:
        stored = read_store(rows.sparkSession, path, rows.schema, month)
    except AnalysisException:  # no table yet
        stored = None
    if stored is not None:
        touched = [r[0] for r in rows.select(month).distinct().collect()]
        held = stored.where(F.col(month).isin(touched)).select(month, key)  # reads these months' folders alone
        rows = rows.join(held, [month, key], "left_anti").select(*rows.columns)
    rows.hint("rebalance", month).write.mode("append").partitionBy(month).parquet(path)


def read_store(spark: SparkSession, path: str, schema: StructType, month: str = "month") -> DataFrame:
    """The stored table with the columns of ``schema``."""
    fields = [f for f in schema.fields if f.name != month] + [StructField(month, DateType())]
    return spark.read.schema(StructType(fields)).parquet(path).select(*schema.names)
