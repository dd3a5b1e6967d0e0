"""Reading the project's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schema import CARD_TXNS_SCHEMA


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_card_txns(spark: SparkSession, folder: str) -> DataFrame:
    """The raw transaction export, with its declared schema bound by column name."""
    return spark.read.schema(CARD_TXNS_SCHEMA).parquet(f"{folder.rstrip('/')}/card_txns.parquet")
