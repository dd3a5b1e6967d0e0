"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, sf_dir) and works on all documents that the one
before it kept; its result is written as Parquet and read again for the next.
All but the last return the columns of ``documents``.

Repeated rows are near copies of each other, so one of them stays. A document
without an id passes through all stages; only its passages are not compared with
those of others, since no id says which came first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.llm import line_cleaning, packing, secret_scan, simhash
from fraudscope.llm.encoding import tokenizer_file
from fraudscope.llm.repeated_windows import remove_repeats
from fraudscope.session import fresh_dir
from fraudscope.sources.tables import read_table


def _narrow(docs: DataFrame) -> DataFrame:
    """(doc_id, text, rest): all other columns travel in ``rest``, so their names can't clash with those that a stage adds."""
    held = [F.col(_quoted(c)).alias(f"c{i}") for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*held or [F.lit(0).alias("none")]).alias("rest"))


def _widen(rows: DataFrame, docs: DataFrame, text: Column | None = None) -> DataFrame:
    """The rows with the columns of ``docs`` again; a new text brings its length."""
    new = {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if text is not None:
        new |= {"text": text, "n_chars": F.length(text).cast("bigint")}
    return rows.select(*[new.get(c, F.col(f"rest.c{i}")).alias(c) for i, c in enumerate(docs.columns)])


def _quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def clean_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and failing lines from the others."""
    return _widen(line_cleaning.clean_lines(_narrow(docs)).where("kept"), docs, F.col("clean_text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, that with the smallest id; a null id comes last."""
    # Ids can be null or stand in several rows, so the rows are numbered, and stored to keep their numbers.
    numbered, path = _narrow(docs).withColumn("row_no", F.monotonically_increasing_id()), fresh_dir(spark, "numbered_documents")
    numbered.write.parquet(path)
    rows = spark.read.schema(numbered.schema).parquet(path)
    groups = simhash.near_duplicate_groups(rows, key="row_no").select(F.col("doc_id").alias("row_no"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_no")
    first = (groups.join(rows.select("row_no", "doc_id"), "row_no").groupBy("component_id").agg(F.min(order).alias("first"))
             .select("first.row_no"))
    return _widen(rows.join(first, "row_no", "left_semi"), docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occurred earlier; documents of which nothing is left go."""
    kept = remove_repeats(_narrow(docs), carried=["rest"]).where("kept_text <> ''")
    return _widen(kept, docs, F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text")))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark."""
    return _widen(secret_scan.scan_secrets(_narrow(docs), carried=["rest"]), docs, F.col("redacted"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("quality rules", clean_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
