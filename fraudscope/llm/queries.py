"""Each corpus operator applied to its whole table in a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from ..sources.tables import read_table
from . import alignment, language, line_cleaning, packing, secret_scan, simhash, token_files, url_filter, word_bpe
from .encoding import tokenizer_file
from .inner_product import top_inner_products
from .main_text import main_text
from .repeated_windows import remove_repeats

URL_RULES = [
    url_filter.Rule("allow", "org/"), url_filter.Rule("block", "example.org/es/"),
    url_filter.Rule("block", "example.org/en/1"), url_filter.Rule("allow", "com/fr/"), url_filter.Rule("block", "com/de/"),
]


def clean_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text counts and the verdict of line-first cleaning for every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return line_cleaning.clean_lines(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_share")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near copies."""
    groups = simhash.near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def store_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token-id files, read them back and give each document's place and checksum."""
    path = fresh_dir(spark, "token_files")
    token_files.write_token_files(read_table(spark, sf_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's language, by a model that never saw the fifth of documents that is held out."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = language.identify(docs, language.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def _positions(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, and where all of them are."""
    found = secret_scan.scan_secrets(read_table(spark, sf_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    by_pattern = F.filter("spans", lambda s: s["kind"] != "novel")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(_positions(by_pattern), 256).alias("base_sha256"), _positions(F.col("spans")).alias("spans"))


def encode_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded by word BPE and decoded again, as checksums."""
    coded = word_bpe.encode_and_decode(read_table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages of 20 words and more that occurred earlier in the corpus."""
    kept = remove_repeats(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def judge_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page's URL, by rule or by character model."""
    return url_filter.filter_urls(read_table(spark, sf_dir, "pages"), URL_RULES)


def pack_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens."""
    packed = packing.pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=1)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector with all others."""
    return top_inner_products(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def extract_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, sf_dir, "pages")
    return pages.select("page_id", "url", main_text("html").alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))


def align_tokenizers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's tokens by two tokenizers, aligned, and how usual the links between them are."""
    aligned = alignment.align(read_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                              tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    path = fresh_dir(spark, "aligned_documents")
    aligned.withColumn("groups_sha256", digest).drop("groups").write.parquet(path)
    return alignment.rate_links(spark.read.parquet(path)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
