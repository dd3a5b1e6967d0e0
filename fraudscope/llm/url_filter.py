"""URL filtering by rules, and by a character model where no rule fits.

A rule names a host and the beginning of a path; it also covers subdomains, and
the longest fitting rule decides. URLs that rules accept and reject teach two
variable-order Markov models: a character's probability after its last five is
smoothed with that after four, and so on down to none. Any other URL is judged by
the difference of the two log-likelihoods per character, against a threshold
that separates labelled URLs which the models did not learn from.

Every run of letters has its own count, in a table that Spark adds up and joins to
the runs of the URLs to judge, so counts stay exact however many there are. A null
URL, or one without ``://``, has an empty host and path. Without labelled URLs of
both kinds every other URL is allowed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import fresh_dir

ORDER = 5
BLOCK_BITS = 13


class Rule(NamedTuple):
    """``allow`` or ``block`` for a prefix like ``example.org/en/``."""

    verdict: str
    prefix: str


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash, in ASCII lower case."""
    host = F.regexp_extract(_address(url), r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.regexp_extract(_address(url), r"^[^/?#]*([^?#]*)", 1)


def _address(url: Column) -> Column:
    at = F.locate("://", F.coalesce(url, F.lit("")))
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Struct (verdict, prefix) of the longest rule that fits; null if none does."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.prefix)):
        domain, slash, rest = rule.prefix.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.prefix).alias("prefix"))).otherwise(found)
    return found


def _places(urls: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each character of the URLs and each end: the last ORDER + 1 letters there, a byte each, and the URL's number."""
    texts = [b"\x02" * ORDER + (u or "").encode() + b"\x03" for u in urls]
    letters = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64)
    sizes = np.array([len(t) for t in texts], np.int64)
    url = np.repeat(np.arange(len(texts)), sizes)
    inside = np.arange(len(letters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    code = letters.copy()
    for k in range(1, ORDER + 1):
        code[k:] |= letters[:-k] << (8 * k)
    return code[inside >= ORDER], url[inside >= ORDER]


def _run(code: np.ndarray, k: int) -> np.ndarray:
    """The last k letters of each code, as a number that no other run of letters has."""
    return code & ((1 << 8 * k) - 1) | k << 56


def _log_ratios(code: np.ndarray, runs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Log-likelihood of each place's last letter in allowed less that in blocked URLs; ``runs`` are sorted."""
    def times(wanted: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(runs, wanted), len(runs) - 1)
        return np.where(runs[at] == wanted, counts[:, at], 0)

    p = np.full((2, len(code)), 1 / 256)
    for k in range(ORDER + 1):
        p = (times(_run(code, k + 1)) + 4 * p) / (times(_run(code >> 8, k)) + 4)
    blocked, allowed = np.log(np.maximum(p, 1e-12))
    return allowed - blocked


@dataclass
class UrlModel:
    """(run, blocked, allowed): how often each run of letters occurs; and the threshold between the kinds."""

    counts: DataFrame
    threshold: float = 0.0


def _learn(labelled: DataFrame) -> DataFrame | None:
    """Counts of all (url, allowed) rows; None without both kinds."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code, url = _places(batch.column(0).to_pylist())
            allowed = batch.column(1).to_numpy(zero_copy_only=False)[url]
            last = np.diff(url, append=-1) != 0
            # A run is counted where a letter follows it; the longest, and those at the end, have none that does.
            for kind in (False, True):
                own, ends = code[allowed == kind], code[(allowed == kind) & last]
                run, n = np.unique(np.concatenate([_run(own >> 8, k) for k in range(ORDER + 1)] + [_run(own, ORDER + 1)]
                                                  + [_run(ends, k) for k in range(1, ORDER + 1)]), return_counts=True)
                none = np.zeros_like(n)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (run, none if kind else n, n if kind else none)],
                                                 names=["run", "blocked", "allowed"])

    path = fresh_dir(labelled.sparkSession, "url_letters")
    schema = "run bigint, blocked bigint, allowed bigint"
    (labelled.mapInArrow(count, schema).groupBy("run").agg(F.sum("blocked").alias("blocked"), F.sum("allowed").alias("allowed"))
     .write.parquet(path))
    counts = labelled.sparkSession.read.schema(schema).parquet(path)
    return counts if counts.where("run = 0 AND blocked > 0 AND allowed > 0").count() else None


def _score(rows: DataFrame, model: UrlModel, columns: str) -> DataFrame:
    """Adds ``score``, the mean log-ratio of a URL's characters, to rows whose last columns are ``url`` and ``block``.

    Each block of rows meets the counts of just the runs that occur in it.
    """
    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = batch.column(1).to_numpy()
            for b in np.unique(block):
                code = np.unique(_places(batch.column(0).filter(pa.array(block == b)).to_pylist())[0])
                run = np.unique(np.concatenate([_run(x, k + i) for i, x in enumerate((code >> 8, code)) for k in range(ORDER + 1)]))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(run), b)), pa.array(run)], names=["block", "run"])

    def score(urls: pa.Table, known: pa.Table) -> pa.Table:
        run, first = np.unique(known["run"].to_numpy(), return_index=True)
        counts = np.array([known[kind].to_numpy()[first] for kind in ("blocked", "allowed")])
        code, url = _places(urls["url"].to_pylist())
        code, at = np.unique(code, return_inverse=True)
        total = np.bincount(url, _log_ratios(code, run, counts)[at], len(urls)) if len(urls) else np.empty(0)
        return urls.drop_columns(["url", "block"]).append_column(
            "score", pa.array(total / np.maximum(np.bincount(url, minlength=len(urls)), 1)))

    known = rows.select("url", "block").mapInArrow(wanted, "block bigint, run bigint").join(model.counts, "run")
    return rows.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(score, columns + ", score double")


def fit(labelled: DataFrame) -> UrlModel | None:
    """Learn from four fifths of the (url, allowed boolean, block) rows, and set the threshold on the rest."""
    held = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    counts = _learn(labelled.where(~held).select("url", "allowed"))
    if counts is None:
        return None
    model = UrlModel(counts)
    scored = _score(labelled.where(held).select("allowed", "url", "block"), model, "allowed boolean")
    cells = scored.groupBy(F.round(F.greatest(F.lit(-20.0), F.least(F.lit(20.0), "score")), 2).alias("score")).agg(
        F.sum(F.col("allowed").cast("long")).alias("good"), F.sum((~F.col("allowed")).cast("long")).alias("bad"))
    table = np.array([tuple(r) for r in cells.orderBy("score").collect()], float).reshape(-1, 3)
    good, bad = table[:, 1].sum(), table[:, 2].sum()
    if good and bad:
        # Allowed URLs below each score and blocked ones from it on, as shares of their kind.
        lost = (np.cumsum(table[:, 1]) - table[:, 1]) / good + (bad - np.cumsum(table[:, 2]) + table[:, 2]) / bad
        best = int(lost.argmin())
        model.threshold = float((table[best, 0] + table[max(0, best - 1), 0]) / 2)
    return model


def filter_urls(pages: DataFrame, rules: list[Rule], key: str = "page_id", url: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict, score) of every row; ``score`` is null where a rule decides."""
    spark = pages.sparkSession
    rows = pages.select(F.col(key).cast("bigint").alias("page_id"), F.col(url).alias("url"))
    rows = rows.select("*", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rows = rows.select("*", fitting_rule(F.col("host"), F.col("path"), rules).alias("fit"))
    # Rows that are stored behind each other form a block of bounded size.
    rows = rows.withColumn("block", F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS))
    path = fresh_dir(spark, "urls")
    rows.write.parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)
    model = fit(rows.where("fit IS NOT NULL").select(
        "url", (F.col("fit.verdict") == "allow").alias("allowed"), "block"))
    by_rule = rows.where("fit IS NOT NULL").select(
        "page_id", "host", "path", F.col("fit.prefix").alias("rule"), F.col("fit.verdict").alias("verdict"),
        F.lit(None).cast("double").alias("score"))
    rest = rows.where("fit IS NULL").select("page_id", "host", "path", "url", "block")
    scored = (_score(rest, model, "page_id bigint, host string, path string") if model
              else rest.drop("url", "block").withColumn("score", F.lit(0.0)))
    threshold = model.threshold if model else 0.0
    return by_rule.union(scored.select(
        "page_id", "host", "path", F.lit(None).cast("string").alias("rule"),
        F.when(F.col("score") >= threshold, "allow").otherwise("block").alias("verdict"), "score"))
