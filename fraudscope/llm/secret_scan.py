"""Secrets in text: fixed patterns, and strings that a primed compressor finds new.

Three patterns catch assigned passwords and keys, cloud access keys and long hex
strings. Beyond them, every long string within reach of a word such as "key" or
"bearer" is weighed by zstandard, primed with a dictionary of identifiers and
the text around the string, in which other copies of it are blanked. Names,
paths and strings with a pattern cost few bytes there; one that costs nearly as
much as a random string of its letters and length is reported at all its places,
also those far from such a word.

Null and empty texts have no secrets. Offsets count code points, ends excluded.
Every row is scanned by itself, so repeated rows have the same spans, and an empty
table gives no rows.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .encoding import slices

KINDS = ("assign", "access", "hex", "novel")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_SENSITIVE = re.compile("secret|token|key|passw|credential|bearer|auth|private|signature", re.IGNORECASE | re.ASCII)
#: A long string, with further parts that dots join to it.
_LONG = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}(?:\.[A-Za-z0-9+/_=-]{10,})*", re.ASCII)
#: Words and numbers joined by marks, as names and paths are; a secret mixes letters and digits without such order.
_NAME = re.compile(r"(?:[+/_=.-]*(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)(?![A-Za-z0-9]))+[+/_=.-]*")
#: Characters between a sensitive word and the end of its reach, across lines and other strings.
REACH = 100
#: Names that code and settings are made of.
IDENTIFIERS = (b"configuration connection_string database_url environment production development authorization "
               b"authentication application/json content-type https://www.example.com/index.html username hostname "
               b"public static final String function return import export default true false null undefined "
               b"abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 your_api_key_here placeholder ")


class Span(NamedTuple):
    """A secret of one kind at text[start:end]."""

    start: int
    kind: int
    end: int


def novelty(candidate: str, around: str) -> float:
    """Marginal compressed bytes of a string, given identifiers and its surroundings,
    as a share of those of a random string of the same letters and length."""
    primer = zstandard.ZstdCompressionDict(IDENTIFIERS + around.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    press = zstandard.ZstdCompressor(level=3, dict_data=primer, write_checksum=False, write_content_size=False)
    chance = "".join(random.Random(0).choices(sorted(set(candidate)), k=len(candidate)))
    own, other, empty = (len(press.compress(x.encode())) for x in (candidate, chance, ""))
    return (own - empty) / max(1, other - empty)


def _around(text: str, start: int, end: int, size: int) -> str:
    """``size`` characters on each side of text[start:end], with copies of it blanked."""
    wanted, blank = text[start:end], " " * (end - start)
    reach = size + end - start  # holds every copy whole that touches the surroundings
    before = text[max(0, start - reach):start].replace(wanted, blank)
    return before[-size:] + text[end:end + reach].replace(wanted, blank)[:size]


def find_secrets(text: str | None, min_novelty: float = 0.75, surroundings: int = 400) -> list[Span]:
    """All spans by start, then kind in the order of ``KINDS``."""
    if not text:
        return []
    lower, found = text.lower(), []
    if any(w in lower for w in _ASSIGN_WORDS):
        found += [Span(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [Span(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [Span(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    taken, values = bytearray(len(text)), set()
    for span in found:
        taken[span.start:span.end] = b"\1" * (span.end - span.start)
    if _SENSITIVE.search(text):
        for m in _LONG.finditer(text):
            a, b = m.span()
            mixed = re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])
            if (mixed and not _NAME.fullmatch(m[0]) and m[0] not in values and taken.find(1, a, b) < 0 and _SENSITIVE.search(text, max(0, a - REACH), a)
                    and novelty(m[0], _around(text, a, b, surroundings)) >= min_novelty):
                values.add(m[0])
    for value in sorted(values, key=len, reverse=True):
        for m in re.finditer(re.escape(value), text):
            if taken.find(1, *m.span()) < 0:
                found.append(Span(m.start(), 3, m.end()))
                taken[m.start():m.end()] = b"\1" * len(value)
    return sorted(found)


def redact(text: str, spans: list[Span], mark: str = "[secret]") -> str:
    """The text with every span, or overlapping group of spans, replaced by a mark."""
    out, at = [], 0
    for span in spans:
        if span.start >= at:
            out += [text[at:span.start], mark]
        at = max(at, span.end)
    return "".join([*out, text[at:]])


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", carried: Sequence[str] = ()) -> DataFrame:
    """(doc_id, spans array<struct<start, kind, end>>, redacted string) of every row,
    and its ``carried`` columns; a null text stays null."""
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column(1).to_pylist()
            found = [find_secrets(x) for x in texts]
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([[{"start": s.start, "kind": KINDS[s.kind], "end": s.end} for s in f] for f in found], spans_type),
                pa.array([redact(x, f) if f else x for x, f in zip(texts, found, strict=True)], pa.string()),
                *batch.columns[2:]], names=["doc_id", "spans", "redacted", *batch.schema.names[2:]])

    added = StructType.fromDDL("doc_id bigint, spans array<struct<start: bigint, kind: string, end: bigint>>, redacted string")
    return (docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"), *carried)
            .mapInArrow(scan, StructType([*added, *docs.select(*carried).schema])))
