"""Strict and lenient parsing of the export's time and date text.

Every parser returns null for text it cannot read and never raises, so a bad
value cannot stop a job even with ANSI mode on. Times are built from their
parts with ``try_make_timestamp_ntz``: no session time zone or daylight-saving
rule takes part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``\z`` is the very end of the text; ``$`` would also match before a last line break.
# Second 60 is ruled out here, since Spark would carry it into the next minute.
_TIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
_ISO_T_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DAY_FIRST_RE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _part(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).cast("int")


def _ymd_hms(text: Column, hour: bool = True) -> Column:
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(
        _part(text, 1, 4), _part(text, 6, 2), _part(text, 9, 2),
        _part(text, 12, 2) if hour else zero,
        _part(text, 15, 2) if hour else zero,
        _part(text, 18, 2) if hour else zero,
    )


def _nonzero_year(text: Column, pos: int = 1) -> Column:
    return F.substring(text, pos, 4) != F.lit("0000")


def parse_timestamp(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` exactly, as a time without zone; else null.

    Other forms (ISO ``T``, date only, day first, surrounding spaces) and
    impossible dates or times give null.
    """
    text = _col(c).cast("string")
    ok = text.rlike(_TIME_RE) & _nonzero_year(text)
    return F.when(ok, _ymd_hms(text)).cast("timestamp_ntz")


def parse_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` exactly, as a date; else null (zero parts and 30 February too)."""
    text = _col(c).cast("string")
    ok = text.rlike(_DATE_RE) & _nonzero_year(text)
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd")).cast("date")


def parse_lenient_timestamp(c: Column | str) -> Column:
    """Times in the common forms the export has held.

    ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-ddTHH:mm:ss``, ``yyyy-MM-dd`` (midnight)
    and day-first ``dd/MM/yyyy HH:mm``; surrounding spaces are ignored and
    anything unreadable is null.
    """
    text = F.trim(_col(c).cast("string"))
    plain = text.rlike(_TIME_RE) | text.rlike(_ISO_T_RE)
    day_first = F.try_make_timestamp_ntz(
        _part(text, 7, 4), _part(text, 4, 2), _part(text, 1, 2),
        _part(text, 12, 2), _part(text, 15, 2), F.lit(0),
    )
    return (
        F.when(plain & _nonzero_year(text), _ymd_hms(text))
        .when(text.rlike(_DATE_RE) & _nonzero_year(text), _ymd_hms(text, hour=False))
        .when(text.rlike(_DAY_FIRST_RE) & _nonzero_year(text, 7), day_first)
        .cast("timestamp_ntz")
    )


def parse_lenient_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` with surrounding spaces removed; invalid dates give null."""
    return parse_date(F.trim(_col(c).cast("string")))


def parse_with_formats(c: Column | str, formats: Sequence[str]) -> Column:
    """First of ``formats`` (Spark datetime patterns) that reads the text, else null."""
    text = _col(c).cast("string")
    return F.coalesce(
        *[F.try_to_timestamp(text, F.lit(fmt)).cast("timestamp_ntz") for fmt in formats]
    )
