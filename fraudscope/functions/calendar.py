"""Calendar parts of a transaction time and their cyclic encodings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of_day(ts: Column | str) -> Column:
    """Hour, 0 to 23."""
    return F.hour(_col(ts))


def weekday_from_sunday(ts: Column | str) -> Column:
    """Day of week with Sunday 0 to Saturday 6 (the cluster job's origin)."""
    return F.dayofweek(_col(ts)) - 1


def weekday_from_monday(ts: Column | str) -> Column:
    """Day of week with Monday 0 to Sunday 6 (the single-machine jobs' origin)."""
    return F.weekday(_col(ts))


def month_of_year(ts: Column | str) -> Column:
    """Month, 1 to 12."""
    return F.month(_col(ts))


def cyclical_encode(x: Column | str, period: float, origin: float = 0.0) -> tuple[Column, Column]:
    """(sine, cosine) of 2π(x - origin)/period, so that the ends of a cycle meet."""
    angle = F.lit(2.0 * math.pi) * (_col(x) - F.lit(origin)) / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def age_years(ts: Column | str, dob: Column | str, default: int | None = None) -> Column:
    """Whole days from birth to the transaction date over 365, truncated toward zero.

    Null when either side is null, unless ``default`` is given.
    """
    days = F.datediff(F.to_date(_col(ts)), _col(dob))
    age = (days / F.lit(365)).cast("int")
    return age if default is None else F.coalesce(age, F.lit(int(default)))
