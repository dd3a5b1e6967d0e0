"""Great-circle distance between cardholder home and merchant."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..spec import EARTH_RADIUS_KM


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1: Column | str, lon1: Column | str,
                 lat2: Column | str, lon2: Column | str,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km; null when any coordinate is null or NaN.

    ``a`` is capped at 1 so rounding near antipodes cannot leave asin's
    domain. The cap is a ``when`` and not ``least``, which would skip nulls.
    """
    coords = [_col(c) for c in (lat1, lon1, lat2, lon2)]
    p1, l1, p2, l2 = (F.radians(c) for c in coords)
    a = (F.pow(F.sin((p2 - p1) / 2), 2)
         + F.cos(p1) * F.cos(p2) * F.pow(F.sin((l2 - l1) / 2), 2))
    capped = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    valid = None
    for c in coords:
        ok = c.isNotNull() & ~F.isnan(c)
        valid = ok if valid is None else valid & ok
    return F.when(valid, F.lit(2.0 * radius_km) * F.asin(F.sqrt(capped))).cast("double")
