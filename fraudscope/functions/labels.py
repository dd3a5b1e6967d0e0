"""Label, category and threshold expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..spec import EXCLUSIVE_THRESHOLD_MODELS, MISSING_TOKEN


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_category(c: Column | str, token: str = MISSING_TOKEN) -> Column:
    """Missing category as ``token``; other values unchanged, as text."""
    return F.coalesce(_col(c).cast("string"), F.lit(token))


def is_valid_label(c: Column | str) -> Column:
    """True exactly when the label is 0 or 1 (null gives false)."""
    x = _col(c)
    return F.coalesce(x.isin(0, 1), F.lit(False))


def apply_threshold(score: Column | str, threshold: float = 0.5, inclusive: bool = True) -> Column:
    """1 when the score reaches the threshold (or passes it, if not inclusive); null stays null."""
    s = _col(score)
    hit = s >= F.lit(threshold) if inclusive else s > F.lit(threshold)
    return hit.cast("int")


def model_threshold_rule(model: Column | str, score: Column | str, threshold: float = 0.5,
                         exclusive_models: Iterable[str] = EXCLUSIVE_THRESHOLD_MODELS) -> Column:
    """Predicted class under each model's own rule.

    The cluster job's models predict fraud above the threshold, the others at
    it and above.
    """
    s = _col(score)
    return (F.when(_col(model).isin(*list(exclusive_models)), s > F.lit(threshold))
            .otherwise(s >= F.lit(threshold))).cast("int")
