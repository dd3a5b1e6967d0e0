"""Features from what a card or merchant did before, and the times they rest on.

A window over one card or merchant would send all its rows to one task. Here a
busy key is cut into slices of time first. Each slice also gets what it needs to
know of earlier ones: the rows of the last hours, or the totals of all days before.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import parse_timestamp
from .ordered import running_totals

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

#: Amounts are added up exactly, to a millionth of the currency unit. One that
#: is too large for this type (10^22 and more) counts as missing.
MONEY = "decimal(28,6)"


def one_per_transaction(df: DataFrame, *columns: str, key: str = "trans_num") -> DataFrame:
    """``key`` and ``columns``, one row for each transaction however often it was sent."""
    return df.select(key, *columns).dropDuplicates([key])


def transaction_time(time: str = "trans_date_trans_time", unix_time: str = "unix_time") -> Column:
    """The time as written; where that can't be read, ``unix_time`` seconds after 1970, free of zones."""
    return F.coalesce(parse_timestamp(time), F.expr(f"{EPOCH} + make_dt_interval(0, 0, 0, {unix_time})"))


def seconds_of(ts: str) -> Column:
    """Whole seconds from 1970 to a time without zone."""
    return F.expr(f"timestampdiff(SECOND, {EPOCH}, {ts})")


def recent_activity(txns: DataFrame, spans: Mapping[str, int], card: str = "cc_num", ts: str = "trans_ts",
                    amount: str = "amt", slice_days: int = 7) -> DataFrame:
    """Add ``txns_<name>`` and ``amt_<name>`` for each span of seconds.

    They count and total the same card's transactions from 1 second to the whole
    span earlier; the same second never counts. A missing amount adds 0. Rows
    without a time get nulls and count for no other.

    Each card's time is cut into slices of ``slice_days``, and the rows at the end
    of a slice also go to the next, as far back as the longest span reaches. So
    no task holds more of a card than one slice, and all sums are running sums.
    """
    slice_seconds, reach = slice_days * 86_400, max(spans.values())
    if reach > slice_seconds:
        raise ValueError("a slice must be at least as long as the longest span")
    at, slot = F.col("_at"), F.floor(F.col("_at") / slice_seconds)
    timed = txns.where(F.col(ts).isNotNull()).withColumn("_at", seconds_of(ts))
    near_end = (slot + 1) * slice_seconds - at <= reach
    placed = timed.withColumns({
        "_own": slot, "_slot": F.explode(F.when(near_end, F.array(slot, slot + 1)).otherwise(F.array(slot)))})
    by_card = Window.partitionBy(card, "_slot").orderBy("_at")
    money = F.coalesce(F.col(amount).try_cast(MONEY), F.lit(0).cast(MONEY))

    def earlier(value: Column, least: int) -> Column:
        return F.coalesce(value.over(by_card.rangeBetween(Window.unboundedPreceding, -least)), F.lit(0))

    new = {}
    for name, span in spans.items():
        for column, value in ((f"txns_{name}", F.count(F.lit(1))), (f"amt_{name}", F.sum(money))):
            new[column] = (earlier(value, 1) - earlier(value, span + 1)).cast("double" if column[0] == "a" else "bigint")
    known = placed.select("*", *[c.alias(n) for n, c in new.items()]).where("_slot = _own")
    untimed = txns.where(F.col(ts).isNull()).select(
        "*", *[F.lit(None).cast("double" if n[0] == "a" else "bigint").alias(n) for n in new])
    return known.select(*txns.columns, *new).unionByName(untimed)


def totals_before(events: DataFrame, keys: Sequence[str], day: str, values: Mapping[str, Column]) -> DataFrame:
    """For each key and day with rows, the sums of ``values`` over all earlier days.

    Rows are added up by key and day first, map side, so a busy key has one row a
    day; running sums over slices of those rows do the rest.
    """
    daily = events.groupBy(*keys, day).agg(
        *[F.sum(F.coalesce(v.cast("bigint"), F.lit(0))).alias(n) for n, v in values.items()])
    running = running_totals(daily, keys, [day], list(values))
    return running.select(*keys, day, *[(F.col(f"cum_{n}") - F.col(n)).alias(n) for n in values])
