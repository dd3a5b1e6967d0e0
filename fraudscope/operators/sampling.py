"""Reproducible sampling and splitting.

Each row's fate comes from a keyed hash of (salt, key, copy number), so it does
not depend on partitioning or on how often a job is rerun, unlike
``randomSplit``. Rows that share a key (re-sent copies) get copy numbers 0, 1,
... so that each copy is decided on its own. Sampling, test selection and the
validation holdout use different salts: otherwise a small sample would fall
wholly on one side of a split.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ordered import rank_rows

COPY = "_copy"
_MASK53 = (1 << 53) - 1


def uniform(salt: str, *cols: str | Column) -> Column:
    """A number in [0, 1) fixed by the salt and the columns' values."""
    h = F.xxhash64(F.lit(salt), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return h.bitwiseAND(F.lit(_MASK53)) / F.lit(float(1 << 53))


def with_copy_index(df: DataFrame, key: str) -> DataFrame:
    """Add ``_copy``: 0 for the first row of a key, 1, 2, ... for repeats.

    Only keys that occur more than once are numbered with a window; the key
    counts are a narrow aggregate and the repeated keys are joined back (a
    broadcast when they are few, which AQE decides from their real size).
    """
    repeated = (df.groupBy(key).count().filter(F.col("count") > 1)
                .select(key, F.lit(True).alias("_repeated")))
    marked = df.join(repeated, key, "left")
    single = marked.filter(F.col("_repeated").isNull()).drop("_repeated").withColumn(COPY, F.lit(0))
    copies = marked.filter(F.col("_repeated")).drop("_repeated")
    w = Window.partitionBy(key).orderBy(*[c for c in copies.columns if c != key] or [key])
    numbered = copies.withColumn(COPY, F.row_number().over(w) - 1)
    return single.unionByName(numbered).select(*df.columns, COPY)


def sample_to_size(df: DataFrame, n: int = 10_000, seed: int = 42, key: str = "trans_num",
                   total: int | None = None) -> DataFrame:
    """Bernoulli sample keeping each row with probability min(n / N, 1)."""
    N = df.count() if total is None else total
    p = 1.0 if N <= n else n / N
    keyed = with_copy_index(df, key)
    return keyed.filter(uniform(f"sample:{seed}", key, COPY) < F.lit(p)).drop(COPY)


def random_split(df: DataFrame, test: float = 0.2, seed: int = 42, key: str = "trans_num",
                 split_col: str = "split") -> DataFrame:
    """Each transaction is 'test' with probability ``test``, otherwise 'train'.

    The draw is a hash of the seed and the key, so the split is one projection
    (no shuffle) and independent of partitioning. Re-sent copies of a
    transaction share its draw and land in the same split, so no transaction
    is both trained on and tested.
    """
    u = uniform(f"split:{seed}", key)
    return df.withColumn(split_col, F.when(u < F.lit(test), "test").otherwise("train"))


def stratified_split(df: DataFrame, label: str = "label", test: float = 0.2, seed: int = 42,
                     key: str = "trans_num", split_col: str = "split") -> DataFrame:
    """Split each class about test/(1-test) on its own, as the cluster job does.

    Rows whose label is not 0 or 1 are dropped.
    """
    usable = df.filter(F.col(label).isin(0, 1))
    u = uniform(f"strata:{seed}", F.col(label), key)
    return usable.withColumn(split_col, F.when(u < F.lit(test), "test").otherwise("train"))


def largest_remainder_quotas(class_sizes: dict[int, int], test: float = 0.2) -> dict[int, int]:
    """Share ceil(test * n) test places among classes by largest remainder."""
    n = sum(class_sizes.values())
    total = math.ceil(test * n - 1e-9) if n else 0
    if n == 0:
        return {c: 0 for c in class_sizes}
    raw = {c: total * m / n for c, m in class_sizes.items()}
    quotas = {c: math.floor(v) for c, v in raw.items()}
    left = total - sum(quotas.values())
    for c in sorted(raw, key=lambda c: (-(raw[c] - quotas[c]), c))[:left]:
        quotas[c] += 1
    return quotas


#: Ranges of the draw that a class is first counted in. Only the rows of the
#: range that holds the cut-off are looked at one by one.
DRAW_RANGES = 1 << 16


def _cut_offs(df: DataFrame, group: str, place: Column, wanted: dict[int, int]) -> dict[int, tuple]:
    """For each group the ``place`` at which its first ``wanted`` rows end: (place, rows before it, rows at it)."""
    counts = df.groupBy(group, place.alias("at")).agg(F.count("*").alias("n"))
    need = F.element_at(F.create_map(*[F.lit(x) for pair in wanted.items() for x in pair]), F.col(group))
    total = F.sum("n").over(Window.partitionBy(group).orderBy("at"))
    found = (counts.withColumns({"before": total - F.col("n"), "need": need})
             .where((F.col("before") < F.col("need")) & (F.col("before") + F.col("n") >= F.col("need"))))
    return {r[group]: (r["at"], r["before"], r["n"]) for r in found.collect()}


def _mark_first(df: DataFrame, group: str, draw: str, key: str, wanted: dict[int, int], mark: str) -> DataFrame:
    """Add ``mark``: whether a row is among the ``wanted`` rows of its group whose draws are smallest.

    Two counts over the group and the draw find the cut-off, so the rows stay
    where they are. Only rows whose draw equals the cut-off (the copies of one
    transaction) are ranked, if some of them are in and some are out.
    """
    wanted = {g: n for g, n in wanted.items() if n > 0}
    if not wanted:
        return df.withColumn(mark, F.lit(False))
    spread = F.floor(F.col(draw) * DRAW_RANGES)
    ranges = _cut_offs(df, group, spread, wanted)
    inside = F.lit(False)
    for g, (at, _, _) in ranges.items():
        inside = inside | ((F.col(group) == g) & (spread == at))
    left = {g: wanted[g] - before for g, (_, before, _) in ranges.items()}
    cuts = _cut_offs(df.where(inside), group, F.col(draw), left)
    first, tied, take = F.lit(False), F.lit(False), {}
    for g, (at, before, n) in cuts.items():
        mine, take[g] = F.col(group) == g, left[g] - before
        first = first | (mine & (F.col(draw) <= at if take[g] == n else F.col(draw) < at))
        if take[g] < n:
            tied = tied | (mine & (F.col(draw) == at))
    if all(take[g] == n for g, (_, _, n) in cuts.items()):
        return df.withColumn(mark, first)
    # Copies may be very many: the last column lets equal rows be ranked by several tasks.
    copies = df.where(tied).withColumns({"_values": F.xxhash64(*df.columns), "_spread": F.monotonically_increasing_id()})
    ranked = rank_rows(copies, [group], [key, "_values", "_spread"], rank_col="_rank")
    among = F.lit(False)
    for g, n in take.items():
        among = among | ((F.col(group) == g) & (F.col("_rank") <= n))
    return df.where(~tied).withColumn(mark, first).unionByName(ranked.select(*df.columns, among.alias(mark)))


def exact_stratified_split(df: DataFrame, label: str = "label", key: str = "trans_num",
                           test: float = 0.2, seed: int = 42,
                           split_col: str = "split") -> tuple[DataFrame, dict[int, int]]:
    """Shuffled split with exact class quotas.

    The test set holds exactly ceil(test * n) rows, shared among the classes
    by largest remainder. Within a class, the rows whose keys have the smallest
    hashes are taken. Returns the split rows and the test count per class.
    """
    usable = df.filter(F.col(label).isin(0, 1))
    sizes_row = usable.agg(F.count_if(F.col(label) == 0).alias("n0"),
                           F.count_if(F.col(label) == 1).alias("n1")).first()
    quotas = largest_remainder_quotas({0: int(sizes_row["n0"]), 1: int(sizes_row["n1"])}, test)
    drawn = usable.withColumns({"_draw": uniform(f"exact:{seed}", key), "_class": F.col(label).cast("int")})
    out = _mark_first(drawn, "_class", "_draw", key, quotas, "_first")
    split = F.when(F.col("_first"), "test").otherwise("train")
    return out.withColumn(split_col, split).drop("_draw", "_class", "_first"), quotas


def validation_holdout(split_df: DataFrame, key: str = "trans_num", fraction: float = 0.2,
                       seed: int = 42, split_col: str = "split") -> DataFrame:
    """Turn the last ``floor(fraction * t)`` of the shuffled t training rows into 'validation'.

    The shuffle has its own salt, so it is independent of the test choice;
    class plays no part. Test rows stay 'test'.
    """
    train = F.col(split_col) == "train"
    t = split_df.where(train).count()
    drawn = split_df.withColumns({"_draw": uniform(f"holdout:{seed}", key),
                                  "_class": F.coalesce(train, F.lit(False)).cast("int")})
    out = _mark_first(drawn, "_class", "_draw", key, {1: t - math.floor(fraction * t)}, "_first")
    held = F.when((F.col("_class") == 1) & ~F.col("_first"), "validation").otherwise(F.col(split_col))
    return out.withColumn(split_col, held).drop("_draw", "_class", "_first")


def split_counts(split_df: DataFrame, label: str = "label", split_col: str = "split") -> DataFrame:
    """Rows and positives per split value."""
    return split_df.groupBy(split_col).agg(F.count("*").alias("rows"),
                                           F.count_if(F.col(label) == 1).alias("positives"))


__all__: Sequence[str] = [
    "uniform", "with_copy_index", "sample_to_size", "random_split", "stratified_split",
    "largest_remainder_quotas", "exact_stratified_split", "validation_holdout", "split_counts",
]
