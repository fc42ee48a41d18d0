"""Running totals over a global order, without a single-partition window.

A window ordered over a whole table (or over a few huge groups, such as the two classes of a
label) runs on one task. These operators instead let Spark cut the rows into ranges of the
key, total each range, take running offsets over that small table, and finish with a window
*within* each range. What a row costs does not depend on how many ranges there are; their
number is the session's number of shuffle partitions, less those that adaptive execution
finds too small.

Inputs are expected to hold one row per distinct (group, key): callers
aggregate repeated keys first, which also removes the skew of a value that
repeats in a large share of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custrisk.sources.storage import cut_lineage


def running_totals(
    df: DataFrame,
    key: str,
    measures: Sequence[str],
    groups: Sequence[str] = (),
    descending: bool = False,
    ranges: int | None = None,
    prefix: str = "cum_",
    total_prefix: str | None = None,
    highest: Sequence[str] = (),
) -> DataFrame:
    """Add inclusive running sums ``cum_<m>`` of ``measures`` along ``key`` within ``groups``.

    ``df`` must hold one row per distinct (groups, key). With ``descending`` the
    running sums accumulate from the largest key down. ``ranges`` fixes the number of
    ranges; ``total_prefix`` names further columns with the group's total of each measure, which
    needs few groups. Columns in ``highest`` get a running maximum instead of a sum.
    """
    groups = list(groups)
    by_range = df.repartitionByRange(*([ranges] if ranges else []), *groups, key)
    # Stored, so that the totals and the rows below see the same ranges.
    placed = cut_lineage(by_range.withColumn("_range", F.spark_partition_id()))
    kinds = {m: F.sum for m in measures} | {m: F.max for m in highest}
    totals = placed.groupBy(*groups, "_range").agg(*[kind(m).alias(f"_tot_{m}") for m, kind in kinds.items()])
    in_group = Window.partitionBy(*groups) if groups else Window.partitionBy()
    before = in_group.orderBy(F.col("_range").desc() if descending else F.col("_range")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups,
        "_range",
        F.count("*").over(before).alias("_earlier"),
        *[kind(f"_tot_{m}").over(before).alias(f"_off_{m}") for m, kind in kinds.items()],
        *[F.sum(f"_tot_{m}").over(in_group).alias(f"{total_prefix}{m}") for m in measures if total_prefix],
    )
    if not total_prefix:
        offsets = offsets.where("_earlier > 0")  # a group that lies in one range needs none
    order = F.col(key).desc() if descending else F.col(key).asc()
    within = Window.partitionBy(*groups, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Groups that reach over a border: at most one row for each range (and for each group, if they are few).
    out = placed.join(F.broadcast(offsets.drop("_earlier")), [*groups, "_range"], "left")
    summed = out.withColumns(
        {f"{prefix}{m}": F.sum(m).over(within) + F.coalesce(f"_off_{m}", F.lit(0)) for m in measures}
        | {f"{prefix}{m}": F.greatest(F.max(m).over(within), f"_off_{m}") for m in highest}
    )
    return summed.drop("_range", *[f"_off_{m}" for m in kinds])


def _value_counts(df: DataFrame, value: str, groups: Sequence[str], ranges: int | None) -> DataFrame:
    """Each distinct value ``_v`` with its count ``_m``, the count up to it ``cum__m`` and that of its group ``all__m``."""
    v = F.col(value).cast("double")
    counts = df.select(*groups, v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v")).groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_m"))
    return running_totals(counts, "_v", ["_m"], groups, ranges=ranges, total_prefix="all_")


def _at_rank(rank: Column) -> Column:
    """The value at a rank (from 0), as an aggregate over the rows of :func:`_value_counts`."""
    return F.max(F.when((F.col("cum__m") - F.col("_m") <= rank) & (rank < F.col("cum__m")), F.col("_v")))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], groups: Sequence[str] = (), ranges: int | None = None) -> DataFrame:
    """Exact quantiles by linear interpolation at position ``p * (n - 1)``.

    Returns one row per group with columns ``q_<i>`` for each probability, in
    order. NULL and NaN values are skipped; a group with no values has no row, and
    without ``groups`` the one row holds NULL.
    """
    counts = _value_counts(df, value, groups, ranges)
    places = [F.lit(float(p)) * (F.col("all__m") - 1) for p in probs]
    found = counts.groupBy(*groups).agg(*[
        x for i, place in enumerate(places)
        for x in (_at_rank(F.floor(place)).alias(f"_low_{i}"), _at_rank(F.ceil(place)).alias(f"_high_{i}"), F.max(place - F.floor(place)).alias(f"_part_{i}"))
    ])
    return found.select(
        *groups, *[(F.col(f"_low_{i}") + F.col(f"_part_{i}") * (F.col(f"_high_{i}") - F.col(f"_low_{i}"))).alias(f"q_{i}") for i in range(len(places))]
    )


def rank_borders(df: DataFrame, value: str, parts: int, groups: Sequence[str] = (), ranges: int | None = None) -> DataFrame:
    """Values that cut the rows into equal parts: ``borders`` holds the ceil(k n / parts)-th smallest for k from 1 to parts - 1.

    One row per group; NULL and NaN values don't count. ``borders`` is NULL if no value is left.
    """
    counts = _value_counts(df, value, groups, ranges)
    n = F.col("all__m")
    ranks = [((n * k + parts - 1) / parts).cast("long") - 1 for k in range(1, parts)]
    found = counts.groupBy(*groups).agg(*[_at_rank(rank).alias(f"_b{k}") for k, rank in enumerate(ranks)])
    return found.select(*groups, F.when(F.col("_b0").isNotNull(), F.array(*[f"_b{k}" for k in range(parts - 1)])).alias("borders"))
