"""Exploratory profiles of a table: the figures behind the usual charts.

Every profile is computed over all rows with grouped aggregates. Exact
quantiles use :mod:`custrisk.operators.running`, which never gathers a whole
column into one task; approximate variants use ``percentile_approx`` for a
single pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custrisk.functions.expressions import attach_row, nan_to_null
from custrisk.operators.running import exact_quantiles

QUARTILES = (0.25, 0.5, 0.75)
# Underflow bound for the Gaussian kernel: exp(-u*u/2) is exactly 0.0 in double
# precision beyond |u| of about 38.6, so farther points receive nothing.
KERNEL_REACH = 39.0


def long_form(df: DataFrame, columns: Sequence[str], name: str = "column", value: str = "v", keep: Sequence[str] = ()) -> DataFrame:
    """Stack ``columns`` into (name, value) rows, values as doubles, NaN as NULL."""
    pairs = F.array(*[F.struct(F.lit(c).alias("n"), nan_to_null(F.col(c).cast("double")).alias("x")) for c in columns])
    return df.select(*keep, F.inline(pairs)).withColumnsRenamed({"n": name, "x": value})


def _names_frame(spark, names: Sequence[str], name: str) -> DataFrame:
    return spark.createDataFrame([(n, i) for i, n in enumerate(names)], f"{name} string, _pos int")


def summary_statistics(
    df: DataFrame,
    columns: Sequence[str],
    exact: bool = True,
    name: str = "column",
    ranges: int | None = None,
) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per column, over non-NULL, non-NaN values."""
    long = long_form(df, columns, name).where(F.col("v").isNotNull())
    moments = long.groupBy(name).agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
        *(
            []
            if exact
            else [F.percentile_approx("v", list(QUARTILES), 10_000).alias("_aq")]
        ),
    )
    if exact:
        qs = exact_quantiles(long, "v", QUARTILES, [name], ranges)
        moments = moments.join(qs, name, "left").withColumnsRenamed({"q_0": "q25", "q_1": "q50", "q_2": "q75"})
    else:
        moments = moments.select(
            "*", *[F.col("_aq")[i].alias(n) for i, n in enumerate(("q25", "q50", "q75"))]
        ).drop("_aq")
    names = _names_frame(df.sparkSession, columns, name)
    out = names.join(moments, name, "left")
    return out.orderBy("_pos").select(
        name,
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean",
        "std",
        "min",
        "q25",
        "q50",
        "q75",
        "max",
    )


def missing_values(df: DataFrame) -> DataFrame:
    """Type name and count of NULL (or NaN for doubles) per column, in stored order."""
    aggs = []
    for f in df.schema.fields:
        miss = F.col(f.name).isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            miss = miss | F.isnan(f.name)
        aggs.append(F.count_if(miss).alias(f"m{len(aggs)}"))
    row = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(i).alias("_pos"),
                F.lit(f.name).alias("column"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"m{i}").cast("bigint").alias("missing"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return row.select(F.inline(entries)).orderBy("_pos").drop("_pos")


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per (column, level) with levels as exact text; NULL left out."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level")) for c in columns])
    return (
        df.select(F.inline(pairs))
        .where(F.col("level").isNotNull())
        .groupBy("column", "level")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def histogram(df: DataFrame, value: str, bins: int, groups: Sequence[str] = (), count_name: str = "rows") -> DataFrame:
    """Equal-width bins from min to max of non-NULL, non-NaN values; last bin closed.

    A zero range widens by 0.5 on each side. Empty bins appear with 0.
    """
    groups = list(groups)
    vals = df.select(*groups, nan_to_null(F.col(value).cast("double")).alias("_v")).where(F.col("_v").isNotNull())
    rng = (vals.groupBy(*groups) if groups else vals).agg(F.min("_v").alias("_lo0"), F.max("_v").alias("_hi0"))
    rng = rng.select(
        *groups,
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    # One range row per group; groups are few.
    tagged = vals.join(F.broadcast(rng), groups, "inner") if groups else attach_row(vals, rng)
    b = F.least(F.greatest(F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")) + 1, F.lit(1)), F.lit(bins))
    counts = tagged.groupBy(*groups, b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("_n"))
    grid = rng.select(*groups, "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [*groups, "bin"], "left")
    return out.select(
        *groups,
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias(count_name),
    )


def density_curve(df: DataFrame, value: str, points: int = 200, bins: int = 50) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced points, scaled to histogram counts.

    Bandwidth is ``s * n^(-1/5)`` with the sample std ``s``. Each value only
    feeds the points where its kernel is not exactly zero in double precision,
    so the result equals the full sum while doing far less work on wide ranges.
    """
    vals = df.select(nan_to_null(F.col(value).cast("double")).alias("_v")).where(F.col("_v").isNotNull())
    st = vals.agg(
        F.count("_v").alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi"), F.stddev_samp("_v").alias("s")
    ).first()
    spark = df.sparkSession
    schema = "point int, x double, density double, count double"
    if st["n"] is None or st["n"] < 2 or not st["s"]:
        return spark.createDataFrame([], schema)
    n, lo, hi, s = st["n"], st["lo"], st["hi"], st["s"]
    h = s * n ** (-0.2)
    step = (hi - lo) / (points - 1)
    reach = KERNEL_REACH * h
    if step > 0:
        j_lo = F.greatest(F.ceil((F.col("_v") - F.lit(reach) - F.lit(lo)) / F.lit(step)), F.lit(0))
        j_hi = F.least(F.floor((F.col("_v") + F.lit(reach) - F.lit(lo)) / F.lit(step)), F.lit(points - 1))
    else:
        j_lo, j_hi = F.lit(0), F.lit(points - 1)
    span = F.when(j_lo <= j_hi, F.sequence(j_lo.cast("int"), j_hi.cast("int"))).otherwise(F.array().cast("array<int>"))
    touched = vals.select("_v", F.explode(span).alias("point"))
    x = F.lit(lo) + F.col("point") * F.lit(step)
    u = (x - F.col("_v")) / F.lit(h)
    kernel = F.exp(-(u * u) / 2) / F.lit(math.sqrt(2 * math.pi))
    sums = touched.groupBy("point").agg(F.sum(kernel).alias("_k"))
    grid = spark.range(points).select(F.col("id").cast("int").alias("point"))
    dens = F.coalesce(F.col("_k"), F.lit(0.0)) / F.lit(n * h)
    return (
        grid.join(sums, "point", "left")
        .select(
            "point",
            (F.lit(lo) + F.col("point") * F.lit(step)).alias("x"),
            dens.alias("density"),
            (dens * F.lit(n * (hi - lo) / bins)).alias("count"),
        )
        .orderBy("point")
    )


def correlation_pairs(df: DataFrame, columns: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """Pearson correlation for every ordered pair, over rows where both are present.

    Uses the central co-moments (``regr_sxx`` and friends), which are stable
    for large magnitudes. NULL with fewer than 2 rows or a constant column.
    """
    names = list(names or columns)
    xs = {c: nan_to_null(F.col(c).cast("double")) for c in columns}
    aggs = []
    idx = {}
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if j < i:
                continue
            k = f"p{i}_{j}"
            idx[(i, j)] = k
            aggs += [
                F.regr_count(xs[a], xs[b]).alias(f"{k}_n"),
                F.regr_sxx(xs[a], xs[b]).alias(f"{k}_sxx"),
                F.regr_syy(xs[a], xs[b]).alias(f"{k}_syy"),
                F.regr_sxy(xs[a], xs[b]).alias(f"{k}_sxy"),
            ]
    row = df.agg(*aggs)

    def corr(i: int, j: int) -> Column:
        k = idx[(min(i, j), max(i, j))]
        n, sxx, syy, sxy = (F.col(f"{k}_{s}") for s in ("n", "sxx", "syy", "sxy"))
        ok = (n >= 2) & (sxx > 0) & (syy > 0)
        if i == j:
            return F.when(ok, F.lit(1.0))
        r = sxy / F.sqrt(sxx * syy)
        return F.when(ok, F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0)))

    entries = F.array(
        *[
            F.struct(F.lit(names[i]).alias("column_a"), F.lit(names[j]).alias("column_b"), corr(i, j).alias("corr"))
            for i in range(len(columns))
            for j in range(len(columns))
        ]
    )
    return row.select(F.inline(entries))


def box_statistics(
    df: DataFrame,
    value: str,
    groups: Sequence[str] = (),
    exact: bool = True,
    ranges: int | None = None,
) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR, and outlier count, over non-NULL, non-NaN values."""
    groups = list(groups)
    vals = df.select(*groups, nan_to_null(F.col(value).cast("double")).alias("_v")).where(F.col("_v").isNotNull())
    if exact:
        qs = exact_quantiles(vals, "_v", QUARTILES, groups, ranges)
    else:
        g = vals.groupBy(*groups) if groups else vals
        qs = g.agg(F.percentile_approx("_v", list(QUARTILES), 10_000).alias("_aq")).select(
            *groups, *[F.col("_aq")[i].alias(f"q_{i}") for i in range(3)]
        )
    qs = qs.select(*groups, F.col("q_0").alias("q1"), F.col("q_1").alias("median"), F.col("q_2").alias("q3"))
    qs = qs.withColumn("iqr", F.col("q3") - F.col("q1"))
    # One quartile row per group; groups are few.
    joined = vals.join(F.broadcast(qs), groups, "inner") if groups else attach_row(vals, qs)
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    stats = (joined.groupBy(*groups) if groups else joined).agg(
        F.count(F.lit(1)).alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.first("iqr").alias("iqr"),
        F.min(F.when(F.col("_v") >= lo_fence, F.col("_v"))).alias("whisker_low"),
        F.max(F.when(F.col("_v") <= hi_fence, F.col("_v"))).alias("whisker_high"),
    )
    fences = stats.select(*groups, "whisker_low", "whisker_high")
    outliers = joined.join(F.broadcast(fences), groups, "inner") if groups else attach_row(joined, fences)
    out_counts = (outliers.groupBy(*groups) if groups else outliers).agg(
        F.count_if((F.col("_v") < F.col("whisker_low")) | (F.col("_v") > F.col("whisker_high"))).alias("outliers")
    )
    if groups:
        res = stats.join(out_counts, groups, "left")
    else:
        res = attach_row(stats, out_counts)
    cols = ["q1", "median", "q3", "iqr", "whisker_low", "whisker_high"]
    # A global aggregate over no values still yields one row: n = 0, figures NULL.
    return res.select(
        *groups,
        F.col("n").cast("bigint").alias("n"),
        *cols,
        F.when(F.col("n") > 0, F.col("outliers")).cast("bigint").alias("outliers"),
    )


def dataset_overview(df: DataFrame, key: str = "customerid", ts: str = "transactionstarttime", fraud: str = "fraudresult") -> DataFrame:
    return df.agg(
        F.min(ts).alias("first_time"),
        F.max(ts).alias("last_time"),
        F.count_distinct(key).alias("customers"),
        F.avg(F.col(fraud).cast("double")).alias("fraud_rate"),
        F.count(F.lit(1)).alias("transactions"),
    )


def hourly_volume(df: DataFrame, ts: str = "transactionstarttime") -> DataFrame:
    counts = df.where(F.col(ts).isNotNull()).groupBy(F.hour(ts).alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    hours = df.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    return (
        hours.join(counts, "hour", "left")
        .select("hour", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("transactions"))
        .orderBy("hour")
    )


def customer_summary(df: DataFrame, key: str = "customerid", value: str = "value", fraud: str = "fraudresult") -> DataFrame:
    v = nan_to_null(F.col(value))
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum(v).alias("total_value"),
            F.avg(v).alias("mean_value"),
            F.avg(F.col(fraud).cast("double")).alias("fraud_rate"),
        )
    )


def preview(df: DataFrame, key: str, n: int = 5, columns: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in ascending key order (NULL last); a top-k, not a sort."""
    out = df.orderBy(F.col(key).asc_nulls_last()).limit(n)
    return out.select(*columns) if columns else out


def cluster_grid(customers: DataFrame, cluster: str = "cluster", bins: int = 20, measures=("recency", "frequency", "monetary")) -> DataFrame:
    """Customers per cluster on ``bins`` x ``bins`` grids of the three measure planes.

    Each measure's [min, max] over the customers is cut into equal bins (last
    closed; a zero range widens by 0.5 each side). Planes: RF, FM and RM.
    """
    r, f, m = measures
    aggs = []
    for c in measures:
        aggs += [F.min(F.col(c).cast("double")).alias(f"_lo_{c}"), F.max(F.col(c).cast("double")).alias(f"_hi_{c}")]
    rng = customers.agg(*aggs)
    # One row of six numbers, attached to every customer as values.
    tagged = attach_row(customers, rng)
    binned = {}
    for c in measures:
        lo0, hi0 = F.col(f"_lo_{c}"), F.col(f"_hi_{c}")
        lo = F.when(lo0 == hi0, lo0 - 0.5).otherwise(lo0)
        hi = F.when(lo0 == hi0, hi0 + 0.5).otherwise(hi0)
        w = (hi - lo) / F.lit(float(bins))
        b = F.least(F.greatest(F.floor((F.col(c).cast("double") - lo) / w) + 1, F.lit(1)), F.lit(bins))
        binned[c] = b.cast("int")
    planes = F.array(
        F.struct(F.lit("RF").alias("plane"), binned[r].alias("x_bin"), binned[f].alias("y_bin")),
        F.struct(F.lit("FM").alias("plane"), binned[f].alias("x_bin"), binned[m].alias("y_bin")),
        F.struct(F.lit("RM").alias("plane"), binned[r].alias("x_bin"), binned[m].alias("y_bin")),
    )
    return (
        tagged.select(F.col(cluster).cast("int").alias("cluster"), F.inline(planes))
        .groupBy("plane", "cluster", "x_bin", "y_bin")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
