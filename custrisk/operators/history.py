"""Per-customer ordered history: position, gap to the previous row, value
z-score and category run number, plus the customer's RFM measures; and
cyclical time features.

Each customer's rows are ordered by start time (missing last), then by
transaction id (missing last), then by category and value (which only settle
rows that are otherwise equal). A plain ``Window.partitionBy(customer)`` would
put a customer holding a third of all rows into one task. Instead, customers
whose row count exceeds ``hot_rows`` are cut into ordered time segments
(``segment_seconds`` wide; rows without a time are cut by a fixed-length id
prefix, which keeps their order). Windows run within (customer, segment).

The transaction rows are shuffled once, for that window. Everything else is
small and keyed so that it meets the rows on their existing partitioning:

* per-(customer, segment) summaries are aggregated straight from the window
  output (same partitioning, no exchange);
* per-customer statistics (last time, counts, value mean and deviation) are a
  grouped aggregate combined map-side;
* a window over each customer's segment summaries carries the state across
  segment borders (rows before, previous segment's last time and category,
  runs so far), and the customer statistics join onto that small table;
* the result joins back to the rows on (customer, segment).

Rows with a NULL customer take no part in any of this; their features are NULL.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custrisk.functions.expressions import attach_row, days_between, nan_to_null

DEFAULT_HOT_ROWS = 1_000_000
DEFAULT_SEGMENT_SECONDS = 60
ID_PREFIX_CHARS = 12
MAX_LISTED_HOT = 10_000
_PLAIN = -9_223_372_036_854_775_808  # the one segment of a customer that is not split
_NO_TIME_SEGMENT = 9_223_372_036_854_775_807  # sorts after every time segment


def _hot_flag(df: DataFrame, key: str, hot_rows: int) -> tuple[Column, DataFrame | None, bool]:
    """Column marking rows of customers with more than ``hot_rows`` rows.

    The hot list is collected when it has at most MAX_LISTED_HOT keys (a
    literal set); a longer list is joined instead (the returned frame).
    """
    hot = df.groupBy(key).count().where(F.col("count") > hot_rows).select(key)
    keys = [r[key] for r in hot.limit(MAX_LISTED_HOT + 1).collect()]
    if len(keys) <= MAX_LISTED_HOT:
        return (F.col(key).isin(keys) if keys else F.lit(False)), None, bool(keys)
    return F.coalesce(F.col("_hot"), F.lit(False)), hot.withColumn("_hot", F.lit(True)), True


def _with_segments(
    df: DataFrame, key: str, ts: str, txid: str, hot_rows: int, segment_seconds: int
) -> tuple[DataFrame, bool]:
    """Add ``_seg_t`` (long) and ``_seg_i`` (string), which order a customer's segments.

    Also tells whether any customer is split at all.
    """
    flag, hot, any_hot = _hot_flag(df, key, hot_rows)
    if hot is not None:
        df = df.join(hot, key, "left")
    # Wall-clock microseconds since 1970, free of any session time zone.
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(ts))
    width = F.lit(segment_seconds * 1_000_000)
    seg_t = F.when(
        flag, F.coalesce(((micros - F.pmod(micros, width)) / width).cast("bigint"), F.lit(_NO_TIME_SEGMENT))
    ).otherwise(F.lit(_PLAIN))
    # Rows without a time are ordered by id, and so are those at the very start of a segment, as all
    # rows with a bare date are. A fixed-length id prefix keeps that order, a missing id ("1") sorts
    # after every present one ("0" + prefix), and the later rows of the segment ("2") come last.
    prefix = F.coalesce(F.concat(F.lit("0"), F.substring(F.col(txid), 1, ID_PREFIX_CHARS)), F.lit("1"))
    at_start = F.col(ts).isNull() | (F.pmod(micros, width) == 0)
    seg_i = F.when(flag, F.when(at_start, prefix).otherwise(F.lit("2"))).otherwise(F.lit(""))
    out = df.withColumns({"_seg_t": seg_t.cast("bigint"), "_seg_i": seg_i})
    return (out.drop("_hot") if "_hot" in out.columns else out), any_hot


def history_features(
    df: DataFrame,
    key: str = "customerid",
    ts: str = "transactionstarttime",
    txid: str = "transactionid",
    category: str | None = "productcategory",
    value: str = "value",
    snapshot: DataFrame | None = None,
    count_ids: bool = True,
    hot_rows: int = DEFAULT_HOT_ROWS,
    segment_seconds: int = DEFAULT_SEGMENT_SECONDS,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add ``position``, ``days_since_last``, ``value_zscore`` and (with ``category``)
    ``category_change_count``, plus the customer's ``recency``, ``frequency`` and
    ``monetary`` when a one-row ``snapshot`` frame is given.

    ``count_ids`` counts non-NULL transaction ids for frequency instead of rows.
    ``ties`` are further columns that order rows which are equal otherwise.
    All added columns are NULL for rows with a NULL customer.
    """
    keyed = df.where(F.col(key).isNotNull())
    seg, any_hot = _with_segments(keyed, key, ts, txid, hot_rows, segment_seconds)
    further, ties = ties, [c for c in (category, value) if c and c in df.columns]
    order = [F.col(c).asc_nulls_last() for c in (ts, txid, *ties, *further)]
    w = Window.partitionBy(key, "_seg_t", "_seg_i").orderBy(*order)
    local = seg.withColumns({"_rn": F.row_number().over(w), "_lag_ts": F.lag(ts).over(w)})
    if category:
        # A NULL category differs from everything, another NULL included.
        start = F.coalesce(F.col(category) != F.lag(category).over(w), F.lit(True)).cast("int")
        local = local.withColumn("_start", start)
        local = local.withColumn("_runs_local", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))

    # Per-customer statistics: a grouped aggregate, combined map-side.
    v = nan_to_null(F.col(value))
    stat_aggs = [F.avg(v).alias("_zmean"), F.stddev_samp(v).alias("_zstd")]
    if snapshot is not None:
        freq = F.count(txid) if count_ids else F.count(F.lit(1))
        stat_aggs += [F.max(ts).alias("_last_time"), freq.alias("_freq")]
    stats = keyed.groupBy(key).agg(*stat_aggs)
    extra: list[str] = []
    if snapshot is not None:
        stats = attach_row(stats, snapshot).select(
            key,
            "_zmean",
            "_zstd",
            days_between("_last_time", "snapshot").alias("recency"),
            F.col("_freq").cast("bigint").alias("frequency"),
            F.col("_zmean").alias("monetary"),
        )
        extra = ["recency", "frequency", "monetary"]

    # State carried across segment borders; a customer that is not split has one
    # segment and starts from nothing.
    carry = {
        "_rows_before": F.lit(0).cast("bigint"),
        "_prev_last_ts": F.lit(None).cast("timestamp_ntz"),
    }
    if category:
        carry |= {"_runs_before": F.lit(0).cast("bigint"), "_first_continues": F.lit(0)}
    plain = stats.withColumns({"_seg_t": F.lit(_PLAIN).cast("bigint"), "_seg_i": F.lit(""), **carry})
    if any_hot:
        # Only split customers' rows feed this branch: the filter is on window
        # partition keys, so Spark applies it before the shuffle.
        hot_local = local.where(F.col("_seg_t") != F.lit(_PLAIN))
        last = F.max_by(
            F.struct(F.col(ts).alias("t"), *([F.col(category).alias("c")] if category else [])),
            F.struct(
                F.col(ts).isNull(),
                F.col(ts),
                F.col(txid).isNull(),
                F.col(txid),
                *[x for c in ties for x in (F.col(c).isNull(), F.col(c))],
            ),
        )
        seg_aggs = [F.count(F.lit(1)).alias("_seg_rows"), last.alias("_last")]
        if category:
            seg_aggs += [
                F.max(F.when(F.col("_rn") == 1, F.col(category))).alias("_first_cat"),
                F.sum("_start").alias("_seg_starts"),
            ]
        segs = hot_local.groupBy(key, "_seg_t", "_seg_i").agg(*seg_aggs)
        ws = Window.partitionBy(key).orderBy("_seg_t", "_seg_i")
        before = ws.rowsBetween(Window.unboundedPreceding, -1)
        segs = segs.withColumns(
            {
                "_rows_before": F.coalesce(F.sum("_seg_rows").over(before), F.lit(0)).cast("bigint"),
                "_prev_last_ts": F.lag(F.col("_last.t")).over(ws),
                "_has_prev": F.lag(F.lit(1)).over(ws).isNotNull(),
            }
        )
        if category:
            prev_cat = F.lag(F.col("_last.c")).over(ws)
            continues = F.col("_has_prev") & F.coalesce(F.col("_first_cat") == prev_cat, F.lit(False))
            segs = segs.withColumn("_first_continues", continues.cast("int"))
            segs = segs.withColumn("_seg_runs", F.col("_seg_starts") - F.col("_first_continues"))
            segs = segs.withColumn(
                "_runs_before", F.coalesce(F.sum("_seg_runs").over(before), F.lit(0)).cast("bigint")
            )
        split = segs.select(key, "_seg_t", "_seg_i", *carry).join(stats, key, "inner")
        # Split customers keep an unused plain row too; no row of theirs has that key.
        fix = plain.unionByName(split)
    else:
        fix = plain

    joined = local.join(fix, [key, "_seg_t", "_seg_i"], "left")
    first_in_seg = F.col("_rn") == 1
    prev_ts = F.when(first_in_seg, F.col("_prev_last_ts")).otherwise(F.col("_lag_ts"))
    z = F.try_divide(v - F.col("_zmean"), F.when(F.col("_zstd") != 0, F.col("_zstd")))
    added = {
        "position": (F.col("_rows_before") + F.col("_rn")).cast("int"),
        "days_since_last": days_between(prev_ts, F.col(ts)),
        "value_zscore": z,
    }
    if category:
        added["category_change_count"] = (
            F.col("_runs_before") + F.col("_runs_local") - F.col("_first_continues")
        ).cast("bigint")
    new_cols = [*added, *extra]
    out = joined.withColumns(added).select(*df.columns, *new_cols)

    # Rows without a customer: same columns, all NULL.
    types = dict(out.dtypes)
    unkeyed = df.where(F.col(key).isNull()).select(
        *df.columns, *[F.lit(None).cast(types[c]).alias(c) for c in new_cols]
    )
    return out.unionByName(unkeyed)


def ordered_history(df: DataFrame, **kwargs) -> DataFrame:
    """Rows with ``position``, ``days_since_last`` and ``category_change_count``."""
    return history_features(df, **kwargs).drop("value_zscore")


def behavioral_features(df: DataFrame, **kwargs) -> DataFrame:
    """Rows with ``position``, ``days_since_last``, ``value_zscore`` and ``category_change_count``."""
    return history_features(df, **kwargs)


def value_zscores(df: DataFrame, key: str = "customerid", value: str = "value") -> DataFrame:
    """Add ``value_zscore`` against the customer's whole history (sample std).

    Only per-customer moments are needed: a grouped aggregate joined back.
    """
    v = nan_to_null(F.col(value))
    moments = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.avg(v).alias("_zmean"), F.stddev_samp(v).alias("_zstd"))
    joined = df.join(moments, key, "left")
    z = F.try_divide(v - F.col("_zmean"), F.when(F.col("_zstd") != 0, F.col("_zstd")))
    return joined.withColumn("value_zscore", F.when(F.col(key).isNotNull(), z)).drop("_zmean", "_zstd")


def cyclical_time(df: DataFrame, ts: str = "transactionstarttime") -> DataFrame:
    """Hour-of-day sine/cosine and weekday sine (Monday 0), from the wall clock."""
    two_pi = 2 * math.pi
    h = F.hour(ts).cast("double")
    d = F.weekday(ts).cast("double")
    return df.withColumns(
        {
            "hour_sin": F.sin(F.lit(two_pi) * h / F.lit(24.0)),
            "hour_cos": F.cos(F.lit(two_pi) * h / F.lit(24.0)),
            "weekday_sin": F.sin(F.lit(two_pi) * d / F.lit(7.0)),
        }
    )
