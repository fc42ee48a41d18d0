"""Recency, frequency and monetary (RFM) measures per customer.

All measures are plain grouped aggregates, so Spark combines them map-side
before the shuffle and a customer holding a large share of the rows costs no
more than any other key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custrisk.functions.expressions import attach_row, days_between, nan_to_null

RFM_COLUMNS = ("recency", "frequency", "monetary")
MATRIX_RFM_COLUMNS = ("num__recency", "num__frequency", "num__monetary")


def snapshot_frame(df: DataFrame, at: dt.datetime | str | None = None, now: bool = False, ts: str = "transactionstarttime") -> DataFrame:
    """One-row frame holding the instant recency is measured from.

    By default the latest parsed start time over all rows (NULL-key rows
    included); ``at`` fixes it; ``now`` uses the wall clock explicitly.
    """
    spark = df.sparkSession
    if at is not None:
        return spark.range(1).select(F.lit(at).cast("timestamp_ntz").alias("snapshot"))
    if now:
        return spark.range(1).select(F.localtimestamp().alias("snapshot"))
    return df.agg(F.max(ts).alias("snapshot"))


def rfm_metrics(
    df: DataFrame,
    snapshot: DataFrame | None = None,
    count_ids: bool = False,
    key: str = "customerid",
    ts: str = "transactionstarttime",
    value: str = "value",
    txid: str = "transactionid",
) -> DataFrame:
    """Per non-NULL customer: whole days since the last transaction, a count, and the mean value.

    ``count_ids`` counts non-NULL transaction ids instead of rows. A given
    snapshot is a one-row frame (see :func:`snapshot_frame`). Without one, the
    snapshot is the latest time over all rows (NULL-customer rows included),
    taken from the per-customer maxima; Spark reads the two columns it needs
    for that in a second, narrow pass.
    """
    freq = F.count(txid) if count_ids else F.count(F.lit(1))
    per_key = df.groupBy(key).agg(
        F.max(ts).alias("_last"),
        freq.alias("frequency"),
        F.avg(nan_to_null(F.col(value))).alias("monetary"),
    )
    snap = snapshot if snapshot is not None else per_key.agg(F.max("_last").alias("snapshot"))
    return (
        attach_row(per_key.where(F.col(key).isNotNull()), snap)
        .select(
            key,
            days_between("_last", "snapshot").alias("recency"),
            F.col("frequency").cast("bigint").alias("frequency"),
            F.col("monetary"),
        )
    )


def resolve_customer_key(matrix: DataFrame, required=MATRIX_RFM_COLUMNS) -> DataFrame:
    """Name the matrix's customer key ``customerid`` (from ``id__customerid`` if present)."""
    cols = matrix.columns
    if "id__customerid" in cols:
        if "customerid" in cols:
            matrix = matrix.drop("customerid")
        matrix = matrix.withColumnRenamed("id__customerid", "customerid")
    elif "customerid" not in cols:
        raise ValueError("no customer key: expected id__customerid or customerid")
    missing = [c for c in required if c not in matrix.columns]
    if missing:
        raise ValueError(f"feature matrix lacks required columns: {missing}")
    return matrix


def rfm_from_features(matrix: DataFrame, key: str = "customerid") -> DataFrame:
    """One row per customer with the first non-NULL scaled R, F and M of its rows.

    The matrix carries one value per customer, so any non-NULL row gives it;
    ``min`` picks one deterministically and combines map-side.
    """
    return (
        matrix.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.min("num__recency").alias("recency"),
            F.min("num__frequency").alias("frequency"),
            F.min("num__monetary").alias("monetary"),
        )
    )


def complete_rfm(rfm: DataFrame) -> DataFrame:
    """Customers whose three measures are all present (and finite)."""
    cond = F.lit(True)
    for c in RFM_COLUMNS:
        x = F.col(c).cast("double")
        cond = cond & x.isNotNull() & ~F.isnan(x)
    return rfm.where(cond)
