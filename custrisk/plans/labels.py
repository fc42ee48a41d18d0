"""Proxy high-risk labels from customer engagement.

There is no default data, so the label is derived: customers are clustered on
recency, frequency and monetary, and the least engaged cluster (highest mean
recency, then lowest frequency, then lowest monetary) is high risk. Three
variants exist, differing in what is clustered:

* :func:`proxy_target` clusters standardised RFM computed from raw rows;
* :func:`rfm_features` clusters unscaled RFM (transaction ids counted) and keeps
  the fitted state for later tables;
* :func:`label_from_features` re-standardises the RFM columns of the feature
  matrix; this is the label training uses.

The customer table is the only thing clustered; it is checkpointed before the
iterative fit, and only k centres reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custrisk.operators.clustering import (
    ClusterModel,
    cluster_profile,
    fit_kmeans,
    flag_high_risk,
    high_risk_order,
)
from custrisk.operators.rfm import RFM_COLUMNS, complete_rfm, rfm_from_features, rfm_metrics, snapshot_frame
from custrisk.operators.scaling import Standardizer
from custrisk.sources.storage import cut_lineage

Z_COLUMNS = tuple(f"z_{c}" for c in RFM_COLUMNS)


def standardize_customers(rfm: DataFrame) -> tuple[DataFrame, Standardizer]:
    """Complete customers with z-scored measures (population std; zero std divides by 1)."""
    complete = complete_rfm(rfm)
    scaler = Standardizer.fit(complete, RFM_COLUMNS)
    z = complete.select("customerid", *RFM_COLUMNS, *[scaler.column(c).alias(f"z_{c}") for c in RFM_COLUMNS])
    return z, scaler


def cluster_customers(rfm: DataFrame, k: int = 3, seed: int = 42, scaled: bool = True) -> tuple[DataFrame, ClusterModel]:
    """k-means over complete customers; returns (customerid, measures, cluster) and the model."""
    if scaled:
        points, scaler = standardize_customers(rfm)
        feats = list(Z_COLUMNS)
    else:
        points = complete_rfm(rfm).select(
            "customerid", *RFM_COLUMNS, *[F.col(c).cast("double").alias(f"z_{c}") for c in RFM_COLUMNS]
        )
        scaler, feats = None, list(Z_COLUMNS)
    points = cut_lineage(points)
    centres = fit_kmeans(points, feats, k=k, seed=seed)
    model = ClusterModel(list(RFM_COLUMNS), centres, scaler)
    clustered = model.assign(points.select("customerid", *RFM_COLUMNS))
    profile = cluster_profile(clustered)
    risk = profile.orderBy(*high_risk_order()).first()["cluster"]
    model.high_risk_cluster = int(risk)
    return clustered, model


def label_distribution(labelled: DataFrame, label: str = "is_high_risk") -> DataFrame:
    """Share of each label (0 and 1, both always present) among non-NULL-labelled rows."""
    counts = labelled.where(F.col(label).isNotNull()).groupBy(F.col(label).cast("int").alias(label)).agg(
        F.count(F.lit(1)).alias("_n")
    )
    spark = labelled.sparkSession
    both = spark.createDataFrame([(0,), (1,)], f"{label} int")
    joined = both.join(counts, label, "left").withColumn("rows", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint"))
    total = F.sum("rows").over(Window.partitionBy())  # over the two label rows
    return joined.select(label, "rows", F.try_divide(F.col("rows").cast("double"), total).alias("share")).orderBy(label)


@dataclass
class ProxyTarget:
    customers: DataFrame
    labelled: DataFrame
    model: ClusterModel
    snapshot: DataFrame


def proxy_target(transactions: DataFrame, k: int = 3, seed: int = 42, snapshot: str | None = None) -> ProxyTarget:
    """Label customers by k-means on standardised RFM (rows counted) and label every row."""
    snap = snapshot_frame(transactions, at=snapshot) if snapshot is not None else None
    # The customer table is small and read by every step below: compute it once.
    rfm = cut_lineage(rfm_metrics(transactions, snap))
    clustered, model = cluster_customers(rfm, k, seed, scaled=True)
    flagged = flag_high_risk(clustered, model.high_risk_cluster)
    customers = rfm.join(flagged.select("customerid", "cluster", "is_high_risk"), "customerid", "left")
    labelled = attach_labels(transactions, customers)
    return ProxyTarget(customers, labelled, model, snap)


def attach_labels(transactions: DataFrame, customers: DataFrame, cols=("cluster", "is_high_risk")) -> DataFrame:
    """Left-join customer columns onto every row; AQE picks broadcast or a skew-aware sort-merge join."""
    return transactions.join(customers.select("customerid", *cols), "customerid", "left")


def rfm_features(transactions: DataFrame, k: int = 3, seed: int = 42, snapshot: str | None = None) -> tuple[DataFrame, ClusterModel, DataFrame]:
    """Every row plus its customer's RFM (ids counted), unscaled cluster and flag."""
    # The snapshot is fixed once as a value, so later tables are measured from the same instant.
    value = snapshot_frame(transactions, at=snapshot).first()["snapshot"]
    snap = transactions.sparkSession.range(1).select(F.lit(value).cast("timestamp_ntz").alias("snapshot"))
    rfm = cut_lineage(rfm_metrics(transactions, snap, count_ids=True))
    clustered, model = cluster_customers(rfm, k, seed, scaled=False)
    rows = apply_rfm_model(transactions, model, snap)
    return rows, model, snap


def apply_rfm_model(transactions: DataFrame, model: ClusterModel, snap: DataFrame) -> DataFrame:
    """Recompute RFM on ``transactions`` and label it with already fitted centres."""
    rfm = rfm_metrics(transactions, snap, count_ids=True)
    assigned = model.assign(rfm, out="rfm_cluster")
    assigned = assigned.withColumn("is_high_risk", (F.col("rfm_cluster") == F.lit(model.high_risk_cluster)).cast("int"))
    return transactions.join(assigned, "customerid", "left")


def label_from_features(matrix: DataFrame, k: int = 3, seed: int = 42) -> tuple[DataFrame, DataFrame, ClusterModel]:
    """Training label from a feature matrix whose key is already named ``customerid``.

    Returns the per-customer table (matrix RFM values and label) and the
    labelled matrix (every matrix row plus ``is_high_risk``).
    """
    rfm = rfm_from_features(matrix)
    clustered, model = cluster_customers(rfm, k, seed, scaled=True)
    flagged = flag_high_risk(clustered, model.high_risk_cluster)
    customers = rfm.join(flagged.select("customerid", "is_high_risk"), "customerid", "left")
    labelled = matrix.join(flagged.select("customerid", "is_high_risk"), "customerid", "left")
    return customers, labelled, model
