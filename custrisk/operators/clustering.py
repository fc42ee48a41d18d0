"""Customer segmentation with k-means, and the proxy high-risk label.

Points are small per-customer rows (three measures), but the customer table
still grows with the data, so every step is a distributed job: Spark ML's
k-means for the fit, then Lloyd rounds expressed as one grouped aggregate each
until the assignment is an exact fixed point. Only the k centres ever reach
the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custrisk.operators.rfm import RFM_COLUMNS
from custrisk.operators.scaling import Standardizer


def squared_distance(features: Sequence[str], centre: Sequence[float]) -> Column:
    terms = [(F.col(f) - F.lit(float(c))) * (F.col(f) - F.lit(float(c))) for f, c in zip(features, centre)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def nearest_centre(features: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest centre; equal distances go to the lowest index."""
    options = [
        F.struct(squared_distance(features, c).alias("d"), F.lit(j).alias("j")) for j, c in enumerate(centres)
    ]
    best = F.least(*options) if len(options) > 1 else options[0]
    return best.getField("j").cast("int")


@dataclass
class ClusterModel:
    """Fitted k-means state: centres in the space of ``features``, plus the scaler."""

    features: list[str]
    centres: list[list[float]]
    scaler: Standardizer | None = None
    high_risk_cluster: int | None = None

    def assign(self, df: DataFrame, out: str = "cluster") -> DataFrame:
        """Nearest-centre cluster for rows with all measures finite; NULL otherwise."""
        cols = {}
        for c in self.features:
            cols[f"_z_{c}"] = self.scaler.column(c) if self.scaler else F.col(c).cast("double")
        tmp = df.withColumns(cols)
        zs = [f"_z_{c}" for c in self.features]
        ok = F.lit(True)
        for z in zs:
            ok = ok & F.col(z).isNotNull() & ~F.isnan(z) & (F.abs(F.col(z)) != F.lit(float("inf")))
        return tmp.withColumn(out, F.when(ok, nearest_centre(zs, self.centres))).drop(*zs)

    def to_state(self) -> dict:
        return {
            "features": self.features,
            "centres": self.centres,
            "scaler": self.scaler.to_state() if self.scaler else None,
            "high_risk_cluster": self.high_risk_cluster,
        }

    @classmethod
    def from_state(cls, s: dict) -> "ClusterModel":
        return cls(
            list(s["features"]),
            [list(c) for c in s["centres"]],
            Standardizer.from_state(s["scaler"]) if s.get("scaler") else None,
            s.get("high_risk_cluster"),
        )


def _centre_sums(points: DataFrame, features: Sequence[str], assign: Column, previous: Column | None):
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(f).alias(f) for f in features]
    if previous is not None:
        aggs.append(F.sum((F.col("_a") != F.col("_p")).cast("int")).alias("changed"))
    df = points.select(*features, assign.alias("_a"), *([previous.alias("_p")] if previous is not None else []))
    rows = {r["_a"]: r for r in df.groupBy("_a").agg(*aggs).collect()}  # at most k rows
    changed = sum(r["changed"] for r in rows.values()) if previous is not None else None
    return rows, changed


def lloyd_refine(
    points: DataFrame,
    features: Sequence[str],
    centres: list[list[float]],
) -> list[list[float]]:
    """Lloyd rounds until no point changes cluster; returns the final means.

    At the end every point's nearest mean is its own cluster's mean (ties
    resolved to the lowest index), i.e. the split is a k-means fixed point.
    """
    k = len(centres)
    current = [list(c) for c in centres]
    previous, seen = None, set()
    # Rounding could at worst make equally good centres alternate, so known centres end the rounds too.
    while (state := str(current)) not in seen:
        seen.add(state)
        assign = nearest_centre(features, current)
        prev_assign = nearest_centre(features, previous) if previous is not None else None
        rows, changed = _centre_sums(points, features, assign, prev_assign)
        means = []
        for j in range(k):
            r = rows.get(j)
            means.append([r[f] / r["n"] for f in features] if r is not None and r["n"] else current[j])
        if previous is not None and changed == 0:
            return current
        previous, current = current, means
    return current


def fit_kmeans(
    points: DataFrame,
    features: Sequence[str],
    k: int = 3,
    seed: int = 42,
    max_iter: int = 300,
) -> list[list[float]]:
    """Fit k-means with Spark ML, then refine to an exact fixed point."""
    n = points.count()
    if n < k:
        raise ValueError(f"k-means needs at least {k} points, got {n}")
    vec = VectorAssembler(inputCols=list(features), outputCol="_features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features", initMode="k-means||").fit(vec)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    if len(centres) < k:
        centres = farthest_first_centres(points, features, k, order_key=features[0], id_col=None)
    centres = lloyd_refine(points, features, centres)
    sizes = points.select(nearest_centre(features, centres).alias("c")).groupBy("c").count().collect()
    if len(sizes) < k:
        # A degenerate start left a cluster empty; restart from spread-out points.
        centres = lloyd_refine(points, features, farthest_first_centres(points, features, k, features[0], None))
    return centres


def farthest_first_centres(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    order_key: str,
    id_col: str | None = "customerid",
) -> list[list[float]]:
    """Deterministic start: the point with the largest ``order_key``, then repeatedly
    the point farthest from its nearest chosen centre; ties to the smallest id."""
    tie = [F.col(id_col).asc()] if id_col else []
    first = points.orderBy(F.col(order_key).desc(), *tie).select(*features).first()
    centres = [[float(first[f]) for f in features]]
    while len(centres) < k:
        d = F.least(*[squared_distance(features, c) for c in centres]) if len(centres) > 1 else squared_distance(
            features, centres[0]
        )
        row = points.withColumn("_d", d).orderBy(F.col("_d").desc(), *tie).select(*features).first()
        centres.append([float(row[f]) for f in features])
    return centres


def reproducible_centres(
    points: DataFrame,
    features: Sequence[str],
    k: int = 3,
    rounds: int = 8,
    order_key: str | None = None,
    id_col: str = "customerid",
    digits: int = 9,
) -> list[list[float]]:
    """Deterministic k-means: farthest-first start, then a fixed number of rounds.

    Each round assigns every point to its nearest centre (ties to the lowest
    number) and moves each centre to its members' mean rounded to ``digits``
    places; an empty cluster keeps its centre.
    """
    n = points.count()
    if n < k:
        raise ValueError(f"k-means needs at least {k} points, got {n}")
    centres = farthest_first_centres(points, features, k, order_key or features[0], id_col)
    for _ in range(rounds):
        per = (
            points.select(*features, nearest_centre(features, centres).alias("_a"))
            .groupBy("_a")
            .agg(*[F.round(F.avg(f), digits).alias(f) for f in features])
            .collect()
        )
        got = {r["_a"]: [float(r[f]) for f in features] for r in per}
        centres = [got.get(j, centres[j]) for j in range(k)]
    return centres


def cluster_profile(clustered: DataFrame, cluster: str = "cluster", measures: Sequence[str] = RFM_COLUMNS) -> DataFrame:
    """Mean measures and member count per cluster (rows are one per customer)."""
    return (
        clustered.where(F.col(cluster).isNotNull())
        .groupBy(cluster)
        .agg(
            F.count(F.lit(1)).alias("customers"),
            *[F.avg(F.col(m).cast("double")).alias(f"mean_{m}") for m in measures],
        )
    )


def high_risk_order(cluster: str = "cluster") -> list[Column]:
    return [
        F.col("mean_recency").desc_nulls_last(),
        F.col("mean_frequency").asc_nulls_last(),
        F.col("mean_monetary").asc_nulls_last(),
        F.col(cluster).asc(),
    ]


def high_risk_cluster(profile: DataFrame, cluster: str = "cluster") -> DataFrame:
    """The least engaged cluster: highest mean recency, then lowest frequency, then monetary."""
    return profile.orderBy(*high_risk_order(cluster)).limit(1).select(F.col(cluster).cast("int").alias("cluster"))


def flag_high_risk(clustered: DataFrame, risk_cluster: int | Column, cluster: str = "cluster") -> DataFrame:
    rc = risk_cluster if isinstance(risk_cluster, Column) else F.lit(risk_cluster)
    return clustered.withColumn("is_high_risk", (F.col(cluster) == rc).cast("int"))


def renumber_by_risk(clustered: DataFrame, cluster: str = "cluster") -> tuple[DataFrame, dict[int, int]]:
    """Renumber clusters so that 0 is the least engaged one, 1 the next, and so on."""
    order = cluster_profile(clustered, cluster).orderBy(*high_risk_order(cluster)).select(cluster).collect()
    mapping = {r[cluster]: i for i, r in enumerate(order)}  # k entries
    expr = F.create_map(*[x for old, new in mapping.items() for x in (F.lit(old), F.lit(new))])
    return clustered.withColumn(cluster, expr[F.col(cluster)].cast("int")), mapping
