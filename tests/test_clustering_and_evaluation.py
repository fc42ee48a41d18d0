"""Cluster memberships, the high-risk pick, and metric fixtures."""

import itertools
import random

import pytest
from custrisk.operators.clustering import (
    ClusterModel,
    fit_kmeans,
    nearest_centre,
    reproducible_centres,
)
from custrisk.plans.labels import cluster_customers

# Three well separated made-up groups; the c customers are the least engaged.
POINTS = [
    ("a1", 1, 50, 100.0), ("a2", 2, 52, 110.0), ("a3", 3, 48, 90.0),
    ("b1", 30, 10, 5000.0), ("b2", 31, 11, 5010.0), ("b3", 29, 9, 4990.0),
    ("c1", 200, 1, 20.0), ("c2", 210, 2, 25.0), ("c3", 190, 1, 15.0),
]


@pytest.mark.parametrize("scaled", [True, False])
def test_cluster_fixture_memberships(spark, scaled):
    rfm = spark.createDataFrame(POINTS, "customerid string, recency bigint, frequency bigint, monetary double")
    clustered, model = cluster_customers(rfm, scaled=scaled)
    got = {r["customerid"]: r["cluster"] for r in clustered.collect()}
    groups = [{got[f"{p}{i}"] for i in (1, 2, 3)} for p in "abc"]
    assert all(len(g) == 1 for g in groups) and len(set.union(*groups)) == 3
    assert got["c1"] == model.high_risk_cluster


def test_kmeans_result_is_fixed_point(spark):
    rnd = random.Random(1)
    pts = [(float(rnd.gauss(c, 1)), float(rnd.gauss(c, 2))) for c in (0, 0, 5, 9) for _ in range(40)]
    df = spark.createDataFrame(pts, "x double, y double")
    centres = fit_kmeans(df, ["x", "y"], k=3)
    assigned = df.withColumn("c", nearest_centre(["x", "y"], centres)).collect()
    means = {}
    for j in range(3):
        mem = [(r["x"], r["y"]) for r in assigned if r["c"] == j]
        assert mem, "empty cluster"
        means[j] = (sum(m[0] for m in mem) / len(mem), sum(m[1] for m in mem) / len(mem))
    for r in assigned:
        d = {j: (r["x"] - m[0]) ** 2 + (r["y"] - m[1]) ** 2 for j, m in means.items()}
        assert d[r["c"]] <= min(d.values()) + 1e-9


def test_reproducible_centres_are_deterministic(spark):
    df = spark.createDataFrame(
        [(c, float(r), float(f), m) for c, r, f, m in POINTS], "customerid string, recency double, frequency double, monetary double"
    )
    feats = ["recency", "frequency", "monetary"]
    a = reproducible_centres(df, feats, order_key="recency")
    b = reproducible_centres(df.repartition(5), feats, order_key="recency")
    assert a == b


def test_assign_invalid_measures_get_null(spark):
    model = ClusterModel(["recency", "frequency", "monetary"], [[0, 0, 0], [10, 10, 10]])
    df = spark.createDataFrame(
        [(1, 1.0, 1.0, 1.0), (2, None, 1.0, 1.0), (3, float("nan"), 1.0, 1.0), (4, 9.0, float("inf"), 9.0), (5, 5.0, 5.0, 5.0)],
        "id int, recency double, frequency double, monetary double",
    )
    got = {r["id"]: r["cluster"] for r in model.assign(df).collect()}
    assert got == {1: 0, 2: None, 3: None, 4: None, 5: 0}  # 5 is a tie: lowest number


SCORES = [(1, 0.9), (1, 0.5), (0, 0.5), (1, 0.3), (0, 0.2), (0, 0.1)]
