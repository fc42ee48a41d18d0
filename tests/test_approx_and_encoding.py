"""Approximate quartiles stay within their rank tolerance; one-hot maps follow their laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from custrisk.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_quartiles_within_rank_tolerance(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    raw = spark.read.parquet(f"{d}/transactions.parquet").toPandas()
    approx = {r["column"]: r for r in jobs.approx_summary_statistics_job(spark, d).collect()}
    exact = {r["column"]: r for r in jobs.summary_statistics_job(spark, d).collect()}
    for col, row in approx.items():
        vals = np.sort(raw[col].dropna().astype(float).to_numpy())
        vals = vals[~np.isnan(vals)]
        n = len(vals)
        for k in ("count", "mean", "std", "min", "max"):
            assert row[k] == pytest.approx(exact[col][k], rel=1e-9, nan_ok=True)
        assert row["min"] <= row["q25"] <= row["q50"] <= row["q75"] <= row["max"]
        for q, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            lo = np.searchsorted(vals, row[q], "left") + 1
            hi = np.searchsorted(vals, row[q], "right")
            assert hi >= lo, "not a value of the column"
            target = 1 + p * (n - 1)
            best = min(abs(r - target) for r in (lo, hi, min(max(target, lo), hi)))
            assert best <= 0.01 * n


def test_approx_box_whiskers_follow_reported_quartiles(spark, data_root):
    d = f"{data_root}/odd"
    b = jobs.approx_box_statistics_job(spark, d).first()
    vals = spark.read.parquet(f"{d}/transactions.parquet").select("Amount").toPandas()["Amount"].dropna()
    vals = vals[~np.isnan(vals)]
    assert b["n"] == len(vals)
    assert b["iqr"] == pytest.approx(b["q3"] - b["q1"])
    lo, hi = b["q1"] - 1.5 * b["iqr"], b["q3"] + 1.5 * b["iqr"]
    assert b["whisker_low"] == vals[vals >= lo].min() and b["whisker_high"] == vals[vals <= hi].max()
    assert b["outliers"] == int(((vals < b["whisker_low"]) | (vals > b["whisker_high"])).sum())


def test_one_hot_maps(spark, data_root):
    d = f"{data_root}/odd"
    out = jobs.one_hot_job(spark, d)
    for c in ("cat__productcategory", "cat__channelid"):
        keys = out.select(F.map_keys(c).alias("k")).distinct().collect()
        assert len(keys) == 1
        names = keys[0]["k"]
        levels = [k[len(c) + 1 :] for k in names]
        body = [lv for lv in levels if lv != "nan"]
        assert body == sorted(body)
        assert out.where(F.aggregate(F.map_values(c), F.lit(0.0), lambda a, x: a + x) != 1.0).count() == 0
    mapping = [r["name"] for r in jobs.feature_mapping_job(spark, d).orderBy("position").collect()]
    assert mapping[:5] == ["num__amount", "num__value", "num__recency", "num__frequency", "num__monetary"]
    assert mapping[-1] == "id__customerid"
