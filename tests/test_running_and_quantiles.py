"""Bucketed running totals and exact quantiles against brute force, many buckets forced."""

import random

import numpy as np
import pytest

from custrisk.operators.running import exact_quantiles, running_totals


@pytest.mark.parametrize("ranges", [7, None])
def test_running_totals_match_cumsum(spark, ranges):
    rnd = random.Random(3)
    keys = sorted({rnd.randint(-500, 500) for _ in range(300)})
    rows = [(g, float(k), rnd.randint(0, 5)) for g in ("a", "b") for k in keys]
    df = spark.createDataFrame(rows, "g string, k double, m long")
    for desc in (False, True):
        out = running_totals(df, "k", ["m"], ["g"], descending=desc, ranges=ranges).collect()
        got = {(r["g"], r["k"]): r["cum_m"] for r in out}
        for g in ("a", "b"):
            ordered = sorted((k, m) for gg, k, m in rows if gg == g)
            if desc:
                ordered = ordered[::-1]
            total = 0
            for k, m in ordered:
                total += m
                assert got[(g, k)] == total


@pytest.mark.parametrize("ranges", [5, None])
def test_exact_quantiles_match_numpy(spark, ranges):
    rnd = random.Random(5)
    # A heavily repeated value, NULLs and NaN, as real columns have.
    vals = [rnd.choice([1.0, 1.0, 1.0, rnd.gauss(0, 10)]) for _ in range(400)] + [None, float("nan")]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = exact_quantiles(df, "v", [0.0, 0.25, 0.5, 0.75, 0.9, 1.0], ranges=ranges).first()
    clean = np.array([v for v in vals if v is not None and v == v])
    want = np.quantile(clean, [0.0, 0.25, 0.5, 0.75, 0.9, 1.0])
    for i, w in enumerate(want):
        assert got[f"q_{i}"] == pytest.approx(w, rel=1e-12, abs=1e-12)


def test_exact_quantiles_empty_group(spark):
    df = spark.createDataFrame([(None,)], "v double")
    row = exact_quantiles(df, "v", [0.5]).collect()
    assert row == [] or row[0]["q_0"] is None
