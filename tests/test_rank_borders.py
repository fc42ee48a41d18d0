"""Exact rank borders against a sorted list."""

import math
import random

import pytest

from custrisk.operators.running import rank_borders


@pytest.mark.parametrize("ranges", [4, None])
def test_borders_are_the_values_at_their_ranks(spark, ranges):
    rnd = random.Random(9)
    groups = {"a": 1, "b": 9, "c": 10, "d": 333}
    rows = [(g, rnd.choice([5.0, rnd.gauss(0, 3)])) for g, n in groups.items() for _ in range(n)]
    df = spark.createDataFrame([*rows, ("a", None), ("d", float("nan")), ("e", None)], "g string, v double")
    found = {r["g"]: r["borders"] for r in rank_borders(df, "v", 10, ["g"], ranges).collect()}
    for g, n in groups.items():
        ordered = sorted(v for h, v in rows if h == g)
        assert found[g] == [ordered[math.ceil(k * n / 10) - 1] for k in range(1, 10)]
    assert "e" not in found
    assert rank_borders(df.where("g = 'e'"), "v", 10).first()["borders"] is None
