"""Standardisation with population moments.

Fitting is one global aggregate (partial per task, then merged), so it costs a
single pass however large the table. The fitted moments are plain numbers,
applied afterwards as literal arithmetic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custrisk.functions.expressions import nan_to_null


@dataclass
class Standardizer:
    """Fitted means and population standard deviations per column.

    A column whose deviation is 0 (or undefined) is divided by 1, so a constant
    column becomes 0. NULL and NaN inputs stay NULL.
    """

    means: dict[str, float | None] = field(default_factory=dict)
    stds: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Standardizer":
        aggs = []
        for c in columns:
            x = nan_to_null(F.col(c).cast("double"))
            aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
        row = df.agg(*aggs).first()
        means = {c: row[f"m_{c}"] for c in columns}
        stds = {}
        for c in columns:
            s = row[f"s_{c}"]
            stds[c] = 1.0 if s is None or s == 0 or s != s else float(s)
        return cls(means, stds)

    def column(self, c: str, source: str | None = None):
        x = nan_to_null(F.col(source or c).cast("double"))
        mean = self.means[c]
        if mean is None:
            return F.lit(None).cast("double")
        return (x - F.lit(mean)) / F.lit(self.stds[c])

    def transform(self, df: DataFrame, columns: Sequence[str] | None = None, prefix: str = "") -> DataFrame:
        cols = list(columns or self.means)
        return df.withColumns({f"{prefix}{c}": self.column(c) for c in cols})

    def to_state(self) -> dict:
        return {"means": self.means, "stds": self.stds}

    @classmethod
    def from_state(cls, state: dict) -> "Standardizer":
        return cls(dict(state["means"]), dict(state["stds"]))


def weighted_moments(table: DataFrame, weight: str, columns: Sequence[str]) -> tuple[dict, dict]:
    """Mean and population std of each column as if every row were repeated ``weight`` times.

    Lets per-row moments of a per-customer measure be taken on the small
    customer table (weight = the customer's row count) instead of on the rows.
    Two passes, so large magnitudes do not cancel.
    """
    w = F.col(weight).cast("double")
    first = table.agg(
        *[F.sum(F.when(F.col(c).isNotNull(), w * F.col(c))).alias(f"s_{c}") for c in columns],
        *[F.sum(F.when(F.col(c).isNotNull(), w)).alias(f"w_{c}") for c in columns],
    ).first()
    means = {c: (first[f"s_{c}"] / first[f"w_{c}"]) if first[f"w_{c}"] else None for c in columns}
    second = table.agg(
        *[
            F.sum(F.when(F.col(c).isNotNull(), w * (F.col(c) - F.lit(means[c])) * (F.col(c) - F.lit(means[c])))).alias(
                f"q_{c}"
            )
            for c in columns
            if means[c] is not None
        ]
    ).first() if any(means[c] is not None for c in columns) else None
    stds = {}
    for c in columns:
        if means[c] is None:
            stds[c] = 1.0
            continue
        var = second[f"q_{c}"] / first[f"w_{c}"]
        s = var ** 0.5 if var and var > 0 else 0.0
        stds[c] = s if s > 0 else 1.0
    return means, stds
