"""One-hot encoding into map columns.

Levels are fitted once (a distinct scan; only the level list reaches the
driver) and kept, so later tables are encoded the same way: an unseen value
gives all zeros. NULL and the text ``nan`` are one level. Each block is one ``map<string,double>`` column keyed
``cat__<column>_<level>``; written tables spread the map into one column per
key, in level order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MISSING_LEVEL = "nan"


def fit_levels(df: DataFrame, column: str) -> list[str | None]:
    """Distinct values sorted by code point, then ``None`` if any is missing; the text ``nan`` counts as missing.

    Every encoded row holds one entry per level, so a list that fits a row fits the driver.
    """
    values = {r["v"] for r in df.select(level_of(F.col(column)).alias("v")).distinct().collect()}
    return sorted(values - {None}) + [None] * (None in values)


def level_of(value: Column) -> Column:
    """The level that a value belongs to, NULL for the missing one."""
    return F.nullif(value.cast("string"), F.lit(MISSING_LEVEL))


def level_key(column: str, level: str | None) -> str:
    return f"cat__{column}_{MISSING_LEVEL if level is None else level}"


@dataclass
class OneHotModel:
    levels: dict[str, list[str | None]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "OneHotModel":
        return cls({c: fit_levels(df, c) for c in columns})

    def keys(self, column: str) -> list[str]:
        return [level_key(column, lv) for lv in self.levels[column]]

    def pairs(self, column: str) -> list[tuple[str, str | None]]:
        """(key, level) per indicator, in level order; level None is the missing level."""
        return [(level_key(column, lv), lv) for lv in self.levels[column]]

    def indicator(self, column: str, level: str | None, source: str | None = None) -> Column:
        x = level_of(F.col(source or column))
        return (x.isNull() if level is None else F.coalesce(x == F.lit(level), F.lit(False))).cast("double")

    def map_column(self, column: str) -> Column:
        x = level_of(F.col(column))
        keys = [F.lit(k) for k in self.keys(column)]
        flags = [
            (x.isNull() if lv is None else F.coalesce(x == F.lit(lv), F.lit(False))).cast("double")
            for lv in self.levels[column]
        ]
        return F.map_from_arrays(F.array(*keys), F.array(*flags).cast("array<double>"))

    def transform(self, df: DataFrame, prefix: str = "cat__") -> DataFrame:
        return df.withColumns({f"{prefix}{c}": self.map_column(c) for c in self.levels})

    def to_state(self) -> dict:
        return {"levels": self.levels}

    @classmethod
    def from_state(cls, s: dict) -> "OneHotModel":
        return cls({k: list(v) for k, v in s["levels"].items()})


def gather_map(df: DataFrame, map_col: str, keys: Sequence[str]) -> DataFrame:
    """Put columns named by map keys back into one map column, at the place of the first."""
    first = next(i for i, c in enumerate(df.columns) if c in set(keys))
    kept = [c for c in df.columns if c not in set(keys)]
    m = F.map_from_arrays(F.array(*[F.lit(k) for k in keys]), F.array(*[F.col(f"`{k}`").cast("double") for k in keys]))
    cols = [F.col(f"`{c}`") for c in kept]
    cols.insert(first, m.alias(map_col))
    return df.select(*cols)
