"""Features cut into bins: how they drift between two tables, and how each bin speaks for a label.

Numbers are binned at exact rank borders of the table they were fitted on, so later tables
fall into the same bins. Texts and whole numbers are their own bins, and missing values are
one more. Everything below works on counts for each feature and bin, which Spark combines
before it shuffles them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custrisk.operators.running import rank_borders
from custrisk.sources.storage import load_state, mark_complete, save_state


@dataclass
class Binning:
    """borders: for each numeric feature the values between its bins; levels: features whose values are the bins."""

    borders: dict[str, list[float]]
    levels: list[str]

    @classmethod
    def fit(cls, df: DataFrame, numbers: Sequence[str], levels: Sequence[str], parts: int = 10) -> Binning:
        found = {c: rank_borders(df, c, parts).first()["borders"] or [] for c in numbers}
        return cls(found, list(levels))

    @property
    def features(self) -> list[str]:
        return [*self.borders, *self.levels]

    def bin(self, feature: str) -> Column:
        """The bin's name; for numbers the count of borders below the value, so equal borders leave a bin empty."""
        value = F.col(feature)
        if feature not in self.borders:
            return value.cast("string")
        below = [(value > F.lit(b)).cast("int") for b in self.borders[feature]]
        return F.when(~F.isnan(value), reduce(Column.__add__, below, F.lit(0))).cast("string")

    def long(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """One row for each row and feature: the ``keep`` columns, feature, bin."""
        pairs = [F.struct(F.lit(f).alias("feature"), self.bin(f).alias("bin")) for f in self.features]
        return df.select(*keep, F.inline(F.array(*pairs)))


def drift(binning: Binning, before: DataFrame, after: DataFrame) -> DataFrame:
    """Population stability index of each feature between two tables.

    Shares are smoothed by half a row a bin, so an empty bin has a finite part in it. Returns
    feature, bins (that occur in either table), drift (never negative, 0 for equal tables),
    unseen_rows (rows of ``after`` in bins that ``before`` lacks).
    """
    both = binning.long(before.withColumn("_after", F.lit(0)), ["_after"]).unionByName(binning.long(after.withColumn("_after", F.lit(1)), ["_after"]))
    counts = both.groupBy("feature", "bin").agg(F.count_if(F.col("_after") == 0).alias("p"), F.count_if(F.col("_after") == 1).alias("q"))
    totals = counts.groupBy("feature").agg(F.count("*").alias("bins"), F.sum("p").alias("all_p"), F.sum("q").alias("all_q"))
    p, q = ((F.col(c) + 0.5) / (F.col(f"all_{c}") + 0.5 * F.col("bins")) for c in "pq")
    joined = counts.join(F.broadcast(totals), "feature")  # one row a feature
    return joined.groupBy("feature").agg(
        F.first("bins").alias("bins"), F.sum((q - p) * F.log(q / p)).alias("drift"), F.sum(F.when(F.col("p") == 0, F.col("q")).otherwise(0)).alias("unseen_rows")
    )


def weight_of_evidence(binning: Binning, labelled: DataFrame, label: str) -> DataFrame:
    """For each feature and bin how much it speaks against label 1.

    Returns feature, bin, rows, ones, woe (log of the bin's smoothed share of the label's zeros
    over that of its ones) and information_value, the feature's sum, which is never negative.
    """
    counts = binning.long(labelled, [label]).groupBy("feature", "bin").agg(F.count("*").alias("rows"), F.count_if(F.col(label) == 1).alias("ones"))
    totals = counts.groupBy("feature").agg(F.count("*").alias("_bins"), F.sum("ones").alias("_ones"), F.sum(F.col("rows") - F.col("ones")).alias("_zeros"))
    share = lambda part, all_: (part + 0.5) / (F.col(all_) + 0.5 * F.col("_bins"))
    zeros, ones = share(F.col("rows") - F.col("ones"), "_zeros"), share(F.col("ones"), "_ones")
    weighed = counts.join(F.broadcast(totals), "feature").withColumn("woe", F.log(zeros / ones)).withColumn("_part", (zeros - ones) * F.col("woe"))
    values = weighed.groupBy("feature").agg(F.sum("_part").alias("information_value"))
    return weighed.join(F.broadcast(values), "feature").select("feature", "bin", "rows", "ones", "woe", "information_value")


@dataclass
class Scorecard:
    """Bins with their weights of evidence, and a logistic model on them. ``table`` holds feature, bin, rows, ones, woe, information_value."""

    binning: Binning
    table: DataFrame
    coefficients: dict[str, float]
    intercept: float

    @staticmethod
    def _with_evidence(binning: Binning, table: DataFrame, df: DataFrame) -> DataFrame:
        """Add ``woe_<feature>`` to every row, 0 for a bin that the card lacks."""
        for f in binning.features:
            card = table.where(F.col("feature") == f).select(F.col("bin").alias("_bin"), F.col("woe").alias(f"woe_{f}"))
            df = df.withColumn("_own", binning.bin(f)).join(card, F.col("_own").eqNullSafe(F.col("_bin")), "left").drop("_own", "_bin").fillna(0.0, [f"woe_{f}"])
        return df

    @classmethod
    def fit(cls, binning: Binning, table: DataFrame, labelled: DataFrame, label: str) -> Scorecard:
        """Fit the model on ``table``, the stored result of :func:`weight_of_evidence` on the same rows.

        Rows that share all bins are fitted as one with their number as weight. With one class only, all coefficients are 0.
        """
        inputs = [f"woe_{f}" for f in binning.features]
        alike = cls._with_evidence(binning, table, labelled.select(label, *binning.features)).groupBy(label, *inputs).count()
        rows = VectorAssembler(inputCols=inputs, outputCol="features").transform(alike.withColumn(label, F.col(label).cast("double")))
        if rows.select(label).distinct().count() < 2:
            return cls(binning, table, dict.fromkeys(binning.features, 0.0), 0.0)
        model = LogisticRegression(labelCol=label, weightCol="count", maxIter=200, tol=1e-9).fit(rows)
        return cls(binning, table, dict(zip(binning.features, map(float, model.coefficients))), float(model.intercept))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` of label 1 to rows that have the card's features."""
        odds = reduce(Column.__add__, [F.lit(w) * F.col(f"woe_{f}") for f, w in self.coefficients.items()], F.lit(self.intercept))
        return self._with_evidence(self.binning, self.table, df).withColumn("probability", 1 / (1 + F.exp(-odds))).select(*df.columns, "probability")

    def save(self, spark: SparkSession, path: str) -> Scorecard:
        """Write the card and return it as stored."""
        self.table.write.mode("overwrite").parquet(f"{path}/table")
        state = {"borders": self.binning.borders, "levels": self.binning.levels, "coefficients": self.coefficients, "intercept": self.intercept}
        save_state(spark, state, f"{path}/state")
        mark_complete(spark, path)
        return self.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scorecard:
        s = load_state(spark, f"{path}/state")
        return cls(Binning(s["borders"], s["levels"]), spark.read.parquet(f"{path}/table"), s["coefficients"], s["intercept"])
