"""The per-transaction feature matrix and the training frame built from it.

``FeatureBuilder.fit`` scans the cleaned transactions once for the snapshot,
the scaler moments (amount, value and the customer's RFM over all rows) and
the one-hot levels. ``FeatureModel.transform`` is then one lazy plan: a grouped
RFM aggregate joined back to the rows, the ordered-history features, cyclical
time, scaling and encoding. The matrix keeps one row per input row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custrisk.operators.encoding import OneHotModel, gather_map
from custrisk.functions.expressions import attach_row, days_between
from custrisk.operators.history import cyclical_time, history_features
from custrisk.operators.rfm import rfm_metrics
from custrisk.operators.scaling import Standardizer, weighted_moments
from custrisk.sources.sinks import write_csv
from custrisk.sources.storage import case_sensitive_names, load_state, save_state, stored

NUMERIC = ("amount", "value", "recency", "frequency", "monetary")
CATEGORICAL = ("productcategory", "channelid")
TIME = ("hour_sin", "hour_cos", "weekday_sin")
BEHAVIORAL = ("days_since_last", "value_zscore", "category_change_count")
MAP_COLUMNS = tuple(f"cat__{c}" for c in CATEGORICAL)
DOUBLE_FEATURES = (
    *[f"num__{c}" for c in NUMERIC],
    *[f"time__{c}" for c in TIME],
    *[f"behavioral__{c}" for c in BEHAVIORAL],
)


def with_customer_rfm(df: DataFrame, snapshot: DataFrame, count_ids: bool = True) -> DataFrame:
    """Attach each row's customer recency, frequency and monetary (left join; rows kept)."""
    rfm = rfm_metrics(df, snapshot, count_ids=count_ids)
    return df.join(rfm, "customerid", "left")


@dataclass
class FeatureModel:
    snapshot: str
    scaler: Standardizer
    encoder: OneHotModel

    def snapshot_frame(self, spark: SparkSession) -> DataFrame:
        return spark.range(1).select(F.lit(self.snapshot).cast("timestamp_ntz").alias("snapshot"))

    def transform(self, df: DataFrame, maps: bool = True, position: bool = False) -> DataFrame:
        """Feature matrix of cleaned transactions, with the fitted state.

        The rows are shuffled once (for the ordered-history window); the
        customer's RFM measures arrive with the history features. With
        ``maps=False`` the matrix is compact: it keeps the raw ``productcategory``
        and ``channelid`` text in place of the one-hot maps, whose keys would
        otherwise be stored again on every row (see :meth:`with_maps`).
        ``position`` keeps the row's place in the customer's history, which identifies it.
        """
        rows = history_features(df, snapshot=self.snapshot_frame(df.sparkSession), count_ids=True, ties=("amount", "channelid"))
        rows = cyclical_time(rows)
        compact = rows.select(
            *[self.scaler.column(c).alias(f"num__{c}") for c in NUMERIC],
            *[F.col(c) for c in CATEGORICAL],
            *[F.col(c).cast("double").alias(f"time__{c}") for c in TIME],
            *[F.col(c).cast("double").alias(f"behavioral__{c}") for c in BEHAVIORAL],
            F.col("customerid").alias("id__customerid"),
            *([F.col("position")] if position else []),
        )
        return self.with_maps(compact) if maps else compact

    def with_maps(self, compact: DataFrame) -> DataFrame:
        """Replace raw category columns by their one-hot maps, in place."""
        cols = [self.encoder.map_column(c).alias(f"cat__{c}") if c in CATEGORICAL else F.col(c) for c in compact.columns]
        return compact.select(*cols)

    @property
    def categories(self) -> dict[str, list[tuple[str, str | None]]]:
        return {c: self.encoder.pairs(c) for c in CATEGORICAL}

    def feature_names(self) -> list[str]:
        names = [f"num__{c}" for c in NUMERIC]
        for c in CATEGORICAL:
            names += self.encoder.keys(c)
        names += [f"time__{c}" for c in TIME] + [f"behavioral__{c}" for c in BEHAVIORAL] + ["id__customerid"]
        return names

    def spread(self, matrix: DataFrame) -> DataFrame:
        """One column per one-hot key, in level order (a single projection).

        Works on a matrix with maps or on a compact one with raw categories.
        """
        cols = []
        for c in matrix.columns:
            if c in MAP_COLUMNS:
                keys = self.encoder.keys(c[len("cat__"):])
                cols += [F.col(c)[k].alias(k) for k in keys]
            elif c in CATEGORICAL:
                cols += [self.encoder.indicator(c, lv).alias(k) for k, lv in self.encoder.pairs(c)]
            else:
                cols.append(F.col(c))
        return matrix.select(*cols)

    def gather(self, wide: DataFrame) -> DataFrame:
        for c in CATEGORICAL:
            keys = self.encoder.keys(c)
            if all(k in wide.columns for k in keys):
                wide = gather_map(wide, f"cat__{c}", keys)
        return wide

    def to_state(self) -> dict:
        return {"snapshot": self.snapshot, "scaler": self.scaler.to_state(), "encoder": self.encoder.to_state()}

    @classmethod
    def from_state(cls, s: dict) -> "FeatureModel":
        return cls(s["snapshot"], Standardizer.from_state(s["scaler"]), OneHotModel.from_state(s["encoder"]))

    def save(self, spark: SparkSession, path: str) -> None:
        save_state(spark, self.to_state(), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureModel":
        return cls.from_state(load_state(spark, path))


class FeatureBuilder:
    """Fits the feature state on cleaned transactions."""

    def __init__(self, snapshot: str | None = None):
        self.snapshot = snapshot

    def fit(self, df: DataFrame) -> FeatureModel:
        """One scan for the snapshot and the amount/value moments, one grouped
        aggregate for the customer table, and one distinct scan per category."""
        row = df.agg(
            F.max("transactionstarttime").alias("snapshot"),
            *[F.avg(c).alias(f"m_{c}") for c in ("amount", "value")],
            *[F.stddev_pop(c).alias(f"s_{c}") for c in ("amount", "value")],
        ).first()
        snap_value = row["snapshot"] if self.snapshot is None else self.snapshot
        snap = df.sparkSession.range(1).select(F.lit(snap_value).cast("timestamp_ntz").alias("snapshot"))
        snap_value = snap.first()["snapshot"]
        snap_text = None if snap_value is None else snap_value.isoformat(sep=" ")
        customers = (
            df.where(F.col("customerid").isNotNull())
            .groupBy("customerid")
            .agg(
                F.count(F.lit(1)).alias("_rows"),
                F.max("transactionstarttime").alias("_last"),
                F.count("transactionid").alias("frequency"),
                F.avg("value").alias("monetary"),
            )
            .transform(lambda t: attach_row(t, snap))
            .select("_rows", days_between("_last", "snapshot").alias("recency"), "frequency", "monetary")
            .persist()
        )
        # Each row carries its customer's measures, so row moments weight customers by rows.
        means, stds = weighted_moments(customers, "_rows", ("recency", "frequency", "monetary"))
        customers.unpersist()
        for c in ("amount", "value"):
            means[c] = row[f"m_{c}"]
            s = row[f"s_{c}"]
            stds[c] = 1.0 if not s else float(s)
        scaler = Standardizer({c: means[c] for c in NUMERIC}, {c: stds[c] for c in NUMERIC})
        encoder = OneHotModel.fit(df, CATEGORICAL)
        return FeatureModel(snap_text, scaler, encoder)


def feature_mapping(spark: SparkSession, model: FeatureModel) -> DataFrame:
    """Zero-based position and name of each matrix column."""
    return spark.createDataFrame(list(enumerate(model.feature_names())), "position int, name string")


def write_feature_matrix(matrix: DataFrame, model: FeatureModel, matrix_path: str, mapping_path: str) -> None:
    """Write the matrix (maps spread into columns, with a header) and its name mapping."""
    spark = matrix.sparkSession
    with case_sensitive_names(spark):
        write_csv(model.spread(matrix), matrix_path)
    write_csv(feature_mapping(spark, model), mapping_path)


def training_frame(labelled: DataFrame, label: str = "is_high_risk", report: dict | None = None) -> DataFrame:
    """Features as doubles with the documented gap fills; the label as int; key kept aside.

    Rows with a NULL label are dropped. NULL days-since-last becomes -1 and NULL
    z-score 0; rows with a NULL in any other feature are dropped. When
    ``report`` is given, the number of dropped rows is stored in it.
    """
    # One-hot maps, or in a compact matrix the raw categories behind them, pass through.
    cats = [c for c in (*MAP_COLUMNS, *CATEGORICAL) if c in labelled.columns]
    filled = labelled.select(
        F.col("customerid"),
        F.col(label).cast("int").alias(label),
        *[F.col(c).cast("double").alias(c) for c in DOUBLE_FEATURES if c.startswith("num__")],
        *[F.col(m) for m in cats],
        *[F.col(c).cast("double").alias(c) for c in DOUBLE_FEATURES if c.startswith("time__")],
        F.coalesce(F.col("behavioral__days_since_last"), F.lit(-1.0)).alias("behavioral__days_since_last"),
        F.coalesce(F.col("behavioral__value_zscore"), F.lit(0.0)).alias("behavioral__value_zscore"),
        F.col("behavioral__category_change_count").cast("double").alias("behavioral__category_change_count"),
        *[F.col(c) for c in labelled.columns if c == "position"],
    )
    ok = F.col(label).isNotNull()
    for c in DOUBLE_FEATURES:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(c)
    out = filled.where(ok)
    if report is not None:
        # Written once to the shared folder, then counted from there.
        out = stored(out, "training-frame")
        report["dropped_rows"] = labelled.count() - out.count()
    return out
