"""Binned transaction features: drift of a later export, and an interpretable scorecard of the risk label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custrisk.operators.binning import Binning, Scorecard, drift, weight_of_evidence
from custrisk.plans.segments import segmented_customers
from custrisk.sources.storage import cut_lineage, output_path, table_path
from custrisk.sources.transactions import read_transactions

NUMBERS = ("amount", "value")
LEVELS = ("productcategory", "channelid", "hour")


def binned_features(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    rows = read_transactions(spark, table_path(data_dir, table))
    return rows.select("customerid", *NUMBERS, "productcategory", "channelid", F.hour("transactionstarttime").alias("hour"))


def feature_drift_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far amount, value, category, channel and hour of the later export are from those of the earlier one."""
    before, after = (binned_features(spark, data_dir, t) for t in ("transactions", "later_transactions"))
    return drift(Binning.fit(before, NUMBERS, LEVELS), before, after)


def risk_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scorecard of the high-risk label over labelled transactions; also saved, so that later rows can be scored."""
    labels = segmented_customers(spark, data_dir).select("customerid", "is_high_risk")
    labelled = cut_lineage(binned_features(spark, data_dir, "transactions").join(labels, "customerid"))
    binning = Binning.fit(labelled, NUMBERS, LEVELS)
    table = cut_lineage(weight_of_evidence(binning, labelled, "is_high_risk"))
    card = Scorecard.fit(binning, table, labelled, "is_high_risk").save(spark, output_path(spark, data_dir, "risk_scorecard"))
    weight = F.create_map(*[F.lit(x) for item in card.coefficients.items() for x in item])[F.col("feature")]
    return card.table.select("feature", "bin", "rows", F.col("ones").alias("high_risk_rows"), "woe", "information_value", weight.alias("coefficient"))
