"""The next month's run: what was fitted on one export, saved, and loaded for a later one. Nothing is fitted again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custrisk.operators.rfm import rfm_metrics
from custrisk.plans.features import FeatureBuilder, FeatureModel, write_feature_matrix
from custrisk.plans.segments import instant, saved_segments
from custrisk.plans.training import saved_risk_model, with_risk
from custrisk.sources.storage import cut_lineage, is_complete, mark_complete, output_path, table_path, table_version
from custrisk.sources.transactions import read_transactions


def _later(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_transactions(spark, table_path(data_dir, "later_transactions"))


def _later_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """A folder for results that depend on both exports."""
    return output_path(spark, data_dir, name, table_version(spark, table_path(data_dir, "transactions")), table="later_transactions")


def saved_features(spark: SparkSession, data_dir: str) -> FeatureModel:
    """The feature state of the transactions, fitted and saved if that has not been done for the table as it is."""
    path = output_path(spark, data_dir, "feature_model")
    if not is_complete(spark, path):
        FeatureBuilder().fit(read_transactions(spark, table_path(data_dir, "transactions"))).save(spark, f"{path}/state")
        mark_complete(spark, path)
    return FeatureModel.load(spark, f"{path}/state")


def transform_later_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature matrix of the later export with the state fitted on the earlier one; also written with its mapping."""
    model = saved_features(spark, data_dir)
    compact = cut_lineage(model.transform(_later(spark, data_dir), maps=False))
    base = _later_path(spark, data_dir, "features")
    write_feature_matrix(compact, model, f"{base}/matrix", f"{base}/mapping")
    return model.with_maps(compact)


def score_later_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment and risk of every customer of the later export, by the saved segmentation and model."""
    segments, model = saved_segments(spark, data_dir), saved_risk_model(spark, data_dir)
    measures = rfm_metrics(_later(spark, data_dir), instant(spark, segments.snapshot))
    path = _later_path(spark, data_dir, "customer_scores")
    with_risk(model, segments.place(measures)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
