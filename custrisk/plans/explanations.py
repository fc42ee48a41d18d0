"""Why a customer's risk is high: what recency, frequency and monetary each add to the score of an average customer."""

from __future__ import annotations

from functools import reduce
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custrisk.functions.expressions import attach_row
from custrisk.operators.models import load_model
from custrisk.operators.rfm import RFM_COLUMNS, complete_rfm, rfm_metrics
from custrisk.plans.training import saved_risk_model, with_risk
from custrisk.sources.storage import cut_lineage, table_path
from custrisk.sources.transactions import read_transactions


def explain(model_path: str, measures: DataFrame) -> DataFrame:
    """Add the score, that of the mean customer, the effect of each measure, and ``main_reason``.

    An effect is the change in probability when the measure goes from the mean customer's value to
    the customer's own, averaged over all orders of changing the measures one after another (its
    Shapley value); so effects and ``base_probability`` add up to ``risk_probability``. All mixed
    customers are scored in one pass, without a shuffle. measures: customers with all three measures.
    """
    model, n = load_model(model_path), len(RFM_COLUMNS)
    means = measures.agg(F.struct(*[F.avg(c).alias(c) for c in RFM_COLUMNS]).alias("_mean"))
    rows = attach_row(measures.select(F.struct("*").alias("_own")), means)
    for own in range(1 << n):  # which measures are the customer's own
        mixed = [F.col(("_own." if own >> i & 1 else "_mean.") + c).cast("double").alias(c) for i, c in enumerate(RFM_COLUMNS)]
        kept = [c for c in rows.columns if c not in RFM_COLUMNS]
        rows = with_risk(model, rows.select(*kept, *mixed)).drop("risk_class").withColumnRenamed("risk_probability", f"_p{own}")

    def effect(i: int) -> Column:
        changes = [
            F.lit(factorial(own.bit_count()) * factorial(n - 1 - own.bit_count()) / factorial(n)) * (F.col(f"_p{own | 1 << i}") - F.col(f"_p{own}"))
            for own in range(1 << n) if not own >> i & 1
        ]
        return reduce(Column.__add__, changes)

    effects = {f"{c}_effect": effect(i) for i, c in enumerate(RFM_COLUMNS)}
    explained = rows.select("_own.*", F.col(f"_p{(1 << n) - 1}").alias("risk_probability"), F.col("_p0").alias("base_probability"), *[e.alias(c) for c, e in effects.items()])
    largest = F.greatest(*effects)
    reason = reduce(lambda rest, c: F.when(F.col(f"{c}_effect") == largest, c).otherwise(rest), reversed(RFM_COLUMNS), F.lit(None))
    return explained.withColumn("main_reason", F.when(largest > 0, reason))


def explain_risk_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's score with the share of each measure in it, by the saved risk model."""
    path = saved_risk_model(spark, data_dir)
    measures = complete_rfm(rfm_metrics(read_transactions(spark, table_path(data_dir, "transactions"))))
    return explain(path, cut_lineage(measures))
