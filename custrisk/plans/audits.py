"""Checks of the data that the scoring jobs live on: one clean ledger, submitted records against history, and service load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custrisk.functions.expressions import days_between
from custrisk.functions.requests import parse_bodies
from custrisk.operators.running import exact_quantiles, running_totals
from custrisk.sources.storage import cut_lineage, output_path, table_path, table_version
from custrisk.sources.transactions import read_transactions


def ledger(transactions: DataFrame, first_time: str, end_time: str) -> DataFrame:
    """Each distinct row once, with its number of ``copies`` and a ``status``: ``ok``, or the first reason not to use it.

    Reasons: no_id, conflict (another distinct row has the id), no_customer, no_time, wrong_time
    (before ``first_time``, or ``end_time`` and later), no_value. Copies are counted before they
    are shuffled, and only ids that occur in several distinct rows are joined back.
    """
    rows = cut_lineage(transactions.groupBy(*transactions.columns).agg(F.count("*").alias("copies")))
    shared = rows.where("transactionid is not null").groupBy("transactionid").count().where("count > 1").select("transactionid", F.lit(True).alias("_shared"))
    ts = F.col("transactionstarttime")
    first, end = (F.lit(t).cast("timestamp_ntz") for t in (first_time, end_time))
    status = (
        F.when(F.col("transactionid").isNull(), "no_id").when(F.col("_shared"), "conflict").when(F.col("customerid").isNull(), "no_customer")
        .when(ts.isNull(), "no_time").when((ts < first) | (ts >= end), "wrong_time").when(F.col("value").isNull(), "no_value").otherwise("ok")
    )
    return rows.join(shared, "transactionid", "left").select(*rows.columns, status.alias("status"))


def history_at(transactions: DataFrame, points: DataFrame) -> DataFrame:
    """Recency, frequency and monetary of customers as they stood at given instants.

    points: customerid and ``at``. Rows of one customer and instant are added up, put in order
    together with the points, and summed along it in ranges, so neither a customer with a third
    of all rows nor one with many points meets all of its rows in one task.
    """
    points = points.where("customerid is not null and at is not null").distinct()
    events = transactions.where("customerid is not null and transactionstarttime is not null").groupBy("customerid", F.col("transactionstarttime").alias("at")).agg(
        F.count("*").alias("n"), F.coalesce(F.sum("value"), F.lit(0.0)).alias("total"), F.count("value").alias("valued"), F.max("transactionstarttime").alias("last"), F.lit(0).alias("asked")
    )
    asked = points.select("customerid", "at", F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("total"), F.lit(0).cast("long").alias("valued"), F.lit(None).cast("timestamp_ntz").alias("last"), F.lit(1).alias("asked"))
    both = events.unionByName(asked).groupBy("customerid", "at").agg(*[F.sum(c).alias(c) for c in ("n", "total", "valued")], *[F.max(c).alias(c) for c in ("last", "asked")])
    summed = running_totals(both, "at", ["n", "total", "valued"], ["customerid"], highest=["last"])
    return summed.where("asked = 1").select(
        "customerid", "at", days_between("cum_last", "at").alias("recency"), F.col("cum_n").alias("frequency"),
        F.when(F.col("cum_valued") > 0, F.col("cum_total") / F.col("cum_valued")).alias("monetary"),
    )


def request_profile(requests: DataFrame) -> DataFrame:
    """Load and latency for each hour of day 0 to 23 of arrival: first attempts, retries, invalid bodies, latency quantiles in seconds.

    A request has one first attempt, at its earliest arrival, so counting requests by that hour
    gives first attempts, and what is left of the hour's rows are retries.
    """
    spark, hour = requests.sparkSession, F.hour("received_at").alias("hour")
    rows = parse_bodies(requests).groupBy(hour).agg(F.count("*").alias("_rows"), F.count_if(~F.col("valid")).alias("invalid_bodies"))
    firsts = requests.groupBy("request_id").agg(F.min("received_at").alias("received_at")).groupBy(hour).agg(F.count("*").alias("first_attempts"))
    latency = requests.select(hour, (F.timestamp_diff("MICROSECOND", F.col("sent_at"), F.col("received_at")) / 1e6).alias("latency"))
    quantiles = exact_quantiles(latency, "latency", [0.5, 0.95, 0.99], ["hour"])
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    joined = hours.join(rows, "hour", "left").join(firsts, "hour", "left").fillna(0).join(quantiles, "hour", "left")
    return joined.select(
        "hour", "first_attempts", (F.col("_rows") - F.col("first_attempts")).alias("retries"), "invalid_bodies",
        *[F.col(f"q_{i}").alias(f"latency_p{p}") for i, p in enumerate((50, 95, 99))],
    )


# --- jobs -------------------------------------------------------------------------------


def _both_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    earlier, later = (read_transactions(spark, table_path(data_dir, t)) for t in ("transactions", "later_transactions"))
    return earlier.unionByName(later)


def clean_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both exports as one ledger; usable rows and the quarantined others are written to tables of their own."""
    version = table_version(spark, table_path(data_dir, "transactions"))
    base = output_path(spark, data_dir, "ledger", version, table="later_transactions")
    marked = cut_lineage(ledger(_both_exports(spark, data_dir), "2025-07-01 00:00:00", "2025-11-01 00:00:00"))
    marked.where("status = 'ok'").write.mode("overwrite").parquet(f"{base}/ok")
    marked.where("status != 'ok'").write.mode("overwrite").parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/ok").unionByName(spark.read.parquet(f"{base}/quarantine"))


def audit_scoring_inputs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted measures against those of the customer's history at the moment of submission."""
    inputs = spark.read.parquet(table_path(data_dir, "scoring_inputs"))
    points = inputs.select(F.col("customer_id").alias("customerid"), F.col("submitted_at").alias("at"))
    measures = ["recency", "frequency", "monetary"]
    found = history_at(_both_exports(spark, data_dir), points).withColumnsRenamed({c: f"_{c}" for c in measures})
    joined = inputs.join(found, (F.col("customer_id") == F.col("customerid")) & (F.col("submitted_at") == F.col("at")), "left")
    gaps = [F.when(~F.isnan(c), F.col(c) - F.col(f"_{c}")).alias(f"{c}_gap") for c in measures]
    return joined.select("record_id", "customer_id", *[F.col(f"_{c}").alias(c) for c in measures], *gaps)


def request_latency_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_profile(spark.read.parquet(table_path(data_dir, "score_requests")))
