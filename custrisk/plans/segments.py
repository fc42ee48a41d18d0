"""A customer segmentation that is fitted once, saved, and used on customers of other times or tables.

The fit is the reproducible k-means on standardised recency, frequency and monetary. What
is kept is the instant recency is counted from, the moments, the centres and the order of the
clusters by risk (0 is the high-risk one); a customer's segment then depends on nothing else
but that customer's measures.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custrisk.operators.clustering import ClusterModel, renumber_by_risk, reproducible_centres
from custrisk.operators.rfm import RFM_COLUMNS, complete_rfm, rfm_metrics, snapshot_frame
from custrisk.plans.labels import Z_COLUMNS, standardize_customers
from custrisk.sources.storage import cut_lineage, is_complete, load_state, mark_complete, output_path, save_state, table_path
from custrisk.sources.transactions import read_transactions

CLUSTERS = 3


def instant(spark: SparkSession, at: str | None) -> DataFrame:
    """A one-row frame with the given snapshot."""
    return spark.range(1).select(F.lit(at).cast("timestamp_ntz").alias("snapshot"))


@dataclass
class Segments:
    snapshot: str | None
    model: ClusterModel
    order: list[int]  # risk number of each centre

    @classmethod
    def fit(cls, measures: DataFrame, snapshot: str | None = None) -> Segments:
        """Segments of customers with all three measures, counted from ``snapshot``."""
        z, scaler = standardize_customers(measures)
        points = cut_lineage(z)
        centres = reproducible_centres(points, list(Z_COLUMNS), k=CLUSTERS, order_key="z_recency")
        model = ClusterModel(list(RFM_COLUMNS), centres, scaler)
        _, numbers = renumber_by_risk(model.assign(points.select("customerid", *RFM_COLUMNS)))
        rest = [j for j in range(CLUSTERS) if j not in numbers]  # clusters that ended without members
        order = numbers | {j: len(numbers) + i for i, j in enumerate(rest)}
        return cls(snapshot, model, [order[j] for j in range(CLUSTERS)])

    def place(self, measures: DataFrame) -> DataFrame:
        """Add ``cluster`` and ``is_high_risk``; NULL where a measure is missing."""
        placed = self.model.assign(measures)
        number = F.get(F.array(*map(F.lit, self.order)), F.col("cluster"))
        return placed.withColumn("cluster", number).withColumn("is_high_risk", (F.col("cluster") == 0).cast("int"))

    def save(self, spark: SparkSession, path: str) -> None:
        save_state(spark, {"snapshot": self.snapshot, "model": self.model.to_state(), "order": self.order}, f"{path}/state")
        mark_complete(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Segments:
        state = load_state(spark, f"{path}/state")
        return cls(state["snapshot"], ClusterModel.from_state(state["model"]), state["order"])


def saved_segments(spark: SparkSession, data_dir: str) -> Segments:
    """The segmentation of the transactions, fitted and saved if that has not been done for the table as it is."""
    path = output_path(spark, data_dir, "segments")
    if not is_complete(spark, path):
        transactions = read_transactions(spark, table_path(data_dir, "transactions"))
        latest = snapshot_frame(transactions).first()["snapshot"]
        snapshot = None if latest is None else latest.isoformat(sep=" ")
        Segments.fit(cut_lineage(rfm_metrics(transactions, instant(spark, snapshot))), snapshot).save(spark, path)
    return Segments.load(spark, path)


def segmented_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """customerid, cluster and is_high_risk of every customer of the transactions that has all measures."""
    segments = saved_segments(spark, data_dir)
    transactions = read_transactions(spark, table_path(data_dir, "transactions"))
    measures = complete_rfm(rfm_metrics(transactions, instant(spark, segments.snapshot)))
    return segments.place(measures).select("customerid", "cluster", "is_high_risk")


def segment_moves(transactions: DataFrame, before: str, after: str) -> DataFrame:
    """How many customers were in which segment at two instants; the segments are those of the later one.

    A row counts at an instant if its time is not later. One pass over the rows gives the measures
    at both. Returns cluster_before, cluster_after, customers: all nine pairs, zeros included.
    """
    spark, ts = transactions.sparkSession, F.col("transactionstarttime")
    at = {"before": F.lit(before).cast("timestamp_ntz"), "after": F.lit(after).cast("timestamp_ntz")}
    rows = transactions.where(ts <= F.greatest(*at.values())).where("customerid is not null")
    totals = cut_lineage(rows.groupBy("customerid").agg(*[
        figure.alias(f"{when}_{name}")
        for when, limit in at.items()
        for name, figure in {
            "last": F.max(F.when(ts <= limit, ts)), "frequency": F.count_if(ts <= limit), "monetary": F.avg(F.when(ts <= limit, F.col("value")))
        }.items()
    ]))

    def measures(when: str) -> DataFrame:
        recency = F.floor(F.timestamp_diff("MICROSECOND", F.col(f"{when}_last"), at[when]) / F.lit(86_400_000_000))
        return complete_rfm(totals.select("customerid", recency.cast("long").alias("recency"), F.col(f"{when}_frequency").alias("frequency"), F.col(f"{when}_monetary").alias("monetary")))

    segments = Segments.fit(measures("after"), after)
    places = [segments.place(measures(when)).select("customerid", F.col("cluster").alias(f"cluster_{when}")) for when in at]
    moves = places[0].join(places[1], "customerid").groupBy("cluster_before", "cluster_after").count()
    numbers = spark.range(CLUSTERS**2).select(*[F.expr(e).cast("int").alias(f"cluster_{when}") for when, e in zip(at, (f"id div {CLUSTERS}", f"id % {CLUSTERS}"))])
    return numbers.join(moves, ["cluster_before", "cluster_after"], "left").select(
        "cluster_before", "cluster_after", F.coalesce("count", F.lit(0)).cast("long").alias("customers")
    )


def weekly_risk(transactions: DataFrame, labelled: DataFrame) -> DataFrame:
    """Customers active in each week (from Monday), and how many of them are high risk.

    labelled: customerid and is_high_risk, one row a customer. Rows are cut down to one a customer
    and week before they meet the labels. Weeks without labelled customers have no row.
    """
    week = F.date_trunc("week", "transactionstarttime").cast("date")
    active = transactions.where("customerid is not null and transactionstarttime is not null").select("customerid", week.alias("week_start")).distinct()
    counts = active.join(labelled.where("is_high_risk is not null").select("customerid", "is_high_risk"), "customerid").groupBy("week_start").agg(
        F.count("*").alias("customers"), F.sum("is_high_risk").cast("long").alias("high_risk_customers")
    )
    return counts.withColumn("high_risk_share", F.col("high_risk_customers") / F.col("customers"))


def backtest(labelled: DataFrame, later: DataFrame) -> DataFrame:
    """What the customers of each segment did in a later table: how many came back, and how many of these had fraud.

    Both sides are one row a customer when they are joined.
    """
    after = later.where("customerid is not null").groupBy("customerid").agg(
        F.count("*").alias("later_rows"), F.max(F.coalesce(F.col("fraudresult") == 1, F.lit(False))).alias("fraud")
    )
    clusters = labelled.sparkSession.range(CLUSTERS).select(F.col("id").cast("int").alias("cluster"))
    counts = labelled.where("cluster is not null").join(after, "customerid", "left").groupBy("cluster").agg(
        F.count("*").alias("customers"), F.count("later_rows").alias("returned_customers"), F.sum("later_rows").alias("later_rows"), F.count_if("fraud").alias("fraud_customers")
    )
    filled = clusters.join(counts, "cluster", "left").fillna(0)
    return filled.withColumns({
        "return_rate": F.try_divide("returned_customers", "customers"), "fraud_rate": F.try_divide("fraud_customers", "returned_customers")
    })


# --- jobs -------------------------------------------------------------------------------


def segment_stability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between segments from 1 September to 1 October 2025."""
    return segment_moves(read_transactions(spark, table_path(data_dir, "transactions")), "2025-09-01 00:00:00", "2025-10-01 00:00:00")


def customer_risk_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_risk(read_transactions(spark, table_path(data_dir, "transactions")), segmented_customers(spark, data_dir))


def backtest_risk_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest(segmented_customers(spark, data_dir), read_transactions(spark, table_path(data_dir, "later_transactions")))
