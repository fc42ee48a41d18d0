"""Structured Streaming jobs: live customer RFM and request scoring.

Both read their table as a file stream with a declared schema and keep their
progress and state in a checkpoint under the shared folder, so a stopped query
resumes where it left off. Each micro-batch merges its changed rows into the result
table by key (see :func:`upsert`), so the table always holds one row per key, and a
batch that is run again after a failure gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custrisk.functions.expressions import attach_row, days_between, nan_to_null
from custrisk.functions.requests import parse_bodies
from custrisk.operators.models import class1_probability, load_model
from custrisk.operators.rfm import RFM_COLUMNS
from custrisk.plans.training import saved_risk_model, with_risk
from custrisk.sources.storage import exists, is_complete, load_state, mark_complete, output_path, save_state, table_path, table_version
from custrisk.sources.transactions import RAW_SCHEMA, clean_transactions, read_transactions

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("sent_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)


def _table_files(data_dir: str, name: str) -> str:
    """A pattern for the stored table, which a stream can read whether it is one file or a folder of files."""
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


BUCKETS = 64


def _copies(spark: SparkSession, base: str, batch_id: int) -> dict[str, int]:
    """Which copy of each bucket was current after a batch; nothing before the first."""
    path = f"{base}/current/{batch_id % 2}"
    return load_state(spark, path)["copies"] if exists(spark, path) and load_state(spark, path)["batch"] == batch_id else {}


def _read_buckets(spark: SparkSession, base: str, copies: dict[str, int], schema: T.StructType | None = None) -> DataFrame:
    paths = [f"{base}/table/copy={c}/bucket={b}" for b, c in copies.items()]
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*paths)


def upsert(batch: DataFrame, key: str, base: str, batch_id: int, buckets: int = BUCKETS) -> None:
    """Replace or add the batch's rows in the table under ``base``, by ``key``.

    The table lies in ``buckets`` parts by a hash of the key, and only those with a row in the
    batch are written. Each has two copies that alternate: a batch writes the one that is not
    current, so a replay starts from the same rows again, and readers keep a whole table.
    """
    spark = batch.sparkSession
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    copies = _copies(spark, base, batch_id - 1)
    touched = [str(r[0]) for r in batch.select(bucket).distinct().collect()]  # at most one for each bucket
    rows = batch
    if old := {b: copies[b] for b in touched if b in copies}:
        changed = batch.select(F.col(key).alias("_changed"))
        kept = _read_buckets(spark, base, old, batch.schema).join(changed, F.col(key).eqNullSafe(F.col("_changed")), "left_anti")
        rows = kept.unionByName(batch)
    if touched:
        after = {b: 1 - copies.get(b, 1) for b in touched}
        copy = F.create_map(*[F.lit(x) for b, c in after.items() for x in (int(b), c)])[F.col("bucket")]
        placed = rows.withColumn("bucket", bucket).withColumn("copy", copy).repartition("bucket")
        placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("copy", "bucket").parquet(f"{base}/table")
        copies = copies | after
    save_state(spark, {"batch": batch_id, "copies": copies}, f"{base}/current/{batch_id % 2}")


def read_upserted(spark: SparkSession, base: str) -> DataFrame:
    """The table as the last whole batch left it."""
    states = [load_state(spark, path) for i in (0, 1) if exists(spark, path := f"{base}/current/{i}")]
    return _read_buckets(spark, base, max(states, key=lambda s: s["batch"])["copies"])


def file_stream(spark: SparkSession, folder: str, file_glob: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


# --- live RFM -------------------------------------------------------------------------


def rfm_state_updates(transactions: DataFrame) -> DataFrame:
    """Streaming aggregate per customer (the NULL key kept, for the global latest time)."""
    v = nan_to_null(F.col("value"))
    return transactions.groupBy("customerid").agg(
        F.max("transactionstarttime").alias("last_time"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(v).alias("value_sum"),
        F.count(v).alias("value_count"),
    )


def start_rfm_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str,
    base: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start the live-RFM query; customer rows are upserted into the table under ``base`` per batch."""
    raw = file_stream(spark, folder, file_glob, RAW_SCHEMA, files_per_batch)
    updates = rfm_state_updates(clean_transactions(raw))

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # read twice below
        upsert(batch, "customerid", base, batch_id)
        batch.unpersist()

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", f"{base}/checkpoint").foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_rfm_table(spark: SparkSession, base: str) -> DataFrame:
    """Latest state per customer, with recency from the latest time seen in any row."""
    latest = read_upserted(spark, base)
    snap = latest.agg(F.max("last_time").alias("snapshot"))
    return (
        attach_row(latest.where(F.col("customerid").isNotNull()), snap)
        .select(
            "customerid",
            days_between("last_time", "snapshot").alias("recency"),
            F.col("rows").cast("bigint").alias("frequency"),
            F.try_divide(F.col("value_sum"), F.col("value_count").cast("double")).alias("monetary"),
        )
    )


def stream_rfm_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base = output_path(spark, data_dir, "streams", "rfm")
    q = start_rfm_stream(spark, _table_files(data_dir, "transactions"), "*.parquet", base)
    q.awaitTermination()
    return read_rfm_table(spark, base)


# --- live customer risk, continued from an earlier export -------------------------------


def start_risk_stream(
    spark: SparkSession, folder: str, file_glob: str, base: str, earlier: DataFrame, snapshot: DataFrame, model_path: str,
    files_per_batch: int | None = None, available_now: bool = True,
):
    """Keep every customer's measures and risk current while later transactions arrive.

    earlier: each customer's totals so far, as :func:`rfm_state_updates` gives them, stored. They
    fill the result table once; each batch then adds its customers' later totals, which the
    stream keeps since its start, to the stored ones, so rows count once however they arrive.
    """

    def risk(totals: DataFrame) -> DataFrame:
        keyed = attach_row(totals.where("customerid is not null"), snapshot)
        return with_risk(model_path, keyed.select(
            "customerid", days_between("last_time", "snapshot").alias("recency"), F.col("rows").alias("frequency"),
            F.try_divide("value_sum", "value_count").alias("monetary"),
        ))

    if not is_complete(spark, base):
        upsert(risk(earlier), "customerid", base, -1)
        mark_complete(spark, base)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # read twice below; its state must be updated once
        # Only the batch's customers are looked up in the earlier totals.
        known = earlier.join(batch.select("customerid"), "customerid", "left_semi")
        totals = known.unionByName(batch).groupBy("customerid").agg(
            F.max("last_time").alias("last_time"), *[F.sum(c).alias(c) for c in ("rows", "value_sum", "value_count")]
        )
        changed = risk(totals).persist()  # read several times by the update
        upsert(changed, "customerid", base, batch_id)
        changed.unpersist()
        batch.unpersist()

    updates = rfm_state_updates(clean_transactions(file_stream(spark, folder, file_glob, RAW_SCHEMA, files_per_batch)))
    writer = updates.writeStream.outputMode("update").option("checkpointLocation", f"{base}/checkpoint").foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_customer_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk of every customer of either export; the later one is read as a stream."""
    model = saved_risk_model(spark, data_dir)
    path = output_path(spark, data_dir, "customer_totals")
    if not is_complete(spark, path):
        rfm_state_updates(read_transactions(spark, table_path(data_dir, "transactions"))).write.mode("overwrite").parquet(f"{path}/table")
        mark_complete(spark, path)
    earlier = spark.read.parquet(f"{path}/table")
    snapshot = earlier.agg(F.max("last_time").alias("snapshot"))
    base = output_path(spark, data_dir, "streams", "risk", table_version(spark, table_path(data_dir, "transactions")), table="later_transactions")
    start_risk_stream(spark, _table_files(data_dir, "later_transactions"), "*.parquet", base, earlier, snapshot, model).awaitTermination()
    return read_upserted(spark, base)


# --- request scoring ------------------------------------------------------------------


def first_attempts(requests: DataFrame) -> DataFrame:
    """One row per request id: earliest arrival, its body, and the number of attempts."""
    return requests.where(F.col("request_id").isNotNull()).groupBy("request_id").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("attempts"),
        F.min_by("body", "received_at").alias("body"),
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    firsts = first_attempts(requests).withColumn("attempts", F.col("attempts").cast("bigint"))
    return parse_bodies(firsts).select("request_id", "received_at", "attempts", "valid", "reason", *RFM_COLUMNS)


def score_valid(model_path: str, validated: DataFrame) -> DataFrame:
    model = load_model(model_path)
    valid = validated.where("valid")
    scored = class1_probability(model.transform(valid), "risk_probability").select(
        *validated.columns, "risk_probability", (F.col("risk_probability") >= 0.5).cast("int").alias("risk_class")
    )
    invalid = validated.where(~F.col("valid")).select(
        *validated.columns, F.lit(None).cast("double").alias("risk_probability"), F.lit(None).cast("int").alias("risk_class")
    )
    return scored.unionByName(invalid)


def start_request_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str,
    base: str,
    model_path: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start the scoring query; the table under ``base`` holds one row per request id, from its earliest arrival.

    The earliest row per id is a streaming aggregate, so a retry that comes before its
    original is scored first and replaced when the original arrives.
    """
    stream = file_stream(spark, folder, file_glob, REQUEST_SCHEMA, files_per_batch)
    earliest = F.min(F.struct("received_at", "body")).alias("first")
    firsts = stream.where(F.col("request_id").isNotNull()).groupBy("request_id").agg(earliest).select("request_id", "first.*")

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        validated = parse_bodies(batch).select("request_id", "received_at", "valid", *RFM_COLUMNS).persist()
        upsert(score_valid(model_path, validated), "request_id", base, batch_id)
        validated.unpersist()

    writer = firsts.writeStream.outputMode("update").option("checkpointLocation", f"{base}/checkpoint").foreachBatch(score_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_scored_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_upserted(spark, base).select(
        "request_id", "received_at", "valid", *RFM_COLUMNS, "risk_probability", "risk_class"
    )


def stream_score_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    model_path = saved_risk_model(spark, data_dir)
    # Scores depend on the requests and on the transactions that the model was trained on.
    base = output_path(spark, data_dir, "streams", model_path.split("/")[-3], table="score_requests")
    q = start_request_stream(spark, _table_files(data_dir, "score_requests"), "*.parquet", base, model_path)
    q.awaitTermination()
    return read_scored_requests(spark, base)


def validate_score_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch validation; writes valid requests and a quarantine table with reasons."""
    requests = spark.read.schema(REQUEST_SCHEMA).parquet(f"{data_dir.rstrip('/')}/score_requests.parquet")
    validated = validate_requests(requests)
    base = output_path(spark, data_dir, "validated", table="score_requests")
    # One pass: valid requests land in valid=true (ready for scoring), the
    # quarantine with its reasons in valid=false.
    validated.write.mode("overwrite").partitionBy("valid").parquet(base)
    back = spark.read.parquet(base)
    # Partition values are read back as text.
    valid = (F.col("valid").cast("string") == "true").alias("valid")
    return back.select("request_id", "received_at", "attempts", valid, "reason", *RFM_COLUMNS)
