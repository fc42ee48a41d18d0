"""Streams resume from their checkpoint without losing or double-counting rows."""

import shutil


from custrisk.operators.rfm import rfm_metrics
from tests.compare import assert_same_rows
from custrisk.sources.storage import scratch_path
from custrisk.sources.transactions import read_transactions
from custrisk.streaming.jobs import (
    read_rfm_table,
    read_scored_requests,
    start_request_stream,
    start_rfm_stream,
    validate_requests,
)


def _copy_in_parts(spark, src, dest, parts, schema=None, order=None):
    df = spark.read.parquet(src) if schema is None else spark.read.schema(schema).parquet(src)
    staged = scratch_path(spark, "stage")
    # With an order, the parts follow it (as the stored table does); otherwise rows are spread at random.
    (df.repartitionByRange(parts, order) if order else df.repartition(parts)).write.parquet(staged)
    files = sorted(p for p in spark.sparkContext._jvm.java.io.File(staged.replace("file:", "")).list() if p.endswith(".parquet"))
    return staged, files


def _move(staged, files, dest):
    import os

    os.makedirs(dest, exist_ok=True)
    for f in files:
        shutil.copy(os.path.join(staged, f), os.path.join(dest, f))


def test_rfm_stream_restart_equals_batch(spark, data_root):
    src = f"{data_root}/sf0.001/transactions.parquet"
    staged, files = _copy_in_parts(spark, src, None, 4)
    folder = scratch_path(spark, "rfm-in")
    base = scratch_path(spark, "rfm-stream")
    _move(staged, files[:2], folder)
    start_rfm_stream(spark, folder, "*.parquet", base, files_per_batch=1).awaitTermination()
    _move(staged, files[2:], folder)
    start_rfm_stream(spark, folder, "*.parquet", base, files_per_batch=1).awaitTermination()
    # A restart with nothing new changes nothing.
    start_rfm_stream(spark, folder, "*.parquet", base).awaitTermination()
    got = read_rfm_table(spark, base)
    want = rfm_metrics(read_transactions(spark, src))
    # Means are summed in another order than the batch job, so compare with a tolerance.
    assert_same_rows(got.collect(), [tuple(r) for r in want.collect()], rel=1e-9)


def test_request_stream_scores_each_id_once(spark, data_root):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression

    from custrisk.operators.models import feature_stages, save_model
    from custrisk.streaming.jobs import REQUEST_SCHEMA

    # A small stand-in model on three measures, enough to exercise scoring.
    train = spark.createDataFrame(
        [(float(r), float(f), float(m), int(r > 30)) for r, f, m in [(1, 5, 100), (50, 1, 20), (3, 9, 300), (60, 2, 10)]],
        "recency double, frequency double, monetary double, is_high_risk int",
    )
    stages, _ = feature_stages(["recency", "frequency", "monetary"], {})
    model = Pipeline(stages=[*stages, LogisticRegression(labelCol="is_high_risk")]).fit(train)
    model_path = scratch_path(spark, "model")
    save_model(model, model_path)

    src = f"{data_root}/sf0.001/score_requests.parquet"
    staged, files = _copy_in_parts(spark, src, None, 3, REQUEST_SCHEMA, order="received_at")
    folder = scratch_path(spark, "req-in")
    base = scratch_path(spark, "req-stream")
    _move(staged, files[:1], folder)
    start_request_stream(spark, folder, "*.parquet", base, model_path).awaitTermination()
    _move(staged, files[1:], folder)
    start_request_stream(spark, folder, "*.parquet", base, model_path, files_per_batch=1).awaitTermination()
    got = read_scored_requests(spark, base)
    raw = spark.read.schema(REQUEST_SCHEMA).parquet(src)
    assert got.count() == raw.select("request_id").distinct().count()
    assert got.groupBy("request_id").count().where("count > 1").count() == 0
    cols = ["request_id", "received_at", "valid", "recency", "frequency", "monetary"]
    want = validate_requests(raw).select(*cols)
    assert got.select(*cols).exceptAll(want).count() == 0 and want.exceptAll(got.select(*cols)).count() == 0
    assert got.where("valid AND (risk_probability < 0 OR risk_probability > 1)").count() == 0
    assert got.where("NOT valid AND risk_probability IS NOT NULL").count() == 0
