"""Results belong to their input: absent columns, CSV headers, file layouts, changed tables, streams of folders."""

import pytest
from pyspark.sql import functions as F

from custrisk.operators.rfm import rfm_metrics
from custrisk.plans import training
from custrisk.sources.storage import scratch_path, table_version
from custrisk.sources.transactions import read_transactions
from custrisk.streaming import jobs as streaming
from custrisk.streaming.jobs import REQUEST_SCHEMA, read_upserted, upsert
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def in_parts(spark, data_root):
    """The small tables again, each stored as a folder of six files in another row order."""
    folder = scratch_path(spark, "parts")
    for name in ("transactions", "scoring_inputs"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(6).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_absent_column_fails(spark, data_root):
    path = scratch_path(spark, "no-key")
    spark.read.parquet(f"{data_root}/sf0.001/transactions.parquet").drop("CustomerId").write.parquet(path)
    with pytest.raises(ValueError, match="customerid"):
        read_transactions(spark, path)


def test_csv_is_read_by_header(spark):
    # Made-up rows with a further column before the key and the others out of order.
    path = scratch_path(spark, "csv")
    rows = [("b1", 12.5, "CU1", "TX1", "2025-07-14T08:31:07Z")]
    columns = "BatchId string, Value double, CustomerId string, TransactionId string, TransactionStartTime string"
    spark.createDataFrame(rows, columns).write.option("header", True).csv(path)
    row = read_transactions(spark, path, "csv").first()
    assert (row["customerid"], row["transactionid"], row["value"], row["amount"]) == ("CU1", "TX1", 12.5, None)


def test_split_does_not_depend_on_file_layout(spark, data_root, in_parts):
    def parts(folder):
        split = training.split_frame(spark, folder, 0.2)
        folds = training.splits.stratified_folds(split, "is_high_risk", 3).select("customerid", "position", "fold")
        return split.select("customerid", "position", "split").join(folds, ["customerid", "position"], "left")

    one, six = parts(f"{data_root}/sf0.001"), parts(in_parts)
    assert one.count() > 3000
    assert one.exceptAll(six).count() == 0 and six.exceptAll(one).count() == 0


def test_scores_stay_with_their_input(spark, data_root):
    def scores(name):
        return sorted(map(str, training.score_risk_job(spark, f"{data_root}/{name}").collect()))

    first = scores("sf0.001")
    scores("odd")
    assert scores("sf0.001") == first


def test_changed_table_has_another_version(spark):
    path = scratch_path(spark, "table")
    spark.range(3).write.parquet(path)
    before = table_version(spark, path)
    assert table_version(spark, path) == before
    spark.range(1).write.mode("append").parquet(path)
    assert table_version(spark, path) != before


def test_stream_reads_a_folder_and_a_file(spark, data_root, in_parts):
    for folder in (in_parts, f"{data_root}/sf0.001"):
        want = rfm_metrics(read_transactions(spark, f"{folder}/transactions.parquet"))
        got = streaming.stream_rfm_metrics_job(spark, folder)
        assert_same_rows(got.collect(), [tuple(r) for r in want.collect()], rel=1e-9)


def test_upsert_keeps_one_row_per_key_and_can_be_replayed(spark):
    base = scratch_path(spark, "upsert")
    batches = [[("a", 1), (None, 1)], [("a", 2), ("b", 2)], [(None, 3)]]
    for i in (0, 1, 2, 2):
        upsert(spark.createDataFrame(batches[i], "k string, v int"), "k", base, i)
    assert sorted(map(tuple, read_upserted(spark, base).collect()), key=str) == [("a", 2), ("b", 2), (None, 3)]


def test_original_replaces_a_retry_that_came_first(spark, monkeypatch):
    def score(path, rows):
        return rows.withColumns({"risk_probability": F.lit(0.5), "risk_class": F.lit(1)})

    monkeypatch.setattr(streaming, "score_valid", score)
    # Made-up requests: the retry is stored before the original.
    folder, base = scratch_path(spark, "requests"), scratch_path(spark, "scored")
    for minute in ("05", "01"):
        body = f'{{"recency": {int(minute)}, "frequency": 1, "monetary": 1}}'
        row = spark.sql("select 7L request_id, null sent_at, cast(:at as timestamp_ntz) received_at, :body body", {"at": f"2025-10-01 00:{minute}:00", "body": body})
        row.select(*[F.col(f.name).cast(f.dataType) for f in REQUEST_SCHEMA]).write.mode("append").parquet(folder)
        streaming.start_request_stream(spark, folder, "*.parquet", base, "").awaitTermination()
    assert [r["recency"] for r in streaming.read_scored_requests(spark, base).collect()] == [1.0]
