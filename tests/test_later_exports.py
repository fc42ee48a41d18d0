"""State fitted on one export and used on another, and reading exports that differ in their columns. All rows written here are made up."""

import pytest
from pyspark.sql import functions as F

from custrisk.operators.encoding import OneHotModel
from custrisk.operators.models import feature_inputs
from custrisk.operators.rfm import rfm_metrics
from custrisk.plans import explanations, jobs, later, segments, training
from custrisk.sources.csv_exports import CSV_FORMAT
from custrisk.sources.storage import scratch_path
from custrisk.sources.transactions import read_transactions
from custrisk.streaming import jobs as streaming
from tests.compare import assert_same_rows

COLUMNS = ["TransactionId", "CustomerId", "TransactionStartTime", "Value", "ProductCategory"]
ROWS = [
    ("T1", "C1", "2025-07-14T08:31:07Z", 1.5, " lead, \"quoted\"\r\nnext "),
    ("T2", "C2", "2025-07-15", 0.1 + 0.2, ""),
    ("T3", None, None, None, None),
    ("T4", "C4", "junk", 1e300, "back\\slash\\"),
]


def write(spark, path, columns, rows=ROWS):
    table = spark.createDataFrame(rows, "TransactionId string, CustomerId string, TransactionStartTime string, Value double, ProductCategory string")
    table.withColumn("BatchId", F.lit("B1")).select(*columns).coalesce(1).write.mode("append").options(**CSV_FORMAT).csv(path)


def test_files_are_read_by_their_own_header(spark):
    path = scratch_path(spark, "exports")
    for columns in (COLUMNS, COLUMNS[::-1], ["BatchId", *COLUMNS], [" customerid ", *COLUMNS[2:], "TransactionId"]):
        write(spark, path, [F.col(c.strip()).alias(c) for c in columns])
    found = read_transactions(spark, path, "csv").select("transactionid", "customerid", "value", "productcategory", "amount").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(r[0], r[1], r[3], r[4], None) for r in ROWS] * 4, key=str)


def test_a_file_without_a_required_column_fails(spark):
    path = scratch_path(spark, "exports")
    write(spark, path, COLUMNS)
    write(spark, path, [c for c in COLUMNS if c != "CustomerId"])
    with pytest.raises(ValueError, match="customerid"):
        read_transactions(spark, path, "csv")


@pytest.mark.parametrize("values", [["nan", "b", "z"], [None, "b", "z"], ["nan", None, "b", "z"]])
def test_nan_and_null_are_one_last_level(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    model = OneHotModel.fit(df, ["c"])
    assert model.keys("c") == ["cat__c_b", "cat__c_z", "cat__c_nan"]
    inputs = [F.expr(sql).alias(f"i{i}") for i, (_, sql) in enumerate(feature_inputs(["c"], categories={"c": model.pairs("c")}))]
    for r in model.transform(df).select("c", "cat__c", *inputs).collect():
        level = "nan" if r["c"] is None else r["c"]
        assert r["cat__c"] == {k: float(k == f"cat__c_{level}") for k in model.keys("c")}
        assert [r["i0"], r["i1"], r["i2"]] == [r["cat__c"][k] for k in model.keys("c")]
    unseen = model.transform(spark.createDataFrame([("new",)], "c string")).first()["cat__c"]
    assert set(unseen.values()) == {0.0}


def test_saved_features_give_the_matrix_they_were_fitted_on(spark, data_root):
    folder = f"{data_root}/sf0.001"
    built = jobs.build_features_job(spark, folder)
    model = later.saved_features(spark, folder)
    again = model.transform(read_transactions(spark, f"{folder}/transactions.parquet"), maps=False)
    names = [c for c in again.columns if c in built.columns]
    assert_same_rows(again.select(names).collect(), [tuple(r) for r in built.select(names).collect()], rel=1e-9)
    matrix = later.transform_later_transactions_job(spark, folder)
    assert matrix.columns == built.columns
    assert matrix.count() == spark.read.parquet(f"{folder}/later_transactions.parquet").count()
    # Categories that the earlier export lacks have no 1 in their map.
    ones = F.aggregate(F.map_values("cat__productcategory"), F.lit(0.0), lambda a, x: a + x)
    assert {r[0] for r in matrix.select(ones).distinct().collect()} == {0.0, 1.0}


def test_segments_of_later_customers(spark, data_root):
    folder = f"{data_root}/sf0.001"
    labels = jobs.cluster_customers_reproducible_job(spark, folder)
    assert sorted(segments.segmented_customers(spark, folder).select(labels.columns).collect()) == sorted(labels.collect())
    scores = later.score_later_customers_job(spark, folder).collect()
    rows = read_transactions(spark, f"{folder}/later_transactions.parquet")
    kept = segments.instant(spark, segments.saved_segments(spark, folder).snapshot)
    assert_same_rows([tuple(r)[:4] for r in scores], [tuple(r) for r in rfm_metrics(rows, kept).collect()], rel=1e-9)
    for r in scores:
        complete = r["recency"] is not None and r["monetary"] is not None
        assert all((r[c] is not None) == complete for c in ("cluster", "is_high_risk", "risk_probability", "risk_class"))
        assert not complete or (r["is_high_risk"], r["risk_class"]) == (r["cluster"] == 0, r["risk_probability"] >= 0.5)


def test_moves_between_segments(spark, data_root):
    rows = read_transactions(spark, f"{data_root}/sf0.001/transactions.parquet")
    at = ("2025-09-01 00:00:00", "2025-10-01 00:00:00")
    found = segments.segment_moves(rows, *at)
    assert found.count() == 9
    early = rfm_metrics(rows.where(F.col("transactionstarttime") <= at[0]), segments.instant(spark, at[0]))
    assert found.agg(F.sum("customers")).first()[0] == early.where("recency is not null and monetary is not null").count()
    without_later = segments.segment_moves(rows.where(F.col("transactionstarttime") <= at[1]), *at)
    assert sorted(found.collect()) == sorted(without_later.collect())


def test_effects_add_up_to_the_score(spark, data_root):
    found = explanations.explain_risk_scores_job(spark, f"{data_root}/sf0.001").collect()
    assert len(found) > 50 and len({r["base_probability"] for r in found}) == 1
    for r in found:
        effects = {c: r[f"{c}_effect"] for c in ("recency", "frequency", "monetary")}
        assert r["base_probability"] + sum(effects.values()) == pytest.approx(r["risk_probability"], abs=1e-9)
        assert r["main_reason"] == (max(effects, key=effects.get) if max(effects.values()) > 0 else None)


def test_live_risk_continues_from_the_earlier_export(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = streaming.stream_customer_risk_job(spark, folder)
    earlier, after = (read_transactions(spark, f"{folder}/{t}.parquet") for t in ("transactions", "later_transactions"))
    snapshot = earlier.agg(F.max("transactionstarttime").alias("snapshot"))
    measures = rfm_metrics(earlier.unionByName(after), segments.instant(spark, str(snapshot.first()[0])))
    want = training.with_risk(training.saved_risk_model(spark, folder), measures)
    assert_same_rows(found.select(want.columns).collect(), [tuple(r) for r in want.collect()], rel=1e-9)
    assert_same_rows(streaming.stream_customer_risk_job(spark, folder).select(want.columns).collect(), [tuple(r) for r in want.collect()], rel=1e-9)
