"""The feature matrix from raw rows to training rows, on a few transactions made up for the tests."""

import math

import pytest
from pyspark.sql import functions as F

from custrisk.plans import jobs, training
from custrisk.sources.storage import output_path, scratch_path
from custrisk.sources.transactions import RAW_SCHEMA

MAPS = ["cat__productcategory", "cat__channelid"]


@pytest.fixture(scope="module")
def folder(spark):
    """Three kinds of customers, the text nan beside a NULL category, a row without customer and one without time."""
    rows = []
    for c, (n, value, day) in enumerate([(1, 10.0, 1), (1, 12.0, 2), (6, 500.0, 20), (6, 510.0, 21), (12, 90.0, 28), (12, 95.0, 28)]):
        for i in range(n):
            category = [None, "nan", "airtime", "Airtime"][i % 4]
            rows.append((f"T{c}-{i:02}", f"C{c}", f"2025-08-{max(1, day - i):02}T10:{i:02}:00Z", -value, value + i, category, "web", "XTS", 999, 2, i % 2))
    rows += [("T-none", None, "2025-08-28", 1.0, 1.0, "airtime", None, "XTS", 999, 2, 0), ("T-late", "C5", "junk", 1.0, float("nan"), "airtime", "web", "XTS", 999, 2, 0)]
    path = scratch_path(spark, "made-up")
    spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(f"{path}/transactions.parquet")
    return path


def test_matrix_and_its_names(spark, folder):
    matrix = jobs.build_features_job(spark, folder).collect()
    assert len(matrix) == 40
    levels = [f"cat__productcategory_{x}" for x in ("Airtime", "airtime", "nan")]
    assert all(sorted(r[MAPS[0]]) == levels and sum(r[MAPS[0]].values()) == 1 and sum(r[MAPS[1]].values()) == 1 for r in matrix)
    assert sum(r[MAPS[0]]["cat__productcategory_nan"] for r in matrix) == 22
    values = [r["num__value"] for r in matrix if r["num__value"] is not None]
    assert len(values) == 39 and math.isclose(sum(values), 0, abs_tol=1e-9) and math.isclose(sum(v * v for v in values) / 39, 1)
    names = [r["name"] for r in jobs.feature_mapping_job(spark, folder).orderBy("position").collect()]
    header = spark.read.option("header", True).csv(output_path(spark, folder, "features", "matrix")).columns
    assert len({*names}) == len(names) == 5 + 3 + 2 + 3 + 3 + 1
    assert [n.lower() for n in names[:5]] == [h.lower() for h in header[:5]] and len(header) == len(names)


def test_key_and_measures_of_the_matrix(spark, folder):
    keyed = jobs.resolve_customer_key_job(spark, folder)
    assert "customerid" in keyed.columns and "id__customerid" not in keyed.columns and keyed.count() == 40
    measures = {r["customerid"]: r for r in jobs.rfm_from_features_job(spark, folder).collect()}
    assert sorted(measures) == [f"C{c}" for c in range(6)]
    assert measures["C0"]["recency"] > measures["C2"]["recency"] > measures["C4"]["recency"]
    assert measures["C4"]["frequency"] > measures["C2"]["frequency"] > measures["C0"]["frequency"] == measures["C1"]["frequency"]


def test_labels_and_training_rows(spark, folder):
    labels = {r["customerid"]: r["is_high_risk"] for r in jobs.proxy_target_from_features_job(spark, folder).collect()}
    assert labels == {"C0": 1, "C1": 1, "C2": 0, "C3": 0, "C4": 0, "C5": 0}
    written = spark.read.parquet(output_path(spark, folder, "labelled_matrix", "rows"))
    assert written.count() == 40 and {"customerid", "is_high_risk", *MAPS} <= set(written.columns)
    shares = spark.read.parquet(output_path(spark, folder, "labelled_matrix", "label_distribution")).collect()
    assert {r["is_high_risk"]: r["rows"] for r in shares} == {0: 37, 1: 2}
    frame = training.training_frame_job(spark, folder)
    # Left out: the row without a customer, and that without a value and a time.
    assert frame.count() == 38 and {*MAPS} <= set(frame.columns)
    assert frame.where(" or ".join(f"{c} is null" for c in frame.columns)).count() == 0
    assert frame.where(F.col("behavioral__days_since_last") == -1).count() == 6


def test_written_matrix_is_kept_without_its_map_keys(spark, folder):
    keyed = jobs.resolve_customer_key_job(spark, folder)
    kept = spark.read.parquet(*keyed.inputFiles())
    assert {kept.schema[c].dataType.simpleString() for c in MAPS} == {"array<double>"}
    built = jobs.build_features_job(spark, folder)
    assert sorted(str(r.asDict()) for r in keyed.select(*MAPS).collect()) == sorted(str(r.asDict()) for r in built.select(*MAPS).collect())


def test_split_rows_are_kept_as_a_compressed_table(spark, folder):
    parts = training.split_frame(spark, folder, 0.2)
    assert parts.inputFiles() and all(f.endswith(".parquet") for f in parts.inputFiles())
    assert parts.where("split = 'test'").count() == 8 and parts.count() == 38
