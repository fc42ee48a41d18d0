"""Exact-quota splits, request validation, CSV round trips and column normalisation."""

import math

import pytest
from pyspark.sql import functions as F

from custrisk.functions.requests import parse_bodies
from custrisk.sources.storage import cut_lineage, scratch_path
from custrisk.sources.transactions import normalize_columns, parse_timestamps


# Made-up request bodies, one per validation outcome.
BODIES = [
    ('{"recency": 30.0, "frequency": 5.0, "monetary": 1000.0}', "ok", (30.0, 5.0, 1000.0)),
    ('{ "monetary":"  12.5 ","recency":1,"frequency":"2e1" }', "ok", (1.0, 20.0, 12.5)),
    ('{"recency": 1, "recency": 7, "frequency": 2, "monetary": 3}', "ok", (7.0, 2.0, 3.0)),
    ('{"recency": 1, "frequency": 2, "monetary": 3, "note": "x"}', "ok", (1.0, 2.0, 3.0)),
    (None, "null_body", None),
    ("", "not_json", None),
    ('{"recency": 1, "frequency": 2, "monetary": 3}xyz', "not_json", None),
    ('{"recency": 1, "frequency": 2, "monetary": 3}}', "not_json", None),
    ('{"recency": 1, "frequency": 2, "monetary": 3}]', "not_json", None),
    ('{"recency": 1, "frequency": 2, "monetary": 3} {"a": 1}', "not_json", None),
    ('{"recency": 1, "frequency": 2, "monetary": 3}, 4', "not_json", None),
    ("{'recency': 1, 'frequency': 2, 'monetary': 3}", "not_json", None),
    ("null", "not_object", None),
    ('{"recency": 1, "frequency": 2, "mon', "not_json", None),
    ("[1, 2, 3]", "not_object", None),
    ('{"recency": 1, "frequency": 2}', "missing_field", None),
    ('{"recency": null, "frequency": 2, "monetary": 3}', "null_field", None),
    ('{"recency": true, "frequency": 2, "monetary": 3}', "not_number", None),
    ('{"recency": "12,5", "frequency": 2, "monetary": 3}', "not_number", None),
    ('{"recency": "abc", "frequency": 2, "monetary": 3}', "not_number", None),
    ('{"recency": 1e999, "frequency": 2, "monetary": 3}', "not_number", None),
]


def test_request_validation(spark):
    df = spark.createDataFrame([(i, b) for i, (b, _, _) in enumerate(BODIES)], "i int, body string")
    got = parse_bodies(df).orderBy("i").collect()
    for (body, reason, values), p in zip(BODIES, got):
        assert p["reason"] == reason, body
        assert p["valid"] == (reason == "ok")
        if values:
            assert (p["recency"], p["frequency"], p["monetary"]) == values
        else:
            assert p["recency"] is None


def test_normalize_columns_fails_on_collision(spark):
    df = spark.createDataFrame([(1, 2)], "`A b` int, `a_b` int")
    with pytest.raises(ValueError):
        normalize_columns(df)
    ok = normalize_columns(spark.createDataFrame([(1,)], "` Customer Id ` int"))
    assert ok.columns == ["customer_id"]
    assert normalize_columns(ok).columns == ok.columns


TIMES = [
    ("2025-07-14T08:31:07Z", "2025-07-14 08:31:07"),
    ("2025-07-14T08:31:07+03:00", "2025-07-14 08:31:07"),
    (" 2025-07-14 08:31:07 ", "2025-07-14 08:31:07"),
    ("2025-07-14T08:31:07.123456Z", "2025-07-14 08:31:07.123456"),
    ("2025-07-14T08:31Z", "2025-07-14 08:31:00"),
    ("2025-07-14", "2025-07-14 00:00:00"),
    ("07/14/2025 08:31", None),
    ("2025-02-30", None),
    ("1751328000", None),
    ("yesterday", None),
    ("", None),
    (None, None),
]


def test_parse_timestamps(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMES], "transactionstarttime string")
    got = [r[0] for r in parse_timestamps(df).select(F.col("transactionstarttime").cast("string")).collect()]
    assert got == [w for _, w in TIMES]
    with pytest.raises(Exception):
        parse_timestamps(df, strict=True).collect()
