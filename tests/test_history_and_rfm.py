"""Edge cases of RFM and ordered-history features on small hand-made rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from custrisk.operators.history import behavioral_features, cyclical_time, ordered_history
from custrisk.operators.rfm import rfm_metrics, snapshot_frame
from custrisk.sources.transactions import RAW_SCHEMA, clean_transactions

# Made-up transactions covering tied times, bad times, NULL ids, NULL values and a NULL customer.
EDGE_ROWS = [
    ("T1", "A", "2019-01-01T23:00:00Z", 100.0, 100.0, "airtime", "web", 0),
    ("T2", "A", "2019-01-02T01:00:00Z", -200.0, 200.0, "airtime", "web", 0),
    ("T3", "A", "2019-01-05T06:00:00Z", 300.0, 300.0, "tv", "app", 1),
    ("T4", "B", "2019-01-10T12:00:00Z", 50.0, 50.0, "tv", "app", 0),
    ("T5", "C", "2019-01-03T00:00:00Z", 10.0, 10.0, None, "web", 0),
    ("T6", "C", "2019-01-03T00:00:00Z", 10.0, 10.0, None, "web", 0),
    ("T7", "C", "junk", 10.0, 10.0, "tv", "web", 0),
    (None, "D", "2019-01-08T18:00:00Z", 40.0, 40.0, "tv", "app", 0),
    ("T8", "D", "2019-01-09T18:00:00Z", None, None, "tv", "app", 0),
    ("T9", None, "2019-01-04T00:00:00Z", 5.0, 5.0, "tv", "web", 0),
]


@pytest.fixture()
def edge(spark):
    rows = [(t, c, s, a, v, p, ch, "XTS", 999, 2, f) for t, c, s, a, v, p, ch, f in EDGE_ROWS]
    return clean_transactions(spark.createDataFrame(rows, RAW_SCHEMA))


def test_rfm_edge_fixture(spark, edge):
    snap = snapshot_frame(edge, at="2019-01-10 00:00:00")
    by_rows = {r["customerid"]: r for r in rfm_metrics(edge, snap).collect()}
    by_ids = {r["customerid"]: r for r in rfm_metrics(edge, snap, count_ids=True).collect()}
    assert set(by_rows) == {"A", "B", "C", "D"}
    assert [by_rows[c]["recency"] for c in "ABCD"] == [4, -1, 7, 0]
    assert [by_rows[c]["frequency"] for c in "ABCD"] == [3, 1, 3, 2]
    assert [by_ids[c]["frequency"] for c in "ABCD"] == [3, 1, 3, 1]
    assert [by_rows[c]["monetary"] for c in "ABCD"] == [200.0, 50.0, 10.0, 40.0]


def test_default_snapshot_is_latest_parsed_time(edge):
    assert snapshot_frame(edge).first()["snapshot"] == dt.datetime(2019, 1, 10, 12, 0)


EXPECTED = {
    # transactionid: (days_since_last, value_zscore, category_change_count)
    "T1": (None, -1.0, 1),
    "T2": (0, 0.0, 1),
    "T3": (3, 1.0, 2),
    "T4": (None, None, 1),
    "T5": (None, None, 1),
    "T6": (0, None, 2),
    "T7": (None, None, 3),
    None: (None, None, 1),
    "T8": (1, None, 1),
    "T9": (None, None, None),
}


@pytest.mark.parametrize("hot_rows", [1_000_000, 1])
def test_behavioral_edge_fixture(edge, hot_rows):
    # hot_rows=1 sends every multi-row customer through the segmented path.
    out = behavioral_features(edge, hot_rows=hot_rows, segment_seconds=3600).collect()
    got = {r["transactionid"]: (r["days_since_last"], r["value_zscore"], r["category_change_count"]) for r in out}
    assert set(got) == set(EXPECTED)
    for k, (d, z, c) in EXPECTED.items():
        gd, gz, gc = got[k]
        assert gd == d and gc == c, k
        assert (gz is None and z is None) or math.isclose(gz, z, abs_tol=1e-12), k


def test_cyclical_time_saturday_six(edge):
    r = cyclical_time(edge).where("transactionid = 'T3'").first()
    assert math.isclose(r["hour_sin"], 1.0, abs_tol=1e-12)
    assert math.isclose(r["hour_cos"], 0.0, abs_tol=1e-12)
    assert round(r["weekday_sin"], 6) == -0.974928


def test_segmented_history_equals_plain_history(spark, data_root):
    """Splitting heavy customers into time segments must not change any result."""
    from custrisk.sources.transactions import read_transactions

    tx = read_transactions(spark, f"{data_root}/odd/transactions.parquet")
    cols = ["transactionid", "customerid", "transactionstarttime", "value", "position", "days_since_last", "category_change_count"]
    plain = ordered_history(tx).select(*cols)
    split = ordered_history(tx, hot_rows=20, segment_seconds=6 * 3600).select(*cols)
    assert plain.count() == tx.count()
    assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0


def test_positions_have_no_gaps(spark, data_root):
    from custrisk.sources.transactions import read_transactions

    tx = read_transactions(spark, f"{data_root}/odd/transactions.parquet")
    h = ordered_history(tx, hot_rows=50).where(F.col("customerid").isNotNull())
    bad = h.groupBy("customerid").agg(
        F.count("*").alias("n"), F.min("position").alias("lo"), F.max("position").alias("hi"),
        F.count_distinct("position").alias("d"),
    ).where("lo != 1 OR hi != n OR d != n")
    assert bad.count() == 0


def test_many_hot_customers_are_joined_not_listed(spark, data_root, monkeypatch):
    """Beyond the listed limit the hot customers are joined; results stay the same."""
    from custrisk.operators import history
    from custrisk.sources.transactions import read_transactions

    tx = read_transactions(spark, f"{data_root}/sf0.001/transactions.parquet")
    cols = ["transactionid", "customerid", "value", "position", "days_since_last", "value_zscore", "category_change_count"]
    plain = history.history_features(tx).select(*cols)
    monkeypatch.setattr(history, "MAX_LISTED_HOT", 2)
    joined = history.history_features(tx, hot_rows=5, segment_seconds=86_400).select(*cols)
    assert plain.exceptAll(joined).count() == 0 and joined.exceptAll(plain).count() == 0
