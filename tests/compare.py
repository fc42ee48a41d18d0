"""Order-free comparison of a Spark result with DuckDB rows, with a float tolerance."""

import datetime as dt
import math

import duckdb


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in ("transactions", "later_transactions", "score_requests", "scoring_inputs"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return ("f", float(f"{v:.6g}"))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if v is None:
        return ("~",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int,)):
        return ("f", float(f"{float(v):.6g}"))
    return ("s", str(v))


def _close(a, b, rel=1e-6, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_rows, duck_rows, rel=1e-6, abs_tol=1e-9):
    assert len(spark_rows) == len(duck_rows), f"row counts differ: {len(spark_rows)} vs {len(duck_rows)}"
    key = lambda r: tuple(_norm(v) for v in r)
    a = sorted((tuple(r) for r in spark_rows), key=key)
    b = sorted(duck_rows, key=key)
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            assert _close(x, y, rel, abs_tol), f"rows differ:\n spark {ra}\n sql   {rb}"
