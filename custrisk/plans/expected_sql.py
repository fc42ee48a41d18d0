"""Expected results, as SQL (DuckDB dialect), of the jobs whose result is fully determined.

Each constant states, over the raw tables ``transactions``, ``score_requests``
and ``scoring_inputs`` registered as views, what the job of the same name in
:mod:`custrisk.plans.jobs` returns. The test suite runs both and compares
them. Clustering and model jobs have no constant here: their results depend on
training and are checked by invariants instead.
"""

_TIME = r"regexp_replace(regexp_replace(TransactionStartTime, '^\s+', ''), '\s+$', '')"
_PAT = r"'^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?(?:Z|[+-]\d{2}:\d{2})?)?$'"
PARSED_TIME = f"""CASE WHEN regexp_matches({_TIME}, {_PAT}) THEN TRY_CAST(
    regexp_extract({_TIME}, {_PAT}, 1) || ' ' ||
    CASE WHEN regexp_extract({_TIME}, {_PAT}, 2) = '' THEN '00:00:00'
         ELSE regexp_extract({_TIME}, {_PAT}, 2) ||
              CASE WHEN regexp_extract({_TIME}, {_PAT}, 3) = '' THEN ':00' ELSE regexp_extract({_TIME}, {_PAT}, 3) END
    END AS TIMESTAMP) END"""

# Cleaned transactions, as read_transactions returns them.
TX = f"""tx AS (
  SELECT TransactionId AS transactionid, CustomerId AS customerid, {PARSED_TIME} AS transactionstarttime,
         CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS amount,
         CASE WHEN isnan(Value) THEN NULL ELSE Value END AS value,
         ProductCategory AS productcategory, ChannelId AS channelid, CurrencyCode AS currencycode,
         CountryCode AS countrycode, PricingStrategy AS pricingstrategy, FraudResult AS fraudresult
  FROM transactions)"""


def _days(a: str, b: str) -> str:
    return f"CAST(floor(date_diff('microsecond', {a}, {b}) / 86400000000.0) AS BIGINT)"


def _rfm(freq: str) -> str:
    return f"""snap AS (SELECT max(transactionstarttime) AS snapshot FROM tx),
rfm AS (
  SELECT customerid, {_days('max(transactionstarttime)', '(SELECT snapshot FROM snap)')} AS recency,
         {freq} AS frequency, avg(value) AS monetary
  FROM tx WHERE customerid IS NOT NULL GROUP BY customerid)"""


RFM = _rfm("count(*)")
RFM_IDS = _rfm("count(transactionid)")

READ_TRANSACTIONS_SQL = f"WITH {TX} SELECT * FROM tx"

NORMALIZE_COLUMNS_SQL = """SELECT TransactionId AS transactionid, CustomerId AS customerid,
  TransactionStartTime AS transactionstarttime, Amount AS amount, Value AS value, ProductCategory AS productcategory,
  ChannelId AS channelid, CurrencyCode AS currencycode, CountryCode AS countrycode, PricingStrategy AS pricingstrategy,
  FraudResult AS fraudresult FROM transactions"""

PARSE_TIMESTAMPS_SQL = f"""SELECT TransactionId AS transactionid, TransactionStartTime AS raw_time,
  {PARSED_TIME} AS transactionstarttime FROM transactions"""

SNAPSHOT_DATE_SQL = f"WITH {TX} SELECT max(transactionstarttime) AS snapshot FROM tx"

RFM_METRICS_SQL = f"WITH {TX}, {RFM} SELECT * FROM rfm"
RFM_METRICS_BY_IDS_SQL = f"WITH {TX}, {RFM_IDS} SELECT * FROM rfm"
WRITE_TABLE_SQL = RFM_METRICS_SQL

ATTACH_CUSTOMER_COLUMNS_SQL = f"""WITH {TX}, {RFM}
SELECT tx.transactionid, tx.customerid, tx.transactionstarttime, tx.value, rfm.recency, rfm.frequency, rfm.monetary
FROM tx LEFT JOIN rfm ON tx.customerid = rfm.customerid"""

STANDARDIZE_CUSTOMERS_SQL = f"""WITH {TX}, {RFM},
ok AS (SELECT * FROM rfm WHERE recency IS NOT NULL AND monetary IS NOT NULL),
m AS (SELECT avg(recency) mr, stddev_pop(recency) sr, avg(frequency) mf, stddev_pop(frequency) sf,
             avg(monetary) mm, stddev_pop(monetary) sm FROM ok)
SELECT customerid,
  (recency - mr) / CASE WHEN sr = 0 OR sr IS NULL THEN 1 ELSE sr END AS z_recency,
  (frequency - mf) / CASE WHEN sf = 0 OR sf IS NULL THEN 1 ELSE sf END AS z_frequency,
  (monetary - mm) / CASE WHEN sm = 0 OR sm IS NULL THEN 1 ELSE sm END AS z_monetary
FROM ok, m"""

_STANDIN = f"""{TX}, {RFM}, cl AS (SELECT *, CAST(frequency % 3 AS INTEGER) AS cluster FROM rfm),
prof AS (SELECT cluster, count(*) AS customers, avg(recency) AS mean_recency, avg(frequency) AS mean_frequency,
                avg(monetary) AS mean_monetary FROM cl GROUP BY cluster),
risk AS (SELECT cluster FROM prof ORDER BY mean_recency DESC NULLS LAST, mean_frequency ASC NULLS LAST,
         mean_monetary ASC NULLS LAST, cluster LIMIT 1)"""

CLUSTER_PROFILE_SQL = f"WITH {_STANDIN} SELECT * FROM prof"
HIGH_RISK_CLUSTER_SQL = f"WITH {_STANDIN} SELECT cluster FROM risk"
FLAG_HIGH_RISK_SQL = f"""WITH {_STANDIN}
SELECT customerid, cluster, CAST(cluster = (SELECT cluster FROM risk) AS INTEGER) AS is_high_risk FROM cl"""
HIGH_RISK_SAMPLE_SQL = f"""WITH {_STANDIN}
SELECT customerid FROM cl WHERE cluster = (SELECT cluster FROM risk) ORDER BY customerid LIMIT 5"""

ASSIGN_CLUSTERS_SQL = """WITH d AS (
  SELECT record_id, recency r, frequency f, monetary m,
    (r-5)*(r-5) + (f-40)*(f-40) + (m-3000)*(m-3000) AS d0,
    (r-30)*(r-30) + (f-5)*(f-5) + (m-1500)*(m-1500) AS d1,
    (r-80)*(r-80) + (f-2)*(f-2) + (m-800)*(m-800) AS d2
  FROM scoring_inputs)
SELECT record_id, CASE WHEN r IS NULL OR f IS NULL OR m IS NULL OR isnan(r) OR isnan(f) OR isnan(m)
    OR isinf(r) OR isinf(f) OR isinf(m) THEN NULL
  WHEN d0 <= d1 AND d0 <= d2 THEN 0 WHEN d1 <= d2 THEN 1 ELSE 2 END AS cluster FROM d"""

AUDIT_LABEL_JOIN_SQL = f"""WITH {TX}, {RFM}
SELECT count(*) AS rows_before, count(*) AS rows_after,
  count(*) FILTER (WHERE rfm.customerid IS NULL OR rfm.recency IS NULL OR rfm.monetary IS NULL) AS missing_labels
FROM tx LEFT JOIN rfm ON tx.customerid = rfm.customerid"""

_ORDER = "PARTITION BY customerid ORDER BY transactionstarttime ASC NULLS LAST, transactionid ASC NULLS LAST, productcategory ASC NULLS LAST, value ASC NULLS LAST"

ORDER_HISTORY_SQL = f"""WITH {TX}
SELECT transactionid, customerid, transactionstarttime,
  CASE WHEN customerid IS NOT NULL THEN CAST(row_number() OVER ({_ORDER}) AS INTEGER) END AS position FROM tx"""

_SEQ = f"""{TX}, seq AS (
  SELECT *, lag(transactionstarttime) OVER ({_ORDER}) AS prev_ts,
    CASE WHEN productcategory IS NOT NULL AND productcategory = lag(productcategory) OVER ({_ORDER})
         AND row_number() OVER ({_ORDER}) > 1 THEN 0 ELSE 1 END AS start
  FROM tx),
runs AS (SELECT *, sum(start) OVER ({_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS runs FROM seq),
mom AS (SELECT customerid AS c, avg(value) AS mu, stddev_samp(value) AS sd FROM tx WHERE customerid IS NOT NULL GROUP BY customerid),
feat AS (
  SELECT runs.*,
    CASE WHEN customerid IS NOT NULL THEN {_days('prev_ts', 'transactionstarttime')} END AS days_since_last,
    CASE WHEN customerid IS NOT NULL AND sd <> 0 THEN (value - mu) / sd END AS value_zscore,
    CASE WHEN customerid IS NOT NULL THEN CAST(runs AS BIGINT) END AS category_change_count
  FROM runs LEFT JOIN mom ON runs.customerid = mom.c)"""

DAYS_SINCE_LAST_SQL = f"WITH {_SEQ} SELECT transactionid, customerid, transactionstarttime, days_since_last FROM feat"
VALUE_ZSCORE_SQL = f"WITH {_SEQ} SELECT transactionid, customerid, value, value_zscore FROM feat"
CATEGORY_CHANGE_COUNT_SQL = f"""WITH {_SEQ}
SELECT transactionid, customerid, transactionstarttime, productcategory, category_change_count FROM feat"""
BEHAVIORAL_FEATURES_SQL = f"""WITH {_SEQ}
SELECT transactionid, customerid, transactionstarttime, days_since_last, value_zscore, category_change_count FROM feat"""

CYCLICAL_TIME_SQL = f"""WITH {TX}
SELECT transactionid, transactionstarttime,
  sin(2 * pi() * hour(transactionstarttime) / 24) AS hour_sin,
  cos(2 * pi() * hour(transactionstarttime) / 24) AS hour_cos,
  sin(2 * pi() * ((dayofweek(transactionstarttime) + 6) % 7) / 7) AS weekday_sin FROM tx"""

_NUMERIC = ["Amount", "Value", "CountryCode", "PricingStrategy", "FraudResult"]


def _summary(source: str, cols, name: str) -> str:
    q = '"' + name + '"'
    parts = []
    for i, c in enumerate(cols):
        x = f"CAST({c} AS DOUBLE)"
        parts.append(f"SELECT '{c}' AS {q}, {i} AS pos, CASE WHEN isnan({x}) THEN NULL ELSE {x} END AS v FROM {source}")
    long = " UNION ALL ".join(parts)
    names = " UNION ALL ".join(f"SELECT '{c}' AS {q}, {i} AS pos" for i, c in enumerate(cols))
    return f"""long AS ({long}), names AS ({names}),
stats AS (SELECT {q}, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
  FROM long WHERE v IS NOT NULL GROUP BY {q})
SELECT names.{q}, coalesce(count, 0) AS count, mean, std, min, q25, q50, q75, max FROM names LEFT JOIN stats USING ({q})"""


SUMMARY_STATISTICS_SQL = "WITH " + _summary("transactions", _NUMERIC, "column")
RFM_SUMMARY_STATISTICS_SQL = f"WITH {TX}, {RFM}, " + _summary("rfm", ["recency", "frequency", "monetary"], "measure")

MISSING_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, '{t}' AS data_type, count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if t == 'double' else ''}) AS missing FROM transactions"
    for c, t in [
        ("TransactionId", "string"),
        ("CustomerId", "string"),
        ("TransactionStartTime", "string"),
        ("Amount", "double"),
        ("Value", "double"),
        ("ProductCategory", "string"),
        ("ChannelId", "string"),
        ("CurrencyCode", "string"),
        ("CountryCode", "bigint"),
        ("PricingStrategy", "bigint"),
        ("FraudResult", "int"),
    ]
)

CATEGORY_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, CAST({c} AS VARCHAR) AS level, count(*) AS rows FROM transactions WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in ["CurrencyCode", "CountryCode", "ProductCategory", "ChannelId", "PricingStrategy", "FraudResult"]
)


def _histogram(source: str, value: str, bins: int, group: str | None, count_name: str) -> str:
    g = f"{group}, " if group else ""
    gj = f"USING ({group})" if group else "ON true"
    return f"""vals AS (SELECT {g}CAST({value} AS DOUBLE) AS v FROM {source} WHERE {value} IS NOT NULL AND NOT isnan(CAST({value} AS DOUBLE))),
rng0 AS (SELECT {g}min(v) AS lo0, max(v) AS hi0 FROM vals {'GROUP BY ' + group if group else ''}),
rng AS (SELECT {g}CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM rng0),
w AS (SELECT *, (hi - lo) / {bins}.0 AS wd FROM rng),
binned AS (SELECT {g}CAST(least(greatest(floor((v - lo) / wd) + 1, 1), {bins}) AS INTEGER) AS bin, count(*) AS n
  FROM vals JOIN w {gj} GROUP BY ALL),
grid AS (SELECT {g}lo, wd, CAST(b AS INTEGER) AS bin FROM w, range(1, {bins + 1}) t(b))
SELECT {('grid.' + group + ', ') if group else ''}grid.bin, lo + (grid.bin - 1) * wd AS lower, lo + grid.bin * wd AS upper, coalesce(n, 0) AS {count_name}
FROM grid LEFT JOIN binned ON grid.bin = binned.bin {('AND grid.' + group + ' = binned.' + group) if group else ''}"""


HISTOGRAM_SQL = "WITH " + _histogram("transactions", "Amount", 50, None, "rows")
RFM_HISTOGRAMS_SQL = f"""WITH {TX}, {RFM}, rl AS (
  SELECT 'recency' AS measure, CAST(recency AS DOUBLE) AS x FROM rfm UNION ALL
  SELECT 'frequency', CAST(frequency AS DOUBLE) FROM rfm UNION ALL SELECT 'monetary', monetary FROM rfm), """ + _histogram(
    "rl", "x", 30, "measure", "customers"
)

DENSITY_CURVE_SQL = """WITH vals AS (SELECT Amount AS v FROM transactions WHERE Amount IS NOT NULL AND NOT isnan(Amount)),
st AS (SELECT count(v) AS n, min(v) AS lo, max(v) AS hi, stddev_samp(v) AS s FROM vals),
p AS (SELECT n, lo, hi, s * pow(n, -0.2) AS h, (hi - lo) / 199.0 AS step FROM st WHERE n >= 2 AND s > 0),
pts AS (SELECT CAST(j AS INTEGER) AS point, lo + j * step AS x FROM p, range(0, 200) t(j)),
k AS (SELECT point, x, sum(exp(-((x - v) / h) * ((x - v) / h) / 2) / sqrt(2 * pi())) AS ks FROM pts, vals, p GROUP BY point, x)
SELECT point, x, ks / (n * h) AS density, ks / (n * h) * n * (hi - lo) / 50 AS count FROM k, p"""


def _corr(source: str, cols) -> str:
    parts = []
    for a in cols:
        for b in cols:
            xa = f"CASE WHEN isnan(CAST({a} AS DOUBLE)) THEN NULL ELSE CAST({a} AS DOUBLE) END"
            xb = f"CASE WHEN isnan(CAST({b} AS DOUBLE)) THEN NULL ELSE CAST({b} AS DOUBLE) END"
            val = (
                f"CASE WHEN regr_count({xa}, {xb}) >= 2 AND regr_sxx({xa}, {xb}) > 0 AND regr_syy({xa}, {xb}) > 0 THEN "
                + ("1.0" if a == b else f"greatest(least(regr_sxy({xa}, {xb}) / sqrt(regr_sxx({xa}, {xb}) * regr_syy({xa}, {xb})), 1.0), -1.0)")
                + " END"
            )
            parts.append(f"SELECT '{a}' AS column_a, '{b}' AS column_b, {val} AS corr FROM {source}")
    return " UNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = _corr("transactions", _NUMERIC)
FEATURE_CORRELATION_SQL = f"""WITH {_SEQ}, {RFM_IDS.replace('snap AS', 'snap2 AS').replace('(SELECT snapshot FROM snap)', '(SELECT snapshot FROM snap2)').replace('rfm AS', 'rfmi AS')},
j AS (SELECT rfmi.recency, rfmi.frequency, rfmi.monetary, feat.days_since_last, feat.value_zscore
      FROM feat LEFT JOIN rfmi ON feat.customerid = rfmi.customerid)
""" + _corr("j", ["recency", "frequency", "monetary", "days_since_last", "value_zscore"])


def _box(source: str, value: str, group: str | None) -> str:
    g = f"{group}, " if group else ""
    gb = f"GROUP BY {group}" if group else ""
    gj = f"USING ({group})" if group else "ON true"
    return f"""vals AS (SELECT {g}CAST({value} AS DOUBLE) AS v FROM {source} WHERE {value} IS NOT NULL AND NOT isnan(CAST({value} AS DOUBLE))),
q AS (SELECT {g}count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM vals {gb}),
f AS (SELECT *, q3 - q1 AS iqr FROM q),
wk AS (SELECT {('f.' + group + ', ') if group else ''}min(v) FILTER (WHERE v >= q1 - 1.5 * iqr) AS whisker_low, max(v) FILTER (WHERE v <= q3 + 1.5 * iqr) AS whisker_high
       FROM vals JOIN f {gj} {('GROUP BY f.' + group) if group else ''}),
o AS (SELECT {('wk.' + group + ', ') if group else ''}count(*) FILTER (WHERE v < whisker_low OR v > whisker_high) AS outliers FROM vals JOIN wk {gj} {('GROUP BY wk.' + group) if group else ''})
SELECT {('f.' + group + ', ') if group else ''}n, q1, median, q3, iqr, whisker_low, whisker_high, CASE WHEN n > 0 THEN outliers END AS outliers
FROM f {('JOIN wk USING (' + group + ') JOIN o USING (' + group + ')') if group else ', wk, o'}"""


BOX_STATISTICS_SQL = "WITH " + _box("transactions", "Amount", None)

PREVIEW_SQL = "SELECT * FROM transactions ORDER BY TransactionId ASC NULLS LAST LIMIT 5"

DATASET_OVERVIEW_SQL = f"""WITH {TX} SELECT min(transactionstarttime) AS first_time, max(transactionstarttime) AS last_time,
  count(DISTINCT customerid) AS customers, avg(fraudresult) AS fraud_rate, count(*) AS transactions FROM tx"""

HOURLY_VOLUME_SQL = f"""WITH {TX}, h AS (SELECT CAST(x AS INTEGER) AS hour FROM range(0, 24) t(x)),
c AS (SELECT hour(transactionstarttime) AS hour, count(*) AS n FROM tx WHERE transactionstarttime IS NOT NULL GROUP BY 1)
SELECT h.hour, coalesce(n, 0) AS transactions FROM h LEFT JOIN c USING (hour)"""

CUSTOMER_SUMMARY_SQL = f"""WITH {TX} SELECT customerid, count(*) AS transactions, sum(value) AS total_value,
  avg(value) AS mean_value, avg(fraudresult) AS fraud_rate FROM tx WHERE customerid IS NOT NULL GROUP BY customerid"""

CLUSTER_SCATTER_SQL = f"""WITH {_STANDIN}, c AS (SELECT * FROM cl WHERE recency IS NOT NULL AND monetary IS NOT NULL),
r AS (SELECT min(recency) lr0, max(recency) hr0, min(frequency) lf0, max(frequency) hf0, min(monetary) lm0, max(monetary) hm0 FROM c),
r2 AS (SELECT CASE WHEN lr0 = hr0 THEN lr0 - 0.5 ELSE lr0 END lr, CASE WHEN lr0 = hr0 THEN hr0 + 0.5 ELSE hr0 END hr,
              CASE WHEN lf0 = hf0 THEN lf0 - 0.5 ELSE lf0 END lf, CASE WHEN lf0 = hf0 THEN hf0 + 0.5 ELSE hf0 END hf,
              CASE WHEN lm0 = hm0 THEN lm0 - 0.5 ELSE lm0 END lm, CASE WHEN lm0 = hm0 THEN hm0 + 0.5 ELSE hm0 END hm FROM r),
b AS (SELECT cluster,
  CAST(least(greatest(floor((recency - lr) / ((hr - lr) / 20.0)) + 1, 1), 20) AS INTEGER) AS br,
  CAST(least(greatest(floor((frequency - lf) / ((hf - lf) / 20.0)) + 1, 1), 20) AS INTEGER) AS bf,
  CAST(least(greatest(floor((monetary - lm) / ((hm - lm) / 20.0)) + 1, 1), 20) AS INTEGER) AS bm FROM c, r2)
SELECT 'RF' AS plane, cluster, br AS x_bin, bf AS y_bin, count(*) AS customers FROM b GROUP BY ALL UNION ALL
SELECT 'FM', cluster, bf, bm, count(*) FROM b GROUP BY ALL UNION ALL
SELECT 'RM', cluster, br, bm, count(*) FROM b GROUP BY ALL"""

# Stand-in scored rows: label = fraudresult, score = value / (|value| + 10000).
_SCORED = f"""{TX}, s AS (SELECT fraudresult AS label, value / (abs(value) + 10000) AS score,
  abs(amount) / (abs(amount) + 10000) AS amount_score, coalesce(pricingstrategy, 0) / 4.0 AS pricing_score
  FROM tx WHERE value IS NOT NULL AND fraudresult IN (0, 1))"""

CLASSIFICATION_METRICS_SQL = f"""WITH {_SCORED}, c AS (SELECT
  count(*) FILTER (WHERE label = 1 AND score >= 0.5) tp, count(*) FILTER (WHERE label = 0 AND score >= 0.5) fp,
  count(*) FILTER (WHERE label = 1 AND score < 0.5) fn, count(*) FILTER (WHERE label = 0 AND score < 0.5) tn FROM s)
SELECT tp, fp, fn, tn, coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
  coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
  coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1 FROM c"""

ROC_AUC_SQL = f"""WITH {_SCORED},
pn AS (SELECT count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives FROM s),
pairs AS (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS w
  FROM s p JOIN s n ON p.label = 1 AND n.label = 0)
SELECT positives, negatives, CASE WHEN positives > 0 AND negatives > 0 THEN w / (positives * negatives) END AS auc FROM pn, pairs"""

ROC_CURVE_SQL = f"""WITH {_SCORED}, t AS (SELECT count(*) FILTER (WHERE label = 1) P, count(*) FILTER (WHERE label = 0) N FROM s),
d AS (SELECT DISTINCT score FROM s)
SELECT 'Infinity'::DOUBLE AS threshold, CASE WHEN N > 0 THEN 0.0 END AS fpr, CASE WHEN P > 0 THEN 0.0 END AS tpr FROM t
UNION ALL
SELECT d.score, (SELECT count(*) FROM s WHERE label = 0 AND s.score >= d.score) / nullif(N, 0),
  (SELECT count(*) FROM s WHERE label = 1 AND s.score >= d.score) / nullif(P, 0) FROM d, t"""

CONFUSION_MATRIX_SQL = f"""WITH {_SCORED}, cells AS (SELECT a AS actual, p AS predicted FROM range(0, 2) x(a), range(0, 2) y(p)),
c AS (SELECT label AS actual, CAST(score >= 0.5 AS INTEGER) AS predicted, count(*) AS n FROM s GROUP BY ALL),
j AS (SELECT CAST(cells.actual AS INTEGER) AS actual, CAST(cells.predicted AS INTEGER) AS predicted, coalesce(n, 0) AS rows
      FROM cells LEFT JOIN c ON cells.actual = c.actual AND cells.predicted = c.predicted)
SELECT actual, predicted, rows, rows / nullif(sum(rows) OVER (PARTITION BY actual), 0) AS share FROM j"""

MODEL_LEADERBOARD_SQL = f"""WITH {_SCORED}, m AS (
  SELECT 'value_ratio' AS model, 1 AS pos, label, score FROM s UNION ALL
  SELECT 'amount_ratio', 2, label, coalesce(amount_score, 0) FROM s UNION ALL
  SELECT 'pricing', 3, label, pricing_score FROM s),
c AS (SELECT model, pos, count(*) FILTER (WHERE label = 1 AND score >= 0.5) tp, count(*) FILTER (WHERE label = 0 AND score >= 0.5) fp,
  count(*) FILTER (WHERE label = 1 AND score < 0.5) fn, count(*) FILTER (WHERE label = 0 AND score < 0.5) tn FROM m GROUP BY ALL),
g AS (SELECT model, score, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n FROM m GROUP BY ALL),
cum AS (SELECT *, sum(p) OVER (PARTITION BY model ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cp FROM g),
a AS (SELECT model, CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(n * (cp - p + p / 2.0)) / (sum(p) * sum(n)) END AS roc_auc FROM cum GROUP BY model)
SELECT c.model, coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
  coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1, roc_auc,
  CAST(row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, pos) AS INTEGER) AS rank FROM c JOIN a USING (model)"""

STANDARDIZE_SQL = f"""WITH {TX}, {RFM_IDS}, r AS (SELECT tx.transactionid, tx.customerid, tx.amount, tx.value, rfm.recency, rfm.frequency, rfm.monetary
  FROM tx LEFT JOIN rfm ON tx.customerid = rfm.customerid),
m AS (SELECT avg(amount) ma, stddev_pop(amount) sa, avg(value) mv, stddev_pop(value) sv, avg(recency) mr, stddev_pop(recency) sr,
             avg(frequency) mf, stddev_pop(frequency) sf, avg(monetary) mm, stddev_pop(monetary) sm FROM r)
SELECT transactionid, customerid,
  (amount - ma) / CASE WHEN coalesce(sa, 0) = 0 THEN 1 ELSE sa END AS num__amount,
  (value - mv) / CASE WHEN coalesce(sv, 0) = 0 THEN 1 ELSE sv END AS num__value,
  (recency - mr) / CASE WHEN coalesce(sr, 0) = 0 THEN 1 ELSE sr END AS num__recency,
  (frequency - mf) / CASE WHEN coalesce(sf, 0) = 0 THEN 1 ELSE sf END AS num__frequency,
  (monetary - mm) / CASE WHEN coalesce(sm, 0) = 0 THEN 1 ELSE sm END AS num__monetary FROM r, m"""


def _dist(c: str) -> str:
    return f"(zr - {c}.r) * (zr - {c}.r) + (zf - {c}.f) * (zf - {c}.f) + (zm - {c}.m) * (zm - {c}.m)"


def _reproducible(rounds: int = 8) -> str:
    """Farthest-first start, then ``rounds`` assign-and-average rounds, unrolled."""
    parts = [
        f"""{TX}, {RFM},
ok AS (SELECT * FROM rfm WHERE recency IS NOT NULL AND monetary IS NOT NULL),
mo AS (SELECT avg(recency) mr, stddev_pop(recency) sr, avg(frequency) mf, stddev_pop(frequency) sf,
              avg(monetary) mm, stddev_pop(monetary) sm FROM ok),
z AS (SELECT customerid, recency, frequency, monetary,
  (recency - mr) / CASE WHEN coalesce(sr, 0) = 0 THEN 1 ELSE sr END AS zr,
  (frequency - mf) / CASE WHEN coalesce(sf, 0) = 0 THEN 1 ELSE sf END AS zf,
  (monetary - mm) / CASE WHEN coalesce(sm, 0) = 0 THEN 1 ELSE sm END AS zm FROM ok, mo),
c1 AS (SELECT zr AS r, zf AS f, zm AS m FROM z ORDER BY zr DESC, customerid LIMIT 1),
c2 AS (SELECT zr AS r, zf AS f, zm AS m FROM z, c1 ORDER BY {_dist('c1')} DESC, customerid LIMIT 1),
c3 AS (SELECT zr AS r, zf AS f, zm AS m FROM z, c1, c2 ORDER BY least({_dist('c1')}, {_dist('c2')}) DESC, customerid LIMIT 1),
k0 AS (SELECT c1.r r0, c1.f f0, c1.m m0, c2.r r1, c2.f f1, c2.m m1, c3.r r2, c3.f f2, c3.m m2 FROM c1, c2, c3)"""
    ]

    def assign(k: str) -> str:
        d = [
            f"(zr - {k}.r{j}) * (zr - {k}.r{j}) + (zf - {k}.f{j}) * (zf - {k}.f{j}) + (zm - {k}.m{j}) * (zm - {k}.m{j})"
            for j in range(3)
        ]
        return f"CASE WHEN {d[0]} <= {d[1]} AND {d[0]} <= {d[2]} THEN 0 WHEN {d[1]} <= {d[2]} THEN 1 ELSE 2 END"

    for i in range(1, rounds + 1):
        prev = f"k{i - 1}"
        parts.append(
            f"""a{i} AS (SELECT zr, zf, zm, {assign(prev)} AS a FROM z, {prev}),
g{i} AS (SELECT a, round(avg(zr), 9) r, round(avg(zf), 9) f, round(avg(zm), 9) m FROM a{i} GROUP BY a),
k{i} AS (SELECT
  coalesce((SELECT r FROM g{i} WHERE a = 0), {prev}.r0) r0, coalesce((SELECT f FROM g{i} WHERE a = 0), {prev}.f0) f0,
  coalesce((SELECT m FROM g{i} WHERE a = 0), {prev}.m0) m0,
  coalesce((SELECT r FROM g{i} WHERE a = 1), {prev}.r1) r1, coalesce((SELECT f FROM g{i} WHERE a = 1), {prev}.f1) f1,
  coalesce((SELECT m FROM g{i} WHERE a = 1), {prev}.m1) m1,
  coalesce((SELECT r FROM g{i} WHERE a = 2), {prev}.r2) r2, coalesce((SELECT f FROM g{i} WHERE a = 2), {prev}.f2) f2,
  coalesce((SELECT m FROM g{i} WHERE a = 2), {prev}.m2) m2 FROM {prev})"""
        )
    parts.append(
        f"""fin AS (SELECT customerid, recency, frequency, monetary, {assign(f'k{rounds}')} AS old FROM z, k{rounds}),
prof AS (SELECT old, avg(recency) ar, avg(frequency) af, avg(monetary) am FROM fin GROUP BY old),
num AS (SELECT old, CAST(row_number() OVER (ORDER BY ar DESC NULLS LAST, af ASC NULLS LAST, am ASC NULLS LAST, old) - 1 AS INTEGER) AS cluster FROM prof),
labels AS (SELECT customerid, cluster, CAST(cluster = 0 AS INTEGER) AS is_high_risk FROM fin JOIN num USING (old))"""
    )
    return "WITH " + ",\n".join(parts)


CLUSTER_CUSTOMERS_REPRODUCIBLE_SQL = _reproducible() + "\nSELECT customerid, cluster, is_high_risk FROM labels"

RFM_BOX_BY_LABEL_SQL = (
    _reproducible()
    + f""",
{RFM_IDS.replace('snap AS', 'snap3 AS').replace('(SELECT snapshot FROM snap)', '(SELECT snapshot FROM snap3)').replace('rfm AS', 'rfmi AS')},
rows AS (SELECT rfmi.recency, rfmi.frequency, rfmi.monetary, labels.is_high_risk
         FROM tx JOIN rfmi ON tx.customerid = rfmi.customerid JOIN labels ON tx.customerid = labels.customerid),
lf AS (SELECT 'recency' AS measure, is_high_risk, CAST(recency AS DOUBLE) AS x FROM rows UNION ALL
       SELECT 'frequency', is_high_risk, CAST(frequency AS DOUBLE) FROM rows UNION ALL
       SELECT 'monetary', is_high_risk, monetary FROM rows),
lg AS (SELECT measure || '|' || is_high_risk AS grp, x FROM lf),
"""
    + _box("lg", "x", "grp")
)
RFM_BOX_BY_LABEL_SQL = (
    "SELECT split_part(grp, '|', 1) AS measure, CAST(split_part(grp, '|', 2) AS INTEGER) AS is_high_risk, "
    "n, q1, median, q3, iqr, whisker_low, whisker_high, outliers FROM (" + RFM_BOX_BY_LABEL_SQL + ")"
)

# First attempt per request id, its body checked in order: NULL, JSON, object,
# fields present, fields non-null, fields numeric (JSON numbers, or strings
# holding a plain decimal number).
_NUM = r"'^\s*[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\s*$'"


def _field_ok(f: str) -> str:
    t = f"json_type(body, '$.{f}')"
    v = f"json_extract_string(body, '$.{f}')"
    return (
        f"(({t} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') AND NOT isinf(TRY_CAST({v} AS DOUBLE))) OR "
        f"({t} = 'VARCHAR' AND regexp_matches({v}, {_NUM}) AND NOT isinf(TRY_CAST(trim({v}) AS DOUBLE))))"
    )


VALIDATE_SCORE_REQUESTS_SQL = f"""WITH f AS (
  SELECT request_id, min(received_at) AS received_at, count(*) AS attempts, arg_min_null(body, received_at) AS body
  FROM score_requests WHERE request_id IS NOT NULL GROUP BY request_id),
r AS (SELECT *, CASE
    WHEN body IS NULL THEN 'null_body'
    WHEN NOT coalesce(json_valid(body), false) THEN 'not_json'
    WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
    WHEN NOT (json_exists(body, '$.recency') AND json_exists(body, '$.frequency') AND json_exists(body, '$.monetary')) THEN 'missing_field'
    WHEN json_type(body, '$.recency') = 'NULL' OR json_type(body, '$.frequency') = 'NULL' OR json_type(body, '$.monetary') = 'NULL' THEN 'null_field'
    WHEN NOT ({_field_ok('recency')} AND {_field_ok('frequency')} AND {_field_ok('monetary')}) THEN 'not_number'
    ELSE 'ok' END AS reason FROM f)
SELECT request_id, received_at, attempts, reason = 'ok' AS valid, reason,
  CASE WHEN reason = 'ok' THEN CAST(trim(json_extract_string(body, '$.recency')) AS DOUBLE) END AS recency,
  CASE WHEN reason = 'ok' THEN CAST(trim(json_extract_string(body, '$.frequency')) AS DOUBLE) END AS frequency,
  CASE WHEN reason = 'ok' THEN CAST(trim(json_extract_string(body, '$.monetary')) AS DOUBLE) END AS monetary
FROM r"""


# --- two exports, and figures that follow from them ------------------------------------

LATER = TX.replace("tx AS (", "later AS (").replace("FROM transactions)", "FROM later_transactions)")

REQUEST_LATENCY_PROFILE_SQL = f"""WITH hours AS (SELECT CAST(x AS INTEGER) AS hour FROM range(0, 24) t(x)),
r AS (SELECT *, hour(received_at) AS hour, date_diff('microsecond', sent_at, received_at) / 1e6 AS latency,
  row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS attempt,
  CASE WHEN NOT coalesce(json_valid(body), false) THEN false WHEN json_type(body) <> 'OBJECT' THEN false
    ELSE coalesce({_field_ok('recency')} AND {_field_ok('frequency')} AND {_field_ok('monetary')}, false) END AS valid
  FROM score_requests)
SELECT hours.hour, count(*) FILTER (WHERE attempt = 1) AS first_attempts, count(*) FILTER (WHERE attempt > 1) AS retries,
  count(*) FILTER (WHERE NOT valid) AS invalid_bodies, quantile_cont(latency, 0.5) AS latency_p50,
  quantile_cont(latency, 0.95) AS latency_p95, quantile_cont(latency, 0.99) AS latency_p99
FROM hours LEFT JOIN r ON r.hour = hours.hour GROUP BY hours.hour"""

CLEAN_TRANSACTIONS_SQL = f"""WITH {TX}, {LATER},
d AS (SELECT *, count(*) AS copies FROM (SELECT * FROM tx UNION ALL SELECT * FROM later) GROUP BY ALL),
s AS (SELECT *, count(*) OVER (PARTITION BY transactionid) AS same_id FROM d)
SELECT * EXCLUDE (same_id), CASE WHEN transactionid IS NULL THEN 'no_id' WHEN same_id > 1 THEN 'conflict' WHEN customerid IS NULL THEN 'no_customer'
  WHEN transactionstarttime IS NULL THEN 'no_time'
  WHEN transactionstarttime < TIMESTAMP '2025-07-01' OR transactionstarttime >= TIMESTAMP '2025-11-01' THEN 'wrong_time'
  WHEN value IS NULL THEN 'no_value' ELSE 'ok' END AS status FROM s"""

AUDIT_SCORING_INPUTS_SQL = f"""WITH {TX}, {LATER}, h AS (SELECT * FROM tx UNION ALL SELECT * FROM later),
m AS (SELECT record_id, any_value(s.customer_id) AS customer_id, any_value(s.recency) AS r, any_value(s.frequency) AS f, any_value(s.monetary) AS m,
  {_days('max(h.transactionstarttime)', 'any_value(s.submitted_at)')} AS recency,
  CASE WHEN any_value(s.customer_id) IS NOT NULL AND any_value(s.submitted_at) IS NOT NULL THEN count(h.transactionstarttime) END AS frequency,
  avg(h.value) AS monetary
  FROM scoring_inputs s LEFT JOIN h ON h.customerid = s.customer_id AND h.transactionstarttime <= s.submitted_at GROUP BY record_id)
SELECT record_id, customer_id, recency, frequency, monetary, CASE WHEN NOT isnan(r) THEN r - recency END AS recency_gap,
  CASE WHEN NOT isnan(f) THEN f - frequency END AS frequency_gap, CASE WHEN NOT isnan(m) THEN m - monetary END AS monetary_gap FROM m"""

CUSTOMER_RISK_DRIFT_SQL = _reproducible() + """
SELECT CAST(date_trunc('week', transactionstarttime) AS DATE) AS week_start, count(DISTINCT tx.customerid) AS customers,
  count(DISTINCT tx.customerid) FILTER (WHERE is_high_risk = 1) AS high_risk_customers,
  count(DISTINCT tx.customerid) FILTER (WHERE is_high_risk = 1) / count(DISTINCT tx.customerid) AS high_risk_share
FROM tx JOIN labels ON tx.customerid = labels.customerid WHERE transactionstarttime IS NOT NULL GROUP BY 1"""

BACKTEST_RISK_LABEL_SQL = _reproducible() + f""",
{LATER}, after AS (SELECT customerid, count(*) AS n, max(CASE WHEN fraudresult = 1 THEN 1 ELSE 0 END) AS fraud FROM later GROUP BY customerid),
b AS (SELECT CAST(x AS INTEGER) AS cluster, count(labels.customerid) AS customers, count(n) AS returned_customers,
  CAST(coalesce(sum(n), 0) AS BIGINT) AS later_rows, count(*) FILTER (WHERE fraud = 1) AS fraud_customers
  FROM range(0, 3) c(x) LEFT JOIN labels ON labels.cluster = x LEFT JOIN after ON after.customerid = labels.customerid GROUP BY x)
SELECT *, returned_customers / nullif(customers, 0) AS return_rate, fraud_customers / nullif(returned_customers, 0) AS fraud_rate FROM b"""


def _cut(feature: str) -> str:
    """The bin of a number, given the borders ``b`` of the earlier export."""
    return f"CASE WHEN {feature} IS NOT NULL THEN CAST(list_sum([CAST({feature} > x AS INTEGER) FOR x IN (SELECT {feature}s FROM b)]) AS VARCHAR) END"


def _binned(table: str) -> str:
    numbers = [f"SELECT '{c}' AS feature, {_cut(c)} AS bin FROM {table}" for c in ("amount", "value")]
    levels = [f"SELECT '{c}', {c} FROM {table}" for c in ("productcategory", "channelid")]
    return " UNION ALL ".join([*numbers, *levels, f"SELECT 'hour', CAST(hour(transactionstarttime) AS VARCHAR) FROM {table}"])


FEATURE_DRIFT_REPORT_SQL = f"""WITH {TX}, {LATER},
l AS (SELECT list_sort(list(amount) FILTER (WHERE amount IS NOT NULL)) AS a, list_sort(list(value) FILTER (WHERE value IS NOT NULL)) AS v FROM tx),
b AS (SELECT [a[CAST((k * len(a) + 9) // 10 AS BIGINT)] FOR k IN range(1, 10)] AS amounts, [v[CAST((k * len(v) + 9) // 10 AS BIGINT)] FOR k IN range(1, 10)] AS "values" FROM l),
c AS (SELECT feature, bin, count(*) FILTER (WHERE t = 0) AS p, count(*) FILTER (WHERE t = 1) AS q
  FROM (SELECT 0 AS t, * FROM ({_binned('tx')}) UNION ALL SELECT 1, * FROM ({_binned('later')})) GROUP BY feature, bin),
s AS (SELECT *, count(*) OVER w AS bins, (p + 0.5) / (sum(p) OVER w + 0.5 * count(*) OVER w) AS ps, (q + 0.5) / (sum(q) OVER w + 0.5 * count(*) OVER w) AS qs
  FROM c WINDOW w AS (PARTITION BY feature))
SELECT feature, any_value(bins) AS bins, sum((qs - ps) * ln(qs / ps)) AS drift, CAST(coalesce(sum(q) FILTER (WHERE p = 0), 0) AS BIGINT) AS unseen_rows FROM s GROUP BY feature"""
FEATURE_DRIFT_REPORT_SQL = FEATURE_DRIFT_REPORT_SQL.replace("SELECT values FROM b", 'SELECT "values" FROM b')
