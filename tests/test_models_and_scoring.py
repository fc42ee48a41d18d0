"""Model invariants on made-up rows: separable data, shuffled labels, reloads, scoring."""

import random

import pytest
from pyspark.sql import functions as F

from custrisk.operators import models
from custrisk.plans.training import score_records
from custrisk.sources.storage import scratch_path


def _frame(spark, n=600, shuffled=False, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        y = i % 2
        x1 = rnd.gauss(3.0 if y else -3.0, 1.0)
        x2 = rnd.gauss(0.0, 1.0)
        rows.append((f"c{i % 50}", y, x1, x2))
    if shuffled:
        labels = [r[1] for r in rows]
        rnd.shuffle(labels)
        rows = [(c, l, a, b) for (c, _, a, b), l in zip(rows, labels)]
    return spark.createDataFrame(rows, "customerid string, is_high_risk int, x1 double, x2 double")


def test_reloaded_model_scores_identically(spark):
    train = _frame(spark)
    model = models.fit_pipeline(train, ["x1", "x2"], {}, models.make_estimator("Random Forest", {"n_estimators": 10, "max_depth": 4}))
    path = scratch_path(spark, "model")
    models.save_model(model, path)
    a = models.score_frame(model, train).collect()
    b = models.score_frame(models.load_model(path), train.repartition(3)).collect()
    key = lambda r: (r["customerid"], r["is_high_risk"], r["probability"])
    assert sorted(a, key=key) == sorted(b, key=key)


def test_score_records_flags_invalid_and_is_consistent(spark):
    rows = [(float(r), float(f), float(m), int(r > 30)) for r, f, m in [(1, 9, 100), (50, 1, 20), (3, 8, 300), (60, 2, 10)] * 5]
    train = spark.createDataFrame(rows, "recency double, frequency double, monetary double, is_high_risk int")
    model = models.fit_pipeline(train, ["recency", "frequency", "monetary"], {}, models.make_estimator("Logistic Regression", {"C": 1.0}, None, 20))
    path = scratch_path(spark, "risk")
    models.save_model(model, path)
    records = spark.createDataFrame(
        [(1, 5.0, 3.0, 100.0), (2, 5.0, 3.0, 100.0), (3, None, 1.0, 1.0), (4, float("nan"), 1.0, 1.0), (5, 1.0, float("inf"), 1.0)],
        "record_id int, recency double, frequency double, monetary double",
    )
    got = {r["record_id"]: r for r in score_records(path, records, ["record_id"]).collect()}
    assert len(got) == 5
    assert got[1]["valid"] and got[1]["risk_probability"] == got[2]["risk_probability"]
    assert got[1]["risk_class"] == int(got[1]["risk_probability"] >= 0.5)
    for i in (3, 4, 5):
        assert got[i]["valid"] is False and got[i]["risk_probability"] is None and got[i]["risk_class"] is None


def test_sampled_candidates_are_distinct_and_in_space():
    for space in (models.FOREST_SPACE, models.BOOSTING_SPACE, models.LOGISTIC_SPACE):
        cands = models.sample_candidates(space, 5, seed=42)
        assert len({tuple(sorted(c.items(), key=str)) for c in cands}) == len(cands) == min(5, len(models.candidates(space)))
        assert all(all(v in space[k] for k, v in c.items()) for c in cands)
        assert cands == models.sample_candidates(space, 5, seed=42)


def test_cross_validate_means_match_separate_fits(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    df = _frame(spark, n=300, seed=5).withColumn("fold", (F.abs(F.hash("x1")) % 3).cast("int"))
    data, _ = models.with_features(df, ["x1", "x2"])
    cands = [{"C": 0.001}, {"C": 1.0}]
    means, best = models.cross_validate(data, "Logistic Regression", cands, "fold", None, parallelism=4, num_folds=3)
    ev = BinaryClassificationEvaluator(labelCol="is_high_risk", rawPredictionCol="probability", numBins=0)
    n = data.count()
    for i, c in enumerate(cands):
        aucs = []
        for f in range(3):
            rest = data.where(F.col("fold") != f)
            m = models.make_estimator("Logistic Regression", c, None, rest.count()).fit(rest)
            aucs.append(ev.evaluate(m.transform(data.where(F.col("fold") == f))))
        assert means[i] == pytest.approx(sum(aucs) / 3, abs=1e-12)
    first_best = max(range(2), key=lambda i: (means[i], -i))
    assert best.getRegParam() == pytest.approx(1.0 / (cands[first_best]["C"] * n))
