"""Forests fitted within tasks against Spark ML's, on rows made up for the test."""

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from custrisk.operators import models


def test_mean_auc_is_that_of_spark_ml(spark):
    rng = np.random.default_rng(4)
    x = np.column_stack([rng.normal(size=900), rng.integers(0, 3, 900), rng.random(900)])
    y = (x[:, 0] + (x[:, 1] == 1) + rng.normal(size=900) > 0.5).astype(float)
    rows = [([float(v) for v in a], int(b), i % 3, 1.0 + int(b)) for i, (a, b) in enumerate(zip(x, y))]
    train = spark.createDataFrame(rows, f"x array<double>, {models.LABEL} int, fold int, weight double")
    train = train.select(array_to_vector("x").alias("features"), models.LABEL, "fold", "weight").coalesce(2).cache()
    candidates = [{"n_estimators": 20, "max_depth": depth, "min_samples_split": 5} for depth in (3, None)]
    found, best = models.cross_validate(train, "Random Forest", candidates, "fold", "weight")
    assert best.getNumTrees == 20
    judge = BinaryClassificationEvaluator(labelCol=models.LABEL, rawPredictionCol="probability", numBins=0)
    for candidate, mean in zip(candidates, found):
        parts = [(train.where(F.col("fold") != k), train.where(F.col("fold") == k)) for k in range(3)]
        fits = [models.make_estimator("Random Forest", candidate, "weight").fit(a).transform(b) for a, b in parts]
        assert abs(mean - np.mean([judge.evaluate(f) for f in fits])) < 0.03


def test_shallow_forests_keep_no_node_ids(spark):
    kept = {depth: models.make_estimator("Random Forest", {"max_depth": depth}).getCacheNodeIds() for depth in (5, 10, 20, None)}
    assert kept == {5: False, 10: False, 20: True, None: True}
