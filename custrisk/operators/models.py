"""Classifiers, cross-validated search and saved scoring pipelines (Spark ML).

Features reach the model as one vector assembled on the JVM side. A saved
model is a ``PipelineModel`` that starts from the training frame's own
columns (spreading the one-hot maps by key), so it can score any table with
those columns after a reload. Tuning uses our own stratified fold column,
exact ROC AUC, and parallel fits.
"""

from __future__ import annotations

import itertools
import random
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custrisk.operators.boosting_search import cross_validate_boosting
from custrisk.operators.encoding import MISSING_LEVEL
from custrisk.operators.forest_search import cross_validate_forests

LABEL = "is_high_risk"
UNLIMITED_DEPTH = 30  # Spark's deepest tree; stands for "no depth limit"
SHALLOW_DEPTH = 10  # up to it a fit finds each row's node anew in every pass

# Search spaces of the three model families.
LOGISTIC_SPACE = {"C": [0.001, 0.01, 0.1, 1.0, 10.0, 100.0, 1000.0]}
FOREST_SPACE = {"n_estimators": [100, 200, 300], "max_depth": [None, 10, 20], "min_samples_split": [2, 5]}
BOOSTING_SPACE = {"n_estimators": [100, 200], "learning_rate": [0.01, 0.1, 0.5], "max_depth": [3, 5]}
GRID_FOREST_SPACE = {"n_estimators": [50, 100], "max_depth": [5, 10], "min_samples_split": [2, 5]}
FAMILIES = ("Logistic Regression", "Random Forest", "Gradient Boosting")
SPACES = {"Logistic Regression": LOGISTIC_SPACE, "Random Forest": FOREST_SPACE, "Gradient Boosting": BOOSTING_SPACE}


def _sql_text(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def feature_inputs(
    columns: Sequence[str],
    map_keys: dict[str, Sequence[str]] | None = None,
    categories: dict[str, Sequence[tuple[str, str | None]]] | None = None,
) -> list[tuple[str, str]]:
    """(name, SQL expression) for each model input, in column order.

    A column in ``map_keys`` is a one-hot map, spread by key; a column in
    ``categories`` is raw category text, turned into one 0/1 input per
    (key, level), with level None meaning "missing". Other columns are cast to double.
    """
    map_keys, categories = map_keys or {}, categories or {}
    out = []
    for c in columns:
        if c in map_keys:
            out += [(k, f"`{c}`[{_sql_text(k)}]") for k in map_keys[c]]
        elif c in categories:
            for k, lv in categories[c]:
                level = f"nullif(CAST(`{c}` AS STRING), '{MISSING_LEVEL}')"
                test = f"{level} IS NULL" if lv is None else f"coalesce({level} = {_sql_text(lv)}, false)"
                out.append((k, f"CAST({test} AS DOUBLE)"))
        else:
            out.append((c, f"CAST(`{c}` AS DOUBLE)"))
    return out


def feature_stages(
    columns: Sequence[str],
    map_keys: dict[str, Sequence[str]] | None = None,
    out: str = "features",
    categories: dict[str, Sequence[tuple[str, str | None]]] | None = None,
):
    """Transformers that turn the frame's columns into one feature vector."""
    inputs = feature_inputs(columns, map_keys, categories)
    select = ", ".join(f"{expr} AS `_f{i}`" for i, (_, expr) in enumerate(inputs))
    prep = SQLTransformer(statement=f"SELECT *, {select} FROM __THIS__")
    assembler = VectorAssembler(inputCols=[f"_f{i}" for i in range(len(inputs))], outputCol=out, handleInvalid="error")
    return [prep, assembler], [name for name, _ in inputs]


def with_features(df: DataFrame, columns: Sequence[str], map_keys=None, categories=None) -> tuple[DataFrame, list[str]]:
    stages, names = feature_stages(columns, map_keys, categories=categories)
    out = PipelineModel(stages=stages).transform(df)
    return out.drop(*[c for c in out.columns if c.startswith("_f")]), names


def least_rows(params: dict) -> int:
    """Rows that each child of a forest's node has at least: a node of fewer than min_samples_split rows is not split."""
    return max(1, int(params.get("min_samples_split", 2)) // 2)


def make_estimator(family: str, params: dict, weight_col: str | None = None, n_rows: int | None = None):
    """A Spark ML classifier for one candidate of a model family."""
    if family == "Random Forest":
        est = RandomForestClassifier(
            labelCol=LABEL,
            featuresCol="features",
            numTrees=int(params.get("n_estimators", 100)),
            maxDepth=int(params.get("max_depth") or UNLIMITED_DEPTH),
            minInstancesPerNode=least_rows(params),
            featureSubsetStrategy="sqrt",
            seed=42,
            # Kept node ids are a number for each row and tree, in memory or on disk and in every checkpoint. Only
            # in deep trees does finding a row's node from the root take longer than that.
            cacheNodeIds=int(params.get("max_depth") or UNLIMITED_DEPTH) > SHALLOW_DEPTH,
            maxMemoryInMB=1024,
        )
    elif family == "Gradient Boosting":
        est = GBTClassifier(
            labelCol=LABEL,
            featuresCol="features",
            maxIter=int(params.get("n_estimators", 100)),
            stepSize=float(params.get("learning_rate", 0.1)),
            maxDepth=int(params.get("max_depth", 3)),
            lossType="logistic",
            seed=42,
            maxMemoryInMB=1024,
        )
    elif family == "Logistic Regression":
        c = float(params.get("C", 1.0))
        # sklearn's C weighs the summed loss; Spark's regParam weighs the mean loss.
        reg = 1.0 / (c * max(1, n_rows or 1))
        est = LogisticRegression(
            labelCol=LABEL, featuresCol="features", regParam=reg, elasticNetParam=0.0, standardization=False, maxIter=200
        )
    else:
        raise ValueError(f"unknown model family {family!r}")
    if weight_col and family != "Gradient Boosting":
        est.setWeightCol(weight_col)
    return est


def class1_probability(df: DataFrame, out: str = "probability_1") -> DataFrame:
    return df.withColumn(out, vector_to_array(F.col("probability"))[1])


def score_frame(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ("customerid", LABEL)) -> DataFrame:
    """Class-1 probability and class (1 when the probability exceeds 0.5) per row."""
    scored = class1_probability(model.transform(df), "_p1")
    return scored.select(
        *keep,
        F.col("_p1").alias("probability"),
        (F.col("_p1") > 0.5).cast("int").alias("prediction"),
    )


def candidates(space: dict) -> list[dict]:
    keys = list(space)
    return [dict(zip(keys, vals)) for vals in itertools.product(*[space[k] for k in keys])]


def sample_candidates(space: dict, n: int, seed: int = 42) -> list[dict]:
    """``n`` distinct candidates drawn from the grid with a seeded generator."""
    grid = candidates(space)
    return random.Random(seed).sample(grid, min(n, len(grid)))


def params_text(params: dict) -> dict[str, str]:
    return {k: ("None" if v is None else str(v)) for k, v in params.items()}


def cross_validate(
    train: DataFrame,
    family: str,
    cands: list[dict],
    fold_col: str,
    weight_col: str | None = None,
    parallelism: int = 4,
    num_folds: int = 3,
    share: float = 1.0,
):
    """Mean held-out ROC AUC per candidate over the fold column; refits the best on all of ``train``.

    ``train`` must already carry the ``features`` vector. Every (candidate,
    fold) fit is an independent Spark job, so they run concurrently, up to
    ``parallelism`` at a time (Spark ML's CrossValidator only overlaps the
    candidates of one fold). The first candidate with the highest mean wins ties.
    With ``share`` below 1 the candidates are fitted on a seeded sample of that share;
    their AUC is always that of the whole held-out fold. A fold with one class has none and is
    left out of the means, which are None if no fold is left. Boosted trees and forests, which would take
    thousands of short jobs or scan the rows for every level of every tree, are fitted within tasks (see
    :mod:`custrisk.operators.boosting_search` and :mod:`custrisk.operators.forest_search`).
    """
    n_rows = train.count()
    if family == "Gradient Boosting":
        means = cross_validate_boosting(train, cands, LABEL, fold_col, num_folds, share)
        return means, make_estimator(family, cands[best_candidate(means)], weight_col, n_rows).fit(train)
    if family == "Random Forest":
        shapes = [
            {"n_estimators": int(c.get("n_estimators", 100)), "max_depth": int(c.get("max_depth") or UNLIMITED_DEPTH), "least_rows": least_rows(c)}
            for c in cands
        ]
        means = cross_validate_forests(train, shapes, LABEL, fold_col, num_folds, weight_col, share, parallelism)
        return means, make_estimator(family, cands[best_candidate(means)], weight_col, n_rows).fit(train)
    sample = train.sample(share, 42) if share < 1 else train
    fold_rows = {r[0]: r[1] for r in sample.groupBy(fold_col).count().collect()}  # one row per fold
    classes = {r[0]: r[1] for r in train.groupBy(fold_col).agg(F.countDistinct(LABEL)).collect()}
    fitted_rows = {f: sum(fold_rows.values()) - fold_rows.get(f, 0) for f in range(num_folds)}
    evaluator = BinaryClassificationEvaluator(
        labelCol=LABEL, rawPredictionCol="probability", metricName="areaUnderROC", numBins=0
    )

    @inheritable_thread_target(train.sparkSession)
    def score(job):
        i, f = job
        est = make_estimator(family, cands[i], weight_col, fitted_rows[f])
        model = est.fit(sample.where(F.col(fold_col) != f))
        return i, evaluator.evaluate(model.transform(train.where(F.col(fold_col) == f)))

    jobs = [(i, f) for i in range(len(cands)) for f in range(num_folds) if classes.get(f) == 2]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(score, jobs))
    means = []
    for i in range(len(cands)):
        vals = [auc for j, auc in results if j == i]
        means.append(sum(vals) / len(vals) if vals else None)
    return means, make_estimator(family, cands[best_candidate(means)], weight_col, n_rows).fit(train)


def best_candidate(means: Sequence[float | None]) -> int:
    """The first candidate with the highest mean; the first of all if none has one."""
    return max(range(len(means)), key=lambda i: (-1.0 if means[i] is None else means[i], -i))


def scoring_pipeline(columns: Sequence[str], map_keys, classifier_model, categories=None) -> PipelineModel:
    stages, _ = feature_stages(columns, map_keys, categories=categories)
    return PipelineModel(stages=[*stages, classifier_model])


def fit_pipeline(df: DataFrame, columns: Sequence[str], map_keys, estimator, categories=None) -> PipelineModel:
    stages, _ = feature_stages(columns, map_keys, categories=categories)
    return Pipeline(stages=[*stages, estimator]).fit(df)


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def top_importances(classifier_model, names: Sequence[str], n: int = 15) -> list[tuple[int, str, float]]:
    """(rank, feature, importance) of the ``n`` largest impurity importances; ties to earlier features."""
    imp = classifier_model.featureImportances.toArray()
    order = sorted(range(len(names)), key=lambda i: (-imp[i], i))[:n]
    return [(r + 1, names[i], float(imp[i])) for r, i in enumerate(order)]
