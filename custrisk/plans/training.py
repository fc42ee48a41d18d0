"""Training, model comparison and scoring jobs.

The labelled feature matrix is built once per session and data folder and
checkpointed into the shared folder: it is read by every fold of every
candidate, and the exact-quota split needs a stable partitioning.

Note on the label: it is a function of recency, frequency and monetary, which
are also features, and one customer's rows fall on both sides of the split.
Test scores therefore measure how well the label rule is recovered, not
predictive skill for unseen customers; :func:`train_by_group` measures that.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custrisk.functions.expressions import attach_row, finite
from custrisk.operators import evaluation, models, splits
from custrisk.operators.rfm import RFM_COLUMNS, complete_rfm, resolve_customer_key
from custrisk.plans import labels
from custrisk.plans.features import FeatureBuilder, FeatureModel, training_frame
from custrisk.sources.storage import (
    cut_lineage,
    is_complete,
    load_state,
    mark_complete,
    output_path,
    save_state,
    stored,
    table_path,
    table_version,
)
from custrisk.sources.transactions import read_transactions

FEATURE_COLUMNS = (
    "num__amount",
    "num__value",
    "num__recency",
    "num__frequency",
    "num__monetary",
    "productcategory",
    "channelid",
    "time__hour_sin",
    "time__hour_cos",
    "time__weekday_sin",
    "behavioral__days_since_last",
    "behavioral__value_zscore",
    "behavioral__category_change_count",
)


@dataclass
class TrainingData:
    frame: DataFrame  # training_frame rows, checkpointed
    features: FeatureModel
    dropped_rows: int

    @property
    def categories(self) -> dict[str, list[tuple[str, str | None]]]:
        return self.features.categories


#: What tells the rows of the frame apart, however the table is stored.
IDENTITY = ("customerid", "position")
#: Searches fit their candidates on at most about this many labelled rows; the best one is fitted on all.
MAX_SEARCH_ROWS = 200_000
ROWS_PER_PARTITION = 50_000

_TRAINING: dict[tuple, TrainingData] = {}
_SPLITS: dict[tuple, DataFrame] = {}


def _input_key(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Names the session and the transactions as they are now, so a changed table is never served from memory."""
    return spark.sparkContext.applicationId, table_version(spark, table_path(data_dir, "transactions"))


def feature_matrix(spark: SparkSession, data_dir: str) -> tuple[DataFrame, FeatureModel]:
    tx = read_transactions(spark, table_path(data_dir, "transactions"))
    fm = FeatureBuilder().fit(tx)
    return fm.transform(tx, maps=False, position=True), fm


def training_data(spark: SparkSession, data_dir: str) -> TrainingData:
    """Labelled matrix (label from the matrix's own RFM) prepared for training."""
    key = _input_key(spark, data_dir)
    if key not in _TRAINING:
        matrix, fm = feature_matrix(spark, data_dir)
        matrix = stored(matrix, "feature-matrix")
        _, labelled, _ = labels.label_from_features(resolve_customer_key(matrix))
        report: dict = {}
        frame = training_frame(labelled, report=report)
        report_path = output_path(spark, data_dir, "runs", "training_frame")
        spark.createDataFrame([(report["dropped_rows"],)], "dropped_rows long").write.mode("overwrite").parquet(report_path)
        _TRAINING[key] = TrainingData(frame, fm, report["dropped_rows"])
    return _TRAINING[key]


def split_frame(spark: SparkSession, data_dir: str, test_share: float, seed: int = 42) -> DataFrame:
    key = (*_input_key(spark, data_dir), test_share, seed)
    if key not in _SPLITS:
        td = training_data(spark, data_dir)
        _SPLITS[key] = stored(splits.stratified_split(td.frame, models.LABEL, test_share, seed, identity=IDENTITY), "split")
    return _SPLITS[key]


def feature_names(td: TrainingData) -> list[str]:
    return [name for name, _ in models.feature_inputs(FEATURE_COLUMNS, categories=td.categories)]


def fit_family(td: TrainingData, train: DataFrame, family: str, params: dict, balanced: bool):
    """Fit one candidate on ``train`` and return the saved-able scoring pipeline."""
    data = splits.with_balanced_weights(train, models.LABEL) if balanced else train
    est = models.make_estimator(family, params, "weight" if balanced else None, data.count())
    return models.fit_pipeline(data, FEATURE_COLUMNS, None, est, categories=td.categories)


def holdout_metrics(scored: DataFrame) -> DataFrame:
    """Class-1 metrics at probability > 0.5 and exact ROC AUC of a scored test part."""
    s = scored.select(F.col(models.LABEL).alias("label"), F.col("probability").alias("score"))
    m = evaluation.classification_metrics(s, threshold=0.5, strict=True)
    auc = evaluation.roc_auc(s).select(F.col("auc").alias("roc_auc"))
    return attach_row(m, auc)


def single_model(spark: SparkSession, data_dir: str, family: str, params: dict, balanced: bool, name: str) -> DataFrame:
    td = training_data(spark, data_dir)
    parts = split_frame(spark, data_dir, 0.2)
    train = parts.where(F.col("split") == "train").drop("split", "class_rank")
    test = parts.where(F.col("split") == "test").drop("split", "class_rank")
    model = fit_family(td, train, family, params, balanced)
    path = output_path(spark, data_dir, "models", name)
    models.save_model(model, path)
    return models.score_frame(models.load_model(path), test)


def search(
    td: TrainingData,
    folds: DataFrame,
    family: str,
    cands: list[dict],
    k: int,
    balanced: bool,
    columns: Sequence[str] = FEATURE_COLUMNS,
    parallelism: int | None = None,
    max_fit_rows: int = MAX_SEARCH_ROWS,
):
    """Cross-validated mean AUC per candidate, and the refit best pipeline.

    folds: the rows to train on, with their ``fold``; ``columns`` are the model's inputs.
    Candidates are fitted on a sample if there are more than ``max_fit_rows`` labelled rows. Each is
    judged on all rows of the held-out fold, and the best is fitted again on all rows.

    (Candidate, fold) fits run concurrently: by default up to twice the cluster's
    default parallelism (small fits spend most of their time waiting on job
    scheduling), at most 16 and at most one per fit.
    """
    if parallelism is None:
        parallelism = max(1, min(16, len(cands) * k, 2 * folds.sparkSession.sparkContext.defaultParallelism))
    data = splits.with_balanced_weights(folds, models.LABEL) if balanced else folds
    data, _ = models.with_features(data, columns, categories=td.categories)
    data = cut_lineage(data.select("features", models.LABEL, "fold", *(["weight"] if balanced else [])))
    # Every fold of every candidate reads this; keep it close (spilling to disk if needed), in few
    # partitions, as a fit of many short jobs mostly waits for its tasks to be scheduled.
    rows = data.count()
    data = data.repartition(max(1, rows // ROWS_PER_PARTITION)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        means, best = models.cross_validate(
            data, family, cands, "fold", "weight" if balanced else None, parallelism, k, min(1.0, max_fit_rows / max(1, rows))
        )
    finally:
        data.unpersist()
    return means, models.scoring_pipeline(columns, None, best, categories=td.categories)


def grid_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cands, means, pipeline, _ = grid_search_results(spark, data_dir)
    models.save_model(pipeline, output_path(spark, data_dir, "models", "grid_search_best"))
    rows = [
        (p["n_estimators"], p["max_depth"], p["min_samples_split"], m) for p, m in zip(cands, means)
    ]
    df = spark.createDataFrame(rows, "n_estimators int, max_depth int, min_samples_split int, mean_auc double")
    return df.withColumn("rank", F.rank().over(_desc_auc()).cast("int"))


def _desc_auc(partition: str | None = None):
    from pyspark.sql import Window

    w = Window.partitionBy(partition) if partition else Window.partitionBy()
    return w.orderBy(F.col("mean_auc").desc())


_SEARCHES: dict = {}


def random_search_results(spark: SparkSession, data_dir: str, test_share: float = 0.3, k: int = 5) -> dict[str, tuple[list[dict], list, PipelineModel]]:
    """Per family: five seeded candidates, their mean AUC, and the refit best pipeline.

    Each family's result is saved with the table it belongs to, and found again by later calls and sessions.
    """
    paths = {f: output_path(spark, data_dir, "searches", f"{test_share}-{k}", f.replace(" ", "_").lower()) for f in models.FAMILIES}
    absent = [f for f, path in paths.items() if not is_complete(spark, path)]
    if absent:
        td = training_data(spark, data_dir)
        folds = splits.stratified_folds(split_frame(spark, data_dir, test_share), models.LABEL, k)  # made once, before the families share it

        @inheritable_thread_target(spark)
        def tune(family: str) -> None:
            cands = models.sample_candidates(models.SPACES[family], 5, seed=42)
            means, pipeline = search(td, folds, family, cands, k, family != "Gradient Boosting")
            models.save_model(pipeline, f"{paths[family]}/model")
            save_state(spark, {"candidates": cands, "means": means}, f"{paths[family]}/state")
            mark_complete(spark, paths[family])

        with ThreadPoolExecutor(len(absent)) as pool:
            list(pool.map(tune, absent))
    states = {f: load_state(spark, f"{path}/state") for f, path in paths.items()}
    return {f: (s["candidates"], s["means"], models.load_model(f"{paths[f]}/model")) for f, s in states.items()}


def grid_search_results(spark: SparkSession, data_dir: str):
    """The forest grid (8 candidates, 3 folds, test share 0.2), once per session and data folder."""
    key = (*_input_key(spark, data_dir), "grid")
    if key not in _SEARCHES:
        cands = models.candidates(models.GRID_FOREST_SPACE)
        parts = split_frame(spark, data_dir, 0.2)
        folds = splits.stratified_folds(parts, models.LABEL, 3)
        means, pipeline = search(training_data(spark, data_dir), folds, "Random Forest", cands, 3, balanced=False)
        _SEARCHES[key] = (cands, means, pipeline, parts)
    return _SEARCHES[key]


def random_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    res = random_search_results(spark, data_dir)
    rows = []
    for family, (cands, means, _) in res.items():
        for i, (p, m) in enumerate(zip(cands, means)):
            rows.append((family, i, models.params_text(p), m))
    df = spark.createDataFrame(rows, "model string, candidate int, params map<string,string>, mean_auc double")
    return df.withColumn("rank", F.rank().over(_desc_auc("model")).cast("int"))


def compare_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    res = random_search_results(spark, data_dir)
    results, parts = [], split_frame(spark, data_dir, 0.3)
    best_auc, best_family = None, None
    for pos, (family, (cands, means, pipeline)) in enumerate(res.items()):
        path = output_path(spark, data_dir, "models", "compare", family.replace(" ", "_").lower())
        models.save_model(pipeline, path)
        test = parts.where(F.col("split") == "test").drop("split", "class_rank")
        metrics = holdout_metrics(models.score_frame(pipeline, test)).first()
        best_idx = models.best_candidate(means)
        results.append((family, models.params_text(cands[best_idx]), metrics, pos))
        if metrics["roc_auc"] is not None and (best_auc is None or metrics["roc_auc"] > best_auc):
            best_auc, best_family = metrics["roc_auc"], family
    if best_family is not None:
        best = output_path(spark, data_dir, "models", "compare", "best")
        models.save_model(res[best_family][2], best)
        save_state(spark, {"family": best_family, "features": feature_names(training_data(spark, data_dir))}, f"{best}/about")
        mark_complete(spark, best)
    rows = [
        (f, p, m["accuracy"], m["precision"], m["recall"], m["f1"], m["roc_auc"], pos) for f, p, m, pos in results
    ]
    df = spark.createDataFrame(
        rows,
        "model string, best_params map<string,string>, accuracy double, precision double, recall double, "
        "f1 double, roc_auc double, _pos int",
    )
    from pyspark.sql import Window

    w = Window.partitionBy().orderBy(F.col("roc_auc").desc_nulls_last(), F.col("_pos"))  # three rows
    record = output_path(spark, data_dir, "runs", "compare_models")
    df.withColumn("rank", F.row_number().over(w).cast("int")).drop("_pos").write.mode("overwrite").parquet(record)
    return spark.read.parquet(record)


def feature_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most important features of the best compared model, loaded if it is saved; none if that is no tree model."""
    path = output_path(spark, data_dir, "models", "compare", "best")
    if not is_complete(spark, path):
        compare_models_job(spark, data_dir)
    rows = []
    if is_complete(spark, path) and (about := load_state(spark, f"{path}/about"))["family"] != "Logistic Regression":
        rows = models.top_importances(models.load_model(path).stages[-1], about["features"], 15)
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


LABEL_MEASURES = ("num__recency", "num__frequency", "num__monetary")


def train_by_group(td: TrainingData, excluded: Sequence[str], group: str, path: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Grid search, refit and test metrics with all rows of a ``group`` (a customer, say) in one part and one fold.

    Groups are split with exact quotas for each label, by a hash of the group alone, so the same
    groups are tested however the table is stored. ``excluded`` features, such as those that the label is
    made from, are left out. The model, its input columns and the result row are saved under ``path``.
    """
    spark, columns = td.frame.sparkSession, [c for c in FEATURE_COLUMNS if c not in excluded]
    groups = cut_lineage(td.frame.groupBy(group).agg(F.max(models.LABEL).alias(models.LABEL)))
    parts = cut_lineage(splits.stratified_split(groups, models.LABEL, test_share, seed, identity=[group]))
    folds = splits.stratified_folds(parts, models.LABEL, 3).select(group, "fold")
    rows = cut_lineage(td.frame.join(parts.select(group, "split"), group).join(folds, group, "left"))
    cands = models.candidates(models.GRID_FOREST_SPACE)
    means, pipeline = search(td, rows.where("split = 'train'"), "Random Forest", cands, 3, balanced=False, columns=columns)
    models.save_model(pipeline, f"{path}/model")
    save_state(spark, {"columns": columns, "group": group}, f"{path}/inputs")
    metrics = holdout_metrics(models.score_frame(models.load_model(f"{path}/model"), rows.where("split = 'test'"), keep=(group, models.LABEL)))
    counts = [F.count_if(F.col("split") == part).alias(f"{part}_{name}") for name in ("groups", "rows") for part in ("train", "test")]
    sizes = attach_row(parts.agg(*counts[:2]), rows.agg(*counts[2:]))
    chosen = F.create_map(*[F.lit(x) for item in models.params_text(cands[models.best_candidate(means)]).items() for x in item])
    attach_row(sizes, metrics).withColumn("best_params", chosen).write.mode("overwrite").parquet(f"{path}/run")
    mark_complete(spark, path)
    return spark.read.parquet(f"{path}/run")


def train_without_leakage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train without the measures that the label is made from, and test on customers that the model has never seen."""
    run = train_by_group(training_data(spark, data_dir), LABEL_MEASURES, "customerid", output_path(spark, data_dir, "models", "unseen_customers"))
    named = run.withColumnsRenamed({"train_groups": "train_customers", "test_groups": "test_customers"})
    return named.select(
        "train_customers", "test_customers", "train_rows", "test_rows", "accuracy", "precision", "recall", "f1", "roc_auc", "best_params"
    )


def train_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cands, means, pipeline, parts = grid_search_results(spark, data_dir)
    path = output_path(spark, data_dir, "models", "train_model_best")
    models.save_model(pipeline, path)
    mark_complete(spark, path)
    best_idx = models.best_candidate(means)
    test = parts.where(F.col("split") == "test").drop("split", "class_rank")
    metrics = holdout_metrics(models.score_frame(models.load_model(path), test))
    counts = parts.agg(
        F.count_if(F.col("split") == "train").alias("train_rows"), F.count_if(F.col("split") == "test").alias("test_rows")
    )
    params = models.params_text(cands[best_idx])
    bp = F.create_map(*[x for k, v in params.items() for x in (F.lit(k), F.lit(v))])
    out = attach_row(counts, metrics).select(
        "train_rows", "test_rows", "accuracy", "precision", "recall", "f1", "roc_auc", bp.alias("best_params")
    )
    out.write.mode("overwrite").parquet(output_path(spark, data_dir, "runs", "train_model"))
    return spark.read.parquet(output_path(spark, data_dir, "runs", "train_model"))


def predict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path = output_path(spark, data_dir, "models", "train_model_best")
    if not is_complete(spark, path):
        train_model_job(spark, data_dir)
    return models.score_frame(models.load_model(path), training_data(spark, data_dir).frame)


# --- scoring on recency, frequency and monetary ----------------------------------------

_RISK_MODEL: dict = {}


def risk_model_path(spark: SparkSession, data_dir: str) -> str:
    return output_path(spark, data_dir, "models", "risk_rfm")


def train_risk_model(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    """Train and save the scoring model on customers' R, F, M with the proxy label.

    Returns the saved path and the proxy customer table.
    """
    key = _input_key(spark, data_dir)
    if key not in _RISK_MODEL:
        tx = read_transactions(spark, table_path(data_dir, "transactions"))
        proxy = labels.proxy_target(tx)
        customers = cut_lineage(proxy.customers)
        train = complete_rfm(customers).where(F.col("is_high_risk").isNotNull())
        est = models.make_estimator("Random Forest", {"n_estimators": 100, "max_depth": 10}, None)
        stages, _ = models.feature_stages(RFM_COLUMNS, {})
        model = Pipeline(stages=[*stages, est]).fit(train)
        path = risk_model_path(spark, data_dir)
        models.save_model(model, path)
        mark_complete(spark, path)
        _RISK_MODEL[key] = (path, customers)
    return _RISK_MODEL[key]


def saved_risk_model(spark: SparkSession, data_dir: str) -> str:
    """Where the scoring model of the transactions is, trained first if it isn't saved yet."""
    path = risk_model_path(spark, data_dir)
    return path if is_complete(spark, path) else train_risk_model(spark, data_dir)[0]


def with_risk(model: str | PipelineModel, measures: DataFrame) -> DataFrame:
    """Add risk_probability and risk_class (1 from a probability of 0.5) by a model or a saved one; NULL where a measure is missing.

    One pass: rows lacking a measure are scored like zeros, and the result is dropped.
    """
    complete = reduce(and_, [finite(F.col(c).cast("double")) for c in RFM_COLUMNS])
    kept = F.struct(*measures.columns).alias("_row")
    filled = measures.select(kept, complete.alias("_complete"), *[F.when(complete, F.col(c).cast("double")).otherwise(0.0).alias(c) for c in RFM_COLUMNS])
    model = models.load_model(model) if isinstance(model, str) else model
    scored = models.class1_probability(model.transform(filled), "_p")
    chance = F.when(F.col("_complete"), F.col("_p"))
    return scored.select("_row.*", chance.alias("risk_probability"), (chance >= 0.5).cast("int").alias("risk_class"))


def score_records(model_path: str, records: DataFrame, keep: list[str]) -> DataFrame:
    """valid, risk_probability and risk_class (>= 0.5) for each record; invalid rows keep NULL scores."""
    ok = F.lit(True)
    for c in RFM_COLUMNS:
        ok = ok & finite(F.col(c).cast("double"))
    flagged = records.withColumn("valid", ok)
    model = models.load_model(model_path)
    valid = flagged.where("valid").select(*keep, *[F.col(c).cast("double").alias(c) for c in RFM_COLUMNS], "valid")
    scored = models.class1_probability(model.transform(valid), "risk_probability").select(
        *keep, "valid", "risk_probability", (F.col("risk_probability") >= 0.5).cast("int").alias("risk_class")
    )
    invalid = flagged.where(~F.col("valid")).select(
        *keep, "valid", F.lit(None).cast("double").alias("risk_probability"), F.lit(None).cast("int").alias("risk_class")
    )
    return scored.unionByName(invalid)


def score_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path, _ = train_risk_model(spark, data_dir)
    inputs = spark.read.parquet(table_path(data_dir, "scoring_inputs"))
    return score_records(path, inputs, ["record_id"])


def customer_risk_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path, customers = train_risk_model(spark, data_dir)
    scored = score_records(path, customers.select("customerid", *RFM_COLUMNS), ["customerid"])
    out = customers.select("customerid", *RFM_COLUMNS).join(scored, "customerid", "left")
    dest = output_path(spark, data_dir, "customer_risk_scores")
    out.write.mode("overwrite").parquet(dest)
    return spark.read.parquet(dest)


# --- training inputs ------------------------------------------------------------------


def training_frame_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training frame with its one-hot maps (models read the compact form)."""
    td = training_data(spark, data_dir)
    return td.features.with_maps(td.frame.drop("position"))


def stratified_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_frame(spark, data_dir, 0.2).select("customerid", models.LABEL, "split")


def stratified_folds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.stratified_folds(split_frame(spark, data_dir, 0.2), models.LABEL, 3).select(
        "customerid", models.LABEL, "fold"
    )


def balanced_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.balanced_weights(training_data(spark, data_dir).frame, models.LABEL)


def random_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return single_model(spark, data_dir, "Random Forest", {"n_estimators": 100, "max_depth": None}, False, "random_forest")


def logistic_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return single_model(spark, data_dir, "Logistic Regression", {"C": 1.0}, True, "logistic_regression")


def gradient_boosting_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return single_model(
        spark, data_dir, "Gradient Boosting", {"n_estimators": 100, "learning_rate": 0.1, "max_depth": 3}, False, "gradient_boosting"
    )
