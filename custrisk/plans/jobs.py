"""Ready-to-run jobs over a folder of tables.

Each job takes a SparkSession and the folder holding ``transactions``,
``score_requests`` and ``scoring_inputs`` as Parquet, runs over the whole
tables, and returns its result as a DataFrame. Jobs that must leave files
behind (tables, models, checkpoints) write them under the session's shared
checkpoint folder (see :mod:`custrisk.sources.storage`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custrisk.functions.expressions import attach_row
from custrisk.operators import profiling
from custrisk.operators.clustering import (
    ClusterModel,
    cluster_profile,
    high_risk_cluster,
    nearest_centre,
    renumber_by_risk,
    reproducible_centres,
)
from custrisk.operators.history import (
    behavioral_features,
    cyclical_time,
    history_features,
    ordered_history,
    value_zscores,
)
from custrisk.operators.rfm import RFM_COLUMNS, complete_rfm, rfm_metrics, snapshot_frame
from custrisk.plans import labels
from custrisk.operators import evaluation
from custrisk.operators.encoding import OneHotModel
from custrisk.operators.rfm import resolve_customer_key
from custrisk.operators.scaling import Standardizer
from custrisk.plans.features import (
    CATEGORICAL,
    MAP_COLUMNS,
    NUMERIC,
    FeatureBuilder,
    feature_mapping,
    with_customer_rfm,
    write_feature_matrix,
)
from custrisk.sources.storage import case_sensitive_names, save_state
from custrisk.sources.sinks import read_csv, write_csv
from custrisk.sources.storage import cut_lineage, output_path, stored, table_path
from custrisk.sources.transactions import (
    CATEGORICAL_RAW_COLUMNS,
    NUMERIC_RAW_COLUMNS,
    normalize_columns,
    parse_timestamps,
    read_raw_transactions,
    read_transactions,
)

# Stand-in centres in raw units (recency, frequency, monetary) for assigning
# records to already fitted clusters.
STANDIN_CENTRES = [[5.0, 40.0, 3000.0], [30.0, 5.0, 1500.0], [80.0, 2.0, 800.0]]


def _transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_transactions(spark, table_path(data_dir, "transactions"))


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_transactions(spark, table_path(data_dir, "transactions"))


def _rfm(spark: SparkSession, data_dir: str, count_ids: bool = False) -> DataFrame:
    return rfm_metrics(_transactions(spark, data_dir), count_ids=count_ids)


def _standin_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with the stand-in cluster ``frequency mod 3``."""
    return _rfm(spark, data_dir).withColumn("cluster", (F.col("frequency") % 3).cast("int"))


# --- sources and cleaning -------------------------------------------------------------


def read_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _transactions(spark, data_dir)


def normalize_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_columns(_raw(spark, data_dir))


def parse_timestamps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = normalize_columns(_raw(spark, data_dir))
    parsed = parse_timestamps(raw.withColumn("raw_time", F.col("transactionstarttime")))
    return parsed.select("transactionid", "raw_time", "transactionstarttime")


def write_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rfm = _rfm(spark, data_dir)
    path = output_path(spark, data_dir, "customer_rfm_csv")
    write_csv(rfm, path)
    return read_csv(spark, path, rfm.schema)


# --- RFM ------------------------------------------------------------------------------


def snapshot_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_frame(_transactions(spark, data_dir))


def rfm_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rfm(spark, data_dir)


def rfm_metrics_by_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rfm(spark, data_dir, count_ids=True)


def attach_customer_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = _transactions(spark, data_dir)
    rfm = rfm_metrics(tx)
    return tx.select("transactionid", "customerid", "transactionstarttime", "value").join(rfm, "customerid", "left").select(
        "transactionid", "customerid", "transactionstarttime", "value", "recency", "frequency", "monetary"
    )


# --- segmentation ---------------------------------------------------------------------


def standardize_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    z, scaler = labels.standardize_customers(_rfm(spark, data_dir))
    # Kept so later customers can be placed in the same space.
    save_state(spark, scaler.to_state(), output_path(spark, data_dir, "customer_moments"))
    return z.select("customerid", "z_recency", "z_frequency", "z_monetary")


def cluster_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    clustered, model = labels.cluster_customers(_rfm(spark, data_dir))
    save_state(spark, model.to_state(), output_path(spark, data_dir, "cluster_model"))
    return clustered.select("customerid", "cluster")


def cluster_customers_reproducible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministic k-means (farthest-first start, 8 rounds), cluster 0 the high-risk one."""
    rfm = _rfm(spark, data_dir)
    z, _ = labels.standardize_customers(rfm)
    points = cut_lineage(z)
    feats = list(labels.Z_COLUMNS)
    centres = reproducible_centres(points, feats, k=3, rounds=8, order_key="z_recency", id_col="customerid")
    clustered = points.withColumn("cluster", nearest_centre(feats, centres))
    clustered, _ = renumber_by_risk(clustered)
    return clustered.select("customerid", "cluster", (F.col("cluster") == 0).cast("int").alias("is_high_risk"))


def cluster_customers_reproducible_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_customers_reproducible(spark, data_dir)


def assign_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = spark.read.parquet(table_path(data_dir, "scoring_inputs"))
    model = ClusterModel(list(RFM_COLUMNS), STANDIN_CENTRES)
    return model.assign(inputs).select("record_id", "cluster")


def cluster_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_profile(_standin_clusters(spark, data_dir))


def high_risk_cluster_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return high_risk_cluster(cluster_profile(_standin_clusters(spark, data_dir)))


def flag_high_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = _standin_clusters(spark, data_dir)
    risk = high_risk_cluster(cluster_profile(customers))
    # The high-risk cluster is a one-row frame, attached to every customer as a value.
    flagged = attach_row(customers, risk.withColumnRenamed("cluster", "_risk"))
    return flagged.select(
        "customerid", "cluster", F.coalesce((F.col("cluster") == F.col("_risk")), F.lit(False)).cast("int").alias("is_high_risk")
    )


def high_risk_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged = flag_high_risk_job(spark, data_dir)
    return flagged.where(F.col("is_high_risk") == 1).orderBy("customerid").limit(5).select("customerid")


def proxy_target_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer table of the proxy label; writes it and the labelled transactions."""
    result = labels.proxy_target(_transactions(spark, data_dir))
    customers = result.customers.select("customerid", "recency", "frequency", "monetary", "cluster", "is_high_risk")
    base = output_path(spark, data_dir, "proxy_target")
    customers.write.mode("overwrite").parquet(f"{base}/customers")
    result.labelled.write.mode("overwrite").parquet(f"{base}/labelled_transactions")
    labels.label_distribution(spark.read.parquet(f"{base}/labelled_transactions")).write.mode("overwrite").parquet(
        f"{base}/label_distribution"
    )
    return spark.read.parquet(f"{base}/customers")


def audit_label_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = _transactions(spark, data_dir)
    result = labels.proxy_target(tx)
    before = tx.agg(F.count(F.lit(1)).alias("rows_before"))
    after = result.labelled.agg(
        F.count(F.lit(1)).alias("rows_after"), F.count_if(F.col("is_high_risk").isNull()).alias("missing_labels")
    )
    return attach_row(before, after)


def label_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.label_distribution(labels.proxy_target(_transactions(spark, data_dir)).labelled)


def rfm_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, model, snap = labels.rfm_features(_transactions(spark, data_dir))
    state = model.to_state()
    state["snapshot"] = str(snap.first()["snapshot"])
    save_state(spark, state, output_path(spark, data_dir, "rfm_features_model"))
    return rows.select(
        "transactionid", "customerid", "transactionstarttime", "recency", "frequency", "monetary", "rfm_cluster", "is_high_risk"
    )


# --- ordered history and time -------------------------------------------------------------


def order_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = _transactions(spark, data_dir)
    return ordered_history(tx, category=None).select("transactionid", "customerid", "transactionstarttime", "position")


def days_since_last_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return behavioral_features(_transactions(spark, data_dir)).select(
        "transactionid", "customerid", "transactionstarttime", "days_since_last"
    )


def value_zscore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_zscores(_transactions(spark, data_dir)).select("transactionid", "customerid", "value", "value_zscore")


def category_change_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = _transactions(spark, data_dir)
    return ordered_history(tx).select(
        "transactionid", "customerid", "transactionstarttime", "productcategory", "category_change_count"
    )


def behavioral_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return behavioral_features(_transactions(spark, data_dir)).select(
        "transactionid", "customerid", "transactionstarttime", "days_since_last", "value_zscore", "category_change_count"
    )


def cyclical_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cyclical_time(_transactions(spark, data_dir)).select(
        "transactionid", "transactionstarttime", "hour_sin", "hour_cos", "weekday_sin"
    )


# --- profiling ------------------------------------------------------------------------


def summary_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.summary_statistics(_raw(spark, data_dir), NUMERIC_RAW_COLUMNS)


def approx_summary_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.summary_statistics(_raw(spark, data_dir), NUMERIC_RAW_COLUMNS, exact=False)


def missing_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.missing_values(_raw(spark, data_dir))


def category_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.category_counts(_raw(spark, data_dir), CATEGORICAL_RAW_COLUMNS)


def histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.histogram(_raw(spark, data_dir), "Amount", 50)


def density_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.density_curve(_raw(spark, data_dir), "Amount", 200, 50)


def correlation_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.correlation_pairs(_raw(spark, data_dir), NUMERIC_RAW_COLUMNS)


def box_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.box_statistics(_raw(spark, data_dir), "Amount")


def approx_box_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.box_statistics(_raw(spark, data_dir), "Amount", exact=False)


def preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.preview(_raw(spark, data_dir), "TransactionId")


def dataset_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.dataset_overview(_transactions(spark, data_dir))


def hourly_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.hourly_volume(_transactions(spark, data_dir))


def customer_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = profiling.customer_summary(_transactions(spark, data_dir))
    path = output_path(spark, data_dir, "customer_summary_csv")
    write_csv(summary, path)
    return read_csv(spark, path, summary.schema)


def _rfm_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.long_form(_rfm(spark, data_dir), RFM_COLUMNS, name="measure", value="v")


def rfm_summary_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.summary_statistics(_rfm(spark, data_dir), RFM_COLUMNS, name="measure")


def rfm_histograms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.histogram(_rfm_long(spark, data_dir), "v", 30, groups=["measure"], count_name="customers")


def cluster_scatter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = complete_rfm(_standin_clusters(spark, data_dir))
    return profiling.cluster_grid(customers, "cluster", bins=20)


def rfm_box_by_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = _transactions(spark, data_dir)
    rows = with_customer_rfm(tx, snapshot_frame(tx), count_ids=True)
    labels_rep = cluster_customers_reproducible(spark, data_dir).select("customerid", F.col("is_high_risk").alias("_lab"))
    labelled = rows.select("customerid", "recency", "frequency", "monetary").join(labels_rep, "customerid", "inner")
    long = profiling.long_form(labelled, RFM_COLUMNS, name="measure", value="v", keep=["_lab"])
    long = long.withColumnRenamed("_lab", "is_high_risk")
    return profiling.box_statistics(long, "v", groups=["measure", "is_high_risk"])


def feature_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = _transactions(spark, data_dir)
    rows = history_features(tx, snapshot=snapshot_frame(tx), count_ids=True)
    cols = ["recency", "frequency", "monetary", "days_since_last", "value_zscore"]
    return profiling.correlation_pairs(rows, cols)


# --- evaluation on stand-in scores -----------------------------------------------------


def standin_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a value and a 0/1 fraud flag, scored by value / (|value| + 10000).

    The fraud flag is the label; the scores are fixed formulas, so every
    evaluation figure can be checked exactly.
    """
    tx = _transactions(spark, data_dir)
    rows = tx.where(F.col("value").isNotNull() & F.col("fraudresult").isin(0, 1))
    return rows.select(
        F.col("fraudresult").cast("int").alias("label"),
        (F.col("value") / (F.abs("value") + 10000)).alias("score"),
        F.coalesce(F.abs("amount") / (F.abs("amount") + 10000), F.lit(0.0)).alias("amount_score"),
        (F.coalesce(F.col("pricingstrategy"), F.lit(0)) / 4.0).alias("pricing_score"),
    )


def classification_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.classification_metrics(standin_scored(spark, data_dir))


def roc_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_auc(standin_scored(spark, data_dir))


def roc_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_curve(standin_scored(spark, data_dir))


def confusion_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(standin_scored(spark, data_dir))


def model_leaderboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = standin_scored(spark, data_dir)
    models = F.array(
        F.struct(F.lit("value_ratio").alias("model"), F.lit(1).alias("position"), F.col("score").alias("s")),
        F.struct(F.lit("amount_ratio").alias("model"), F.lit(2).alias("position"), F.col("amount_score").alias("s")),
        F.struct(F.lit("pricing").alias("model"), F.lit(3).alias("position"), F.col("pricing_score").alias("s")),
    )
    long = s.select("label", F.inline(models)).withColumnRenamed("s", "score")
    return evaluation.model_leaderboard(long)


# --- feature matrix -----------------------------------------------------------------------


def standardize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = _transactions(spark, data_dir)
    rows = with_customer_rfm(tx, snapshot_frame(tx), count_ids=True)
    scaler = Standardizer.fit(rows, NUMERIC)
    save_state(spark, scaler.to_state(), output_path(spark, data_dir, "standardize_moments"))
    return rows.select("transactionid", "customerid", *[scaler.column(c).alias(f"num__{c}") for c in NUMERIC])


def one_hot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = _transactions(spark, data_dir)
    enc = OneHotModel.fit(tx, CATEGORICAL)
    save_state(spark, enc.to_state(), output_path(spark, data_dir, "one_hot_levels"))
    return enc.transform(tx).select("transactionid", "cat__productcategory", "cat__channelid")


def build_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature matrix; writes it (maps spread, with a header), its mapping and the fitted state."""
    tx = _transactions(spark, data_dir)
    fm = FeatureBuilder().fit(tx)
    # Computed once into the shared folder in compact form; written and returned from there.
    compact = stored(fm.transform(tx, maps=False), "feature-matrix")
    base = output_path(spark, data_dir, "features")
    fm.save(spark, f"{base}/state")
    write_feature_matrix(compact, fm, f"{base}/matrix", f"{base}/mapping")
    return fm.with_maps(compact)


def feature_mapping_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = _transactions(spark, data_dir)
    return feature_mapping(spark, FeatureBuilder().fit(tx))


def _written_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written feature matrix read back, its one-hot columns gathered into maps."""
    tx = _transactions(spark, data_dir)
    fm = FeatureBuilder().fit(tx)
    base = output_path(spark, data_dir, "features")
    compact = fm.transform(tx, maps=False)
    write_feature_matrix(compact, fm, f"{base}/matrix", f"{base}/mapping")
    with case_sensitive_names(spark):
        wide_schema = fm.spread(compact.limit(0)).schema
        # Stored inside the block, so later plans never see the spread names; without the map keys, which are the same on every row.
        gathered = fm.gather(read_csv(spark, f"{base}/matrix", wide_schema))
        values = stored(gathered.withColumns({c: F.map_values(c) for c in MAP_COLUMNS if c in gathered.columns}), "written-matrix")
    keys = {f"cat__{c}": F.array(*[F.lit(k) for k in fm.encoder.keys(c)]) for c in CATEGORICAL}
    return values.select(*[F.map_from_arrays(keys[c], c).alias(c) if c in keys else F.col(c) for c in values.columns])


def resolve_customer_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_customer_key(_written_matrix(spark, data_dir))


def rfm_from_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from custrisk.operators.rfm import rfm_from_features

    return rfm_from_features(resolve_customer_key(_matrix(spark, data_dir)))


def _matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = _transactions(spark, data_dir)
    return FeatureBuilder().fit(tx).transform(tx, maps=False)


def proxy_target_from_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = _transactions(spark, data_dir)
    fm = FeatureBuilder().fit(tx)
    matrix = stored(resolve_customer_key(fm.transform(tx, maps=False)), "feature-matrix")
    customers, labelled, _ = labels.label_from_features(matrix)
    base = output_path(spark, data_dir, "labelled_matrix")
    fm.with_maps(labelled).write.mode("overwrite").parquet(f"{base}/rows")
    labels.label_distribution(spark.read.parquet(f"{base}/rows")).write.mode("overwrite").parquet(f"{base}/label_distribution")
    return customers.select("customerid", "recency", "frequency", "monetary", "is_high_risk")


def eda_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All exploratory profiles of the raw export in long form: profile, item, figure and value.

    ``item`` names what a row of a profile is about (a column, a level, a bin); each profile is also
    written as a table of its own.
    """
    raw = _raw(spark, data_dir)
    parts = {
        "summary_statistics": (profiling.summary_statistics(raw, NUMERIC_RAW_COLUMNS), 1),
        "missing_values": (profiling.missing_values(raw), 1),
        "category_counts": (profiling.category_counts(raw, CATEGORICAL_RAW_COLUMNS), 2),
        "correlation_matrix": (profiling.correlation_pairs(raw, NUMERIC_RAW_COLUMNS), 2),
        "amount_histogram": (profiling.histogram(raw, "Amount", 50), 1),
        "amount_box_statistics": (profiling.box_statistics(raw, "Amount"), 0),
    }
    base = output_path(spark, data_dir, "eda_profile")
    long = []
    for name, (df, keys) in parts.items():
        df.write.mode("overwrite").parquet(f"{base}/{name}")
        table = spark.read.parquet(f"{base}/{name}")
        item = F.concat_ws(" / ", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in table.columns[:keys]])
        figures = [F.struct(F.lit(c).alias("figure"), F.col(c).cast("string").alias("value")) for c in table.columns[keys:]]
        long.append(table.select(F.lit(name).alias("profile"), item.alias("item"), F.inline(F.array(*figures))))
    return reduce(DataFrame.unionByName, long)
