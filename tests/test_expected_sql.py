"""Each fully determined job equals its expected SQL, run by DuckDB over the raw tables."""

import os

import pytest

from custrisk.plans import audits, expected_sql, jobs, scorecards, segments
from custrisk.streaming import jobs as streaming
from tests.compare import assert_same_rows, duckdb_rows

CASES = {
    "read_transactions": (jobs.read_transactions_job, expected_sql.READ_TRANSACTIONS_SQL),
    "normalize_columns": (jobs.normalize_columns_job, expected_sql.NORMALIZE_COLUMNS_SQL),
    "parse_timestamps": (jobs.parse_timestamps_job, expected_sql.PARSE_TIMESTAMPS_SQL),
    "write_table": (jobs.write_table_job, expected_sql.WRITE_TABLE_SQL),
    "snapshot_date": (jobs.snapshot_date_job, expected_sql.SNAPSHOT_DATE_SQL),
    "rfm_metrics": (jobs.rfm_metrics_job, expected_sql.RFM_METRICS_SQL),
    "rfm_metrics_by_ids": (jobs.rfm_metrics_by_ids_job, expected_sql.RFM_METRICS_BY_IDS_SQL),
    "stream_rfm_metrics": (streaming.stream_rfm_metrics_job, expected_sql.RFM_METRICS_SQL),
    "attach_customer_columns": (jobs.attach_customer_columns_job, expected_sql.ATTACH_CUSTOMER_COLUMNS_SQL),
    "standardize_customers": (jobs.standardize_customers_job, expected_sql.STANDARDIZE_CUSTOMERS_SQL),
    "assign_clusters": (jobs.assign_clusters_job, expected_sql.ASSIGN_CLUSTERS_SQL),
    "cluster_profile": (jobs.cluster_profile_job, expected_sql.CLUSTER_PROFILE_SQL),
    "high_risk_cluster": (jobs.high_risk_cluster_job, expected_sql.HIGH_RISK_CLUSTER_SQL),
    "flag_high_risk": (jobs.flag_high_risk_job, expected_sql.FLAG_HIGH_RISK_SQL),
    "high_risk_sample": (jobs.high_risk_sample_job, expected_sql.HIGH_RISK_SAMPLE_SQL),
    "audit_label_join": (jobs.audit_label_join_job, expected_sql.AUDIT_LABEL_JOIN_SQL),
    "order_history": (jobs.order_history_job, expected_sql.ORDER_HISTORY_SQL),
    "days_since_last": (jobs.days_since_last_job, expected_sql.DAYS_SINCE_LAST_SQL),
    "value_zscore": (jobs.value_zscore_job, expected_sql.VALUE_ZSCORE_SQL),
    "category_change_count": (jobs.category_change_count_job, expected_sql.CATEGORY_CHANGE_COUNT_SQL),
    "behavioral_features": (jobs.behavioral_features_job, expected_sql.BEHAVIORAL_FEATURES_SQL),
    "cyclical_time": (jobs.cyclical_time_job, expected_sql.CYCLICAL_TIME_SQL),
    "standardize": (jobs.standardize_job, expected_sql.STANDARDIZE_SQL),
    "summary_statistics": (jobs.summary_statistics_job, expected_sql.SUMMARY_STATISTICS_SQL),
    "missing_values": (jobs.missing_values_job, expected_sql.MISSING_VALUES_SQL),
    "category_counts": (jobs.category_counts_job, expected_sql.CATEGORY_COUNTS_SQL),
    "histogram": (jobs.histogram_job, expected_sql.HISTOGRAM_SQL),
    "density_curve": (jobs.density_curve_job, expected_sql.DENSITY_CURVE_SQL),
    "correlation_matrix": (jobs.correlation_matrix_job, expected_sql.CORRELATION_MATRIX_SQL),
    "box_statistics": (jobs.box_statistics_job, expected_sql.BOX_STATISTICS_SQL),
    "dataset_overview": (jobs.dataset_overview_job, expected_sql.DATASET_OVERVIEW_SQL),
    "hourly_volume": (jobs.hourly_volume_job, expected_sql.HOURLY_VOLUME_SQL),
    "customer_summary": (jobs.customer_summary_job, expected_sql.CUSTOMER_SUMMARY_SQL),
    "rfm_summary_statistics": (jobs.rfm_summary_statistics_job, expected_sql.RFM_SUMMARY_STATISTICS_SQL),
    "rfm_histograms": (jobs.rfm_histograms_job, expected_sql.RFM_HISTOGRAMS_SQL),
    "cluster_scatter": (jobs.cluster_scatter_job, expected_sql.CLUSTER_SCATTER_SQL),
    "feature_correlation": (jobs.feature_correlation_job, expected_sql.FEATURE_CORRELATION_SQL),
    "classification_metrics": (jobs.classification_metrics_job, expected_sql.CLASSIFICATION_METRICS_SQL),
    "roc_auc": (jobs.roc_auc_job, expected_sql.ROC_AUC_SQL),
    "roc_curve": (jobs.roc_curve_job, expected_sql.ROC_CURVE_SQL),
    "confusion_matrix": (jobs.confusion_matrix_job, expected_sql.CONFUSION_MATRIX_SQL),
    "model_leaderboard": (jobs.model_leaderboard_job, expected_sql.MODEL_LEADERBOARD_SQL),
    "cluster_customers_reproducible": (
        jobs.cluster_customers_reproducible_job,
        expected_sql.CLUSTER_CUSTOMERS_REPRODUCIBLE_SQL,
    ),
    "rfm_box_by_label": (jobs.rfm_box_by_label_job, expected_sql.RFM_BOX_BY_LABEL_SQL),
    "request_latency_profile": (audits.request_latency_profile_job, expected_sql.REQUEST_LATENCY_PROFILE_SQL),
    "clean_transactions": (audits.clean_transactions_job, expected_sql.CLEAN_TRANSACTIONS_SQL),
    "audit_scoring_inputs": (audits.audit_scoring_inputs_job, expected_sql.AUDIT_SCORING_INPUTS_SQL),
    "customer_risk_drift": (segments.customer_risk_drift_job, expected_sql.CUSTOMER_RISK_DRIFT_SQL),
    "backtest_risk_label": (segments.backtest_risk_label_job, expected_sql.BACKTEST_RISK_LABEL_SQL),
    "feature_drift_report": (scorecards.feature_drift_report_job, expected_sql.FEATURE_DRIFT_REPORT_SQL),
    "validate_score_requests": (streaming.validate_score_requests_job, expected_sql.VALIDATE_SCORE_REQUESTS_SQL),
}

FOLDERS = [f for f in os.environ.get("CUSTRISK_TEST_FOLDERS", "sf0.001,odd").split(",") if f]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    got = job(spark, data_dir).collect()
    _, want = duckdb_rows(data_dir, sql)
    # Sums of many doubles differ in the last bits between engines.
    assert_same_rows(got, want, rel=1e-6, abs_tol=1e-9)
