"""Jobs compared with independent DuckDB statements over the same landed tables."""

from __future__ import annotations

import pytest

from kilowave.plans import eval_jobs, jobs, panel_jobs, sql, store_jobs
from oracle import assert_same, duck

CASES = {
    "observations": (jobs.ingest_feed_files, sql.OBSERVATIONS_SQL),
    "hourly_panel": (jobs.build_hourly_panel, sql.HOURLY_PANEL_SQL),
    "persistence_report": (jobs.persistence_report, sql.PERSISTENCE_REPORT_SQL),
    "clean_panel": (jobs.clean_panel, sql.CLEAN_PANEL_SQL),
    "last_timestamp": (store_jobs.last_timestamp, sql.LAST_TIMESTAMP_SQL),
    "scan_series": (store_jobs.scan_series, sql.SCAN_SERIES_SQL),
    "sanitize_nonfinite": (store_jobs.sanitize_nonfinite, sql.SANITIZE_NONFINITE_SQL),
    "fetch_report": (store_jobs.fetch_report, sql.FETCH_REPORT_SQL),
    "tuning_history": (eval_jobs.tuning_history, sql.TUNING_HISTORY_SQL),
    "best_trial": (eval_jobs.best_trial, sql.BEST_TRIAL_SQL),
    "model_catalog": (store_jobs.model_catalog, sql.MODEL_CATALOG_SQL),
    "infer_frequency": (panel_jobs.infer_frequency, sql.INFER_FREQUENCY_SQL),
    "coverage": (panel_jobs.coverage, sql.COVERAGE_SQL),
    "missing_ranges": (panel_jobs.missing_ranges, sql.MISSING_RANGES_SQL),
    "data_freshness": (panel_jobs.data_freshness, sql.DATA_FRESHNESS_SQL),
    "calendar_parts": (panel_jobs.calendar_parts, sql.CALENDAR_PARTS_SQL),
    "holiday_flags": (panel_jobs.holiday_flags, sql.HOLIDAY_FLAGS_SQL),
    "lag_features": (panel_jobs.lag_features, sql.LAG_FEATURES_SQL),
    "split_summary": (panel_jobs.split_summary, sql.SPLIT_SUMMARY_SQL),
    "interpolate_linear": (panel_jobs.interpolate_linear, sql.INTERPOLATE_LINEAR_SQL),
    "outliers_iqr": (panel_jobs.outliers_iqr, sql.OUTLIERS_IQR_SQL),
    "cv_folds_fixed": (panel_jobs.cv_folds_fixed, sql.CV_FOLDS_FIXED_SQL),
    "cv_folds_equal": (panel_jobs.cv_folds_equal, sql.CV_FOLDS_EQUAL_SQL),
    "residual_table": (eval_jobs.residual_table, sql.RESIDUAL_TABLE_SQL),
    "forecast_metrics": (eval_jobs.forecast_metrics, sql.FORECAST_METRICS_SQL),
    "error_by_hour": (eval_jobs.error_by_hour, sql.ERROR_BY_HOUR_SQL),
    "prediction_profile": (eval_jobs.prediction_profile, sql.PREDICTION_PROFILE_SQL),
    "describe_columns": (panel_jobs.describe_columns, sql.DESCRIBE_COLUMNS_SQL),
    "lag_alignment_audit": (panel_jobs.lag_alignment_audit, sql.LAG_ALIGNMENT_AUDIT_SQL),
    "localize_time": (store_jobs.localize_time, sql.LOCALIZE_TIME_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, scale, name):
    job, statement = CASES[name]
    folder = f"{data_root}/{scale}"
    df = job(spark, folder)
    cols = [c for c in df.columns if c != "params"]
    assert_same(df, duck(folder, statement), cols)
