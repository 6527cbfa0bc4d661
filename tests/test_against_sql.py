"""Each deterministic job equals its oracle SQL run by DuckDB on the same tables.

Runs on the smallest scale and on the odd tables (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import os

import pytest

from cellar.plans import (
    chemistry, corrections, drift, ingest, modeling, operations, reports, samples, score_quality,
    score_review, wineries)
from conftest import assert_same_rows, duck_views

CASES = [
    (ingest.csv_scan, ingest.CSV_SCAN_SQL),
    (ingest.ingest_sample_files, ingest.INGEST_SAMPLE_FILES_SQL),
    (ingest.file_ingest_summary, ingest.FILE_INGEST_SUMMARY_SQL),
    (ingest.validate_samples, ingest.VALIDATE_SAMPLES_SQL),
    (reports.metrics_text_sink, reports.METRICS_TEXT_SINK_SQL),
    (reports.evaluation_report, reports.EVALUATION_REPORT_SQL),
    (drift.distribution_drift_test, drift.DISTRIBUTION_DRIFT_TEST_SQL),
    (samples.derive_label, samples.DERIVE_LABEL_SQL),
    (samples.row_count, samples.ROW_COUNT_SQL),
    (samples.class_distribution, samples.CLASS_DISTRIBUTION_SQL),
    (samples.dedup_samples, samples.DEDUP_SAMPLES_SQL),
    (samples.late_arrival_report, samples.LATE_ARRIVAL_REPORT_SQL),
    (samples.duplicate_delivery_report, samples.DUPLICATE_DELIVERY_REPORT_SQL),
    (samples.majority_class_baseline, samples.MAJORITY_CLASS_BASELINE_SQL),
    (samples.ordered_top_n, samples.ORDERED_TOP_N_SQL),
    (samples.incomplete_by_winery, samples.INCOMPLETE_BY_WINERY_SQL),
    (score_review.project_predictions, score_review.PROJECT_PREDICTIONS_SQL),
    (score_review.filter_correct, score_review.FILTER_CORRECT_SQL),
    (score_review.sample_predictions, score_review.SAMPLE_PREDICTIONS_SQL),
    (score_review.latest_score_per_sample, score_review.LATEST_SCORE_PER_SAMPLE_SQL),
    (score_review.low_confidence_scores, score_review.LOW_CONFIDENCE_SCORES_SQL),
    (score_review.top_misclassified, score_review.TOP_MISCLASSIFIED_SQL),
    (score_review.prediction_distribution_drift, score_review.PREDICTION_DISTRIBUTION_DRIFT_SQL),
    (score_review.calibration_bins, score_review.CALIBRATION_BINS_SQL),
    (score_review.log_loss_by_version, score_review.LOG_LOSS_BY_VERSION_SQL),
    (score_review.top2_accuracy, score_review.TOP2_ACCURACY_SQL),
    (score_quality.confusion_matrix, score_quality.CONFUSION_MATRIX_SQL),
    (score_quality.weighted_f1, score_quality.WEIGHTED_F1_SQL),
    (score_quality.accuracy, score_quality.ACCURACY_SQL),
    (score_quality.weighted_precision, score_quality.WEIGHTED_PRECISION_SQL),
    (score_quality.weighted_recall, score_quality.WEIGHTED_RECALL_SQL),
    (score_quality.class_metrics, score_quality.PER_CLASS_METRICS_SQL),
    (score_quality.correct_rate, score_quality.CORRECT_RATE_SQL),
    (score_quality.metrics_by_winery, score_quality.METRICS_BY_WINERY_SQL),
    (score_quality.metrics_by_color, score_quality.METRICS_BY_COLOR_SQL),
    (score_quality.model_monitoring_job, score_quality.DAILY_MODEL_METRICS_SQL),
    (score_quality.champion_challenger, score_quality.CHAMPION_CHALLENGER_SQL),
    (chemistry.feature_profile, chemistry.FEATURE_PROFILE_SQL),
    (chemistry.feature_correlation, chemistry.FEATURE_CORRELATION_SQL),
    (chemistry.class_feature_means, chemistry.CLASS_FEATURE_MEANS_SQL),
    (chemistry.outlier_samples, chemistry.OUTLIER_SAMPLES_SQL),
    (chemistry.feature_drift_monthly, chemistry.FEATURE_DRIFT_MONTHLY_SQL),
    (wineries.region_quality_rollup, wineries.REGION_QUALITY_ROLLUP_SQL),
    (wineries.winery_quality_summary, wineries.WINERY_QUALITY_SUMMARY_SQL),
    (wineries.quality_by_vintage, wineries.QUALITY_BY_VINTAGE_SQL),
    (wineries.lot_quality_ranking, wineries.LOT_QUALITY_RANKING_SQL),
    (corrections.apply_corrections, corrections.APPLY_CORRECTIONS_SQL),
    (corrections.sample_history, corrections.SAMPLE_HISTORY_SQL),
    (corrections.samples_as_of, corrections.SAMPLES_AS_OF_SQL),
    (corrections.orphan_corrections, corrections.ORPHAN_CORRECTIONS_SQL),
    (corrections.grade_change_after_correction, corrections.GRADE_CHANGE_AFTER_CORRECTION_SQL),
    (modeling.hash_fold_assign, modeling.HASH_FOLD_ASSIGN_SQL),
    (modeling.assemble_features, modeling.ASSEMBLE_FEATURES_SQL),
    (modeling.scaler_fit, modeling.SCALER_FIT_SQL),
    (modeling.scaler_transform, modeling.SCALER_TRANSFORM_SQL),
    (operations.scoring_latency, operations.SCORING_LATENCY_SQL),
    (operations.winery_grade_drift, operations.WINERY_GRADE_DRIFT_SQL),
]

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def duck():
    root = os.environ["TEST_DATA_DIR"]
    return {s: duck_views(os.path.join(root, s)) for s in SCALES}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, duck, scale, job, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, folder), duck[scale], sql)
