"""Compare each job expressible in SQL with its reference query, on tables with edge-case rows."""

import pytest

from loanlens.queries import (
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    loading,
    loading_sql,
    marts,
    marts_sql,
    policies,
    policies_sql,
    quality,
    quality_sql,
    stores,
    stores_sql,
    streams,
    streams_sql,
)
from tests.helpers import assert_same_table, run_sql

REFERENCE_SQL = {
    quality.raw_data_audit: quality_sql.RAW_DATA_AUDIT,
    quality.label_balance: quality_sql.LABEL_BALANCE,
    quality.most_missing_columns: quality_sql.MOST_MISSING_COLUMNS,
    quality.key_integrity_checks: quality_sql.KEY_INTEGRITY_CHECKS,
    quality.build_gate_checks: quality_sql.BUILD_GATE_CHECKS,
    quality.orphan_history_keys: quality_sql.ORPHAN_HISTORY_KEYS,
    quality.history_duplicate_keys: quality_sql.HISTORY_DUPLICATE_KEYS,
    quality.matrix_missingness: quality_sql.MATRIX_MISSINGNESS,
    quality.model_frame_checks: quality_sql.MODEL_FRAME_CHECKS,
    quality.score_checks: quality_sql.SCORE_CHECKS,
    loading.raw_load_report: loading_sql.RAW_LOAD_REPORT,
    loading.dictionary_ingest: loading_sql.COLUMN_DESCRIPTIONS,
    loading.delivery_file_summary: loading_sql.DELIVERY_FILE_SUMMARY,
    loading.delivery_type_inference: loading_sql.DELIVERY_TYPE_INFERENCE,
    loading.delivery_typed_load: loading_sql.DELIVERY_TYPED_LOAD,
    loading.bureau_delivery_upsert: loading_sql.BUREAU_DELIVERY_UPSERT,
    loading.bureau_features_refresh: loading_sql.BUREAU_FEATURES_REFRESH,
    stores.prediction_store: stores_sql.PREDICTION_STORE,
    stores.submission_export: stores_sql.SUBMISSION_EXPORT,
    stores.reuse_out_of_fold_scores: stores_sql.REUSE_OUT_OF_FOLD_SCORES,
    marts.applications_union: marts_sql.APPLICATIONS_UNION,
    marts.bureau_balance_rollup: marts_sql.BUREAU_BALANCE_ROLLUP,
    marts.bureau_accounts_enriched: marts_sql.BUREAU_ACCOUNTS_ENRICHED,
    marts.bureau_features: marts_sql.BUREAU_FEATURES,
    marts.previous_application_features: marts_sql.PREVIOUS_APPLICATION_FEATURES,
    marts.pos_cash_features: marts_sql.POS_CASH_FEATURES,
    marts.credit_card_features: marts_sql.CREDIT_CARD_FEATURES,
    marts.installment_features: marts_sql.INSTALLMENT_FEATURES,
    marts.payment_gaps: marts_sql.PAYMENT_GAPS,
    marts.arrears_timeline_features: marts_sql.ARREARS_TIMELINE_FEATURES,
    marts.feature_matrix: marts_sql.FEATURE_MATRIX,
    marts.bucketed_feature_matrix: marts_sql.FEATURE_MATRIX,
    features.clean_features: features_sql.CLEAN_FEATURES,
    features.numeric_preparation_fit: features_sql.NUMERIC_PREPARATION_FIT,
    features.scaled_numeric_features: features_sql.SCALED_NUMERIC_FEATURES,
    features.one_hot_encoding: features_sql.ONE_HOT_ENCODING,
    features.ordinal_encoding: features_sql.ORDINAL_ENCODING,
    features.segment_bad_rates: features_sql.SEGMENT_BAD_RATES,
    features.feature_auc_screen: features_sql.FEATURE_AUC_SCREEN,
    features.feature_correlations: features_sql.FEATURE_CORRELATIONS,
    features.feature_stability_report: features_sql.FEATURE_STABILITY,
    evaluation.risk_ranking: evaluation_sql.RISK_RANKING,
    evaluation.score_metrics: evaluation_sql.SCORE_METRICS,
    evaluation.confusion_metrics: evaluation_sql.CONFUSION_METRICS,
    evaluation.risk_deciles: evaluation_sql.RISK_DECILES,
    evaluation.score_curves: evaluation_sql.SCORE_CURVES,
    evaluation.shared_cohort_check: evaluation_sql.SHARED_COHORT_CHECK,
    evaluation.aligned_predictions: evaluation_sql.ALIGNED_PREDICTIONS,
    evaluation.model_leaderboard: evaluation_sql.MODEL_LEADERBOARD,
    evaluation.auc_gain_intervals: evaluation_sql.AUC_GAIN_INTERVALS,
    policies.threshold_policy: policies_sql.THRESHOLD_POLICY,
    policies.capacity_policy: policies_sql.CAPACITY_POLICY,
    policies.best_capacity: policies_sql.BEST_CAPACITY,
    policies.policy_sensitivity: policies_sql.POLICY_SENSITIVITY,
    policies.three_band_policy: policies_sql.THREE_BAND_POLICY,
    policies.risk_band_profile: policies_sql.RISK_BAND_PROFILE,
    policies.applicant_decisions: policies_sql.APPLICANT_DECISIONS,
    policies.arrears_rule_policy: policies_sql.ARREARS_RULE_POLICY,
    policies.policy_swap_sets: policies_sql.POLICY_SWAP_SETS,
    policies.fairness_review: policies_sql.FAIRNESS_REVIEW,
    exploration.worst_pos_arrears: exploration_sql.WORST_POS_ARREARS,
    exploration.training_preview: exploration_sql.TRAINING_PREVIEW,
    exploration.applicant_lookup: exploration_sql.APPLICANT_LOOKUP,
    exploration.applicant_pos_history: exploration_sql.APPLICANT_POS_HISTORY,
    exploration.applicant_timeline: exploration_sql.APPLICANT_TIMELINE,
    streams.stream_installment_features: marts_sql.INSTALLMENT_FEATURES,
    streams.stream_bureau_arrears: streams_sql.BUREAU_ARREARS,
    streams.stream_delivery_ingest: streams_sql.DAILY_LOAD_STATISTICS,
    streams.stream_threshold_monitor: streams_sql.FIXED_THRESHOLD_POLICY,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, awkward_dir, job):
    expected = run_sql(REFERENCE_SQL[job], awkward_dir)
    assert expected.num_rows
    assert_same_table(job(spark, awkward_dir).toArrow(), expected)
