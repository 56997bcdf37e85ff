"""Profiles, reports and rule-score evaluation against their SQL statements."""

import pytest

from ledgerlens.plans import equivalent_sql as sql
from ledgerlens.plans import jobs
from tests.helpers import assert_same_rows, duckdb_frame

CASES = [
    ("raw_profile_shape", sql.RAW_PROFILE_SHAPE),
    ("raw_column_profile", sql.RAW_COLUMN_PROFILE),
    ("raw_type_value_counts", sql.RAW_TYPE_VALUE_COUNTS),
    ("raw_fraud_value_counts", sql.RAW_FRAUD_VALUE_COUNTS),
    ("mart_class_balance", sql.MART_CLASS_BALANCE),
    ("unaccepted_type_values", sql.UNACCEPTED_TYPE_VALUES),
    ("unaccepted_fraud_values", sql.UNACCEPTED_FRAUD_VALUES),
    ("run_data_tests", sql.DATA_TESTS),
    ("reconcile_mart_totals", sql.RECONCILE_MART_TOTALS),
    ("report_transaction_overview", sql.REPORT_TRANSACTION_OVERVIEW),
    ("report_fraud_analysis", sql.REPORT_FRAUD_ANALYSIS),
    ("report_customer_intelligence", sql.REPORT_CUSTOMER_INTELLIGENCE),
    ("hourly_volume", sql.HOURLY_VOLUME),
    ("daily_fraud_trend", sql.DAILY_FRAUD_TREND),
    ("sender_daily_activity", sql.SENDER_DAILY_ACTIVITY),
    ("top_senders_by_spend", sql.TOP_SENDERS_BY_SPEND),
    ("top_fraud_receivers", sql.TOP_FRAUD_RECEIVERS),
    ("flagged_vs_fraud_crosstab", sql.FLAGGED_VS_FRAUD_CROSSTAB),
    ("late_arrival_report", sql.LATE_ARRIVAL_REPORT),
    ("repeated_deliveries", sql.REPEATED_DELIVERIES),
    ("sender_velocity_alerts", sql.SENDER_VELOCITY_ALERTS),
    ("account_drain_report", sql.ACCOUNT_DRAIN_REPORT),
    ("sender_history_features", sql.SENDER_HISTORY),
    ("transfer_cash_out_trace", sql.CASH_OUTS_AFTER_TRANSFERS),
    ("customer_segment_history", sql.CUSTOMER_SEGMENT_HISTORY),
    ("fraud_label_maturity", sql.FRAUD_LABEL_MATURITY),
    ("find_fraud_rules", sql.FIND_FRAUD_RULES),
    ("unify_payment_sources", sql.UNIFY_PAYMENT_SOURCES),
    ("confusion_matrix_fixed_score", sql.CONFUSION_MATRIX_FIXED_SCORE),
    ("classification_report_fixed_score", sql.CLASSIFICATION_REPORT_FIXED_SCORE),
    ("roc_auc_fixed_score", sql.ROC_AUC_FIXED_SCORE),
    ("risk_bands_fixed_score", sql.RISK_BANDS_FIXED_SCORE),
    ("risk_distribution_fixed_score", sql.RISK_DISTRIBUTION_FIXED_SCORE),
    ("report_model_performance_fixed_score", sql.REPORT_MODEL_PERFORMANCE_FIXED_SCORE),
]


@pytest.mark.parametrize("name,statement", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, test_data_root, name, statement, folder):
    data_dir = f"{test_data_root}/{folder}"
    got = getattr(jobs, name)(spark, data_dir)
    assert_same_rows(got, duckdb_frame(data_dir, statement))
