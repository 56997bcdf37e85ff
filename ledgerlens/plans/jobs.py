"""Job entry points: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.
Jobs that must store something (tables, models, stream state) put it under
the session's shared store folder, kept apart per input folder.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import config
from ledgerlens.functions import risk
from ledgerlens.operators import (dashboard, drift, evaluation, history, labels, profiling, quality,
                                  reports, rings, rules, sketches)
from ledgerlens.operators import customers as customers_ops
from ledgerlens.operators import features as features_ops
from ledgerlens.operators import mart as mart_ops
from ledgerlens.operators import payments as payment_ops
from ledgerlens.ml import encoding, explain, split
from ledgerlens.plans import backtest, next_model
from ledgerlens.plans.incremental import IncrementalMart, merge_profiles_after_cut
from ledgerlens.plans.model_run import FraudModelRun
from ledgerlens.plans.stored_profiles import StoredProfiles
from ledgerlens.plans.warehouse import STAGING_COLUMNS, PaymentWarehouse
from ledgerlens.sources import csv_files, csv_lines, tables


def dedupe_raw_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per transaction id: its earliest delivery, as stored."""
    return PaymentWarehouse(spark, data_dir).payments


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid payments with business names and cents."""
    return PaymentWarehouse(spark, data_dir).staged


def rejected_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments staging drops, with the reason."""
    return PaymentWarehouse(spark, data_dir).rejected


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged payments with the seven fraud signals."""
    return PaymentWarehouse(spark, data_dir).features


def customer_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One behaviour profile per sender."""
    return PaymentWarehouse(spark, data_dir).profiles


def build_transaction_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stored mart in full, publish its views and run the data tests."""
    return PaymentWarehouse(spark, data_dir).publish_mart()


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart, then run the ten data tests on the published tables."""
    wh = PaymentWarehouse(spark, data_dir)
    wh.publish_mart(run_tests=False)
    return quality.run_data_tests({
        "stg_transactions": spark.table("stg_transactions"),
        "int_transaction_features": spark.table("int_transaction_features"),
        "mart_transactions": spark.table("mart_transactions"),
    })


def null_sender_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged payments whose sender is missing: the failing rows of its not-null test."""
    staged = PaymentWarehouse(spark, data_dir).staged
    return quality.check_not_null(staged, "sender_id").select("txn_id", *STAGING_COLUMNS)


def first_n_payments(spark: SparkSession, data_dir: str, n: int = 100000) -> DataFrame:
    """The n payments with the smallest transaction id."""
    return payment_ops.first_n_payments(PaymentWarehouse(spark, data_dir).payments, n)


# ---------------------------------------------------------------- profiles


def raw_profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the raw table, every delivery counted."""
    return profiling.profile_shape(tables.raw_payments(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw column's type and missing values, NaN counted as missing."""
    return profiling.profile_columns(tables.raw_payments(spark, data_dir))


def raw_type_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each raw transaction type value, compared exactly."""
    return profiling.value_counts(tables.raw_payments(spark, data_dir), "type")


def raw_fraud_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each raw fraud label value."""
    return profiling.value_counts(tables.raw_payments(spark, data_dir), "isfraud")


def mart_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label sum, legitimate rows, all rows and unlabelled rows of the mart."""
    return profiling.class_balance(PaymentWarehouse(spark, data_dir).mart)


def unaccepted_type_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged type values outside the accepted type table, with row counts."""
    staged = PaymentWarehouse(spark, data_dir).staged
    accepted = tables.payment_types(spark, data_dir).select(
        F.col("type_code").alias("transaction_type"))
    bad = staged.where(F.col("transaction_type").isNotNull()).join(
        F.broadcast(accepted), "transaction_type", "left_anti")
    return profiling.value_counts(bad, "transaction_type")


def unaccepted_fraud_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged fraud labels other than 0 and 1, with row counts."""
    staged = PaymentWarehouse(spark, data_dir).staged
    return quality.check_accepted_values(staged, "is_fraud", config.ACCEPTED_LABELS).select(
        "value", F.col("n").cast("bigint"))


def reconcile_mart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and money totals from deliveries through staging, profiles and mart.

    Each table contributes its totals as (name, count, money) rows; one small
    aggregate turns the rows into the single result row. The mart is counted as
    it is stored, so rows lost there show; it is built if deliveries came after it.
    """
    wh = PaymentWarehouse(spark, data_dir)
    stored_mart = wh.current_mart()

    def totals(df: DataFrame, measures: dict) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(name).alias("name"),
                                   (c if kind == "n" else F.lit(None)).cast("bigint").alias("n"),
                                   (c if kind == "money" else F.lit(None))
                                   .cast("decimal(28,2)").alias("money"))
                          for name, (kind, c) in measures.items()])
        return df.agg(cells.alias("cells")).select(F.inline("cells"))

    rows = (totals(wh.raw, {"n_deliveries": ("n", F.count(F.lit(1)))})
            .unionByName(totals(wh.payments, {
                "n_payments": ("n", F.count(F.lit(1))),
                "n_rejected": ("n", F.count_if(~payment_ops.valid_amount(F.col("amount"))))}))
            .unionByName(totals(wh.staged, {
                "n_staged": ("n", F.count(F.lit(1))),
                "staged_amount": ("money", F.coalesce(F.sum("amount"), F.lit(0)))}))
            .unionByName(totals(stored_mart, {"n_mart": ("n", F.count(F.lit(1)))}))
            .unionByName(totals(wh.profiles, {
                "n_customers": ("n", F.count(F.lit(1))),
                "sum_customer_transactions": ("n", F.coalesce(F.sum("total_transactions"),
                                                              F.lit(0))),
                "customer_spend": ("money", F.coalesce(F.sum("total_spend"), F.lit(0)))})))
    counts = ["n_deliveries", "n_payments", "n_rejected", "n_staged", "n_mart", "n_customers",
              "sum_customer_transactions"]
    one = rows.agg(*[F.max(F.when(F.col("name") == n, F.col("n"))).alias(n) for n in counts],
                   *[F.max(F.when(F.col("name") == n, F.col("money"))).alias(n)
                     for n in ("staged_amount", "customer_spend")])
    agree = ((F.col("n_staged") == F.col("n_payments") - F.col("n_rejected"))
             & (F.col("n_mart") == F.col("n_staged"))
             & (F.col("sum_customer_transactions") == F.col("n_staged"))
             & (F.col("customer_spend") == F.col("staged_amount")))
    return one.select(*counts, "staged_amount", "customer_spend", agree.alias("all_agree"))


# ---------------------------------------------------------------- reports


def report_transaction_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total and mean amount and frauds by type and time of day."""
    return reports.transaction_overview(PaymentWarehouse(spark, data_dir).mart)


def report_fraud_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud count, rate and amount by type, zero closing balance and amount category."""
    return reports.fraud_analysis(PaymentWarehouse(spark, data_dir).mart)


def report_customer_intelligence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, transactions, spend and fraud rate per value segment."""
    return reports.customer_intelligence(PaymentWarehouse(spark, data_dir).profiles)


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction volume per hour value."""
    return reports.hourly_volume(PaymentWarehouse(spark, data_dir).staged)


def daily_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily transactions, frauds, fraud rate and fraud amount."""
    return reports.daily_fraud_trend(PaymentWarehouse(spark, data_dir).staged)


def sender_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender and day: transactions, money, frauds and active hours."""
    return reports.sender_daily_activity(PaymentWarehouse(spark, data_dir).staged)


def top_senders_by_spend(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k senders with the largest total spend."""
    return reports.top_senders_by_spend(PaymentWarehouse(spark, data_dir).profiles, k)


def customer_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each sender entered each value segment, stored as a table."""
    wh = PaymentWarehouse(spark, data_dir)
    return wh.store.publish(history.segment_history(wh.staged), "customer_segment_history")


def top_fraud_receivers(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The k receivers of the most fraudulent payments."""
    return reports.top_fraud_receivers(PaymentWarehouse(spark, data_dir).staged, k)


def flagged_vs_fraud_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of the legacy rule flag with the fraud label."""
    return reports.flagged_vs_fraud(PaymentWarehouse(spark, data_dir).staged)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries per lateness band after their event hour."""
    return reports.late_arrivals(tables.raw_payments(spark, data_dir))


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions delivered more than once."""
    return reports.repeated_deliveries(tables.raw_payments(spark, data_dir))


# ---------------------------------------------------------------- fixed rule score


def _rule_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    m = PaymentWarehouse(spark, data_dir).mart
    score = risk.fixed_rule_score(F.col("sender_balance_zero"), F.col("transaction_type"),
                                  F.col("balance_mismatch"), F.col("amount"))
    return (m.withColumn("fraud_probability", score)
             .withColumn("predicted_fraud", risk.predicted_class(F.col("fraud_probability")))
             .withColumn("risk_category", risk.risk_category(F.col("fraud_probability"))))


def confusion_matrix_fixed_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of the stand-in rule score on the mart."""
    return evaluation.confusion_matrix(_rule_scored(spark, data_dir), "is_fraud")


def classification_report_fixed_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class report of the stand-in rule score."""
    return evaluation.classification_report(_rule_scored(spark, data_dir), "is_fraud")


def roc_auc_fixed_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC-AUC of the stand-in rule score."""
    return evaluation.roc_auc(_rule_scored(spark, data_dir), "is_fraud")


def risk_bands_fixed_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability, predicted class and risk band per mart row, from the rule score."""
    return _rule_scored(spark, data_dir).select(
        "txn_id", "fraud_probability", "predicted_fraud", "risk_category")


def risk_distribution_fixed_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart rows per risk band of the rule score."""
    return evaluation.risk_distribution(_rule_scored(spark, data_dir))


def report_model_performance_fixed_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, actual and predicted frauds per risk band of the rule score."""
    return evaluation.model_performance_by_band(_rule_scored(spark, data_dir))


# ---------------------------------------------------------------- label decisions


def _corrected_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = PaymentWarehouse(spark, data_dir)
    decided = labels.decisions(tables.label_updates(spark, data_dir),
                               labels.known_payment_ids(wh.raw))
    return labels.apply_label_updates(wh.payments, labels.winning_decisions(decided))


def apply_fraud_label_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment with the label of its latest decision, else its delivered label.

    The corrected labels are stored as a table keyed by ``txn_id``; a rerun
    with the same decisions writes the same table.
    """
    wh = PaymentWarehouse(spark, data_dir)
    corrected = wh.store.publish(_corrected_labels(spark, data_dir).select(
        "txn_id", "isfraud", "label_origin", "update_id", "decided_at", "n_decisions"),
        "payment_labels")
    # The payments table keyed by txn_id, with each corrected label in place.
    wh.store.publish(labels.relabel_payments(wh.payments, corrected), "payments_corrected")
    return corrected


def label_update_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of problems in the decision feed."""
    raw = tables.raw_payments(spark, data_dir)
    return labels.audit_updates(tables.label_updates(spark, data_dir),
                                labels.known_payment_ids(raw))


def label_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments whose fraud label a decision changed."""
    return labels.label_change_log(_corrected_labels(spark, data_dir))


def relabelled_warehouse(spark: SparkSession, data_dir: str) -> PaymentWarehouse:
    """The payment tables rebuilt with corrected fraud labels."""
    wh = PaymentWarehouse(spark, data_dir)
    relabelled = labels.relabel_payments(wh.payments, _corrected_labels(spark, data_dir))
    return PaymentWarehouse(spark, data_dir, payments=relabelled)


def mart_with_updated_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart rebuilt with corrected labels, stored as its own table."""
    return relabelled_warehouse(spark, data_dir).publish_mart(
        "mart_with_updated_labels", run_tests=False)


def fraud_label_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each week's fraud was known after how many days."""
    payments = PaymentWarehouse(spark, data_dir).payments
    return labels.label_maturity(payment_ops.stage_payments(payments, ("txn_id", "received_at")),
                                 tables.label_updates(spark, data_dir))


# ---------------------------------------------------------------- CSV exports


def _classified_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lines.classify_lines(tables.csv_lines(spark, data_dir))


def ingest_csv_exports(spark: SparkSession, data_dir: str,
                       lines: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Load the export files: store the typed rows and the quarantined lines.

    ``lines`` are the files' lines, by default those of the line table in ``data_dir``.

    Both tables are written as new versions that become current only when
    complete, so a stopped run leaves the previous load in place and a rerun
    never doubles rows. Returns (loaded, quarantined) as stored.
    """
    wh = PaymentWarehouse(spark, data_dir)
    # Classify every line once; both outputs read the stored classification.
    classified = _classified_csv(spark, data_dir) if lines is None else csv_lines.classify_lines(lines)
    classified = wh.store.publish(classified, "csv_classified_lines")
    loaded = wh.store.publish(csv_lines.loaded_rows(classified), "raw_transactions")
    quarantined = wh.store.publish(csv_lines.quarantined_lines(classified), "csv_quarantine")
    # The load's profile: shape, per-column types and missing values, and the
    # label and type frequencies.
    body = loaded.drop("file_name", "line_no")
    wh.store.publish(profiling.profile_columns(body, with_row_count=True), "csv_load_profile")
    wh.store.publish(profiling.value_counts(body, "isfraud"), "csv_load_label_counts")
    wh.store.publish(profiling.value_counts(body, "type"), "csv_load_type_counts")
    return loaded, quarantined


def ingest_payment_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed raw payment rows from the export files, keyed by file and line."""
    loaded, _ = ingest_csv_exports(spark, data_dir)
    return loaded


def load_export_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed raw payment rows from the real CSV files below ``landing_dir``, keyed by file and line.

    The raw table of that folder is replaced, and lines that cannot be loaded are set aside.
    """
    loaded, _ = ingest_csv_exports(
        spark, landing_dir, csv_files.read_export_lines(spark, landing_dir, base=landing_dir))
    return loaded


def csv_quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines that cannot be loaded, with the reason."""
    return csv_lines.quarantined_lines(_classified_csv(spark, data_dir))


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One validation row per export file."""
    return csv_lines.file_validation(_classified_csv(spark, data_dir))


def csv_ingest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and missing values per column of the loaded export rows."""
    loaded = csv_lines.loaded_rows(_classified_csv(spark, data_dir)).drop("file_name", "line_no")
    return profiling.profile_columns(loaded, with_row_count=True)


def csv_to_mart_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export files to mart: ingest, stage, features, profiles, mart; stored and tested.

    Rows are keyed by file and line. There is no deduplication: a payment
    exported twice counts twice, in the mart and in its sender's profile.
    """
    wh = PaymentWarehouse(spark, data_dir)
    loaded, _ = ingest_csv_exports(spark, data_dir)
    keys = ("file_name", "line_no")
    feats = wh.store.publish(
        features_ops.add_transaction_features(payment_ops.stage_payments(loaded, keys)),
        "csv_mart_features")
    profiles = customers_ops.customer_aggregates(feats)
    stored = wh.store.publish(mart_ops.build_mart(feats, profiles, keys), "csv_mart_transactions")
    results = quality.run_data_tests({
        "stg_transactions": feats, "int_transaction_features": feats,
        "mart_transactions": stored})
    wh.store.publish(results, "csv_mart_data_tests")
    return stored


def unify_payment_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery feed and export files as one payments table, each transaction once.

    Stores the payments and rebuilds features, profiles and mart from them, each
    as a table of its own beside those of the feed.
    """
    wh = PaymentWarehouse(spark, data_dir)
    loaded, _ = ingest_csv_exports(spark, data_dir)
    unified = wh.store.publish(payment_ops.unify_sources(wh.payments, loaded), "unified_payments")
    keys = ("payment_ref",)
    feats = wh.store.publish(features_ops.add_transaction_features(
        payment_ops.stage_payments(unified, keys)), "unified_features")
    profiles = wh.store.publish(customers_ops.customer_aggregates(feats), "unified_profiles")
    wh.store.publish(mart_ops.build_mart(feats, profiles, keys), "unified_mart")
    return unified


# ---------------------------------------------------------------- model


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer code of each category value the model uses, fitted on all mart rows."""
    return encoding.category_codes(PaymentWarehouse(spark, data_dir).mart)


def encoded_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13 model features in order, plus the label, one row per mart row."""
    return _encoded(spark, data_dir)


def _encoded(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    # The signals carry all that the model reads, so the profiles need no join; the
    # codes are stored, so each of the three columns reads them instead of the payments.
    wh = PaymentWarehouse(spark, data_dir)
    codes = wh.store.publish(encoding.category_codes(wh.features), "category_codes")
    return encoding.encode_features(wh.features, codes, keep=keep)


def feature_drift_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model feature's distribution has moved from the first week."""
    return drift.feature_drift(_encoded(spark, data_dir, keep=("transaction_hour",)))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 split of the labelled mart rows with exact per-class quotas, seed 42."""
    return split.stratified_split(PaymentWarehouse(spark, data_dir).mart)


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights over the training rows."""
    return split.class_weights(split.stratified_split(PaymentWarehouse(spark, data_dir).mart))


def train_logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted logistic baseline: test-row probabilities and predictions."""
    return FraudModelRun(spark, data_dir).logistic_test_scores()


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced 100-tree forest, saved for later scoring: test-row predictions."""
    return FraudModelRun(spark, data_dir).forest_test_scores()


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both models on the same test rows: precision, recall, F1, accuracy, ROC-AUC."""
    run = FraudModelRun(spark, data_dir)
    run.ensure_models()
    return run.compare()


def backtest_forest_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest refitted before each week on what was known by then, judged on that week."""
    return backtest.backtest_by_week(spark, PaymentWarehouse(spark, data_dir).payments,
                                     tables.label_updates(spark, data_dir))


def next_model_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversampled and boosted candidates against the forest, with tuned thresholds; saves the best."""
    return next_model.compare_candidates(FraudModelRun(spark, data_dir))


def precision_recall_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a lower fraud threshold gains in recall and costs in precision, on the test rows."""
    return evaluation.threshold_report(FraudModelRun(spark, data_dir).forest_test_scores())


def calibrate_fraud_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's test scores turned into probabilities that match observed fraud rates."""
    return FraudModelRun(spark, data_dir).calibrated_test_scores()


def find_fraud_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of signals that catch the most fraud with the fewest false alarms."""
    return rules.fraud_rules(PaymentWarehouse(spark, data_dir).features)


def holdout_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual versus predicted counts of the forest on the test rows."""
    return evaluation.confusion_matrix(FraudModelRun(spark, data_dir).forest_test_scores())


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test row and feature: path-dependent tree contribution to the fraud probability."""
    return FraudModelRun(spark, data_dir).shap_values()


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by mean absolute contribution over the test rows."""
    return explain.importance(FraudModelRun(spark, data_dir).shap_values())


def report_flag_reasons(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For each test row the forest flags, the k features that pushed its score up most."""
    run = FraudModelRun(spark, data_dir)
    flagged = run.forest_test_scores().where(F.col("predicted_fraud") == 1).select(
        "txn_id", "fraud_probability")
    shap = run.shap_values().join(flagged, "txn_id", "left_semi")
    return explain.top_reasons(shap, k).join(flagged, "txn_id").select(
        "txn_id", "rank", "feature", "shap_value", "feature_value", "fraud_probability")


def train_score_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model job end to end; writes and returns the predictions table.

    Encodes, splits, fits both models (or loads them if this input was
    already fitted), stores the evaluation, confusion matrix and
    contributions, saves the forest, then scores every mart row.
    """
    run = FraudModelRun(spark, data_dir)
    run.ensure_models()
    wh = run.warehouse
    wh.store.publish(run.compare(), "model_comparison")
    reports_by_model = [
        evaluation.classification_report(scores).withColumn("model", F.lit(name))
        for name, scores in (("logistic", run.logistic_test_scores()),
                             ("forest", run.forest_test_scores()))]
    wh.store.publish(reports_by_model[0].unionByName(reports_by_model[1]),
                     "model_classification_reports")
    wh.store.publish(evaluation.confusion_matrix(run.forest_test_scores()),
                     "forest_confusion_matrix")
    wh.store.publish(explain.importance(run.shap_values()), "shap_importance")
    return run.publish_predictions(run.predictions())


def _written_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predictions table, brought up to date if payments have changed since."""
    run = FraudModelRun(spark, data_dir)
    if run.current_predictions() is None:
        if run.warehouse.store.read_or_none("fraud_predictions") is None:
            return train_score_fraud_model(spark, data_dir)
        score_new_payments(spark, data_dir)
    return run.current_predictions()


def risk_distribution_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Written predictions per risk band of the forest's probability."""
    return evaluation.risk_distribution(_written_predictions(spark, data_dir))


def score_new_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the current mart with the saved forest and upsert the predictions by txn_id.

    Rows of the predictions table whose txn_id is scored again are replaced;
    new txn_ids are added; the rest stay as they were.
    """
    run = FraudModelRun(spark, data_dir)
    mart = run.warehouse.mart
    fresh = run.score_with_saved_codes(mart)
    full = mart.select("txn_id", "sender_id", "amount", "transaction_type",
                       F.col("is_fraud").alias("actual_fraud")).join(fresh, "txn_id")
    columns = ["txn_id", "sender_id", "amount", "transaction_type", "actual_fraud",
               "predicted_fraud", "fraud_probability", "risk_category"]
    store = run.warehouse.store
    previous = store.read_or_none("fraud_predictions")
    merged = full.select(*columns)
    if previous is not None:
        kept = previous.join(fresh.select("txn_id"), "txn_id", "left_anti")
        merged = kept.select(*columns).unionByName(merged)
    written = run.publish_predictions(merged)
    return written.join(fresh.select("txn_id"), "txn_id", "left_semi").select(
        "txn_id", "fraud_probability", "predicted_fraud", "risk_category")


def evaluate_with_updated_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's test predictions scored against the corrected fraud labels."""
    run = FraudModelRun(spark, data_dir)
    corrected = _corrected_labels(spark, data_dir).select(
        "txn_id", F.col("isfraud").alias("corrected"))
    rows = (run.forest_test_scores().join(corrected, "txn_id")
            .where(F.col("corrected").isin(0, 1)))
    changed = rows.agg(F.count(F.lit(1)).cast("double").alias("n_rows"),
                       F.count_if(F.col("corrected") != F.col("actual_fraud")).cast("double")
                       .alias("n_label_changed"))
    relabelled = rows.withColumn("actual_fraud", F.col("corrected"))
    report = evaluation.classification_report(relabelled).where(F.col("label") == "1")
    auc = evaluation.roc_auc(relabelled)
    counts = changed.select(F.inline(F.array(
        F.struct(F.lit("n_rows").alias("metric"), F.col("n_rows").alias("value")),
        F.struct(F.lit("n_label_changed").alias("metric"),
                 F.col("n_label_changed").alias("value")))))
    quality_rows = report.select(F.inline(F.array(
        F.struct(F.lit("precision_fraud").alias("metric"), F.col("precision").alias("value")),
        F.struct(F.lit("recall_fraud").alias("metric"), F.col("recall").alias("value")),
        F.struct(F.lit("f1_fraud").alias("metric"), F.col("f1").alias("value")))))
    auc_row = auc.select(F.lit("roc_auc").alias("metric"), F.col("auc").alias("value"))
    return counts.unionByName(quality_rows).unionByName(auc_row)


# ---------------------------------------------------------------- sketches


def approx_amount_percentiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the amount per type."""
    return sketches.amount_percentiles(PaymentWarehouse(spark, data_dir).staged)


def approx_distinct_senders_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active senders per day."""
    return sketches.distinct_senders_by_day(PaymentWarehouse(spark, data_dir).staged)


def approx_heavy_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receivers taking a large share of all payments, with approximate counts."""
    return sketches.heavy_receivers(PaymentWarehouse(spark, data_dir).staged)


# ---------------------------------------------------------------- incremental

# Run boundaries used when replaying the table as a series of refreshes:
# one run per week of arrivals, then one for everything after.
WEEKLY_CUTS = tuple(datetime(2026, 3, d, tzinfo=timezone.utc) for d in (8, 15, 22, 29))
PROFILE_MERGE_CUT = datetime(2026, 3, 16, tzinfo=timezone.utc)


def refresh_mart_incremental(spark: SparkSession, data_dir: str,
                             cuts=WEEKLY_CUTS) -> DataFrame:
    """Keep the stored mart current run by run from newly received deliveries.

    Each run picks up deliveries after the stored high-water mark and rewrites
    the sender buckets they touch. Replaying the table as weekly runs (or
    resuming after a stop) ends with the same mart as a full rebuild.
    """
    wh = PaymentWarehouse(spark, data_dir)
    state = IncrementalMart(spark, wh.raw, f"{wh.store.root}/mart_by_sender")
    for cut in cuts:
        state.refresh(until=cut)
    return state.refresh()


def merge_customer_aggregates(spark: SparkSession, data_dir: str,
                              cut: datetime = PROFILE_MERGE_CUT) -> DataFrame:
    """Profiles stored before the cut merged with the deliveries from the cut on."""
    wh = PaymentWarehouse(spark, data_dir)
    root = f"{wh.store.root}/profiles_by_sender/{cut:%Y%m%dT%H%M%S}"
    return merge_profiles_after_cut(wh.raw, cut, StoredProfiles(spark, root, wh.raw.schema))


# ---------------------------------------------------------------- dashboard


def dashboard_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The executive dashboard's measures over the mart, profiles and predictions."""
    wh = PaymentWarehouse(spark, data_dir)
    return dashboard.dashboard_measures(wh.mart, wh.profiles,
                                        _written_predictions(spark, data_dir))


# ---------------------------------------------------------------- fraud patterns


def sender_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known of each payment's sender before the payment's hour."""
    return history.sender_history(PaymentWarehouse(spark, data_dir).staged)


def transfer_cash_out_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers whose receiver cashed out within the next 24 hours."""
    return history.cash_outs_after_transfers(PaymentWarehouse(spark, data_dir).staged)


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts connected by fraudulent payments, after later decisions, with their ring's totals."""
    return rings.fraud_rings(relabelled_warehouse(spark, data_dir).staged)


def sender_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sender-hours with at least 10 payments in the trailing 24 hours."""
    return reports.sender_velocity(PaymentWarehouse(spark, data_dir).staged)


def account_drain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers and cash-outs that empty the sender's account, and their fraud rate."""
    return reports.account_drains(PaymentWarehouse(spark, data_dir).mart)
