"""Model preparation, training, evaluation, explanation and scoring."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.ml.split import class_quotas
from ledgerlens.operators import evaluation
from ledgerlens.plans import equivalent_sql as sql
from ledgerlens.plans import jobs
from ledgerlens.plans.model_run import FraudModelRun
from tests.helpers import assert_same_rows, duckdb_frame


@pytest.mark.parametrize("name,statement", [
    ("category_codes", sql.CATEGORY_CODES),
    ("encoded_feature_matrix", sql.ENCODED_FEATURE_MATRIX),
])
def test_encoding_matches_sql(spark, sf001, name, statement):
    assert_same_rows(getattr(jobs, name)(spark, sf001), duckdb_frame(sf001, statement))


def test_quotas_by_largest_remainder():
    assert class_quotas({0: 90, 1: 10}) == {0: 72, 1: 8}
    q = class_quotas({0: 11077, 1: 124, 2: 3})
    assert sum(q.values()) == 11204 - 2241


def test_split_is_exact_and_stable(spark, sf001):
    s = jobs.stratified_split(spark, sf001)
    counts = {r.is_fraud: r.n for r in s.groupBy("is_fraud").agg(F.count("*").alias("n")).collect()}
    quotas = class_quotas(counts)
    got = {r.is_fraud: r.n for r in s.where(~F.col("in_test")).groupBy("is_fraud")
           .agg(F.count("*").alias("n")).collect()}
    assert got == {c: q for c, q in quotas.items() if q}
    assert s.select("txn_id").distinct().count() == s.count()
    again = jobs.stratified_split(spark, sf001).repartition(3)
    assert s.exceptAll(again).count() == 0


def test_class_weights_example(spark):
    split = spark.createDataFrame([(i, 0 if i < 72 else 1, False) for i in range(80)],
                                  "txn_id long, is_fraud long, in_test boolean")
    from ledgerlens.ml.split import class_weights
    w = {r.label: (r.n_train, r.weight) for r in class_weights(split).collect()}
    assert w[0] == (72, pytest.approx(80 / 144)) and w[1] == (8, pytest.approx(5.0))


def test_classification_report_fixture(spark):
    # Seven true positives, one false positive, sixteen missed frauds.
    rows = [(1, 1)] * 7 + [(0, 1)] + [(1, 0)] * 16 + [(0, 0)] * 100
    df = spark.createDataFrame(rows, "actual_fraud long, predicted_fraud int")
    r = {x.label: x for x in evaluation.classification_report(df).collect()}
    assert r["1"].precision == pytest.approx(0.875)
    assert r["1"].recall == pytest.approx(7 / 23)
    assert r["1"].f1 == pytest.approx(14 / 31)
    assert r["accuracy"].precision is None and r["accuracy"].support == 124


def test_auc_with_tie(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)],
                               "actual_fraud long, fraud_probability double")
    row = evaluation.roc_auc(df).first()
    assert (row.n_pos, row.n_neg, row.auc) == (2, 2, 0.875)


def test_auc_of_crowded_scores(spark):
    # Nearly all scores lie below 0.001; every 50th row is a fraud with a slightly higher one.
    scores = [(int(i % 50 == 0), i * 37 % 4001 / 5e6 + (i % 50 == 0) * 2e-4) for i in range(4000)]
    scores += [(1, 0.9), (0, 0.95), (0, 0.0)]
    frauds = [s for label, s in scores if label]
    others = [s for label, s in scores if not label]
    wins = sum((f > o) + (f == o) / 2 for f in frauds for o in others)
    df = spark.createDataFrame(scores, "actual_fraud long, fraud_probability double")
    assert evaluation.roc_auc(df, buckets=16).first().auc == pytest.approx(
        wins / len(frauds) / len(others), abs=1e-12)


def test_forest_quality_and_laws(spark, sf001):
    test = jobs.train_random_forest(spark, sf001)
    auc = evaluation.roc_auc(test).first().auc
    assert auc > 0.9
    cm = {(r.actual, r.predicted): r.n for r in jobs.holdout_confusion_matrix(spark, sf001).collect()}
    split = jobs.stratified_split(spark, sf001).where("in_test")
    for c in (0, 1):
        assert cm[(c, 0)] + cm[(c, 1)] == split.where(F.col("is_fraud") == c).count()
    bad = test.where((F.col("fraud_probability") < 0) | (F.col("fraud_probability") > 1))
    assert bad.count() == 0


def test_shap_adds_up(spark, sf001):
    shap = jobs.shap_values(spark, sf001)
    reported = shap.where("feature = 'sender_balance_after'").select("txn_id", "feature_value")
    matrix = jobs.encoded_feature_matrix(spark, sf001).select("txn_id", "sender_balance_after")
    assert reported.count() and reported.exceptAll(matrix).isEmpty()
    sums = shap.groupBy("txn_id").agg(
        (F.first("base_value") + F.sum("shap_value")).alias("total"), F.count("*").alias("n"))
    test = jobs.train_random_forest(spark, sf001)
    joined = sums.join(test, "txn_id")
    assert joined.count() == test.count()
    worst = joined.agg(F.max(F.abs(F.col("total") - F.col("fraud_probability")))).first()[0]
    assert worst < 1e-9
    assert joined.where("n != 13").count() == 0
    ranks = [r["rank"] for r in jobs.shap_importance(spark, sf001).orderBy("rank").collect()]
    assert ranks == list(range(1, 14))


def test_scoring_matches_written_predictions(spark, sf001):
    written = jobs.train_score_fraud_model(spark, sf001)
    fresh = jobs.score_new_payments(spark, sf001)
    joined = written.join(fresh.withColumnRenamed("fraud_probability", "p2"), "txn_id")
    assert joined.count() == written.count()
    worst = joined.agg(F.max(F.abs(F.col("fraud_probability") - F.col("p2")))).first()[0]
    assert worst <= 1e-12
    bands = {r.risk_category: r.n for r in jobs.risk_distribution_model(spark, sf001).collect()}
    positive = written.where("fraud_probability > 0").count()
    assert sum(bands.values()) == positive
    assert jobs.compare_models(spark, sf001).count() == 10
    reasons = jobs.report_flag_reasons(spark, sf001)
    flagged = jobs.train_random_forest(spark, sf001).where("predicted_fraud = 1").count()
    assert reasons.count() == 3 * flagged


def test_relabelled_evaluation_counts(spark, sf001):
    got = {r.metric: r.value for r in jobs.evaluate_with_updated_labels(spark, sf001).collect()}
    test = jobs.train_random_forest(spark, sf001).toPandas()
    corrected = duckdb_frame(sf001, sql.APPLY_FRAUD_LABEL_UPDATES)[["txn_id", "isfraud"]]
    joined = test.merge(corrected, on="txn_id")
    joined = joined[joined.isfraud.isin([0, 1])]
    assert got["n_rows"] == len(joined)
    assert got["n_label_changed"] == int((joined.isfraud != joined.actual_fraud).sum())
    assert set(got) == {"n_rows", "n_label_changed", "precision_fraud", "recall_fraud",
                        "f1_fraud", "roc_auc"}


def test_calibrated_scores_add_up_to_the_frauds(spark, sf001):
    run = FraudModelRun(spark, sf001)
    rows = jobs.calibrate_fraud_probability(spark, sf001).toPandas()
    assert len(rows) == run.forest_test_scores().where("actual_fraud IN (0, 1)").count()
    assert rows.calibrated_probability.between(0, 1).all()
    assert rows.calibrated_probability.sum() == pytest.approx(rows.actual_fraud.sum(), rel=0.25)
    for _, half in rows.groupby(rows.txn_id % 2):
        assert half.sort_values("fraud_probability").calibrated_probability.is_monotonic_increasing
    assert run.store.table_path("calibration") in run._model_path("calibration")
