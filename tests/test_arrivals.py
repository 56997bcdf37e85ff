"""Values that do not fit, and results that must survive newly arriving payments."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.money import to_cents
from ledgerlens.operators.evaluation import threshold_report
from ledgerlens.operators.reports import sender_velocity
from ledgerlens.plans import jobs
from ledgerlens.plans.model_run import FraudModelRun
from ledgerlens.plans.warehouse import PaymentWarehouse

HEADER = ("step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,"
          "newbalanceDest,isFraud,isFlaggedFraud")


@pytest.mark.parametrize("value", [1e16, 9999999999999998.0, -1e300])
def test_amount_that_does_not_fit_stops_the_job(spark, value):
    with pytest.raises(Exception, match="does not fit in cents"):
        spark.range(1).select(to_cents(F.lit(value) + F.col("id"))).collect()


def test_payments_without_sender_raise_no_velocity_alert(spark):
    rows = [(s, 5, 1.0, 0) for s in (None, "", "C1") for _ in range(12)]
    staged = spark.createDataFrame(
        rows, "sender_id string, transaction_hour long, amount double, is_fraud long")
    assert [r.sender_id for r in sender_velocity(staged).collect()] == ["C1"]


def test_threshold_report_example(spark):
    scored = spark.createDataFrame([(1, .9), (0, .4), (1, .2)],
                                   "actual_fraud long, fraud_probability double")
    rows = {str(r.threshold): r for r in threshold_report(scored).collect()}
    assert len(rows) == 99
    assert (rows["0.30"].precision_fraud, rows["0.30"].recall_fraud) == (.5, .5)
    assert (rows["0.95"].precision_fraud, rows["0.95"].f1_fraud) == (0, 0)


def test_relabelled_mart_leaves_the_main_views(spark, sf0001):
    jobs.build_transaction_mart(spark, sf0001)
    before = spark.table("stg_transactions").agg(F.sum("is_fraud")).first()[0]
    jobs.mart_with_updated_labels(spark, sf0001)
    assert spark.table("stg_transactions").agg(F.sum("is_fraud")).first()[0] == before


def test_lost_mart_row_is_noticed(spark, sf0001):
    store = PaymentWarehouse(spark, sf0001).store
    whole = jobs.build_transaction_mart(spark, sf0001)
    assert jobs.reconcile_mart_totals(spark, sf0001).first().all_agree
    store.publish(whole.where(F.col("txn_id") != whole.first().txn_id), "mart_transactions")
    assert not jobs.reconcile_mart_totals(spark, sf0001).first().all_agree
    jobs.build_transaction_mart(spark, sf0001)


def test_saved_forest_scores_later_deliveries(spark, sf0001, tmp_path):
    raw = spark.read.parquet(f"{sf0001}/raw_payments.parquet")
    cut = datetime(2026, 3, 20)
    target = str(tmp_path / "raw_payments.parquet")
    raw.where(F.col("received_at") < cut).write.parquet(target)
    first = jobs.train_score_fraud_model(spark, str(tmp_path))
    trained = {r.txn_id: r.fraud_probability for r in first.collect()}
    later = raw.where(F.col("received_at") >= cut).withColumn("type", F.lit("VOUCHER"))
    later.write.mode("append").parquet(target)
    scored = {r.txn_id: r.fraud_probability
              for r in jobs.score_new_payments(spark, str(tmp_path)).collect()}
    run = FraudModelRun(spark, str(tmp_path))
    assert run._model_path("forest") is None  # no new fit for the new input
    assert len(scored) > len(trained)
    assert all(abs(scored[t] - p) < 1e-12 for t, p in trained.items())
    bands = jobs.risk_distribution_model(spark, str(tmp_path)).agg(F.sum("n")).first()[0]
    assert bands == sum(p > 0 for p in scored.values())
