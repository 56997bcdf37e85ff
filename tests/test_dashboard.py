"""Dashboard measures agree with the report tables they summarise."""

from ledgerlens.plans import jobs


def test_dashboard_totals(spark, sf001):
    m = {(r.page, r.measure): r.value for r in jobs.dashboard_measures(spark, sf001).collect()}
    mart = jobs.build_transaction_mart(spark, sf001)
    assert m[("Transaction Overview", "total_transactions")] == mart.count()
    assert m[("Fraud Analysis", "fraud_transactions")] == mart.where("is_fraud = 1").count()
    assert m[("Customer Intelligence", "customers")] == jobs.customer_aggregates(spark, sf001).count()
    assert m[("Model Performance", "scored_transactions")] == mart.count()
    assert len({page for page, _ in m}) == 4
