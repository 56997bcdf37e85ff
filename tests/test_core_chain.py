"""Staging, features, profiles and mart against their SQL statements."""

import pytest

from ledgerlens.plans import equivalent_sql as sql
from ledgerlens.plans import jobs
from tests.helpers import assert_same_rows, duckdb_frame

CASES = [
    ("dedupe_raw_payments", sql.DEDUPED_PAYMENTS),
    ("stg_transactions", sql.STAGED_PAYMENTS),
    ("rejected_raw_rows", sql.REJECTED_PAYMENTS),
    ("transaction_features", sql.FEATURES),
    ("customer_aggregates", sql.PROFILES),
    ("build_transaction_mart", sql.MART),
    ("null_sender_rows", sql.NULL_SENDER_ROWS),
]


@pytest.mark.parametrize("name,statement", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, test_data_root, name, statement, folder):
    data_dir = f"{test_data_root}/{folder}"
    got = getattr(jobs, name)(spark, data_dir)
    assert_same_rows(got, duckdb_frame(data_dir, statement))


def test_first_n_is_smallest_ids(spark, sf001):
    got = jobs.first_n_payments(spark, sf001, n=500)
    expected = duckdb_frame(sf001, sql.FIRST_N_PAYMENTS.replace("100000", "500"))
    assert_same_rows(got, expected)
    assert jobs.first_n_payments(spark, sf001, n=0).count() == 0


def test_mart_laws(spark, sf001):
    wh_mart = jobs.build_transaction_mart(spark, sf001)
    staged = jobs.stg_transactions(spark, sf001)
    assert wh_mart.count() == staged.count()
    hot = (wh_mart.groupBy("sender_id")
           .agg({"customer_total_transactions": "count"}).orderBy("count(customer_total_transactions)",
                                                                 ascending=False).first())
    profiles = wh_mart.where(wh_mart.sender_id == hot.sender_id).select(
        "customer_total_transactions", "customer_total_spend", "customer_segment").distinct()
    assert profiles.count() == 1
