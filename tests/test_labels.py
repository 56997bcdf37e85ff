"""Fraud decisions applied to payments, against their SQL statements."""

from datetime import datetime

import pytest
from ledgerlens.plans import equivalent_sql as sql
from ledgerlens.plans import jobs
from tests.helpers import assert_same_rows, duckdb_frame

CASES = [
    ("apply_fraud_label_updates", sql.APPLY_FRAUD_LABEL_UPDATES),
    ("label_change_log", sql.LABEL_CHANGE_LOG),
    ("label_update_audit", sql.LABEL_UPDATE_AUDIT),
    ("mart_with_updated_labels", sql.MART_WITH_UPDATED_LABELS),
]


@pytest.mark.parametrize("name,statement", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, test_data_root, name, statement, folder):
    data_dir = f"{test_data_root}/{folder}"
    got = getattr(jobs, name)(spark, data_dir)
    assert_same_rows(got, duckdb_frame(data_dir, statement))


def test_reapplying_is_stable(spark, sf001):
    first = jobs.apply_fraud_label_updates(spark, sf001)
    second = jobs.apply_fraud_label_updates(spark, sf001)
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
