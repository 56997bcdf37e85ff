"""Boundary, null and rounding cases on a small hand-built input."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType,
                               TimestampType)

from ledgerlens.functions.money import to_cents
from ledgerlens.operators import customers, features, mart, payments

RAW_SCHEMA = StructType([
    StructField("txn_id", LongType()), StructField("step", LongType()),
    StructField("type", StringType()), StructField("amount", DoubleType()),
    StructField("nameorig", StringType()), StructField("oldbalanceorg", DoubleType()),
    StructField("newbalanceorig", DoubleType()), StructField("namedest", StringType()),
    StructField("oldbalancedest", DoubleType()), StructField("newbalancedest", DoubleType()),
    StructField("isfraud", LongType()), StructField("isflaggedfraud", LongType()),
    StructField("received_at", TimestampType()),
])

NAN = float("nan")
EDGE_ROWS = [
    (1, 5, "PAYMENT", 999.99, "C1", 5000.0, 4000.01, "M1", 0.0, 0.0, 0, 0),
    (2, 6, "TRANSFER", 1000.0, "C1", 4000.01, 3000.01, "C9", 0.0, 1000.0, 0, 0),
    (3, 11, "CASH_IN", 8000.01, "C1", 3000.01, 11000.02, "C9", 9000.0, 999.99, 0, 0),
    (4, 12, "CASH_OUT", 10000.0, "C2", 10000.0, 0.0, "C8", 0.0, 10000.0, 1, 0),
    (5, 17, "DEBIT", 90000.0, "C2", 0.0, 0.0, "m7", 0.0, 90000.0, 0, 0),
    (6, 18, "TRANSFER", 100000.0, "C3", 500000.0, 400000.0, "C8", 0.0, 100000.0, 0, 0),
    (7, 23, "TRANSFER", 400000.0, "C3", 400000.0, 0.0, "C8", 0.0, 0.0, 1, 1),
    (8, 24, "PAYMENT", 0.004, "C4", 10.0, 10.0, "M1", 0.0, 0.0, 0, 0),
    (9, None, "PAYMENT", 1.005, "C4", None, None, None, 0.0, 0.0, 0, 0),
    (10, -20, "DEBIT", 50.0, None, 100.0, 50.0, "C9", 0.0, 50.0, 0, 0),
    (11, 30, "REFUND", 9999.99, "C5", 9999.99, 0.0, "C9", 0.0, 9999.99, 2, 0),
    (12, 1, "PAYMENT", 0.0, "C6", 1.0, 1.0, "M1", 0.0, 0.0, 0, 0),
    (13, 1, "PAYMENT", -5.0, "C6", 1.0, 1.0, "M1", 0.0, 0.0, 0, 0),
    (14, 1, "PAYMENT", None, "C6", 1.0, 1.0, "M1", 0.0, 0.0, 0, 0),
    (15, 1, "PAYMENT", NAN, "C6", 1.0, 1.0, "M1", 0.0, 0.0, 0, 0),
]


def _raw(spark):
    import datetime
    ts = datetime.datetime(2026, 3, 2)
    return spark.createDataFrame([r + (ts,) for r in EDGE_ROWS], RAW_SCHEMA)


def test_features_on_edges(spark):
    staged = payments.stage_payments(payments.dedupe_payments(_raw(spark)))
    feats = {r.txn_id: r for r in features.add_transaction_features(staged).collect()}
    assert sorted(feats) == list(range(1, 12))
    expect = {
        1: ("999.99", "999.99", 0, "0.00", 1, "Small", "Night", 1),
        2: ("1000.00", "1000.00", 0, "1000.00", 0, "Medium", "Morning", 0),
        3: ("8000.01", "-8000.01", 0, "-8000.01", 0, "Medium", "Morning", 0),
        4: ("10000.00", "10000.00", 1, "10000.00", 0, "Large", "Afternoon", 0),
        5: ("90000.00", "0.00", 1, "90000.00", 0, "Large", "Afternoon", 1),
        6: ("100000.00", "100000.00", 0, "100000.00", 0, "Very Large", "Evening", 0),
        7: ("400000.00", "400000.00", 1, "0.00", 0, "Very Large", "Evening", 1),
        8: ("0.00", "0.00", 0, "0.00", 1, "Small", "Night", 0),
        9: ("1.01", None, 0, "0.00", 0, "Small", "Evening", 0),
        10: ("50.00", "50.00", 0, "50.00", 0, "Small", "Evening", 0),
        11: ("9999.99", "9999.99", 1, "9999.99", 0, "Medium", "Morning", 0),
    }
    for txn, (amount, sdiff, zero, rdiff, merchant, cat, tod, mismatch) in expect.items():
        r = feats[txn]
        assert str(r.amount) == amount
        assert (None if r.sender_balance_diff is None else str(r.sender_balance_diff)) == sdiff
        assert r.sender_balance_zero == zero
        assert str(r.receiver_balance_diff) == rdiff
        assert (r.receiver_is_merchant, r.amount_category, r.time_of_day,
                r.balance_mismatch) == (merchant, cat, tod, mismatch)


def test_profiles_on_edges(spark):
    staged = payments.stage_payments(payments.dedupe_payments(_raw(spark)))
    feats = features.add_transaction_features(staged)
    prof = {r.sender_id: r for r in customers.customer_aggregates(feats).collect()}
    expect = {
        "C1": (3, "10000.00", "3333.33", "8000.01", "999.99", 0, "0.00", "4000.01", 0,
               1, 0, 1, 1, "Low Value"),
        "C2": (2, "100000.00", "50000.00", "90000.00", "10000.00", 1, "50.00", "5000.00", 2,
               0, 1, 0, 0, "Medium Value"),
        "C3": (2, "500000.00", "250000.00", "400000.00", "100000.00", 1, "50.00", "450000.00",
               1, 2, 0, 0, 0, "High Value"),
        "C4": (2, "1.01", "0.51", "1.01", "0.00", 0, "0.00", "10.00", 0, 0, 0, 2, 0, "Dormant"),
        None: (1, "50.00", "50.00", "50.00", "50.00", 0, "0.00", "100.00", 0, 0, 0, 0, 0,
               "Dormant"),
        "C5": (1, "9999.99", "9999.99", "9999.99", "9999.99", 2, "200.00", "9999.99", 1,
               0, 0, 0, 0, "Dormant"),
    }
    assert set(prof) == set(expect)
    for sender, values in expect.items():
        r = prof[sender]
        got = (r.total_transactions, str(r.total_spend), str(r.avg_transaction_amount),
               str(r.max_transaction_amount), str(r.min_transaction_amount),
               r.total_fraud_transactions, str(r.fraud_rate_percent), str(r.avg_balance),
               r.times_balance_hit_zero, r.transfer_count, r.cashout_count, r.payment_count,
               r.cashin_count, r.customer_segment)
        assert got == values, sender
    m = mart.build_mart(feats, customers.customer_aggregates(feats))
    assert m.count() == 11
    row10 = m.where("txn_id = 10").first()
    assert row10.customer_total_transactions is None and row10.customer_segment is None


def test_rejected_reasons(spark):
    got = {r.txn_id: r.reason for r in payments.rejected_payments(_raw(spark)).collect()}
    assert got == {12: "zero_amount", 13: "negative_amount", 14: "null_amount",
                   15: "nan_amount"}


def _python_cents(x: float):
    if x != x or x in (float("inf"), float("-inf")):
        return None
    return Decimal(f"{x:.15g}").quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(
    st.floats(min_value=-1e13, max_value=1e13, allow_nan=False),
    st.integers(min_value=-10**9, max_value=10**9).map(lambda c: c / 1000 + 0.0005),
    st.integers(min_value=0, max_value=10**7).map(lambda c: c / 100 * 1.0000000000000002),
    st.sampled_from([1.005, 1234.5649999999998, 0.004, 0.005, -2.675, 1e-320, 9999999999.995,
                     1099511627776.795, 123456789012345.6, 9999999999999.995, 0.0049999,
                     999999999999999.5, 1234567890123.125]),
), min_size=1, max_size=40))
def test_to_cents_matches_fifteen_digit_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.c for r in df.select(to_cents(F.col("x")).alias("c")).collect()]
    assert got == [_python_cents(v) for v in values]
