"""Account history on a few payments whose answers can be read off."""

from decimal import Decimal

from ledgerlens.operators import history

COLUMNS = ("txn_id long, transaction_hour long, transaction_type string, sender_id string, "
           "receiver_id string, amount decimal(18,2), is_fraud long")

# Made-up payments.
PAYMENTS = [
    (1, 5, "TRANSFER", "A", "B", Decimal("10.00"), 1),
    (2, 5, "CASH_OUT", "B", "M", Decimal("4.00"), 1),
    (3, 29, "CASH_OUT", "B", "M", Decimal("5.00"), 0),
    (4, 30, "CASH_OUT", "B", None, Decimal("6.00"), 0),
    (5, 4, "CASH_OUT", "B", "K", Decimal("7.00"), 0),
    (6, 9, "TRANSFER", "A", "", Decimal("1.00"), 0),
    (7, 9, "CASH_OUT", "", "M", Decimal("1.00"), 0),
    (8, None, "CASH_OUT", "B", "M", Decimal("1.00"), 0),
]


def test_sender_history(spark):
    rows = history.sender_history(spark.createDataFrame(PAYMENTS, COLUMNS)).collect()
    got = {r.txn_id: tuple(r)[1:] for r in rows}
    assert got == {
        1: (0, 0, 0, None, None, 1),
        2: (1, 1, 7, 7, 1, 1),
        3: (2, 1, 11, 7, 24, 0),
        4: (3, 1, 16, 7, 1, None),
        5: (0, 0, 0, None, None, 1),
        6: (1, 1, 10, 10, 4, 1),
        7: (None,) * 6,
        8: (None,) * 6,
    }


def test_cash_outs_after_transfers(spark):
    rows = history.cash_outs_after_transfers(spark.createDataFrame(PAYMENTS, COLUMNS)).collect()
    assert [tuple(r) for r in rows] == [(1, 5, "A", "B", 10, 1, 2, 9, 1, 5)]


def test_segment_history(spark):
    rows = [(1, 3, "A", "6000.00"), (2, 9, "A", "5000.00"), (3, 12, "A", "1.00"),
            (4, 2, "", "600000.00"), (5, 745, "A", "900000.00"), (6, 1, None, "5.00")]
    staged = spark.createDataFrame([(i, hour, who, Decimal(amount)) for i, hour, who, amount in rows],
                                   "txn_id long, transaction_hour long, sender_id string, amount decimal(18,2)")
    assert sorted(tuple(r) for r in history.segment_history(staged).collect()) == [
        ("", 2, None, "High Value", 600000), ("A", 3, 8, "Dormant", 6000),
        ("A", 9, None, "Low Value", 11000)]
