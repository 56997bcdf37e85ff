"""Feed and export files as one table, and the first payments of large ids."""

from ledgerlens.operators.payments import first_n_payments, unify_sources

FIELDS = ("step long, type string, amount double, nameorig string, oldbalanceorg double, "
          "newbalanceorig double, namedest string, oldbalancedest double, newbalancedest double, "
          "isfraud long, isflaggedfraud long")
NAN = float("nan")


def payment(amount, sender="C1", balance=0.0):
    return (1, "TRANSFER", amount, sender, balance, 0.0, "C2", 0.0, 0.0, 0, 0)


def test_each_transaction_once(spark):
    feed = spark.createDataFrame([(7, *payment(5.0)), (8, *payment(5.0)), (9, *payment(6.0, None, NAN))],
                                 f"txn_id long, {FIELDS}")
    lines = [("b.csv", 2, *payment(5.0)), ("b.csv", 3, *payment(6.0, None, None)),
             ("b.csv", 4, *payment(7.0)), ("a.csv", 9, *payment(7.0)), ("a.csv", 10, *payment(7.0, ""))]
    copy = [("c.csv", *line[1:]) for line in lines]

    def refs(exports):
        exports = spark.createDataFrame(exports, f"file_name string, line_no long, {FIELDS}")
        return {r.payment_ref: r.n_export_lines for r in unify_sources(feed, exports).collect()}

    assert refs(lines) == {"7": 1, "8": 1, "9": 1, "a.csv#9": 2, "a.csv#10": 1}
    assert refs(lines + copy) == {"7": 2, "8": 2, "9": 2, "a.csv#9": 4, "a.csv#10": 2}


def test_first_payments_of_any_number(spark):
    start = (1 << 62) + 1
    payments = spark.range(start, start + 5000).toDF("txn_id").repartition(7)
    for n in (0, 1, 2, 77, 2499, 2500, 4999, 5000, 6000):
        got = [r.txn_id for r in first_n_payments(payments, n).collect()]
        assert got == list(range(start, start + min(n, 5000)))
    assert first_n_payments(payments.limit(0), 5).count() == 0
