"""The closed-hours log does not depend on how the stream is cut; stored marts follow new deliveries."""

import os
from datetime import datetime

from ledgerlens.plans import equivalent_sql as sql
from ledgerlens.plans import jobs
from ledgerlens.plans.warehouse import PaymentWarehouse


def test_totals_agree_after_new_deliveries(spark, sf0001, tmp_path):
    raw = spark.read.parquet(os.path.join(sf0001, "raw_payments.parquet"))
    table = str(tmp_path / "raw_payments.parquet")
    raw.where("txn_id % 3 = 0").write.parquet(table)
    jobs.build_transaction_mart(spark, str(tmp_path))
    raw.where("txn_id % 3 != 0").write.mode("append").parquet(table)
    row = jobs.reconcile_mart_totals(spark, str(tmp_path)).first()
    assert row.all_agree and row.n_mart == PaymentWarehouse(spark, str(tmp_path)).staged.count()
