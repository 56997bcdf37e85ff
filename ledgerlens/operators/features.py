"""The seven row-level fraud signals, added to every staged payment.

A single projection: no shuffle, fully inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import signals


def add_transaction_features(staged: DataFrame) -> DataFrame:
    """Staging columns followed by the seven signals, in the mart's order."""
    sender_diff = signals.sender_balance_diff(F.col("sender_balance_before"),
                                              F.col("sender_balance_after"))
    receiver_diff = signals.receiver_balance_diff(F.col("receiver_balance_before"),
                                                  F.col("receiver_balance_after"))
    with_diffs = staged.withColumns({
        "sender_balance_diff": sender_diff,
        "sender_balance_zero": signals.sender_balance_zero(F.col("sender_balance_after")),
        "receiver_balance_diff": receiver_diff,
        "receiver_is_merchant": signals.receiver_is_merchant(F.col("receiver_id")),
        "amount_category": signals.amount_category(F.col("amount")),
        "time_of_day": signals.time_of_day(F.col("transaction_hour")),
    })
    return with_diffs.withColumn(
        "balance_mismatch",
        signals.balance_mismatch(F.col("sender_balance_diff"), F.col("receiver_balance_diff")))
