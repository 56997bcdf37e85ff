"""What an account did before or after a payment.

Payments are first reduced to one row per account and hour. So even the busiest
account brings a window no more rows than the span has hours, and results go
back to the payments by plain equality joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.signals import customer_segment, in_span
from ledgerlens.operators.reports import MONEY_SUM


def _known(account: Column) -> Column:
    return account.isNotNull() & (account != "")


def sender_history(staged: DataFrame) -> DataFrame:
    """Each payment's sender as known before the payment's hour.

    Payments of the same hour are not history, so no row depends on the order
    within an hour. Payments without a sender or outside the span get nulls.
    """
    hour = F.col("transaction_hour")
    placed = F.coalesce(in_span(hour) & _known(F.col("sender_id")), F.lit(False))
    # A payment without history is its own account, which spreads such rows.
    account = F.when(placed, F.col("sender_id")).otherwise(F.concat(F.lit("\0"), "txn_id"))
    payments = staged.select("txn_id", "transaction_hour", "receiver_id", "amount",
                             placed.alias("placed"), account.alias("account")).checkpoint()

    hourly = (payments.where("placed").groupBy("account", "transaction_hour")
              .agg(F.count("*").alias("n"), F.sum("amount").alias("spend"),
                   F.max("amount").alias("largest")))
    by_hour = Window.partitionBy("account").orderBy("transaction_hour")
    earlier = by_hour.rowsBetween(Window.unboundedPreceding, -1)
    history = hourly.select(
        "account", "transaction_hour", F.sum("n").over(earlier).alias("prior_txn"),
        F.sum("n").over(by_hour.rangeBetween(-24, -1)).alias("prior_txn_24h"),
        F.sum("spend").over(earlier).alias("prior_spend"),
        F.max("largest").over(earlier).alias("prior_max_amount"),
        (hour - F.lag("transaction_hour").over(by_hour)).alias("hours_since_last"))
    met = (payments.where("placed AND receiver_id IS NOT NULL").groupBy("account", "receiver_id")
           .agg(F.min("transaction_hour").alias("first_hour")))

    def or_zero(name: str) -> Column:
        return F.when(F.col("placed"), F.coalesce(name, F.lit(0)))

    return (payments.join(history, ["account", "transaction_hour"], "left")
            .join(met, ["account", "receiver_id"], "left")
            .select("txn_id", or_zero("prior_txn").alias("prior_txn"),
                    or_zero("prior_txn_24h").alias("prior_txn_24h"),
                    or_zero("prior_spend").cast(MONEY_SUM).alias("prior_spend"),
                    "prior_max_amount", "hours_since_last",
                    (F.col("first_hour") == hour).cast("int").alias("new_receiver")))


def cash_outs_after_transfers(staged: DataFrame, hours: int = 24) -> DataFrame:
    """Transfers whose receiver cashed out in the same hour or up to ``hours`` later.

    A cash-out counts for every transfer that it follows. Each account's hourly
    sums are carried back to the hours they can follow; transfers and cash-outs
    are never paired one by one.
    """
    moved = staged.where(in_span(F.col("transaction_hour")))
    hourly = (moved.where((F.col("transaction_type") == "CASH_OUT") & _known(F.col("sender_id")))
              .groupBy(F.col("sender_id").alias("receiver_id"),
                       F.col("transaction_hour").alias("cash_hour"))
              .agg(F.count("*").alias("n"), F.sum("amount").alias("amount"),
                   F.count_if(F.col("is_fraud") == 1).alias("frauds")))
    since = F.explode(F.sequence(F.col("cash_hour") - hours, F.col("cash_hour")))
    followed = (hourly.withColumn("transaction_hour", since)
                .groupBy("receiver_id", "transaction_hour")
                .agg(F.sum("n").alias("n_cash_outs"),
                     F.sum("amount").cast(MONEY_SUM).alias("cashed_out_amount"),
                     F.sum("frauds").alias("n_fraud_cash_outs"),
                     F.min("cash_hour").alias("first_cash_out_hour")))
    return (moved.where(F.col("transaction_type") == "TRANSFER")
            .join(followed, ["receiver_id", "transaction_hour"])
            .select("txn_id", "transaction_hour", "sender_id", "receiver_id", "amount", "is_fraud",
                    "n_cash_outs", "cashed_out_amount", "n_fraud_cash_outs",
                    "first_cash_out_hour"))


def segment_history(staged: DataFrame) -> DataFrame:
    """When each sender entered each value segment; the current one has no end.

    Spend only grows, so a sender passes each segment once at most, and the first
    hour and smallest running spend of a segment are those of its start.
    """
    by_hour = Window.partitionBy("sender_id").orderBy("transaction_hour")
    running = (staged.where(in_span(F.col("transaction_hour")) & F.col("sender_id").isNotNull())
               .groupBy("sender_id", "transaction_hour").agg(F.sum("amount").alias("spend"))
               .select("sender_id", "transaction_hour",
                       F.sum("spend").over(by_hour).cast(MONEY_SUM).alias("spend")))
    entered = (running.groupBy("sender_id", customer_segment(F.col("spend")).alias("customer_segment"))
               .agg(F.min("transaction_hour").alias("valid_from_hour"),
                    F.min("spend").alias("spend_at_start")))
    following = F.lead("valid_from_hour").over(
        Window.partitionBy("sender_id").orderBy("valid_from_hour"))
    return entered.select("sender_id", "valid_from_hour", (following - 1).alias("valid_to_hour"),
                          "customer_segment", "spend_at_start")
