"""Accounts that fraudulent payments connect, grouped into rings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.components import components
from ledgerlens.operators.reports import MONEY_SUM
from ledgerlens.sources.intermediate import stored


def fraud_rings(staged: DataFrame) -> DataFrame:
    """One row per account in a fraudulent payment, with its ring and the ring's totals.

    A payment links its two accounts, whatever its direction; a ring is all that
    links connect, however long the chain. It is named after its first account by
    code point. Payments without a sender or receiver link nothing.
    """
    named = " AND ".join(f"{c} IS NOT NULL AND {c} != ''" for c in ("sender_id", "receiver_id"))
    # Payments between the same two accounts are one link; a busy account is
    # summed up before it meets its ring.
    links = stored(staged.where(f"is_fraud = 1 AND {named}")
                   .groupBy(F.col("sender_id").alias("a"), F.col("receiver_id").alias("b"))
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")), "fraud-links")
    accounts = links.select(F.explode(F.array("a", "b")).alias("account_id")).distinct()
    labels = components(links).withColumnRenamed("node", "account_id")
    # An account that only pays itself has no link to another, hence no label.
    members = stored(accounts.join(labels, "account_id", "left").select(
        "account_id", F.coalesce("label", "account_id").alias("label")), "ring-members")
    paid = (links.groupBy(F.col("a").alias("account_id"))
            .agg(F.sum("n").alias("n"), F.sum("amount").alias("amount")))
    totals = members.join(paid, "account_id", "left").groupBy("label").agg(
        F.min("account_id").alias("ring_id"), F.count(F.lit(1)).alias("n_accounts"),
        F.sum("n").alias("n_payments"), F.sum("amount").cast(MONEY_SUM).alias("fraud_amount"))
    return members.join(totals, "label").select(
        "account_id", "ring_id", "n_accounts", "n_payments", "fraud_amount")
