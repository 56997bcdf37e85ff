"""Customer profiles: one behaviour summary per sender.

Profiles are built from mergeable partial sums and counts
(``profile_partials``), so a full build, a merge of batches and a streaming
update all finish with the same ``finalize_profiles`` step. Every partial is
a sum, count, min or max, which Spark pre-aggregates inside each map task:
a sender holding a large share of rows still ships one small row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlens.functions.money import exact_mean, percent_of
from ledgerlens.functions.signals import customer_segment

# Type codes counted per sender, with their output column. Exact text.
TYPE_COUNT_COLUMNS = (
    ("TRANSFER", "transfer_count"),
    ("CASH_OUT", "cashout_count"),
    ("PAYMENT", "payment_count"),
    ("CASH_IN", "cashin_count"),
)

# Partial column -> how two partials of one sender combine.
PARTIAL_MERGE = {
    "n_rows": "sum",
    "spend_sum": "sum",
    "amount_max": "max",
    "amount_min": "min",
    "fraud_sum": "sum",
    "fraud_n": "sum",
    "balance_sum": "sum",
    "balance_n": "sum",
    "zero_sum": "sum",
    **{col: "sum" for _, col in TYPE_COUNT_COLUMNS},
}

def profile_partials(features: DataFrame) -> DataFrame:
    """Mergeable per-sender sums and counts over transaction features."""
    ttype = F.col("transaction_type")
    aggs = [
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("amount").alias("spend_sum"),
        F.max("amount").alias("amount_max"),
        F.min("amount").alias("amount_min"),
        F.sum("is_fraud").alias("fraud_sum"),
        F.count("is_fraud").alias("fraud_n"),
        F.sum(F.col("sender_balance_before").cast(DecimalType(28, 2))).alias("balance_sum"),
        F.count("sender_balance_before").alias("balance_n"),
        F.sum(F.col("sender_balance_zero").cast("bigint")).alias("zero_sum"),
    ]
    aggs += [F.count_if(ttype == F.lit(code)).alias(col) for code, col in TYPE_COUNT_COLUMNS]
    return features.groupBy("sender_id").agg(*aggs)


def merge_partials(*partials: DataFrame) -> DataFrame:
    """Combine partials of the same senders from several batches, keeping their types."""
    union = partials[0]
    for other in partials[1:]:
        union = union.unionByName(other)
    types = {f.name: f.dataType for f in partials[0].schema.fields}
    aggs = [getattr(F, how)(col).cast(types[col]).alias(col)
            for col, how in PARTIAL_MERGE.items()]
    return union.groupBy("sender_id").agg(*aggs)


def finalize_profiles(partials: DataFrame, *also: str) -> DataFrame:
    """Turn partial sums into the profile columns, followed by the columns ``also``.

    Means and rates are computed exactly from the sums and rounded half away
    from zero only at the end, never re-derived from a rounded mean.
    """
    total_spend = F.col("spend_sum").cast(DecimalType(28, 2))
    return partials.select(
        F.col("sender_id"),
        F.col("n_rows").cast("bigint").alias("total_transactions"),
        total_spend.alias("total_spend"),
        exact_mean(F.col("spend_sum"), F.col("n_rows")).alias("avg_transaction_amount"),
        F.col("amount_max").cast(DecimalType(18, 2)).alias("max_transaction_amount"),
        F.col("amount_min").cast(DecimalType(18, 2)).alias("min_transaction_amount"),
        F.col("fraud_sum").cast("bigint").alias("total_fraud_transactions"),
        percent_of(F.col("fraud_sum"), F.col("fraud_n")).alias("fraud_rate_percent"),
        exact_mean(F.col("balance_sum"), F.col("balance_n")).alias("avg_balance"),
        F.col("zero_sum").cast("bigint").alias("times_balance_hit_zero"),
        *[F.col(col).cast("bigint").alias(col) for _, col in TYPE_COUNT_COLUMNS],
        customer_segment(total_spend).alias("customer_segment"),
        *also,
    )


def profiles_with_sums(partials: DataFrame) -> DataFrame:
    """Profiles, each with the sums and counts it comes from in the struct ``sums``."""
    sums = F.struct(*PARTIAL_MERGE).alias("sums")
    return finalize_profiles(partials.select("*", sums), "sums")


def customer_aggregates(features: DataFrame) -> DataFrame:
    """One profile per sender; null senders form one profile of their own."""
    return finalize_profiles(profile_partials(features))
