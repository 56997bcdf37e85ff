"""The reporting mart: each payment with its signals and its sender's profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import config

# Feature columns the mart keeps, in order, after the key columns.
MART_FEATURE_COLUMNS = (
    "transaction_hour", "transaction_type", "amount", "amount_category", "time_of_day",
    "sender_id", "sender_balance_before", "sender_balance_after", "sender_balance_diff",
    "sender_balance_zero", "receiver_id", "receiver_balance_before", "receiver_balance_after",
    "receiver_balance_diff", "receiver_is_merchant", "is_fraud", "is_flagged_fraud",
    "balance_mismatch",
)


def build_mart(features: DataFrame, profiles: DataFrame,
               key_columns: tuple[str, ...] = ("txn_id",)) -> DataFrame:
    """Left equi-join of payments to profiles on ``sender_id``.

    Many payments to one profile. A null sender matches nothing and keeps six
    null profile columns. Shuffling on the sender alone would send every
    null key to one task, so the join key is (sender missing?, sender or a
    per-row hash): null senders spread evenly and can never meet a profile,
    whose flag is always false. Adaptive execution turns the join into a
    broadcast when the profile side turns out small and splits a skewed
    sender's partition otherwise; the number of senders grows with the data,
    so no broadcast is forced.
    """
    missing = F.col("sender_id").isNull()
    keyed = features.withColumns({
        "_no_sender": missing,
        "_join_key": F.when(missing, F.xxhash64(*key_columns).cast("string"))
                      .otherwise(F.col("sender_id")),
    })
    profile_side = profiles.where(F.col("sender_id").isNotNull()).select(
        F.lit(False).alias("_p_no_sender"), F.col("sender_id").alias("_p_key"),
        *[F.col(src).alias(dst) for src, dst in config.MART_PROFILE_COLUMNS])
    joined = keyed.join(
        profile_side,
        (keyed["_no_sender"] == profile_side["_p_no_sender"])
        & (keyed["_join_key"] == profile_side["_p_key"]), "left")
    return joined.select(
        *key_columns, *MART_FEATURE_COLUMNS,
        *[dst for _, dst in config.MART_PROFILE_COLUMNS])
