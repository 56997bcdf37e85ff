"""Approximate summaries for monitoring at scale.

All use Spark's mergeable sketches (Greenwald-Khanna quantiles, HyperLogLog++
and frequent items), which aggregate partially inside each map task, so the
shuffle carries one summary of bounded size per task and group.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.signals import day_of_span, in_span


def amount_percentiles(staged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the amount per type.

    The rank error is at most n / accuracy per group.
    """
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    g = (staged.where(F.col("transaction_type").isNotNull())
         .groupBy("transaction_type")
         .agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q")))
    return g.select("transaction_type", "n", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def distinct_senders_by_day(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and approximate distinct senders per day of the span."""
    rows = staged.where(in_span(F.col("transaction_hour")) & F.col("sender_id").isNotNull())
    return (rows.groupBy(day_of_span(F.col("transaction_hour")).alias("day"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_txn"),
                 F.approx_count_distinct("sender_id", rsd).cast("double").alias("approx_senders")))


def heavy_receivers(staged: DataFrame, share: float = 0.0075, counters: int = 10_000) -> DataFrame:
    """Receivers taking at least about ``share`` of payments, with approximate counts.

    The sketch tracks ``counters`` receivers and its counts are off by less than
    2.7 / ``counters`` of all payments. With the defaults every receiver with at
    least 1% of payments is listed and none with under 0.5%.
    """
    top = F.expr(f"approx_top_k(receiver_id, {math.ceil(2 / share)}, {counters})")
    return (staged.where(F.col("receiver_id").isNotNull())
            .agg(F.count("*").alias("n"), top.alias("top"))
            .select("n", F.inline("top"))
            .where(F.col("count") >= F.col("n") * share)
            .select(F.col("item").alias("receiver_id"),
                    F.col("count").cast("double").alias("approx_count")))
