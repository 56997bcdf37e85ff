"""Exact stratified train/test split and balanced class weights.

The split draws each class's test rows by a seeded hash of ``txn_id``, so it
depends only on the data and the seed: not on partitioning, file order or
the number of executors. Quotas are exact: the test set has
ceil(test_fraction * n) rows shared among classes by largest remainder.

Ranking all rows of a class in one window would put nearly every row in one
task (one class holds ~99% of rows). Instead the hash's leading bits cut each
class into buckets; bucket sizes (a table of classes x buckets rows) give
each bucket's offset, and rows are ranked only inside their bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import config


def class_quotas(class_counts: dict[int, int], test_fraction: float = 0.2) -> dict[int, int]:
    """Training rows per class: floor of the share, leftovers by largest remainder."""
    n = sum(class_counts.values())
    if n == 0:
        return {}
    n_test = math.ceil(test_fraction * n - 1e-12)
    n_train = n - n_test
    base = {c: (n_train * k) // n for c, k in class_counts.items()}
    remainders = {c: n_train * k - base[c] * n for c, k in class_counts.items()}
    missing = n_train - sum(base.values())
    for c in sorted(class_counts, key=lambda c: (-remainders[c], c))[:missing]:
        base[c] += 1
    return base


def _bucket_bits(n: int) -> int:
    """Enough hash buckets to keep about a million rows or fewer in each."""
    return max(6, min(20, math.ceil(math.log2(max(n, 1) / 1_000_000 + 1)) + 6))


def stratified_split(df: DataFrame, label: str = "is_fraud", test_fraction: float = 0.2,
                     seed: int = config.SEED) -> DataFrame:
    """txn_id, label and in_test for every row with a non-null label."""
    labelled = df.where(F.col(label).isNotNull()).select("txn_id", label)
    counts = {r[label]: r["n"] for r in
              labelled.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = class_quotas(counts, test_fraction)
    bits = _bucket_bits(sum(counts.values()))
    h = F.xxhash64(F.lit(seed), F.col("txn_id"))
    keyed = labelled.withColumn("_h", h).withColumn(
        "_b", F.shiftrightunsigned(F.col("_h"), 64 - bits))
    sizes = keyed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(label, "_b", F.coalesce(F.sum("_size").over(before), F.lit(0))
                           .alias("_offset"))
    within = Window.partitionBy(label, "_b").orderBy("_h", "txn_id")
    quota = F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))])
    ranked = (keyed.join(F.broadcast(offsets), [label, "_b"])
              .withColumn("_rank", F.col("_offset") + F.row_number().over(within)))
    return ranked.select("txn_id", label, (F.col("_rank") > quota[F.col(label)]).alias("in_test"))


def class_weights(split: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Per label among training rows: n_train and weight = N / (k * n_train)."""
    train = split.where(~F.col("in_test"))
    counts = train.groupBy(F.col(label).alias("label")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_train"))
    w = Window.partitionBy(F.lit(1))
    return counts.select(
        "label", "n_train",
        (F.sum("n_train").over(w).cast("double")
         / (F.count(F.lit(1)).over(w).cast("double") * F.col("n_train").cast("double")))
        .alias("weight"))
