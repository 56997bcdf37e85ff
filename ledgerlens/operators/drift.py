"""How far the distributions of the model's features move from week to week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import config
from ledgerlens.functions.signals import in_span, week_of
from ledgerlens.sources.intermediate import stored

WEEKS = tuple(range(1, 6))
EXACT = "decimal(38,0)"


def feature_drift(matrix: DataFrame, features: tuple[str, ...] = config.FEATURE_COLUMNS) -> DataFrame:
    """Per feature and week after the first: the largest gap between the two distributions.

    The gap at x is the difference between the shares of values up to x. Rows are
    counted per distinct value; the values are dealt into ordered ranges, and a
    running count within each range is added to the total of the ranges before it.
    So the gap is exact and no task sees a whole feature. Rows outside the span's
    hours don't count; features and weeks without rows still have their row.
    """
    hour = F.col("transaction_hour")
    cells = F.array(*[F.struct(F.lit(i).alias("feature"), F.col(f).cast("double").alias("value"))
                      for i, f in enumerate(features)])
    counts = [f"n{w}" for w in WEEKS]
    per_value = (matrix.where(in_span(hour)).select(week_of(hour).alias("week"), F.inline(cells))
                 .groupBy("feature", "value")
                 .agg(*[F.count_if(F.col("week") == w).alias(n) for w, n in zip(WEEKS, counts)]))
    ranges = stored(per_value.repartitionByRange("feature", "value")
                    .withColumn("range", F.spark_partition_id()), "feature-values")

    present = ranges.where("value IS NOT NULL")
    earlier = (Window.partitionBy("feature").orderBy("range")
               .rowsBetween(Window.unboundedPreceding, -1))
    per_range = present.groupBy("feature", "range").agg(*[F.sum(n).alias(n) for n in counts])
    before = per_range.select("feature", "range", *[
        F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"{n}_before") for n in counts])
    totals = ranges.groupBy("feature").agg(*[
        F.coalesce(F.sum(F.when(F.col("value").isNotNull() == there, F.col(n))), F.lit(0)).alias(f"{n}_{name}")
        for n in counts for name, there in (("present", True), ("missing", False))])

    up_to = Window.partitionBy("feature", "range").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = present.select("feature", "range", *[F.sum(n).over(up_to).alias(n) for n in counts])
    shares = running.join(F.broadcast(before), ["feature", "range"]).join(
        F.broadcast(totals), "feature").select("feature", *[
            (F.col(n) + F.col(f"{n}_before")).cast(EXACT).alias(n) for n in counts],
            *[F.col(f"{n}_present").cast(EXACT).alias(f"{n}_present") for n in counts])
    # Over the common denominator the shares are whole numbers.
    first, *others = counts
    gaps = shares.groupBy("feature").agg(*[
        F.max(F.abs(F.col(first) * F.col(f"{n}_present") - F.col(n) * F.col(f"{first}_present"))
              .cast("double")).alias(f"{n}_gap") for n in others])

    names = matrix.sparkSession.createDataFrame(list(enumerate(features)), "id int, name string")
    wide = names.join(totals, F.col("id") == F.col("feature"), "left").drop("feature").join(
        gaps, F.col("id") == F.col("feature"), "left")

    def count(column: str) -> Column:
        return F.coalesce(column, F.lit(0)).cast("bigint")

    base = count(f"{first}_present")
    weekly = F.array(*[F.struct(
        F.lit(w).alias("week"), base.alias("n_base"), count(f"{n}_present").alias("n_week"),
        F.try_divide(count(f"{n}_missing").cast("double"),
                     (count(f"{n}_missing") + count(f"{n}_present")).cast("double")).alias("null_share"),
        F.try_divide(F.col(f"{n}_gap"), base.cast("double") * count(f"{n}_present").cast("double"))
        .alias("drift")) for w, n in zip(WEEKS[1:], others)])
    return wide.select(F.col("name").alias("feature"), F.inline(weekly))
