"""Probabilities that match observed fraud rates.

Balanced class weights inflate a model's scores. An isotonic curve, the
non-decreasing function closest to the labels, maps them back. Rows are
calibrated by a curve that has not seen them: each half of the rows, even and
odd ids, takes that of the other half.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def curve() -> IsotonicRegression:
    """The estimator of a curve, for rows from ``observed_rates``."""
    return IsotonicRegression(featuresCol="fraud_probability", labelCol="rate", weightCol="n",
                              predictionCol="calibrated_probability")


def observed_rates(scores: DataFrame) -> DataFrame:
    """Fraud rate and number of rows at each distinct score."""
    return scores.groupBy("fraud_probability").agg(
        F.avg("actual_fraud").alias("rate"), F.count("*").cast("double").alias("n"))


def cross_calibrated(scores: DataFrame) -> DataFrame:
    """Labelled scores with ``calibrated_probability``, null if the other half is empty."""
    columns = ["txn_id", "actual_fraud", "fraud_probability"]
    odd = F.pmod(F.col("txn_id"), F.lit(2))
    halves = [scores.select(*columns).where(odd == side) for side in (0, 1)]
    calibrated = []
    for own, other in (halves, halves[::-1]):
        if other.head(1):
            calibrated.append(curve().fit(observed_rates(other)).transform(own))
        else:
            calibrated.append(own.withColumn("calibrated_probability", F.lit(None).cast("double")))
    return calibrated[0].unionByName(calibrated[1])
