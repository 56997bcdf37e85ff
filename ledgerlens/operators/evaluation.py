"""Classifier evaluation: confusion matrix, per-class report and exact ROC-AUC.

Each takes a scored DataFrame with a label, a predicted class and/or a score
column and returns a small result DataFrame; the row-level work stays
distributed and only fixed-size summaries are combined.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlens import config
from ledgerlens.functions.risk import band_names


def _binary_rows(scored: DataFrame, label: str) -> DataFrame:
    return scored.where(F.col(label).isin(0, 1))


def _class_grid(spark: SparkSession) -> DataFrame:
    rows = [(a, p) for a in (0, 1) for p in (0, 1)]
    return spark.createDataFrame(rows, "actual int, predicted int")


def confusion_matrix(scored: DataFrame, label: str = "actual_fraud",
                     predicted: str = "predicted_fraud") -> DataFrame:
    """Actual x predicted counts over rows labelled 0 or 1; empty cells give 0."""
    spark = scored.sparkSession
    counts = (_binary_rows(scored, label)
              .groupBy(F.col(label).cast("int").alias("actual"),
                       F.col(predicted).cast("int").alias("predicted"))
              .agg(F.count(F.lit(1)).alias("n")))
    names = F.create_map(*[x for k, v in config.CLASS_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return (_class_grid(spark).join(F.broadcast(counts), ["actual", "predicted"], "left")
            .select("actual", "predicted",
                    names[F.col("actual")].alias("actual_name"),
                    names[F.col("predicted")].alias("predicted_name"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def _ratio(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return _ratio(2 * p * r, p + r)


def class_counts(scored: DataFrame, label: str, predicted: str) -> DataFrame:
    """One row with tp, fp, fn and tn over rows labelled 0 or 1."""
    a, p = F.col(label), F.col(predicted)
    return _binary_rows(scored, label).agg(
        F.count_if((a == 1) & (p == 1)).alias("tp"),
        F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 1) & (p == 0)).alias("fn"),
        F.count_if((a == 0) & (p == 0)).alias("tn"),
    )


def classification_report(scored: DataFrame, label: str = "actual_fraud",
                          predicted: str = "predicted_fraud") -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means.

    Any 0/0 gives 0.
    """
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    total = tp + fp + fn + tn
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_1, f1_0 = _f1(p1, r1), _f1(p0, r0)
    s1, s0 = tp + fn, tn + fp

    def row(name, prec, rec, f1, support):
        return F.struct(F.lit(name).alias("label"), prec.cast("double").alias("precision"),
                        rec.cast("double").alias("recall"), f1.cast("double").alias("f1"),
                        support.cast("bigint").alias("support"))

    def weighted(x0, x1):
        return _ratio(x0 * s0 + x1 * s1, total)

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", none, none, _ratio(tp + tn, total), total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f1_0, f1_1), total),
    )
    return class_counts(scored, label, predicted).select(F.inline(rows))


def roc_auc(scored: DataFrame, label: str = "actual_fraud", score: str = "fraud_probability",
            buckets: int = 1024) -> DataFrame:
    """Exact area under the ROC curve, ties counting one half; one row.

    Rows are first reduced to (distinct score, positives, negatives). The
    running count of negatives below each score is a prefix sum, done in two
    levels so no task sees all scores: scores fall into ``buckets`` ordered
    ranges with about as many distinct scores each, however crowded they lie;
    bucket totals (a fixed-size table) give each bucket's offset, and a window
    inside each bucket adds the rest. Integer sums keep it exact.
    """
    rows = _binary_rows(scored, label)
    s = F.col(score).cast("double")
    per_score = (rows.groupBy(s.alias("s"))
                 .agg(F.count_if(F.col(label) == 1).alias("pos"),
                      F.count_if(F.col(label) == 0).alias("neg"))
                 .where("s IS NOT NULL").checkpoint())
    shares = [k / buckets for k in range(1, buckets)]
    cuts = per_score.agg(F.percentile_approx("s", shares, 10 * buckets)).first()[0] or []
    splits = [-math.inf, *sorted({0.0, *filter(math.isfinite, cuts)}), math.inf]
    per_score = Bucketizer(splits=splits, inputCol="s", outputCol="b",
                           handleInvalid="keep").transform(per_score)
    totals = per_score.groupBy("b").agg(F.sum("neg").alias("b_neg"))
    offsets = totals.select(
        "b", (F.sum("b_neg").over(Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("neg_before_bucket"))
    within = Window.partitionBy("b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (per_score.join(F.broadcast(offsets), "b")
              .withColumn("neg_below", F.coalesce(F.col("neg_before_bucket"), F.lit(0))
                          + F.coalesce(F.sum("neg").over(within), F.lit(0))))
    wide = DecimalType(38, 0)
    twice_wins = (F.col("pos").cast(wide) * (F.col("neg_below") * 2 + F.col("neg")).cast(wide))
    agg = ranked.agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
                     F.sum(twice_wins).alias("twice_wins"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("twice_wins").cast("double")
                 / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double") * 2))
    return agg.select(F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
                      F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
                      auc.alias("auc"))


def _bands(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(i, b) for i, b in enumerate(band_names())],
                                 "band_order int, risk_category string")


def risk_distribution(scored: DataFrame, band: str = "risk_category") -> DataFrame:
    """Rows per risk band, the four bands always present; unbanded rows left out."""
    counts = (scored.where(F.col(band).isNotNull()).groupBy(F.col(band).alias("risk_category"))
              .agg(F.count(F.lit(1)).alias("n")))
    return (_bands(scored.sparkSession).join(F.broadcast(counts), "risk_category", "left")
            .select("risk_category", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def model_performance_by_band(scored: DataFrame, label: str = "is_fraud",
                              predicted: str = "predicted_fraud",
                              band: str = "risk_category") -> DataFrame:
    """Rows, actual frauds and predicted frauds per band, plus the unbanded rows if any."""
    counts = (scored.groupBy(F.col(band).alias("risk_category"))
              .agg(F.count(F.lit(1)).alias("n_txn"),
                   F.count_if(F.col(label) == 1).alias("n_actual_fraud"),
                   F.count_if(F.col(predicted) == 1).alias("n_predicted_fraud")))
    banded = (_bands(scored.sparkSession)
              .join(F.broadcast(counts.where(F.col("risk_category").isNotNull())),
                    "risk_category", "left"))
    unbanded = counts.where(F.col("risk_category").isNull())
    cols = ["risk_category", "n_txn", "n_actual_fraud", "n_predicted_fraud"]
    both = banded.select(*cols).unionByName(unbanded.select(*cols))
    n_txn = F.coalesce(F.col("n_txn"), F.lit(0)).cast("bigint")
    return both.select(
        "risk_category", n_txn.alias("n_txn"),
        F.coalesce("n_actual_fraud", F.lit(0)).cast("bigint").alias("n_actual_fraud"),
        F.coalesce("n_predicted_fraud", F.lit(0)).cast("bigint").alias("n_predicted_fraud"),
        F.try_divide(F.col("n_actual_fraud").cast("double"), n_txn.cast("double"))
        .alias("actual_fraud_rate"))


def threshold_report(scored: DataFrame, label: str = "actual_fraud",
                     score: str = "fraud_probability") -> DataFrame:
    """Precision, recall and F1 of fraud at the thresholds 0.01 to 0.99.

    A row counts as predicted fraud above the threshold. Rows are first counted
    by how many thresholds they exceed, so at most 100 rows meet the thresholds.
    """
    thresholds = F.array(*[F.lit(k / 100) for k in range(1, 100)])
    passed = F.size(F.filter(thresholds, lambda t: F.col(score) > t))
    counts = (_binary_rows(scored, label).groupBy(passed.alias("passed"))
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("pos")))
    above = F.col("passed") >= F.col("k")
    totals = (scored.sparkSession.range(1, 100).withColumnRenamed("id", "k")
              .join(counts.select(F.explode(F.sequence(F.lit(1), F.lit(99))).alias("k"),
                                  "passed", "n", "pos"), "k", "left")
              .groupBy("k").agg(
                  F.coalesce(F.sum("pos"), F.lit(0)).alias("n_actual_fraud"),
                  F.coalesce(F.sum(F.when(above, F.col("n"))), F.lit(0)).alias("n_predicted_fraud"),
                  F.coalesce(F.sum(F.when(above, F.col("pos"))), F.lit(0))
                  .alias("n_true_positive")))
    hits = F.col("n_true_positive")
    precision = _ratio(hits, F.col("n_predicted_fraud"))
    recall = _ratio(hits, F.col("n_actual_fraud"))
    return totals.select(
        (F.col("k") / 100).cast("decimal(3,2)").alias("threshold"), "n_actual_fraud",
        "n_predicted_fraud", "n_true_positive", precision.cast("double").alias("precision_fraud"),
        recall.cast("double").alias("recall_fraud"),
        _ratio(2 * precision * recall, precision + recall).cast("double").alias("f1_fraud"))
