"""Fraud rings, feature drift, the weekly backtest and the next model on rows built here."""

import random
import threading
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens import config
from ledgerlens.ml import models
from ledgerlens.ml.split import class_weights
from ledgerlens.operators.drift import feature_drift
from ledgerlens.operators.rings import fraud_rings
from ledgerlens.plans import jobs
from ledgerlens.plans.model_run import FraudModelRun
from ledgerlens.plans.warehouse import PaymentWarehouse


def test_rings_equal_a_union_search(spark):
    draw = random.Random(3)
    # A long chain, a hub, an account that only pays itself, pairs and odd accounts.
    paid = [(f"C{i}", f"C{i + 1}") for i in range(100, 160)]
    paid += [("M1", f"H{i}") for i in range(300)] + [("S", "S"), ("S", "S")]
    paid += [(f"P{draw.randrange(80)}", f"P{draw.randrange(80)}") for _ in range(50)]
    rows = [(a, b, Decimal(i) / 100, 1) for i, (a, b) in enumerate(paid)]
    ignored = [(None, "C100", Decimal(1), 1), ("", "S", Decimal(1), 1), ("M1", "S", Decimal(1), 0),
               ("M1", None, Decimal(1), 1), ("M1", "C100", Decimal(1), None)]
    staged = spark.createDataFrame(rows + ignored, "sender_id string, receiver_id string, "
                                                   "amount decimal(18,2), is_fraud bigint")
    root = {a: a for pair in paid for a in pair}
    for a, b in paid:
        low, high = sorted((root[a], root[b]))
        root = {x: low if r == high else r for x, r in root.items()}
    expected = set()
    for account, ring in root.items():
        own = [r for r in rows if root[r[0]] == ring]
        expected.add((account, ring, sum(r == ring for r in root.values()), len(own),
                      sum((r[2] for r in own), Decimal(0)).quantize(Decimal("0.01"))))
    assert {tuple(r) for r in fraud_rings(staged).collect()} == expected
    assert fraud_rings(staged.limit(0)).count() == 0


def test_drift_is_the_largest_gap_of_the_shares(spark):
    values = {1: [1.0, 2.0, 2.0, 3.0, None], 2: [2.0, 3.0], 3: [None, None], 4: []}
    rows = [(168 * (week - 1) + 1, v, float(i)) for week, own in values.items() for i, v in enumerate(own)]
    rows += [(0, 9.0, 9.0), (745, 9.0, 9.0), (None, 9.0, 9.0)]
    matrix = spark.createDataFrame(rows, "transaction_hour long, x double, y double")
    found = {(r.feature, r.week): tuple(r)[2:] for r in feature_drift(matrix, ("x", "y")).collect()}
    assert len(found) == 8
    assert found["x", 2] == (4, 2, 0.0, 0.25)
    assert found["x", 3] == (4, 0, 1.0, None)
    assert found["x", 4] == found["x", 5] == (4, 0, None, None)


def test_drift_equals_plain_counts(spark, sf0001):
    found = {(r.feature, r.week): r for r in jobs.feature_drift_by_week(spark, sf0001).collect()}
    assert len(found) == 13 * 4
    matrix = jobs._encoded(spark, sf0001, keep=("transaction_hour",)).toPandas()
    matrix = matrix[matrix.transaction_hour.between(1, 744)]
    week = (matrix.transaction_hour.astype(int) - 1) // 168 + 1
    for (feature, w), row in found.items():
        base, own = (np.sort(matrix[feature][week == k].dropna()) for k in (1, w))
        at = np.concatenate([base, own])
        gap = np.abs(np.searchsorted(base, at, "right") / len(base)
                     - np.searchsorted(own, at, "right") / len(own)).max()
        assert (row.n_base, row.n_week) == (len(base), len(own))
        assert row.drift == pytest.approx(gap, abs=1e-12)


def test_rare_fraud_keeps_its_rows_and_classes_stay_balanced(spark):
    assert models.fitting_shares({0: 10_000, 1: 100}, 1000) == {1: 1.0, 0: 0.09}
    assert models.fitting_shares({0: 10_000, 1: 5000}, 1000) == {1: 0.1, 0: 0.05}
    columns = [F.lit(0.0).alias(f) for f in config.FEATURE_COLUMNS]
    rows = spark.range(20_000).select(F.col("id").alias("txn_id"), *columns,
                                      (F.col("id") % 100 == 0).cast("long").alias("is_fraud"))
    drawn = models.weighted_rows(rows, limit=2000).groupBy("is_fraud").agg(
        F.count("*").alias("n"), F.sum("weight").alias("w")).toPandas().set_index("is_fraud")
    assert drawn.n[1] == 200 and 1600 < drawn.n[0] < 2000
    assert drawn.w[1] == pytest.approx(10_000) and drawn.w[0] == pytest.approx(10_000, rel=0.1)


def test_models_are_fitted_on_all_training_rows(spark):
    zeros = [F.lit(0.0).alias(f) for f in config.FEATURE_COLUMNS]
    rows = spark.range(310_000).select(F.col("id").alias("txn_id"), *zeros,
                                       (F.col("id") % 100 == 0).cast("long").alias("is_fraud"))
    assert models.weighted_rows(rows).count() == 310_000
    run = FraudModelRun(spark, "/unused")
    run.matrix = lambda: rows
    run.split = lambda: rows.select("txn_id", "is_fraud", F.lit(False).alias("in_test"))
    run.weights = lambda: class_weights(run.split())
    fitted = run._training_rows(8).agg(F.count("*").alias("n"), F.sum("weight").alias("w")).first()
    assert fitted.n == 310_000 and fitted.w == pytest.approx(310_000)


def test_candidates_share_their_test_rows_and_one_is_chosen(spark, sf001):
    found = jobs.next_model_iteration(spark, sf001).collect()
    assert {r.model for r in found} == {"forest", "forest_smote", "boosted_trees"}
    assert sum(r.chosen for r in found) == 1 and len({(r.n_test, r.n_test_fraud) for r in found}) == 1
    assert all(0 < r.threshold <= 0.5 and r.roc_auc > 0.8 for r in found)
    saved = PaymentWarehouse(spark, sf001).store.read("next_model").first()
    assert [(saved.model, saved.threshold)] == [(r.model, r.threshold) for r in found if r.chosen]
