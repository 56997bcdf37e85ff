"""Calibrated probabilities against a plain statement of the isotonic curve."""

import random

import numpy as np
import pytest

from ledgerlens.ml.calibration import cross_calibrated

SCHEMA = "txn_id long, actual_fraud long, fraud_probability double"


def curve_at(scores, labels, x):
    """Largest of the smallest block means, then a straight line between neighbours."""
    points = sorted(set(scores))
    sums = [sum(y for s, y in zip(scores, labels) if s == p) for p in points]
    sizes = [scores.count(p) for p in points]
    fitted = [max(min(sum(sums[a:b + 1]) / sum(sizes[a:b + 1]) for b in range(i, len(points)))
                  for a in range(i + 1)) for i in range(len(points))]
    return np.interp(x, points, fitted)


def test_straight_between_neighbours(spark):
    rows = [(2, 0, 0.2), (4, 1, 0.4), (6, 0, 0.6), (1, 1, 0.3)]
    got = {r.txn_id: r.calibrated_probability
           for r in cross_calibrated(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == pytest.approx({1: 0.25, 2: 1, 4: 1, 6: 1})


def test_equals_plain_statement(spark):
    rng = random.Random(3)
    rows = [(i, int(rng.random() < s / 25), s / 20) for i in range(120) for s in [rng.randrange(21)]]
    got = cross_calibrated(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(got) == len(rows)
    for r in got:
        other = [(s, y) for i, y, s in rows if i % 2 != r.txn_id % 2]
        assert r.calibrated_probability == pytest.approx(
            curve_at(*map(list, zip(*other)), r.fraud_probability))


def test_an_empty_half_gives_null(spark):
    got = cross_calibrated(spark.createDataFrame([(2, 1, 0.5), (4, 0, 0.1)], SCHEMA)).collect()
    assert [r.calibrated_probability for r in got] == [None, None]
