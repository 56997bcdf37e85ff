"""TreeSHAP on a fixed tree, checked against enumeration of feature subsets."""

import itertools
import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from ledgerlens import config
from ledgerlens.ml import explain, models
from ledgerlens.ml.explain import expected_value, leaves_of_tree, tree_contributions

# One tree: split on feature 0 at 0.5, then feature 1 at 0.5 in both branches.
# Leaf covers 50, 10, 20, 20 and class-1 shares 0, 0.2, 0.5, 1.
FIXED_TREE = {
    0: {"stats": [68, 32], "left": 1, "right": 2, "feature": 0, "threshold": 0.5},
    1: {"stats": [58, 2], "left": 3, "right": 4, "feature": 1, "threshold": 0.5},
    2: {"stats": [10, 30], "left": 5, "right": 6, "feature": 1, "threshold": 0.5},
    3: {"stats": [50, 0], "left": -1, "right": -1, "feature": None, "threshold": 0.0},
    4: {"stats": [8, 2], "left": -1, "right": -1, "feature": None, "threshold": 0.0},
    5: {"stats": [10, 10], "left": -1, "right": -1, "feature": None, "threshold": 0.0},
    6: {"stats": [0, 20], "left": -1, "right": -1, "feature": None, "threshold": 0.0},
}


def test_fixed_tree_values():
    leaves = leaves_of_tree(FIXED_TREE)
    assert expected_value(leaves) == pytest.approx(0.32)
    x = np.array([[0, 0], [0, 1], [1, 0], [1, 1]], dtype=float)
    phi = tree_contributions(leaves, x)
    expect = [(-0.243333, -0.076667), (-0.303333, 0.183333), (0.365, -0.185), (0.455, 0.225)]
    for row, (a, b) in zip(phi, expect):
        assert row[0] == pytest.approx(a, abs=1e-6) and row[1] == pytest.approx(b, abs=1e-6)


def _random_tree(rng, n_features, depth):
    nodes, next_id = {}, [1]

    def grow(node_id, level):
        if level == depth or rng.random() < 0.2:
            nodes[node_id] = {"stats": [float(rng.integers(1, 30)), float(rng.integers(0, 30))],
                              "left": -1, "right": -1, "feature": None, "threshold": 0.0}
            return nodes[node_id]["stats"]
        left, right = next_id[0], next_id[0] + 1
        next_id[0] += 2
        ls, rs = grow(left, level + 1), grow(right, level + 1)
        nodes[node_id] = {"stats": [ls[0] + rs[0], ls[1] + rs[1]], "left": left, "right": right,
                          "feature": int(rng.integers(0, n_features)),
                          "threshold": float(rng.integers(0, 4)) + 0.5}
        return nodes[node_id]["stats"]

    grow(0, 0)
    return nodes


def _cond_expectation(nodes, x, present):
    def walk(i):
        n = nodes[i]
        if n["left"] < 0:
            return n["stats"][1] / sum(n["stats"])
        if n["feature"] in present:
            return walk(n["left"] if x[n["feature"]] <= n["threshold"] else n["right"])
        cl, cr = sum(nodes[n["left"]]["stats"]), sum(nodes[n["right"]]["stats"])
        return (cl * walk(n["left"]) + cr * walk(n["right"])) / (cl + cr)
    return walk(0)


def test_matches_subset_enumeration():
    rng = np.random.default_rng(7)
    m = 4
    for _ in range(5):
        nodes = _random_tree(rng, m, depth=5)
        x = rng.integers(0, 5, size=(6, m)).astype(float)
        phi = tree_contributions(leaves_of_tree(nodes), x)
        for r in range(len(x)):
            for i in range(m):
                others = [j for j in range(m) if j != i]
                total = 0.0
                for k in range(m):
                    for s in itertools.combinations(others, k):
                        w = math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m)
                        total += w * (_cond_expectation(nodes, x[r], set(s) | {i})
                                      - _cond_expectation(nodes, x[r], set(s)))
                assert phi[r, i] == pytest.approx(total, abs=1e-12)


def test_forest_is_explained_without_collecting_its_nodes(spark, tmp_path, monkeypatch):
    features = [F.pmod(F.xxhash64("txn_id", F.lit(i)), F.lit(9)).cast("double").alias(f)
                for i, f in enumerate(config.FEATURE_COLUMNS)]
    rows = spark.range(600).withColumnRenamed("id", "txn_id").select("txn_id", *features).withColumn(
        "is_fraud", F.when(F.col("amount") * F.col("balance_mismatch") + F.col("sender_balance_after") > 30, 1)
        .otherwise(0)).localCheckpoint()
    path = str(tmp_path / "forest")
    models.forest_pipeline(numTrees=5, maxDepth=9).fit(models.weighted_rows(rows)).write().save(path)

    def refuse(self):
        raise AssertionError("the node table passed through one process")

    with monkeypatch.context() as patched:
        patched.setattr(DataFrame, "collect", refuse)
        trees = explain.forest_trees(spark, explain.forest_stage_path(path, spark))
        wide = explain.shap_wide(spark, trees, rows.withColumn("feature_values", F.array(*config.FEATURE_COLUMNS)))
    total = F.aggregate("shap", F.col("base_value"), lambda a, b: a + b)
    scored = models.score(PipelineModel.load(path), rows).join(wide.select("txn_id", total.alias("total")), "txn_id")
    off = scored.agg(F.count("*"), F.max(F.abs(F.col("total") - F.col("fraud_probability")))).first()
    assert off[0] == 600 and off[1] < 1e-9
