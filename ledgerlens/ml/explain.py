"""Path-dependent TreeSHAP contributions of a random forest, as a Spark job.

For a tree, a row and a feature i, the Shapley value of i for the tree's
class-1 probability, with absent features averaged over the branches in
proportion to training cover, adds up over leaves (Lundberg, Erion and Lee,
"Consistent individualized feature attribution for tree ensembles", 2018).
For a leaf with value v, let S be the features split on along its path; for
each j in S, z_j is the product of the cover ratios of the path's splits on
j, and o_j is 1 if the row satisfies all of them. The leaf adds

    v * (o_i - z_i) * integral_0^1 prod_{j in S, j != i} (z_j + t (o_j - z_j)) dt

to feature i. The integrand is a polynomial of degree below 13, so a 7-point
Gauss-Legendre rule is exact. The forest's value is the mean over trees.

A row matters to a leaf only through the bit pattern (o_j), and to a small subtree
only through the outcomes of its splits. So a subtree is evaluated once per distinct
outcome and looked up by each row, which costs far less than every leaf for every row.

The trees are read and packed by Spark tasks, one tree at a time, and broadcast one
by one. Rows stay in their partitions and are processed in Arrow batches.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens import config

_GL_NODES, _GL_WEIGHTS = np.polynomial.legendre.leggauss(7)
GL_T = (_GL_NODES + 1.0) / 2.0
GL_W = _GL_WEIGHTS / 2.0


# Outcomes of a subtree's splits and of the path above it that are told apart at once.
OUTCOME_BITS = 16
# Rows explained together. More rows share more outcomes but need more memory.
ROWS_TOGETHER = 100_000

# A tree is a plain tuple of arrays by node id, so it ships to executors without this
# module: (feature, threshold, left, right, value, cover, splits). The left child
# takes rows with x <= threshold and is below 0 for a leaf; value is a node's class-1
# share, cover its weighted training rows, and splits the number of splits from the
# node on that lead to fraud, -1 where there is none.


def leaves_of_tree(nodes: dict[int, dict]) -> tuple[np.ndarray, ...]:
    """Pack one tree (nodes by id, root id 0, children after parents) down to its leaves."""
    stats = [nodes[i]["stats"] for i in range(len(nodes))]
    cover = np.array([float(sum(s)) for s in stats])
    fraud = np.array([float(s[1]) if len(s) > 1 else 0.0 for s in stats])
    value = np.divide(fraud, cover, out=np.zeros(len(nodes)), where=cover > 0)
    feature, threshold, left, right = (
        np.array([nodes[i][name] or 0 for i in range(len(nodes))])
        for name in ("feature", "threshold", "left", "right"))
    splits = np.where(value > 0, 0, -1)
    for i in np.flatnonzero(left >= 0)[::-1]:
        below = splits[[left[i], right[i]]]
        splits[i] = 1 + below.clip(0).sum() if below.max() >= 0 else -1
    return feature, threshold, left, right, value, cover, splits


def expected_value(tree: tuple[np.ndarray, ...]) -> float:
    """Mean of the leaves' class-1 shares, weighted by cover."""
    _, _, left, _, value, cover, _ = tree
    return float((cover * value)[left < 0].sum() / cover[0])


def _leaf_contributions(value: float, zero_fracs: list[float]) -> np.ndarray:
    """What a leaf adds to each feature of its path (rows), for every bit pattern (columns)."""
    products = value * GL_W[None, :]
    for z in zero_fracs:
        products = np.concatenate([products * (z * (1 - GL_T)), products * (z + GL_T * (1 - z))])
    z = np.array(zero_fracs)[:, None]
    satisfied = ((1 - z) / (z + GL_T * (1 - z))) @ products.T
    failed = products @ (-1 / (1 - GL_T))
    bits = np.arange(len(products)) >> np.arange(len(zero_fracs))[:, None] & 1
    return np.where(bits, satisfied, failed)


def _add_subtree(tree: tuple[np.ndarray, ...], node: int, path: dict[int, float], codes: np.ndarray,
                 goes_left: Callable[[int], np.ndarray], phit: np.ndarray, grouped: bool) -> None:
    """Add what the leaves under ``node`` contribute into ``phit`` (features x rows).

    ``path`` holds z_j of the features split on above, in the order of their bits
    in ``codes``; ``goes_left`` tells for a split which rows satisfy it. Rows are
    ``grouped`` once each stands for all rows with the same outcomes.
    """
    feature, _, left, right, value, cover, splits = tree
    if splits[node] < 0:
        return
    if left[node] < 0:
        if path:
            at = codes.astype(np.intp)
            for f, added in zip(path, _leaf_contributions(value[node], list(path.values()))):
                phit[f] += added.take(at)
        return
    if not grouped and len(path) + splits[node] <= OUTCOME_BITS:
        inner, ahead = [], [node]
        while ahead:
            i = ahead.pop()
            if splits[i] > 0:
                inner.append(i)
                ahead += [left[i], right[i]]
        outcomes = codes.copy()
        for bit, i in enumerate(inner, len(path)):
            outcomes |= goes_left(i) << np.uint16(bit)
        found = np.flatnonzero(np.bincount(outcomes))
        places = np.zeros(found[-1] + 1, np.intp)
        places[found] = np.arange(len(found))
        at = places.take(outcomes)
        found = found.astype(np.uint16)
        known = {i: found >> np.uint16(bit) & np.uint16(1) for bit, i in enumerate(inner, len(path))}
        sums = np.zeros((len(phit), len(found)))
        _add_subtree(tree, node, path, found & np.uint16((1 << len(path)) - 1), known.__getitem__,
                     sums, True)
        for f in {*path, *feature[inner].tolist()}:
            phit[f] += sums[f].take(at)
        return
    f = int(feature[node])
    bit = np.uint16(list(path).index(f) if f in path else len(path))
    before = codes if f in path else codes | np.uint16(1) << bit
    satisfied = goes_left(node)
    for child, fails in ((left[node], satisfied ^ np.uint16(1)), (right[node], satisfied)):
        z = path.get(f, 1.0) * cover[child] / cover[node]
        _add_subtree(tree, child, {**path, f: z}, before & ~(fails << bit), goes_left, phit, grouped)


def _add_tree(tree: tuple[np.ndarray, ...], xt: np.ndarray, phit: np.ndarray) -> None:
    """Add one tree's contributions into ``phit`` (features x rows) for rows ``xt``."""
    feature, threshold = tree[:2]
    _add_subtree(tree, 0, {}, np.zeros(xt.shape[1], np.uint16),
                 lambda node: (xt[feature[node]] <= threshold[node]).astype(np.uint16), phit, False)


def tree_contributions(tree: tuple[np.ndarray, ...], x: np.ndarray) -> np.ndarray:
    """SHAP values (rows x features) of one tree for the rows in ``x``."""
    return forest_contributions([tree], x)


def forest_contributions(forest: Iterable[tuple[np.ndarray, ...]], x: np.ndarray) -> np.ndarray:
    """SHAP values (rows x features) of the forest: the mean over its trees."""
    xt = np.ascontiguousarray(x.T, dtype=np.float64)
    phit = np.zeros_like(xt)
    n_trees = 0
    for tree in forest:
        _add_tree(tree, xt, phit)
        n_trees += 1
    return (phit / max(n_trees, 1)).T


def forest_trees(spark: SparkSession, forest_path: str) -> DataFrame:
    """Trees of a saved forest, packed from its stored node table: one row per tree.

    Each row has the tree's id, its expected value and its pickled arrays.
    """
    # Ship this module's functions by value: executors need not have it installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def pack(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
        tree = leaves_of_tree({n["id"]: n for n in nodes.to_dict("records")})
        return pd.DataFrame({"tree": [key[0]], "expected": [expected_value(tree)],
                             "packed": [pickle.dumps(tree)]})

    threshold = F.coalesce(F.try_element_at("nodeData.split.leftCategoriesOrThreshold", F.lit(1)), F.lit(0.0))
    return (spark.read.parquet(f"{forest_path}/data")
            .select("treeID", "nodeData.id", F.col("nodeData.impurityStats").alias("stats"),
                    F.col("nodeData.leftChild").alias("left"), F.col("nodeData.rightChild").alias("right"),
                    F.col("nodeData.split.featureIndex").alias("feature"), threshold.alias("threshold"))
            .groupBy("treeID").applyInPandas(pack, "tree int, expected double, packed binary"))


def forest_stage_path(pipeline_path: str, spark: SparkSession) -> str:
    """Folder of the forest stage inside a saved two-stage pipeline."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(f"{pipeline_path}/stages")
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(s.getPath().getName() for s in fs.listStatus(base))
    return f"{pipeline_path}/stages/{names[-1]}"


def _together(batches: Iterator[pa.RecordBatch], rows: int = ROWS_TOGETHER) -> Iterator[pa.Table]:
    """Join batches until they hold enough rows."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= rows:
            yield pa.Table.from_batches(waiting)
            waiting = []
    if any(b.num_rows for b in waiting):
        yield pa.Table.from_batches(waiting)


def shap_wide(spark: SparkSession, trees: DataFrame, rows: DataFrame) -> DataFrame:
    """txn_id, the 13 feature values and contributions (model feature order) and the base value.

    ``rows`` holds txn_id, the 13 features as the model reads them and
    ``feature_values``, an array of the values to report with them.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    # One tree at a time passes through here, so the forest is never held whole.
    shared = {t.tree: (t.expected, spark.sparkContext.broadcast(t.packed)) for t in trees.toLocalIterator()}
    forest = [packed for _, (_, packed) in sorted(shared.items())]
    base = float(np.mean([expected for _, (expected, _) in sorted(shared.items())]))
    features = list(config.FEATURE_COLUMNS)

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _together(batches):
            x = np.column_stack([table.column(f).to_numpy() for f in features])
            phi = forest_contributions((pickle.loads(packed.value) for packed in forest), x)
            shap = pa.FixedSizeListArray.from_arrays(pa.array(phi.ravel()), len(features))
            yield from pa.table(
                {"txn_id": table.column("txn_id"), "feature_values": table.column("feature_values"),
                 "shap": shap.cast(pa.list_(pa.float64())),
                 "base_value": np.full(len(phi), base)}).to_batches()

    return rows.select("txn_id", "feature_values", *features).mapInArrow(
        explain, "txn_id bigint, feature_values array<double>, shap array<double>, base_value double")


def shap_long(wide: DataFrame) -> DataFrame:
    """One row per row and feature: value, contribution and base value."""
    names = F.array(*[F.lit(f) for f in config.FEATURE_COLUMNS])
    cells = F.posexplode(F.arrays_zip("feature_values", "shap")).alias("i", "cell")
    return wide.select("txn_id", "base_value", cells).select(
        "txn_id", names[F.col("i")].alias("feature"), F.col("cell.feature_values").alias("feature_value"),
        F.col("cell.shap").alias("shap_value"), "base_value")


def importance(shap: DataFrame) -> DataFrame:
    """Features ranked by mean absolute contribution; ties by name."""
    g = shap.groupBy("feature").agg(F.avg(F.abs("shap_value")).alias("mean_abs_shap"))
    w = Window.orderBy(F.col("mean_abs_shap").desc(), F.col("feature").asc())
    return g.withColumn("rank", F.row_number().over(w).cast("int"))


def top_reasons(shap: DataFrame, k: int = 3) -> DataFrame:
    """Per row, its k features with the largest contribution; ties by name."""
    w = Window.partitionBy("txn_id").orderBy(F.col("shap_value").desc(), F.col("feature").asc())
    return (shap.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k))
