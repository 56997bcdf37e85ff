"""How document filters interact: what each removes in every order of applying them.

Which filter removes a document depends only on the set of filters it fails and
on the order. So documents are counted per set of failures, and orders are judged
on these few counts: the removal step of a set is the lowest position that any of
its filters has in the order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import portions, texts_of
from ledgerlens.sources.intermediate import stored

# The filters, in the order of their bits in a failure mask.
FILTERS = {
    "A": "under 200 words",
    "B": "under half of the words are distinct",
    "C": "over 2 % of the characters are capital letters A to Z",
    "D": "holds one of # $ % & * |",
    "E": "repeats the text of a document with a smaller id",
}
REPEATS = 1 << list(FILTERS).index("E")
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SIGNS = b"#$%&*|"


def text_failures(text: str) -> int:
    """Mask of the filters A to D that a text fails."""
    data = text.encode("utf-8")
    words = data.split()  # at the six ASCII white-space characters only
    capitals = len(data) - len(data.translate(None, CAPITALS))
    failed = (len(words) < 200,
              100 * len(set(words)) < 50 * len(words),
              100 * capitals > 2 * len(text),
              len(data.translate(None, SIGNS)) < len(data))
    return sum(fails << bit for bit, fails in enumerate(failed))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` and failure mask: ``n``, of these ``good`` and ``toxic`` ones.

    ``part`` is the document's source, empty for a null. A null text counts as
    empty. Of equal texts, one row with the smallest id passes filter E; repeated
    rows count as copies and null ids come last. ``labels`` marks documents by
    ``doc_id`` with ``quality`` and ``toxic``; a mark given by any of several
    labels counts, and documents without labels are neither good nor toxic.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in portions(texts_of(batch.column(2))):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(texts)), batch.column(1).slice(done, len(texts)),
                     pa.array(map(text_failures, texts), pa.int32()),
                     pa.array((hashlib.sha256(t.encode("utf-8")).digest() for t in texts), pa.binary())],
                    names=["doc_id", "part", "mask", "digest"])
                done += len(texts)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    judged = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text").mapInArrow(
        judge, f"doc_id {id_type}, part string, mask int, digest binary")
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"),
        F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    rows = stored(judged.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]), "judged")

    # Copies fail the same filters, so a first row is moved from "fails E" to
    # "passes E" by counts alone, and no group of copies has to meet in one task.
    own = F.struct("part", "mask", "good", "toxic")
    first = rows.groupBy("digest").agg(
        F.min_by(own, F.struct(F.col("doc_id").isNull(), "doc_id")).alias("own")).select("own.*")
    repeats = F.col("mask").bitwiseOR(F.lit(REPEATS))
    weighed = (rows.select("part", repeats.alias("mask"), "good", "toxic", F.lit(1).alias("n"))
               .unionByName(first.select("part", repeats.alias("mask"), "good", "toxic",
                                         F.lit(-1).alias("n")))
               .unionByName(first.withColumn("n", F.lit(1))))
    return weighed.groupBy("part", "mask").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"),
        F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def removal_steps(size: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders of ``size`` filters, and the step at which each removes each failure mask.

    Steps count from 0; ``size`` stands for never.
    """
    orders = np.array(list(permutations(range(size))))
    position = np.argsort(orders, axis=1)
    fails = np.arange(1 << size)[:, None] >> np.arange(size) & 1
    # Minimum over the filters of (position of the filter) + (0 if failed, else too far).
    too_far = np.where(fails == 1, 0, size)
    return orders, np.minimum((position[:, None, :] + too_far).min(axis=2), size)


def audit_orders(counts: DataFrame, names: str = "".join(FILTERS)) -> DataFrame:
    """What each filter removes at each step of every order, per part.

    ``counts`` holds ``part``, ``mask``, ``n``, ``good`` and ``toxic``, one row per
    part and mask; bit i of a mask stands for the filter ``names[i]``. Returns one
    row per part, order and step, zeros included; a part without rows has none.
    """
    size = len(names)
    measures = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def audit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        orders, step_of = removal_steps(size)
        labels = ["".join(names[f] for f in order) for order in orders]
        fails = (np.arange(1 << size)[:, None] >> np.arange(size) & 1).astype(np.int64)
        places = (np.arange(len(orders))[:, None] * (size + 1) + step_of).ravel()

        def scatter(weights: np.ndarray) -> np.ndarray:
            """Sum of the weights that each order removes at each step."""
            sums = np.zeros(len(orders) * (size + 1), np.int64)
            np.add.at(sums, places, np.tile(weights, len(orders)))
            return sums.reshape(len(orders), size + 1)[:, :size]

        for frame in frames:
            for part, cells in zip(frame["part"], frame["cells"]):
                n, good, toxic = np.zeros((3, 1 << size), np.int64)
                for cell in cells:
                    n[cell["mask"]], good[cell["mask"]], toxic[cell["mask"]] = (
                        cell["n"], cell["good"], cell["toxic"])
                removed = scatter(n)
                shapley = np.zeros(size, np.int64)
                np.add.at(shapley, orders.ravel(), removed.ravel())
                yield pd.DataFrame({
                    "part": part,
                    "filter_order": np.repeat(labels, size),
                    "step": np.tile(np.arange(1, size + 1, dtype=np.int32), len(orders)),
                    "kept": (n.sum() - removed.cumsum(axis=1)).ravel(),
                    "removed": removed.ravel(),
                    "redundant": ((n @ fails)[orders] - removed).ravel(),
                    "unique_fails": n[1 << orders].ravel(),
                    "good_lost": scatter(good).ravel(),
                    "toxic_lost": scatter(toxic).ravel(),
                    "shapley": shapley[orders].ravel()})

    cells = F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells")
    schema = "part string, filter_order string, step int, " + ", ".join(
        f"{m} bigint" for m in measures)
    return counts.groupBy("part").agg(cells).mapInPandas(audit, schema)
