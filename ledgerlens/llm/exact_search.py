"""Exact top-k search by inner product, for a query set against all vectors.

Every query is scored against every candidate, block by block, but scores are
never stored. Histograms of the scores find each query's k-th best value: each
pass splits the interval that holds it into bins, counts over all blocks and
keeps one bin, until the interval is a single integer. A last pass keeps the
scores above that value and, of equal ones, the smallest candidate ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.sources.intermediate import stored

SCALE = 1024
BINS = 1024
CANDIDATES_IN_BLOCK = 2048
QUERIES_IN_BLOCK = 512
# Scores stay below this, so that the distance between two fits 64 bits.
HIGHEST_SCORE = 2 ** 62


def whole_numbers(vector: Column) -> Column:
    """floor(1024 * x) of every component; null for a vector that has none to compare."""
    usable = (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(
        vector, lambda x: F.floor(x.cast("double") * SCALE).cast("double")))


def _blocks(vectors: DataFrame, in_block: int, rows: int, name: str, *more: str) -> DataFrame:
    """Rows of about ``in_block`` vectors of one length, dealt out by a hash of the id."""
    count = max(1, -(-rows // in_block))
    return (vectors.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(count)))
            .groupBy("dims", name)
            .agg(F.collect_list(F.struct("vec_id", "vector", *more)).alias(f"{name}_rows")))


def _matrix(cell: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    ids = cell.field("vec_id").to_numpy(zero_copy_only=False)
    return ids, cell.field("vector").flatten().to_numpy().reshape(len(ids), -1)


def _scored(batches: Iterator[pa.RecordBatch], exact_floats: bool):
    """For each pair of blocks: query fields, query ids, candidate ids, scores, own."""
    for batch in batches:
        for i in range(batch.num_rows):
            queries = batch.column("query_block_rows").slice(i, 1).flatten()
            query_ids, q = _matrix(queries)
            ids, c = _matrix(batch.column("block_rows").slice(i, 1).flatten())
            own = query_ids[:, None] == ids[None, :]
            scores = q @ c.T
            scores[own] = 0
            if not exact_floats:
                # Rounded scores tell whether the whole-number ones are in range.
                if np.abs(scores).max() >= HIGHEST_SCORE * (1 - 1e-6):
                    raise ValueError("these vectors have inner products beyond 62 bits")
                scores = q.astype(np.int64) @ c.astype(np.int64).T
            yield queries, query_ids, ids, scores.astype(np.int64), own


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id",
          vector_column: str = "embedding") -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query row.

    ``is_query`` picks the queries among ``vectors``; all rows but those with
    the query's own id are candidates. Components count as floor(1024 * x).
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id. A query with fewer than ``k`` candidates gets them all.
    Query rows that repeat an id are one query, with the smallest of their
    vectors; candidate rows that repeat an id are candidates of their own.
    Rows with a null id, or with a vector that is null, empty or holds a null
    or non-finite component, take no part. Vectors of different lengths are
    not compared. Scores beyond 62 bits are refused.
    """
    usable = stored(vectors.where(is_query.isNotNull() & F.col(id_column).isNotNull())
                    .select(F.col(id_column).cast("long").alias("vec_id"),
                            whole_numbers(F.col(vector_column)).alias("vector"),
                            is_query.alias("is_query"))
                    .where("vector IS NOT NULL").withColumn("dims", F.size("vector")),
                    "vectors")
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    size = usable.agg(F.count("*").alias("rows"), F.count_if("is_query").alias("queries"),
                      F.max(norm).alias("norm")).first()
    # No inner product exceeds the largest squared norm.
    bound = min((size["norm"] or 0.0) * (1 + 1e-9) + 1, HIGHEST_SCORE - 2)
    exact_floats = bound < 2 ** 52
    blocks = stored(_blocks(usable, CANDIDATES_IN_BLOCK, size["rows"], "block"),
                    "candidate-blocks")
    places = blocks.select("dims", "block")

    def against_all(queries: DataFrame, *more: str) -> DataFrame:
        own = _blocks(queries, QUERIES_IN_BLOCK, size["queries"], "query_block", *more)
        return blocks.join(own.join(places, "dims"), ["dims", "block"])

    low = -int(bound) - 1
    width, passes = 1, 0
    while width < 2 * int(bound) + 3:
        width, passes = width * BINS, passes + 1
    queries = usable.where("is_query").groupBy("vec_id").agg(
        F.min(F.struct("vector", "dims")).alias("query")).select(
        "vec_id", "query.vector", "query.dims", F.lit(low).cast("long").alias("low"),
        F.lit(k).cast("long").alias("missing"))

    for _ in range(passes):
        width //= BINS

        def count_bins(batches: Iterator[pa.RecordBatch], width=width):
            for rows, query_ids, _, scores, own in _scored(batches, exact_floats):
                lows = rows.field("low").to_numpy()
                bins = (scores - lows[:, None]) // width
                bins[own | (bins < 0) | (bins >= BINS)] = -1
                at = bins + np.arange(len(bins))[:, None] * (BINS + 1) + 1
                counts = np.bincount(at.ravel(), minlength=len(bins) * (BINS + 1))
                counts = counts.reshape(len(bins), BINS + 1)[:, 1:]
                # Below the k-th best of this block lies nothing that matters.
                above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
                query, found = np.nonzero((counts > 0) & (above < k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[query]), pa.array(found.astype(np.int64)),
                     pa.array(counts[query, found].astype(np.int64))],
                    names=["vec_id", "bin", "n"])

        counted = (against_all(queries, "low").mapInArrow(
            count_bins, "vec_id bigint, bin bigint, n bigint")
            .groupBy("vec_id", "bin").agg(F.sum("n").alias("n")))
        downwards = Window.partitionBy("vec_id").orderBy(F.desc("bin"))
        chosen = (counted.withColumn("reached", F.sum("n").over(downwards))
                  .join(queries.select("vec_id", "missing"), "vec_id")
                  .where("reached >= missing").groupBy("vec_id")
                  .agg(F.max_by(F.struct("bin", (F.col("reached") - F.col("n")).alias("above")),
                                "bin").alias("at")))
        # With fewer candidates than asked for, the lowest bin takes them all.
        queries = stored(queries.join(chosen, "vec_id", "left").select(
            "vec_id", "vector", "dims",
            (F.col("low") + F.coalesce("at.bin", F.lit(0)) * width).alias("low"),
            (F.col("missing") - F.coalesce("at.above", F.lit(0))).alias("missing")), "queries")

    def keep_best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, query_ids, ids, scores, own in _scored(batches, exact_floats):
            order = np.argsort(ids, kind="stable")
            ids, scores, own = ids[order], scores[:, order], own[:, order]
            kth = rows.field("low").to_numpy()[:, None]
            tied = (scores == kth) & ~own
            kept = (scores > kth) & ~own | tied & (np.cumsum(tied, axis=1) <= k)
            query, found = np.nonzero(kept)
            yield pa.RecordBatch.from_arrays(
                [pa.array(query_ids[query]), pa.array(ids[found]),
                 pa.array(scores[query, found])], names=["query_id", "vec_id", "score"])

    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (against_all(queries, "low")
            .mapInArrow(keep_best, "query_id bigint, vec_id bigint, score bigint")
            .withColumn("rank", F.row_number().over(best_first))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
