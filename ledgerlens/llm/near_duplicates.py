"""Near-duplicate documents by an exact Jaccard join of their word shingles.

Two documents are linked when their shingle sets have a Jaccard similarity of
at least 0.8. The join works in the metric space of the Jaccard distance:

* The first pivots are single shingles. A document is nearer than 1 to the
  pivot {s} only if it holds s, so each pivot has a region of documents. Linked
  documents share one of the rarest fifth of their shingles, so a document
  enters the regions of those only. (Whole documents are poor first pivots:
  nearly all pairs are at distance 1, which tells nothing apart.)
* The distance to the set of all shingles depends on size alone, so by the
  triangle inequality partners lie in a window of sizes. Regions are cut into
  size classes, and each document also enters the next class.
* In each region one document is the next pivot and all members are compared
  with it, which connects most groups of copies. Small regions then compare
  members that are not connected yet. Crowded ones first let go the members
  that hold too many shingles of their own to be linked with any other; then
  they take more pivots and join what is left again, until all members are
  connected or compared.

A bit sketch with one-sided error sorts out most pairs; the others are decided
on their whole sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.batches import bounded
from ledgerlens.llm.shingles import shingle_sequences, shingle_sets
from ledgerlens.operators.components import components
from ledgerlens.sources.intermediate import stored

PERCENT = 80

# Shingles that occur in many documents go last when the rarest are chosen. They
# are found by counting one hash in SAMPLED exactly; those around a frequent one
# are taken as frequent too, as they mostly stem from the same passage. Which
# shingles count as frequent changes the work, not the result. So they are only
# marked in a map of MARKS bits by their hash, which has the same size for any
# input; with about FREQUENT_SHINGLES and their surroundings, few others are marked.
SAMPLED = 16
FREQUENT = 8
AROUND = 24
FREQUENT_SHINGLES = 2_000_000
MARKS = 1 << 26
# Bits in each part of the map, as Spark's bitmap functions build them.
MARKS_TOGETHER = 1 << 15

REMEMBERED_SETS = 100_000
SMALL_REGION = 64
PIVOTS = 256


def sketch(own: np.ndarray) -> bytes:
    """A bit for each shingle's hash, in 4 to 8 bits for each shingle."""
    bits = np.zeros(max(64, 1 << int(4 * len(own) - 1).bit_length()), np.uint8)
    bits[own & np.uint64(len(bits) - 1)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def may_link(a: bytes, b: bytes, sizes: int) -> bool:
    """False only if two sets, of ``sizes`` shingles together, cannot be linked.

    Each bit in which the sketches differ needs a shingle that only one has.
    """
    x, y = (np.frombuffer(s, np.uint8) for s in (a, b))
    while len(x) > len(y):
        x = x[:len(x) // 2] | x[len(x) // 2:]
    while len(y) > len(x):
        y = y[:len(y) // 2] | y[len(y) // 2:]
    differing = int(np.bitwise_count(x ^ y).sum())
    return (100 + PERCENT) * differing <= (100 - PERCENT) * sizes


def linked(a: bytes, b: bytes) -> bool:
    """Whether two whole sets reach the similarity."""
    x, y = (np.frombuffer(s, np.uint64) for s in (a, b))
    both = np.sort(np.concatenate([x, y]), kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= PERCENT * (len(x) + len(y) - common)


def _sampled(own: np.ndarray) -> np.ndarray:
    return own[own >> np.uint64(40) & np.uint64(SAMPLED - 1) == 0]


def _sets(docs: DataFrame) -> DataFrame:
    """Size, digest, sketch and sampled shingles of every document's set."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            sets = list(shingle_sets(batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, sets), pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                          pa.binary()),
                 pa.array([sketch(s) if len(s) else None for s in sets], pa.binary()),
                 pa.array([_sampled(s).view(np.int64) for s in sets], pa.list_(pa.int64()))],
                names=["id", "n_shingles", "digest", "sketch", "sampled"])

    return docs.mapInArrow(describe, "id bigint, n_shingles bigint, digest binary, "
                                     "sketch binary, sampled array<bigint>")


def _frequent(docs: DataFrame, sets: DataFrame) -> np.ndarray:
    """A map with the bits of frequent shingles and of those around them set."""
    counted = stored(
        sets.select("id", F.explode("sampled").alias("shingle"))
        .groupBy("shingle").agg(F.count("*").alias("n"), F.min("id").alias("id"))
        .where(F.col("n") >= FREQUENT), "shingle-counts")
    powers = counted.groupBy(F.floor(F.log2("n")).alias("power")).count().collect()
    least, total = 63, 0
    for row in sorted(powers, key=lambda r: -r["power"]):
        total += row["count"] * SAMPLED
        if total > FREQUENT_SHINGLES:
            break
        least = row["power"]
    chosen = stored(counted.where(F.col("n") >= F.lit(2.0 ** least)).groupBy("id")
                    .agg(F.collect_list("shingle").alias("found")), "frequent")

    def look_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            near = [np.empty(0, np.uint64)]
            for sequence, found in zip(shingle_sequences(batch.column(0)),
                                       batch.column(1).to_pylist()):
                at = np.flatnonzero(np.isin(sequence, np.array(found, np.int64).view(np.uint64)))
                places = (at[:, None] + np.arange(-AROUND, AROUND + 1)).ravel()
                near.append(sequence[np.unique(places[(places >= 0) & (places < len(sequence))])])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.unique(np.concatenate(near)).view(np.int64))], names=["shingle"])

    bit = F.col("shingle").bitwiseAND(MARKS - 1)
    parts = (docs.join(chosen, "id").select("text", "found").mapInArrow(look_around, "shingle bigint")
             .groupBy(F.floor(bit / MARKS_TOGETHER).alias("part"))
             .agg(F.bitmap_construct_agg(bit % MARKS_TOGETHER).alias("bits")))
    marks = np.zeros((MARKS // MARKS_TOGETHER, MARKS_TOGETHER // 8), np.uint8)
    for row in parts.toLocalIterator():
        marks[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return marks.ravel()


def marked(marks: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Which of the shingles have their bit set."""
    bits = shingles & np.uint64(MARKS - 1)
    return (marks[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _region_entries(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(shingle, id) for the rarest shingles of each document, one more than may differ."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = shared.value
        seen: set[bytes] = set()
        for batch in bounded(batches):
            found, owners = [], []
            for i, own in enumerate(shingle_sets(batch.column(1))):
                digest = xxhash.xxh3_64_digest(own.tobytes()) + len(own).to_bytes(8, "big")
                if not len(own) or digest in seen:
                    continue  # a copy of a set adds nothing to its regions
                if len(seen) >= REMEMBERED_SETS:
                    seen.clear()  # copies that come twice are only more work
                seen.add(digest)
                often = marked(marks, own)
                own = np.concatenate([own[~often], own[often]])
                found.append(own[:len(own) + 1 - -(-PERCENT * len(own) // 100)])
                owners.append(np.full(len(found[-1]), i))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)),
                     batch.column(0).take(pa.array(np.concatenate(owners)))],
                    names=["shingle", "id"])

    return docs.mapInArrow(enter, "shingle bigint, id bigint")


def _decide(pairs: DataFrame, table: DataFrame, column: str,
            test: Callable[[bytes, bytes, int], bool]) -> DataFrame:
    """The pairs (a, b, sizes) for which ``test`` holds on a column of ``table``."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            values = (batch.column(c).to_pylist() for c in ("of_a", "of_b", "sizes"))
            kept = pa.array([test(*v) for v in zip(*values)], pa.bool_())
            yield batch.select(["a", "b", "sizes"]).filter(kept)

    own = table.select("id", column)
    return (pairs.join(own.toDF("a", "of_a"), "a").join(own.toDF("b", "of_b"), "b")
            .mapInArrow(keep, "a bigint, b bigint, sizes bigint"))


def _exact_links(docs: DataFrame, sets: DataFrame, sizes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Of candidate pairs, those that are linked."""
    pairs = (pairs.where("a != b").select(F.least("a", "b").alias("a"),
                                          F.greatest("a", "b").alias("b")).distinct()
             .join(sizes.toDF("a", "size_a"), "a").join(sizes.toDF("b", "size_b"), "b")
             .where(100 * F.least("size_a", "size_b") >= PERCENT * F.greatest("size_a", "size_b"))
             .select("a", "b", (F.col("size_a") + F.col("size_b")).alias("sizes")))
    likely = stored(_decide(pairs, sets, "sketch", may_link), "likely-pairs")
    wanted = stored(likely.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "wanted")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array((s.tobytes() for s in shingle_sets(batch.column(1))),
                                           pa.binary())],
                names=["id", "shingles"])

    texts = docs.join(wanted, "id").select("id", "text")
    whole_sets = stored(texts.mapInArrow(whole, "id bigint, shingles binary"), "whole-sets")
    return stored(_decide(likely, whole_sets, "shingles", lambda a, b, _: linked(a, b)), "links")


def _with_partners(docs: DataFrame, sizes: DataFrame, regions: DataFrame) -> DataFrame:
    """The members of ``regions`` that may be linked with another member.

    Shingles that no other member of any region holds are in no intersection, so
    a member's other shingles bound its similarity to the smallest set around.
    """
    wanted = stored(regions.select("id").distinct(), "wanted")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            for i, own in enumerate(shingle_sets(batch.column(1))):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own.view(np.int64)),
                     batch.column(0).take(pa.array(np.full(len(own), i)))],
                    names=["shingle", "id"])

    alone = (docs.join(wanted, "id").select("id", "text")
             .mapInArrow(spread, "shingle bigint, id bigint")
             .groupBy("shingle").agg(F.min("id").alias("id"), F.max("id").alias("high"))
             .where("id = high").groupBy("id").agg(F.count("*").alias("alone")))
    members = stored(regions.join(sizes, "id").join(stored(alone, "alone"), "id", "left")
                     .fillna(0, "alone"), "members")
    smallest = members.groupBy("shingle").agg(F.min("n_shingles").alias("least"))
    return members.join(smallest, "shingle").where(
        (100 + PERCENT) * (F.col("n_shingles") - F.col("alone"))
        >= PERCENT * (F.col("n_shingles") + F.col("least"))).select("shingle", "id")


def _labelled(members: DataFrame, links: DataFrame) -> DataFrame:
    labels = components(links).withColumnRenamed("node", "id")
    return members.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))


def join_near_duplicates(docs: DataFrame, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """Connect documents through links of at least 0.8 Jaccard similarity.

    Returns one row per input row: the id, ``n_shingles`` and
    ``component_id``, the smallest id that links reach, its own included.
    Documents without words are linked with nothing. Rows with a null id get a
    null component and link nothing; rows that repeat an id are one document.
    Ids are whole numbers; other columns are not read.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sets = stored(_sets(docs), "shingle-sets")

    # Equal sets stand behind their smallest id from here on.
    same = (sets.where("digest IS NOT NULL AND id IS NOT NULL")
            .groupBy("digest").agg(F.min("id").alias("first")))
    first = stored(sets.select("id", "n_shingles", "digest").join(same, "digest", "left")
                   .select("id", "n_shingles", "first"), "first-ids")
    known = docs.where("id IS NOT NULL")
    region = Window.partitionBy("shingle")
    # Most regions hold one document; they end here, in the one pass that gathers regions.
    entries = (_region_entries(known, _frequent(known, sets.where("id IS NOT NULL")))
               .select("shingle", "id", F.min("id").over(region).alias("low"),
                       F.max("id").over(region).alias("high"))
               .where("low != high").select("shingle", "id"))
    aliases = stored(first.where("first != id").select("id", "first").distinct(), "aliases")
    chosen = stored(sets.where("id IS NOT NULL").dropDuplicates(["id"])
                    .select("id", "n_shingles", "sketch"), "chosen-sets")
    sizes = chosen.select("id", "n_shingles")
    size_class = F.floor(F.log("n_shingles") / np.log(100 / PERCENT) - 1e-9)
    members = stored(entries.join(aliases, "id", "left")
                     .select("shingle", F.coalesce("first", "id").alias("id")).distinct()
                     .join(sizes, "id")
                     .select("shingle", "id",
                             F.explode(F.array(size_class, size_class + 1)).alias("class"))
                     .select(F.xxhash64("shingle", "class").alias("shingle"), "id"), "regions")

    def pivots_of(regions: DataFrame, slots: int) -> DataFrame:
        slot = F.pmod(F.xxhash64("id"), F.lit(slots)).alias("slot")
        return (regions.groupBy("shingle", slot)
                .agg(F.min_by("id", F.xxhash64("id", F.lit(1))).alias("pivot"))
                .select("shingle", "pivot"))

    def divided(regions: DataFrame, links: DataFrame) -> DataFrame:
        """Members of regions that are not all connected, with the largest part of each."""
        labelled = stored(_labelled(regions, links), "labelled")
        parts = labelled.groupBy("shingle", "label").agg(F.count("*").alias("n"))
        main = (parts.groupBy("shingle")
                .agg(F.max_by("label", F.struct("n", "label")).alias("main"),
                     F.sum("n").alias("crowd"), F.count("*").alias("parts")).where("parts > 1"))
        return stored(labelled.join(main, "shingle").drop("parts"), "divided")

    def with_pivots(regions: DataFrame, pivots: DataFrame) -> DataFrame:
        return regions.join(pivots, "shingle").select(F.col("id").alias("a"),
                                                      F.col("pivot").alias("b"))

    links = _exact_links(docs, chosen, sizes, with_pivots(members, pivots_of(members, 1)))
    apart = divided(members, links)
    small = apart.where(F.col("crowd") <= SMALL_REGION)
    pairs = (small.select("shingle", F.col("id").alias("a"), F.col("label").alias("label_a"))
             .join(small.select("shingle", F.col("id").alias("b"), "label"), "shingle")
             .where("a < b AND label_a != label").select("a", "b"))
    links = stored(links.union(_exact_links(docs, chosen, sizes, pairs)), "links")

    crowded = stored(apart.where(F.col("crowd") > SMALL_REGION).select("shingle", "id"), "crowded")
    left = stored(_with_partners(known, sizes, crowded), "crowded")
    while left.head(1):
        # Members outside the largest connected part of a region become pivots.
        apart = divided(left, links)
        pivots = stored(pivots_of(apart.where("label != main"), PIVOTS), "pivots")
        links = stored(links.union(_exact_links(docs, chosen, sizes, with_pivots(apart, pivots))), "links")
        left = stored(apart.select("shingle", "id").join(
            pivots.withColumnRenamed("pivot", "id"), ["shingle", "id"], "left_anti"), "crowded")

    labelled = stored(_labelled(first.withColumnRenamed("id", "own")
                                .withColumn("id", F.coalesce("first", "own")), links), "labelled")
    smallest = labelled.groupBy("label").agg(F.min("own").alias("component_id"))
    return labelled.join(smallest, "label", "left").select(
        F.col("own").alias(id_column), "n_shingles", "component_id")
