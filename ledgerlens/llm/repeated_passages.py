"""Removal of passages that earlier documents already hold.

A passage counts as repeated if ``min_words`` words in a row also stand in a
row in one document of a smaller id. It stays there and goes from the others.

Comparing every run of that many words would take a row for each word. So runs
are first grouped by content: the lowest hash among the shorter word sequences
inside a run is its anchor, and neighbouring runs with one anchor form a
segment. Equal runs have equal anchors wherever they stand, so a segment whose
anchor no other document has holds nothing repeated. Most of the others are
equal as a whole to a segment of another document. Only where segments share an
anchor but differ, as at the two ends of a passage, are single runs compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlens.llm.batches import bounded, texts_of
from ledgerlens.sources.intermediate import stored

MIN_WORDS = 50
CHANCE_WORDS = 3
WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Ids are looked up in a map of 8 MB, kept in parts of the size that Spark's bitmaps have.
MAP_PARTS = 2048
PART_BITS = 32_768


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of pairs of hashes; their order counts."""
    mixed = (a ^ (a >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + b
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _sliding(values: np.ndarray, width: int, combine) -> np.ndarray:
    """``combine`` (minimum or hash) over every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = combine(values[:-step], values[step:])
        done += step
    return values


def hashed_runs(text: str | None, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and anchor of every ``min_words`` consecutive words of a text."""
    words = (text or "").encode("utf-8").split()
    count = len(words) - min_words + 1
    if count < 1:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    rest = min_words // 2
    sequences = _sliding(hashes, min_words - rest, _mixed)
    return (_mixed(sequences[:count], sequences[rest:]),
            _sliding(sequences, rest + 1, np.minimum))


def _segments(docs: DataFrame, min_words: int) -> DataFrame:
    """Neighbouring runs with one anchor: place of the first, their number, and a digest of all."""
    longest = min_words // 2 + 1  # so the first and the last run hold all words between them

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            owners, places, counts, lengths, anchors, digests = [], [], [], [], [], []
            for i, text in enumerate(texts_of(batch.column(1))):
                runs, lowest = hashed_runs(text, min_words)
                if not len(runs):
                    continue
                at = np.arange(len(runs))
                changes = np.concatenate([[True], lowest[1:] != lowest[:-1]])
                since = at - np.maximum.accumulate(np.where(changes, at, 0))
                first = np.flatnonzero(since % longest == 0)
                n = np.diff(first, append=len(runs))
                owners.append(np.full(len(first), i))
                places.append(first)
                counts.append(n)
                anchors.append(lowest[first])
                lengths.append(np.full(len(first), len(runs) + min_words - 1))
                digests.append(_mixed(runs[first], runs[first + n - 1]) + n.astype(np.uint64))
            if owners:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.concatenate(owners))),
                     pa.array(np.concatenate(places).astype(np.int32)),
                     pa.array(np.concatenate(counts).astype(np.int32)),
                     pa.array(np.concatenate(lengths).astype(np.int32)),
                     pa.array(np.concatenate(anchors).view(np.int64)),
                     pa.array(np.concatenate(digests).view(np.int64))],
                    names=["id", "at", "n", "words", "anchor", "digest"])

    return docs.mapInArrow(cut, "id bigint, at int, n int, words int, anchor bigint, digest bigint")


def _with_listed(docs: DataFrame, ids: DataFrame, id_column: str) -> DataFrame:
    """Add ``_listed``: false only for rows whose id is not among ``ids`` (column ``id``).

    A bit is set for the hash of each id, so a few other rows are listed, too. Texts
    that a join would leave as they are can so stay where they lie.
    """
    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(MAP_PARTS * PART_BITS))

    bits = (ids.select(F.floor(place("id") / PART_BITS).alias("_part"), (place("id") % PART_BITS).alias("bit"))
            .repartition("_part").groupBy("_part").agg(F.bitmap_construct_agg("bit").alias("_bits")))
    bit = place(id_column) % PART_BITS
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10)
    return (docs.withColumn("_part", F.floor(place(id_column) / PART_BITS))
            .join(F.broadcast(bits), "_part", "left")
            .withColumn("_listed", F.coalesce(F.getbit(byte.cast("int"), (bit % 8).cast("int")) == 1, F.lit(False)))
            .drop("_part", "_bits"))


def _runs_of(docs: DataFrame, segments: DataFrame, min_words: int) -> DataFrame:
    """Hash of every single run of some segments (id, at, n, digest), by place in the segment."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            for i, (text, own) in enumerate(zip(texts_of(batch.column(1)), batch.column(2))):
                runs, _ = hashed_runs(text, min_words)
                at, n, digests = (own.values.field(k).to_numpy() for k in ("at", "n", "digest"))
                place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                where = np.repeat(at, n) + place
                there = where < len(runs)  # another row of this id can be longer
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(there.sum(), batch.column(0)[i].as_py())),
                     pa.array(np.repeat(digests, n)[there]), pa.array(place[there].astype(np.int32)),
                     pa.array(runs[where[there]].view(np.int64))],
                    names=["id", "digest", "place", "hash"])

    wanted = stored(segments.groupBy("id").agg(
        F.collect_list(F.struct("at", "n", "digest")).alias("own")), "places")
    return _with_listed(docs, wanted, "id").where("_listed").join(wanted, "id").select("id", "text", "own").mapInArrow(
        look, "id bigint, digest bigint, place int, hash bigint")


def stretches(found: list[tuple[int, int, int]], words: int, min_words: int) -> list[tuple]:
    """Join repeated runs of a text of ``words`` words to (start, end, holders).

    ``found`` has the first and last of neighbouring runs and the smallest id
    that holds them. Where many documents hold a passage, some have the same
    next word by chance. So up to ``CHANCE_WORDS`` words at an end that only a
    later holder adds stay, unless the text starts or ends with them.
    """
    groups: list[list[tuple[int, int, int]]] = []
    reached = -1
    for run in sorted(found):
        if not groups or run[0] > reached + min_words:
            groups.append([])
        groups[-1].append(run)
        reached = max(reached, run[1])
    joined = []
    for group in groups:
        first, last = group[0][0], max(run[1] for run in group)
        start, end = first, last
        if first > 0:
            start = min((of, max(a, first)) for a, _, of in group if a <= first + CHANCE_WORDS)[1]
        if last + min_words < words:
            end = -min((of, -b) for _, b, of in group if b >= last - CHANCE_WORDS)[1]
        joined.append((start, end + min_words, sorted({of for _, _, of in group})))
    return joined


def find_repeats(docs: DataFrame, min_words: int = MIN_WORDS, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Stretches of words that a document shares with one of a smaller id.

    Each word of a stretch is one of at least ``min_words`` consecutive words
    that a single earlier document holds in the same order. Returns the id,
    ``repeats`` (word positions ``start`` and ``end``, end excluded, in order)
    and ``repeats_of`` (the smallest ids that hold parts of them) of each document
    that has any. Words are separated by ASCII white space. Rows with a null id
    are left out; rows that repeat an id count as one document.
    """
    docs = (docs.select(F.col(id_column).cast("long").alias("id"),
                        F.col(text_column).alias("text")).where("id IS NOT NULL"))

    def in_several(rows: DataFrame, key: str, holder: str) -> DataFrame:
        """Keys that more than one document has."""
        return rows.groupBy(key).agg(F.min(holder).alias("low"), F.max(holder).alias("high")).where(
            "low < high").select(key)

    segments = stored(_segments(docs, min_words), "segments")
    # Most anchors are in one document; those end here, in the one pass that gathers anchors.
    anchored = Window.partitionBy("anchor")
    shared = stored(segments.withColumns({"low": F.min("id").over(anchored), "high": F.max("id").over(anchored)})
                    .where("low < high").drop("low", "high"), "shared-segments")
    first = stored(shared.groupBy("digest").agg(
        F.min(F.struct("id", "at", "n", "anchor")).alias("first")).select("digest", "first.*"),
        "first-holders")

    # Segments that differ under one anchor can still share single runs.
    unlike = first.join(in_several(first, "anchor", "id"), "anchor")
    runs = stored(_runs_of(docs, unlike, min_words), "runs")
    holders = runs.groupBy("hash").agg(F.min("id").alias("of"))
    in_order = Window.partitionBy("digest", "of").orderBy("place")
    single = (runs.join(holders, "hash").withColumn("row", F.col("place") - F.row_number().over(in_order))
              .groupBy("digest", "of", "row").agg(F.min("place").alias("a"), F.max("place").alias("b"))
              .select("digest", "of", "a", "b"))
    alike = first.join(unlike.select("digest"), "digest", "left_anti").select(
        "digest", F.col("id").alias("of"), F.lit(0).alias("a"), (F.col("n") - 1).alias("b"))
    held = stored(single.union(alike), "holders")

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            repeats, holders = [], []
            for words, found in zip(batch.column(1).to_pylist(), batch.column(2)):
                joined = stretches(list(zip(*(found.values.field(k).to_pylist() for k in range(3)))),
                                   words, min_words)
                repeats.append([{"start": a, "end": b} for a, b, _ in joined])
                holders.append(sorted({of for *_, ids in joined for of in ids}))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0),
                 pa.array(repeats, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                 pa.array(holders, pa.list_(pa.int64()))], names=["id", "repeats", "repeats_of"])

    return (shared.select("id", "at", "words", "digest").join(held, "digest").where("id > of")
            .groupBy("id").agg(F.max("words").alias("words"), F.collect_list(F.struct(
                (F.col("at") + F.col("a")).alias("first"), (F.col("at") + F.col("b")).alias("last"),
                "of")).alias("found"))
            .mapInArrow(join_up, "id bigint, repeats array<struct<start:int,end:int>>, "
                                 "repeats_of array<bigint>")
            .withColumnRenamed("id", id_column))


@F.pandas_udf(StringType())
def without_words(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Each text without the words of its spans and the white space after them."""
    def cut(text: str | None, own) -> str | None:
        if own is None or text is None:
            return text
        starts = [m.start() for m in WORD.finditer(text)] + [len(text)]
        kept, at = [], 0
        for span in own:
            kept.append(text[at:starts[span["start"]]])
            at = starts[span["end"]]
        return "".join(kept) + text[at:]

    return pd.Series([cut(t, s) for t, s in zip(texts, spans)], dtype=object)


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of the text.

    All rows and columns stay. A copy of an earlier document is left with an
    empty text, a null text stays null, and a text without repeats is unchanged.
    Rows that repeat an id count one after the other.
    """
    named = docs.where(F.col(id_column).isNotNull())
    if named.groupBy(id_column).count().where("count > 1").head(1):
        # Numbers in the order of the ids, each row its own.
        numbered = stored(docs.repartitionByRange(id_column).sortWithinPartitions(id_column).withColumn(
            "_row", F.when(F.col(id_column).isNotNull(), F.monotonically_increasing_id())), "numbered")
        return remove_repeats(numbered, min_words, "_row", text_column).drop("_row")
    repeats = stored(find_repeats(docs, min_words, id_column, text_column)
                     .select(F.col(id_column).alias("_repeats_id"),
                             F.col("repeats").alias("_repeats")), "repeats")
    listed = _with_listed(docs, repeats.select(F.col("_repeats_id").alias("id")), id_column)
    cut = (listed.where("_listed").join(repeats, F.col(id_column) == F.col("_repeats_id"), "left")
           .withColumn(text_column, without_words(text_column, "_repeats")))
    return listed.where("NOT _listed").select(docs.columns).union(cut.select(docs.columns))
