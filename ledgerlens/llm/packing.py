"""Packing of tokenised documents into training sequences with little padding.

Documents are cut into full sequences and one rest. The rests are packed by
their length histogram alone: longest lengths first, each into the shortest
pack that still has room, with a count for every packing pattern. The patterns
then meet the documents again by rank: the r-th rest of a length takes the r-th
place that the patterns hold for that length. The driver sees only the
histogram, which has one entry for each length up to the sequence size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.batches import Memo, portions, texts_of
from ledgerlens.sources.intermediate import stored
from ledgerlens.llm.vocabulary import (
    BYTE_LEVEL_SPLIT,
    ranks_of_spec,
    read_spec,
    special_tokens,
)

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 1


class Places(NamedTuple):
    """Where the pieces of one length go, by rank, in one packing pattern.

    The piece of rank ``first + i`` lies in sequence ``sequence + i % packs`` at
    ``offset + (i // packs) * length``.
    """

    length: int
    first: int
    sequence: int
    packs: int
    offset: int


def pack_histogram(counts: dict[int, int], size: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Packing patterns for ``counts`` pieces of each length, at most ``size`` long.

    Returns (number of packs, [(length, pieces of it in a pack), ...]) for each
    pattern. Lengths are placed longest first, into the shortest packs with
    room; if there are none, new packs take as many pieces as they hold.
    """
    open_packs: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}

    def put(total: int, packs: int, content: list[tuple[int, int]]) -> None:
        if packs:
            open_packs.setdefault(total, []).append((packs, content))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            total = min(open_packs, default=size)
            if total + length > size:
                each = size // length
                put(each * length, left // each, [(length, each)])
                put(left % each * length, min(left % each, 1), [(length, left % each)])
                break
            packs, content = open_packs[total].pop()
            if not open_packs[total]:
                del open_packs[total]
            each = min((size - total) // length, max(1, left // packs))
            filled = min(packs, left // each)
            put(total + each * length, filled, [*content, (length, each)])
            put(total, packs - filled, content)
            left -= filled * each
    return [pattern for total in sorted(open_packs, reverse=True)
            for pattern in open_packs[total]]


def places_of(patterns: list[tuple[int, list[tuple[int, int]]]]) -> list[Places]:
    """Number the packs of all patterns and give each length its places by rank."""
    used: dict[int, int] = {}
    places, sequence = [], 0
    for packs, content in patterns:
        offset = 0
        for length, each in content:
            first = used.get(length, 0)
            places.append(Places(length, first, sequence, packs, offset))
            used[length] = first + packs * each
            offset += length * each
        sequence += packs
    return places


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS,
                     separator_id: int = SEPARATOR_ID, id_column: str = "doc_id",
                     text_column: str = "text", with_ids: bool = True) -> DataFrame:
    """Tokenise whole texts and cut each document's ids into pieces of ``size``.

    Every document ends with ``separator_id``, so an empty or null text is one
    piece of one id. Returns the id, ``start``, ``length``, ``ids_crc32`` and
    ``doc_tokens`` of each piece and, if asked for, its ``ids``.
    """
    spec = read_spec(tokenizer_path)
    shared = docs.sparkSession.sparkContext.broadcast(
        (ranks_of_spec(spec), special_tokens(spec)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, special = shared.value
        merger = tiktoken.Encoding("pieces", pat_str=r"(?s).+", mergeable_ranks=ranks,
                                   special_tokens={})
        memo = Memo(lambda pieces: (
            np.array(merger.encode_single_token(p) if p in ranks
                     else merger._encode_single_piece(p), "<u4").tobytes()
            for p in (piece.encode("utf-8") for piece in pieces)))
        pieces_of = regex.compile(BYTE_LEVEL_SPLIT).findall
        whole = {text: np.array(i, "<u4").tobytes() for text, i in special.items()}
        parts_of = regex.compile(f"({'|'.join(map(regex.escape, special))})").split
        end = np.array(separator_id, "<u4").tobytes()
        for batch in batches:
            done = 0
            for texts in portions(texts_of(batch.column(1))):
                rows: list[tuple] = []
                parts = [parts_of(t) for t in texts]
                pieces = [[pieces_of(p) if p not in whole else None for p in own]
                          for own in parts]
                memo.learn(chain.from_iterable(
                    found for own in pieces for found in own if found))
                for at, (own, found) in enumerate(zip(parts, pieces), done):
                    ids = memoryview(b"".join(chain.from_iterable(
                        (whole[p],) if f is None else map(memo.__getitem__, f)
                        for p, f in zip(own, found))) + end)
                    total = len(ids) // 4
                    rows += [(at, s, min(size, total - s),
                              zlib.crc32(ids[4 * s:4 * (s + size)]), total,
                              bytes(ids[4 * s:4 * (s + size)]) if with_ids else None)
                             for s in range(0, total, size)]
                done += len(texts)
                at, *columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at, pa.int64())),
                     *(pa.array(c, pa.int64()) for c in columns[:4]),
                     pa.array(columns[4], pa.binary())],
                    names=["id", "start", "length", "ids_crc32", "doc_tokens", "ids"])

    id_type = docs.schema[id_column].dataType.simpleString()
    cut_up = docs.select(id_column, text_column).mapInArrow(
        cut, f"id {id_type}, start bigint, length bigint, ids_crc32 bigint, "
             "doc_tokens bigint, ids binary").withColumnRenamed("id", id_column)
    return cut_up if with_ids else cut_up.drop("ids")


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS,
                id_column: str = "doc_id") -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in that sequence.

    Pieces of one sequence follow each other without gaps from 0. Rows with
    equal or null ids are packed like any other.
    """
    groups = F.pmod(F.xxhash64(id_column, "start"), F.lit(1024)).cast("int")
    pieces = pieces.withColumn("_group", groups)
    group_counts = stored(pieces.groupBy("length", "_group").count(), "piece-counts")
    histogram = {r["length"]: r["n"] for r in group_counts.groupBy("length")
                 .agg(F.sum("count").alias("n")).collect()}
    places = places_of(pack_histogram(histogram, size))

    # The rank of a piece among those of its length: its place in its group,
    # after all pieces of the groups before.
    before = group_counts.select("length", "_group", (F.sum("count").over(
        Window.partitionBy("length").orderBy("_group")) - F.col("count")).alias("_before"))
    in_group = Window.partitionBy("length", "_group").orderBy(id_column, "start")
    ranked = (pieces.withColumn("_in_group", F.row_number().over(in_group) - 1)
              .join(before, ["length", "_group"])
              .withColumn("_rank", F.col("_before") + F.col("_in_group"))
              .drop("_group", "_in_group", "_before"))

    step = max(histogram.values(), default=0) + 1
    table = np.array(sorted(places), np.int64).reshape(-1, 5)
    shared = pieces.sparkSession.sparkContext.broadcast(table)
    columns = [c for c in pieces.columns if c != "_group"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, firsts, sequences, packs, offsets = shared.value.T
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("_rank").to_numpy()
            at = np.searchsorted(lengths * step + firsts, length * step + rank,
                                 side="right") - 1
            nth = rank - firsts[at]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns),
                 pa.array(sequences[at] + nth % packs[at]),
                 pa.array(offsets[at] + nth // packs[at] * length)],
                names=[*columns, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                       for f in pieces.schema if f.name != "_group")
    return ranked.mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS,
                   id_column: str = "doc_id", text_column: str = "text",
                   with_ids: bool = True) -> DataFrame:
    """Tokenise, cut and pack all documents; one row for each piece.

    The result has the columns of ``tokenised_pieces`` with ``sequence_id`` and
    ``offset``. An empty table gives an empty result.
    """
    pieces = tokenised_pieces(docs, tokenizer_path, size, id_column=id_column,
                              text_column=text_column, with_ids=with_ids)
    return pack_pieces(stored(pieces, "token-pieces"), size, id_column)
