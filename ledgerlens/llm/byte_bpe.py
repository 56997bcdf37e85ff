"""Byte-level BPE encoding and decoding with a two-tier lookup.

Most pre-tokens of a text are whole vocabulary entries. A minimal perfect hash
finds those in one probe; the others are merged pair by pair, with a heap of
candidate merges over the linked bytes of the pre-token.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame

from ledgerlens.llm.batches import Memo, portions, texts_of
from ledgerlens.llm.vocabulary import BYTE_LEVEL_SPLIT, read_ranks

WORD = (1 << 64) - 1


class PerfectHash:
    """Gives each of n fixed keys its own slot from 0 to n - 1.

    Keys are dealt into small buckets. Each bucket, largest first, gets the
    first displacement that sends all its keys to free slots; single keys take
    what is left, stored as a negative number.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.displacements = [0] * max(1, self.size // 3)
        buckets: list[list[tuple[int, bytes]]] = [[] for _ in self.displacements]
        for key in keys:
            code = xxhash.xxh3_64_intdigest(key)
            buckets[code % len(buckets)].append((code, key))
        self.keys: list[bytes | None] = [None] * self.size
        order = sorted(range(len(buckets)), key=lambda b: -len(buckets[b]))
        for bucket in (b for b in order if len(buckets[b]) > 1):
            step = 1
            while True:
                slots = [self._slot(code, step) for code, _ in buckets[bucket]]
                if (len(set(slots)) == len(slots)
                        and all(self.keys[s] is None for s in slots)):
                    break
                step += 1
            self.displacements[bucket] = step
            for slot, (_, key) in zip(slots, buckets[bucket]):
                self.keys[slot] = key
        free = (s for s, key in enumerate(self.keys) if key is None)
        for bucket in (b for b in order if len(buckets[b]) == 1):
            slot = next(free)
            self.displacements[bucket] = -slot - 1
            self.keys[slot] = buckets[bucket][0][1]

    def _slot(self, code: int, step: int) -> int:
        mixed = ((code ^ (step * 0x9E3779B97F4A7C15)) * 0xBF58476D1CE4E5B9) & WORD
        return (mixed >> 31) % self.size

    def find(self, key: bytes) -> int:
        """Slot of ``key``, or -1 if it is none of the keys."""
        if not self.size:
            return -1
        code = xxhash.xxh3_64_intdigest(key)
        step = self.displacements[code % len(self.displacements)]
        slot = -step - 1 if step < 0 else self._slot(code, step)
        return slot if self.keys[slot] == key else -1


class ByteCoder:
    """Encodes pre-tokens to ids and ids back to bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.whole = PerfectHash(list(ranks))
        self.id_at = [ranks[key] for key in self.whole.keys]
        self.token_of = {rank: token for token, rank in ranks.items()}

    def encode_piece(self, piece: bytes) -> list[int]:
        slot = self.whole.find(piece)
        return [self.id_at[slot]] if slot >= 0 else self.merge(piece)

    def merge(self, piece: bytes) -> list[int]:
        """Apply the lowest-ranked merge, the leftmost first, until none is left."""
        rank_of = self.ranks.get
        size = len(piece)
        following = list(range(1, size + 1))
        previous = list(range(-1, size))
        heap = [(rank, i, i + 2) for i in range(size - 1)
                if (rank := rank_of(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = following[start]
            if middle <= start or middle >= size or following[middle] != end:
                continue  # one of the two symbols has been merged since
            following[start] = end
            following[middle] = -1
            previous[end] = start
            before = previous[start]
            if before >= 0 and (rank := rank_of(piece[before:end])) is not None:
                heapq.heappush(heap, (rank, before, end))
            if end < size:
                after = following[end]
                if (rank := rank_of(piece[start:after])) is not None:
                    heapq.heappush(heap, (rank, start, after))
        ids, start = [], 0
        while start < size:
            ids.append(self.ranks[piece[start:following[start]]])
            start = following[start]
        return ids

    def encode_pieces(self, pieces: Iterable[str]) -> Iterator[bytes]:
        """Ids of each pre-token as little-endian unsigned 32-bit integers."""
        for piece in pieces:
            yield np.array(self.encode_piece(piece.encode("utf-8")), "<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        """Bytes of a sequence of ids, as ``encode_pieces`` writes them."""
        return b"".join(map(self.token_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(docs: DataFrame, ranks_path: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Encode every whole text.

    Returns one row per input row: the id, ``n_tokens`` and ``ids``, the token
    ids as little-endian unsigned 32-bit integers. A null or empty text has no
    ids; null and repeated ids pass through; other columns are not read.
    Strings of special tokens are ordinary text.
    """
    return _coded(docs, ranks_path, id_column, text_column, "ids binary",
                  lambda coder, ids: (ids,))


def round_trip_digests(docs: DataFrame, ranks_path: str, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Encode every whole text and decode it again, keeping digests only.

    Returns the columns of ``encode_documents`` with SHA-256 digests of the ids
    (``ids_sha256``) and of the decoded bytes (``decoded_sha256``) in place of
    the ids, for checking a corpus without storing it twice.
    """
    return _coded(docs, ranks_path, id_column, text_column,
                  "ids_sha256 string, decoded_sha256 string",
                  lambda coder, ids: (hashlib.sha256(ids).hexdigest(),
                                      hashlib.sha256(coder.decode(ids)).hexdigest()))


def _coded(docs: DataFrame, ranks_path: str, id_column: str, text_column: str,
           columns: str, describe) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(ByteCoder(read_ranks(ranks_path)))
    names = [c.split()[0] for c in columns.split(", ")]
    kind = pa.binary() if "binary" in columns else pa.string()

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared.value
        memo = Memo(coder.encode_pieces)
        pieces_of = regex.compile(BYTE_LEVEL_SPLIT).findall
        for batch in batches:
            done = 0
            for texts in portions(texts_of(batch.column(1))):
                pieces = list(map(pieces_of, texts))
                memo.learn(chain.from_iterable(pieces))
                ids = [b"".join(map(memo.__getitem__, own)) for own in pieces]
                described = [describe(coder, own) for own in ids]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(texts)),
                     pa.array([len(own) // 4 for own in ids], pa.int64()),
                     *(pa.array(values, kind) for values in zip(*described))],
                    names=["id", "n_tokens", *names])
                done += len(texts)

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(
        code, f"id {id_type}, n_tokens bigint, {columns}").withColumnRenamed("id", id_column)
