"""Token counts of whole texts under a word-level BPE vocabulary.

Counting needs no ids, only how many symbols survive the merges. Distinct
pre-tokens are merged together: their symbols lie in one ragged numpy array,
and each round applies every pre-token's own lowest-ranked pair at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ledgerlens.llm.batches import Memo, portions, texts_of
from ledgerlens.llm.vocabulary import (
    byte_letters,
    merges_of_spec,
    read_spec,
    special_tokens,
)
from ledgerlens.llm.word_bpe import WordSplitter

NEVER = np.iinfo(np.int64).max


class MergeTable:
    """The merges of a vocabulary, looked up by symbol pair."""

    def __init__(self, spec: dict):
        vocab = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"] or ""
        letters = byte_letters()
        self.inner = np.zeros(256, np.int64)
        self.last = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.inner[byte] = vocab[letter]
            self.last[byte] = vocab[letter + suffix]
        self.size = max(vocab.values()) + 1
        merges = np.array(merges_of_spec(spec), np.int64).reshape(-1, 3)
        keys = merges[:, 0] * self.size + merges[:, 1]
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order, merges[order, 2]

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair; NEVER where there is no merge."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        known = self.keys[at] == wanted
        return np.where(known, self.ranks[at], NEVER), self.made[at]

    def surviving_symbols(self, pieces: list[str]) -> np.ndarray:
        """How many symbols each non-empty pre-token has once no merge applies."""
        encoded = [p.encode("utf-8") for p in pieces]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        data = np.frombuffer(b"".join(encoded), np.uint8)
        owner = np.repeat(np.arange(len(pieces)), lengths)
        symbols = self.inner[data]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[data[ends]]
        counts = lengths.copy()
        while len(symbols) > 1:
            together = owner[:-1] == owner[1:]
            ranks, made = self.look_up(symbols[:-1], symbols[1:])
            ranks[~together] = NEVER
            lowest = np.full(len(pieces), NEVER)
            np.minimum.at(lowest, owner[:-1], ranks)
            chosen = (ranks == lowest[owner[:-1]]) & (ranks != NEVER)
            if not chosen.any():
                break
            chosen = _without_overlaps(chosen)
            at = np.flatnonzero(chosen)
            symbols[at] = made[at]
            np.subtract.at(counts, owner[at], 1)
            # Pre-tokens without a merge in this round are finished.
            keep = lowest[owner] != NEVER
            keep[at + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return counts


def _without_overlaps(chosen: np.ndarray) -> np.ndarray:
    """Of pairs that share a symbol, take the first, third, ... from the left."""
    at = np.arange(len(chosen))
    run_start = np.maximum.accumulate(np.where(chosen, -1, at)) + 1
    return chosen & ((at - run_start) % 2 == 0)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    Returns one row per input row: the id, ``n_bytes``, ``n_tokens`` and
    ``over_limit``. A null or empty text has 0 bytes and tokens; null and
    repeated ids pass through. Other columns are not read. Special strings of
    the vocabulary count as one token each where they stand in a text.
    """
    spec = read_spec(tokenizer_path)
    shared = docs.sparkSession.sparkContext.broadcast(
        (MergeTable(spec), special_tokens(spec), WordSplitter(tokenizer_path)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, special, splitter = shared.value
        memo = Memo(table.surviving_symbols)
        specials = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        for batch in batches:
            n_bytes: list[int] = []
            n_tokens: list[int] = []
            for texts in portions(texts_of(batch.column(1))):
                parts = [specials.split(t) for t in texts]
                words = [list(chain.from_iterable(splitter.words(p) for p in own))
                         for own in parts]
                memo.learn(chain.from_iterable(words))
                n_bytes += [len(t.encode("utf-8")) for t in texts]
                n_tokens += [len(own) - 1 + int(sum(map(memo.__getitem__, w)))
                             for own, w in zip(parts, words)]
            counts = pa.array(n_tokens, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_bytes, pa.int64()), counts,
                 pa.array([n > limit for n in n_tokens], pa.bool_())],
                names=["id", "n_bytes", "n_tokens", "over_limit"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(
        count, f"id {id_type}, n_bytes bigint, n_tokens bigint, over_limit boolean",
    ).withColumnRenamed("id", id_column)
