"""Hashes of the word shingles of many texts at once.

The bytes of an Arrow column are hashed in place, without a Python object for
each word, so that a pass over a large corpus costs little more than reading it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

SHINGLE_WORDS = 5
ROWS = 256  # texts hashed together
PIECE = 1 << 16  # bytes summed up together

MIX = np.uint64(0x9E3779B97F4A7C15)
BASE = 0xD6E8FEB86659FD93
BLANK = np.array([bytes([b]).isspace() for b in range(256)])
# A-Z have the codes of a-z.
CODES = np.array([xxhash.xxh3_64_intdigest(bytes([b]).lower()) for b in range(256)], np.uint64)
PLACES = np.array([xxhash.xxh3_64_intdigest(b"place", k) | 1 for k in range(SHINGLE_WORDS)],
                  np.uint64)


def _powers(base: int) -> np.ndarray:
    factors = np.full(PIECE, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


POWERS = _powers(BASE)
INVERSES = _powers(pow(BASE, -1, 1 << 64))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each word: a polynomial of its bytes, as a difference of running sums."""
    found = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + PIECE, "right")))
        piece = data[starts[i]:ends[j - 1]]
        if len(piece) > PIECE:  # a single word
            found[i] = xxhash.xxh3_64_intdigest(piece.tobytes().lower())
        else:
            sums = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(CODES[piece] * POWERS[:len(piece)], out=sums[1:])
            first, last = starts[i:j] - starts[i], ends[i:j] - starts[i]
            found[i:j] = (sums[last] - sums[first]) * INVERSES[first]
        i = j
    return _mixed(found)


def _sequences(texts: pa.Array) -> Iterator[np.ndarray]:
    texts = texts.fill_null("").cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]

    blank = BLANK[data]
    edge = np.ones(len(data) + 1, bool)  # whether a word cannot go on from one byte to the next
    edge[1:-1] = blank[1:] | blank[:-1]
    edge[bounds] = True
    starts = np.flatnonzero(~blank & edge[:-1])
    ends = np.flatnonzero(~blank & edge[1:]) + 1
    words = _word_hashes(data, starts, ends)

    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    rolled = np.zeros(len(words), np.uint64)
    for k, place in enumerate(PLACES):
        rolled += padded[k:k + len(words)] * place
    rolled = _mixed(rolled)
    for a, b in pairwise(np.searchsorted(starts, bounds).tolist()):
        if 0 < b - a < SHINGLE_WORDS:
            short = (words[a:b] * PLACES[:b - a]).sum(keepdims=True) + np.uint64(b - a)
            yield _mixed(short)
        else:
            yield rolled[a:max(a, b - SHINGLE_WORDS + 1)]


def shingle_sequences(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text, 64-bit hashes of its five-word shingles in order.

    Words are separated by ASCII white space and A-Z are lower-cased. Fewer
    than five words form one shingle; a null text or one without words has none.
    """
    for start in range(0, len(column), ROWS):
        yield from _sequences(column.slice(start, ROWS))


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; much faster here than ``np.unique``."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return values[new]


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, sorted."""
    return map(_distinct, shingle_sequences(column))
