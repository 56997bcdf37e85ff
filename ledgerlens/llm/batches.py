"""Arrow batches of texts, in portions of bounded size.

Spark hands Python a batch by row count, so a batch of long texts can be large.
The helpers here walk it in portions of about ``PORTION_CHARS`` characters; a
single longer text forms a portion of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PORTION_CHARS = 1 << 20
PORTION_BYTES = 4 << 20


def _row_bytes(column: pa.Array) -> np.ndarray:
    """Bytes of each value of a column, as far as its length varies."""
    if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
        lengths = pc.binary_length(column)
    elif pa.types.is_list(column.type):
        lengths = pc.multiply(pc.list_value_length(column), 16)
    else:
        return np.zeros(len(column), np.int64)
    return lengths.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)


def bounded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of Arrow batches in batches of about ``PORTION_BYTES``.

    What a task holds then depends on the length of its longest row, not on how many
    long rows meet in one batch. No row is cut and none is copied.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(sum(map(_row_bytes, batch.columns)))
        starts = [0, *(np.flatnonzero(np.diff(ends // PORTION_BYTES)) + 1).tolist(), batch.num_rows]
        for start, end in zip(starts, starts[1:]):
            yield batch.slice(start, end - start)


def portions(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Consecutive lists of texts; a null text counts as empty."""
    held: list[str] = []
    size = 0
    for text in texts:
        text = text or ""
        if held and size + len(text) > PORTION_CHARS:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def texts_of(column: pa.Array) -> Iterator[str | None]:
    """The texts of an Arrow column, turned into Python strings a few at a time."""
    for start in range(0, len(column), 64):
        yield from column.slice(start, 64).to_pylist()


class Memo(dict):
    """Results of pre-tokens seen before, emptied when it holds ``limit`` of them.

    ``solve`` gets the distinct unseen pre-tokens and returns one result each.
    """

    def __init__(self, solve: Callable[[list[str]], Iterable], limit: int = 400_000):
        super().__init__()
        self.solve = solve
        self.limit = limit

    def learn(self, pieces: Iterable[str]) -> None:
        """Make sure that every one of ``pieces`` has a result."""
        wanted = set(pieces)
        unseen = [p for p in wanted if p not in self]
        if len(self) + len(unseen) > self.limit:
            self.clear()
            unseen = list(wanted)
        if unseen:
            self.update(zip(unseen, self.solve(unseen), strict=True))
