"""Whole texts of an Arrow batch as flat numpy arrays: bytes, words and 64-bit names of their spans.

Names are polynomial hashes, so the name of any span follows from two prefix sums. Equal spans have
equal names in every task, which makes names usable as keys of a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GROUP_BYTES = 2_000_000
U = np.uint64


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit names, one to one."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def seeded(seed: int, count: int) -> np.ndarray:
    """Fixed pseudo-random 64-bit values."""
    with np.errstate(over="ignore"):
        return mixed(np.arange(1, count + 1, dtype=U) * U(0x9E3779B97F4A7C15) + U(seed * 0x632BE59BD9B4E019 % 2**64))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    base = 0x5851F42D4C957F2D
    each = lambda b: np.multiply.accumulate(np.concatenate([np.ones(1, U), np.full(size, b, U)]))
    return each(base), each(pow(base, -1, 2**64))


@lru_cache(maxsize=1)
def _usual_powers() -> tuple[np.ndarray, np.ndarray]:
    """The powers for slices of the usual size, kept in each worker."""
    return _powers(GROUP_BYTES)


class Names:
    """Names of all spans of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        self.powers, inverse = _usual_powers() if len(values) <= GROUP_BYTES else _powers(len(values))
        self.sums = np.concatenate([np.zeros(1, U), np.cumsum(values * inverse[: len(values)], dtype=U)])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The name of each span, its length included; the same wherever the span lies."""
        span = (self.sums[ends] - self.sums[starts]) * self.powers[starts]
        return mixed(span ^ ((ends - starts).astype(U) * U(0x9E3779B97F4A7C15)))


class Texts:
    """Some whole texts, one after the other."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column, "").cast(pa.large_string())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        data = column.buffers()[2]
        self.data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
        self.bounds = offsets - offsets[0]

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and the first word of each text with the end after the last.

        Words are the runs of bytes other than space and 0x09 to 0x0D; no word crosses two texts.
        """
        inside = np.ones(len(self.data) + 1, bool)
        inside[:-1] = (self.data != 32) & ((self.data < 9) | (self.data > 13))
        inside[-1] = False
        first = np.zeros(len(self.data) + 1, bool)
        first[self.bounds] = True
        before = np.append(False, inside[:-1])
        starts = np.flatnonzero(inside & (first | ~before))
        ends = np.flatnonzero(before & (first | ~inside))
        return starts, ends, np.searchsorted(starts, self.bounds)

    def word_names(self, seed: int, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """A name for every word, and the bounds of each text's words; ``fold_case`` treats A-Z as a-z."""
        signs = seeded(seed, 256)
        if fold_case:
            signs[65:91] = signs[97:123]
        starts, ends, bounds = self.words()
        return Names(signs[self.data]).of(starts, ends), bounds


def grouped(batches: Iterator[pa.RecordBatch], text: str, most: int = GROUP_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cuts batches into slices of about ``most`` bytes of text; a longer text is alone."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, done + most, "right")))
            part = batch.slice(start, end - start)
            yield part, Texts(part[text])
            start = end


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups from batches sorted by ``keys``, each with the bounds of its groups."""
    def bounds(table: pa.Table) -> np.ndarray:
        change = np.zeros(table.num_rows, bool)
        for key in keys:
            values = table[key].to_numpy()
            change[1:] |= values[1:] != values[:-1]
        return np.concatenate([[0], np.flatnonzero(change), [table.num_rows]])

    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([*rest, batch])
        cuts = bounds(table)
        if len(cuts) > 2:
            yield table.slice(0, cuts[-2]), cuts[:-1]
        rest = table.slice(cuts[-2]).combine_chunks().to_batches()
    if rest:
        table = pa.Table.from_batches(rest)
        yield table, bounds(table)


def windowed_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    if len(values) < width:
        return values[:0]
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    last = width - size
    return np.minimum(values[: len(values) - last], values[last:]) if last else values
