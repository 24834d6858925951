"""Words of whole texts as 64-bit hashes, computed on whole Arrow columns with NumPy.

A word is a run of bytes that are not ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return). The hash of a byte run is a
polynomial over random byte values; prefix sums give every word, and every run
of words, without a loop over either.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# Bytes of text hashed at once; a longer text is a piece of its own.
PIECE_BYTES = 1 << 20
# Text that Spark hands to Python at once.
BATCH_BYTES = 8 << 20

_BASE = 0x9E3779B97F4A7C15
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_BYTES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.int64).astype(np.uint64)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]
_powers: list[np.ndarray] = []


def bound_batches(spark: SparkSession) -> None:
    """Hand rows to Python in batches of bounded size: a fixed number of long texts may be huge."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``size`` of each."""
    if not _powers or len(_powers[0]) < size:
        inverse = pow(_BASE, -1, 1 << 64)
        _powers[:] = [np.cumprod(np.full(max(size, PIECE_BYTES), b, np.uint64))
                      for b in (_BASE, inverse)]
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; distinct values stay distinct."""
    for _ in range(2):
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _runs(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for every pair of bounds."""
    up, down = _power_tables(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


@dataclass
class Words:
    """The words of consecutive texts: hashes, byte bounds, and each text's first word."""

    rows: range
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """Index of each word's text, from 0 within this piece."""
        return np.repeat(np.arange(len(self.rows)), self.counts)

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all ``size``-word windows within one text, and their first words."""
        n = len(self.hashes)
        if n < size:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        at = np.arange(n - size + 1)
        owner = self.owner
        at = at[owner[size - 1:] == owner[:n - size + 1]]
        return _runs(self.hashes, at, at + size), at

    def whole(self) -> np.ndarray:
        """One hash per text over all its words."""
        return _runs(self.hashes, self.first[:-1], self.first[1:])


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets and UTF-8 bytes of a string column; a null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return bounds, np.frombuffer(data or b"", np.uint8)


def pieces(column: pa.Array, fold_case: bool = False) -> Iterator[Words]:
    """Split a column of texts into pieces of bounded size and find their words."""
    if not len(column):
        return
    bounds, data = text_buffers(column)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(bounds, bounds[row] + PIECE_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        edges = bounds[row:stop + 1] - bounds[row]
        part = data[bounds[row]:bounds[stop]]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = ~_WHITE[part]
        fresh = np.zeros(len(part) + 1, bool)
        fresh[edges] = True
        start = np.flatnonzero(inside[1:] & (~inside[:-1] | fresh))
        end = np.flatnonzero(inside[:-1] & (~inside[1:] | fresh))
        hashes = _runs((_FOLDED if fold_case else _BYTES)[part], start, end)
        yield Words(range(row, stop), part, start, end, hashes, np.searchsorted(start, edges))
        row = stop


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = 4 * PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of ``column``, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        bounds, _ = text_buffers(batch[column])
        row = 0
        while row < batch.num_rows:
            stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, side="right")) - 1)
            yield batch.slice(row, stop - row)
            row = stop
