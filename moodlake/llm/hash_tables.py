"""Sorted hash arrays in the shared checkpoint folder, mapped into memory by workers.

Each bucket of keys is a set of files, one for the keys and one for each field beside
them. A lookup is a binary search, which reads only the pages it touches. Most counts
are small, so a field takes one byte per key, and its few large values have a file of their own.
Several counts of one key take one byte together, since a few combinations make up most of them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
from pyspark.sql import SparkSession

from moodlake.session import local_part, run_folder

OPEN_FILES = 1 << 14
# Stands in a field of bytes for a value that is kept apart.
LARGE = 255
# Bits that a combination of counts may take to be among the common ones.
COMMON_BITS = 20
_HALF = np.uint64(32)


def mounted_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the checkpoint folder, which all workers must have mounted."""
    folder = local_part(run_folder(spark, purpose))
    if "://" in folder:
        raise ValueError(f"workers cannot map files of {folder} into memory; the checkpoint folder must be mounted")
    return folder


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> _HALF) * np.uint64(buckets) >> _HALF).astype(np.int64)


def by_bucket(bucket: np.ndarray, buckets: int) -> np.ndarray:
    """The order that groups entries by bucket and otherwise leaves them as they are."""
    return np.argsort(bucket.astype(np.min_scalar_type(buckets)), kind="stable")


def ascending(keys: np.ndarray) -> np.ndarray:
    """The order that sorts whole numbers, equal ones as they come.

    NumPy sorts numbers much faster than places, so each number takes its place along in its low bits.
    """
    keys = keys.astype(np.uint64, copy=False)
    bits = len(keys).bit_length()
    low = np.uint64((1 << bits) - 1)
    up = min(bits, 64 - int(keys.max(initial=0)).bit_length())
    order = (np.sort(keys << np.uint64(up) & ~low | np.arange(len(keys), dtype=np.uint64)) & low).astype(np.int64)
    if up < bits:
        # The places took the lowest bits of the numbers, which still decide between a few of them.
        ranked = keys[order]
        if (ranked[1:] < ranked[:-1]).any():
            order = order[np.argsort(ranked, kind="stable")]
    return order


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in ascending order, and for each key its place among them."""
    order = ascending(keys)
    ranked = keys[order]
    fresh = np.r_[True, ranked[1:] != ranked[:-1]][:len(keys)]
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(fresh) - 1
    return ranked[fresh], place


def save(folder: str, name: str, bucket: int, **arrays: np.ndarray) -> None:
    """Write arrays under their final names only once complete; a repeated task writes the same."""
    os.makedirs(folder, exist_ok=True)
    files = dict(arrays)
    for field in arrays.keys() - {"key"}:
        values = arrays[field]
        large = np.flatnonzero(values >= LARGE)
        if 0 < len(large) <= len(values) // 32:
            files[field] = np.minimum(values, LARGE).astype(np.uint8)
            files[f"{field}_large"] = np.stack([large, values[large].astype(np.int64)])
        else:
            files[field] = _narrow(values)
    _write(folder, name, bucket, files)


def save_counts(folder: str, name: str, bucket: int, key: np.ndarray, counts: Sequence[np.ndarray]) -> None:
    """Write keys with several counts each: the number of a common combination, or the counts themselves for the rest."""
    os.makedirs(folder, exist_ok=True)
    counts = np.stack(counts)
    bits = COMMON_BITS // len(counts)
    small = (counts < 1 << bits).all(axis=0)
    code = np.zeros(len(key), np.int64)
    for values in counts:
        code = code << bits | np.where(small, values, 0)
    times = np.bincount(code[small], minlength=1 << bits * len(counts))
    common = np.flatnonzero(times)
    common = common[np.argsort(-times[common], kind="stable")[:LARGE]]
    number = np.full(len(times), LARGE, np.uint8)
    number[common] = np.arange(len(common))
    kind = np.where(small, number[code], LARGE).astype(np.uint8)
    rest = np.flatnonzero(kind == LARGE)
    shifts = bits * np.arange(len(counts))[::-1, None]
    _write(folder, name, bucket, {
        "key": key, "kind": kind,
        "kinds": np.pad(common, (0, LARGE + 1 - len(common))) >> shifts & (1 << bits) - 1,
        "rest": _narrow(rest), **{f"rest{i}": _narrow(values[rest]) for i, values in enumerate(counts)}})


def _narrow(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _write(folder: str, name: str, bucket: int, files: dict[str, np.ndarray]) -> None:
    for field, values in files.items():
        path = f"{folder}/{name}-{field}-{bucket}.npy"
        draft = f"{path}.{os.getpid()}"
        with open(draft, "wb") as out:
            np.save(out, values)
        os.replace(draft, path)


class Tables:
    """The sorted arrays in a folder, mapped into memory; a bucket without entries has no files."""

    def __init__(self, folder: str, buckets: int) -> None:
        self.folder, self.buckets = folder, buckets
        self.load = lru_cache(maxsize=OPEN_FILES)(self._load)

    def _load(self, name: str, bucket: int) -> np.ndarray | None:
        path = f"{self.folder}/{name}-{bucket}.npy"
        return np.load(path, mmap_mode="r") if os.path.exists(path) else None

    def values(self, column: str, bucket: int, at: np.ndarray | None = None) -> np.ndarray:
        """A field's values at these places of a bucket, or all of them; none if the bucket has no files."""
        known = self.load(column, bucket)
        if known is None:
            return np.empty(0, np.int64)
        at = np.arange(len(known)) if at is None else at
        found = known[at].astype(np.int64)
        large = self.load(f"{column}_large", bucket) if known.dtype == np.uint8 else None
        if large is not None:
            hidden = np.flatnonzero(found == LARGE)
            found[hidden] = large[1][np.searchsorted(large[0], at[hidden])]
        return found

    def counts(self, table: str, bucket: int, at: np.ndarray | None = None) -> np.ndarray:
        """The saved counts at these places of a bucket, or all of them, one row per count; none if the bucket has no files."""
        kind = self.load(f"{table}-kind", bucket)
        if kind is None:
            return np.empty((1, 0), np.int64)
        at = np.arange(len(kind)) if at is None else at
        kind = kind[at]
        found = self.load(f"{table}-kinds", bucket)[:, kind]
        hidden = np.flatnonzero(kind == LARGE)
        if len(hidden):
            place = np.searchsorted(self.load(f"{table}-rest", bucket), at[hidden])
            for i, values in enumerate(found):
                values[hidden] = self.load(f"{table}-rest{i}", bucket)[place]
        return found

    def find(self, table: str, keys: np.ndarray, fields: tuple[str, ...],
             bucket: np.ndarray | None = None) -> list[np.ndarray]:
        """Fields of the keys, zero where the table has none."""
        found = [np.zeros(len(keys), np.int64) for _ in fields]
        for number, at, place in self._hits(table, keys, bucket):
            for out, field in zip(found, fields):
                out[place] = self.values(f"{table}-{field}", number, at)
        return found

    def find_counts(self, table: str, keys: np.ndarray, size: int, bucket: np.ndarray | None = None) -> np.ndarray:
        """The ``size`` counts of the keys, one row per count, zero where the table has none."""
        found = np.zeros((size, len(keys)), np.int64)
        for number, at, place in self._hits(table, keys, bucket):
            found[:, place] = self.counts(table, number, at)
        return found

    def _hits(self, table: str, keys: np.ndarray,
              bucket: np.ndarray | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per bucket: its number, the places in it of the keys that it has, and where these stand in ``keys``."""
        order = ascending(keys)
        if bucket is None:
            target = bucket_of(keys[order], self.buckets)
        else:
            order = order[by_bucket(bucket[order], self.buckets)]
            target = bucket[order]
        ranked = keys[order]
        starts = np.flatnonzero(np.diff(target, prepend=-1)).tolist()
        for low, high in zip(starts, [*starts[1:], len(order)]):
            number = int(target[low])
            known = self.load(f"{table}-key", number)
            if known is None:
                continue
            at = np.minimum(np.searchsorted(known, ranked[low:high]), len(known) - 1)
            hit = known[at] == ranked[low:high]
            yield number, at[hit], order[low:high][hit]
