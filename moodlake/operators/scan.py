"""Ordered scans for logic that depends on its own earlier decisions.

Trackers and alert cooldowns cannot be written as window functions: each
choice depends on the choices before it. ``sorted_scan`` hash-partitions the
rows by key, sorts each partition by key and order, and walks the partition
batch by batch with one small state machine per key. Memory is one Arrow
batch plus the machine's state, however many rows a key has, so a hot key
costs time in one task but never a whole group in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


class Machine:
    """A per-key state machine fed rows in order.

    ``feed`` takes a pandas slice of consecutive rows of one key and returns
    output tuples; ``finish`` is called once after the key's last row.
    """

    def feed(self, rows: pd.DataFrame) -> list[tuple]:
        raise NotImplementedError

    def finish(self) -> list[tuple]:
        return []


def _key_breaks(pdf: pd.DataFrame, keys: Sequence[str]) -> np.ndarray:
    """Row positions where the key differs from the row before."""
    n = len(pdf)
    change = np.zeros(n, dtype=bool)
    change[0] = True
    for k in keys:
        v = pdf[k].to_numpy()
        change[1:] |= v[1:] != v[:-1]
    return np.flatnonzero(change)


def scan_partition(batches: Iterator[pd.DataFrame], keys: Sequence[str],
                   factory: Callable[[tuple], Machine], columns: Sequence[str]
                   ) -> Iterator[pd.DataFrame]:
    current_key = None
    machine: Machine | None = None
    for pdf in batches:
        if pdf.empty:
            continue
        out: list[tuple] = []
        starts = list(_key_breaks(pdf, keys)) + [len(pdf)]
        for a, b in zip(starts[:-1], starts[1:]):
            key = tuple(pdf[k].iat[a] for k in keys)
            if key != current_key:
                if machine is not None:
                    out.extend(machine.finish())
                machine = factory(key)
                current_key = key
            out.extend(machine.feed(pdf.iloc[a:b]))
        if out:
            yield pd.DataFrame.from_records(out, columns=list(columns))
    if machine is not None:
        tail = machine.finish()
        if tail:
            yield pd.DataFrame.from_records(tail, columns=list(columns))


def sorted_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                factory: Callable[[tuple], Machine], schema: StructType,
                num_partitions: int | None = None) -> DataFrame:
    """Run one ``Machine`` per key over rows sorted by ``order`` within the key."""
    columns = [f.name for f in schema.fields]
    parted = df.repartition(num_partitions, *keys) if num_partitions else df.repartition(*keys)
    ordered = parted.sortWithinPartitions(*keys, *order)
    return ordered.mapInPandas(
        lambda it: scan_partition(it, list(keys), factory, columns), schema)
