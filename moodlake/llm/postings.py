"""Which values occur more than once in a corpus, found with packed shuffles.

An entry says that a document holds a value (a hash) at a place. A corpus has
about one entry per word, so entries travel as packed arrays, one row per
bucket and batch, instead of one row each. A value that a batch already holds
twice needs no answer: its entries go straight on to their documents, and a
single witness stands for them in the value's bucket. A value held by a third
of all documents therefore sends its bucket one entry per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake.llm.words import mix

SCHEMA = "bucket int, kind int, ids binary, vals binary, places binary"
_ARROW = pa.schema([("bucket", pa.int32()), ("kind", pa.int32()), ("ids", pa.binary()),
                    ("vals", pa.binary()), ("places", pa.binary())])

# Text per bucket; a bucket's entries must fit into a task several times over.
BUCKET_BYTES = 2 << 20
# Entries gathered in a task before they are packed and sent.
FLUSH_ENTRIES = 1 << 19

ASK, WITNESS, KNOWN, FACT = range(4)


def bucket_count(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> int:
    """Number of buckets for these texts, in proportion to their bytes."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return int(total // bucket_bytes) + 8


def pack(bucket: np.ndarray, kind: int, ids: np.ndarray, vals: np.ndarray,
         places: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per bucket with its entries as arrays, in their given order."""
    if not len(ids):
        return
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    bounds = [*first.tolist(), len(order)]
    cut = [[np.ascontiguousarray(a[order[i:j]]).tobytes() for i, j in zip(bounds, bounds[1:])]
           for a in (ids.astype(np.int64), vals.astype(np.uint64), places.astype(np.int32))]
    yield pa.RecordBatch.from_arrays(
        [pa.array(found, pa.int32()), pa.array(np.full(len(found), kind), pa.int32()),
         *[pa.array(c, pa.binary()) for c in cut]], schema=_ARROW)


def unpack(table: pa.Table | pa.RecordBatch, *kinds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All entries of these kinds: document ids, values and places."""
    rows = table.filter(np.isin(table["kind"].to_numpy(zero_copy_only=False), kinds)
                        if table.num_rows else pa.array([], pa.bool_()))
    return tuple(np.frombuffer(b"".join(rows[name].to_pylist()), kind) for name, kind in
                 (("ids", np.int64), ("vals", np.uint64), ("places", np.int32)))


def home(ids: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each document."""
    return (mix(ids.astype(np.uint64)) % np.uint64(buckets)).astype(np.int32)


def _runs_of_equal(vals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorting order of the values, and for each sorted entry the size of its run."""
    order = np.argsort(vals, kind="stable")
    ranked = vals[order]
    first = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]]) if len(vals) else np.empty(0, int)
    return order, np.repeat(np.diff(np.r_[first, len(vals)]), np.diff(np.r_[first, len(vals)]))


def send(entries: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]],
         buckets: int) -> Iterator[pa.RecordBatch]:
    """Pack a task's entries, holding back those whose value the batch itself repeats."""
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def flush() -> Iterator[pa.RecordBatch]:
        ids, vals, places = (np.concatenate(a) for a in zip(*held))
        held.clear()
        order, size = _runs_of_equal(vals)
        again = np.zeros(len(vals), bool)
        again[order] = size > 1
        target = (vals % np.uint64(buckets)).astype(np.int32)
        lone = ~again
        yield from pack(target[lone], ASK, ids[lone], vals[lone], places[lone])
        witness = np.unique(vals[again])
        none = np.zeros(len(witness), np.int64)
        yield from pack((witness % np.uint64(buckets)).astype(np.int32), WITNESS, none, witness, none)
        yield from pack(home(ids[again], buckets), KNOWN, ids[again], vals[again], places[again])

    for entry in entries:
        held.append(entry)
        if sum(len(e[0]) for e in held) >= FLUSH_ENTRIES:
            yield from flush()
    if held:
        yield from flush()


def repeated(packed: DataFrame, buckets: int,
             collect: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Keep entries whose value occurs at least twice and hand them to their documents.

    ``packed`` has the rows of ``send``, and may carry facts about documents
    (kind ``FACT``) addressed to a document's bucket. ``collect`` gets all
    rows of one bucket of documents and returns rows of ``schema``.
    """
    def answer(table: pa.Table) -> pa.Table:
        ids, vals, places = unpack(table, ASK)
        _, seen, _ = unpack(table, WITNESS)
        order, size = _runs_of_equal(np.concatenate([vals, seen]))
        found = order[size > 1]
        found = np.sort(found[found < len(vals)])
        through = table.filter(np.isin(table["kind"].to_numpy(), (KNOWN, FACT)))
        ids, vals, places = ids[found], vals[found], places[found]
        back = list(pack(home(ids, buckets), KNOWN, ids, vals, places))
        return pa.concat_tables([through.cast(_ARROW), pa.Table.from_batches(back, _ARROW)])

    return (packed.groupBy("bucket").applyInArrow(answer, SCHEMA)
            .groupBy("bucket").applyInArrow(collect, schema))
