"""Near copies among embeddings by cross-polytope hashing.

1. Vectors with equal values form one class, and only one of each class goes on.
2. A vector is turned by random signs and Hadamard transforms. The largest coordinate and
   its sign are its hash: the nearest corner of a cross-polytope.
3. In every hash table a vector lives in one bucket and also visits the buckets of its next
   best corners. Vectors that meet are compared in full, in blocks if a bucket is large.
4. A pair counts only where it meets first, so links can be summed over buckets, and only
   those sums and the links that connect groups leave a task.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.llm.components import components
from moodlake.llm.vectors import comparable, matrix, single_vectors
from moodlake.operators.prefix import materialize
from moodlake.sources.tables import read_table

SIMILARITY = 0.93
# Unrelated vectors that may share a bucket; with more vectors, more hashes make up a bucket.
BUCKET = 256
# Vectors of a bucket compared in one task; larger buckets are cut into blocks.
BLOCK = 2048
# Rows compared with a whole block at once.
_SLICE = 256

_HASHED = "vec_id bigint, dims int, copies bigint, codes array<bigint>"


def table_count(hashes: int) -> int:
    """Tables that find 99 of 100 pairs at the least similarity, for buckets of that many hashes.

    One hash finds about 9 of 10 such pairs with its two visits, and each further one 8 of 10.
    """
    return math.ceil(math.log(0.002) / math.log(1 - 0.88 * 0.8 ** (hashes - 1)))


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, whose length is a power of two."""
    n, size = rows.shape
    step = 1
    while step < size:
        pairs = rows.reshape(n, -1, 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
        step *= 2
    return rows


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, safe for very large and very small values."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def bucket_codes(rows: np.ndarray, hashes: int) -> np.ndarray:
    """Buckets of each row, shaped (row, table, visit); visit 0 is the bucket it lives in."""
    n, dims = rows.shape
    size = 1 << max(1, (dims - 1).bit_length())
    padded = np.zeros((n, size))
    padded[:, :dims] = rows
    signs = np.random.default_rng(dims).choice([-1.0, 1.0], (table_count(hashes), hashes, 3, size))
    corners = min(3, size)
    picks = np.array(list(itertools.product(range(corners), repeat=hashes)))
    visits = min(len(picks), 1 + 2 * hashes)
    tables = []
    for table in signs:
        code, loss = np.zeros((n, len(picks)), np.int64), np.zeros((n, len(picks)))
        for turns, pick in zip(table, picks.T):
            turned = padded
            for sign in turns:
                turned = hadamard(turned * sign)
            far = np.abs(turned)
            best = np.argsort(-far, axis=1, kind="stable")[:, :corners]
            far = np.take_along_axis(far, best, 1)
            corner = 2 * best + (np.take_along_axis(turned, best, 1) < 0)
            code = code * (2 * size) + corner[:, pick]
            loss += ((far[:, :1] - far) ** 2)[:, pick]
        loss[:, 0] = -1
        first = np.argsort(loss, axis=1, kind="stable")[:, :visits]
        tables.append(np.take_along_axis(code, first, 1))
    return np.stack(tables, axis=1)


def _hash_batches(hashes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["dims"].to_numpy()
            for dims in np.unique(lengths):
                part = batch.filter(pa.array(lengths == dims))
                codes = bucket_codes(unit(matrix(part["embedding"])), hashes)
                flat = pa.array(codes.reshape(-1))
                each = codes.shape[1] * codes.shape[2]
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, each, np.int32)), flat)
                yield pa.RecordBatch.from_arrays(
                    [part["vec_id"], part["dims"], part["copies"], lists, part["label"], part["embedding"]],
                    ["vec_id", "dims", "copies", "codes", "label", "embedding"])
    return hash_rows


def _meet_first(codes: np.ndarray, one: np.ndarray, other: np.ndarray, table: int, bucket: int) -> np.ndarray:
    """Which pairs of rows meet in this bucket and in none that comes before it."""
    a, b = codes[one], codes[other]
    to_b = (a[:, :, :1] == b).any(axis=2)
    to_a = (b[:, :, :1] == a).any(axis=2)
    first = (to_a | to_b).argmax(axis=1) == table
    home_a, home_b = a[:, table, 0], b[:, table, 0]
    twice = to_a[:, table] & to_b[:, table]
    return first & (~twice | (np.minimum(home_a, home_b) == bucket))


def _compare(tables: int) -> Callable[[tuple, pa.Table], pa.Table]:
    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        """Links within one task's vectors: their number per vector, and its smallest reachable vector."""
        table, bucket = key[2].as_py(), key[3].as_py()
        rows = rows.sort_by("vec_id")
        ids, copies = rows["vec_id"].to_numpy(), rows["copies"].to_numpy()
        home, low, high = (rows[name].to_numpy() for name in ("home", "in_low", "in_high"))
        values = unit(matrix(rows["embedding"]))
        codes = matrix(rows["codes"], np.int64).reshape(len(ids), tables, -1)
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        for start in range(0, len(ids), _SLICE):
            own = slice(start, start + _SLICE)
            near = np.triu(values[own] @ values[start:].T >= SIMILARITY, 1)
            near &= home[own, None] | home[start:]
            near &= (low[own, None] & high[start:]) | (high[own, None] & low[start:])
            one, other = np.nonzero(near)
            one, other = one + start, other + start
            met = _meet_first(codes, one, other, table, bucket)
            one, other = one[met], other[met]
            np.add.at(links, one, copies[other])
            np.add.at(links, other, copies[one])
            cuts = np.flatnonzero(np.r_[True, one[1:] != one[:-1]]) if len(one) else []
            for i, partners in zip(one[cuts], np.split(other, cuts[1:])) if len(one) else ():
                for j in partners[root[partners] != root[i]].tolist():
                    a, b = sorted((find(i), find(j)))
                    root[b] = a
        some = np.flatnonzero(links)
        return pa.table({"vec_id": ids[some], "root": ids[[find(i) for i in some]].astype(np.int64),
                         "links": links[some]})
    return compare


def link_embeddings(vectors: DataFrame, hashes: int | None = None) -> DataFrame:
    """Columns vec_id, n_links, component_id: near copies among ``vectors`` (vec_id, embedding, label).

    Two vectors link if their labels and lengths are equal and their cosine is at least
    ``SIMILARITY``. Every link is checked; about one in a hundred just above the limit is
    not found, and far fewer of closer ones. ``component_id`` is the smallest vec_id
    reachable over links. Vectors without a label, null, empty or zero vectors, and those
    with null or non-finite values link with nothing. ``hashes`` per bucket follow
    from the number of rows. Repeated vec_ids count once, see ``single_vectors``. Other
    columns are ignored.
    """
    single = materialize(single_vectors(vectors), "vectors")
    usable = single.where(comparable() & F.expr("exists(embedding, x -> x <> 0)")).withColumn(
        "dims", F.size("embedding"))
    same = ["label", "dims", "one", "two"]
    digests = materialize(usable.select("vec_id", "label", "dims", F.xxhash64("embedding").alias("one"),
                                        F.xxhash64(F.lit(1), "embedding").alias("two")), "digests")
    classes = materialize(digests.groupBy(*same).agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")),
                          "vector_classes")
    if hashes is None:
        size = classes.groupBy("label", "dims").count().agg(
            F.max(F.log("count") - F.log(F.lit(BUCKET))).alias("n"), F.min("dims").alias("dims")).first()
        hashes = max(1, math.ceil((size.n or 0) / math.log(2 * max(2, size.dims or 2))))
    tables = table_count(hashes)

    reps = usable.join(classes.select(F.col("rep").alias("vec_id"), "copies"), "vec_id")
    schema = f"{_HASHED}, label {single.schema['label'].dataType.simpleString()}, " \
             f"embedding {single.schema['embedding'].dataType.simpleString()}"
    hashed = materialize(reps.select("vec_id", "dims", "copies", "label", "embedding").mapInArrow(
        _hash_batches(hashes), schema), "hashed_vectors")

    each = F.size("codes") / tables
    met = hashed.select("*", F.posexplode("codes").alias("visit", "bucket")).withColumns(
        {"table": F.floor(F.col("visit") / each).cast("int"), "home": F.col("visit") % each == 0}).drop("visit")
    where = ["label", "dims", "table", "bucket"]
    sizes = materialize(met.groupBy(*where).agg(F.count("*").alias("n"), F.max("home").alias("lived_in")).where(
        "n > 1 and lived_in").select(*where, F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), "buckets")
    tasks = (met.join(sizes, where).withColumn("own", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
             .select(*where, "low", "high", "vec_id", "copies", "codes", "home", "embedding",
                     (F.col("own") == F.col("low")).alias("in_low"), (F.col("own") == F.col("high")).alias("in_high")))
    found = materialize(tasks.groupBy(*where, "low", "high").applyInArrow(
        _compare(tables), "vec_id bigint, root bigint, links bigint"), "vector_links")

    joined = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    near = found.groupBy(F.col("vec_id").alias("rep")).agg(F.sum("links").alias("links")).join(
        joined.withColumnRenamed("node", "rep"), "rep", "left")
    linked = digests.join(classes, same).join(near, "rep", "left").select(
        "vec_id", F.coalesce("component", "rep").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return single.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))


def distinct_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies of the whole embeddings table, and which vector of each group to keep."""
    linked = link_embeddings(read_table(spark, tables_dir, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))
