"""An interpolated modified Kneser-Ney n-gram model over a whole corpus.

A first pass counts the words and numbers them. A second one counts the longest
n-grams; their buckets send what shorter ones need: how many different words stand
before them, and how often each word follows them. Each bucket writes its n-grams as
a sorted array of hashes with the counts beside it, in the shared checkpoint folder.
Workers map those files into memory, look up the n-grams of many texts by binary
search, and read only the pages they touch. The driver sees a dozen totals.

An n-gram travels as the numbers of its words, compressed; frequent words have small numbers.
Texts are looked up many at a time, since each lookup visits every bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.llm.hash_tables import (Tables, ascending, bucket_of, by_bucket, distinct, mounted_folder, save,
                                      save_counts)
from moodlake.llm.postings import bucket_count
from moodlake.llm.words import Words, mix, pieces
from moodlake.operators.prefix import materialize
from moodlake.session import shuffles_removed
from moodlake.sources.tables import read_table

# Words that the model looks at, the predicted one included.
ORDER = 3
# Ends every text, and stands before its first word.
END = mix(np.array([1], np.uint64))[0]
# What is known of an n-gram: its own weight, and the summed weight of those that continue it
# by one word, with how many of these weigh one, two and more.
FIELDS = ("weight", "total", "one", "two", "more")
FLUSH_TOKENS = 1 << 21
# Scoring holds more columns per token than counting.
SCORED_TOKENS = 1 << 20
# Text per bucket; a bucket's n-grams must fit into a task several times over.
BUCKET_BYTES = 4 << 20
# For every so many times that the rarest word of a context occurs, its followers spread over one more bucket.
SPREAD_TOKENS = 1 << 18
# Staged n-grams are shuffled in so many parts, one after another, since each lies on disk twice meanwhile.
STAGED_PARTS = 2
PACKED = "bucket int, entries binary"
_ODD = np.uint64(0x9E3779B97F4A7C15)
_CODEC = "zstd"


def tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """All words of the piece with an end after each text, and each text's last position plus one."""
    ends = words.first[1:] + np.arange(1, len(words.rows) + 1)
    found = np.empty(ends[-1], np.uint64)
    found[ends - 1] = END
    inner = np.ones(len(found), bool)
    inner[ends - 1] = False
    found[inner] = words.hashes
    return found, ends


def windows(values: np.ndarray, ends: np.ndarray, order: int) -> list[np.ndarray]:
    """For each token the values of the ``order`` last tokens, its own last; before a text stand ends."""
    starts = np.r_[0, ends[:-1]]
    place = np.arange(len(values)) - np.repeat(starts, ends - starts)
    columns = [values]
    for back in range(1, order):
        before = np.r_[values[:back], values[:-back]][:len(values)]
        columns.insert(0, np.where(place < back, values[-1], before))
    return columns


def gram_keys(ids: list[np.ndarray]) -> np.ndarray:
    """One 64-bit hash per n-gram."""
    keys = np.zeros(len(ids[0]), np.uint64)
    for column in ids:
        keys = mix(keys * _ODD + column.astype(np.uint64) + np.uint64(1))
    return keys


def squeeze(columns: list[np.ndarray]) -> bytes:
    """Columns of whole numbers, compressed; the first one ascends and is kept as its steps.

    Each takes as few bytes as its largest number needs, and bytes of equal rank lie together.
    """
    columns = [np.diff(columns[0], prepend=columns[0].dtype.type(0)), *columns[1:]]
    widths = [max(1, (int(c.max()).bit_length() + 7) // 8) for c in columns]
    data = b"".join(
        c.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes() for c, width in zip(columns, widths))
    return bytes([len(widths), *widths]) + len(data).to_bytes(8, "little") + pa.compress(data, _CODEC, asbytes=True)


def stretch(data: bytes) -> list[np.ndarray]:
    """The columns that were squeezed."""
    widths, start = data[1:1 + data[0]], data[0] + 9
    size = int.from_bytes(data[start - 8:start], "little")
    data = pa.decompress(data[start:], size, _CODEC, asbytes=True)
    n, at, columns = size // sum(widths), 0, []
    for width in widths:
        full = np.zeros((n, 8), np.uint8)
        full[:, :width] = np.frombuffer(data, np.uint8, n * width, at).reshape(width, n).T
        columns.append(full.reshape(-1).view("<u8"))
        at += n * width
    return [np.cumsum(columns[0], dtype=np.uint64), *columns[1:]]


def spread_bucket(ids: list[np.ndarray], keys: np.ndarray, rarest: np.ndarray, spread_tokens: int,
                  buckets: int) -> np.ndarray:
    """Buckets of the longest n-grams: one for all followers of a context, several for a frequent one."""
    near = keys % (rarest // spread_tokens + 1).astype(np.uint64)
    return (bucket_of(gram_keys(ids[:-1]), buckets) + near.astype(np.int64)) % buckets


def send(bucket: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
    """One row per bucket with its entries, ordered by their first column."""
    order = ascending(columns[0])
    order = order[by_bucket(bucket[order], int(bucket.max()))]
    first = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    found, bounds = bucket[order[first]], [*first.tolist(), len(order)]
    ranked = [c[order] for c in columns]
    return pa.RecordBatch.from_arrays(
        [pa.array(found, pa.int32()), pa.array([squeeze([c[i:j] for c in ranked]) for i, j in zip(bounds, bounds[1:])],
                                               pa.binary())], names=["bucket", "entries"])


def received(table: pa.Table) -> list[np.ndarray]:
    return [np.concatenate(parts) for parts in zip(*map(stretch, table["entries"].to_pylist()))]


def merge(keys: np.ndarray, same: list[np.ndarray], sums: list[np.ndarray]) -> tuple[np.ndarray, list, list]:
    """Distinct keys in ascending order, with the columns they determine and their added-up sums."""
    order = ascending(keys)
    ranked = keys[order]
    first = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
    return ranked[first], [c[order[first]] for c in same], [np.add.reduceat(c[order].astype(np.int64), first)
                                                             for c in sums]


def shorter_grams(ids: list[np.ndarray], weight: np.ndarray, end: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """What distinct n-grams say of those one word shorter: entries of ids, and their ``FIELDS``.

    The n-gram without its first word gains one more word that it follows. At the start of
    a text only ends come before, so there it keeps its count. The n-gram without its last
    word gains a follower.
    """
    starts = (ids[1] == end) & (len(ids) > 2)
    none = np.zeros(len(weight), np.int64)
    follows = [np.where(starts, weight, 1), none, none, none, none]
    leads = [none, weight, weight == 1, weight == 2, weight > 2]
    return ([np.r_[a, b] for a, b in zip(ids[1:], ids[:-1])], [np.r_[a, b] for a, b in zip(follows, leads)])


def discounts(n: list[int]) -> np.ndarray:
    """Discounts for weights of zero, one, two, and three or more, from how many weigh one to four.

    Where these are too few for the estimates to lie between nothing and the weight itself,
    half of the weight, up to 1.5, is taken off. A discount is never zero, so that something is left for the unseen.
    """
    if min(n) > 0:
        y = n[0] / (n[0] + 2 * n[1])
        found = [i - (i + 1) * y * n[i] / n[i - 1] for i in (1, 2, 3)]
        if all(0 < d < i for i, d in enumerate(found, 1)):
            return np.array([0.0, *found])
    return np.array([0.0, 0.5, 1.0, 1.5])


class Model:
    """A trained model: its tables and the totals over them."""

    def __init__(self, folder: str, buckets: int, order: int, spread_tokens: int, totals: dict[str, int]) -> None:
        self.tables, self.order, self.spread_tokens = Tables(folder, buckets), order, spread_tokens
        self.totals = totals
        self.discount = [discounts([totals[f"n{k}_{i}"] for i in range(1, 5)]) for k in range(1, order + 1)]

    def _spare(self, size: int, seen: list[np.ndarray]) -> np.ndarray:
        """What the discounts take from the followers of contexts, of which so many weigh one, two and more."""
        one, two, more = seen
        discount = self.discount[size - 1]
        return discount[1] * one + discount[2] * two + discount[3] * more

    def score(self, found: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per token: its training count, its log10 unigram estimate and its log10 model probability."""
        t = self.totals
        words, place = distinct(found)
        known, times = self.tables.find("words", words, ("id", "count"))
        ids, count = known[place], times[place]
        grams = windows(ids, ends, self.order)
        starts = np.r_[0, ends[:-1]]
        chance = np.full(len(found), 1 / (t["known"] + 1))
        total, spare = np.array([t["total"]]), self._spare(1, [np.array([t[name]]) for name in FIELDS[2:]])
        for k, discount in enumerate(self.discount, 1):
            if k == self.order:
                keys = gram_keys(grams)
                rarest = np.minimum.reduce(windows(count, ends, k)[:-1])
                bucket = spread_bucket(grams, keys, rarest, self.spread_tokens, self.tables.buckets)
                weight, = self.tables.find_counts(f"grams{k}", keys, 1, bucket)
            else:
                if k > 1:
                    keys, place = distinct(gram_keys(grams[-k:]))
                else:
                    keys = gram_keys([known])
                # The last entry is that of the ends before a text.
                weight, follow, *seen = self.tables.find_counts(
                    f"grams{k}", np.r_[keys, gram_keys([ids[-1:]] * k)], len(FIELDS))
                weight = weight[place]
            every = np.maximum(total, 1)
            chance = (weight - discount[np.minimum(weight, 3)]) / every + np.where(total > 0, spare / every, 1.0) * chance
            if k < self.order:
                # The n-gram that ends at one word is the context of the next.
                before = np.r_[-1, place[:-1]]
                before[starts] = -1
                total, spare = follow[before], self._spare(k + 1, seen)[before]
        return count, np.log10((count + 1) / (t["tokens"] + t["known"] + 1)), np.log10(chance)


def train(docs: DataFrame, order: int = ORDER, spread_tokens: int = SPREAD_TOKENS) -> Model:
    """Count the n-grams of all texts, of two words at least; a null text is only an end."""
    if order < 2:
        raise ValueError("a model needs an order of two or more")
    with shuffles_removed(docs.sparkSession):
        buckets = bucket_count(docs, BUCKET_BYTES)
    folder = mounted_folder(docs.sparkSession, "language_model")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found, _ in _held(batches):
            keys, times = np.unique(found, return_counts=True)
            yield send(bucket_of(keys, buckets), [keys, times])

    def word_table(key: tuple, table: pa.Table) -> pa.Table:
        bucket = key[0].as_py()
        keys, times = received(table)
        keys, _, (times,) = merge(keys, [], [times])
        rank = np.empty(len(keys), np.int64)
        rank[np.argsort(-times, kind="stable")] = np.arange(len(keys))
        save(folder, "words", bucket, key=keys, count=times, id=rank * buckets + bucket + 1)
        return pa.table({"tokens": [int(times.sum())], "known": [len(keys)]})

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = Tables(folder, buckets)
        for _, found, ends in _held(batches):
            words, place = distinct(found)
            ids, count = (values[place] for values in tables.find("words", words, ("id", "count")))
            grams = windows(ids, ends, order)
            rarest = np.minimum.reduce(windows(count, ends, order)[:-1])
            keys, (rarest, *grams), times = merge(gram_keys(grams), [rarest, *grams], [np.ones(len(found), np.int8)])
            yield send(spread_bucket(grams, keys, rarest, spread_tokens, buckets), grams + times)

    def gram_table(size: int):
        def build(key: tuple, table: pa.Table) -> pa.Table:
            columns = received(table)
            keys, ids, sums = merge(gram_keys(columns[:size]), columns[:size], columns[size:])
            save_counts(folder, f"grams{size}", key[0].as_py(), keys, sums)
            real = sums[0] > 0
            if size == 1 or not real.any():
                return pa.table({"bucket": pa.array([], pa.int32()), "entries": pa.array([], pa.binary())})
            ids, sums = shorter_grams([c[real] for c in ids], sums[0][real], end)
            keys, ids, sums = merge(gram_keys(ids), ids, sums)
            return pa.Table.from_batches([send(bucket_of(keys, buckets), ids + sums)])
        return build

    def tally(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many n-grams of each size weigh one to four, and the summed weight of single words."""
        tables = Tables(folder, buckets)
        for batch in rows:
            for bucket in batch["id"].to_pylist():
                seen = {}
                for size in range(1, order + 1):
                    weight = tables.counts(f"grams{size}", bucket)[0]
                    seen |= {f"n{size}_{n}": int((weight == n).sum()) for n in range(1, 5)}
                    if size == 1:
                        seen |= {"total": int(weight.sum(dtype=np.int64)), "one": seen["n1_1"], "two": seen["n1_2"],
                                 "more": int((weight > 2).sum())}
                yield pa.RecordBatch.from_pydict({name: [seen[name]] for name in names})

    def summed(counts: DataFrame) -> dict[str, int]:
        return counts.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in counts.columns]).first().asDict()

    texts = docs.select("text")
    with shuffles_removed(docs.sparkSession):
        totals = summed(texts.mapInArrow(count_words, PACKED).groupBy("bucket").applyInArrow(
            word_table, "tokens bigint, known bigint"))
        end = int(Tables(folder, buckets).find("words", np.array([END]), ("id",))[0][0])
        parts = [texts.mapInArrow(count_grams, PACKED)]
        for size in range(order, 0, -1):
            # Staged, so that the shuffle of the longer n-grams is gone before that of the shorter ones.
            below = reduce(DataFrame.union, [
                materialize(part.groupBy("bucket").applyInArrow(gram_table(size), PACKED), f"below_grams{size}")
                for part in parts])
            parts = [below.where(F.col("bucket") % STAGED_PARTS == part) for part in range(STAGED_PARTS)]
        names = [*(f"n{size}_{n}" for size in range(1, order + 1) for n in range(1, 5)), *FIELDS[1:]]
        totals |= summed(docs.sparkSession.range(buckets).mapInArrow(tally, ", ".join(f"{n} bigint" for n in names)))
    return Model(folder, buckets, order, spread_tokens, totals)


def _held(batches: Iterator[pa.RecordBatch],
          flush: int = FLUSH_TOKENS) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Many rows at once: their other columns, the tokens of their texts, and the texts' ends."""
    held: list[tuple[pa.RecordBatch, np.ndarray, np.ndarray]] = []
    size = 0

    def together() -> tuple[pa.Table, np.ndarray, np.ndarray]:
        rows, found, ends = zip(*held)
        return pa.Table.from_batches(rows), np.concatenate(found), np.concatenate(ends)

    for batch in batches:
        others = batch.select([name for name in batch.schema.names if name != "text"])
        for words in pieces(batch["text"], fold_case=True):
            found, ends = tokens(words)
            held.append((others.slice(words.rows.start, len(words.rows)), found, ends + size))
            size += len(found)
            if size >= flush:
                yield together()
                held, size = [], 0
    if held:
        yield together()


def score_documents(docs: DataFrame, held_out: Column, order: int = ORDER,
                    spread_tokens: int = SPREAD_TOKENS) -> DataFrame:
    """Train on the rows that are not ``held_out`` and score all rows.

    Columns doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.
    Words are split at ASCII white space, without regard to the case of A-Z; each
    text ends with one more token. ``n_known`` counts tokens seen in training,
    ``base_score`` is the log10 probability under add-one unigrams and ``score``
    under the model of ``order`` words; perplexity is ``10 ** (-score / n_tokens)``. A null text
    is empty: its one token is the end. Repeated rows count and are scored each time;
    a null doc_id stays null. Without training texts every token is equally likely.
    Other columns are ignored. The checkpoint folder must be mounted on all workers.
    """
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    trained = train(rows.where("not held_out"), order, spread_tokens)
    made = (trained.tables.folder, trained.tables.buckets, order, spread_tokens, trained.totals)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(*made)
        for part, found, ends in _held(batches, SCORED_TOKENS):
            count, base, chance = model.score(found, ends)
            starts = np.r_[0, ends[:-1]]
            yield from pa.table({
                "doc_id": part["doc_id"], "held_out": part["held_out"], "n_tokens": ends - starts,
                "n_known": np.add.reduceat((count > 0).astype(np.int64), starts),
                "train_tokens": np.full(len(ends), model.totals["tokens"]),
                "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(chance, starts)}).to_batches()

    return rows.mapInArrow(score, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
                                  "train_tokens bigint, base_score double, score double")


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the whole documents table; one document in seven is held out by its id's checksum."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(read_table(spark, tables_dir, "documents"), held_out)
