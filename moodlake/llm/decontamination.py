"""Benchmark items hidden in training texts, found with a bounded number of edits.

An item that occurs with at most k edits, cut into k + 1 pieces, has one piece
unharmed. The hashes of all pieces' first letters lie in sorted arrays; one pass over
the texts looks up every place and cuts out what lies around a hit. Spark joins these
cuttings with the pieces, and Myers' bit-parallel algorithm finds the item's distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.llm.hash_tables import Tables, bucket_of, mounted_folder, save
from moodlake.llm.postings import bucket_count
from moodlake.llm.words import mix, slices
from moodlake.operators.prefix import materialize
from moodlake.sources.tables import read_table

# One edit is allowed for so many characters of an item.
CHARS_PER_EDIT = 16
# A piece is looked up by its first letters: as many of these as it has, or all of a shorter one.
KEY_SIZES = (12, 8)
# Letters around hits that a task gathers before it sends them.
FLUSH_LETTERS = 4 << 20
# Letters and digits of scripts that put spaces between words.
SPACED = regex.compile(r"[\p{L}\p{M}\p{N}_--\p{Han}--\p{Hiragana}--\p{Katakana}--\p{Thai}--\p{Lao}--\p{Khmer}--\p{Myanmar}]",
                       regex.V1)
PIECES = "key bigint, size int, item_id bigint, item string, piece string, start int, edits int"
CUTTINGS = "doc_id bigint, key bigint, cutting string, at int"
_ODD = np.uint64(0x9E3779B97F4A7C15)


def normalise(text: str) -> str:
    """Lower case, with one space for any white space."""
    return " ".join(text.lower().split())


def edit_budget(item: str) -> int:
    return len(item) // CHARS_PER_EDIT


def pigeonhole_pieces(item: str) -> list[tuple[int, str]]:
    """The item in one piece more than it may have edits, each with its start."""
    n = edit_budget(item) + 1
    cuts = [len(item) * i // n for i in range(n + 1)]
    return [(i, item[i:j]) for i, j in zip(cuts, cuts[1:])]


def key_size(piece: str) -> int:
    return next((size for size in KEY_SIZES if len(piece) >= size), len(piece))


def letters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


def key_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` letters from every place on."""
    n = max(0, len(codes) - size + 1)
    keys = np.zeros(n, np.uint64)
    for i in range(size):
        keys = keys * _ODD + codes[i:i + n]
    return mix(keys * _ODD + np.uint64(size))


def edits_by_end(item: str, text: str, anchored: bool) -> Iterator[int]:
    """For each end in the text, the fewest edits between the item and a part that ends there.

    The part starts anywhere, or at the start of the text if ``anchored``.

    One bit per character of the item says whether the distance grows or falls
    there; each character of the text updates all of them at once.
    """
    places: dict[str, int] = {}
    for i, letter in enumerate(item):
        places[letter] = places.get(letter, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    grows, falls, distance = full, 0, len(item)
    for letter in text:
        same = places.get(letter, 0)
        level = (((same & grows) + grows) ^ grows) | same | falls
        up = falls | full & ~(level | grows)
        down = grows & level
        distance += bool(up & last) - bool(down & last)
        up, down = (up << 1 | anchored) & full, down << 1 & full
        grows = down | full & ~(same | falls | up)
        falls = up & (same | falls)
        yield distance


def fewest_edits(item: str, cutting: str) -> int | None:
    """Fewest edits between the item and whole words of the cutting, None if over the item's budget.

    The first and last letter of the cutting only show whether a word ends beside them.
    """
    budget = edit_budget(item)
    if min(edits_by_end(item, cutting, False), default=len(item)) > budget:
        return None
    inner = [bool(SPACED.match(letter)) for letter in cutting]
    border = [False, *(not (a and b) for a, b in zip(inner, inner[1:])), False]
    best = budget + 1
    for start in (i for i, free in enumerate(border) if free):
        if len(cutting) - 1 - start < len(item) - budget:
            break
        reach = cutting[start:start + len(item) + budget]
        best = min([best, *(edits for end, edits in enumerate(edits_by_end(item, reach, True), start + 1)
                            if border[end])])
        if not best:
            break
    return best if best <= budget else None


def item_pieces(benchmark: DataFrame) -> DataFrame:
    """One row per piece of every item, with the hash of its first letters."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for item_id, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist()):
                item = normalise(text)
                for start, piece in pigeonhole_pieces(item) if item else ():
                    size = key_size(piece)
                    key = key_hashes(letters(piece[:size]), size).view(np.int64)[0]
                    rows.append((key, size, item_id, item, piece, start, edit_budget(item)))
            columns = zip(*rows) if rows else [()] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (
                pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int32()))],
                names=["key", "size", "item_id", "item", "piece", "start", "edits"])

    return benchmark.select("item_id", "text").where("item_id is not null and text is not null").mapInArrow(
        cut, PIECES).distinct()


class PieceIndex:
    """The hashes of all pieces, behind a filter that holds eight bytes or more for each."""

    def __init__(self, folder: str, buckets: int) -> None:
        self.tables = Tables(folder, buckets)
        found = [keys for b in range(buckets) if (keys := self.tables.load("pieces-key", b)) is not None]
        bits = max(16, (8 * sum(map(len, found))).bit_length())
        self.shift = np.uint64(64 - bits)
        self.seen = np.zeros(1 << bits, bool)
        for keys in found:
            self.seen[keys >> self.shift] = True

    def hits(self, codes: np.ndarray, size: int) -> Iterator[tuple[int, int, int, int]]:
        """Places where a piece may start, its hash, and how far items reach before and after."""
        keys = key_hashes(codes, size)
        at = np.flatnonzero(self.seen[keys >> self.shift])
        before, after = self.tables.find("pieces", keys[at], ("before", "after"))
        real = after > 0
        return zip(*(a[real].tolist() for a in (at, keys[at].view(np.int64), before, after)))


@lru_cache(maxsize=1)
def piece_index(folder: str, buckets: int) -> PieceIndex:
    """A worker's index, kept from task to task."""
    return PieceIndex(folder, buckets)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Columns doc_id, item_id, n_edits: every item that a document holds, with its fewest edits.

    Case and white space don't count. An item may have one edit for every 16 of its characters,
    and must begin and end where words do, except in scripts that write words without spaces.
    Null and blank texts and items match nothing, nor do items without an id. Repeated items
    and repeated rows of a document give one row; a document without an id is reported with a
    null. Other columns are ignored. The checkpoint folder must be mounted on all workers.
    """
    spark = docs.sparkSession
    folder, buckets = mounted_folder(spark, "benchmark_pieces"), bucket_count(benchmark)
    pieces = materialize(item_pieces(benchmark), "pieces")

    def write(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("unsigned")
        columns = {name: table[name].to_numpy() for name in ("key", "before", "after")}
        save(folder, "pieces", key[0].as_py(), **columns | {"key": columns["key"].view(np.uint64)})
        return pa.table({"size": table["size"].unique().cast(pa.int32())})

    reach = pieces.groupBy("key").agg(
        F.max("size").alias("size"), F.max(F.expr("start + edits + 1")).alias("before"),
        F.max(F.expr("length(item) - start + 2 * edits + 1")).alias("after"))
    # Keys are unsigned; their upper half gives the bucket.
    upper = F.shiftrightunsigned("key", 32)
    placed = reach.withColumn("bucket", F.shiftright(upper * buckets, 32)).withColumn(
        "unsigned", F.col("key").bitwiseXOR(F.lit(-1 << 63)))
    sizes = [row.size for row in placed.groupBy("bucket").applyInArrow(write, "size int").distinct().collect()]

    def packed(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found) if found else [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(
            columns, (pa.int64(), pa.int64(), pa.string(), pa.int32()))], names=["doc_id", "key", "cutting", "at"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = piece_index(folder, buckets)
        for batch in slices(batches):
            ids = batch["doc_id"].to_pylist()
            texts = [normalise(text or "") for text in batch["text"].to_pylist()]
            ends = np.cumsum([len(text) + 1 for text in texts])
            joined = "\n" + "\n".join(texts) + "\n"
            codes, found, held = letters(joined), [], 0
            for size in sizes:
                for at, key, before, after in index.hits(codes, size):
                    row = int(np.searchsorted(ends, at))
                    first = max(at - before, int(ends[row]) - len(texts[row]) - 1)
                    found.append((ids[row], key, joined[first:min(at + after, int(ends[row]) + 1)], at - first))
                    held += len(found[-1][2])
                    if held > FLUSH_LETTERS:
                        yield packed(found)
                        found, held = [], 0
            yield packed(found)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edits = [fewest_edits(item, cutting) for item, cutting in zip(
                batch["item"].to_pylist(), batch["cutting"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["item_id"], pa.array(edits, pa.int32())],
                                             names=["doc_id", "item_id", "n_edits"])

    first = F.expr("greatest(at - start - edits - 1, 0)")
    around = F.substring("cutting", first + 1, F.expr("at - start + length(item) + 2 * edits + 1") - first)
    hits = docs.select("doc_id", "text").mapInArrow(scan, CUTTINGS).join(pieces, "key").where(
        F.substring("cutting", F.col("at") + 1, F.length("piece")) == F.col("piece"))
    return (hits.select("doc_id", "item_id", "item", around.alias("cutting")).distinct()
            .mapInArrow(verify, "doc_id bigint, item_id bigint, n_edits int").where("n_edits is not null")
            .groupBy("doc_id", "item_id").agg(F.min("n_edits").alias("n_edits")))


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items in the whole documents table."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    leaking = materialize(find_leaks(docs, benchmark).select("doc_id").distinct(), "leaking")
    return docs.join(leaking, "doc_id", "left_anti").select(docs.columns)
