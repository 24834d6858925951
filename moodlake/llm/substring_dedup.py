"""Removal of repeated word spans, by compacting a De Bruijn graph of word windows.

Every window of 20 words is an edge between the 19 words it starts and ends
with. An edge that occurs more than once is a repeated passage, and edges that
always follow each other form a path without branches: one passage, however many
windows long.

1. Most windows occur once. A window is named by its smallest inner 8-gram, an
   anchor shared by about seven neighbours, so only anchors travel to find
   the windows that may repeat.
2. Those windows become edges. Each learns its first source and whether the words
   before and after it are the same wherever it occurs.
3. First occurrences that follow each other without a branch compact into paths.
   Joined on source coordinates, later occurrences of a path's first edge give
   the spans to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlake.llm import postings
from moodlake.llm.words import Words, pieces
from moodlake.operators.prefix import materialize
from moodlake.sources.tables import read_table

WINDOW_WORDS = 20
ANCHOR_WORDS = 8
_PLACE_BITS = np.uint64(28)


def anchors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every window's hash, first word and anchor word, and the 8-gram hashes by word.

    The anchor is the window's smallest 8-gram, the leftmost among equals, so
    equal windows have it at the same offset.
    """
    windows, at = words.grams(WINDOW_WORDS)
    grams, place = words.grams(ANCHOR_WORDS)
    by_word = np.zeros(len(words.hashes), np.uint64)
    by_word[place] = grams
    order = (by_word >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(by_word), dtype=np.uint64)
    width, least = WINDOW_WORDS - ANCHOR_WORDS + 1, order
    reach = 1
    while reach < width and len(least):
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchor = (least[at] & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64) if len(at) else at
    return windows, at, anchor, by_word


def _repeated_anchors(docs: DataFrame, buckets: int) -> DataFrame:
    """(doc_id, places): word positions of anchors that occur more than once."""
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for words in pieces(batch["text"]):
                _, _, anchor, grams = anchors(words)
                anchor = np.unique(anchor)
                owner = words.owner[anchor]
                yield (ids[words.rows.start:words.rows.stop][owner], grams[anchor],
                       (anchor - words.first[owner]).astype(np.int32))

    def gather(table: pa.Table) -> pa.Table:
        ids, _, places = postings.unpack(table, postings.KNOWN)
        order = np.lexsort((places, ids))
        found, first = np.unique(ids[order], return_index=True)
        cut = np.split(places[order], first[1:]) if len(found) else []
        return pa.table({"doc_id": found, "places": pa.array(cut, pa.list_(pa.int32()))})

    packed = docs.select("doc_id", "text").mapInArrow(
        lambda batches: postings.send(entries(batches), buckets), postings.SCHEMA)
    return postings.repeated(packed, buckets, gather, "doc_id bigint, places array<int>")


def _edges(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The windows whose anchor is repeated, packed by window.

    Each comes with its document, its place, and half a hash of the word on either side.
    """
    for batch in batches:
        ids, marked = batch["doc_id"].to_numpy(), batch["places"]
        for words in pieces(batch["text"]):
            windows, at, anchor, _ = anchors(words)
            rows = marked.slice(words.rows.start, len(words.rows))
            count = rows.value_lengths().fill_null(0).to_numpy()
            known = np.zeros(len(words.hashes), bool)
            known[np.repeat(words.first[:-1], count) + rows.flatten().to_numpy()] = True
            keep = known[anchor]
            windows, at = windows[keep], at[keep]
            owner = words.owner[at]
            around = np.r_[words.hashes, np.uint64(0)] >> np.uint64(32) | np.uint64(1)
            before = np.where(at > words.first[owner], around[at - 1], np.uint64(0))
            after = np.where(at + WINDOW_WORDS < words.first[owner + 1],
                             around[np.minimum(at + WINDOW_WORDS, len(words.hashes))], np.uint64(0))
            source = np.stack([ids[words.rows.start:words.rows.stop][owner],
                               (before << np.uint64(32) | after).view(np.int64)], axis=1)
            yield from postings.pack((windows % np.uint64(buckets)).astype(np.int32), postings.ASK, source, windows,
                                     at - words.first[owner])


def _sources(table: pa.Table) -> pa.Table:
    """Windows that occur more than once, with their first source and whether neighbours always agree."""
    packed, edge, place = postings.unpack(table, postings.ASK)
    doc, around = packed.reshape(-1, 2).T
    order = np.lexsort((place, doc, edge))
    edge, doc, place, around = edge[order], doc[order], place[order], around[order].view(np.uint64)
    first = np.flatnonzero(np.r_[True, edge[1:] != edge[:-1]])
    times = np.diff(np.r_[first, len(edge)])
    repeated = np.repeat(times > 1, times)

    def agree(word: np.ndarray) -> np.ndarray:
        return np.repeat(np.minimum.reduceat(word, first) == np.maximum.reduceat(word, first), times)[repeated]

    return pa.table({"doc_id": doc[repeated], "place": place[repeated],
                     "source_doc": np.repeat(doc[first], times)[repeated],
                     "source_place": np.repeat(place[first], times)[repeated],
                     "one_before": agree(around >> np.uint64(32)),
                     "one_after": agree(around & np.uint64(0xFFFFFFFF))})


def _removed_spans(edges: DataFrame) -> DataFrame:
    """(doc_id, spans): windows to remove from each document, as first place and number of windows."""
    seen = edges.groupBy("bucket").applyInArrow(
        _sources, "doc_id bigint, place int, source_doc bigint, source_place int, one_before boolean, one_after boolean")
    is_source = (F.col("source_doc") == F.col("doc_id")) & (F.col("source_place") == F.col("place"))
    along = Window.partitionBy("doc_id").orderBy("place")
    follows = (F.lag("place").over(along) == F.col("place") - 1) & F.lag("one_after").over(along) & F.col("one_before")
    paths = (seen.where(is_source).select("doc_id", "place", "one_before", "one_after")
             .withColumn("head", ~F.coalesce(follows, F.lit(False)))
             .withColumn("path", F.max(F.when(F.col("head"), F.col("place"))).over(along))
             .groupBy(F.col("doc_id").alias("source_doc"), F.col("path").alias("source_place"))
             .agg(F.count("*").cast("int").alias("windows")))
    later = seen.where(~is_source).select("doc_id", "place", "source_doc", "source_place")
    return (later.join(paths, ["source_doc", "source_place"]).groupBy("doc_id")
            .agg(F.collect_list(F.struct("place", "windows")).alias("spans")))


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words that their spans cover."""
    for batch in batches:
        kept, sizes, removed = [], [], []
        for text, spans, copy in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(),
                                     batch["is_copy"].to_pylist()):
            words = (text or "").encode().split()
            sizes.append(len(words))
            if copy and len(words) >= WINDOW_WORDS:
                spans = [{"place": 0, "windows": len(words) - WINDOW_WORDS + 1}]
            if spans:
                gone = np.zeros(len(words), bool)
                for span in spans:
                    gone[span["place"]:span["place"] + span["windows"] + WINDOW_WORDS - 1] = True
                words = [words[i] for i in np.flatnonzero(~gone).tolist()]
            kept.append(b" ".join(words).decode())
            removed.append(sizes[-1] - len(words))
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "n_words": pa.array(sizes, pa.int64()),
            "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.string())})


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """Columns doc_id, n_words, n_removed, kept: each text without passages that occur earlier.

    A word goes if a window of 20 words around it also starts earlier: in a
    document with a smaller id, or earlier in the same one. What remains is joined
    by single spaces. Windows are judged on the texts as given. Words are split at
    ASCII white space and compared exactly. Null texts have no words. Of rows that
    repeat a doc_id the greatest text counts; rows without one are left out, as
    they have no place in the order. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    again = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1")
    if not again.isEmpty():
        docs = docs.groupBy("doc_id").agg(F.max("text").alias("text"))
    buckets = postings.bucket_count(docs)
    marks = materialize(_repeated_anchors(docs, buckets), "anchors")
    digest = docs.where("text is not null").select(
        "doc_id", F.xxhash64("text").alias("one"), F.xxhash64(F.lit(1), "text").alias("two"))
    copies = materialize(digest.groupBy("one", "two").agg(
        F.min("doc_id").alias("least"), F.count("*").alias("n")).where("n > 1"), "copied")
    copies = materialize(digest.join(copies, ["one", "two"]).where("doc_id <> least").select(
        "doc_id", F.lit(True).alias("is_copy")), "copies")
    lone = marks.join(copies, "doc_id", "left_anti")
    edges = docs.join(lone.hint("shuffle_hash"), "doc_id").mapInArrow(
        lambda batches: _edges(batches, buckets), postings.SCHEMA)
    spans = _removed_spans(edges).join(copies, "doc_id", "full")
    return docs.join(spans.hint("shuffle_hash"), "doc_id", "left").mapInArrow(
        _keep, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once repeated passages are removed, as a digest."""
    kept = remove_repeated_spans(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
