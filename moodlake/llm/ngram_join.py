"""Near duplicates by an exact Jaccard join of word 5-gram sets.

1. Every text becomes its set of distinct shingles. Texts with equal sets form
   one class, and only one of each class goes on.
2. A linked text shares at least three quarters of its shingles with another, so
   texts that share fewer are done. This needs each shingle's fate, not its list.
3. The others are grouped by their rarest shingles: two linked texts have one of
   those in common, whatever passages are common elsewhere. The groups are small;
   a large one is cut into blocks, and each pair of blocks is a task.
4. In a group, a T-occurrence search (DivideSkip) merges a text's short inverted
   lists, looks its candidates up in the long lists by binary search, and keeps
   those that reach the required overlap.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.llm import postings
from moodlake.llm.components import components
from moodlake.llm.words import Words, bound_batches, pieces
from moodlake.operators.prefix import materialize
from moodlake.sources.tables import read_table

SHINGLE_WORDS = 5
# Two sets link when 100 * overlap >= PERCENT * union.
PERCENT = 75
# Texts of a group searched in one task; larger groups are cut into blocks.
BLOCK = 1024
# Share of the work that DivideSkip's authors found best for the long lists.
DIVIDE = 0.0085

_FACTS = "doc_id bigint, n_shingles bigint, digest bigint, shared array<bigint>"


def least_overlap(n: np.ndarray | int, m: np.ndarray | int) -> np.ndarray | int:
    """Smallest overlap that links sets of ``n`` and ``m`` shingles."""
    return -(-PERCENT * (n + m) // (100 + PERCENT))


def text_shingles(words: Words) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, sorted; a text under five words is one shingle."""
    grams, at = words.grams(SHINGLE_WORDS)
    cuts = np.searchsorted(at, words.first)
    counts, whole = words.counts, words.whole()
    for i in range(len(words.rows)):
        own = np.sort(grams[cuts[i]:cuts[i + 1]]) if counts[i] >= SHINGLE_WORDS else whole[i:i + 1][:counts[i]]
        yield own[np.r_[True, own[1:] != own[:-1]]] if len(own) else own


def _shingle_sets(docs: DataFrame, buckets: int) -> DataFrame:
    """One row per document: set size, digest of the set, and the shingles if enough are shared."""
    def entries(batch: pa.RecordBatch) -> Iterator[tuple]:
        ids = batch["doc_id"].to_numpy()
        for words in pieces(batch["text"], fold_case=True):
            sets = list(text_shingles(words))
            sizes = np.array([len(s) for s in sets])
            own = ids[words.rows.start:words.rows.stop]
            digest = np.array([np.bitwise_xor.reduce(s * np.uint64(0x9E3779B97F4A7C15) ^ (s >> np.uint64(17)))
                               if len(s) else 0 for s in sets], np.uint64)
            yield own, sizes, digest, (np.repeat(own, sizes), np.concatenate(sets),
                                       np.zeros(sizes.sum(), np.int32))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        facts: list[tuple] = []

        def values() -> Iterator[tuple]:
            for batch in batches:
                for own, sizes, digest, entry in entries(batch):
                    facts.append((own, digest, sizes))
                    yield entry

        for sent in postings.send(values(), buckets):
            yield sent
            while facts:
                own, digest, sizes = facts.pop()
                yield from postings.pack(postings.home(own, buckets), postings.FACT, own, digest, sizes)
        while facts:
            own, digest, sizes = facts.pop()
            yield from postings.pack(postings.home(own, buckets), postings.FACT, own, digest, sizes)

    def gather(table: pa.Table) -> pa.Table:
        ids, digest, sizes = postings.unpack(table, postings.FACT)
        order = np.lexsort((digest, -sizes, ids))
        order = order[np.r_[True, ids[order][1:] != ids[order][:-1]]] if len(ids) else order
        ids, digest, sizes = ids[order], digest[order], sizes[order]
        owner, vals, _ = postings.unpack(table, postings.KNOWN)
        order = np.lexsort((vals, owner))
        owner, vals = owner[order], vals[order]
        fresh = np.ones(len(vals), bool)
        fresh[1:] = (vals[1:] != vals[:-1]) | (owner[1:] != owner[:-1])
        owner, vals = owner[fresh], vals[fresh].view(np.int64)
        low, high = np.searchsorted(owner, ids), np.searchsorted(owner, ids, side="right")
        enough = (sizes > 0) & (100 * (high - low) >= PERCENT * sizes)
        shared = [vals[i:j] if ok else None for i, j, ok in zip(low, high, enough)]
        return pa.table({"doc_id": ids, "n_shingles": sizes.astype(np.int64), "digest": digest.view(np.int64),
                         "shared": pa.array(shared, pa.list_(pa.int64()))})

    packed = docs.select("doc_id", "text").mapInArrow(spread, postings.SCHEMA)
    return postings.repeated(packed, buckets, gather, _FACTS)


def _candidate_groups(sets: DataFrame) -> DataFrame:
    """(node, component): sets that may be linked, directly or through others.

    Sort a set's shared shingles by how many sets hold them. A partner misses at
    most ``n - required`` of them, so it holds one of the first ``n - required + 1``.
    """
    terms = sets.select("doc_id", "n_shingles", F.explode("shared").alias("term"))
    held = materialize(terms.groupBy("term").agg(F.count("*").alias("held")).where("held > 1"), "held")
    required = F.ceil(F.col("n_shingles") * PERCENT / 100)
    rarest = terms.join(held, "term").groupBy("doc_id", "n_shingles").agg(
        F.array_sort(F.collect_list(F.struct("held", "term"))).alias("terms")).where(
        F.size("terms") >= required).select("doc_id", F.explode(F.slice(
            "terms", F.lit(1), (F.size("terms") - required + 1).cast("int"))).alias("t"))
    keys = materialize(rarest.select("doc_id", F.col("t.term").alias("term")), "rarest")
    least = materialize(keys.groupBy("term").agg(F.min("doc_id").alias("least")), "least")
    return components(keys.join(least, "term").select(F.col("doc_id").alias("a"), F.col("least").alias("b")))


def occurrence_search(terms: np.ndarray, owner: np.ndarray, sizes: np.ndarray,
                      left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """All linked pairs of sets: a set's number and those of its partners.

    Sets are numbered by size, so partners are looked for among larger numbers
    only. ``terms`` and ``owner`` list the sets' members; a pair needs one set of
    ``left`` and one of ``right``.
    """
    order = np.lexsort((owner, terms))
    terms, owner = terms[order], owner[order]
    start = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]])
    stop = np.r_[start[1:], len(terms)]
    member = np.repeat(np.arange(len(start)), stop - start)
    by_set = np.argsort(owner, kind="stable")
    cuts = np.searchsorted(owner[by_set], np.arange(len(sizes) + 1))
    key = member * len(sizes) + owner
    for one in range(len(sizes)):
        own = by_set[cuts[one]:cuts[one + 1]]
        need = int(least_overlap(int(sizes[one]), int(sizes[one])))
        low, high = own + 1, stop[member[own]]
        keep = high > low
        low, high, lists = low[keep], high[keep], member[own][keep]
        if len(lists) < need:
            continue
        length = high - low
        n_long = min(need - 1, int(need / (DIVIDE * math.log2(length.max() + 1) + 1)))
        rank = np.argsort(length, kind="stable")
        short, long = rank[:len(rank) - n_long], lists[rank[len(rank) - n_long:]]
        merged = np.sort(np.concatenate([owner[low[i]:high[i]] for i in short.tolist()]), kind="stable")
        first = np.flatnonzero(np.r_[True, merged[1:] != merged[:-1]])
        found, overlap = merged[first], np.diff(np.r_[first, len(merged)])
        fits = (overlap >= need - n_long) & ((left[one] & right[found]) | (right[one] & left[found]))
        found, overlap = found[fits], overlap[fits]
        if not len(found):
            continue
        probe = long[:, None] * len(sizes) + found[None, :]
        at = np.minimum(np.searchsorted(key, probe), len(key) - 1)
        overlap = overlap + (key[at] == probe).sum(axis=0)
        linked = found[overlap >= least_overlap(sizes[one], sizes[found])]
        if len(linked):
            yield one, linked


def _search_group(rows: pd.DataFrame) -> pd.DataFrame:
    """Links within one task's sets: for each set its number of links and its smallest reachable set."""
    rows = rows.sort_values(["n_shingles", "doc_id"], ignore_index=True)
    ids, copies = rows["doc_id"].to_numpy(), rows["copies"].to_numpy()
    lengths = rows["shared"].map(len).to_numpy()
    root = np.arange(len(rows))
    links = np.zeros(len(rows), np.int64)

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    low, high = (rows[name].to_numpy(bool) for name in ("in_low", "in_high"))
    for one, partners in occurrence_search(
            np.concatenate(rows["shared"].to_list()), np.repeat(np.arange(len(rows)), lengths),
            rows["n_shingles"].to_numpy(), low, high):
        links[one] += copies[partners].sum()
        links[partners] += copies[one]
        for other in partners[root[partners] != root[one]].tolist():
            a, b = find(one), find(other)
            if ids[a] > ids[b]:
                a, b = b, a
            root[b] = a
    return pd.DataFrame({"doc_id": ids, "root": ids[[find(i) for i in range(len(rows))]], "links": links})


def link_documents(docs: DataFrame) -> DataFrame:
    """Columns doc_id, n_shingles, component_id, n_links: one row per document id.

    Words are split at ASCII white space and compared without regard to the case
    of A-Z. ``component_id`` is the smallest document id reachable over links,
    ``n_links`` the number of documents linked directly. Null and blank texts have
    an empty set and no links. Rows that repeat a doc_id count as one document,
    with the size of the largest set among them; rows without a doc_id are left
    out, since nothing could name them. Other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    sets = materialize(_shingle_sets(docs, postings.bucket_count(docs)), "shingle_sets")
    same = ["digest", "n_shingles"]
    classes = materialize(sets.where("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("rep"), F.count("*").alias("copies")), "classes")
    lone = sets.where("shared is not null").join(
        classes.select(F.col("rep").alias("doc_id"), "copies"), "doc_id")
    lone = materialize(lone, "representatives")
    groups = materialize(_candidate_groups(lone).withColumnRenamed("node", "doc_id"), "groups")
    blocks = materialize(groups.groupBy("component").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "blocks")
    number = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    tasks = (lone.join(groups, "doc_id").join(blocks, "component").withColumn("own", number)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "doc_id", "n_shingles", "copies", "shared", "own")
             .withColumns({"in_low": F.col("own") == F.col("low"), "in_high": F.col("own") == F.col("high")}))
    found = materialize(tasks.groupBy("component", "low", "high").applyInPandas(
        _search_group, "doc_id bigint, root bigint, links bigint"), "links")
    joined = materialize(components(found.select(F.col("doc_id").alias("a"), F.col("root").alias("b"))), "joined")
    partners = found.groupBy(F.col("doc_id").alias("rep")).agg(F.sum("links").alias("links"))
    near = materialize(partners.join(joined.withColumnRenamed("node", "rep"), "rep", "left"), "near")
    return (sets.drop("shared").join(classes, same, "left").join(near, "rep", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "rep", "doc_id").alias("component_id"),
                    (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links")))


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return link_documents(read_table(spark, tables_dir, "documents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id."""
    linked = materialize(link_documents(docs).where("doc_id <> component_id").select("doc_id"), "duplicates")
    return docs.join(linked, "doc_id", "left_anti").select(docs.columns)
