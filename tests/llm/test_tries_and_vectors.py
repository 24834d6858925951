"""Conversation tries, embedding joins and hard negatives against plain versions, on rows made up here."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from moodlake.llm import embedding_join, hard_negatives, prefix_trie

VECTORS = "vec_id bigint, embedding array<float>, label int, root string, dims string"


def conversations():
    """Made-up chats: shared openings, one of 40 turns and its near copy, nulls, ties and repeated rows."""
    long = [(i, "user" if i % 2 else "assistant", f"step {i} é") for i in range(40)]
    talks = {1: [(0, "user", "hello"), (1, "assistant", "hi")], 2: [(0, "user", "hello")], 3: long,
             4: [*long[:20], (20, "user", "other"), *long[21:]], 5: [(0, None, None)], 6: [(0, "", "")],
             7: [(None, "user", "hello"), (1, "assistant", "hi")], 8: long[:17], 9: [(3, "user", "x")] * 3,
             12: long[:16], 13: [(0, "user", "a" * 100_000)]}
    return [(c, *turn, "x", "y") for c, turns in talks.items() for turn in turns]


def plain_trie(turns, empty=()):
    talks = {c: [] for c in empty}
    for conv, turn, role, text, *_ in sorted(turns, key=lambda t: (t[1] is not None, t[1] or 0)):
        talks.setdefault(conv, []).append((role or "", text or ""))
    members = defaultdict(list)
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[tuple(talk[:depth])].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    ends = {node: ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
            for node, convs in members.items()}
    return {(min(convs), len(node)): (
        min(members[node[:-1]]) if node else None, len(convs), children.get(node, 0), leaves[node], saved[node],
        hashlib.sha256(ends[node].encode()).hexdigest() if ends[node] else None) for node, convs in members.items()}


def spark_trie(turns, conversations=None):
    paths = prefix_trie.conversation_paths(turns, conversations)
    sums = prefix_trie.ends_checksums(prefix_trie.conversation_ends(paths))
    rows = prefix_trie.build_trie(paths).join(sums, "node", "left").drop("node").collect()
    found = {(r.conv_id, r.depth): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame(
        [*conversations(), (None, 0, "user", "hello", "x", "y")],
        "conv_id bigint, turn bigint, role string, text string, node string, level string")


def test_trie_matches_plain_version(spark, turns):
    silent = spark.createDataFrame([(0,), (3,), (99,), (None,)], "conv_id bigint")
    assert spark_trie(turns, silent) == plain_trie(conversations(), [0, 3, 99])


def test_trie_without_silent_conversations(turns):
    assert spark_trie(turns) == plain_trie(conversations())


def test_trie_of_nothing(turns):
    assert spark_trie(turns.limit(0)) == {}


def vectors():
    """Made-up vectors: a cloud of near copies, exact copies, scaled ones, and all kinds of unusable ones."""
    rng = np.random.default_rng(5)
    centre = rng.normal(size=24)
    cloud = [centre + 0.12 * rng.normal(size=24) for _ in range(120)]
    rows = [*cloud, *rng.normal(size=(200, 24)), *[cloud[0]] * 3, centre * 1e30, centre * 1e-30]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] * 24, centre[:9], [1.0], [2.0]]
    listed = [(i * 7 % 1000, None if v is None else [None if x is None else float(x) for x in v], int(i % 9 == 0))
              for i, v in enumerate([*rows, *odd])]
    return [(*row, "x", "y") for row in [*listed, (1001, listed[0][1], None), listed[5]]]


def usable(rows):
    return {i: (label, np.array(v, np.float32).astype(float)) for i, v, label, *_ in rows
            if label is not None and v and all(x is not None and np.isfinite(np.float32(x)) for x in v)}


@pytest.mark.parametrize("hashes", [None, 2])
def test_embedding_links_match_all_pairs(spark, monkeypatch, hashes):
    monkeypatch.setattr(embedding_join, "BLOCK", 50)
    rows = vectors()
    links = {i: set() for i, *_ in rows}
    good = {i: (label, v) for i, (label, v) in usable(rows).items() if v.any()}
    for a, (label, v) in good.items():
        for b, (other, w) in good.items():
            if a < b and label == other and len(v) == len(w) and v @ w >= 0.93 * np.linalg.norm(v) * np.linalg.norm(w):
                links[a].add(b)
                links[b].add(a)
    root = {i: i for i in links}
    for _ in links:
        root = {i: min([root[i], *(root[j] for j in links[i])]) for i in links}
    found = embedding_join.link_embeddings(spark.createDataFrame(rows, VECTORS), hashes).collect()
    assert len(found) == len(links)
    assert sum(r.n_links for r in found) >= 0.99 * sum(map(len, links.values())) > 2000
    assert all(r.n_links <= len(links[r.vec_id]) for r in found)
    assert {r.vec_id: r.component_id for r in found} == root


def test_bucket_codes_find_pairs_at_the_limit():
    rng = np.random.default_rng(8)
    one, other = (embedding_join.unit(rng.normal(size=(2000, 64))) for _ in range(2))
    other = embedding_join.unit(other - (one * other).sum(axis=1, keepdims=True) * one)
    other = 0.93 * one + (1 - 0.93 ** 2) ** 0.5 * other
    for hashes in (1, 2, 3):
        a, b = (embedding_join.bucket_codes(rows, hashes) for rows in (one, other))
        met = (a[:, :, :1] == b).any(axis=2) | (b[:, :, :1] == a).any(axis=2)
        assert met.any(axis=1).mean() > 0.985


def plain_negatives(rows, every):
    good = {i: (label, np.floor(256 * v)) for i, (label, v) in usable(rows).items()}
    found = set()
    for anchor in (i for i in good if i % every == 0):
        label, own = good[anchor]
        scores = sorted((-int(own @ v), i) for i, (_, v) in good.items() if i != anchor and len(v) == len(own))
        for positive, i in [s for s in scores if good[s[1]][0] == label][:5]:
            fits = [s for s in scores if good[s[1]][0] != label and 50 * -positive <= 100 * -s[0] <= 95 * -positive]
            found |= {(anchor, i, rank, j, -positive, -s) for rank, (s, j) in enumerate(fits[:3], 1)}
    return found


def test_hard_negatives_match_full_sort(spark, monkeypatch):
    rows = [row for row in vectors() if not row[1] or max(abs(x or 0) for x in row[1]) < 1e6]
    df = spark.createDataFrame(rows, VECTORS)
    want = plain_negatives(rows, 10)
    assert len(want) > 100
    for name, value in (("SHARD", 60), ("ANCHORS", 8), ("_SCORED", 8)):
        assert {tuple(r) for r in hard_negatives.mine_negatives(df, F.col("vec_id") % 10 == 0).collect()} == want
        monkeypatch.setattr(hard_negatives, name, value)
    assert {tuple(r) for r in hard_negatives.mine_negatives(df, F.col("vec_id") % 10 == 0).collect()} == want


def test_search_stops_before_the_last_cell():
    rng = np.random.default_rng(2)
    centres = 400 * rng.normal(size=(16, 8))
    values = np.floor(np.repeat(centres, 500, axis=0) + rng.normal(size=(8000, 8))).astype(np.int64)
    rows = hard_negatives._index_shard(pa.table({
        "vec_id": np.arange(8000), "label": ["a"] * 8000, "vector": pa.array(values.tolist())}))
    shard = hard_negatives._Shard(rows)
    seen = []
    best = shard.search(values[3].astype(float), lambda at: seen.append(len(at)) is None and at >= 0,
                        [hard_negatives._ANY], 5)
    scores = values @ values[3]
    assert best[0][0].tolist() == np.lexsort((np.arange(8000), -scores))[:5].tolist()
    assert sum(seen) < 8000


def test_vectors_of_nothing(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert embedding_join.link_embeddings(empty).collect() == []
    assert hard_negatives.mine_negatives(empty, F.col("vec_id") % 10 == 0).collect() == []
