"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

1. Rows are dealt into shards. In each, the halves of the vectors get a codebook of their
   own, and a pair of codewords is a cell: an inverted multi-index.
2. For an anchor, a codeword bounds what its members' halves can score: the score of its
   centre, plus the anchor half's length times the codeword's radius.
3. A heap visits the cells by the sum of their two bounds, highest first, until no cell
   left can change what an open window holds. The results are therefore exact.
4. Anchors search all shards, in blocks, first for their positives, and then for negatives
   within the windows that those positives set.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlake.llm.vectors import comparable, matrix, single_vectors
from moodlake.operators.prefix import materialize

# A component x counts as floor(SCALE * x), so scores are whole numbers.
SCALE = 256
POSITIVES = 5
NEGATIVES = 3
# A negative's score, in percent of the positive's.
LEAST_PERCENT, MOST_PERCENT = 50, 95
# Rows of a shard, and anchors that search it in one task.
SHARD = 32768
ANCHORS = 4096
# Codewords of each half, and the shard's rows that they are fitted on.
CODEWORDS = 16
FIT_ROWS = 4096
# Rows gathered from the heap's next cells before they are scored.
_SCORED = 2048

_ANY = (-(1 << 62), 1 << 62)
_FOUND = "anchor_id bigint, slot int, vec_id bigint, score bigint"


def _codewords(half: np.ndarray) -> np.ndarray:
    """The codeword of every row, fitted by k-means on the first rows."""
    half = half.astype(np.float64)
    fit = half[:FIT_ROWS]
    centres = fit[np.linspace(0, len(fit) - 1, min(CODEWORDS, len(fit))).astype(int)]

    def nearest(rows: np.ndarray) -> np.ndarray:
        return ((centres ** 2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)

    for _ in range(8):
        own = nearest(fit)
        centres = np.stack([fit[own == i].mean(axis=0) if (own == i).any() else c for i, c in enumerate(centres)])
    return nearest(half)


def _index_shard(rows: pa.Table) -> pa.Table:
    """A shard's rows with their cell: the codewords of both halves."""
    rows = rows.sort_by("vec_id")
    values = matrix(rows["vector"])
    middle = (values.shape[1] + 1) // 2
    cell = _codewords(values[:, :middle]) * CODEWORDS
    if values.shape[1] > 1:
        cell = cell + _codewords(values[:, middle:])
    return rows.append_column("cell", pa.array(cell.astype(np.int32)))


class _Shard:
    """A shard's rows by cell, with the centre and radius of each half's codewords."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("cell", "ascending"), ("vec_id", "ascending")])
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.values = matrix(rows["vector"])
        cell = rows["cell"].to_numpy()
        self.middle = (self.values.shape[1] + 1) // 2
        self.cuts = np.searchsorted(cell, np.arange(CODEWORDS ** 2 + 1))
        self.halves = []
        for word, half in ((cell // CODEWORDS, self.values[:, :self.middle]),
                           (cell % CODEWORDS, self.values[:, self.middle:])):
            used = np.unique(word)
            centres = np.stack([half[word == w].mean(axis=0) for w in used])
            radii = np.array([np.linalg.norm(half[word == w] - c, axis=1).max() for w, c in zip(used, centres)])
            self.halves.append((used, centres, radii))

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, int]]:
        """Cells and the most that their rows can score, highest first."""
        ranked = []
        for (used, centres, radii), half in zip(self.halves, (anchor[:self.middle], anchor[self.middle:])):
            bound = centres @ half + np.linalg.norm(half) * radii
            order = np.argsort(-bound, kind="stable")
            ranked.append((bound[order].tolist(), used[order].tolist()))
        (first, one), (second, other) = ranked
        heap = [(-first[0] - second[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            yield -bound, one[i] * CODEWORDS + other[j]
            if j + 1 < len(second):
                heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))

    def search(self, anchor: np.ndarray, keep: Callable[[np.ndarray], np.ndarray],
               windows: list[tuple[int, int]], count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the first ``count`` rows in every window of scores, among those to ``keep``."""
        best = [(np.empty(0, np.int64), np.empty(0))] * len(windows)
        slack = 1e-6 * (1 + np.abs(anchor).sum())
        waiting, size = [], 0

        def score() -> None:
            rows = np.concatenate(waiting)
            rows = rows[keep(rows)]
            scores = self.values[rows] @ anchor
            for w, (low, high) in enumerate(windows):
                fits = (scores >= low) & (scores <= high)
                ids = np.concatenate([best[w][0], self.ids[rows[fits]]])
                found = np.concatenate([best[w][1], scores[fits]])
                first = np.lexsort((ids, -found))[:count]
                best[w] = ids[first], found[first]

        for bound, cell in self.cells(anchor):
            if size >= _SCORED:
                score()
                waiting, size = [], 0
            if not waiting:
                top = bound + slack
                if all(top < low or len(ids) == count and top < found[-1]
                       for (low, _), (ids, found) in zip(windows, best)):
                    return best
            rows = np.arange(self.cuts[cell], self.cuts[cell + 1])
            if len(rows):
                waiting.append(rows)
                size += len(rows)
        if waiting:
            score()
        return best


def _search_shard(same_label: bool, count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(rows):
            shard = _Shard(rows)
            vectors = matrix(anchors["vector"])
            for anchor, label, own, lows, highs in zip(vectors, *(
                    anchors[name].to_pylist() for name in ("label", "anchor_id", "lows", "highs"))):
                def keep(at: np.ndarray) -> np.ndarray:
                    return ((shard.labels[at] == label) == same_label) & (shard.ids[at] != own)
                for slot, (ids, scores) in enumerate(shard.search(anchor, keep, list(zip(lows, highs)), count)):
                    found += [(own, slot, i, int(s)) for i, s in zip(ids.tolist(), scores.tolist())]
        columns = list(zip(*found)) or [[]] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                        ["anchor_id", "slot", "vec_id", "score"])
    return search


def _search_all(anchors: DataFrame, index: DataFrame, shards: int, blocks: int,
                same_label: bool, count: int) -> DataFrame:
    """The first ``count`` rows of the whole index for every anchor and window, with their rank from 1."""
    number = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    asked = anchors.select("*", F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)).cast("int").alias("block"), number)
    held = index.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    keys = ["dims", "shard", "block"]
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(_search_shard(same_label, count), _FOUND)
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Columns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Scores are inner products of the scaled components; higher ones come first, ties by
    the smaller vec_id. An anchor's positives are its first ``POSITIVES`` other rows of the
    same label. For each, the first ``NEGATIVES`` rows of another label follow whose score
    lies from ``LEAST_PERCENT`` to ``MOST_PERCENT`` of the positive's; a positive without
    any has no row. ``is_anchor`` is a condition on vec_id.

    Rows without a label, with a null or empty vector, or with null or non-finite values
    take no part, and vectors of different lengths have no score together. Scores are exact
    below 2**53. Repeated vec_ids count once, see ``single_vectors``. Other columns are ignored.
    """
    scaled = F.expr(f"transform(embedding, x -> floor({SCALE} * double(x)))")
    usable = single_vectors(vectors).where(comparable() & (F.size("embedding") > 0)).select(
        "vec_id", F.col("label").cast("string").alias("label"), scaled.alias("vector"), F.size("embedding").alias("dims"))
    usable = materialize(usable, "scaled_vectors")
    counts = usable.agg(F.count("*").alias("rows"), F.count_if(is_anchor).alias("anchors")).first()
    shards, blocks = (max(1, math.ceil(n / size)) for n, size in ((counts.rows, SHARD), (counts.anchors, ANCHORS)))
    dealt = usable.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    index = materialize(dealt.groupBy("dims", "shard").applyInArrow(
        _index_shard, "vec_id bigint, label string, vector array<bigint>, dims int, shard int, cell int"), "multi_index")

    anchors = usable.where(is_anchor).withColumnRenamed("vec_id", "anchor_id")
    everything = anchors.withColumns({"lows": F.array(F.lit(_ANY[0])), "highs": F.array(F.lit(_ANY[1]))})
    positives = materialize(_search_all(everything, index, shards, blocks, True, POSITIVES).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
        (F.col("rank") - 1).alias("slot")), "positives")
    windows = positives.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct(
        "slot", F.expr(f"bigint(ceil({LEAST_PERCENT} * positive_score / 100.0D))").alias("low"),
        F.expr(f"bigint(floor({MOST_PERCENT} * positive_score / 100.0D))").alias("high")))).alias("windows"))
    asked = anchors.join(windows, "anchor_id").select(
        *anchors.columns, F.col("windows.low").alias("lows"), F.col("windows.high").alias("highs"))
    negatives = _search_all(asked, index, shards, blocks, False, NEGATIVES)
    return negatives.join(positives, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
