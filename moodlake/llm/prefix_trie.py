"""The prefix trie of all conversations: which openings they share, and what sharing them saves.

1. Every turn becomes an id of its role and text. A conversation's ids stand in columns,
   eight positions to a row. A longer one goes on in further rows, each keyed by the node
   that the row before it ends at.
2. ROLLUP over those columns aggregates all prefixes at once; ``grouping_id`` tells their
   length. A node's smallest conversation names it.
3. A conversation names the nodes from some depth to its end. Their costs and leaves are
   added up per conversation, and a second ROLLUP sums them over each subtree.

Texts leave the first step as ids of 24 bytes. One task orders the ids of a whole conversation;
they spill to disk if it is very long.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlake.operators.prefix import materialize

# Positions that one row holds as columns.
WIDTH = 8

_TURNS = [f"t{i}" for i in range(1, WIDTH + 1)]
_ROLLUP = f"""
SELECT block, above, {", ".join(_TURNS)}, CAST({WIDTH} - bit_count(grouping_id()) AS INT) AS level,
       min(conv_id) AS conv_id, count(*) AS n_convs, {{measures}}
FROM {{rows}} GROUP BY block, above, ROLLUP ({", ".join(_TURNS)})"""


def _turn_ids(turns: DataFrame) -> DataFrame:
    """Columns conv_id, turn, id: 16 bytes of a SHA-256 over role and text, and the text's size."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    return turns.where("conv_id is not null").select(
        "conv_id", "turn", F.struct(F.unhex(F.substring(digest, 1, 32)).alias("digest"),
                                    F.octet_length(text).cast("bigint").alias("n_bytes")).alias("id"))


def _mark(upto: str = str(WIDTH), start: str = "named_struct('a', 0L, 'b', 0L)") -> Column:
    """128 bits for the first ``upto`` turns of a row at their positions, added to ``start`` by exclusive or."""
    def half(seed: int) -> str:
        return " ^ ".join(f"if({t} IS NULL OR {i} >= {upto}, 0L, xxhash64({seed}, {t}.digest, block * {WIDTH} + {i}))"
                          for i, t in enumerate(_TURNS))
    return F.expr(f"named_struct('a', {start}.a ^ {half(1)}, 'b', {start}.b ^ {half(2)})")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Columns conv_id, block, above, t1 to t8, goes_on: a row for every eight turns, staged.

    ``above`` marks the node at which the row before it ended. Conversations of
    ``conversations`` (conv_id) without turns have one row without ids.
    """
    ids = _turn_ids(turns)
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    order = Window.partitionBy("conv_id").orderBy(F.col("id").isNotNull(), F.col("turn").asc_nulls_first(), "id")
    at = F.greatest(F.count("id").over(order.rowsBetween(Window.unboundedPreceding, 0)) - 1, F.lit(0))
    rows = ids.withColumn("at", at).groupBy("conv_id", F.expr(f"at div {WIDTH}").alias("block")).agg(
        *[F.max(F.when(F.col("at") % WIDTH == i, F.col("id"))).alias(t) for i, t in enumerate(_TURNS)])
    blocks = Window.partitionBy("conv_id").orderBy("block")
    earlier = blocks.rowsBetween(Window.unboundedPreceding, -1)
    before = [F.coalesce(F.bit_xor(F.col("own")[x]).over(earlier), F.lit(0)).alias(x) for x in "ab"]
    return materialize(rows.withColumn("own", _mark()).select(
        "conv_id", "block", F.struct(*before).alias("above"), *_TURNS,
        F.lead("block").over(blocks).isNotNull().alias("goes_on")), "paths")


def _roll_up(paths: DataFrame, measures: str) -> DataFrame:
    """All prefixes of all rows, each node once, with its marks, its parent's, and what its last text costs."""
    rolled = paths.sparkSession.sql(_ROLLUP.replace("{measures}", measures), rows=paths)
    last = F.get(F.array(*_TURNS), F.col("level") - 1)
    rolled = rolled.withColumns({"last": last, "depth": F.col("block") * WIDTH + F.col("level")})
    return rolled.where("last is not null or depth = 0").withColumns({
        "node": _mark(start="above"), "parent": F.when(F.col("depth") > 0, _mark("level - 1", "above")),
        "cost": (F.col("n_convs") - 1) * F.coalesce("last.n_bytes", F.lit(0))}).drop("last", "above", "block", *_TURNS)


def build_trie(paths: DataFrame) -> DataFrame:
    """One row per distinct prefix of the conversations in ``paths``, the empty one included.

    Columns: conv_id, the smallest conversation that starts with the prefix; depth, its
    turns; parent_conv_id, the same of the prefix one turn shorter; n_convs, the
    conversations that start with it; n_children; n_leaves, the nodes without children
    in its subtree; saved_tokens, the bytes of text that the subtree's nodes share, counted
    once less than their conversations; and node, which ``conversation_ends`` refers to.

    Null roles and texts are empty. Turns are ordered by turn, nulls first; turns of the
    same number all count, in the order of their digests. Rows without a conv_id are left
    out. Without conversations the result is empty. Other columns are ignored.
    """
    size = " + ".join(f"int({t} IS NOT NULL)" for t in _TURNS)
    nodes = materialize(_roll_up(paths, f"max(if(goes_on, {WIDTH + 1}, {size})) AS longest").withColumn(
        "leaf", (F.col("longest") == F.col("level")).cast("bigint")), "trie_nodes")
    named = nodes.groupBy("conv_id").agg(
        F.sum("cost").alias("own_cost"), F.sum("leaf").alias("own_leaves"), F.min("depth").alias("top"),
        F.min_by("parent", "depth").alias("node"))
    named = materialize(named.join(nodes.select("node", F.col("conv_id").alias("top_parent")), "node", "left")
                        .drop("node"), "named_nodes")

    summed = _roll_up(paths.join(named.select("conv_id", "own_cost", "own_leaves"), "conv_id", "left"),
                      "sum(own_cost) AS below, sum(own_leaves) AS n_leaves")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"))
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    return (summed.join(children, "node", "left")
            .withColumn("spent", F.coalesce(F.sum("cost").over(above), F.lit(0)))
            .join(named.select("conv_id", "top", "top_parent"), "conv_id").select(
        "conv_id", "depth", F.when(F.col("depth") == F.col("top"), F.col("top_parent")).otherwise(
            F.col("conv_id")).alias("parent_conv_id"),
        "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
        (F.col("below") - F.col("spent")).alias("saved_tokens"), "node"))


def conversation_ends(paths: DataFrame) -> DataFrame:
    """Columns conv_id, node: the node that is the whole of each conversation."""
    return paths.where("not goes_on").select("conv_id", _mark(start="above").alias("node"))


def ends_checksums(ends: DataFrame) -> DataFrame:
    """Columns node, ends_sha256: SHA-256 of the ids of the conversations that end there, ascending, with commas.

    The ids pass through in order, so a node at which very many end needs no more memory.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, total = None, None
        for batch in batches:
            done = []
            for a, b, conv in zip(*(batch[name].to_pylist() for name in ("a", "b", "conv_id"))):
                if (a, b) != node:
                    if node:
                        done.append((*node, total.hexdigest()))
                    node, total = (a, b), hashlib.sha256(str(conv).encode())
                else:
                    total.update(f",{conv}".encode())
            yield _rows(done)
        if node:
            yield _rows([(*node, total.hexdigest())])

    def _rows(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [[], [], []]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], ["a", "b", "sha"])

    dealt = ends.select("node.a", "node.b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    return dealt.mapInArrow(digest, "a bigint, b bigint, sha string").select(
        F.struct("a", "b").alias("node"), F.col("sha").alias("ends_sha256"))
