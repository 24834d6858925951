"""Connected components of a graph of any size, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake.operators.prefix import materialize


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Each pair (node, other) with the smallest partner of its node.

    The smallest partners are staged, so both sides of the join are plain
    shuffles and adaptive execution can split a node with very many partners.
    """
    least = materialize(pairs.groupBy("node").agg(F.min("other").alias("least")), "least")
    return pairs.join(least, "node")


def _all_stars(pairs: DataFrame) -> bool:
    """Whether every node has one partner, and no partner has one of its own."""
    ends = pairs.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        pairs.select("other", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where(
        "up > 1 or up = 1 and down = 1").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """Columns (node, component) for every node of ``edges`` (a, b), the component's smallest node.

    Large-star links every larger neighbour of a node to the smallest one;
    small-star does the same for the smaller neighbours. Repeating both turns
    each component into a star around its smallest node in logarithmically
    many rounds. Each round's edges are staged in the checkpoint folder, so
    plans stay short and a lost executor costs one round. Loops and repeated
    edges are harmless; a null on either side is no edge.
    """
    stars = materialize(edges.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(), "edges")
    while not _all_stars(stars):
        both = stars.union(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _to_smallest(both).where("other > node").select(
            F.col("other").alias("node"), F.least("least", "node").alias("other")).distinct()
        large = materialize(large, "large_star")
        small = _to_smallest(large).select(F.explode(F.array(
            F.struct(F.col("other").alias("node"), F.col("least").alias("other")),
            F.struct("node", F.col("least").alias("other")))).alias("e")).select("e.*")
        stars = materialize(small.where("node <> other").distinct(), "small_star")
    return stars.select("node", F.col("other").alias("component")).union(
        stars.select("other", "other").distinct())
