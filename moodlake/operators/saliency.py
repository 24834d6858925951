"""Patch heat maps per crop: attention rollout, with pixel-gradient saliency as fallback.

Attention cells are ``(item_id, layer, head, i, j, weight)`` over T tokens, one
class token plus ``s * s`` patches. Heads are averaged, each row is divided by
its sum, and the layers are multiplied with the first on the left. Only row
0 of the product is needed, so a row vector is carried through an item's layers
in one fold, however many there are. An item has a few hundred tokens at most,
and items spread over the cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodlake.operators.prefix import materialize

# Added to denominators, as in the rollout's definition.
EPS = 1e-8


def _minmax(df: DataFrame, value: str) -> DataFrame:
    w = Window.partitionBy("item_id")
    lo, hi = F.min(value).over(w), F.max(value).over(w)
    return df.withColumn("score", (F.col(value) - lo) / (hi - lo + F.lit(EPS)))


def attention_items(cells: DataFrame) -> DataFrame:
    """Items whose attention maps to patches: ``T - 1 = s * s`` for an integer ``s >= 1``."""
    sizes = cells.groupBy("item_id").agg((F.greatest(F.max("i"), F.max("j")) + 1).alias("t"))
    s = F.round(F.sqrt(F.col("t") - 1)).cast("int")
    return (sizes.withColumn("s", s)
            .filter((F.col("s") >= 1) & (F.col("s") * F.col("s") == F.col("t") - 1))
            .select("item_id", "t", "s"))


def head_average(cells: DataFrame) -> DataFrame:
    """Per item, layer and cell: the weight summed over heads over the layer's head count.

    One pass over the cells: the head count of each item-layer is a window
    over that item-layer's cells, then one aggregate per cell.
    """
    per_layer = Window.partitionBy("item_id", "layer")
    counted = cells.withColumn("n_heads", F.size(F.collect_set("head").over(per_layer)))
    rows = (counted.groupBy("item_id", "layer", "i", "j")
            .agg((F.sum("weight") / F.first("n_heads")).alias("a")))
    row_sum = Window.partitionBy("item_id", "layer", "i")
    return rows.select("item_id", "layer", "i", "j",
                       (F.col("a") / (F.sum("a").over(row_sum) + F.lit(EPS))).alias("a"))


def _fold_layers(cells: pa.Table) -> pa.Table:
    """Row 0 of the product of one item's layers, the first on the left."""
    step, i, j, a = (cells[name].to_numpy() for name in ("step", "i", "j", "a"))
    tokens = int(max(i.max(), j.max())) + 1
    row = np.zeros(tokens)
    row[0] = 1.0
    for layer in np.unique(step):
        own = step == layer
        row = np.bincount(j[own], weights=row[i[own]] * a[own], minlength=tokens)
    return pa.table({"item_id": pa.repeat(cells["item_id"][0], tokens), "k": np.arange(tokens, dtype=np.int32), "v": row})


def rollout(cells: DataFrame, items: DataFrame) -> DataFrame:
    """Attention rollout for the given ``items`` (``item_id, t, s``)."""
    usable = cells.join(items.select("item_id"), "item_id", "left_semi")
    v = head_average(usable).withColumnRenamed("layer", "step").groupBy("item_id").applyInArrow(
        _fold_layers, "item_id bigint, k int, v double")
    patches = items.select("item_id", "s", F.explode(
        F.sequence(F.lit(0), F.col("s") * F.col("s") - 1)).alias("p"))
    full = (patches.join(v.withColumn("p", F.col("k") - 1).drop("k"), ["item_id", "p"], "left")
            .withColumn("v", F.coalesce("v", F.lit(0.0))))
    return (_minmax(full, "v")
            .select("item_id", (F.col("p") / F.col("s")).cast("int").alias("y"),
                    (F.col("p") % F.col("s")).cast("int").alias("x"), "score"))


def gradient_saliency(grads: DataFrame) -> DataFrame:
    """Per item and pixel: mean absolute gradient over channels, min-max scaled per item."""
    g = grads.groupBy("item_id", "y", "x").agg(F.avg(F.abs("grad")).alias("g"))
    return _minmax(g, "g").select("item_id", F.col("y").cast("int"), F.col("x").cast("int"),
                                  "score")


def saliency_maps(cells: DataFrame, grads: DataFrame) -> DataFrame:
    """Attention rollout where it maps to patches, else gradient saliency; ``method`` says which.

    The mapped items are staged, so the attention cells are read twice however many
    layers there are.
    """
    items = materialize(attention_items(cells))
    att = rollout(cells, items).withColumn("method", F.lit("attention"))
    fallback = (gradient_saliency(grads.join(items.select("item_id"), "item_id", "left_anti"))
                .withColumn("method", F.lit("gradient")))
    return att.unionByName(fallback)
