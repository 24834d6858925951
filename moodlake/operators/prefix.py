"""Running totals along an order, computed in two levels so no task holds a whole group.

A window ordered over a whole group (every prediction of a class, every
score of a curve) sorts that group in one task. Here the order is cut into
buckets that follow it: first one total per bucket and a running total over
the buckets (one row per bucket, a short window), then a running total
within each bucket, which is its own window partition. The sum of the two is
the running total over the whole order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlake.session import run_folder

_AGG = {"sum": F.sum, "max": F.max}


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table under the shared checkpoint folder and read it back.

    Used where a plan would otherwise repeat a large upstream part (stacked
    running passes, look-back copies). The table is computed once, read
    back column by column, and survives lost executors.
    """
    spark = df.sparkSession
    path = run_folder(spark, f"stages/{name}")
    df.write.parquet(path)
    return spark.read.parquet(path)


def running(df: DataFrame, group: Sequence[str], bucket: Column, bucket_desc: bool,
            order: Sequence[Column], values: Mapping[str, Column], fn: str = "sum") -> DataFrame:
    """Add one column per ``values`` entry: ``fn`` of it over the rows up to each row.

    Rows are ordered by ``order`` within ``group``; ``bucket`` must be a
    coarsening of that order (descending when ``bucket_desc``), for example
    ``floor(score * 1000)`` for scores in descending order. All columns share
    one pass: one aggregate per bucket and one window per bucket.
    """
    agg = _AGG[fn]
    names = list(values)
    tmp = {f"_v{i}": c for i, c in enumerate(values.values())}
    rows = df.withColumns({"_bucket": bucket, **tmp})
    per_bucket = rows.groupBy(*group, "_bucket").agg(
        *[agg(t).alias(f"_bt{i}") for i, t in enumerate(tmp)])
    by_bucket = F.desc("_bucket") if bucket_desc else F.asc("_bucket")
    earlier = Window.partitionBy(*group).orderBy(by_bucket).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*group, "_bucket", *[
        agg(f"_bt{i}").over(earlier).alias(f"_before{i}") for i in range(len(tmp))])
    within = Window.partitionBy(*group, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0)
    totals = {}
    for i, (name, t) in enumerate(zip(names, tmp)):
        here = agg(t).over(within)
        before = F.col(f"_before{i}")
        totals[name] = (F.coalesce(before, F.lit(0)) + here if fn == "sum"
                        else F.greatest(before, here))
    joined = rows.join(offsets, [*group, "_bucket"]).withColumns(totals)
    return joined.drop("_bucket", *tmp, *[f"_before{i}" for i in range(len(tmp))])
