"""Window KPIs beyond count and mean: medians, top-k classes, latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodlake.operators.medallion import sliding_windows
from moodlake.schemas import WINDOW_SIZE, WINDOW_SIZE_MS, WINDOW_SLIDE

GOLD_KEYS = ["source_id", "cls_name", "model"]


def median_confidence(silver: DataFrame, size: str = WINDOW_SIZE,
                      slide: str = WINDOW_SLIDE) -> DataFrame:
    """Exact median confidence per window, source, class and model."""
    windowed = sliding_windows(silver.select(*GOLD_KEYS, "conf", "event_ts"), "event_ts",
                               size, slide)
    return windowed_median(windowed)


def windowed_median(windowed: DataFrame) -> DataFrame:
    """Median confidence per ``window`` struct and Gold key.

    ``median`` keeps a value-to-count map per group, so its memory grows with
    the distinct values of one window group, not with the table. NaN sorts
    above every number; an even count averages the two middle values.
    """
    agg = windowed.groupBy("window", *GOLD_KEYS).agg(F.median("conf").alias("median_conf"))
    return agg.select(*GOLD_KEYS, F.col("window.start").alias("win_start"),
                      F.col("window.end").alias("win_end"), "median_conf")


def approx_median_confidence(silver: DataFrame, rel_rank_error: float = 0.0005,
                             size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Approximate median per Gold group in bounded memory.

    ``percentile_approx`` with accuracy ``1 / rel_rank_error`` returns a value
    of the group whose rank is within ``rel_rank_error * n`` of the median
    rank. NaN is mapped to +inf for the sketch and back afterwards, so it
    sorts highest.
    """
    accuracy = max(1, int(round(1.0 / rel_rank_error)))
    conf = F.when(F.isnan("conf"), F.lit(float("inf"))).otherwise(F.col("conf"))
    agg = (sliding_windows(silver.select(*GOLD_KEYS, "conf", "event_ts"), "event_ts", size, slide)
           .withColumn("conf_key", conf)
           .groupBy("window", *GOLD_KEYS)
           .agg(F.percentile_approx("conf_key", 0.5, accuracy).alias("m"),
                F.count(F.lit(1)).alias("n"),
                F.max(F.isnan("conf").cast("int")).alias("has_nan")))
    med = F.when((F.col("m") == float("inf")) & (F.col("has_nan") == 1),
                 F.lit(float("nan"))).otherwise(F.col("m"))
    return agg.select(*GOLD_KEYS, F.col("window.start").alias("win_start"),
                      F.col("window.end").alias("win_end"),
                      med.alias("approx_median_conf"), "n")


def latency_throughput(silver: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE,
                       size_ms: int = WINDOW_SIZE_MS) -> DataFrame:
    """Events per second and ingestion lag (landing minus producer clock) per window."""
    rows = silver.select("source_id", "model", "event_ts", "landed_ts", "ts_ms")
    return windowed_latency(sliding_windows(rows, "event_ts", size, slide), size_ms)


def windowed_latency(windowed: DataFrame, size_ms: int = WINDOW_SIZE_MS) -> DataFrame:
    """Events, events per second and landing lag per ``window`` struct, source and model."""
    lag = (F.unix_millis("landed_ts") - F.col("ts_ms")).alias("lag_ms")
    agg = (windowed.select("window", "source_id", "model", lag)
           .groupBy("window", "source_id", "model")
           .agg(F.count(F.lit(1)).alias("events"),
                F.avg("lag_ms").alias("avg_lag_ms"),
                F.max("lag_ms").alias("max_lag_ms")))
    return agg.select("source_id", "model",
                      F.col("window.start").alias("win_start"),
                      F.col("window.end").alias("win_end"),
                      "events",
                      (F.col("events") / F.lit(size_ms / 1000.0)).alias("events_per_s"),
                      "avg_lag_ms", "max_lag_ms")


def rank_top_k(counts: DataFrame, group: list[str], k: int = 3,
               label: str = "cls_name", n: str = "n") -> DataFrame:
    """Keep the k largest counts per group; ties go to the smaller label.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so at most k rows per group and task travel.
    """
    w = Window.partitionBy(*group).orderBy(F.desc(n), F.asc(label))
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def top_k_labels(silver: DataFrame, k: int = 3) -> DataFrame:
    """The k most frequent classes per device over all Silver rows."""
    counts = silver.groupBy("source_id", "cls_name").agg(F.count(F.lit(1)).alias("n"))
    return rank_top_k(counts, ["source_id"], k).select("source_id", "cls_name", "n", "rank")


def top_k_labels_windowed(silver: DataFrame, k: int = 3, size: str = WINDOW_SIZE,
                          slide: str = WINDOW_SLIDE) -> DataFrame:
    """The k most frequent classes per device in every sliding window."""
    windowed = sliding_windows(silver.select("source_id", "cls_name", "event_ts"), "event_ts",
                               size, slide)
    return rank_window_counts(windowed_label_counts(windowed), k)


def windowed_label_counts(windowed: DataFrame) -> DataFrame:
    """Rows per ``window`` struct, device and class, across models."""
    return (windowed.groupBy("window", "source_id", "cls_name")
            .agg(F.count(F.lit(1)).alias("n")))


def rank_window_counts(counts: DataFrame, k: int = 3) -> DataFrame:
    """The k largest class counts per window and device, as ranked rows."""
    flat = counts.select(F.col("window.start").alias("win_start"),
                         F.col("window.end").alias("win_end"), "source_id", "cls_name", "n")
    return rank_top_k(flat, ["win_start", "source_id"], k).select(
        "source_id", "win_start", "win_end", "cls_name", "n", "rank")
