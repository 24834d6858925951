"""Bronze, Silver and Gold as DataFrame transformations.

Every function takes and returns a DataFrame and works the same on batch and
streaming input, so the backfill and the live pipeline share one plan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlake.functions.times import event_time, utc_date
from moodlake.schemas import MIN_CONF, WINDOW_SIZE, WINDOW_SLIDE


def tag_ingest(events: DataFrame, model: str | Column,
               ingestion_ts: Column | None = None) -> DataFrame:
    """Bronze: the event plus the model that produced it and when it was ingested."""
    model_col = F.lit(model) if isinstance(model, str) else model
    ts = ingestion_ts if ingestion_ts is not None else F.current_timestamp()
    return events.withColumns({"model": model_col, "ingestion_ts": ts})


def union_models(streams: Mapping[str, DataFrame] | Iterable[DataFrame]) -> DataFrame:
    """Concatenate per-model inputs by column name, keeping duplicates.

    A mapping is tagged with its keys as model names first.
    """
    if isinstance(streams, Mapping):
        frames = [tag_ingest(df, name) if "model" not in df.columns else df
                  for name, df in streams.items()]
    else:
        frames = list(streams)
    if not frames:
        raise ValueError("union_models needs at least one input")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def with_event_time(bronze: DataFrame) -> DataFrame:
    """Add ``event_ts`` parsed from ``iso_ts`` (null if unparseable) and its UTC ``date``."""
    return (bronze.withColumn("event_ts", event_time("iso_ts"))
            .withColumn("date", utc_date("event_ts")))


def silver_condition(min_conf: float = MIN_CONF, strict: bool = False) -> Column:
    """Rows Silver keeps: confident (NaN passes unless strict) and labelled.

    Spark orders NaN above every number, so ``conf >= min_conf`` lets NaN
    through; a null confidence fails.
    """
    cond = F.coalesce(F.col("conf") >= F.lit(min_conf), F.lit(False)) & F.col("cls_name").isNotNull()
    if strict:
        cond = cond & ~F.isnan("conf")
    return cond


def silver_filter(df: DataFrame, min_conf: float = MIN_CONF, strict: bool = False) -> DataFrame:
    """Keep confident, labelled detections. Strict mode also drops NaN and null times."""
    out = df.filter(silver_condition(min_conf, strict))
    if strict and "event_ts" in df.columns:
        out = out.filter(F.col("event_ts").isNotNull())
    return out


def refine_silver(bronze: DataFrame, min_conf: float = MIN_CONF) -> DataFrame:
    """Silver from Bronze: event time and date, then the confidence and class filter."""
    return silver_filter(with_event_time(bronze), min_conf)


def silver_rejects(df: DataFrame, min_conf: float = MIN_CONF) -> DataFrame:
    """The rows Silver drops, with ``reason`` ``null_class`` or ``low_conf``."""
    return (df.filter(~silver_condition(min_conf))
            .withColumn("reason", F.when(F.col("cls_name").isNull(), F.lit("null_class"))
                        .otherwise(F.lit("low_conf"))))


def sliding_windows(df: DataFrame, ts_col: str = "event_ts", size: str = WINDOW_SIZE,
                    slide: str = WINDOW_SLIDE) -> DataFrame:
    """Put each timed row in every epoch-aligned half-open window that holds it."""
    return (df.filter(F.col(ts_col).isNotNull())
            .withColumn("window", F.window(ts_col, size, slide)))


def gold_projection(agg: DataFrame, keys: list[str], measures: list[str],
                    processed_ts: Column | None = None) -> DataFrame:
    """Flatten window bounds and stamp the processing time."""
    ts = processed_ts if processed_ts is not None else F.current_timestamp()
    return agg.select(*keys, *measures,
                      F.col("window.start").alias("win_start"),
                      F.col("window.end").alias("win_end"),
                      ts.alias("processed_ts"))


def gold_kpis(silver: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE,
              processed_ts: Column | None = None) -> DataFrame:
    """Row count and mean confidence per window, source, class and model.

    One hash aggregation keyed by the window struct; Spark combines
    partial counts and sums on the map side before the shuffle.
    """
    keys = ["source_id", "cls_name", "model"]
    windowed = sliding_windows(silver.select(*keys, "conf", "event_ts"), "event_ts", size, slide)
    return windowed_gold(windowed, processed_ts)


def windowed_gold(windowed: DataFrame, processed_ts: Column | None = None) -> DataFrame:
    """Gold measures per ``window`` struct, source, class and model."""
    keys = ["source_id", "cls_name", "model"]
    agg = (windowed.groupBy("window", *keys)
           .agg(F.count(F.lit(1)).alias("detections"), F.avg("conf").alias("avg_conf")))
    return gold_projection(agg, keys, ["detections", "avg_conf"], processed_ts)


def restate_gold(gold: DataFrame, backfill: DataFrame) -> DataFrame:
    """Gold with every row that missed late events replaced, and missing rows added.

    ``backfill`` is Gold over all events of the closed windows. Rows whose count
    already agrees are kept as written, so restating twice changes nothing.
    ``streamed_detections`` is the count that Gold held before, 0 for a new row.
    """
    old = gold.select([F.col(c).alias(f"old_{c}") for c in gold.columns])
    same_key = [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in ("source_id", "cls_name", "model", "win_start")]
    complete = F.coalesce(F.col("old_detections") == F.col("detections"), F.lit(False))
    kept = [F.when(complete, F.col(f"old_{c}")).otherwise(F.col(c)).alias(c) if c in ("avg_conf", "processed_ts")
            else F.col(c) for c in backfill.columns]
    return backfill.join(old, same_key, "left").select(
        *kept, F.coalesce("old_detections", F.lit(0)).alias("streamed_detections"))
