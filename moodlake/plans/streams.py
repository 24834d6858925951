"""Streaming jobs: landing, refining, watermarked window KPIs and stateful alerts.

Landing and refining run as Structured Streaming queries over event files
with a checkpoint per layer. The watermarked KPIs are the results the live
Gold stream emits when each landing time is one micro-batch; they are
computed by the replay in ``moodlake.streaming.replay``, which needs only the
arrival time of each row. The stateful jobs hold rows until their run's progress
marks cover them, and then track, smooth and alert as in batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodlake.operators import alerts, kpis, medallion
from moodlake.operators.machines import AnchoredTracker, FollowingTracker
from moodlake.operators.prefix import materialize
from moodlake.operators.tracking import TRACK_SCHEMA, anchored_centres, following_centres
from moodlake.plans.medallion import landed_silver
from moodlake.schemas import EVENT_FIELDS
from moodlake.session import ensure_state_store, ensure_utc, run_folder
from moodlake.sources.events import ARCHIVE_ROWS, read_event_batches, write_event_batches
from moodlake.sources.tables import MANY_FILES, read_table
from moodlake.streaming import pipeline, replay
from moodlake.streaming.batches import read_batches
from moodlake.streaming.moods import MOOD_SCHEMA, complete_moods, mood_rows
from moodlake.streaming.stateful import END_OF_RUN, MARK_SCHEMA, complete_rows, start_batch_job, tracked_frames


def _land(spark: SparkSession, tables_dir: str, base: str) -> str:
    """Write the detections as landed files, in a folder per model; the folder above those."""
    write_event_batches(read_table(spark, tables_dir, "detections"), f"{base}/landing", ARCHIVE_ROWS)
    return f"{base}/landing"


def event_batch_export(spark: SparkSession, tables_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Write detections as JSON-lines batch files per model and read them back."""
    base = out_dir or run_folder(spark, "event_batches")
    write_event_batches(read_table(spark, tables_dir, "detections"), base)
    return read_event_batches(spark, base).select(*EVENT_FIELDS, "model")


def bronze_landing(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream landed event files into a Bronze table partitioned by model."""
    ensure_utc(spark)
    base = out_dir or run_folder(spark, "bronze_landing")
    landing = _land(spark, tables_dir, base)
    pipeline.run_to_end(pipeline.bronze_stream(spark, landing), f"{base}/bronze",
                        f"{base}/_checkpoints/bronze", pipeline.BRONZE_PARTITIONS)
    return pipeline.read_bronze(spark, f"{base}/bronze")


def silver_refine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream Bronze into Silver, partitioned by date, source, class and model."""
    ensure_utc(spark)
    base = out_dir or run_folder(spark, "silver_refine")
    landing = _land(spark, tables_dir, base)
    pipeline.run_to_end(pipeline.bronze_stream(spark, landing), f"{base}/bronze",
                        f"{base}/_checkpoints/bronze", pipeline.BRONZE_PARTITIONS)
    bronze = pipeline.table_stream(spark, f"{base}/bronze", pipeline.BRONZE_SCHEMA)
    pipeline.run_to_end(pipeline.silver_stream(bronze), f"{base}/silver",
                        f"{base}/_checkpoints/silver", pipeline.SILVER_PARTITIONS)
    return pipeline.read_silver(spark, f"{base}/silver")


def medallion_streaming(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Bronze and Silver as streaming tables, and Gold as the watermarked stream writes it.

    Gold holds the closed windows the live stream emits when every landing
    time is one micro-batch, partitioned by source, class and model.
    """
    ensure_utc(spark)
    base = out_dir or run_folder(spark, "medallion")
    landing = _land(spark, tables_dir, base)
    ck = f"{base}/_checkpoints"
    pipeline.run_to_end(pipeline.bronze_stream(spark, landing), f"{base}/bronze",
                        f"{ck}/bronze", pipeline.BRONZE_PARTITIONS)
    bronze = pipeline.table_stream(spark, f"{base}/bronze", pipeline.BRONZE_SCHEMA)
    pipeline.run_to_end(pipeline.silver_stream(bronze), f"{base}/silver", f"{ck}/silver",
                        pipeline.SILVER_PARTITIONS)
    gold = medallion.windowed_gold(replay.counted_windows(landed_silver(spark, tables_dir)))
    packed = pipeline.pack_by_layout(pipeline.mark_blank_sources(gold), pipeline.GOLD_PARTITIONS,
                                     "win_start", pipeline.GOLD_FILE_HOURS)
    (packed.write.mode("errorifexists").partitionBy(*pipeline.GOLD_PARTITIONS).options(**MANY_FILES)
     .parquet(f"{base}/gold"))
    return pipeline.read_gold(spark, f"{base}/gold", gold.schema)


def live_gold_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gold as the live query writes it from a Silver table, one micro-batch per landed file.

    ``resume_gold`` goes on from the checkpoint when more Silver files have come.
    """
    base = out_dir or run_folder(spark, "live_gold")
    silver = landed_silver(spark, tables_dir)
    pipeline.write_arrivals(silver, f"{base}/silver", ["landed_ts", "file_name"])
    return resume_gold(spark, base)


def resume_gold(spark: SparkSession, base: str) -> DataFrame:
    """Aggregate the files of ``base/silver`` that Gold has not seen, in order; the whole Gold table."""
    schema = spark.read.parquet(f"{base}/silver").schema
    gold = pipeline.mark_blank_sources(
        pipeline.gold_stream(pipeline.table_stream(spark, f"{base}/silver", schema, max_files=1)))
    pipeline.run_to_end(gold, f"{base}/gold", f"{base}/_checkpoints/gold", pipeline.GOLD_PARTITIONS)
    return pipeline.read_gold(spark, f"{base}/gold", gold.schema)


def medallion_live(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   triggers: Sequence[str] = pipeline.TRIGGERS) -> DataFrame:
    """Run all three layers live while files land, stop and resume them midway, and reconcile what they hold.

    The layers start before the first file. Once Bronze has taken rows they are all
    stopped, wherever each of them is; the later half of the files lands after they
    have resumed. One row per model and camera says how many events landed, how many
    Bronze and Silver hold, and how many the windows of Gold count.
    """
    ensure_utc(spark)
    base = out_dir or run_folder(spark, "medallion_live")
    det = read_table(spark, tables_dir, "detections")
    middle = det.select(F.percentile_approx(F.unix_micros("landed_ts"), 0.5)).first()[0]
    early = F.unix_micros("landed_ts") <= F.lit(middle)

    queries = pipeline.start_medallion(spark, f"{base}/landing", base, triggers=triggers)
    write_event_batches(det.filter(early), f"{base}/landing", ARCHIVE_ROWS, mode="append")
    pipeline.run_together(queries, until=lambda: middle is None or pipeline.rows_taken(queries[0]) > 0)
    queries = pipeline.start_medallion(spark, f"{base}/landing", base, triggers=triggers)
    write_event_batches(det.filter(~early), f"{base}/landing", ARCHIVE_ROWS, mode="append")
    pipeline.take_all(queries)

    gold = pipeline.read_gold(spark, f"{base}/gold", medallion.gold_kpis(landed_silver(spark, tables_dir)).schema)
    held = {"landed_rows": det, "bronze_rows": pipeline.read_bronze(spark, f"{base}/bronze"),
            "silver_rows": pipeline.read_silver(spark, f"{base}/silver"), "gold_detections": gold}
    counts = [rows.groupBy("model", "source_id").agg(
        (F.sum("detections") if rows is gold else F.count("*")).alias(name)) for name, rows in held.items()]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts)
    return together.groupBy("model", "source_id").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in held])


def gold_restatement(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite Gold with the events that came too late for the stream; the rows that changed.

    The corrected table is written to ``gold`` under the run's folder.
    """
    base = out_dir or run_folder(spark, "gold_restatement")
    silver = landed_silver(spark, tables_dir)
    streamed = materialize(medallion.windowed_gold(replay.counted_windows(silver)), "streamed_gold")
    closed = medallion.gold_kpis(silver).filter(F.col("win_end") <= replay.final_watermark(silver).scalar())
    restated = materialize(medallion.restate_gold(streamed, closed), "restated_gold")
    restated.drop("streamed_detections").write.mode("errorifexists").parquet(f"{base}/gold")
    return restated.filter("streamed_detections <> detections").select(
        "source_id", "cls_name", "model", "win_start", "win_end", "streamed_detections", "detections", "avg_conf")


def late_dropped_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows the watermarked Gold stream drops from at least one window."""
    late = replay.late_rows(landed_silver(spark, tables_dir))
    return late.select("source_id", "model", "run_id", "frame_id", "det_idx", "cls_name", "conf",
                       "event_ts", "landed_ts", "watermark_ts", "windows_counted")


def median_confidence_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median confidence per closed window, source, class and model, as the stream emits it."""
    return kpis.windowed_median(replay.counted_windows(landed_silver(spark, tables_dir)))


def top_k_labels_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three classes per camera in every closed window, as the stream emits them."""
    counted = replay.counted_windows(landed_silver(spark, tables_dir))
    return kpis.rank_window_counts(kpis.windowed_label_counts(counted), k=3)


def latency_throughput_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Throughput and landing lag per closed window, source and model, as the stream emits them."""
    return kpis.windowed_latency(replay.counted_windows(landed_silver(spark, tables_dir)))


def _table_as_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    return pipeline.table_stream(spark, path, spark.read.parquet(path).schema)


def _start_marks(spark: SparkSession, base: str) -> DataFrame:
    """The progress marks written to ``base/marks`` as a stream; none so far."""
    ensure_state_store(spark)
    pipeline.make_folder(spark, f"{base}/marks")
    return pipeline.table_stream(spark, f"{base}/marks", MARK_SCHEMA)


def _end_runs(runs: DataFrame, base: str) -> None:
    """Mark every run of a finished table as complete."""
    ended = runs.select("run_id").distinct().withColumn("upto", F.lit(END_OF_RUN))
    ended.write.mode("append").parquet(f"{base}/marks")


def person_rows(detections: DataFrame, marks: DataFrame) -> DataFrame:
    """The labelled observations of a detection stream, each once its run's mark covers it."""
    seen = detections.filter(F.col("ts_ms").isNotNull() & F.col("person_id").isNotNull()
                             & F.col("cls_name").isNotNull())
    return complete_rows(seen.select("run_id", "frame_id", "det_idx", "ts_ms", "person_id", "cls_name",
                                     F.unix_micros("landed_ts").alias("landed_ts")), marks)


def _run_people_job(spark: SparkSession, tables_dir: str, base: str,
                    job: Callable[[DataFrame], DataFrame], schema: T.StructType) -> DataFrame:
    """Stream all detections, then the marks that end their runs, through ``job``."""
    rows = person_rows(_table_as_stream(spark, tables_dir, "detections"), _start_marks(spark, base))
    for mark in (False, True):
        if mark:
            _end_runs(read_table(spark, tables_dir, "detections"), base)
        start_batch_job(rows, job, f"{base}/out", f"{base}/_checkpoint", available_now=True).awaitTermination()
    return read_batches(spark, f"{base}/out", schema)


def change_alerts_stream(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Change and still alerts of every run once it is complete, as a stateful stream over landed detections."""
    base = out_dir or run_folder(spark, "change_alerts_stream")
    return _run_people_job(spark, tables_dir, base, alerts.person_alerts, alerts.ALERT_SCHEMA)


def stream_label_changes(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """First smoothed label and every change per person once their run is complete, as a stateful stream."""
    base = out_dir or run_folder(spark, "stream_label_changes")
    return _run_people_job(spark, tables_dir, base, alerts.announced_changes, alerts.CHANGE_SCHEMA)


def tracker_stream(boxes: DataFrame, marks: DataFrame, anchored: bool) -> DataFrame:
    """A tracker per run over boxes arriving in any order."""
    rows = anchored_centres(boxes) if anchored else following_centres(boxes)
    return tracked_frames(rows, marks, AnchoredTracker if anchored else FollowingTracker, TRACK_SCHEMA)


def _run_tracker(spark: SparkSession, tables_dir: str, base: str, anchored: bool) -> DataFrame:
    tracks = tracker_stream(_table_as_stream(spark, tables_dir, "boxes"), _start_marks(spark, base), anchored)
    for mark in (False, True):
        if mark:
            _end_runs(read_table(spark, tables_dir, "boxes"), base)
        pipeline.run_to_end(tracks, f"{base}/tracks", f"{base}/_checkpoint")
    return spark.read.schema(TRACK_SCHEMA).parquet(f"{base}/tracks")


def track_following_stream(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """The following tracker as a stateful stream over boxes."""
    return _run_tracker(spark, tables_dir, out_dir or run_folder(spark, "track_following_stream"), False)


def track_anchored_stream(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """The anchored tracker as a stateful stream over boxes."""
    return _run_tracker(spark, tables_dir, out_dir or run_folder(spark, "track_anchored_stream"), True)


def group_mood_stream(spark: SparkSession, tables_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """Group mood per frame as a stream over frames and detections."""
    base = out_dir or run_folder(spark, "group_mood_stream")
    rows = mood_rows(*[_table_as_stream(spark, tables_dir, name) for name in ("frames", "detections")],
                     _start_marks(spark, base))
    for mark in (False, True):
        if mark:
            _end_runs(read_table(spark, tables_dir, "frames"), base)
        start_batch_job(rows, complete_moods, f"{base}/out", f"{base}/_checkpoint",
                        available_now=True).awaitTermination()
    return read_batches(spark, f"{base}/out", MOOD_SCHEMA)


# Reference SQL. Landing watermarks: the newest event time of all earlier
# landings, as a running maximum over landing time.
_REPLAY_SQL = """
silver AS (
  SELECT *, try_cast(iso_ts AS TIMESTAMPTZ) AS event_ts
  FROM detections WHERE conf >= 0.35 AND cls_name IS NOT NULL
),
timed AS (SELECT * FROM silver WHERE event_ts IS NOT NULL),
landings AS (SELECT landed_ts, max(event_ts) AS batch_max FROM timed GROUP BY landed_ts),
marks AS (
  SELECT landed_ts,
         max(batch_max) OVER (ORDER BY landed_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 120 SECOND AS watermark_ts
  FROM landings
),
fin AS (SELECT max(event_ts) - INTERVAL 120 SECOND AS final_wm FROM timed),
rows AS (SELECT t.*, m.watermark_ts FROM timed t JOIN marks m USING (landed_ts)),
win AS (
  SELECT r.*, (epoch_us(event_ts) // 10000000 - k) * 10000000 AS ws_us
  FROM rows r, range(3) AS g(k)
),
counted AS (
  SELECT w.* FROM win w, fin
  WHERE (watermark_ts IS NULL OR make_timestamp(ws_us + 30000000) > watermark_ts)
    AND make_timestamp(ws_us + 30000000) <= final_wm
)"""

LATE_DROPPED_EVENTS_SQL = f"""
WITH {_REPLAY_SQL},
per_row AS (
  SELECT r.*, (SELECT count(*) FROM range(3) AS g(k)
               WHERE watermark_ts IS NULL
                  OR make_timestamp((epoch_us(event_ts) // 10000000 - k) * 10000000 + 30000000)
                     > watermark_ts) AS windows_counted
  FROM rows r
)
SELECT source_id, model, run_id, frame_id, det_idx, cls_name, conf, event_ts, landed_ts,
       watermark_ts, CAST(windows_counted AS INTEGER) AS windows_counted
FROM per_row WHERE windows_counted < 3
"""

GOLD_RESTATEMENT_SQL = f"""
WITH {_REPLAY_SQL},
c AS (SELECT source_id, cls_name, model, ws_us, count(*) AS n FROM counted GROUP BY ALL),
a AS (
  SELECT source_id, cls_name, model, ws_us, count(*) AS detections, avg(conf) AS avg_conf
  FROM win, fin WHERE make_timestamp(ws_us + 30000000) <= final_wm GROUP BY source_id, cls_name, model, ws_us
)
SELECT a.source_id, a.cls_name, a.model, make_timestamp(a.ws_us) AS win_start,
       make_timestamp(a.ws_us + 30000000) AS win_end, coalesce(c.n, 0) AS streamed_detections,
       a.detections, a.avg_conf
FROM a LEFT JOIN c ON a.source_id IS NOT DISTINCT FROM c.source_id AND a.cls_name = c.cls_name
  AND a.model = c.model AND a.ws_us = c.ws_us
WHERE a.detections > coalesce(c.n, 0)
"""

MEDIAN_CONFIDENCE_STREAM_SQL = f"""
WITH {_REPLAY_SQL}
SELECT source_id, cls_name, model, make_timestamp(ws_us) AS win_start,
       make_timestamp(ws_us + 30000000) AS win_end, median(conf) AS median_conf
FROM counted GROUP BY source_id, cls_name, model, ws_us
"""

TOP_K_LABELS_STREAM_SQL = f"""
WITH {_REPLAY_SQL},
c AS (SELECT source_id, ws_us, cls_name, count(*) AS n FROM counted GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY ws_us, source_id ORDER BY n DESC, cls_name) AS rank
      FROM c)
SELECT source_id, make_timestamp(ws_us) AS win_start, make_timestamp(ws_us + 30000000) AS win_end,
       cls_name, n, CAST(rank AS INTEGER) AS rank
FROM r WHERE rank <= 3
"""

LATENCY_THROUGHPUT_STREAM_SQL = f"""
WITH {_REPLAY_SQL}
SELECT source_id, model, make_timestamp(ws_us) AS win_start,
       make_timestamp(ws_us + 30000000) AS win_end, count(*) AS events,
       count(*) / 30.0 AS events_per_s, avg(epoch_ms(landed_ts) - ts_ms) AS avg_lag_ms,
       max(epoch_ms(landed_ts) - ts_ms) AS max_lag_ms
FROM counted GROUP BY source_id, model, ws_us
"""

MEDALLION_STREAMING_SQL = f"""
WITH {_REPLAY_SQL}
SELECT source_id, cls_name, model, count(*) AS detections, avg(conf) AS avg_conf,
       make_timestamp(ws_us) AS win_start, make_timestamp(ws_us + 30000000) AS win_end,
       now()::TIMESTAMP AS processed_ts
FROM counted GROUP BY source_id, cls_name, model, ws_us
"""

BRONZE_LANDING_SQL = """
SELECT ts_ms, iso_ts, source_id, frame_id, bbox, cls_name, cls_id, conf, img_w, img_h, person_id,
       model, now()::TIMESTAMP AS ingestion_ts
FROM detections
"""

SILVER_REFINE_SQL = """
WITH s AS (
  SELECT *, try_cast(iso_ts AS TIMESTAMPTZ) AS event_ts FROM detections
  WHERE conf >= 0.35 AND cls_name IS NOT NULL
)
SELECT ts_ms, iso_ts, source_id, frame_id, bbox, cls_name, cls_id, conf, img_w, img_h, person_id,
       model, now()::TIMESTAMP AS ingestion_ts, event_ts, CAST(event_ts AS DATE) AS date
FROM s
"""

EVENT_BATCH_EXPORT_SQL = """
SELECT ts_ms, iso_ts, source_id, frame_id, bbox, cls_name, cls_id, conf, img_w, img_h, person_id,
       model
FROM detections
"""
