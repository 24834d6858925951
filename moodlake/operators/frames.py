"""Per-frame views: the dominant label, its recent history, and tracks that end."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodlake.operators.medallion import silver_condition
from moodlake.operators.prefix import materialize
from moodlake.schemas import DEFAULT_MOOD

# Frame numbers per chunk for windows along a run. A run is split into chunks
# so one long run is sorted by many tasks; each chunk also receives the last
# rows of the chunk before it, enough for the window to look back.
CHUNK_FRAMES = 4096


def frame_moods(detections: DataFrame) -> DataFrame:
    """The most frequent non-null label per frame; ties go to the label seen at the lowest det_idx.

    Both aggregations key on ``(run_id, frame_id)`` and so share one shuffle.
    """
    labels = (detections.filter(F.col("cls_name").isNotNull())
              .select("run_id", "frame_id", "cls_name", "det_idx")
              .repartition("run_id", "frame_id"))
    per_label = labels.groupBy("run_id", "frame_id", "cls_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("det_idx").alias("first_det"))
    best = per_label.groupBy("run_id", "frame_id").agg(
        F.max(F.struct("n", (F.lit(0) - F.col("first_det")).alias("neg_first"), "cls_name"))
        .alias("b"))
    return best.select("run_id", "frame_id", F.col("b.cls_name").alias("mood"))


def group_mood(frames: DataFrame, detections: DataFrame, default: str = DEFAULT_MOOD) -> DataFrame:
    """One row per captured frame with its dominant label, ``default`` when nobody is seen."""
    moods = frame_moods(detections)
    return (frames.select("source_id", "model", "run_id", "frame_id")
            .join(moods, ["run_id", "frame_id"], "left")
            .select("source_id", "model", "run_id", "frame_id",
                    F.coalesce(F.col("mood"), F.lit(default)).alias("group_mood")))


def with_halo(df: DataFrame, lookback: int, chunk: int = CHUNK_FRAMES) -> DataFrame:
    """Tag rows with their chunk along ``frame_id`` and copy the tail of each chunk into the next.

    Copies carry ``halo = true`` and only serve as look-back context.
    """
    c = F.floor(F.col("frame_id") / F.lit(chunk))
    own = df.withColumns({"chunk": c, "halo": F.lit(False)})
    tail = (df.filter(F.pmod(F.col("frame_id"), F.lit(chunk)) >= F.lit(chunk - lookback))
            .withColumns({"chunk": c + 1, "halo": F.lit(True)}))
    return own.unionByName(tail)


def mood_timeline(frames: DataFrame, detections: DataFrame, cues: DataFrame,
                  length: int = 100, default: str = DEFAULT_MOOD) -> DataFrame:
    """For every frame, the display ordinals of the run's moods over the last ``length`` frame numbers."""
    moods = group_mood(frames, detections, default)
    default_ord = cues.filter(F.col("cls_name") == default).select(F.max("ordinal")).scalar()
    lookup = (cues.select(F.col("cls_name").alias("group_mood"), "ordinal"))
    # One small row per frame, checkpointed so the look-back copies do not
    # aggregate the detections a second time.
    ords = materialize(moods.join(lookup, "group_mood", "left")
                       .select("run_id", "frame_id",
                               F.coalesce(F.col("ordinal"), default_ord).alias("ordinal")))
    w = (Window.partitionBy("run_id", "chunk").orderBy("frame_id")
         .rangeBetween(-(length - 1), 0))
    return (with_halo(ords, length - 1)
            .withColumn("timeline", F.collect_list("ordinal").over(w))
            .filter(~F.col("halo"))
            .select("run_id", "frame_id", "timeline"))


def next_processed_frame(frames: DataFrame, chunk: int = CHUNK_FRAMES) -> DataFrame:
    """Each distinct ``(run_id, frame_id)`` with the run's next frame number, null for the last.

    Two levels, so no task sorts a whole run: within a chunk by ``lead``;
    across chunks from the first frame of the next non-empty chunk.
    """
    f = frames.select("run_id", "frame_id").distinct().withColumn(
        "chunk", F.floor(F.col("frame_id") / F.lit(chunk)))
    firsts = f.groupBy("run_id", "chunk").agg(F.min("frame_id").alias("first"))
    following = firsts.select(
        "run_id", "chunk",
        F.lead("first").over(Window.partitionBy("run_id").orderBy("chunk")).alias("next_chunk_first"))
    inner = f.withColumn(
        "next_in_chunk", F.lead("frame_id").over(Window.partitionBy("run_id", "chunk").orderBy("frame_id")))
    return (inner.join(following, ["run_id", "chunk"])
            .select("run_id", "frame_id",
                    F.coalesce("next_in_chunk", "next_chunk_first").alias("next_frame")))


def expired_tracks(detections: DataFrame) -> DataFrame:
    """Person IDs present in a processed frame and absent from the run's next processed frame."""
    present = (detections.filter(F.col("frame_id").isNotNull() & F.col("person_id").isNotNull())
               .select("run_id", "frame_id", "person_id").distinct())
    nxt = next_processed_frame(present).filter(F.col("next_frame").isNotNull())
    later = present.select("run_id", F.col("frame_id").alias("next_frame"), "person_id")
    return (present.join(nxt, ["run_id", "frame_id"])
            .join(later, ["run_id", "next_frame", "person_id"], "left_anti")
            .select("run_id", "frame_id", "person_id"))


# Frames whose successor is looked up in one task: those of ten minutes of a run.
SPAN_MS = 600_000


def frame_durations(frames: DataFrame) -> DataFrame:
    """Add ``duration_ms``, the time to the run's next frame; 0 for its last frame.

    The next frame is sought within a span of time; a span's last frame takes the
    first frame of the next span that has any, so a long run is many tasks.
    """
    order = ["ts_ms", "frame_id"]
    rows = frames.withColumn("span", F.floor(F.col("ts_ms") / SPAN_MS))
    spans = rows.groupBy("run_id", "span").agg(F.min("ts_ms").alias("first_ms")).select(
        "run_id", "span", F.lead("first_ms").over(Window.partitionBy("run_id").orderBy("span")).alias("later_ms"))
    inside = F.lead("ts_ms").over(Window.partitionBy("run_id", "span").orderBy(*order))
    return rows.withColumn("next_ms", inside).join(spans, ["run_id", "span"]).withColumn(
        "duration_ms", F.coalesce("next_ms", "later_ms", "ts_ms") - F.col("ts_ms")).drop(
        "span", "next_ms", "later_ms")


def expression_hours(frames: DataFrame, detections: DataFrame) -> DataFrame:
    """Person-time per camera, model, UTC hour and lower-cased label, and its share of the hour.

    A person seen in a frame counts for as long as the frame lasts, so producers
    with different frame rates compare. Landed copies of a sighting count once.
    """
    seen = (detections.filter(silver_condition()).groupBy("run_id", "frame_id", "det_idx")
            .agg(F.min(F.struct("landed_ts", "cls_name")).alias("first"))
            .groupBy("run_id", "frame_id", F.lower("first.cls_name").alias("label"))
            .agg(F.count("*").alias("people")))
    timed = frame_durations(frames.select("source_id", "model", "run_id", "frame_id", "ts_ms"))
    hour = F.date_trunc("hour", F.timestamp_millis("ts_ms"))
    keys = ["source_id", "model", "hour_start"]
    per_label = timed.join(seen, ["run_id", "frame_id"]).groupBy(
        "source_id", "model", hour.alias("hour_start"), "label").agg(
        F.sum(F.col("duration_ms") * F.col("people")).alias("person_ms"))
    total = F.sum("person_ms").over(Window.partitionBy(*keys))
    return per_label.select(*keys, "label", "person_ms",
                            F.when(total > 0, F.col("person_ms") / total).alias("share"))
