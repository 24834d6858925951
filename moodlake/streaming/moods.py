"""Group mood per frame as a stream over frames and detections in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodlake.operators.frames import frame_moods
from moodlake.schemas import DEFAULT_MOOD
from moodlake.streaming.stateful import complete_rows

MOOD_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("frame_id", T.LongType()),
    T.StructField("group_mood", T.StringType()),
])


def mood_rows(frames: DataFrame, detections: DataFrame, marks: DataFrame) -> DataFrame:
    """Frames and their labels as one stream, each row once a mark covers its frame."""
    labels = detections.where("cls_name is not null").select("run_id", "frame_id", "det_idx", "cls_name")
    return complete_rows(frames.select("run_id", "frame_id").unionByName(labels, allowMissingColumns=True), marks)


def complete_moods(rows: DataFrame, default: str = DEFAULT_MOOD) -> DataFrame:
    """One (run_id, frame_id, group_mood) row per frame among the complete rows of ``mood_rows``."""
    frames = rows.where("cls_name is null").select("run_id", "frame_id")
    return frames.join(frame_moods(rows), ["run_id", "frame_id"], "left").select(
        "run_id", "frame_id", F.coalesce("mood", F.lit(default)).alias("group_mood"))
