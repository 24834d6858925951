"""Jobs over raw detector boxes and the landed events' track numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodlake.operators import boxes as box_ops
from moodlake.operators import frames, tracking, vocabulary
from moodlake.session import ensure_utc
from moodlake.sources.tables import read_table


def clip_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer corners clipped to the frame; boxes left empty are dropped."""
    return box_ops.clip_boxes(read_table(spark, tables_dir, "boxes"))


def box_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncated centres and corners of the raw float boxes."""
    return box_ops.box_centres(read_table(spark, tables_dir, "boxes"))


def track_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box pairs between consecutive frames of a run closer than 100 px."""
    return tracking.track_candidates(read_table(spark, tables_dir, "boxes"))


def track_following(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person IDs from the following tracker."""
    return tracking.track_following(read_table(spark, tables_dir, "boxes"))


def track_anchored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person IDs from the anchored tracker."""
    return tracking.track_anchored(read_table(spark, tables_dir, "boxes"))


def expired_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track numbers that vanish between consecutive processed frames of a run."""
    return frames.expired_tracks(read_table(spark, tables_dir, "detections"))


def class_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class dimension of every manifest."""
    return vocabulary.class_vocabulary(read_table(spark, tables_dir, "manifests"))


def decode_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each detection's class ID decoded through its own model's vocabulary."""
    return vocabulary.decode_class(read_table(spark, tables_dir, "detections"),
                                   read_table(spark, tables_dir, "manifests"))


def label_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emoji, feedback and display ordinal for each detection's label."""
    ensure_utc(spark)
    return vocabulary.label_attributes(read_table(spark, tables_dir, "detections"),
                                       read_table(spark, tables_dir, "class_cues"))


CLIP_BOXES_SQL = """
WITH c AS (
  SELECT run_id, frame_id, det_idx,
         [greatest(0, CAST(trunc(box[1]) AS INTEGER)), greatest(0, CAST(trunc(box[2]) AS INTEGER)),
          least(img_w, CAST(trunc(box[1] + box[3]) AS INTEGER)),
          least(img_h, CAST(trunc(box[2] + box[4]) AS INTEGER))] AS bbox
  FROM boxes
)
SELECT * FROM c WHERE bbox[3] > bbox[1] AND bbox[4] > bbox[2]
"""

BOX_CENTRES_SQL = """
SELECT run_id, frame_id, det_idx,
       CAST(trunc((box[1] + (box[1] + box[3])) / 2) AS INTEGER) AS cx,
       CAST(trunc((box[2] + (box[2] + box[4])) / 2) AS INTEGER) AS cy,
       [CAST(trunc(box[1]) AS INTEGER), CAST(trunc(box[2]) AS INTEGER),
        CAST(trunc(box[1] + box[3]) AS INTEGER), CAST(trunc(box[2] + box[4]) AS INTEGER)] AS bbox
FROM boxes
"""

TRACK_CANDIDATES_SQL = """
WITH c AS (
  SELECT run_id, frame_id, det_idx, box[1] + floor(box[3] / 2) AS cx, box[2] + floor(box[4] / 2) AS cy
  FROM boxes
), p AS (
  SELECT a.run_id, a.frame_id, a.det_idx, b.det_idx AS prev_det_idx,
         sqrt((a.cx - b.cx) ^ 2 + (a.cy - b.cy) ^ 2) AS dist
  FROM c a JOIN c b ON a.run_id = b.run_id AND b.frame_id = a.frame_id - 1
)
SELECT * FROM p WHERE dist < 100
"""

EXPIRED_TRACKS_SQL = """
WITH present AS (
  SELECT DISTINCT run_id, frame_id, person_id FROM detections
  WHERE frame_id IS NOT NULL AND person_id IS NOT NULL
), fr AS (
  SELECT run_id, frame_id, lead(frame_id) OVER (PARTITION BY run_id ORDER BY frame_id) AS next_frame
  FROM (SELECT DISTINCT run_id, frame_id FROM present)
)
SELECT p.run_id, p.frame_id, p.person_id
FROM present p JOIN fr USING (run_id, frame_id)
WHERE fr.next_frame IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM present q WHERE q.run_id = p.run_id
                  AND q.frame_id = fr.next_frame AND q.person_id = p.person_id)
"""

CLASS_VOCABULARY_SQL = """
SELECT name AS model, CAST(i - 1 AS INTEGER) AS cls_id, names[i] AS cls_name
FROM (SELECT name, names, generate_subscripts(names, 1) AS i FROM manifests)
"""

DECODE_CLASS_SQL = """
SELECT d.model, d.run_id, d.frame_id, d.det_idx, d.cls_id, d.cls_name,
       CASE WHEN d.cls_id >= 0 AND d.cls_id < len(m.names) THEN lower(m.names[d.cls_id + 1]) END
         AS decoded_name
FROM detections d LEFT JOIN manifests m ON m.name = d.model
"""

LABEL_ATTRIBUTES_SQL = """
SELECT d.model, d.run_id, d.frame_id, d.det_idx, lower(d.cls_name) AS label,
       coalesce(c.emoji, '') AS emoji, coalesce(c.feedback, '') AS feedback,
       coalesce(c.ordinal, (SELECT max(ordinal) FROM class_cues WHERE cls_name = 'neutral'))
         AS ordinal
FROM detections d LEFT JOIN class_cues c ON c.cls_name = lower(d.cls_name)
"""
