"""Jobs over people and frames: smoothing, alerts, group mood and its timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodlake.operators import alerts, frames, smoothing
from moodlake.session import ensure_utc
from moodlake.sources.tables import read_table


def _det(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "detections")


def smooth_labels_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-vote smoothed label, null before a person's fifth observation."""
    return smoothing.smooth_labels(_det(spark, tables_dir), full=True)


def smooth_labels_partial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up-to-five-vote smoothed label from a person's first observation."""
    return smoothing.smooth_labels(_det(spark, tables_dir), full=False)


def label_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First smoothed label and every change, per person."""
    return smoothing.label_changes(_det(spark, tables_dir))


def label_hold_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time since the five-vote smoothed label last changed."""
    return smoothing.label_hold_time(_det(spark, tables_dir))


def change_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change alerts with a one-second cooldown."""
    return alerts.change_alerts(_det(spark, tables_dir))


def persistence_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """"Still" alerts while a smoothed label holds."""
    return alerts.persistence_alerts(_det(spark, tables_dir))


def group_mood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dominant label of every captured frame."""
    return frames.group_mood(read_table(spark, tables_dir, "frames"), _det(spark, tables_dir))


def mood_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordinals of each run's last 100 group moods at every frame."""
    return frames.mood_timeline(read_table(spark, tables_dir, "frames"), _det(spark, tables_dir),
                                read_table(spark, tables_dir, "class_cues"))


def expression_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person-time in each expression per camera, model and hour."""
    ensure_utc(spark)
    return frames.expression_hours(read_table(spark, tables_dir, "frames"), _det(spark, tables_dir))


EXPRESSION_HOURS_SQL = """
WITH f AS (
  SELECT *, coalesce(lead(ts_ms) OVER (PARTITION BY run_id ORDER BY ts_ms, frame_id) - ts_ms, 0) AS ms FROM frames
),
s AS (
  SELECT run_id, frame_id, lower(cls_name) AS label FROM detections WHERE conf >= 0.35 AND cls_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id, frame_id, det_idx ORDER BY landed_ts, cls_name) = 1
),
g AS (
  SELECT source_id, model, date_trunc('hour', make_timestamp(ts_ms * 1000)) AS hour_start, label,
         CAST(sum(ms) AS BIGINT) AS person_ms
  FROM f JOIN s USING (run_id, frame_id) GROUP BY ALL
)
SELECT *, person_ms / nullif(sum(person_ms) OVER (PARTITION BY source_id, model, hour_start), 0) AS share FROM g
"""

# Observations: labelled rows, one per (run_id, frame_id, det_idx), numbered per person.
_OBS_SQL = """
obs AS (
  SELECT run_id, frame_id, det_idx, ts_ms, cls_name, person_id FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, frame_id, det_idx
                                 ORDER BY landed_ts, ts_ms, cls_name, person_id) AS dup
    FROM detections
    WHERE frame_id IS NOT NULL AND ts_ms IS NOT NULL AND person_id IS NOT NULL
      AND cls_name IS NOT NULL
  ) WHERE dup = 1
),
seq AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, person_id ORDER BY ts_ms, frame_id, det_idx) AS rn
  FROM obs
),
votes AS (
  SELECT a.run_id, a.person_id, a.rn, b.cls_name AS lab, count(*) AS c
  FROM seq a JOIN seq b ON a.run_id = b.run_id AND a.person_id = b.person_id
                        AND b.rn BETWEEN a.rn - 4 AND a.rn
  GROUP BY ALL
),
voted AS (
  SELECT s.*, v.best AS vote FROM seq s JOIN (
    SELECT run_id, person_id, rn, first(lab ORDER BY c DESC, lab ASC) AS best
    FROM votes GROUP BY ALL
  ) v USING (run_id, person_id, rn)
)"""

SMOOTH_LABELS_FULL_SQL = f"""
WITH {_OBS_SQL}
SELECT run_id, person_id, frame_id, det_idx, ts_ms, cls_name,
       CASE WHEN rn >= 5 THEN vote END AS smoothed
FROM voted
"""

SMOOTH_LABELS_PARTIAL_SQL = f"""
WITH {_OBS_SQL}
SELECT run_id, person_id, frame_id, det_idx, ts_ms, cls_name, vote AS smoothed FROM voted
"""

LABEL_CHANGES_SQL = f"""
WITH {_OBS_SQL},
l AS (
  SELECT *, lag(vote) OVER (PARTITION BY run_id, person_id ORDER BY rn) AS prev_label FROM voted
)
SELECT run_id, person_id, frame_id, det_idx, ts_ms, prev_label, vote AS label
FROM l WHERE prev_label IS NULL OR prev_label <> vote
"""

LABEL_HOLD_TIME_SQL = f"""
WITH {_OBS_SQL},
f AS (SELECT * FROM voted WHERE rn >= 5),
c AS (
  SELECT *, CASE WHEN lag(vote) OVER w IS NULL OR lag(vote) OVER w <> vote THEN 1 ELSE 0 END AS chg
  FROM f WINDOW w AS (PARTITION BY run_id, person_id ORDER BY rn)
),
g AS (SELECT *, sum(chg) OVER (PARTITION BY run_id, person_id ORDER BY rn) AS grp FROM c),
h AS (SELECT *, min(ts_ms) OVER (PARTITION BY run_id, person_id, grp) AS hold_start_ms FROM g)
SELECT run_id, person_id, frame_id, det_idx, ts_ms, vote AS smoothed, hold_start_ms,
       ts_ms - hold_start_ms AS held_ms
FROM h
"""

_MOOD_SQL = """
lab AS (
  SELECT run_id, frame_id, cls_name, count(*) AS n, min(det_idx) AS first_det
  FROM detections WHERE cls_name IS NOT NULL GROUP BY ALL
),
best AS (
  SELECT run_id, frame_id, first(cls_name ORDER BY n DESC, first_det ASC, cls_name DESC) AS mood
  FROM lab GROUP BY ALL
),
gm AS (
  SELECT f.source_id, f.model, f.run_id, f.frame_id, coalesce(b.mood, 'neutral') AS group_mood
  FROM frames f LEFT JOIN best b USING (run_id, frame_id)
)"""

GROUP_MOOD_SQL = f"""
WITH {_MOOD_SQL}
SELECT * FROM gm
"""

MOOD_TIMELINE_SQL = f"""
WITH {_MOOD_SQL},
o AS (
  SELECT gm.run_id, gm.frame_id,
         coalesce(c.ordinal, (SELECT max(ordinal) FROM class_cues WHERE cls_name = 'neutral')) AS ord
  FROM gm LEFT JOIN class_cues c ON c.cls_name = gm.group_mood
)
SELECT run_id, frame_id,
       list(ord) OVER (PARTITION BY run_id ORDER BY frame_id
                       RANGE BETWEEN 99 PRECEDING AND CURRENT ROW) AS timeline
FROM o
"""
