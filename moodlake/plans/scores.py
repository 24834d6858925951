"""Jobs over crop classifier scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodlake.operators import scoring
from moodlake.sources.tables import read_table


def crop_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted class, name and confidence per crop."""
    return scoring.crop_predictions(read_table(spark, tables_dir, "crops"),
                                    read_table(spark, tables_dir, "manifests"))


def softmax_top1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top class and probability, and the annotated class's probability, per crop."""
    return scoring.softmax_top1(read_table(spark, tables_dir, "crops"))


def crop_roc_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-vs-rest ROC points per class over labelled crops."""
    return scoring.crop_roc_curves(read_table(spark, tables_dir, "crops"))


def model_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the two models' expressions agree on a face, and which is right."""
    return scoring.model_agreement(*(read_table(spark, tables_dir, name)
                                     for name in ("crops", "detections", "manifests")))


MODEL_AGREEMENT_SQL = """
WITH v AS (SELECT names FROM manifests WHERE name = 'ViT'),
d AS (
  SELECT run_id, frame_id, det_idx, lower(cls_name) AS yolo_label FROM detections WHERE cls_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id, frame_id, det_idx ORDER BY landed_ts, cls_name) = 1
),
f AS (
  SELECT yolo_label, lower(names[list_position(logits, list_max(logits))]) AS vit_label,
         CASE WHEN label >= 0 THEN lower(names[label + 1]) END AS truth
  FROM crops JOIN d USING (run_id, frame_id, det_idx), v WHERE model = 'YOLO'
)
SELECT yolo_label, vit_label, count(*) AS faces, count(truth) AS labelled,
       count(*) FILTER (WHERE truth = yolo_label) AS yolo_right, count(*) FILTER (WHERE truth = vit_label) AS vit_right
FROM f WHERE vit_label IS NOT NULL GROUP BY ALL
"""

_SOFTMAX_SQL = """
sm AS (
  SELECT item_id, logits, label,
         CASE WHEN logits IS NOT NULL AND len(logits) > 0 THEN list_max(logits) END AS m
  FROM crops
),
sx AS (
  SELECT *, list_sum(list_transform(logits, lambda x: exp(x - m))) AS z FROM sm
)"""

CROP_PREDICTIONS_SQL = f"""
WITH {_SOFTMAX_SQL},
p AS (
  SELECT item_id, CAST(list_position(logits, m) - 1 AS INTEGER) AS cls_id, 1.0 / z AS conf
  FROM sx
)
SELECT p.item_id, p.cls_id,
       CASE WHEN p.cls_id >= 0 AND p.cls_id < len(v.names) THEN lower(v.names[p.cls_id + 1]) END
         AS cls_name,
       p.conf
FROM p, (SELECT names FROM manifests WHERE name = 'ViT') v
"""

SOFTMAX_TOP1_SQL = f"""
WITH {_SOFTMAX_SQL}
SELECT item_id, CAST(list_position(logits, m) - 1 AS INTEGER) AS top_cls, 1.0 / z AS top_conf,
       CASE WHEN label >= 0 AND label < len(logits) THEN exp(logits[label + 1] - m) / z END
         AS label_conf
FROM sx
"""

CROP_ROC_CURVES_SQL = """
WITH c AS (
  SELECT item_id, label, logits, list_max(logits) AS m FROM crops
  WHERE label IS NOT NULL AND len(logits) = 8
), s AS (
  SELECT item_id, label, i - 1 AS cls_id,
         exp(logits[i] - m) / list_sum(list_transform(logits, lambda x: exp(x - m))) AS score
  FROM (SELECT *, generate_subscripts(logits, 1) AS i FROM c)
), t AS (
  SELECT DISTINCT cls_id, score AS threshold FROM s
), tot AS (
  SELECT cls_id, count(*) FILTER (WHERE label = cls_id) AS P,
         count(*) FILTER (WHERE label <> cls_id) AS N
  FROM s GROUP BY cls_id
)
SELECT CAST(t.cls_id AS INTEGER) AS cls_id, t.threshold,
       (SELECT count(*) FROM s WHERE s.cls_id = t.cls_id AND s.label = s.cls_id
          AND s.score >= t.threshold) / tot.P AS tpr,
       (SELECT count(*) FROM s WHERE s.cls_id = t.cls_id AND s.label <> s.cls_id
          AND s.score >= t.threshold) / tot.N AS fpr
FROM t JOIN tot USING (cls_id)
WHERE tot.P > 0 AND tot.N > 0
"""
