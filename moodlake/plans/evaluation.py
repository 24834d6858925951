"""Jobs evaluating detector predictions against the label files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from moodlake.operators import evaluation
from moodlake.session import run_folder
from moodlake.sources.tables import read_table


def _inputs(spark: SparkSession, tables_dir: str):
    return read_table(spark, tables_dir, "predictions"), read_table(spark, tables_dir, "label_lines")


def match_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True or false positive per prediction at IoU 0.5."""
    return evaluation.match_detections(*_inputs(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True against predicted class on valid and test images, background as null."""
    return evaluation.confusion_matrix(*_inputs(spark, tables_dir))


def pr_roc_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision-recall points per class and confidence threshold on the valid split."""
    return evaluation.pr_curves(*_inputs(spark, tables_dir), split="valid")


def detection_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each class's best confidence on the valid split, checked on the test split."""
    return evaluation.choose_thresholds(*_inputs(spark, tables_dir))


def detector_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-class precision, recall and AP50 on the valid split, written as a summary table."""
    base = out_dir or run_folder(spark, "validation")
    metrics = evaluation.detector_metrics(*_inputs(spark, tables_dir), split="valid")
    metrics.coalesce(1).write.mode("errorifexists").parquet(f"{base}/summary")
    summary = spark.read.parquet(f"{base}/summary")
    summary.coalesce(1).write.mode("errorifexists").json(f"{base}/summary_json")
    return summary


COCO_SCHEMA = T.StructType([
    T.StructField("image_id", T.StringType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("bbox", T.ArrayType(T.DoubleType())),
    T.StructField("score", T.DoubleType()),
])


def export_predictions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write predictions as COCO-style JSON lines and read the records back."""
    base = out_dir or run_folder(spark, "coco")
    records = evaluation.coco_records(read_table(spark, tables_dir, "predictions"))
    records.write.mode("errorifexists").json(f"{base}/predictions")
    return spark.read.schema(COCO_SCHEMA).json(f"{base}/predictions")


_TRUTH_SQL = r"""
lines AS (
  SELECT regexp_extract(path, '/([^/]+)/(?:images|labels)/[^/]*$', 1) AS split,
         regexp_extract(path, '([^/]*)$', 1) AS fname, line_no,
         string_split(trim(value), ' ') AS toks
  FROM label_lines
),
parsed AS (
  SELECT split, CASE WHEN fname LIKE '%.%' THEN regexp_extract(fname, '^(.*)\.[^.]*$', 1)
                     ELSE fname END AS stem,
         line_no, CAST(toks[1] AS INTEGER) AS t_cls,
         [CAST(toks[2] AS DOUBLE), CAST(toks[3] AS DOUBLE), CAST(toks[4] AS DOUBLE),
          CAST(toks[5] AS DOUBLE)] AS t_box
  FROM lines
  WHERE len(toks) = 5 AND regexp_matches(toks[1], '^[0-9]+$')
    AND try_cast(toks[1] AS INTEGER) BETWEEN 0 AND 8
    AND try_cast(toks[2] AS DOUBLE) IS NOT NULL AND try_cast(toks[3] AS DOUBLE) IS NOT NULL
    AND try_cast(toks[4] AS DOUBLE) IS NOT NULL AND try_cast(toks[5] AS DOUBLE) IS NOT NULL
),
truth AS (
  SELECT split, stem, t_cls, t_box, min(line_no) AS line_no FROM parsed GROUP BY ALL
),
preds AS (
  SELECT *, regexp_extract(image_path, '/([^/]+)/(?:images|labels)/[^/]*$', 1) AS split,
         CASE WHEN regexp_extract(image_path, '([^/]*)$', 1) LIKE '%.%'
              THEN regexp_extract(regexp_extract(image_path, '([^/]*)$', 1), '^(.*)\.[^.]*$', 1)
              ELSE regexp_extract(image_path, '([^/]*)$', 1) END AS stem
  FROM predictions
)"""


def _iou(a: str, b: str) -> str:
    ax1, ax2 = f"({a}[1] - {a}[3] / 2)", f"({a}[1] + {a}[3] / 2)"
    ay1, ay2 = f"({a}[2] - {a}[4] / 2)", f"({a}[2] + {a}[4] / 2)"
    bx1, bx2 = f"({b}[1] - {b}[3] / 2)", f"({b}[1] + {b}[3] / 2)"
    by1, by2 = f"({b}[2] - {b}[4] / 2)", f"({b}[2] + {b}[4] / 2)"
    inter = (f"(greatest(0.0, least({ax2}, {bx2}) - greatest({ax1}, {bx1})) * "
             f"greatest(0.0, least({ay2}, {by2}) - greatest({ay1}, {by1})))")
    union = f"(({ax2} - {ax1}) * ({ay2} - {ay1}) + ({bx2} - {bx1}) * ({by2} - {by1}) - {inter})"
    return f"CASE WHEN {union} > 0 THEN {inter} / {union} ELSE 0.0 END"


def _match_sql(by_class: bool, where: str) -> str:
    cls = "AND p.cls_id = t.t_cls" if by_class else ""
    return f"""
mp AS (SELECT * FROM preds WHERE {where}),
mt AS (SELECT * FROM truth WHERE {where}),
cand AS (
  SELECT p.pred_id, p.conf, t.split, t.stem, t.line_no, t.t_cls, {_iou('p.bbox', 't.t_box')} AS iou
  FROM mp p JOIN mt t ON p.split = t.split AND p.stem = t.stem {cls}
),
picks AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY pred_id ORDER BY iou DESC, line_no) AS r FROM cand)
  WHERE r = 1
),
win AS (
  SELECT pred_id FROM (
    SELECT *, row_number() OVER (PARTITION BY split, stem, line_no ORDER BY conf DESC, pred_id) AS r
    FROM picks WHERE iou >= 0.5) WHERE r = 1
),
m AS (
  SELECT p.pred_id, p.image_path, p.cls_id, p.conf, p.split, p.stem, k.line_no AS truth_line,
         k.t_cls, k.iou, w.pred_id IS NOT NULL AS is_tp
  FROM mp p LEFT JOIN picks k USING (pred_id) LEFT JOIN win w USING (pred_id)
)"""


MATCH_DETECTIONS_SQL = f"""
WITH {_TRUTH_SQL}, {_match_sql(True, "true")}
SELECT pred_id, image_path, cls_id, conf, truth_line, iou, is_tp FROM m
"""

CONFUSION_MATRIX_SQL = f"""
WITH {_TRUTH_SQL}, {_match_sql(False, "split IN ('valid', 'test')")},
pairs AS (
  SELECT CASE WHEN is_tp THEN t_cls END AS true_cls, cls_id AS pred_cls FROM m
  UNION ALL
  SELECT t.t_cls, NULL FROM mt t
  WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.is_tp AND m.split = t.split AND m.stem = t.stem
                    AND m.truth_line = t.line_no)
)
SELECT true_cls, pred_cls, count(*) AS n FROM pairs GROUP BY ALL
"""

PR_ROC_CURVES_SQL = f"""
WITH {_TRUTH_SQL}, {_match_sql(True, "split = 'valid'")},
nt AS (SELECT t_cls AS cls_id, count(*) AS n_truth FROM mt GROUP BY 1),
th AS (SELECT DISTINCT cls_id, conf AS threshold FROM m WHERE cls_id IN (SELECT cls_id FROM nt))
SELECT th.cls_id, th.threshold,
       count(*) FILTER (WHERE m.is_tp) AS tp, count(*) FILTER (WHERE NOT m.is_tp) AS fp,
       count(*) FILTER (WHERE m.is_tp) / count(*) AS precision,
       count(*) FILTER (WHERE m.is_tp) / any_value(nt.n_truth) AS recall
FROM th JOIN m ON m.cls_id = th.cls_id AND m.conf >= th.threshold JOIN nt ON nt.cls_id = th.cls_id
GROUP BY th.cls_id, th.threshold
"""

DETECTION_THRESHOLDS_SQL = f"""
WITH {_TRUTH_SQL}, {_match_sql(True, "split IN ('valid', 'test')")},
nt AS (SELECT split, t_cls AS cls_id, count(*) AS n FROM mt GROUP BY ALL),
th AS (
  SELECT DISTINCT cls_id, conf AS t FROM m WHERE split = 'valid'
    AND cls_id IN (SELECT cls_id FROM nt WHERE split = 'valid')
  UNION SELECT DISTINCT cls_id, 0.35 FROM m
),
f AS (
  SELECT s.split, th.cls_id, th.t,
         (SELECT count(*) FROM m WHERE m.split = s.split AND m.cls_id = th.cls_id AND conf >= t) AS p,
         (SELECT count(*) FROM m WHERE m.split = s.split AND m.cls_id = th.cls_id AND conf >= t AND is_tp) AS tp,
         coalesce((SELECT max(n) FROM nt WHERE nt.split = s.split AND nt.cls_id = th.cls_id), 0) AS n
  FROM th, (VALUES ('valid'), ('test')) AS s(split)
),
f1 AS (SELECT split, cls_id, t, CASE WHEN p + n > 0 THEN 2 * tp / (p + n) END AS f1 FROM f),
best AS (
  SELECT cls_id, t, f1 FROM f1
  WHERE split = 'valid' AND (cls_id, t) IN (SELECT (cls_id, conf) FROM m WHERE split = 'valid')
    AND cls_id IN (SELECT cls_id FROM nt WHERE split = 'valid')
  QUALIFY row_number() OVER (PARTITION BY cls_id ORDER BY f1 DESC, t DESC) = 1
)
SELECT b.cls_id, b.t AS threshold, b.f1 AS valid_f1, o.f1 AS test_f1, x.f1 AS test_f1_fixed
FROM best b JOIN f1 o ON o.split = 'test' AND o.cls_id = b.cls_id AND o.t = b.t
JOIN f1 x ON x.split = 'test' AND x.cls_id = b.cls_id AND x.t = 0.35
"""

DETECTOR_VALIDATION_SQL = f"""
WITH {_TRUTH_SQL}, {_match_sql(True, "split = 'valid'")},
nt AS (SELECT t_cls AS cls_id, count(*) AS n_truth FROM mt GROUP BY 1),
ranked AS (
  SELECT m.cls_id, m.is_tp,
         row_number() OVER (PARTITION BY m.cls_id ORDER BY conf DESC, pred_id) AS k,
         sum(CAST(is_tp AS INTEGER)) OVER (PARTITION BY m.cls_id ORDER BY conf DESC, pred_id
                                           ROWS UNBOUNDED PRECEDING) AS tp_k
  FROM m JOIN nt USING (cls_id)
),
pr AS (SELECT r.cls_id, tp_k / k AS prec, tp_k / nt.n_truth AS rec FROM ranked r JOIN nt USING (cls_id)),
grid AS (SELECT CAST(i AS DOUBLE) / 100 AS r FROM range(101) t(i)),
ap AS (
  SELECT nt.cls_id,
         avg(coalesce((SELECT max(prec) FROM pr WHERE pr.cls_id = nt.cls_id AND pr.rec >= g.r), 0.0))
           AS ap50
  FROM nt, grid g GROUP BY nt.cls_id
),
per AS (
  SELECT nt.cls_id, nt.n_truth,
         (SELECT count(*) FROM m WHERE m.cls_id = nt.cls_id) AS n_pred,
         (SELECT count(*) FROM m WHERE m.cls_id = nt.cls_id AND m.is_tp) AS tp,
         ap.ap50
  FROM nt JOIN ap USING (cls_id)
),
allr AS (
  SELECT * FROM per
  UNION ALL
  SELECT -1, sum(n_truth), sum(n_pred), sum(tp), avg(ap50) FROM per
)
SELECT CAST(cls_id AS INTEGER) AS cls_id, CAST(n_truth AS BIGINT) AS n_truth,
       CAST(n_pred AS BIGINT) AS n_pred, CAST(tp AS BIGINT) AS tp,
       CASE WHEN n_pred > 0 THEN tp / n_pred END AS precision, tp / n_truth AS recall, ap50
FROM allr
"""

EXPORT_PREDICTIONS_SQL = f"""
WITH {_TRUTH_SQL}
SELECT stem AS image_id, cls_id AS category_id,
       [bbox[1] - bbox[3] / 2, bbox[2] - bbox[4] / 2, bbox[3], bbox[4]] AS bbox, conf AS score
FROM preds
"""
