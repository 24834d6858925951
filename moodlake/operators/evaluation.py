"""Detector evaluation against YOLO-style label files.

Truth boxes come from label lines ``class cx cy w h`` (normalised centre
boxes). Matching follows the PASCAL VOC protocol: each prediction picks its
best-overlap truth box, and each truth box accepts only its most confident
claim at or above the IoU threshold. All steps are joins and window
functions keyed by image, prediction or truth box, so no group is larger than
one image's boxes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodlake.functions.boxes import iou_cxcywh
from moodlake.functions.paths import split_of, stem
from moodlake.operators.prefix import materialize, running
from moodlake.schemas import MIN_CONF

IOU_THRESHOLD = 0.5
RECALL_POINTS = 101

# Confidence buckets per unit for running totals along descending confidence.
CONF_BUCKETS = 1000


def truth_boxes(label_lines: DataFrame, splits: list[str] | None = None) -> DataFrame:
    """Parse label lines into truth boxes, one per distinct box and file.

    A line counts when, trimmed of spaces, it is exactly five numbers
    separated by single spaces and the first is an integer class 0-8.
    Comments, blank lines and tab-separated lines are skipped. A repeated box
    in one file counts once, at its first line.
    """
    toks = F.split(F.trim("value"), " ")
    nums = [toks[i].try_cast("double") for i in range(1, 5)]
    ok = ((F.size(toks) == 5) & toks[0].rlike(r"^[0-9]+$")
          & toks[0].try_cast("int").between(0, 8))
    for n in nums:
        ok = ok & n.isNotNull()
    parsed = (label_lines.filter(ok)
              .select(split_of("path").alias("split"), stem("path").alias("stem"), "line_no",
                      toks[0].try_cast("int").alias("t_cls"), F.array(*nums).alias("t_box")))
    if splits is not None:
        parsed = parsed.filter(F.col("split").isin(splits))
    return (parsed.groupBy("split", "stem", "t_cls", "t_box")
            .agg(F.min("line_no").alias("line_no")))


def prediction_rows(predictions: DataFrame, splits: list[str] | None = None) -> DataFrame:
    out = predictions.select("pred_id", "image_path", "cls_id", "bbox", "conf",
                             split_of("image_path").alias("split"),
                             stem("image_path").alias("stem"))
    if splits is not None:
        out = out.filter(F.col("split").isin(splits))
    return out


def match_predictions(preds: DataFrame, truth: DataFrame, by_class: bool = True,
                      iou_threshold: float = IOU_THRESHOLD) -> DataFrame:
    """Every prediction with its picked truth box, the IoU and ``is_tp``.

    The pick is the truth box of the same image (and class, when
    ``by_class``) with the highest IoU, ties to the lowest line. A truth box
    is matched by its most confident pick at or above the threshold, ties to
    the lowest prediction ID.
    """
    keys = ["split", "stem"]
    t = truth.select(*keys, "line_no", "t_cls", "t_box")
    if by_class:
        t = t.withColumn("cls_id", F.col("t_cls"))
        keys = keys + ["cls_id"]
    cand = (preds.select("pred_id", "cls_id", "conf", "bbox", "split", "stem")
            .join(t, keys)
            .withColumn("iou", iou_cxcywh("bbox", "t_box")))
    by_pred = Window.partitionBy("pred_id").orderBy(F.desc("iou"), F.asc("line_no"))
    picks = (cand.withColumn("r", F.row_number().over(by_pred)).filter(F.col("r") == 1)
             .select("pred_id", "split", "stem", "line_no", "t_cls", "iou", "conf"))
    by_truth = Window.partitionBy("split", "stem", "line_no").orderBy(F.desc("conf"), F.asc("pred_id"))
    winners = (picks.filter(F.col("iou") >= F.lit(iou_threshold))
               .withColumn("r", F.row_number().over(by_truth)).filter(F.col("r") == 1)
               .select("pred_id", F.lit(True).alias("won")))
    return (preds.join(picks.select("pred_id", F.col("line_no").alias("truth_line"), "t_cls", "iou"),
                       "pred_id", "left")
            .join(winners, "pred_id", "left")
            .withColumn("is_tp", F.coalesce(F.col("won"), F.lit(False)))
            .drop("won"))


def match_detections(predictions: DataFrame, label_lines: DataFrame,
                     iou_threshold: float = IOU_THRESHOLD) -> DataFrame:
    """True or false positive per prediction, matching within its class."""
    m = match_predictions(prediction_rows(predictions), truth_boxes(label_lines), True, iou_threshold)
    return m.select("pred_id", "image_path", "cls_id", "conf", "truth_line", "iou", "is_tp")


def confusion_matrix(predictions: DataFrame, label_lines: DataFrame,
                     splits: tuple[str, ...] = ("valid", "test"),
                     iou_threshold: float = IOU_THRESHOLD) -> DataFrame:
    """Counts of true against predicted class; unmatched boxes pair with null (background)."""
    preds = prediction_rows(predictions, list(splits))
    truth = truth_boxes(label_lines, list(splits))
    m = materialize(match_predictions(preds, truth, False, iou_threshold))
    pairs = m.select(F.when(F.col("is_tp"), F.col("t_cls")).alias("true_cls"),
                     F.col("cls_id").alias("pred_cls"))
    matched = m.filter("is_tp").select("split", "stem", F.col("truth_line").alias("line_no"))
    missed = (truth.join(matched, ["split", "stem", "line_no"], "left_anti")
              .select(F.col("t_cls").alias("true_cls"), F.lit(None).cast("int").alias("pred_cls")))
    return (pairs.unionByName(missed).groupBy("true_cls", "pred_cls")
            .agg(F.count(F.lit(1)).alias("n")))


def class_ranks(predictions: DataFrame, label_lines: DataFrame, split: str = "valid",
                iou_threshold: float = IOU_THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """Matched predictions of one split and truth counts per class."""
    preds = prediction_rows(predictions, [split])
    truth = truth_boxes(label_lines, [split])
    m = materialize(match_predictions(preds, truth, True, iou_threshold))
    n_truth = truth.groupBy(F.col("t_cls").alias("cls_id")).agg(F.count(F.lit(1)).alias("n_truth"))
    return m, n_truth


def threshold_counts(predictions: DataFrame, label_lines: DataFrame, split: str = "valid",
                     iou_threshold: float = IOU_THRESHOLD) -> DataFrame:
    """True and false positives at or above each distinct confidence of a class, beside its truth boxes."""
    m, n_truth = class_ranks(predictions, label_lines, split, iou_threshold)
    per_conf = m.groupBy("cls_id", F.col("conf").alias("threshold")).agg(
        F.sum(F.col("is_tp").cast("long")).alias("tp_at"),
        F.sum((~F.col("is_tp")).cast("long")).alias("fp_at"))
    bucket = F.floor(F.col("threshold") * CONF_BUCKETS)
    order = [F.desc("threshold")]
    runs = running(per_conf, ["cls_id"], bucket, True, order,
                   {"tp": F.col("tp_at"), "fp": F.col("fp_at")})
    return runs.join(n_truth, "cls_id").select("cls_id", "threshold", "tp", "fp", "n_truth")


def pr_curves(predictions: DataFrame, label_lines: DataFrame, split: str = "valid",
              iou_threshold: float = IOU_THRESHOLD) -> DataFrame:
    """Precision and recall per class at each distinct confidence of its predictions."""
    return threshold_counts(predictions, label_lines, split, iou_threshold).select(
        "cls_id", "threshold", "tp", "fp",
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        (F.col("tp") / F.col("n_truth")).alias("recall"))


def choose_thresholds(predictions: DataFrame, label_lines: DataFrame, fixed: float = MIN_CONF) -> DataFrame:
    """Each class's confidence with the best F1 on the valid split, and its F1 on the test split.

    ``test_f1_fixed`` is the F1 that one fixed confidence for all classes gives.
    F1 is 2 * tp / (predictions + truth boxes), and null without either.
    """
    f1 = F.col("tp") * 2 / (F.col("tp") + F.col("fp") + F.col("n_truth"))
    best = threshold_counts(predictions, label_lines, "valid").groupBy("cls_id").agg(
        F.max(F.struct(f1.alias("f1"), "threshold")).alias("best")).select(
        "cls_id", F.col("best.threshold").alias("threshold"), F.col("best.f1").alias("valid_f1"))
    best = materialize(best, "thresholds")
    matched, n_truth = class_ranks(predictions, label_lines, "test")

    def counts(floor, name: str) -> list:
        above = F.col("conf") >= floor
        return [F.count_if(above).alias(f"p_{name}"), F.count_if(above & F.col("is_tp")).alias(f"tp_{name}")]

    tested = matched.join(best.select("cls_id", "threshold"), "cls_id").groupBy("cls_id").agg(
        *counts(F.col("threshold"), "own"), *counts(F.lit(fixed), "fixed"))

    def test_f1(name: str):
        boxes = F.coalesce(f"p_{name}", F.lit(0)) + F.coalesce("n_truth", F.lit(0))
        return F.when(boxes > 0, F.coalesce(f"tp_{name}", F.lit(0)) * 2 / boxes)

    return best.join(tested, "cls_id", "left").join(n_truth, "cls_id", "left").select(
        "cls_id", "threshold", "valid_f1", test_f1("own").alias("test_f1"),
        test_f1("fixed").alias("test_f1_fixed"))


def _grid_count(recall):
    """How many grid points ``i / 100`` for ``i`` in 0..100 are at most ``recall``."""
    c = F.floor(recall * 100)
    c = (F.when((c + 1) / 100.0 <= recall, c + 1)
         .when(c / 100.0 > recall, c - 1).otherwise(c))
    return F.least(F.greatest(c + 1, F.lit(0)), F.lit(RECALL_POINTS))


def detector_metrics(predictions: DataFrame, label_lines: DataFrame, split: str = "valid",
                     iou_threshold: float = IOU_THRESHOLD) -> DataFrame:
    """Per-class precision, recall and 101-point AP, plus a ``cls_id = -1`` summary row.

    AP at recall level r is the best precision at any rank whose recall
    reaches r. With ranks in confidence order, that is the reverse running
    maximum of precision at the first rank reaching r; each rank covers the
    grid points between the previous rank's recall and its own, so AP is a
    weighted sum over ranks rather than a join against the grid. Ranks and
    running maxima are two-level running totals, so no task sorts a whole
    class.
    """
    m, n_truth = class_ranks(predictions, label_lines, split, iou_threshold)
    bucket = F.floor(F.col("conf") * CONF_BUCKETS)
    down = [F.desc("conf"), F.asc("pred_id")]
    up = [F.asc("conf"), F.desc("pred_id")]
    tp_at = F.col("is_tp").cast("long")
    ranked = m.join(n_truth, "cls_id")
    ranked = running(ranked, ["cls_id"], bucket, True, down, {"k": F.lit(1), "tp_k": tp_at})
    ranked = (ranked.withColumn("precision_k", F.col("tp_k") / F.col("k"))
              .withColumn("recall_k", F.col("tp_k") / F.col("n_truth"))
              .withColumn("recall_before", (F.col("tp_k") - tp_at) / F.col("n_truth")))
    ranked = running(materialize(ranked), ["cls_id"], bucket, False, up,
                     {"p_interp": F.col("precision_k")},
                     fn="max")
    before = F.when(F.col("k") == 1, F.lit(0)).otherwise(_grid_count(F.col("recall_before")))
    covered = _grid_count(F.col("recall_k")) - before
    ap = (ranked.withColumn("covered", covered)
          .groupBy("cls_id").agg(
              F.count(F.lit(1)).alias("n_pred"),
              F.sum(F.col("is_tp").cast("long")).alias("tp"),
              (F.sum(F.col("p_interp") * F.col("covered")) / RECALL_POINTS).alias("ap50")))
    per_class = (n_truth.join(ap, "cls_id", "left")
                 .select(F.col("cls_id").cast("int").alias("cls_id"), "n_truth",
                         F.coalesce("n_pred", F.lit(0)).cast("long").alias("n_pred"),
                         F.coalesce("tp", F.lit(0)).cast("long").alias("tp"),
                         F.coalesce("ap50", F.lit(0.0)).alias("ap50")))
    summary = per_class.agg(F.lit(-1).alias("cls_id"), F.sum("n_truth").alias("n_truth"),
                            F.sum("n_pred").alias("n_pred"), F.sum("tp").alias("tp"),
                            F.avg("ap50").alias("ap50"))
    both = per_class.unionByName(summary)
    return both.select(
        F.col("cls_id").cast("int").alias("cls_id"),
        F.col("n_truth").cast("long").alias("n_truth"), F.col("n_pred").cast("long").alias("n_pred"),
        F.col("tp").cast("long").alias("tp"),
        F.when(F.col("n_pred") > 0, F.col("tp") / F.col("n_pred")).alias("precision"),
        (F.col("tp") / F.col("n_truth")).alias("recall"), "ap50")


def coco_records(predictions: DataFrame) -> DataFrame:
    """Predictions as COCO-style records: image stem, category, top-left box, score."""
    b = F.col("bbox")
    return predictions.select(
        stem("image_path").alias("image_id"), F.col("cls_id").alias("category_id"),
        F.array(b[0] - b[2] / 2, b[1] - b[3] / 2, b[2], b[3]).alias("bbox"),
        F.col("conf").alias("score"))
