"""Classifier scores: softmax decisions and one-vs-rest ROC curves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake.functions.vectors import argmax_first, softmax, softmax_at, softmax_max
from moodlake.operators.prefix import running
from moodlake.operators.vocabulary import model_names

# Score buckets per unit for running totals along descending scores.
SCORE_BUCKETS = 1000


def _usable(logits: str = "logits"):
    return F.col(logits).isNotNull() & (F.size(logits) > 0)


def crop_predictions(crops: DataFrame, manifests: DataFrame, model: str = "ViT") -> DataFrame:
    """Predicted class, its name in ``model``'s vocabulary and its softmax confidence."""
    names = model_names(manifests, model)
    cls_id = F.when(_usable(), argmax_first("logits"))
    return (crops.select("item_id", "logits")
            .withColumn("cls_id", cls_id)
            .select("item_id", "cls_id",
                    F.lower(F.try_element_at(names, F.col("cls_id") + 1)).alias("cls_name"),
                    F.when(_usable(), softmax_max("logits")).alias("conf")))


def softmax_top1(crops: DataFrame) -> DataFrame:
    """Best class and its probability, and the probability of the annotated class."""
    return crops.select(
        "item_id",
        F.when(_usable(), argmax_first("logits")).alias("top_cls"),
        F.when(_usable(), softmax_max("logits")).alias("top_conf"),
        F.when(_usable(), softmax_at("logits", F.col("label"))).alias("label_conf"))


def crop_roc_curves(crops: DataFrame, n_classes: int = 8) -> DataFrame:
    """One-vs-rest ROC points per class at every distinct softmax score.

    Scores are aggregated per ``(class, score)`` first; cumulative counts come
    from a descending two-level running sum per class over those distinct
    scores, so no task sorts a whole class.
    """
    rows = (crops.filter(F.col("label").isNotNull() & (F.size("logits") == n_classes))
            .select("label", F.posexplode(softmax("logits")).alias("cls_id", "score")))
    per_score = rows.groupBy("cls_id", "score").agg(
        F.sum((F.col("label") == F.col("cls_id")).cast("long")).alias("pos"),
        F.sum((F.col("label") != F.col("cls_id")).cast("long")).alias("neg"))
    bucket = F.floor(F.col("score") * SCORE_BUCKETS)
    order = [F.desc("score")]
    runs = running(per_score, ["cls_id"], bucket, True, order,
                   {"tp": F.col("pos"), "fp": F.col("neg")})
    totals = per_score.groupBy("cls_id").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return (runs.join(totals, "cls_id")
            .filter((F.col("P") > 0) & (F.col("N") > 0))
            .select(F.col("cls_id").cast("int").alias("cls_id"), F.col("score").alias("threshold"),
                    (F.col("tp") / F.col("P")).alias("tpr"), (F.col("fp") / F.col("N")).alias("fpr")))


def model_agreement(crops: DataFrame, detections: DataFrame, manifests: DataFrame) -> DataFrame:
    """How the crop classifier and the detector label the detector's faces, and who is right.

    One row per pair of lower-cased labels. Faces without a label from either
    model are left out; ``labelled`` counts those that a human labelled.
    """
    names = model_names(manifests, "ViT")
    faces = crops.filter(F.col("model") == "YOLO").select(
        "item_id", "run_id", "frame_id", "det_idx",
        F.lower(F.get(names, argmax_first("logits"))).alias("vit_label"),
        F.lower(F.get(names, F.col("label"))).alias("truth")).filter("vit_label is not null")
    seen = detections.filter("cls_name is not null").select(
        "run_id", "frame_id", "det_idx", F.struct("landed_ts", "cls_name").alias("landed"))
    labels = faces.join(seen, ["run_id", "frame_id", "det_idx"]).groupBy("item_id", "vit_label", "truth").agg(
        F.lower(F.min("landed")["cls_name"]).alias("yolo_label"))
    return labels.groupBy("yolo_label", "vit_label").agg(
        F.count("*").alias("faces"), F.count("truth").alias("labelled"),
        F.count_if(F.col("truth") == F.col("yolo_label")).alias("yolo_right"),
        F.count_if(F.col("truth") == F.col("vit_label")).alias("vit_right"))
