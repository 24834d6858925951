"""Class vocabularies and display attributes as small dimensions joined to events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake.schemas import DEFAULT_MOOD


def class_vocabulary(manifests: DataFrame) -> DataFrame:
    """One row per model and class: the class ID is the name's position in the manifest."""
    return manifests.select(F.col("name").alias("model"),
                            F.posexplode("names").alias("cls_id", "cls_name")).select(
        "model", F.col("cls_id").cast("int").alias("cls_id"), "cls_name")


def decode_class(detections: DataFrame, manifests: DataFrame) -> DataFrame:
    """Add ``decoded_name``: the lower-cased name of ``cls_id`` in that model's vocabulary.

    The vocabulary has a few rows, so Spark broadcasts it and never shuffles the events.
    """
    vocab = (class_vocabulary(manifests).select(
        "model", "cls_id", F.lower("cls_name").alias("decoded_name")))
    return (detections.select("model", "run_id", "frame_id", "det_idx", "cls_id", "cls_name")
            .join(vocab, ["model", "cls_id"], "left")
            .select("model", "run_id", "frame_id", "det_idx", "cls_id", "cls_name", "decoded_name"))


def label_attributes(detections: DataFrame, cues: DataFrame,
                     default_label: str = DEFAULT_MOOD) -> DataFrame:
    """Emoji, feedback text and display ordinal for each detection's lower-cased label.

    Missing attributes become ``''``; a label without a row takes the default
    label's ordinal, read once as a scalar subquery.
    """
    default_ord = cues.filter(F.col("cls_name") == default_label).select(F.max("ordinal")).scalar()
    lookup = (cues.select(F.col("cls_name").alias("label"), "emoji",
                                            "feedback", "ordinal"))
    return (detections.select("model", "run_id", "frame_id", "det_idx",
                              F.lower("cls_name").alias("label"))
            .join(lookup, "label", "left")
            .select("model", "run_id", "frame_id", "det_idx", "label",
                    F.coalesce("emoji", F.lit("")).alias("emoji"),
                    F.coalesce("feedback", F.lit("")).alias("feedback"),
                    F.coalesce(F.col("ordinal"), default_ord).alias("ordinal")))


def model_names(manifests: DataFrame, model: str):
    """The class-name array of one model's manifest, as a scalar subquery column."""
    return manifests.filter(F.col("name") == model).select(F.first("names")).scalar()
