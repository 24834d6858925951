"""Raw detector boxes to event boxes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake.functions.boxes import clip_xywh, corners_centre_trunc, non_empty, trunc_int


def clip_boxes(boxes: DataFrame) -> DataFrame:
    """``[x, y, w, h]`` to integer corners clipped to the frame; empty boxes are dropped."""
    return (boxes.select("run_id", "frame_id", "det_idx",
                         clip_xywh("box", "img_w", "img_h").alias("bbox"))
            .filter(non_empty(F.col("bbox"))))


def box_centres(boxes: DataFrame) -> DataFrame:
    """Integer centres of the float corners, then the corners truncated, without clipping."""
    cx, cy = corners_centre_trunc("box")
    b = F.col("box")
    corners = F.array(trunc_int(b[0]), trunc_int(b[1]), trunc_int(b[0] + b[2]), trunc_int(b[1] + b[3]))
    return boxes.select("run_id", "frame_id", "det_idx", cx.alias("cx"), cy.alias("cy"),
                        corners.alias("bbox"))
