"""Column expressions shared by the operators; all run inside the JVM."""

from moodlake.functions.boxes import (box_centre_floor, clip_xywh, corners_centre_trunc,
                                      iou_cxcywh, trunc_int)
from moodlake.functions.times import event_time, utc_date
from moodlake.functions.vectors import argmax_first, softmax_at, softmax_max

__all__ = [
    "argmax_first", "box_centre_floor", "clip_xywh", "corners_centre_trunc",
    "event_time", "iou_cxcywh", "softmax_at", "softmax_max", "trunc_int", "utc_date",
]
