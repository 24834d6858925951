"""Box geometry as column expressions.

Raw detector boxes are ``[x, y, w, h]`` in pixels; events carry integer
corners ``[x1, y1, x2, y2]``; evaluation boxes are normalised
``[cx, cy, w, h]``. Casting a double to int truncates toward zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trunc_int(c: Column) -> Column:
    """Truncate toward zero to an int."""
    return c.cast("long").cast("int")


def clip_xywh(box: Column | str, img_w: Column | str, img_h: Column | str) -> Column:
    """``[x, y, w, h]`` to integer corners clipped to the frame.

    Returns ``[x1, y1, x2, y2]``; the box is empty when ``x2 <= x1`` or
    ``y2 <= y1``.
    """
    b = _c(box)
    x, y, w, h = b[0], b[1], b[2], b[3]
    return F.array(
        F.greatest(F.lit(0), trunc_int(x)),
        F.greatest(F.lit(0), trunc_int(y)),
        F.least(_c(img_w), trunc_int(x + w)),
        F.least(_c(img_h), trunc_int(y + h)),
    )


def non_empty(corners: Column) -> Column:
    return (corners[2] > corners[0]) & (corners[3] > corners[1])


def box_centre_floor(box: Column | str) -> tuple[Column, Column]:
    """Centre ``(x + floor(w / 2), y + floor(h / 2))`` used by the following tracker."""
    b = _c(box)
    return b[0] + F.floor(b[2] / 2), b[1] + F.floor(b[3] / 2)


def corners_centre_trunc(box: Column | str) -> tuple[Column, Column]:
    """Truncated midpoint of the float corners ``x, x + w`` and ``y, y + h``."""
    b = _c(box)
    return (trunc_int((b[0] + (b[0] + b[2])) / 2),
            trunc_int((b[1] + (b[1] + b[3])) / 2))


def anchor_centre(box: Column | str) -> tuple[Column, Column]:
    """Centre ``(trunc(x + w / 2), trunc(y + h / 2))`` used by the anchored tracker."""
    b = _c(box)
    return trunc_int(b[0] + b[2] / 2), trunc_int(b[1] + b[3] / 2)


def iou_cxcywh(a: Column | str, b: Column | str) -> Column:
    """Intersection over union of two normalised centre boxes ``[cx, cy, w, h]``."""
    a, b = _c(a), _c(b)
    ax1, ax2 = a[0] - a[2] / 2, a[0] + a[2] / 2
    ay1, ay2 = a[1] - a[3] / 2, a[1] + a[3] / 2
    bx1, bx2 = b[0] - b[2] / 2, b[0] + b[2] / 2
    by1, by2 = b[1] - b[3] / 2, b[1] + b[3] / 2
    iw = F.greatest(F.lit(0.0), F.least(ax2, bx2) - F.greatest(ax1, bx1))
    ih = F.greatest(F.lit(0.0), F.least(ay2, by2) - F.greatest(ay1, by1))
    inter = iw * ih
    union = (ax2 - ax1) * (ay2 - ay1) + (bx2 - bx1) * (by2 - by1) - inter
    return F.when(union > 0, inter / union).otherwise(F.lit(0.0))
