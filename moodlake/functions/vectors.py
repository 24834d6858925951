"""Softmax and argmax over logit arrays, as higher-order functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _exp_sum(logits: Column) -> Column:
    m = F.array_max(logits)
    return F.aggregate(F.transform(logits, lambda v: F.exp(v - m)), F.lit(0.0),
                       lambda acc, v: acc + v)


def argmax_first(logits: Column | str) -> Column:
    """0-based position of the largest value, the first one on ties; null if empty."""
    lg = _c(logits)
    return F.when(F.size(lg) > 0, (F.array_position(lg, F.array_max(lg)) - 1).cast("int"))


def softmax_max(logits: Column | str) -> Column:
    """Softmax probability of the largest logit: exp(l_max) / sum exp(l_j)."""
    lg = _c(logits)
    return F.when(F.size(lg) > 0, F.lit(1.0) / _exp_sum(lg))


def softmax_at(logits: Column | str, idx: Column) -> Column:
    """Softmax probability at a 0-based position; null when it is not a position."""
    lg = _c(logits)
    m = F.array_max(lg)
    ok = idx.isNotNull() & (idx >= 0) & (idx < F.size(lg))
    return F.when(ok, F.exp(F.try_element_at(lg, idx + 1) - m) / _exp_sum(lg))


def softmax(logits: Column | str) -> Column:
    """The whole probability vector."""
    lg = _c(logits)
    m = F.array_max(lg)
    total = _exp_sum(lg)
    return F.transform(lg, lambda v: F.exp(v - m) / total)
