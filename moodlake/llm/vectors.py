"""Embedding columns: which vectors can be compared, and their values as NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINITE = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"


def single_vectors(vectors: DataFrame) -> DataFrame:
    """Columns vec_id, label, embedding: one row per vec_id.

    Rows that repeat a vec_id count as the one with the largest label, then the largest
    vector, nulls last. Rows without a vec_id are left out.
    """
    one = F.max(F.struct("label", "embedding")).alias("one")
    return vectors.where("vec_id is not null").groupBy("vec_id").agg(one).select("vec_id", "one.*")


def comparable() -> Column:
    """Whether a row has a label and a vector of finite numbers."""
    return F.expr(f"label IS NOT NULL AND embedding IS NOT NULL AND {FINITE}")


def matrix(column: pa.Array | pa.ChunkedArray, dtype: type = np.float64) -> np.ndarray:
    """A list column whose rows are equally long, as a two-dimensional array."""
    chunk = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return chunk.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(column), -1)
