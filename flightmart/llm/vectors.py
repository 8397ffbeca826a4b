"""Embedding vectors with integer components, which compare and add up exactly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 256


def whole_numbers(vector: Column) -> Column:
    """``floor(SCALE * x)`` of each component x; null if the vector or a component is null, or one isn't finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(SCALE * x.cast("double"))))


def matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """The vectors as rows, with zeros after the end of those shorter than ``width`` or than the longest."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(int)
    width = max([width or 0, *lengths[lengths > (width or 0)]])
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def lists(rows: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as lists."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel()))
