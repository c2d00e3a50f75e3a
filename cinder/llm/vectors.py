"""Embedding columns as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def width(table: DataFrame, column: str) -> int:
    """The length of the longest vector of a column, 0 if it has none."""
    return max(table.agg(F.max(F.size(column))).first()[0] or 0, 0)


def dense(column: pa.ListArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The usable vectors of an Arrow column: their rows, and a matrix with ``size`` columns of doubles.

    Null vectors and those with a null or non-finite component are left out. A vector shorter than
    ``size`` counts as one with zeros at its end.
    """
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # a null becomes NaN
    if (lengths == size).all():
        matrix = values.reshape(len(column), size)
    else:
        matrix = np.zeros((len(column), size))
        matrix[np.arange(size) < lengths[:, None]] = values
    usable = np.isfinite(matrix).all(axis=1) & column.is_valid().to_numpy(zero_copy_only=False)
    return np.flatnonzero(usable), matrix[usable]
