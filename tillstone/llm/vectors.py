"""Validate embedding columns in Spark and convert them to NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import forall


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, infinite or NaN component."""
    all_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vector.isNotNull() & all_finite


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int, dtype: type
) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to `dimensions` columns."""
    lengths = np.asarray(pc.list_value_length(vectors))
    matrix = np.zeros((len(vectors), dimensions), dtype)
    matrix[np.arange(dimensions) < lengths[:, None]] = np.asarray(
        pc.list_flatten(vectors)
    )
    return matrix
