"""Helpers for validating vector columns and converting them to NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Return true if the vector is not null and has no null, NaN or infinite component."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), F.lit(False)
    )


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padding vectors shorter than `width`."""
    lengths = np.asarray(pc.list_value_length(vectors))
    matrix = np.zeros((len(lengths), width), dtype)
    matrix[np.arange(width) < lengths[:, None]] = np.asarray(pc.list_flatten(vectors))
    return matrix


def l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, avoiding overflow and underflow. All-zero rows are left unchanged."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))
    scaled = np.ldexp(matrix, -exponents)
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / np.where(norms > 0, norms, 1)


def sample_matrix(
    df: DataFrame, id_col: str, size: int, width: int, seed: int
) -> np.ndarray:
    """Collect the `vector` column of up to `size` rows, sampled by id hash to be independent of partitioning."""
    sample_df = df.orderBy(F.xxhash64(id_col, F.lit(seed))).limit(size).select("vector")
    return to_padded_matrix(sample_df.toArrow()["vector"], width)
