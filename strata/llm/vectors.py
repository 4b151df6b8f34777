"""Embeddings as whole numbers, and as matrices inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite_vector(column: str) -> Column:
    """Whether a vector is there and holds no null, NaN or infinite component."""
    return F.col(column).isNotNull() & F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))


def whole_vectors(embeddings: DataFrame, scale: int, vector_col: str = "embedding", offset: int = 0) -> DataFrame:
    """The rows with a finite vector, whose components become the whole numbers ``floor(scale * x) + offset``."""
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long") + F.lit(offset).cast("long"))
    return embeddings.filter(finite_vector(vector_col)).withColumn(vector_col, scaled)


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    """The vectors of an Arrow batch as rows of a matrix; every vector must have ``dims`` components."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    if len(values) != len(column) * dims or any(pa.compute.list_value_length(column).to_numpy(zero_copy_only=False) != dims):
        raise ValueError(f"every vector must have {dims} components")
    return values.reshape(-1, dims)
