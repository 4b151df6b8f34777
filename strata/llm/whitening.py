"""Whitening of vectors of whole numbers: uncorrelated components of variance one.

The scatter of all vectors is summed without rounding, so its eigenvalues and
eigenvectors are those of the data even where the vectors lie far from the origin or
some directions hardly vary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.spectrum import leading_components
from strata.llm.vectors import matrix, whole_vectors
from strata.sources.files import read_table

COMPONENTS = 32
SCALE = 64
OFFSET = 1_000_000
# Rows multiplied at once.
ROWS_AT_ONCE = 4096


@dataclass(frozen=True)
class Whitening:
    """What a fit leaves: ``sums`` and ``count`` give the mean, ``projection`` has one column per component."""

    count: int
    sums: np.ndarray
    projection: np.ndarray
    explained: np.ndarray

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """``count`` times the distance of every row from the mean, without rounding."""
        return self.count * rows - self.sums

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) / self.count @ self.projection


def _added_up(vectors: DataFrame, vector_col: str, width: int, kind: str, add: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum over all rows of ``add(rows)``, a matrix of ``width`` columns; None without rows.

    Every task sends one row per matrix row, summed over its own vectors.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            column = batch.column(0)
            for start in range(0, len(column), ROWS_AT_ONCE):
                part = column.slice(start, ROWS_AT_ONCE)
                own = add(matrix(part, len(part[0])))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(total.tolist(), pa.list_(value))], names=["row", "sums"])

    value, name = (pa.float64(), "double") if kind == "double" else (pa.int64(), "long")
    partial = vectors.select(vector_col).mapInArrow(sums, f"row long, sums array<{name}>")
    found = partial.groupBy("row").agg(*[F.sum(F.col("sums")[i].cast(kind)) for i in range(width)]).orderBy("row").collect()
    convert = float if kind == "double" else int
    return np.array([[convert(v) for v in row[1:]] for row in found], dtype=float if kind == "double" else object) if found else None


def _products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` in whole numbers, by floating-point products where those are exact."""
    if len(rows) * float(np.abs(rows).max()) ** 2 < 2**53:
        exact = rows.astype(np.float64)
        return (exact.T @ exact).astype(np.int64)
    return rows.T @ rows


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """The leading principal components of all ``vectors``; None for an empty table.

    Two passes add up whole numbers: the sums, then the products of the distances from
    the rounded mean.  Components without any variance are left out.
    """
    first = vectors.select(vector_col).first()
    if first is None:
        return None
    dims, exact = len(first[0]), "decimal(38,0)"
    count_and_sums = _added_up(vectors, vector_col, dims + 1, exact, lambda rows: np.append(rows.sum(axis=0), len(rows))[None])[0]
    count, sums = count_and_sums[-1], count_and_sums[:-1]
    middle = (sums // count).astype(np.int64)
    products = _added_up(vectors, vector_col, dims, exact, lambda rows: _products(rows - middle))
    rest = sums - count * middle.astype(object)
    scatter = count * products - np.outer(rest, rest)  # count^2 times the covariance
    values, directions = leading_components(scatter, components)
    deviations = np.array([float(v.sqrt()) / count for v in values])
    trace = int(np.trace(scatter))
    explained = np.array([float(v / trace) for v in values])
    return Whitening(count, sums.astype(np.int64), directions / deviations, explained)


def identity_error(vectors: DataFrame, whitening: Whitening, vector_col: str = "embedding") -> float:
    """The largest difference between the covariance of the whitened ``vectors`` and the identity matrix."""
    width = whitening.projection.shape[1]
    if not width:
        return 0.0

    def add(rows: np.ndarray) -> np.ndarray:
        white = whitening(rows)
        return np.vstack([white.T @ white, white.sum(axis=0)])

    sums = _added_up(vectors, vector_col, width, "double", add) / whitening.count
    # The mean is zero but for rounding, so taking it off last loses nothing.
    return float(np.abs(sums[:-1] - np.outer(sums[-1], sums[-1]) - np.eye(width)).max())


def whiten(vectors: DataFrame, whitening: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id_col, component, deviation, whitened, explained`` for every vector and component.

    ``deviation`` is the squared length of :meth:`Whitening.centred`, null beyond 2^62.
    """
    width = whitening.projection.shape[1]
    schema = vectors.select(id_col).schema.add("component", "integer").add("deviation", "long").add("whitened", "double").add("explained", "double")

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column(1), len(whitening.sums))
            centred = whitening.centred(rows)
            too_far = (centred.astype(np.float64) ** 2).sum(axis=1) >= 2**62
            deviation = pa.array((np.where(too_far[:, None], 0, centred) ** 2).sum(axis=1), mask=too_far)
            each = np.repeat(np.arange(len(rows)), width)
            columns = [
                batch.column(0).take(pa.array(each)),
                pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(rows))),
                deviation.take(pa.array(each)),
                pa.array(whitening(rows).ravel()),
                pa.array(np.tile(whitening.explained, len(rows))),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return vectors.select(id_col, vector_col).mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Up to 32 whitened components of every usable embedding, with the quality of the fit."""
    vectors = whole_vectors(read_table(spark, tables, "embeddings"), SCALE, offset=OFFSET)
    fitted = fit_whitening(vectors)
    if fitted is None:
        fitted = Whitening(0, np.zeros(0, dtype=np.int64), np.zeros((0, 0)), np.zeros(0))
    error = identity_error(vectors, fitted)
    rows = whiten(vectors, fitted)
    whole = {"n": F.lit(fitted.count).cast("long"), "identity_error": F.lit(error)}
    return rows.withColumns(whole).select("vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
