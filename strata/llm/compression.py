"""Vector compression: every part of a vector becomes the number of its nearest codebook entry.

Vectors are whole numbers and are cut into equal parts, each with a codebook of its own,
fitted by rounds of nearest-entry assignment and averaging.  Components repeat a lot, so
distances are looked up: for every dimension, the squared differences of each distinct
value to all entries form a table, and the distances of a part are sums of table rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.sizes import broadcast_if_small
from strata.llm.vectors import matrix, whole_vectors
from strata.sources.files import read_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
# Rows whose distances to all entries are held at once (2 MB at 256 entries).
ROWS_AT_ONCE = 1024


def nearest_entries(part: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every row and its squared distance; ties go to the lower number.

    Exact while squared distances stay below 2^63.
    """
    dictionaries = [np.unique(column, return_inverse=True) for column in part.T]
    tables = [(values[:, None] - column) ** 2 for (values, _), column in zip(dictionaries, entries.T, strict=True)]
    nearest, distance = np.empty(len(part), dtype=np.int64), np.empty(len(part), dtype=np.int64)
    for start in range(0, len(part), ROWS_AT_ONCE):
        rows = slice(start, start + ROWS_AT_ONCE)
        total = sum(table[codes[rows]] for table, (_, codes) in zip(tables, dictionaries, strict=True))
        nearest[rows], distance[rows] = total.argmin(axis=1), total.min(axis=1)
    return nearest, distance


def first_codebooks(vectors: DataFrame, id_col: str, vector_col: str, parts: int, entries: int) -> np.ndarray:
    """The parts of the ``entries`` vectors with the smallest ids, as an array of part, entry and position."""
    first = vectors.select(id_col, vector_col).orderBy(F.asc_nulls_last(id_col), vector_col).limit(entries).collect()
    if not first:
        return np.empty((parts, 0, 0), dtype=np.int64)
    rows = np.array([r[vector_col] for r in first], dtype=np.int64)
    if rows.shape[1] % parts:
        raise ValueError(f"vectors of {rows.shape[1]} components can't be cut into {parts} equal parts")
    return rows.reshape(len(first), parts, -1).swapaxes(0, 1)


def refined_codebooks(vectors: DataFrame, vector_col: str, books: np.ndarray) -> np.ndarray:
    """Every entry replaced by the floored mean of the parts nearest to it; unused entries stay.

    Each task sums its parts per entry, so at most one row per entry and task is shuffled.
    """
    parts, _, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(books), np.zeros(books.shape[:2], dtype=np.int64)
        for batch in batches:
            rows = matrix(batch.column(0), parts * width).reshape(-1, parts, width)
            for p in range(parts):
                nearest, _ = nearest_entries(rows[:, p], books[p])
                order = np.argsort(nearest, kind="stable")
                used, starts, sizes = np.unique(nearest[order], return_index=True, return_counts=True)
                if len(used):
                    total[p, used] += np.add.reduceat(rows[order, p], starts, axis=0)
                    count[p, used] += sizes
        part, entry = np.nonzero(count)
        columns = [part, entry, count[part, entry], pa.array(list(total[part, entry]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["part", "entry", "count", "sums"])

    partial = vectors.select(vector_col).mapInArrow(sums, "part long, entry long, count long, sums array<long>")
    added = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width)]
    new = books.copy()
    for part, entry, count, *total in partial.groupBy("part", "entry").agg(F.sum("count"), *added).collect():
        new[part, entry] = np.array(total) // count
    return new


def fit_codebooks(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> np.ndarray:
    """Codebooks fitted on all ``vectors`` of whole numbers; fewer entries if there are fewer vectors."""
    books = first_codebooks(vectors, id_col, vector_col, parts, entries)
    for _ in range(rounds if books.size else 0):
        books = refined_codebooks(vectors, vector_col, books)
    return books


def compress(vectors: DataFrame, books: np.ndarray, vector_col: str = "embedding") -> DataFrame:
    """``vectors`` with ``code`` (two hex digits per part) and ``error`` (squared distance) in place of the vector.

    Other columns stay; an existing ``code`` or ``error`` is replaced.
    """
    parts, _, width = books.shape
    kept = [c for c in vectors.columns if c not in (vector_col, "code", "error")]
    schema = vectors.select(*kept).schema.add("code", "string").add("error", "long")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column(len(kept)), parts * width).reshape(-1, parts, width)
            found = [nearest_entries(rows[:, p], books[p]) for p in range(parts)]
            digits = np.stack([nearest for nearest, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            codes = [digits[i : i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
            error = sum(distance for _, distance in found)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(codes, pa.string()), pa.array(error)], names=schema.names)

    return vectors.select(*kept, vector_col).mapInArrow(encode, schema)


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components in decimal, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compressed_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every usable embedding's code and error, the error of all with its label, and a digest of the codebooks."""
    vectors = whole_vectors(read_table(spark, tables, "embeddings"), SCALE).select("vec_id", "label", "embedding")
    books = fit_codebooks(vectors)
    coded = compress(vectors, books).checkpoint()
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(broadcast_if_small(totals), F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
