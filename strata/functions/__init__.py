"""Column expressions shared by the operators: parsing, decoding, exact totals, splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    """Accept a column name or a Column."""
    return F.col(col) if isinstance(col, str) else col


def try_cast(col: Column | str, data_type: str) -> Column:
    """Cast that gives NULL instead of failing, whatever the session's ANSI setting."""
    return as_column(col).try_cast(data_type)


def content_digest(columns: Sequence[str]) -> list[Column]:
    """Two numbers, ``digest0`` and ``digest1``, of 128 bits in all that stand for the values of ``columns``; NULL counts as a value of its own."""
    values = [F.col(f"`{c}`") for c in columns]
    missing = F.array(*[v.isNull() for v in values])
    return [F.xxhash64(F.lit(i), *values, missing).alias(f"digest{i}") for i in (0, 1)]
