"""Decode a code column into labels with one CASE expression."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions import as_column


def decode(col: Column | str, mapping: Mapping[str, str], default: str | None) -> Column:
    """Exact-text lookup of ``col`` in ``mapping``; NULL and unknown codes give ``default``.

    The mapping is folded into ``CASE WHEN col = k1 THEN v1 ...`` so Catalyst can
    simplify it (for example a later ``label = 'Credit'`` filter becomes a test on
    the raw code) and it stays inside generated code.
    """
    c = as_column(col)
    expr = None
    for code, label in mapping.items():
        expr = F.when(c == F.lit(code), F.lit(label)) if expr is None else expr.when(c == F.lit(code), F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def codes_for(mapping: Mapping[str, str], label: str) -> list[str]:
    """The raw codes that decode to ``label``."""
    return [code for code, value in mapping.items() if value == label]
