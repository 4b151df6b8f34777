"""Multiset comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(value, float_digits: int | None):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if float_digits is not None and value != 0 and math.isfinite(value):
            return float(f"{value:.{float_digits}g}")
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, Decimal):
        return value.normalize() if value == value.to_integral_value() else value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, float_digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, float_digits)) for k, v in value.items()))
    return value


def normalize(rows, float_digits: int | None = None) -> list:
    out = [tuple(_norm(v, float_digits) for v in row) for row in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> list:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, duck_rows, float_digits: int | None = None) -> None:
    got = normalize(spark_rows(spark_df), float_digits)
    want = normalize(duck_rows, float_digits)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} expected"
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(f"rows differ; expected but missing {missing}; unexpected {extra}")
