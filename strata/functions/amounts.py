"""Exact totals of DOUBLE measures.

Summing doubles and then rounding to one place is not reproducible: when a true
total ends in ``.x5`` the order of addition decides the last digit, and the order
depends on partitioning.  These helpers turn each value into a decimal first, so
partial sums on different executors add up exactly, and round once at the end
(halves away from zero).

A total is NULL when the group has no value, when any value is NaN or infinite,
or when it does not fit the output type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions import as_column, try_cast

# Decimal of a single value: 18 integer digits and 10 places, so that a value is not
# rounded before its total is.  Spark sums it as decimal(38,10), room for 10^10 rows.
EXACT_TYPE = "decimal(28,10)"
EXACT_SUM_TYPE = "decimal(38,10)"


def exact_value(col: Column | str) -> Column:
    """The value as an exact decimal, NULL for NULL, NaN, infinite or oversized values."""
    return try_cast(as_column(col), EXACT_TYPE)


def unusable(col: Column | str) -> Column:
    """1 for a non-NULL value that has no exact decimal form (NaN, infinite, too big)."""
    c = as_column(col)
    return F.when(c.isNotNull() & exact_value(c).isNull(), F.lit(1))


def exact_sum_parts(col: Column | str, name: str) -> list[Column]:
    """Aggregate expressions for :func:`exact_total`: the decimal sum and a poison count."""
    c = as_column(col)
    return [F.sum(exact_value(c)).alias(f"{name}__sum"), F.count(unusable(c)).alias(f"{name}__bad")]


def exact_total(name: str, out_type: str = "decimal(10,1)", places: int = 1) -> Column:
    """Round the sum from :func:`exact_sum_parts` once and narrow it to ``out_type``."""
    total = F.round(F.col(f"{name}__sum"), places)
    return F.when(F.col(f"{name}__bad") == 0, try_cast(total, out_type)).alias(name)


def int_total(col: Column | str) -> Column:
    """INT sum, NULL when all values are NULL or the sum is outside INT."""
    return try_cast(F.sum(try_cast(as_column(col), "bigint")), "int")


def finite_decimal_sum(col: Column | str, out_type: str) -> Column:
    """Exact decimal sum of the finite values only (NaN and infinite ones skipped).

    NULL if a finite value is too large to be held exactly.
    """
    c = as_column(col)
    too_large = F.count(F.when(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), unusable(c)))
    return F.when(too_large == 0, try_cast(F.sum(exact_value(c)), out_type))
