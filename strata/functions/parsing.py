"""Text-to-type parsing rules for landing values.

Every rule is a single Column expression of built-in functions, so it runs inside
whole-stage code generation.  Each rule first matches the whole text (outer white
space allowed) with one regular expression; text that does not match becomes NULL
instead of whatever a lenient cast would make of it.  The results do not depend
on the session's ANSI setting because only ``try_`` casts are used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions import as_column, try_cast

ISO_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
US_TIME_FORMAT = "M/d/yyyy h:mm:ss a"

_ISO_TIME_TEXT = r"^\s*(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\s*$"
_US_TIME_TEXT = r"^\s*(\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} [AaPp][Mm])\s*$"
# optional sign, then digits with an optional fraction, or a bare fraction
_TRUNCATED_INT_TEXT = r"^\s*([+-]?)(?=[.]?\d)(\d*)(?:[.]\d*)?\s*$"
_SIGNED_DIGITS = r"^[+-]?\d+$"
_DOUBLE_TEXT = r"^\s*([+-]?(?:\d+(?:[.]\d*)?|[.]\d+)(?:[eE][+-]?\d+)?|NaN)\s*$"


def parse_timestamp(col: Column | str, fmt: str = ISO_TIME_FORMAT) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a timestamp in the session zone; other text NULL.

    Impossible dates such as ``2024-02-30`` or ``0000-00-00`` give NULL.
    """
    text = F.regexp_extract(as_column(col), _ISO_TIME_TEXT, 1)
    return F.try_to_timestamp(text, F.lit(fmt))


def parse_us_timestamp(col: Column | str) -> Column:
    """``M/d/yyyy h:mm:ss a`` text (12-hour clock, AM or PM in any case) as a timestamp."""
    text = F.upper(F.regexp_extract(as_column(col), _US_TIME_TEXT, 1))
    return F.try_to_timestamp(text, F.lit(US_TIME_FORMAT))


def parse_timestamp_any(col: Column | str) -> Column:
    """ISO text first, then month/day/year text with a 12-hour clock."""
    return F.coalesce(parse_timestamp(col), parse_us_timestamp(col))


def parse_truncated_int(col: Column | str) -> Column:
    """Sign, digits and an optional fraction, truncated toward zero, as INT.

    ``'1.9'`` is 1, ``'-1.9'`` is -1, ``'.5'`` is 0; ``'1e2'``, ``'abc'``, ``''`` and
    values outside INT are NULL.
    """
    c = as_column(col)
    whole = F.regexp_replace(c, _TRUNCATED_INT_TEXT, "$10$2")
    return F.when(whole.rlike(_SIGNED_DIGITS), try_cast(whole, "int"))


def parse_double(col: Column | str) -> Column:
    """Decimal or exponent text as DOUBLE; ``'NaN'`` is NaN; other text NULL."""
    text = F.regexp_extract(as_column(col), _DOUBLE_TEXT, 1)
    return try_cast(text, "double")


def is_finite(col: Column | str) -> Column:
    """True for a number that is neither NULL, NaN nor infinite."""
    c = as_column(col)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
