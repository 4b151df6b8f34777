"""Bronze to silver: typed projections of landing rows.

Silver keeps every bronze row (no de-duplication and no range checks), so the
silver row count always equals the bronze row count.  The whole conversion is one
``select`` of built-in expressions: a narrow, shuffle-free map over the scan that
reads only the columns it needs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import trips
from strata.functions import content_digest
from strata.functions.decode import decode
from strata.functions.parsing import (
    parse_double,
    parse_timestamp,
    parse_timestamp_any,
    parse_truncated_int,
)

TIME_COLUMNS = ["tpepPickupDateTime", "tpepDropoffDateTime"]

# The landing columns that silver with row id is made of.
SILVER_SOURCES = ["_c0", "vendorID", *TIME_COLUMNS, "passengerCount", "tripDistance", "paymentType", "tipAmount", "totalAmount"]


def distinct_landing(bronze: DataFrame, columns: Sequence[Column | str] = SILVER_SOURCES) -> DataFrame:
    """``columns`` of every different landing row; copies agree in all columns, not only in these.

    A digest stands for the whole row, so that the other columns are not shuffled.
    """
    return bronze.select(*columns, *content_digest(bronze.columns)).distinct().drop("digest0", "digest1")


def silver_columns(
    time_parser=parse_timestamp,
    payment_labels: Mapping[str, str] = trips.PAYMENT_LABELS,
    default_label: str = trips.UNDEFINED_LABEL,
) -> list[Column]:
    """The 8 typed silver columns as expressions over the bronze columns."""
    return [
        F.col("vendorID").alias("vendorID"),
        time_parser("tpepPickupDateTime").alias("tpepPickupDateTime"),
        time_parser("tpepDropoffDateTime").alias("tpepDropoffDateTime"),
        parse_truncated_int("passengerCount").alias("passengerCount"),
        parse_double("tripDistance").alias("tripDistance"),
        decode("paymentType", payment_labels, default_label).alias("paymentType"),
        parse_double("tipAmount").alias("tipAmount"),
        parse_double("totalAmount").alias("totalAmount"),
    ]


def to_silver(bronze: DataFrame, with_id: bool = False, time_parser=parse_timestamp, keep=()) -> DataFrame:
    """Typed silver rows, optionally preceded by the landing row id as ``Id``.

    ``Id`` is ``_c0`` unchanged; it is not checked for uniqueness.  ``keep``
    columns of the input ride along at the end.
    """
    cols = silver_columns(time_parser)
    if with_id:
        cols = [F.col("_c0").alias("Id")] + cols
    return bronze.select(*cols, *keep)


def to_silver_us_times(bronze: DataFrame, with_id: bool = False) -> DataFrame:
    """Silver that also reads ``M/d/yyyy h:mm:ss a`` pick-up and drop-off text."""
    return to_silver(bronze, with_id=with_id, time_parser=parse_timestamp_any)


def card_trips(silver: DataFrame, label: str = trips.CARD_LABEL) -> DataFrame:
    """Silver rows paid by card: the only rows that gold totals."""
    return silver.where(F.col("paymentType") == F.lit(label))


# Columns a row must parse to be loadable, in the order a reason is reported.
QUARANTINE_CHECKS = [
    ("tpepPickupDateTime", "time"),
    ("passengerCount", "int"),
    ("tripDistance", "double"),
    ("tipAmount", "double"),
    ("totalAmount", "double"),
]


def _failure(column: str, kind: str) -> Column:
    raw = F.col(column)
    if kind == "time":
        return parse_timestamp(raw).isNull()
    parsed = parse_truncated_int(raw) if kind == "int" else parse_double(raw)
    return raw.isNotNull() & parsed.isNull()


def quarantine_reason(checks=QUARANTINE_CHECKS) -> Column:
    """Name of the first column that fails to parse, NULL for a loadable row.

    A row fails when its pick-up time does not parse, or when a measure has text
    that does not parse.
    """
    expr = None
    for column, kind in checks:
        cond = _failure(column, kind)
        expr = F.when(cond, F.lit(column)) if expr is None else expr.when(cond, F.lit(column))
    return expr


def split_quarantine(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable rows as silver with Id, quarantine rows with ``_c0, reason, raw_value``).

    Each landing row lands in exactly one of the two outputs.
    """
    tagged = bronze.withColumn("reason", quarantine_reason())
    good = to_silver(tagged.where(F.col("reason").isNull()), with_id=True)
    raw_value = None
    for column, _ in QUARANTINE_CHECKS:
        pick = F.when(F.col("reason") == F.lit(column), F.col(column))
        raw_value = pick if raw_value is None else raw_value.when(F.col("reason") == F.lit(column), F.col(column))
    bad = tagged.where(F.col("reason").isNotNull()).select("_c0", "reason", raw_value.alias("raw_value"))
    return good, bad
