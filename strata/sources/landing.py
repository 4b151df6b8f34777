"""Landing files: headed, comma-separated text with every column read as a string.

Reading binds columns by header name, never by position, so a reordered file
still loads correctly and a missing column fails before anything is written.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import trips

# Writer and reader settings that keep every text unchanged: RFC 4180 quoting
# (a quote is escaped by doubling it) and white space kept.  The writer puts
# nothing for NULL and "" for empty text.  The reader maps an unquoted empty cell
# to NULL through a NUL-character null marker, so a quoted "" stays empty text
# instead of collapsing into NULL.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "inferSchema": "false", "mode": "PERMISSIVE"}


class LandingSchemaError(ValueError):
    """The landing header lacks columns of the source schema."""


def read_header(spark: SparkSession, path: str, fmt: str = "csv") -> list[str]:
    """Column names of a landing file.  A blank first CSV header cell reads as ``_c0``.

    Spark reads only the first line of one file to build the header.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**READ_OPTIONS)
    return list(reader.load(path).columns)


def header_report(spark: SparkSession, header: Sequence[str], expected: Sequence[str] = trips.RAW_COLUMNS) -> DataFrame:
    """One row per expected column: position 1..n, present, position_in_file."""
    found = {name: i + 1 for i, name in reversed(list(enumerate(header)))}
    rows = [(name, i + 1, name in found, found.get(name)) for i, name in enumerate(expected)]
    schema = "column_name string, position int, present boolean, position_in_file int"
    return spark.createDataFrame(rows, schema)


def check_header(header: Sequence[str], expected: Sequence[str] = trips.RAW_COLUMNS) -> None:
    """Raise :class:`LandingSchemaError` when an expected column is missing."""
    missing = [name for name in expected if name not in set(header)]
    if missing:
        raise LandingSchemaError(f"landing file lacks columns {missing}")


def read_landing(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = trips.RAW_COLUMNS,
    fmt: str = "csv",
) -> DataFrame:
    """Landing rows as text, the expected columns in source order.

    Every file of a CSV folder is read by its own header, and all headers are checked
    before any row is read; extra columns are dropped.  No type inference, trimming or
    case change takes place.
    """
    if fmt == "csv":
        return _read_csv_files(spark, path, columns)
    df = spark.read.format(fmt).load(path)
    check_header(df.columns, columns)
    return _as_text(df, columns)


def _read_csv_files(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """One scan per distinct header, since Spark binds all files of a scan by one header."""
    whole = spark.read.options(**READ_OPTIONS).csv(path)
    files = [unquote(f) for f in whole.inputFiles()]
    with ThreadPoolExecutor(16) as pool:  # each reads the first line of one file
        headers = list(pool.map(lambda f: tuple(read_header(spark, f)), files))
    for header in set(headers):
        check_header(header, columns)
    if len(set(headers)) < 2:
        check_header(whole.columns, columns)
        return _as_text(whole, columns)
    groups = [[f for f, own in zip(files, headers, strict=True) if own == header] for header in dict.fromkeys(headers)]
    return reduce(DataFrame.union, [_as_text(spark.read.options(**READ_OPTIONS).csv(group), columns) for group in groups])


def _as_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(f"`{name}`").cast(T.StringType()).alias(name) for name in columns])


def write_landing_csv(df: DataFrame, path: str) -> str:
    """Write rows as headed CSV files that :func:`read_landing` reads back unchanged."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path
