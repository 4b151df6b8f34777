"""Reading the project's Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder, read lazily so filters and columns push down."""
    return spark.read.parquet(table_path(folder, name))
