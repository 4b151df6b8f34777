"""Later landing files: appends to bronze, merges into silver and incremental gold.

**Bronze appends.**  Bronze carries the delivery columns ``landedAt`` and
``fileName`` and is partitioned by load batch.  Files already in bronze are
skipped, so a rerun adds nothing; a batch becomes visible only when Spark
commits its write job, so a failed append leaves no rows behind.

**Merges** into silver and gold are those of :mod:`strata.plans.trip_store`.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import trips
from strata.operators.versions import as_of, gold_restatements, version_history
from strata.plans.trip_store import TripStore
from strata.plans.workspace import Workspace, open_workspace
from strata.session import use_utc
from strata.sources.files import read_table
from strata.sources.tables import quote_text


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


@contextmanager
def _dynamic_overwrite(spark: SparkSession) -> Iterator[None]:
    """Overwrites inside replace only the partitions that they write; the caller's setting comes back after."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(key, before)


# ---------------------------------------------------------------------------
# Bronze with deliveries


def bronze_with_deliveries(spark: SparkSession, ws: Workspace, name: str = "trips_bronze") -> str:
    """Create the bronze table with delivery columns, partitioned by load batch."""
    table = ws.table(name)
    cols = ", ".join(f"`{c}` string" for c in trips.RAW_COLUMNS)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({cols}, landedAt timestamp, fileName string, load_batch string) "
        f"USING parquet PARTITIONED BY (load_batch) COMMENT {quote_text(trips.TABLE_COMMENTS['bronze'])} "
        f"LOCATION {quote_text(ws.path(name))}"
    )
    return table


def append_files(spark: SparkSession, table: str, rows: DataFrame, batch: str | None = None) -> None:
    """Append the rows of files not yet in bronze; rows of loaded files are skipped.

    The set of loaded files is read from bronze itself (one column, partition
    pruned files), so the ledger can never disagree with the data.
    """
    loaded = spark.table(table).where(F.col("fileName").isNotNull()).select("fileName").distinct()
    fresh = rows.join(loaded, "fileName", "left_anti") if "fileName" in rows.columns else rows
    landed = F.col("landedAt") if "landedAt" in rows.columns else F.lit(None).cast("timestamp")
    file_name = F.col("fileName") if "fileName" in rows.columns else F.lit(None).cast("string")
    out = fresh.select(
        *trips.RAW_COLUMNS,
        landed.alias("landedAt"),
        file_name.alias("fileName"),
        F.lit(batch or uuid.uuid4().hex).alias("load_batch"),
    )
    with _dynamic_overwrite(spark):
        out.write.insertInto(table, overwrite=True)


def bronze_rows(spark: SparkSession, table: str) -> DataFrame:
    """Bronze rows without the load batch."""
    return spark.table(table).select(*trips.RAW_COLUMNS, "landedAt", "fileName")


# ---------------------------------------------------------------------------
# Jobs over a folder of tables


def _tables(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_table(spark, tables, "trip_records"), read_table(spark, tables, "trip_deliveries")


def bronze_append_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    """Bronze after the extract and every delivered file are appended once each."""
    extract, deliveries = _tables(spark, tables)
    ws = open_workspace(spark, "bronze_append_deliveries")
    table = bronze_with_deliveries(spark, ws)
    append_files(spark, table, extract, batch="extract")
    append_files(spark, table, deliveries)
    append_files(spark, table, deliveries)
    return bronze_rows(spark, table)


def _merged_store(spark: SparkSession, tables: str, name: str, grains: tuple[str, ...]) -> TripStore:
    extract, deliveries = _tables(spark, tables)
    store = TripStore(spark, open_workspace(spark, name), grains)
    store.load_extract(extract)
    store.merge(deliveries)
    return store


def silver_upsert_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    """Current silver with row id after merging all deliveries."""
    return _merged_store(spark, tables, "silver_upsert_deliveries", ()).silver_rows()


def gold_daily_after_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Daily gold kept up to date through the merge of all deliveries."""
    return _merged_store(spark, tables, "gold_daily_after_upsert", ("day",)).gold_rows("day")


def gold_hourly_after_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly gold kept up to date through the merge of all deliveries."""
    return _merged_store(spark, tables, "gold_hourly_after_upsert", ("hour",)).gold_rows("hour")


def gold_monthly_after_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly gold kept up to date through the merge of all deliveries."""
    return _merged_store(spark, tables, "gold_monthly_after_upsert", ("month",)).gold_rows("month")


AS_OF_CUTOFF = "2024-02-15 00:00:00"


def silver_as_of(spark: SparkSession, tables: str, cutoff: str = AS_OF_CUTOFF) -> DataFrame:
    """Silver with row id as it stood at a past landing time (UTC)."""
    extract, deliveries = _tables(spark, tables)
    return as_of(extract, deliveries, cutoff)


def trip_version_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every version of each trip with the time span in which it was current."""
    return version_history(*_tables(spark, tables))


def gold_restatement_log(spark: SparkSession, tables: str) -> DataFrame:
    """The daily totals that each landing date's deliveries changed, before and after."""
    return gold_restatements(*_tables(spark, tables))
