"""Laws of the delivery merges: reruns change nothing and batch order does not matter."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from strata.plans.deliveries import append_files, bronze_rows, bronze_with_deliveries
from strata.plans.workspace import open_workspace
from strata.sources.files import read_table
from tests.compare import normalize
from tests.conftest import tables_dir


def _inputs(spark):
    folder = tables_dir("odd")
    return read_table(spark, folder, "trip_records"), read_table(spark, folder, "trip_deliveries")


def test_appending_loaded_files_again_adds_nothing(spark):
    extract, deliveries = _inputs(spark)
    ws = open_workspace(spark, "append_twice")
    table = bronze_with_deliveries(spark, ws)
    append_files(spark, table, extract, batch="extract")
    append_files(spark, table, deliveries)
    count = bronze_rows(spark, table).count()
    append_files(spark, table, deliveries)
    assert bronze_rows(spark, table).count() == count == extract.count() + deliveries.count()


def _corrected(rows, pickup: str, landed: str):
    """The rows as a later delivery that moves every trip to another pick-up."""
    moved = rows.withColumn("tpepPickupDateTime", F.lit(pickup)).withColumn("landedAt", F.lit(landed).cast("timestamp"))
    return moved.withColumn("fileName", F.lit("landing/correction.csv"))
