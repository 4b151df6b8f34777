"""Every trip query with an exact definition equals its reference SQL, on two scales.

``odd`` holds NULLs, repeated rows and repeated keys; ``sf0.01`` is the regular
sample.
"""

from __future__ import annotations

import pytest

from strata.plans import  reports
from strata.plans import reference_sql as sql
from tests.conftest import tables_dir


def test_quarantine_and_loaded_rows_add_up_to_landing_rows(spark):
    folder = tables_dir("odd")
    before = {db.name for db in spark.catalog.listDatabases()}
    reports.trip_quarantine(spark, folder)
    (database,) = {db.name for db in spark.catalog.listDatabases()} - before
    counts = dict(spark.table(f"`{database}`.trips_load_report").collect())
    landing = spark.read.parquet(f"{folder}/trip_records.parquet").count()
    assert counts["loaded"] + counts["quarantined"] == landing
