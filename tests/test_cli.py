"""The command line runs a job over a tables folder and writes its rows."""

from __future__ import annotations

import os

from strata import cli
from tests.conftest import tables_dir


def test_main_writes_the_rows_of_a_job(spark, scratch):
    out = os.path.join(scratch, "cli-vendor-totals")
    assert cli.main(["vendor_totals", "--tables", tables_dir("odd"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == cli.jobs()["vendor_totals"](spark, tables_dir("odd")).count()
