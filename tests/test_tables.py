"""Table refreshes: failed writes leave old rows, new schemas replace old ones, properties survive."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.plans.workspace import open_workspace
from strata.sources.landing import LandingSchemaError, check_header, read_landing, write_landing_csv
from strata.sources.tables import finish_swap, refresh_managed_table, refresh_path_table, table_comment, table_properties


def test_failed_refresh_leaves_old_rows_readable(spark):
    ws = open_workspace(spark, "test_failed_refresh")
    name, root = ws.table("t"), ws.path("t")
    old = spark.createDataFrame([(i, f"r{i}") for i in range(20)], "k int, v string")
    refresh_path_table(spark, old, name, root, "a table", {"quality": "bronze"})
    doomed = spark.range(40).repartition(4).select(
        F.col("id").cast("int").alias("k"),
        F.when(F.spark_partition_id() == 2, F.raise_error(F.lit("stop"))).otherwise(F.lit("x")).alias("v"),
    )
    with pytest.raises(Exception):
        refresh_path_table(spark, doomed, name, root)
    assert sorted(spark.table(name).collect()) == sorted(old.collect())


def test_refresh_with_new_columns_replaces_schema_and_keeps_comment(spark):
    ws = open_workspace(spark, "test_schema_change")
    name, root = ws.table("t"), ws.path("t")
    refresh_path_table(spark, spark.createDataFrame([("a", "b")], "x string, y string"), name, root, "layer", {"quality": "bronze"})
    new = spark.createDataFrame([(1, 2.5)], "k int, amount double")
    refresh_path_table(spark, new, name, root)
    assert spark.table(name).schema.simpleString() == "struct<k:int,amount:double>"
    assert spark.table(name).collect() == new.collect()
    assert table_comment(spark, name) == "layer"
    assert table_properties(spark, name).get("quality") == "bronze"


@pytest.mark.parametrize("stop_at", ["CREATE TABLE", "RENAME TO `{db}`.`t__old`", "RENAME TO `{db}`.`t`"])
def test_schema_change_stopped_at_any_step_is_completed_by_the_next_refresh(spark, monkeypatch, stop_at):
    ws = open_workspace(spark, "test_stopped_swap")
    name, root = ws.table("t"), ws.path("t")
    refresh_path_table(spark, spark.createDataFrame([("a",)], "x string"), name, root, "layer", {"quality": "bronze"})
    new = spark.createDataFrame([(1, 2.5)], "k int, amount double")
    run, step = type(spark).sql, stop_at.format(db=ws.database)

    def stopping(session, text, *args, **kwargs):
        if step in text:
            raise InterruptedError(step)
        return run(session, text, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(type(spark), "sql", stopping)
        with pytest.raises(InterruptedError):
            refresh_path_table(spark, new, name, root)
    finish_swap(spark, name)
    assert spark.table(name).count() == 1
    refresh_path_table(spark, new, name, root)
    assert spark.table(name).collect() == new.collect()
    assert table_comment(spark, name) == "layer"
    assert table_properties(spark, name).get("quality") == "bronze"
    assert [t.name for t in spark.catalog.listTables(ws.database)] == ["t"]


def test_rerun_of_refresh_gives_same_rows(spark):
    ws = open_workspace(spark, "test_rerun")
    name, root = ws.table("t"), ws.path("t")
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, v string")
    refresh_path_table(spark, df, name, root)
    refresh_path_table(spark, df, name, root)
    assert sorted(spark.table(name).collect(), key=repr) == sorted(df.collect(), key=repr)


def test_managed_refresh_keeps_last_write_only(spark):
    ws = open_workspace(spark, "test_managed")
    name = ws.table("m")
    refresh_managed_table(spark.createDataFrame([(1,)], "a int"), name)
    refresh_managed_table(spark.createDataFrame([(2, "x"), (2, "x")], "a int, b string"), name)
    assert sorted(spark.table(name).collect()) == [(2, "x"), (2, "x")]


def test_header_check_rejects_missing_columns():
    with pytest.raises(LandingSchemaError):
        check_header(["_c0", "vendorID"])


def test_csv_round_trip_keeps_awkward_text(spark):
    # made-up landing values for the test: commas, quotes, spaces, empty text, NULL, a long value
    rows = [("1", 'a,"b"', " lead", "trail ", "", None, "x" * 440), ("2", "\\", "  ", "", None, "z", "y")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string, g string")
    path = write_landing_csv(df, open_workspace(spark, "test_csv").path("landing"))
    back = read_landing(spark, path, columns=df.columns)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_blank_first_header_cell_reads_as_c0(spark, scratch):
    import os

    folder = os.path.join(scratch, "blank-header")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "landing.csv"), "w") as fh:
        fh.write(",vendorID\n7,2\n")
    from strata.sources.landing import read_header

    assert read_header(spark, folder) == ["_c0", "vendorID"]
