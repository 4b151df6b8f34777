"""Databases and layer tables: provisioning and full refreshes.

A *path table* is an external table whose rows live in a version folder under the
table's root.  A refresh writes the new rows to a fresh version folder and only
then points the table at it, so readers see either the old rows or the new ones,
never a partial write, and a failed refresh leaves the old rows in place.  Version
folders are never removed here; a retention job may clean them up.

A *managed table* is replaced by name with ``saveAsTable``.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def quote_text(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ddl_columns(schema: T.StructType) -> str:
    """``name type, ...`` for CREATE TABLE."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_database(
    spark: SparkSession, database: str, comment: str, location: str | None = None, catalog: str | None = None
) -> None:
    """CREATE DATABASE IF NOT EXISTS with a comment and an optional location, in ``catalog`` if given."""
    if catalog:
        spark.catalog.setCurrentCatalog(catalog)
    sql = f"CREATE DATABASE IF NOT EXISTS `{database}` COMMENT {quote_text(comment)}"
    if location:
        sql += f" LOCATION {quote_text(location)}"
    spark.sql(sql)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def new_version_path(root: str) -> str:
    return f"{root.rstrip('/')}/v-{uuid.uuid4().hex}"


def create_path_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    root: str,
    comment: str | None = None,
    properties: Mapping[str, str] | None = None,
    fmt: str = "parquet",
    location: str | None = None,
) -> None:
    """CREATE TABLE IF NOT EXISTS: an empty, typed table in a version folder of ``root``."""
    sql = f"CREATE TABLE IF NOT EXISTS {name} ({ddl_columns(schema)}) USING {fmt}"
    if comment:
        sql += f" COMMENT {quote_text(comment)}"
    if properties:
        props = ", ".join(f"{quote_text(k)} = {quote_text(v)}" for k, v in properties.items())
        sql += f" TBLPROPERTIES ({props})"
    sql += f" LOCATION {quote_text(location or new_version_path(root))}"
    spark.sql(sql)


def table_comment(spark: SparkSession, name: str) -> str | None:
    return spark.catalog.getTable(name).description


# properties that Spark sets itself and rejects in TBLPROPERTIES
RESERVED_PROPERTIES = {"owner", "provider", "location", "comment", "external", "is_managed_location", "collation"}


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """User properties of a table (reserved keys and catalog bookkeeping left out)."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
    return {
        r["key"]: r["value"]
        for r in rows
        if r["key"] not in RESERVED_PROPERTIES and not r["key"].startswith(("transient_", "spark.sql.", "option."))
    }


def set_properties(spark: SparkSession, name: str, properties: Mapping[str, str]) -> None:
    props = ", ".join(f"{quote_text(k)} = {quote_text(v)}" for k, v in properties.items())
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({props})")


def _same_columns(a: T.StructType, b: T.StructType) -> bool:
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


def _beside(name: str, suffix: str) -> str:
    """The name of a helper table in the same database."""
    return f"{name[:-1]}__{suffix}`" if name.endswith("`") else f"{name}__{suffix}"


def finish_swap(spark: SparkSession, name: str) -> None:
    """Complete a change of schema that stopped half-way; the table then has the new rows.

    Only catalog entries change: both are external tables, whose files stay.
    """
    new, old = _beside(name, "new"), _beside(name, "old")
    if not table_exists(spark, name) and table_exists(spark, new):
        spark.sql(f"ALTER TABLE {new} RENAME TO {name}")
    for leftover in (new, old):
        spark.sql(f"DROP TABLE IF EXISTS {leftover}")


def refresh_path_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    root: str,
    comment: str | None = None,
    properties: Mapping[str, str] | None = None,
    fmt: str = "parquet",
) -> str:
    """Replace a path table's rows and schema; returns the new version folder.

    1. ``df`` is written to a new version folder; a failure here leaves the table
       pointing at its old, complete rows.
    2. Same columns: the table's location moves to the new folder.
       New columns: a second table is declared over the new folder, with the
       comment and properties of the first, and then takes its name.  If that
       stops half-way, the next refresh completes it first (one writer assumed).
    """
    finish_swap(spark, name)
    path = new_version_path(root)
    df.write.format(fmt).mode("errorifexists").save(path)
    new_schema = df.schema
    if not table_exists(spark, name):
        create_path_table(spark, name, new_schema, root, comment, properties, fmt, location=path)
        return path
    old = spark.table(name).schema
    if _same_columns(old, new_schema):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {quote_text(path)}")
        if properties:
            set_properties(spark, name, properties)
    else:
        kept_comment = table_comment(spark, name) if comment is None else comment
        kept_props = {**table_properties(spark, name), **(properties or {})}
        new, replaced = _beside(name, "new"), _beside(name, "old")
        create_path_table(spark, new, new_schema, root, kept_comment, kept_props, fmt, location=path)
        spark.sql(f"ALTER TABLE {name} RENAME TO {replaced}")
        finish_swap(spark, name)
    spark.catalog.refreshTable(name)
    return path


def refresh_managed_table(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Create or fully replace a managed table by name (rows and schema)."""
    df.write.format(fmt).mode("overwrite").option("overwriteSchema", "true").saveAsTable(name)


def row_count(spark: SparkSession, name: str) -> int:
    """Rows of a stored table."""
    return spark.table(name).count()
