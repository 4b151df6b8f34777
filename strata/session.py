"""Session settings and shared storage locations used by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(master: str = "local[*]", app_name: str = "strata", **conf: str) -> SparkSession:
    """A session with the settings the jobs expect: UTC time, AQE and no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Times in the landing data carry no zone and are read as UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and checkpoints.

    This is ``spark.checkpoint.dir`` when the cluster names one, otherwise the
    SQL warehouse.  Both are shared storage on a cluster, never a machine-local
    temporary folder.
    """
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint:
        return checkpoint.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under :func:`shared_dir` for one run of a job."""
    return f"{shared_dir(spark)}/strata-runs/{name}-{uuid.uuid4().hex[:12]}"


def run_suffix() -> str:
    """A short unique suffix for database names of isolated runs."""
    return uuid.uuid4().hex[:10]
