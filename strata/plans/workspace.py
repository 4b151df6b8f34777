"""Isolated databases for one run of a job, in the cluster's shared storage."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

from strata.session import run_dir, run_suffix, shared_dir, use_utc
from strata.sources.tables import create_database


@dataclass(frozen=True)
class Workspace:
    """A database and a storage root that belong to one run."""

    database: str
    root: str

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


def open_workspace(spark: SparkSession, name: str, comment: str | None = None, env: str | None = None) -> Workspace:
    """The database and storage root of a run, with its files under the shared folder.

    Without ``env`` each run gets its own database, like a suffixed test
    database, so runs never collide.  With ``env`` the database is
    ``trips_<env>`` and its root is fixed, so every run of that environment
    refreshes the same tables.
    """
    use_utc(spark)
    if env:
        database = re.sub(r"\W", "_", f"trips_{env}")
        root = f"{shared_dir(spark)}/strata-env/{database}"
    else:
        root = run_dir(spark, name)
        database = re.sub(r"\W", "_", f"strata_{name}_{run_suffix()}")
    create_database(spark, database, comment or f"strata run of {name}", f"{root}/{database}.db")
    return Workspace(database, root)
