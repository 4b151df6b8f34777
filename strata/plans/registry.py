"""Reports over the model search records and the model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import registry
from strata.session import use_utc
from strata.sources.files import read_table


def _runs(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables, "model_runs")


def _versions(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables, "model_versions")


def best_run_selection(spark: SparkSession, tables: str) -> DataFrame:
    """The challenger: best finished trial of the newest search."""
    return registry.best_run_of_newest(_runs(spark, tables))


def champion_gate(spark: SparkSession, tables: str) -> DataFrame:
    """Whether the newest search's best run replaces the current champion."""
    return registry.champion_gate(_runs(spark, tables), _versions(spark, tables))


def champion_history(spark: SparkSession, tables: str) -> DataFrame:
    """The champion after each registration."""
    return registry.champion_history(_versions(spark, tables))


def experiment_leaderboard(spark: SparkSession, tables: str) -> DataFrame:
    """Finished trials of every search ranked by test R²."""
    return registry.experiment_leaderboard(_runs(spark, tables))


def champion_at_landing(spark: SparkSession, tables: str) -> DataFrame:
    """For every delivered row, the fare model that was champion when it landed."""
    deliveries = read_table(spark, tables, "trip_deliveries").select("_c0", "landedAt", "fileName")
    return registry.champion_at(deliveries, _versions(spark, tables))
