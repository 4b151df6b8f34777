"""Fare-model jobs over a folder of tables: features, splits, fits, search, promotion, scoring."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import trips
from strata.functions.splits import TEST, TRAIN, VALIDATE
from strata.models import least_squares
from strata.models.champion import head_to_head, load_model, newest_promoted, resolve, should_promote
from strata.models.evaluate import errors_by
from strata.models.intervals import save_with_ranges, score_with_ranges
from strata.models.pipelines import fit, score
from strata.models.search import best_run, cross_validate, runs_frame, search
from strata.operators.conform import SILVER_SOURCES, distinct_landing, to_silver
from strata.operators.features import feature_rows, with_hash_split, with_random_split
from strata.operators.zones import with_zone_history
from strata.plans.workspace import Workspace, open_workspace
from strata.session import run_suffix, use_utc
from strata.sources.files import read_table
from strata.sources.tables import refresh_managed_table, table_exists

# Time after which a training run starts no further candidate.
TRAINING_SECONDS = 15 * 60
BOOSTED_PARAMS = {"maxIter": 15, "maxDepth": 5, "seed": 42}
REGISTRY_SCHEMA = "version bigint, modelPath string, candidate string, r2 double, promoted boolean"


def features(spark: SparkSession, tables: str) -> DataFrame:
    """Feature rows of every landing row (silver with row id, all payment types)."""
    use_utc(spark)
    return feature_rows(to_silver(read_table(spark, tables, "trip_records"), with_id=True))


def split_features(spark: SparkSession, tables: str) -> DataFrame:
    """Feature rows labelled train / validate / test from a hash of the row id."""
    return with_hash_split(features(spark, tables))


def feature_table_build(spark: SparkSession, tables: str) -> DataFrame:
    """The stored feature table (managed, fully replaced), without a split column."""
    ws = open_workspace(spark, "feature_table_build")
    refresh_managed_table(features(spark, tables), ws.table("trip_features"))
    return spark.table(ws.table("trip_features"))


def point_in_time_zone_features(spark: SparkSession, tables: str) -> DataFrame:
    """The stored feature table with what was known of each trip's pick-up zone when it began."""
    ws = open_workspace(spark, "point_in_time_zone_features")
    trips_once = to_silver(distinct_landing(read_table(spark, tables, "trip_records"), [*SILVER_SOURCES, "puLocationId"]), with_id=True, keep=["puLocationId"])
    refresh_managed_table(with_zone_history(trips_once), ws.table("trip_zone_features"))
    return spark.table(ws.table("trip_zone_features"))


def trip_split_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Feature rows with a split label that does not depend on partitioning."""
    return split_features(spark, tables)


def seeded_random_split(spark: SparkSession, tables: str) -> DataFrame:
    """Feature rows with a split label from a seeded uniform draw per row."""
    return with_random_split(features(spark, tables))


def r2_by_split(spark: SparkSession, tables: str) -> DataFrame:
    """Least-squares fit of total on distance (train rows) and its R² on every split."""
    return least_squares.r2_by_split(split_features(spark, tables))


def linear_fare_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every feature row scored with the one-feature fit, stored as the prediction table."""
    ws = open_workspace(spark, "linear_fare_scores")
    scored = least_squares.score_line(split_features(spark, tables)).drop("Split")
    refresh_managed_table(scored, ws.table("trip_predictions"))
    return spark.table(ws.table("trip_predictions"))


def prediction_error_by_vendor(spark: SparkSession, tables: str) -> DataFrame:
    """Error of the one-feature fit per vendor and split."""
    scored = least_squares.score_line(split_features(spark, tables))
    return errors_by(scored, ["VendorId", "Split"])


def _fit_and_score_test(spark: SparkSession, tables: str, family: str, params: dict) -> DataFrame:
    """Fit on train rows, save, reload, and score every test row with the reloaded model."""
    ws = open_workspace(spark, f"{family}_fare_model")
    labelled = split_features(spark, tables)
    model = fit(labelled.where(F.col("Split") == F.lit("train")), family, params)
    path = ws.path("model")
    model.write().overwrite().save(path)
    test_rows = labelled.where(F.col("Split") == F.lit(TEST)).select(*trips.FEATURE_COLUMNS)
    return score(load_model(path), test_rows)


def linear_fare_model(spark: SparkSession, tables: str) -> DataFrame:
    """Linear regression (vendor as indicator columns) scored on the test rows."""
    return _fit_and_score_test(spark, tables, "linear_regression", {"regParam": 0.0})


def decision_tree_fare_model(spark: SparkSession, tables: str) -> DataFrame:
    """A single regression tree scored on the test rows."""
    return _fit_and_score_test(spark, tables, "decision_tree", {"maxDepth": 8, "seed": 42})


def random_forest_fare_model(spark: SparkSession, tables: str) -> DataFrame:
    """A random forest of regression trees scored on the test rows."""
    return _fit_and_score_test(spark, tables, "random_forest", {"numTrees": 20, "maxDepth": 8, "seed": 42})


def boosted_fare_model(spark: SparkSession, tables: str) -> DataFrame:
    """Gradient-boosted regression trees scored on the test rows."""
    return _fit_and_score_test(spark, tables, "gradient_boosted_trees", BOOSTED_PARAMS)


def fare_prediction_intervals(spark: SparkSession, tables: str) -> DataFrame:
    """Every test row with a predicted total and the range that holds the true one nine times in ten.

    The boosted model is fitted on train rows and its ranges are set on validate rows.
    """
    ws = open_workspace(spark, "fare_prediction_intervals")
    labelled = split_features(spark, tables)
    model = fit(labelled.where(F.col("Split") == F.lit(TRAIN)), "gradient_boosted_trees", BOOSTED_PARAMS)
    save_with_ranges(model, labelled.where(F.col("Split") == F.lit(VALIDATE)), ws.path("ranged_model"))
    test_rows = labelled.where(F.col("Split") == F.lit(TEST)).select(*trips.FEATURE_COLUMNS)
    return score_with_ranges(spark, ws.path("ranged_model"), test_rows)


def model_search(spark: SparkSession, tables: str) -> DataFrame:
    """Every candidate of the default grid with its validate and test R², recorded in a runs table."""
    ws = open_workspace(spark, "model_search")
    runs = search(split_features(spark, tables), ws.path("models"))
    refresh_managed_table(runs_frame(spark, runs), ws.table("search_runs"))
    return spark.table(ws.table("search_runs")).drop("modelPath")


def budgeted_model_search(spark: SparkSession, tables: str, budget_seconds: float = 15 * 60) -> DataFrame:
    """The search stopped at a time budget checked between candidates, with elapsed time."""
    ws = open_workspace(spark, "budgeted_model_search")
    start = time.monotonic()
    runs = search(split_features(spark, tables), ws.path("models"), budget_seconds=budget_seconds)
    elapsed = time.monotonic() - start
    return runs_frame(spark, runs).drop("modelPath").withColumn("budgetSeconds", F.lit(float(budget_seconds))).withColumn(
        "searchSeconds", F.lit(round(elapsed, 3))
    )


def cross_validated_search(spark: SparkSession, tables: str) -> DataFrame:
    """3-fold cross-validation of tree depths on train rows; the best depth is chosen."""
    rows, _ = cross_validate(split_features(spark, tables))
    return spark.createDataFrame(rows, "candidate string, params string, cvR2 double, chosen boolean")


# ---------------------------------------------------------------------------
# Registry-backed jobs.  ``model_root`` is the store that relative model paths of
# the registry resolve against.


def registry_table(spark: SparkSession, ws: Workspace, versions: DataFrame) -> str:
    """The workspace's registry table; on first use it is seeded with the given registry rows."""
    name = ws.table("model_registry")
    if not table_exists(spark, name):
        refresh_managed_table(versions, name)
    return name


def champion_rescore(spark: SparkSession, tables: str, model_root: str) -> DataFrame:
    """Challenger from a model search against the registry champion, scored on the same test rows.

    Raises :class:`strata.models.champion.ChampionUnavailable` when the champion
    cannot be loaded; records the decision in the registry table.
    """
    ws = open_workspace(spark, "champion_rescore")
    labelled = split_features(spark, tables)
    versions = read_table(spark, tables, "model_versions")
    runs = search(labelled, ws.path("models"))
    best = best_run(runs)
    if best is None:
        raise RuntimeError("no candidate finished")
    champion_row = newest_promoted(versions)
    champion = load_model(resolve(model_root, champion_row["modelPath"])) if champion_row else None
    test_rows = labelled.where(F.col("Split") == F.lit(TEST))
    challenger_r2, champion_r2 = head_to_head(load_model(best.modelPath), champion, test_rows)
    promoted = should_promote(challenger_r2, champion_r2)
    registry = registry_table(spark, ws, versions)
    _append_registry(spark, registry, best.modelPath, best.candidate, challenger_r2, promoted)
    return spark.createDataFrame([(challenger_r2, champion_r2, promoted)], "challengerR2 double, championR2 double, promoted boolean")


def _append_registry(spark: SparkSession, registry: str, path: str, candidate: str, r2, promoted: bool) -> DataFrame:
    current = spark.table(registry)
    version = (current.agg(F.max("version")).first()[0] or 0) + 1
    row = spark.createDataFrame([(version, path, candidate, r2, promoted)], REGISTRY_SCHEMA)
    full = row.select(
        "version",
        F.lit(None).cast("bigint").alias("runId"),
        "candidate",
        "modelPath",
        "r2",
        "promoted",
        F.current_timestamp().alias("registeredAt"),
        F.lit(f"challenger {candidate}").alias("description"),
    )
    full.select(*current.columns).write.insertInto(registry)
    return row


def train_and_promote(spark: SparkSession, tables: str, env: str | None = None) -> DataFrame:
    """Features, split, search, best run, champion comparison and one appended registry row.

    With ``env`` the feature table, the models and the registry last: the next run
    competes with the champion promoted here, and :func:`prediction_table` scores with it.
    """
    ws = open_workspace(spark, "train_and_promote", env=env)
    refresh_managed_table(features(spark, tables), ws.table("trip_features"))
    labelled = with_hash_split(spark.table(ws.table("trip_features")))
    registry = registry_table(spark, ws, read_table(spark, tables, "model_versions"))
    runs = search(labelled, ws.path(f"models/{run_suffix()}"), budget_seconds=TRAINING_SECONDS)
    best = best_run(runs)
    if best is None:
        raise RuntimeError("no candidate finished")
    champion_row = newest_promoted(spark.table(registry))
    promoted = should_promote(best.testR2, champion_row["r2"] if champion_row else None)
    return _append_registry(spark, registry, best.modelPath, best.candidate, best.testR2, promoted)


def prediction_table(spark: SparkSession, tables: str, model_root: str | None = None, env: str | None = None) -> DataFrame:
    """The registry champion scores every row of the feature table; stored as the managed prediction table.

    With ``env`` the registry and the feature table are those that the environment's
    last training run stored.  Where there is no feature table yet, it is built first.
    """
    ws = open_workspace(spark, "prediction_table", env=env)
    champion_row = newest_promoted(spark.table(registry_table(spark, ws, read_table(spark, tables, "model_versions"))))
    if champion_row is None:
        raise RuntimeError("the registry has no champion")
    model = load_model(resolve(model_root or ws.root, champion_row["modelPath"]))
    stored = ws.table("trip_features")
    if not table_exists(spark, stored):
        refresh_managed_table(features(spark, tables), stored)
    refresh_managed_table(score(model, spark.table(stored)), ws.table("trip_predictions"))
    return spark.table(ws.table("trip_predictions"))
