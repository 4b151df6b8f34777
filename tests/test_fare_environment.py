"""Training and prediction in one environment share its registry, models and feature table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from strata.plans import fare_models
from strata.plans.workspace import open_workspace
from tests.conftest import tables_dir


def test_predictions_use_the_model_that_training_promoted(spark, scratch, monkeypatch):
    grid = [("linear_regression", {"regParam": 0.0}), ("decision_tree", {"maxDepth": 4, "seed": 1})]
    search = fare_models.search
    monkeypatch.setattr(fare_models, "search", lambda rows, root, **options: search(rows, root, grid, **options))

    # The environment starts with an empty registry.
    source, tables = tables_dir("sf0.001"), os.path.join(scratch, f"tables-{uuid.uuid4().hex}")
    spark.read.parquet(f"{source}/trip_records.parquet").write.parquet(f"{tables}/trip_records.parquet")
    spark.read.parquet(f"{source}/model_versions.parquet").limit(0).write.parquet(f"{tables}/model_versions.parquet")
    env = f"test_{uuid.uuid4().hex[:8]}"

    first = fare_models.train_and_promote(spark, tables, env=env).first()
    assert (first.version, first.promoted) == (1, True)
    predicted = fare_models.prediction_table(spark, tables, env=env)
    ws = open_workspace(spark, "check", env=env)
    stored = spark.table(ws.table("trip_features"))
    assert predicted.count() == stored.count() > 0
    expected = fare_models.score(fare_models.load_model(first.modelPath), stored)
    assert predicted.exceptAll(expected).isEmpty()

    # The second run meets the first one's model: equal rows give an equal score, which is enough.
    second = fare_models.train_and_promote(spark, tables, env=env).first()
    assert (second.version, second.promoted, second.r2) == (2, True, first.r2)
    assert second.modelPath != first.modelPath
    registry = spark.table(ws.table("model_registry"))
    assert registry.where(F.col("promoted")).count() == 2

    # A champion with a perfect score stays.
    best = registry.limit(1).select(*[F.lit(3).cast("int").alias(c) if c == "version" else F.lit(1.0).alias(c) if c == "r2" else F.current_timestamp().alias(c) if c == "registeredAt" else c for c in registry.columns])
    best.select(*[F.col(f.name).cast(f.dataType) for f in registry.schema]).write.insertInto(ws.table("model_registry"))
    assert fare_models.train_and_promote(spark, tables, env=env).first().promoted is False
