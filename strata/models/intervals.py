"""Fare ranges around predictions, set by conformal calibration on held-back rows.

How far predictions are off depends on the fare: airport trips vary more than short
hops.  So calibration rows are grouped by their prediction, and each group gets the
residual quantiles that hold the wanted share of its rows.
"""

from __future__ import annotations

import math

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import trips
from strata.models.champion import load_model
from strata.models.pipelines import PREDICTION, plausible, score

COVERAGE = 0.9
MAX_GROUPS = 20
# Fewer rows would leave the outermost quantiles to single trips.
ROWS_PER_GROUP = 250
# Rank error of the quantile sketches: a thousandth of the rows.
RANK_ACCURACY = 1000

_RANGES = "ranges"
_MODEL = "model"


def residual_ranges(scored: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``begin, end, below, above`` for each of at most ``MAX_GROUPS`` groups of predictions.

    ``scored`` holds predictions and labels of rows that the model was not fitted on.
    The groups hold about equally many of them and cover all numbers.  The quantiles are
    moved outwards by one row, which makes the share hold for new rows and not only for
    these.  Without any row there is one group with a range of no width.
    """
    count = scored.count()
    groups = max(1, min(MAX_GROUPS, count // ROWS_PER_GROUP))
    shares = [i / groups for i in range(1, groups)]
    inner = scored.agg(F.percentile_approx(PREDICTION, shares, RANK_ACCURACY * groups)).first()[0] if shares else []
    edges = [-math.inf, *sorted(set(inner)), math.inf]
    bounds = scored.sparkSession.createDataFrame(list(zip(edges, edges[1:])), "begin double, end double")

    per_group = max(1, count // groups)
    outside = max(0.0, (1 - coverage) / 2 - 1 / per_group)
    residual = F.col(trips.LABEL) - F.col(PREDICTION)
    quantiles = F.percentile_approx(residual, [outside, 1 - outside], RANK_ACCURACY * groups).alias("quantiles")
    within = (F.col(PREDICTION) >= F.col("begin")) & (F.col(PREDICTION) < F.col("end"))
    found = scored.join(F.broadcast(bounds), within, "right").groupBy("begin", "end").agg(quantiles)
    zero = F.lit(0.0)
    below, above = F.coalesce(F.get("quantiles", F.lit(0)), zero), F.coalesce(F.get("quantiles", F.lit(1)), zero)
    return found.select("begin", "end", F.least(below, zero).alias("below"), F.greatest(above, zero).alias("above"))


def save_with_ranges(model: Transformer, held_back: DataFrame, path: str, coverage: float = COVERAGE) -> None:
    """Save the model under ``path`` together with ranges set on the plausible rows of ``held_back``."""
    model.write().save(f"{path}/{_MODEL}")
    scored = score(model, held_back.where(plausible())).select(PREDICTION, trips.LABEL).persist()
    try:
        residual_ranges(scored, coverage).coalesce(1).write.parquet(f"{path}/{_RANGES}")
    finally:
        scored.unpersist()


def score_with_ranges(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """``rows`` with ``predictions``, ``lower`` and ``upper`` from what :func:`save_with_ranges` stored."""
    ranges = F.broadcast(spark.read.parquet(f"{path}/{_RANGES}"))  # at most MAX_GROUPS rows
    scored = score(load_model(f"{path}/{_MODEL}"), rows)
    within = (F.col(PREDICTION) >= F.col("begin")) & (F.col(PREDICTION) < F.col("end"))
    bounds = (F.col(PREDICTION) + F.col("below")).alias("lower"), (F.col(PREDICTION) + F.col("above")).alias("upper")
    return scored.join(ranges, within, "left").select(*rows.columns, PREDICTION, *bounds)
