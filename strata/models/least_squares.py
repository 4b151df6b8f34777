"""The one-feature fare fit: TotalAmount = intercept + slope * TripDistance.

Ordinary least squares has a closed form from a few sums, so the fit is one
aggregation over train rows (``regr_slope`` and ``regr_intercept``).  The two
fitted numbers come back to the driver, like any model's coefficients, and enter
the scoring and the per-split R² aggregation as literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import trips
from strata.functions.parsing import is_finite
from strata.functions.splits import TRAIN
from strata.models.evaluate import r2_expr
from strata.models.pipelines import PREDICTION

X, Y = "TripDistance", trips.LABEL


def usable(rows: DataFrame) -> DataFrame:
    return rows.where(is_finite(X) & is_finite(Y))


def fit_line(labelled: DataFrame, split: str = "Split") -> tuple[float | None, float | None]:
    """(intercept, slope) fitted on train rows with finite values; None without rows."""
    train = usable(labelled.where(F.col(split) == F.lit(TRAIN)))
    row = train.agg(F.regr_intercept(Y, X).alias("intercept"), F.regr_slope(Y, X).alias("slope")).first()
    return row["intercept"], row["slope"]


def line(intercept: float | None, slope: float | None):
    return F.lit(intercept).cast("double") + F.lit(slope).cast("double") * F.col(X)


def r2_by_split(labelled: DataFrame, split: str = "Split") -> DataFrame:
    """Per split with usable rows: n, the train fit and its R²."""
    intercept, slope = fit_line(labelled, split)
    return usable(labelled).groupBy(split).agg(
        F.count(F.lit(1)).alias("n"),
        F.lit(intercept).cast("double").alias("intercept"),
        F.lit(slope).cast("double").alias("slope"),
        r2_expr(F.col(Y), line(intercept, slope)).alias("r2"),
    )


def score_line(labelled: DataFrame, split: str = "Split") -> DataFrame:
    """Every row with ``predictions = intercept + slope * TripDistance``."""
    intercept, slope = fit_line(labelled, split)
    return labelled.withColumn(PREDICTION, line(intercept, slope))
