"""Fare ranges hold nine in ten true totals, for cheap and dear trips alike, and every row gets one."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from strata.models.intervals import residual_ranges
from strata.plans import fare_models
from tests.conftest import tables_dir

PLAUSIBLE = "TripDistance > 0 AND TripDistance <= 100 AND TotalAmount > 0 AND TotalAmount < 1000"


def test_ranges_of_test_trips(spark):
    folder = tables_dir("sf0.1")
    found = fare_models.fare_prediction_intervals(spark, folder).cache()
    assert found.count() == fare_models.split_features(spark, folder).where("Split = 'test'").count()
    assert found.where("lower <= predictions AND predictions <= upper AND abs(lower) < 1e9 AND abs(upper) < 1e9").count() == found.count()
    usual = found.where(PLAUSIBLE).withColumn("held", F.expr("lower <= TotalAmount AND TotalAmount <= upper").cast("int"))
    error = F.sqrt(F.avg(F.pow(F.col("TotalAmount") - F.col("predictions"), 2)))
    n, share, far, width, rmse, spread = usual.agg(
        F.count("*"), F.avg("held"), F.avg(F.when(F.col("TripDistance") > 5, F.col("held"))), F.avg(F.expr("upper - lower")), error, F.stddev("TotalAmount")
    ).first()
    assert n >= 2500 and 0.88 <= share <= 0.92 and far >= 0.85
    assert width <= 4 * rmse and 1 - (rmse / spread) ** 2 >= 0.4


@pytest.mark.parametrize("rows", [0, 1, 40, 3000])
def test_ranges_cover_all_numbers_at_every_size(spark, rows):
    draw = random.Random(rows)
    made = [(float(p), p + draw.gauss(0, 1 + p / 10)) for p in (draw.choice([5, 5, 12, 40, 41]) for _ in range(rows))]  # many equal predictions
    ranges = residual_ranges(spark.createDataFrame(made, "predictions double, TotalAmount double")).orderBy("begin").collect()
    assert ranges[0]["begin"] == float("-inf") and ranges[-1]["end"] == float("inf")
    assert all(a["end"] == b["begin"] for a, b in zip(ranges, ranges[1:]))
    held = sum(any(r["begin"] <= p < r["end"] and p + r["below"] <= y <= p + r["above"] for r in ranges) for p, y in made)
    assert held >= 0.88 * rows
