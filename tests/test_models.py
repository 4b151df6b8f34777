"""Fare models: split laws, brute-force checks of the line fit, held-out quality, promotion."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from strata.models import least_squares
from strata.plans import fare_models
from tests.conftest import tables_dir

PLAUSIBLE = "TripDistance > 0 AND TripDistance <= 100 AND TotalAmount > 0 AND TotalAmount < 1000"


@pytest.fixture(scope="module")
def labelled(spark):
    return fare_models.split_features(spark, tables_dir("sf0.01")).cache()


def test_split_labels_do_not_depend_on_partitioning(spark, labelled):
    a = {(r.Id, r.Split) for r in labelled.select("Id", "Split").collect()}
    b = {(r.Id, r.Split) for r in fare_models.split_features(spark, tables_dir("sf0.01")).repartition(7).select("Id", "Split").collect()}
    assert a == b
    per_id = labelled.groupBy("Id").agg(F.countDistinct("Split").alias("k"))
    assert per_id.where("k > 1").count() == 0


def test_split_shares_of_distinct_ids(labelled):
    ids = labelled.select("Id", "Split").distinct()
    n = ids.count()
    shares = {r.Split: r["count"] / n for r in ids.groupBy("Split").count().collect()}
    assert abs(shares["train"] - 0.7) < 0.01
    assert abs(shares["validate"] - 0.2) < 0.01
    assert abs(shares["test"] - 0.1) < 0.01


def test_seeded_random_split_shares_and_rerun(spark):
    a = fare_models.seeded_random_split(spark, tables_dir("sf0.01"))
    rows = a.select("Id", "Split").collect()
    n = len(rows)
    assert n >= 10000
    for label, share in [("train", 0.7), ("validate", 0.2), ("test", 0.1)]:
        assert abs(sum(r.Split == label for r in rows) / n - share) < 0.01
    again = fare_models.seeded_random_split(spark, tables_dir("sf0.01")).select("Id", "Split").collect()
    assert rows == again


def test_line_fit_matches_numpy(labelled):
    pdf = labelled.select("TripDistance", "TotalAmount", "Split").toPandas()
    ok = np.isfinite(pdf.TripDistance) & np.isfinite(pdf.TotalAmount)
    train = pdf[ok & (pdf.Split == "train")]
    slope, intercept = np.polyfit(train.TripDistance, train.TotalAmount, 1)
    got = {r.Split: r for r in least_squares.r2_by_split(labelled).collect()}
    for split, part in pdf[ok].groupby("Split"):
        row = got[split]
        assert row.n == len(part)
        assert math.isclose(row.slope, slope, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(row.intercept, intercept, rel_tol=1e-6)
        resid = part.TotalAmount - (intercept + slope * part.TripDistance)
        r2 = 1 - (resid**2).sum() / ((part.TotalAmount - part.TotalAmount.mean()) ** 2).sum()
        assert math.isclose(row.r2, r2, rel_tol=1e-6, abs_tol=1e-9)
