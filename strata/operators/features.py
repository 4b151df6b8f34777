"""Fare-model feature rows and their split labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.splits import DRAW, hash_split, seeded_random_split, with_draw

SPLIT = "Split"


def feature_rows(silver_with_id: DataFrame, keep=()) -> DataFrame:
    """Id, the four model inputs and the label, one row per silver row.

    ``PickupHour`` is the hour of day 0-23 of the pick-up.  No row is filtered:
    every payment type, repeat and NULL stays.
    """
    return silver_with_id.select(
        F.col("Id"),
        F.col("vendorID").alias("VendorId"),
        F.col("tripDistance").alias("TripDistance"),
        F.col("passengerCount").alias("PassengerCount"),
        F.hour("tpepPickupDateTime").alias("PickupHour"),
        F.col("totalAmount").alias("TotalAmount"),
        *keep,
    )


def with_hash_split(features: DataFrame, key: str = "Id", seed: int = 42) -> DataFrame:
    """Features plus ``Split`` from a hash of the key: 70/20/10, independent of partitioning."""
    return features.withColumn(SPLIT, hash_split(key, seed))


def with_random_split(features: DataFrame, seed: int = 42) -> DataFrame:
    """Features plus ``Split`` from a seeded uniform draw per row (70/20/10)."""
    return with_draw(features, seed).withColumn(SPLIT, seeded_random_split()).drop(DRAW)
